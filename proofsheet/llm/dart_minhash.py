"""DartMinHash signatures of weighted sets, for many sets at once.

Every element owns a strip as high as its weight. Hashed darts land in the
strip at random times, the same for every set that has the element, and each
dart belongs to one coordinate of the signature. A coordinate keeps its earliest
dart. Two sets agree in a coordinate with the probability of their weighted
Jaccard similarity. Darts are thrown only up to a time by which nearly all
coordinates are filled, so a set of n elements costs about n plus k log k steps
instead of n times k; a set with an empty coordinate is thrown again for longer.
"""

from __future__ import annotations

import numpy as np

from proofsheet.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, k: int, weights: np.ndarray | None = None) -> np.ndarray:
    """``sets`` x ``k`` 32-bit values; rows of sets without elements are all ones.

    ``owner`` gives the set of each element's hash. An element that is listed
    twice in a set counts once. Without ``weights`` every element weighs 1.
    """
    accept = None
    if weights is not None:  # one cell per unit of weight, the last one in part
        cells = np.ceil(weights).astype(np.int64)
        level = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        accept = np.minimum(np.repeat(weights, cells) - level, 1)
        elements = mix(np.repeat(elements, cells) + level.astype(np.uint64) * _STEP)
        owner = np.repeat(owner, cells)
    size = np.bincount(owner, minlength=sets)
    best = np.full(sets * k, _NONE)
    until = k * (np.log(k) + 2) / np.maximum(size, 1)
    while len(elements):
        _throw(elements, owner, until, accept, k, best)
        missing = (best.reshape(sets, k) == _NONE).any(axis=1) & (size > 0)
        again = missing[owner]
        elements, owner = elements[again], owner[again]
        accept = None if accept is None else accept[again]
        until = until * 2
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(sets, k)


def _throw(elements, owner, until, accept, k, best) -> None:
    """All darts up to each set's time; ``best`` keeps the earliest per coordinate."""
    when, number = np.zeros(len(elements)), 0
    while len(elements):
        number += 1
        dart = mix(elements + np.uint64(number) * _STEP)
        # Waiting times between darts are exponential, from the upper 53 bits.
        when = when - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        on = when < until[owner]
        elements, owner, when, dart = elements[on], owner[on], when[on], mix(dart[on])
        accept = None if accept is None else accept[on]
        slot = owner * k + (dart % np.uint64(k)).astype(np.int64)
        value = when.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | dart >> np.uint64(32)
        if accept is not None:
            inside = (mix(dart.copy()) >> np.uint64(11)).astype(np.float64) * 2.0**-53 < accept
            slot, value = slot[inside], value[inside]
        np.minimum.at(best, slot, value)

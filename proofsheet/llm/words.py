"""Words of many texts at once: byte positions and 64-bit hashes as numpy arrays.

Texts come as Arrow string columns. Their UTF-8 bytes lie in one buffer, so
word borders and hashes are computed for whole batches without a Python object
per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes to bound memory; a
# longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_C1 = np.uint64(0xFF51AFD7ED558CCD)
_C2 = np.uint64(0xC4CEB9FE1A85EC53)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# _LOW[k] keeps the lowest k bytes of a 64-bit block.
_LOW = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
# Words over this many bytes are hashed one by one instead of block by block.
_LONG_WORD = 1024


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table over byte values: true inside the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Everything but the blank and the control characters tab to carriage return.
NON_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))


class Words(NamedTuple):
    """Words of a slice of texts. ``first[i]:first[i + 1]`` are text i's words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offsets: np.ndarray


def as_array(column) -> pa.Array:
    """One contiguous string array with 64-bit offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    return column.cast(pa.large_string())


def slices(column, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, row after the last, bytes, offsets)."""
    texts = as_array(column)
    if not len(texts):
        return
    _, where, body = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), len(texts))
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NON_BLANK) -> Words:
    """Maximal runs of ``word_bytes`` inside each text."""
    inside = word_bytes[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, so that every input bit matters."""
    x ^= x >> np.uint64(32)
    x *= _C1
    x ^= x >> np.uint64(29)
    x *= _C2
    x ^= x >> np.uint64(32)
    return x


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    data, start = words.data, words.start
    size = words.end - start
    if not len(start):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray((len(data),), dtype="<u8", buffer=padded, strides=(1,))
    out = mix(size.astype(np.uint64) * _STEP ^ (blocks[start] & _LOW[np.minimum(size, 8)]))
    left, done = np.flatnonzero((size > 8) & (size <= _LONG_WORD)), 8
    while len(left):
        block = blocks[start[left] + done] & _LOW[np.minimum(size[left] - done, 8)]
        out[left] = mix(out[left] * _STEP ^ block)
        done += 8
        left = left[size[left] > done]
    for i in np.flatnonzero(size > _LONG_WORD):
        digest = hashlib.blake2b(data[start[i]:words.end[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, dtype="<u8")[0]
    return out


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, built from two overlapping halves.

    Runs are taken over the whole array; callers leave out those that cross
    from one text into the next.
    """
    if length == 1:
        return hashes
    half = (length + 1) // 2
    part = gram_hashes(hashes, half)
    n = max(0, len(hashes) - length + 1)
    return mix(part[:n] * _STEP + (part[length - half:][:n] ^ np.uint64(length)))


def words_left(first: np.ndarray) -> np.ndarray:
    """For each word, how many words its text has from there on."""
    return np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])

"""Short codes for vectors: each part of a vector is named by its codebook's nearest entry.

Components are scaled to integers, so every sum and distance is exact and the
codes don't depend on how rows are spread over tasks.

Codebooks are learned by ball k-means. The parts that belong to an entry form a
ball around it. An entry can be nearer to a part than its own one only if the
two entries lie within twice the part's distance. So the ball's radius tells
which entries are neighbours at all, parts in the stable core keep their entry
without a comparison, and those in a ring further out are compared with the
neighbours that reach into that ring.

Plan: every round is one pass over the vectors, stored with their codes. Sums
per entry are formed inside the tasks; only codebooks reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofsheet.session import ensure_checkpoint_dir

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
# Scaled components beyond this count as this, so that sums of squares fit 64 bits.
LARGEST = 1 << 24
# Vectors that a task compares at once.
SLICE = 4096


def nearest_entries(points: np.ndarray, book: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of each point's nearest entry, the lower one of equals.

    ``home`` is the entry each point belonged to before; a good guess saves
    work, but any gives the same result.
    """
    gaps = ((book[:, None] - book) ** 2).sum(axis=2)
    ring = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, ring, axis=1)
    own = ((points - book[home]) ** 2).sum(axis=1)

    reach = np.ones(len(points), np.int64)
    by_ball = np.argsort(home, kind="stable")
    border = np.searchsorted(home[by_ball], np.arange(len(book) + 1))
    for entry in np.flatnonzero(np.diff(border)):
        ball = by_ball[border[entry]:border[entry + 1]]
        neighbours = gaps[entry, :np.searchsorted(gaps[entry], 4 * own[ball].max(), side="right")]
        if len(neighbours) > 1:
            reach[ball] = np.searchsorted(neighbours, 4 * own[ball], side="right")

    best, least = home.copy(), own
    outside = np.flatnonzero(reach > 1)
    if len(outside):
        size = reach[outside]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(first, size)
        entry = ring[np.repeat(home[outside], size), place]
        distance = ((points[np.repeat(outside, size)] - book[entry]) ** 2).sum(axis=1)
        least[outside] = np.minimum.reduceat(distance, first)
        ties = np.where(distance == np.repeat(least[outside], size), entry, len(book))
        best[outside] = np.minimum.reduceat(ties, first)
    return best, least


def _usable(vector: str) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def _scale(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int32)


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _assign(books: np.ndarray) -> Step:
    """A step that gives each row's ``parts`` their code, starting from its former ``code``."""
    n_parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), SLICE):
                some = batch.slice(low, SLICE)
                parts = np.frombuffer(b"".join(some.column("parts").to_pylist()), np.int32).astype(np.int64).reshape(-1, n_parts, width)
                code = np.frombuffer(b"".join(some.column("code").to_pylist()), np.uint8).reshape(-1, n_parts).copy()
                error = np.zeros(len(some), np.int64)
                for part in range(n_parts):
                    best, distance = nearest_entries(parts[:, part], books[part], code[:, part].astype(np.int64))
                    code[:, part] = best
                    error += distance
                codes = pa.array([c.tobytes() for c in code], pa.binary())
                yield pa.record_batch([some.column("id"), some.column("label"), some.column("parts"), codes, pa.array(error)],
                                      names=["id", "label", "parts", "code", "error"])

    return assign


def _centre(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks moved to the mean of their parts, rounded down; unused entries stay."""
    n_parts, entries, width = books.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, count = np.zeros((n_parts * entries, width), np.int64), np.zeros(n_parts * entries, np.int64)
        for batch in batches:
            parts = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32).reshape(-1, width)
            code = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, n_parts)
            slot = (code + np.arange(n_parts) * entries).ravel()
            np.add.at(sums, slot, parts)
            count += np.bincount(slot, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.record_batch([pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
                               pa.array(sums[used].ravel()), pa.array(np.repeat(count[used], width))], names=["slot", "place", "total", "n"])

    totals = rows.select("parts", "code").mapInArrow(total, "slot long, place long, total long, n long")
    moved = books.reshape(-1, width).copy()
    for row in totals.groupBy("slot", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row.slot, row.place] = row.total // row.n
    return moved.reshape(books.shape)


def encode_vectors(vectors: DataFrame, n_parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as (part, entry, component).

    Rows: id, label, code (hexadecimal, two digits per part) and error (squared
    distance from the vector to what its code stands for, in scaled units).
    The codebooks start from the vectors with the ``entries`` smallest ids
    (null ids last), at most 256. Vectors that are null, empty, or hold null or
    non-finite components are left out, and so are those whose length is not
    that of the vector with the smallest id. Vectors with equal ids are
    separate. Other columns are not read.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be between 1 and 256")
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).where(_usable("vector"))
    first = [r.vector for r in rows.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    size = len(first[0]) if first else n_parts
    if size % n_parts:
        raise ValueError(f"vectors of {size} components can't be cut into {n_parts} equal parts")
    start = [v for v in first if len(v) == size] or [[0] * size]
    books = _scale(np.array(start)).astype(np.int64).reshape(-1, n_parts, size // n_parts).swapaxes(0, 1)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _scale(batch.column(2).flatten().to_numpy(zero_copy_only=False)).reshape(len(batch), size)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([p.tobytes() for p in parts], pa.binary()),
                                   pa.array([bytes(n_parts)] * len(batch), pa.binary())], names=["id", "label", "parts", "code"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:2]]
    schema = ", ".join([*kinds, "parts binary", "code binary", "error long"])
    assign = _assign(books)
    coded = rows.where(F.size("vector") == size).mapInArrow(lambda batches: assign(scale(batches)), schema).checkpoint()
    for _ in range(rounds):
        books = _centre(coded, books)
        coded = coded.mapInArrow(_assign(books), schema).checkpoint()
    return coded.select("id", "label", F.lower(F.hex("code")).alias("code"), "error"), books

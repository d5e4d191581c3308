"""Removal of word passages that occur more than once in a corpus.

A passage of ``window`` words is repeated if the same words also start
anywhere else, in another document or in the same one. Every word that a
repeated passage covers is cut.

Method: level-wise doubling. Counting all full windows of a corpus would move
every word position through a shuffle. Instead short runs of words are counted
first, and only windows whose run is repeated are extended to runs of twice
that length, until the full window is reached (9, 18 and 35 words for a window
of 35). At each level a window is represented by the run inside it that has
the lowest hash; equal windows choose the same run at the same place, so no
repeat is lost, and overlapping windows mostly share one run, so the first
level moves under a tenth of all positions.

Plan: texts are dealt over chunks once, with copies of a text combined before
the shuffle. Each level sends a chunk's distinct run hashes to key ranges,
where a group sees every hash at most once per chunk however often it occurs,
and gets back one bit per hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofsheet.llm.words import find_words, gram_hashes, hash_words, slices, words_left

# Hashed column name for the digest of a text, unlikely to clash with columns of the input.
_DIGEST = "__text_digest"


def levels(window: int, shortest: int = 8) -> list[int]:
    """Run lengths to count, each about twice the one before, ending at ``window``."""
    found = [window]
    while found[0] > 2 * shortest:
        found.insert(0, (found[0] + 1) // 2)
    return found


def text_digest(text) -> F.Column:
    """128-bit digest of a text, null for null."""
    return F.unhex(F.md5(text.cast("binary")))


def texts_with_digest(docs: DataFrame, text_col: str) -> DataFrame:
    """(digest, text) of every text that is not null."""
    return docs.select(text_digest(F.col(text_col)).alias("digest"), F.col(text_col).alias("text")).where("text IS NOT NULL")


def first_copies(batches: Iterator[pa.RecordBatch], chunks: int = 1) -> Iterator[pa.RecordBatch]:
    """(chunk, digest, text) with a task's copies of a text combined before any shuffle.

    The first copy is passed on, and for the second one a row without text that
    says it occurs again. Chunks so see at most two rows of a text from each task.
    Texts are copied in slices, never a whole batch at a time.
    """
    seen: dict[bytes, bool] = {}
    for batch in (whole.slice(low, high - low) for whole in batches for low, high, _, _ in slices(whole.column(1))):
        digests = batch.column(0).to_pylist()
        take, again = [], []
        for i, digest in enumerate(digests):
            if digest not in seen:
                seen[digest] = False
                take.append(i)
            elif not seen[digest]:
                seen[digest] = True
                again.append(digest)
        texts = batch.column(1).take(pa.array(take, pa.int64()))
        keys = [digests[i] for i in take] + again
        if keys:
            yield pa.record_batch(
                [pa.array([int.from_bytes(k[:4], "little") % chunks for k in keys], pa.int32()),
                 pa.array(keys, pa.binary()),
                 pa.concat_arrays([texts, pa.nulls(len(again), texts.type)])],
                names=["chunk", "digest", "text"])


class _Chunk:
    """The distinct texts of one chunk: word hashes and which windows survive."""

    def __init__(self, table: pa.Table, window: int):
        self.window = window
        digests = table.column("digest").to_pylist()
        has_text = np.asarray(table.column("text").is_valid())
        first: dict[bytes, int] = {}
        copied = set()
        for i in np.flatnonzero(has_text):
            if digests[i] in first:
                copied.add(digests[i])
            else:
                first[digests[i]] = i
        copied.update(digests[i] for i in np.flatnonzero(~has_text))
        self.digests = list(first)
        self.texts = table.column("text").take(pa.array(list(first.values()), pa.int64()))
        self.copied = np.array([d in copied for d in self.digests], dtype=bool)
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in slices(self.texts):
            words = find_words(data, offsets)
            hashes.append(hash_words(words))
            counts.append(np.diff(words.first))
        self.hashes = np.concatenate(hashes)
        self.first = np.cumsum(np.concatenate(counts))
        n = max(0, len(self.hashes) - window + 1)
        # Starts of whole windows; those of texts with copies are repeated anyway.
        self.alive = np.flatnonzero(words_left(self.first)[:n] >= window)
        self.known = np.repeat(self.copied, np.diff(self.first))[self.alive]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of the runs that stand for the surviving windows.

        Returns them sorted, whether each occurs twice here already, and for
        each surviving window the index of its run's hash.
        """
        values = gram_hashes(self.hashes, length)
        places = _lowest(values, self.window - length + 1)[self.alive]
        spots = np.zeros(len(values) + 1, dtype=bool)
        spots[places] = True
        chosen = np.flatnonzero(spots)
        keys, back, count = np.unique(values[chosen], return_inverse=True, return_counts=True)
        return keys, count > 1, back[(np.cumsum(spots) - 1)[places]]

    def keep_repeated(self, repeated: np.ndarray, run_of: np.ndarray) -> None:
        stays = repeated[run_of] | self.known
        self.alive, self.known = self.alive[stays], self.known[stays]

    def covered(self) -> np.ndarray:
        """Words that a surviving window covers."""
        edge = np.zeros(len(self.hashes) + 1, np.int32)
        edge[self.alive] += 1
        edge[self.alive + self.window] -= 1
        return np.cumsum(edge[:-1]) > 0


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """Place of the first lowest value among each ``span`` consecutive ones."""
    place, low, width = np.arange(len(values)), values, 1
    while width < span:
        step = min(width, span - width)
        left, right = slice(0, max(0, len(low) - step)), slice(step, None)
        take = low[left] <= low[right]
        place = np.where(take, place[left], place[right])
        low = np.where(take, low[left], low[right])
        width += step
    return place


def _replay(table: pa.Table, marks: pa.Table | None, window: int, lengths: list[int]) -> _Chunk:
    """The chunk with the windows that are left after the levels marked so far."""
    chunk = _Chunk(table, window)
    bits: dict[int, list[tuple[int, int, bytes]]] = {}
    for row in marks.to_pylist() if marks is not None else []:
        bits.setdefault(row["level"], []).append((row["bucket"], row["n"], row["bits"]))
    for level, length in enumerate(lengths):
        keys, twice, run_of = chunk.runs(length)
        parts = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for _, n, b in sorted(bits.get(level, []))]
        elsewhere = np.concatenate(parts).astype(bool) if parts else np.zeros(len(keys), bool)
        chunk.keep_repeated(twice | elsewhere, run_of)
    return chunk


_SENT = "level int, bucket int, chunk int, hashes binary"
_MARKED = "level int, bucket int, chunk int, n int, bits binary"


def _send(chunk: _Chunk, number: int, level: int, length: int, buckets: int) -> pa.Table:
    """The chunk's run hashes of one level, cut by key range."""
    keys, _, _ = chunk.runs(length)
    edges = np.searchsorted(keys >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64) * np.uint64(2**32) // np.uint64(buckets))
    edges[-1] = len(keys)
    full = np.flatnonzero(np.diff(edges))
    return pa.table({
        "level": pa.array([level] * len(full), pa.int32()),
        "bucket": pa.array(full, pa.int32()),
        "chunk": pa.array([number] * len(full), pa.int32()),
        "hashes": pa.array([keys[edges[b]:edges[b + 1]].tobytes() for b in full], pa.binary())})


def _mark(table: pa.Table) -> pa.Table:
    """For each chunk of a key range, which of its hashes another chunk has too."""
    parts = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    _, back, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(count[back] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({
        "level": table.column("level"), "bucket": table.column("bucket"), "chunk": table.column("chunk"),
        "n": pa.array([len(p) for p in parts], pa.int32()),
        "bits": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())})


def _cut(chunk: _Chunk) -> pa.Table:
    """Texts without their covered words, and how many words that took."""
    covered = chunk.covered()
    total = np.diff(chunk.first)
    removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[chunk.first])
    kept: list[str] = []
    row = 0
    for low, high, data, offsets in slices(chunk.texts):
        words = find_words(data, offsets)
        gone = covered[chunk.first[row]:chunk.first[row + high - low]]
        kept.extend(cut_words(words, gone))
        row += high - low
    return pa.table({"digest": pa.array(chunk.digests, pa.binary()), "kept_text": pa.array(kept, pa.string()),
                     "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def cut_words(words, gone: np.ndarray) -> list[str]:
    """Each text without the words marked ``gone``; what separates kept words stays.

    A cut word takes the blanks after it along. Texts without a mark stay as they are.
    """
    drop = np.zeros(len(words.data) + 1, np.int8)
    marked = np.flatnonzero(gone)
    text_end = np.repeat(words.offsets[1:], np.diff(words.first))
    following = np.minimum(np.append(words.start[1:], len(words.data)), text_end)
    drop[words.start[marked]] += 1
    drop[following[marked]] -= 1
    stays = np.cumsum(drop[:-1], dtype=np.int8) == 0
    kept = words.data[stays].tobytes()
    ends = np.concatenate([[0], np.cumsum(stays)])[words.offsets]
    return [kept[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def cleaned_texts(docs: DataFrame, window: int = 35, text_col: str = "text",
                  chunks: int | None = None) -> DataFrame:
    """One row per distinct text: digest, kept_text, n_words, n_removed.

    ``chunks`` is the number of parts in which texts and hashes are handled,
    one in memory at a time; it follows ``spark.sql.shuffle.partitions``.
    """
    spark = SparkSession.getActiveSession() or docs.sparkSession
    parts = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = texts_with_digest(docs, text_col).mapInArrow(
        lambda batches: first_copies(batches, parts), "chunk int, digest binary, text string")
    lengths = levels(window)
    marks = None
    for level, length in enumerate(lengths):
        sent = _with_marks(
            texts, marks, _SENT,
            lambda number, table, marked, level=level, length=length:
                _send(_replay(table, marked, window, lengths[:level]), number, level, length, parts))
        marked = sent.groupBy("bucket").applyInArrow(_mark, _MARKED)
        marks = marked if marks is None else marks.unionByName(marked)
    return _with_marks(texts, marks, "digest binary, kept_text string, n_words long, n_removed long",
                       lambda number, table, marked: _cut(_replay(table, marked, window, lengths)))


def _with_marks(texts: DataFrame, marks: DataFrame | None, schema: str, work) -> DataFrame:
    """Apply ``work(chunk number, texts, marks)`` to each chunk."""
    if marks is None:
        return texts.groupBy("chunk").applyInArrow(
            lambda key, table: work(key[0].as_py(), table, None), schema)

    def both(key, table: pa.Table, marked: pa.Table) -> pa.Table:
        return work(key[0].as_py(), table, marked)

    return texts.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInArrow(both, schema)


def remove_repeated_passages(docs: DataFrame, window: int = 35, text_col: str = "text",
                             chunks: int | None = None) -> DataFrame:
    """The documents with every repeated passage of ``window`` words cut.

    Words are runs of characters other than blanks (space, tab to carriage
    return) and are compared as they are. All columns stay, with ``text_col``
    replaced; n_words and n_removed are added (an input column of such a name
    gives way). A text under ``window`` words keeps all of them; a null text
    stays null with no words. Repeated rows and copies lose every window.
    """
    cleaned = cleaned_texts(docs, window, text_col, chunks)
    return join_by_text(docs, cleaned.withColumnRenamed("kept_text", text_col), text_col)


def join_by_text(docs: DataFrame, results: DataFrame, text_col: str = "text") -> DataFrame:
    """Give each document the results of its text, joined by digest.

    Result columns replace columns of the same name; ``n_*`` counts of a null
    text are 0. Column order of the documents is kept.
    """
    new = [c for c in results.columns if c != "digest"]
    rest = docs.withColumn(_DIGEST, text_digest(F.col(text_col)))
    rest = rest.drop(*[c for c in new if c in docs.columns])
    joined = rest.join(results.withColumnRenamed("digest", _DIGEST), _DIGEST, "left")
    columns = docs.columns + [c for c in new if c not in docs.columns]
    return joined.select([F.coalesce(F.col(c), F.lit(0)).alias(c) if c in new and c.startswith("n_")
                          else F.col(f"`{c}`") for c in columns])

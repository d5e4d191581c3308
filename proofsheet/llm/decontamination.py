"""Removal of benchmark passages from training documents.

A benchmark item is a set of phrases: all its runs of ``window`` words, or all
its words if it has fewer. A document word inside any occurrence of a phrase
is a hit.

Method: each batch of documents (a shard) gets an FM-index over its words, and
all phrases are searched in it backwards. Words that no item uses cannot be
part of an occurrence, so the index holds only stretches of item words that
are long enough for a phrase. Occurrences are located by sampled suffix
positions and merged into spans. There is no shuffle: documents are read once,
and every task searches the benchmark's phrases, which are read in blocks of
bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofsheet.llm.fm_index import FMIndex
from proofsheet.llm.repeated_passages import cut_words
from proofsheet.llm.words import as_array, byte_class, find_words, hash_words, slices
from proofsheet.session import ensure_checkpoint_dir

# Letters a-z, digits and everything outside ASCII; A-Z are lower-cased first.
LETTER_OR_DIGIT = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

# Characters of benchmark text that are searched at a time. A larger
# benchmark is searched in several passes.
BLOCK_CHARS = 32_000_000

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Phrases:
    """The phrases of a block of benchmark items, as numbers of known words."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        parts = [np.zeros(0, np.uint64)]
        counts = [np.zeros(1, np.int64)]
        for _, _, data, offsets in slices(pa.array(texts, pa.string())):
            words = find_words(_LOWER[data], offsets, LETTER_OR_DIGIT)
            parts.append(hash_words(words))
            counts.append(np.diff(words.first))
        hashes, first = np.concatenate(parts), np.cumsum(np.concatenate(counts))
        self.ids = ids
        self.words, symbols = np.unique(hashes, return_inverse=True)
        symbols = symbols + 2  # 1 separates stretches of document words
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[self.words & np.uint64(0xFFFF)] = True
        by_length: dict[int, tuple[list, list]] = {}
        for item, (low, high) in enumerate(zip(first[:-1], first[1:], strict=True)):
            length = min(window, high - low)
            if length:
                rows, owner = by_length.setdefault(int(length), ([], []))
                runs = np.lib.stride_tricks.sliding_window_view(symbols[low:high], length)
                rows.append(runs)
                owner.append(np.full(len(runs), item))
        # Per length: distinct phrases, and the items of each.
        self.phrases = []
        for length, (rows, owner) in sorted(by_length.items()):
            runs, back = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([back.ravel(), np.concatenate(owner)]), axis=1)
            self.phrases.append((length, runs, np.searchsorted(pairs[0], np.arange(len(runs) + 1)), pairs[1]))

    def symbols_of(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int64)
        near = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        place = np.searchsorted(self.words, hashes[near])
        place[place == len(self.words)] = 0
        same = self.words[place] == hashes[near]
        out[near[same]] = place[same] + 2
        return out


def find_phrases(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Search one shard: first word of each text, hit words, items per text."""
    kept, at, counts, total = [], [], [np.zeros(1, np.int64)], 0
    shortest = phrases.phrases[0][0] if phrases.phrases else 0
    for _, _, data, offsets in slices(texts):
        words = find_words(_LOWER[data], offsets, LETTER_OR_DIGIT)
        counts.append(np.diff(words.first))
        if shortest:
            symbols = phrases.symbols_of(hash_words(words))
            # Stretches end at unknown words and at the end of a text.
            known = np.append(symbols > 0, False)
            starts = np.zeros(len(known), dtype=bool)
            starts[words.first] = True
            begin = np.flatnonzero(known & (starts | ~np.concatenate([[False], known[:-1]])))
            stop = np.flatnonzero(known & np.append(starts[1:] | ~known[1:], True)) + 1
            long = stop - begin >= shortest
            begin, size = begin[long], (stop - begin)[long]
            # One separator after each stretch.
            spots = np.repeat(begin - np.concatenate([[0], np.cumsum(size + 1)[:-1]]), size + 1) + np.arange((size + 1).sum())
            part = np.append(symbols, 1)[spots]
            part[np.cumsum(size + 1) - 1] = 1
            kept.append(part)
            at.append(spots + total)
        total += words.first[-1]
    first = np.cumsum(np.concatenate(counts))
    edge = np.zeros(total + 1, np.int64)
    items: list[list[int]] = [[] for _ in range(len(texts))]
    if kept and sum(map(len, kept)):
        index, at_word = FMIndex(np.concatenate(kept)), np.concatenate(at)
        for length, runs, where, owners in phrases.phrases:
            phrase, position = index.search(runs)
            word = at_word[position]
            np.add.at(edge, word, 1)
            np.add.at(edge, word + length, -1)
            text = np.searchsorted(first, word, side="right") - 1
            for t, p in np.unique(np.stack([text, phrase]), axis=1).T:
                items[t].extend(owners[where[p]:where[p + 1]])
    return first, np.cumsum(edge[:-1]) > 0, items


def _search_block(given: T.StructType, phrases: Phrases, text_col: str) -> tuple[Step, T.StructType]:
    """A step that adds n_words, hit spans and items of one block, and its columns."""
    schema = T.StructType([f for f in given if f.name not in ("n_words", "__spans", "__items")])
    names = list(schema.names)
    schema = schema.add("n_words", "long").add("__spans", T.ArrayType(T.LongType())).add("__items", T.ArrayType(T.StringType()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_array(batch.column(batch.schema.get_field_index(text_col)))
            first, hit, items = find_phrases(texts, phrases)
            ids = phrases.ids
            found = [sorted({ids[i] for i in own if ids[i] is not None}) for own in items]
            # Half-open word ranges per text, flat: start, end, start, end ...
            edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
            spans = [[] for _ in items]
            for begin, end in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
                row = int(np.searchsorted(first, begin, side="right")) - 1
                while begin < end:  # hits of neighbouring texts may touch
                    stop = min(end, first[row + 1])
                    if begin < stop:
                        spans[row] += [int(begin - first[row]), int(stop - first[row])]
                    begin, row = stop, row + 1
            old = batch.schema.names
            if "__spans" in old:
                spans = [a + (b or []) for a, b in zip(spans, batch.column(old.index("__spans")).to_pylist(), strict=True)]
                found = [a + (b or []) for a, b in zip(found, batch.column(old.index("__items")).to_pylist(), strict=True)]
            yield pa.record_batch(
                [batch.column(old.index(n)) for n in names]
                + [pa.array(np.diff(first), pa.int64()), pa.array(spans, pa.list_(pa.int64())),
                   pa.array(found, pa.list_(pa.string()))],
                names=[*names, "n_words", "__spans", "__items"])

    return search, schema


def _merged(spans: list[int]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined."""
    out: list[list[int]] = []
    for low, high in sorted(zip(spans[::2], spans[1::2], strict=True)):
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], high)
        else:
            out.append([low, high])
    return [tuple(x) for x in out]


def _finish(given: T.StructType, text_col: str, cut: bool) -> tuple[Step, T.StructType]:
    """A step that merges the spans of all blocks, counts hits and cuts them from the texts."""
    names = [n for n in given.names if n not in ("__spans", "__items", "n_hit", "items")]
    schema = T.StructType([given[n] for n in names]).add("n_hit", "long").add("items", T.ArrayType(T.StringType()))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.schema.names
            columns = [batch.column(old.index(n)) for n in names]
            spans = [_merged(s) for s in batch.column(old.index("__spans")).to_pylist()]
            if cut and any(spans):
                texts = columns[names.index(text_col)].to_pylist()
                for i, own in enumerate(spans):
                    if own:
                        texts[i] = _cut_spans(texts[i], own)
                columns[names.index(text_col)] = pa.array(texts, pa.string())
            items = [sorted(set(x)) for x in batch.column(old.index("__items")).to_pylist()]
            yield pa.record_batch(
                [*columns, pa.array([sum(b - a for a, b in own) for own in spans], pa.int64()),
                 pa.array(items, pa.list_(pa.string()))], names=[*names, "n_hit", "items"])

    return finish, schema


def _cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    data = np.frombuffer(text.encode(), np.uint8)
    words = find_words(_LOWER[data], np.array([0, len(data)]), LETTER_OR_DIGIT)
    gone = np.zeros(len(words.start), dtype=bool)
    for low, high in spans:
        gone[low:high] = True
    return cut_words(words._replace(data=data), gone)[0]


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                  id_col: str = "item_id", item_text_col: str = "text", cut: bool = True,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents with benchmark passages cut, and what was found.

    Adds n_words, n_hit (words inside an occurrence), items (ids of the items
    found, as sorted strings) and contaminated; input columns of these names
    give way. With ``cut`` false texts stay as they are. Null and empty texts
    have no words and stay. Items without a word have no phrases; of an item
    without an id hits count, but it is not listed. An empty benchmark finds
    nothing.
    """
    texts = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    found = docs.drop("n_words", "n_hit", "items", "contaminated")
    if blocks > 1:
        ensure_checkpoint_dir(docs.sparkSession)
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        search, schema = _search_block(found.schema, Phrases([r.id for r in rows], [r.text for r in rows], window), text_col)
        if block + 1 < blocks:
            found = found.mapInArrow(search, schema).checkpoint()  # one block of phrases in memory at a time
    # One Python step for both, since each step of a task keeps a worker of its own.
    finish, schema = _finish(schema, text_col, cut)
    return found.mapInArrow(lambda batches: finish(search(batches)), schema).withColumn("contaminated", F.col("n_hit") > 0)

"""Groups of documents that are near copies of each other.

Two texts are linked if the sets of their five-word shingles have a Jaccard
similarity of 0.8 or more; a group is everything connected by links.

Plan: copies of a text are combined first. Each distinct text gets a
DartMinHash signature, cut into bands; texts that share a band are candidates,
and every link is checked on the shingles themselves. A band shared by a large
group is not expanded into all pairs: each text is compared with two leading
texts of its bands, which connects most of a group. Bands that still hold
several groups are searched by rare shingles: two sets at a similarity of 0.8
share at least one of their rarest shingles, so texts of different groups are
compared only if they do. No link that connects groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from proofsheet.llm.dart_minhash import signatures
from proofsheet.llm.repeated_passages import first_copies, text_digest, texts_with_digest
from proofsheet.llm.source_mix import BLANKS
from proofsheet.llm.words import Words, find_words, gram_hashes, hash_words, mix, slices, words_left
from proofsheet.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILAR = 0.8
# Two texts at similarity 0.8 share none of the bands once in 14,000 cases.
BANDS, ROWS = 24, 5
# Up to so many texts (16 bytes each) the list of candidates is sent to all tasks.
BROADCAST_TEXTS = 2_000_000


def shingles(words: Words, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every run of ``length`` words; a shorter text is one run."""
    hashes = hash_words(words)
    left = words_left(words.first)
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count)
    whole = gram_hashes(hashes, length)
    at = np.flatnonzero(left[:len(whole)] >= length)
    parts, owners = [whole[at]], [text[at]]
    for size in range(1, length):
        short = np.flatnonzero(count == size)
        parts.append(gram_hashes(hashes, size)[words.first[short]])
        owners.append(short)
    return np.concatenate(parts), np.concatenate(owners)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, int, np.ndarray, np.ndarray]]:
    """Digests, number, bytes and offsets of slices of a task's distinct texts."""
    for batch in first_copies(batches):
        batch = batch.filter(batch.column(2).is_valid())
        for low, high, data, offsets in slices(batch.column(2)):
            yield batch.column(1).slice(low, high - low), high - low, data, offsets


def _sketches(texts: DataFrame) -> DataFrame:
    """Band keys of each distinct text that has a word."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digests, n, data, offsets in _distinct(batches):
            words = find_words(data, offsets)
            grams, owner = shingles(words)
            sketches = signatures(grams, owner, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketches[:, :, row])
            full = np.flatnonzero(np.diff(words.first))
            yield pa.record_batch([digests.take(pa.array(full)), pa.array(list(keys[full].view(np.int64)), pa.list_(pa.int64()))],
                                  names=["digest", "keys"])

    return texts.mapInArrow(sketch, "digest binary, keys array<long>")


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """Sorted distinct shingle hashes of each text, 32 bits each."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digests, n, data, offsets in _distinct(batches):
            grams, owner = shingles(find_words(data, offsets))
            pairs = np.unique(owner.astype(np.uint64) << np.uint64(32) | grams >> np.uint64(32))
            cut = np.searchsorted(pairs >> np.uint64(32), np.arange(1, n, dtype=np.uint64))
            own = [part.astype(np.uint32).tobytes() for part in np.split(pairs, cut)]
            yield pa.record_batch([digests, pa.array(own, pa.binary())], names=["digest", "grams"])

    return texts.mapInArrow(sets, "digest binary, grams binary")


@F.arrow_udf(DoubleType())
def _jaccard(one: pa.Array, other: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(one, other, strict=True):
        a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        out.append(common / (len(both) - common))
    return pa.array(out, pa.float64())


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Similarity of each pair (a, b)."""
    one, other = (sets.select(F.col("digest").alias(c), F.col("grams").alias(f"__{c}")) for c in "ab")
    return pairs.join(one, "a").join(other, "b").select("a", "b", _jaccard("__a", "__b").alias("similarity"))


def _ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _are_stars(tied: DataFrame) -> bool:
    """Whether every node has one root, and no root is itself tied to another."""
    ends = tied.select(F.explode(F.array(F.struct("node", "root"), F.struct(F.col("root").alias("node"), "root"))).alias("end"))
    return ends.groupBy("end.node").agg(F.min("end.root").alias("low"), F.max("end.root").alias("high")).where("low != high").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), root being the smallest node connected.

    Every round ties each node's neighbours to the smallest of them, first
    those above the node, then those below. The links end as one star per group.
    """
    tied = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct().checkpoint()
    while not _are_stars(tied):
        both = tied.union(tied.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        above = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        above = above.distinct()
        lowest = above.groupBy("node").agg(F.min("root").alias("low"))
        below = above.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        tied = below.union(lowest).distinct().checkpoint()
    return tied


def _single_shingles(sets: DataFrame) -> DataFrame:
    """One row (gram, digest) for every shingle of every text."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, grams in zip(batch.column(0), batch.column(1), strict=True):
                own = np.frombuffer(grams.as_buffer(), np.int32)
                for low in range(0, len(own), 1 << 16):
                    part = pa.array(own[low:low + (1 << 16)])
                    yield pa.record_batch([part, pa.repeat(digest, len(part))], names=["gram", "digest"])

    return sets.select("digest", "grams").mapInArrow(split, "gram int, digest binary")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """The rarest fifth of each text's shingles: (gram, digest, root, size, place).

    ``place`` counts a text's shingles from the rarest on; those that no other
    text has come first and are left out.
    """
    grams = _single_shingles(sets)
    shared = grams.join(grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "gram")
    own = Window.partitionBy("digest")
    shared = shared.withColumn("place", F.row_number().over(own.orderBy("n", "gram"))).withColumn("shared", F.count("*").over(own))
    rare = shared.join(sets.select("digest", "root", (F.length("grams") / 4).cast("int").alias("size")), "digest")
    rare = rare.withColumn("place", F.col("place") + F.col("size") - F.col("shared"))
    return rare.where(F.col("place") <= (1 - SIMILAR) * F.col("size") + 1 + 1e-9).select("gram", "digest", "root", "size", "place")


def _pairs_between_groups(rare: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts with different roots that can be linked.

    The texts of a shingle's largest group are met by the others, not by each other.
    """
    roots = rare.groupBy("gram", "root").agg(F.count("*").alias("n")).groupBy("gram").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("roots"))
    others = rare.join(roots.where("roots > 1"), "gram").where("root != largest")
    one, other = others.alias("x"), rare.alias("y")
    # Sets of these sizes at the least similarity have so many shingles in common.
    common = F.ceil(SIMILAR / (1 + SIMILAR) * (F.col("x.size") + F.col("y.size")) - 1e-9)
    fits = (F.col("x.root") != F.col("y.root")) & (F.col("x.place") <= F.col("x.size") - common + 1) & (
        F.col("y.place") <= F.col("y.size") - common + 1)
    return one.join(other, (F.col("x.gram") == F.col("y.gram")) & fits).select(*_ordered("x.digest", "y.digest")).distinct()


def link_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(node, root) by digest for all distinct texts that have a near copy."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = texts_with_digest(docs, text_col)
    keys = _sketches(texts).dropDuplicates(["digest"]).select("digest", F.explode("keys").alias("key")).checkpoint()
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = keys.join(shared, "key").checkpoint()
    # Texts that meet many others lead their bands, so that few texts lead many.
    wanted = members.groupBy("digest").agg(F.sum("n").alias("met")).checkpoint()
    few = wanted.select("digest")
    if wanted.count() <= BROADCAST_TEXTS:
        few = F.broadcast(few)
    sets = _shingle_sets(texts.join(few, "digest", "left_semi")).dropDuplicates(["digest"]).checkpoint()

    leads = members.join(wanted, "digest").groupBy("key").agg(F.max_by("digest", F.struct("met", "digest")).alias("lead"))
    led = members.join(leads, "key").where("digest != lead").groupBy("digest", "lead").agg(F.count("*").alias("n"))
    best = Window.partitionBy("digest").orderBy(F.desc("n"), "lead")
    led = led.withColumn("place", F.row_number().over(best)).where("place <= 2").select(*_ordered("digest", "lead")).distinct()
    links = _compare(led, sets).where(F.col("similarity") >= SIMILAR).select("a", "b").checkpoint()
    groups = connected(links)

    rooted = members.join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    apart = rooted.join(mixed, "key").select("digest", "root").distinct()
    rare = _rare_shingles(sets.join(apart, "digest").checkpoint()).checkpoint()
    late = _compare(_pairs_between_groups(rare), sets).where(F.col("similarity") >= SIMILAR).select("a", "b").checkpoint()
    return groups if late.isEmpty() else connected(links.union(late))


def group_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add class_id, the smallest id of the document's group, and text_class.

    Words are runs of non-blank characters, compared as they are. text_class
    tells groups apart even where ids repeat. A text without words, or null, is
    like no other: its class_id is its own id and text_class null. Input columns
    with these names give way.
    """
    docs = docs.drop(*[c for c in ("class_id", "text_class") if c != id_col])
    has_word = F.length(F.btrim(F.col(text_col), F.lit(BLANKS))) > 0
    rows = docs.withColumn("__digest", F.when(has_word, text_digest(F.col(text_col))))
    roots = link_texts(docs, text_col)
    first = rows.where("__digest IS NOT NULL").groupBy(F.col("__digest").alias("node")).agg(F.min(id_col).alias("id"))
    classes = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = classes.groupBy("root").agg(F.min("id").alias("class_id"))
    classes = classes.join(lowest, "root").select(F.col("node").alias("__digest"), "class_id", F.hex("root").alias("text_class"))
    grouped = rows.join(classes, "__digest", "left")
    return grouped.select(*[F.col(f"`{c}`") for c in docs.columns], F.when(F.col("text_class").isNull(), F.col(id_col)).otherwise(
        F.col("class_id")).alias("class_id"), "text_class")


def keep_one_of_each(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each group, with its columns as they are."""
    grouped = group_near_duplicates(docs, text_col, id_col).where(F.col(id_col).eqNullSafe(F.col("class_id")))
    alone = grouped.where("text_class IS NULL")
    return alone.union(grouped.where("text_class IS NOT NULL").dropDuplicates(["text_class"])).select(docs.columns)

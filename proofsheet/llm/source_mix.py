"""Mixing sources of documents to target weights.

Sizes are counted in words. Every source aims at its weight's share of a total,
but gives at most ``max_epochs`` times its own size: capped water-filling
clamps the sources above their cap and shares what they leave among the others
by weight, until none is above. A source's target is then met by whole
repetitions of all its documents and one partial repetition: its documents
stand in a seeded random order, and the partial one ends at the word that
reaches the target.

Plan: words are summed per source and order bucket, which combines before the
shuffle, however large a source is. Only documents of the one bucket per source
in which the partial repetition ends are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofsheet.session import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\f\r"
# Parts of a source's random order whose sizes are known in advance.
ORDER_BUCKETS = 1024


def split_words(text: Column) -> Column:
    """Runs of characters other than blanks; an empty array for null."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(inner) > 0, F.split(inner, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def water_fill(sizes: Sequence[float], weights: Sequence[float], total: float, max_epochs: float = 3) -> np.ndarray:
    """Targets by weight, none above ``max_epochs`` times its size.

    If even all caps together stay below ``total``, every source is at its cap.
    """
    caps = np.asarray(sizes, float) * max_epochs
    weights = np.asarray(weights, float)
    targets = np.zeros(len(caps))
    free = np.ones(len(caps), dtype=bool)
    while free.any():
        left = total - caps[~free].sum()
        share = left * weights[free] / weights[free].sum()
        targets[free] = share
        over = free & (targets > caps)
        if not over.any():
            break
        targets[over] = caps[over]
        free &= ~over
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float], max_epochs: int = 3, seed: int = 0,
                text_col: str = "text", source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Every document with the words the mix takes of it.

    ``weights`` are dealt to the sources in code point order (null last),
    starting again when they run out; the total is the size of the corpus.
    Adds size, source_size, target (its source's) and taken (words, repetitions
    counted); input columns of these names give way. A null text has no words.
    Rows with equal ids are separate documents. The order within a source
    depends on ``seed`` and the ids alone. One row per source reaches the
    driver.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.drop(*[c for c in ("size", "source_size", "target", "taken") if c not in (text_col, source_col, id_col)])
    sized = docs.withColumns({
        "__ticket": F.xxhash64(F.lit(seed), F.col(id_col)),
        "size": F.size(split_words(F.col(text_col))).cast("long")})
    bucket = F.pmod("__ticket", F.lit(ORDER_BUCKETS)).cast("int")
    buckets = (sized.groupBy(F.col(source_col).alias("__source"), bucket.alias("__bucket"))
               .agg(F.sum("size").alias("words")).checkpoint())
    totals = buckets.groupBy("__source").agg(F.sum("words").alias("words")).collect()
    totals.sort(key=lambda r: (r[0] is None, r[0] if r[0] is not None else ""))
    sizes = [r.words for r in totals]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(sizes))], sum(sizes), max_epochs)
    plan = []
    for row, size, target in zip(totals, sizes, targets, strict=True):
        whole = min(int(target // size), max_epochs) if size else 0
        plan.append((row[0], size, float(target), whole, min(round(target) - whole * size, size)))
    kind = docs.schema[source_col].dataType.simpleString()
    plan = spark.createDataFrame(plan, f"__source {kind}, source_size long, target double, __whole long, __rest long")

    # Per source, the bucket that holds the last word of the partial repetition.
    before = F.sum("words").over(Window.partitionBy("__source").orderBy("__bucket")) - F.col("words")
    ends = buckets.withColumn("__before", before).alias("b").join(plan.alias("p"), F.expr("b.__source <=> p.__source"))
    ends = ends.where("__before < __rest AND __rest <= __before + words").select(
        F.col("b.__source").alias("__end_source"), F.col("__bucket").alias("__end"), (F.col("__rest") - F.col("__before")).alias("__last"))
    plan = plan.join(ends, F.expr("__source <=> __end_source"), "left").drop("__end_source")

    joined = sized.join(F.broadcast(plan) if len(totals) <= 100_000 else plan, sized[source_col].eqNullSafe(plan["__source"]))
    joined = joined.withColumn("__bucket", bucket)
    ending = F.coalesce(F.col("__bucket") == F.col("__end"), F.lit(False))
    settled = joined.where(~ending).withColumn(
        "__part", F.when(F.col("__bucket") < F.col("__end"), F.col("size")).otherwise(F.lit(0)))
    order = Window.partitionBy("__source").orderBy("__ticket", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.sum("size").over(order) - F.col("size")
    last = joined.where(ending).withColumn("__part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("__last") - reached)))
    mixed = settled.unionByName(last).withColumn("taken", F.col("__whole") * F.col("size") + F.col("__part"))
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns], "size", "source_size", "target", "taken")


def repetitions(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix as rows: a document once per repetition, numbered by ``epoch``.

    A document that the mix takes in part is cut after its last taken word, and
    stays as written up to there. Documents of which nothing is taken are gone.
    """
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mixed.where("taken > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), times)))
    left = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    text = F.col(text_col)
    # The taken words and the blanks before each of them.
    pieces = [F.array_join(F.slice(array, F.lit(1), left.cast("int")), "") for array in (split_words(text), F.split(text, r"[^ \t-\r]+"))]
    part = text.substr(F.lit(1), F.length(pieces[0]) + F.length(pieces[1]))
    return rows.withColumn(text_col, F.when(left < F.col("size"), part).otherwise(text))

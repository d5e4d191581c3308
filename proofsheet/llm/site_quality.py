"""Document classifier that knows the sites documents come from.

A document's own evidence is a logistic regression over its words and word
endings, learned from labelled documents. Sites and sections of sites get
posterior rates from the evidence of all their documents: a section with few
documents leans on its site, and a site with few on the whole corpus. How
strongly is estimated from how much the rates differ (empirical Bayes). The
final probability combines a document's evidence with its section's rate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofsheet.llm.decontamination import _LOWER, LETTER_OR_DIGIT
from proofsheet.llm.words import _LOW, find_words, hash_words, mix, slices
from proofsheet.session import ensure_checkpoint_dir

BITS = 18
# A feature counts if its share differs between the labels by so many standard errors.
SIGNIFICANT = 4.0


def features(texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once: lower-cased words, and the last two bytes of each written word."""
    rows, found, row = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for low, high, data, offsets in slices(texts):
        plain = find_words(_LOWER[data], offsets, LETTER_OR_DIGIT)
        written = find_words(data, offsets)
        padded = np.concatenate([[0, 0], data]).astype(np.uint64)
        endings = mix((padded[written.end] << np.uint64(8) | padded[written.end + 1]) + np.uint64(1))
        codes = np.concatenate([hash_words(plain), endings]) >> np.uint64(64 - BITS)
        own = np.concatenate([np.repeat(np.arange(high - low), np.diff(w.first)) for w in (plain, written)])
        pairs = np.unique(own * (1 << BITS) + codes.astype(np.int64))
        rows.append((pairs >> BITS) + row)
        found.append(pairs & ((1 << BITS) - 1))
        row += high - low
    return np.concatenate(rows), np.concatenate(found)


def choose_labelled(known: DataFrame, labels: Sequence[str], id_col: str = "doc_id", max_docs: int = 20_000) -> DataFrame:
    """The ids and labels of about ``max_docs`` documents, chosen by a hash of the id.

    Small enough to broadcast, so the texts need no shuffle to meet their
    labels. Rows with a null label are left out, and of repeated ids one stays.
    """
    known = known.select(id_col, *labels).dropna().dropDuplicates([id_col])
    share = min(1.0, max_docs / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < F.lit(int((1 << 20) * share)))


def train(labelled: DataFrame, labels: Sequence[str], text_col: str = "text") -> np.ndarray:
    """Log-odds weights per feature and label, the last row being the prior.

    Learns from every row, so give it a bounded number of them, as
    :func:`choose_labelled` does. Rows without text or with a null label are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), *[F.col(x).cast("int").alias(x) for x in labels]).dropna()

    def count(batches):
        total = np.zeros(((1 << BITS) + 1, 2 * len(labels)), np.int32)
        for batch in batches:
            row, feature = features(batch.column(0))
            for k in range(len(labels)):
                value = batch.column(k + 1).to_numpy(zero_copy_only=False)
                for side in (0, 1):
                    total[:-1, 2 * k + side] += np.bincount(feature[value[row] == side], minlength=1 << BITS).astype(np.int32)
                    total[-1, 2 * k + side] += int((value == side).sum())
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([pa.array(seen, pa.int32())] + [pa.array(total[seen, c], pa.int64()) for c in range(total.shape[1])],
                              names=["feature", *[f"n{c}" for c in range(total.shape[1])]])

    names = [f"n{c}" for c in range(2 * len(labels))]
    counts = rows.mapInArrow(count, "feature int, " + ", ".join(f"{c} long" for c in names))
    found = counts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    table = np.zeros(((1 << BITS) + 1, len(names)))
    table[found["feature"].to_numpy()] = np.stack([found[c].to_numpy() for c in names], axis=1) if len(found) else 0
    known = np.zeros(len(table), dtype=bool)
    for k in range(len(labels)):
        no, yes = table[:, 2 * k], table[:, 2 * k + 1]
        both = (no + yes + 1) / (no[-1] + yes[-1] + 2)
        error = np.sqrt(both * np.clip(1 - both, 1e-9, 1) * (1 / (no[-1] + 1) + 1 / (yes[-1] + 1)))
        known |= np.abs(yes / (yes[-1] + 1) - no / (no[-1] + 1)) > SIGNIFICANT * error
    known[-1] = False
    place = np.cumsum(known) - 1

    def matrix(batches):
        for batch in batches:
            row, feature = features(batch.column(0))
            row, feature = row[known[feature]], place[feature[known[feature]]]
            own = np.split(feature, np.searchsorted(row, np.arange(1, len(batch))))
            yield pa.record_batch([pa.array(own, pa.list_(pa.int32())), *batch.columns[1:]], names=["features", *labels])

    sample = rows.mapInArrow(matrix, "features array<int>, " + ", ".join(f"{x} int" for x in labels)).toArrow()
    lists = sample["features"].combine_chunks()
    column = lists.flatten().to_numpy() if len(sample) else np.zeros(0, np.int32)
    row = np.repeat(np.arange(len(sample)), lists.value_lengths().to_numpy() if len(sample) else 0)
    weights = np.zeros((len(table), len(labels)), np.float32)
    for k, label in enumerate(labels):
        fitted, prior = _regression(row, column, int(known.sum()), sample[label].to_numpy())
        weights[known, k], weights[-1, k] = fitted, prior
    return weights


def _regression(row: np.ndarray, column: np.ndarray, width: int, label: np.ndarray, penalty: float = 0.3,
                steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on present features, by gradient steps scaled per weight."""
    if not len(label):
        return np.zeros(width), 0.0
    prior = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    weight, squares = np.zeros(width + 1), np.full(width + 1, 1e-8)
    for _ in range(steps):
        odds = prior + weight[-1] + np.bincount(row, weight[column], len(label))
        miss = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label
        slope = np.append(np.bincount(column, miss[row], width), miss.sum()) + penalty * weight
        squares += slope**2
        weight -= 0.5 * slope / np.sqrt(squares)
    return weight[:-1], prior + float(weight[-1])


def evidence(text: Column, weights: np.ndarray) -> Column:
    """Log-odds per label from the text alone; the prior for null and empty texts."""
    used = np.flatnonzero(weights[:-1].any(axis=1))
    table, prior = weights[used], weights[-1]

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        row, feature = features(texts)
        place = np.full(1 << BITS, -1, np.int32)
        place[used] = np.arange(len(used))
        at = place[feature]
        row, at = row[at >= 0], at[at >= 0]
        total = np.stack([prior[k] + np.bincount(row, table[at, k], len(texts)) for k in range(len(prior))], axis=1)
        return pa.array(list(np.clip(total, -12, 12)), pa.list_(pa.float64()))

    return score(text)


def _shrunk(total: Column, n: Column, toward: Column, strength: float) -> Column:
    return (total + strength * toward) / (n + strength)


def _strength(rates: DataFrame, mean: Column) -> float:
    """Pseudo-documents of the prior, from how much group rates vary beyond chance."""
    found = rates.agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2)).alias("spread"),
        F.sum(F.col("n") * mean * (1 - mean)).alias("chance"), F.count("*").alias("groups")).first()
    if not found.n:
        return 1.0
    between = (found.spread - found.groups * found.chance / found.n) / found.n
    return float(np.clip(found.chance / found.n / max(between, 1e-6), 1.0, 1e4))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def classify(docs: DataFrame, weights: np.ndarray, labels: Sequence[str], site_col: str, section_col: str,
             text_col: str = "text") -> DataFrame:
    """Add a probability column per label.

    Sites and sections may be null; nulls make a group of their own. The text
    is read once and not carried along: the result has all other columns.
    Input columns with the name of a label give way.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scored = docs.drop(*labels).withColumns(
        {"__odds": evidence(F.col(text_col), weights), "__site": F.col(site_col), "__section": F.col(section_col)})
    scored = scored.drop(text_col).checkpoint()
    for k, label in enumerate(labels):
        odds = F.element_at("__odds", k + 1)
        p = 1 / (1 + F.exp(-odds))
        sections = scored.groupBy("__site", "__section").agg(F.sum(p).alias("total"), F.count("*").alias("n")).checkpoint()
        sites = sections.groupBy("__site").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        whole = sites.agg(F.sum("total"), F.sum("n")).first()
        mean = min(max(whole[0] / whole[1], 1e-6), 1 - 1e-6) if whole[1] else 0.5
        site_rate = _shrunk(F.col("total"), F.col("n"), F.lit(mean), _strength(sites, F.lit(mean)))
        sites = sites.select(F.col("__site").alias("__of"), site_rate.alias("__site_rate"))
        sections = sections.join(sites, F.expr("__site <=> __of")).drop("__of")
        rate = _shrunk(F.col("total"), F.col("n"), F.col("__site_rate"), _strength(sections, F.col("__site_rate")))
        sections = sections.select(F.col("__site").alias("__a"), F.col("__section").alias("__b"), rate.alias("__rate"))
        final = odds + _log_odds(F.col("__rate")) - _log_odds(F.lit(mean))
        scored = (scored.join(sections, F.expr("__site <=> __a AND __section <=> __b"))
                  .withColumn(label, 1 / (1 + F.exp(-final))).drop("__a", "__b", "__rate"))
    return scored.drop("__odds", "__site", "__section")

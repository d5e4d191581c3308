"""Language identification for texts that may mix languages.

Each language has a distribution over hashed byte trigrams, learned from
labelled documents. A text is seen as a mixture: expectation-maximisation
estimates what share of its trigrams each language explains. Languages enter
the set by share, as long as the penalised likelihood (BIC) grows; the largest
share names the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofsheet.llm.decontamination import _LOWER
from proofsheet.llm.words import slices

BITS = 14
GRAM = 3
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """``likelihood[g, l]`` is the chance of trigram bucket g in language l."""

    languages: list[str]
    likelihood: np.ndarray
    prior: np.ndarray


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram at each byte; the last two places have none."""
    low = _LOWER[data].astype(np.uint32)
    if len(low) < GRAM:
        return np.zeros(0, np.uint32)
    code = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          docs_per_language: int = 2000) -> LanguageModel:
    """Learn from a sample of about ``docs_per_language`` texts of each language.

    The sample is drawn by a hash of the text, so it is the same on every run.
    Rows without text or language are left out. The languages themselves (a
    few hundred at most) and one count per language and bucket reach the driver.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    ticket = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, row = batch.column(1).to_pylist(), 0
            for low, high, data, offsets in slices(batch.column(0)):
                grams = gram_buckets(data)
                for i in range(high - low):
                    own = grams[offsets[i]:max(offsets[i], offsets[i + 1] - GRAM + 1)]
                    total = totals.setdefault(langs[row + i], np.zeros(1 << BITS, np.int64))
                    np.add.at(total, own, 1)
                row += high - low
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                   pa.array(total[seen], pa.int64())], names=["lang", "gram", "n"])

    counts = (rows.where(ticket < share[F.col("lang")])
              .mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    table = np.full((1 << BITS, len(languages)), 0.5)
    found = counts.toArrow()
    column = {lang: i for i, lang in enumerate(languages)}
    np.add.at(table, (found["gram"].to_numpy(), [column[x] for x in found["lang"].to_pylist()]), found["n"].to_numpy())
    prior = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, (table / table.sum(axis=0)).astype(np.float32), prior / prior.sum())


def _shares(likely: np.ndarray, weight: np.ndarray | None, start: np.ndarray, steps: int) -> np.ndarray:
    """Expectation-maximisation for the shares of the columns of ``likely``."""
    shares = start.astype(np.float32)
    for _ in range(steps):
        ratio = 1 / (likely @ shares)
        if weight is not None:
            ratio *= weight
        shares = shares * (ratio @ likely)
        shares /= shares.sum()
    return shares


def mixture(grams: np.ndarray, model: LanguageModel, steps: int = 6) -> dict[int, float]:
    """Languages of one text with their shares, by penalised likelihood."""
    if not len(grams):
        best = int(np.argmax(model.prior))
        return {best: float(model.prior[best])}
    n, weight = len(grams), None
    if n > 1 << BITS:  # a long text is no larger than its table of counts
        counts = np.bincount(grams, minlength=1 << BITS)
        grams = np.flatnonzero(counts)
        weight = counts[grams].astype(np.float32)
    likely = np.take(model.likelihood, grams, axis=0)
    k = likely.shape[1]
    order = np.argsort(-_shares(likely, weight, np.full(k, 1 / k), steps), kind="stable")
    best, best_score = {int(order[0]): 1.0}, -np.inf
    for size in range(1, k + 1):
        chosen = order[:size]
        part = np.ascontiguousarray(likely[:, chosen])
        shares = np.ones(1, np.float32) if size == 1 else _shares(part, weight, np.full(size, 1 / size), steps)
        logs = np.log(part @ shares)
        # Trigrams overlap, so a third of them counts as independent evidence.
        score = float(np.sum(logs if weight is None else logs * weight, dtype=np.float64)) / GRAM - size * np.log(n) / 2
        if score <= best_score:
            break
        best_score = score
        best = {int(c): float(s) for c, s in zip(chosen, shares, strict=True)}
    return best


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred, score (its share) and languages (all shares).

    Texts that are null or hold no letter get ``und`` and score 0, and so does
    every text if the model knows no language. A text too short for a trigram
    gets the most frequent language.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double, languages: map<string, double>>")
    def named(texts: pa.Array, letters: pa.Array) -> pa.Array:
        has_letter, out = letters.to_pylist(), []
        for _, high, data, offsets in slices(texts):
            grams = gram_buckets(data)
            for i in range(len(offsets) - 1):
                if not has_letter[high - len(offsets) + 1 + i] or not model.languages:
                    out.append((UNKNOWN, 0.0, []))
                    continue
                found = mixture(grams[offsets[i]:max(offsets[i], offsets[i + 1] - GRAM + 1)], model)
                top = max(found, key=lambda x: (found[x], -x))
                out.append((model.languages[top], min(1.0, found[top]), [(model.languages[x], s) for x, s in found.items()]))
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.float64()),
             pa.array([x[2] for x in out], pa.map_(pa.string(), pa.float64()))],
            names=["lang_pred", "score", "languages"])

    return named(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score and languages; input columns of these names give way."""
    found = docs.drop("lang_pred", "score", "languages").withColumn("__language", predict(F.col(text_col), model))
    return found.select("*", "__language.*").drop("__language")

"""Quality rules for documents, cheapest rejections first.

Every document gets its word, symbol and repetition counts and a base verdict.
What passes goes through a cascade of further rules. On a sample each rule's
running time and share of rejections are measured, and the rules are applied in
the order of rejections per second, so most bad documents leave at a cheap
rule; once a rule rejects, the ones after it are not evaluated. The order
changes the speed only, never the verdict.

All of it is built-in functions on one pass over the table, without a shuffle.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofsheet.llm.source_mix import split_words


def _tail(array: Column) -> Column:
    return F.slice(array, F.lit(2), F.size(array))


def _sorted_windows(words: Column, place: Column, n: Column) -> Column:
    """Hashes of all 3-word windows, sorted, with their places in the lowest bits."""
    def pair(array: Column) -> Column:
        return F.zip_with(array, _tail(array), lambda a, b: F.xxhash64(a, b))

    windows = F.slice(pair(pair(words)), F.lit(1), F.greatest(n - 2, F.lit(0)))
    return F.sort_array(F.transform(windows, lambda x, i: x.bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("long"))))


def _twin_places(marked: Column, place: Column) -> Column:
    """Places of the windows that have an equal one next to them, sorted."""
    high = F.bitwise_not(place)
    twin = F.filter(marked, lambda x, i: (x.bitwiseAND(high) == F.get(marked, i - 1).bitwiseAND(high))
                    | (x.bitwiseAND(high) == F.get(marked, i + 1).bitwiseAND(high)))
    return F.sort_array(F.transform(twin, lambda x: x.bitwiseAND(place)))


def _named_windows(words: Column, places: Column) -> Column:
    """The words of the windows at some places, sorted, each with its place."""
    return F.sort_array(F.transform(places, lambda i: F.struct(
        F.array_join(F.slice(words, i.cast("int") + 1, F.lit(3)), " ").alias("words"), i.alias("place"))))


def _equal_places(named: Column) -> Column:
    """Places of the windows whose words another one has too, sorted."""
    twin = F.filter(named, lambda x, i: (x["words"] == F.get(named, i - 1)["words"]) | (x["words"] == F.get(named, i + 1)["words"]))
    return F.sort_array(F.transform(twin, lambda x: x["place"]))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_lines (with a word), n_dup_lines (equal to an earlier one),
    n_repeat_words (in 3-word windows found twice or more) and base_failed
    (under 50 words, or more than half of them repeated).
    """
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed")
    rows = docs.drop(*names)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    rows = rows.withColumns({"__words": split_words(text), "__lines": lines})
    rows = rows.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long")})
    # A mask of as many low bits as the places of the text need.
    rows = rows.withColumn("__place", F.pow(F.lit(2), F.ceil(F.log2(F.col("n_words") + 1))).cast("long") - 1)
    rows = rows.withColumn("__marked", _sorted_windows(F.col("__words"), F.col("__place"), F.col("n_words")))
    rows = rows.withColumn("__twins", _twin_places(F.col("__marked"), F.col("__place")))
    # Different windows may share what is left of their hashes, so the words decide.
    rows = rows.withColumn("__named", _named_windows(F.col("__words"), F.col("__twins")))
    rows = rows.withColumn("__starts", _equal_places(F.col("__named")))
    # Each repeated window covers three words, or those up to the next one.
    gaps = F.zip_with("__starts", _tail(F.col("__starts")), lambda a, b: F.least(F.lit(3).cast("long"), b - a))
    rows = rows.withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).drop("__words", "__lines", "__marked", "__place", "__twins", "__named", "__starts")


def default_rules(text_col: str = "text") -> dict[str, Column]:
    """Conditions that reject a document, by name."""
    text, n = F.col(text_col), F.col("n_words")
    letters = lambda kind: F.length(F.regexp_replace(text, rf"\P{{{kind}}}+", ""))
    return {
        "symbols": F.col("n_symbols") > 0.1 * n,
        "duplicate_lines": F.col("n_dup_lines") > 0.3 * F.col("n_lines"),
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n),
        "shouting": letters("Lu") > 0.5 * F.col("word_chars"),
        "few_letters": letters("L") < 0.5 * F.col("word_chars"),
        "exclamations": F.regexp_count(text, F.lit("!")) > 0.5 * n,
    }


def order_rules(measured: DataFrame, rules: dict[str, Column], sample_rows: int = 1000) -> list[str]:
    """Rule names by rejections per second on some documents that pass the base."""
    sample = measured.limit(sample_rows).where(~F.col("base_failed")).persist()
    try:
        def run(found: Column) -> tuple[float, int]:
            began = time.perf_counter()
            hits = sample.agg(F.count_if(found)).first()[0]
            return time.perf_counter() - began, hits

        run(F.lit(True))  # fills the cache
        idle = run(F.lit(True))[0]
        value = {}
        for name, rule in rules.items():
            seconds, hits = run(rule)
            value[name] = (hits + 0.5) / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: (-value[name], name))


def apply_rules(docs: DataFrame, text_col: str = "text", rules: dict[str, Column] | None = None) -> DataFrame:
    """Add the counts of :func:`measure` and ``kept``.

    A document is kept if the base and every rule pass. A rule that gives null
    rejects nothing. Empty tables are fine, and all other columns stay, except
    those with the names of added ones.
    """
    rules = default_rules(text_col) if rules is None else rules
    measured = measure(docs.drop("kept"), text_col)
    kept = ~F.col("base_failed")
    for name in order_rules(measured, rules):
        kept = kept & ~F.coalesce(rules[name], F.lit(False))
    return measured.withColumn("kept", kept)

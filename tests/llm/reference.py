"""Plain Python versions of word splitting and small table helpers for the tests."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Documents made up for the tests: ties, repeats, blanks, nulls and clashing columns.
ODD_TEXTS = [None, "", " \n\t ", "a", "é", "x" * 3000, "one two", "one two", "a b a b a b a b", "über\x0bstraße\fund\rmehr  ",
             "The first line\nThe first line\n\nlast", "# * $ % & | < >", "nul\x00char 漢字 𝒳"]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def documents(spark, texts):
    """A documents table of the given texts, with ids that repeat and are null."""
    rows = [(None if i == 1 else i // 2 if i < 4 else i, t, None if i % 5 == 4 else "en", None if i % 4 == 3 else f"s{i % 3}", i)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")

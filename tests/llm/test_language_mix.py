"""Accuracy on texts that were not learned from, mixtures and odd texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from proofsheet.llm import jobs, language_mix
from tests.llm.reference import ODD_TEXTS, documents


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.identify_languages(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_mixture_shares(spark):
    # Made-up languages of different letters.
    first, second = "abra cadabra barca " * 40, "zynth moxy loqui tyx " * 40
    labelled = spark.createDataFrame([(first, "aa"), (second, "zz"), (None, "aa"), ("x", None)], "text string, lang string")
    model = language_mix.train(labelled)
    assert model.languages == ["aa", "zz"]
    texts = spark.createDataFrame([(1, first[:300]), (2, first[:600] + second[:200])], "id int, text string")
    one, two = language_mix.identify_languages(texts, model).orderBy("id").collect()
    assert (one.lang_pred, one.score) == ("aa", 1.0)
    assert two.lang_pred == "aa" and 0.65 < two.score < 0.85 and set(two.languages) == {"aa", "zz"}


def test_odd_texts(spark):
    docs = documents(spark, [*ODD_TEXTS, "123 ... 456", "the long text " * 20000])
    for labelled in (docs, docs.limit(0)):
        model = language_mix.train(labelled)
        rows = language_mix.identify_languages(docs, model).withColumn("letter", F.col("text").rlike(r"\p{L}")).collect()
        assert len(rows) == len(ODD_TEXTS) + 2
        assert all((r.lang_pred == "en") == bool(r.letter and model.languages) and 0 <= r.score <= 1 for r in rows)

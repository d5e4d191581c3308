"""The whole pipeline on a small folder."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = out.checkpoint()
        assert 0.5 * before < docs.count() <= before
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.count() > 0 and {"taken", "epoch", "text"} <= set(mixed.columns)


def test_short_texts_are_no_mixtures(spark):
    # Made-up texts in three languages, none of which has half of the documents.
    long = {"en": "the house of the old man stands near the river", "de": "das Haus des alten Mannes steht nahe am Fluss",
            "fi": "vanhan miehen talo on joen rannalla"}
    rows = [(text, lang) for lang, text in long.items()] + [("ok", "en"), ("ja", "de"), ("no", "fi"), ("42", "en"), ("", "de"), (None, "fi")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "text string, lang string"), "")
    assert {r.text for r in kept.collect()} == {*long.values(), "ok", "ja", "no"}

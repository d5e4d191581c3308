"""Held-out accuracy of the classifier, and the pull of sites on weak evidence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from proofsheet.llm import site_quality
from tests.llm.reference import ODD_TEXTS, documents


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    known = docs.join(labels.select("doc_id", F.col("quality").alias("good"), F.col("toxic").alias("bad")), "doc_id")
    weights = site_quality.train(known.where("doc_id % 4 != 0"), ("good", "bad"))
    rated = site_quality.classify(docs.select("doc_id", "text", "source", "lang"), weights, ("p", "q"), "source", "lang")
    rows = rated.join(known.where("doc_id % 4 = 0").select("doc_id", "good", "bad"), "doc_id").collect()
    assert sum((r.p >= 0.5) == r.good for r in rows) > 0.92 * len(rows)
    assert sum((r.q >= 0.5) == r.bad for r in rows) > 0.95 * len(rows)


def test_sites_shift_documents_without_evidence(spark):
    texts = [("fine words here", "a")] * 60 + [("awful words here", "b")] * 60 + [("unseen", "a"), ("unseen", "b"), ("unseen", None)]
    docs = spark.createDataFrame([(i, t, s, "x") for i, (t, s) in enumerate(texts)], "id int, text string, site string, part string")
    labelled = docs.where("text != 'unseen'").withColumn("good", F.col("text").startswith("fine").cast("int"))
    weights = site_quality.train(labelled, ["good"])
    rows = site_quality.classify(docs, weights, ["good"], "site", "part").where("id >= 120").orderBy("id").collect()
    assert rows[0].good > rows[2].good > rows[1].good


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    weights = site_quality.train(docs.withColumn("y", F.lit(1)).limit(0), ["y"])
    assert {r.y for r in site_quality.classify(docs, weights, ["y"], "source", "lang").collect()} == {0.5}
    assert site_quality.classify(docs.limit(0), weights, ["y"], "source", "lang").count() == 0


def test_labelled_sample_is_bounded_and_whole_rows(spark):
    known = spark.createDataFrame([(i % 900, i % 2, None if i % 10 == 0 else 1) for i in range(1800)], "doc_id int, good int, bad int")
    every = site_quality.choose_labelled(known, ["good", "bad"])
    assert every.count() == every.select("doc_id").distinct().count() == 810
    assert 100 < site_quality.choose_labelled(known, ["good", "bad"], max_docs=200).count() < 300

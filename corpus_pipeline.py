"""Training corpus from raw documents, in five stages.

Texts without a recognisable language go, one document of each group of near
copies stays, passages that still repeat across documents and passages of
benchmark items are cut, and the sources are mixed to their target weights.
Every stage reads all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofsheet.llm import decontamination, language_mix, near_duplicates, repeated_passages, source_mix
from proofsheet.llm.jobs import SOURCE_WEIGHTS
from proofsheet.session import scratch_path
from proofsheet.sources.tables import Tables

# A text in which no language explains this share is a jumble of several.
LEAST_LANGUAGE_SHARE = 0.5


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars counted anew where texts were cut."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null texts, texts without a letter, and mixtures without a main language.

    A text too short to be a mixture stays, whatever the score of its language.
    """
    model = language_mix.train(docs)
    named = docs.withColumn("__language", language_mix.predict(F.col("text"), model))
    clear = (F.size("__language.languages") == 1) | (F.col("__language.score") >= LEAST_LANGUAGE_SHARE)
    return named.where((F.col("__language.lang_pred") != language_mix.UNKNOWN) & clear).drop("__language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that also occur elsewhere."""
    return _same_columns(repeated_passages.remove_repeated_passages(docs), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that share ten words in a row with a benchmark item."""
    return _same_columns(decontamination.decontaminate(docs, Tables(spark, data_dir).read("benchmark")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row per repetition of a document in the mix."""
    return source_mix.repetitions(source_mix.mix_sources(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = Tables(spark, data_dir).read("documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

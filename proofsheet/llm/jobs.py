"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document, page or
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proofsheet.llm import (chat_format, decontamination, fill_in_middle, language_mix, near_duplicates, quality_rules, repeated_passages,
                             site_quality, source_mix, url_rules, vector_codes, vector_duplicates, web_archive)
from proofsheet.sources.tables import Tables

# Weights of the sources in their code point order, starting again after the last.
SOURCE_WEIGHTS = (5, 2, 1)

# Site policy: host, path, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of the quality rules per document."""
    docs = Tables(spark, data_dir).read("documents").select("doc_id", "text")
    return quality_rules.apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because 35 in a row occur elsewhere."""
    docs = Tables(spark, data_dir).read("documents").select("doc_id", "text")
    kept = F.array_join(source_mix.split_words(F.col("kept_text")), " ")
    cleaned = repeated_passages.cleaned_texts(docs).select("digest", "n_words", "n_removed", _sha256(kept).alias("kept_sha256"))
    rows = repeated_passages.join_by_text(docs, cleaned).drop("text")
    return rows.withColumn("kept_sha256", F.coalesce("kept_sha256", _sha256(F.lit(""))))


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, kept out of training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, learned from those not held out."""
    docs = Tables(spark, data_dir).read("documents")
    model = language_mix.train(docs.where(~is_held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return language_mix.identify_languages(rows, model).drop("text")


def mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with :data:`SOURCE_WEIGHTS` takes."""
    mixed = source_mix.mix_sources(Tables(spark, data_dir).read("documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which site rule decides each page's URL, and how."""
    pages = Tables(spark, data_dir).read("pages").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).drop("url")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in each document."""
    tables = Tables(spark, data_dir)
    docs = tables.read("documents").select("doc_id", "text")
    found = decontamination.decontaminate(docs, tables.read("benchmark"), cut=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a document is of good quality and that it is toxic, and whether to keep it.

    Sources stand for sites and their languages for sections.
    """
    tables = Tables(spark, data_dir)
    docs, labels = tables.read("documents"), ("quality", "toxic")
    known = site_quality.choose_labelled(tables.read("labels"), labels)
    weights = site_quality.train(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), labels)
    rated = site_quality.classify(docs.select("doc_id", "text", "source", "lang"), weights, labels, "source", "lang")
    return rated.select("doc_id", "quality", "toxic", ((F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)).alias("kept"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archive packages and list the records found in them.

    A payload that does not match its digest is an error.
    """
    pages = Tables(spark, data_dir).read("pages").select("page_id", "url", "html")
    packages = web_archive.write_packages(web_archive.mark_revisits(pages), web_archive.archive_folder(spark))
    page = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) AS long)")
    damaged = F.raise_error(F.concat(F.lit("payload does not match its digest: "), "record_id"))
    digest = F.when(F.col("digest_matches") == F.lit(False), damaged).otherwise(F.col("payload_digest"))
    return web_archive.read_records(packages, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations and summarise each from the formatted output."""
    return chat_format.read_back(chat_format.format_conversations(conversations, turns_alone=True))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id."""
    docs = Tables(spark, data_dir).read("documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(docs).select("doc_id", "class_id")


def link_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each vector to others of its label, its group, and whether it stands for the group."""
    linked = vector_duplicates.link_vectors(Tables(spark, data_dir).read("embeddings"))
    return linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut to fill in its middle, with digests of the result and of the text read back from it."""
    docs = Tables(spark, data_dir).read("documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    fim = F.col("fim")
    return fill_in_middle.fill_in_middle(docs).select(
        "doc_id", fim.units.alias("n"), fim.form.alias("form"), fim.prefix_units.alias("prefix_chars"), fim.middle_units.alias("middle_chars"),
        _sha256(fim.text).alias("output_sha256"), _sha256(fill_in_middle.restore(fim.text, fim.form)).alias("restored_sha256"))


def encode_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of each vector, with the error of its label and a digest of the codebooks."""
    coded, books = vector_codes.encode_vectors(Tables(spark, data_dir).read("embeddings"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = _sha256(F.lit(",".join(map(str, books.ravel()))))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", digest.alias("codebooks_sha256"))

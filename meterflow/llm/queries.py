"""Ready-to-run jobs over the tables `documents`, `labels`, `benchmark` and `pages`.

Each takes a SparkSession and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import collocations, decontamination, edit_fingerprints, importance, jaccard_join, language_id
from meterflow.llm import line_dedup, mixing, pseudonyms, simhash, toxicity, url_filter, warc
from meterflow.llm.texts import scratch_path, table

#: Whose pages may be used: (verdict, host, start of the path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _part(parts: int) -> Column:
    """Which of `parts` equal parts of the corpus a document is in, by its doc_id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)), F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", _part(4) == 2)
    model = language_id.train_language_model(docs.where("not held_out"))
    return language_id.identify_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Edit fingerprints of every document, of an edited text of it and their likeness."""
    return edit_fingerprints.fingerprint_with_edits(table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and its group of near duplicates."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def private_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document's text with pseudonyms for personal data, and how many there are.

    Without `key` the session's setting `meterflow.pseudonyms.key` is used. Where that is unset
    too, a new random key is drawn: values then stay linked within this result, not with others.
    """
    key = key or spark.conf.get("meterflow.pseudonyms.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymize(table(spark, folder, "documents").select("doc_id", "text"), key)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, large sources damped and small ones repeated, in shuffled order."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that an earlier one has already."""
    return line_dedup.delete_repeated_lines(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains, edits allowed for."""
    return decontamination.find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _part(5) == 0)
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(_part(5) != 0)
    model = toxicity.train_toxicity_model(docs.where("not held_out"), labels)
    return toxicity.score_toxicity(docs, model).drop("text")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records that the archives hold."""
    path = scratch_path(spark, "warc")
    return warc.read_pages(warc.write_pages(table(spark, folder, "pages"), path), path).drop("url", "html")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language."""
    return collocations.collocations(table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word shingles."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"))

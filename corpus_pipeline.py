"""Turn a folder of raw documents into a training corpus, stage by stage.

Every stage works on all rows that the one before it kept. Its result is written as
Parquet in the cluster's shared folder, so a failed run costs no more than its last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import decontamination, language_id, line_dedup, mixing, simhash
from meterflow.llm.texts import stored, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages of the corpus."""
    model = language_id.train_language_model(table(spark, folder, "documents"))
    return language_id.keep_identified(docs, model)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document has already."""
    return line_dedup.delete_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out sources to their target weights and shuffle the corpus."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", delete_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""The whole pipeline, stage by stage, on small rows made up for the test."""

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = "Which of the nine bridges was the last one to be closed before the flood of that spring?"


def prose(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("the river and a house under seven hills at night by water".split()) for _ in range(80))


def test_stages_keep_clean_documents_and_drop_the_others(spark, scratch):
    rows = [(i, prose(i), "en", f"s{i % 2}", 1) for i in range(20)]
    odd = [(30, None, None, None, None), (31, "", "en", "s0", 0), (32, "12 34 !!", "en", "s0", 8)]
    odd += [rows[4], (33, rows[5][1], "en", "s1", 1), (35, rows[6][1], "en", "s1", 1), (34, f"{prose(99)} {ITEM}", "en", "s0", 1), (None, prose(50), None, None, 1)]
    made = spark.createDataFrame(rows + odd, SCHEMA).withColumn("score", F.lit(7)).withColumn("copy_of", F.lit("mine"))
    made.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == made.columns
        assert stage(spark, made.limit(0), scratch).count() == 0
    # Copies lose their text as a repeated passage. Of all texts that are empty then, one stays.
    kept = Counter((r.doc_id, r.text == "") for r in docs.collect())
    assert kept == Counter([(i, i == 33) for i in [*range(20), 33, None]])
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r.doc_id for r in mixed.collect()} <= {doc for doc, _ in kept} and set(made.columns) < set(mixed.columns)

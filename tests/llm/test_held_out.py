"""Held-out rows never reach the models that score them."""

import zlib

from pyspark.sql import functions as F

from meterflow.llm import queries


def test_held_out_labels_change_no_toxicity_score(spark, small, scratch):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    scores = {r.doc_id: (r.held_out, r.score, r.predicted) for r in queries.document_toxicity(spark, scratch).collect()}
    assert all(held == (zlib.crc32(str(doc).encode()) % 5 == 0) for doc, (held, _, _) in scores.items())
    assert {held for held, _, _ in scores.values()} == {True, False}
    labels = spark.read.parquet(f"{small}/labels.parquet")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels.withColumn("toxic", F.when(held, 1).otherwise(F.col("toxic"))).write.mode("overwrite").parquet(f"{scratch}/labels.parquet")
    changed = {r.doc_id: (r.held_out, r.score, r.predicted) for r in queries.document_toxicity(spark, scratch).collect()}
    assert changed == scores

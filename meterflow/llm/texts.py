"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.workspace import shared_dir

#: The folders that `stored` made in this process, by the DataFrame that reads them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for one run under the cluster's shared folder."""
    return f"{shared_dir(spark)}/meterflow/llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, *used: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back: later steps start from the
    written rows, so a lost executor costs no more than reading them again.

    Spark drops the shuffle files of `df` when it is written; use the result in its place.
    `used` are results of `stored` that nothing needs any more once `df` is written: their
    folders are deleted. The caller of an operator may delete what its result reads.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    out = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[out] = path
    for step in used:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(step))
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return out


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column in one array, and the n + 1 offsets of its rows.

    A null counts as an empty text. Nothing is copied unless the column has nulls.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def sampled_rows(df: DataFrame, chars: int, by: str) -> DataFrame:
    """Of each value of `by`, rows that hold about `chars` characters of `text` in all.

    Rows are kept or left out by a hash of their text, so the same input gives the same
    sample. Every value that has any text keeps at least the text with the least hash, and a
    text longer than `chars` is cut there, so no value is lost to a few long texts. Meant for
    fitting models: the result's size does not grow with `df`.
    """
    draw = F.pmod(F.xxhash64(F.col("text"), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    held = F.least(F.length("text"), F.lit(chars))
    sizes = df.where("text != ''").groupBy(by).agg(F.sum(held), F.min(draw)).collect()
    if not sizes:
        return df.limit(0)
    share = F.lit(-1.0)
    for value, total, least in sizes:
        share = F.when(F.col(by) == F.lit(value), F.lit(max(chars / total, least))).otherwise(share)
    return df.where(draw <= share).withColumn("text", F.substring("text", 1, chars))

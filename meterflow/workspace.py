"""Where jobs put their outputs when the caller names no folder.

On a cluster every executor must reach the output, so the default is a folder
under the shared checkpoint directory the cluster names in
``spark.checkpoint.dir``; it is never a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that one task may keep in memory for work that goes over them many times.
PART_ROWS = 250_000
#: Parts that the rows of one part of a table as read from its files are dealt out to.
PARTS_PER_READ = 4
#: The folders that `materialize` made in this process, by the DataFrame that reads them.
_STEPS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir to a folder every executor "
            "can reach, or pass explicit output paths."
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def spread(df: DataFrame) -> DataFrame:
    """The rows in as many parts as the session's shuffles have, for work that goes over
    them many times, however few files they came from.

    Tables read in many parts get more of them, so that no part grows with the table.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, PARTS_PER_READ * df.rdd.getNumPartitions()))


def in_small_parts(df: DataFrame, rows: int, most: int = PART_ROWS) -> DataFrame:
    """`df`, which has `rows` rows, in enough parts that each holds about `most` rows or fewer.

    Files are read in parts of equal compressed size, which may hold many millions of rows.
    """
    parts = -(-rows // most)
    return df.repartition(parts) if parts > df.rdd.getNumPartitions() else df


def computed_once(df: DataFrame) -> DataFrame:
    """`df` with its columns computed before any filter that is put on it.

    Spark moves a filter below derived columns and then computes them anew in every condition
    that names them. It doesn't move one below the unpacking of a struct.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet into the shared folder and return the rows read back.

    Every later use reads only the columns it needs instead of recomputing the
    lineage, and a lost executor costs only re-reading.
    """
    path = f"{shared_dir(df.sparkSession)}/meterflow/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _STEPS[out] = path
    return out


def discard(*steps: DataFrame) -> None:
    """Delete the rows that `materialize` wrote for these DataFrames, once nothing reads them any more."""
    for step in steps:
        spark = step.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_STEPS.pop(step))
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable output folder for `job`, distinct per input folder `source`."""
    parts = [shared_dir(spark), "meterflow", job]
    if source is not None:
        tag = re.sub(r"[^A-Za-z0-9._-]+", "_", source.rstrip("/").split("/")[-1])
        digest = hashlib.sha1(source.encode()).hexdigest()[:8]
        parts.append(f"{tag}-{digest}")
    return "/".join(parts)

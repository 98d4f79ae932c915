"""Few large files in place of many small ones, for a store that a stream writes.

A stream adds files to a store with every batch and keeps a log of its own, which says what its
readers see. So compaction leaves the stream's files and its log alone. It writes the rows of
crowded dates again, into a folder of the store that plain readers skip, together with the list
of the files they replace. Spark marks the folder as complete when all rows are written; only
from then on does `read_store` take them in place of the listed files. A job that stops earlier
changes nothing, and the stream may go on loading at any time, even meanwhile.

Replaced files stay where they are, since running queries may still read them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from functools import reduce
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.store import COMPACTIONS, DATE_COLUMN, place_date_column

TARGET_ROWS = 1_000_000


def _steps(spark: SparkSession, path: str) -> list[str]:
    """The folders of the compactions that are complete."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{COMPACTIONS}/*/rows/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(status.getPath().getParent().getParent().toString() for status in found or [])


def _name(file: str) -> str:
    """A file's date folder and name, which stay the same if the store is moved."""
    return "/".join(unquote(file).split("/")[-2:])


def live_files(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files that hold the store's rows, by the folder that their date folders are in."""
    steps = _steps(spark, path)
    replaced = {r.file for step in steps for r in spark.read.parquet(f"{step}/replaced").collect()}
    found = {}
    for root in [path, *(f"{step}/rows" for step in steps)]:
        files = [f for f in spark.read.parquet(root).inputFiles() if _name(f) not in replaced]
        if files:
            found[root] = files
    return found


def read_files(spark: SparkSession, path: str, files: dict[str, list[str]], *extra: F.Column) -> DataFrame:
    """The rows of some files of the store, with `extra` columns that may use `_metadata`."""
    schema = spark.read.parquet(path).schema
    parts = [spark.read.schema(schema).option("basePath", root).parquet(*some).select("*", *extra) for root, some in files.items()]
    rows = reduce(DataFrame.unionByName, parts) if parts else spark.read.parquet(path).limit(0)
    return place_date_column(rows.withColumn(DATE_COLUMN, F.col(DATE_COLUMN).cast("date")))


def _per_date(files: dict[str, list[str]]) -> Counter[dt.date]:
    folders = (_name(f).split("/")[0] for some in files.values() for f in some)
    return Counter(dt.date.fromisoformat(folder.split("=")[1]) for folder in folders)


def compact_store(spark: SparkSession, path: str, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Rewrite the dates that have more files than their rows need, `target_rows` to a file.

    Returns a row for each date of the store: pickup_date, trip_count, files_before, files_after.
    Rows are neither changed nor removed, and repeats stay. Run one compaction of a store at a time.
    """
    before = live_files(spark, path)
    counts = {r[0]: r[1] for r in read_files(spark, path, before).groupBy(DATE_COLUMN).count().collect()}
    files = _per_date(before)
    crowded = {day: ceil(n / target_rows) for day, n in counts.items() if files[day] > ceil(n / target_rows)}
    if crowded:
        old = {root: [f for f in some if dt.date.fromisoformat(_name(f).split("/")[0].split("=")[1]) in crowded] for root, some in before.items()}
        step = f"{path}/{COMPACTIONS}/{uuid.uuid4().hex}"
        names = [(_name(f),) for some in old.values() for f in some]
        spark.createDataFrame(names, "file string").coalesce(1).write.parquet(f"{step}/replaced")
        # Rows are dealt by where they stand, so that a task that runs twice deals them alike.
        place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_place")
        rows = read_files(spark, path, {root: some for root, some in old.items() if some}, place)
        parts = spark.createDataFrame(list(crowded.items()), f"{DATE_COLUMN} date, _parts int")
        (
            rows.join(parts, DATE_COLUMN)
            .repartition(DATE_COLUMN, F.pmod("_place", "_parts"))
            .drop("_place", "_parts")
            .write.option("compression", "snappy")
            .option("maxRecordsPerFile", target_rows)
            .partitionBy(DATE_COLUMN)
            .parquet(f"{step}/rows")
        )
    after = _per_date(live_files(spark, path))
    report = [(day, n, files[day], after[day]) for day, n in sorted(counts.items())]
    return spark.createDataFrame(report, f"{DATE_COLUMN} date, trip_count bigint, files_before bigint, files_after bigint")

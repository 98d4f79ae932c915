"""Saved report results: small ordered tables kept as CSV folders with a header."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Timestamps are written with microseconds so a round trip keeps them exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_result_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace the CSV folder at `path` with `df` and a header line.

    Report results are bounded aggregates, so by default they are written as one
    file in their sort order; pass ``single_file=False`` for large tables.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_result_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every part file of a saved result, typed by `schema`.

    Raises FileNotFoundError when the result was never saved. Row order is not
    kept across part files; sort the result again if order matters.
    """
    try:
        return (
            spark.read.option("header", "true")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path)
        )
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND" or "Path does not exist" in str(err):
            raise FileNotFoundError(f"Saved result not found: {path}") from err
        raise

"""Run the end-to-end trip job: ``python -m meterflow``, or ``spark-submit --py-files
meterflow.zip meterflow/__main__.py`` on a cluster.

With no arguments it reads ``data/raw/trips.parquet`` (or ``data/raw/trips.csv``
when the Parquet file is absent) and writes everything under ``data/processed``.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from meterflow.config import Bands, CleaningRules, JobSettings
from meterflow.plans.jobs import chart_datasets, trip_etl_job
from meterflow.sources.results import write_result_csv


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="meterflow", description=__doc__)
    p.add_argument("--trips-parquet", default="data/raw/trips.parquet")
    p.add_argument("--trips-csv", default="data/raw/trips.csv")
    p.add_argument("--payment-types", default=None, help="Parquet table of payment codes; built-in labels if absent")
    p.add_argument("--out", default="data/processed")
    p.add_argument("--max-distance", type=float, default=100.0)
    p.add_argument("--max-amount", type=float, default=500.0)
    p.add_argument("--max-passengers", type=float, default=9.0)
    p.add_argument("--busiest-days", type=int, default=10)
    p.add_argument("--no-models", action="store_true", help="skip segmentation and the fare model")
    p.add_argument("--charts", action="store_true", help="save the chart datasets of an earlier run's reports and stop")
    return p.parse_args(argv)


def run(spark: SparkSession, argv: list[str] | None = None) -> int:
    """Run the job in an existing session; returns the number of stored trips, or of the
    rows of the chart datasets."""
    args = parse_args(argv)
    if spark.sparkContext.getCheckpointDir() is None and spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.sparkContext.setCheckpointDir(f"{args.out.rstrip('/')}/_checkpoints")
    if args.charts:
        charts = chart_datasets(spark, args.out)
        write_result_csv(charts, f"{args.out.rstrip('/')}/results_charts")
        return charts.count()
    settings = JobSettings(
        rules=CleaningRules(
            distance=(0.0, args.max_distance), amount=(0.0, args.max_amount), passengers=(0.0, args.max_passengers)
        ),
        bands=Bands(),
        busiest_days=args.busiest_days,
    )
    stored = trip_etl_job(spark, args.trips_parquet, args.trips_csv, args.out, args.payment_types, settings,
                          with_models=not args.no_models)
    count = stored.count()
    logging.getLogger("meterflow").info("stored %d enriched trips under %s", count, args.out)
    return count


def main(argv: list[str] | None = None) -> None:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("meterflow-trip-etl").getOrCreate()
    try:
        run(spark, argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

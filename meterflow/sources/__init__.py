"""Readers and writers: Parquet and CSV trip sources, the landed text feed, the
date-partitioned trip store and saved report results."""

from meterflow.sources.tables import (
    payment_dimension,
    read_table,
    scan_auto_source,
    scan_csv,
    scan_parquet,
)
from meterflow.sources.feed import FEED_TEXT_SCHEMA, read_landed_csv, scan_csv_feed
from meterflow.sources.store import (
    append_to_store,
    read_store,
    scan_date_range,
    write_partitioned_by_date,
)
from meterflow.sources.results import read_result_csv, write_result_csv

__all__ = [
    "payment_dimension",
    "read_table",
    "scan_auto_source",
    "scan_csv",
    "scan_parquet",
    "FEED_TEXT_SCHEMA",
    "read_landed_csv",
    "scan_csv_feed",
    "append_to_store",
    "read_store",
    "scan_date_range",
    "write_partitioned_by_date",
    "read_result_csv",
    "write_result_csv",
]

"""Access to the raw input tables.

Each raw table is one Parquet dataset named after the table inside a base
folder, e.g. ``<base>/obs_lines.parquet``.  Readers select only the columns a
job needs so that the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "station_catalog", "obs_lines", "archive_listing", "route_requests",
    "person_records", "number_lists", "example_lines",
)

def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))

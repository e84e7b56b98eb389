"""Helpers shared by the jobs: inputs, written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routecast.session import ensure_utc, new_output_dir
from routecast.sources.tables import read_table


def inputs(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Raw tables ``names`` from ``base_dir``, with the session pinned to UTC."""
    ensure_utc(spark)
    return [read_table(spark, base_dir, name) for name in names]


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back.

    Without ``path`` the table goes to a new folder under the shared folder.
    """
    spark = df.sparkSession
    target = path or new_output_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def by_partition_files(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` rebalanced on its table partition columns before a partitioned write.

    Without it every task writes one file per partition value it holds, many
    small files; with it adaptive execution gathers each value's rows and
    splits a large value (a year of a busy archive) into files of about the
    advisory partition size.
    """
    return df.hint("rebalance", *partition_by)

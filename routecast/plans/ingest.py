"""Batch ingest of archive lines into the observation table.

Valid lines become typed observations in a table partitioned by year;
invalid lines go to a quarantine table with the first reason they fail.
Repeated deliveries count once.  Both tables are written with dynamic
partition overwrite through Spark's commit protocol, so a run that stops
half-way leaves nothing visible and a re-run replaces, never duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routecast.plans.common import by_partition_files, inputs
from routecast.plans.sql_parts import READINGS, with_parts
from routecast.session import new_output_dir
from routecast.sources.observations import observation_quarantine, observation_rows

INGEST_COLUMNS = ["file_path", "line_no", "usaf", "wban", "year", "obs_ts", "temperature",
                  "temperature_missing", "dew_point", "pressure", "ingested_at"]


def observation_ingest(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the observation and quarantine tables; return the observation table."""
    spark = lines.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (by_partition_files(observation_rows(lines).select(*INGEST_COLUMNS), ["year"])
         .write.mode("overwrite").partitionBy("year").parquet(table_path))
        observation_quarantine(lines).write.mode("overwrite").parquet(quarantine_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.parquet(table_path).select(*INGEST_COLUMNS)


def run_observation_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    table = new_output_dir(spark, "observations")
    return observation_ingest(lines, table, table + "-quarantine")


OBSERVATION_INGEST_SQL = with_parts(READINGS) + """,
first_in AS (SELECT DISTINCT file_path, line_no, ingested_at FROM obs_lines)
SELECT r.file_path, r.line_no, r.usaf, r.wban, r.year, r.obs_ts,
       CASE WHEN substr(r.line, 88, 5) <> '+9999' THEN CAST(substr(r.line, 88, 5) AS INTEGER) / 10 END AS temperature,
       substr(r.line, 88, 5) = '+9999' AS temperature_missing,
       CASE WHEN substr(r.line, 94, 5) <> '+9999' THEN TRY_CAST(substr(r.line, 94, 5) AS DOUBLE) / 10 END AS dew_point,
       CASE WHEN substr(r.line, 100, 5) <> '99999' THEN TRY_CAST(substr(r.line, 100, 5) AS DOUBLE) / 10 END AS pressure,
       f.ingested_at
FROM rd_all r JOIN first_in f ON f.file_path = r.file_path AND f.line_no = r.line_no
WHERE r.long_enough AND r.obs_ts IS NOT NULL AND r.temperature_ok"""

"""Running average age over arriving people records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.sources.people import json_scan
from routecast.streaming.common import read_stream, run_until_idle

RECORD_SCHEMA = "record_id bigint, body string"


def people_stream_average(spark: SparkSession, source_path: str, output_path: str,
                          checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Average of integer ages over distinct records, kept up to date as records arrive.

    Repeated deliveries are dropped by the streaming deduplication on
    ``record_id`` inside the scan (state kept in the checkpoint); the sums are a streaming
    aggregate whose complete result is rewritten after every batch.
    """
    records = read_stream(spark, source_path, RECORD_SCHEMA, max_files_per_trigger)
    people = json_scan(records)
    running = people.agg(F.sum("age").alias("age_sum"), F.count("age").alias("n"))

    def write(batch: DataFrame, _epoch: int) -> None:
        (batch.select((F.col("age_sum") / F.col("n")).cast("double").alias("avg_age"), "n")
         .write.mode("overwrite").parquet(output_path))

    query = (running.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    run_until_idle(query)
    return spark.read.parquet(output_path)

"""The usual range of temperatures, from small stored summaries of each station and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.plans.common import inputs, write_table
from routecast.sources.observations import observation_rows

#: Size of a sketch; its ranks are off by well under one percent.
SKETCH_SIZE = 800
SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def monthly_sketches(observations: DataFrame) -> DataFrame:
    """One quantile sketch of bounded size per station, year and month.

    ``observations``: usaf, wban, obs_ts, temperature.  Sketches are built where the
    readings lie and merged afterwards, so a busy station shuffles no readings.
    """
    return (observations.where("temperature is not null")
            .groupBy("usaf", "wban", F.year("obs_ts").alias("year"), F.month("obs_ts").alias("month"))
            .agg(F.count("*").alias("n_readings"), F.expr(f"kll_sketch_agg_double(temperature, {SKETCH_SIZE})").alias("sketch")))


def temperature_quantiles(sketches: DataFrame, period: tuple[str, ...] = ("month",)) -> DataFrame:
    """Quantiles of each station and ``period`` (columns of ``sketches``), by merging its sketches."""
    merged = F.expr("reduce(slice(__all, 2, size(__all)), __all[0], (a, b) -> kll_sketch_merge_double(a, b))")
    return (sketches.groupBy("usaf", "wban", *period)
            .agg(F.countDistinct("year").cast("int").alias("n_years"), F.sum("n_readings").alias("n_readings"), F.collect_list("sketch").alias("__all"))
            .withColumn("__merged", merged)
            .select("usaf", "wban", *period, "n_years", "n_readings",
                    *[F.expr(f"kll_sketch_get_quantile_double(__merged, {share}D)").alias(name) for name, share in SHARES.items()]))


def run_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles by calendar month for all stations in the archive lines."""
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return temperature_quantiles(write_table(monthly_sketches(observation_rows(lines)), "monthly_sketches"))

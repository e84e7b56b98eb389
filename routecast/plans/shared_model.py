"""One temperature model for the whole archive, for places without a station.

The model knows a reading by latitude, longitude and time alone: how warm a latitude
is, how far its seasons swing, and how the day warms it by local solar time.  These
are a few dozen terms of a linear regression, so that one pass over the readings
fits it, however many there are.  Whole stations are held out to see how well it
does where it has never been.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.functions.features import is_plausible
from routecast.plans.common import inputs, write_table
from routecast.plans.forecast import waypoints_with_eta
from routecast.plans.sql_parts import READINGS, decimal_sql, with_parts
from routecast.session import new_output_dir
from routecast.sources.archive import path_parts
from routecast.sources.observations import observation_measures, observation_timestamps

SEED = 1234
#: Stations held out, in percent.
HELD_OUT_PERCENT = 20
#: Keeps terms that few latitudes determine from growing without need.
RIDGE = 0.01


def is_held_out(usaf: Column, wban: Column) -> Column:
    """Whether a station is kept from training, by a hash of its ids."""
    digest = F.md5(F.concat(F.lit(f"{SEED}:"), usaf, F.lit("-"), wban))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100 >= 100 - HELD_OUT_PERCENT


def _terms(latitude: Column, longitude: Column, at: Column) -> list[Column]:
    """The model's terms: powers of sin(latitude), alone and times the waves of year and solar day."""
    height = F.sin(F.radians(latitude))
    powers = [F.pow(height, F.lit(n)) for n in range(1, 5)]
    year = F.lit(2 * math.pi / 365.25) * F.dayofyear(at)
    day = F.lit(2 * math.pi) * (F.pmod(F.unix_seconds(at), F.lit(86_400)) / 86_400 + longitude / 360)
    seasons = [wave * by for wave in (F.cos(year), F.sin(year)) for by in (F.lit(1.0), height, powers[2])]
    hours = [wave * by for wave in (F.cos(day), F.sin(day)) for by in (F.lit(1.0), powers[1])]
    return [*powers, *seasons, *hours]


def with_terms(places: DataFrame) -> DataFrame:
    """``places`` (latitude, longitude, at) with the model's terms as the vector ``terms``."""
    terms = _terms(F.col("latitude"), F.col("longitude"), F.col("at"))
    names = [f"__term_{i}" for i in range(len(terms))]
    wide = places.select("*", *[term.alias(name) for name, term in zip(names, terms)])
    return VectorAssembler(inputCols=names, outputCol="terms").transform(wide).drop(*names)


def located_readings(lines: DataFrame) -> DataFrame:
    """Plausible readings with a position: usaf, wban, latitude, longitude, at, temperature."""
    parts = path_parts(F.col("file_path"))
    measures = observation_measures(lines).where(is_plausible(F.col("air_temperature")))
    at = observation_timestamps(lines).withColumnRenamed("obs_ts", "at")
    return (measures.where("latitude is not null and longitude is not null").join(at, ["file_path", "line_no"])
            .select(parts["usaf"].alias("usaf"), parts["wban"].alias("wban"), "latitude", "longitude", "at",
                    F.col("air_temperature").alias("temperature"))
            .where("usaf is not null"))


def fit_shared_model(training: DataFrame, model_path: str) -> LinearRegressionModel | None:
    """Fit the model to ``training`` and save it; None if there are no readings."""
    if training.isEmpty():
        return None
    model = LinearRegression(featuresCol="terms", labelCol="temperature", predictionCol="estimate", regParam=RIDGE,
                             solver="normal").fit(with_terms(training))
    model.write().overwrite().save(model_path)
    return LinearRegressionModel.load(model_path)


def shared_temperature_model(lines: DataFrame, requests: DataFrame, model_path: str, estimates_path: str) -> DataFrame:
    """Fit the model, estimate every waypoint, and judge it on stations it has never seen.

    The model is saved in ``model_path``.  ``estimates_path`` gets one row for each
    waypoint with a position: its forward ETA and estimate (null without a model).
    Returns the mean absolute error of each held-out station beside that of the mean
    training temperature.
    """
    rows = write_table(located_readings(lines), "located_readings")
    held_out = is_held_out(F.col("usaf"), F.col("wban"))
    training, unseen = rows.where(~held_out), rows.where(held_out)
    model = fit_shared_model(training, model_path)
    estimate = lambda places: (model.transform(with_terms(places)).drop("terms") if model is not None
                               else places.withColumn("estimate", F.lit(None).cast("double")))
    waypoints = (waypoints_with_eta(requests).where("lat is not null and lng is not null")
                 .select("request_id", "idx", F.col("lat").alias("latitude"), F.col("lng").alias("longitude"), F.col("eta").alias("at")))
    write_table(estimate(waypoints).withColumnRenamed("at", "eta"), "waypoint_estimates", path=estimates_path)
    baseline = training.agg(F.avg("temperature")).first()[0]
    error = lambda guess: F.avg(F.abs(guess - F.col("temperature")))
    return (estimate(unseen).groupBy("usaf", "wban")
            .agg(F.count("*").alias("n_readings"), error(F.col("estimate")).alias("mean_abs_error"),
                 error(F.lit(baseline).cast("double")).alias("baseline_error")))


def run_shared_temperature_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model over all archive lines, and estimates for all valid requests."""
    lines, requests = inputs(spark, base_dir, "obs_lines", "route_requests")
    return shared_temperature_model(lines, requests, new_output_dir(spark, "shared_model"), new_output_dir(spark, "waypoint_estimates"))


# Held-out stations with the error of the mean training temperature, which needs no model.
HELD_OUT_BASELINE_SQL = with_parts(READINGS) + f""",
located AS (
  SELECT r.usaf, r.wban, r.t10 / 10 AS t,
         CAST('0x' || substr(md5('1234:' || r.usaf || '-' || r.wban), 1, 8) AS BIGINT) % 100 >= 80 AS held_out
  FROM rd r JOIN obs_distinct o ON o.file_path = r.file_path AND o.line_no = r.line_no
  WHERE abs(trunc(r.t10 / 10)) < 50 AND r.usaf IS NOT NULL
    AND {decimal_sql('substr(o.line, 29, 6)')} IS NOT NULL AND {decimal_sql('substr(o.line, 35, 7)')} IS NOT NULL
)
SELECT usaf, wban, count(*) AS n_readings, avg(abs(t - (SELECT avg(t) FROM located WHERE NOT held_out))) AS baseline_error
FROM located WHERE held_out GROUP BY ALL"""

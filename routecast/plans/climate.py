"""What temperatures are usual: by station and month, and for a trip's time of year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routecast.operators.asof import nearest_observation
from routecast.plans.common import inputs
from routecast.plans.forecast import RouteInputs, matched_waypoints
from routecast.plans.sql_parts import NEAREST_STATION, READINGS, REQUESTS, STATIONS, WAYPOINTS, with_parts
from routecast.sources.observations import observation_rows, readings


def station_monthly_climate(observations: DataFrame) -> DataFrame:
    """Monthly temperatures of every station beside its normal for that calendar month.

    ``observations``: usaf, wban, obs_ts, temperature.  Days count equally, however
    many readings they have, and so do the months that make up a normal.  A busy
    station's readings are summed by day before they are shuffled.
    """
    days = (observations.where("temperature is not null").groupBy("usaf", "wban", F.to_date("obs_ts").alias("day"))
            .agg(F.avg("temperature").alias("mean"), F.min("temperature").alias("low"), F.max("temperature").alias("high")))
    months = (days.groupBy("usaf", "wban", F.trunc("day", "month").alias("month"))
              .agg(F.count("*").cast("int").alias("n_days"), F.avg("mean").alias("mean_temperature"),
                   F.min("low").alias("min_temperature"), F.max("high").alias("max_temperature")))
    same_month = Window.partitionBy("usaf", "wban", F.month("month"))
    return (months.withColumn("normal_temperature", F.avg("mean_temperature").over(same_month))
            .withColumn("n_years", F.count("*").over(same_month).cast("int")))


def run_station_monthly_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months of all stations in the archive lines."""
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return station_monthly_climate(observation_rows(lines))


def route_seasonal_outlook(src: RouteInputs) -> DataFrame:
    """The temperature to expect at each waypoint, from the same time of earlier years.

    Each look-back year before that of ``as_of`` gives the reading nearest to the
    ETA moved back by whole calendar years, from the waypoint's station of that
    year.  Means and extremes are taken of tenths and then cut to whole degrees.
    """
    frames = matched_waypoints(src)
    waypoints = frames["waypoints"].select("request_id", "idx", "as_of", "eta")
    back = (F.year("as_of") - F.col("year")).alias("back")
    targets = (frames["matches"].join(waypoints, ["request_id", "idx"]).select("request_id", "idx", "usaf", "wban", "year", "eta", back)
               .where("back > 0").withColumn("eta", F.expr("eta - make_ym_interval(back, 0)")))
    # Every year is searched on its own, under a number made of the waypoint's and the year.
    own = targets.withColumn("idx", F.col("idx").cast("long") * 10_000 + F.col("year"))
    values = nearest_observation(own, readings(src.lines, distinct=False)).select(
        "request_id", F.expr("idx div 10000").cast("int").alias("idx"), F.col("temperature_tenths").cast("long").alias("t"))
    years = values.groupBy("request_id", "idx").agg(
        F.count("*").cast("int").alias("n_years"), F.expr("sum(t) div (10 * count(*))").cast("int").alias("temperature"),
        F.expr("min(t) div 10").cast("int").alias("lowest"), F.expr("max(t) div 10").cast("int").alias("highest"))
    return waypoints.drop("as_of").join(years, ["request_id", "idx"], "left").select(
        "request_id", "idx", "eta", F.coalesce("n_years", F.lit(0)).alias("n_years"), "temperature", "lowest", "highest")


def run_route_seasonal_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlook for all valid requests."""
    return route_seasonal_outlook(RouteInputs.load(spark, base_dir))


# Day means first, then months, then the calendar month over all years.
STATION_MONTHLY_CLIMATE_SQL = with_parts(READINGS) + """,
cl_day AS (
  SELECT usaf, wban, CAST(timezone('UTC', obs_ts) AS DATE) AS day, avg(t10 / 10) AS mean, min(t10 / 10) AS low, max(t10 / 10) AS high
  FROM rd WHERE t10 <> 9999 GROUP BY ALL
),
cl_month AS (
  SELECT usaf, wban, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_days, avg(mean) AS mean_temperature,
         min(low) AS min_temperature, max(high) AS max_temperature
  FROM cl_day GROUP BY ALL
)
SELECT m.*, (SELECT avg(o.mean_temperature) FROM cl_month o WHERE o.usaf IS NOT DISTINCT FROM m.usaf
             AND o.wban IS NOT DISTINCT FROM m.wban AND month(o.month) = month(m.month)) AS normal_temperature,
       (SELECT count(*) FROM cl_month o WHERE o.usaf IS NOT DISTINCT FROM m.usaf
        AND o.wban IS NOT DISTINCT FROM m.wban AND month(o.month) = month(m.month)) AS n_years
FROM cl_month m"""

# Every reading of each earlier year's station against the moved ETA.
ROUTE_SEASONAL_OUTLOOK_SQL = with_parts(REQUESTS, WAYPOINTS, STATIONS, NEAREST_STATION, READINGS) + """,
so_target AS (
  SELECT n.*, timezone('UTC', timezone('UTC', w.eta_fwd) - to_years(CAST(year(timezone('UTC', w.as_of)) - n.year AS INTEGER))) AS target
  FROM ns n JOIN wp w ON w.request_id = n.request_id AND w.idx = n.idx
  WHERE n.year < year(timezone('UTC', w.as_of))
),
so_value AS (
  SELECT request_id, idx, t10 FROM (
    SELECT t.request_id, t.idx, r.t10, row_number() OVER (
      PARTITION BY t.request_id, t.idx, t.year
      ORDER BY abs(epoch_us(r.obs_ts) - epoch_us(t.target)) // 3600000000, r.line_no) AS rn
    FROM so_target t JOIN rd r ON r.usaf = t.usaf AND r.wban = t.wban AND r.year = t.year WHERE r.t10 <> 9999) WHERE rn = 1
),
so_sum AS (SELECT request_id, idx, count(*) AS n, sum(t10) AS s, min(t10) AS lo, max(t10) AS hi FROM so_value GROUP BY ALL)
SELECT w.request_id, w.idx, w.eta_fwd AS eta, CAST(coalesce(v.n, 0) AS INTEGER) AS n_years,
       CAST(trunc(CAST(v.s AS DOUBLE) / (10 * v.n)) AS INTEGER) AS temperature,
       CAST(trunc(v.lo / 10) AS INTEGER) AS lowest, CAST(trunc(v.hi / 10) AS INTEGER) AS highest
FROM wp w LEFT JOIN so_sum v ON v.request_id = w.request_id AND v.idx = w.idx"""

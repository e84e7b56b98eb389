"""Audits of the inputs and of the forecast.

They explain gaps in the answers: duplicated catalogue lines, archives no
station points to, stations with no archive, per station-year coverage and
arrival lag of archive lines, and waypoints left without weather.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routecast.functions.geometry import convex_hull, diameter
from routecast.plans.common import inputs
from routecast.plans.forecast import RouteInputs, forecast_frames
from routecast.plans.sql_parts import (
    NEAREST_STATION, READINGS, REQUESTS, STATIONS, WAYPOINTS, nearest_observation_sql, with_parts)
from routecast.sources.archive import archive_manifest, distinct_lines, path_parts
from routecast.sources.catalog import station_cleanse
from routecast.sources.observations import _line_checks
from routecast.sources.requests import parse_bodies

STATION = ["usaf", "wban"]
SY = ["usaf", "wban", "year"]

# ------------------------------------------------------------- catalogue


def _hull_part(pdf: pd.DataFrame) -> pd.DataFrame:
    hull = convex_hull(pdf[["lat", "lng"]].to_numpy())
    return pd.DataFrame({"usaf": pdf["usaf"].iloc[0], "wban": pdf["wban"].iloc[0],
                         "lat": hull[:, 0] if len(hull) else [], "lng": hull[:, 1] if len(hull) else []})


def _hull_diameter(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"usaf": [pdf["usaf"].iloc[0]], "wban": [pdf["wban"].iloc[0]],
                         "max_shift_deg": [diameter(pdf[["lat", "lng"]].to_numpy())]})


def max_shift(stations: DataFrame, part_rows: int = 1000) -> DataFrame:
    """Greatest distance between two located lines of each station.

    The diameter of a point set is attained on its convex hull, and the hull
    of a union is the hull of the parts' hulls.  Lines are spread over parts
    of about ``part_rows`` positions per station, each part reduced to its hull, and only the
    hull vertices meet in the final per-station task, so no task ever holds
    all lines of a busy station.
    """
    pts = (stations.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
           .select(*STATION, "lat", "lng").distinct())
    parts = pts.groupBy(*STATION).agg(F.ceil(F.count(F.lit(1)) / F.lit(part_rows)).alias("parts"))
    pts = pts.join(parts, STATION).withColumn("salt", F.pmod(F.xxhash64("lat", "lng"), F.col("parts"))).drop("parts")
    schema = "usaf string, wban string, lat double, lng double"
    hulls = pts.groupBy(*STATION, "salt").applyInPandas(_hull_part, schema)
    return hulls.groupBy(*STATION).applyInPandas(
        _hull_diameter, "usaf string, wban string, max_shift_deg double")


def catalog_duplicate_stations(catalog: DataFrame) -> DataFrame:
    """Stations on two or more catalogue lines, with the spread of their positions."""
    stations = station_cleanse(catalog)
    counts = (stations.groupBy(*STATION)
              .agg(F.count(F.lit(1)).alias("n_lines"), F.min("catalog_line").alias("first_line"),
                   F.max("catalog_line").alias("last_line"),
                   F.count(F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), 1))
                   .alias("n_located"))
              .where(F.col("n_lines") >= 2))
    dup_lines = stations.join(counts.where(F.col("n_located") >= 2).select(*STATION), STATION, "left_semi")
    shifts = max_shift(dup_lines)
    return (counts.join(shifts, STATION, "left")
            .select(*STATION, "n_lines", "first_line", "last_line",
                    F.when(F.col("n_located") >= 2, F.coalesce("max_shift_deg", F.lit(0.0))).alias("max_shift_deg")))


def run_catalog_duplicate_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    (catalog,) = inputs(spark, base_dir, "station_catalog")
    return catalog_duplicate_stations(catalog)


CATALOG_DUPLICATE_STATIONS_SQL = with_parts(STATIONS) + """,
grp AS (
  SELECT usaf, wban, count(*) AS n_lines, min(catalog_line) AS first_line,
         max(catalog_line) AS last_line
  FROM st GROUP BY usaf, wban HAVING count(*) >= 2
),
shift AS (
  SELECT a.usaf, a.wban,
         max(sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lng - b.lng) * (a.lng - b.lng))) AS d
  FROM st a JOIN st b ON a.usaf = b.usaf AND a.wban = b.wban AND a.catalog_line < b.catalog_line
  WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL AND b.lat IS NOT NULL AND b.lng IS NOT NULL
  GROUP BY a.usaf, a.wban
)
SELECT g.usaf, g.wban, g.n_lines, g.first_line, g.last_line, s.d AS max_shift_deg
FROM grp g LEFT JOIN shift s ON s.usaf = g.usaf AND s.wban = g.wban"""


def run_orphan_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive files whose station has no catalogue line."""
    catalog, listing = inputs(spark, base_dir, "station_catalog", "archive_listing")
    stations = station_cleanse(catalog).select(*STATION).distinct()
    return (archive_manifest(listing).join(stations, STATION, "left_anti")
            .select("usaf", "wban", "year", "path"))


ORPHAN_ARCHIVES_SQL = with_parts(STATIONS) + """
SELECT m.usaf, m.wban, m.year, m.path FROM mf m
WHERE NOT EXISTS (SELECT 1 FROM st s WHERE s.usaf = m.usaf AND s.wban = m.wban)"""


def run_stations_without_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogued stations with no non-empty archive file in any year."""
    catalog, listing = inputs(spark, base_dir, "station_catalog", "archive_listing")
    stations = station_cleanse(catalog)
    return (stations.join(archive_manifest(listing).select(*STATION).distinct(), STATION, "left_anti")
            .groupBy(*STATION)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(F.max(F.col("lat").isNotNull() & F.col("lng").isNotNull()),
                            F.lit(False)).alias("has_position")))


STATIONS_WITHOUT_ARCHIVES_SQL = with_parts(STATIONS) + """
SELECT usaf, wban, count(*) AS n_lines,
       coalesce(bool_or(lat IS NOT NULL AND lng IS NOT NULL), FALSE) AS has_position
FROM st s WHERE NOT EXISTS (SELECT 1 FROM mf m WHERE m.usaf = s.usaf AND m.wban = s.wban)
GROUP BY usaf, wban"""

# ------------------------------------------------------------- archive lines


def station_year_coverage(lines: DataFrame, block_lines: int = 1 << 20) -> DataFrame:
    """Per station-year file: line counts, validity, missing, plausible, time range.

    ``out_of_order`` compares each valid line with the valid line before it
    in line order.  Lines are cut into blocks of ``block_lines`` so a window
    never holds more than one block; the first line of a block is compared
    with the last valid line of the nearest earlier block.
    """
    line = F.col("line")
    checks = _line_checks(line)
    parts = path_parts(F.col("file_path"))
    valid = checks["long_enough"] & checks["obs_ts"].isNotNull() & checks["temperature_ok"]
    t10 = F.when(valid, F.substring(line, 88, 5).cast("int"))
    # Lines are decoded first and copies dropped on the narrow rows.
    decoded = (distinct_lines(
                   lines.select("file_path", "line_no",
                                parts["usaf"].alias("usaf"), parts["wban"].alias("wban"),
                                parts["year"].alias("year"),
                                F.coalesce(valid, F.lit(False)).alias("valid"),
                                F.when(valid, checks["obs_ts"]).alias("obs_ts"), t10.alias("t10"))
                   .where(F.col("year").isNotNull()))
               .drop("file_path"))
    plausible = F.col("valid") & (F.col("t10") != 9999) & \
        (F.expr("t10 div 10") > -50) & (F.expr("t10 div 10") < 50)
    counts = decoded.groupBy(*SY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(F.col("valid") & (F.col("t10") == 9999), 1)).alias("n_missing"),
        F.count(F.when(plausible, 1)).alias("n_plausible"),
        F.min("obs_ts").alias("first_obs"), F.max("obs_ts").alias("last_obs"))
    v = decoded.where("valid").withColumn("blk", F.expr(f"line_no div {int(block_lines)}"))
    in_block = Window.partitionBy(*SY, "blk").orderBy("line_no")
    v = v.withColumn("prev_ts", F.lag("obs_ts").over(in_block))
    blocks = (v.groupBy(*SY, "blk")
              .agg(F.max_by("obs_ts", "line_no").alias("last_ts"), F.min("line_no").alias("first_line")))
    blocks = blocks.withColumn(
        "before_ts", F.lag("last_ts").over(Window.partitionBy(*SY).orderBy("blk")))
    joined = v.join(blocks.select(*SY, "blk", "first_line", "before_ts"), SY + ["blk"])
    prev = F.when(F.col("line_no") == F.col("first_line"), F.col("before_ts")).otherwise(F.col("prev_ts"))
    late = (joined.where(F.col("obs_ts") < prev).groupBy(*SY)
            .agg(F.count(F.lit(1)).alias("out_of_order")))
    return (counts.join(late, SY, "left")
            .select(*SY, "n_lines", "n_valid", "n_missing", "n_plausible", "first_obs", "last_obs",
                    F.coalesce("out_of_order", F.lit(0)).cast("long").alias("out_of_order")))


def run_station_year_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return station_year_coverage(lines)


STATION_YEAR_COVERAGE_SQL = with_parts(READINGS) + """,
dec AS (
  SELECT usaf, wban, year, line_no,
         coalesce(long_enough AND obs_ts IS NOT NULL AND temperature_ok, FALSE) AS valid,
         obs_ts, CASE WHEN long_enough AND obs_ts IS NOT NULL AND temperature_ok
                      THEN CAST(substr(line, 88, 5) AS INTEGER) END AS t10
  FROM rd_all WHERE year IS NOT NULL
),
ordered AS (
  SELECT *, lag(obs_ts) OVER (PARTITION BY usaf, wban, year ORDER BY line_no) AS prev_ts
  FROM dec WHERE valid
)
SELECT d.usaf, d.wban, d.year, count(*) AS n_lines,
       count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE valid AND t10 = 9999) AS n_missing,
       count(*) FILTER (WHERE valid AND t10 <> 9999 AND trunc(t10 / 10) > -50 AND trunc(t10 / 10) < 50) AS n_plausible,
       min(obs_ts) AS first_obs, max(obs_ts) AS last_obs,
       coalesce((SELECT count(*) FROM ordered o WHERE o.usaf = d.usaf AND o.wban = d.wban
                 AND o.year = d.year AND o.obs_ts < o.prev_ts), 0) AS out_of_order
FROM dec d GROUP BY d.usaf, d.wban, d.year"""


def observation_arrival_lag(lines: DataFrame) -> DataFrame:
    """Per station-year: lines, greatest arrival lag and lines over a day late."""
    line = F.col("line")
    checks = _line_checks(line)
    parts = path_parts(F.col("file_path"))
    valid = checks["long_enough"] & checks["obs_ts"].isNotNull() & checks["temperature_ok"]
    # Copies of a line are identical, so lines are decoded before the
    # per-line aggregate and the shuffle carries no line text.
    decoded = (lines.where(valid)
               .select("file_path", "line_no", parts["usaf"].alias("usaf"),
                       parts["wban"].alias("wban"), parts["year"].alias("year"),
                       checks["obs_ts"].alias("obs_ts"), "ingested_at")
               .where(F.col("year").isNotNull()))
    first = (decoded.groupBy("file_path", "line_no", *SY)
             .agg(F.min("ingested_at").alias("ingested_at"), F.min("obs_ts").alias("obs_ts")))
    lag_us = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("obs_ts"))
    return (first
            .withColumn("lag_us", lag_us)
            .groupBy(*SY)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.max(F.expr("lag_us div 1000000")).alias("max_lag_s"),
                 F.count(F.when(F.col("lag_us") > 86_400_000_000, 1)).alias("n_late_1d")))


def run_observation_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return observation_arrival_lag(lines)


OBSERVATION_ARRIVAL_LAG_SQL = with_parts(READINGS) + """,
first_in AS (SELECT file_path, line_no, min(ingested_at) AS ingested_at FROM obs_lines GROUP BY 1, 2)
SELECT r.usaf, r.wban, r.year, count(*) AS n,
       max((epoch_us(f.ingested_at) - epoch_us(r.obs_ts)) // 1000000) AS max_lag_s,
       count(*) FILTER (WHERE epoch_us(f.ingested_at) - epoch_us(r.obs_ts) > 86400000000) AS n_late_1d
FROM rd r JOIN first_in f ON f.file_path = r.file_path AND f.line_no = r.line_no
WHERE r.year IS NOT NULL GROUP BY r.usaf, r.wban, r.year"""

# ------------------------------------------------------------ requests


def run_latest_request_per_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recently received valid request of each route."""
    (requests,) = inputs(spark, base_dir, "route_requests")
    valid = parse_bodies(requests).where("is_valid")
    return (valid.groupBy("route_id")
            .agg(F.max_by(F.struct("request_id", "as_of", "received_at"),
                          F.struct("received_at", "request_id")).alias("w"),
                 F.count(F.lit(1)).alias("n_requests"))
            .select("route_id", "w.request_id", "w.as_of", "w.received_at", "n_requests"))


LATEST_REQUEST_PER_ROUTE_SQL = with_parts(REQUESTS) + """,
v AS (SELECT s.* FROM req_scan s WHERE reason IS NULL)
SELECT route_id, request_id, as_of, received_at, n_requests FROM (
  SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY received_at DESC, request_id DESC) AS rn,
         count(*) OVER (PARTITION BY route_id) AS n_requests
  FROM v) WHERE rn = 1"""


def waypoints_without_station(src: RouteInputs) -> DataFrame:
    """Forecast rows with no temperature, with the cause."""
    frames = forecast_frames(src)
    years = (frames["matches"].groupBy("request_id", "idx")
             .agg(F.count(F.lit(1)).cast("int").alias("years_matched")))
    missing = frames["forecast"].where(F.col("temperature").isNull())
    matched = F.coalesce(F.col("years_matched"), F.lit(0))
    return (missing.join(years, ["request_id", "idx"], "left")
            .select("request_id", "idx",
                    F.when(F.col("lat").isNull() | F.col("lng").isNull(), F.lit("no_position"))
                    .when(matched == 0, F.lit("no_station")).otherwise(F.lit("no_reading")).alias("cause"),
                    matched.alias("years_matched")))


def run_waypoints_without_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return waypoints_without_station(RouteInputs.load(spark, base_dir))


WAYPOINTS_WITHOUT_STATION_SQL = with_parts(
    REQUESTS, WAYPOINTS, STATIONS, NEAREST_STATION, READINGS, nearest_observation_sql()) + """,
ym AS (SELECT request_id, idx, CAST(count(*) AS INTEGER) AS years_matched FROM ns GROUP BY 1, 2)
SELECT w.request_id, w.idx,
       CASE WHEN w.lat IS NULL OR w.lng IS NULL THEN 'no_position'
            WHEN coalesce(y.years_matched, 0) = 0 THEN 'no_station' ELSE 'no_reading' END AS cause,
       coalesce(y.years_matched, 0) AS years_matched
FROM wp w LEFT JOIN no_best b ON b.request_id = w.request_id AND b.idx = w.idx
LEFT JOIN ym y ON y.request_id = w.request_id AND y.idx = w.idx
WHERE b.temperature IS NULL"""

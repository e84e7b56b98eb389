"""Jobs that read and clean one raw table: requests, catalogue, archive lines.

Each ``run_*`` function takes a session and the folder holding the raw
tables and returns the job's result.  The ``*_SQL`` constants state the same
result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.operators.stations import available_stations
from routecast.operators.waypoints import COUNTDOWN, FORWARD, lookback_years, with_eta
from routecast.functions.layout import RECORD_LAYOUT
from routecast.plans.common import inputs, write_table
from routecast.plans.forecast import RouteInputs, forecast_frames, station_matches
from routecast.plans.sql_parts import (
    NEAREST_STATION, READINGS, REQUESTS, STATIONS, WAYPOINTS, iso_sql, nearest_observation_sql,
    with_parts)
from routecast.sources.archive import archive_manifest, listing_non_archives, observation_scan
from routecast.sources.catalog import station_catalog_scan, station_cleanse
from routecast.sources.observations import (
    observation_decode, observation_measures, observation_quarantine, observation_timestamps)
from routecast.sources.requests import (
    route_request_quarantine, route_request_scan, route_waypoints)

# ---------------------------------------------------------------- requests


def run_route_request_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    (requests,) = inputs(spark, base_dir, "route_requests")
    return route_request_scan(requests)


ROUTE_REQUEST_SCAN_SQL = with_parts(REQUESTS) + """
SELECT s.request_id, s.route_id, s.as_of, s.reason IS NULL AS is_valid,
       v.duration_s, v.distance_m, v.n_points
FROM req_scan s LEFT JOIN req_valid v ON v.request_id = s.request_id"""


def run_route_request_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    (requests,) = inputs(spark, base_dir, "route_requests")
    return route_request_quarantine(requests)


ROUTE_REQUEST_QUARANTINE_SQL = with_parts(REQUESTS) + """
SELECT request_id, body, reason FROM req_scan WHERE reason IS NOT NULL"""


def run_route_waypoints(spark: SparkSession, base_dir: str) -> DataFrame:
    (requests,) = inputs(spark, base_dir, "route_requests")
    return route_waypoints(requests)


ROUTE_WAYPOINTS_SQL = with_parts(REQUESTS, WAYPOINTS) + """
SELECT request_id, route_id, as_of, duration_s, n_points, idx, lat, lng FROM wp"""


def run_eta_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    (requests,) = inputs(spark, base_dir, "route_requests")
    return with_eta(route_waypoints(requests), FORWARD).select("request_id", "idx", "eta", "datetime")


ETA_FORWARD_SQL = with_parts(REQUESTS, WAYPOINTS) + f"""
SELECT request_id, idx, eta_fwd AS eta, {iso_sql('eta_fwd')} AS datetime FROM wp"""


def run_eta_countdown(spark: SparkSession, base_dir: str) -> DataFrame:
    (requests,) = inputs(spark, base_dir, "route_requests")
    return with_eta(route_waypoints(requests), COUNTDOWN).select("request_id", "idx", "eta", "datetime")


ETA_COUNTDOWN_SQL = with_parts(REQUESTS, WAYPOINTS) + f"""
SELECT request_id, idx, eta_cd AS eta, {iso_sql('eta_cd')} AS datetime FROM wp"""


def run_lookback_years(spark: SparkSession, base_dir: str) -> DataFrame:
    (requests,) = inputs(spark, base_dir, "route_requests")
    return lookback_years(route_waypoints(requests)).select("request_id", "idx", "slot", "year")


LOOKBACK_YEARS_SQL = with_parts(REQUESTS, WAYPOINTS, NEAREST_STATION) + """
SELECT request_id, idx, CAST(slot AS INTEGER) AS slot, year FROM ly"""

# --------------------------------------------------------------- catalogue


def run_station_catalog_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    (catalog,) = inputs(spark, base_dir, "station_catalog")
    return station_catalog_scan(catalog)


STATION_CATALOG_SCAN_SQL = """
SELECT catalog_line, usaf, wban, station_name, lat, lon FROM station_catalog"""


def run_station_cleanse(spark: SparkSession, base_dir: str) -> DataFrame:
    (catalog,) = inputs(spark, base_dir, "station_catalog")
    return station_cleanse(catalog)


STATION_CLEANSE_SQL = with_parts(STATIONS) + """
SELECT catalog_line, usaf, wban, station_name, lat, lng FROM st"""


def run_station_catalog_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the catalogue and write it as the stations table."""
    (catalog,) = inputs(spark, base_dir, "station_catalog")
    return write_table(station_cleanse(catalog), "stations")


STATION_CATALOG_LOAD_SQL = STATION_CLEANSE_SQL

# ----------------------------------------------------------------- archive


def run_archive_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    (listing,) = inputs(spark, base_dir, "archive_listing")
    return archive_manifest(listing)


ARCHIVE_MANIFEST_SQL = with_parts(STATIONS) + """
SELECT usaf, wban, year, path, size_bytes FROM mf"""


def run_listing_non_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    (listing,) = inputs(spark, base_dir, "archive_listing")
    return listing_non_archives(listing)


LISTING_NON_ARCHIVES_SQL = with_parts(STATIONS) + """
SELECT l.path, l.size_bytes,
       CASE WHEN regexp_matches(l.path, '^([0-9]{4})/([^/]{6})-([^/]{5})-([0-9]{4})\\.gz$')
             AND substr(l.path, 1, 4) = regexp_extract(l.path, '-([0-9]{4})\\.gz$', 1)
             AND l.size_bytes = 0
            THEN 'empty' ELSE 'not_archive' END AS reason
FROM archive_listing l WHERE l.path NOT IN (SELECT path FROM mf)"""


def run_available_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog, listing = inputs(spark, base_dir, "station_catalog", "archive_listing")
    return available_stations(station_cleanse(catalog), archive_manifest(listing))


AVAILABLE_STATIONS_SQL = with_parts(STATIONS) + """
SELECT catalog_line, usaf, wban, year, lat, lng FROM av"""


def run_nearest_station(spark: SparkSession, base_dir: str) -> DataFrame:
    src = RouteInputs.load(spark, base_dir)
    return station_matches(route_waypoints(src.requests), src.catalog, src.listing)


NEAREST_STATION_SQL = with_parts(REQUESTS, WAYPOINTS, STATIONS, NEAREST_STATION) + """
SELECT request_id, idx, year, catalog_line, usaf, wban, distance_deg FROM ns"""


def run_nearest_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The as-of step of the forward forecast, with its inputs kept as the forecast keeps them."""
    return forecast_frames(RouteInputs.load(spark, base_dir))["nearest"].drop("temperature_tenths")


NEAREST_OBSERVATION_SQL = with_parts(
    REQUESTS, WAYPOINTS, STATIONS, NEAREST_STATION, READINGS, nearest_observation_sql()) + """
SELECT request_id, idx, obs_year, line_no, obs_ts, gap, temperature FROM no_best"""

# ------------------------------------------------------------ observations


def run_observation_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return observation_decode(lines)


OBSERVATION_DECODE_SQL = with_parts(READINGS) + f"""
SELECT o.file_path, o.line_no,
       r.usaf AS usaf_file, r.wban AS wban_file, r.year,
       {", ".join(f"CASE WHEN length(o.line) >= {pos} THEN substr(o.line, {pos}, {length}) END AS {name}"
                  for name, pos, length in RECORD_LAYOUT)},
       CASE WHEN r.long_enough AND r.obs_ts IS NOT NULL AND r.temperature_ok
            THEN CAST(substr(o.line, 88, 5) AS INTEGER) END AS temperature_tenths,
       coalesce(r.long_enough AND r.obs_ts IS NOT NULL AND r.temperature_ok, FALSE) AS is_valid
FROM obs_distinct o JOIN rd_all r ON r.file_path = o.file_path AND r.line_no = o.line_no"""


def run_observation_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return observation_timestamps(lines)


OBSERVATION_TIMESTAMP_SQL = with_parts(READINGS) + """
SELECT file_path, line_no, CASE WHEN long_enough THEN obs_ts END AS obs_ts FROM rd_all"""


def run_observation_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return observation_measures(lines)


OBSERVATION_MEASURES_SQL = with_parts(READINGS) + """
SELECT file_path, line_no,
       TRY_CAST(substr(line, 29, 6) AS DOUBLE) / 1000 AS latitude,
       TRY_CAST(substr(line, 35, 7) AS DOUBLE) / 1000 AS longitude,
       TRY_CAST(substr(line, 88, 5) AS DOUBLE) / 10 AS air_temperature,
       substr(line, 88, 5) = '+9999' AS temperature_missing,
       TRY_CAST(substr(line, 100, 5) AS DOUBLE) / 10 AS sea_level_pressure,
       substr(line, 100, 5) = '99999' AS pressure_missing
FROM rd_all WHERE long_enough AND obs_ts IS NOT NULL AND temperature_ok"""


def run_observation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return observation_quarantine(lines)


OBSERVATION_QUARANTINE_SQL = with_parts(READINGS) + """
SELECT file_path, line_no, line,
       CASE WHEN NOT long_enough THEN 'short'
            WHEN obs_ts IS NULL THEN 'bad_datetime'
            ELSE 'bad_temperature' END AS reason
FROM rd_all WHERE NOT (long_enough AND obs_ts IS NOT NULL AND temperature_ok)"""


def run_observation_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, listing = inputs(spark, base_dir, "obs_lines", "archive_listing")
    return observation_scan(lines, listing=listing)


OBSERVATION_SCAN_SQL = with_parts(STATIONS, READINGS) + """
SELECT r.usaf, r.wban, r.year, o.file_path, o.line_no, o.line
FROM obs_distinct o JOIN rd_all r ON r.file_path = o.file_path AND r.line_no = o.line_no
WHERE (r.usaf, r.wban, r.year) IN (SELECT (usaf, wban, year) FROM mf)"""


def run_observation_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines delivered more than once, with how often and when."""
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return (lines.groupBy("file_path", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("copies") >= 2))


OBSERVATION_DUPLICATES_SQL = """
SELECT file_path, line_no, count(*) AS copies, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM obs_lines GROUP BY file_path, line_no HAVING count(*) >= 2"""

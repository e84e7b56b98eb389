"""The route weather forecast.

For every waypoint of every valid request: its ETA, the nearest station with
an archive file for each of the five look-back years, and the reading of those
station-years nearest in time, truncated to whole degrees.  A waypoint without
coordinates, station or reading keeps its row with null weather.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.operators.asof import nearest_observation, possible_targets, reading_bins
from routecast.operators.stations import available_stations, with_stations
from routecast.operators.waypoints import FORWARD, LOOKBACK_YEARS, with_eta
from routecast.plans.common import inputs, write_table
from routecast.plans.sql_parts import (
    NEAREST_STATION, READINGS, REQUESTS, STATIONS, WAYPOINTS, iso_sql, nearest_observation_sql,
    with_parts)
from routecast.session import ensure_utc, saved
from routecast.sources.archive import archive_manifest
from routecast.sources.archive_folder import archive_folder_listing, read_archive_lines
from routecast.sources.catalog import read_catalog_csv, station_cleanse
from routecast.sources.observations import readings
from routecast.sources.requests import route_waypoints

FORECAST_COLUMNS = ["request_id", "route_id", "idx", "lat", "lng", "eta", "datetime",
                    "obs_ts", "obs_year", "temperature"]


@dataclass
class RouteInputs:
    """Raw tables the route jobs read."""
    requests: DataFrame
    catalog: DataFrame
    listing: DataFrame
    lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "RouteInputs":
        requests, catalog, listing, lines = inputs(
            spark, base_dir, "route_requests", "station_catalog", "archive_listing", "obs_lines")
        return cls(requests, catalog, listing, lines)


    @classmethod
    def from_files(cls, requests: DataFrame, archive_folder: str, catalog_csv: str) -> "RouteInputs":
        """Inputs of a real archive: its folder of gzip files and the catalogue's CSV file."""
        spark = requests.sparkSession
        return cls(requests, read_catalog_csv(spark, catalog_csv), archive_folder_listing(spark, archive_folder),
                   read_archive_lines(spark, [f"{archive_folder.rstrip('/')}/*/*.gz"]))


def waypoints_with_eta(requests: DataFrame, eta_mode: str = FORWARD) -> DataFrame:
    return with_eta(route_waypoints(requests), eta_mode)


def station_candidates(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Catalogue lines that are candidates per year (see ``available_stations``)."""
    return available_stations(station_cleanse(catalog), archive_manifest(listing))


def waypoint_stations(waypoints: DataFrame, candidates: DataFrame, checkpoint_rounds: bool = True) -> DataFrame:
    """``waypoints`` with ``stations``, their nearest available one in each look-back year."""
    years = [F.year("as_of") - back for back in range(LOOKBACK_YEARS)]
    return with_stations(waypoints, candidates, years, checkpoint_rounds=checkpoint_rounds)


def station_matches(waypoints: DataFrame, catalog: DataFrame, listing: DataFrame,
                    checkpoint_rounds: bool = True,
                    candidates: DataFrame | None = None) -> DataFrame:
    """Nearest available station per waypoint and look-back year."""
    if candidates is None:
        candidates = station_candidates(catalog, listing)
    points = waypoints.select("request_id", "idx", "as_of", "lat", "lng")
    return waypoint_stations(points, candidates, checkpoint_rounds).select("request_id", "idx", F.inline("stations"))


def matched_waypoints(src: RouteInputs, eta_mode: str = FORWARD, checkpoint_rounds: bool = True,
                      candidates: DataFrame | None = None) -> dict:
    """The waypoints with their ETAs and station matches; no reading is touched.

    ``waypoints`` has a row per waypoint, ``stations`` the same with the array of their
    stations, and ``matches`` a row per waypoint and look-back year.  All three read one
    table, which the station search has kept.
    """
    if candidates is None:
        candidates = station_candidates(src.catalog, src.listing)
    stations = with_eta(waypoint_stations(route_waypoints(src.requests), candidates, checkpoint_rounds), eta_mode)
    return {"waypoints": stations.drop("stations"), "stations": stations,
            "matches": stations.select("request_id", "idx", F.inline("stations"))}


def forecast_frames(src: RouteInputs, eta_mode: str = FORWARD, skip_missing: bool = True,
                    resolution_s: int = 3600, checkpoint_rounds: bool = True,
                    candidates: DataFrame | None = None,
                    bins: DataFrame | None = None) -> dict:
    """The forecast and its intermediate frames: those of ``matched_waypoints``, nearest and forecast.

    ``candidates`` (from ``station_candidates``) and ``bins`` (hourly
    reading bins from ``reading_bins`` with the same ``skip_missing``) may be
    built beforehand, as a stream does once for all its micro-batches.
    Copies of an archive line fall together in the per-minute summary, so
    the readings are not de-duplicated separately.
    """
    frames = matched_waypoints(src, eta_mode, checkpoint_rounds, candidates)
    if bins is None:
        wanted = frames["matches"].select("usaf", "wban", "year").distinct()
        bins = saved(reading_bins(readings(src.lines, distinct=False), skip_missing, wanted))
    asked = frames["stations"].select("request_id", "idx", "eta", "stations")
    targets = possible_targets(asked, bins, LOOKBACK_YEARS, resolution_s)
    nearest = nearest_observation(targets, resolution_s=resolution_s, skip_missing=skip_missing, bins=bins)
    forecast = (frames["waypoints"].join(nearest, ["request_id", "idx"], "left")
                .select(*FORECAST_COLUMNS))
    return {**frames, "nearest": nearest, "forecast": forecast}


def route_forecast(src: RouteInputs, eta_mode: str = FORWARD, skip_missing: bool = True,
                   resolution_s: int = 3600, checkpoint_rounds: bool = True,
                   candidates: DataFrame | None = None,
                   bins: DataFrame | None = None) -> DataFrame:
    """One row per waypoint: ETA and the observed temperature nearest to it."""
    return forecast_frames(src, eta_mode, skip_missing, resolution_s, checkpoint_rounds,
                           candidates, bins)["forecast"]


def run_route_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward-ETA forecast of every valid request, written as a table."""
    forecast = route_forecast(RouteInputs.load(spark, base_dir))
    return write_table(forecast, "route_forecast")


def route_forecast_from_files(requests: DataFrame, archive_folder: str, catalog_csv: str) -> DataFrame:
    """Forward-ETA forecast of ``requests`` over an archive folder, written as a table.

    Which station-years exist, the order of catalogue lines and that of archive
    lines all come from the files.  A station-year without a file, or with an empty
    one, is not available.
    """
    ensure_utc(requests.sparkSession)
    return write_table(route_forecast(RouteInputs.from_files(requests, archive_folder, catalog_csv)), "route_forecast")


def run_route_forecast_countdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countdown ETAs with missing-temperature markers kept as candidates (999)."""
    return route_forecast(RouteInputs.load(spark, base_dir), eta_mode="countdown",
                          skip_missing=False)


def run_route_forecast_exact_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast with the nearest reading to the second instead of whole hours."""
    forecast = route_forecast(RouteInputs.load(spark, base_dir), resolution_s=1)
    return forecast.select("request_id", "route_id", "idx", "eta", "obs_ts", "obs_year",
                           "temperature")


def _forecast_sql(eta: str, resolution_s: int, skip_missing: bool) -> str:
    return with_parts(REQUESTS, WAYPOINTS, STATIONS, NEAREST_STATION, READINGS,
                      nearest_observation_sql(eta, resolution_s, skip_missing)) + f"""
SELECT w.request_id, w.route_id, w.idx, w.lat, w.lng, w.{eta} AS eta,
       {iso_sql('w.' + eta)} AS datetime, b.obs_ts, b.obs_year, b.temperature
FROM wp w LEFT JOIN no_best b ON b.request_id = w.request_id AND b.idx = w.idx"""


# Forecast by brute force: forward ETA, whole hours, markers skipped.
ROUTE_FORECAST_SQL = _forecast_sql("eta_fwd", 3600, True)
# Countdown ETA, whole hours, markers kept as candidates.
ROUTE_FORECAST_COUNTDOWN_SQL = _forecast_sql("eta_cd", 3600, False)
# Forward ETA, gap in whole seconds.
ROUTE_FORECAST_EXACT_TIME_SQL = (
    "SELECT request_id, route_id, idx, eta, obs_ts, obs_year, temperature FROM ("
    + _forecast_sql("eta_fwd", 1, True) + ")")


def route_temperature_summary(forecast: DataFrame) -> DataFrame:
    """Compact trip overview: one row per request with at least one waypoint.

    n_points waypoints, n_answered of them with a temperature, their share,
    and the least, greatest and mean temperature along the route (null when
    nothing is answered).  A per-request aggregate, combined map-side.
    """
    t = F.col("temperature")
    return (forecast.groupBy("request_id", "route_id")
            .agg(F.count(F.lit(1)).alias("n_points"), F.count(t).alias("n_answered"),
                 F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
                 F.avg(t).alias("mean_temperature"))
            .select("request_id", "route_id", "n_points", "n_answered",
                    (F.col("n_answered") / F.col("n_points")).alias("answered_share"),
                    "min_temperature", "max_temperature", "mean_temperature"))


def run_route_temperature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-request temperature range and answered share of the forward forecast."""
    return route_temperature_summary(route_forecast(RouteInputs.load(spark, base_dir)))


# Per-request summary over the brute-force forecast.
ROUTE_TEMPERATURE_SUMMARY_SQL = (
    "SELECT request_id, route_id, count(*) AS n_points, count(temperature) AS n_answered, "
    "count(temperature) / count(*) AS answered_share, min(temperature) AS min_temperature, "
    "max(temperature) AS max_temperature, avg(temperature) AS mean_temperature FROM ("
    + ROUTE_FORECAST_SQL + ") GROUP BY request_id, route_id")

"""Archive files that are worth fetching next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.operators.stations import available_stations, nearest_station
from routecast.operators.waypoints import lookback_years
from routecast.plans.common import inputs
from routecast.plans.sql_parts import NEAREST_STATION, REQUESTS, STATIONS, WAYPOINTS, with_parts
from routecast.session import cut_lineage
from routecast.sources.archive import archive_manifest
from routecast.sources.catalog import station_cleanse
from routecast.sources.requests import route_waypoints


def _period_year(date: Column, otherwise: int) -> Column:
    """The year of a yyyyMMdd text; a text of another form sets no limit."""
    return F.when(date.rlike("^[0-9]{8}$"), F.substring(date, 1, 4).cast("int")).otherwise(F.lit(otherwise))


def stations_on_record(catalog: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Located catalogue lines with each year of their period of record, within the years given."""
    period = catalog.select("catalog_line", _period_year(F.col("begin_date"), first_year).alias("begin"),
                            _period_year(F.col("end_date"), last_year).alias("end"))
    begin, end = F.greatest("begin", F.lit(first_year)), F.least("end", F.lit(last_year))
    return (station_cleanse(catalog).where("lat is not null and lng is not null").join(period, "catalog_line").where(begin <= end)
            .select("catalog_line", "usaf", "wban", F.explode(F.sequence(begin, end)).alias("year"), "lat", "lng"))


def archives_to_fetch(requests: DataFrame, catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Missing station-year files whose station would be the nearest to some waypoint.

    Besides the stations with an archive, those whose period of record holds the year take
    part in the search.  n_waypoints counts the waypoints that a file would serve,
    n_unserved those that no station serves that year; saved_deg is by how much the others
    come nearer, on average.
    """
    years = cut_lineage(lookback_years(route_waypoints(requests)).where("lat is not null and lng is not null")
                        .select("request_id", "idx", "year", "lat", "lng"))
    span = years.agg(F.coalesce(F.min("year"), F.lit(0)).alias("first"), F.coalesce(F.max("year"), F.lit(0)).alias("last")).first()
    manifest = archive_manifest(listing)
    available = available_stations(station_cleanse(catalog), manifest)
    known = stations_on_record(catalog, span["first"], span["last"]).unionByName(available).distinct()
    wanted = (nearest_station(years, known)
              .join(manifest.select("usaf", "wban", "year").distinct(), ["usaf", "wban", "year"], "left_anti"))
    served = nearest_station(years, available).select("request_id", "idx", "year", F.col("distance_deg").alias("served_deg"))
    return (wanted.join(served, ["request_id", "idx", "year"], "left").groupBy("usaf", "wban", "year")
            .agg(F.count("*").alias("n_waypoints"), F.count_if(F.col("served_deg").isNull()).alias("n_unserved"),
                 F.avg(F.col("served_deg") - F.col("distance_deg")).alias("saved_deg")))


def run_archives_to_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files to fetch for the waypoints of all valid requests."""
    return archives_to_fetch(*inputs(spark, base_dir, "route_requests", "station_catalog", "archive_listing"))


ARCHIVES_TO_FETCH_SQL = with_parts(REQUESTS, WAYPOINTS, STATIONS, NEAREST_STATION) + """,
near_any AS (
  SELECT l.request_id, l.idx, l.year, s.usaf, s.wban,
         sqrt((l.lat - s.lat) * (l.lat - s.lat) + (l.lng - s.lng) * (l.lng - s.lng)) AS deg
  FROM ly l JOIN st s ON l.lat IS NOT NULL AND l.lng IS NOT NULL AND s.lat IS NOT NULL AND s.lng IS NOT NULL
  JOIN station_catalog c ON c.catalog_line = s.catalog_line
  WHERE EXISTS (SELECT 1 FROM mf WHERE mf.usaf = s.usaf AND mf.wban = s.wban AND mf.year = l.year)
     OR (coalesce(NOT regexp_full_match(c.begin_date, '[0-9]{8}') OR TRY_CAST(c.begin_date[1:4] AS INTEGER) <= l.year, TRUE)
         AND coalesce(NOT regexp_full_match(c.end_date, '[0-9]{8}') OR TRY_CAST(c.end_date[1:4] AS INTEGER) >= l.year, TRUE))
  QUALIFY row_number() OVER (PARTITION BY l.request_id, l.idx, l.year ORDER BY deg, s.catalog_line DESC) = 1
)
SELECT a.usaf, a.wban, a.year, count(*) AS n_waypoints, count(*) FILTER (n.distance_deg IS NULL) AS n_unserved,
       avg(n.distance_deg - a.deg) AS saved_deg
FROM near_any a LEFT JOIN ns n ON n.request_id = a.request_id AND n.idx = a.idx AND n.year = a.year
WHERE NOT EXISTS (SELECT 1 FROM mf WHERE mf.usaf = a.usaf AND mf.wban = a.wban AND mf.year = a.year)
GROUP BY a.usaf, a.wban, a.year"""

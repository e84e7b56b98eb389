"""Response documents of the forecast and of the timed itinerary (mock) job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.operators.responses import route_responses
from routecast.operators.waypoints import FORWARD, with_eta
from routecast.plans.common import inputs
from routecast.plans.forecast import ROUTE_FORECAST_SQL, RouteInputs, route_forecast
from routecast.plans.sql_parts import REQUESTS, WAYPOINTS, iso_sql, with_parts
from routecast.session import new_output_dir
from routecast.sources.requests import parse_bodies, route_waypoints


def valid_requests(requests: DataFrame) -> DataFrame:
    return parse_bodies(requests).where("is_valid").select("request_id", "route_id")


def route_schedule(requests: DataFrame) -> DataFrame:
    """Timed itinerary per valid request: forward ETAs, no weather."""
    rows = (with_eta(route_waypoints(requests), FORWARD)
            .select("request_id", "idx", "lat", "lng", F.lit(None).cast("int").alias("temperature"),
                    "datetime"))
    return route_responses(valid_requests(requests), rows).select(
        "request_id", "route_id", "n_points", "response")


def run_route_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    (requests,) = inputs(spark, base_dir, "route_requests")
    return route_schedule(requests)


def run_route_response_json(spark: SparkSession, base_dir: str) -> DataFrame:
    (requests,) = inputs(spark, base_dir, "route_requests")
    return route_schedule(requests).select("request_id", "response")


def forecast_responses(src: RouteInputs) -> DataFrame:
    forecast = route_forecast(src).select("request_id", "idx", "lat", "lng", "temperature", "datetime")
    return route_responses(valid_requests(src.requests), forecast).select(
        "request_id", "route_id", "n_points", "response")


def run_route_forecast_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast responses, written as a table and as text, one line per request."""
    responses = forecast_responses(RouteInputs.load(spark, base_dir))
    table = new_output_dir(spark, "route_forecast_responses")
    responses.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    written.select("response").write.mode("overwrite").text(table + "-text")
    return written


def _response_sql(rows_sql: str) -> str:
    return f""",
rows AS ({rows_sql}),
elems AS (
  SELECT request_id, idx,
         json_object('point', json_object('lat', lat, 'lng', lng), 'sun', NULL, 'cloud', NULL,
                     'rain', NULL, 'temperature', temperature, 'datetime', datetime) AS e
  FROM rows
),
arr AS (
  SELECT request_id, CAST(count(*) AS INTEGER) AS n, to_json(list(e ORDER BY idx)) AS a
  FROM elems GROUP BY request_id
)
SELECT v.request_id, v.route_id, coalesce(arr.n, 0) AS n_points,
       CAST(json_object('result', json_object('parameters', coalesce(arr.a, '[]'::JSON))) AS VARCHAR) AS response
FROM req_valid v LEFT JOIN arr ON arr.request_id = v.request_id"""


ROUTE_SCHEDULE_SQL = with_parts(REQUESTS, WAYPOINTS) + _response_sql(
    f"SELECT request_id, idx, lat, lng, CAST(NULL AS INTEGER) AS temperature, "
    f"{iso_sql('eta_fwd')} AS datetime FROM wp")

ROUTE_RESPONSE_JSON_SQL = f"SELECT request_id, response FROM ({ROUTE_SCHEDULE_SQL})"

ROUTE_FORECAST_RESPONSES_SQL = (
    ROUTE_FORECAST_SQL.replace("\nSELECT w.request_id, w.route_id, w.idx", ",\nfc AS (\nSELECT w.request_id, w.route_id, w.idx", 1)
    + ")" + _response_sql("SELECT request_id, idx, lat, lng, temperature, datetime FROM fc"))

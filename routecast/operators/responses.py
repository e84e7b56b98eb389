"""The response document: {"result":{"parameters":[...]}} per request.

Each element is {"point":{"lat":x,"lng":y},"sun":…,"cloud":…,"rain":…,
"temperature":t,"datetime":"…"} with keys in exactly this order and nulls
written as JSON null.  sun, cloud and rain are not forecast and stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _element() -> F.Column:
    return F.struct(
        F.struct(F.col("lat").cast("double").alias("lat"), F.col("lng").cast("double").alias("lng")).alias("point"),
        F.lit(None).cast("float").alias("sun"),
        F.lit(None).cast("float").alias("cloud"),
        F.lit(None).cast("float").alias("rain"),
        F.col("temperature").cast("int").alias("temperature"),
        F.col("datetime").alias("datetime"))


def route_responses(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Nest per-waypoint rows into one response per request, in idx order.

    ``requests``: request_id (and any columns to keep), one row per request,
    empty routes included.  ``rows``: request_id, idx, lat, lng, temperature,
    datetime.  Returns the request columns plus n_points and response.  The
    list of one request is bounded by the points of its own body.
    """
    nested = (rows.groupBy("request_id")
              .agg(F.sort_array(F.collect_list(F.struct(F.col("idx"), _element().alias("e"))))
                   .alias("items")))
    params = F.coalesce(F.transform(F.col("items"), lambda x: x["e"]),
                        F.array().cast("array<struct<point:struct<lat:double,lng:double>,sun:float,"
                                       "cloud:float,rain:float,temperature:int,datetime:string>>"))
    doc = F.struct(F.struct(params.alias("parameters")).alias("result"))
    return (requests.join(nested, "request_id", "left")
            .withColumn("n_points", F.coalesce(F.size("items"), F.lit(0)).cast("int"))
            .withColumn("response", F.to_json(doc, JSON_OPTIONS))
            .drop("items"))

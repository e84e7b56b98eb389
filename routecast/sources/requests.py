"""Route requests: parsing and validation of the JSON request bodies.

A body looks like ``{"points":[{"lat":"…","lng":"…"},…],
"legs":{"duration":{"value":s,…},"distance":{"value":m,…}}}`` with keys in
any order, extra keys and any white space.  Bodies are parsed once into
Spark's VARIANT type, so JSON value types (integer, decimal, string, null) are
known without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.functions.text import decimal_text_to_double


def _type_of(v: Column, path: str) -> Column:
    """Variant type name of the value at ``path`` (e.g. BIGINT, STRING, VOID), or null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_json_integer(type_name: Column) -> Column:
    return F.coalesce(type_name == "BIGINT", F.lit(False))


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Distinct requests with the parsed body and its validity.

    Adds: ``doc`` (VARIANT), ``reason`` (null when valid; else bad_json,
    no_points, no_duration or bad_duration, the first that applies),
    ``is_valid``, ``duration_s``, ``distance_m``, ``n_points``.
    Repeated deliveries of a request are identical copies and count once.
    """
    distinct = requests.dropDuplicates(["request_id"])
    doc = F.try_parse_json(F.col("body"))
    parsed = distinct.withColumn("doc", doc)
    v = F.col("doc")
    # A parsed document is an object exactly when its text starts with '{'.
    is_object = F.col("body").rlike(r"^[ \t\n\r]*\{")
    points = F.try_variant_get(v, "$.points", "array<variant>")
    duration_type = _type_of(v, "$.legs.duration.value")
    distance_type = _type_of(v, "$.legs.distance.value")
    reason = (F.when(v.isNull() | ~is_object, F.lit("bad_json"))
              .when(points.isNull(), F.lit("no_points"))
              .when(duration_type.isNull() | (duration_type == "VOID"), F.lit("no_duration"))
              .when(~_is_json_integer(duration_type), F.lit("bad_duration")))
    valid = reason.isNull()
    return parsed.select(
        *[c for c in distinct.columns], "doc",
        reason.alias("reason"),
        valid.alias("is_valid"),
        F.when(valid, F.try_variant_get(v, "$.legs.duration.value", "bigint")).alias("duration_s"),
        F.when(valid & _is_json_integer(distance_type),
               F.try_variant_get(v, "$.legs.distance.value", "bigint")).alias("distance_m"),
        F.when(valid, F.array_size(points)).alias("n_points"),
    )


def route_request_scan(requests: DataFrame) -> DataFrame:
    """One row per distinct request with duration, distance, point count and validity."""
    return parse_bodies(requests).select(
        "request_id", "route_id", "as_of", "is_valid", "duration_s", "distance_m", "n_points")


def route_request_quarantine(requests: DataFrame) -> DataFrame:
    """Distinct requests that cannot be served, with the first reason."""
    return (parse_bodies(requests)
            .where(~F.col("is_valid"))
            .select("request_id", "body", "reason"))


def coordinate(point: Column, key: str) -> Column:
    """A point's coordinate as a double.

    A JSON number is taken as is; a JSON string is trimmed of ASCII white
    space and read as a signed decimal; anything else is null.
    """
    path = f"$.{key}"
    kind = _type_of(point, path)
    is_number = kind.startswith("BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")
    as_text = F.try_variant_get(point, path, "string")
    return (F.when(is_number, F.try_variant_get(point, path, "double"))
            .when(kind == "STRING", decimal_text_to_double(as_text)))


def route_waypoints(requests: DataFrame) -> DataFrame:
    """One row per point of each valid distinct request.

    Columns: request_id, route_id, as_of, duration_s, n_points, idx (1-based),
    lat, lng.  Null points and points missing a coordinate keep their row.
    """
    parsed = parse_bodies(requests).where(F.col("is_valid"))
    points = parsed.select(
        "request_id", "route_id", "as_of", "duration_s", "n_points",
        F.posexplode(F.try_variant_get(F.col("doc"), "$.points", "array<variant>")).alias("pos", "point"))
    p = F.col("point")
    return points.select(
        "request_id", "route_id", "as_of", "duration_s", "n_points",
        (F.col("pos") + 1).cast("int").alias("idx"),
        coordinate(p, "lat").alias("lat"),
        coordinate(p, "lng").alias("lng"))

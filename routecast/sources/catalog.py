"""The station catalogue.

Only five fields of a catalogue line are used: usaf, wban, station name,
latitude and longitude.  Ids are kept as text (leading zeros matter for the
archive file names) and coordinates are parsed from signed decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.functions.text import DECIMAL_TEXT, decimal_text_to_double

USAF_WIDTH = 6
WBAN_WIDTH = 5


def station_catalog_scan(catalog: DataFrame) -> DataFrame:
    """The five used fields, unchanged as text, with the line position."""
    return catalog.select("catalog_line", "usaf", "wban", "station_name", "lat", "lon")


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue CSV file (one header line) into the catalogue shape.

    Columns are taken by position: 0 usaf, 1 wban, 2 name, 6 lat, 7 lon.
    Quoted fields may hold commas and doubled quotes.  ``catalog_line`` follows
    file order.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    cols = raw.columns
    return raw.select(
        F.monotonically_increasing_id().alias("catalog_line"),
        F.col(f"`{cols[0]}`").alias("usaf"), F.col(f"`{cols[1]}`").alias("wban"),
        F.col(f"`{cols[2]}`").alias("station_name"),
        F.col(f"`{cols[6]}`").alias("lat"), F.col(f"`{cols[7]}`").alias("lon"))


def normalise_id(text: Column, width: int) -> Column:
    """Trim blanks and left-pad with zeros to ``width``; longer ids stay whole."""
    t = F.trim(text)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def parse_coordinate(text: Column, blank_as_zero: bool = False) -> Column:
    value = decimal_text_to_double(text)
    if blank_as_zero:
        value = F.when(F.trim(text) == "", F.lit(0.0)).otherwise(value)
    return value


def station_cleanse(catalog: DataFrame, blank_as_zero: bool = False) -> DataFrame:
    """One row per catalogue line with normalised ids and numeric coordinates.

    Columns: catalog_line, usaf, wban, station_name, lat, lng.  Unreadable or
    blank coordinates are null (0.0 for blanks with ``blank_as_zero``).
    """
    return catalog.select(
        "catalog_line",
        normalise_id(F.col("usaf"), USAF_WIDTH).alias("usaf"),
        normalise_id(F.col("wban"), WBAN_WIDTH).alias("wban"),
        "station_name",
        parse_coordinate(F.col("lat"), blank_as_zero).alias("lat"),
        parse_coordinate(F.col("lon"), blank_as_zero).alias("lng"))


__all__ = ["DECIMAL_TEXT", "station_catalog_scan", "read_catalog_csv", "normalise_id",
           "parse_coordinate", "station_cleanse"]

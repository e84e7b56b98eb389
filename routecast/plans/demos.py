"""The two small demos: scaling integer lists and an SQL average over people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.plans.common import inputs
from routecast.sources.people import json_scan

EXACT = "decimal(38,0)"


def values_source(lists: DataFrame) -> DataFrame:
    """One row per element of each list: list_id, pos (1-based), value."""
    return lists.select("list_id", F.posexplode("numbers").alias("pos", "value")).select(
        "list_id", (F.col("pos") + 1).cast("int").alias("pos"), "value")


def scale_values(values: DataFrame, factor: int = 2) -> DataFrame:
    """value * factor as an exact 38-digit integer; results past 38 digits raise."""
    return values.select("list_id", "pos",
                         (F.col("value").cast(EXACT) * F.lit(factor).cast(EXACT)).cast(EXACT).alias("value"))


def run_values_source(spark: SparkSession, base_dir: str) -> DataFrame:
    (lists,) = inputs(spark, base_dir, "number_lists")
    return values_source(lists)


VALUES_SOURCE_SQL = """
SELECT list_id, CAST(generate_subscripts(numbers, 1) AS INTEGER) AS pos, unnest(numbers) AS value
FROM number_lists WHERE numbers IS NOT NULL"""


def run_scale_values(spark: SparkSession, base_dir: str) -> DataFrame:
    (lists,) = inputs(spark, base_dir, "number_lists")
    return scale_values(values_source(lists), 2)


SCALE_VALUES_SQL = """
SELECT list_id, pos, CAST(CAST(value AS DECIMAL(38,0)) * 2 AS DECIMAL(38,0)) AS value FROM (
  SELECT list_id, CAST(generate_subscripts(numbers, 1) AS INTEGER) AS pos, unnest(numbers) AS value
  FROM number_lists WHERE numbers IS NOT NULL)"""


def run_values_doubling(spark: SparkSession, base_dir: str) -> DataFrame:
    """The list demo: every element times two, exactly."""
    return run_scale_values(spark, base_dir)


VALUES_DOUBLING_SQL = SCALE_VALUES_SQL


def run_json_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    (records,) = inputs(spark, base_dir, "person_records")
    return json_scan(records)


JSON_SCAN_SQL = """
WITH r AS (SELECT DISTINCT record_id, body FROM person_records),
d AS (SELECT record_id, body,
             CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                  THEN CAST(body AS JSON) END AS doc FROM r)
SELECT record_id,
       CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name,
       CASE WHEN json_type(doc, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(doc, '$.age') AS BIGINT) END AS age,
       CASE WHEN json_type(doc, '$.age') <> 'NULL' THEN json_extract_string(doc, '$.age') END AS age_raw,
       doc IS NULL AS is_corrupt
FROM d"""


def sql_average(spark: SparkSession, people: DataFrame, column: str = "age",
                view: str = "people") -> DataFrame:
    """Register ``people`` as a view and average ``column`` through SQL, nulls ignored."""
    people.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT CAST(AVG(`{column}`) AS DOUBLE) AS avg_{column}, COUNT(`{column}`) AS n FROM {view}")


def run_sql_average(spark: SparkSession, base_dir: str) -> DataFrame:
    (records,) = inputs(spark, base_dir, "person_records")
    return sql_average(spark, json_scan(records))


SQL_AVERAGE_SQL = f"""
SELECT CAST(avg(age) AS DOUBLE) AS avg_age, count(age) AS n FROM ({JSON_SCAN_SQL})"""


def run_people_average_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SQL demo: average integer age over distinct people records."""
    return run_sql_average(spark, base_dir)


PEOPLE_AVERAGE_AGE_SQL = SQL_AVERAGE_SQL

"""Training data of the temperature classifier.

Plausible readings, their 4-degree classes and calendar features, the seeded
train/test split, LibSVM export and import, and class balance per
station-year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routecast.functions.features import (
    band_midpoint, calendar_features, is_plausible, split_label, temperature_class)
from routecast.plans.common import by_partition_files, inputs, write_table
from routecast.plans.sql_parts import READINGS, with_parts
from routecast.session import new_output_dir
from routecast.sources.libsvm import libsvm_scan, libsvm_text, read_libsvm, write_libsvm
from routecast.sources.observations import observation_measures, readings

SY = ["usaf", "wban", "year"]


def plausible_temperature(measures: DataFrame, lo: int = -50, hi: int = 50) -> DataFrame:
    """Readings whose temperature, truncated to whole degrees, lies strictly in (lo, hi)."""
    return (measures.where(is_plausible(F.col("air_temperature"), lo, hi))
            .select("file_path", "line_no", "air_temperature"))


def training_examples(lines: DataFrame) -> DataFrame:
    """Labelled calendar features of every plausible valid reading.

    Columns: file_path, usaf, wban, year, line_no, obs_ts, air_temperature,
    label, features.  Station and year come from the file path.
    """
    r = readings(lines)
    t = F.col("temperature_tenths").cast("double") / F.lit(10.0)
    return (r.where(F.col("temperature_tenths") != 9999)
            .withColumn("air_temperature", t)
            .where(is_plausible(F.col("air_temperature")))
            .select("file_path", *SY, "line_no", "obs_ts", "air_temperature",
                    temperature_class(F.col("air_temperature")).alias("label"),
                    calendar_features(F.col("obs_ts")).alias("features")))


def with_split(examples: DataFrame, seed: int = 1234, train_pct: int = 80) -> DataFrame:
    """Add ``split`` ('train'/'test') keyed on file_path:line_no."""
    key = F.concat_ws(":", F.col("file_path"), F.col("line_no").cast("string"))
    return examples.withColumn("split", split_label(key, seed, train_pct))


# -------------------------------------------------------------- run functions

_PLAUSIBLE_SQL_CTE = """,
meas AS (
  SELECT file_path, line_no, TRY_CAST(substr(line, 88, 5) AS DOUBLE) / 10 AS air_temperature,
         usaf, wban, year, obs_ts
  FROM rd_all WHERE long_enough AND obs_ts IS NOT NULL AND temperature_ok
),
pl AS (SELECT * FROM meas WHERE trunc(air_temperature) > -50 AND trunc(air_temperature) < 50),
ex AS (
  SELECT *, CAST(trunc(air_temperature / 4) + 13 AS INTEGER) AS label,
         [year(timezone('UTC', obs_ts)) / 2016.0, month(timezone('UTC', obs_ts)) / 12.0,
          day(timezone('UTC', obs_ts)) / 31.0, hour(timezone('UTC', obs_ts)) / 24.0,
          minute(timezone('UTC', obs_ts)) / 60.0] AS features
  FROM pl
)"""


def run_plausible_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return plausible_temperature(observation_measures(lines))


PLAUSIBLE_TEMPERATURE_SQL = with_parts(READINGS) + _PLAUSIBLE_SQL_CTE + """
SELECT file_path, line_no, air_temperature FROM pl"""


def run_temperature_class(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return (plausible_temperature(observation_measures(lines))
            .withColumn("label", temperature_class(F.col("air_temperature"))))


TEMPERATURE_CLASS_SQL = with_parts(READINGS) + _PLAUSIBLE_SQL_CTE + """
SELECT file_path, line_no, air_temperature, label FROM ex"""


def run_calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return readings(lines).select("file_path", "line_no", "obs_ts",
                                  calendar_features(F.col("obs_ts")).alias("features"))


CALENDAR_FEATURES_SQL = with_parts(READINGS) + """
SELECT file_path, line_no, obs_ts,
       [year(timezone('UTC', obs_ts)) / 2016.0, month(timezone('UTC', obs_ts)) / 12.0,
        day(timezone('UTC', obs_ts)) / 31.0, hour(timezone('UTC', obs_ts)) / 24.0,
        minute(timezone('UTC', obs_ts)) / 60.0] AS features
FROM rd"""


def run_training_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return training_examples(lines).select(*SY, "line_no", "label", "features")


TRAINING_EXAMPLES_SQL = with_parts(READINGS) + _PLAUSIBLE_SQL_CTE + """
SELECT usaf, wban, year, line_no, label, features FROM ex WHERE year IS NOT NULL"""


def run_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return with_split(training_examples(lines)).select(*SY, "line_no", "split")


TRAIN_TEST_SPLIT_SQL = with_parts(READINGS) + _PLAUSIBLE_SQL_CTE + """
SELECT usaf, wban, year, line_no,
       CASE WHEN ('0x' || substr(md5('1234:' || file_path || ':' || CAST(line_no AS VARCHAR)), 1, 8))::UBIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM ex WHERE year IS NOT NULL"""


def class_distribution(examples: DataFrame) -> DataFrame:
    """Examples per station-year and class, with the class's share of the station-year."""
    counts = examples.groupBy(*SY, "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*SY))
    return counts.withColumn("share", F.col("n") / total)


def run_class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = inputs(spark, base_dir, "obs_lines")
    return class_distribution(training_examples(lines))


CLASS_DISTRIBUTION_SQL = with_parts(READINGS) + _PLAUSIBLE_SQL_CTE + """
SELECT usaf, wban, year, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY usaf, wban, year) AS share
FROM ex WHERE year IS NOT NULL GROUP BY usaf, wban, year, label"""


def run_training_examples_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write LibSVM text per station-year and return the lines written.

    LibSVM text has no room for a line's key.  The keyed lines are kept as a
    table first; the text files are written from it, and it is returned.
    """
    (lines,) = inputs(spark, base_dir, "obs_lines")
    out = (training_examples(lines)
           .select("file_path", *SY, "line_no", "label",
                   libsvm_text(F.col("label"), F.col("features"), integer_label=True).alias("line")))
    out = write_table(out, "training_examples_keyed")
    path = new_output_dir(spark, "training_examples")
    (by_partition_files(out, SY).sortWithinPartitions(*SY, "line_no")
     .select(*SY, F.col("line").alias("value"))
     .write.mode("overwrite").partitionBy(*SY).text(path))
    return out.select("file_path", "line_no", "label", "line")


TRAINING_EXAMPLES_EXPORT_SQL = with_parts(READINGS) + _PLAUSIBLE_SQL_CTE + """
SELECT file_path, line_no, label,
       CAST(label AS VARCHAR) || ' 1:' || CAST(features[1] AS VARCHAR) || ' 2:' || CAST(features[2] AS VARCHAR)
       || ' 3:' || CAST(features[3] AS VARCHAR) || ' 4:' || CAST(features[4] AS VARCHAR)
       || ' 5:' || CAST(features[5] AS VARCHAR) AS line
FROM ex WHERE year IS NOT NULL"""

# ------------------------------------------------------------------ LibSVM

_LIBSVM_SQL = r"""
WITH l AS (
  SELECT DISTINCT file_path, line_no, trim(regexp_replace(line, '[\r\n\t]', ' ', 'g')) AS t
  FROM example_lines
),
tok AS (SELECT file_path, line_no, string_split_regex(t, ' +') AS parts FROM l WHERE t <> ''),
scan AS (
  SELECT file_path, line_no, TRY_CAST(parts[1] AS DOUBLE) AS label,
    list_transform(range(1, 6), lambda j: coalesce(
      (list_filter(list_transform(parts[2:], lambda p: {'i': TRY_CAST(split_part(p, ':', 1) AS INTEGER),
                                                  'v': TRY_CAST(split_part(p, ':', 2) AS DOUBLE)}),
                   lambda x: x.i = j))[1].v, 0.0)) AS features
  FROM tok
)"""


def run_libsvm_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    (example_lines,) = inputs(spark, base_dir, "example_lines")
    return libsvm_scan(example_lines)


LIBSVM_SCAN_SQL = _LIBSVM_SQL + """
SELECT file_path, line_no, label, features FROM scan"""


def run_libsvm_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the scanned examples as LibSVM text and read them back with their keys."""
    (example_lines,) = inputs(spark, base_dir, "example_lines")
    examples = libsvm_scan(example_lines)
    path = new_output_dir(spark, "libsvm_export")
    write_libsvm(examples, path)
    return read_libsvm(spark, path, examples.select("file_path", "line_no"))


LIBSVM_EXPORT_SQL = LIBSVM_SCAN_SQL


def run_class_band_midpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    (example_lines,) = inputs(spark, base_dir, "example_lines")
    scanned = libsvm_scan(example_lines).where(F.col("label") == F.floor("label"))
    return scanned.select("file_path", "line_no", F.col("label").cast("int").alias("label"),
                          band_midpoint(F.col("label")).alias("midpoint"))


CLASS_BAND_MIDPOINT_SQL = _LIBSVM_SQL + """
SELECT file_path, line_no, CAST(label AS INTEGER) AS label,
       CAST(4 * (CAST(label AS INTEGER) - 13) + 2 * sign(CAST(label AS INTEGER) - 13) AS INTEGER) AS midpoint
FROM scan WHERE label = floor(label)"""


def classification_accuracy(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Share of rows whose prediction equals the label, overall or per group."""
    rows = scored.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    correct = (F.col("label").cast("double") == F.col("prediction").cast("double")).cast("int")
    grouped = rows.groupBy(*(by or []))
    return grouped.agg(F.avg(correct).alias("accuracy"), F.count(F.lit(1)).alias("n"))


def run_classification_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per file of fixed predictions: off by one class on every fourth line."""
    (example_lines,) = inputs(spark, base_dir, "example_lines")
    scored = libsvm_scan(example_lines).withColumn(
        "prediction", F.when(F.col("line_no") % 4 == 0, F.col("label") + 1).otherwise(F.col("label")))
    return classification_accuracy(scored, ["file_path"])


CLASSIFICATION_ACCURACY_SQL = _LIBSVM_SQL + """
SELECT file_path, avg(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS accuracy, count(*) AS n
FROM (SELECT *, CASE WHEN line_no % 4 = 0 THEN label + 1 ELSE label END AS prediction FROM scan)
WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY file_path"""

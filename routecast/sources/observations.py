"""Decoding of fixed-width archive lines into typed observations.

All decoding is a single projection of substring and cast expressions, so it
stays inside whole-stage code generation and Catalyst prunes the fields a job
does not use.  Bad lines never fail a job: they are flagged (``is_valid``) and
routed to a quarantine with the first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.functions.layout import (
    MANDATORY_LENGTH, PRESSURE_MISSING, TEMPERATURE_MISSING, field, field_columns)
from routecast.functions.text import decimal_text_to_double
from routecast.sources.archive import distinct_lines, path_parts

TEMPERATURE_FIELD = r"^[+-][0-9]{4}$"
DATETIME_FIELD = r"^[0-9]{12}$"


def _line_checks(line: Column) -> dict[str, Column]:
    date_time = F.concat(field(line, 16, 8), field(line, 24, 4))
    ts = F.when(date_time.rlike(DATETIME_FIELD),
                F.try_to_timestamp(date_time, F.lit("yyyyMMddHHmm")))
    temperature = field(line, 88, 5)
    return {
        "long_enough": F.length(line) >= MANDATORY_LENGTH,
        "obs_ts": ts,
        "temperature_ok": F.coalesce(temperature.rlike(TEMPERATURE_FIELD), F.lit(False)),
    }


def obs_timestamp(line: Column) -> Column:
    """UTC instant of the date (yyyyMMdd) and time (HHmm) fields.

    Null if it is impossible or the line lacks a part of its mandatory section.
    """
    checks = _line_checks(line)
    return F.when(checks["long_enough"], checks["obs_ts"])


def observation_decode(lines: DataFrame) -> DataFrame:
    """Split each distinct archive line into its layout fields.

    Columns: file_path, line_no, usaf_file, wban_file, year, the layout fields
    (as text), temperature_tenths, is_valid.  A line is valid when it has the
    full mandatory section, a real date and time, and a temperature field of
    a sign and four digits.
    """
    line = F.col("line")
    checks = _line_checks(line)
    parts = path_parts(F.col("file_path"))
    valid = checks["long_enough"] & checks["obs_ts"].isNotNull() & checks["temperature_ok"]
    fields = field_columns(line)
    return distinct_lines(lines).select(
        "file_path", "line_no",
        parts["usaf"].alias("usaf_file"), parts["wban"].alias("wban_file"),
        parts["year"].alias("year"),
        *fields,
        F.when(valid, F.substring(line, 88, 5).cast("int")).alias("temperature_tenths"),
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    )


def observation_quarantine(lines: DataFrame) -> DataFrame:
    """Distinct lines that cannot be decoded, with the first failing check.

    Reasons, in order: ``short``, ``bad_datetime``, ``bad_temperature``.
    """
    line = F.col("line")
    checks = _line_checks(line)
    reason = (F.when(~checks["long_enough"], F.lit("short"))
              .when(checks["obs_ts"].isNull(), F.lit("bad_datetime"))
              .when(~checks["temperature_ok"], F.lit("bad_temperature")))
    return (distinct_lines(lines.select("file_path", "line_no", "line"))
            .select("file_path", "line_no", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def observation_timestamps(lines: DataFrame) -> DataFrame:
    """One row per distinct line with its UTC instant (null when impossible)."""
    return distinct_lines(lines.select(
        "file_path", "line_no", obs_timestamp(F.col("line")).alias("obs_ts")))


def readings(lines: DataFrame, keep_line: bool = False, keep_ingested: bool = False,
             distinct: bool = True) -> DataFrame:
    """Valid distinct readings keyed by the station-year of their file.

    Columns: usaf, wban, year (from the file path), file_path, line_no, obs_ts,
    temperature_tenths, and optionally line and ingested_at.  Lines of files
    whose path is not an archive path keep null station keys.

    Repeated deliveries are identical rows, so lines are decoded first and
    the copies dropped on the narrow decoded rows: the shuffle carries a few
    typed columns instead of the whole line text.  ``distinct=False`` keeps
    the copies for callers whose own aggregate absorbs them.
    """
    line = F.col("line")
    checks = _line_checks(line)
    parts = path_parts(F.col("file_path"))
    valid = checks["long_enough"] & checks["obs_ts"].isNotNull() & checks["temperature_ok"]
    extra = ([line] if keep_line else []) + ([F.col("ingested_at")] if keep_ingested else [])
    decoded = (lines.where(valid)
               .select(parts["usaf"].alias("usaf"), parts["wban"].alias("wban"),
                       parts["year"].alias("year"), "file_path", "line_no",
                       checks["obs_ts"].alias("obs_ts"),
                       F.substring(line, 88, 5).cast("int").alias("temperature_tenths"),
                       *extra))
    return distinct_lines(decoded) if distinct else decoded


def observation_measures(lines: DataFrame, keep_time: bool = False) -> DataFrame:
    """Typed measures of each valid distinct reading in natural units.

    latitude and longitude in degrees, air temperature in degrees Celsius and
    sea-level pressure in hPa; the missing markers are flagged and keep their
    scaled value (999.9 and 9999.9).  ``keep_time`` adds obs_ts.
    """
    line = F.col("line")
    checks = _line_checks(line)
    valid = checks["long_enough"] & checks["obs_ts"].isNotNull() & checks["temperature_ok"]
    temp = F.substring(line, 88, 5)
    pressure = F.substring(line, 100, 5)
    return distinct_lines(
        lines.where(valid)
        .select("file_path", "line_no", *([checks["obs_ts"].alias("obs_ts")] if keep_time else []),
                (decimal_text_to_double(F.substring(line, 29, 6)) / 1000).alias("latitude"),
                (decimal_text_to_double(F.substring(line, 35, 7)) / 1000).alias("longitude"),
                (decimal_text_to_double(temp) / 10).alias("air_temperature"),
                (temp == TEMPERATURE_MISSING).alias("temperature_missing"),
                (decimal_text_to_double(pressure) / 10).alias("sea_level_pressure"),
                (pressure == PRESSURE_MISSING).alias("pressure_missing")))


def observation_rows(lines: DataFrame) -> DataFrame:
    """Valid distinct lines as typed observations, markers turned into nulls.

    Columns: file_path, line_no, usaf, wban, year, obs_ts, temperature,
    temperature_missing, dew_point, pressure, ingested_at.  Repeated deliveries
    of a line are identical copies and count once.
    """
    line = F.col("line")
    checks = _line_checks(line)
    valid = checks["long_enough"] & checks["obs_ts"].isNotNull() & checks["temperature_ok"]
    parts = path_parts(F.col("file_path"))
    temp = F.substring(line, 88, 5)
    dew = F.substring(line, 94, 5)
    pressure = F.substring(line, 100, 5)
    return distinct_lines(
        lines.where(valid)
        .select("file_path", "line_no",
                parts["usaf"].alias("usaf"), parts["wban"].alias("wban"),
                parts["year"].alias("year"),
                checks["obs_ts"].alias("obs_ts"),
                F.when(temp != TEMPERATURE_MISSING, temp.cast("int") / 10).alias("temperature"),
                (temp == TEMPERATURE_MISSING).alias("temperature_missing"),
                F.when(dew != TEMPERATURE_MISSING, decimal_text_to_double(dew) / 10).alias("dew_point"),
                F.when(pressure != PRESSURE_MISSING, decimal_text_to_double(pressure) / 10).alias("pressure"),
                "ingested_at"))

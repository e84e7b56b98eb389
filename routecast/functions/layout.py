"""Fixed-width layout of an archive observation record.

Each entry is (column, 1-based position, length).  These are the mandatory
105 characters of a surface observation line; an optional additional-data
section may follow and is not decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions and lengths of the mandatory section, in record order.
RECORD_LAYOUT = [
    ("additional_length", 1, 4),
    ("usaf", 5, 6),
    ("wban", 11, 5),
    ("obs_date", 16, 8),
    ("obs_time", 24, 4),
    ("source_flag", 28, 1),
    ("latitude", 29, 6),
    ("longitude", 35, 7),
    ("report_type", 42, 5),
    ("elevation", 47, 5),
    ("call_letters", 52, 5),
    ("qc_process", 57, 4),
    ("wind_direction", 61, 3),
    ("wind_direction_quality", 64, 1),
    ("wind_type", 65, 1),
    ("wind_speed", 66, 4),
    ("wind_speed_quality", 70, 1),
    ("ceiling_height", 71, 5),
    ("ceiling_quality", 76, 1),
    ("ceiling_determination", 77, 1),
    ("cavok", 78, 1),
    ("visibility", 79, 6),
    ("visibility_quality", 85, 1),
    ("visibility_variability", 86, 1),
    ("visibility_variability_quality", 87, 1),
    ("air_temperature", 88, 5),
    ("air_temperature_quality", 93, 1),
    ("dew_point", 94, 5),
    ("dew_point_quality", 99, 1),
    ("sea_level_pressure", 100, 5),
    ("sea_level_pressure_quality", 105, 1),
]

# Length of the mandatory section; shorter lines cannot be decoded.
MANDATORY_LENGTH = 105

# Missing-value markers of the measures.
TEMPERATURE_MISSING = "+9999"      # air temperature and dew point, tenths of a degree
PRESSURE_MISSING = "99999"         # sea-level pressure, tenths of a hectopascal


def field(line: Column, pos: int, length: int) -> Column:
    """The substring at ``pos``; null when the line ends before the field starts."""
    return F.when(F.length(line) >= pos, F.substring(line, pos, length))


def field_columns(line: Column) -> list[Column]:
    """Every layout field of ``line`` as a named string column."""
    return [field(line, pos, length).alias(name) for name, pos, length in RECORD_LAYOUT]

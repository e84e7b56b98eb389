"""Training labels and features of the temperature classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plausible readings: lo < trunc(temperature) < hi, in whole degrees.
PLAUSIBLE_LO = -50
PLAUSIBLE_HI = 50
# Classes are 4-degree bands: trunc(t / 4) + 13, so labels run 1..25 and the
# network has 26 outputs (class 0 is never a label).
CLASS_WIDTH = 4
CLASS_OFFSET = 13
NUM_CLASSES = 26
# Divisors of the five calendar features: year, month, day, hour, minute.
CALENDAR_DIVISORS = (2016.0, 12.0, 31.0, 24.0, 60.0)


def truncate(x: Column) -> Column:
    """Truncate a double toward zero."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))


def is_plausible(temperature: Column, lo: int = PLAUSIBLE_LO, hi: int = PLAUSIBLE_HI) -> Column:
    t = truncate(temperature)
    return (t > F.lit(lo)) & (t < F.lit(hi))


def temperature_class(temperature: Column, width: int = CLASS_WIDTH,
                      offset: int = CLASS_OFFSET) -> Column:
    """trunc(t / width) + offset, truncating toward zero (not floor)."""
    return (truncate(temperature / F.lit(float(width))) + F.lit(offset)).cast("int")


def band_midpoint(label: Column) -> Column:
    """Representative temperature of a class: 4k + 2 sign(k) with k = label - 13."""
    k = label.cast("int") - F.lit(CLASS_OFFSET)
    return (F.lit(CLASS_WIDTH) * k + F.lit(2) * F.signum(k).cast("int")).cast("int")


def calendar_features(ts: Column) -> Column:
    """[year/2016, month/12, day/31, hour/24, minute/60] of a UTC instant, as doubles."""
    parts = [F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts)]
    return F.array(*[p.cast("double") / F.lit(d) for p, d in zip(parts, CALENDAR_DIVISORS)])


def split_bucket(key: Column, seed: int = 1234) -> Column:
    """0..99 from the first 8 hex digits of md5('seed:key'), read as an unsigned number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))


def split_label(key: Column, seed: int = 1234, train_pct: int = 80) -> Column:
    """'train' for buckets below ``train_pct``, else 'test'; independent of partitioning."""
    return F.when(split_bucket(key, seed) < F.lit(train_pct), F.lit("train")).otherwise(F.lit("test"))

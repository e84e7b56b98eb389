"""Instants as text and instant arithmetic in whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text of an ETA, UTC, millisecond precision, e.g.
# 2016-04-08T12:10:00.000Z.  Requires the session time zone to be UTC.
ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def iso_text(ts: Column) -> Column:
    return F.date_format(ts, ISO_MILLIS_UTC)


def plus_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` shifted by a whole number of seconds, keeping sub-second parts."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("long") * F.lit(1_000_000))


def epoch_hour(ts: Column) -> Column:
    """Whole hours since the epoch (floor), the bin of an instant."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")

"""Arrival times and look-back years of waypoints.

The trip's duration is split into ``n_points`` equal whole-second steps, the
division truncating toward zero before the step is multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.functions.timefmt import iso_text, plus_seconds

FORWARD = "forward"
COUNTDOWN = "countdown"
# The UTC year of the departure and those before it.
LOOKBACK_YEARS = 5


def step_seconds() -> Column:
    """``duration_s div n_points``, truncating toward zero."""
    return F.expr("duration_s div n_points")


def eta_offset(mode: str = FORWARD) -> Column:
    """Seconds from ``as_of`` to the waypoint ``idx``.

    forward: step * idx, so the last point is reached at the end of the trip.
    countdown: step * (n_points - idx - 1), which counts down and puts the
    last point one step before ``as_of``.
    """
    if mode == FORWARD:
        return step_seconds() * F.col("idx")
    if mode == COUNTDOWN:
        return step_seconds() * (F.col("n_points") - F.col("idx") - 1)
    raise ValueError(f"unknown eta mode {mode!r}")


def with_eta(waypoints: DataFrame, mode: str = FORWARD) -> DataFrame:
    """Add ``eta`` (timestamp) and ``datetime`` (its ISO text in UTC)."""
    eta = plus_seconds(F.col("as_of"), eta_offset(mode))
    return (waypoints.withColumn("eta", eta)
            .withColumn("datetime", iso_text(F.col("eta"))))


def lookback_years(waypoints: DataFrame, years: int = LOOKBACK_YEARS) -> DataFrame:
    """Expand each waypoint to its look-back years.

    ``year`` runs from the UTC year of ``as_of`` (slot 1) down to ``years``
    before it; the ETA's own year plays no part.
    """
    return (waypoints
            .withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(years))))
            .withColumn("year", (F.year("as_of") - F.col("slot") + 1).cast("int")))

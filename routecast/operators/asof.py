"""Nearest reading in time: a two-sided as-of join without tolerance.

For a waypoint and each of its matched station-years, the gap of a reading is
``floor(|obs_ts - eta| / resolution_s)``.  The least gap wins, then the later
year, then the smaller line number.  Because of the whole-unit truncation the
answer is not always the reading nearest in continuous time, so the join is
done in three exact steps:

1. ``possible_targets`` leaves out the station-years that cannot win.  From the
   first and last reading of each follows a least and a greatest gap, so usually
   one of a waypoint's station-years stays.
2. An hourly index gives, for every hour that some waypoint asks about, the last
   reading before it and the first after it.  Together with whether the hour
   itself holds readings, this tells in which few hours the readings with the
   least gap lie, on both sides of the ETA.
3. Those hours are fetched with one equi-join on (station-year, hour); each gives
   its best reading, and the best of a waypoint's hours is taken.

No window ever holds waypoints, and a busy station costs no more than a quiet
one.  Readings are reduced to one row per station-year and hour, with the smallest
line number of each minute.  These bins are built once and kept in the shared
folder; a stream builds them once when it starts and hands them to every
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.functions.timefmt import epoch_hour
from routecast.session import saved

SY = ["usaf", "wban", "year"]
HOUR_MICROS = 3_600_000_000
# Sets of wanted station-years up to this many rows are broadcast to the
# reading scan (at most stations x look-back years, a few dozen bytes each);
# larger sets are joined by shuffle.
MAX_BROADCAST_KEYS = 2_000_000
# The minute summary packs a line number and a temperature in tenths into one
# long, line_no * 2**15 + (temperature_tenths + 9999): a valid temperature
# field is a sign and four digits, so the offset value fits in 15 bits, and
# line numbers below 2**48 keep the product inside a long.
PACK_SHIFT = 32768
TEMPERATURE_OFFSET = 9999


def _hour_of_micros(micros: Column) -> Column:
    return F.floor(micros / F.lit(HOUR_MICROS)).cast("long")


def minute_summary(readings: DataFrame, bins: tuple[str, ...] = ()) -> DataFrame:
    """One row per station-year and reading instant: smallest line and its temperature.

    The pair is packed into one long so that the least line is a plain
    ``min``: a hash aggregate, combined map-side, where a struct-valued
    aggregate would sort every reading.  Copies of a line fall together.  ``bins``
    names columns that follow from the instant and stay.
    """
    packed = F.col("line_no") * F.lit(PACK_SHIFT) + (F.col("temperature_tenths") + F.lit(TEMPERATURE_OFFSET))
    return (readings.groupBy(*SY, *bins, "obs_ts").agg(F.min(packed).alias("p"))
            .select(*SY, *bins, "obs_ts",
                    F.expr(f"(p - pmod(p, {PACK_SHIFT})) div {PACK_SHIFT}").alias("line_no"),
                    F.expr(f"pmod(p, {PACK_SHIFT}) - {TEMPERATURE_OFFSET}").cast("int")
                    .alias("temperature_tenths")))


def hourly_bins(readings: DataFrame) -> DataFrame:
    """Non-empty hours of each station-year with their sorted reading minutes.

    The readings are dealt out by hour first, so both aggregates work in place.
    """
    dealt = (readings.select(*SY, epoch_hour(F.col("obs_ts")).alias("hour"), "obs_ts", "line_no", "temperature_tenths")
             .repartition(*SY, "hour"))
    return (minute_summary(dealt, ("hour",)).groupBy(*SY, "hour")
            .agg(F.sort_array(F.collect_list(
                     F.struct("obs_ts", "line_no", "temperature_tenths"))).alias("obs"),
                 F.min("obs_ts").alias("first_ts"), F.max("obs_ts").alias("last_ts")))


def reading_bins(readings: DataFrame, skip_missing: bool = True,
                 station_years: DataFrame | None = None) -> DataFrame:
    """Hourly bins of candidate readings, optionally of chosen station-years only.

    ``readings``: usaf, wban, year, line_no, obs_ts, temperature_tenths; copies
    of a line may be present.  With ``skip_missing`` the missing marker 9999
    is no candidate.  ``station_years`` (usaf, wban, year, distinct) is
    counted and broadcast below ``MAX_BROADCAST_KEYS`` rows, so the reading
    scan is filtered in place and never shuffled on the station key, where
    one busy station would load a single task.
    """
    cand = readings
    if skip_missing:
        cand = cand.where(F.col("temperature_tenths") != 9999)
    if station_years is not None:
        keys = station_years.select(*SY)
        small = keys.count() <= MAX_BROADCAST_KEYS
        cand = cand.join(F.broadcast(keys) if small else keys, SY, "left_semi")
    return hourly_bins(cand)


def _gap(micros: Column, resolution_s: int) -> Column:
    """Whole units in a distance of ``micros``.

    The distance is not negative, so truncating the quotient is a floor; both operands are
    whole microseconds far below 2**53, so the double quotient never crosses an integer.
    """
    return (micros.cast("long") / F.lit(int(resolution_s) * 1_000_000)).cast("long")


def possible_targets(waypoints: DataFrame, bins: DataFrame, most: int, resolution_s: int = 3600) -> DataFrame:
    """The station-years of each waypoint that may hold its nearest reading.

    ``waypoints``: eta, ``stations`` (an array of up to ``most`` structs with usaf, wban and
    year) and any other columns.  A station-year is left out if even the near end of its
    readings is more units away than some reading of another one.  Returns a row per
    station-year left, with usaf, wban and year in place of ``stations``.
    """
    spans = bins.groupBy(*SY).agg(F.min("first_ts").alias("__first"), F.max("last_ts").alias("__last")).toDF(
        "__usaf", "__wban", "__year", "__first", "__last")
    micros, spans = F.unix_micros("eta"), saved(spans)
    sized = F.broadcast if spans.count() <= MAX_BROADCAST_KEYS else lambda frame: frame
    rows, found = waypoints, []
    for i in range(most):
        station = F.get("stations", F.lit(i))
        here = (F.col("__usaf") == station["usaf"]) & (F.col("__wban") == station["wban"]) & (F.col("__year") == station["year"])
        before, after = F.unix_micros("__first") - micros, micros - F.unix_micros("__last")
        reach = F.struct(station["usaf"].alias("usaf"), station["wban"].alias("wban"), station["year"].alias("year"),
                         _gap(F.greatest(before, after, F.lit(0)), resolution_s).alias("least"),
                         _gap(F.least(F.abs(before), F.abs(after)), resolution_s).alias("greatest"))
        rows = (rows.join(sized(spans), here, "left")
                .withColumn(f"__reach{i}", F.when(F.col("__first").isNotNull(), reach)).drop(*spans.columns))
        found.append(F.col(f"__reach{i}"))
    rows = rows.withColumn("__reach", F.array_compact(F.array(*found))).drop(*[f"__reach{i}" for i in range(most)])
    rows = rows.withColumn("__bound", F.array_min("__reach.greatest"))
    left = F.filter("__reach", lambda reach: reach["least"] <= F.col("__bound"))
    others = [name for name in waypoints.columns if name != "stations"]
    return rows.select(*others, F.explode(left).alias("s")).select(*others, "s.usaf", "s.wban", "s.year")


def hourly_index(bins: DataFrame, probe_hours: DataFrame) -> DataFrame:
    """What lies around each hour that waypoints ask about.

    ``probe_hours``: usaf, wban, year, hour, distinct.  Returns these with prev_ts (last
    reading in an earlier hour), next_ts (first reading in a later hour) and filled
    (whether the hour itself holds readings).  A partition holds one station-year, at most
    its non-empty hours plus its distinct probe hours, whatever the number of waypoints.
    """
    nothing = F.lit(None).cast("timestamp")
    rows = (bins.select(*SY, "hour", "first_ts", "last_ts", F.lit(False).alias("asked"))
            .unionByName(probe_hours.select(*SY, "hour", nothing.alias("first_ts"), nothing.alias("last_ts"), F.lit(True).alias("asked"))))
    # Both frames grow from the partition start, which Spark evaluates in one
    # pass; a frame ending at UNBOUNDED FOLLOWING would be re-aggregated per row.
    before = Window.partitionBy(*SY).orderBy("hour")
    after = Window.partitionBy(*SY).orderBy(F.desc("hour")).rangeBetween(Window.unboundedPreceding, -1)
    return (rows.select(*SY, "hour", "asked",
                        F.max("last_ts").over(before.rangeBetween(Window.unboundedPreceding, -1)).alias("prev_ts"),
                        F.min("first_ts").over(after).alias("next_ts"),
                        F.max("last_ts").over(before.rangeBetween(0, 0)).isNotNull().alias("filled"))
            .where("asked").drop("asked"))


def nearest_observation(targets: DataFrame, readings: DataFrame | None = None,
                        resolution_s: int = 3600, skip_missing: bool = True,
                        bins: DataFrame | None = None) -> DataFrame:
    """Reading of the matched station-years closest to the ETA in whole units.

    ``targets``: request_id, idx, eta, usaf, wban, year (one row per matched
    look-back year).  ``readings``: usaf, wban, year, line_no, obs_ts,
    temperature_tenths (valid readings, station-year from the file; copies of
    a line may be present).  Instead of readings, ``bins`` may hold the
    hourly bins of ``reading_bins`` built beforehand with the same
    ``skip_missing``.  Returns request_id, idx, obs_year, line_no, obs_ts,
    gap, temperature, temperature_tenths for every waypoint with at least one
    candidate.  The missing marker 9999 is skipped with ``skip_missing`` and
    otherwise reads as 999 degrees.
    """
    if resolution_s < 1:
        raise ValueError("resolution_s must be a positive number of seconds")
    unit = int(resolution_s) * 1_000_000
    if bins is None:
        if readings is None:
            raise ValueError("give the readings or their hourly bins")
        bins = saved(reading_bins(readings, skip_missing, targets.select(*SY).distinct()))

    keyed = targets.select("request_id", "idx", "eta", *SY, epoch_hour(F.col("eta")).alias("hour"))
    looked = keyed.join(hourly_index(bins, keyed.select(*SY, "hour").distinct()), SY + ["hour"])
    eta = F.unix_micros("eta")

    def hours(first: Column, last: Column) -> Column:
        return F.sequence(_hour_of_micros(first), _hour_of_micros(last))

    # An hour with readings has one less than an hour away.  Around an empty one the
    # least gap is known, and its readings lie in two windows one unit wide.
    reach = F.lit(((HOUR_MICROS - 1) // unit + 1) * unit)
    gap = _gap(F.least(eta - F.unix_micros("prev_ts"), F.unix_micros("next_ts") - eta), resolution_s)
    near, far = gap * unit, (gap + 1) * unit
    wanted = (F.when(F.col("filled"), hours(eta - reach, eta + reach))
              .when(gap.isNotNull(), F.array_distinct(F.concat(hours(eta - far, eta - near), hours(eta + near, eta + far)))))
    probes = looked.select("request_id", "idx", "eta", *SY, F.explode(wanted).alias("hour"))
    best_of_hour = F.array_min(F.transform("obs", lambda o: F.struct(
        _gap(F.abs(F.unix_micros(o["obs_ts"]) - eta), resolution_s).alias("gap"), (-F.col("year")).alias("neg_year"),
        o["line_no"].alias("line_no"), o["obs_ts"].alias("obs_ts"), o["temperature_tenths"].alias("temperature_tenths"))))
    best = (probes.join(bins.select(*SY, "hour", "obs"), SY + ["hour"]).select("request_id", "idx", best_of_hour.alias("b"))
            .groupBy("request_id", "idx").agg(F.min("b").alias("b")))
    return best.select(
        "request_id", "idx",
        (-F.col("b.neg_year")).alias("obs_year"),
        "b.line_no", "b.obs_ts", "b.gap",
        F.expr("b.temperature_tenths div 10").cast("int").alias("temperature"),
        "b.temperature_tenths")

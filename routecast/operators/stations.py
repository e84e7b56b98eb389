"""Station candidates and the nearest-station join.

Distance is planar in degrees, ``sqrt(dlat^2 + dlng^2)``, with no wrap at the
antimeridian and no search radius.  The least distance wins and, on equal
distance, the later catalogue line (larger ``catalog_line``).

The join is an exact nearest neighbour search written as equi-joins.  The map is
split into squares until each has a short list of the stations that can be the
nearest to some place in it, so a crowded region costs a place no more than an
empty one, and every answer is final.

The search for several stations bins both sides into square cells of side ``c`` and
each place meets the 3 x 3 block of cells around it.  Every station outside that
block lies farther than ``c``, so a k-th distance below ``c`` is final.  Places left
undecided move on to cells four times wider, and at last meet all candidates of
their year.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.session import cut_lineage, saved

# Cell sides in degrees.  A search begins where a cell holds about one station and
# takes every second one from there; powers of two keep the binning exact in floating point.
DEFAULT_CELLS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, 128.0, 256.0)


def available_stations(stations: DataFrame, manifest: DataFrame) -> DataFrame:
    """Catalogue lines that are candidates in a year.

    A cleaned line with both coordinates pairs with every manifest year of
    its (usaf, wban).  Columns: catalog_line, usaf, wban, year, lat, lng.
    """
    years = manifest.select("usaf", "wban", "year").distinct()
    located = stations.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return (located.join(years, ["usaf", "wban"])
            .select("catalog_line", "usaf", "wban", "year", "lat", "lng"))


def _cell(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("long")


def _distance(lat: Column, lng: Column, s_lat: Column, s_lng: Column) -> Column:
    dlat = lat - s_lat
    dlng = lng - s_lng
    return F.sqrt(dlat * dlat + dlng * dlng)


PROBE_KEY = ["year", "lat", "lng"]

# Candidate tables up to this many rows are broadcast to every task (about
# 40 bytes a row); larger ones are shuffled on the cell key instead.
MAX_BROADCAST_ROWS = 2_000_000
# The same for tables of squares, in which a candidate takes about 1,000 bytes.
MAX_BLOCK_ROWS = 500_000
# Added to bounds on distances, against rounding.
ROUNDING = 1e-9
# Whole-globe extent in square degrees, to size the first grid.
GLOBE_AREA = 180.0 * 360.0


# The map of stations, in degrees to both sides of zero; some places are written beyond a pole.
MAP_LAT, MAP_LNG = 128.0, 192.0
# Squares of the map are split while they hold more stations, down to half of this side.
MOST_AROUND = 24
FINEST_CELL = 0.5
# So many of the finest sides are looked up; wider squares are always split.
LOOKUP_SIDES = 3


def block_sides(size: float) -> list[float]:
    """Sides of the map's squares, each a quarter of the one before, down to half of ``size``."""
    sides = [size / 2]
    while sides[0] <= 16:
        sides.insert(0, 4 * sides[0])
    return sides


def first_cell(n_candidates_per_year: float, cells: tuple[float, ...] = DEFAULT_CELLS) -> int:
    """Index of the first grid to try: about one station per cell on average."""
    if n_candidates_per_year <= 0:
        return len(cells) - 1
    spacing = math.sqrt(GLOBE_AREA / n_candidates_per_year)
    for i, size in enumerate(cells):
        if size >= spacing:
            return i
    return len(cells) - 1


def station_blocks(stations: DataFrame, size: float = FINEST_CELL) -> DataFrame:
    """Squares of the map, each with the stations of a year that may be the nearest to some place in it.

    Squares near a station are split into 16 as long as they have more than ``MOST_AROUND``
    stations, down to half cells of ``size``.  A station is left out if the one nearest
    to the centre or to a corner is nearer to all of the square, so the lists are complete,
    however far the stations are.  Columns: block_year, block_side (in degrees), block_x, block_y (whole
    numbers of sides) and the array ``around`` of lat, lng and catalog_line.  A square of side 0
    has all stations of its year, for places off the map.
    """
    sides = block_sides(size)
    everywhere = (stations.groupBy(F.col("year").alias("block_year")).agg(F.collect_list(F.struct("lat", "lng", "catalog_line")).alias("around"))
                  .select("block_year", F.lit(0.0).alias("block_side"), *[F.lit(0).cast("long").alias(x) for x in ("block_x", "block_y")], "around"))

    def split(blocks: DataFrame, side: float, xs: Column, ys: Column) -> DataFrame:
        lat, lng = (F.col("block_x") + 0.5) * side, (F.col("block_y") + 0.5) * side

        def apart(s: Column, down: float, left: float) -> Column:
            """Squared distance from the centre, moved by parts of a side."""
            dlat, dlng = s["lat"] - lat - down * side, s["lng"] - lng - left * side
            return dlat * dlat + dlng * dlng

        def first(down: float, left: float) -> Column:
            return F.array_min(F.transform("around", lambda s: F.struct(apart(s, down, left).alias("far"), s["lat"].alias("lat"), s["lng"].alias("lng"))))

        def outdone(s: Column, by: Column) -> Column:
            """Whether ``by`` is nearer to all of the square, that is to each corner."""
            return apart(s, 0, 0) - apart(by, 0, 0) > side * (F.abs(s["lat"] - by["lat"]) + F.abs(s["lng"] - by["lng"])) + ROUNDING

        firsts = F.array(*[first(*place) for place in ((0, 0), (-0.5, -0.5), (-0.5, 0.5), (0.5, -0.5), (0.5, 0.5))])
        # As a lambda's variable the first ones are found once a square, not once a station.
        kept = F.get(F.transform(F.array(firsts), lambda best: F.struct(
            F.filter("around", lambda s: ~F.exists(best, lambda by: outdone(s, by))).alias("around"),
            (F.get(best, F.lit(0))["far"] <= 4 * side * side).alias("near"))), F.lit(0))
        return (blocks.withColumn("block_x", F.explode(xs)).withColumn("block_y", F.explode(ys)).repartition("block_year", "block_x", "block_y")
                .select("block_year", F.lit(side).alias("block_side"), "block_x", "block_y", F.explode(F.array(kept)).alias("kept"))
                .select("block_year", "block_side", "block_x", "block_y", "kept.around", "kept.near"))

    def inside(x: str) -> Column:
        return F.sequence(4 * F.col(x), 4 * F.col(x) + 3)

    def across(degrees: float) -> Column:
        return F.sequence(F.lit(int(-degrees / sides[0])).cast("long"), F.lit(int(degrees / sides[0]) - 1).cast("long"))

    blocks, done = split(everywhere, sides[0], across(MAP_LAT), across(MAP_LNG)), [everywhere]
    for side in sides[1:]:
        full = F.lit(True)
        if 4 * side in sides[-LOOKUP_SIDES:]:
            full = F.col("near") & (F.size("around") > MOST_AROUND)
            done.append(blocks.where(~full).drop("near"))
        blocks = split(blocks.where(full), side, inside("block_x"), inside("block_y"))
    return reduce(DataFrame.unionByName, [*done, blocks.drop("near")])


def with_stations(waypoints: DataFrame, candidates: DataFrame, years: list[Column],
                  size: float = FINEST_CELL, checkpoint_rounds: bool = True,
                  max_broadcast_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """``waypoints`` with their nearest candidate in each of ``years``.

    ``waypoints``: lat, lng and any other columns; every row stays.  ``candidates``: year,
    catalog_line, usaf, wban, lat, lng.  Adds ``stations``, an array of year, catalog_line,
    usaf, wban and distance_deg in the order of ``years``, without the years that have no
    answer.

    A waypoint meets the stations around it as one row of a table of blocks, and picks the
    nearest within its own row, so neither pairs nor waypoints are shuffled.
    """
    keep = saved if checkpoint_rounds else lambda frame: frame
    # Equal positions in a year: only the latest line can ever win.
    cands = keep(candidates.groupBy("year", "lat", "lng")
                 .agg(F.max_by(F.struct("catalog_line", "usaf", "wban"), "catalog_line").alias("s"))
                 .select("year", "lat", "lng", "s.catalog_line", "s.usaf", "s.wban"))
    sized = F.broadcast if cands.count() <= max_broadcast_rows else lambda frame: frame
    names = (cands.groupBy("catalog_line").agg(F.min(F.struct("usaf", "wban")).alias("name"))
             .select(F.col("catalog_line").alias("named_line"), "name"))
    # Written in any case: many joins read it, and a plan that repeats its steps takes long to make.
    blocks = saved(station_blocks(cands, size))
    lat, lng = F.col("lat"), F.col("lng")
    on_map = (lat >= -MAP_LAT) & (lat < MAP_LAT) & (lng >= -MAP_LNG) & (lng < MAP_LNG)
    sides, points, found = block_sides(size)[-LOOKUP_SIDES:], waypoints, []
    for i, year in enumerate(years):
        lists = []
        for j, side in enumerate(sides):
            # Places off the map are looked up once, in the square that has all stations.
            elsewhere = F.lit(0 if j == 0 else None)
            here = ((F.col("block_year") == year) & (F.col("block_side") == F.when(on_map, F.lit(side)).otherwise(elsewhere))
                    & (F.col("block_x") == F.when(on_map, _cell(lat, side)).otherwise(elsewhere))
                    & (F.col("block_y") == F.when(on_map, _cell(lng, side)).otherwise(elsewhere)) & lat.isNotNull() & lng.isNotNull())
            points = points.join(sized(blocks), here, "left").withColumn(f"__around{j}", F.col("around")).drop(*blocks.columns)
            lists.append(f"__around{j}")
        nearest = F.array_min(F.transform(F.coalesce(*lists), lambda s: F.struct(
            _distance(lat, lng, s["lat"], s["lng"]).alias("distance_deg"), (-s["catalog_line"]).alias("neg_line"))))
        best = f"__best{i}"
        points = points.withColumn(best, nearest).drop(*lists)
        points = (points.join(sized(names), F.col("named_line") == -F.col(f"{best}.neg_line"), "left")
                  .withColumn(f"__name{i}", F.col("name")).drop(*names.columns))
        found.append(F.when(F.col(best).isNotNull(), F.struct(
            year.cast("int").alias("year"), (-F.col(f"{best}.neg_line")).alias("catalog_line"),
            F.col(f"__name{i}.usaf").alias("usaf"), F.col(f"__name{i}.wban").alias("wban"),
            F.col(f"{best}.distance_deg").alias("distance_deg"))))
    return keep(points.withColumn("stations", F.array_compact(F.array(*found)))
                .drop(*[f"__{part}{i}" for part in ("best", "name") for i in range(len(years))]))


def nearest_station(waypoint_years: DataFrame, candidates: DataFrame,
                    size: float = FINEST_CELL,
                    checkpoint_rounds: bool = True) -> DataFrame:
    """Nearest available station per waypoint and look-back year.

    ``waypoint_years``: request_id, idx, year, lat, lng (rows with a null
    coordinate give nothing).  Returns request_id, idx, year, catalog_line,
    usaf, wban, distance_deg.
    """
    located = waypoint_years.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    found = with_stations(located.select("request_id", "idx", "lat", "lng", F.col("year").alias("asked_year")),
                          candidates, [F.col("asked_year")], size, checkpoint_rounds)
    return found.select("request_id", "idx", F.inline("stations"))


def nearest_stations(probes: DataFrame, candidates: DataFrame, k: int, cells: tuple[float, ...] = DEFAULT_CELLS,
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The ``k`` nearest stations of each probe, or all of its year if there are fewer.

    ``probes`` and ``candidates`` are those of ``nearest_station_probes``.  A station on
    several catalogue lines counts once, by its best line.  A probe is decided once the
    k-th station lies within the cell side, as no station outside the block is nearer;
    the others go on to wider cells.  Returns year, lat, lng, rank (from 1), usaf, wban,
    catalog_line, distance_deg.
    """
    lines = cut_lineage(candidates.select("year", "catalog_line", "usaf", "wban", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))
    stats = lines.agg(F.count("*").alias("n"), F.countDistinct("year").alias("years")).first()
    sized = F.broadcast if stats["n"] <= max_broadcast_rows else lambda frame: frame
    distance = _distance(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng")).alias("distance_deg")
    order = ["distance_deg", F.desc("catalog_line")]

    def best(pairs: DataFrame) -> DataFrame:
        line = F.struct("distance_deg", (-F.col("catalog_line")).alias("later"))
        stations = (pairs.select(*PROBE_KEY, "usaf", "wban", "catalog_line", distance).groupBy(*PROBE_KEY, "usaf", "wban")
                    .agg(F.min(line).alias("b"))
                    .select(*PROBE_KEY, "usaf", "wban", (-F.col("b.later")).alias("catalog_line"), "b.distance_deg"))
        rank = F.row_number().over(Window.partitionBy(*PROBE_KEY).orderBy(*order))
        return stations.withColumn("rank", rank).where(F.col("rank") <= k)

    pending, found = cut_lineage(probes.select(*PROBE_KEY).distinct()), []
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    for size in cells[first_cell(stats["n"] / max(stats["years"], 1) / k, cells)::2]:
        near = (pending.withColumn("dx", F.explode(around)).withColumn("dy", F.explode(around))
                .withColumn("cx", _cell(F.col("lat"), size) + F.col("dx")).withColumn("cy", _cell(F.col("lng"), size) + F.col("dy")))
        binned = lines.withColumn("cx", _cell(F.col("s_lat"), size)).withColumn("cy", _cell(F.col("s_lng"), size))
        ranked = cut_lineage(best(near.join(sized(binned), ["year", "cx", "cy"])))
        decided = ranked.where((F.col("rank") == k) & (F.col("distance_deg") < size)).select(*PROBE_KEY)
        found.append(ranked.join(decided, PROBE_KEY, "left_semi"))
        pending = cut_lineage(pending.join(decided, PROBE_KEY, "left_anti"))
        if pending.isEmpty():
            break
    else:
        # Years with few stations, or places far from all of them.
        found.append(best(pending.join(sized(lines), "year")))
    return reduce(DataFrame.unionByName, found).select(*PROBE_KEY, "rank", "usaf", "wban", "catalog_line", "distance_deg")

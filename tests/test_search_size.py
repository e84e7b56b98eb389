"""The searches for stations and readings hand on few rows, whatever the number of candidates."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from routecast.operators.asof import hourly_bins, possible_targets
from routecast.operators.stations import station_blocks, with_stations


def test_waypoints_find_the_stations_of_all_years_in_their_own_rows(spark):
    rnd = random.Random(3)
    stations = [(year, 10 * i + year % 10, f"S{i}", "1", rnd.uniform(40, 44), rnd.uniform(0, 4)) for i in range(150) for year in (2015, 2016)]
    points = [(i, rnd.uniform(38, 46), rnd.uniform(-2, 6)) for i in range(60)] + [(60, None, 1.0), (61, -80.0, 170.0)]
    found = with_stations(spark.createDataFrame(points, "id int, lat double, lng double"),
                          spark.createDataFrame(stations, "year int, catalog_line long, usaf string, wban string, lat double, lng double"),
                          [F.lit(2016), F.lit(2015), F.lit(2014)])
    got = {r.id: [(s.year, s.catalog_line, s.usaf) for s in r.stations] for r in found.collect()}
    nearest = lambda year, lat, lng: min((s for s in stations if s[0] == year), key=lambda s: math.dist((lat, lng), s[4:]))[:3]
    assert got == {i: [] if lat is None else [nearest(year, lat, lng) for year in (2016, 2015)] for i, lat, lng in points}


def test_a_block_holds_only_stations_that_can_be_nearest(spark):
    grid = [(2016, 100 * i + j, i / 10, j / 10) for i in range(40) for j in range(40)]
    blocks = station_blocks(spark.createDataFrame(grid, "year int, catalog_line long, lat double, lng double"), 0.25)
    inside = blocks.where("block_x between 8 and 20 and block_y between 8 and 20")
    assert 0 < inside.agg(F.max(F.size("around"))).first()[0] <= 16


def test_crowded_regions_leave_short_lists_and_exact_answers(spark):
    rnd = random.Random(5)
    places = [(rnd.uniform(40, 48), rnd.uniform(0, 8)) for _ in range(2000)] + [(-60.0, 100.0), (10.0, -170.0)]
    stations = spark.createDataFrame([(2016, i, f"S{i}", "1", *place) for i, place in enumerate(places)],
                                     "year int, catalog_line long, usaf string, wban string, lat double, lng double")
    assert station_blocks(stations).where("block_side > 0").agg(F.max(F.size("around"))).first()[0] <= 40
    points = [(rnd.uniform(39, 49), rnd.uniform(-1, 9)) for _ in range(50)] + [(123.5, 4.0), (-20.0, 30.0), (50.0, 700.0), (0.0, 192.0)]
    found = with_stations(spark.createDataFrame(points, "lat double, lng double"), stations, [F.lit(2016)]).collect()
    nearest = {p: min(range(len(places)), key=lambda i: math.dist(p, places[i])) for p in points}
    assert {(r.lat, r.lng): r.stations[0].catalog_line for r in found} == nearest


def test_only_station_years_that_can_win_are_searched(spark):
    readings = [("A", "1", year, day, dt.datetime(year, 1, 1) + dt.timedelta(days=day), 10) for year in (2015, 2016) for day in range(0, 360, 5)]
    bins = hourly_bins(spark.createDataFrame(readings, "usaf string, wban string, year int, line_no long, obs_ts timestamp, temperature_tenths int"))
    stations = [("A", "1", 2016), ("A", "1", 2015), ("B", "1", 2014)]
    asked = [(1, dt.datetime(2016, 6, 1), stations), (2, dt.datetime(2015, 6, 1), stations), (3, dt.datetime(2015, 12, 29), stations)]
    waypoints = spark.createDataFrame(asked, "id int, eta timestamp, stations array<struct<usaf: string, wban: string, year: int>>")
    left = sorted((r.id, r.year) for r in possible_targets(waypoints, bins, 3).collect())
    assert left == [(1, 2016), (2, 2015), (3, 2016)]

"""Property checks: the grid joins equal brute force on random inputs."""

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from routecast.operators.asof import nearest_observation
from routecast.operators.stations import nearest_station

coord = st.integers(-720, 720).map(lambda v: v / 4.0)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), coord, coord), min_size=1, max_size=40),
       st.lists(st.tuples(st.integers(0, 1), coord, coord), min_size=1, max_size=30))
def test_nearest_station_equals_brute_force(spark, stations, points):
    stations = [(2015 + y, i, f"S{i}", "1", lat / 2, lng) for i, (y, lat, lng) in enumerate(stations)]
    wps = [(i, 1, 2015 + y, lat / 2, lng) for i, (y, lat, lng) in enumerate(points)]
    cands = spark.createDataFrame(stations, "year int, catalog_line long, usaf string, wban string, lat double, lng double")
    wp = spark.createDataFrame(wps, "request_id long, idx int, year int, lat double, lng double")
    got = {(r.request_id, r.year): r.catalog_line for r in nearest_station(wp, cands, checkpoint_rounds=False).collect()}
    want = {}
    for rid, _, year, lat, lng in wps:
        best = None
        for y, line, _, _, s_lat, s_lng in stations:
            if y != year:
                continue
            d = math.sqrt((lat - s_lat) ** 2 + (lng - s_lng) ** 2)
            if best is None or d < best[0] or (d == best[0] and line > best[1]):
                best = (d, line)
        if best:
            want[(rid, year)] = best[1]
    assert got == want


def test_nearest_observation_equals_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2016, 1, 1)
    readings, targets = [], []
    for year in (2015, 2016):
        for line in range(300):
            ts = base + dt.timedelta(minutes=rnd.randint(-60 * 24 * 40, 60 * 24 * 40))
            t10 = 9999 if rnd.random() < 0.05 else rnd.randint(-300, 300)
            readings.append(("S", "1", year, line, ts.replace(second=0), t10))
            if rnd.random() < 0.1:
                readings.append(("S", "1", year, line + 1000, ts.replace(second=0), t10 + 1))
    for i in range(200):
        eta = base + dt.timedelta(seconds=rnd.randint(-86400 * 60, 86400 * 60))
        targets += [(i, 1, eta, "S", "1", 2016), (i, 1, eta, "S", "1", 2015)]
        if i % 3 == 0:
            # A matched station-year that has no readings at all.
            targets.append((i, 1, eta, "S", "1", 2017))
    t = spark.createDataFrame(targets, "request_id long, idx int, eta timestamp, usaf string, wban string, year int")
    r = spark.createDataFrame(readings, "usaf string, wban string, year int, line_no long, obs_ts timestamp, temperature_tenths int")
    for res, skip in ((3600, True), (1, True), (3600, False)):
        got = {row.request_id: (row.obs_year, row.line_no) for row in
               nearest_observation(t, r, resolution_s=res, skip_missing=skip).collect()}
        want = {}
        for rid, _, eta, _, _, year in targets:
            for (_, _, y, line, ts, t10) in readings:
                if y != year or (skip and t10 == 9999):
                    continue
                gap = int(abs((ts - eta).total_seconds()) // res)
                key = (gap, -y, line)
                if rid not in want or key < want[rid][0]:
                    want[rid] = (key, (y, line))
        assert got == {k: v[1] for k, v in want.items()}

"""Hand-built cases for ETAs, station ties, whole-hour gaps, markers and classes."""

import datetime as dt

from pyspark.sql import functions as F

from routecast.functions.features import band_midpoint, is_plausible, temperature_class
from routecast.operators.asof import nearest_observation
from routecast.operators.stations import nearest_station
from routecast.operators.waypoints import COUNTDOWN, FORWARD, lookback_years, with_eta
from routecast.sources.observations import observation_decode, observation_quarantine
from routecast.sources.requests import route_request_quarantine, route_waypoints

T0 = dt.datetime(2016, 4, 8, 12, 0, 0)


def _offsets(spark, n, duration, mode):
    rows = [(1, 1, T0, duration, n, i) for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "request_id long, route_id long, as_of timestamp, "
                                     "duration_s long, n_points int, idx int")
    out = with_eta(df, mode).orderBy("idx").collect()
    return [int((r.eta - T0).total_seconds()) for r in out]


def test_eta_offsets(spark):
    assert _offsets(spark, 4, 1003, FORWARD) == [250, 500, 750, 1000]
    assert _offsets(spark, 4, 1003, COUNTDOWN) == [500, 250, 0, -250]
    assert _offsets(spark, 1, 600, FORWARD) == [600]
    assert _offsets(spark, 1, 600, COUNTDOWN) == [-600]
    assert _offsets(spark, 3, 2, FORWARD) == [0, 0, 0]


def test_eta_text(spark):
    df = spark.createDataFrame([(1, 1, T0, 600, 1, 1)], "request_id long, route_id long, as_of timestamp, "
                               "duration_s long, n_points int, idx int")
    assert with_eta(df).first().datetime == "2016-04-08T12:10:00.000Z"


def test_request_parsing_and_reasons(spark):
    # Request bodies below are made up for the test.
    bodies = [
        (1, '{"points":[{"lat":" +40.75 ","lng":-74}, null, {"lat":"n/a","lng":"\\u22121.5"}],'
            '"legs":{"duration":{"value":600}}}'),
        (2, '{"points":[],"legs":{"duration":{"value":"600"}}}'),
        (3, '{"points":[{"lat":"1","lng":"2"}],"legs":{}}'),
        (4, '{"legs":{"duration":{"value":5}}}'),
        (5, '{"points":[{"lat":"1"'),
        (6, '{\n "legs": {"duration": {"value": 7}},\n "points": [{"lng": "2.5", "lat": 1}]\n}'),
    ]
    req = spark.createDataFrame([(i, i, T0, T0, b) for i, b in bodies + [bodies[0]]],
                                "request_id long, route_id long, as_of timestamp, received_at timestamp, body string")
    reasons = {r.request_id: r.reason for r in route_request_quarantine(req).collect()}
    assert reasons == {2: "bad_duration", 3: "no_duration", 4: "no_points", 5: "bad_json"}
    wp = {(r.request_id, r.idx): (r.lat, r.lng) for r in route_waypoints(req).collect()}
    assert wp == {(1, 1): (40.75, -74.0), (1, 2): (None, None), (1, 3): (None, None), (6, 1): (1.0, 2.5)}


def test_lookback_uses_as_of_year(spark):
    df = spark.createDataFrame([(1, 1, dt.datetime(2016, 12, 31, 23, 0))], "request_id long, idx int, as_of timestamp")
    assert [r.year for r in lookback_years(df).orderBy("slot").collect()] == [2016, 2015, 2014, 2013, 2012]


def _stations(spark, rows):
    return spark.createDataFrame(rows, "year int, catalog_line long, usaf string, wban string, lat double, lng double")


def test_station_tie_goes_to_later_line(spark):
    cands = _stations(spark, [(2016, 1, "A", "1", 0.0, 1.0), (2016, 2, "B", "2", 1.0, 0.0)])
    wp = spark.createDataFrame([(1, 1, 2016, 0.0, 0.0)], "request_id long, idx int, year int, lat double, lng double")
    assert nearest_station(wp, cands).first().usaf == "B"


def test_true_minimum_without_radius(spark):
    cands = _stations(spark, [(2016, 1, "A", "1", 0.0, 81.0), (2016, 2, "B", "2", 0.0, -95.0),
                              (2015, 3, "C", "3", 80.0, 170.0)])
    wp = spark.createDataFrame([(1, 1, 2016, 0.0, -100.0), (1, 1, 2015, -89.0, -179.0)],
                               "request_id long, idx int, year int, lat double, lng double")
    got = {r.year: r.usaf for r in nearest_station(wp, cands).collect()}
    assert got == {2016: "B", 2015: "C"}


def _asof(spark, targets, readings, **kw):
    t = spark.createDataFrame(targets, "request_id long, idx int, eta timestamp, usaf string, wban string, year int")
    r = spark.createDataFrame(readings, "usaf string, wban string, year int, line_no long, "
                                        "obs_ts timestamp, temperature_tenths int")
    return nearest_observation(t, r, **kw).first()


def test_whole_hour_tie_prefers_earlier_line(spark):
    eta = dt.datetime(2016, 1, 1, 12, 0)
    readings = [("S", "1", 2016, 1, dt.datetime(2016, 1, 1, 11, 10), 109),
                ("S", "1", 2016, 2, dt.datetime(2016, 1, 1, 12, 0), 200)]
    target = [(1, 1, eta, "S", "1", 2016)]
    assert _asof(spark, target, readings).temperature == 10
    assert _asof(spark, target, readings, resolution_s=1).temperature == 20


def test_year_rules(spark):
    eta = dt.datetime(2016, 1, 1, 0, 10)
    targets = [(1, 1, eta, "S", "1", 2016), (1, 1, eta, "S", "1", 2015)]
    earlier = [("S", "1", 2015, 1, dt.datetime(2015, 12, 31, 23, 50), 50),
               ("S", "1", 2016, 1, dt.datetime(2016, 1, 1, 3, 0), 90)]
    assert _asof(spark, targets, earlier).obs_year == 2015
    tie = [("S", "1", 2015, 1, dt.datetime(2015, 12, 31, 23, 50), 50),
           ("S", "1", 2016, 1, dt.datetime(2016, 1, 1, 0, 55), 90)]
    assert _asof(spark, targets, tie).obs_year == 2016


def test_missing_marker(spark):
    eta = dt.datetime(2016, 1, 1, 12, 0)
    readings = [("S", "1", 2016, 1, eta, 9999), ("S", "1", 2016, 2, dt.datetime(2016, 1, 1, 14, 0), -39)]
    target = [(1, 1, eta, "S", "1", 2016)]
    assert _asof(spark, target, readings).temperature == -3
    assert _asof(spark, target, readings, skip_missing=False).temperature == 999


def test_bad_records(spark):
    good = "0000725030147322016040812514+40779-073880FM-15+0003KLGA V0202701N004612200019N016093199+01231-00391101321"
    lines = spark.createDataFrame(
        [("2016/725030-14732-2016.gz", 1, good), ("2016/725030-14732-2016.gz", 2, good[:104]),
         ("2016/725030-14732-2016.gz", 3, good.replace("20160408", "20160230")),
         ("2016/725030-14732-2016.gz", 4, good[:87] + "+0X23" + good[92:])],
        "file_path string, line_no long, line string")
    decoded = {r.line_no: (r.is_valid, r.temperature_tenths) for r in observation_decode(lines).collect()}
    assert decoded == {1: (True, 123), 2: (False, None), 3: (False, None), 4: (False, None)}
    reasons = {r.line_no: r.reason for r in observation_quarantine(lines).collect()}
    assert reasons == {2: "short", 3: "bad_datetime", 4: "bad_temperature"}


def test_classes_and_plausibility(spark):
    temps = [-50.0, -49.9, -47.9, -4.0, -3.9, 3.9, 4.0, 49.9, 50.0, 999.9]
    df = spark.createDataFrame([(t,) for t in temps], "t double")
    rows = df.select("t", is_plausible(F.col("t")).alias("ok"), temperature_class(F.col("t")).alias("c")).collect()
    assert [r.t for r in rows if r.ok] == [-49.9, -47.9, -4.0, -3.9, 3.9, 4.0, 49.9]
    assert [r.c for r in rows if r.ok] == [1, 2, 12, 13, 13, 14, 25]
    mids = spark.createDataFrame([(12,), (13,), (16,)], "k int").select(band_midpoint(F.col("k")).alias("m"))
    assert [r.m for r in mids.collect()] == [-6, 0, 14]


def test_minute_summary_equals_brute_force(spark):
    from routecast.operators.asof import minute_summary
    t0 = dt.datetime(2023, 5, 1, 10, 0)
    # Made-up readings: copies of a line, negative and extreme temperatures,
    # the missing marker, several lines in one minute and a very large line
    # number.
    rows = [
        ("010000", "99999", 2023, 7, t0, -9999),
        ("010000", "99999", 2023, 7, t0, -9999),
        ("010000", "99999", 2023, 3, t0, 9999),
        ("010000", "99999", 2023, 9, t0, 0),
        ("010000", "99999", 2023, 2**40 + 5, t0 + dt.timedelta(minutes=1), -1),
        ("010000", "99999", 2023, 2**40 + 4, t0 + dt.timedelta(minutes=1), 250),
        ("020000", "99999", 2023, 0, t0, -37),
        ("020000", "99999", 2022, 1, t0, 12),
    ]
    df = spark.createDataFrame(rows, "usaf string, wban string, year int, line_no long, "
                                     "obs_ts timestamp, temperature_tenths int")
    got = {(r.usaf, r.wban, r.year, r.obs_ts.replace(tzinfo=None)): (r.line_no, r.temperature_tenths)
           for r in minute_summary(df).collect()}
    want = {}
    for u, w, y, line, ts, t in rows:
        key = (u, w, y, ts)
        if key not in want or line < want[key][0]:
            want[key] = (line, t)
    assert got == want

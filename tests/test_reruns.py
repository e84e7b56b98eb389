"""Jobs that write tables give the same tables when they are run again."""

import datetime as dt

from pyspark.sql import functions as F

from routecast.plans.audits import catalog_duplicate_stations
from routecast.plans.ingest import observation_ingest
from routecast.sources.libsvm import parse_libsvm
from routecast.sources.observations import observation_timestamps

CATALOG = ("catalog_line long, usaf string, wban string, station_name string, ctry string, state string, icao string, "
           "lat string, lon string, elev_m string, begin_date string, end_date string")


def _catalog(spark, *lines):
    rows = [(n, usaf, "99999", f"NAME {n}", None, None, None, lat, lon, None, None, None) for n, usaf, lat, lon in lines]
    return spark.createDataFrame(rows, CATALOG)


def _line(date_time="202301021200", temperature="+0123"):
    line = list("0" * 105)
    line[15:27], line[87:92] = date_time, temperature
    return "".join(line)


def test_short_lines_have_no_instant(spark):
    rows = [("a", 1, _line()), ("a", 2, _line()[:104]), ("a", 3, _line("202302301200"))]
    got = {r.line_no: r.obs_ts for r in observation_timestamps(
        spark.createDataFrame(rows, "file_path string, line_no long, line string")).collect()}
    assert got == {1: dt.datetime(2023, 1, 2, 12, 0), 2: None, 3: None}


def test_stations_listed_twice_at_one_place_did_not_move(spark):
    catalog = _catalog(spark, (1, "000001", "+01.000", "+002.000"), (2, "000001", "+01.000", "+002.000"),
                       (3, "000002", "+01.000", "+002.000"), (4, "000002", "+04.000", "+006.000"),
                       (5, "000003", "+01.000", "+002.000"), (6, "000003", None, None))
    got = {r.usaf: r.max_shift_deg for r in catalog_duplicate_stations(catalog).collect()}
    assert got == {"000001": 0.0, "000002": 5.0, "000003": None}


def test_every_libsvm_feature_is_read(spark):
    line = F.concat(F.lit("3 "), F.repeat(F.lit("9:1 "), (1 << 20) + 5), F.lit("2:7.5"))
    label, features = parse_libsvm(line)
    assert spark.range(1).select(features).first()[0] == [0.0, 7.5, 0.0, 0.0, 0.0]


def test_ingesting_the_same_lines_again_leaves_one_copy(spark, tmp_path):
    lines = spark.createDataFrame(
        [("2023/000001-99999-2023.gz", n, _line(), dt.datetime(2024, 1, 1)) for n in (1, 2)],
        "file_path string, line_no long, line string, ingested_at timestamp")
    for _ in range(2):
        got = observation_ingest(lines, str(tmp_path / "table"), str(tmp_path / "rejected"))
    assert sorted(r.line_no for r in got.collect()) == [1, 2]

"""Warnings, seasonal outlook and monthly climate on rows written by hand."""

import datetime as dt

import pytest

from routecast.plans.climate import route_seasonal_outlook, station_monthly_climate
from routecast.plans.forecast import RouteInputs


def line(stamp, tenths="+0100", sight="010000", wind="0010", station="010010"):
    """A made-up archive line; its other fields are those of an ordinary reading."""
    return f"0000{station}99999{stamp}4+70939-008669FM-12+0009ENJA V0203301N{wind}1220001CN{sight}1N9{tenths}1-00391102001"


def trip(spark, as_of, readings, points=1, hours=1):
    """A made-up trip past one station, with archive lines by year."""
    point = '{"lat":"1.0","lng":"2.0"}'
    body = f'{{"points":[{",".join([point] * points)}],"legs":{{"duration":{{"value":{3600 * hours * points}}}}}}}'
    requests = spark.createDataFrame([(1, 1, as_of, as_of, body)], "request_id long, route_id long, as_of timestamp, received_at timestamp, body string")
    catalog = spark.createDataFrame([(1, "010010", "99999", "A", "+01.000", "+002.000")],
                                    "catalog_line long, usaf string, wban string, station_name string, lat string, lon string")
    paths = {year: f"{year}/010010-99999-{year}.gz" for year in readings}
    listing = spark.createDataFrame([(p, 1) for p in paths.values()], "path string, size_bytes long")
    lines = spark.createDataFrame([(paths[year], n + 1, text) for year, own in readings.items() for n, text in enumerate(own)],
                                  "file_path string, line_no long, line string")
    return RouteInputs(requests, catalog, listing, lines)


def test_outlook_truncates_exact_means_and_moves_leap_days(spark):
    # The trip arrives on 29 February at 12:00; a year without that day uses the 28th.
    early = {2023: [line("202302281200", "+0019"), line("202303011200", "+0400")], 2022: [line("202202281300", "+0400"), line("202202281200", "+0021")],
             2024: [line("202402291200", "+0300")]}
    row = route_seasonal_outlook(trip(spark, dt.datetime(2024, 2, 29, 11), early)).first()
    assert (row.n_years, row.temperature, row.lowest, row.highest) == (2, 2, 1, 2)
    row = route_seasonal_outlook(trip(spark, dt.datetime(2024, 2, 29, 11), {2023: [line("202302281200", "-0009")]})).first()
    assert (row.n_years, row.temperature, row.lowest, row.highest) == (1, 0, 0, 0)
    row = route_seasonal_outlook(trip(spark, dt.datetime(2024, 2, 29, 11), {2024: [line("202402291200")]})).first()
    assert (row.n_years, row.temperature) == (0, None)


def test_days_count_equally_in_monthly_means(spark):
    at = lambda *day: dt.datetime(*day)
    rows = [("a", "1", at(2023, 5, 1, h), 10.0) for h in range(9)] + [("a", "1", at(2023, 5, 2, 1), 20.0), ("a", "1", at(2024, 5, 31, 23), 25.0),
            ("a", "1", at(2024, 6, 1, 0), None), ("b", "1", at(2024, 5, 1, 0), -5.0)]
    found = {(r.usaf, str(r.month)): r for r in station_monthly_climate(
        spark.createDataFrame(rows, "usaf string, wban string, obs_ts timestamp, temperature double")).collect()}
    assert set(found) == {("a", "2023-05-01"), ("a", "2024-05-01"), ("b", "2024-05-01")}
    may = found["a", "2023-05-01"]
    assert (may.n_days, may.mean_temperature, may.min_temperature, may.max_temperature, may.normal_temperature, may.n_years) == (2, 15, 10, 20, 20, 2)

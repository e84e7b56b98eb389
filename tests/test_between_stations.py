"""Temperatures away from stations, and their usual range."""

import datetime as dt
import math

import numpy as np
import pytest

from routecast.operators.stations import nearest_stations
from routecast.plans.quantiles import SHARES, monthly_sketches, temperature_quantiles
from routecast.plans.shared_model import HELD_OUT_BASELINE_SQL, run_shared_temperature_model, shared_temperature_model
from tests.compare import diff
from tests.test_hazards_and_climate import line, trip


@pytest.mark.parametrize("k", [1, 3, 50])
def test_nearest_stations_equal_brute_force(spark, k):
    rng = np.random.default_rng(k)
    # Whole degrees give ties and stations at one place; half of the stations have two lines.
    lines = [(2020 + i % 2, i, f"{i % 40:06}", "99999", float(rng.integers(-30, 30)), float(rng.integers(-60, 60))) for i in range(60)]
    probes = [(2020 + i % 3, float(rng.integers(-90, 90)), float(rng.integers(-180, 180))) for i in range(30)]
    found = nearest_stations(spark.createDataFrame(probes, "year int, lat double, lng double"),
                             spark.createDataFrame(lines, "year int, catalog_line long, usaf string, wban string, lat double, lng double"), k)
    expected = set()
    for year, lat, lng in probes:
        best = {}
        for y, number, usaf, _, s_lat, s_lng in lines:
            if y == year:
                best[usaf] = min(best.get(usaf, (math.inf, 0)), (math.sqrt((lat - s_lat) ** 2 + (lng - s_lng) ** 2), -number))
        for rank, (usaf, (_, later)) in enumerate(sorted(best.items(), key=lambda x: x[1])[:k], 1):
            expected.add((year, lat, lng, rank, usaf, -later))
    assert {(r.year, r.lat, r.lng, r["rank"], r.usaf, r.catalog_line) for r in found.collect()} == expected


def test_quantiles_of_merged_sketches_stay_within_their_error(spark):
    rng = np.random.default_rng(4)
    rows = [("a", "1", dt.datetime(2020 + i % 3, 5, 1 + i % 28), float(round(t, 1))) for i, t in enumerate(rng.normal(10, 8, 6000))]
    rows += [("b", "1", dt.datetime(2020, 1, 1), -3.0), ("b", "1", dt.datetime(2020, 1, 2), None), ("c", "1", dt.datetime(2020, 1, 1), None)]
    sketches = monthly_sketches(spark.createDataFrame(rows, "usaf string, wban string, obs_ts timestamp, temperature double"))
    found = {r.usaf: r for r in temperature_quantiles(sketches).collect()}
    assert set(found) == {"a", "b"} and (found["a"].n_years, found["a"].n_readings) == (3, 6000)
    values = np.array([r[3] for r in rows[:6000]])
    for name, share in SHARES.items():
        assert (values < found["a"][name]).mean() <= share + 0.02 and (values <= found["a"][name]).mean() >= share - 0.02
        assert found["b"][name] == -3.0


def test_shared_model_beats_the_mean_on_unseen_stations(spark, data_root, tmp_path):
    base_dir = f"{data_root}/sf0.01"
    found = run_shared_temperature_model(spark, base_dir)
    only_spark, only_duck, *_ = diff(found, base_dir, HELD_OUT_BASELINE_SQL, ["usaf", "wban", "n_readings", "baseline_error"])
    assert only_spark == [] and only_duck == []
    rows = found.collect()
    assert sum(r.n_readings * r.mean_abs_error for r in rows) < 0.7 * sum(r.n_readings * r.baseline_error for r in rows)


def test_shared_model_without_readings(spark, tmp_path):
    src = trip(spark, dt.datetime(2024, 6, 1), {2024: ["short"]})
    found = shared_temperature_model(src.lines, src.requests, str(tmp_path / "model"), str(tmp_path / "estimates"))
    assert found.collect() == []
    assert [r.estimate for r in spark.read.parquet(str(tmp_path / "estimates")).collect()] == [None]

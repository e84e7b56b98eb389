"""Archive folders written by hand: listing, lines, refreshes and the forecast from files."""

import gzip
import os

import pytest
from routecast.plans.forecast import RouteInputs, route_forecast, route_forecast_from_files
from routecast.sources.archive_folder import archive_folder_listing, read_archive_lines
from tests.compare import spark_rows


def reading(stamp, tenths, station="010010", wban="99999"):
    """A made-up archive line with the given time (yyyyMMddHHmm) and temperature."""
    return f"0000{station}{wban}{stamp}4+70939-008669FM-12+0009ENJA V0203301N01301220001CN0100001N9{tenths}1-00391102001"


def put(folder, path, lines, level=6):
    file = folder / path
    file.parent.mkdir(parents=True, exist_ok=True)
    text = "".join(line + "\n" for line in lines).encode()
    file.write_bytes(gzip.compress(text, level, mtime=0) if lines is not None else b"")


@pytest.fixture
def folder(tmp_path):
    base = tmp_path / "archive"
    put(base, "2023/010010-99999-2023.gz", [reading("202306010000", "+0011"), "short", reading("202306010100", "-0004")])
    put(base, "2024/010010-99999-2024.gz", [reading(f"20240601{h:02}00", f"+00{h:02}") for h in range(24)])
    put(base, "2024/020020-99999-2024.gz", [])
    (base / "2024" / "030030-99999-2024.gz").write_bytes(b"")
    (base / "2024" / "030030-99999-2024.gz.tmp-1").write_bytes(b"half a file")
    return base


def test_listing_and_lines(spark, folder):
    listed = {row.path: row.size_bytes for row in archive_folder_listing(spark, str(folder)).collect()}
    # A file without a byte is left out; one without a line is there.
    assert set(listed) == {"2023/010010-99999-2023.gz", "2024/010010-99999-2024.gz", "2024/020020-99999-2024.gz", "2024/030030-99999-2024.gz.tmp-1"}
    assert all(size > 0 for size in listed.values())
    lines = {(row.file_path, row.line_no): row.line for row in read_archive_lines(spark, [f"{folder}/*/*.gz"]).collect()}
    assert len(lines) == 27
    assert lines["2023/010010-99999-2023.gz", 2] == "short"
    assert [lines["2024/010010-99999-2024.gz", n + 1][23:25] for n in range(24)] == [f"{h:02}" for h in range(24)]


def test_forecast_from_files_equals_that_from_tables(spark, small_dir, folder, tmp_path):
    src = RouteInputs.load(spark, small_dir)
    csv = tmp_path / "stations.csv"
    # Invented stations beside each other; a comma and a quote stand inside a quoted name.
    csv.write_text('"USAF","WBAN","NAME","CTRY","STATE","ICAO","LAT","LON","ELEV"\n'
                   '"010010","99999","JAN, ""MAYEN""","NO","","ENJA","+40.900","-08.700","+0009"\n'
                   '"10010","99999","LATER LINE",,,,"+41.000","-08.600",""\n')
    catalog = spark.createDataFrame([(1, "010010", "99999", 'JAN, "MAYEN"', "+40.900", "-08.700"), (2, "10010", "99999", "LATER LINE", "+41.000", "-08.600")],
                                    "catalog_line long, usaf string, wban string, station_name string, lat string, lon string")
    lines = [(f"{y}/010010-99999-{y}.gz", n + 1, line) for y, own in (
        (2023, [reading("202306010000", "+0011"), "short", reading("202306010100", "-0004")]),
        (2024, [reading(f"20240601{h:02}00", f"+00{h:02}") for h in range(24)])) for n, line in enumerate(own)]
    listing = spark.createDataFrame([("2023/010010-99999-2023.gz", 9), ("2024/010010-99999-2024.gz", 9)], "path string, size_bytes long")
    expected = route_forecast(RouteInputs(src.requests, catalog, listing, spark.createDataFrame(lines, "file_path string, line_no long, line string")))
    got = route_forecast_from_files(src.requests, str(folder), str(csv))
    assert got.where("temperature is not null").count() > 0
    assert spark_rows(got, got.columns) == spark_rows(expected, got.columns)

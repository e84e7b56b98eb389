"""The archive folder listing and the raw lines of archive files.

Archives are stored one gzip text file per station-year at
``YYYY/USAF-WBAN-YYYY.gz``.  The listing is read without opening any file; the
station and year of a line come from the path of the file holding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative path of an archive file: year folder, then USAF (6 characters),
# WBAN (5 characters) and the same year, with a lower-case .gz suffix.
ARCHIVE_PATH = r"^([0-9]{4})/([^/]{6})-([^/]{5})-([0-9]{4})\.gz$"


def path_parts(path: Column) -> dict[str, Column]:
    """usaf, wban and year of an archive path; all null unless the path is an archive."""
    folder_year = F.regexp_extract(path, ARCHIVE_PATH, 1)
    name_year = F.regexp_extract(path, ARCHIVE_PATH, 4)
    ok = path.rlike(ARCHIVE_PATH) & (folder_year == name_year)
    return {
        "usaf": F.when(ok, F.regexp_extract(path, ARCHIVE_PATH, 2)),
        "wban": F.when(ok, F.regexp_extract(path, ARCHIVE_PATH, 3)),
        "year": F.when(ok, folder_year.cast("int")),
    }


def archive_manifest(listing: DataFrame) -> DataFrame:
    """Station-years that have a non-empty archive file, from the listing alone.

    Temporary copies, marker files, other suffixes and empty files are skipped.
    Columns: usaf, wban, year, path, size_bytes.
    """
    parts = path_parts(F.col("path"))
    return (listing
            .select(parts["usaf"].alias("usaf"), parts["wban"].alias("wban"),
                    parts["year"].alias("year"), "path", "size_bytes")
            .where(F.col("year").isNotNull() & (F.col("size_bytes") > 0)))


def listing_non_archives(listing: DataFrame) -> DataFrame:
    """Listing entries that are not usable archives, with the reason.

    ``empty`` for an archive-shaped path of size 0, else ``not_archive``.
    """
    parts = path_parts(F.col("path"))
    return (listing
            .select("path", "size_bytes", parts["year"].alias("_year"))
            .where(F.col("_year").isNull() | (F.col("size_bytes") <= 0))
            .select("path", "size_bytes",
                    F.when(F.col("_year").isNotNull() & (F.col("size_bytes") == 0), F.lit("empty"))
                    .otherwise(F.lit("not_archive")).alias("reason")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): repeated deliveries of a line are copies.

    The aggregate is combined map-side, so a line delivered many times costs
    one row per partition in the shuffle.
    """
    return lines.dropDuplicates(["file_path", "line_no"])


def observation_scan(lines: DataFrame, station_years: DataFrame | None = None,
                     listing: DataFrame | None = None) -> DataFrame:
    """Raw lines of the chosen station-years with station, year and position.

    ``station_years`` holds (usaf, wban, year); by default every manifest
    entry of ``listing`` is chosen.  A chosen station-year without a file or
    with an empty file gives no rows.  Columns: usaf, wban, year, file_path,
    line_no, line.
    """
    if station_years is None:
        if listing is None:
            raise ValueError("give station_years or the archive listing")
        station_years = archive_manifest(listing)
    chosen = station_years.select("usaf", "wban", "year").distinct()
    parts = path_parts(F.col("file_path"))
    keyed = distinct_lines(lines.select("file_path", "line_no", "line")).select(
        parts["usaf"].alias("usaf"), parts["wban"].alias("wban"), parts["year"].alias("year"),
        "file_path", "line_no", "line")
    return keyed.join(chosen, ["usaf", "wban", "year"], "left_semi")

"""Archive folders on disk: which files exist, and the lines they hold.

An archive folder holds gzip text files named ``YYYY/USAF-WBAN-YYYY.gz`` and
perhaps other objects.  Files are read whole by Spark's own readers: gzip text
cannot be split, so one task reads one file, and line numbers follow from the
order in which it comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "file_path string, line_no long, line string"


def relative_path(path: Column) -> Column:
    """The year folder and file name of an archive file's full path."""
    return F.regexp_extract(path, "([^/]+/[^/]+)$", 1)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every object one level below ``folder``: full path, size, time and content.

    Content is read only if it is used.
    """
    return spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*/*")


def archive_folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The objects of an archive folder (path, size_bytes, modified_at); no file is opened.

    Spark leaves out objects without a byte, and names that begin with a dot or an
    underscore, which mark unfinished or auxiliary files.
    """
    return archive_files(spark, folder).select(
        relative_path(F.col("path")).alias("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (file_path, line) with the position of each line in its file, from 1."""
    file, before = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = batch.column(0).dictionary_encode()
        which = codes.indices.to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.flatnonzero(np.diff(which)) + 1])
        start = np.repeat(first, np.diff(np.append(first, len(which))))
        number = np.arange(len(which)) - start + 1
        if batch.column(0)[0].as_py() == file:
            number[start == 0] += before
        file, before = batch.column(0)[-1].as_py(), int(number[-1])
        yield pa.record_batch([batch.column(0), pa.array(number), batch.column(1)], names=["file_path", "line_no", "line"])


def read_archive_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of gzip archive files (file_path, line_no, line); numbers start at 1.

    ``paths`` are files or patterns of them.
    """
    text = spark.read.text(paths)
    return text.select(relative_path(F.col("_metadata.file_path")).alias("file_path"), F.col("value").alias("line")).mapInArrow(
        _numbered, LINE_SCHEMA)

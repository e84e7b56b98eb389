"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` in the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def id_fold(doc_id: Column, folds: int = 5) -> Column:
    """A fixed fold of a document: CRC-32 of its id's text, modulo ``folds``.

    A null id counts as the empty text.
    """
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds).cast("int")

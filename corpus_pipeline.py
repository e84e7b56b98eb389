"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept, written as Parquet and read again,
so that a stage can be run or repeated alone.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routecast.llm.decontamination import remove_leaks
from routecast.llm.near_copies import drop_near_copies
from routecast.llm.packing import byte_level_encoder, pack_documents
from routecast.llm.quality import keep_good, train_quality
from routecast.llm.secret_spans import redact_secrets
from routecast.llm.tables import read_table
from routecast.session import new_output_dir

#: Documents that share this part of their distinct shingles are near copies.
LEAST_COPY_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from those with labels."""
    return keep_good(docs, train_quality(docs, read_table(spark, sf_dir, "labels")))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, LEAST_COPY_PERCENT)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking secrets replaced in their texts."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return pack_documents(docs, byte_level_encoder())


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_first_copies),
    ("decontamination", keep_uncontaminated),
    ("secrets", replace_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""LibSVM text: ``label i:v i:v ...`` with 1-based feature indices.

Lines are parsed with column expressions: trailing blanks and carriage
returns are ignored, absent indices read as 0.0, a label such as ``16.0``
equals ``16``.  Writing keeps every feature, zeros included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NUM_FEATURES = 5


def parse_libsvm(line: Column, num_features: int = NUM_FEATURES) -> tuple[Column, Column]:
    """(label double, features array<double>) of one LibSVM line."""
    tokens = F.split(F.trim(F.regexp_replace(line, r"[\r\n\t]", " ")), " +")
    label = F.try_element_at(tokens, F.lit(1)).try_cast("double")
    pairs = F.transform(F.slice(tokens, F.lit(2), F.size(tokens)),
                        lambda t: F.struct(F.split(t, ":").getItem(0).try_cast("int").alias("i"),
                                           F.split(t, ":").getItem(1).try_cast("double").alias("v")))
    features = F.transform(
        F.sequence(F.lit(1), F.lit(num_features)),
        lambda j: F.coalesce(F.try_element_at(F.filter(pairs, lambda p: p["i"] == j), F.lit(1))["v"],
                             F.lit(0.0)))
    return label, features


def libsvm_scan(example_lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Labelled vectors of the non-empty lines: file_path, line_no, label, features."""
    cleaned = F.trim(F.regexp_replace(F.col("line"), r"[\r\n\t]", " "))
    label, features = parse_libsvm(F.col("line"), num_features)
    return (example_lines.dropDuplicates(["file_path", "line_no"])
            .where(cleaned != "")
            .select("file_path", "line_no", label.alias("label"), features.alias("features")))


def _number_text(x: Column) -> Column:
    """Shortest round-trip text of a double."""
    return x.cast("string")


def libsvm_text(label: Column, features: Column, num_features: int = NUM_FEATURES,
                integer_label: bool = False) -> Column:
    """'label 1:v1 ... n:vn' with every feature written, zeros included."""
    label_text = label.cast("long").cast("string") if integer_label else _number_text(label.cast("double"))
    items = [F.concat(F.lit(f"{j}:"), _number_text(F.element_at(features, j)))
             for j in range(1, num_features + 1)]
    return F.concat_ws(" ", label_text, *items)


def write_libsvm(examples: DataFrame, path: str, block_rows: int = 100_000,
                 num_features: int = NUM_FEATURES) -> None:
    """Write keyed examples as LibSVM text, one file per source file and block.

    ``examples``: file_path, line_no, label, features.  Each folder
    ``source=<file_path>/block=<n>`` holds one text file with the lines of
    that block in line order, so a read-back can restore the keys.
    """
    (examples
     .withColumn("block", F.expr(f"line_no div {int(block_rows)}"))
     .withColumn("value", libsvm_text(F.col("label"), F.col("features"), num_features))
     .repartition("file_path", "block")
     .sortWithinPartitions("file_path", "block", "line_no")
     .select(F.col("file_path").alias("source"), "block", "value")
     .write.mode("overwrite").partitionBy("source", "block").text(path))


def read_libsvm(spark: SparkSession, path: str, examples_keys: DataFrame,
                block_rows: int = 100_000, num_features: int = NUM_FEATURES) -> DataFrame:
    """Read files of :func:`write_libsvm` back with their keys.

    ``examples_keys``: the file_path and line_no that were written.  A line's
    key is recovered from its folder and its position in the file, matched
    with the n-th key of that block in line order.
    """
    text = (spark.read.text(path)
            .select("value", "source", "block",
                    F.col("_metadata.file_block_start").alias("_start"),
                    F.monotonically_increasing_id().alias("_seq")))
    in_file = Window.partitionBy("source", "block").orderBy("_start", "_seq")
    lines = text.withColumn("ordinal", F.row_number().over(in_file))
    keys = (examples_keys.select("file_path", "line_no")
            .withColumn("block", F.expr(f"line_no div {int(block_rows)}"))
            .withColumn("ordinal", F.row_number().over(
                Window.partitionBy("file_path", "block").orderBy("line_no"))))
    label, features = parse_libsvm(F.col("value"), num_features)
    return (lines.join(keys, (lines.source == keys.file_path) & (lines.block == keys.block)
                       & (lines.ordinal == keys.ordinal))
            .select("file_path", "line_no", label.alias("label"), features.alias("features")))


def read_libsvm_files(spark: SparkSession, path: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Plain LibSVM files through Spark's own reader: label, features (vector)."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)

"""Session settings and shared storage locations.

Every job reads and writes instants in UTC: calendar years, hours and the ISO
text of an ETA are all defined in UTC, so the session time zone is pinned.

Intermediate tables (lineage cuts) and job outputs go under the shared folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
shared storage; only a local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"

# Settings every job relies on.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small shuffles of CPU-heavy rows (JSON bodies, arrays of readings) keep
    # several tasks instead of being merged into one 1 MB partition; large
    # shuffles are still sized by the advisory partition size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "routecast",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which all instant arithmetic assumes."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset and
    the session is local is a fresh temporary folder taken and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster session")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="routecast-"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Reliable checkpoints survive the loss of an executor, unlike cached or
    locally checkpointed blocks.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    A compressed table takes a fraction of a checkpoint's space, and it knows its true
    size.  Joins repeated over checkpoints multiply their estimates until planning takes
    longer than the work.
    """
    path = new_output_dir(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """What is written inside this context sends at most so many ``rows`` at once to Python.

    Rows with whole texts or sets are some kilobytes long, and Spark and Python each hold a
    batch several times.  The session's own limit comes back at the end.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows if int(before) <= 0 else min(rows, int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that a local path can be listed."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf).exists(jpath)


__all__ = [
    "UTC", "DEFAULT_CONF", "build_session", "ensure_utc", "shared_dir",
    "new_output_dir", "cut_lineage", "saved", "small_batches", "local_path", "path_exists",
]

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.session import saved

#: Once no more links than this are left, one task joins them (16 bytes each).
TASK_LINKS = 500_000


def _joined_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each node of the links (a, b) is connected with."""
    tables = [np.stack([batch.column(i).to_numpy() for i in (0, 1)]) for batch in batches if batch.num_rows]
    if tables:
        nodes, ends = np.unique(np.concatenate(tables, axis=1), return_inverse=True)
        a, b = ends.reshape(2, -1)
        label, before = np.arange(len(nodes)), None
        while before is None or (label != before).any():
            before = label.copy()
            least = np.minimum(label[a], label[b])
            # Both ends take the lower label, and so do the nodes that their labels name.
            for at in (a, b, before[a], before[b]):
                np.minimum.at(label, at, least)
            label = label[label]
        yield pa.record_batch([pa.array(nodes), pa.array(nodes[label])], names=["node", "to"])


def _relabelled(labels: DataFrame, joined: DataFrame) -> DataFrame:
    return labels.join(joined.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b: long): its smallest node.

    Each round joins every node to its neighbour of lowest random rank, which
    shrinks any graph, chains and stars included, by a constant factor; the
    number of rounds grows with the logarithm of the longest path.  Links and
    labels stay distributed and are kept in the shared folder after each round.  The
    last links, of bounded number, are joined in one task.
    """
    links = saved(links.select("a", "b").where("a <> b").distinct())
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while n_links := links.count():
        if n_links <= TASK_LINKS:
            joined = saved(links.coalesce(1).mapInArrow(_joined_in_task, "node long, to long"))
            labels = saved(_relabelled(labels, joined))
            break
        turn += 1
        rank = lambda node: F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("rank"), F.col(node).alias("to"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = (both.groupBy("a").agg(F.min(rank("b")).alias("lowest"))
                  .select(F.col("a").alias("node"), F.least(rank("a"), "lowest")["to"].alias("to")))
        joined = saved(joined)
        to_a, to_b = joined.toDF("a", "to_a"), joined.toDF("b", "to_b")
        links = saved(links.join(to_a, "a").join(to_b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                      .where("a <> b").distinct())
        labels = saved(_relabelled(labels, joined))
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")

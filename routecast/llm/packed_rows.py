"""Rows of texts that move between tasks compressed, many in one value.

A shuffle compresses rows as they come, in small blocks of a fast method.  Texts that
are put together by their destination first take about a third less disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed_rows(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` as (``key``, packed): the rows of one Arrow batch that share a key are one value.

    ``key`` is a whole number and never null.  The other columns come back from
    ``unpacked_rows``, each row as often as it was there.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            keys = batch.column(0).to_numpy()
            order = np.argsort(keys, kind="stable")
            keys, others = keys[order], pa.Table.from_batches([batch.select(range(1, batch.num_columns))]).take(order)
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)] if len(keys) else [0]
            values = []
            for start, end in zip(edges, edges[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, others.schema, options=options) as stream:
                    stream.write_table(others.slice(start, end - start))
                values.append(sink.getvalue().to_pybytes())
            yield pa.record_batch([pa.array(keys[edges[:-1]], pa.int64()), pa.array(values, pa.binary())], names=[key, "packed"])

    others = [name for name in rows.columns if name != key]
    return rows.select(F.col(key).cast("long").alias(key), *others).mapInArrow(pack, f"{key} long, packed binary")


def unpacked_rows(table: pa.Table) -> pa.Table:
    """The rows in the column ``packed`` of a group."""
    return pa.concat_tables([pa.ipc.open_stream(value).read_all() for value in table["packed"].to_pylist()]).combine_chunks()

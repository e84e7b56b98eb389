"""Packing of texts whose order and files must not matter, made up for the tests."""

import numpy as np

from routecast.llm.packing import pack_documents


def one_id_per_letter():
    return lambda texts: (np.ones(len(text.as_py() or ""), "<u4") for text in texts)


def test_sequences_do_not_depend_on_partitions(spark):
    # Each length has another that fills its sequence, stored far from it.
    lengths = [39] * 60 + [23] * 60
    docs = spark.createDataFrame([(i, "x" * n) for i, n in enumerate(lengths)], "doc_id long, text string")
    for parts in (1, 12):
        rows = pack_documents(docs.repartitionByRange(parts, "doc_id"), one_id_per_letter, room=64).collect()
        assert len(rows) == 120 and len({r.sequence_id for r in rows}) == 60

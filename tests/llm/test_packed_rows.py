"""Texts that move compressed; the texts are made up."""

from pyspark.sql import functions as F

from routecast.llm.packed_rows import packed_rows, unpacked_rows


def test_packed_rows_come_back_whole_and_small(spark):
    rows = [(i % 3 - 1, i // 2, None if i % 7 == 0 else f"märz {i // 2} " * (i % 50)) for i in range(400)]
    docs = spark.createDataFrame(rows, "block long, doc_id long, text string").coalesce(2)
    packed = packed_rows(docs, "block")
    back = packed.groupBy("block").applyInArrow(
        lambda table: unpacked_rows(table).append_column("block", [[table["block"][0].as_py()] * unpacked_rows(table).num_rows]),
        "doc_id long, text string, block long")
    assert sorted(map(repr, ((r.block, r.doc_id, r.text) for r in back.collect()))) == sorted(map(repr, rows))
    size, = packed.agg(F.sum(F.length("packed"))).first()
    assert packed.count() <= 6 and size < sum(len((text or "").encode()) for *_, text in rows) / 2
    assert packed_rows(docs.where("false"), "block").count() == 0

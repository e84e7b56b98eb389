import pyarrow as pa

from routecast.session import saved, small_batches


def test_batches_are_small_inside_the_context_only(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows])], names=["n"])

    rows = spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long")
    with small_batches(spark, 700):
        inside = saved(rows)
    found = [r.n for r in inside.collect()]
    assert sum(found) == 5000 and max(found) <= 700
    assert max(r.n for r in rows.collect()) > 700

"""Stages of the corpus pipeline, on texts made up for the tests."""

from corpus_pipeline import keep_first_copies


def test_copies_that_share_four_fifths_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    changed = list(words)
    # Of 100 shingles each, the first change spoils 5 and the second 4: 91 of 109 are shared.
    changed[50], changed[-4] = "other", "end"
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "something else")], "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_first_copies(spark, docs, "").collect()) == [1, 3]

"""The lexicon of fingerprints, on texts made up for the tests."""

import numpy as np

from routecast.llm.fingerprints import build_lexicon, fingerprint_documents, likeness


def test_copies_do_not_push_words_out_of_the_lexicon(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{i}" for i in rng.choice(400, 12, replace=False)) for _ in range(200)]
    once = spark.createDataFrame([(t,) for t in texts] + [("",)], "text string")
    copied = spark.createDataFrame([(t,) for t in texts + texts[:1] * 150 + texts[1:9] * 2] + [(None,), ("",)], "text string").repartition(5)
    lexicon = build_lexicon(copied, parts=3)
    assert len(lexicon) and (lexicon == build_lexicon(once, parts=2)).all()
    edited = texts[0].rsplit(" ", 1)[0] + " other"
    rows = fingerprint_documents(spark.createDataFrame([(texts[0], edited)], "text string, edited string"), lexicon,
                                 {"text": "one", "edited": "other"}).first()
    assert likeness(rows.one, rows.other) > 0.3

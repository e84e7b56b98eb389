"""Scores of the byte-context trie against a plain recursive version, on small texts made up for the test."""

from collections import Counter, defaultdict
from math import log10

import pytest

from routecast.llm import lm_scores
from routecast.llm.trie_model import DISCOUNT, ORDER

TRAINED = ["the cat sat on the mat", "the  Cat ran", "a cat, a hat", "the cat sat on the mat", "", None, "été the"]
OTHERS = ["the hat sat", "zebra", "", None, "the cat sat on the mat"]


def stream(text):
    words = (text or "").lower().encode().split()
    return b"\n" * ORDER + b" ".join(words) + b"\n"


def plain_counts(texts):
    """Per length of context: what followed it, counted as the model does."""
    counts = [defaultdict(Counter) for _ in range(ORDER + 1)]
    for text in texts:
        data = stream(text)
        for i in range(ORDER, len(data)):
            for order in (0, 1, ORDER):
                counts[order][data[i - order:i]][data[i]] += 1
    for order in range(ORDER - 1, 1, -1):
        for context, after in counts[order + 1].items():
            for byte in after:
                counts[order][context[1:]][byte] += 1
    return counts


def plain_score(counts, context, byte, order=ORDER, ruled_out=frozenset()):
    if order < 0:
        return -log10(256 - len(counts[0][b""]))
    after = counts[order].get(context[ORDER - order:], {})
    left = {b: n for b, n in after.items() if b not in ruled_out}
    if byte in left:
        return log10((left[byte] - DISCOUNT) / sum(left.values()))
    escape = log10(DISCOUNT * len(left) / sum(left.values())) if left else 0.0
    return escape + plain_score(counts, context, byte, order - 1, ruled_out | set(after))


@pytest.mark.parametrize("ids", [range(12), [(i * 2**59 + 7) % 2**63 for i in range(12)], [None] * 12], ids=["rising", "scattered", "null"])
def test_scores_equal_a_plain_recursion_whatever_the_ids(spark, monkeypatch, ids):
    monkeypatch.setattr(lm_scores, "BLOCK_BYTES", 60)
    rows = [(i, text, held) for i, (text, held) in zip(ids, [(t, False) for t in TRAINED] + [(t, True) for t in OTHERS])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = sorted((row["held_out"], row["score"]) for row in lm_scores.score_documents(docs, parts=3).collect())
    counts = plain_counts(TRAINED)
    wanted = sorted((held, sum(plain_score(counts, data[i - ORDER:i], data[i]) for i in range(ORDER, len(data))))
                    for _, text, held in rows for data in [stream(text)])
    assert [held for held, _ in found] == [held for held, _ in wanted]
    assert [score for _, score in found] == pytest.approx([score for _, score in wanted], abs=1e-4)


def test_an_empty_table_has_no_scores(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, held_out boolean, block string")
    assert lm_scores.score_documents(docs, parts=2).count() == 0

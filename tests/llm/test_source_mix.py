"""Source mixing: targets against a plain calculation, and how close the mix comes."""

import os
from collections import defaultdict

import pytest

from routecast.llm.source_mix import mix_sources, run_source_mix

SCHEMA = "doc_id long, text string, source string, size string, liked double"


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; cap and share again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        free = [s for s in order if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return {**fixed, **share}
        fixed.update({s: most * sizes[s] for s in above})


def words(n):
    return " ".join(["w"] * n)


def by_source(docs, rows):
    source = {d[0]: d[2] for d in docs}
    out = defaultdict(list)
    for row in rows:
        out[source[row.doc_id]].append(row)
    return out


def test_targets_and_taken_words(spark):
    # A source much too small for its weight, one of null, one without words, and one that is hot.
    docs = [(i, words(1 + i % 50), "hot", "x", None) for i in range(1500)]
    docs += [(2000 + i, words(7), "a", None, None) for i in range(12)]
    docs += [(3000 + i, words(1 + i % 9), None, None, None) for i in range(300)]
    docs += [(4000 + i, words(30 + i % 20), "Z", None, None) for i in range(400)]
    docs += [(5000, None, "none", None, None), (5001, " \t\n", "none", None, None), (5002, "", "é", None, None)]
    rows = mix_sources(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(rows) == len(docs)
    found = by_source(docs, rows)
    sizes = {s: sum(len((d[1] or "").split()) for d in docs if d[2] == s) for s in found}
    targets = plain_targets(sizes)
    for source, own in found.items():
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in own) - targets[source]) <= 15  # half the size of the smallest document of Z
        assert all(r.taken <= 3 * r.size and (r.size == 0 and r.taken == 0 or r.taken % r.size == 0) for r in own)


def test_reruns_and_layout_do_not_matter(spark):
    docs = spark.createDataFrame([(i, words(1 + i * 7 % 40), f"s{i % 4}", "", 0.0) for i in range(800)], SCHEMA)
    one, two = (sorted(map(tuple, mix_sources(x).collect())) for x in (docs, docs.repartition(7)))
    assert one == two


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c", "s", "", None)] * 400 + [(1, "a", "t", "", None)] * 400, SCHEMA)
    rows = mix_sources(docs).collect()
    assert len(rows) == 800
    assert abs(sum(r.taken for r in rows if r.doc_id is None) - rows[0].target if rows[0].doc_id is None else 0) <= 3
    assert sum(r.taken for r in rows) == pytest.approx(1600, abs=5)


def test_preferred_documents_come_more_often(spark):
    docs = spark.createDataFrame([(i, words(5), "s" if i % 2 else "t", "", 3.0 if i % 4 < 2 else 0.5) for i in range(4000)], SCHEMA)
    rows = mix_sources(docs, preference="liked").collect()
    liked = sum(r.taken for r in rows if r.doc_id % 4 < 2)
    assert liked > 4 * sum(r.taken for r in rows if r.doc_id % 4 >= 2)
    assert sum(r.taken for r in rows) == pytest.approx(20_000, rel=0.01)


def test_chances_are_met(spark):
    """Half of all equal documents are taken, and which ones depends on the seed."""
    docs = spark.createDataFrame([(i, "a b", "s" if i < 2000 else "t", "", None) for i in range(4000)], SCHEMA)
    runs = [{r.doc_id for r in mix_sources(docs, (3, 1), seed=seed).collect() if r.doc_id >= 2000 and r.taken} for seed in (1, 2)]
    assert all(len(run) == 1000 for run in runs)
    assert 350 < len(runs[0] & runs[1]) < 650


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_given_documents_come_near_their_targets(spark):
    rows = run_source_mix(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    taken = defaultdict(int)
    for row in rows:
        taken[row.target, row.source_size] += row.taken
    assert all(abs(words - target) <= 0.02 * target for (target, _), words in taken.items())

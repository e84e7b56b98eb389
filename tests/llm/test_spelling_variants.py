"""Spelling variants against a comparison of all words with each other."""

import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from routecast.llm.spelling_variants import count_words, group_variants, key_grams, run_spelling_variants


def plain_counts(docs):
    """Words of (doc_id, text) by the rules of the docstring, one run at a time."""
    counts = Counter()
    for doc_id, text in docs:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for run in re.findall("[A-Za-zÀ-ÿ]+", lowered):
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                at = h % len(run)
                run = run[:at] + run[at + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def edits(word, letters):
    """All strings one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_variants(counts):
    letters = sorted({c for word in counts for c in word})
    form, near = {}, {}
    for word in counts:
        near[word] = [x for x in edits(word, letters) if x in counts]
        if near[word]:
            best = min(near[word], key=lambda x: (-counts[x], x))
            if counts[best] >= 2 * counts[word]:
                form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def test_hand_written_words(spark):
    words = {"colour": 40, "color": 90, "colours": 7, "coloor": 3, "colorr": 3, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12,
             "aaaaaaaa": 24, "élève": 5, "eleve": 5, "élèves": 11, "theatre": 9, "theater": 9, "lonely": 4, "abcde": 5, "abcdf": 5, "abcdg": 5}
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    assert set(map(tuple, group_variants(frame).collect())) == plain_variants(words)


def test_words_of_odd_texts(spark):
    docs = [(1, "Hello HELLO hello, Éclair éclair"), (2, None), (3, ""), (4, "hello1hello×hello"), (4, "hello " * 200)]
    docs += [(i, "misspelling occurrence " * 2) for i in range(10, 400)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, word int")
    found = {r.word: r.n for r in count_words(frame).collect()}
    assert found == plain_counts(docs)
    assert len(found) == 4


def test_no_words(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert group_variants(count_words(frame)).collect() == []


def test_all_given_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = pq.read_table(os.path.join(base, "documents.parquet"), columns=["doc_id", "text"])
    counts = plain_counts(zip(*(column.to_pylist() for column in table.columns)))
    rows = run_spelling_variants(spark, base).collect()
    assert len(rows) == len(counts)
    assert set(map(tuple, rows)) == plain_variants(counts)


@settings(max_examples=300, deadline=None)
@given(st.text("abé", min_size=5, max_size=9), st.data())
def test_near_words_share_a_key(word, data):
    other = data.draw(st.sampled_from(sorted(x for x in edits(word, "abé") if len(x) >= 5)))
    grams = {f"^{w}$"[i:i + n] for w in (word, other) for n in (2, 3, 4) for i in range(len(w))}
    frequent = data.draw(st.dictionaries(st.sampled_from(sorted(grams)), st.integers(51, 60)))
    assert set(key_grams(word, frequent)) & set(key_grams(other, frequent))

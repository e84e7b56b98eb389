"""Token alignment against whole-text encodings and a plain double loop."""

import os
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
import sentencepiece

from routecast.llm.token_alignment import PIECE_FILE, align_documents, common_ends, count_links, weigh_links
from routecast.llm.packing import VOCABULARY_FILE, _byte_letters

TEXTS = [
    None, "", " ", "a", "Hello world", "  two  spaces ", "line\nbreak \n\n mixed\t tabs ", "naïve façade Übergröße",
    "日本語 の テキスト", "x" * 700, "<|endoftext|> is plain </s> text", "odd ▁ mark", "emoji 😀 end", "a b  c",
    "Hello world", "it's we'll 12345 67,8", "\x00 zero", "tail space ",
]


def plain(text):
    """Ids of both sides of a whole text, and its groups and links by comparing all ends."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, VOCABULARY_FILE))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    if not text:
        return [], [], [], []
    letters = _byte_letters()
    a = a_side.encode(" " + text, add_special_tokens=False).ids
    b = b_side.encode(text)
    bytes_a = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(b_side.id_to_piece(i)[3:-1], 16)]) if b_side.is_byte(i)
               else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
    whole = (" " + text).encode()
    if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return [], [], [], []
    ends = [[sum(map(len, side[:i + 1])) for i in range(len(side))] for side in (bytes_a, bytes_b)]
    links = [(a[i], b[j]) for i, x in enumerate(ends[0]) for j, y in enumerate(ends[1]) if x == y]
    both, groups, low = [x for x in ends[0] if x in ends[1]], [], 0
    for end in both:
        groups.append("|".join(",".join(str(i) for i, x in zip(ids, own) if low < x <= end) for ids, own in zip((a, b), ends)))
        low = end
    return a, b, groups, links


def test_alignment_equals_whole_text_encodings(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    aligned = align_documents(docs)
    keep = ["doc_id", "n_a", "n_b", "n_groups", "groups"]
    rows = {r.doc_id: r for r in weigh_links(aligned, count_links(aligned), keep).collect()}
    expected = [plain(t) for t in TEXTS]
    counts = Counter(link for *_, links in expected for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, (a, b, groups, links) in enumerate(expected):
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (len(a), len(b), len(groups), ";".join(groups)), TEXTS[i]
        assert row.n_links == len(links)
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = align_documents(docs)
    assert weigh_links(aligned, count_links(aligned), ["doc_id"]).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_galloping_finds_common_values(a, b):
    a, b = sorted(a), sorted(b)
    in_a, in_b = common_ends(a, b)
    assert [a[i] for i in in_a] == [b[i] for i in in_b] == sorted(set(a) & set(b))

"""Texts under two tokenizers, aligned where tokens of both end together.

Each tokenizer turns a text into a rising list of byte offsets at which its tokens
end.  The offsets that both lists hold cut the text into groups: the fewest tokens
of either side that cover the same bytes.  They are found by galloping: each end of
the shorter list is looked for in the longer one by doubling steps and then by
bisection, so that a long list is skipped over where the short one is sparse.

No token of either vocabulary spans the place where a space follows another
character, so both sides end there.  Texts are cut at these places, and each
distinct part is encoded and aligned once per task as long as it is remembered.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.llm.packing import VOCABULARY_FILE, ByteLevelEncoder, _after_wide_space
from routecast.llm.tables import read_table
from routecast.llm.textbytes import IS_SPACE, gather_spans, span_hashes, text_runs
from routecast.session import new_output_dir

PIECE_FILE = "piece_bpe_32k.model"
#: Distinct parts that a task remembers before it starts anew.
REMEMBERED_PARTS = 300_000

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Where the values that both rising lists hold stand in each of them."""
    if len(a) > len(b):
        in_b, in_a = common_ends(b, a)
        return in_a, in_b
    in_a, in_b, low, last = [], [], 0, len(b) - 1
    for i, end in enumerate(a):
        if low <= last and b[low] < end:
            step = 1
            while low + step <= last and b[low + step] < end:
                low += step
                step *= 2
            low = bisect_left(b, end, low + 1, min(low + step, last + 1)) if step > 1 else low + 1
        if low > last:
            break
        if b[low] == end:
            in_a.append(i)
            in_b.append(low)
    return in_a, in_b


def _group_texts(ids: list[np.ndarray], ends: list[list[int]]) -> list[str]:
    """The ids of both sides by group, each with the sign that follows it.

    ``ends`` holds the places of each side's last token of every group.
    """
    group = [np.searchsorted(last, np.arange(len(own))) for own, last in zip(ids, ends)]
    sign = [np.zeros(len(own), np.int64) for own in ids]
    for side, last in enumerate(ends):
        sign[side][last] = side + 1
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    codes = np.concatenate([own * 3 + follows for own, follows in zip(ids, sign)])[order]
    known, which = np.unique(codes, return_inverse=True)
    texts = [f"{code // 3}{',|;'[code % 3]}" for code in known.tolist()]
    return [texts[i] for i in which.tolist()]


class TokenAligner:
    """Groups of tokens of a byte-level vocabulary (A) and a piece vocabulary (B)."""

    def __init__(self, folder: str):
        path = os.path.join(folder, VOCABULARY_FILE)
        self._encode_a = ByteLevelEncoder(path).encode
        with open(path, encoding="utf-8") as file:
            ids = json.load(file)["model"]["vocab"]
        # A letter of this vocabulary stands for one byte.
        self._bytes_a = np.zeros(max(ids.values()) + 1, np.int64)
        for token, i in ids.items():
            self._bytes_a[i] = len(token)
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        self._text_b = [bytes([int(self._pieces.id_to_piece(i)[3:-1], 16)]) if self._pieces.is_byte(i)
                        else self._pieces.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self._pieces.get_piece_size())]
        self._bytes_b = np.array([len(text) for text in self._text_b])
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._counts: list[tuple[int, int, int]] = []
        self._groups: list[str] = []
        self._links: list[np.ndarray] = []

    def _learn(self, hashes: list[int], parts: list[bytes]) -> None:
        """Encode and align distinct parts, each of which starts with a space."""
        texts = [part.decode() for part in parts]
        of_a = list(self._encode_a(pa.array(texts, pa.large_string())))
        # This tokenizer puts a space before every text that is not empty.
        of_b = self._pieces.encode([text[1:] for text in texts], num_threads=1)
        of_b = [ids if part != b" " else [self._pieces.piece_to_id("▁")] for ids, part in zip(of_b, parts)]
        equal = [b"".join([self._text_b[i] for i in ids]) == part for ids, part in zip(of_b, parts)]
        of_b = [ids if same else [] for ids, same in zip(of_b, equal)]
        of_a = [ids if same else ids[:0] for ids, same in zip(of_a, equal)]
        ids_a = np.concatenate([*of_a, np.zeros(0, np.uint32)]).astype(np.int64)
        ids_b = np.array([i for ids in of_b for i in ids], np.int64)
        in_a, in_b = common_ends(np.cumsum(self._bytes_a[ids_a]).tolist(), np.cumsum(self._bytes_b[ids_b]).tolist())
        links = (ids_a[in_a] << 15 | ids_b[in_b]).astype(np.uint32)
        texts = _group_texts([ids_a, ids_b], [in_a, in_b])
        # Each part that has tokens ends a group.
        end_a, end_b = (np.cumsum([len(ids) for ids in of]) for of in (of_a, of_b))
        ends = np.searchsorted(in_a, end_a).tolist()
        first = low = 0
        for number, (same, end, high) in enumerate(zip(equal, ends, (end_a + end_b).tolist())):
            self._known[hashes[number]] = len(self._counts)
            self._counts.append((len(of_a[number]), len(of_b[number]), end - first if same else -1))
            self._groups.append("".join(texts[low:high])[:-1])
            self._links.append(links[first:end])
            first, low = end, high

    def align(self, column: pa.Array) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Tokens of both sides, groups, their ids and the linked ids of each text.

        A text comes with a space before it.  It has no tokens if it is empty or
        if either side does not give back its bytes.
        """
        for first, end, data, offsets in text_runs(column):
            space = data == 0x20
            cut = np.zeros(len(data) + 1, bool)
            cut[1:-1] = space[1:] & ~IS_SPACE[data[:-1]]
            cuts = np.flatnonzero(cut)
            cut[cuts[_after_wide_space(data, cuts)]] = False
            cut[offsets] = True
            cuts = np.flatnonzero(cut)
            hashes, at, which = np.unique(span_hashes(data, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
            if len(self._counts) > REMEMBERED_PARTS:
                self._forget()
            keys = hashes.tolist()
            new = [i for i, key in enumerate(keys) if key not in self._known]
            if new:
                self._learn([keys[i] for i in new], [data[cuts[at[i]]:cuts[at[i] + 1]].tobytes() for i in new])
            own = [self._known[key] for key in keys]
            counts = np.array([self._counts[i] for i in own], np.int64).reshape(-1, 3)
            links = [self._links[i] for i in own]
            size = np.array([len(x) for x in links], np.int64)
            every = gather_spans(np.concatenate([*links, np.zeros(0, np.uint32)]), (np.cumsum(size) - size)[which], size[which])
            names = [self._groups[own[i]] for i in which.tolist()]
            edges = np.searchsorted(cuts, offsets)
            sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(counts[which], axis=0)])
            bad = np.concatenate([[0], np.cumsum(counts[which, 2] < 0)])
            place = np.concatenate([[0], np.cumsum(size[which])])
            for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if low == high or bad[low] != bad[high]:
                    yield 0, 0, 0, "", b""
                else:
                    n_a, n_b, n_groups = (sums[high] - sums[low]).tolist()
                    yield n_a, n_b, n_groups, ";".join(names[low:high]), every[place[low]:place[high]].tobytes()


def align_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of every text of ``docs`` (doc_id, text) under both vocabularies, aligned.

    ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3``, with decimal ids.
    ``links`` holds for each group the two tokens that end together, as unsigned
    32-bit numbers: the id of A times 32768 plus that of B.  ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR of the process that encodes.

    A text has no tokens if it is null or empty, or if the tokens of either side do
    not give back its bytes, as with U+2581, which B reads as a space.  Special
    tokens' strings are ordinary text.  Rows are handled where they lie, repeated
    ones and null ids included; a text must fit in a task's memory, with about ten
    times its size.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.large_string(), pa.large_binary()]
        for batch in batches:
            found = list(zip(*aligner.align(batch.column(1)))) or [[]] * 5
            yield pa.record_batch([batch.column(0), *[pa.array(x, kind) for x, kind in zip(found, kinds)]],
                                  names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInArrow(rows, ALIGNED_SCHEMA)


def count_links(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct links of ``aligned`` (links), sorted, and how often each occurs.

    Of two tokens that end together, one ends with the other's bytes.  So there are
    at most as many links as the tokens of both vocabularies have endings that are
    tokens of the other: some hundred thousand, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in batches:
            own, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32), return_counts=True)
            links, which = np.unique(np.concatenate([links, own]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.record_batch([pa.array(links.astype(np.int64)), pa.array(counts)], names=["link", "n"])

    total = (aligned.select("links").mapInArrow(count, "link long, n long")
             .groupBy("link").agg(F.sum("n").alias("n")).toPandas().sort_values("link"))
    return total["link"].to_numpy(np.int64), total["n"].to_numpy(np.int64)


def weigh_links(aligned: DataFrame, counted: tuple[np.ndarray, np.ndarray], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``aligned``, with what its links say of each text.

    ``n_links`` is their number, ``count_sum`` the sum of how often each occurs in
    the corpus, and ``n_best`` how many join their token of B to the token of A that
    it is most often linked with (or one of those, if several are).
    """
    links, counts = counted
    best = np.zeros(1 << 15, np.int64)
    np.maximum.at(best, links & 0x7FFF, counts)
    is_best = counts == best[links & 0x7FFF]
    schema = aligned.select(keep).schema
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.searchsorted(links, np.frombuffer(own, np.uint32)) for own in batch.column(len(keep)).to_pylist()]
            sums = [pa.array([int(x) for x in values], pa.int64()) for values in (
                map(len, found), (is_best[x].sum() for x in found), (counts[x].sum() for x in found))]
            yield pa.record_batch([*batch.columns[:-1], *sums], names=schema.names)

    return aligned.select(*keep, "links").mapInArrow(weigh, schema)


def run_token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment counts and a digest of the groups of every document."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    path = new_output_dir(spark, "aligned")
    (align_documents(read_table(spark, base_dir, "documents"))
     .select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links").write.parquet(path))
    aligned = spark.read.parquet(path)
    return weigh_links(aligned, count_links(aligned), ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

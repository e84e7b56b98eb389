"""Pack tokenized documents into fixed-length training sequences.

Minimum bin slack: each sequence takes the combination of waiting pieces that
fills it best.  The reachable fill levels are the bits of one integer, so a
piece is added to the subset-sum with one shift; walking back through the
kept integers names the pieces, which are then removed.

Texts are encoded where they lie.  The lengths of their pieces are then spread by
a hash over groups whose number follows that of the pieces, and each group is
packed by one task.  So every group has pieces of all lengths, however the texts
were stored, and the price is a few sequences with free room per group.  Only
these narrow rows are shuffled, never texts or ids.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from routecast.llm.tables import read_table
from routecast.llm.textbytes import IS_SPACE, gather_spans, span_hashes, text_runs
from routecast.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY_FILE = "byte_bpe_50k.json"

#: Pieces that are packed together, about.
GROUP_PIECES = 25_000
#: Texts are encoded in runs of about this many bytes.
ENCODED_RUN_BYTES = 1 << 21

#: The split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    letters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable}
    others = (b for b in range(256) if b not in printable)
    return letters | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Token ids of all texts of an Arrow array at once.

    No token spans the place where white space follows another character, so
    texts are cut there.  Each distinct part is encoded once per run of texts,
    and the ids of the texts are put together from those of their parts.  They
    equal the ids of the whole texts.
    """

    def __init__(self, vocabulary_path: str):
        with open(vocabulary_path, encoding="utf-8") as file:
            stated = json.load(file)
        letters = _byte_letters()
        special = self._controls = {t["content"]: t["id"] for t in stated["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): rank
                 for token, rank in stated["model"]["vocab"].items() if token not in special}
        self._encode = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._bytes[rank] = len(token)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        for first, end, data, offsets in text_runs(column, ENCODED_RUN_BYTES):
            space = IS_SPACE[data]
            cut = np.zeros(len(data) + 1, bool)
            cut[1:-1] = space[1:] & ~space[:-1]
            cut[offsets] = True
            cuts = np.flatnonzero(cut)
            wide = cuts[_after_wide_space(data, cuts)]
            if len(wide):
                cut[wide], cut[offsets] = False, True
                cuts = np.flatnonzero(cut)
            start, stop = cuts[:-1], cuts[1:]
            _, known, which = np.unique(span_hashes(data, start, stop), return_index=True, return_inverse=True)
            ids, places, counts = self._parts(data, start[known], stop[known])
            tokens = gather_spans(ids, places[which], counts[which])
            ends = np.concatenate([[0], np.cumsum(counts[which])])[np.searchsorted(cuts, offsets)]
            for text in range(end - first):
                yield tokens[ends[text]:ends[text + 1]]

    def encode_with_controls(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Like ``encode``, but a control string inside a text becomes its own id, as the vocabulary file states it."""
        marked = np.zeros(len(column), bool)
        for control in self._controls:
            marked |= pc.fill_null(pc.match_substring(column, control), False).to_numpy(zero_copy_only=False)
        cut = re.compile("(" + "|".join(map(re.escape, self._controls)) + ")")
        plain = pc.if_else(pa.array(marked), pa.scalar("", column.type), column) if marked.any() else column
        for text, ids in enumerate(self.encode(plain)):
            if marked[text]:
                parts = cut.split(column[text].as_py())
                between = list(self.encode(pa.array(parts[::2], column.type)))
                controls = [np.array([self._controls[part]], np.uint32) for part in parts[1::2]]
                ids = np.concatenate([x for pair in zip(between, controls) for x in pair] + between[-1:])
            yield ids

    def _parts(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the given parts: all ids, and where each part's ids are."""
        if not len(start):
            return np.zeros(0, np.uint32), start, stop
        # Parts from white space to another character keep their ids when
        # joined, so these are encoded in one call.
        joined = IS_SPACE[data[start]] & ~IS_SPACE[data[stop - 1]] & ~_after_wide_space(data, stop)
        places, counts = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        length = (stop - start)[joined]
        text = gather_spans(data, start[joined], length).tobytes().decode()
        every = [np.array(self._encode(text), np.uint32)]
        edges = np.searchsorted(np.cumsum(self._bytes[every[0]]), np.cumsum(length)) + 1
        places[joined] = np.concatenate([[0], edges[:-1]]) if len(edges) else edges
        counts[joined] = edges - places[joined]
        total = len(every[0])
        for part in np.flatnonzero(~joined):
            ids = np.array(self._encode(data[start[part]:stop[part]].tobytes().decode()), np.uint32)
            places[part], counts[part] = total, len(ids)
            every.append(ids)
            total += len(ids)
        return np.concatenate(every), places, counts


#: Last bytes of white-space characters beyond ASCII.
_ENDS_WIDE_SPACE = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a white-space character beyond ASCII ends at each position."""
    found = np.zeros(len(at), bool)
    some = np.flatnonzero(_ENDS_WIDE_SPACE[data[np.maximum(at - 1, 0)]]) if len(data) else found[:0]
    last, second, third = (data[np.maximum(at[some] - back, 0)] for back in (1, 2, 3))
    found[some] = ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))
                   | (third == 0xE2) & (second == 0x80) & ((last <= 0x8A) | (last == 0xA8) | (last == 0xA9) | (last == 0xAF))
                   | (third == 0xE2) & (second == 0x81) & (last == 0x9F)
                   | (third == 0xE3) & (second == 0x80) & (last == 0x80)
                   | (third == 0xE1) & (second == 0x9A) & (last == 0x80))
    return found


def fullest_combination(waiting: dict[int, int], order: list[int], room: int) -> list[int]:
    """Lengths, among those waiting, whose sum fills ``room`` best.

    ``waiting`` counts the pieces of each length and ``order`` lists those
    lengths, longest first.  The longest piece is always taken, so that none is
    left for a time when little fits beside it.
    """
    longest = order[0]
    room -= longest
    within, full = (1 << (room + 1)) - 1, 1 << room
    reached, steps = 1, []
    for length in order:
        if length > room:
            continue
        for _ in range(min(waiting[length] - (length == longest), room // length)):
            grown = (reached | reached << length) & within
            if grown == reached:
                break
            steps.append((length, reached))
            reached = grown
            if reached & full:
                break
        if reached & full:
            break
    level, chosen = reached.bit_length() - 1, [longest]
    for length, before in reversed(steps):
        if not before >> level & 1:
            chosen.append(length)
            level -= length
    return chosen


def pack_lengths(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its place there; bins are numbered from 0."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_length: dict[int, list[int]] = {}
    for i, length in enumerate(lengths.tolist()):
        by_length.setdefault(length, []).append(i)
    waiting = {length: len(rows) for length, rows in by_length.items()}
    order = sorted(waiting, reverse=True)
    number = 0
    while order:
        place, used_up = 0, False
        for length in fullest_combination(waiting, order, room):
            row = by_length[length].pop()
            bins[row], places[row] = number, place
            place += length
            waiting[length] -= 1
            if not waiting[length]:
                used_up = True
        if used_up:
            order = [length for length in order if waiting[length]]
        number += 1
    return bins, places


def pack_documents(docs: DataFrame, encoder: Callable[[], Callable[[pa.Array], Iterator[np.ndarray]]],
                   room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``room`` ids.

    ``encoder()`` is called once per task and gives a function from an Arrow
    array of texts to the ids of each.  Every document ends with id 0.  Only a
    document longer than ``room`` is cut; its first piece may be shorter than
    the others.  One row per piece: document, piece number, the ids before it
    in its document, its length, the CRC-32 of its ids, its sequence and its
    place there.

    A null or empty text is a document of the closing id alone.  Repeated rows
    are packed as often as they occur; a null doc_id is kept.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(), np.array([END_OF_DOCUMENT], "<u4")
        for batch in batches:
            ids, pieces, starts, lengths, sums = columns = [[] for _ in range(5)]
            for doc_id, text_ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                tokens = np.concatenate([text_ids, end], dtype="<u4")
                total = len(tokens)
                cuts = [0, *range(total % room or room, total + 1, room)] if total > room else [0, total]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    ids.append(doc_id)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(tokens[start:stop]))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(*x) for x in zip(columns, kinds)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            # In a fixed order, so that equal documents give equal sequences.
            group = pa.Table.from_batches(batches).sort_by([(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")])
            bins, places = pack_lengths(group["length"].to_numpy(), room)
            first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
            packed = group.append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(places))
            yield from packed.to_batches()

    pieces = cut_lineage(docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, PIECE_SCHEMA))
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    return pieces.repartition(groups, "doc_id", "piece", "ids_crc32").mapInArrow(pack, SCHEMA)


def byte_level_encoder(tokenizer_dir: str | None = None) -> Callable[[], Callable[[pa.Array], Iterator[np.ndarray]]]:
    """Makes encoders for the byte-level vocabulary in ``tokenizer_dir``.

    The folder defaults to the environment variable TOKENIZER_DIR of the
    process that encodes.
    """
    def make() -> Callable[[pa.Array], Iterator[np.ndarray]]:
        return ByteLevelEncoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).encode_with_controls

    return make


def run_packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 byte-level ids."""
    return pack_documents(read_table(spark, base_dir, "documents"), byte_level_encoder())

"""Benchmark passages in training documents, by greedy string tiling.

Both sides are sequences of lower-cased words.  Runs of a few words that a
document shares with a benchmark item are seeds.  From the seeds of a pair,
the longest match of words not yet covered becomes a tile, again and again, so
tiles never overlap and passages are found in any order.  A document is
contaminated by an item if tiles cover enough of the item.

The benchmark is a stated set of texts, not part of the corpus.  It is read in
blocks of bounded size; each block goes to all tasks and meets every document
where it lies, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.llm.tables import read_table
from routecast.llm.textbytes import Words, sequence_hashes, text_runs

#: Shortest tile, in words.
TILE_WORDS = 5
#: Part of an item's words that tiles must cover.
LEAST_COVERAGE = 0.5
#: Bytes of benchmark text that go to the tasks at once.
BLOCK_BYTES = 16 << 20

SCHEMA = "doc_id long, item_id long, covered_words long, item_words long, coverage double, n_tiles long, tiles array<struct<item_start:long,doc_start:long,words:long>>"


class SeedIndex:
    """Word hashes of benchmark items and where each short run of words occurs."""

    def __init__(self, item_ids: list[int], texts: pa.Array, width: int):
        self.item_ids, self.width = item_ids, width
        self.items: list[np.ndarray] = []
        for first, end, data, offsets in text_runs(texts):
            words = Words(data, offsets)
            hashes = words.hashes()
            self.items += [hashes[words.first[i]:words.first[i + 1]] for i in range(end - first)]
        # An item shorter than a tile is one seed, of its own width.
        self.widths = sorted({min(len(item), width) for item in self.items} - {0})
        self.seeds = {}
        for wide in self.widths:
            of = [i for i, item in enumerate(self.items) if min(len(item), width) == wide]
            runs = [sequence_hashes(self.items[i], wide) for i in of]
            owner = np.repeat(of, [len(r) for r in runs])
            place = np.concatenate([np.arange(len(r)) for r in runs])
            seeds = np.concatenate(runs)
            order = np.argsort(seeds, kind="stable")
            filled = np.zeros(1 << 20, bool)
            filled[(seeds >> np.uint64(44)).astype(np.int64)] = True
            self.seeds[wide] = seeds[order], owner[order], place[order], filled

    def meet(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Seeds in a sequence of words: (item, place in item, place in sequence, width)."""
        found = []
        for wide, (seeds, owner, place, filled) in self.seeds.items():
            runs = sequence_hashes(hashes, wide)
            at = np.flatnonzero(filled[(runs >> np.uint64(44)).astype(np.int64)])
            low = np.searchsorted(seeds, runs[at])
            count = np.searchsorted(seeds, runs[at], "right") - low
            which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
            found.append((owner[which], place[which], np.repeat(at, count), np.full(len(which), wide)))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def greedy_tiles(seed_item: np.ndarray, seed_doc: np.ndarray, width: int, item_words: int) -> list[tuple[int, int, int]]:
    """Longest-first, non-overlapping matches from the seeds of one pair.

    Seeds at successive places of both sides form a match.  Returns
    (place in item, place in document, words) of each tile.  Of equal matches
    the one that comes first in the item, then in the document, is taken.
    """
    order = np.lexsort((seed_item, seed_doc - seed_item))
    item, doc = seed_item[order], seed_doc[order]
    breaks = np.flatnonzero((np.diff(item) != 1) | (np.diff(doc) != 1)) + 1
    begin, end = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(item)]])
    matches = [(int(e - b) + width - 1, int(item[b]), int(doc[b])) for b, e in zip(begin, end)]
    free_item = np.ones(item_words, bool)
    taken_doc: set[int] = set()
    tiles = []
    by_length: dict[int, list[tuple[int, int]]] = {}
    for length, i, d in matches:
        by_length.setdefault(length, []).append((i, d))
    while by_length:
        length = max(by_length)
        for i, d in sorted(by_length.pop(length)):
            free = free_item[i:i + length].copy()
            free &= [d + k not in taken_doc for k in range(length)]
            if free.all():
                tiles.append((i, d, length))
                free_item[i:i + length] = False
                taken_doc.update(range(d, d + length))
                continue
            # What earlier tiles left of this match comes up again at its own length.
            edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
            for a, b in edges.reshape(-1, 2).tolist():
                if b - a >= width:
                    by_length.setdefault(b - a, []).append((i + a, d + a))
        if not free_item.any():
            break
    return tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, tile_words: int = TILE_WORDS,
               least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs of a document (doc_id, text) and an item (item_id, text) it contains.

    One row for each document row and item of which tiles of at least
    ``tile_words`` words cover ``least_coverage`` or more.  An item with fewer
    words must occur whole and make up ``least_coverage`` of the document too.  Null and empty texts on either side match nothing;
    repeated rows are reported as often as they occur, null ids as null.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    found = None
    for item_ids, texts in _blocks(benchmark):
        leaks = docs.mapInArrow(_matcher(item_ids, texts, tile_words, least_coverage), SCHEMA)
        found = leaks if found is None else found.unionByName(leaks)
    return found if found is not None else docs.sparkSession.createDataFrame([], SCHEMA)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """The benchmark's items, in blocks of at most ``BLOCK_BYTES`` or one item."""
    ids, texts, size = [], [], 0
    rows = benchmark.where("length(text) > 0").select(F.col("item_id").cast("long"), "text")
    for item_id, text in rows.toLocalIterator():
        if ids and size + len(text) > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    if ids:
        yield ids, texts


def leaks_in(index: SeedIndex, texts: pa.Array, least_coverage: float) -> Iterator[tuple[int, int, list]]:
    """(row, item, tiles) of every text and item of which tiles cover enough."""
    for first, _, data, offsets in text_runs(texts):
        words = Words(data, offsets)
        item, item_at, word_at, wide = index.meet(words.hashes())
        text = np.searchsorted(words.first, word_at, "right") - 1
        inside = word_at + wide <= words.first[text + 1]
        item, item_at, word_at, text, wide = (x[inside] for x in (item, item_at, word_at, text, wide))
        order = np.lexsort((item, text))
        item, item_at, word_at, text, wide = (x[order] for x in (item, item_at, word_at, text, wide))
        edges = (np.flatnonzero((np.diff(item) != 0) | (np.diff(text) != 0)) + 1).tolist()
        for a, b in zip([0, *edges], [*edges, len(item)]) if len(item) else ():
            total = len(index.items[item[a]])
            tiles = greedy_tiles(item_at[a:b], word_at[a:b] - words.first[text[a]], int(wide[a]), total)
            covered = sum(length for _, _, length in tiles)
            # A few words may stand anywhere by chance, so a short item has to be much of the text as well.
            if total < index.width:
                total = max(total, int(words.first[text[a] + 1] - words.first[text[a]]))
            if covered >= least_coverage * total:
                yield first + int(text[a]), int(item[a]), tiles


def _matcher(item_ids: list[int], texts: list[str], tile_words: int, least_coverage: float):
    """A function for ``mapInArrow`` that reports the leaks of one block."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SeedIndex(item_ids, pa.array(texts), tile_words)
        schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("covered_words", pa.int64()),
                            ("item_words", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int64()),
                            ("tiles", pa.list_(pa.struct([("item_start", pa.int64()), ("doc_start", pa.int64()),
                                                          ("words", pa.int64())])))])
        for batch in batches:
            rows = []
            for row, item, tiles in leaks_in(index, batch.column(1), least_coverage):
                covered, total = sum(length for _, _, length in tiles), len(index.items[item])
                rows.append({"doc_id": batch.column(0)[row].as_py(), "item_id": index.item_ids[item],
                             "covered_words": covered, "item_words": total, "coverage": covered / total,
                             "n_tiles": len(tiles),
                             "tiles": [{"item_start": i, "doc_start": d, "words": n} for i, d, n in tiles]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return match


def remove_leaks(docs: DataFrame, benchmark: DataFrame, tile_words: int = TILE_WORDS,
                 least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, unchanged."""
    for item_ids, texts in _blocks(benchmark):
        docs = docs.mapInArrow(_remover(docs.columns.index("text"), item_ids, texts, tile_words, least_coverage),
                               docs.schema)
    return docs


def _remover(column: int, item_ids: list[int], texts: list[str], tile_words: int, least_coverage: float):
    """A function for ``mapInArrow`` that drops the rows with a leak of one block."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SeedIndex(item_ids, pa.array(texts), tile_words)
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            clean[[row for row, _, _ in leaks_in(index, batch.column(column), least_coverage)]] = False
            yield batch.filter(pa.array(clean))

    return remove


def run_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its tiles."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))

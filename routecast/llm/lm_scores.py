"""Language-model scores of documents: a byte-context trie beside a word baseline.

The trie and the word counts grow with the corpus, so no task holds them whole.
Documents are scored in blocks of about equal size, whatever their ids are.  A
block asks for the words and the byte contexts it contains; the questions, packed into one row for each
block and part of the model, go to the task that gathers that part; the answers
go back to the block, in the order of its sorted keys, so that they need not
repeat them.  Texts travel compressed.  All contexts that end in the same two bytes lie in one part; only
the counts of single bytes and byte pairs, 65,536 at most, go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.llm.packed_rows import packed_rows, unpacked_rows
from routecast.llm.tables import id_fold, read_table
from routecast.llm.textbytes import Words, mix, text_runs
from routecast.llm.trie_model import ContextTrie, byte_stream, summed
from routecast.session import saved

#: Bytes of text that are scored together, on average.
BLOCK_BYTES = 8 << 20
WORD, CONTEXT = 0, 1

SCORE_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")


def _part(kind: int, keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model that holds each key."""
    basis = keys if kind == WORD else (keys >> np.uint64(8)) & np.uint64(0xFFFF)
    return (mix(basis) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int64)


def _keys(texts: pa.Array) -> Iterator[tuple[int, int, dict[int, tuple[np.ndarray, np.ndarray]]]]:
    """For each run of texts its keys of both kinds, and where each text's begin."""
    for first, end, data, offsets in text_runs(texts):
        words = Words(data, offsets)
        yield first, end, {WORD: (words.hashes(), words.first), CONTEXT: byte_stream(words)}


def _low_orders(docs: DataFrame) -> tuple[np.ndarray, int, int, int]:
    """Counts of byte pairs, of words and of documents in the training rows, and the bytes of all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, words, texts, size = np.zeros(65536, np.int64), 0, 0, 0
        for batch in batches:
            size += batch.column(1).nbytes
            trained = batch.column(1).filter(pc.invert(batch.column(0)))
            for first, end, data, offsets in text_runs(trained):
                of = Words(data, offsets)
                pairs += np.bincount(byte_stream(of, order=1)[0].astype(np.int64), minlength=65536)
                words, texts = words + len(of.start), texts + end - first
        some = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array(np.append(some, [-1, -2, -3])),
                               pa.array(np.append(pairs[some], [words, texts, size]))], names=["item", "n"])

    rows = docs.select("held_out", "text").mapInArrow(count, "item long, n long")
    found = {row["item"]: row["n"] for row in rows.groupBy("item").agg(F.sum("n").alias("n")).collect()}
    pairs = np.zeros(65536, np.int64)
    for item, n in found.items():
        if item >= 0:
            pairs[item] = n
    return pairs.reshape(256, 256), *(found.get(item, 0) for item in (-1, -2, -3))


def _questions(parts: int):
    """Rows (kind, part, block, keys, counts): what a block contains, with counts in training rows."""

    def ask(docs: pa.Table) -> pa.Table:
        block, docs = docs["block"][0].as_py(), unpacked_rows(docs)
        trained = ~docs["held_out"].to_numpy()
        found: dict[int, list] = {WORD: [], CONTEXT: []}
        for first, end, keys in _keys(docs["text"]):
            for kind, (values, starts) in keys.items():
                found[kind].append(summed(values, np.repeat(trained[first:end], np.diff(starts)).astype(np.int64)))
        return pa.Table.from_batches([_packed(kind, block, *summed(*(np.concatenate(x) for x in zip(*runs))), parts)
                                      for kind, runs in found.items()])

    return ask


def _packed(kind: int, block: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    part = _part(kind, keys, parts)
    order = np.argsort(part, kind="stable")
    keys, counts, part = keys[order], counts[order].astype(np.uint32), part[order]
    edges = np.searchsorted(part, np.arange(parts + 1))
    some = np.flatnonzero(np.diff(edges))
    cut = lambda x: pa.array([x[edges[i]:edges[i + 1]].tobytes() for i in some], pa.binary())
    return pa.record_batch([pa.array(np.full(len(some), kind)), pa.array(some), pa.array(np.full(len(some), block)),
                            cut(keys), cut(counts)], names=["kind", "part", "block", "keys", "counts"])


def _answers(pairs: np.ndarray):
    """Answers one part of the model for all blocks, in the order of each block's keys."""

    def answer(table: pa.Table) -> pa.Table:
        kind, part = table["kind"][0].as_py(), table["part"][0].as_py()
        asked = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
        counts = [np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()]
        keys, total = summed(np.concatenate(asked), np.concatenate(counts).astype(np.int64))
        known = total > 0
        values = total if kind == WORD else ContextTrie(keys[known], total[known], pairs).log10(keys).astype(np.float32)
        n = table.num_rows
        return pa.table({"block": table["block"], "kind": table["kind"], "part": table["part"],
                         "answer": pa.array([values[np.searchsorted(keys, own)].tobytes() for own in asked], pa.binary()),
                         "known_words": pa.array([int(known.sum()) * (kind == WORD)] + [0] * (n - 1), pa.int64())})

    return answer


def _scores(parts: int, train_tokens: int, train_texts: int, vocabulary: int):
    """Scores one block from its answers."""
    scale = np.log10(train_tokens + 0.5 * (vocabulary + 1))

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = unpacked_rows(docs)
        n = docs.num_rows
        # Of each run its rows, and of each kind its distinct keys, where they occur and where texts begin.
        runs = [(first, end, {kind: (*np.unique(values, return_inverse=True), starts) for kind, (values, starts) in keys.items()})
                for first, end, keys in _keys(docs["text"])]
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for kind, dtype in ((WORD, np.int64), (CONTEXT, np.float32)):
            keys = np.unique(np.concatenate([np.zeros(0, np.uint64)] + [of[kind][0] for _, _, of in runs]))
            given = answers.filter(pa.array(answers["kind"].to_numpy() == kind)).sort_by("part")
            values = np.frombuffer(b"".join(given["answer"].to_pylist()), dtype)
            if len(values) != len(keys):
                raise RuntimeError(f"a block of {n} documents asked {len(keys)} keys and got {len(values)} answers")
            in_order = np.empty(len(keys), dtype)
            in_order[np.argsort(_part(kind, keys, parts), kind="stable")] = values
            known[kind] = keys, in_order
        tokens, seen, base, total = (np.zeros(n, t) for t in (np.int64, np.int64, float, float))
        for first, end, of in runs:
            (counts, word_starts), (chances, starts) = (
                (known[kind][1][np.searchsorted(known[kind][0], keys)][places], begin)
                for kind, (keys, places, begin) in sorted(of.items()))
            tokens[first:end] = np.diff(word_starts) + 1
            seen[first:end] = _sums(counts > 0, word_starts) + (train_texts > 0)
            base[first:end] = _sums(np.log10(counts + 0.5), word_starts) + np.log10(train_texts + 0.5)
            total[first:end] = _sums(chances, starts)
        return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": tokens, "n_known": seen,
                         "train_tokens": np.full(n, train_tokens), "base_score": base - tokens * scale, "score": total})

    return score


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the values of each text."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    sums = np.bincount(owner, values, len(starts) - 1)
    return sums.astype(np.int64) if values.dtype == bool else sums


def score_documents(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (doc_id, text, held_out).

    The models learn from the rows that are not held out.  A text counts as its
    lower-cased words and one end.  ``base_score`` is that of single words with
    additive smoothing, ``score`` that of the byte-context trie.  ``parts`` is
    the number of parts of the model and defaults to the number of shuffle
    partitions.

    Null and empty texts consist of the end alone.  Repeated rows are learned
    from and scored as often as they occur, also those with a null id.  Without
    training rows, all words are unknown and bytes equally likely.  A text is
    scored whole, so a task needs memory for the longest one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce("held_out", F.lit(False)).alias("held_out"))
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs, train_words, train_texts, size = _low_orders(docs)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)))
    asked = packed_rows(docs.select("block", "held_out", "text"), "block").groupBy("block").applyInArrow(
        _questions(parts), "kind long, part long, block long, keys binary, counts binary")
    answers = saved(asked.groupBy("kind", "part").applyInArrow(
        _answers(pairs), "block long, kind long, part long, answer binary, known_words long"))
    vocabulary = (answers.agg(F.sum("known_words")).first()[0] or 0) + (train_texts > 0)
    return (packed_rows(docs, "block").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_scores(parts, train_words + train_texts, train_texts, vocabulary), SCORE_SCHEMA))


def run_lm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by the CRC-32 of their ids, is held out."""
    docs = read_table(spark, base_dir, "documents")
    return score_documents(docs.select("doc_id", "text", (id_fold(F.col("doc_id")) == 1).alias("held_out")))

"""Token counts of texts under a unigram vocabulary, by trie-shared scores.

Words repeat and share beginnings.  The distinct words of a batch form a trie,
built one depth at a time: all words' prefixes of d bytes are its nodes at
depth d.  The best score of a prefix extends that of a shorter one by a piece
of the vocabulary, so each prefix is scored once, however many words share it,
and a word's token count is read off its last node.  Long words, such as text
without spaces or encoded data, share little and are scored one by one.

Texts never leave their partition, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from routecast.llm.tables import read_table
from routecast.llm.textbytes import Words, gather_spans, span_hashes, text_runs

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"

#: Words with more bytes are scored one by one.
WORD_BYTES = 256
#: Bytes of such a word whose pieces are looked up at once.
BLOCK_BYTES = 1 << 16
#: Words are gathered over runs of about this many bytes of text.
COUNTED_RUN_BYTES = 1 << 21

SCHEMA = "doc_id long, n_words long, n_tokens long, log_score double"


class UnigramVocabulary:
    """Pieces as byte strings, each with a log probability.

    The vocabulary file orders its pieces by frequency but states no
    probabilities, so they follow Zipf's law over that order.  A byte that no
    piece covers is a token of its own, less likely than any piece.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = []
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
                pieces.append(model.id_to_piece(i).replace(WORD_START, " ").encode())
        weights = 1.0 / np.arange(2, len(pieces) + 2)
        scores = np.log(weights / weights.sum())
        self.byte_score = float(scores.min()) - 10.0
        lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(lengths)
        hashes = span_hashes(np.frombuffer(b"".join(pieces), np.uint8), ends - lengths, ends)
        self.by_length = {}
        for length in np.unique(lengths).tolist():
            of = lengths == length
            order = np.argsort(hashes[of])
            self.by_length[length] = hashes[of][order], scores[of][order]

    def scores(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Log probability of each piece of ``length`` bytes; minus infinity if there is none."""
        known, scores = self.by_length[length]
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, scores[at], -np.inf)


def count_words(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                vocabulary: UnigramVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token count and score of the best split of each span of ``data``."""
    length = end - start
    counts, scores = np.zeros(len(start), np.int64), np.zeros(len(start))
    reach = max(vocabulary.by_length)
    # For the depths still in reach: the node of each word, and by node the
    # best score and its token count.
    levels: deque = deque([(np.zeros(len(start), np.int64), np.zeros(1), np.zeros(1, np.int64))], maxlen=reach)
    active = np.flatnonzero(length > 0)
    depth = 0
    while len(active):
        depth += 1
        _, first, node = np.unique(span_hashes(data, start[active], start[active] + depth) if depth == 1 else
                                   _extended(levels[-1][0][active], data[start[active] + depth - 1]),
                                   return_index=True, return_inverse=True)
        word = active[first]
        best, tokens = np.full(len(word), -np.inf), np.zeros(len(word), np.int64)
        stop = start[word] + depth
        for size in range(1, min(depth, reach) + 1):
            if size > 1 and size not in vocabulary.by_length:
                continue
            nodes, before, number = levels[-size]
            piece = (vocabulary.scores(span_hashes_at(data, stop - size, size), size)
                     if size in vocabulary.by_length else np.full(len(word), -np.inf))
            if size == 1:
                piece = np.maximum(piece, vocabulary.byte_score)
            total = before[nodes[word]] + piece
            better = total > best
            best[better], tokens[better] = total[better], number[nodes[word]][better] + 1
        at = np.zeros(len(start), np.int64)
        at[active] = node
        levels.append((at, best, tokens))
        ended = length[active] == depth
        counts[active[ended]], scores[active[ended]] = tokens[node[ended]], best[node[ended]]
        active = active[~ended]
    return counts, scores


def count_long_word(word: np.ndarray, vocabulary: UnigramVocabulary,
                    block_bytes: int = BLOCK_BYTES) -> tuple[int, float]:
    """Token count and score of the best split of one word, given as bytes.

    The word is read in blocks.  The last scores of a block, as many as the
    longest piece has bytes, are carried into the next, so pieces may span both.
    """
    reach = max(vocabulary.by_length)
    best, tokens = [0.0], [0]
    for begin in range(0, len(word), block_bytes):
        before = len(best) - 1
        data = word[begin - before:begin + block_bytes]
        found = []
        for size in sorted({1, *vocabulary.by_length}):
            end = np.arange(max(before + 1, size), len(data) + 1)
            score = (vocabulary.scores(span_hashes(data, end - size, end), size)
                     if size in vocabulary.by_length else np.full(len(end), -np.inf))
            if size == 1:
                score = np.maximum(score, vocabulary.byte_score)
            known = score > -np.inf
            found.append((end[known], np.full(int(known.sum()), size), score[known]))
        ends, sizes, scores = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(ends, kind="stable")
        best += [-np.inf] * (len(data) - before)
        tokens += [0] * (len(data) - before)
        for end, size, score in zip(ends[order].tolist(), sizes[order].tolist(), scores[order].tolist()):
            total = best[end - size] + score
            if total > best[end]:
                best[end], tokens[end] = total, tokens[end - size] + 1
        best, tokens = best[-reach:], tokens[-reach:]
    return tokens[-1], best[-1]


def _extended(parent: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """A key for the child of each parent node by one more byte."""
    return parent * 256 + byte


def span_hashes_at(data: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the spans of ``size`` bytes that begin at ``start``."""
    return span_hashes(gather_spans(data, start, np.full(len(start), size)),
                       np.arange(len(start)) * size, np.arange(1, len(start) + 1) * size)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Words, tokens and log score of every text of ``docs`` (doc_id, text).

    A word is a run of characters other than ASCII white space, with a space
    before it.  ``vocabulary_path`` defaults to the SentencePiece model in the
    folder that TOKENIZER_DIR names.  A null or empty text has no words and no
    tokens.  One row comes out for each row, repeated ones and null ids too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = UnigramVocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        for batch in batches:
            for first, end, data, offsets in text_runs(batch.column(1), COUNTED_RUN_BYTES):
                words = Words(data, offsets)
                hashes = span_hashes(data, words.start, words.end)
                _, known, which = np.unique(hashes, return_index=True, return_inverse=True)
                counts, scores = _count_distinct(data, words.start[known], words.end[known], vocabulary)
                sums = [np.concatenate([[0], np.cumsum(v[which])]) for v in (counts, scores)]
                tokens, total = (s[words.first[1:]] - s[words.first[:-1]] for s in sums)
                yield pa.record_batch([batch.column(0)[first:end], pa.array(np.diff(words.first)),
                                       pa.array(tokens.astype(np.int64)), pa.array(total)],
                                      names=["doc_id", "n_words", "n_tokens", "log_score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, SCHEMA)


def _count_distinct(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                    vocabulary: UnigramVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Counts and scores of words, each with a space before it."""
    length = end - start + 1
    text = np.full(int(length.sum()), 0x20, np.uint8)
    after = np.cumsum(length)
    before = after - length
    inside = np.ones(len(text), bool)
    inside[before] = False
    text[inside] = gather_spans(data, start, length - 1)
    counts, scores = np.zeros(len(start), np.int64), np.zeros(len(start))
    short = length <= WORD_BYTES
    counts[short], scores[short] = count_words(text, before[short], after[short], vocabulary)
    for word in np.flatnonzero(~short):
        counts[word], scores[word] = count_long_word(text[before[word]:after[word]], vocabulary)
    return counts, scores


def run_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, base_dir, "documents"))

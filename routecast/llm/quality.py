"""A quality classifier over the bytes of whole texts.

A small convolutional network: learned filters slide over the bytes of
overlapping chunks; the strongest response of each filter in a chunk is what
the chunk shows; a hidden layer reads each chunk, and the strongest responses
over all chunks of the text are combined into one probability.  However long a
text is, every byte of it is seen.

The network is fitted on a sample of labelled texts of bounded size and sent to
all tasks, which score their rows where they lie; nothing is shuffled for this.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.llm.tables import id_fold, read_table
from routecast.llm.textbytes import text_runs

#: Labelled texts used to fit at most, chosen by a hash of their ids.
LABELLED_TEXTS = 4000
#: A document is kept from this probability on.
KEPT_FROM = 0.3

CODE, WIDTH, STEP = 8, 8, 4  # numbers per byte, bytes a filter sees, bytes between its places
FILTERS, HIDDEN = 32, 16
CHUNK_PLACES, CHUNK_STEP = 96, 48  # places of the filters per chunk, and between chunks
#: Texts are scored in runs of about this many bytes.
SCORED_RUN_BYTES = 1 << 16
#: Chunks of a long text that are scored at once.
SCORED_CHUNKS = 1024
STEPS, BATCH_TEXTS, RATE = 700, 32, 0.004

SCHEMA = "doc_id long, held_out boolean, score double, predicted int"


def _layers(rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"code": (256, CODE), "filters": (WIDTH * CODE, FILTERS), "hidden": (FILTERS, HIDDEN), "out": (HIDDEN, 1)}
    layers = {name: rng.normal(0, 1 if name == "code" else (2 / shape[0]) ** 0.5, shape) for name, shape in shapes.items()}
    layers |= {"filters_at": np.zeros(FILTERS), "hidden_at": np.zeros(HIDDEN), "out_at": np.zeros(1)}
    return {name: x.astype(np.float32) for name, x in layers.items()}


@dataclass
class ByteNetwork:
    """The network's layers; ``scores`` gives the probability of label 1."""

    layers: dict[str, np.ndarray] = field(default_factory=lambda: _layers(np.random.default_rng(7)))

    def _chunks(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text of each chunk, where the chunk begins in it, and each text's first chunk."""
        length = np.diff(offsets)
        stride, span = CHUNK_STEP * STEP, (CHUNK_PLACES - 1) * STEP + WIDTH
        chunks = np.maximum(1, -(-(length - span) // stride) + 1)
        text = np.repeat(np.arange(len(length)), chunks)
        first = np.cumsum(chunks) - chunks
        return text, (np.arange(len(text)) - first[text]) * stride, first

    def _hidden(self, data: np.ndarray, offsets: np.ndarray, text: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
        """The layers of the given chunks up to the hidden one; texts are padded with zero bytes to whole chunks."""
        w = self.layers
        length = np.diff(offsets)
        places = begin[:, None] + np.arange((CHUNK_PLACES - 1) * STEP + WIDTH)
        inside = places < length[text][:, None]
        at = np.minimum(places + offsets[text][:, None], max(len(data) - 1, 0))
        chunk_bytes = np.where(inside, data[at] if len(data) else np.uint8(0), np.uint8(0))
        windows = np.lib.stride_tricks.sliding_window_view(chunk_bytes, WIDTH, axis=1)[:, ::STEP]
        coded = w["code"][windows].reshape(len(text), CHUNK_PLACES, WIDTH * CODE)
        response = coded @ w["filters"] + w["filters_at"]
        strongest = response.argmax(axis=1)
        shown = np.maximum(np.take_along_axis(response, strongest[:, None], 1)[:, 0], 0)
        return windows, coded, strongest, shown, np.tanh(shown @ w["hidden"] + w["hidden_at"])

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(pooled @ self.layers["out"] + self.layers["out_at"])[:, 0]))

    def forward(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probabilities of the texts, and what the gradients need."""
        text, begin, first = self._chunks(offsets)
        *kept, hidden = self._hidden(data, offsets, text, begin)
        pooled = np.maximum.reduceat(hidden, first, axis=0)
        return self._probability(pooled), (*kept, hidden, pooled, text)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probabilities of the texts.

        Only the hidden layer is kept for all chunks, so that a very long text needs
        little more memory than its own bytes.
        """
        text, begin, first = self._chunks(offsets)
        hidden = [self._hidden(data, offsets, text[a:a + SCORED_CHUNKS], begin[a:a + SCORED_CHUNKS])[-1]
                  for a in range(0, len(text), SCORED_CHUNKS)]
        if not hidden:
            return np.zeros(0)
        return self._probability(np.maximum.reduceat(np.concatenate(hidden), first, axis=0)).astype(np.float64)

    def gradients(self, probability: np.ndarray, kept: tuple, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy."""
        w, (windows, coded, strongest, shown, hidden, pooled, text) = self.layers, kept
        error = ((probability - label) / len(label)).astype(np.float32)[:, None]
        grad = {"out": pooled.T @ error, "out_at": error.sum(0)}
        reached = hidden == pooled[text]
        from_hidden = np.where(reached, (error @ w["out"].T)[text], 0) * (1 - hidden**2)
        grad |= {"hidden": shown.T @ from_hidden, "hidden_at": from_hidden.sum(0)}
        from_shown = np.where(shown > 0, from_hidden @ w["hidden"].T, 0)
        chunk, number = np.nonzero(from_shown)
        value, place = from_shown[chunk, number], strongest[chunk, number]
        seen = coded[chunk, place]
        grad["filters_at"] = from_shown.sum(0)
        grad["filters"] = np.zeros_like(w["filters"])
        for i in range(FILTERS):
            of = number == i
            grad["filters"][:, i] = value[of] @ seen[of]
        to_code = (value[:, None] * w["filters"].T[number]).reshape(-1, CODE)
        which = windows[chunk, place].reshape(-1)
        grad["code"] = np.stack([np.bincount(which, to_code[:, i], 256) for i in range(CODE)], 1).astype(np.float32)
        return grad


def fit_network(texts: list[str], labels: list[int], seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam on batches of texts; repeatable for one seed."""
    network, rng = ByteNetwork(), np.random.default_rng(seed)
    if not texts:
        return network
    encoded = [text.encode() for text in texts]
    label = np.array(labels, np.float32)
    share = float(np.clip(label.mean(), 0.01, 0.99))
    network.layers["out_at"][:] = np.log(share / (1 - share))
    mean = {name: np.zeros_like(x) for name, x in network.layers.items()}
    square = {name: np.zeros_like(x) for name, x in network.layers.items()}
    for step in range(1, STEPS + 1):
        chosen = rng.integers(0, len(texts), BATCH_TEXTS)
        data = np.frombuffer(b"".join(encoded[i] for i in chosen), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(encoded[i]) for i in chosen])])
        probability, kept = network.forward(data, offsets)
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for name, g in network.gradients(probability, kept, label[chosen]).items():
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.99 * square[name] + 0.01 * g * g
            network.layers[name] -= (rate * mean[name] / (1 - 0.9**step)
                                     / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return network


def train_quality(docs: DataFrame, labels: DataFrame, most_texts: int = LABELLED_TEXTS) -> ByteNetwork:
    """Fit on labelled documents outside the held-out fold.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1).
    At most ``most_texts`` texts are used, those whose ids hash lowest.  Rows
    without a label or id are not used; of repeated labels the mean counts.
    Without any labelled text every score is one half.
    """
    known = labels.where("doc_id is not null and quality is not null").where(id_fold(F.col("doc_id")) != 0)
    chosen = (known.groupBy("doc_id").agg(F.round(F.avg("quality")).cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(most_texts).collect())
    return fit_network([row["text"] or "" for row in rows], [row["quality"] for row in rows])


def _scored(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    runs = [network.scores(data, offsets) for _, _, data, offsets in text_runs(texts, SCORED_RUN_BYTES)]
    return np.concatenate(runs) if runs else np.zeros(0)


def score_quality(docs: DataFrame, network: ByteNetwork, kept_from: float = KEPT_FROM) -> DataFrame:
    """Probability of good quality for every row of ``docs`` (doc_id, text).

    Only the text is read.  Null and empty texts get the network's score of no
    bytes; repeated rows and null ids are scored like others.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scored(network, batch.column(2))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(scores),
                                   pa.array((scores >= kept_from).astype(np.int32))],
                                  names=["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long"), (id_fold(F.col("doc_id")) == 0).alias("held_out"), "text")
    return rows.mapInArrow(score, SCHEMA)


def keep_good(docs: DataFrame, network: ByteNetwork, kept_from: float = KEPT_FROM) -> DataFrame:
    """The rows of ``docs`` that score ``kept_from`` or more, unchanged.

    Only texts go to Python and only the verdicts come back.
    """
    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(_scored(network, texts) >= kept_from)

    return docs.where(good("text"))


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return score_quality(docs, train_quality(docs, read_table(spark, base_dir, "labels")))

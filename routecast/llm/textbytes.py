"""Whole Arrow batches of texts as byte arrays.

Words are ``[^\\x20\\x09-\\x0D]+`` after lower-casing A-Z.  Every function works
on all texts of a batch at once, so the cost per byte is a few NumPy passes.
Hashes are 64 bits wide; two different words or word runs share one with a
probability of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Texts are handled in runs of about this many bytes: their arrays fit the CPU
#: caches and reuse the same memory from run to run.
RUN_BYTES = 1 << 19

_FACTOR = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, at least n."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        for name, factor in (("_powers", _FACTOR), ("_inverses", pow(_FACTOR, -1, 2**64))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for consecutive rows.

    A run holds whole texts; a text longer than ``run_bytes`` makes a run of
    its own.  Nulls count as empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span ``data[start:end]``."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverses[start])


def gather_spans(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The values of the spans one after another."""
    before = np.cumsum(length) - length
    return values[np.repeat(start - before, length) + np.arange(int(length.sum()))]


class Words:
    """The words of a run: where each starts and ends, and where texts begin.

    ``first[i]:first[i + 1]`` are the words of text i.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = LOWER[data]
        inside = ~IS_SPACE[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's lower-cased bytes."""
        return span_hashes(self.data, self.start, self.end)

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes, in order."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_FACTOR) + words[i:i + n]
    return mix(total)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of every text.

    Returns the hashes, sorted within each text, and the offsets of the texts
    among them.  A text with fewer words gives its whole sequence as one
    shingle; a text without words gives none.
    """
    hashes, counts = words.hashes(), np.diff(words.first)
    runs = sequence_hashes(hashes, width)
    texts = words.texts()
    inside = texts[:len(runs)] == texts[width - 1:] if len(runs) else np.zeros(0, bool)
    owners, values = texts[:len(runs)][inside], runs[inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = []
        for i in short:
            part = hashes[words.first[i]:words.first[i + 1]]
            whole.append(sequence_hashes(part, len(part))[0] ^ np.uint64(len(part)))
        owners, values = np.concatenate([owners, short]), np.concatenate([values, np.array(whole, np.uint64)])
    order = np.lexsort((values, owners))
    owners, values = owners[order], values[order]
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    owners, values = owners[keep], values[keep]
    return values, np.searchsorted(owners, np.arange(len(counts) + 1))

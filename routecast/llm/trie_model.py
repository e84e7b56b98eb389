"""Prediction by partial matching over bytes, without Spark.

A trie of byte contexts up to ``ORDER`` bytes long predicts the next byte.  The
longest known context speaks first; if it has not seen the byte, it escapes to
the context one byte shorter, in which the bytes just ruled out no longer count
(symbol exclusion).  With n occurrences and d distinct bytes in a context, a
byte seen c times has probability (c - DISCOUNT) / n and the escape
d * DISCOUNT / n.  Contexts of two bytes or more, except the longest, count in
how many longer contexts a byte was new rather than how often it came.

Contexts and the byte after them are packed into one integer, the byte lowest.
Since a longer context sees no byte that its shorter ones have not, what
exclusion leaves of a context depends on the longer context alone.
"""

from __future__ import annotations

import numpy as np

from routecast.llm.textbytes import Words, gather_spans

ORDER = 5
#: What each byte seen in a context gives up for the escape.
DISCOUNT = 0.3
SPACE, END = 0x20, 0x0A


def byte_stream(words: Words, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Texts as their words with one space between and an end byte after.

    Returns the packed context of ``order`` bytes and the byte of every place, and the offsets of the
    texts among them.  Before its first byte a text has end bytes as context.
    """
    counts = np.diff(words.first)
    length = words.end - words.start + 1
    before = np.concatenate([[0], np.cumsum(length)])
    sizes = np.where(counts > 0, before[words.first[1:]] - before[words.first[:-1]], 1)
    ends = np.cumsum(sizes + order)
    stream = np.full(int(ends[-1]) if len(ends) else 0, END, np.uint8)
    text = words.texts()
    at = before[:-1] - before[words.first[:-1]][text] + (ends - sizes)[text]
    places = np.repeat(at - np.cumsum(length - 1) + length - 1, length - 1) + np.arange(int((length - 1).sum()))
    stream[places] = gather_spans(words.data, words.start, length - 1)
    last = np.zeros(len(text), bool)
    last[words.first[1:][counts > 0] - 1] = True
    stream[(at + length - 1)[~last]] = SPACE
    packed = np.zeros(len(stream), np.uint64)
    for back in range(order, -1, -1):
        packed[back:] |= stream[:len(stream) - back].astype(np.uint64) << np.uint64(8 * back)
    inside = np.ones(len(stream), bool)
    inside[((ends - sizes - order)[:, None] + np.arange(order)).reshape(-1)] = False
    return packed[inside], np.concatenate([[0], np.cumsum(sizes)])


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key; 0 where there is none."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _low_bytes(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


class ContextTrie:
    """Counts of every context of ``ORDER`` bytes or fewer.

    ``packed`` and ``counts`` hold the full contexts that end in certain byte
    pairs; ``pairs[a, b]`` counts byte b after byte a anywhere, for the two
    lowest orders, which those contexts do not determine.
    """

    def __init__(self, packed: np.ndarray, counts: np.ndarray, pairs: np.ndarray):
        self.levels = []
        before, after = np.nonzero(pairs)
        lowest = [summed(after.astype(np.uint64), pairs[before, after]),
                  summed((before * 256 + after).astype(np.uint64), pairs[before, after])]
        higher = [summed(packed, counts)]
        for order in range(ORDER - 1, 1, -1):
            keys = higher[-1][0] & _low_bytes(order + 1)
            higher.append(summed(keys, np.ones(len(keys), np.int64)))
        for order, (keys, n) in enumerate(lowest + higher[::-1]):
            contexts, total = summed(keys >> np.uint64(8), n)
            _, distinct = summed(keys >> np.uint64(8), np.ones_like(n))
            left, kinds = np.zeros_like(total), np.zeros_like(total)
            if order:
                shorter = self.levels[-1]
                _, seen = summed(keys >> np.uint64(8), look_up(shorter[0], shorter[1], keys & _low_bytes(order)))
                parents = contexts & _low_bytes(order - 1)
                left = look_up(shorter[2], shorter[3], parents) - seen
                kinds = look_up(shorter[2], shorter[4], parents) - distinct
            self.levels.append((keys, n, contexts, total, distinct, left, kinds))

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """The log10 probability of the lowest byte of each key after its context."""
        result = np.zeros(len(packed))
        open_, excluded = np.ones(len(packed), bool), np.zeros(len(packed), bool)
        left, kinds = np.zeros(len(packed)), np.zeros(len(packed))
        for order in range(ORDER, -1, -1):
            keys, n, contexts, total, distinct, next_left, next_kinds = self.levels[order]
            wanted = packed & _low_bytes(order + 1)
            context = wanted >> np.uint64(8)
            count = look_up(keys, n, wanted)
            all_here = look_up(contexts, total, context)
            here = np.where(excluded, left, all_here)
            of = np.where(excluded, kinds, look_up(contexts, distinct, context))
            known = open_ & (all_here > 0)
            hit, escape = known & (count > 0), known & (count == 0)
            result[hit] += np.log10((count[hit] - DISCOUNT) / here[hit])
            costly = escape & (here > 0)
            result[costly] += np.log10(DISCOUNT * of[costly] / here[costly])
            left = np.where(escape, look_up(contexts, next_left, context), left)
            kinds = np.where(escape, look_up(contexts, next_kinds, context), kinds)
            excluded |= escape
            open_ &= ~hit
        # A byte never seen is one of those that are left.
        result[open_] -= np.log10(256 - len(self.levels[0][0]))
        return result

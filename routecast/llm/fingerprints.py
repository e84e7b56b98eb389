"""I-Match fingerprints: hashes of the telling words of a text.

Words that occur in few or in very many documents say little about what a text
is.  The lexicon keeps those within a band of document frequency (that is, of
inverse document frequency).  A text's distinct lexicon words, sorted, are
hashed for many random subsets of the lexicon, so that a change of some words
spoils only the subsets that hold them.

A subset should hold about one of a text's words, so subsets come in sizes that
halve from level to level, and a fingerprint gives the two levels that suit the
number of its words.  Texts without a lexicon word are told apart by a hash of
all their words.

Document frequencies count equal texts once, so that a text's copies cannot push
its words out of the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.llm.textbytes import Words, mix, sequence_hashes, text_runs
from routecast.session import cut_lineage

#: The band: part of all distinct texts in which a lexicon word occurs.  The lower
#: end bounds the lexicon: it has at most (words per document) / LEAST_SHARE words.
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
SUBSETS = 32
#: Most bits of the filter that finds repeated texts, which has 16 for each of them up to that.
MOST_FILTER_BITS = 1 << 27


def _repeated_texts(hashes: DataFrame, repeated: int) -> np.ndarray:
    """A bitmap of the hashes in ``hashes`` (hash, copies) with more than one copy.

    A hash has the bit that its lowest bits name, so others may share it.
    """
    bits = min(MOST_FILTER_BITS, 1 << max(15, (16 * repeated).bit_length()))
    place = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
    rows = (hashes.where("copies > 1").groupBy((F.bitmap_bucket_number(place) - 1).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")).collect())
    bitmap = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in rows:
        bitmap[row.bucket] = np.frombuffer(row.bitmap, np.uint8)
    return bitmap.reshape(-1)


def _maybe_repeated(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    place = hashes & (8 * len(bitmap) - 1)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def build_lexicon(docs: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE,
                  parts: int | None = None) -> np.ndarray:
    """Sorted hashes of the words of ``docs`` (text) that lie in the band.

    Counts cover all distinct texts.  They move as packed arrays, one for each
    task and part of the vocabulary; only the words in the band reach the driver.
    Texts that may occur again are gathered to be counted once; the others are
    counted where they lie.  Null and empty texts count as one text; without
    words the lexicon is empty.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in text_runs(batch.column(0)):
                words = Words(data, offsets)
                hashes, owner = words.hashes(), words.texts()
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                first = np.ones(len(hashes), bool)
                first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                found.append(hashes[first])
            words, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            part = (words % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            pack = lambda x: pa.array([x[order[a:b]].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
            yield pa.record_batch([pa.array(np.arange(parts)), pack(words), pack(counts.astype(np.uint32))],
                                  names=["part", "words", "counts"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    hashes = cut_lineage(texts.groupBy("hash").agg(F.count("*").alias("copies")))
    distinct, repeated = hashes.agg(F.count("*"), F.count_if(F.col("copies") > 1)).first()
    bitmap = _repeated_texts(hashes, repeated)

    def those(again: bool):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select([0]).filter(pa.array(_maybe_repeated(batch.column(1).to_numpy(), bitmap) == again))

        return choose

    def keep(table: pa.Table) -> pa.Table:
        words = np.concatenate([np.frombuffer(x, np.uint64) for x in table["words"].to_pylist()])
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
        words, which = np.unique(words, return_inverse=True)
        total = np.bincount(which, counts, len(words))
        return pa.table({"word": words[(total >= max(2, least_share * distinct)) & (total <= most_share * distinct)].view(np.int64)})

    packed = "part long, words binary, counts binary"
    once = texts.mapInArrow(lambda batches: count(those(False)(batches)), packed)
    again = texts.mapInArrow(those(True), "text string").distinct().mapInArrow(count, packed)
    rows = once.unionByName(again)
    band = rows.groupBy("part").applyInArrow(keep, "word long").toPandas()["word"]
    return np.sort(band.to_numpy(np.int64).view(np.uint64))


def fingerprint_array(texts: pa.Array, lexicon: np.ndarray) -> list[str]:
    """The fingerprint of each text: its level, then a 16-bit hash for each subset of that level and the next.

    ``0000`` stands for a subset without a word of the text.
    """
    out = []
    for first, end, data, offsets in text_runs(texts):
        words = Words(data, offsets)
        hashes, owner = words.hashes(), words.texts()
        if len(lexicon):
            at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
            inside = lexicon[at] == hashes
        else:
            inside = np.zeros(len(hashes), bool)
        terms, of = hashes[inside], owner[inside]
        order = np.lexsort((terms, of))
        terms, of = terms[order], of[order]
        new = np.ones(len(terms), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (of[1:] != of[:-1])
        terms, of = terms[new], of[new]
        n = np.bincount(of, minlength=end - first)
        level = np.rint(np.log2(np.maximum(n, 1))).astype(np.int64)
        hashed = np.zeros((end - first, 2 * SUBSETS), np.uint64)
        for subset in range(SUBSETS):
            drawn = mix(terms + np.uint64((subset + 1) * 0x9E3779B97F4A7C15 % 2**64))
            for up in (0, 1):
                # A subset of level k holds one word in 2**k, those with k leading zero bits.
                width = (level[of] + up).astype(np.uint64)
                member = (drawn >> np.uint64(1)) >> (np.uint64(63) - width) == 0
                # Terms are distinct and in order, so their sum stands for their sequence.
                sums = np.zeros(end - first, np.uint64)
                np.add.at(sums, of[member], mix(drawn[member]))
                hashed[:, up * SUBSETS + subset] = np.where(
                    np.bincount(of[member], minlength=end - first) > 0, sums % np.uint64(65535) + np.uint64(1), 0)
        codes = hashed.astype(">u2")
        for text in range(end - first):
            if n[text]:
                out.append(f"{level[text]:02x}" + codes[text].tobytes().hex())
            else:
                own = hashes[words.first[text]:words.first[text + 1]]
                out.append(f"all:{int(sequence_hashes(own, len(own))[0]) if len(own) else 0:016x}")
    return out


def likeness(one: str | None, other: str | None) -> float:
    """Share of equal hashes (0 to 1) among the subsets that hold a word of either text.

    Fingerprints whose levels lie more than one apart have nothing in common.
    """
    if one is None or other is None:
        return 0.0
    if one == other:
        return 1.0
    if one.startswith("all:") or other.startswith("all:"):
        return 0.0
    levels = int(one[:2], 16), int(other[:2], 16)
    codes = [np.frombuffer(bytes.fromhex(x[2:]), ">u2").reshape(2, SUBSETS) for x in (one, other)]
    equal = used = 0
    for level in {levels[0], levels[0] + 1} & {levels[1], levels[1] + 1}:
        a, b = codes[0][level - levels[0]], codes[1][level - levels[1]]
        equal += int(((a == b) & (a > 0)).sum())
        used += int(((a > 0) | (b > 0)).sum())
    return equal / used if used else 0.0


def fingerprint_documents(docs: DataFrame, lexicon: np.ndarray, columns: dict[str, str] | None = None,
                          compare: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with fingerprints in place of texts.

    ``columns`` maps text columns to the names of their fingerprints (by
    default ``text`` to ``fingerprint``) and ``compare`` names likenesses of
    two of these.  Other columns stay.  Null and empty texts share one
    fingerprint.  Rows are handled where they lie, repeated ones included.  A
    column of ``docs`` that already has a result's name gives way to the result.
    """
    columns, compare = columns or {"text": "fingerprint"}, compare or {}
    others = [name for name in docs.columns if name not in {*columns, *columns.values(), *compare}]
    schema = docs.select(others).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    for name in compare:
        schema = schema.add(name, "double")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = {name: batch.column(i) for i, name in enumerate(others)}
            for i, name in enumerate(columns.values(), len(others)):
                arrays[name] = pa.array(fingerprint_array(batch.column(i), lexicon), pa.string())
            prints = {name: arrays[name].to_pylist() for name in columns.values()}
            for name, (one, other) in compare.items():
                arrays[name] = pa.array([likeness(a, b) for a, b in zip(prints[one], prints[other])], pa.float64())
            yield pa.record_batch(list(arrays.values()), names=list(arrays))

    return docs.select(*others, *[F.col(name) for name in columns]).mapInArrow(mark, schema)

"""Words that differ by one letter, found with grams of variable length.

A gram that many words contain says little, so it gives way to longer ones: from
every place of a word the shortest gram is taken that is not frequent.  Only the
frequent grams have to be known for that, and their number is bounded, since each
takes its share of all grams.

One edit spoils only the grams that cover its place.  The most that one edit can
spoil is worked out for each word, and one more than that, the rarest, are its keys:
two words within one edit have one of them in common.  One edit also leaves two
thirds of a word as they are, which splits the lists of common grams.  Words that
meet are compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.llm.tables import read_table
from routecast.session import cut_lineage, new_output_dir

LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word's form occurs at least this many times as often.
FORM_FACTOR = 2
SHORTEST_GRAM, LONGEST_GRAM = 2, 4
#: A gram is frequent in more places than this, and than this part of all places.
LIST_PLACES, LIST_SHARE = 50, 1 / 200_000
#: Signs before and after a word, which make its edges part of the grams.
BEGIN, END = "^", "$"
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000

#: Of the runs whose checksum this number divides, one letter is left out.
DROP_ONE_IN = 97
_RUN = re.compile("[A-Za-zÀ-ÿ]+")


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and how often they occur, some of them several times."""
    found: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            # Bytes are lower-cased in A-Z only.
            runs = Counter(_RUN.findall((text.as_py() or "").encode().lower().decode()))
            seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for run, n in runs.items():
                checksum = zlib.crc32(run.encode(), seed)
                if checksum % DROP_ONE_IN == 0:
                    at = checksum % len(run)
                    run = run[:at] + run[at + 1:]
                found[run] += n
            if len(found) > COUNTED_WORDS:
                yield rows()
                found.clear()
    yield rows()


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of ``docs`` (doc_id, text) and how often they occur (word, n).

    Words are runs of Latin letters with A-Z lower-cased.  A run loses the letter
    ``h % length`` if 97 divides h, the CRC-32 of ``<doc_id>:<run>``; so the corpus
    gets misspellings that can be told again.  Shorter and rarer words are left out.
    Null texts have no words; a null id counts as empty text.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_word_rows, "word string, n long")
            .where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that stand in many places of the distinct ``words``, with their number.

    Each has at least ``LIST_SHARE`` of the places of its length, so there are at
    most 200,000 of each length, however many words there are.
    """
    edged = words.select(F.concat(F.lit(BEGIN), "word", F.lit(END)).alias("word"))
    places = edged.agg(F.sum(F.length("word") - 1)).first()[0] or 0
    grams = F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.length("word") - (length - 1)), lambda at, n=length: F.substring("word", at, n))
        for length in range(SHORTEST_GRAM, LONGEST_GRAM + 1)]))
    rows = (edged.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
            .where(F.col("n") > max(LIST_PLACES, places * LIST_SHARE)))
    return dict(rows.toPandas().itertuples(index=False, name=None))


def key_grams(word: str, frequent: dict[str, int]) -> list[str]:
    """The rarest grams of a word, so many that one edit leaves one of them whole.

    A gram depends on its own letters alone, so a word within one edit has the same
    gram wherever the edit does not touch it.
    """
    edged = BEGIN + word + END
    grams = []
    for at in range(len(edged) - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while end < len(edged) and end - at < LONGEST_GRAM and edged[at:end] in frequent:
            end += 1
        grams.append(edged[at:end])
    spoiled = max(len({grams[at] for at in range(max(0, edit - LONGEST_GRAM + 1), min(edit + 1, len(grams)))
                       if at + len(grams[at]) > edit}) for edit in range(1, len(edged) - 1))
    return sorted(set(grams), key=lambda gram: (frequent.get(gram, 0), gram))[:spoiled + 1]


def _letter_bits(word: str) -> int:
    """One bit for each letter that the word holds; some letters share a bit."""
    bits = 0
    for letter in word:
        bits |= 1 << ord(letter) % 63
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by exactly one letter, each once (a, b, n_a, n_b).

    A letter is inserted, deleted or replaced.  Words have four letters or more.
    """
    frequent = frequent_grams(words)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [key_grams(word, frequent) for word in batch.column(0).to_pylist()]
            at = pa.array([i for i, grams in enumerate(own) for _ in grams], pa.int64())
            rows = batch.take(at)
            letters = pa.array([_letter_bits(word) for word in batch.column(0).to_pylist()], pa.int64()).take(at)
            yield pa.record_batch([*rows.columns, letters, pa.array([gram for grams in own for gram in grams], pa.string())],
                                  names=["word", "n", "letters", "gram"])

    # A word is the shorter one of a pair or as long, or it is the longer one.
    def thirds(shorter: Column) -> Column:
        first, second = F.ceil(shorter / 3).cast("int"), F.ceil(shorter * 2 / 3).cast("int")
        begin = lambda n: F.substring("word", F.lit(1), n)
        kept = [begin(second), F.right("word", shorter - first), F.concat(begin(first), F.lit(END), F.right("word", shorter - second))]
        return F.array(*[F.struct(F.xxhash64("gram", shorter, F.lit(i), part).alias("key"), (shorter == F.length("word")).alias("own"))
                         for i, part in enumerate(kept)])

    rows = F.inline(F.flatten(F.transform(F.array(F.length("word"), F.length("word") - 1), thirds)))
    path = new_output_dir(words.sparkSession, "grams")
    (words.select("word", "n").mapInArrow(keys, "word string, n long, letters long, gram string")
     .select("word", "n", "letters", rows).write.parquet(path))
    index = words.sparkSession.read.parquet(path)
    a, b = (side.select("key", F.col("word").alias(x), F.col("n").alias(f"n_{x}"), F.col("letters").alias(f"of_{x}"))
            for x, side in (("a", index.where("own")), ("b", index)))
    # One edit takes away one letter and brings one at most, which is told at once.
    near = ((F.bit_count(F.col("of_a").bitwiseXOR(F.col("of_b"))) <= 2)
            & ((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
            & (F.levenshtein("a", "b", 1) == 1))
    return a.join(b, "key").where(near).select("a", "b", "n_a", "n_b").distinct()


def group_variants(words: DataFrame, form_factor: float = FORM_FACTOR) -> DataFrame:
    """Every row of ``words`` (distinct word, n) with the word it is a variant of.

    ``form`` is the most frequent near word (of equals, the first by code point) if
    it occurs at least ``form_factor`` times as often, else null, and ``form_n`` its
    count.  ``root`` is the last word reached from form to form, the word itself if
    it has none.  ``n_near`` counts the near words.
    """
    words = cut_lineage(words.select("word", "n"))
    pairs = cut_lineage(near_words(words))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("n_other")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("n_other")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_other")).alias("rarity"), "other")).alias("best"))
    best = best.select("word", "n_near", F.col("best.other").alias("other"), (-F.col("best.rarity")).alias("other_n"))
    fits = F.col("other_n") >= form_factor * F.col("n")
    rows = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("other")).alias("form"), F.when(fits, F.col("other_n")).alias("form_n")))
    # Counts grow from form to form, so chains are short; each turn doubles the steps made.
    steps = cut_lineage(rows.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        next_ = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = cut_lineage(steps.join(next_, "root", "left"))
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            break
    return rows.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words of all documents, grouped by spelling."""
    return group_variants(count_words(read_table(spark, base_dir, "documents")))

"""Mixing sources to target weights by Pareto order sampling.

A source is wanted a certain number of times over.  Its documents get the whole
copies in that number for certain; the rest is the chance of one copy more.  Every
document draws random odds, and the drawn odds divided by the odds of its chance
are its rank.  The lowest ranks of a source are taken until its words are used up,
so the sample has a fixed size although chances may differ.

Where the words are used up is found from sums alone: ranks are cut into digits,
words are summed per source and digit, and only the digit in which the sum crosses
what is left is looked at more closely.  So no source is ever sorted or gathered in
one task.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routecast.llm.tables import read_table
from routecast.session import cut_lineage

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Ranks are whole numbers below 2**48, cut into digits of 12 bits.
DIGIT_BITS, RANK_BITS = 12, 48
#: How often words that are left, too few for the next document, go to the one whose size is nearest.
FILLS = 3
#: Sources up to this many go to every task (about 100 bytes each).
MAX_BROADCAST_SOURCES = 100_000

def _beside(rows: DataFrame, sources: DataFrame, n_sources: int) -> DataFrame:
    """``rows`` with the columns of their source."""
    other = sources.withColumnRenamed("source", "__source")
    return rows.join(F.broadcast(other) if n_sources <= MAX_BROADCAST_SOURCES else other,
                     F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def numbered_sources(sources: DataFrame) -> DataFrame:
    """``sources`` with their ``place`` from 0, by code point and null last.

    They are sorted in parts; the sizes of the parts before give each its start.
    """
    ordered = cut_lineage(sources.orderBy(F.col("source").asc_nulls_last()))
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered = ordered.withColumn("part", F.spark_partition_id()).withColumn("within", within)
    starts = (ordered.groupBy("part").agg(F.count("*").alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start")))
    return (ordered.join(F.broadcast(starts), "part")
            .withColumn("place", F.col("start") + F.col("within")).drop("part", "within", "start"))


def with_targets(sources: DataFrame, most_copies: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source, weight, source_size) with the words wanted of each.

    The targets share all words by weight, but none is above ``most_copies`` times
    its source; what it would have above that goes to the others by weight.
    """
    sums = sources.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    total, level = float(sums["size"] or 0), 0.0
    most = F.col("source_size") * most_copies
    free, fixed = float(sums["weight"] or 0), 0.0
    while free and (total - fixed) / free > level:
        level = (total - fixed) / free
        above = most <= F.col("weight") * level
        row = sources.agg(F.sum(F.when(above, most)).alias("fixed"), F.sum(F.when(~above, F.col("weight"))).alias("free")).first()
        free, fixed = float(row["free"] or 0), float(row["fixed"] or 0)
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(level)))


def _digits() -> Iterator[Column]:
    """The digits of a rank, and of the number that tells equal ranks apart."""
    mask = F.lit((1 << DIGIT_BITS) - 1)
    for name, bits in (("rank", RANK_BITS), ("tie", 60)):
        for shift in range(bits - DIGIT_BITS, -1, -DIGIT_BITS):
            yield F.shiftright(name, shift).bitwiseAND(mask)


def _limits(pool: DataFrame, budgets: DataFrame, n_sources: int) -> DataFrame:
    """How far each source can be taken, lowest rank first, within its ``left`` words.

    Returns source, the rank and tie of the first row that does not fit, and the
    words then left.  If all rows fit, the rank is above all.
    """
    above = F.lit(1 << RANK_BITS).cast("long")
    found, window = None, Window.partitionBy("source").orderBy("digit")
    for digit in _digits():
        pool = pool.withColumn("digit", digit)
        sums = pool.groupBy("source", "digit").agg(F.sum("size").alias("words"), F.count("*").alias("n"),
                                                   F.min("rank").alias("rank"), F.min("tie").alias("tie"))
        sums = sums.withColumn("through", F.sum("words").over(window))
        sums = cut_lineage(_beside(sums, budgets.select("source", "left"), n_sources))
        if found is None:
            # Sources that fit whole are done.
            found = (sums.groupBy("source").agg((F.first("left") - F.max("through")).alias("left"))
                     .where("left >= 0").select("source", above.alias("rank"), F.lit(0).cast("long").alias("tie"), "left"))
        crossed = (sums.where("through > left and through - words <= left")
                   .withColumn("left", F.col("left") - F.col("through") + F.col("words")))
        alone = crossed.where("n = 1")
        found = found.unionByName(alone.select("source", "rank", "tie", "left"))
        budgets = cut_lineage(crossed.where("n > 1").select("source", "digit", "left"))
        if budgets.isEmpty():
            break
        wanted = budgets.select("source", F.col("digit").alias("__digit"))
        pool = cut_lineage(_beside(pool, wanted, n_sources).where("digit = __digit").drop("digit", "__digit"))
    return found


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
                preference: str | None = None, seed: int = 0) -> DataFrame:
    """How many words of every row of ``docs`` (doc_id, text, source) go into a mix.

    Sources in code-point order, null last, have the given weights in turn.  The mix
    is as large as the corpus.  A document is taken whole, ``most_copies`` times at
    most.  The column ``preference`` may make documents of a source likelier than
    others, in proportion; null counts as 1.

    Returns doc_id, size (words), source_size, target (of its source, in words) and
    taken (words, repeats counted).  Null, empty and blank texts have no words, and
    none are taken.  Repeated rows are drawn one by one.  Draws follow from the rows
    and ``seed``, so a rerun takes the same.
    """
    liked = F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(1.0)), F.lit(0.0)) if preference else F.lit(1.0)
    # The upper 53 bits of a hash, as a number between 0 and 1.
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", liked.alias("liked"), draw.alias("draw"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 4).alias("tie")))
    sources = numbered_sources(rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liked")).alias("liked_size")))
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = cut_lineage(with_targets(cut_lineage(sources.withColumn("weight", weight)), most_copies))
    n_sources = sources.count()

    copies = F.when(F.col("liked_size") > 0, F.least(
        F.col("target") * F.col("liked") / F.col("liked_size"), F.lit(float(most_copies)))).otherwise(0.0)
    rows = _beside(rows, sources, n_sources).withColumn("copies", copies).withColumn("certain", F.floor("copies").cast("long"))
    chance = F.col("copies") - F.col("certain")
    odds = F.log(F.col("draw") / (1 - F.col("draw"))) - F.log(chance / (1 - chance))
    # Logarithms of odds lie between -128 and 128.
    rank = F.when((chance > 0) & (F.col("size") > 0), F.least(F.greatest(
        F.floor((odds + 128) * float(1 << RANK_BITS - 8)), F.lit(0)), F.lit((1 << RANK_BITS) - 1)).cast("long"))
    rows = cut_lineage(rows.select("doc_id", "source", "size", "source_size", "target", "certain", rank.alias("rank"), "tie"))

    state = cut_lineage(rows.groupBy("source").agg((F.first("target") - F.sum(F.col("certain") * F.col("size"))).alias("left")))
    sampled = rows.where("rank is not null").select("source", "size", "rank", "tie")
    here = F.struct("rank", "tie")
    found = _limits(sampled, state, n_sources).select("source", "left", here.alias("limit"))
    # All rows before the limit are taken, and those of an array besides.
    state = cut_lineage(state.drop("left").join(found.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")), "left")
                        .select("source", "left", "limit", F.array().cast("array<struct<rank:long,tie:long>>").alias("more")))
    taken = (here < F.col("limit")) | F.array_contains("more", here)
    for _ in range(FILLS):
        fits = _beside(sampled, state, n_sources).where((F.col("size") < 2 * F.col("left")) & ~taken)
        off = F.abs(F.col("left") - F.col("size")).alias("off")
        best = fits.groupBy("source").agg(F.min(F.struct(off, "rank", "tie", "size")).alias("best"))
        best = best.withColumnRenamed("source", "__source")
        more = F.when(F.col("best").isNotNull(), F.concat("more", F.array(F.struct("best.rank", "best.tie")))).otherwise(F.col("more"))
        state = cut_lineage(state.join(best, F.col("source").eqNullSafe(F.col("__source")), "left").select(
            "source", (F.col("left") - F.coalesce("best.size", F.lit(0))).alias("left"), "limit", more.alias("more")))
    copies = F.col("certain") + F.coalesce(taken, F.lit(False)).cast("long")
    return _beside(rows, state, n_sources).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"))


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, mixed by source with weights 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, base_dir, "documents"))

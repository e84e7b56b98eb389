"""Near copies of documents, found by SetSketch registers and confirmed exactly.

A text's set holds its distinct five-word shingles.  Its sketch has registers
of exponentially spaced, truncated minima: two registers agree about as often
as the sets do, and sketches of parts merge by taking the larger register.

1. Equal sets are one class, whatever the number of copies.
2. Registers are cut into bands; classes that agree on a band share a bucket.  All
   members of a bucket meet the most central of them, its hub, so a bucket of n
   members makes n - 1 pairs.
3. A pair stays if its similarity may reach the threshold by the joint
   likelihood of the registers and by the parities below, and becomes a link if the
   full sets confirm it.
4. As long as many members of a bucket lie outside its largest component, another
   hub is tried.
5. The rest are compared by sketch with all members of other components.  Each
   proposes its few best partners; links join components, so the next turn has fewer
   to compare, and may propose more.  The search ends when no plausible pair is left.

A sketch also has a bitmap of parities: every shingle flips one bit.  Two sets differ in
at least as many shingles as their bitmaps in bits, so pairs close below the threshold,
of which large groups of alike texts have very many, are ruled out without an error.

Bands are as wide as the threshold allows: two sets at it miss all bands with a
probability below 1e-6, larger similarities far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.llm.components import connected_components
from routecast.llm.id_filter import split_by_keys
from routecast.llm.tables import read_table
from routecast.llm.textbytes import Words, mix, shingle_sets, text_runs
from routecast.session import saved, small_batches

SHINGLE_WORDS = 5
LEAST_PERCENT = 85
REGISTERS = 120
#: Bits of the bitmap of parities.
PARITY_BITS = 1024
#: Most probability that two sets at the threshold share no band.
MOST_MISSED = 1e-6
BASE, RATE = 1.02, 20.0
#: A pair is given up if the threshold is this much less likely than the best estimate (as a log).
LOG_LIKELIHOOD_GAP = 10.0
#: Members outside a bucket's largest component that are compared together at most.
BLOCK_MEMBERS = 1000
#: Members of a bucket that these are compared with in one task at most.
CHUNK_MEMBERS = 20_000
#: Another hub is tried for a bucket with more such members than this, up to so many times.
CROWD, MOST_HUBS = 50, 2
#: Partners that a member proposes at first, and how many times more in each further turn.
PROPOSALS, MORE_PROPOSALS = 4, 16

_FACTORS = np.random.default_rng(11).integers(1, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = np.random.default_rng(12).integers(1, 2**32, REGISTERS, dtype=np.uint32)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"


def sketches(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of the sets ``values[first[i]:first[i + 1]]``; an empty set has zeros."""
    out = np.zeros((len(first) - 1, REGISTERS), np.int16)
    some = np.flatnonzero(np.diff(first))
    if not len(some):
        return out
    low, starts = (values >> np.uint64(32)).astype(np.uint32), first[some]
    for i in range(REGISTERS):
        drawn = low * _FACTORS[i]
        drawn ^= drawn >> np.uint32(15)
        drawn += _OFFSETS[i]
        least = np.minimum.reduceat(drawn, starts)
        # The least of uniform draws is that of exponential ones.
        exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
        out[some, i] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 32767)
    return out


def parities(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set ``values[first[i]:first[i + 1]]`` the bitmap in which each of its values flips one bit."""
    place = np.repeat(np.arange(len(first) - 1), np.diff(first)) * PARITY_BITS + (mix(values) % np.uint64(PARITY_BITS)).astype(np.int64)
    flips = np.bincount(place, minlength=(len(first) - 1) * PARITY_BITS).reshape(-1, PARITY_BITS)
    return np.packbits((flips & 1).astype(np.uint8), axis=1)


def few_differences(n_a: np.ndarray, n_b: np.ndarray, one: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    """Whether sets with these sizes and parities differ in few enough bits for a similarity of ``least``."""
    return np.bitwise_count(one ^ other).sum(1) <= (1 - least) / (1 + least) * (n_a + n_b) + 1e-6


def may_reach(n_a: np.ndarray, n_b: np.ndarray, above: np.ndarray, below: np.ndarray, least: float) -> np.ndarray:
    """Whether the similarity of pairs of sets may be ``least`` or more.

    The joint likelihood of a similarity follows from how many registers of
    the first sketch are ``above`` and ``below`` those of the second.
    """
    share_a, share_b = n_a / (n_a + n_b), n_b / (n_a + n_b)
    most = np.minimum(n_a, n_b) / np.maximum(n_a, n_b)
    chance = lambda x: -np.log(1 - np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        more, less = chance(share_a - share_b * similarity), chance(share_b - share_a * similarity)
        return above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(
            np.maximum(1 - more - less, 1e-9))

    every = np.array([likelihood(np.minimum(s, most)) for s in np.linspace(0, 1, 41)]).max(0)
    high = np.array([likelihood(np.clip(s, least, most)) for s in np.linspace(least, 1, 7)]).max(0)
    return (most >= least) & (high >= every - LOG_LIKELIHOOD_GAP)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_runs(batch.column(1)):
            values, starts = shingle_sets(Words(data, offsets), SHINGLE_WORDS)
            padded = np.concatenate([[0], np.cumsum(mix(values), dtype=np.uint64)]).astype(np.uint64)
            turned = np.concatenate([[0], np.cumsum(mix(values ^ np.uint64(0x5555)), dtype=np.uint64)]).astype(np.uint64)
            yield pa.record_batch(
                [batch.column(0)[first:end], pa.array(np.diff(starts)),
                 pa.array((padded[starts[1:]] - padded[starts[:-1]]).view(np.int64)),
                 pa.array((turned[starts[1:]] - turned[starts[:-1]]).view(np.int64)),
                 pa.array([a.tobytes() + b.tobytes() for a, b in zip(sketches(values, starts), parities(values, starts))], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"])


def _sketch_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The registers and the parities of a column of sketches."""
    joined = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 2 * REGISTERS + PARITY_BITS // 8)
    registers, flipped = np.split(joined, [2 * REGISTERS], axis=1)
    return np.ascontiguousarray(registers).view(np.int16), np.ascontiguousarray(flipped).view(np.uint64)


def band_width(least: float) -> int:
    """Registers of a band: the most with which sets of similarity ``least`` are hardly ever missed."""
    return max(width for width in (1, 2, 3, 4, 5, 6, 8, 10)
               if width == 1 or (1 - least**width) ** (REGISTERS // width) < MOST_MISSED)


def _band_rows(width: int):
    bands = REGISTERS // width

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            registers = _sketch_parts(batch.column(1))[0].astype(np.uint64).reshape(-1, bands, width)
            bucket = np.zeros(registers.shape[:2], np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
            for i in range(width):
                bucket = mix(bucket * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, i])
            nodes = np.repeat(batch.column(0).to_numpy(), bands)
            yield pa.record_batch([pa.array(bucket.reshape(-1).view(np.int64)), pa.array(nodes)], names=["bucket", "node"])

    return cut


def _plausible(least: float):
    """The pairs of rows (a, b, n_a, n_b, sketch_a, sketch_b) whose similarity may be ``least``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n_a, n_b = (batch.column(i).to_numpy() for i in (2, 3))
                (a, flipped_a), (b, flipped_b) = _sketch_parts(batch.column(4)), _sketch_parts(batch.column(5))
                kept = may_reach(n_a, n_b, (a > b).sum(1), (a < b).sum(1), least) & few_differences(n_a, n_b, flipped_a, flipped_b, least)
                yield batch.select([0, 1]).filter(pa.array(kept))

    return compare


def _best_partners(least: float, proposals: int):
    """Plausible pairs of the probes of a block with members of other components.

    A table holds many blocks with their chunks of members.  Of each probe's partners
    in a chunk, the ``proposals`` with most equal registers are returned; ``more``
    tells whether there were others.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("block", "ascending"), ("chunk", "ascending")])
        bucket, block, chunk, node, n, component, probe = (
            table[name].to_numpy() for name in ("bucket", "block", "chunk", "node", "n_shingles", "component", "probe"))
        registers, flipped = _sketch_parts(table["sketch"])
        edges = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(block) != 0) | (np.diff(chunk) != 0)) + 1
        found = [np.zeros((0, 3), np.int64)]
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(node)]):
            members = np.flatnonzero(~probe[start:end]) + start
            for i in (np.flatnonzero(probe[start:end]) + start).tolist():
                near = members[component[members] != component[i]]
                near = near[np.minimum(n[near], n[i]) >= least * np.maximum(n[near], n[i])]
                near = near[few_differences(n[near], n[i], flipped[near], flipped[i], least)]
                equal = (registers[near] == registers[i]).sum(1)
                near, equal = near[equal >= (least - 0.2) * REGISTERS], equal[equal >= (least - 0.2) * REGISTERS]
                if len(near):
                    above, below = (registers[i] > registers[near]).sum(1), (registers[i] < registers[near]).sum(1)
                    kept = may_reach(np.full(len(near), n[i]), n[near], above, below, least)
                    near, equal = near[kept], equal[kept]
                if len(near):
                    best = near[np.lexsort((node[near], -equal))[:proposals]]
                    # The smaller node comes first, so that a pair found in several buckets is one row.
                    found.append(np.stack([np.minimum(node[best], node[i]), np.maximum(node[best], node[i]),
                                           np.full(len(best), len(near) > proposals)], 1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "more": pairs[:, 2].astype(bool)})

    return compare


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_runs(batch.column(1)):
            values, starts = shingle_sets(Words(data, offsets), SHINGLE_WORDS)
            sets = [values[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.record_batch([batch.column(0)[first:end], pa.array(sets, pa.binary())], names=["node", "shingles"])


def _confirmed(least_percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                kept[i] = 100 * shared >= least_percent * (len(both) - shared)
            yield batch.select([0, 1]).filter(pa.array(kept))

    return confirm


class _Corpus:
    """The classes of equal sets, and confirmation of links between them."""

    def __init__(self, docs: DataFrame, least_percent: int):
        self.docs, self.least_percent = docs, least_percent
        with small_batches(docs.sparkSession):
            self.rows = saved(docs.mapInArrow(_sketch_rows, SKETCH_SCHEMA))
        self.classes = saved(
            self.rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
            .agg(F.min("doc_id").alias("node"), F.max("sketch").alias("sketch")))

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of classes whose full sets are similar enough."""
        pairs = saved(pairs)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        with small_batches(self.docs.sparkSession):
            sets = saved(self.docs.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_rows, "node long, shingles binary"))
            both = (pairs.join(sets.toDF("b", "of_b"), "b").join(sets.toDF("a", "of_a"), "a").select("a", "b", "of_a", "of_b"))
            return saved(both.mapInArrow(_confirmed(self.least_percent), "a long, b long"))


def _plausible_pairs(pairs: DataFrame, of: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sketches allow a similarity of ``least``."""
    return (pairs.join(of.toDF("b", "n_b", "sketch_b"), "b").join(of.toDF("a", "n_a", "sketch_a"), "a")
            .select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
            .mapInArrow(_plausible(least), "a long, b long"))


def _open_buckets(members: DataFrame, label: DataFrame) -> DataFrame:
    """Members of buckets with more than one component, and whether each is outside the largest.

    Components are counted by member first, so that no large one gathers in a task.
    """
    placed = members.join(label, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("bucket").agg(F.count("*").alias("components"), F.max(F.struct("n", "component"))["component"].alias("largest"))
               .where("components > 1").select("bucket", "largest"))
    return saved(placed.join(largest, "bucket").select(
        "bucket", "node", "component", (F.col("component") != F.col("largest")).alias("outside")))


def _proposed(placed: DataFrame, of: DataFrame, least: float, proposals: int) -> DataFrame:
    """The best partners (a, b, more) of the members outside the largest component of their bucket.

    Each block of them meets each chunk of the bucket, in a task of bounded size.
    """
    sizes = placed.groupBy("bucket").agg(
        F.ceil(F.count_if("outside") / BLOCK_MEMBERS).cast("int").alias("blocks"), F.ceil(F.count("*") / CHUNK_MEMBERS).cast("int").alias("chunks"))
    rows = placed.join(sizes, "bucket").join(of, "node")
    number = lambda of_: F.pmod(F.xxhash64("node"), of_).cast("int")
    every = lambda of_: F.explode(F.sequence(F.lit(0), of_ - 1))
    columns = ["bucket", "block", "chunk", "node", "n_shingles", "component", "probe", "sketch"]
    probes = (rows.where("outside").withColumn("probe", F.lit(True)).withColumn("block", number(F.col("blocks")))
              .withColumn("chunk", every(F.col("chunks"))).select(columns))
    others = (rows.withColumn("probe", F.lit(False)).withColumn("chunk", number(F.col("chunks")))
              .withColumn("block", every(F.col("blocks"))).select(columns))
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("bucket", "block", "chunk"), F.lit(parts)).alias("part")
    return probes.unionByName(others).groupBy(part).applyInArrow(_best_partners(least, proposals), "a long, b long, more boolean")


def group_near_copies(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Set size, component and keeper of every row of ``docs`` (doc_id, text).

    Two documents are linked if 100 times their shared shingles are at least
    ``least_percent`` times their distinct ones.  A component is named by its
    smallest doc_id, which is the one to keep.  A text with fewer than five
    words has its whole sequence as its set; a null, empty or blank text has an
    empty set and stands alone.  Rows that repeat an id share its component.  A
    row with a null id is not linked: its component is null and it is kept.
    """
    least = least_percent / 100
    corpus = _Corpus(docs.selectExpr("cast(doc_id as long) doc_id", "text"), least_percent)
    classes = corpus.classes
    bands = classes.select("node", "sketch").mapInArrow(_band_rows(band_width(least)), "bucket long, node long")
    shared = bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = saved(bands.join(shared, "bucket"))
    # A text in the middle of its copies has the registers that most of them have.
    central = saved(members.groupBy("node").agg(F.sum("members").alias("company")))
    members = members.drop("members")
    of = classes.select("node", "n_shingles", "sketch")

    links = tried = label = None
    crowd = members
    for turn in range(MOST_HUBS):
        luck = F.lit(1.0) if turn == 0 else F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1000)) / 1000
        hubs = (crowd.join(central, "node").groupBy("bucket")
                .agg(F.max(F.struct(F.col("company") * luck, -F.col("node"), "node"))["node"].alias("hub")))
        met = crowd.join(hubs, "bucket").where("node <> hub")
        pairs = met.select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = saved(_plausible_pairs(pairs, of, least))
        found = corpus.links(pairs)
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        label = connected_components(links).toDF("node", "component")
        open_ = _open_buckets(members, label)
        crowded = open_.where("outside").groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > CROWD)
        crowd = open_.join(crowded.select("bucket"), "bucket")
        if crowded.isEmpty():
            break

    proposals = PROPOSALS
    while True:
        offered = saved(_proposed(open_, of, least, proposals))
        pairs = saved(offered.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"))
        found = corpus.links(pairs)
        if not found.isEmpty():
            links = links.unionByName(found)
            label = connected_components(links).toDF("node", "component")
        if offered.where("more").isEmpty():
            break
        open_ = _open_buckets(members, label)
        tried, proposals = tried.unionByName(pairs), proposals * MORE_PROPOSALS

    named = (classes.join(label, "node", "left")
             .select("set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (corpus.rows.drop("sketch").join(named, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def drop_near_copies(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows of ``docs`` without those whose text has an earlier near copy.

    Of rows that repeat an id one stays; rows with a null id all stay.
    """
    groups = saved(group_near_copies(docs, least_percent).select("doc_id", "kept").where("doc_id is not null"))
    dropped = groups.where("not kept").select("doc_id").distinct()
    repeated = saved(groups.where("kept").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"))
    # Only texts that may go are joined with the groups; the others stay where they lie.
    doubtful, sure = split_by_keys(docs, saved(dropped.unionByName(repeated)), "doc_id")
    kept = doubtful.join(dropped, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return sure.unionByName(kept)
    one = (kept.join(repeated, "doc_id", "left_semi").select(docs.columns).groupBy("doc_id")
           .agg(F.min_by(F.struct(*docs.columns), F.xxhash64("text")).alias("row")).select("row.*"))
    return sure.unionByName(kept.join(repeated, "doc_id", "left_anti").select(docs.columns)).unionByName(one)


def run_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return group_near_copies(read_table(spark, base_dir, "documents"))

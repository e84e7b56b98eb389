"""Credentials in texts, told apart by how widely each one is copied.

Patterns give candidate spans.  Over the whole corpus, each candidate's hash is
counted by distinct owners and documents: a value that many owners share, or that
runs through a good part of a large owner's documents, is an example from a manual;
one that a single owner holds in some documents looks live.  Everything is a DataFrame expression;
only hashes, ids and positions are shuffled, never texts.

Spark's functions return matches without their places.  The pieces between the
matches give them: a match starts after all pieces and matches before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.llm.id_filter import split_by_keys
from routecast.llm.tables import read_table
from routecast.session import cut_lineage, saved

#: Kind, pattern, group of the secret, least length of that group, and a pattern
#: that every text with such a match contains.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
     r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18, "AKIA[A-Z0-9]{14}"),
    ("hex", r"[0-9a-f]{16,}", 0, 16, "[0-9a-f]{16}"),
    # Issued keys with a well-known beginning, and the head lines of private keys.
    ("issued", r"gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}"
               r"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+|-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", 0, 1,
     r"gh[pousr]_|xox[abprs]-|sk_live_|AIza|eyJ|-----BEGIN "),
]
BASE_KINDS = ("assign", "access", "hex")
#: A value held by this many owners or more, or in this many documents, is a copied example.
EXAMPLE_OWNERS, EXAMPLE_DOCUMENTS, EXAMPLE_SHARE = 3, 100, 0.01
#: So is one in this many documents of an owner, if these are at least half of all it has.
MANUAL_DOCUMENTS, MANUAL_SHARE = 25, 0.5

_SPAN = "struct<start:int,rank:int,end:int,kind:string,hash:string>"


def _spans_of(text: Column, rank: int) -> Column:
    """The spans of one kind as an array, in order of place."""
    kind, pattern, group, least, needed = PATTERNS[rank]
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.sha2(x["secret"], 256).alias("hash"))
        return F.struct(end.alias("at"), F.when(F.length(x["secret"]) >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(needed), spans).otherwise(none)


def secret_spans(text: Column) -> Column:
    """All candidate spans of a text, by start and then kind; code points, end exclusive."""
    return F.array_sort(F.concat(*[_spans_of(F.coalesce(text, F.lit("")), rank) for rank in range(len(PATTERNS))]))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def ownership(found: DataFrame, owned: DataFrame) -> DataFrame:
    """Owners and documents of every candidate in ``found`` (doc_id, owner, spans), by hash, and whether it is an example.

    ``owned`` (owner) has a row for each document, with candidates or without.  Rows
    that repeat an owner's document count once.  Counting by value and owner first
    keeps a value that fills the corpus from gathering in one task; only the few
    values in many documents of an owner are compared with the size of that owner.
    """
    sizes = owned.groupBy("owner").agg(F.count("*").alias("size")).withColumnRenamed("owner", "__owner")
    values = found.select("doc_id", "owner", F.explode(F.transform("spans", lambda s: s["hash"])).alias("hash")).distinct()
    held = values.groupBy("hash", "owner").agg(F.count("*").alias("documents"))
    part_of = lambda least, share: (F.col("documents") >= least) & (F.col("documents") >= share * F.col("size"))
    widespread = (held.where(F.col("documents") >= min(EXAMPLE_DOCUMENTS, MANUAL_DOCUMENTS))
                  .join(sizes, F.col("owner").eqNullSafe(F.col("__owner")))
                  .where(part_of(EXAMPLE_DOCUMENTS, EXAMPLE_SHARE) | part_of(MANUAL_DOCUMENTS, MANUAL_SHARE)).select("hash").distinct().withColumn("widespread", F.lit(True)))
    return (held.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"))
            .join(widespread, "hash", "left")
            .withColumn("example", (F.col("owners") >= EXAMPLE_OWNERS) | F.col("widespread").isNotNull()).drop("widespread"))


def scan_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text and the column ``owner``).

    Returns the number of spans of each kind, a digest of the basic kinds'
    spans, all spans as ``kind:start:end``, how many are live-looking or copied
    examples, and the most owners that share one of them.  Null and empty texts
    have no spans.  A null owner counts as an owner of its own.  One row comes
    out for each row, repeated ones and null ids too.
    """
    found = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                                    F.col(owner).alias("owner"), secret_spans(F.col("text")).alias("spans")))
    each = found.select("row", F.explode("spans").alias("span")).select("row", F.col("span.hash").alias("hash"))
    verdict = (each.join(ownership(found, found), "hash").groupBy("row")
               .agg(F.count_if(~F.col("example")).alias("n_live"),
                    F.count_if("example").alias("n_examples"), F.max("owners").alias("most_owners")))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [_count_of(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS]
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return (found.join(verdict, "row", "left")
            .select("doc_id", *counts[:3], F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
                    counts[3], zero("n_live"), zero("n_examples"), zero("most_owners")))


def redact_secrets(docs: DataFrame, owner: str = "source", mark: str = "[secret]") -> DataFrame:
    """``docs`` with live-looking secrets replaced by ``mark``; examples stay.

    Overlapping spans are replaced as one.  Rows without secrets are unchanged.
    Rows with a null id are told apart by their texts.
    """
    spans = secret_spans(F.col("text"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256))
    found = cut_lineage(docs.select("doc_id", key.alias("__id"), F.col(owner).alias("owner"), spans.alias("spans")).where("size(spans) > 0"))
    live = ownership(found, docs.select(F.col(owner).alias("owner"))).where("not example").select("hash")
    wanted = saved(found.select("__id", F.explode("spans").alias("span")).select("__id", F.col("span.hash").alias("hash")).distinct()
                   .join(live, "hash", "left_semi").groupBy("__id").agg(F.collect_list("hash").alias("__live")))

    def cover(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        text = F.when(fresh, F.concat(state["text"], F.substring("text", state["at"] + 1, span["start"] - state["at"]), F.lit(mark)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.otherwise(state["text"]).alias("text"))

    chosen = F.filter(spans, lambda s: F.array_contains("__live", s["hash"]))
    clean = F.aggregate(chosen, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cover,
                        lambda s: F.concat(s["text"], F.substring("text", s["at"] + 1, F.length("text"))))
    # Only texts that may hold a live secret are joined; the others stay where they lie.
    doubtful, sure = split_by_keys(docs.withColumn("__id", key), wanted.select("__id"), "__id")
    text = F.when(F.col("__live").isNotNull() & F.col("text").isNotNull(), clean).otherwise(F.col("text"))
    return sure.select(docs.columns).unionByName(doubtful.join(wanted, "__id", "left").withColumn("text", text).select(docs.columns))


def run_secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents; a document's source is its owner."""
    return scan_secrets(read_table(spark, base_dir, "documents"))

"""Secrets in texts, and who owns them, with built-in Spark functions only.

Three kinds are always findings: values assigned to a password-like name, access
keys, and long hexadecimal strings.  Tokens in the format of a known issuer are
findings only while they look live: the corpus-wide counts of distinct owners and
repositories whose texts hold the same value tell a key of one owner from an
example that many have copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators.prepare import dealt_anew
from ledgerlink.session import stage

#: Kind, pattern, group that holds the value, and least length of that value; in the order used for equal starts.
BASE_KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Formats of tokens that issuers mark by a prefix.
ISSUED = ("issued", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{16,}"
                    r"|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})", 0, 16)
#: A value held by more owners than this is a copied example,
LIVE_OWNERS = 3
#: and so is one in more repositories than this, such as a sample that comes with a project template.
LIVE_REPOSITORIES = 20
MASK = "[secret]"
SPAN = "struct<start:int,rank:int,kind:string,end:int,value:bigint>"


def find_spans(text: Column, kind: str, pattern: str, group: int, least: int, rank: int) -> Column:
    """Leftmost non-overlapping matches as an array of SPAN, in code points, end exclusive.

    Splitting at the pattern gives the gaps before each match, whose lengths give the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.char_length(pair["match"])
        value = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.xxhash64(value).alias("value"))
        kept = F.when(F.char_length(value) >= least, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    empty = F.array().cast(f"array<{SPAN}>")
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def scan_texts(df: DataFrame, key: str, text: str, repository: str, owner: str) -> DataFrame:
    """``key, repository, owner, base, issued``: spans of every text, written once because two steps use them."""
    source = df.select(F.col(key).alias("key"), F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    each = [find_spans(F.col("text"), *kind, rank) for rank, kind in enumerate((*BASE_KINDS, ISSUED))]
    return stage(source.select("key", "repository", "owner", F.concat(*each[:-1]).alias("base"), each[-1].alias("issued")),
                 name="secrets")


def ownership(scanned: DataFrame) -> DataFrame:
    """Per value hash: distinct repositories and distinct owners whose texts hold it."""
    held = scanned.where((F.size("base") > 0) | (F.size("issued") > 0)).select(
        "repository", "owner", F.explode(F.array_distinct(F.transform(F.concat("base", "issued"), lambda s: s["value"]))).alias("value"))
    pairs = held.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
    owners = pairs.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return owners.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "lang", owner: str = "source",
                 live_owners: int = LIVE_OWNERS, live_repositories: int = LIVE_REPOSITORIES) -> DataFrame:
    """``key, base, added, n_live, n_copied`` per row: spans sorted by start, and how many distinct values look live or copied.

    A repository is counted within its owner.  A null text has no spans.  A null owner or repository counts as one of
    its own.  Of rows that repeat a key, each keeps its own base spans; added spans are those of all of them.
    """
    scanned = scan_texts(df, key, text, repository, owner)
    live = (F.col("owners") <= live_owners) & (F.col("repositories") <= live_repositories)
    owned = dealt_anew(ownership(scanned).select("value", live.alias("live")))
    spans = scanned.where((F.size("base") > 0) | (F.size("issued") > 0)).select(
        "key", F.explode(F.concat("base", "issued")).alias("span"))
    judged = spans.select("key", "span", F.col("span.value").alias("value")).join(owned, "value").groupBy("key").agg(
        F.array_sort(F.collect_set(F.when(F.col("live") & (F.col("span.kind") == ISSUED[0]), F.col("span")))).alias("added"),
        F.count_distinct(F.when(F.col("live"), F.col("value"))).alias("n_live"),
        F.count_distinct(F.when(~F.col("live"), F.col("value"))).alias("n_copied"))
    out = scanned.select("key", F.array_sort("base").alias("base")).join(judged, "key", "left")
    return out.select(F.col("key").alias(key), "base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")).alias("added"),
                      F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with every span replaced by ``mask``; spans that overlap get one."""
    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        grown = F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], before, F.lit(mask)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), grown.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def mask_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "lang", owner: str = "source") -> DataFrame:
    """All rows and columns, with every finding of a text replaced by a mask; null texts stay null."""
    found = find_secrets(df, key, text, repository, owner).select(
        F.col(key).alias("key_of_spans"), F.array_sort(F.concat("base", "added")).alias("spans_of_text")).where(F.size("spans_of_text") > 0)
    # One row per key, so that rows which repeat a key are not multiplied.
    found = stage(found.groupBy("key_of_spans").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans_of_text")))).alias("spans_of_text")), name="findings")
    joined = df.join(found, df[key] == F.col("key_of_spans"), "left")
    masked = F.when(F.col("spans_of_text").isNull(), df[text]).otherwise(mask_spans(df[text], F.col("spans_of_text")))
    return joined.select(*(masked.alias(c) if c == text else df[c] for c in df.columns))


def describe(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(describe(F.col("base")), 256).alias("base_sha256"),
                        describe(F.array_sort(F.concat("base", "added"))).alias("spans"), "n_live", "n_copied")

"""Near copies among embedding vectors, by sorting along random projections.

The signs of a vector's products with random directions form a bit string.  Near
vectors share most bits, so in the order of these strings they stand close.  One
pass sorts all vectors by label and string and compares each with its neighbours;
further passes use other directions.  Vectors that have much in common also share
most bits, so how often partners meet is measured in every label with planted ones, and each
label takes part in as many passes as keep its share of missed pairs constant.  Pairs found are
verified by their cosine and united across passes.  Within each group so formed, all pairs are then
compared, so that the number of links of a vector is exact there.  Equal vectors count as one on the way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators.clusters import connected_components
from ledgerlink.session import shared_dir, stage

SIMILAR = 0.98
NEIGHBOURS = 32
#: Share of pairs at the threshold that all passes together may miss.
MISSED = 0.001
#: Planted partners in each label, and passes tried with them.
PLANTED = 1000
TRIALS = 2
#: Rows of a group compared at once.
BLOCK_ROWS = 2048
ROW = "key long, label string, vector array<double>"


def matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length one, short ones filled with zeros, and the number of components of each."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps squares in range
    return out / np.linalg.norm(out, axis=1, keepdims=True), sizes


def usable(vectors: DataFrame) -> DataFrame:
    v = F.col("vector")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col("key").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & fine)


def neighbour_links(vectors: DataFrame, turn: int, similar: float, neighbours: int) -> DataFrame:
    """Verified links ``u, v`` of one pass; of a group linked in many ways, enough to hold it together."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, _ = matrix(batch.column("vector"))
                signs = x @ np.random.default_rng([turn, 64]).standard_normal((64, x.shape[1])).T > 0
                bits = np.packbits(signs, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in bits], pa.binary()), *batch.columns],
                                                 ["bits", *batch.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            table = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks()
            if not table.num_rows:
                continue
            whole = table.to_batches()[0]
            old = held.num_rows if held is not None else 0
            x, sizes = matrix(whole.column("vector"))
            label = whole.column("label").dictionary_encode().indices.to_numpy(zero_copy_only=False)
            keys, group = whole.column("key").to_numpy(zero_copy_only=False), {}

            def root(i: int) -> int:
                while (up := group.get(i, i)) != i:
                    group[i] = group.get(up, up)
                    i = up
                return i

            links = []
            for step in range(1, min(neighbours, len(x) - 1) + 1):
                close = np.einsum("ij,ij->i", x[step:], x[:-step]) >= similar
                close &= (label[step:] == label[:-step]) & (sizes[step:] == sizes[:-step]) & (np.arange(step, len(x)) >= old)
                for i in np.flatnonzero(close).tolist():
                    a, b = root(i), root(i + step)
                    if a != b:
                        group[b] = a
                        links.append((i, i + step))
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(keys[ends[:, k]]) for k in (0, 1)], ["u", "v"])
            held = whole.slice(max(0, whole.num_rows - neighbours))

    ordered = vectors.mapInArrow(place, f"bits binary, {ROW}").repartitionByRange("label", "bits", "key").sortWithinPartitions("label", "bits", "key")
    return ordered.mapInArrow(compare, "u long, v long")


def passes_by_label(vectors: DataFrame, similar: float, neighbours: int) -> DataFrame:
    """``label, passes``, from how often one pass links vectors with partners just above the threshold, planted for the purpose."""
    sizes = stage(vectors.groupBy("label").agg(F.count(F.lit(1)).alias("size")), name="labels")
    number = F.xxhash64("key").bitwiseAND(F.lit((1 << 63) - 1))
    own = vectors.join(sizes.where(F.col("size") > neighbours), "label").select(number.alias("key"), "label", "vector", "size")

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, sizes = matrix(batch.column("vector"))
                keys = batch.column("key").to_numpy()
                aside = np.random.default_rng(int(keys[0])).standard_normal(x.shape) * (np.arange(x.shape[1]) < sizes[:, None])
                aside -= np.einsum("ij,ij->i", aside, x)[:, None] * x
                aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
                near = min(1.0, similar + 1e-6)
                partners = near * x + math.sqrt(1 - near * near) * aside
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array([p[:n] for p, n in zip(partners, sizes)], pa.list_(pa.float64()))],
                                                 ["key", "label", "vector"])

    chosen = own.where(F.pmod("key", F.col("size")) < PLANTED).drop("size")
    partners = stage(chosen.mapInArrow(plant, ROW), name="partners")  # their keys are not negative, all others are
    both = stage(own.select((-1 - F.col("key")).alias("key"), "label", "vector").unionByName(partners), name="planted")
    met = None
    for turn in range(TRIALS):
        found = neighbour_links(both, turn, similar, neighbours).select(F.explode(F.array("u", "v")).alias("key")).where("key >= 0").distinct()
        met = found if met is None else met.unionByName(found)
    times = partners.select("key", "label").join(met.groupBy("key").agg(F.count(F.lit(1)).alias("met")), "key", "left")
    share = times.groupBy("label").agg((F.greatest(F.sum(F.coalesce("met", F.lit(0))), F.lit(1)) / (TRIALS * F.count(F.lit(1)))).alias("share"))
    # After so many passes a pair has met with probability 1 - MISSED.
    needed = F.when(F.col("share") < 1, F.ceil(F.lit(math.log(MISSED)) / F.log(1 - F.col("share")))).otherwise(2)
    return sizes.join(share, "label", "left").select("label", F.greatest(needed, F.lit(2)).cast("int").alias("passes"))


def count_links(vectors: DataFrame, groups: DataFrame, similar: float, rows: int = BLOCK_ROWS) -> DataFrame:
    """``key, n_links`` within each group; a vector counts for all its ``copies``.  Large groups are cut into parts, and each pair of parts is a task's work."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    parts = F.ceil(F.col("size") / rows).cast("int")
    bundles = max(1, -(-groups.count() // rows))
    member = groups.join(sizes, "component").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    spread = vectors.join(member, "key").select("key", "component", "part", "parts", "vector", "copies", other.alias("other")).select(
        "key", "component", "part", "vector", "copies", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component")).alias("bundle"),
        (F.col("parts") > 1).alias("large"))

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("component").combine_chunks()
        x, sizes = matrix(table.column("vector").combine_chunks() if table.column("vector").num_chunks != 1 else table.column("vector").chunk(0))
        component, part, low, high, copies = (table.column(c).to_numpy() for c in ("component", "part", "low", "high", "copies"))
        cuts = np.flatnonzero(np.r_[True, component[1:] != component[:-1], True])
        n = np.zeros(len(x), np.int64)
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            close = (x[a:b] @ x[a:b].T >= similar) & (sizes[a:b, None] == sizes[a:b])
            if low[a] != high[a]:  # pairs inside one part belong to that part's own task
                close &= part[a:b, None] != part[a:b]
            np.fill_diagonal(close, False)
            n[a:b] = close @ copies[a:b]
        return pa.table({"key": table.column("key"), "n_links": n})

    return spread.groupBy("large", "bundle", "low", "high").applyInArrow(count, "key long, n_links long").groupBy("key").agg(
        F.sum("n_links").alias("n_links"))


def link_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", similar: float = SIMILAR,
                 neighbours: int = NEIGHBOURS) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row; the row with a group's least key is the one kept.

    Only vectors of equal label and length are compared.  A null label, and a
    vector that is null, empty, zero or holds null or non-finite components, links
    with nothing.  Rows that repeat a key count as one vector, the least of them.
    An empty table gives no rows; other columns are not read.
    """
    spark = df.sparkSession
    shared_dir(spark)
    source = df.select(F.col(key).cast("long").alias("key"), F.col(label).cast("string").alias("label"),
                       F.col(vector).cast("array<double>").alias("vector"))
    least = usable(source).groupBy("key").agg(F.min(F.struct("label", "vector")).alias("v")).select("key", "v.label", "v.vector")
    every = stage(least, name="vectors")
    folded = stage(every.groupBy("label", "vector").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies")), name="distinct-vectors")
    repeated = folded.where("copies > 1").select("label", "vector", F.col("key").alias("first"))
    firsts = every.join(repeated.hint("rebalance"), ["label", "vector"], "left").select("key", F.coalesce("first", "key").alias("first"))
    passes = passes_by_label(folded.drop("copies"), similar, neighbours)
    vectors = stage(folded.join(passes, "label"), name="vectors")
    links = None
    for turn in range(vectors.agg(F.coalesce(F.max("passes"), F.lit(1))).first()[0]):
        found = neighbour_links(vectors.where(F.col("passes") > turn).select("key", "label", "vector"), turn, similar, neighbours)
        links = found if links is None else links.unionByName(found)
    groups = stage(connected_components(stage(links, name="links")), name="groups").withColumnRenamed("node", "key")
    counted = groups.join(count_links(folded.drop("label"), groups, similar), "key")
    linked = folded.select("key", "copies").join(counted, "key", "left").select(
        F.col("key").alias("first"), "component", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = firsts.join(linked, "first").select("key", "n_links", F.coalesce("component", "first").alias("component"))
    own = F.coalesce("component", "key")
    return source.select("key").join(known, "key", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), (own == F.col("key")).alias("kept"))


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

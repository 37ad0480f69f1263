"""Exact nearest neighbours among binary codes by Hamming distance.

A 64-bit code is cut into segments, each indexed by its value.  If two codes
differ in fewer than ``segments * (radius + 1)`` bits, one of their segments
differs in at most ``radius``.  So the search looks up all segment values at
distance 0, then 1, and so on.  A query is done as soon as its k-th best match lies
within the distance that the radius reached so far covers; only the others go on.

The index lies in cells of bounded size: codes whose segment begins with the same
bits, in several parts where there are many.  Queries are sent to the cells that
the radius can reach, looked up and verified there, and each cell returns only the
best few for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.operators.prepare import dealt_anew
from ledgerlink.session import shared_dir, stage

BITS = 64
NEAREST = 10
#: Codes in one part of a cell, on average.
CELL_CODES = 100_000
CELL = ["segment", "lead", "part"]


def segment_cuts(codes: int) -> list[tuple[int, int]]:
    """First bit and width of each segment, about as wide as the logarithm of the number of codes."""
    segments = min(8, max(2, round(BITS / math.log2(max(codes, 4)))))
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


@cache
def flips(width: int, radius: int) -> np.ndarray:
    """All values with ``radius`` of ``width`` bits set."""
    return np.array([sum(1 << i for i in chosen) for chosen in combinations(range(width), radius)], np.uint64)


def part(code: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(code, first).bitwiseAND(F.lit((1 << width) - 1))


def values_of(codes: np.ndarray, first: int, width: int) -> np.ndarray:
    return codes >> np.uint64(first) & np.uint64((1 << width) - 1)


def sign_codes(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``key, code``: bit i is the sign of component i; components from the 65th on are added to those 64 places before.

    A vector that is null or holds null or non-finite components has a null code.
    """
    source = df.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes: list[int | None] = []
            for v in batch.column("vector").to_pylist():
                x = np.array(v if v is not None else [None], float)
                sums = np.pad(x, (0, -len(x) % BITS)).reshape(-1, BITS).sum(axis=0) if len(x) else np.zeros(BITS)
                codes.append(int(np.packbits(sums > 0).view(">i8")[0]) if np.isfinite(x).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(codes, pa.int64())], ["key", "code"])

    return source.mapInArrow(encode, "key long, code long")


def build_index(held: DataFrame, cuts: list[tuple[int, int]], lead: int, cell_codes: int) -> tuple[DataFrame, DataFrame]:
    """Cells as one row for each part, its codes sorted by segment value, and the number of parts of each cell."""
    leads = F.array(*(part(F.col("code"), first + width - lead, lead) for first, width in cuts))
    rows = held.select("code", F.col("keys")[0].alias("key"), F.posexplode(leads).alias("segment", "lead"))
    sizes = stage(rows.groupBy("segment", "lead").agg(F.ceil(F.count(F.lit(1)) / cell_codes).alias("parts")), name="cells")

    def pack(table: pa.Table) -> pa.Table:
        codes, keys = (table.column(c).to_numpy() for c in ("code", "key"))
        order = np.argsort(values_of(codes.view(np.uint64), *cuts[table.column("segment")[0].as_py()]), kind="stable")
        return table.select(CELL).slice(0, 1).append_column("codes", pa.array([codes[order].tobytes()])).append_column("keys", pa.array([keys[order].tobytes()]))

    dealt = rows.join(dealt_anew(sizes), ["segment", "lead"]).withColumn("part", F.pmod(F.xxhash64("code"), "parts")).drop("parts")
    return stage(dealt.groupBy(*CELL).applyInArrow(pack, "segment int, lead long, part long, codes binary, keys binary"), name="index"), sizes


def look_up(values: np.ndarray, value: np.uint64, width: int, radius: int) -> np.ndarray:
    """Places of the sorted values that differ from ``value`` in ``radius`` of their last ``width`` bits.

    Once there are more such values than stored ones, the stored ones are gone through instead.
    """
    if math.comb(width, radius) > len(values):
        return np.flatnonzero(np.bitwise_count(values ^ value) == radius)
    sought = flips(width, radius) ^ value
    first, end = (np.searchsorted(values, sought, side) for side in ("left", "right"))
    return np.concatenate([np.arange(a, b) for a, b in zip(first, end) if a < b] or [np.zeros(0, np.int64)])


def search_cells(wanted: DataFrame, index: DataFrame, sizes: DataFrame, cuts: list[tuple[int, int]], lead: int, radius: int, k: int) -> DataFrame:
    """``wanted, code, key, distance``: the ``k`` best of each cell for each wanted code, among those first met at this radius."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("wanted").to_numpy().view(np.uint64)
            for number, (first, width) in enumerate(cuts):
                own = values_of(codes, first + width - lead, lead)
                for flip in (f for r in range(min(radius, lead) + 1) for f in flips(lead, r)):
                    leads, at = np.unique(own ^ flip, return_inverse=True)
                    order, ends = np.argsort(at, kind="stable"), np.cumsum(np.bincount(at, minlength=len(leads)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(leads), number, np.int32)), pa.array(leads.astype(np.int64)), pa.array(
                        [codes[o].tobytes() for o in np.split(order, ends[:-1])], pa.binary())], ["segment", "lead", "wanted"])

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found: list[np.ndarray] = [np.zeros((4, 0), np.int64)]
        if asked.num_rows and stored.num_rows:
            number = stored.column("segment")[0].as_py()
            first, width = cuts[number]
            codes, keys = (np.frombuffer(stored.column(c)[0].as_py(), t) for c, t in (("codes", np.uint64), ("keys", np.int64)))
            values = values_of(codes, first, width)
            own_lead = np.uint64(stored.column("lead")[0].as_py() << width - lead)
            for code in np.frombuffer(b"".join(asked.column("wanted").to_pylist()), np.uint64):
                value = values_of(code, first, width)
                rest = radius - int(np.bitwise_count(value >> np.uint64(width - lead) ^ own_lead >> np.uint64(width - lead)))
                if not 0 <= rest <= width - lead:
                    continue
                # With the cell's own first bits, only the last ones are left to differ.
                at = look_up(values, value & np.uint64((1 << width - lead) - 1) | own_lead, width - lead, rest)
                apart = codes[at] ^ code
                # A code also shows up in other segments; it counts where it was or is met first.
                new = np.ones(len(at), bool)
                for other, cut in enumerate(cuts):
                    if other != number:
                        new &= np.bitwise_count(values_of(apart, *cut)) >= radius + (other < number)
                at, distance = at[new], np.bitwise_count(apart[new]).astype(np.int64)
                best = np.lexsort((keys[at], distance))[:k]
                found.append(np.stack([np.full(len(best), code).view(np.int64), codes[at[best]].view(np.int64), keys[at[best]], distance[best]]))
        return pa.table(dict(zip(("wanted", "code", "key", "distance"), np.concatenate(found, axis=1))))

    asked = wanted.mapInArrow(send, "segment int, lead long, wanted binary").join(sizes, ["segment", "lead"]).select(
        "segment", "lead", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "wanted")
    return asked.groupBy(*CELL).cogroup(index.groupBy(*CELL)).applyInArrow(search, "wanted long, code long, key long, distance long")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEAREST, cell_codes: int = CELL_CODES) -> DataFrame:
    """``query, rank, key, distance``: the ``k`` nearest of ``codes`` for each of ``queries``, both ``key, code``.

    Ties go to the lesser key.  A query finds itself if it is among the codes.  With
    fewer than ``k`` codes all are returned.  Rows with a null key or code take no
    part; rows that repeat count once.  ``cell_codes`` changes the work of the tasks, not the result.
    """
    shared_dir(codes.sparkSession)
    # Of equal codes only the k least keys can be among the nearest, so a common code stays one row.
    ranked = codes.where("key IS NOT NULL AND code IS NOT NULL").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("code").orderBy("key"))).where(F.col("place") <= k)
    held = stage(ranked.groupBy("code").agg(F.array_sort(F.collect_list("key")).alias("keys")), name="codes")
    total = held.count()
    cuts = segment_cuts(total)
    lead = min(min(width for _, width in cuts), max(0, math.ceil(math.log2(max(total, 1) / cell_codes))))
    index, sizes = build_index(held, cuts, lead, cell_codes)
    asked = queries.where("key IS NOT NULL AND code IS NOT NULL").distinct().select(F.col("key").alias("query"), F.col("code").alias("wanted"))
    left = stage(asked.select("wanted").distinct(), name="queries")
    done: list[DataFrame] = []
    best: DataFrame | None = None
    order = Window.partitionBy("wanted").orderBy("distance", "key")
    for radius in range(max(width for _, width in cuts) + 1):
        found = search_cells(left, index, sizes, cuts, lead, radius, k)
        found = found if best is None else found.unionByName(best)
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")
        # Codes up to this distance have all been met.
        covered = len(cuts) * (radius + 1) - 1
        reached = F.max("distance").over(Window.partitionBy("wanted"))
        number = F.count(F.lit(1)).over(Window.partitionBy("wanted"))
        best = stage(best.withColumn("done", (number >= min(k, total)) & ((reached <= covered) | (number == total))), name="nearest")
        done.append(best.where("done").drop("done"))
        left = stage(left.join(done[-1], "wanted", "left_anti"), name="queries")
        best = best.where("NOT done").drop("done")
        if not total or left.isEmpty():
            break
    nearest = done[0]
    for more in done[1:]:
        nearest = nearest.unionByName(more)
    each = nearest.drop("key").join(held, "code").select("wanted", "distance", F.explode("keys").alias("key"))
    ranks = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return asked.join(dealt_anew(ranks), "wanted").select("query", "rank", "key", F.col("distance").cast("int").alias("distance"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest sign codes to every hundredth embedding, among all."""
    codes = stage(sign_codes(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding"), name="codes")
    return nearest_codes(codes, codes.where("key % 100 = 0")).withColumnsRenamed({"query": "query_id", "key": "vec_id"})

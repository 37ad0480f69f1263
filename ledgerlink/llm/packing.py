"""Packing documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces of
equal length are interchangeable, so the plan is made on the count of pieces per
length, which has at most ``capacity`` rows whatever the corpus holds:

1. Pieces above a third of the capacity can share a sequence with one other such
   piece at most.  The longest is matched with the longest partner that fits.
2. Shorter pieces, longest first, go to the sequence with the smallest gap that
   still takes them.

The plan is a list of runs: the next ``count`` pieces of a length go to
consecutive sequences at one offset.  Each piece finds its run by its rank among
the pieces of its length, so the pieces never meet in one task.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.llm.vocabulary import library_ids, text_slices, vocabulary_path
from ledgerlink.session import stage

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
RUN_FIELDS = ("length", "rank", "count", "each", "sequence", "offset")


class Gaps:
    """Runs of consecutive sequences by the room left in them."""

    def __init__(self) -> None:
        self.sizes: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in self.runs:
                insort(self.sizes, gap)
                self.runs[gap] = []
            self.runs[gap].append((first, count))

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The smallest gap that takes ``length``, with one run of sequences that have it."""
        at = bisect_left(self.sizes, length)
        if at == len(self.sizes):
            return None
        gap = self.sizes[at]
        first, count = self.runs[gap].pop()
        if not self.runs[gap]:
            del self.runs[gap], self.sizes[at]
        return gap, first, count


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Runs (see RUN_FIELDS) that place ``counts[length]`` pieces of each length.

    Piece ``rank + i`` of a run goes to sequence ``sequence + i // each`` at
    ``offset + i % each * length``.
    """
    left = {n: c for n, c in counts.items() if c}
    rank = dict.fromkeys(left, 0)
    runs: list[tuple[int, ...]] = []
    gaps, sequences = Gaps(), 0

    def place(length: int, count: int, each: int, sequence: int, offset: int) -> None:
        runs.append((length, rank[length], count, each, sequence, offset))
        rank[length] += count
        left[length] -= count

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        at = bisect_left(large, capacity - n + 1) - 1
        partner = large[at] if at >= 0 else None
        count = left[n] if partner is None else left[n] // 2 if partner == n else min(left[n], left[partner])
        if partner == n and not count:  # one is left of a length that matches itself best
            partner = large[at - 1] if at > 0 else None
            count = 1
        place(n, count, 1, sequences, 0)
        if partner is not None:
            place(partner, count, 1, sequences, n)
        gaps.add(capacity - n - (partner or 0), sequences, count)
        sequences += count
        large = [x for x in large if left[x]] if not left[n] or partner is not None and not left[partner] else large
    for n in sorted((n for n in left if left[n]), reverse=True):
        while left[n]:
            gap, first, count = gaps.take(n) or (capacity, sequences, -(-left[n] // (capacity // n)))
            sequences = max(sequences, first + count)
            each = gap // n
            full = min(count, left[n] // each)
            if full:
                place(n, full * each, each, first, capacity - gap)
                gaps.add(gap - each * n, first, full)
            elif left[n]:
                full, some = 1, left[n]
                place(n, some, some, first, capacity - gap)
                gaps.add(gap - some * n, first, 1)
            gaps.add(gap, first + full, count - full)
    return np.array(runs, np.int64).reshape(-1, len(RUN_FIELDS))


def cut_pieces(df: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS,
               vocabulary: str | None = None, end_id: int = END_OF_TEXT) -> DataFrame:
    """Pieces of all documents with their checksum, task and rank among the task's pieces of that length."""
    path = vocabulary_path(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, seen = library_ids(path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch, texts in text_slices(batches, "text"):
            ids = [np.append(i, np.uint32(end_id)).astype("<u4") for i in ids_of(texts)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            n = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(ids)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            length = np.minimum(sizes[doc] - piece * capacity, capacity)
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            rank = np.empty(len(doc), np.int64)
            rank[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            sums = [zlib.crc32(ids[d][p * capacity:(p + 1) * capacity].tobytes()) for d, p in zip(doc.tolist(), piece.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                 pa.array(length), pa.array(sums, pa.int64()), pa.array(np.full(len(doc), part, np.int32)), pa.array(rank)],
                ["key", "piece", "start", "length", "ids_crc32", "part", "rank"])

    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long, part int, rank long")


def pack_texts(df: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS,
               vocabulary: str | None = None) -> DataFrame:
    """One row per piece: where its ids start in the document, and its sequence and offset there.

    A null or empty text is one piece holding only the end id.  Rows that repeat
    are packed each; an empty table gives no rows.  Other columns are not read.
    """
    # Written once: ranks are fixed by the tasks that made them.
    pieces = stage(cut_pieces(df, key, text, capacity, vocabulary), name="pieces")
    by_task = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = by_task.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # <= capacity rows
    runs = plan_sequences(counts, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = 1 + max(counts.values(), default=0)
        starts = runs[:, 0] * top + runs[:, 1]
        for b in batches:
            length, rank = (b.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = runs[np.searchsorted(starts, length * top + rank, side="right") - 1]
            i = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in ("key", "piece", "start", "length", "ids_crc32")),
                 pa.array(run[:, 4] + i // run[:, 3]), pa.array(run[:, 5] + i % run[:, 3] * length)],
                ["key", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before", "part")
    kind = pieces.schema["key"].dataType.simpleString()
    return ranked.mapInArrow(settle, f"key {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, "
                                     "offset long").withColumnRenamed("key", key)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))

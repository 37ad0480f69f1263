"""The best documents for each of many short texts, by shared terms, found exactly.

Documents are read once into sparse vectors over the items' terms.  A task then takes
its vectors in blocks and searches two trees at once: one over the items, one over the
block's documents.  A node holds the greatest value of each coordinate below it, so the
product of two nodes bounds every score between them.  Where it stays under the weakest
score that any of the node's items still needs, all pairs below are passed over.

Scores are whole numbers, so results don't depend on the order of the sums.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.llm.terms import rows_of, terms
from ledgerlink.session import stage

TOP = 50
#: Hundredths of the length norm that follow a document's length.
LENGTH_SHARE = 50
#: Items searched at once; more are taken in turns, each over all documents.
ITEMS_AT_ONCE = 2000
FANOUT = 4
#: Values of a block of document vectors, and its documents at most.
BLOCK_VALUES, BLOCK_ROWS = 4_000_000, 1024
#: Groups in which the tasks' results are ranked before all are.
RANKING_GROUPS = 256


def read_vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``key, n, terms, counts``: length in terms, and how often each term of the vocabulary occurs."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for key, data in rows_of(batches, "key", "text"):
            found = terms(data or b"")
            counts = Counter(found)
            known = sorted((vocabulary[t], counts[t]) for t in counts.keys() & vocabulary.keys())
            rows.append((key, len(found), np.array([t for t, _ in known], np.int32).tobytes(), np.array([c for _, c in known], np.int64).tobytes()))
            if len(rows) == BLOCK_ROWS:
                yield pack(rows)
                rows = []
        yield pack(rows)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"key": pa.int64(), "n": pa.int64(), "terms": pa.binary(), "counts": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())], list(kinds))

    return documents.mapInArrow(read, "key long, n long, terms binary, counts binary")


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "df"])

    out = np.zeros(size, np.int64)
    for row in vectors.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[row["term"]] = row["df"]
    return out


class ItemTree:
    """Items in groups of FANOUT, level by level; a node has the terms of all its items.

    A term weighs the same in every item, so a node's greatest weight of a term is that weight.
    """

    def __init__(self, items: list[np.ndarray], weights: np.ndarray):
        self.weights = weights
        # Items that share their rarest terms lie side by side.
        self.order = sorted(range(len(items)), key=lambda i: sorted(zip(-weights[items[i]], items[i])))
        self.levels = [[items[i] for i in self.order]]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([np.unique(np.concatenate(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])


class BestScores:
    """The highest scores of each item so far, equal scores by ascending key."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(items)]
        self.least = np.ones(items, np.int64)  # a score below it no longer counts

    def add(self, item: int, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.append(self.found[item][0], scores), np.append(self.found[item][1], keys)
        best = np.lexsort((keys, -scores))[:self.top]
        self.found[item] = scores[best], keys[best]
        if len(best) == self.top:
            self.least[item] = scores[best[-1]]


def search_block(tree: ItemTree, best: BestScores, keys: np.ndarray, impacts: np.ndarray) -> int:
    """Search one block, ``impacts`` by term and document; returns how many scores were worked out."""
    strongest = (impacts * tree.weights[:, None]).argmax(0)
    order = np.lexsort((keys, strongest))
    keys, levels = keys[order], [impacts[:, order]]
    while levels[-1].shape[1] > 1:
        below = levels[-1]
        levels.append(np.maximum.reduceat(below, np.arange(0, below.shape[1], FANOUT), axis=1))
    needed = [best.least]
    for _ in tree.levels[1:]:
        needed.append(np.minimum.reduceat(needed[-1], np.arange(0, len(needed[-1]), FANOUT)))
    worked_out = 0
    open_pairs = [(len(tree.levels) - 1, 0, len(levels) - 1, np.zeros(1, np.int64))]
    while open_pairs:
        height, node, depth, places = open_pairs.pop()
        own = tree.levels[height][node]
        bounds = tree.weights[own] @ levels[depth][np.ix_(own, places)]
        kept = bounds >= (best.least[node] if height == 0 else needed[height][node])
        if height == 0 and depth == 0:
            worked_out += len(places)
            if kept.any():
                best.add(node, bounds[kept], keys[places[kept]])
            continue
        places = places[kept]
        if not len(places):
            continue
        if depth:
            places = (places[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            places = places[places < levels[depth - 1].shape[1]]
        if height:
            for child in range(node * FANOUT, min((node + 1) * FANOUT, len(tree.levels[height - 1]))):
                open_pairs.append((height - 1, child, max(depth - 1, 0), places))
        else:
            open_pairs.append((0, node, depth - 1, places))
    return worked_out


def search_vectors(vectors: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, length: int, top: int) -> DataFrame:
    """``item, key, score``: the best documents of each task for each item."""
    rows_at_once = max(16, min(BLOCK_ROWS, BLOCK_VALUES // max(1, len(weights))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = ItemTree(items, weights)
        best = BestScores(len(items), top)
        for whole in batches:
            for first in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(first, rows_at_once)
                norm = 100 - LENGTH_SHARE + np.array([LENGTH_SHARE * n * documents // length for n in batch.column("n").to_pylist()], np.int64)
                found = [np.frombuffer(t, np.int32) for t in batch.column("terms").to_pylist()]
                counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int64)
                place = np.repeat(np.arange(len(found)), [len(f) for f in found])
                impacts = np.zeros((len(weights), len(found)), np.int64)
                impacts[np.concatenate(found), place] = 1_000_000_000 * counts // (1000 * counts + 20 * norm[place])
                search_block(tree, best, batch.column("key").to_numpy(), impacts)
        for place, (scores, keys) in enumerate(best.found):
            item = pa.array(np.full(len(keys), tree.order[place]), pa.int64())
            yield pa.RecordBatch.from_arrays([item, pa.array(keys), pa.array(scores)], ["item", "key", "score"])

    return vectors.mapInArrow(search, "item long, key long, score long")


def first_ranks(found: DataFrame, top: int, *parts: str) -> DataFrame:
    ordered = Window.partitionBy("item", *parts).orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= top)


def rank_documents(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                   item_text: str = "text", top: int = TOP) -> DataFrame:
    """``item_key, rank, key, score``: each item's ``top`` highest-scoring documents with a score above 0.

    Keys are integers.  Null and empty texts have no terms and are never found; a document without
    a key counts in the statistics but isn't ranked.  Repeated documents are ranked one by one.  Rows
    with an equal item key are one item with all their terms.  Without documents or items there are
    no rows.  Other columns are not read.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    asked = items.select(F.col(item_key).alias("item"), F.col(item_text).cast("binary").alias("text"))
    turns = -(-asked.count() // ITEMS_AT_ONCE)
    out = spark.createDataFrame([], "item long, rank int, key long, score long")
    for turn in range(turns):
        of_item: dict[int, set[bytes]] = {}
        for row in asked.where(F.pmod(F.hash("item"), F.lit(turns)) == turn).toLocalIterator():
            of_item.setdefault(row["item"], set()).update(terms(bytes(row["text"] or b"")))
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*of_item.values())))}
        if not vocabulary:
            continue
        vectors = stage(read_vectors(source, vocabulary), name="vectors")
        counted, length = vectors.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not counted:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * counted + 2) / (2 * df + 1)))
                            for df in document_frequencies(vectors, len(vocabulary)).tolist()], np.int64)
        names = list(of_item)
        rows = [np.array(sorted(vocabulary[t] for t in of_item[i]), np.int64) for i in names]
        found = search_vectors(vectors.where("key is not null and length(terms) > 0"), rows, weights, counted, length, top)
        few = first_ranks(found.withColumn("tasks", F.spark_partition_id() % F.lit(RANKING_GROUPS)), top, "tasks")
        best = stage(first_ranks(few.drop("tasks", "rank"), top), name="ranks")
        # The items' names go back in place of their numbers.
        named = spark.createDataFrame(list(enumerate(names)), "item long, name long")
        out = out.unionByName(best.join(named, "item").select(F.col("name").alias("item"), "rank", "key", "score"))
    return out.select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score")


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents closest to each benchmark text."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

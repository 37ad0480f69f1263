"""Log probability of texts under a Katz word-pair model.

Every pair of neighbouring words seen in training keeps its count, discounted
after Good and Turing.  What the discounts set free goes to all other successors
of the first word, in proportion to their single-word probability, by a backoff
weight that makes each word's successors sum to one.  Single words use counts plus
one half, with one place for unknown words.

Counts and weights lie in tables partitioned by word and meet the texts in a
shuffle: a slice of texts sends each block the words and pairs it is to look up,
and gets back one sum per text.  The most frequent words, each with at least one in
``LISTED`` of all tokens and so at most that many, are also sent to every task.  That
saves looking them up, and lets their pairs be dealt out by both words, so that
none of them fills a block; it does not change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.shingles import mix, word_hashes
from ledgerlink.llm.vocabulary import text_slices
from ledgerlink.session import stage

LISTED = 1 << 18
#: Counts above this are not discounted.
TRUSTED = 5
SLICE_TOKENS = 800_000
#: Text whose words and pairs one block looks up, so that a task's work stays the same while the corpus grows.
BLOCK_BYTES = 6_000_000
#: Stand for the start and the end of a text among word hashes.
START = np.uint64(0x5354415254)
END = np.uint64(0x454E44)
UNLISTED = -1
#: Block of the weights that go to every task.
EVERYWHERE = -1
#: Stands for a null key inside arrays of integers.
NO_KEY = -(1 << 63)
#: Bytes of a pair's name that are sent.  A block holds some 300,000 pairs, so about one unseen pair in 10^9 is taken for a seen one.
NAME_BYTES = 6
CELL = "block long, words binary, contexts binary, values binary, slice long"


@dataclass(frozen=True)
class Frequent:
    """Hashes (sorted) and training counts of frequent words."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def place(self, words: np.ndarray) -> np.ndarray:
        """Number of each word among the frequent ones, or UNLISTED."""
        if not len(self.words):
            return np.full(len(words), UNLISTED, np.int32)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, UNLISTED).astype(np.int32)

    @property
    def smoothed_total(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)


def token_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, token counts (with the end) and all tokens of many texts at a time."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for batch, texts in text_slices(batches, "text"):
        words, sizes = word_hashes(texts)
        held.append((batch.column("key").to_numpy(zero_copy_only=False), sizes + 1, np.insert(words, np.cumsum(sizes), END)))
        if sum(len(h[2]) for h in held) >= SLICE_TOKENS:
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def words_before(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    before = np.r_[START, words[:-1]]
    before[np.cumsum(sizes) - sizes] = START
    return before


def pair_names(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(words + mix(before)) & np.uint64((1 << 8 * NAME_BYTES) - 1)


def write_names(names: np.ndarray) -> np.ndarray:
    return names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES]


def read_names(data: bytes) -> np.ndarray:
    full = np.zeros((len(data) // NAME_BYTES, 8), np.uint8)
    full[:, :NAME_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, NAME_BYTES)
    return full.view("<u8").ravel()


def pack_rising(numbers: np.ndarray) -> bytes:
    """Numbers that repeat or rise in small steps, in few bytes."""
    return pa.compress(np.diff(numbers, prepend=numbers.dtype.type(0)).astype(np.uint32).tobytes(), codec="zstd", asbytes=True)


def read_rising(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(data, 4 * size, codec="zstd", asbytes=True), np.uint32), dtype=np.int64)


def home(words: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(words) % np.uint64(blocks)).astype(np.int64)


def home_of_pairs(before: np.ndarray, words: np.ndarray, own: np.ndarray, blocks: int) -> np.ndarray:
    """The block of the second word; pairs that end in a frequent word are dealt out by both words."""
    return home(words + np.where(own >= 0, before, np.uint64(0)), blocks)


def cells(block: np.ndarray, columns: list[np.ndarray | None], number: int, write_last: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> pa.RecordBatch:
    """One row per block with its part of each column; a column that is None stays empty."""
    order = np.argsort(block, kind="stable")
    full, first = np.unique(block[order], return_index=True)
    cuts = np.append(first, len(order)).tolist()
    writers = [np.ndarray.tobytes] * (len(columns) - 1) + [write_last]
    parts = [pa.array([b"" if c is None else write(c[order[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary()) for c, write in zip(columns, writers)]
    return pa.RecordBatch.from_arrays([pa.array(full), *parts, pa.array(np.full(len(full), number))], ["block", "words", "contexts", "values", "slice"])


def join_column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(filter(None, table.column(name).to_pylist())), kind)


def sum_by(keys: list[np.ndarray], values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys, the last one varying slowest, and the sum of the values of each."""
    if not len(values):
        return keys, values
    order = np.lexsort(keys)
    keys = [k[order] for k in keys]
    new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)) if len(values) > 1 else np.array([True])
    first = np.flatnonzero(new)
    return [k[first] for k in keys], np.add.reduceat(values[order], first)


def find_frequent(texts: DataFrame, blocks: int, listed: int) -> Frequent:
    """Count all words; list those that make up one in ``listed`` of all tokens."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sizes, words in token_slices(batches):
            found, counts = np.unique(words, return_counts=True)
            yield cells((found % np.uint64(blocks)).astype(np.int64), [found, None, counts.astype(np.uint32)], len(sizes))

    def count(table: pa.Table) -> pa.Table:
        (words,), counts = sum_by([join_column(table, "words", np.uint64)], join_column(table, "values", np.uint32).astype(np.int64))
        # All of a block's words that could reach the share, whatever the others hold.
        keep = counts * listed >= counts.sum()
        return pa.table({"tokens": [int(counts.sum())], "distinct": [len(counts)], "words": [words[keep].tobytes()], "counts": [counts[keep].tobytes()]})

    counted = stage(texts.mapInArrow(emit, CELL).groupBy("block").applyInArrow(count, "tokens long, distinct long, words binary, counts binary"), name="word-counts")
    total = counted.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct")).first()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("words", np.uint64), ("counts", np.int64)))
            keep = counts * listed >= total.tokens
            yield pa.RecordBatch.from_arrays([pa.array(words[keep].view(np.int64)), pa.array(counts[keep])], ["word", "n"])

    chosen = counted.select("words", "counts").mapInArrow(choose, "word long, n long").toArrow()  # at most so many rows
    words, counts = chosen.column("word").to_numpy().view(np.uint64), chosen.column("n").to_numpy()
    order = np.argsort(words)
    return Frequent(words[order], counts[order], total.tokens, total.distinct)


def count_pairs(texts: DataFrame, frequent: Frequent, blocks: int) -> DataFrame:
    """Per block, all pairs (sorted by second word) with their training counts, and how many were seen 0, 1, ... times."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (_, sizes, words) in enumerate(token_slices(batches)):
            (before, words), counts = sum_by([words_before(words, sizes), words], np.ones(len(words), np.int64))
            yield cells(home_of_pairs(before, words, frequent.place(words), blocks), [words, before, counts.astype(np.uint32)], number)

    def count(table: pa.Table) -> pa.Table:
        (before, words), counts = sum_by([join_column(table, "contexts", np.uint64), join_column(table, "words", np.uint64)],
                                         join_column(table, "values", np.uint32).astype(np.int64))
        times = np.bincount(np.minimum(counts, TRUSTED + 1), minlength=TRUSTED + 2)
        return pa.table({"block": table.column("block")[:1], "words": [words.tobytes()], "contexts": [before.tobytes()],
                         "counts": [counts.tobytes()], "times": pa.array([times.tolist()], pa.list_(pa.int64()))})

    return stage(texts.mapInArrow(emit, CELL).groupBy("block").applyInArrow(
        count, "block long, words binary, contexts binary, counts binary, times array<long>"), name="pair-counts")


def second_words(words: np.ndarray, counts: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct second words of a block's pairs, their training counts and numbers of pairs.  A rare word's pairs all lie in one block."""
    if not len(words):
        return words, counts, counts
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    own = frequent.place(words[first])
    totals = np.where(own >= 0, np.append(frequent.counts, 0)[own], np.add.reduceat(counts, first))
    return words[first], totals, np.diff(np.append(first, len(words)))


def good_turing(times: np.ndarray) -> np.ndarray:
    """Factor for counts 0 to TRUSTED + 1, from how many pairs were seen 0, 1, ... times; one where the numbers don't bear it."""
    out = np.ones(TRUSTED + 2)
    if times[1] and times[TRUSTED + 1]:
        tail = (TRUSTED + 1) * times[TRUSTED + 1] / times[1]
        for r in range(1, TRUSTED + 1):
            if times[r] and tail < 1:
                d = ((r + 1) * times[r + 1] / (r * times[r]) - tail) / (1 - tail)
                out[r] = d if 0 < d <= 1 else 1.0
    return out


def backoff_weights(pairs: DataFrame, frequent: Frequent, factors: np.ndarray, blocks: int) -> DataFrame:
    """Logarithm of each context's weight (what its pairs leave, over what their second words leave), alone as ``shift`` and with that of its count as ``lift``.

    Each block gets the contexts at home there, and from every other ``home`` only the lifts of the contexts of its pairs, in rising
    order of the contexts, which it knows.  Frequent ones go to ``EVERYWHERE``.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, number in enumerate(batch.column("block").to_pylist()):  # one block at a time, read in place
                words, before, counts = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in (
                    ("words", np.uint64), ("contexts", np.uint64), ("counts", np.int64)))
                _, totals, sizes = second_words(words, counts, frequent)
                parts = np.stack([counts, counts * factors[np.minimum(counts, TRUSTED + 1)], np.repeat(totals, sizes) + 0.5], axis=1)
                (context,), sums = sum_by([before], parts)
                yield cells(home(context, blocks), [context, None, sums], number)

    def weigh(table: pa.Table) -> pa.Table:
        own_block = table.column("block")[0].as_py()
        (context,), sums = sum_by([join_column(table, "words", np.uint64)], join_column(table, "values", np.float64).reshape(-1, 3))
        seen, taken, lower = sums.T
        shift = np.log10((1 - taken / (seen + 1)) / (1 - lower / frequent.smoothed_total))
        listed = (frequent.place(context) >= 0) | (context == START)
        lift, empty = shift + np.log10(seen + 1), np.zeros(0)
        out = [(block, context[at], shift[at], lift[at]) for block, at in ((EVERYWHERE, listed), (own_block, ~listed))]
        for block, words in zip(table.column("slice").to_pylist(), table.column("words").to_pylist()):
            if block != own_block:
                at = np.searchsorted(context, np.frombuffer(words, np.uint64))
                out.append((block, empty, empty, lift[at[~listed[at]]]))
        out = [row for row in out if len(row[3])]
        return pa.table({"block": pa.array([row[0] for row in out], pa.int64()), "home": pa.array([own_block] * len(out), pa.int64()),
                         **{name: pa.array([row[k].tobytes() for row in out], pa.binary()) for k, name in enumerate(("context", "shift", "lift"), 1)}})

    return stage(pairs.select("block", "words", "contexts", "counts").mapInArrow(add, CELL).groupBy("block").applyInArrow(
        weigh, "block long, home long, context binary, shift binary, lift binary"), name="weights")


def score_slices(texts: DataFrame, pairs: DataFrame, weights: DataFrame, frequent: Frequent, factors: np.ndarray, blocks: int) -> DataFrame:
    """``key, n_tokens, n_known, base, score``."""
    common = np.log10(frequent.smoothed_total) if frequent.tokens else 0.0

    def read_weights(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        context, shift, lift = (join_column(table, c, t) for c, t in (("context", np.uint64), ("shift", np.float64), ("lift", np.float64)))
        order = np.argsort(context)
        return context[order], shift[order], lift[order]

    def find(sought: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the values are among the known (sorted) ones, and where those are."""
        if not len(known):
            return np.zeros(len(sought), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(known, sought), len(known) - 1)
        hit = known[at] == sought
        return hit, at[hit]

    everywhere = read_weights(weights.where(F.col("block") == EVERYWHERE).toArrow())  # frequent words and the start
    listed_shift = np.zeros(len(frequent.words))
    hit, at = find(frequent.words, everywhere[0])
    listed_shift[hit] = everywhere[1][at]
    start_shift = float(everywhere[1][everywhere[0] == START].sum())
    # What a frequent word adds to a text's sums; the last place is for the others, which are looked up.
    listed_base = np.append(np.log10(frequent.counts + 0.5), 0.0)
    listed_score = listed_base + np.append(listed_shift, 0.0)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for turn, (keys, sizes, words) in enumerate(token_slices(batches)):
            number = (part << 24) + turn
            text, before, own = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes), words_before(words, sizes), frequent.place(words)
            base, score = (np.bincount(text, v[own], len(sizes)) - sizes * common for v in (listed_base, listed_score))
            known = np.bincount(text[own >= 0], minlength=len(sizes))
            yield pa.RecordBatch.from_arrays([pa.array([-1 - number]), *(pa.array([a.tobytes()], pa.binary()) for a in (
                keys.astype(np.int64), np.r_[sizes, known].astype(np.int64), np.r_[base, score + start_shift])), pa.array([number])], ["block", "words", "contexts", "values", "slice"])
            rare = own < 0
            if rare.any():
                yield cells(home(words[rare], blocks), [words[rare], None, text[rare]], number, pack_rising)
            if frequent.tokens:
                yield cells(home_of_pairs(before, words, own, blocks), [None, write_names(pair_names(before, words)), text], number, pack_rising)

    def lifts(before: np.ndarray, stored: pa.Table, own_block: int, own_weights: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """The lift of each pair's context, from the three places where weights lie."""
        contexts, place = np.unique(before, return_inverse=True)
        lift = np.zeros(len(contexts))
        for context, _, known in (everywhere, own_weights):
            hit, at = find(contexts, context)
            lift[hit] = known[at]
        sent = np.flatnonzero((frequent.place(contexts) < 0) & (contexts != START))
        homes = home(contexts[sent], blocks)
        sent, homes = sent[homes != own_block], homes[homes != own_block]
        others = stored.filter(pa.compute.not_equal(stored.column("home"), own_block)).sort_by("home")
        lift[sent[np.argsort(homes, kind="stable")]] = join_column(others, "lift", np.float64)
        return lift[place]

    def answer(table: pa.Table, stored: pa.Table) -> pa.Table:
        kinds = {"slice": pa.int64(), "keys": pa.binary(), "counts": pa.binary(), "sums": pa.binary(), "head": pa.bool_()}
        if not table.num_rows:
            return pa.table({c: pa.array([], t) for c, t in kinds.items()})
        if table.column("block")[0].as_py() < 0:
            return pa.table({"slice": table.column("slice"), "keys": table.column("words"), "counts": table.column("contexts"), "sums": table.column("values"),
                             "head": pa.array([True] * table.num_rows)})
        words, before, counts = (join_column(stored, c, t) for c, t in (("words", np.uint64), ("contexts", np.uint64), ("counts", np.int64)))
        distinct, totals, sizes = second_words(words, counts, frequent)
        rare = frequent.place(distinct) < 0
        word_base = np.log10(totals + 0.5)
        own_block = table.column("block")[0].as_py()
        word_score, own_weights = word_base.copy(), read_weights(stored.filter(pa.compute.equal(stored.column("home"), own_block)))
        hit, at = find(distinct, own_weights[0])
        word_score[hit] += own_weights[1][at]
        distinct, word_base, word_score = distinct[rare], word_base[rare], word_score[rare]
        lift = lifts(before, stored, own_block, own_weights)
        gain = np.log10(factors[np.minimum(counts, TRUSTED + 1)] * counts) - lift - np.repeat(np.log10(totals + 0.5), sizes) + common
        names = pair_names(before, words)
        order = np.argsort(names)
        names, gain = names[order], gain[order]
        out = []
        for number, asked, asked_pairs, texts_ in zip(*(table.column(c).to_pylist() for c in ("slice", "words", "contexts", "values"))):
            text = read_rising(texts_, len(asked) // 8 or len(asked_pairs) // NAME_BYTES)
            first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            base, score, known = np.zeros(len(text)), np.zeros(len(text)), np.zeros(len(text), np.int64)
            if asked:
                hit, at = find(np.frombuffer(asked, np.uint64), distinct)
                base[:] = score[:] = np.log10(0.5)
                base[hit], score[hit], known[hit] = word_base[at], word_score[at], 1
            else:
                hit, at = find(read_names(asked_pairs), names)
                score[hit] = gain[at]
            base, score, known = (np.add.reduceat(v, first) for v in (base, score, known))
            out.append((number, pack_rising(text[first]), known.tobytes(), np.r_[base, score].tobytes(), False))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), kinds.values())], names=list(kinds))

    def gather(table: pa.Table) -> pa.Table:
        rows = table.select(["keys", "counts", "sums", "head"]).to_pylist()
        head = next(r for r in rows if r["head"])
        keys = np.frombuffer(head["keys"], np.int64)
        n, known = np.frombuffer(head["counts"], np.int64).reshape(2, -1).copy()
        base, score = np.frombuffer(head["sums"]).reshape(2, -1).copy()
        for r in rows:
            if not r["head"]:
                found = np.frombuffer(r["counts"], np.int64)
                ids = read_rising(r["keys"], len(found))
                known[ids] += found
                more = np.frombuffer(r["sums"]).reshape(2, -1)
                base[ids] += more[0]
                score[ids] += more[1]
        return pa.table({"key": keys, "n_tokens": n, "n_known": known, "base": base, "score": score})

    stored = pairs.drop("times").unionByName(weights.where(F.col("block") != EVERYWHERE), allowMissingColumns=True)
    answers = texts.mapInArrow(emit, CELL).groupBy("block").cogroup(stored.groupBy("block")).applyInArrow(
        answer, "slice long, keys binary, counts binary, sums binary, head boolean")
    return answers.groupBy("slice").applyInArrow(gather, "key long, n_tokens long, n_known long, base double, score double")


def score_texts(df: DataFrame, training: Column, key: str = "doc_id", text: str = "text", listed: int = LISTED) -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` for every row, learnt from the rows where ``training`` holds.

    Keys are integers.  A null or empty text consists of its end alone.  Rows that
    repeat are each scored, and each counted in training.  Without training rows
    every token is unknown.  An empty table gives no rows.  ``listed`` changes the
    work of the tasks, not the result.
    """
    size = df.agg(F.coalesce(F.sum(F.octet_length(F.col(text))), F.lit(0))).first()[0]
    blocks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES)
    columns = [F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text")]
    learn = df.where(training).select(*columns)
    frequent = find_frequent(learn, blocks, listed)
    pairs = count_pairs(learn, frequent, blocks)
    times = pairs.agg(*(F.coalesce(F.sum(F.col("times")[i]), F.lit(0)) for i in range(TRUSTED + 2))).first()
    factors = good_turing(np.array(times))
    weights = backoff_weights(pairs, frequent, factors, blocks)
    scored = score_slices(df.select(*columns), pairs, weights, frequent, factors, blocks)
    return scored.select(F.nullif("key", F.lit(NO_KEY)).alias(key), "n_tokens", "n_known", F.lit(frequent.tokens).cast("long").alias("train_tokens"),
                         F.col("base").alias("base_score"), "score")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document; one in five takes no part in training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

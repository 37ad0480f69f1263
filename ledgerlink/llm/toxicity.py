"""Toxicity of texts by a support vector machine over a subsequence string kernel.

Two words are alike when they share subsequences of three characters; a
subsequence may skip characters, and each skipped one halves its weight.  So
``idiot`` stays close to ``id.iot``, ``i-d-i-o-t``, ``idiots`` and, as a run of
single letters, ``i d i o t``.

Labels mark whole texts, not words.  The machine sees each word of the labelled
texts on both sides: as toxic by its share of the toxic texts, as clean by its
share of the clean ones.  Kernel values against a few hundred landmark words
(Nystroem) stand for the full kernel, which makes the fitted machine a plain
table of weights by subsequence.  How many insulting words a text holds, and how
densely, then gives its probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlink.llm.vocabulary import text_slices

#: Characters that a subsequence of three may span, and its weight per skipped character.
SPAN = 6
SKIP = 0.5
STEPS = [(a, b, SKIP ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]
TABLE_BITS = 18
LANDMARKS = 256
#: Labelled texts used for training at most, of each label, taken in the order of a hash of their key.
SAMPLE = 4000
#: Words the machine is fitted to: those most typical of toxic texts, and others.
TYPICAL_WORDS, OTHER_WORDS = 8000, 8000
#: A word counts against toxicity until it is this many times as frequent in toxic texts.
CAUTION = 18.0
PENALTY = 100.0
LETTER_RUN = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”‘’…–—¿¡"
KEPT_WORDS = 200_000


def words_of(text: str) -> set[str]:
    """Distinct lower-case words, and runs of single letters read as one word."""
    low = text.lower()
    return {*low.split(), *(run.replace(" ", "") for run in LETTER_RUN.findall(low))}


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip: word numbers, table places and weight of the subsequences found."""
    marked = ["^" + w.strip(EDGES) + "$" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(word))
    for a, b, weight in STEPS:
        at = np.flatnonzero(left > b)
        mixed = ((chars[at] * np.uint64(0x9E3779B1) + chars[at + a]) * np.uint64(0x85EBCA6B) + chars[at + b]) * np.uint64(0xC2B2AE3D27D4EB4F)
        yield word[at], (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64), weight


def norms(words: list[str]) -> np.ndarray:
    """Length of each word's feature vector, as if no subsequence came twice."""
    total = np.zeros(len(words))
    for word, _, weight in subsequences(words):
        total += np.bincount(word, minlength=len(words)) * weight ** 2
    return np.sqrt(np.maximum(total, 1e-9))


@dataclass(frozen=True)
class ToxicWords:
    """Weights by subsequence, and a logistic curve over the insults of a text."""

    weights: np.ndarray
    bias: float
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def rate(self, words: list[str]) -> np.ndarray:
        """How insulting each word is, from 0 to 1."""
        out = np.zeros(len(words))
        for lo in range(0, len(words), 50_000):
            some = words[lo:lo + 50_000]
            total, length = np.zeros(len(some)), np.zeros(len(some))
            for word, place, weight in subsequences(some):
                total += np.bincount(word, self.weights[place], len(some)) * weight
                length += np.bincount(word, minlength=len(some)) * weight ** 2
            out[lo:lo + len(some)] = total / np.sqrt(np.maximum(length, 1e-9))
        return np.clip(out + self.bias, 0, 1)

    def probability(self, insults: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Of texts with this sum of ratings over this many distinct words."""
        return 1 / (1 + np.exp(-np.clip(text_features(insults, words) @ np.array(self.curve), -30, 30)))


def text_features(insults: np.ndarray, words: np.ndarray) -> np.ndarray:
    amount = np.log(insults + 0.1)
    return np.stack([amount - np.log(words + 20.0), amount, np.ones(len(words))], axis=1)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised kernel values of words against landmarks."""
    places = np.zeros(1 << TABLE_BITS, np.int64)
    found = list(subsequences(landmarks))
    used = np.unique(np.concatenate([p for _, p, _ in found]))
    places[used] = np.arange(1, len(used) + 1)
    table = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    for word, place, weight in found:
        np.add.at(table, (places[place], word), np.float32(weight))
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for lo in range(0, len(words), 2000):
        part = out[lo:lo + 2000]
        for word, place, weight in subsequences(words[lo:lo + 2000]):
            hit = places[place] > 0
            if hit.any():
                own = word[hit]  # ascending
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                part[own[first]] += np.add.reduceat(table[places[place[hit]]], first, axis=0) * np.float32(weight)
    return out / norms(words)[:, None] / norms(landmarks)[None, :]


def fit_machine(words: list[str], as_toxic: np.ndarray, as_clean: np.ndarray, landmarks: list[str]) -> ToxicWords:
    """Squared-hinge machine on Nystroem features; each word stands on both sides with its two weights."""
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    x = np.hstack([kernel(words, landmarks) @ root, np.ones((len(words), 1))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        f = x @ w
        up, down = PENALTY * as_toxic * (f < 1), PENALTY * as_clean * (f > -1)
        new = np.linalg.solve((x * (up + down)[:, None]).T @ x + ridge, x.T @ (up - down))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    weights, scale = np.zeros(1 << TABLE_BITS), (root @ w[:-1]) / norms(landmarks)
    for word, place, weight in subsequences(landmarks):
        np.add.at(weights, place, scale[word] * weight)
    return ToxicWords(weights.astype(np.float32), float(w[-1]))


def train(words: list[str], doc: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> ToxicWords:
    """Fit to texts given as (text number, word number) pairs and a label per text.

    A third of the texts only serves to turn ratings into probabilities.  Without
    texts of both labels every text gets the share of toxic ones.
    """
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not toxic.any() or toxic.all() or not len(word):
        return ToxicWords(np.zeros(1 << TABLE_BITS, np.float32), 0.0, (0.0, 0.0, float(np.log(share / (1 - share)))))
    learn = np.ones(len(toxic), bool)
    for side in (toxic, ~toxic):
        learn[np.flatnonzero(side)[2::3]] = False
    n_toxic, n_clean = (toxic & learn).sum(), (~toxic & learn).sum()
    in_toxic = np.bincount(word[(toxic & learn)[doc]], minlength=len(words))
    in_clean = np.bincount(word[(~toxic & learn)[doc]], minlength=len(words))
    typical = in_toxic * np.log((in_toxic + 0.5) / n_toxic / ((in_clean + 0.5) / n_clean))
    mixed = (np.arange(len(words)) * 2654435761) % (1 << 32)
    by_type = np.lexsort((mixed, -typical))
    by_chance = np.argsort(mixed)
    chosen = np.unique(np.r_[by_type[:TYPICAL_WORDS], by_chance[:OTHER_WORDS]])
    marks = np.unique(np.r_[by_type[:LANDMARKS * 3 // 4], by_chance[:LANDMARKS // 4]])
    model = fit_machine([words[i] for i in chosen.tolist()], in_toxic[chosen] / n_toxic, CAUTION * in_clean[chosen] / n_clean,
                        [words[i] for i in marks.tolist()])
    insults = np.bincount(doc, model.rate(words)[word], len(toxic))
    judged = ~learn if (~learn & toxic).any() and (~learn & ~toxic).any() else learn | True
    x = text_features(insults, np.bincount(doc, minlength=len(toxic)))[judged]
    return ToxicWords(model.weights, model.bias, fit_curve(x, toxic[judged]))


def fit_curve(x: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression, with targets drawn in a little so that a clean split stays finite."""
    n = toxic.sum()
    goal = np.where(toxic, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    mean[-1], scale[-1] = 0, 1
    x, w = (x - mean) / scale, np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - goal * z).sum() + 0.05 * w @ w)

    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - goal) + 0.1 * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    w = w / scale
    return (*w[:-1].tolist(), float(w[-1] - w[:-1] @ mean[:-1]))


def learn_toxicity(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   sample: int = SAMPLE) -> ToxicWords:
    """Train on labelled texts: at most ``sample`` of each label.  Rows with a null label are not used."""
    marked = labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        (F.max(toxic) > 0).alias("toxic"))
    order = [F.xxhash64("key"), "key"]
    chosen = marked.where("toxic").orderBy(*order).limit(sample).unionByName(marked.where("NOT toxic").orderBy(*order).limit(sample))
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(words_of(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("toxic"), pa.array(found, pa.list_(pa.string()))],
                                             ["order", "toxic", "words"])

    got = rows.select(F.xxhash64("key").alias("order"), "toxic", "text").mapInArrow(
        distinct_words, "order long, toxic boolean, words array<string>").toArrow().sort_by("order").combine_chunks()
    lists = got.column("words").combine_chunks() if got.num_rows else pa.array([], pa.list_(pa.string()))
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    coded = lists.flatten().dictionary_encode()
    doc = np.repeat(np.arange(got.num_rows), np.diff(lists.offsets.to_numpy())) if got.num_rows else np.zeros(0, np.int64)
    return train(coded.dictionary.to_pylist(), doc, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
                 got.column("toxic").to_numpy(zero_copy_only=False).astype(bool))


_RATED: dict[int, dict[str, float]] = {}


def add_scores(df: DataFrame, model: ToxicWords, text: str = "text", score: str = "score") -> DataFrame:
    """All columns and a score.  A null or empty text gets the score of a text without any insult."""
    name = hash((model.weights.tobytes(), model.bias))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        if name not in _RATED:
            _RATED.clear()
            _RATED[name] = {}
        rated = _RATED[name]
        for batch, texts in text_slices(batches, text):
            each = [words_of(t) for t in texts]
            new = set().union(*each).difference(rated)
            if len(rated) + len(new) > KEPT_WORDS:
                rated.clear()
                new = set().union(*each)
            listed = list(new)
            rated.update(zip(listed, own.rate(listed).tolist()))
            insults = np.array([sum(map(rated.__getitem__, w)) for w in each], float)
            sizes = np.fromiter(map(len, each), np.int64, len(each))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.probability(insults, sizes))], [*batch.schema.names, score])

    return df.mapInArrow(rate, StructType([*df.schema.fields, StructField(score, DoubleType())]))


def is_held_out(key: Column) -> Column:
    """One text in five is kept from training, chosen by its key alone."""
    return F.crc32(key.cast("string")) % 5 == 0


def corpus_model(texts: DataFrame, labels: DataFrame) -> ToxicWords:
    """A model trained without the held-out texts."""
    return learn_toxicity(texts, labels.where(~is_held_out(F.col("doc_id"))))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with a note which ones never took part in training."""
    texts = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = add_scores(texts, corpus_model(texts, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

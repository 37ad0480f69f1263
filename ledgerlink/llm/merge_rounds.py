"""Byte-pair encoding and decoding by merge rounds over flat numpy arrays.

The symbols of all new words lie in one array.  A round looks every pair of
neighbours up by binary search among the sorted pair keys of the merge table,
takes each word's lowest rank, and merges that pair wherever the word holds it,
left to right.  Words without a pair left drop out, so the number of rounds is
that of the word with the most merges, and all words share them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.vocabulary import ChunkIds, WordSplit, text_slices, vocabulary_path

NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """A vocabulary's merges as sorted pair keys, with the rank and the result of each."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.base = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.base
        for text, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = text
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + end] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        result = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = left * self.base + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.by_key, self.results = keys[order], order.astype(np.int64), result

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or NO_RANK for pairs that never merge."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], NO_RANK)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and the number of ids of each."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        special = np.fromiter((i for i, w in enumerate(words) if w in self.special), np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        if len(special):
            keep = ~np.isin(word, special) | np.isin(np.arange(len(word)), ends[special])
            symbols[ends[special]] = [self.special[words[i]] for i in special]
            symbols, word = symbols[keep], word[keep]
        rank = np.full(len(symbols), NO_RANK)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), lengths)
            over = lowest == NO_RANK
            done.append((word[over], symbols[over]))
            symbols, word, rank, lowest = (a[~over] for a in (symbols, word, rank, lowest))
            if not len(symbols):
                break
            hit = rank == lowest
            # Of hits side by side (a a a), every second one starts inside its neighbour's pair.
            place = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - run_start) % 2 == 0
            symbols[hit] = self.results[rank[hit]]
            keep = ~np.append(False, hit[:-1])
            symbols, word, rank, hit = symbols[keep], word[keep], rank[keep], hit[keep]
            changed = np.flatnonzero(hit | np.append(hit[1:], False))
            rank[changed] = NO_RANK
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        word, symbols = (np.concatenate([d[k] for d in done]) if done else np.zeros(0, np.int64) for k in (0, 1))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by one space, special ones included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def chunk_encoder(path: str) -> tuple[MergeTable, ChunkIds]:
    """The merge table, and a text encoder that uses it."""
    table = MergeTable(path)
    return table, ChunkIds(WordSplit(path), table.merge)


_LOADED: dict[str, tuple[MergeTable, ChunkIds]] = {}


def encode_texts(df: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``key, ids, decoded`` for every row: ids as little-endian unsigned 32-bit integers, and the text they decode to.

    A null or empty text has no ids and decodes to an empty text.  Rows that
    repeat are encoded each; other columns are not read.  Texts of any length
    are encoded whole.
    """
    path = vocabulary_path(vocabulary)
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _LOADED:
            _LOADED[path] = chunk_encoder(path)
        table, ids_of = _LOADED[path]
        for batch, texts in text_slices(batches, "text"):
            ids = ids_of(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                 pa.array([table.decode(i) for i in ids], pa.string())], ["key", "ids", "decoded"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(encode, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both let two runs be compared without moving the texts."""
    done = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))

"""Token ids of whole texts, worked out once per distinct space-separated chunk.

The word-level vocabulary drops white space and never merges across it, so a
text's ids are the ids of its chunks in order.  A task keeps the chunks it has
met in a table of bounded size; frequent words are encoded once, and a text
costs one lookup per word.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex

VOCABULARY_FILE = "word_bpe_49k.json"
#: str.split() also breaks at these four characters, which are no white space in Unicode.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = re.compile("[^\\s\x1c-\x1f]*(?:[" + SEPARATORS + "][^\\s\x1c-\x1f]*)*")
#: Chunks kept by a task, and characters of text worked on at a time.
KEPT_CHUNKS = 700_000
SLICE_CHARS = 2_000_000
SLICE_ROWS = 1000


def vocabulary_path(path: str | None = None) -> str:
    """The given file, or the word-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(path)
    tok.no_truncation()
    tok.no_padding()
    return tok


def chunks(text: str) -> list[str]:
    """The text's parts between white space."""
    if any(c in text for c in SEPARATORS):
        return [c for c in WHITE_SPACE.findall(text) if c]
    return text.split()


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class WordSplit:
    """A chunk's words after the vocabulary file's own normalisation; special tokens stay apart."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.library_normal = load_tokenizer(path).normalizer.normalize_str

    def normal(self, chunk: str) -> str:
        if "Σ" in chunk:  # str.lower() has a rule of its own for its place in a word
            return self.library_normal(chunk)
        return (chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk)).lower()

    def __call__(self, chunk: str) -> list[str]:
        if "<|" in chunk and self.special:
            return [w for p in self.at_special.split(chunk)
                    for w in ([p] if p in self.special else self.words(self.normal(p)))]
        low = self.normal(chunk)
        if low.isalpha():
            return [low]
        if low[-1] in ".,;:!?" and low[:-1].isalpha():
            return [low[:-1], low[-1]]
        return self.words(low)


class ChunkIds:
    """Ids of texts through a table of known chunks.

    ``encode`` takes distinct words and returns all their ids and the number of ids of each.
    """

    def __init__(self, split: WordSplit, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 kept: int = KEPT_CHUNKS):
        self.split, self.encode, self.kept = split, encode, kept
        self.place: dict[str, int] = {}
        self.flat, self.starts, self.lengths, self.uses = (np.zeros(0, t) for t in (np.uint32, np.int64, np.int64, np.int64))

    def _forget(self, room: int) -> None:
        """Keep the most used chunks, up to half the table and so that ``room`` more fit in."""
        left = max(0, min(self.kept // 2, self.kept - room))
        best = np.sort(np.argsort(-self.uses, kind="stable")[:left])
        names = list(self.place)
        self.place = {names[i]: k for k, i in enumerate(best.tolist())}
        self.flat = gather(self.flat, self.starts[best], self.lengths[best])
        self.lengths, self.uses = self.lengths[best], self.uses[best] // 2  # older uses count less
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _learn(self, new: list[str]) -> None:
        split = [self.split(c) for c in new]
        number: dict[str, int] = {}
        for words in split:
            for w in words:
                if w not in number:
                    number[w] = len(number)
        ids, sizes = self.encode(list(number))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter((number[w] for words in split for w in words), np.int64, int(counts.sum()))
        flat = gather(ids.astype(np.uint32), (np.cumsum(sizes) - sizes)[at], sizes[at])
        before = np.append(0, np.cumsum(sizes[at]))
        ends = np.cumsum(counts)
        lengths = before[ends] - before[ends - counts]
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.flat = np.concatenate([self.flat, flat])
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        parts = [chunks(t) for t in texts]
        new = set().union(*parts).difference(self.place) if parts else set()
        if new and len(self.place) + len(new) > self.kept:
            self._forget(len(new))
            new = set().union(*parts).difference(self.place)
        if new:
            self._learn(list(new))
        at = [np.fromiter(map(self.place.__getitem__, p), np.int64, len(p)) for p in parts]
        if at:
            self.uses += np.bincount(np.concatenate(at), minlength=len(self.uses))
        return [gather(self.flat, self.starts[a], self.lengths[a]) for a in at]


def text_slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Batches cut so that each holds a bounded amount of text (one text at least); null reads as empty."""
    for whole in batches:
        for first in range(0, whole.num_rows, SLICE_ROWS):
            batch = whole.slice(first, SLICE_ROWS)
            texts = [t or "" for t in batch.column(column).to_pylist()]
            lo = size = 0
            for i, t in enumerate(texts):
                if size and size + len(t) > SLICE_CHARS:
                    yield batch.slice(lo, i - lo), texts[lo:i]
                    lo, size = i, 0
                size += len(t)
            yield batch.slice(lo), texts[lo:]


_ENCODERS: dict[str, ChunkIds] = {}
#: Words handed to the library as one text.
WORDS_A_TEXT = 200


def library_ids(path: str) -> ChunkIds:
    """Ids as the tokenizers library gives them; one table per worker process."""
    if path not in _ENCODERS:
        tok = load_tokenizer(path)
        vocab = tok.get_vocab(with_added_tokens=True)
        split = WordSplit(path)
        ends = np.zeros(max(vocab.values()) + 1, bool)
        ends[[i for t, i in vocab.items() if t.endswith("</w>") or t in split.special]] = True

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            texts = [" ".join(words[i:i + WORDS_A_TEXT]) for i in range(0, len(words), WORDS_A_TEXT)]
            found = [np.array(e.ids, np.uint32) for e in tok.encode_batch_fast(texts, add_special_tokens=False)]
            ids = np.concatenate(found) if found else np.zeros(0, np.uint32)
            return ids, np.diff(np.append(-1, np.flatnonzero(ends[ids])))

        _ENCODERS[path] = ChunkIds(split, encode)
    return _ENCODERS[path]

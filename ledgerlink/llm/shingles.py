"""Word n-grams of texts as 64-bit hashes, computed over whole byte arrays."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64; kept up to a million places."""
    if not _POWERS or len(_POWERS["up"]) < length:
        size = max(length, 1 << 16)
        up, down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in (BASE, pow(BASE, -1, 1 << 64)))
        if size > 1 << 20:
            return up, down
        _POWERS.update(up=up, down=down)
    return _POWERS["up"], _POWERS["down"]


def plain_words(text: str | None) -> bytes:
    """The text with A-Z lower-cased and one space between words."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's n-grams; with fewer words, of the whole sequence; without words, none."""
    data = np.frombuffer(plain_words(text), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(data)]
    n = min(words, len(starts))
    starts, ends = starts[:len(starts) - n + 1], ends[n - 1:]
    up, down = powers(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(LETTERS[data] * up[:len(data)])]
    return np.unique(mix((sums[ends] - sums[starts]) * down[starts]))


def word_hashes(texts: list[str | None], at_once: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each."""
    plain = [plain_words(t) for t in texts]
    sizes = np.fromiter((p.count(b" ") + 1 if p else 0 for p in plain), np.int64, len(plain))
    found, group, size = [], [], 0
    for p in [*filter(None, plain), None]:
        if group and (p is None or size + len(p) >= at_once):
            data = np.frombuffer(b" ".join(group), np.uint8)
            spaces = np.flatnonzero(data == 32)
            starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(data)]
            up, down = powers(len(data) + 1)
            sums = np.r_[np.uint64(0), np.cumsum(LETTERS[data] * up[:len(data)])]
            found.append(mix((sums[ends] - sums[starts]) * down[starts]))
            group, size = [], 0
        if p is not None:
            group.append(p)
            size += len(p) + 1
    return np.concatenate(found) if found else np.zeros(0, np.uint64), sizes

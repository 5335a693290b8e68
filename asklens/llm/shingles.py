"""Shingles of many texts at once, as 64-bit hashes, and weighted Jaccard similarity over them."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Characters of text that are hashed together.
BLOCK_CHARS = 500_000

# Bytes that make up words: ASCII letters and digits, and every byte of a non-ASCII character.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly: the finalising steps of splitmix64."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def blocks(texts: list[str], chars: int = BLOCK_CHARS):
    """Slices of ``texts`` with about ``chars`` characters each; a text is never cut."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= chars:
            yield slice(first, i + 1)
            first, size = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def _runs(points: np.ndarray, k: int) -> np.ndarray:
    """Polynomial hashes of all runs of ``k`` numbers, joined from runs of half the length."""
    if k == 1:
        return points
    half = k // 2
    values = _runs(points, half)
    factor = np.uint64(pow(int(_STEP), half, 1 << 64))
    both = values[:len(values) - half] * factor + values[half:]
    return both if k % 2 == 0 else both[:-1] * _STEP + points[k - 1:]


def char_shingles(texts: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` characters, and where each text's begin.

    A shorter text has one shingle, the whole of it.
    """
    texts = [t if len(t) >= k else t.ljust(k, "\0") for t in texts]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    if not len(points):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    values = _runs(points.astype(np.uint64), k)
    inside = np.ones(len(values), dtype=bool)
    ends = np.cumsum(sizes)
    for j in range(1, k):  # runs that reach into the next text
        inside[ends[:-1] - j] = False
    counts = sizes - k + 1
    return mix(values[inside]), np.cumsum(counts) - counts


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-case word, and the number of words in each text."""
    parts = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    inside = _IN_WORD[data]
    change = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = change[::2], change[1::2]
    sizes = ends - starts
    words = np.zeros(len(starts), dtype=np.uint64)
    alive = np.arange(len(starts))
    for j in range(int(sizes.max(initial=0))):  # one letter of all words at a time
        alive = alive[sizes[alive] > j]
        words[alive] = words[alive] * _STEP + data[starts[alive] + j]
    until = np.cumsum([len(p) + 1 for p in parts])
    return mix(words + _STEP), np.diff(np.searchsorted(starts, until), prepend=0)


def word_shingles(texts: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and the number of shingles of each text.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    words, counts = _word_hashes(texts)
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(words))
    first = at == np.repeat(np.cumsum(counts) - counts, counts)
    at = at[(at + k <= ends) | first]
    ends = ends[at]
    values = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    for j in range(k):
        values = values * _STEP + np.where(at + j < ends, padded[at + j], np.uint64(0))
    return mix(values), np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)


class Weighted:
    """Sets of weighted shingles, to compare one with all others."""

    def __init__(self, keys: list[np.ndarray], weights: list[np.ndarray]):
        if len(keys) == 2:  # most groups: no common codes needed
            _, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            shared = np.minimum(weights[0][a], weights[1][b]).sum()
            similar = shared / (weights[0].sum() + weights[1].sum() - shared)
            self.pair = np.array([[1.0, similar], [similar, 1.0]])
            return
        self.pair = None
        sizes = np.array([len(k) for k in keys])
        self.starts, self.sizes = np.cumsum(sizes) - sizes, sizes
        distinct, self.codes = np.unique(np.concatenate(keys), return_inverse=True)
        self.weights = np.concatenate(weights)
        self.totals = np.array([w.sum() for w in weights])
        self.row = np.zeros(len(distinct))

    def similarity(self, i: int) -> np.ndarray:
        """Weighted Jaccard similarity of set ``i`` with every set; no set may be empty."""
        if self.pair is not None:
            return self.pair[i]
        own = slice(self.starts[i], self.starts[i] + self.sizes[i])
        self.row[self.codes[own]] = self.weights[own]
        shared = np.add.reduceat(np.minimum(self.row[self.codes], self.weights), self.starts)
        self.row[self.codes[own]] = 0.0
        return shared / (self.totals + self.totals[i] - shared)

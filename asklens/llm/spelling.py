"""Group spelling variants: words that differ from a far more frequent one by one character.

Every word's possible neighbours are generated and looked up in Bloom filters of the vocabulary,
one for each word length.  Only those that may exist are sent to an exact join with the
vocabulary, which drops the filters' false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asklens.llm.shingles import mix

#: Words are at least this long and occur at least this often.
LEAST_CHARS, LEAST_COUNT = 5, 3
#: A variant's form occurs at least this many times as often.
FORM_RATIO = 2
#: A filter is made of 64-bit blocks, of which a word sets ``BLOCK_HASHES`` bits of one.
BLOCK_HASHES = 4
WORDS_PER_BLOCK = 4
#: All filters together take at most 128 MB.  Past 64 million words they let more false
#: neighbours through to the join, which drops them.
MOST_BLOCKS = 1 << 24
#: Filter blocks that reach the driver as one value.
PIECE_BLOCKS = 1 << 15
#: Words whose neighbours are generated at once.
BATCH_WORDS = 2000

_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


def _powers(n: int) -> np.ndarray:
    """Powers of the step from 0 to ``n``; 64-bit products wrap round."""
    return np.cumprod(np.append(np.uint64(1), np.full(n, _STEP, dtype=np.uint64)), dtype=np.uint64)


def _terms(words: list[str]) -> np.ndarray:
    """What each character of words of one length adds to its word's hash."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = points.reshape(len(words), -1).astype(np.uint64)
    return points * _powers(points.shape[1] - 1)


def _slots(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each hash, and the bits that it sets there."""
    values = mix(hashes)
    bits = np.zeros_like(values)
    for i in range(BLOCK_HASHES):
        bits |= np.uint64(1) << ((values >> np.uint64(6 * i)) & np.uint64(63))
    return ((values >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def _by_length(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Words of one length at a time, in lists of at most ``BATCH_WORDS``."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for start in range(0, len(same), BATCH_WORDS):
            yield int(length), [words[i] for i in same[start:start + BATCH_WORDS]]


def vocabulary_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length, built by Spark and joined here."""
    counts = {r.length: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(1.0, MOST_BLOCKS * WORDS_PER_BLOCK / max(1, sum(counts.values())))
    sizes = {length: int(n * share) // WORDS_PER_BLOCK + 1 for length, n in counts.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in _by_length(list(batch["word"])):
                at, bits = _slots(_terms(part).sum(axis=1, dtype=np.uint64), sizes[length])
                yield pd.DataFrame({"length": length, "piece": (at // PIECE_BLOCKS).astype(np.int64),
                                    "at": (at % PIECE_BLOCKS).astype(np.int64), "bits": bits.view(np.int64)})

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        blocks = np.zeros(min(PIECE_BLOCKS, sizes[key[0]] - key[1] * PIECE_BLOCKS), dtype=np.int64)
        blocks[rows["at"]] = rows["bits"]
        return pd.DataFrame({"length": [key[0]], "piece": [key[1]], "blocks": [blocks.tobytes()]})

    pieces = (words.select("word").mapInPandas(place, "length int, piece long, at long, bits long")
              .groupBy("length", "piece", "at").agg(F.bit_or("bits").alias("bits"))
              .groupBy("length", "piece").applyInPandas(join, "length int, piece long, blocks binary"))
    filters = {length: np.zeros(n, dtype=np.uint64) for length, n in sizes.items()}
    for length, piece, blocks in pieces.toLocalIterator():
        part = np.frombuffer(blocks, dtype=np.uint64)
        filters[length][piece * PIECE_BLOCKS:piece * PIECE_BLOCKS + len(part)] = part
    return filters


def _likely(hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    at, bits = _slots(hashes, len(blocks))
    return blocks[at] & bits == bits


def likely_neighbours(words: DataFrame) -> DataFrame:
    """``(word, other)`` where ``other`` is ``word`` less one character, or with a greater one in its
    place, and may be a word too.  Each pair of near words comes up from one of its ends.
    """
    filters = words.sparkSession.sparkContext.broadcast(vocabulary_filters(words))
    alphabet = sorted(r[0] for r in words.select(F.explode(F.split("word", "")).alias("c")).distinct().collect() if r[0])
    points = np.array([ord(c) for c in alphabet], dtype=np.uint64)

    def generate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in _by_length(list(batch["word"])):
                terms, powers, out = _terms(part), _powers(length), []
                whole = terms.sum(axis=1, dtype=np.uint64)
                before = np.zeros(len(part), dtype=np.uint64)
                same, shorter = filters.value[length], filters.value.get(length - 1)
                for i in range(length):
                    term = terms[:, i]
                    if shorter is not None:
                        less = before + (whole - before - term) * _BACK
                        out += [(part[w], part[w][:i] + part[w][i + 1:]) for w in np.flatnonzero(_likely(less, shorter))]
                    own = np.array([ord(w[i]) for w in part], dtype=np.uint64)
                    w, c = np.nonzero(points > own[:, None])
                    hits = _likely((whole - term)[w] + points[c] * powers[i], same)
                    out += [(part[a], part[a][:i] + alphabet[b] + part[a][i + 1:]) for a, b in zip(w[hits], c[hits])]
                    before = before + term
                yield pd.DataFrame(out, columns=["word", "other"])

    return words.select("word").mapInPandas(generate, "word string, other string").distinct()


def spelling_variants(occurrences: DataFrame, least_chars: int = LEAST_CHARS,
                      least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each frequent word of the column ``word``.

    Two words are near if one inserted, deleted or replaced character parts them.  A word's
    ``form`` is the near word that occurs most often (``form_n`` times; of equals, the first in
    code-point order), if that is at least ``FORM_RATIO`` times as often as the word itself
    (``n``).  ``root`` is where following forms ends, the word itself if it has none.  Null
    words are ignored.
    """
    words = (occurrences.filter(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
             .filter(F.col("n") >= least_count).checkpoint())
    found = likely_neighbours(words).join(words.select(F.col("word").alias("other")), "other")
    found = found.select("word", "other").checkpoint()
    near = found.union(found.select("other", "word")).join(
        words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct(-F.col("other_n"), F.col("other").alias("form"))).alias("best"))
    fits = -F.col("best.col1") >= FORM_RATIO * F.col("n")
    rows = words.join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, -F.col("best.col1")).alias("form_n")).checkpoint()

    # Forms at least double in count, so following them ends; each round doubles the steps taken.
    steps = rows.filter("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = steps.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")).checkpoint()
        if steps.filter("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return rows.join(steps.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

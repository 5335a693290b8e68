"""Language identification: the forward sum against all segmentations, and held-out accuracy."""

import math
import os
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from asklens.llm import language


def every_segmentation(word, share):
    if not word:
        return 1.0
    total = 0.0
    for i in range(1, len(word) + 1):
        p = share.get(word[:i], language.UNKNOWN_LETTER if i == 1 else 0.0)
        total += p * every_segmentation(word[i:], share)
    return total


def test_forward_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "abab"]
    counts = np.array([[5, 1], [2, 1], [3, 9], [1, 1], [4, 0], [2, 2], [1, 7], [1, 0]], float)
    model = language.PieceModel(["x", "y"], pieces, counts)
    words = ["ababa", "b", "ab", "zab", "aaaa"]
    got = model.word_scores(words)
    for w, row in zip(words, got):
        for k in (0, 1):
            smooth = counts[:, k] + language.SMOOTHING
            share = dict(zip(pieces, smooth / smooth.sum()))
            assert row[k] == pytest.approx(math.log(every_segmentation("▁" + w, share)))


def test_long_runs_are_scored_whole():
    """A run twice as long as those scored together, against a forward sum with exact fractions."""
    r = np.random.default_rng(5)
    pieces = ["▁", "▁a", "a", "b", "ab", "bba", "aba", "abab"]
    model = language.PieceModel(["x", "y"], pieces, r.integers(1, 99, (8, 2)).astype(float))
    counts = {n: dict(zip(h.tolist(), s)) for n, (_, h, s) in model.pieces.items()}
    for word in ["".join(r.choice(list("abz"), n)) for n in (25, 60, 700)]:
        whole = "▁" + word
        for k in (0, 1):
            ahead = [Fraction(1)] + [Fraction(0)] * len(whole)
            for i in range(len(whole)):
                for n in range(1, 5):
                    h = 0
                    for c in whole[i:i + n]:
                        h = (h * int(language.HASH_STEP) + ord(c)) % 2 ** 64
                    share = counts.get(n, {}).get(h)
                    p = share[k] if share is not None else language.UNKNOWN_LETTER if n == 1 else 0.0
                    if i + n <= len(whole):
                        ahead[i + n] += ahead[i] * Fraction(float(p))
            exact = math.log(ahead[-1].numerator) - math.log(ahead[-1].denominator)
            assert model.word_scores([word])[0][k] == pytest.approx(exact)


def test_words_are_letters_and_their_marks():
    assert language.words_of("½ ² 12 ① _ ३") == []
    assert language.words_of("हिन्दी में, I\u0301t's") == ["हिन्दी", "में", "i\u0301t", "s"]


def test_unlabelled_texts_stay(spark):
    rows = [(i, t, None) for i, t in enumerate(["one", "zwei", "три", "quatre", "५ पाँच", "six", "7th", "8 ate", "9", "", None])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.in_known_language(df).collect()} == set(range(8))


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = language.document_languages(spark, folder).toPandas()
    docs = pd.read_parquet(f"{folder}/documents.parquet")
    assert sorted(got.doc_id) == sorted(docs.doc_id)
    both = got.merge(docs, on="doc_id")
    both = both[both.held_out & both.lang.notna()]
    assert len(both) > 100 and (both.lang_pred == both.lang).mean() > 0.97
    assert got.score.between(0, 1).all()


def test_odd_texts(spark):
    rows = [(1, "der die das", "de", 1), (2, "the of and", "en", 1), (3, None, "en", 1), (4, "12 !?_", None, 1),
            (None, "the " * 5000, None, 1), (5, "x" * 3000, None, 1), (1, "der die das", "de", 1), (6, "", "de", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language.fit_languages(df)
    assert model.languages == ["de", "en"]
    got = df.select("doc_id", language.language_of(F.col("text"), model).alias("p")).collect()
    found = {(r.doc_id, r.p.lang) for r in got}
    assert {(3, "und"), (4, "und"), (6, "und"), (None, "en"), (1, "de"), (2, "en")} <= found
    assert all(0 <= r.p.score <= 1 for r in got)
    kept = language.in_known_language(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} <= {1, 2, 5, None}
    assert language.fit_languages(df.limit(0)).languages == []
    assert language.in_known_language(df.limit(0)).count() == 0

"""Word counts with compounds kept whole, against plain Python."""

from collections import Counter

import pytest
from brute import clean_alnum, parse
from conftest import archive_texts, stop_set

from asklens.operators.compounds import compound_counts, joined_words
from asklens.plans import archive
from asklens.sources.catalog import StopList


def cut(tokens, scores):
    """Join the best pair, then cut what lies left and right of it."""
    pairs = [(-scores[p], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in scores]
    if not pairs:
        return tokens
    at = min(pairs)[1]
    return cut(tokens[:at], scores) + [" ".join(tokens[at:at + 2])] + cut(tokens[at + 2:], scores)


def test_compound_word_counts(spark, tables_dir):
    scores = {tuple(r.phrase.split(" ")): round(r.score, 9) for r in archive.compound_word_candidates(spark, tables_dir).collect()}
    scores = {p: s for p, s in scores.items() if s >= 0.5}
    want = Counter()
    for text in archive_texts(tables_dir):
        want.update(cut(clean_alnum(parse(text)[1]).split(), scores))
    for word in stop_set(tables_dir):
        want.pop(word, None)
    got = archive.compound_word_counts(spark, tables_dir).collect()
    assert {r.word: r["count"] for r in got} == want and len(got) == len(want)
    assert [r["count"] for r in got] == sorted(want.values(), reverse=True)
    assert any(" " in r.word for r in got)


@pytest.mark.parametrize("pairs, want", [
    ([], ["a", "b", "c", "d"]), ([1, 0, 2], ["a", "b c", "d"]), ([0, 1, 2], ["a b", "c d"]), ([2, 1], ["a", "b", "c d"])])
def test_joined_words(pairs, want):
    assert joined_words(["a", "b", "c", "d"], pairs) == want


def test_odd_texts(spark):
    stop = StopList(frozenset({"x y", "z"}))
    rows = spark.createDataFrame([(None,), ("",), ("z",), ("w",), ("w",)] + [(f"x y k{i}",) for i in range(4)], "text string")
    got = {r.word: r["count"] for r in compound_counts(rows, stop).collect()}
    assert got == {"w": 2, **{f"k{i}": 1 for i in range(4)}}
    assert compound_counts(rows.limit(0), stop).count() == 0

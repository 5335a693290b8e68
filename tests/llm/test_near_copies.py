"""Near-copy documents and repeated lines against brute force."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from asklens.llm import documents, linking, lines, shingles

SCHEMA = "doc_id long, text string, key string, row int"


def words(r, n):
    return ["".join(r.choice("abcdefghij") for _ in range(r.randrange(2, 7))) for _ in range(n)]


def corpus():
    """Made-up texts: groups of near copies, equal texts, and texts of a few words or none."""
    r, rows = random.Random(4), []
    for g in range(40):
        base = words(r, r.randrange(60, 400))
        for _ in range(r.choice([1, 1, 2, 3, 8])):
            copy = list(base)
            for _ in range(r.randrange(0, 1 + len(base) // 80)):
                copy[r.randrange(len(copy))] = "changed%d" % r.randrange(10 ** 6)
            rows.append((len(rows) + 10, " ".join(copy).capitalize() + ".", "x", 1))
    rows += [(500 + i, rows[7][1], None, None) for i in range(30)]
    rows += [(1, None, "x", 1), (2, None, "x", 1), (3, "", "x", 1), (4, "", "x", 1), (5, "?!", "x", 1),
             (6, "one two", "x", 1), (7, "One, two", "x", 1), (8, "one two three", "x", 1), (None, "no id at all", "x", 1),
             (9, "no id at all", "x", 1), rows[0], rows[0]]
    return rows


def components(items, linked):
    """Smallest position in each item's component, by repeated search."""
    label = {}
    for i in range(len(items)):
        if i in label:
            continue
        todo, label[i] = [i], i
        while todo:
            a = todo.pop()
            for b in range(len(items)):
                if b not in label and linked(items[a], items[b]):
                    label[b] = i
                    todo.append(b)
    return label


def word_set(text):
    w = re.findall(r"[a-z0-9]+", text.lower())
    out = defaultdict(int)
    for i in range(max(1, len(w) - 4) if w else 0):
        out[tuple(w[i:i + 5])] += 1
    return out


def test_document_classes(spark):
    rows = corpus()
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    texts = sorted({r[1] for r in rows if r[1] is not None})
    sets = {t: word_set(t) for t in texts}
    n = sum(r[1] is not None for r in rows)
    shares = defaultdict(int)
    for r in rows:
        for s in sets.get(r[1], ()):
            shares[s] += 1

    def similar(a, b):
        a, b = sets[a], sets[b]
        idf = {s: math.log1p(1 / max(shares[s] / n, documents.RAREST_SHARE)) for s in {*a, *b}}
        top = sum(max(a.get(s, 0), b.get(s, 0)) * idf[s] for s in idf)
        return bool(a and b) and sum(min(a[s], b[s]) * idf[s] for s in a if s in b) >= 0.8 * top

    label = components(texts, similar)
    classes = defaultdict(list)
    for doc_id, text, *_ in rows:
        if text is not None:
            classes[label[texts.index(text)]].append(doc_id)
    least = {k: None if None in v else min(v) for k, v in classes.items()}
    got = documents.document_classes(df).collect()
    assert len(got) == len(rows)
    text_of = {r[0]: r[1] for r in rows}
    right = 0
    for g in got:
        want = g.doc_id if text_of[g.doc_id] is None else least[label[texts.index(text_of[g.doc_id])]]
        right += g.class_id == want
        assert not g.kept or g.doc_id == g.class_id
    # One row of each class stays, also where rows repeat.
    assert sum(g.kept for g in got if text_of[g.doc_id] is not None) == len({g.class_id for g in got if text_of[g.doc_id] is not None})
    assert right >= 0.98 * len(rows)
    out = documents.without_near_copies(df)
    assert out.columns == df.columns
    assert sorted(str(r.doc_id) for r in out.collect()) == sorted(str(g.doc_id) for g in got if g.kept)
    assert documents.without_near_copies(df.limit(0)).count() == 0


def test_repeated_rows_are_copies(spark):
    rows = [(1, "one text in five rows"), (1, "one text in five rows"), (2, "one text in five rows"),
            (None, "one text in five rows"), (None, "one text in five rows"), (3, None), (3, None)]
    out = documents.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(str, out)) == sorted(map(str, [out[0].__class__(doc_id=None, text=rows[0][1])] + [
        out[0].__class__(doc_id=3, text=None)] * 2))


def test_large_groups_are_settled_across_parts(spark):
    """Two families under one leader: one is near it, the other only near itself."""
    r = random.Random(9)
    base, other = words(r, 100), words(r, 100)
    texts = {1: " ".join(base)}
    for i in range(2, 60):
        copy = list(base if i % 4 else other)
        copy[r.randrange(100)] = "z%d" % i
        texts[i] = " ".join(copy)
    pairs = spark.createDataFrame([(1, i) for i in range(2, 60)], "leader long, key long")
    table = spark.createDataFrame(list(texts.items()), "key long, text string")
    links = linking.similar_links(pairs, table, lines.line_sets, 0.8, part_rows=7)
    from asklens.llm.components import connected_components
    got = {x.node: x.component for x in connected_components(links).collect()}
    assert got == {i: 1 if i == 1 or i % 4 else 4 for i in range(1, 60)}


def test_repeated_lines(spark):
    r = random.Random(6)
    pool = [" ".join(words(r, r.randrange(1, 30))) for _ in range(150)]
    rows = []
    for i in range(80):
        own = [r.choice(pool) for _ in range(r.randrange(1, 12))]
        own = [x[:40] + "#" + x[41:] if len(x) > 90 and r.random() < 0.4 else x for x in own] + [""] * (i % 3)
        rows.append((i, "\n".join(own), "x", 1))
    rows += [(100, None, "x", 1), (101, "", "x", 1), (102, " \n\t", "x", 1), (103, "hot line\n" * 500, "x", 1),
             (None, "only here without an id", "x", 1), (104, "  " + pool[0] + " \r", "x", 1), rows[3]]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    places = sorted({(i if i is not None else -1, n, t.strip()) for i, text, *_ in rows if text
                     for n, t in enumerate(text.split("\n")) if t.strip()})
    texts = list(dict.fromkeys(t for *_, t in places))
    runs = {t: Counter(t[i:i + 4] for i in range(max(1, len(t) - 3))) for t in texts}

    def similar(a, b):
        return (runs[a] & runs[b]).total() >= 0.8 * (runs[a] | runs[b]).total()

    label = components(texts, similar)
    first = {}
    for i, n, t in places:
        first.setdefault(label[texts.index(t)], (i, n))
    want = {(i, n): first[label[texts.index(t)]] for i, n, t in places}
    classes = lines.line_classes(df).collect()
    got = {(-1 if g.doc_id is None else g.doc_id, g.line_no):
           (-1 if g.kept_doc_id is None else g.kept_doc_id, g.kept_line_no) for g in classes}
    assert got == want
    assert all(g.kept == ((g.doc_id, g.line_no) == (g.kept_doc_id, g.kept_line_no)) for g in classes)

    out = lines.without_repeated_lines(df)
    assert out.columns == df.columns
    new = {g.doc_id: g.text for g in out.collect()}
    for doc_id, text, *_ in rows:
        i = -1 if doc_id is None else doc_id
        left = text and "\n".join(t for n, t in enumerate(text.split("\n")) if want.get((i, n), (i, n)) == (i, n))
        if text == left or left.strip():
            assert new[doc_id] == left
        else:
            assert doc_id not in new
    assert lines.without_repeated_lines(df.limit(0)).count() == 0


def test_short_lines_with_one_edit_are_repeats(spark):
    """Made-up lines of 40 to 80 characters, each with a copy that differs in one character inside."""
    r = random.Random(12)
    base = [" ".join(words(r, 30))[:40 + i % 41].strip().ljust(40, "k") for i in range(120)]
    copies = [x[:len(x) // 2] + "7" + x[len(x) // 2 + 1:] for x in base]
    df = spark.createDataFrame([(1, "\n".join(base)), (2, "\n".join(copies))], "doc_id long, text string")
    got = {(g.doc_id, g.line_no): (g.kept_doc_id, g.kept_line_no) for g in lines.line_classes(df).collect()}
    assert all(got[1, i] == (1, i) for i in range(120))
    assert sum(got[2, i] == (1, i) for i in range(120)) >= 118
    assert [r.doc_id for r in lines.without_repeated_lines(df.filter("doc_id = 1")).collect()] == [1]


def test_long_lines_are_compared_like_short_ones(spark):
    """Made-up lines of 80 to 300 characters, each with a copy that differs in one word of every 80 characters."""
    r = random.Random(13)
    base = [" ".join(words(r, 90))[:80 + 2 * i] for i in range(110)]
    copies = ["".join(x[i:i + 40] + "%03d" % i + x[i + 43:i + 80] for i in range(0, len(x), 80))[:len(x)] for x in base]
    df = spark.createDataFrame([(1, "\n".join(base)), (2, "\n".join(copies))], "doc_id long, text string")
    got = {(g.doc_id, g.line_no): (g.kept_doc_id, g.kept_line_no) for g in lines.line_classes(df).collect()}
    assert sum(got[2, i] == (1, i) for i in range(110)) >= 107


def test_draws_agree_as_often_as_sets_are_similar():
    r = np.random.default_rng(3)
    keys = r.integers(0, 2 ** 63, 300).astype(np.uint64)
    a, b = (keys[:250], r.uniform(0.5, 8, 250)), (keys[50:], r.uniform(0.5, 8, 250))
    similar = shingles.Weighted([a[0], b[0]], [a[1], b[1]]).similarity(0)
    assert similar[0] == pytest.approx(1)
    x, y = dict(zip(*a)), dict(zip(*b))
    both = {*x, *y}
    exact = sum(min(x.get(k, 0), y.get(k, 0)) for k in both) / sum(max(x.get(k, 0), y.get(k, 0)) for k in both)
    assert similar[1] == pytest.approx(exact)


def test_shingles_of_short_and_odd_texts():
    texts = ["", "a b", "A  b!", "a b c d e f", "é", "a b c d e", "..."]
    values, counts = shingles.word_shingles(texts, 5)
    assert list(counts) == [0, 1, 1, 2, 1, 1, 0]
    assert values[0] == values[1] and values[2] == values[5]
    values, starts = shingles.char_shingles(["abc", "abcdefgh", "abcdefghi", "xabcdefgh"], 8)
    assert list(starts) == [0, 1, 2, 4] and len(values) == 6 and values[1] == values[2] == values[5]
    assert [s for s in shingles.blocks(["ab", "c", "defg", "h"], 3)] == [slice(0, 2), slice(2, 3), slice(3, 4)]
    assert shingles.word_shingles([], 5)[0].size == 0

"""Vector classes and top rows against brute force."""

import os

import numpy as np
import pandas as pd
import pytest

from asklens.llm import topk, vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def odd_rows():
    """Made-up vectors: groups of near copies, equal ones, scaled ones, and ones without direction."""
    r = np.random.default_rng(1)
    rows, base = [], r.normal(size=(60, 16))
    for i in range(700):
        v = base[i % 60] if i < 300 else r.normal(size=16)
        rows.append((i, [float(x) for x in v + r.normal(size=16) * 0.15], "x"))
    rows += [(1000 + i, rows[5][1], None) for i in range(40)]
    rows += [(2000, [2 * x for x in rows[5][1]], "x"), (2001, None, "x"), (2002, [0.0] * 16, "x"), (2003, [], "x"),
             (2004, [float("nan")] * 16, "x"), (2005, [None] * 16, "x"), (2006, [float("inf")] + [0.0] * 15, "x"),
             (2007, [1.0, 2.0], "x"), (2050, [-0.0] * 16, "x"), (2008, rows[0][1], "x"), (None, rows[1][1], "x")]
    return rows


def plain_links(ids, points, cosine=0.95):
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    label = np.arange(len(ids))
    while True:
        new = np.array([min(label[i], *label[near[i]]) if near[i].any() else label[i] for i in range(len(ids))])
        if (new == label).all():
            break
        label = new
    least = {k: min(i for i, x in zip(ids, label) if x == k) for k in set(label)}
    return near.sum(axis=1), [least[k] for k in label]


def test_classes_of_odd_rows(spark):
    rows = odd_rows()
    got = {r.vec_id: r for r in vectors.vector_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i in (2001, 2002, 2003, 2004, 2005, 2006, 2007, 2050):
        assert tuple(got[i]) == (i, 0, i, True)
    fit = [(10 ** 6 if i is None else i, v) for i, v, _ in rows if i is None or i not in range(2001, 2008) and i != 2050]
    links, component = plain_links([i for i, _ in fit], np.array([v for _, v in fit], np.float32).astype(float))
    found = sum(got[None if i == 10 ** 6 else i].n_links for i, _ in fit)
    assert 0.97 * links.sum() <= found <= links.sum()
    same = [got[i].component_id == c for (i, _), c in zip(fit, component) if i != 10 ** 6]
    assert np.mean(same) > 0.98


def test_vectors_link_within_their_length(spark, monkeypatch):
    """Made-up vectors; ones of rare lengths are missing from a small sample."""
    monkeypatch.setattr(vectors, "SAMPLE_VECTORS", 8)
    r = np.random.default_rng(3)
    sizes = [16] * 80 + [5] * 6 + [7] * 4
    rows = [(i, [float(x) for x in r.normal(size=n)], "x") for i, n in enumerate(sizes)]
    rows += [(100 + i, [2.0 * x + 0.001 for x in v], "x") for i, v, _ in rows]
    got = {x.vec_id: x for x in vectors.vector_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    for length in set(sizes):
        same = [(i, v) for i, v, _ in rows if len(v) == length]
        links, component = plain_links([i for i, _ in same], np.array([v for _, v in same], np.float32).astype(float))
        assert [(got[i].n_links, got[i].component_id) for i, _ in same] == list(zip(links, component))


def test_uneven_directions_in_hundreds_of_lists(spark, monkeypatch):
    """Made-up vectors that vary in few directions, each with a near copy; links count at both ends."""
    monkeypatch.setattr(vectors, "LIST_VECTORS", 16)
    r = np.random.default_rng(5)
    spread = 1 / np.arange(1, 65)
    base = r.normal(size=(2000, 64)) * spread
    points = np.vstack([base, base + r.normal(size=base.shape) * spread * 0.2])
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = vectors.vector_classes(df).toPandas().sort_values("vec_id")
    links, component = plain_links(list(range(len(points))), points)
    assert (got.n_links.to_numpy() == links).mean() > 0.999
    assert (got.component_id.to_numpy() == component).mean() > 0.999


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_stored_vectors(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = vectors.near_copy_vectors(spark, folder).toPandas().sort_values("vec_id")
    table = pd.read_parquet(f"{folder}/embeddings.parquet").sort_values("vec_id")
    links, component = plain_links(list(table.vec_id), np.stack(table.embedding).astype(float))
    assert (got.n_links.to_numpy() <= links).all() and got.n_links.sum() >= 0.99 * links.sum()
    assert (got.component_id.to_numpy() == component).mean() > 0.99
    assert (got.kept == (got.vec_id == got.component_id)).all()


def test_no_vector_compares(spark):
    df = spark.createDataFrame([(1, None, ""), (2, [0.0], "")], SCHEMA)
    assert {tuple(r) for r in vectors.vector_classes(df).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert vectors.vector_classes(df.limit(0)).count() == topk.best_matches(df.limit(0)).count() == 0


def plain_best(rows, step, k):
    fit = {(i, tuple(np.floor(np.asarray(v, np.float32).astype(float) * 256).astype(int))) for i, v in rows}
    out = []
    for q, v in fit:
        if q % step == 0:
            score = sorted((-int(np.dot(v, w)), i) for i, w in fit_list(fit, rows) if i != q and len(w) == len(v))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(score[:k])]
    return sorted(out)


def fit_list(fit, rows):
    return [(i, tuple(np.floor(np.asarray(v, np.float32).astype(float) * 256).astype(int))) for i, v in rows]


def test_best_rows_of_odd_vectors(spark):
    rows = [r for r in odd_rows() if r[0] is not None]
    fit = [(i, v) for i, v, _ in rows if i not in (2001, 2003, 2004, 2005, 2006)]
    df = spark.createDataFrame(rows + [(None, rows[0][1], "x")], SCHEMA)
    assert sorted(map(tuple, topk.best_matches(df).collect())) == plain_best(fit, 50, 5)


def test_best_rows_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 100)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 3)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = pd.read_parquet(f"{folder}/embeddings.parquet")
    want = plain_best(list(zip(table.vec_id, table.embedding)), 50, 5)
    assert sorted(map(tuple, topk.nearest_vectors(spark, folder).collect())) == want

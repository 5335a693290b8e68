"""TF-IDF terms and the topic model's feature hashing against plain-Python versions."""

import math
from collections import Counter

import brute
from conftest import archive_texts, stop_set
from asklens.plans import archive, models


def _questions(tables_dir):
    return [brute.parse(t)[1] for t in archive_texts(tables_dir)]


def test_vocabulary_and_mean_tfidf(spark, tables_dir):
    stops = stop_set(tables_dir)
    exp, cand, df, cf = brute.mean_tfidf(_questions(tables_dir), stops)
    vocab = models.term_vocabulary(spark, tables_dir).collect()
    assert sorted((r["index"], r["word"], r["df"], r["cf"]) for r in vocab) == [
        (i, w, df[w], cf[w]) for i, w in enumerate(cand)]
    got = {r["word"]: r["avg_tfidf"]
           for r in archive.tfidf_distinctive_words(spark, tables_dir).collect()}
    assert got.keys() == exp.keys()
    assert all(math.isclose(got[w], exp[w], rel_tol=1e-9) for w in exp)


def test_document_term_weights(spark, tables_dir):
    stops = stop_set(tables_dir)
    qs = _questions(tables_dir)
    _, cand, df, _ = brute.mean_tfidf(qs, stops)
    vocab = set(cand)
    n = len(qs)
    exp = Counter()
    for q in qs:
        terms = brute.tfidf_terms(q, stops)
        for w, tf in Counter(t for t in terms if t in vocab).items():
            exp[(q, w, tf, round(tf * math.log((n + 1) / (df[w] + 1)), 9))] += 1
    got = Counter((r["question"], r["word"], r["tf"], round(r["tfidf"], 9))
                  for r in models.document_term_weights(spark, tables_dir).collect())
    assert got == exp


def test_hashed_term_features(spark, tables_dir):
    exp = Counter()
    for q in _questions(tables_dir):
        if q is not None:
            exp.update(brute.clean_cluster(q).split(" "))
    rows = models.hashed_term_features(spark, tables_dir).collect()
    assert {r["token"]: r["occurrences"] for r in rows} == dict(exp)
    assert all(r["bucket"] == brute.bucket(r["token"]) for r in rows)


def test_topic_model_distances_and_loss(spark, tables_dir):
    centers = {}
    for r in models.cluster_centers(spark, tables_dir).collect():
        centers.setdefault(r["prediction"], {})[r["bucket"]] = r["weight"]
    rows = models.question_cluster_distances(spark, tables_dir).collect()
    questions = [q for q in _questions(tables_dir) if q is not None]
    assert Counter(r["question"] for r in rows) == Counter(questions)
    total = 0.0
    for r in rows:
        v = Counter(brute.bucket(t) for t in brute.clean_cluster(r["question"]).split(" "))
        c = centers.get(r["prediction"], {})
        err = sum((v.get(i, 0) - c.get(i, 0.0)) ** 2 for i in set(v) | set(c))
        mine = [sum((v.get(i, 0) - cc.get(i, 0.0)) ** 2 for i in set(v) | set(cc))
                for cc in centers.values()]
        assert math.isclose(r["squared_error"], err, rel_tol=1e-6, abs_tol=1e-6)
        assert err <= min(mine) + 1e-6
        total += err
    loss = models.topic_model_loss(spark, tables_dir).first()
    assert (loss["k"], loss["rows"]) == (10, len(rows))
    assert math.isclose(loss["loss"], total, rel_tol=1e-6)


def test_topic_labels_come_from_the_catalogue(spark, tables_dir):
    names = {r["prediction"]: r["label_text"]
             for r in models.label_catalog_entries(spark, tables_dir).collect()}
    rows = models.label_question_topics(spark, tables_dir).collect()
    assert rows and all(r["label_text"] == names.get(r["prediction"], "Unknown") for r in rows)
    sizes = models.cluster_sizes_by_label(spark, tables_dir).collect()
    assert sum(r["questions"] for r in sizes) == len(rows)

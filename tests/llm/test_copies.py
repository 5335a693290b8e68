"""Exact copies against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from asklens.llm import copies

DOCS = "doc_id long, text string, name string, rounds int, label string"


def corpus():
    """Made-up documents: copies, copies but for white space, near misses, blank and long texts, repeated rows."""
    r = random.Random(4)
    texts = ["".join(r.choice("ab é\U0001F600\n") for _ in range(n)) for n in [0, 1, 7, 8, 9, 16, 17, 64, 150]]
    texts += [t[:-1] + "x" for t in texts if t] + ["x" + t for t in texts]
    texts += [t.replace(" ", " \t\r\n") for t in texts] + [None, "", " ", " ", "\n", "\x1c"]
    rows = [(i, r.choice(texts), "n", 7, None) for i in range(200)] + [(200 + i, t, None, None, "x") for i, t in enumerate(texts)]
    r.shuffle(rows)
    return rows + [(None, texts[5], "n", 1, "x"), (None, None, "n", 1, "x")] + rows[:10]


def check(rows, got):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = []
    for text, ids in groups.items():
        least = min(ids, key=lambda i: (i is None, i or 0))
        sha = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, least, len(ids), sha) for i in ids]
    key = lambda x: (x[0] is None, x[0] or 0, x[3])
    assert sorted(((g.doc_id, g.keep_id, g.group_size, g.text_sha256) for g in got), key=key) == sorted(want, key=key)
    kept = [g for g in got if g.kept]
    assert len(kept) == len(groups) == len({g.text_sha256 for g in kept})
    assert all(g.doc_id == g.keep_id for g in kept)


def test_copies(spark):
    rows = corpus()
    df = spark.createDataFrame(rows, DOCS).repartition(5)
    check(rows, copies.exact_copies(df, block_chars=8).collect())
    assert copies.exact_copies(df.limit(0)).count() == 0


def test_labels_that_clash_are_drawn_anew(spark):
    """The first labels tell blocks apart by length alone."""
    seeds = []

    def label(block, seed):
        seeds.append(seed)
        return F.struct(F.length(block).cast("long").alias("a"), F.lit(0).alias("b")) if seed < 2 else copies._label(block, seed)

    df = spark.createDataFrame([(i, t) for i, t in enumerate(["aaaa", "bbbb", "aaaabb", "aaaa", "bbbbbb"])], "n int, text string")
    got = {r.n: (r.rounds, r.name) for r in copies.text_identities(df, 4, label).collect()}
    assert max(seeds) == 2
    assert got[0] == got[3] and len(set(got.values())) == 4

"""Mixing, sharding, URL rules, running totals and components against plain Python."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from asklens.llm import components, mixing, running, sharding, urls

DOCS = "doc_id long, text string, source string, size string, row int"


def corpus(spark, n=400):
    """Made-up documents: a hot source, a null source, blank and null texts, repeated rows."""
    r = random.Random(3)
    rows = []
    for i in range(n):
        text = " ".join("w%d" % r.randrange(50) for _ in range(r.randrange(1, 40)))
        rows.append((i, text, "hot" if i % 3 else r.choice(["a", "b", "ç", None, "z"]), "x", 1))
    rows += [(None, "one two", "a", None, None), (n, None, "a", "x", 1), (n + 1, " \t\n", "b", "x", 1),
             (n + 2, "", None, "x", 1), (n + 3, "\u00a0one\u00a0word ", "b", "x", 1)]
    rows += rows[-5:] + rows[:3]
    return spark.createDataFrame(rows, DOCS).repartition(5), rows


def plain_targets(sizes):
    """Reshare what capped sources leave until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in capped)
        open_ = [s for s in names if s not in capped]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in capped else share[s] for s in names}
        capped |= over


def test_mix_takes_each_sources_target(spark):
    df, rows = corpus(spark)
    sized = mixing.with_sizes(df)
    got = mixing.mix_sources(sized, sized).collect()
    assert len(got) == len(rows)
    sizes, taken = Counter(), Counter()
    for g in got:
        assert g["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", g.row.text or ""))
        assert 0 <= g.taken <= 2 * g["size"]
        sizes[g.source] += g["size"]
        taken[g.source] += g.taken
    want = plain_targets(sizes)
    for g in got:
        assert g.source_size == sizes[g.source]
        assert g.target == pytest.approx(want[g.source])
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_mixed_corpus_has_the_words_taken(spark):
    df, rows = corpus(spark)
    sized = mixing.with_sizes(df)
    words = Counter()
    for g in mixing.mix_sources(sized, sized).collect():
        words[(g.row.doc_id, g.row.text)] += g.taken
    out = mixing.mixed_corpus(df)
    assert out.columns == df.columns
    texts, got = {}, Counter()
    for r in rows:
        texts.setdefault(r[0], set()).add(r[1])
    for r in out.collect():
        full = [t for t in texts[r.doc_id] if t and t.startswith(r.text)]
        assert full and r["size"] in ("x", None)
        got[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    want = Counter()
    for (doc_id, _), n in words.items():
        want[doc_id] += n
    assert +got == +want


def test_mix_of_nothing(spark):
    df, _ = corpus(spark)
    assert mixing.mixed_corpus(df.limit(0)).count() == 0
    assert mixing.mixed_corpus(df.filter("text is null")).count() == 0


def test_running_total_in_slices(spark):
    rows = [(i % 2 or None, i * 2654435761 % 2 ** 64 - 2 ** 63, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, place long, n long")
    got = running.running_total(df, "g", ["place"], F.col("n"), "before", slice_rows=30).collect()
    assert len(got) == 500
    for g in got:
        assert g.before == sum(n for a, p, n in rows if a == g.g and p < g.place)


def test_shards(spark):
    df, rows = corpus(spark, 3000)
    got = sharding.shard_documents(df).collect()
    assert len(got) == len(rows)
    slots, of = defaultdict(list), {}
    for g in got:
        slots[g.shard].append(g.slot)
        assert of.setdefault(g.doc_id, g.shard) == g.shard
        assert g.grown_shard in (g.shard, 40)
    assert set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 2 * 3000 / 40
    assert 30 < sum(g.grown_shard == 40 for g in got) < 130
    text = {(r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows}
    assert {(g.doc_id, g["size"], g.text_crc32) for g in got} == text
    larger = {g.doc_id: g.shard for g in sharding.shard_documents(df, 41).collect()}
    assert all(g.grown_shard == larger[g.doc_id] for g in got)
    assert sharding.shard_documents(df.limit(0)).count() == 0


def test_tree_follows_weights_and_confines_moves(spark):
    ids = spark.range(20000)
    tree = {"r1": {"k1": {1: 1.0, 2: 3.0}, "k2": {3: 4.0}}, "r2": {"k3": {4: 8.0}, "k4": {5: 0.0}}}
    heavier = {**tree, "r1": {"k1": {1: 1.0, 2: 3.0}, "k2": {3: 8.0}}}
    out = sharding.assign_shards(sharding.assign_shards(ids, "id", tree), "id", heavier, "after")
    moved = {(r.shard, r.after): r["count"] for r in out.groupBy("shard", "after").count().collect()}
    share = Counter()
    for (a, _), n in moved.items():
        share[a] += n / 20000
    for s, w in {1: 1, 2: 3, 3: 4, 4: 8}.items():
        assert share[s] == pytest.approx(w / 16, abs=0.015)
    # Nothing enters the region whose weight stayed, and nothing leaves the rack that grew.
    assert all(a == b for a, b in moved if b == 4 or a == 3)
    with pytest.raises(ValueError):
        sharding.assign_shards(ids, "id", {"r": {"k": {1: 0.0}}})


URLS = ["http://a.org", "http://a.org/", "https://x.example.org/es/1?q", "https://example.org/en/17#a",
        "https://EXAMPLE.org/en/2", "http://notexample.org/es/", "http://b.com/fr/x", "http://b.com/de/x",
        "http://b.com/DE/x", "http://b.com:80/de/", "http://net/", "ftp://org/", "http://com?/de/", "no scheme",
        "", None, "http://", "a://b://c.org/x", "http://É.Com/fr/", "http://a.org/" + "p" * 5000, "http://.org/",
        "http://a..com/de/", "http://b.com/fr/x"]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in urls.SITE_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(None, URLS[2], "x")],
                                  "page_id long, url string, rule string")
    got = urls.judge_urls(pages, urls.rule_table(spark, urls.SITE_RULES)).collect()
    assert len(got) == len(URLS) + 1
    for g in got:
        assert tuple(g)[1:] == plain_verdict(URLS[2 if g.page_id is None else g.page_id])
    assert urls.judge_urls(pages.limit(0), urls.rule_table(spark, urls.SITE_RULES)).count() == 0
    none = urls.judge_urls(pages, urls.rule_table(spark, []), "block")
    assert {(r.rule, r.verdict) for r in none.collect()} == {(None, "block")}


def test_components(spark):
    r = random.Random(5)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1100)] + [(5000, i) for i in range(5001, 5400)]
    links += [(7, 7), (None, 3), (8, None)] + links[:20]
    near = defaultdict(set)
    for a, b in links:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    want = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in want:
                want[x] = start
                todo += near[x]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(want) and {g.node: g.component for g in got} == want
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

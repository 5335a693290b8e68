"""Reports over the archive, the feed and listing pages, against plain Python over the same tables."""

import json
import math
import os
import shutil
from collections import Counter, defaultdict

import brute
import pandas as pd
import pytest
from conftest import archive_texts, tables

from asklens.plans import archive, listings


@pytest.fixture
def records(tables_dir):
    return [brute.parse(t) for t in archive_texts(tables_dir)]


def _month_before(month):
    year, number = map(int, month.split("-"))
    return f"{year - (number == 1):04d}-{(number - 2) % 12 + 1:02d}"


def test_tag_share_by_month(spark, tables_dir, records):
    counts = defaultdict(Counter)
    for _, _, _, tags, date in records:
        if brute.month_year(date):
            counts[brute.month_year(date)].update(brute.norm_tag(t) for t in tags or [])
    counts = {m: c for m, c in counts.items() if c}
    share = {(m, t): n / c.total() for m, c in counts.items() for t, n in c.items()}
    got = {(r.month_year, r.tag): r for r in archive.tag_share_by_month(spark, tables_dir).collect()}
    assert set(got) == set(share)
    for (month, tag), r in got.items():
        assert r["count"] == counts[month][tag] and r.share == pytest.approx(share[month, tag])
        before = _month_before(month)
        if before in counts:
            assert r.change == pytest.approx(share[month, tag] - share.get((before, tag), 0), abs=1e-12)
        else:
            assert r.change is None


def test_question_edit_history(spark, tables_dir, records):
    versions, copies = defaultdict(list), Counter()
    for index, question, url, tags, _ in records:
        if url is not None:
            copies[url] += 1
            tag_set = None if tags is None else tuple(sorted(set(tags), key=brute._sort_key))
            versions[url, question, tag_set].append(index)
    want = defaultdict(list)
    for (url, question, tags), indexes in versions.items():
        if copies[url] > 1:
            first = min((i for i in indexes if i is not None), default=None)
            want[url].append((first, question, None if tags is None else list(tags), len(indexes)))
    for rows in want.values():
        rows.sort(key=lambda r: [brute._sort_key(v) for v in r[:3]])
    got = defaultdict(dict)
    for r in archive.question_edit_history(spark, tables_dir).collect():
        got[r.url][r.version] = (r.first_index, r.question, r.tags, r.records)
    assert {u: [v[i + 1] for i in range(len(v))] for u, v in got.items()} == want


def test_compound_word_candidates(spark, tables_dir, records):
    texts = {brute.clean_alnum(r[1]) for r in records} - {""}
    count, found, first, second = Counter(), Counter(), Counter(), Counter()
    for text in texts:
        tokens = text.split(" ")
        pairs = list(zip(tokens, tokens[1:]))
        count.update(pairs)
        found.update(set(pairs))
    for (a, b), n in count.items():
        first[a] += n
        second[b] += n
    total = count.total()
    want = {" ".join(p): (n, math.log(n * total / (first[p[0]] * second[p[1]])) / math.log(total / n))
            for p, n in count.items() if found[p] >= 3}
    rows = archive.compound_word_candidates(spark, tables_dir).collect()
    assert {r.phrase: r["count"] for r in rows} == {p: n for p, (n, _) in want.items()}
    assert all(r.score == pytest.approx(want[r.phrase][1], abs=1e-9) for r in rows)
    assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)


def test_listing_archive_overlap(spark, tables_dir, records):
    held = {r[2] for r in records} - {None}
    accepted = defaultdict(list)
    for r in listings.ingest_listing_pages(spark, tables_dir).collect():
        accepted[r.page_id].append(r.url in held)
    pages = pd.read_parquet(os.path.join(tables_dir, "listing_pages.parquet"))
    got = {r.page_id: (r.accepted, r.archived, r.added)
           for r in listings.listing_archive_overlap(spark, tables_dir).collect()}
    assert got == {p: (len(a := accepted[p]), sum(a), len(a) - sum(a)) for p in pages.page_id}


def test_refresh_reports_what_each_named_job_returns(spark, tables_dir):
    first = archive.nightly_batch_refresh(spark, tables_dir).collect()
    again = {r.snapshot: (r.rows, r.total) for r in archive.nightly_batch_refresh(spark, tables_dir).collect()}
    assert {r.snapshot: (r.rows, pytest.approx(r.total)) for r in first} == again

    def sums(df, column):
        values = [r[column] for r in df.collect()]
        return len(values), pytest.approx(sum(values))

    assert again["word_counts"] == sums(archive.batch_word_counts(spark, tables_dir), "count")
    assert again["tag_counts"] == sums(archive.batch_tag_counts(spark, tables_dir), "count")
    assert again["distinctive_words"] == sums(archive.tfidf_distinctive_words(spark, tables_dir), "avg_tfidf")
    index = archive.question_calendar_index(spark, tables_dir)
    assert again["calendar_index"] == (index.count(), index.where("month_year is not null").count())
    texts = archive_texts(tables_dir)
    assert again["records"] == (len(texts), sum(brute.parse(t)[1] is not None for t in texts))


def test_refresh_reads_json_lines_and_an_empty_archive(spark, scratch):
    from asklens.plans.jobs import batch_refresh_job

    # Made-up questions, each in enough copies to enter the vocabulary.
    texts = [json.dumps({"question": q, "url": f"/{i}", "tags": ["A"], "created_date": "10:00 | 01/02/2024"})
             for i, q in enumerate(["mua nhà ở đâu"] * 3 + ["thuê đất"] * 4)]
    archived = spark.createDataFrame([(t,) for t in [*texts, "{"]], "json_str string")
    archived.write.json(f"{scratch}/lines")
    archived.write.parquet(f"{scratch}/table")
    archived.limit(0).write.parquet(f"{scratch}/empty")
    spark.createDataFrame([("ở",)], "word string").write.parquet(f"{scratch}/stops")

    def refresh(name, fmt):
        report = batch_refresh_job(spark, f"{scratch}/{name}", f"{scratch}/stops", f"{scratch}/out-{name}", fmt)
        return {r.snapshot: (r.rows, r.total) for r in report.collect()}

    lines = refresh("lines", "json")
    assert lines == refresh("table", "parquet")
    assert lines["records"] == (8, 7) and lines["word_counts"] == (5, 17)
    assert set(refresh("empty", "parquet").values()) == {(0, 0.0)}


def test_sightings_are_compared_with_the_one_before(spark):
    from datetime import datetime

    from asklens.operators.listings import sighting_changes

    at = [datetime(2024, 1, d) for d in (1, 2, 3)]
    # Made-up sightings, out of order; the page without a fetch time comes last.
    rows = [("a", at[1], 5, 0, "q2", ["x"], 2), ("a", at[0], 9, 0, "q", ["x"], 1), ("a", at[0], 9, 1, "q", ["x"], 1),
            ("a", None, 1, 0, "q2", None, None), ("b", at[2], 7, 0, None, None, 3), ("b", at[2], 7, 2, None, None, 3),
            (None, at[0], 9, 3, "q", [], 1)]
    seen = sighting_changes(spark.createDataFrame(
        rows, "url string, fetched_ts timestamp, page_id long, position int, question string, tags array<string>, run_id long"))
    got = Counter((r.url, r.run_id, r.first, r.edited) for r in seen.collect())
    assert got == Counter([("a", 1, True, False), ("a", 1, False, False), ("a", 2, False, True),
                           ("a", None, False, True), ("b", 3, True, False), ("b", 3, False, False)])


def test_crawl_run_report_adds_up(spark, tables_dir):
    rows = listings.crawl_run_report(spark, tables_dir).collect()
    pages = listings.listing_page_yield(spark, tables_dir).collect()
    fetches = pd.read_parquet(os.path.join(tables_dir, "page_fetches.parquet"))
    run_of = dict(zip(fetches.page_id, fetches.run_id))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for run in fetches.run_id:
        want[run][0] += 1
    for p in pages:
        for i, n in enumerate((1, p.accepted, p.rejected), 1):
            want[run_of.get(p.page_id)][i] += n
    assert {r.run_id: [r.fetches, r.pages, r.accepted, r.rejected] for r in rows} == want
    assert sum(r.new_questions for r in rows) == listings.new_listing_questions(spark, tables_dir).count()


def test_typed_records_are_read_without_parsing(spark, tables_dir, scratch):
    from asklens.operators.words import tag_counts
    from asklens.plans.jobs import store_records_job
    from asklens.sources.archive import archive_records

    store_records_job(spark, os.path.join(tables_dir, "question_archive.parquet"), f"{scratch}/records")
    counts = tag_counts(archive_records(spark, f"{scratch}/records", "records"))
    plan = counts._jdf.queryExecution().toString()
    assert "parse_json" not in plan and "ReadSchema: struct<tags:array<string>>" in plan

"""Listing-page extraction, validation and numbering."""

from collections import Counter

import brute
from conftest import archive_texts
from asklens.operators import listings as lst
from asklens.plans import listings
from asklens.sources.listings import PAGE_SCHEMA, extract_articles

# A made-up listing page for the test: a good article with a relative link, entities and
# padding; one without a keyword block; one without a link; one without a date; an article
# inside a script and one inside a comment, which are not elements.
PAGE = """<html><body>
<article><a href="/q/1" title="  Giá đất &amp; thuế\r\n ">x</a>
  <div class="tags keyword"><span> Thuế </span><span>Đất\n đai</span></div>
  <span class="sub-time"> 08:30 | 23/05/2025 </span></article>
<article><a href="/q/2" title="Không có thẻ">y</a><span class="sub-time">01:00 | 01/01/2025</span></article>
<article><div class="keyword"><span>a</span></div></article>
<article><a href="https://nhadat.example/q/4" title="Không ngày">z</a><p class="keyword"></p></article>
<script>var s = "<article><a href='/q/9' title='no'></a></article>";</script>
<!-- <article><a href="/q/8" title="no"></a></article> -->
</body></html>"""


def test_golden_page(spark):
    pages = spark.createDataFrame([(7, "https://nhadat.example/list?page=2", PAGE)], PAGE_SCHEMA)
    fields = lst.article_fields(extract_articles(pages)).orderBy("position").collect()
    assert [r["position"] for r in fields] == [0, 1, 2, 3]
    first = fields[0]
    assert first["question"] == "Giá đất & thuế"
    assert first["url"] == "https://nhadat.example/q/1"
    assert first["tags"] == ["Thuế", "Đất đai"]
    assert first["created_date"] == "08:30 | 23/05/2025"
    assert (fields[1]["has_link"], fields[1]["has_keyword"]) == (True, False)
    assert fields[2]["has_link"] is False
    assert fields[3]["tags"] == [] and fields[3]["created_date"] is None
    ok = lst.number_records(lst.accepted(lst.article_fields(extract_articles(pages))))
    got = [(r["position"], r["index_question"], r["created_date"])
           for r in ok.orderBy("position").collect()]
    assert got == [(0, 0, "08:30 | 23/05/2025"), (3, 1, "N/A")]
    reasons = {r["position"]: r["reason"] for r in lst.rejected(
        lst.article_fields(extract_articles(pages))).collect()}
    assert reasons == {1: "no_keyword", 2: "no_link"}


def test_numbering_is_dense_in_page_order(spark, tables_dir):
    rows = listings.ingest_listing_pages(spark, tables_dir).select(
        "page_id", "position", "index_question").collect()
    ordered = sorted(rows, key=lambda r: (r["page_id"], r["position"]))
    assert [r["index_question"] for r in ordered] == list(range(len(rows)))


def test_yield_adds_up(spark, tables_dir):
    y = {r["page_id"]: r for r in listings.listing_page_yield(spark, tables_dir).collect()}
    arts = Counter(r["page_id"] for r in
                   listings.extract_listing_articles(spark, tables_dir).select("page_id").collect())
    rej = Counter(r["page_id"] for r in
                  listings.rejected_listing_articles(spark, tables_dir).select("page_id").collect())
    acc = Counter(r["page_id"] for r in
                  listings.ingest_listing_pages(spark, tables_dir).select("page_id").collect())
    for pid, r in y.items():
        assert r["articles"] == arts[pid] == r["accepted"] + r["rejected"]
        assert r["accepted"] == acc[pid] and r["rejected"] == rej[pid]


def test_new_listing_questions(spark, tables_dir):
    archived = {brute.parse(t)[2] for t in archive_texts(tables_dir)}
    accepted = [r for r in listings.extract_listing_articles(spark, tables_dir).collect()
                if r["has_link"] and r["has_keyword"] and r["url"] is not None]
    exp = Counter(r["url"] for r in accepted if r["url"] not in archived)
    got = {r["url"]: r["pages"] for r in listings.new_listing_questions(spark, tables_dir).collect()}
    assert got == dict(exp)

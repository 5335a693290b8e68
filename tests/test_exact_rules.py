"""Exact rules for parsing, dates, labels, nested tags, empty inputs and waiting for live queries."""

import json
import os
import time

import brute
import pytest
from pyspark.sql import functions as F

from asklens.functions.dates import created_at
from asklens.functions.records import parse_records
from asklens.functions.text import ALNUM_ALPHABET, CLUSTER_ALPHABET, LETTER_ALPHABET, clean_alnum, clean_cluster
from asklens.operators import listings as lst
from asklens.operators.records import fault_kind, quality_summary
from asklens.operators.tfidf import documents, term_runs
from asklens.operators.words import word_counts
from asklens.plans import models
from asklens.sources.catalog import StopList
from asklens.sources.listings import extract_articles, page_articles
from conftest import tables

# Made-up messages, some deliberately broken.
TEXTS = ['{"question":"a"}', ' {"question":"a"}\n', '{"question":"a"}}', '{"question":"a"}{"question":"b"}',
         '{"question":"a"},{"question":"b"}', '{"question":"a"}],["~end~"', '1 2', '1,2', '1', '"x"', 'null', '[1]',
         '[1],"~end~"', '', ' ', '{', '{}', '{"question":"~end~"}', 'true', '"a","~end~"']


def test_text_after_a_value_is_malformed(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = {r.t: r.k for r in df.select("t", fault_kind(F.col("t")).alias("k")).collect()}
    questions = {r.t: r.question for r in parse_records(df.withColumn("x", F.col("t")), "x", ("t",)).collect()}
    for t in TEXTS:
        try:
            value = json.loads(t)
            want = None if isinstance(value, dict) else "not_object"
        except ValueError:
            value, want = None, "malformed" if t.strip() else "blank"
        assert got[t] == want, t
        assert questions[t] == (value.get("question") if isinstance(value, dict) else None), t


def test_strict_dates_match_in_full(spark):
    texts = ["08:30 | 23/05/2025", "08:30 | 23/05/2025\n", "\n08:30 | 23/05/2025", "08:30 | 23/05/2025 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is not None for r in df.select(created_at(F.col("t"))).collect()] == [True, False, False, False]


def test_nested_spans_are_tags_of_their_own():
    page = ('<article><a href="/q" title="t"></a><div class="keyword"><span>Thue <span>dat</span></span>'
            "<span>x</span></div><span>y</span></article>")
    assert [["".join(s) for s in a.spans] for a in page_articles(page)] == [["Thue dat", "dat", "x"]]


def test_pages_without_accepted_articles(spark):
    pages = spark.createDataFrame([(1, "http://a/", "<p>none</p>"), (2, "http://a/", "<article>x</article>")],
                                  "page_id bigint, url string, html string")
    assert lst.number_records(lst.accepted(lst.article_fields(extract_articles(pages)))).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_question_is_labelled_once(spark, name):
    folder = tables(name)
    archive = spark.read.parquet(os.path.join(folder, "question_archive.parquet"))
    questions = parse_records(archive, "json_str").where("question is not null").count()
    assert models.label_question_topics(spark, folder).count() == questions
    assert models.cluster_sizes_by_label(spark, folder).agg(F.sum("questions")).first()[0] == questions


def test_summary_of_an_empty_archive_is_zero(spark):
    row = quality_summary(spark.createDataFrame([], "json_str string")).first()
    assert row.rows == row.unparsable == row.bad_date == row.null_url == 0


def test_hot_word_is_counted_once_per_occurrence(spark):
    rows = [("nhà đất",)] * 3000 + [("nhà",), ("stop nhà",), (None,)]
    df = spark.createDataFrame(rows, "question string")
    assert {tuple(r) for r in word_counts(df, StopList.of({"stop"})).collect()} == {("nhà", 3002), ("đất", 3000)}
    with pytest.raises(ValueError):
        StopList.from_table(df.select(F.monotonically_increasing_id().cast("string").alias("word")), limit=10)


def test_hot_url_reaches_the_join_once(spark):
    archived = spark.createDataFrame([("u",)] * 2000 + [("v",), (None,)], "url string")
    records = spark.createDataFrame([("u",), ("u",), ("w",), (None,)], "url string")
    assert [r.url for r in lst.archived_urls(records, archived).collect()] == ["u"]


class Ended:
    """A live query that ends right after it was seen to be active."""

    def __init__(self, query):
        self.query = query
        self.looks = 0

    @property
    def isActive(self):
        self.looks += 1
        if self.looks == 1:
            self.query.awaitTermination()
            return True
        return self.query.isActive

    def __getattr__(self, name):
        return getattr(self.query, name)


@pytest.fixture
def stream(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/in")
    return spark.readStream.schema("id long").parquet(f"{scratch}/in")


def test_alphabets_hold_their_characters(spark):
    chars = [chr(c) for c in range(0x11000) if not 0xD800 <= c < 0xE000]
    alphabets = {"alnum": (ALNUM_ALPHABET, brute.ALNUM), "letters": (LETTER_ALPHABET, brute.LETTERS),
                 "cluster": (CLUSTER_ALPHABET, brute.CLUSTER)}
    rows = spark.createDataFrame([(c,) for c in chars], "c string")
    for alphabet, want in alphabets.values():
        assert {r.c for r in rows.where(F.col("c").rlike(f"^[{alphabet}]$")).collect()} == set(want)


TITLE = "Hồ sơ tách thửa sổ hồng năm 2019 cần những giấy tờ gì ở quận Tân Bình? "


def shortest(rows):
    took = []
    for _ in range(4):
        start = time.perf_counter()
        rows.write.format("noop").mode("overwrite").save()
        took.append(time.perf_counter() - start)
    return min(took)


def test_a_large_alphabet_costs_less_than_in_java(spark):
    rows = spark.range(4_000).select(F.concat(F.lit(TITLE * 4), "id").alias("q")).cache()
    rows.count()
    java = shortest(rows.select(F.trim(F.lower(F.regexp_replace("q", f"[^{ALNUM_ALPHABET}]+", " ")))))
    assert shortest(rows.select(clean_alnum(F.col("q")))) < 0.8 * java


def test_counting_terms_costs_little_more_than_splitting(spark):
    rows = spark.range(20_000).select(F.concat(F.lit(TITLE * 4), "id").alias("q")).cache()
    rows.count()
    words = F.explode(F.split(F.trim(F.lower(F.regexp_replace("q", "[^a-z]+", " "))), " "))
    counted = term_runs(documents(rows, StopList.of(["gì"]), "q", keep=()))
    assert {(r.word, r.tf) for r in counted.limit(15).collect()} >= {("hồ", 4), ("sơ", 4)}
    assert shortest(counted) < 3 * shortest(rows.select(words))


def test_cleaning_takes_little_longer_than_a_plain_replacement(spark):
    text = "Hồ sơ tách thửa sổ hồng năm 2019 cần những giấy tờ gì ở quận Tân Bình? "
    rows = spark.range(20_000).select(F.concat(F.lit(text * 4), "id").alias("q")).cache()
    rows.count()

    def seconds(cleaned):
        took = []
        for _ in range(4):
            start = time.perf_counter()
            rows.select(cleaned).write.format("noop").mode("overwrite").save()
            took.append(time.perf_counter() - start)
        return min(took)

    plain = seconds(F.trim(F.lower(F.regexp_replace("q", "[^a-z]+", " "))))
    assert seconds(clean_cluster(F.col("q"))) < 4 * plain

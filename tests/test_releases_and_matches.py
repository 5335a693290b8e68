"""Matching, tag suggestions, releases, range counts and retraining against plain Python."""

import os
import random

import pytest
from pyspark.sql import functions as F

from asklens.functions.text import clean_alnum
from asklens.operators import records
from asklens.plans import archive, common, jobs, models
from asklens.session import state_folder
from asklens.sinks.versions import next_version, release, served_version


def wordings(spark, rows):
    texts = [(q,) for q in {r.question for r in rows}]
    return {r.q: frozenset(r.c.split()) for r in spark.createDataFrame(texts, "q string").select(
        "q", clean_alnum(F.col("q")).alias("c")).collect()}


def test_versions(spark, scratch):
    base = f"{scratch}/snapshot"
    assert served_version(spark, base) is None
    results = []
    for n in range(3):
        spark.range(n + 1).write.parquet(next_version(spark, base))
        results.append(spark.read.parquet(served_version(spark, base)))
        assert [r.count() for r in results[-2:]] == list(range(max(1, n), n + 2))  # the replaced one stays readable
    failed = next_version(spark, base)
    spark.range(9).write.parquet(f"{failed}/one of two tables")
    assert served_version(spark, base) != failed and next_version(spark, base) != failed
    release(spark, failed)
    assert served_version(spark, base) == failed


def test_results_outlast_other_jobs(spark, tables_dir):
    labelled = models.label_question_topics(spark, tables_dir)
    rows = labelled.count()
    assert models.cluster_sizes_by_label(spark, tables_dir).agg(F.sum("questions")).first()[0] == rows
    models.label_question_topics(spark, tables_dir)
    assert labelled.count() == rows


def test_added_records_give_what_a_whole_refresh_gives(spark, tables_dir, scratch):
    stop_words = f"{tables_dir}/stop_words.parquet"
    records = common.records(spark, tables_dir)
    late = F.coalesce(F.crc32("question") % 3, F.lit(0)) == 0
    records.write.parquet(f"{scratch}/whole/records")
    records.where(~late).write.parquet(f"{scratch}/earlier/records")
    for folder in ("whole", "earlier"):
        jobs.snapshots_from_records(spark, stop_words, f"{scratch}/{folder}")
    jobs.refresh_with_added_records(spark, stop_words, f"{scratch}/earlier", records.where(late), f"{scratch}/new")
    report = jobs.release_report(spark, f"{scratch}/whole", f"{scratch}/new").collect()
    assert len(report) == 4 and all(r.new_rows == r.served_rows > 0 for r in report)
    assert not any(r.added or r.removed or r.changed for r in report)


def test_questions_by_range(spark, tables_dir):
    dated = archive.question_calendar_parts(spark, tables_dir).where("url is not null and month_year is not null")
    urls = {}
    for r in dated.select("month_year", "url").distinct().collect():
        urls.setdefault(r.month_year, set()).add(r.url)
    months = sorted(urls)
    got = {(g.from_month, g.to_month): g.questions for g in archive.distinct_questions_by_range(spark, tables_dir).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for i in range(0, len(months), 7):
        seen = set()
        for b in months[i:]:
            seen |= urls[b]
            assert abs(got[months[i], b] - len(seen)) <= max(0.02 * len(seen), 0.5)
    daily = records.daily_questions(common.records(spark, tables_dir))
    some = records.questions_between(daily, f"{months[0]}-01", "2999-01-01").first()[0]
    assert some == pytest.approx(got[months[0], months[-1]], rel=0.02)
    assert records.questions_between(daily, "1900-01-01", "1900-01-02").first()[0] == 0


def test_retraining_parses_the_questions_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    questions = common.records(spark, folder).select("question").where("question is not null")
    target = next_version(spark, state_folder(spark, "retrained-once", folder))
    report = jobs.retrain_topic_model_job(spark, questions.mapInPandas(counted, "question string"),
                                          common.topic_model_path(spark, folder), f"{folder}/label_catalog.parquet", target)
    rows = questions.count()
    assert report.agg(F.sum("questions")).first()[0] == rows
    assert read.value == 2 * rows  # the other pass only counts them


def test_k_sweep_agrees_with_the_model(spark, tables_dir):
    loss = models.topic_model_loss(spark, tables_dir).first()
    sweep = {r.k: r for r in models.kmeans_k_sweep(spark, tables_dir, range(9, 12)).collect()}
    assert set(sweep) == {9, 10, 11} and all(r.rows == loss.rows for r in sweep.values())
    assert sweep[10].loss == pytest.approx(loss.loss, rel=0.2)

"""Named jobs over stored listing pages, each a function of (spark, tables_dir)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklens.operators import listings as lst
from asklens.plans import common
from asklens.session import run_folder, table_path
from asklens.sinks import publish, snapshot_overwrite, topic_messages
from asklens.sources.listings import extract_articles, read_listing_pages

DEFAULT_TOPICS = ("qa.live", "qa.raw")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listing_pages(spark, table_path(tables_dir, common.PAGES))


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.article_fields(extract_articles(_pages(spark, tables_dir)))


def extract_listing_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article of every stored page with its raw fields and validity flags."""
    return _fields(spark, tables_dir).select(
        "page_id", "position", "has_link", "has_keyword", "question", "url", "tags",
        "created_date")


def ingest_pages(pages: DataFrame, topics: list[str], target: str,
                 fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Extract, validate and number the records of ``pages`` and publish each to every topic.

    Returns the numbered records.  Bad articles are skipped without failing
    their page.
    """
    fields = lst.article_fields(extract_articles(pages))
    numbered = lst.number_records(lst.accepted(fields)).select(
        "page_id", "position", "index_question", "question", "url", "tags", "created_date")
    publish(topic_messages(numbered, list(topics)), target, fmt, options)
    return numbered


def ingest_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question records of the stored pages, numbered and published to both topics."""
    target = run_folder(spark, "published")
    return ingest_pages(_pages(spark, tables_dir), list(DEFAULT_TOPICS), target)


def rejected_listing_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles ingestion skips, with the reason, written to a quarantine table."""
    pages = _pages(spark, tables_dir)
    fields = lst.article_fields(extract_articles(pages))
    bad = lst.rejected(fields).join(pages.select("page_id", "url"), "page_id").select(
        "page_id", "position", "url", "reason")
    target = run_folder(spark, "rejected-articles")
    snapshot_overwrite(bad, target)
    return spark.read.parquet(target)


def listing_page_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored page: articles, accepted, rejected and accepted without a date."""
    pages = _pages(spark, tables_dir)
    fields = lst.article_fields(extract_articles(pages))
    ok = F.col("has_link") & F.col("has_keyword")
    per_page = fields.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum(F.when(ok & ~F.col("has_date"), 1).otherwise(0)).cast("bigint").alias("without_date"))
    joined = pages.select("page_id", "url").join(per_page, "page_id", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return joined.select("page_id", "url", z("articles").alias("articles"),
                         z("accepted").alias("accepted"),
                         (z("articles") - z("accepted")).alias("rejected"),
                         z("without_date").alias("without_date"))


def new_listing_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted page records whose URL the archive does not hold yet, one per URL."""
    recs = lst.accepted(_fields(spark, tables_dir)).where(F.col("url").isNotNull())
    archived = common.records(spark, tables_dir).where(F.col("url").isNotNull()).select("url")
    new = recs.join(lst.archived_urls(recs, archived), "url", "left_anti")
    order = F.struct(F.col("page_id"), F.col("position"))
    first = F.min_by(F.struct("question", "tags", "created_date"), order)
    out = new.groupBy("url").agg(first.alias("_r"), F.count(F.lit(1)).alias("pages"))
    return out.select("url", "_r.question", "_r.tags", "_r.created_date", "pages")


def listing_archive_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored page, how many accepted articles the archive already holds by URL."""
    recs = lst.accepted(_fields(spark, tables_dir)).select("page_id", F.col("url").alias("_url"))
    archived = common.records(spark, tables_dir).where(F.col("url").isNotNull()).select("url")
    known = archived.distinct().select(F.col("url").alias("_url"), F.lit(1).alias("_held"))
    per_page = recs.join(known, "_url", "left").groupBy("page_id").agg(
        F.count(F.lit(1)).alias("accepted"), F.count("_held").alias("archived"))
    joined = _pages(spark, tables_dir).select("page_id", "url").join(per_page, "page_id", "left")
    return joined.fillna(0, ["accepted", "archived"]).select(
        "page_id", "url", "accepted", "archived", (F.col("accepted") - F.col("archived")).alias("added"))


def crawl_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawler run: what it fetched, what was accepted, and which questions were new or edited.

    Stored pages that no run claims form one last row without a run.
    """
    fetches = spark.read.schema("page_id bigint, run_id bigint, fetched_ts timestamp").parquet(
        table_path(tables_dir, common.FETCHES))
    counts = {
        "fetches": fetches.select("run_id", "fetched_ts", F.lit(1).alias("fetches")),
        "pages": listing_page_yield(spark, tables_dir).join(fetches, "page_id", "left").select(
            "run_id", F.lit(1).alias("pages"), "accepted", "rejected"),
    }
    recs = lst.accepted(_fields(spark, tables_dir)).join(fetches, "page_id", "left")
    seen = lst.sighting_changes(recs)
    archived = common.records(spark, tables_dir).select("url").where(F.col("url").isNotNull()).distinct()
    counts["new"] = seen.where("first").join(archived, "url", "left_anti").select(
        "run_id", F.lit(1).alias("new_questions"))
    counts["edited"] = seen.where("edited").select("run_id", "url").distinct().select(
        "run_id", F.lit(1).alias("edited_questions"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts.values())
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "fetches", "pages", "accepted", "rejected", "new_questions", "edited_questions")]
    return parts.groupBy("run_id").agg(F.min("fetched_ts").alias("started"), *totals).orderBy(
        F.col("started").asc_nulls_last(), F.col("run_id").asc_nulls_last())

"""From extracted articles to validated, numbered question records.

An article is accepted when it has a link and a keyword element; a missing
date becomes ``N/A``.  Accepted records are numbered 0, 1, 2, ... by page
id, then position, across all pages, without a one-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asklens.functions.text import clean_title, collapse_space
from asklens.operators.indexing import global_index

NO_LINK = "no_link"
NO_KEYWORD = "no_keyword"
MISSING_DATE = "N/A"


def article_fields(articles: DataFrame) -> DataFrame:
    """Cleaned fields of every article; null where the source element is missing.

    ``question`` is the first link's title with CR/LF deleted and outer white
    space stripped ("" when the title is missing); ``tags`` are the keyword
    spans with white space collapsed; ``created_date`` the collapsed date text.
    """
    question = F.when(F.col("has_link"), F.coalesce(clean_title(F.col("title")), F.lit("")))
    url = F.when(F.col("has_link"), F.col("href"))
    tags = F.when(F.col("has_keyword"), F.transform("spans", collapse_space))
    date = F.when(F.col("has_date"), collapse_space(F.col("date_text")))
    return articles.select("page_id", F.col("position").cast("int"), "has_link", "has_keyword",
                           "has_date", question.alias("question"), url.alias("url"),
                           tags.alias("tags"), date.alias("created_date"))


def accepted(fields: DataFrame) -> DataFrame:
    """Articles with a link and a keyword element; a missing date reads ``N/A``."""
    ok = fields.where(F.col("has_link") & F.col("has_keyword"))
    return ok.withColumn("created_date", F.coalesce(F.col("created_date"), F.lit(MISSING_DATE)))


def rejected(fields: DataFrame) -> DataFrame:
    """Articles ingestion skips, with ``no_link`` or ``no_keyword``."""
    bad = fields.where(~(F.col("has_link") & F.col("has_keyword")))
    reason = F.when(~F.col("has_link"), F.lit(NO_LINK)).otherwise(F.lit(NO_KEYWORD))
    return bad.select("page_id", "position", reason.alias("reason"))


def number_records(records: DataFrame) -> DataFrame:
    """Add ``index_question``: 0-based order of (page_id, position) over all rows."""
    order = [F.col("page_id").asc(), F.col("position").asc()]
    return global_index(records, order, "index_question").withColumn(
        "index_question", F.col("index_question").cast("int"))


def archived_urls(records: DataFrame, archive_urls: DataFrame) -> DataFrame:
    """The distinct URLs of ``records`` that also occur in ``archive_urls``.

    ``distinct`` comes first: it folds the many copies of a re-crawled URL in
    the tasks that read them, so a hot URL reaches the join once.
    """
    urls = records.select("url").where(F.col("url").isNotNull()).distinct()
    return archive_urls.distinct().join(urls, "url", "left_semi")


def sighting_changes(sightings: DataFrame) -> DataFrame:
    """Compare each sighting of a URL with the one just before it.

    ``sightings`` has ``(url, fetched_ts, page_id, position, question, tags, run_id)``.  Adds ``first``
    (no earlier sighting) and ``edited`` (question or tags differ from the earlier one).  Neighbours
    meet by their number in one global order, so a question pinned to every page is spread over tasks.
    """
    order = [F.col("url").asc(), F.col("fetched_ts").asc_nulls_last(), F.col("page_id").asc(),
             F.col("position").asc()]
    placed = global_index(sightings.where(F.col("url").isNotNull()), order, "_at")
    earlier = placed.select((F.col("_at") + 1).alias("_at"), F.col("url").alias("_url"),
                            F.struct("question", "tags").alias("_earlier"))
    both = placed.join(earlier, "_at", "left")
    again = F.col("_url").eqNullSafe(F.col("url"))
    return both.select("url", "run_id", (~again).alias("first"),
                       (again & (F.col("_earlier") != F.struct("question", "tags"))).alias("edited"))

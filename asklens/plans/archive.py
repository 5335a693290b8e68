"""Named jobs over the question archive, each a function of (spark, tables_dir).

``tables_dir`` holds the input tables as Parquet: ``question_archive``,
``stop_words`` and ``label_catalog``.  Jobs that write snapshots put them in a
fresh folder under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklens.functions.dates import created_at, month_year
from asklens.functions.records import encode_record
from asklens.functions.text import VI_LOWER, clean_alnum, clean_cluster, clean_terms, split_words
from asklens.operators import records as rec_ops
from asklens.operators import words
from asklens.operators.compounds import compound_counts
from asklens.operators.tagging import suggest_tags
from asklens.operators.words import count_by, rank_by_count, tag_occurrences, top_per_group
from asklens.plans import common, jobs
from asklens.session import run_folder, state_folder, table_path
from asklens.sinks import publish, snapshot_overwrite, topic_messages
from asklens.sinks.versions import next_version, release
from asklens.sources.archive import archive_stream, read_archive
from asklens.sources.catalog import read_stop_words
from asklens.sources.feed import ARCHIVE_TOPIC, feed_records, read_feed
from asklens.streaming.counts import ArchiveCounts, read_archive_counts
from asklens.streaming.sinks import await_all, start_upserts


# DuckDB SQL over the stop_words table stating exactly what
# ``effective_stop_words`` returns; the tests compare the two.
EFFECTIVE_STOP_WORDS_SQL = f"""
SELECT word, count(*) AS entries,
       word <> '' AND regexp_matches(word, '^[a-z0-9{VI_LOWER}]+$') AS can_match
FROM stop_words WHERE word IS NOT NULL GROUP BY word
"""


# Relative standard deviation of the distinct-count sketches: 2^16 registers
# (about 48 KB per group), small enough per group and precise enough that
# small groups come out exact.
APPROX_RSD = 0.005


def _archive(tables_dir: str) -> str:
    return table_path(tables_dir, common.ARCHIVE)


def _snapshot(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where this run writes its snapshot; results of earlier runs stay readable."""
    return next_version(spark, state_folder(spark, name, _archive(tables_dir)))


def parse_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every archive row, stored as a columnar table."""
    return jobs.store_records_job(spark, _archive(tables_dir), _snapshot(spark, tables_dir, "records"))


def batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked content-word counts over all archived questions (snapshot replaced)."""
    target = _snapshot(spark, tables_dir, "wordcount")
    jobs.word_count_job(spark, _archive(tables_dir), table_path(tables_dir, common.STOP_WORDS),
                        target)
    return rank_by_count(spark.read.parquet(target), key="word")


def batch_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked normalised-tag counts over all archived questions (snapshot replaced)."""
    target = _snapshot(spark, tables_dir, "tagcount")
    jobs.tag_count_job(spark, _archive(tables_dir), target)
    return rank_by_count(spark.read.parquet(target), key="tag")


def question_calendar_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per URL with calendar parts, written keyed by URL."""
    target = _snapshot(spark, tables_dir, "calendar")
    jobs.calendar_job(spark, _archive(tables_dir), target)
    return spark.read.parquet(target)


def tfidf_distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words ranked by mean TF-IDF over the questions containing them."""
    target = _snapshot(spark, tables_dir, "tfidf")
    jobs.tfidf_job(spark, _archive(tables_dir), table_path(tables_dir, common.STOP_WORDS), target)
    return rank_by_count(spark.read.parquet(target), "avg_tfidf", key="word")


def encode_question_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with its JSON message text (null fields kept, text unescaped)."""
    recs = common.records(spark, tables_dir)
    return recs.select("*", encode_record().alias("value"))


def unparsable_archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows that are not one JSON object, with the kind of fault (quarantined)."""
    return jobs.unparsable_job(spark, _archive(tables_dir), _snapshot(spark, tables_dir, "quarantine"))


def record_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of data-quality counts over the archive."""
    return rec_ops.quality_summary(read_archive(spark, _archive(tables_dir)))


def latest_record_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per URL, the greatest by crawl counter, with its number of copies."""
    recs = common.records(spark, tables_dir)
    return rec_ops.latest_per_url(recs, copies=True).select(
        "url", "index_question", "question", "tags", "created_date", "copies")


def duplicate_url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs recorded more than once and how their copies differ."""
    return rec_ops.duplicate_urls(common.records(spark, tables_dir, keep_text=True))


def question_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with month, year and month_year, no deduplication."""
    return rec_ops.with_calendar(common.records(spark, tables_dir))


def lenient_created_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict and lenient readings of every distinct creation-date text."""
    recs = common.records(spark, tables_dir).where(F.col("created_date").isNotNull())
    counted = count_by(recs, "created_date").withColumnRenamed("count", "rows")
    return counted.select("created_date", "rows",
                          created_at(F.col("created_date")).alias("strict_ts"),
                          created_at(F.col("created_date"), lenient=True).alias("lenient_ts"))


def monthly_question_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct questions (one per URL) and raw records per creation month."""
    recs = common.records(spark, tables_dir)
    index = jobs.calendar_index(recs).select("month_year", F.lit(1).alias("q"), F.lit(0).alias("r"))
    raw = recs.select(month_year(created_at(F.col("created_date"))).alias("month_year"),
                      F.lit(0).alias("q"), F.lit(1).alias("r"))
    both = index.unionByName(raw)
    return both.groupBy("month_year").agg(F.sum("q").cast("bigint").alias("questions"),
                                          F.sum("r").cast("bigint").alias("records"))


def question_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three cleaned forms of each question."""
    stop = common.stop_list(spark, tables_dir)
    recs = common.records(spark, tables_dir)
    return recs.select("question", clean_alnum(F.col("question")).alias("clean_alnum"),
                       clean_terms(F.col("question"), stop.words).alias("clean_terms"),
                       clean_cluster(F.col("question")).alias("clean_cluster"))


def effective_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stop-list entry, how often it is listed, and whether it can match a token."""
    stops = read_stop_words(spark, table_path(tables_dir, common.STOP_WORDS)).where(
        F.col("word").isNotNull())
    counted = stops.groupBy("word").agg(F.count(F.lit(1)).alias("entries"))
    # A token never holds a space, so a phrase can never match even though
    # cleaning leaves it unchanged.
    can = ((F.col("word") != "") & ~F.col("word").contains(" ")
           & (clean_alnum(F.col("word")) == F.col("word")))
    return counted.select("word", "entries", can.alias("can_match"))


def raw_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each raw tag, exactly as stored."""
    return words.tag_counts(common.records(spark, tables_dir), normalize=False)


def tag_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each normalised tag, the raw spellings folding into it and their counts."""
    occ = tag_occurrences(common.records(spark, tables_dir), normalize=True, raw_col="raw_tag")
    return count_by(occ, ["tag", "raw_tag"])


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records carrying each unordered pair of different normalised tags."""
    return words.tag_pairs(common.records(spark, tables_dir))


def deduplicated_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content-word counts over one record per URL."""
    kept = rec_ops.latest_per_url(common.records(spark, tables_dir))
    return words.word_counts(kept, common.stop_list(spark, tables_dir))


def deduplicated_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised-tag counts over one record per URL."""
    kept = rec_ops.latest_per_url(common.records(spark, tables_dir))
    return words.tag_counts(kept)


def top_words_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent content words of the questions bearing each tag."""
    recs = common.records(spark, tables_dir)
    tagged = recs.select("question", F.explode(words.distinct_tags(recs)).alias("tag"))
    occ = words.word_occurrences(tagged, common.stop_list(spark, tables_dir), keep=("tag",))
    return top_per_group(count_by(occ, ["tag", "word"]), "tag", 10)


def top_words_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent content words of questions created in each month."""
    recs = common.records(spark, tables_dir).select(
        "question", month_year(created_at(F.col("created_date"))).alias("month_year"))
    recs = recs.where(F.col("month_year").isNotNull())
    occ = words.word_occurrences(recs, common.stop_list(spark, tables_dir), keep=("month_year",))
    return top_per_group(count_by(occ, ["month_year", "word"]), "month_year", 10)


def monthly_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised tag occurrences per creation month."""
    recs = common.records(spark, tables_dir).select(
        "tags", month_year(created_at(F.col("created_date"))).alias("month_year"))
    occ = tag_occurrences(recs, normalize=True, keep=("month_year",))
    return count_by(occ, ["month_year", "tag"])


def tag_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's share of its month's tag occurrences, with the change from the month before."""
    return words.monthly_shares(monthly_tag_counts(spark, tables_dir).where(
        F.col("month_year").isNotNull()))


def compound_word_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring syllables that go together far more often than chance, best first.

    Vietnamese puts spaces between syllables; these pairs are likely words.  Each wording counts once.
    """
    texts = common.records(spark, tables_dir).select(clean_alnum(F.col("question")).alias("text"))
    distinct = texts.where(F.col("text") != "").distinct()
    return rank_by_count(words.compound_words(distinct, "text"), "score", key="phrase")


def compound_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked content words over all archived questions, with compounds of two syllables kept whole."""
    texts = common.records(spark, tables_dir).select(clean_alnum(F.col("question")).alias("text"))
    return rank_by_count(compound_counts(texts, common.stop_list(spark, tables_dir)), key="word")


def question_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct question texts and tag sets of every re-crawled URL, in crawl order."""
    return rec_ops.edit_versions(common.records(spark, tables_dir))


def nightly_batch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every serving snapshot from one parse of the archive; a row per snapshot."""
    version = next_version(spark, state_folder(spark, "nightly", _archive(tables_dir)))
    report = jobs.batch_refresh_job(spark, _archive(tables_dir), table_path(tables_dir, common.STOP_WORDS), version)
    release(spark, version)
    return report


def release_serving_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release all serving snapshots anew with the messages archived since, and report what changes.

    The served release holds the archive alone.  The new one is written beside it and taken into use
    only when all its snapshots are complete.
    """
    base = state_folder(spark, "releases", _archive(tables_dir))
    stop_words = table_path(tables_dir, common.STOP_WORDS)
    served = next_version(spark, base)
    jobs.batch_refresh_job(spark, _archive(tables_dir), stop_words, served)
    release(spark, served)
    arrived = feed_records(read_feed(spark, table_path(tables_dir, common.FEED)).where(
        F.col("topic") == ARCHIVE_TOPIC), keep=())
    new = next_version(spark, base)
    jobs.refresh_with_added_records(spark, stop_words, served, arrived, new)
    release(spark, new)
    return jobs.release_report(spark, served, new)


def refresh_counts_from_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, tag and monthly question counts, brought up to date from archive files not read before."""
    base = state_folder(spark, "archive-counts", _archive(tables_dir), per_version=True)
    query = start_upserts(archive_stream(spark, _archive(tables_dir)), ArchiveCounts(f"{base}/data"),
                          f"{base}/checkpoint", "append", {"availableNow": True}, name="archive_counts")
    await_all(spark, [query])
    return read_archive_counts(spark, f"{base}/data", common.stop_list(spark, tables_dir))


def heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content words making up at least 0.1% of all word occurrences.

    Counts are exact (partial aggregation absorbs the hot words), so the
    reported count has no error; the total comes from a scalar subquery.
    """
    counts = words.word_counts(common.records(spark, tables_dir), common.stop_list(spark, tables_dir))
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(0.001) * total).select(
        "word", "count", (F.col("count") / total).alias("share"))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact word occurrences and an HLL++ estimate of distinct content words."""
    occ = words.word_occurrences(common.records(spark, tables_dir), common.stop_list(spark, tables_dir))
    return occ.agg(F.count(F.lit(1)).alias("occurrences"),
                   F.approx_count_distinct("word", APPROX_RSD).alias("distinct_words"))


def approx_distinct_urls_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct URLs per creation month (HLL++, 0.5% relative error)."""
    recs = common.records(spark, tables_dir).where(F.col("url").isNotNull())
    staged = recs.select("url", month_year(created_at(F.col("created_date"))).alias("month_year"))
    return staged.groupBy("month_year").agg(F.approx_count_distinct("url", APPROX_RSD).alias("urls"))


def distinct_questions_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct questions created in every range of whole months, from stored daily summaries.

    Any other range of days can be asked of the same summaries with ``records.questions_between``.
    """
    target = _snapshot(spark, tables_dir, "daily-questions")
    snapshot_overwrite(rec_ops.daily_questions(common.records(spark, tables_dir)), target)
    return rec_ops.questions_by_month_range(spark.read.parquet(target))


def suggest_missing_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tag for each archived question without one, and for held-out tagged ones as a check."""
    latest = rec_ops.latest_per_url(common.records(spark, tables_dir))
    return suggest_tags(latest)


def approx_question_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of question length in words."""
    recs = common.records(spark, tables_dir).where(F.col("question").isNotNull())
    length = F.size(F.filter(split_words(clean_alnum(F.col("question"))), lambda t: t != ""))
    qs = [0.5, 0.9, 0.99]
    est = recs.select(length.alias("n")).agg(
        F.percentile_approx("n", qs, 10_000).alias("w"))
    return est.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.col("w").alias("words")))).select(
        F.col("q").cast("double"), F.col("words").cast("bigint"))


def replay_archive_to_topics(spark: SparkSession, tables_dir: str,
                             topics: tuple[str, ...] = ("qa.live", "qa.raw")) -> DataFrame:
    """Publish every non-null archive row to each listed topic; returns what was sent.

    The rows sent per topic are stored beside the messages.
    """
    raw = read_archive(spark, _archive(tables_dir)).where(F.col("json_str").isNotNull())
    messages = topic_messages(raw, list(topics), value="json_str")
    target = run_folder(spark, "replay")
    publish(messages, f"{target}/messages")
    sent = spark.read.schema("value binary, topic string").parquet(f"{target}/messages").select(
        "topic", "value")
    snapshot_overwrite(replay_report(sent), f"{target}/report")
    return sent


def replay_report(messages: DataFrame) -> DataFrame:
    """Rows sent per topic."""
    return messages.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))

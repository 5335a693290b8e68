"""Record-level operators: one record per URL, calendar parts, quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asklens.functions.dates import calendar_parts, created_at
from asklens.functions.records import is_json_object, json_variant


def latest_per_url(records: DataFrame, order: tuple[str, ...] = (
        "index_question", "question", "tags", "created_date"),
        copies: bool = False) -> DataFrame:
    """Keep one record per non-null URL: the greatest by ``order``, nulls lowest.

    One aggregation keyed by URL.  The hot URL of a pinned question is
    absorbed by partial aggregation: each task keeps only its own best row
    per URL before the shuffle, so no group is ever collected whole.
    """
    payload = [c for c in ("index_question", "question", "tags", "created_date")
               if c in records.columns]
    rest = [c for c in records.columns if c not in payload and c != "url"]
    # Struct comparison is field by field with nulls lowest, which is the
    # order wanted; the fields that don't decide follow in the same struct.
    key = F.struct(*order, *[F.col(c) for c in payload + rest if c not in order])
    aggs = [F.max(key).alias("_best")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = records.where(F.col("url").isNotNull()).groupBy("url").agg(*aggs)
    cols = [F.col("url")] + [F.col(f"_best.{c}").alias(c) for c in payload + rest]
    if copies:
        cols.append(F.col("copies"))
    return out.select(*cols)


def with_calendar(records: DataFrame, date_col: str = "created_date",
                  lenient: bool = False) -> DataFrame:
    """Add ``month``, ``year`` and ``month_year`` read from the creation date."""
    ts = created_at(F.col(date_col), lenient=lenient)
    return records.select("*", *calendar_parts(ts))


def fault_kind(text: Column, variant: Column | None = None) -> Column:
    """Why a text is not one JSON object: null, blank, not_object or malformed.

    Null for a JSON object, and for a null text (which the caller keeps).
    ``variant`` is the text already parsed, when the caller has it.
    """
    v = json_variant(text) if variant is None else variant
    return (F.when(text.isNull(), F.lit(None))
            .when(text.rlike(r"(?U)^\s*$"), F.lit("blank"))
            .when(v.isNull(), F.lit("malformed"))
            .when(is_json_object(text, v), F.lit(None))
            .otherwise(F.lit("not_object")))


def unparsable_rows(raw: DataFrame, text_col: str = "json_str") -> DataFrame:
    """Archive rows whose text is not one JSON object, with the kind of fault."""
    staged = raw.select(F.col(text_col).alias("json_str"), fault_kind(F.col(text_col)).alias("reason"))
    return staged.where(F.col("json_str").isNull() | F.col("reason").isNotNull())


def quality_summary(raw: DataFrame, text_col: str = "json_str") -> DataFrame:
    """One row of data-quality counts over the whole archive.

    A single aggregation: every count is conditional and the distinct
    URL count is exact.
    """
    from asklens.functions.records import record_from_variant

    staged = raw.select(F.col(text_col).alias("_t"), json_variant(F.col(text_col)).alias("_v"))
    rec = staged.select(
        F.col("_t"),
        fault_kind(F.col("_t"), F.col("_v")).alias("_reason"),
        *record_from_variant(F.col("_t"), F.col("_v")))
    strict = created_at(F.col("created_date"))

    def n(cond: Column) -> Column:
        return F.count_if(cond)

    return rec.agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("_t").isNull() | F.col("_reason").isNotNull()).alias("unparsable"),
        n(F.col("question").isNull()).alias("null_question"),
        n(F.col("question").isNotNull()
          & (F.regexp_replace("question", r"(?U)\s+", "") == "")).alias("empty_question"),
        n(F.col("url").isNull()).alias("null_url"),
        n(F.col("tags").isNull()).alias("null_tags"),
        n(F.size("tags") == 0).alias("empty_tags"),
        n(F.col("created_date") == "N/A").alias("na_date"),
        n(F.col("created_date").isNotNull() & (F.col("created_date") != "N/A")
          & strict.isNull()).alias("bad_date"),
        F.count_distinct("url").alias("distinct_urls"),
    )


def duplicate_urls(records_with_text: DataFrame) -> DataFrame:
    """URLs recorded at least twice, with how their copies differ."""
    r = records_with_text.where(F.col("url").isNotNull())
    return (r.groupBy("url")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("json_str").alias("_distinct_text"),
                 F.count_distinct("question").alias("distinct_questions"),
                 F.count_distinct("created_date").alias("distinct_dates"))
            .where(F.col("rows") >= 2)
            .select("url", "rows", (F.col("rows") - F.col("_distinct_text")).alias("exact_repeats"),
                    "distinct_questions", "distinct_dates"))


def edit_versions(records: DataFrame) -> DataFrame:
    """Versions of every URL recorded more than once: distinct pairs of question and tag set.

    Versions are numbered by the least crawl counter, then by text and tags, nulls first.  Copies are
    counted before the URL's versions meet, so a re-crawled page brings one row per version.
    """
    versions = (records.where(F.col("url").isNotNull())
                .select("url", "question", F.sort_array(F.array_distinct("tags")).alias("tags"), "index_question")
                .groupBy("url", "question", "tags")
                .agg(F.min("index_question").alias("first_index"), F.count(F.lit(1)).alias("records")))
    order = Window.partitionBy("url").orderBy("first_index", "question", "tags")
    numbered = versions.select("*", F.row_number().over(order).alias("version"),
                               F.sum("records").over(Window.partitionBy("url")).alias("_copies"))
    return numbered.where(F.col("_copies") > 1).select(
        "url", "version", "question", "tags", "first_index", "records")


#: Sketches of 2^16 registers estimate within about 0.4%, one standard deviation.
SKETCH_BITS = 16


def daily_questions(records: DataFrame) -> DataFrame:
    """``(day, urls)``: a mergeable sketch of the distinct URLs of each creation day, at most 64 KB each."""
    day = F.to_date(created_at(F.col("created_date")))
    return (records.where(F.col("url").isNotNull()).select(day.alias("day"), "url").where(F.col("day").isNotNull())
            .groupBy("day").agg(F.hll_sketch_agg("url", SKETCH_BITS).alias("urls")))


def questions_between(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``(questions)``: distinct URLs created from one day to another, both included, from daily sketches."""
    return daily.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("urls")), F.lit(0)).cast("bigint").alias("questions"))


def questions_by_month_range(daily: DataFrame) -> DataFrame:
    """``(from_month, to_month, questions)`` for all ranges between months that have questions.

    Each range adds one month's sketch to the range before it, so the work grows with the number of
    ranges, never with the archive.
    """
    months = daily.groupBy(F.date_format("day", "yyyy-MM").alias("to_month")).agg(
        F.hll_union_agg("urls").alias("urls"))
    ranges = months.join(months.select(F.col("to_month").alias("from_month")), F.col("from_month") <= F.col("to_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select("from_month", "to_month",
                         F.hll_sketch_estimate(F.hll_union_agg("urls").over(so_far)).cast("bigint").alias("questions"))

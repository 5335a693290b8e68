"""Word and tag occurrences and their counts.

Counting is always a hash aggregation with map-side partial counts, so a
hot word or tag (the pinned question is a tenth of all rows) is reduced in
every task before the shuffle.  Stop words are removed with a literal set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asklens.functions.text import clean_alnum, normalize_tag, split_words
from asklens.sources.catalog import StopList


def word_occurrences(df: DataFrame, stop: StopList, text_col: str = "question",
                     keep: tuple[str, ...] = (), cleaner=clean_alnum) -> DataFrame:
    """One row ``(*keep, word)`` per content-word occurrence of ``text_col``.

    The text is cleaned (letters and digits by default), split on single
    spaces, and empty tokens and stop words are dropped.
    """
    tokens = split_words(cleaner(F.col(text_col)))
    stops = sorted(stop.words)
    kept = F.filter(tokens, (lambda t: (t != "") & ~t.isin(stops)) if stops
                    else (lambda t: t != ""))
    return df.select(*keep, F.explode(kept).alias("word"))


def count_by(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Occurrences per key (``count`` bigint); null keys form one group."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def rank_by_count(df: DataFrame, measure: str = "count", key: str | None = None) -> DataFrame:
    """Order a whole result by its measure, descending, then by key."""
    order = [F.col(measure).desc()]
    if key is not None:
        order.append(F.col(key).asc_nulls_last())
    return df.orderBy(*order)


def word_counts(records: DataFrame, stop: StopList, text_col: str = "question") -> DataFrame:
    """``(word, count)``: occurrences of each content word over all rows."""
    return count_by(word_occurrences(records, stop, text_col), "word")


def tag_occurrences(records: DataFrame, normalize: bool = True, keep: tuple[str, ...] = (),
                    raw_col: str | None = None) -> DataFrame:
    """One row ``(*keep, tag)`` per tag element; null and empty arrays give none.

    ``normalize`` trims U+0020 and lower-cases, as the batch jobs do; the live
    counts keep tags raw.  ``raw_col`` also keeps the element as stored.
    """
    occ = records.select(*keep, F.explode("tags").alias("_raw"))
    cols = [F.col(k) for k in keep]
    cols.append((normalize_tag(F.col("_raw")) if normalize else F.col("_raw")).alias("tag"))
    if raw_col:
        cols.append(F.col("_raw").alias(raw_col))
    return occ.select(*cols)


def tag_counts(records: DataFrame, normalize: bool = True) -> DataFrame:
    """``(tag, count)`` over all tag elements; "" and null are groups."""
    return count_by(tag_occurrences(records, normalize), "tag")


def distinct_tags(records: DataFrame, keep: tuple[str, ...] = ()) -> Column:
    """Normalised tags of each record, null and empty ones dropped, once each."""
    return F.array_distinct(F.filter(F.transform("tags", normalize_tag),
                                     lambda t: t.isNotNull() & (t != "")))


def tag_pairs(records: DataFrame) -> DataFrame:
    """Records per unordered pair of different normalised tags.

    Pairs are formed inside each record only, one tag at a time, so that even
    a record with thousands of tags never holds all its pairs at once.  They
    are counted with partial aggregation; no join pairs records.
    """
    tags = F.array_sort(F.filter(F.transform("tags", normalize_tag),
                                 lambda t: t.isNotNull() & (t != "")))
    firsts = (records.select(F.array_distinct(tags).alias("_t"))
              .select("_t", F.posexplode("_t").alias("_at", "tag_a")))
    pairs = firsts.select("tag_a", F.explode(F.slice("_t", F.col("_at") + 2, F.size("_t"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("records"))


def top_per_group(counts: DataFrame, group: str | list[str], n: int = 10,
                  measure: str = "count", item: str = "word") -> DataFrame:
    """The ``n`` items with greatest measure in each group, ties by item; ``rank`` 1..n.

    Counts are already aggregated, so each group holds one row per distinct
    item.  Ranking with ``row_number`` and keeping ``rank <= n`` lets Spark
    plan a partial group limit before the shuffle: each task sends at most
    ``n`` rows per group, so a hot group (a tag on a quarter of all records)
    never gathers its whole vocabulary in one task.
    """
    groups = [group] if isinstance(group, str) else group
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*groups, F.col("rank").cast("int"), item, measure)


def monthly_shares(counts: DataFrame) -> DataFrame:
    """Each tag's ``share`` of its month's occurrences, and its ``change`` from the month before.

    ``counts`` has ``(month_year, tag, count)``.  A tag new to a month had a share of 0 before; when
    the month before has no occurrences at all, the change is null.
    """
    totals = counts.groupBy("month_year").agg(F.sum("count").alias("_total"))
    before = F.date_format(F.add_months(F.to_date(F.concat("month_year", F.lit("-01"))), -1), "yyyy-MM")
    months = totals.withColumn("_before", before).join(
        totals.select(F.col("month_year").alias("_before"), F.lit(True).alias("_known")), "_before", "left")
    shares = counts.join(months, "month_year").withColumn("share", F.col("count") / F.col("_total"))
    w = Window.partitionBy("tag").orderBy("month_year")
    earlier = F.when(F.lag("month_year").over(w) == F.col("_before"), F.lag("share").over(w)).otherwise(0.0)
    return shares.select("month_year", "tag", "count", "share",
                         F.when(F.col("_known"), F.col("share") - earlier).alias("change"))


def compound_words(texts: DataFrame, text_col: str, min_texts: int = 3) -> DataFrame:
    """Neighbouring tokens found in at least ``min_texts`` texts, scored by how often they go together.

    The score is pointwise mutual information normalised to at most 1, which means that neither token
    occurs without the other.  ``texts`` holds cleaned, distinct, non-empty texts.
    """
    tokens = split_words(F.col(text_col))
    pairs = F.zip_with(F.slice(tokens, 1, F.size(tokens) - 1), F.slice(tokens, 2, F.size(tokens)),
                       lambda a, b: F.concat_ws(" ", a, b))
    staged = texts.where(F.col(text_col).contains(" ")).select(pairs.alias("_pairs"))
    # One row per occurrence, and one per text that has the pair; both shrink before the shuffle.
    seen = F.concat(
        F.transform("_pairs", lambda p: F.struct(p.alias("phrase"), F.lit(1).alias("n"), F.lit(0).alias("texts"))),
        F.transform(F.array_distinct("_pairs"),
                    lambda p: F.struct(p.alias("phrase"), F.lit(0).alias("n"), F.lit(1).alias("texts"))))
    counts = (staged.select(F.inline(seen)).groupBy("phrase")
              .agg(F.sum("n").alias("count"), F.sum("texts").alias("_texts"))
              .withColumn("_a", F.substring_index("phrase", " ", 1))
              .withColumn("_b", F.substring_index("phrase", " ", -1)))
    first = counts.groupBy("_a").agg(F.sum("count").cast("double").alias("_na"))
    second = counts.groupBy("_b").agg(F.sum("count").cast("double").alias("_nb"))
    total = counts.select(F.sum("count").cast("double")).scalar()
    scored = (counts.where(F.col("_texts") >= min_texts).join(first, "_a").join(second, "_b")
              .withColumn("_n", total))
    score = F.when(F.col("_n") == F.col("count"), 1.0).otherwise(
        F.ln(F.col("count") * F.col("_n") / (F.col("_na") * F.col("_nb"))) / F.ln(F.col("_n") / F.col("count")))
    return scored.select("phrase", "count", score.alias("score"))

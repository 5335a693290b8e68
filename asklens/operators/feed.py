"""Reports over stored feed messages: offsets, lateness, retries and topic gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asklens.functions.dates import created_at
from asklens.functions.records import decode_payload
from asklens.operators.indexing import global_index
from asklens.sources.feed import ARCHIVE_TOPIC, LIVE_TOPIC


def offset_ranges(feed: DataFrame) -> DataFrame:
    """Per (topic, part_no): messages, null values, offset range, gaps and time range."""
    return (feed.groupBy("topic", "part_no")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint")
                 .alias("null_values"),
                 F.min("msg_offset").alias("min_offset"),
                 F.max("msg_offset").alias("max_offset"),
                 F.count_distinct("msg_offset").alias("_distinct"),
                 F.min("msg_ts").alias("first_ts"),
                 F.max("msg_ts").alias("last_ts"))
            .select("topic", "part_no", "messages", "null_values", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct"))
                    .alias("missing"), "first_ts", "last_ts"))


def late_messages(feed: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Messages whose time is earlier than that of some smaller offset in their partition.

    ``lateness_us`` is the running maximum of ``msg_ts`` over strictly smaller
    offsets minus the message's own time.  A topic partition can be a large
    share of all messages, so it is not ranked as one group: offsets are cut
    into blocks of ``block``; each block is scanned on its own, and the
    maximum time of all earlier blocks of the partition (one row per block)
    is joined back.
    """
    staged = feed.select("topic", "part_no", "msg_offset", "msg_ts",
                         F.floor(F.col("msg_offset") / F.lit(block)).alias("_blk"))
    blocks = staged.groupBy("topic", "part_no", "_blk").agg(F.max("msg_ts").alias("_bmax"))
    bw = (Window.partitionBy("topic", "part_no").orderBy("_blk")
          .rowsBetween(Window.unboundedPreceding, -1))
    before = blocks.select("topic", "part_no", "_blk", F.max("_bmax").over(bw).alias("_before"))
    w = (Window.partitionBy("topic", "part_no", "_blk").orderBy("msg_offset")
         .rowsBetween(Window.unboundedPreceding, -1))
    inner = staged.withColumn("_inner", F.max("msg_ts").over(w))
    joined = inner.join(before, ["topic", "part_no", "_blk"], "left")
    prior = F.greatest(F.col("_inner"), F.col("_before"))
    late = joined.withColumn("_prior", prior).where(F.col("_prior") > F.col("msg_ts"))
    lateness = F.unix_micros(F.col("_prior")) - F.unix_micros(F.col("msg_ts"))
    return late.select("topic", "part_no", "msg_offset", "msg_ts", lateness.alias("lateness_us"))


def repeated_values(feed: DataFrame) -> DataFrame:
    """Values delivered at least twice on a topic, with copies and time range."""
    grouped = (feed.where(F.col("value").isNotNull())
               .groupBy("topic", "value")
               .agg(F.count(F.lit(1)).alias("copies"), F.min("msg_ts").alias("first_ts"),
                    F.max("msg_ts").alias("last_ts"))
               .where(F.col("copies") >= 2))
    return grouped.select("topic", decode_payload(F.col("value")).alias("json_str"), "copies",
                          "first_ts", "last_ts")


def delivery_gaps(feed: DataFrame, live: str = LIVE_TOPIC, raw: str = ARCHIVE_TOPIC) -> DataFrame:
    """Values whose number of copies differs between the live and archive topics."""
    two = feed.where(F.col("value").isNotNull() & F.col("topic").isin(live, raw))
    grouped = two.groupBy("value").agg(
        F.sum(F.when(F.col("topic") == live, 1).otherwise(0)).cast("bigint").alias("live_copies"),
        F.sum(F.when(F.col("topic") == raw, 1).otherwise(0)).cast("bigint").alias("raw_copies"))
    return grouped.where(F.col("live_copies") != F.col("raw_copies")).select(
        decode_payload(F.col("value")).alias("json_str"), "live_copies", "raw_copies")


def latest_message_per_url(records: DataFrame) -> DataFrame:
    """One parsed message per non-null url: greatest (msg_ts, part_no, msg_offset)."""
    order = F.struct("msg_ts", "part_no", "msg_offset")
    payload = F.struct("question", "tags", "created_date", "msg_ts")
    return (records.where(F.col("url").isNotNull())
            .groupBy("url").agg(F.max_by(payload, order).alias("_m"))
            .select("url", "_m.question", "_m.tags", "_m.created_date", "_m.msg_ts"))


CRAWLER_UTC_HOURS = 7  # creation times are local to the site, at UTC+7


def creation_lag(records: DataFrame) -> DataFrame:
    """How far broker time lies behind creation time, per topic partition and UTC hour.

    The exact median comes from positions in one global order of all lags, so an hour with very many
    messages is spread over tasks like any other rows.
    """
    keys = ["topic", "part_no", "hour"]
    sent = F.unix_micros("msg_ts")
    hour_us = 3_600_000_000
    made = created_at(F.col("created_date"))
    made_s = (F.unix_date(made.cast("date")).cast("bigint") * 86_400 + F.hour(made) * 3600
              + F.minute(made) * 60 - CRAWLER_UTC_HOURS * 3600)
    lags = records.select("topic", "part_no", F.timestamp_micros(sent - F.pmod(sent, F.lit(hour_us))).alias("hour"),
                          (sent - made_s * 1_000_000).alias("_lag"))
    # Undated messages come last within their hour and don't move the positions of the others.
    order = [*[F.col(k).asc() for k in keys], F.col("_lag").asc_nulls_last()]
    placed = global_index(lags, order, "_at")
    hours = placed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"), F.count("_lag").alias("dated"), F.min("_at").alias("_first"),
        F.min("_lag").alias("min_lag_us"), F.max("_lag").alias("max_lag_us"))
    middle = hours.where(F.col("dated") > 0).select(F.explode(F.array_distinct(F.array(
        F.col("_first") + F.floor((F.col("dated") - 1) / 2), F.col("_first") + F.floor(F.col("dated") / 2))))
        .alias("_at"))
    medians = placed.join(middle, "_at").groupBy(*keys).agg(F.avg("_lag").alias("median_lag_us"))
    return hours.join(medians, keys, "left").select(
        *keys, "messages", "dated", "min_lag_us", "median_lag_us", "max_lag_us")

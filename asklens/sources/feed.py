"""The message feed: topic messages with partition, offset, broker time and value.

In batch the feed is a table ``(topic, part_no, msg_offset, msg_ts, value)``.
As a stream it comes either from a Kafka subscription (columns renamed to
the same names) or, for replays and backfills, from a folder of stored
messages in that table form.  Downstream operators see one shape.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklens.functions.records import FEED_SCHEMA, decode_payload, parse_records, strict_payload
from asklens.session import stream_path

LIVE_TOPIC = "qa.live"
ARCHIVE_TOPIC = "qa.raw"

FEED_COLUMNS = ("topic", "part_no", "msg_offset", "msg_ts", "value")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The stored feed as a batch table."""
    return spark.read.schema(FEED_SCHEMA).parquet(path).select(*FEED_COLUMNS)


def feed_records(feed: DataFrame, keep: tuple[str, ...] = ("topic", "part_no", "msg_offset",
                                                          "msg_ts")) -> DataFrame:
    """Parse each message value into the five record fields.

    Values that are null, empty, malformed or not valid UTF-8 give five nulls.
    """
    staged = feed.select(*keep, strict_payload(F.col("value")).alias("_payload"))
    return parse_records(staged, "_payload", keep=keep)


def message_stream(spark: SparkSession, source: str, topic: str | None = None,
                   fmt: str = "parquet", options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None, partition: int | None = None) -> DataFrame:
    """A streaming DataFrame of messages in the feed's column layout.

    ``fmt="kafka"``: ``source`` is the bootstrap server list and ``topic`` the
    subscription; only the value is used downstream, starting offsets come from
    ``options`` (``latest`` by default, as a live consumer).  Any other format
    reads stored messages from ``source`` (a folder, or one file) and keeps the
    rows of ``topic``.  With ``partition`` only that partition of the topic is read.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option(*(("subscribe", topic) if partition is None else
                            ("assign", json.dumps({topic: [partition]}))))
                  .option("startingOffsets", options.pop("startingOffsets", "latest")))
        for k, v in options.items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(F.col("topic"), F.col("partition").alias("part_no"),
                          F.col("offset").alias("msg_offset"),
                          F.col("timestamp").alias("msg_ts"), F.col("value"))
    reader = spark.readStream.schema(FEED_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    stream = reader.load(stream_path(spark, source)).select(*FEED_COLUMNS)
    if topic is not None:
        stream = stream.where(F.col("topic") == topic)
    if partition is not None:
        stream = stream.where(F.col("part_no") == partition)
    return stream


def stream_records(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode and parse a message stream; malformed messages become null records."""
    return feed_records(messages, keep=keep)


def archive_text(messages: DataFrame) -> DataFrame:
    """The message value as archive text, unchanged apart from invalid UTF-8."""
    return messages.select(decode_payload(F.col("value")).alias("json_str"))

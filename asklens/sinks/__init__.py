"""Writers: snapshots that replace an index, keyed snapshots, cluster exports, topics.

Formats are configuration.  Parquet is the default; a search index or a
message broker is reached by passing its Spark data source name and options
(for instance ``org.elasticsearch.spark.sql`` with ``es.resource``, or
``kafka`` with ``kafka.bootstrap.servers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asklens.functions.records import encode_record


def snapshot_overwrite(df: DataFrame, target: str, fmt: str = "parquet",
                       options: dict[str, str] | None = None,
                       partition_by: list[str] | None = None) -> None:
    """Replace the snapshot at ``target`` with ``df``."""
    w = df.write.format(fmt).mode("overwrite").options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt in ("parquet", "json", "orc", "csv", "text"):
        w.save(target)
    else:
        w.option("path", target).save()


def snapshot_keyed(df: DataFrame, target: str, key: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """As ``snapshot_overwrite``; ``df`` must hold one row per ``key``.

    For a search index the key becomes the document id (``es.mapping.id``).
    """
    opts = dict(options or {})
    if fmt not in ("parquet", "json", "orc", "csv"):
        opts.setdefault("es.mapping.id", key)
    snapshot_overwrite(df, target, fmt, opts)


def cluster_export(df: DataFrame, target: str, partition_col: str = "prediction") -> None:
    """Questions as JSON lines, one folder per cluster."""
    df.write.mode("overwrite").partitionBy(partition_col).json(target)


def topic_messages(df: DataFrame, topics: list[str], value: str | None = None) -> DataFrame:
    """``(topic, value)`` rows: each input row once per listed topic, unkeyed.

    ``value`` names an existing text column sent as is; otherwise the record
    fields are encoded as JSON with null fields kept.
    """
    payload = F.col(value) if value else encode_record()
    return df.select(F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"),
                     F.encode(payload, "UTF-8").alias("value"))


def publish(messages: DataFrame, target: str, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> None:
    """Send ``(topic, value)`` messages.

    ``fmt="kafka"``: ``target`` is the bootstrap server list and every row goes
    to its own topic.  Otherwise messages are appended under ``target``, one
    folder per topic.
    """
    if fmt == "kafka":
        (messages.select("topic", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target).options(**(options or {})).save())
        return
    messages.write.mode("append").partitionBy("topic").format(fmt).options(
        **(options or {})).save(target)

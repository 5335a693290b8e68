"""Word, tag and monthly question counts that take in new archive files without reading old ones.

Each micro-batch stores what its own files add: summed word and tag counts, and the latest record
of each URL it saw.  Both can be merged in any order, so the stored parts together always equal a
full recount, however the rows are split into files.  A batch that is repeated after a failure
overwrites its own part.  Now and then all parts are folded into one, which bounds what a read
covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from asklens.functions.dates import created_at, month_year
from asklens.functions.records import RECORD_SCHEMA, parse_records
from asklens.operators.records import latest_per_url
from asklens.operators.words import tag_counts, word_counts
from asklens.sources.catalog import StopList
from asklens.streaming.sinks import BATCH_COL, stored_batches

COUNT_SCHEMA = StructType().add("measure", "string").add("item", "string").add("count", "long")


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("measure", "item").agg(F.sum("count").alias("count"))


#: The stored tables: their columns, and how parts of them are merged.
TABLES = {"items": (COUNT_SCHEMA, _summed), "questions": (RECORD_SCHEMA, latest_per_url)}


def _merged(spark: SparkSession, path: str, table: str, before: int | None = None) -> DataFrame:
    """One stored table over all parts; with ``before``, without what was folded at that batch or later."""
    schema, merge = TABLES[table]
    folder = f"{path}/{table}"
    folded = [b for b in stored_batches(spark, f"{folder}-folded") if before is None or b < before]
    base = folded[-1] if folded else -1
    parts = [f"{folder}/{BATCH_COL}={b}" for b in stored_batches(spark, folder) if b > base]
    parts += [f"{folder}-folded/{BATCH_COL}={base}"] if folded else []
    return merge(spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema))


class ArchiveCounts:
    """``foreachBatch`` writer storing under ``path`` what each batch of archive texts adds."""

    def __init__(self, path: str, fold_every: int = 100):
        self.path = path.rstrip("/")
        self.fold_every = fold_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = parse_records(batch, "json_str").persist()
        try:
            # Stop words are left out when the counts are read, so the list may change between runs.
            words = word_counts(records, StopList(frozenset())).select(F.lit("word"), "word", "count")
            tags = tag_counts(records).select(F.lit("tag"), "tag", "count")
            added = {"items": words.union(tags).toDF(*COUNT_SCHEMA.names), "questions": latest_per_url(records)}
            for table, rows in added.items():
                rows.write.mode("overwrite").parquet(f"{self.path}/{table}/{BATCH_COL}={batch_id}")
        finally:
            records.unpersist()
        if (batch_id + 1) % self.fold_every == 0:
            for table in TABLES:
                _merged(batch.sparkSession, self.path, table, batch_id).write.mode("overwrite").parquet(
                    f"{self.path}/{table}-folded/{BATCH_COL}={batch_id}")


def read_archive_counts(spark: SparkSession, path: str, stop: StopList) -> DataFrame:
    """``(measure, item, count)`` for the measures ``word``, ``tag`` and ``month``.

    A month counts the URLs whose latest record was created in it; null stands for unreadable dates.
    """
    items = _merged(spark, path, "items")
    if stop.words:
        items = items.filter((F.col("measure") != "word") | ~F.col("item").isin(sorted(stop.words)))
    months = (_merged(spark, path, "questions").groupBy(month_year(created_at(F.col("created_date"))).alias("item"))
              .agg(F.count("*").alias("count")).select(F.lit("month").alias("measure"), "item", "count"))
    return items.unionByName(months)

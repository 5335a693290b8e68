"""The raw archive: one message per row as ``json_str`` text.

The archive is read with its declared one-column schema, never inferred.
It may be stored as Parquet (the default) or as the JSON-lines files the
archiver writes; both give the same ``(json_str)`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asklens.functions.records import ARCHIVE_SCHEMA, RECORD_SCHEMA, parse_records
from asklens.session import stream_path


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Rows ``(json_str)`` of the archive at ``path`` (``parquet`` or ``json``)."""
    reader = spark.read.schema(ARCHIVE_SCHEMA)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path).select("json_str")


def archive_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Rows ``(json_str)`` of the archive as a stream that takes each file once.

    A file counts as new however old its time stamp is.  For that the stream keeps the name of every
    file it has read, about 200 bytes each in the driver.
    """
    reader = spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.format(fmt).load(stream_path(spark, path)).select("json_str")


def archive_records(spark: SparkSession, path: str, fmt: str = "parquet",
                    keep_text: bool = False) -> DataFrame:
    """Typed question records of the archive, one per archive row, repeats kept.

    ``fmt="records"`` reads the table of typed records that ``store_records_job`` writes: nothing is
    parsed, and only the columns in use are read.
    """
    if fmt == "records":
        return spark.read.schema(RECORD_SCHEMA).parquet(path)
    raw = read_archive(spark, path, fmt)
    if keep_text:
        raw = raw.withColumn("_json_str", raw["json_str"])
        return parse_records(raw, "json_str", keep=("_json_str",)).withColumnRenamed(
            "_json_str", "json_str")
    return parse_records(raw, "json_str")

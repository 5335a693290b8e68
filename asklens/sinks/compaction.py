"""Merge the many small files of the message archive into few large ones while it is being written.

The archive stream adds files to its folder and keeps a log of those that are complete.  A merge takes the
files that no earlier merge has taken, and writes their messages beside the archive, with the list of files.
A ``_SUCCESS`` file, written last, makes readers take the large files in place of the small ones.  A merge
that fails has no effect, and files that arrive meanwhile are left to the next one.  Large files are never
merged again, so the work grows with the new messages only.

Small files stay where they are.  Once merged they are no longer read, so whoever looks after the folder may
remove them when the jobs that were reading them are done.  Only one merge may run at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklens.functions.records import ARCHIVE_SCHEMA
from asklens.session import complete_folders, path_exists
from asklens.sinks.versions import release

PREFIX = "merge="
FILE_BYTES = 256 << 20


def _merges(spark: SparkSession, archive_dir: str) -> list[str]:
    base = f"{archive_dir.rstrip('/')}-merged"
    return [f"{base}/{PREFIX}{n}" for n in complete_folders(spark, base, PREFIX)]


def small_files(spark: SparkSession, archive_dir: str) -> list[str]:
    """Complete files of the archive that aren't merged yet.

    The names pass through Spark's driver, as they do whenever Spark reads the folder.
    """
    files = spark.read.schema(ARCHIVE_SCHEMA).json(archive_dir).inputFiles()
    merges = _merges(spark, archive_dir)
    merged = {r.file for r in spark.read.parquet(*[f"{m}/files" for m in merges]).collect()} if merges else set()
    return sorted(set(files) - merged)


def merge_small_files(spark: SparkSession, archive_dir: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge what is new in the archive into files of about ``file_bytes``; returns the number of files merged."""
    files = small_files(spark, archive_dir)
    if not files:
        return 0
    base, number = f"{archive_dir.rstrip('/')}-merged", 0
    while path_exists(spark, target := f"{base}/{PREFIX}{number}"):  # also those of merges that failed
        number += 1
    size = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]
    messages = spark.read.schema(ARCHIVE_SCHEMA).json(files)
    messages.coalesce(max(1, math.ceil(size / file_bytes))).write.json(f"{target}/messages")
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.parquet(f"{target}/files")
    release(spark, target)
    return len(files)


def read_merged_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every archived message once, ``(json_str)``, from the large files and the small ones that came since."""
    paths = [f"{m}/messages" for m in _merges(spark, archive_dir)] + small_files(spark, archive_dir)
    return spark.read.schema(ARCHIVE_SCHEMA).json(paths) if paths else spark.createDataFrame([], ARCHIVE_SCHEMA)

"""Snapshots in versions, so that a new one never breaks the readers of the one before.

Each run writes a folder of its own, ``version=N``.  The newest that is complete is the served one: a
``_SUCCESS`` file, written last, switches readers to it.  A run that fails leaves the served version in
use.  The replaced version stays readable.  Older ones are removed if this process wrote them; those
of earlier applications are left to whoever looks after the folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from asklens.session import complete_folders, path_exists, remove_folder

PREFIX = "version="
_written: set[str] = set()


def served_version(spark: SparkSession, base: str) -> str | None:
    """The folder that readers should use, if a complete one exists."""
    numbers = complete_folders(spark, base, PREFIX)
    return f"{base}/{PREFIX}{numbers[-1]}" if numbers else None


def next_version(spark: SparkSession, base: str) -> str:
    """A new folder to write to; versions before the served one go if this process wrote them."""
    numbers = complete_folders(spark, base, PREFIX)
    for n in numbers[:-1]:
        if (old := f"{base}/{PREFIX}{n}") in _written:
            remove_folder(spark, old)
            _written.remove(old)
    number = numbers[-1] + 1 if numbers else 0
    while path_exists(spark, path := f"{base}/{PREFIX}{number}"):  # left by a run that failed, or being written
        number += 1
    _written.add(path)
    return path


def release(spark: SparkSession, version: str) -> None:
    """Switch readers to a version that holds several tables, all at once."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version}/_SUCCESS")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p).close()

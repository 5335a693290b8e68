"""Turn raw documents into packed training sequences.

Five stages, each over all that the stage before it kept:

1. drop documents whose language can't be told,
2. keep one of all lines that repeat across documents,
3. keep one document of each class of near copies,
4. mix the sources to their target weights,
5. tokenise and pack into sequences of 1024 tokens.

All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asklens.llm.documents import without_near_copies
from asklens.llm.language import in_known_language
from asklens.llm.lines import without_repeated_lines
from asklens.llm.mixing import mixed_corpus
from asklens.llm.packing import pack_documents
from asklens.session import remove_folder, run_folder, table_path

#: Rows that Spark hands to Python at once.  Documents can be long, and the default of 10,000 takes
#: much memory on both sides.
BATCH_ROWS = 2000


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _small_batches(spark: SparkSession) -> None:
    """Holds for the session, as a stage runs only when its result is written; ``run`` undoes it."""
    spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    _small_batches(spark)
    return in_known_language(docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    _small_batches(spark)
    return without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    _small_batches(spark)
    return without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    _small_batches(spark)
    return mixed_corpus(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    _small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near copies", distinct_documents),
    ("mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each is written to the shared folder and read again; what the stage before it wrote goes then.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder, before = run_folder(spark, "corpus"), spark.conf.get(BATCH_SETTING)
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
            if number:
                remove_folder(spark, f"{folder}/{number - 1}")
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs

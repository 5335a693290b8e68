"""Small parameter tables: the stop list and the topic label catalogue.

The stop list is a table of words.  Matching is per token, so entries with
spaces, punctuation, capitals or padding can never match a cleaned token;
they are kept as given and reported by ``effective_stop_words``.

The label catalogue is a text of lines ``id:name (description)``; ids that
are missing have no row and the labelling jobs fall back to ``Unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A stop list is written by hand and held as a literal set; a longer table is not one.
STOP_LIST_LIMIT = 50_000

UNKNOWN_LABEL = "Unknown"

_LABEL_LINE = r"^\s*(\d+):(.*?) \((.*)\)\s*$"


class StopList:
    """A stop list held as a literal set."""

    def __init__(self, words: frozenset[str]):
        self.words = words

    @classmethod
    def from_table(cls, table: DataFrame, column: str = "word", limit: int = STOP_LIST_LIMIT) -> "StopList":
        """The distinct entries of ``table``; more than ``limit`` are an error."""
        head = (table.select(F.col(column).alias("word")).where(F.col("word").isNotNull())
                .distinct().limit(limit + 1).collect())
        if len(head) > limit:
            raise ValueError(f"a stop list holds at most {limit} words")
        return cls(frozenset(r["word"] for r in head))

    @classmethod
    def of(cls, words) -> "StopList":
        return cls(frozenset(words))


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """The stop list table ``(word)``."""
    return spark.read.schema("word string").parquet(path)


def load_stop_list(spark: SparkSession, path: str) -> StopList:
    """The stop list at ``path``, ready for the word operators."""
    return StopList.from_table(read_stop_words(spark, path))


def read_label_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Catalogue lines ``(line)``; ``fmt="text"`` reads a plain text file."""
    if fmt == "text":
        return spark.read.text(path).select(F.col("value").alias("line"))
    return spark.read.schema("line string").format(fmt).load(path)


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """``(prediction, label_text, description)`` from ``id:name (description)`` lines.

    The id ends at the first colon; later colons belong to the description.
    Blank lines and lines of another form give no row.  An id listed more than once has one row,
    the first by name and description.
    """
    m = F.col("line")
    parsed = lines.where(m.rlike(_LABEL_LINE)).select(
        F.regexp_extract(m, _LABEL_LINE, 1).cast("int").alias("prediction"),
        F.regexp_extract(m, _LABEL_LINE, 2).alias("label_text"),
        F.regexp_extract(m, _LABEL_LINE, 3).alias("description"))
    parsed = parsed.where(F.col("prediction").isNotNull())
    entry = F.min(F.struct("label_text", "description")).alias("_entry")
    return parsed.groupBy("prediction").agg(entry).select("prediction", "_entry.*")


def read_label_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The parsed label catalogue at ``path``."""
    return parse_label_lines(read_label_lines(spark, path, fmt))

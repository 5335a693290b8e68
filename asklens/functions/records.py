"""The question record: its schemas, parsing from JSON text and encoding back.

A record has five nullable fields: ``index_question`` (a crawl counter that
restarts with every crawler run, so never a key), ``question``, ``url`` (the
natural key), ``tags`` and ``created_date`` (wall-clock text).

Parsing is strict about types.  Text that is null, blank, malformed or not a
JSON object gives five nulls; a field that is absent, JSON null, of the
wrong type or (for the counter) outside the int range is null on its own.
The text is parsed once into a VARIANT and each field is type-checked
before it is read, so a quoted number never becomes a counter and a number
never becomes a question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_FIELDS = ("index_question", "question", "url", "tags", "created_date")

RECORD_SCHEMA = StructType([
    StructField("index_question", IntegerType()),
    StructField("question", StringType()),
    StructField("url", StringType()),
    StructField("tags", ArrayType(StringType())),
    StructField("created_date", StringType()),
])

# The raw archive: one message per row, exactly as received.
ARCHIVE_SCHEMA = StructType([StructField("json_str", StringType())])

# A message of the feed, in table form (topic, partition, offset, broker time, value).
FEED_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("part_no", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("msg_ts", TimestampType()),
    StructField("value", BinaryType()),
])

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_JSON_OBJECT_START = r"^[ \t\r\n]*\{"
_END_MARK = "~end~"


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(value)


def strict_payload(value: Column) -> Column:
    """Message bytes as text when they are valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def json_variant(text: Column) -> Column:
    """Parse JSON text into a VARIANT; text that isn't exactly one JSON value gives null.

    The parser stops after the first complete value.  Wrapped in an array before an end marker,
    the text must be the first of exactly two elements, so nothing can follow it unseen.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    whole = F.transform(F.array(elements), lambda a: F.when(
        (F.size(a) == 2) & (F.try_variant_get(F.get(a, F.lit(1)), "$", "string") == _END_MARK), F.get(a, F.lit(0))))
    return F.get(whole, F.lit(0))


def is_json_object(text: Column, variant: Column) -> Column:
    """True when ``text``, parsed as ``variant``, is valid JSON whose top value is an object."""
    return variant.isNotNull() & text.rlike(_JSON_OBJECT_START)


def _field(variant: Column, name: str) -> Column:
    return F.try_variant_get(variant, f"$.{name}", "variant")


def record_from_variant(text: Column, variant: Column) -> list[Column]:
    """The five typed record fields read from a parsed VARIANT."""
    obj = is_json_object(text, variant)

    def string_field(name: str) -> Column:
        f = _field(variant, name)
        return F.when(obj & (F.schema_of_variant(f) == "STRING"),
                      F.try_variant_get(f, "$", "string")).alias(name)

    iq = _field(variant, "index_question")
    index_question = F.when(obj & F.schema_of_variant(iq).isin(*_INTEGER_KINDS),
                            F.try_variant_get(iq, "$", "int")).alias("index_question")
    tg = _field(variant, "tags")
    tags = F.when(obj & F.schema_of_variant(tg).startswith("ARRAY"),
                  F.try_variant_get(tg, "$", "array<string>")).alias("tags")
    return [index_question, string_field("question"), string_field("url"), tags,
            string_field("created_date")]


def parse_records(df: DataFrame, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace the JSON text column by the five record fields.

    ``keep`` names input columns carried alongside the record.  The text is
    parsed once per row; the projection that reads the fields stays separate
    so the parse is not repeated per field.
    """
    staged = df.select(*keep, F.col(text_col).alias("_text"),
                       json_variant(F.col(text_col)).alias("_v"))
    return staged.select(*keep, *record_from_variant(F.col("_text"), F.col("_v")))


def encode_record(index_question: Column | str = "index_question",
                  question: Column | str = "question",
                  url: Column | str = "url",
                  tags: Column | str = "tags",
                  created_date: Column | str = "created_date") -> Column:
    """The record as one JSON object: keys in record order, nulls written as null.

    Non-ASCII text is written as itself, not as escapes.
    """
    cols = [index_question, question, url, tags, created_date]
    fields = [(F.col(c) if isinstance(c, str) else c).alias(n)
              for c, n in zip(cols, RECORD_FIELDS)]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

"""Find exact copies of documents by naming blocks of their text with integers.

Texts are cut into blocks of a fixed length.  The distinct blocks of the corpus are sorted and
numbered, so that equal blocks, and only those, share a number.  Then neighbouring numbers are
named in pairs, again by sorting, until each document is down to one number.  Two documents with
the same number after as many rounds have the same text: no hash decides.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklens.session import table_path

#: Characters in a block.
BLOCK_CHARS = 4096
#: White space that isn't one single space already, which most of it is.
WHITE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def _label(block: Column, seed: int) -> Column:
    """128 hash bits that stand for a block while its number is looked up."""
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _numbered(rows: DataFrame, by: str) -> DataFrame:
    """Distinct rows with a unique ``name``: their place in the sorted order of each partition."""
    return rows.distinct().sortWithinPartitions(by).withColumn("name", F.monotonically_increasing_id())


def _block_names(blocks: DataFrame, label=_label) -> tuple[DataFrame, int]:
    """``(label, name)`` for each distinct block, and the seed that gives each a label of its own.

    Labels keep the text itself from being moved a second time.  That no two blocks share one is
    checked, not assumed; should it happen, other labels are drawn.
    """
    for seed in count():
        names = _numbered(blocks.select(label(F.col("block"), seed).alias("label"), "block"), "block")
        names = names.select("label", "name").checkpoint()
        if names.groupBy("label").count().filter("count > 1").isEmpty():
            return names, seed


def text_identities(texts: DataFrame, block_chars: int = BLOCK_CHARS, label=_label) -> DataFrame:
    """All columns of ``texts`` but ``text``, and ``rounds`` and ``name``: equal for equal texts only.

    A null text counts as empty.  Other columns are carried through a shuffle, so keep them small.
    """
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}+"), F.lit(0))
    cut = texts.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_blocks", pieces)
    cut = cut.withColumn("_blocks", F.when(F.size("_blocks") > 0, F.col("_blocks")).otherwise(F.array(F.lit(""))))
    names, seed = _block_names(cut.select(F.explode("_blocks").alias("block")), label)

    rows = cut.select(F.monotonically_increasing_id().alias("_row"),
                      F.struct(*[c for c in texts.columns if c != "text"]).alias("_rest"),
                      F.transform("_blocks", lambda b: label(b, seed)).alias("_labels")).checkpoint()
    parts = (rows.select("_row", F.size("_labels").alias("left"), F.posexplode("_labels").alias("at", "label"))
             .join(names, "label").select("_row", "left", "at", "name").checkpoint())
    longest = rows.agg(F.coalesce(F.max(F.size("_labels")), F.lit(0))).first()[0]
    named = parts.filter("left = 1").select("_row", F.lit(0).alias("rounds"), "name")
    for rounds in range(1, max(longest - 1, 0).bit_length() + 1):
        pairs = (parts.filter("left > 1").groupBy("_row", F.expr("at div 2").cast("int").alias("at"))
                 .agg(F.ceil(F.max("left") / 2).cast("int").alias("left"),
                      F.struct(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
                               F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1))
                               .alias("second")).alias("pair")))
        names = _numbered(pairs.select("pair"), "pair").checkpoint()
        parts = pairs.join(names, "pair").select("_row", "left", "at", "name").checkpoint()
        named = named.union(parts.filter("left = 1").select("_row", F.lit(rounds), "name"))
    return rows.join(named, "_row").select("_rest.*", "rounds", "name")


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are after each run of ASCII white space has become one space; a null
    text is an empty one.  The row with the smallest id of a group is kept, and one of them where
    rows repeat it; a null id comes last.  ``text_sha256`` is the hash of the text so normalised.
    """
    texts = docs.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").alias("text"))
    texts = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), "text")
    rows = text_identities(texts, block_chars).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("_row"))
    groups = rows.groupBy("rounds", "name").agg(
        F.min(place).alias("_first"), F.count("*").alias("group_size")).checkpoint()
    return rows.join(groups, ["rounds", "name"]).select(
        "doc_id", F.col("_first.doc_id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_first._row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document of the corpus belongs to."""
    return exact_copies(spark.read.parquet(table_path(tables_dir, "documents")))

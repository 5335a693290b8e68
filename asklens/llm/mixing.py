"""Mix sources to target weights: how many words of each document a training mix takes.

Documents of a source are put in a hash-random order.  The mix goes round that order until the
source's budget is used up: some whole epochs, then the documents up to the exact cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from asklens.llm.running import running_total
from asklens.session import table_path

#: Relative weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words that the mix takes, as a share of all words.
MIX_SHARE = 1.5
#: No source is repeated more often than this.
MAX_EPOCHS = 2.0
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from ``(source, source_size)``, one row for each source.

    Targets are proportional to the weights, but none is above ``MAX_EPOCHS`` times its source's
    size; what such sources leave is shared among the others.  In order of size per weight, the
    capped sources come first, so one pass of running sums finds the common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]),
                          ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    rows = sizes.withColumn("_weight", weight).withColumn("_cap", MAX_EPOCHS * F.col("source_size"))
    level_order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = level_order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (MIX_SHARE * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
    weight_left = F.sum("_weight").over(level_order.rowsBetween(0, Window.unboundedFollowing))
    level = left / weight_left
    # From the first source on that the level doesn't fill up, the level is the same for all.
    rows = rows.withColumn("_level", F.when(level * F.col("_weight") < F.col("_cap"), level))
    rows = rows.withColumn("_level", F.first("_level", ignorenulls=True).over(
        level_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.select("source", "source_size", F.coalesce(
        F.least("_cap", F.col("_level") * F.col("_weight")), F.col("_cap")).alias("target"))


def with_sizes(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), its ``source``, ``size`` in words and hash-random ``place``."""
    return docs.select(
        F.struct("*").alias("row"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), "doc_id", "text").alias("place"))


def mix_sources(sized: DataFrame, counted: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows that have ``source``, ``size``, ``place``.

    ``taken`` counts the words that the mix takes, repeats included.  It is a whole multiple of
    ``size`` but for one document a source, which the budget cuts.  A null or blank text has no
    words and is not taken; a null source is a source like any other.  Reruns agree: the order
    comes from hashes, and rows alike in place and size may swap without effect.  ``counted``
    holds ``source``, ``size`` and ``place`` of the same rows, for the totals.
    """
    targets = source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.withColumnRenamed("source", "_source")
    rows = running_total(sized, "source", ["place", "size"], F.col("size"), "_before", counted)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("_before")
    taken = epochs * F.col("size") + F.least("size", F.greatest(F.lit(0), rest))
    return (rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", taken.cast("long")).drop("_source", "_before"))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as taken, with the columns it came with.

    The document at a source's cut appears once more with its first words only.
    """
    sized = with_sizes(docs)
    rows = mix_sources(sized, sized.select("source", "size", "place").checkpoint())
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    rows = rows.filter("taken > 0").withColumn("copy", F.explode(copies))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.col("row.text")
    # Cut after white space, so that the pieces joined again are the text up to the budget.
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(pieces, F.lit(1), (left + lead).cast("int")), "")
    text = F.when(left < F.col("size"), cut).otherwise(text)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c)
                         for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document of the whole corpus."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "text")
    sized = with_sizes(docs).select(F.col("row.doc_id").alias("doc_id"), "source", "size", "place").checkpoint()
    return mix_sources(sized, sized).select("doc_id", "size", "source_size", "target", "taken")

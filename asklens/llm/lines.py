"""Find lines that repeat across documents, word for word or nearly, and keep one of each.

Lines get a MinHash signature over character shingles.  Those that share a band of it are compared
exactly, and similar lines form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from asklens.llm.components import connected_components
from asklens.llm.linking import followers, join_evenly, likely_in, similar_links, stored
from asklens.llm.shingles import blocks, char_shingles, mix
from asklens.session import table_path

WHITE_SPACE = " \t\r\f\v"
#: Lines are the same from this Jaccard similarity of their runs of ``SHINGLE`` characters on, each
#: counted as often as it comes.  A line of 40 characters may differ in one, a longer one in more.
SIMILARITY, SHINGLE = 0.8, 4
#: Such short runs are common to many lines that aren't similar, so signatures take longer ones, in
#: bands of three.  Of pairs with scattered edits and just enough similarity, 0.99 share a band.
BAND_SHINGLE, BANDS, BAND_VALUES = 8, 16, 3

_random = np.random.default_rng(21)
_FACTORS = _random.integers(0, 2 ** 31, BANDS * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _random.integers(0, 2 ** 62, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def line_bands(texts: list[str]) -> np.ndarray:
    """``BANDS`` hashes for each text, of three minima each."""
    out = np.empty((len(texts), BANDS), dtype=np.int64)
    for part in blocks(texts, 60_000):  # small enough for the processor's cache
        values, starts = char_shingles(texts[part], BAND_SHINGLE)
        values = (values >> np.uint64(32)).astype(np.uint32)
        least = [np.minimum.reduceat(values * f, starts).astype(np.uint64) for f in _FACTORS]
        for b in range(BANDS):
            rows = least[b * BAND_VALUES:(b + 1) * BAND_VALUES]
            out[part, b] = mix(sum(f * r for f, r in zip(_BAND_FACTORS, rows)) + np.uint64(b)).view(np.int64)
    return out


def line_sets(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The short runs of characters in each text, weighted by how often they come."""
    values, starts = char_shingles(texts, SHINGLE)
    sets = [np.unique(v, return_counts=True) for v in np.split(values, starts[1:])]
    return [s for s, _ in sets], [n.astype(float) for _, n in sets]


def _trimmed(line: Column) -> Column:
    """Without white space at its ends.  Few lines have any, and trimming takes longer than looking."""
    ends = [f(space) for space in WHITE_SPACE for f in (line.startswith, line.endswith)]
    return F.when(reduce(or_, ends), F.btrim(line, F.lit(WHITE_SPACE))).otherwise(line)


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, line_no, text, key`` for every line with text, without white space around it."""
    # The hash comes first: computed with the lines, it would take each line's whole document along.
    return (docs.select("doc_id", F.xxhash64("text").alias("doc_key"), "text")
            .select("doc_id", "doc_key", F.posexplode(F.split("text", "\n")))
            .select("doc_id", "doc_key", F.col("pos").alias("line_no"), _trimmed(F.col("col")).alias("text"))
            .filter("text != ''").withColumn("key", F.xxhash64("text")))


def _signed(lines: DataFrame) -> DataFrame:
    """``key, doc_id, line_no, doc_key, rows, bands``: each batch's different lines, once, at their first place."""
    place = ["doc_id", "line_no", "doc_key"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.sort_indices(batch, [(c, "ascending") for c in place], null_placement="at_start")
            keys = batch["key"].take(order).to_numpy(zero_copy_only=False)
            distinct, first, rows = np.unique(keys, return_index=True, return_counts=True)
            out = batch.take(order.take(pa.array(first)))
            bands = line_bands(out["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [out["key"], *[out[c] for c in place], pa.array(rows),
                 pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel()))],
                names=["key", *place, "rows", "bands"])

    schema = StructType([lines.schema["key"], *[lines.schema[c] for c in place]]).add("rows", "long")
    return lines.select("key", *place, "text").mapInArrow(sign, schema.add("bands", ArrayType(LongType())))


def _kept_places(docs: DataFrame) -> DataFrame:
    """``key, rows, first, kept`` for every different line: how often it comes, its first place, and that of its class."""
    signed = _signed(_lines(docs)).checkpoint()
    place = F.struct("doc_id", "line_no", "doc_key")
    firsts = stored(signed.groupBy("key").agg(F.min(place).alias("first"), F.sum("rows").alias("rows")))

    pairs = stored(followers(signed))
    compared = pairs.select("key").union(pairs.select("leader")).distinct()
    spot = F.xxhash64("key", "doc_id", "line_no", "doc_key")
    spots = firsts.join(compared, "key").select("key", "first.*").select("key", spot.alias("spot")).checkpoint()
    texts = _lines(docs).select("key", "text", spot.alias("spot"))
    # Where rows repeat id and text, a place isn't unique.
    texts = stored(texts.filter(likely_in(spots.select("spot"))(F.col("spot"))).join(spots, ["key", "spot"])
                   .select("key", "text").dropDuplicates(["key"]))
    classes = connected_components(similar_links(pairs, texts, line_sets, SIMILARITY)).checkpoint()
    classes = classes.withColumnRenamed("node", "key")
    kept = classes.join(firsts, "key").groupBy("component").agg(F.min("first").alias("kept"), F.count("*").alias("_rows"))
    kept = join_evenly(classes, kept.checkpoint(), "component", "_rows").drop("component")
    return firsts.join(kept, "key", "left").withColumn("kept", F.coalesce("kept", "first"))


def _places(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``doc_id, line_no, doc_key, kept`` for all lines whose key is in ``keys``, from ``_kept_places``."""
    places = _lines(docs).drop("text")
    return join_evenly(places.filter(likely_in(keys.select("key"))(F.col("key"))), keys.drop("first"), "key", "rows")


def line_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, doc_key, kept_doc_id, kept_line_no, kept`` for every line with text.

    Lines are compared without white space around them; ones that hold nothing else are no lines.
    The first of a class stays, by document id, line number and the hash ``doc_key`` of the whole
    text; a null id comes first.  Lines under four characters match only word for word.  Rows
    that repeat both id and text count as one document, so they keep and lose the same lines.
    """
    rows = _places(docs, _kept_places(docs).checkpoint())
    return rows.select("doc_id", "line_no", "doc_key", F.col("kept.doc_id").alias("kept_doc_id"),
                       F.col("kept.line_no").alias("kept_line_no"),
                       F.col("kept").eqNullSafe(F.struct("doc_id", "line_no", "doc_key")).alias("kept"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines that another line stands for, with the columns they had.

    A document that loses all its lines goes; one that had none stays as it is.  Only documents that
    lose a line are moved.
    """
    lines = _kept_places(docs).filter("rows > 1 or kept != first").checkpoint()
    gone = (_places(docs, lines).filter(~F.col("kept").eqNullSafe(F.struct("doc_id", "line_no", "doc_key")))
            .groupBy("doc_id", "doc_key").agg(F.collect_set("line_no").alias("gone"))
            .select(F.xxhash64("doc_id", "doc_key").alias("_at"), F.col("doc_id").alias("_id"),
                    F.col("doc_key").alias("_text"), "gone").checkpoint())
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("_key"))
    rows = rows.withColumn("_moved", likely_in(gone.select("_at"))(F.xxhash64("row.doc_id", "_key")))
    moved = rows.filter("_moved").join(
        gone, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text")), "left")
    moved = moved.withColumn("lines", F.split("row.text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(text)
    moved = moved.withColumn("_new", text).filter(F.col("gone").isNull() | F.col("_new").rlike(r"\S"))
    moved = moved.select(*[F.col("_new").alias(c) if c == "text" else F.col("row").getField(c).alias(c)
                           for c in docs.columns])
    return rows.filter("not _moved").select("row.*").union(moved)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the corpus and the line that is kept for it."""
    return line_classes(spark.read.parquet(table_path(tables_dir, "documents"))).drop("doc_key")

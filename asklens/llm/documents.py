"""Find near copies of documents by consistent weighted sampling of TF-IDF word shingles.

Each document is a set of five-word shingles weighted by TF-IDF.  Improved consistent weighted
sampling (Ioffe, 2010) draws a shingle with a level of its weight, such that two documents draw
the same with the probability of their weighted Jaccard similarity.  Documents that share a band
of draws are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklens.llm.components import connected_components
from asklens.llm.linking import followers, join_evenly, likely_in, similar_links
from asklens.llm.shingles import blocks, mix, word_shingles
from asklens.session import table_path

SHINGLE_WORDS = 5
#: Weighted Jaccard similarity from which on two documents are near copies.
SIMILARITY = 0.8
#: At similarity 0.8, a pair shares one of 10 bands of 3 draws with probability 0.999.
BANDS, BAND_DRAWS = 10, 3
#: Document frequencies are counted in so many cells, by hash.  Shingles that share a cell add up,
#: but each adds the same small share of the documents however many there are.
CELLS = 1 << 18
#: Shingles in fewer documents than this share count as this rare, so that the counts of shared
#: cells, which are below it on average, don't matter.
RAREST_SHARE = 0.002
#: Shingles weighed at once against all draws.
BLOCK_SHINGLES = 1 << 14

_random = np.random.default_rng(10)
_DRAWS = BANDS * BAND_DRAWS
# For each draw a shingle takes its three random numbers from one of 2^16 table rows, by hash.
_ROWS = 1 << 16
_R = _random.gamma(2.0, 1.0, _ROWS).astype(np.float32)
_LOG_C = np.log(_random.gamma(2.0, 1.0, _ROWS)).astype(np.float32)
_BETA = _random.uniform(0.0, 1.0, _ROWS).astype(np.float32)
_FACTORS = _random.integers(0, 2 ** 62, _DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _document_sets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text and how often each occurs."""
    values, counts = word_shingles(texts, SHINGLE_WORDS)
    for part in np.split(values, np.cumsum(counts)[:-1]):
        yield np.unique(part, return_counts=True)


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by cell, over all documents with text.

    The driver gets only cells above ``RAREST_SHARE``, of at most ``CELLS``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, n = np.zeros(CELLS, dtype=np.int64), 0
        for batch in batches:
            texts = list(batch["text"])
            for part in blocks(texts):
                for shingles, _ in _document_sets(texts[part]):
                    cells[np.unique(shingles >> np.uint64(46)).astype(np.int64)] += 1
            n += len(texts)
        seen = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": np.append(seen, -1), "n": np.append(cells[seen], n)})

    counts = (docs.filter("text is not null").select("text").mapInPandas(count, "cell long, n long")
              .groupBy("cell").agg(F.sum("n").alias("n")).checkpoint())
    total = counts.filter("cell = -1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    share = np.full(CELLS, RAREST_SHARE)
    for cell, n in counts.filter((F.col("cell") >= 0) & (F.col("n") > RAREST_SHARE * total)).collect():
        share[cell] = n / total
    return np.log1p(1.0 / share)


def document_bands(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``BANDS`` hashes for each weighted set, of three consistent draws each."""
    out = np.zeros((len(sets), BANDS), dtype=np.int64)
    for row, (shingles, weights) in enumerate(sets):
        least, drawn = np.full(_DRAWS, np.inf, np.float32), np.zeros(_DRAWS, np.uint64)
        for start in range(0, len(shingles), BLOCK_SHINGLES):
            part = shingles[start:start + BLOCK_SHINGLES]
            log_weight = np.log(weights[start:start + BLOCK_SHINGLES]).astype(np.float32)
            at = ((part * _FACTORS[:, None]) >> np.uint64(48)).astype(np.int32)
            r, beta = _R[at], _BETA[at]
            level = np.floor(log_weight / r + beta)
            cost = _LOG_C[at] - r * (level - beta + np.float32(1.0))
            best = cost.argmin(axis=1)
            each = np.arange(_DRAWS)
            better = cost[each, best] < least
            least = np.where(better, cost[each, best], least)
            levels = level[each, best].astype(np.int64).view(np.uint64)
            drawn = np.where(better, mix(part[best] + levels * _FACTORS[0]), drawn)
        bands = (drawn * _FACTORS).reshape(BANDS, BAND_DRAWS).sum(axis=1)
        out[row] = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
    return out


def document_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, class_id, kept`` for every document.

    Equal texts and, from ``SIMILARITY`` on, similar ones form a class, also through others; its
    smallest id is ``class_id``, and one row that bears it is kept.  Texts without words match only
    equal texts; a null text matches nothing and its row is kept.  A null id is the smallest.
    ``doc_key`` is the text's hash.
    """
    idf = rarity(docs)

    def weighted(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(s, n * idf[(s >> np.uint64(46)).astype(np.int64)]) for s, n in _document_sets(texts)]

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("key")
            texts, bands = list(batch["text"]), []
            for part in blocks(texts):
                sets = weighted(texts[part])
                bands += [b if len(s) else [] for b, (s, _) in zip(document_bands(sets), sets)]
            yield pd.DataFrame({"key": batch["key"], "bands": bands})

    def shingle(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        sets = weighted(texts)
        return [s for s, _ in sets], [w for _, w in sets]

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    ids = rows.select("doc_id", F.when(F.col("text").isNotNull(), F.col("key")).alias("key"),
                      F.monotonically_increasing_id().alias("row")).checkpoint()
    firsts = ids.filter("key is not null").groupBy("key").agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("rows")).checkpoint()

    signed = rows.filter("text is not null").select("key", "text").mapInPandas(sign, "key long, bands array<long>")
    pairs = followers(signed.checkpoint()).checkpoint()
    compared = pairs.select("key").union(pairs.select("leader")).distinct()
    spot = F.xxhash64("key", "doc_id")
    spots = firsts.join(compared, "key").select("key", "first.doc_id").select("key", spot.alias("spot")).checkpoint()
    # Where rows repeat id and text, there are several of the first id.
    texts = (rows.select("key", "text", spot.alias("spot")).filter(likely_in(spots.select("spot"))(F.col("spot")))
             .join(spots, ["key", "spot"]).select("key", "text").dropDuplicates(["key"]).checkpoint())
    links = similar_links(pairs, texts, shingle, SIMILARITY)
    classes = connected_components(links).withColumnRenamed("node", "key")
    classes = firsts.join(classes, "key", "left").withColumn("component", F.coalesce("component", "key")).checkpoint()
    least = classes.groupBy("component").agg(F.min("first").alias("least"), F.count("*").alias("_rows")).checkpoint()
    classes = join_evenly(classes, least, "component", "_rows").select("key", "least", "rows").checkpoint()
    found = join_evenly(ids.filter("key is not null"), classes, "key", "rows").select(
        "doc_id", F.col("key").alias("doc_key"), F.col("least.doc_id").alias("class_id"),
        (F.col("row") == F.col("least.row")).alias("kept"))
    return found.union(ids.filter("key is null").select("doc_id", F.col("key").alias("doc_key"),
                                                        F.col("doc_id").alias("class_id"), F.lit(True).alias("kept")))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, with the columns it had.  Only those that may have to go are moved."""
    classes = document_classes(docs).filter("doc_key is not null").groupBy("doc_id", "doc_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")).filter("rows > 1 or not kept")
    listed = classes.select(F.xxhash64("doc_id", "doc_key").alias("_at"), F.col("doc_id").alias("_id"),
                            F.col("doc_key").alias("_text"), F.col("kept").alias("_kept")).checkpoint()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_key"))
    rows = rows.withColumn("_moved", F.col("row.text").isNotNull() & likely_in(listed.select("_at"))(
        F.xxhash64("_doc", "_key")))
    moved = rows.filter("_moved").join(
        listed, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text")), "left")
    once = moved.filter("_kept").dropDuplicates(["_doc", "_key"])  # repeated rows
    return (rows.filter("not _moved").select("row.*").union(moved.filter("_id is null and _text is null").select("row.*"))
            .union(once.select("row.*")))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document of the corpus belongs to."""
    return document_classes(spark.read.parquet(table_path(tables_dir, "documents"))).select(
        "doc_id", "class_id", "kept")

"""Exact top rows by integer inner product, with a bit-sliced index.

A block of rows keeps, for each component and each binary digit, one bitmap over its rows.  A
query adds the bitmaps of all components, weighted by its own digits, with carries as in binary
addition on paper, and gets the digits of every row's score as bitmaps.  The best rows are found
from the most significant digit down; rows that tie at the end are taken by id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from asklens.session import table_path

#: Components are multiplied by this and rounded down.
SCALE = 256
BEST = 5
#: Every so many ids is a query.
QUERY_STEP = 50
#: Rows in a block, and queries that a task puts to it.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 512


def _add(bitmaps: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Digits of a sum, least first, from stacks of bitmaps that count for each digit.

    Three bitmaps of one digit become their sum there and their carry at the next, all threes of
    a digit at once, until one is left.
    """
    out, carry = [], []
    digit = 0
    while digit < len(bitmaps) or carry:
        stack = [*(bitmaps[digit] if digit < len(bitmaps) else []), *carry]
        carry = []
        rows = np.concatenate(stack) if stack else None
        while rows is not None and len(rows) > 1:
            if len(rows) == 2:
                carry.append((rows[0] & rows[1])[None])
                rows = (rows[0] ^ rows[1])[None]
                break
            n = len(rows) // 3
            a, b, c = rows[:n], rows[n:2 * n], rows[2 * n:3 * n]
            either = a ^ b
            carry.append((a & b) | (either & c))
            rows = np.concatenate([either ^ c, rows[3 * n:]])
        out.append(None if rows is None or not len(rows) else rows[0])
        digit += 1
    return out


class BitSlices:
    """Bitmaps over the rows of an integer matrix, by column and binary digit."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        words = -(-self.rows // 64)
        self.least = values.min(axis=0)
        above = values - self.least
        self.digits = max(1, int(above.max()).bit_length())
        bits = np.zeros((values.shape[1], self.digits, words * 64), dtype=np.uint8)
        for d in range(self.digits):
            bits[:, d, :self.rows] = ((above >> d) & 1).T
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.valid = np.packbits(np.arange(words * 64) < self.rows, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray | None], int]:
        """Digits of each row's inner product with ``query`` above a base, and that base.

        A negative factor adds the complement of a column instead, which is never negative.
        """
        size = np.abs(query)
        signed = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        stacks: list[list[np.ndarray]] = [[] for _ in range(self.digits + int(size.max(initial=0)).bit_length())]
        for q in range(int(size.max(initial=0)).bit_length()):
            columns = signed[(size >> q) & 1 == 1]
            for d in range(self.digits):
                stacks[q + d].append(columns[:, d])
        base = int(query @ self.least) - int(size[query < 0].sum()) * ((1 << self.digits) - 1)
        return _add(stacks), base

    def best(self, query: np.ndarray, k: int, without: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the ``k`` highest inner products and those, lower rows first among equals.

        Rows in ``without`` take no part.
        """
        digits, base = self.scores(query)
        tied, sure = self.valid.copy(), np.zeros_like(self.valid)
        np.bitwise_and.at(tied, without // 64, ~(np.uint64(1) << (without % 64).astype(np.uint64)))
        k = min(k, int(np.bitwise_count(tied).sum()))
        for digit in reversed(digits):
            if digit is None:
                continue
            high = tied & digit
            n = int(np.bitwise_count(sure).sum()) + int(np.bitwise_count(high).sum())
            if n > k:
                tied = high
            else:
                sure, tied = sure | high, tied & ~digit
                if n == k:
                    break
        rows = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
        if len(rows) < k:
            ties = np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))
            rows = np.concatenate([rows, ties[:k - len(rows)]])
        score = np.full(len(rows), base, dtype=np.int64)
        for d, digit in enumerate(digits):
            if digit is not None:
                score += ((digit[rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << d
        return rows, score


def best_matches(vectors: DataFrame, step: int = QUERY_STEP, best: int = BEST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``best`` rows for each row whose id ``step`` divides.

    Scores are inner products of the components times 256, rounded down.  Equal scores rank by
    id.  Rows with the query's own id take no part in its ranking, nor do null ids or vectors
    that are null or empty or hold null or non-finite components.  Vectors of different lengths
    aren't compared.  A query whose id and vector repeat is answered once.  Products must fit in
    63 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
            .select("vec_id", whole.alias("vector"), F.size("embedding").alias("size")).checkpoint())
    queries = rows.filter(F.col("vec_id") % step == 0).distinct()
    row_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # The vector is part of the hash, so that a repeated id is spread too.
        table = table.withColumn(own, F.pmod(F.xxhash64(F.lit(own), "vec_id", "vector"), F.lit(blocks)))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(stored) and len(asked):
            stored = stored.sort_values("vec_id")
            ids, index = stored["vec_id"].to_numpy(), BitSlices(np.stack(stored["vector"].to_numpy()))
            for query_id, vector in zip(asked["vec_id"], asked["vector"]):
                own = np.arange(*np.searchsorted(ids, [query_id, query_id + 1]))
                at, score = index.best(np.asarray(vector), best, own)
                out.append(pd.DataFrame({"query_id": query_id, "query": hash(tuple(vector)), "vec_id": ids[at],
                                         "score": score}))
        return pd.concat(out) if out else pd.DataFrame(columns=["query_id", "query", "vec_id", "score"])

    keys = ["size", "row_block", "query_block"]
    found = (dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
             .cogroup(dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, query long, vec_id long, score long"))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matches of every fiftieth stored embedding."""
    return best_matches(spark.read.parquet(table_path(tables_dir, "embeddings")))

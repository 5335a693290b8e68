"""Find which of the texts that share a signature band are really similar, in groups of any size.

Texts that share a band form a bucket, and each bucket's smallest id is its leader.  All that
follow one leader are compared together: first with the leader, which settles most large groups
of near copies in one step, then whatever is left apart with everything else.  Large groups are
dealt out to many tasks; what their leader doesn't settle is compared with all parts of the group.
No pair that shares a band goes unsettled, and none is emitted before it is found similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from asklens.llm.shingles import BLOCK_CHARS, Weighted

#: Texts of one group that a task compares at once.
PART_ROWS = 500
#: Filters keep rows without a partner out of a join's shuffle.  They have ``KEY_BITS`` bits for each
#: key or more, but at most 16 MB.  A fuller filter lets more such rows through, which the join drops.
KEY_BITS, FILTER_BITS = 16, 1 << 27
#: Bits that one value of Spark's bitmap functions holds.
BITMAP_BITS = 1 << 15
#: In a join, rows of the keys that have most are dealt out over so many salts.  Any other key has less
#: than one in ``HEAVY_KEYS`` of all rows, or less than ``HEAVY_ROWS``.
HEAVY_KEYS, HEAVY_ROWS, SALTS = 1000, 500, 128

#: From texts to their weighted shingle sets.
Shingler = Callable[[list[str]], tuple[list[np.ndarray], list[np.ndarray]]]


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` checkpointed, without the shuffle files that led to them.

    Spark removes those once the garbage collector of its driver finds that nothing uses them.  With a
    large heap that may take half an hour, so it is asked to look.
    """
    rows = rows.checkpoint()
    rows.sparkSession.sparkContext._jvm.System.gc()
    return rows


def _key_filter(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Tells which 64-bit hashes are among ``keys``, a stored table; few others pass as well."""
    size = min(FILTER_BITS, max(BITMAP_BITS, 1 << (KEY_BITS * keys.count()).bit_length()))
    slot = F.col(keys.columns[0]).bitwiseAND(F.lit(size - 1)) + 1
    rows = (keys.groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bits = np.zeros((size // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for part, value in rows:
        bits[part - 1] = np.frombuffer(value, dtype=np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits.ravel())

    def hits(hashes: np.ndarray) -> np.ndarray:
        at = hashes & (size - 1)
        return (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    return hits


def likely_among(keys: DataFrame) -> Callable[[Column], Column]:
    """Reduces an array of 64-bit hashes to those among ``keys``, and few others.

    ``keys`` is read twice, so it should be stored.
    """
    among = _key_filter(keys)

    @F.arrow_udf(ArrayType(LongType()))
    def likely(values: pa.Array) -> pa.Array:
        sizes, hashes = np.diff(values.offsets.to_numpy()), values.flatten().to_numpy(zero_copy_only=False)
        hits = among(hashes)
        left = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[hits], minlength=len(sizes))
        ends = np.concatenate([[0], np.cumsum(left)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[hits]))

    return likely


def likely_in(keys: DataFrame) -> Callable[[Column], Column]:
    """A test whether a 64-bit hash is among ``keys``: it holds for all that are, and for few others."""
    among = _key_filter(keys)

    @F.arrow_udf("boolean")
    def likely(values: pa.Array) -> pa.Array:
        return pa.array(among(values.to_numpy(zero_copy_only=False)))

    return likely


def join_evenly(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, whose ``key`` is unique, without gathering a heavy key's rows.

    ``table`` should be stored.  Its column ``count`` says how many of ``rows`` have the key; the result
    is without it and has the key once.
    """
    heavy = [r[0] for r in table.filter(F.col(count) > HEAVY_ROWS).orderBy(F.desc(count)).limit(HEAVY_KEYS)
             .select(key).collect()]
    if not heavy:
        return rows.join(table.drop(count), key)
    is_heavy = F.col(key).isin(heavy)
    salts = F.when(is_heavy, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salt = F.when(is_heavy, F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int")).otherwise(0)
    return (rows.withColumn("_salt", salt).join(table.drop(count).withColumn("_salt", F.explode(salts)), [key, "_salt"])
            .drop("_salt"))


def followers(bands: DataFrame) -> DataFrame:
    """``(leader, key)`` for every key that shares a band with a smaller one.

    ``bands`` has a ``key`` and its array ``bands``.  Most bands belong to one key.  They are counted
    first, so that keys are moved only with those that come again.  Buckets are then found by grouped
    minima and a join, so that one that holds most keys is spread like any other.
    """
    again = stored(bands.select(F.explode("bands").alias("band")).groupBy("band").count().filter("count > 1")
                   .select("band"))
    rows = bands.select("key", F.explode(likely_among(again)(F.col("bands"))).alias("band"))
    buckets = rows.groupBy("band").agg(F.min("key").alias("leader"), F.max("key").alias("_last"), F.count("*").alias("rows"))
    buckets = stored(buckets.filter("leader < _last").drop("_last"))
    return join_evenly(rows, buckets, "band", "rows").filter("leader < key").select("leader", "key").distinct()


def whole_numbers(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    """A frame of nullable 64-bit integers; pandas would turn those next to a null into floats."""
    return pd.DataFrame({c: pd.array([r[i] for r in rows], dtype="Int64") for i, c in enumerate(columns)})


def _groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Whole groups, as columns, from batches sorted by ``by``; a group may span batches."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        columns = {c: batch[c].to_numpy() for c in batch}
        keys = np.stack([columns[c] for c in by])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            part = {c: v[start:end] for c, v in columns.items()}
            if held is not None and start == 0 and all(held[c][-1] == part[c][0] for c in by):
                held = {c: np.concatenate([held[c], part[c]]) for c in part}
                continue
            if held is not None:
                yield held
            held = part
    if held is not None:
        yield held


def _shingled(groups: Iterator[dict[str, np.ndarray]],
              shingle: Shingler) -> Iterator[tuple[dict[str, np.ndarray], Weighted]]:
    """Each group with its sets; the texts of many small groups are shingled together."""
    held, texts, size = [], [], 0

    def ready():
        keys, weights = shingle(texts)
        start = 0
        for group in held:
            end = start + len(group["key"])
            yield group, Weighted(keys[start:end], weights[start:end])
            start = end

    for group in groups:
        held.append(group)
        texts += list(group["text"])
        size += sum(map(len, group["text"]))
        if size > BLOCK_CHARS:
            yield from ready()
            held, texts, size = [], [], 0
    if held:
        yield from ready()


def _settle(sets: Weighted, count: int, order: np.ndarray, threshold: float) -> tuple[list[tuple[int, int]], np.ndarray]:
    """A spanning forest of the links between similar sets, and each set's tree.

    The sets in ``order`` are compared with all that aren't in their tree yet.  If those are all
    sets, what is in the first one's tree needs no comparison of its own: each set outside makes it.
    """
    tree, links = np.arange(count), []
    for n, i in enumerate(order):
        apart = tree != tree[i]
        if not apart.any():
            break
        if n and len(order) == len(tree) and tree[i] == tree[order[0]]:
            continue
        for j in np.flatnonzero(apart & (sets.similarity(i) >= threshold)):
            if tree[j] != tree[i]:
                links.append((i, j))
                tree[tree == tree[j]] = tree[i]
    return links, tree


def similar_links(pairs: DataFrame, texts: DataFrame, shingle: Shingler, threshold: float,
                  part_rows: int = PART_ROWS) -> DataFrame:
    """``(a, b)`` for pairs of similar keys that connect all that are similar within a group.

    ``pairs`` comes from ``followers``; ``texts`` has one ``text`` for each ``key`` and is read
    twice, so it should be stored.
    """
    sizes = pairs.groupBy("leader").agg(F.count("*").alias("rows")).withColumn(
        "parts", F.ceil((F.col("rows") + 1) / part_rows).cast("int")).checkpoint()
    members = join_evenly(pairs, sizes, "leader", "rows").select(
        "leader", "key", "parts", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int").alias("part"))
    # A leader goes to every part of its group.
    leaders = sizes.select("leader", F.col("leader").alias("key"), "parts",
                           F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for group, sets in _shingled(_groups(batches, ["leader", "part", "probes"]), shingle):
            keys, leader, asks = group["key"], group["leader"][0], group["asks"]
            first = np.flatnonzero(keys == leader)
            order = np.concatenate([first, np.flatnonzero(asks & (keys != leader))]).astype(int)
            links, tree = _settle(sets, len(keys), order, threshold)
            out += [(leader, keys[i], keys[j]) for i, j in links]
            if group["parts"][0] > 1 and len(first):
                out += [(leader, k, None) for k in keys[tree != tree[first[0]]]]
            if len(out) > 10_000:
                yield whole_numbers(out, ["leader", "a", "b"])
                out = []
        yield whole_numbers(out, ["leader", "a", "b"])

    def compared(rows: DataFrame) -> DataFrame:
        rows = rows.join(texts, "key").select("leader", "part", "probes", "key", "parts", "asks", "text")
        return (rows.repartition("leader", "part", "probes").sortWithinPartitions("leader", "part", "probes")
                .mapInPandas(compare, "leader long, a long, b long").checkpoint())

    everyone = members.union(leaders).withColumns({"probes": F.lit(0), "asks": F.lit(True)})
    found = compared(everyone)
    links = found.filter("b is not null").select("a", "b")
    # What large groups leave apart from their leader meets every part, again in parts.
    apart = found.filter("b is null").select("leader", F.col("a").alias("key"))
    if apart.isEmpty():
        return links
    blocks = (apart.groupBy("leader").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("blocks"))
              .join(sizes, "leader").checkpoint())
    rest = join_evenly(pairs, blocks, "leader", "rows")
    rest = (rest.withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
            .withColumn("probes", F.explode(F.sequence(F.lit(1), "blocks"))).withColumn("asks", F.lit(False)))
    asking = (join_evenly(apart, blocks, "leader", "rows")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("probes", (F.pmod(F.xxhash64("key"), "blocks") + 1).cast("int"))
              .withColumn("asks", F.lit(True)))
    columns = ["leader", "key", "parts", "part", "probes", "asks"]
    again = compared(rest.select(*columns).union(asking.select(*columns)))
    return links.union(again.filter("b is not null").select("a", "b"))

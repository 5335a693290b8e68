"""The prefix tree of conversations: who shares which first turns, and what sharing saves.

Conversations are cut into blocks of a fixed number of turns.  Each block is digested together
with all blocks before it, and conversations are grouped by these digests first, so that a start
which many share shrinks to one row a block.  Only where different blocks follow the same start
are they taken apart into turns, to find the turn at which they part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns in a block.
BLOCK_TURNS = 4
#: The key of the start that holds no turn.
ROOT = ""
WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids that one piece of a node's id list spans: 2 to this power.
LIST_BITS = 12


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """``conv_id, depth, before, after, last, digests, words`` for each block of each conversation.

    ``before`` and ``after`` stand for all turns up to the block's start and end, and ``depth``
    counts those before it.  A conversation's digests pass through one task in order, one block at
    a time.  A row without digest stands for a conversation without turns.
    """
    columns = ["conv_id", "depth", "before", "after", "last", "digests", "words"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, depth, before, digests, words = None, 0, ROOT, [], []

        def block(last: bool) -> tuple:
            after = hashlib.sha256((before + "".join(digests)).encode()).hexdigest() if digests else before
            return now, depth, before, after, last, digests, words

        for batch in batches:
            out = []
            for conv_id, digest, size in zip(batch.conv_id, batch.digest, batch.words):
                if conv_id != now:
                    if now is not None:
                        out.append(block(True))
                    now, depth, before, digests, words = conv_id, 0, ROOT, [], []
                elif len(digests) == block_turns:
                    out.append(block(False))
                    depth, before, digests, words = depth + block_turns, out[-1][3], [], []
                if digest is not None:
                    digests.append(digest)
                    words.append(int(size))
            yield pd.DataFrame(out, columns=columns)
        if now is not None:
            yield pd.DataFrame([block(True)], columns=columns)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
            .select("conv_id", "digest", "words")
            .mapInPandas(cut, "conv_id long, depth int, before string, after string, last boolean, "
                              "digests array<string>, words array<long>"))


def _by_turn(blocks: DataFrame, totals: dict[str, Callable[[str], Column]]) -> DataFrame:
    """``key, depth, parent, size`` and ``totals`` for the start that ends after each turn of ``blocks``.

    Only blocks that others stand beside are grouped again, turn by turn.
    """
    at = F.explode(F.sequence(F.when(F.col("depth") == 0, 0).otherwise(1), F.size("digests"))).alias("at")

    def key(n: Column) -> Column:
        inner = F.sha2(F.concat("before", F.array_join(F.slice("digests", F.lit(1), n), "")), 256)
        return F.when(n == 0, F.col("before")).when(n == F.size("digests"), F.col("after")).otherwise(inner)

    turns = blocks.select("*", at).select(
        key(F.col("at")).alias("key"), (F.col("depth") + F.col("at")).alias("depth"),
        F.when(F.col("at") > 0, key(F.col("at") - 1)).alias("parent"),
        F.when(F.col("at") > 0, F.get("words", F.col("at") - 1)).otherwise(0).alias("size"), "parted", *totals)
    parted = turns.filter("parted").groupBy("key", "depth", "parent", "size").agg(
        *[total(c).alias(c) for c, total in totals.items()])
    return turns.filter("not parted").drop("parted").unionByName(parted)


def _id_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``key``, however many there are."""
    pieces = (ends.groupBy("key", F.shiftright("conv_id", LIST_BITS).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            out = []
            for k, ids in zip(batch.key, batch.ids):
                if k == key:
                    state.update(b",")
                else:
                    if state:
                        out.append((key, state.hexdigest()))
                    key, state = k, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(out, columns=["key", "ends_sha256"])
        if state:
            yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "ends_sha256"])

    return (pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids")
            .mapInPandas(digest, "key string, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct start of the conversations, from the one without turns on.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by ``turn``, null first, and
    repeated numbers by a hash of what was said.  A null role or text counts as empty; a row without ``conv_id``
    belongs to no conversation.  ``conversations`` may name, by ``conv_id``, ones without turns.

    * ``conv_id, depth``: the smallest conversation with this start, and the turns in it;
      ``parent_conv_id`` is that of the start one turn shorter
    * ``n_convs, n_children, n_leaves``: conversations with this start, starts one turn longer,
      and starts from here on that nothing continues
    * ``saved_tokens``: words that needn't be read again if each start from here on is read once
    * ``ends_sha256``: hash of the ids of the conversations that end here
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.sha2(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said), 256).alias("digest"),
        F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id is not null").distinct()
        rows = rows.unionByName(silent, allowMissingColumns=True)
    blocks = _blocks(rows, block_turns).checkpoint()

    distinct = blocks.groupBy("after").agg(
        *[F.any_value(c).alias(c) for c in ("before", "depth", "digests", "words")],
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).checkpoint()
    beside = distinct.groupBy("before").agg((F.count("*") > 1).alias("parted"))
    distinct = distinct.join(beside, "before").checkpoint()
    nodes = _by_turn(distinct, {"n_convs": F.sum, "conv_id": F.min})
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").fillna(0, "n_children").checkpoint()

    # Each start's values count for its smallest conversation.  A start's subtree then holds all that
    # counts for its conversations, but for what its own smallest one has before it.
    values = {"n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"),
              "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumns({f"{c}_value": v for c, v in values.items()})
    nodes = nodes.withColumns({f"{c}_before": F.coalesce(F.sum(f"{c}_value").over(before), F.lit(0)) for c in values})
    own = nodes.groupBy("conv_id").agg(*[F.sum(f"{c}_value").alias(c) for c in values])
    sums = blocks.select("after", "conv_id").join(own, "conv_id").groupBy("after").agg(
        *[F.sum(c).alias(c) for c in values])
    below = _by_turn(distinct.join(sums, "after"), dict.fromkeys(values, F.sum)).drop("depth", "parent", "size")
    ends = blocks.filter("last").select(F.col("after").alias("key"), "conv_id")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, "key").join(_id_lists(ends), "key", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children",
                    *[(F.col(c) - F.col(f"{c}_before")).alias(c) for c in values],
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

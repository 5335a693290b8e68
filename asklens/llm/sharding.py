"""Place documents on shards by a hierarchical weighted hash tree.

A cluster is a tree of regions, racks and shards.  From the root down, a document draws one
hash-random number for each child, scales it by the child's weight (the shards below it) and
enters the child with the smallest draw.  A change of weight moves documents only into or out
of the subtree whose weight changed; all other draws stay as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklens.llm.running import running_total
from asklens.session import table_path

Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, region_shards: int = 8, rack_shards: int = 4) -> Tree:
    """A tree of equal shards, numbered from 0: full racks in full regions, then what is left."""
    tree: Tree = {}
    for s in range(shards):
        region, rack = f"region{s // region_shards}", f"rack{s // rack_shards}"
        tree.setdefault(region, {}).setdefault(rack, {})[s] = 1.0
    return tree


def _least_draw(key: Column, nodes: Sequence[tuple[object, float]], level: str) -> Column:
    """The node with the smallest weighted draw for ``key``."""
    def draw(name: object, weight: float) -> Column:
        # 52 hash bits as a number strictly between 0 and 1; -ln(u)/w is exponential with rate w.
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{level}/{name}"), key), 12).cast("double")
        return F.struct((-F.log((bits + 0.5) / 2.0 ** 52) / weight).alias("draw"), F.lit(name).alias("node"))

    draws = [draw(name, weight) for name, weight in nodes if weight > 0]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["node"]


def _pick(chosen: Column, branches: dict[str, Column]) -> Column:
    (first, value), *rest = branches.items()
    out = F.when(chosen == first, value)
    for name, value in rest:
        out = out.when(chosen == name, value)
    return out


def assign_shards(rows: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """Add the shard of each row; ``key`` and the tree alone decide, so equal keys stay together.

    A null key is a key like any other.  Subtrees without weight receive nothing; a tree without
    any weight is an error.  ``tree`` is a driver-side description of the cluster, not data.
    """
    def weight(node) -> float:
        return sum(map(weight, node.values())) if isinstance(node, dict) else float(node)

    if not weight(tree) > 0:
        raise ValueError("the tree has no shard with a positive weight")
    k = F.coalesce(F.col(key).cast("string"), F.lit("\0null"))
    live = {r: {q: s for q, s in racks.items() if weight(s) > 0} for r, racks in tree.items() if weight(racks) > 0}
    racks = {q: s for r in live.values() for q, s in r.items()}
    if len(racks) < sum(map(len, live.values())):
        raise ValueError("rack names must be unique across regions")
    out = rows.withColumn("_region", _least_draw(k, [(r, weight(x)) for r, x in live.items()], "region"))
    out = out.withColumn("_rack", _pick(F.col("_region"), {
        r: _least_draw(k, [(q, weight(s)) for q, s in x.items()], "rack") for r, x in live.items()}))
    return out.withColumn(name, _pick(F.col("_rack"), {
        q: _least_draw(k, list(s.items()), "shard") for q, s in racks.items()})).drop("_region", "_rack")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard, place within the shard and size of every document, and its shard after growth.

    ``size`` is the text's UTF-8 bytes plus 16 for the record's frame; a null text has no bytes
    and checksum 0.  ``slot`` numbers a shard's documents from 0 without gaps, in hash order;
    repeated rows get slots of their own.  ``grown_shard`` is the shard with one shard more.  Where all
    regions are full, as with 40 shards, the new one opens a region and takes documents only into itself.
    """
    tree, grown = even_tree(shards), even_tree(shards + 1)
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"))
    rows = assign_shards(assign_shards(rows, "doc_id", tree), "doc_id", grown, "grown_shard")
    rows = rows.withColumn("_order", F.xxhash64("doc_id", "text_crc32", "size")).checkpoint()
    return (running_total(rows, "shard", ["_order", "doc_id"], F.lit(1).cast("long"), "slot")
            .select("doc_id", "size", "text_crc32", "law", F.col("shard").cast("int"), "slot",
                    F.col("grown_shard").cast("int")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place the whole corpus on 40 shards."""
    return shard_documents(spark.read.parquet(table_path(tables_dir, "documents")))

"""Dense 0-based row numbers in a global order, without a one-task window.

The rows are range-partitioned on the order and sorted inside each
partition; ``monotonically_increasing_id`` then carries the partition
number in its upper bits and the position inside the partition in its
lower 33 bits.  Partition sizes (one row per partition) give each
partition's starting offset.  The only shuffle is the range partitioning.

The numbered rows are read twice (for the sizes and for the result), so
they are checkpointed once to the session's shared checkpoint folder: the
input is not recomputed, and both reads see the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asklens.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def global_index(df: DataFrame, order: list[Column], name: str = "index",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order over the rows (ties broken) for the
    numbers to be reproducible.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total over them is tiny.
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                           .alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop(
        "_mid", "_part", "_local", "_offset")

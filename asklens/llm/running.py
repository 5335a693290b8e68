"""Running totals within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one sorted slice of a group holds on average.
SLICE_ROWS = 20_000


def running_total(rows: DataFrame, group: str, order: list[str], amount: Column, name: str,
                  counted: DataFrame | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    ``order[0]`` must be a uniformly distributed 64-bit hash.  Its range is cut into equal
    slices; each slice is sorted on its own and starts at the total of the slices before it, so
    a group that holds most of the rows is still spread over many tasks.  Rows that agree in
    every ``order`` column are interchangeable.  ``counted`` may hold the same rows with only the
    columns used here, where ``rows`` would be costly to compute twice.
    """
    counted = rows if counted is None else counted
    slices = max(1, -(-counted.count() // slice_rows))
    # The high 32 bits of the hash, as 0 .. 2^32 - 1, scaled to the number of slices.
    high = F.shiftright(F.col(order[0]), 32) + F.lit(2 ** 31)
    placed = {"_slice": F.shiftright(high * F.lit(slices), 32), "_amount": amount}
    rows, counted = rows.withColumns(placed), counted.withColumns(placed)
    totals = counted.groupBy(F.col(group).alias("_group"), "_slice").agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_group", F.col("_slice").alias("_from"),
                           F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_from")))
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_slice", "_amount", "_group", "_from", "_start", "_within"))

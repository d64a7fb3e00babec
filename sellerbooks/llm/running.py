"""Running totals over groups of any size, without sorting a group in one task.

Every row carries a hash key that is spread evenly over all 64-bit numbers. The key's leading
bits cut each group into blocks. Totals per block are small enough for a window over the group;
the rows themselves are only ever sorted inside their block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 12


def block_of(key: Column, bits: int = BLOCK_BITS) -> Column:
    """Number of the key's block, in the order of the signed keys."""
    return F.shiftright(key, 64 - bits)


def block_totals(rows: DataFrame, groups: list[str], value: str) -> DataFrame:
    """One row per group and block, with ``ahead``: the group's total before that block."""
    earlier = Window.partitionBy(*groups).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.groupBy(*groups, "block")
        .agg(F.sum(value).alias("block_total"))
        .withColumn("ahead", F.coalesce(F.sum("block_total").over(earlier), F.lit(0)))
        .drop("block_total")
    )


def with_total_before(rows: DataFrame, blocks: DataFrame, groups: list[str], value: str, order: list[str]) -> DataFrame:
    """Rows with the columns of their block and ``before``: the group's total ahead of the row.

    Join and window share one shuffle on group and block. ``order`` starts with the hash key.
    """
    keys = [*groups, "block"]
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(blocks, keys)
        .withColumn("before", F.col("ahead") + F.coalesce(F.sum(value).over(earlier), F.lit(0)))
        .drop("ahead")
    )

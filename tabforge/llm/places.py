"""Exact places of rows within ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.store import written

#: Rows that are sorted together.
RANGE_ROWS = 20_000


def with_places(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``place``: how many rows of the same group come before, and ``group_size``.

    Rows are sorted in ranges of equal size, however unequal the groups are.
    A row's place is its number within the range, moved by what other ranges
    hold of its group, which only takes one count per range and group.
    Null is a group like any other and comes first in the order.
    """
    keys = [*groups, *order]
    ranges = -(-max(rows.count(), 1) // RANGE_ROWS)
    held = rows.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    held = written(held.withColumn("_number", F.monotonically_increasing_id()), "ranges")  # the range above, the row in it below
    held = held.withColumn("_range", F.shiftright("_number", 33))
    parts = held.groupBy("_range", *groups).agg(F.min("_number").alias("_first"), F.count("*").alias("_rows"))
    own = Window.partitionBy(*groups)
    before = own.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("_range").alias("_at"),
        *(F.col(g).alias(f"_of_{g}") for g in groups),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_move"),
        F.sum("_rows").over(own).alias("group_size"),
    )
    same = F.col("_range") == F.col("_at")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return held.join(parts, same).select(*rows.columns, (F.col("_number") + F.col("_move")).alias("place"), "group_size")

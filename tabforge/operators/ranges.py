"""Exact places and running sums within ordered groups of any size.

Rows are cut into ranges of equal size, however unequal the groups are, so
that no task sorts more than one range.  What a group holds in earlier ranges
is added from a small table with one row per range and group.  The number of
ranges follows the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import qcol
from tabforge.plans.common import write_and_read
from tabforge.runtime import new_run_dir

#: Rows that are sorted together.
RANGE_ROWS = 20_000


def _with_offsets(held: DataFrame, parts: DataFrame, groups: list[str], path: str) -> DataFrame:
    """``held`` joined with what ``parts(_range, groups..., ...)`` tells about its range and group."""
    renamed = {"_range": "_at"} | {g: f"_of_{i}" for i, g in enumerate(groups)}
    parts = write_and_read(parts.withColumnsRenamed(renamed), path)
    same = F.col("_range") == F.col("_at")
    for i, g in enumerate(groups):
        same &= qcol(g).eqNullSafe(F.col(f"_of_{i}"))
    return held.join(parts, same)


def _before(groups: list[str]):
    return Window.partitionBy(*map(qcol, groups)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)


def with_places(rows: DataFrame, groups: list[str], order: list[str], place: str = "place", size: str = "group_size") -> DataFrame:
    """``rows`` with their 0-based place in the order of their group, and the group's size.

    Null is a group like any other and comes first in the order.  Rows that
    are equal in all of ``order`` get places in any order.
    """
    path, keys = new_run_dir(rows.sparkSession, "places"), [qcol(c) for c in (*groups, *order)]
    ranges = -(-max(rows.count(), 1) // RANGE_ROWS)
    held = rows.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    held = write_and_read(held.withColumn("_number", F.monotonically_increasing_id()), f"{path}/rows")
    held = held.withColumn("_range", F.shiftright("_number", 33))  # the row's number in its range is below
    parts = held.groupBy("_range", *map(qcol, groups)).agg(F.min("_number").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    move = F.coalesce(F.sum("_rows").over(_before(groups)), F.lit(0)) - F.col("_first")
    total = F.sum("_rows").over(Window.partitionBy(*map(qcol, groups)))
    parts = parts.select("_range", *map(qcol, groups), move.alias("_move"), total.alias("_total"))
    placed = _with_offsets(held, parts, groups, f"{path}/offsets")
    return placed.select(*map(qcol, rows.columns), (F.col("_number") + F.col("_move")).alias(place), F.col("_total").alias(size))


def with_sums_before(rows: DataFrame, groups: list[str], order: str, amounts: dict[str, Column]) -> DataFrame:
    """``rows`` with, for each named amount, its sum over the rows of the group with a smaller ``order``.

    ``order`` must be unique within a group.
    """
    path, keys = new_run_dir(rows.sparkSession, "running-sums"), [qcol(c) for c in (*groups, order)]
    ranges = -(-max(rows.count(), 1) // RANGE_ROWS)
    held = rows.withColumns({f"_add_{i}": amount for i, amount in enumerate(amounts.values())})
    held = write_and_read(held.repartitionByRange(ranges, *keys).withColumn("_range", F.spark_partition_id()), f"{path}/rows")
    adds = [f"_add_{i}" for i in range(len(amounts))]
    parts = held.groupBy("_range", *map(qcol, groups)).agg(*[F.sum(a).alias(a) for a in adds])
    parts = parts.select("_range", *map(qcol, groups), *[F.coalesce(F.sum(a).over(_before(groups)), F.lit(0)).alias(f"{a}_ahead") for a in adds])
    within = Window.partitionBy("_range", *map(qcol, groups)).orderBy(qcol(order)).rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(a).over(within), F.lit(0)).alias(f"{a}_here") for a in adds]
    held = _with_offsets(held.select("*", *sums), parts, groups, f"{path}/offsets")
    return held.select(*map(qcol, rows.columns), *[(F.col(f"{a}_here") + F.col(f"{a}_ahead")).alias(name) for a, name in zip(adds, amounts)])

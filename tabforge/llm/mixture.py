"""Mixing of sources to target weights, exact to the word.

Every source is put in a random order by hashed keys, cut into key ranges
that Spark sorts apart, and read up to its budget.  A budget above the
source's size starts it again from the front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.store import written

#: Rows of one source that are sorted together.
RANGE_ROWS = 20_000

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, epochs: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in order of their names, null last, take ``weights`` in turn.
    Together they get ``share`` of the total size.  No target passes ``epochs``
    times its source; what is left over goes to the others by weight.  That is
    one common level: every target is the smaller of weight times level and
    limit.  The level follows from the first source, by limit over weight,
    that does not reach its limit.
    """
    place = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double"))
    weighted = weighted.withColumn("most", F.col("source_size").cast("double") * epochs)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * share
    level = (wanted - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighted.withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))
    common = F.min(free).over(everything)["level"]
    target = F.least("most", F.coalesce(common * F.col("weight"), "most"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """``(id_column, size, source_size, target, taken)`` for every row of ``docs``.

    ``size`` counts the words of a text (null: 0), ``taken`` the words that the
    mix reads from it, repeats included.  The words taken from a source add up
    to its target, rounded down; one document may be cut to get there.  The
    same seed gives the same mix.  Rows without a source form a source of
    their own; empty texts are never taken.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORDS)).cast("long")
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"))
    rows = written(rows.withColumn("key", F.xxhash64(F.lit(seed), "id", "size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sizes, weights, share, epochs), "targets")
    ranges = -(-max(rows.count(), 1) // RANGE_ROWS)
    rows = rows.withColumn("range", F.pmod(F.shiftrightunsigned("key", 20), F.lit(ranges)))
    totals = rows.groupBy("source", "range").agg(F.sum("size").alias("total"))
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    named = targets.withColumnRenamed("source", "from")
    placed = placed.join(named, F.col("source").eqNullSafe(F.col("from")))
    budget = F.floor("target")
    full = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - full * F.col("source_size") - F.col("offset") - F.col("ahead")
    taken = full * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select(F.col("id").alias(id_column), "size", "source_size", "target", taken.cast("long").alias("taken"))

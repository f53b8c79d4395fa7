"""Column profiles: shape, missing values, means, modes, placeholders and levels.

Every profile is computed in a fixed number of passes whatever the width of
the table: one wide aggregate for the per-column numbers, and one grouped
count over the unpivoted string columns for value frequencies.  Both are
partial (map-side) aggregations, so a hot value or key is combined before any
shuffle.  The lazy ``*_frame`` functions return DataFrames for reports; the
``collect_*`` functions return small per-column summaries used to fit cleaners.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import is_missing, nan_to_null, qcol, split_kinds

# Placeholder strings that mean "not known" in categorical columns.
SENTINELS = ("XNA", "Unknown", "Maternity leave")


@dataclass
class ColumnStats:
    """What one wide aggregate learns about a table."""

    rows: int
    missing: dict[str, int] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    sentinel_cells: dict[str, int] = field(default_factory=dict)
    approx_distinct: dict[str, int] = field(default_factory=dict)

    def ratio(self, column: str) -> float:
        return self.missing[column] / self.rows if self.rows else 0.0


def column_stats(df: DataFrame, strings: list[str], numerics: list[str],
                 sentinels: tuple[str, ...] = SENTINELS, distinct: bool = False) -> ColumnStats:
    """One aggregate job: row count, missing counts, means, placeholder counts (and, on request,
    HyperLogLog++ distinct estimates)."""
    exprs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(strings + numerics):
        exprs.append(F.count_if(is_missing(qcol(c), df.schema[c].dataType)).alias(f"m{i}"))
    for i, c in enumerate(numerics):
        exprs.append(F.avg(nan_to_null(qcol(c).cast("double"))).alias(f"a{i}"))
    for i, c in enumerate(strings):
        exprs.append(F.count_if(qcol(c).isin(*sentinels)).alias(f"s{i}"))
        if distinct:
            exprs.append(F.approx_count_distinct(qcol(c), 0.01).alias(f"d{i}"))
    row = df.agg(*exprs).collect()[0]
    stats = ColumnStats(rows=row["rows"])
    for i, c in enumerate(strings + numerics):
        stats.missing[c] = row[f"m{i}"]
    for i, c in enumerate(numerics):
        stats.means[c] = row[f"a{i}"]
    for i, c in enumerate(strings):
        stats.sentinel_cells[c] = row[f"s{i}"]
        if distinct:
            stats.approx_distinct[c] = row[f"d{i}"]
    return stats


def string_cells(df: DataFrame, strings: list[str], keep: list[str] = ()) -> DataFrame:
    """Unpivot string columns into ``(column, value)`` rows, nulls included."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), qcol(c).alias("value")) for c in strings])
    return df.select(*[qcol(k) for k in keep], F.inline(cells))


def level_counts_frame(df: DataFrame, strings: list[str]) -> DataFrame:
    """``(column, value, count)`` for every distinct non-null value of each string column."""
    if not strings:
        return df.sparkSession.createDataFrame(
            [], "column string, value string, count bigint")
    return (string_cells(df, strings)
            .where(F.col("value").isNotNull())
            .groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("count")))


def modes_frame(level_counts: DataFrame) -> DataFrame:
    """Most frequent value per column, ties to the smallest value by code point.

    ``min(struct(-count, value))`` is an aggregate, so a column with very many levels is
    reduced map-side rather than ranked in one task.
    """
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value")))
    return (level_counts.groupBy("column").agg(best.alias("b"))
            .select("column", F.col("b.value").alias("mode"), (-F.col("b.neg")).alias("frequency")))


def collect_modes(df: DataFrame, strings: list[str], sentinels: tuple[str, ...]) -> dict[str, tuple[str | None, dict[str, int]]]:
    """Mode of each string column and how often each placeholder stands in it.

    One row per column reaches the driver, however many values the columns have.
    """
    out: dict[str, tuple[str | None, dict[str, int]]] = {c: (None, {}) for c in strings}
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value")))
    placeholder = F.when(F.col("value").isin(*sentinels), F.struct("value", "count"))
    found = level_counts_frame(df, strings).groupBy("column").agg(best.alias("best"), F.collect_list(placeholder).alias("placeholders"))
    for row in found.collect():
        out[row["column"]] = row["best"]["value"], {p["value"]: p["count"] for p in row["placeholders"]}
    return out


def collect_level_counts(df: DataFrame, strings: list[str], max_levels: int) -> dict[str, dict[str, int]]:
    """Frequencies of every level of every string column.

    At most ``max_levels`` per column may reach the driver: the collect is limited to
    that many rows per column (plus one), so an id-like column fails clearly instead of
    flooding the driver.
    """
    out: dict[str, dict[str, int]] = {c: {} for c in strings}
    if not strings:
        return out
    cap = max_levels * len(strings)
    rows = level_counts_frame(df, strings).limit(cap + 1).collect()
    for row in rows:
        out[row["column"]][row["value"]] = row["count"]
    too_wide = sorted(c for c, levels in out.items() if len(levels) > max_levels)
    if too_wide or len(rows) > cap:
        raise ValueError(
            f"string columns with more than {max_levels} distinct values cannot be one-hot "
            f"encoded: {too_wide or strings}")
    return out


def mode_of(counts: dict[str, int]) -> str | None:
    """Most frequent value, ties to the smallest by code point; None for no values."""
    if not counts:
        return None
    return min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]


# ---------------------------------------------------------------- lazy reports

def _stack(df: DataFrame, table: str, entries: list[tuple[str, Column]], value_name: str,
           value_type: str = "double") -> DataFrame:
    """Aggregate ``entries`` in one job, then turn the single wide row into one row per column."""
    if not entries:
        return df.sparkSession.createDataFrame(
            [], f"table_name string, column_name string, {value_name} {value_type}")
    wide = df.agg(*[e.alias(f"v{i}") for i, (_, e) in enumerate(entries)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias(value_name))
                      for i, (c, _) in enumerate(entries)])
    return wide.select(F.lit(table).alias("table_name"), F.inline(cells))


def shape_frame(df: DataFrame, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def null_profile_frame(df: DataFrame, table: str) -> DataFrame:
    """One row per column: missing cells, rows and their ratio (one aggregate job)."""
    exprs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(is_missing(qcol(f.name), f.dataType)).alias(f"m{i}")
        for i, f in enumerate(df.schema.fields)]
    wide = df.agg(*exprs)
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"))
                      for i, f in enumerate(df.schema.fields)])
    return wide.select(F.lit(table).alias("table_name"), F.col("rows"), F.inline(cells)).select(
        "table_name", "column_name", "missing", "rows",
        F.when(F.col("rows") > 0, F.col("missing") / F.col("rows")).alias("ratio"))


def means_frame(df: DataFrame, table: str) -> DataFrame:
    _, numerics = split_kinds(df)
    return _stack(df, table, [(c, F.avg(nan_to_null(qcol(c).cast("double")))) for c in numerics], "mean")


def sentinel_frame(df: DataFrame, table: str, sentinels: tuple[str, ...] = SENTINELS) -> DataFrame:
    strings, _ = split_kinds(df)
    if not strings:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, sentinel_cells bigint, has_sentinel boolean, "
                "has_null boolean")
    exprs = []
    for i, c in enumerate(strings):
        exprs += [F.count_if(qcol(c).isin(*sentinels)).alias(f"s{i}"),
                  (F.count_if(qcol(c).isNull()) > 0).alias(f"n{i}")]
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}").alias("sentinel_cells"),
                 F.col(f"n{i}").alias("has_null"))
        for i, c in enumerate(strings)])
    return df.agg(*exprs).select(F.lit(table).alias("table_name"), F.inline(cells)).select(
        "table_name", "column_name", "sentinel_cells",
        (F.col("sentinel_cells") > 0).alias("has_sentinel"), "has_null")


def approx_distinct_frame(df: DataFrame, table: str, limit: int = 1000, log_buckets: int = 14) -> DataFrame:
    """Distinct non-null values per string column; ``too_many`` flags id-like columns.

    One HyperLogLog sketch per column, merged map-side, so values are never shuffled.
    Sketches of this size keep small sets as they are and count them exactly.
    """
    strings, _ = split_kinds(df)
    estimates = [(c, F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(qcol(c), log_buckets)), F.lit(0)).cast("double"))
                 for c in strings]
    return _stack(df, table, estimates, "approx_distinct").withColumn("too_many", F.col("approx_distinct") > limit)


def types_frame(df: DataFrame, table: str) -> DataFrame:
    rows = [(table, f.name, f.dataType.simpleString(),
             "categorical" if isinstance(f.dataType, T.StringType) else "numeric")
            for f in df.schema.fields]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, data_type string, kind string")

"""Reports over the eight raw tables: shape, types, missing values, means, modes, levels.

Each report reads every table with its declared schema and runs a fixed
number of aggregate jobs per table, whatever its width; the per-table results
are stacked with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import split_kinds
from tabforge.operators import profile
from tabforge.plans import reference_sql as rs
from tabforge.sources.tables import LABEL, SCHEMAS, TABLES, read_table, table_path

APPLICANT_TABLES = ("application_train", "application_test")
APPLICANT_THRESHOLD = 0.2
CHILD_THRESHOLD = 0.6


def threshold_for(table: str) -> float:
    """Null share at which a numeric column is dropped: 0.2 for applicants, 0.6 for loans."""
    return APPLICANT_THRESHOLD if table in APPLICANT_TABLES else CHILD_THRESHOLD


def is_key(column: str) -> bool:
    return column.lower().startswith("sk_id_")


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _per_table(spark: SparkSession, root: str, build) -> DataFrame:
    return _stack([build(read_table(spark, root, t, nan_as_null=False), t) for t in TABLES])


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows (repeats included) and stored columns of each raw table."""
    return _stack([profile.shape_frame(spark.read.parquet(table_path(root, t)), t) for t in TABLES])


def select_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Each column's stored type and whether it is categorical (string) or numeric."""
    return _stack([profile.types_frame(spark.read.parquet(table_path(root, t)), t) for t in TABLES])


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells (null or NaN) per column, with the table's rows and the ratio."""
    return _per_table(spark, root, profile.null_profile_frame)


def column_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every numeric column over its non-missing cells."""
    return _per_table(spark, root, profile.means_frame)


def column_modes(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent value of every string column, ties to the smallest; null if all null."""
    def build(df: DataFrame, table: str) -> DataFrame:
        strings, _ = split_kinds(df)
        names = df.sparkSession.createDataFrame([(c,) for c in strings], "column string")
        modes = profile.modes_frame(profile.level_counts_frame(df, strings))
        return (names.join(modes, "column", "left")
                .select(F.lit(table).alias("table_name"), F.col("column").alias("column_name"),
                        "mode", F.col("frequency").cast("bigint").alias("frequency")))
    return _per_table(spark, root, build)


def sentinel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cells equal to a placeholder (XNA, Unknown, Maternity leave) per string column."""
    return _per_table(spark, root, profile.sentinel_frame)


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-null value of every string column with its row count."""
    def build(df: DataFrame, table: str) -> DataFrame:
        strings, _ = split_kinds(df)
        return profile.level_counts_frame(df, strings).select(
            F.lit(table).alias("table_name"), F.col("column").alias("column_name"), "value", "count")
    return _per_table(spark, root, build)


def approx_category_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ distinct estimates per string column, flagging id-like columns."""
    return _per_table(spark, root, profile.approx_distinct_frame)


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Null share of each non-key numeric column and whether its table's threshold drops it.

    Also writes each table without its dropped columns.
    """
    from tabforge.plans.common import write_output

    from tabforge.plans.common import run_concurrently

    def report(t: str):
        df = read_table(spark, root, t)
        _, numerics = split_kinds(df, exclude=[LABEL])
        numerics = [c for c in numerics if not is_key(c)]
        stats = profile.column_stats(df, [], numerics, distinct=False)
        rows = [(t, c, stats.ratio(c), stats.ratio(c) >= threshold_for(t)) for c in numerics]
        return t, df.drop(*[c for _, c, _, dropped in rows if dropped]), rows

    reports, pruned = [], {}
    for t, df, rows in run_concurrently(*[lambda t=t: report(t) for t in TABLES]):
        reports += rows
        pruned[t] = df
    write_output(spark, "drop_sparse_columns", pruned)
    return spark.createDataFrame(
        reports, "table_name string, column_name string, null_ratio double, dropped boolean")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TABLE_SHAPE_SQL = rs.union([
    f"SELECT {rs.text(t)} AS table_name, count(*)::BIGINT AS rows, {len(SCHEMAS[t].fields)}::INT AS columns FROM {t}"
    for t in TABLES])

NULL_PROFILE_SQL = rs.per_table_column(
    lambda t, c: f"SELECT {rs.text(t)} AS table_name, {rs.text(c)} AS column_name, "
                 f"count(*) FILTER (WHERE {rs.missing(t, c)})::BIGINT AS missing, count(*)::BIGINT AS rows, "
                 f"count(*) FILTER (WHERE {rs.missing(t, c)}) / count(*) AS ratio FROM {t}", "all")

COLUMN_MEANS_SQL = rs.per_table_column(
    lambda t, c: f"SELECT {rs.text(t)} AS table_name, {rs.text(c)} AS column_name, "
                 f"avg({rs.clean_value(t, c)})::DOUBLE AS mean FROM {t}", "numeric")

COLUMN_MODES_SQL = rs.per_table_column(
    lambda t, c: f"SELECT {rs.text(t)} AS table_name, {rs.text(c)} AS column_name, m.v AS mode, m.n AS frequency "
                 f"FROM (SELECT 1) one LEFT JOIN (SELECT {rs.quote(c)} AS v, count(*)::BIGINT AS n FROM {t} "
                 f"WHERE {rs.quote(c)} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1) m ON TRUE", "string")

SENTINEL_PROFILE_SQL = rs.per_table_column(
    lambda t, c: f"SELECT {rs.text(t)} AS table_name, {rs.text(c)} AS column_name, "
                 f"count(*) FILTER (WHERE {rs.quote(c)} IN {rs.SENTINEL_LIST})::BIGINT AS sentinel_cells, "
                 f"count(*) FILTER (WHERE {rs.quote(c)} IN {rs.SENTINEL_LIST}) > 0 AS has_sentinel, "
                 f"count(*) FILTER (WHERE {rs.quote(c)} IS NULL) > 0 AS has_null FROM {t}", "string")

CATEGORY_LEVELS_SQL = rs.per_table_column(
    lambda t, c: f"SELECT {rs.text(t)} AS table_name, {rs.text(c)} AS column_name, {rs.quote(c)} AS value, "
                 f"count(*)::BIGINT AS count FROM {t} WHERE {rs.quote(c)} IS NOT NULL GROUP BY {rs.quote(c)}",
    "string")

APPROX_CATEGORY_CARDINALITY_SQL = rs.per_table_column(
    lambda t, c: f"SELECT {rs.text(t)} AS table_name, {rs.text(c)} AS column_name, "
                 f"count(DISTINCT {rs.quote(c)})::DOUBLE AS approx_distinct, "
                 f"count(DISTINCT {rs.quote(c)}) > 1000 AS too_many FROM {t}", "string")

DROP_SPARSE_COLUMNS_SQL = rs.per_table_column(
    lambda t, c: f"SELECT {rs.text(t)} AS table_name, {rs.text(c)} AS column_name, "
                 f"count(*) FILTER (WHERE {rs.missing(t, c)}) / count(*) AS null_ratio, "
                 f"count(*) FILTER (WHERE {rs.missing(t, c)}) >= {threshold_for(t)} * count(*) AS dropped FROM {t}",
    "numeric", skip_keys=True)

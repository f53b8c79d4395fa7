"""Sampling, splitting and batching jobs over the labelled applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators import sampling
from tabforge.sources.tables import read_table

DEFAULT_SEED = 20240607


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "application_train").select("sk_id_curr", "target")


def shuffle_rows(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded random 0-based position per labelled applicant, label kept beside it."""
    return sampling.shuffle_positions(_labelled(spark, root), ["sk_id_curr"], seed)


def slice_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled applicants in id order from position floor(n / 2) to n + 10, clamped to n."""
    df = _labelled(spark, root)
    n = df.count()
    return sampling.slice_rows(df, "sk_id_curr", n // 2, n + 10).select("pos", "sk_id_curr", "target")


def train_valid_split(spark: SparkSession, root: str, rate: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly int(n * rate) labelled applicants for training, the rest for validation."""
    return sampling.split_by_rate(_labelled(spark, root), ["sk_id_curr"], seed, rate, purpose="shuffle").select("sk_id_curr", "split")


def sample_exact(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly floor(rows / 10) labelled applicants drawn without replacement."""
    df = _labelled(spark, root)
    return sampling.sample_exact(df, ["sk_id_curr"], seed, df.count() // 10)


def undersample(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every defaulted labelled applicant plus as many repaid ones, drawn by seed."""
    return sampling.undersample(_labelled(spark, root), ["sk_id_curr"], "target", seed)


def assign_batches(spark: SparkSession, root: str, batch_size: int = 1000) -> DataFrame:
    """Labelled applicants in id order cut into consecutive batches of ``batch_size``."""
    return sampling.assign_batches(_labelled(spark, root), "sk_id_curr", batch_size).select(
        "sk_id_curr", "pos", "batch_id")


def label_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per non-null target class, most frequent first, with the 0-based rank ``pos``.

    The ranking window runs over one row per class, so its size is bounded by the number
    of classes, not by the table.
    """
    counts = (_labelled(spark, root).where(F.col("target").isNotNull())
              .groupBy("target").agg(F.count(F.lit(1)).alias("count")))
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("target"))) - 1
    return counts.select("target", "count", rank.cast("int").alias("pos"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SLICE_ROWS_SQL = """
SELECT pos, sk_id_curr, target FROM (
  SELECT (row_number() OVER (ORDER BY sk_id_curr) - 1)::BIGINT AS pos, sk_id_curr, target,
         count(*) OVER () AS n FROM application_train)
WHERE pos >= n // 2 AND pos < least(n + 10, n)"""

ASSIGN_BATCHES_SQL = """
SELECT sk_id_curr, pos, (pos // 1000)::BIGINT AS batch_id FROM (
  SELECT sk_id_curr, (row_number() OVER (ORDER BY sk_id_curr) - 1)::BIGINT AS pos FROM application_train)"""

LABEL_HISTOGRAM_SQL = """
SELECT target, n AS count, (row_number() OVER (ORDER BY n DESC, target) - 1)::INT AS pos FROM (
  SELECT target, count(*)::BIGINT AS n FROM application_train WHERE target IS NOT NULL GROUP BY target)"""

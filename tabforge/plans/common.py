"""Helpers shared by the jobs: reading, writing and reading back, fitted rollups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import qcol
from tabforge.runtime import keep_methods_small, new_run_dir

FeaturePairs = list[tuple[str, str]]  # (reported name, physical column)
T = TypeVar("T")


def run_concurrently(*jobs: Callable[[], T]) -> list[T]:
    """Run independent driver-side steps (each submitting its own Spark jobs) at the same time.

    Fits of different tables do not depend on each other; submitting them together lets
    the scheduler fill the cluster with their tasks instead of running small jobs one by one.
    """
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and continue from the written copy.

    The written table cuts the lineage: later stages and retries after a lost executor
    start from it instead of recomputing every upstream shuffle.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_output(spark: SparkSession, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each table under a fresh run folder for ``name`` and return the written copies."""
    run = new_run_dir(spark, name)
    return {key: write_and_read(df, f"{run}/{key}") for key, df in tables.items()}


def rename_pairs(pairs: FeaturePairs, renames: dict[str, str]) -> FeaturePairs:
    out = []
    for name, column in pairs:
        if column in renames:
            suffix = renames[column][len(column):]
            out.append((name + suffix, renames[column]))
        else:
            out.append((name, column))
    return out


def clashing_renames(left_cols: Sequence[str], right_cols: Sequence[str], keys: Sequence[str],
                     suffix: str) -> dict[str, str]:
    """Left columns whose name the right side also has get ``suffix``; a new clash is an error."""
    keys_lower = {k.lower() for k in keys}
    right_lower = {c.lower() for c in right_cols}
    renames = {c: c + suffix for c in left_cols if c.lower() not in keys_lower and c.lower() in right_lower}
    taken = {c.lower() for c in left_cols} | right_lower
    for old, new in renames.items():
        if new.lower() in taken:
            raise ValueError(f"suffixing {old!r} with {suffix!r} collides with an existing column {new!r}")
    return renames


@dataclass
class Rollup:
    """A per-entity table of mean features with the reported name of each column.

    ``dense`` records, per column, whether missing values counted as 0 in the means, and
    ``specs`` the cleaning fits used; both let the rollup be refreshed for a few entities
    later with exactly the same rules.
    """

    table: DataFrame
    key: str
    features: FeaturePairs
    dense: dict[str, bool] = field(default_factory=dict)
    specs: dict = field(default_factory=dict)


def mean_rollup(spark: SparkSession, joined: DataFrame, key: str, features: FeaturePairs,
                dense_below: float, run: str, dense: dict[str, bool] | None = None, present: dict[str, str] | None = None) -> Rollup:
    """Per-key means where mostly present columns count missing values as 0.

    Over all joined rows a column whose null share is below ``dense_below`` is zero-filled
    before averaging; the others average their non-null values only.  Both need only per
    key sums, non-null counts and row counts, so the joined rows are aggregated once
    (partially, map-side, which absorbs keys with very many rows); the null shares are
    then read off the much smaller per-key table.

    ``present`` names, for a feature, the column that is null in the same rows.  Features
    that share one are counted once.
    """
    keep_methods_small(spark)
    shown = {column: (present or {}).get(column, column) for _, column in features}
    counts = {c: f"c{i}" for i, c in enumerate(dict.fromkeys(shown.values()))}
    sums = [F.sum(qcol(column).cast("double")).alias(f"s{i}") for i, (_, column) in enumerate(features)]
    aggs = [F.count(F.lit(1)).alias("_n"), *[F.count(qcol(c)).alias(count) for c, count in counts.items()], *sums]
    partial = write_and_read(joined.groupBy(qcol(key)).agg(*aggs), f"{run}/partial")
    if dense is None:
        totals = partial.agg(F.sum("_n").alias("_n"), *[F.sum(c).alias(c) for c in counts.values()]).collect()[0]
        n = totals["_n"] or 0
        dense = {column: ((n - (totals[counts[c]] or 0)) / n if n else 0.0) < dense_below for column, c in shown.items()}
    out = [qcol(key)]
    for i, (_, column) in enumerate(features):
        if dense[column]:
            out.append(F.coalesce(F.col(f"s{i}") / F.col("_n"), F.lit(0.0)).alias(column))
        else:
            count = F.col(counts[shown[column]])
            out.append(F.when(count > 0, F.col(f"s{i}") / count).alias(column))
    return Rollup(partial.select(*out), key, list(features), dense)

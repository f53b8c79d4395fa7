"""Latest row per key, suffixing joins, lookups and per-entity rollups.

``latest_per_key`` is a ranking window filtered to rank 1.  Spark plans that
shape as a WindowGroupLimit on both sides of the shuffle, so each map task
keeps only its best row per key before exchanging data: a loan whose history
was resent thousands of times still ships one row per map task, not all of
them.  Ties are broken by explicit columns (for example the storage position
attached by ``read_table(..., with_position=True)``), never by file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import qcol


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str,
                   tiebreak: Sequence[str] = (), descending_tiebreak: bool = False) -> DataFrame:
    """The whole row with the highest ``order`` per key; ties go to the smallest ``tiebreak``."""
    tb = [qcol(c).desc() if descending_tiebreak else qcol(c).asc() for c in tiebreak]
    w = Window.partitionBy(*[qcol(k) for k in keys]).orderBy(qcol(order).desc_nulls_last(), *tb)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def suffix_clashes(left: DataFrame, right: DataFrame, on: Sequence[str], suffix: str) -> DataFrame:
    """Rename the left columns whose names the right side also has (keys aside).

    The right side keeps its names.  A new name that already exists on either side is an
    error rather than a silent shadowing.
    """
    on_lower = {k.lower() for k in on}
    right_lower = {c.lower() for c in right.columns}
    renames = {c: c + suffix for c in left.columns if c.lower() not in on_lower and c.lower() in right_lower}
    taken = {c.lower() for c in left.columns} | right_lower
    for old, new in renames.items():
        if new.lower() in taken:
            raise ValueError(f"suffixing {old!r} with {suffix!r} collides with an existing column {new!r}")
    return left.withColumnsRenamed(renames) if renames else left


def join_with_suffix(left: DataFrame, right: DataFrame, on: Sequence[str], suffix: str,
                     how: str = "left", unique_left: bool = False) -> DataFrame:
    """Equi-join where clashing non-key names get ``suffix`` on the left side only.

    With ``unique_left`` (each key at most once on the left) a left join is computed as
    ``left_join_unique_left`` so a key with very many right rows does not land in one task.
    """
    renamed = suffix_clashes(left, right, on, suffix)
    if how == "left" and unique_left:
        return left_join_unique_left(renamed, right, on)
    return renamed.join(right, list(on), how)


def left_join_unique_left(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """A left outer join for a left side whose keys are unique, safe against hot right keys.

    Adaptive execution can split a skewed partition of an inner join on either side, but
    not the right side of a left outer join.  So: the inner join, plus the left rows whose
    key the right side lacks (an anti join against the right's distinct keys, which are
    combined map-side), padded with nulls.  With unique left keys this is exactly the left
    outer join.
    """
    keys = list(on)
    matched = left.join(right, keys, "inner")
    unmatched = left.join(right.select(*[qcol(k) for k in keys]).distinct(), keys, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def group_mean(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Mean of each column per key, skipping nulls, names kept (partial aggregation)."""
    return df.groupBy(qcol(key)).agg(*[F.avg(qcol(c)).alias(c) for c in columns])


def lookup_rows(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key appears in ``ids``, once however often it repeats there.

    The id list is made distinct first; that aggregation runs map-side, so an id repeated
    millions of times reaches the join as one row per map task, not as a hot partition.
    """
    return df.join(ids.select(qcol(key)).distinct(), [key], "left_semi")


def zero_fill_dense(df: DataFrame, columns: Sequence[str], threshold: float) -> tuple[DataFrame, dict[str, float]]:
    """Zero-fill the columns whose null share is below ``threshold``; others keep their nulls.

    Returns the filled frame and each column's null share (one aggregate job).
    """
    if not columns:
        return df, {}
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(qcol(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]).collect()[0]
    rows = row["rows"]
    ratios = {c: (row[f"n{i}"] / rows if rows else 0.0) for i, c in enumerate(columns)}
    dense = {c for c, r in ratios.items() if r < threshold}
    out: list[Column] = []
    for c in df.columns:
        out.append(F.coalesce(qcol(c), F.lit(0)).alias(c) if c in dense else qcol(c))
    return df.select(*out), ratios

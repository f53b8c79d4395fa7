"""Exact, seeded and partition-independent positions, samples, splits and batches.

Spark's ``rand(seed)``, ``sample`` and ``randomSplit`` depend on how rows are
partitioned and are not exact in size, and a global ``row_number()`` runs in a
single task.  Instead every row gets a position from a total order that is a
function of the data alone:

* a seeded random order uses a 63-bit hash of (seed, id columns), ties broken
  by the ids themselves;
* an id order uses the id columns.

Positions are computed without a global sort in one task: rows fall into cells
by the high bits of their hash, or into ranges of the id order, and a row's
position is the number of rows in earlier cells plus its rank in its own.  The
number of cells that are filled grows with the rows, and their offsets are a
table that Spark joins.

Samples need no positions.  A histogram of the hashes shows in which cell the
sample ends; it is refined there until few rows are left to sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import qcol
from tabforge.operators.ranges import with_places
from tabforge.plans.common import write_and_read
from tabforge.runtime import new_run_dir

MAX63 = (1 << 63) - 1
#: Cells of a random order, as a power of two.
CELL_BITS = 20
#: Cells of one histogram on the way to a sample's end, as a power of two.
HISTOGRAM_BITS = 12
#: Rows around a sample's end that are sorted together.
SORTED_ROWS = 20_000


def random_key(seed: int, ids: Sequence[str], purpose: str = "") -> Column:
    """A non-negative 63-bit pseudo-random number per row, fixed by the seed, purpose and ids.

    Different random steps of one job (drawing a sample, then splitting it) must use
    different ``purpose`` strings; with the same seed and purpose two steps would see the
    same order and their choices would be correlated.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[qcol(c) for c in ids]).bitwiseAND(F.lit(MAX63))


def shuffle_positions_counted(df: DataFrame, ids: Sequence[str], seed: int, pos_col: str = "pos",
                              purpose: str = "shuffle") -> tuple[DataFrame, int]:
    """0-based positions of a seeded random permutation of the rows of ``df``, and the row count."""
    keyed = df.withColumn("_rk", random_key(seed, ids, purpose))
    keyed = keyed.withColumn("_cell", F.shiftrightunsigned("_rk", 63 - CELL_BITS))
    earlier = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)  # over one row a cell
    cells = keyed.groupBy("_cell").agg(F.count(F.lit(1)).alias("_rows"))
    cells = cells.withColumn("_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    cells = write_and_read(cells, f"{new_run_dir(df.sparkSession, 'positions')}/cells")
    total = cells.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_rk", *[qcol(c) for c in ids]))
    placed = keyed.withColumn("_rank", rank).join(cells.select("_cell", "_start"), "_cell")
    return placed.select(*[qcol(c) for c in df.columns], (F.col("_start") + F.col("_rank") - 1).alias(pos_col)), total


def shuffle_positions(df: DataFrame, ids: Sequence[str], seed: int, pos_col: str = "pos",
                      purpose: str = "shuffle") -> DataFrame:
    """0-based positions of a seeded random permutation of the rows of ``df``."""
    return shuffle_positions_counted(df, ids, seed, pos_col, purpose)[0]


def range_bucket(c: Column, bounds: Sequence[float]) -> Column:
    """Index of the range holding ``c`` among ``len(bounds) + 1`` ranges split at ``bounds``.

    A balanced tree of comparisons: ``log2`` of the bucket count comparisons per row.
    """
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(c < F.lit(bounds[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))
    return search(0, len(bounds))


def ordered_positions(df: DataFrame, order_col: str, tiebreak: Sequence[str] = (), pos_col: str = "pos") -> DataFrame:
    """0-based positions in ascending ``order_col`` (then ``tiebreak``) order."""
    return with_places(df, [], [order_col, *tiebreak], place=pos_col, size="_size").drop("_size")


def check_rate(rate: float) -> None:
    if not 0.0 <= rate <= 1.0:
        raise ValueError(f"rate must lie in [0, 1], not {rate}")


def split_by_rate(df: DataFrame, ids: Sequence[str], seed: int, rate: float,
                  split_col: str = "split", purpose: str = "split") -> DataFrame:
    """Exactly ``int(n * rate)`` rows labelled train (the first positions), the rest valid.

    ``purpose`` names the random order; "shuffle" is the one that shuffled rows are in.
    """
    check_rate(rate)
    positioned, n = shuffle_positions_counted(df, ids, seed, purpose=purpose)
    cut = int(n * rate)
    return positioned.withColumn(split_col, F.when(F.col("pos") < cut, "train").otherwise("valid")).drop("pos")


def sample_exact(df: DataFrame, ids: Sequence[str], seed: int, n: int, purpose: str = "sample") -> DataFrame:
    """Exactly ``n`` rows without replacement; asking for more rows than exist is an error.

    The sample is the first ``n`` rows of the random order.  Only the rows of the
    cell in which it ends are sorted.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    if n == 0:
        return df.where(F.lit(False))
    keyed = df.withColumn("_rk", random_key(seed, ids, purpose))
    low, bits, missing, rows = 0, 63, n, None
    while bits and (rows is None or rows > SORTED_ROWS):
        inside = keyed.where(F.col("_rk").between(low, low + (1 << bits) - 1))
        bits = max(bits - HISTOGRAM_BITS, 0)
        cells = inside.groupBy(F.shiftright("_rk", bits).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
        for cell, rows in sorted((r["cell"], r["n"]) for r in cells.collect()):
            if missing <= rows:
                low = cell << bits
                break
            missing -= rows
        else:
            raise ValueError(f"cannot draw {n} rows from {n - missing}")
    last = keyed.where(F.col("_rk").between(low, low + (1 << bits) - 1)).orderBy("_rk", *[qcol(c) for c in ids]).limit(missing)
    return keyed.where(F.col("_rk") < low).unionByName(last).drop("_rk")


def undersample(df: DataFrame, ids: Sequence[str], label: str, seed: int,
                minority: int = 1, majority: int = 0) -> DataFrame:
    """Every minority-class row plus as many majority-class rows drawn without replacement.

    The minority class is fixed by the caller, not detected; a minority larger than the
    majority is an error.  Rows with a null label are left out.
    """
    counts = {r[label]: r["n"] for r in df.where(qcol(label).isin(minority, majority))
              .groupBy(qcol(label)).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_min, n_maj = counts.get(minority, 0), counts.get(majority, 0)
    if n_min > n_maj:
        raise ValueError(f"{n_min} rows of class {minority} exceed {n_maj} rows of class {majority}")
    keep_min = df.where(qcol(label) == minority)
    return keep_min.unionByName(sample_exact(df.where(qcol(label) == majority), ids, seed, n_min, purpose="undersample"))


def assign_batches(df: DataFrame, order_col: str, batch_size: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """``pos`` in ``order_col`` order and ``batch_id = pos // batch_size``; the last batch may be short."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    positioned = ordered_positions(df, order_col, tiebreak)
    return positioned.withColumn("batch_id", F.floor(F.col("pos") / batch_size).cast("bigint"))


def slice_rows(df: DataFrame, order_col: str, start: int, end: int) -> DataFrame:
    """Rows at positions ``[start, end)`` in ``order_col`` order, ``end`` clamped to the length."""
    return ordered_positions(df, order_col).where((F.col("pos") >= start) & (F.col("pos") < end))

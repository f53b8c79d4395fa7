"""Feature-matrix operators: stacking, min-max scaling, PCA and dense vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import nan_to_null, qcol


def union_by_name(frames: dict[str, DataFrame], origin_col: str = "origin") -> DataFrame:
    """Stack tables by column name, keep duplicates, tag each row with its table's name.

    A column absent from one table is null in its rows.
    """
    tagged = [df.withColumn(origin_col, F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column over non-missing values, in one aggregate job."""
    if not columns:
        return {}
    values = F.array(*[F.coalesce(qcol(c).cast("double"), F.lit(float("nan"))) for c in columns])
    return dict(zip(columns, fit_vector_minmax(df.select(values.alias("values")), "values", len(columns))))


def fit_vector_minmax(df: DataFrame, vector: str, width: int) -> list[tuple[float | None, float | None]]:
    """Minimum and maximum of each place of an ``array<double>`` of ``width`` values, NaN being missing.

    Each task first compares whole batches of rows, which for hundreds of places takes a
    small part of the time of as many aggregates.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = high = np.full(width, np.nan)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            if len(x):
                low, high = np.fmin(low, np.fmin.reduce(x)), np.fmax(high, np.fmax.reduce(x))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), *[pa.array(v, from_pandas=True) for v in (low, high)]], ["place", "low", "high"])

    found = df.select(qcol(vector)).mapInArrow(ends, "place int, low double, high double")
    rows = {r["place"]: (r["low"], r["high"]) for r in found.groupBy("place").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect()}
    return [rows.get(i, (None, None)) for i in range(width)]


def scale_vectors(df: DataFrame, vector: str, places: Sequence[int], ranges: Sequence[tuple[float | None, float | None]]) -> DataFrame:
    """``df`` with other values in ``vector``: the i-th comes from place ``places[i]`` and is scaled by ``ranges[i]``.

    Scaled values are those of ``minmax_expr``.  A function of each row alone, so it works on streams as well.
    """
    constant = np.array([lo is None or hi is None or hi == lo for lo, hi in ranges])
    low = np.array([0.0 if c else lo for c, (lo, _) in zip(constant, ranges)])
    width = np.array([1.0 if c else hi - lo for c, (lo, hi) in zip(constant, ranges)])
    at = df.columns.index(vector)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(at).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)[:, places]
            x -= low
            x /= width
            x[:, constant] = np.where(np.isnan(x[:, constant]), np.nan, 0.0)
            columns = batch.columns
            columns[at] = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return df.mapInArrow(scale, df.schema)


def minmax_expr(c: str, lo: float | None, hi: float | None) -> Column:
    x = nan_to_null(qcol(c).cast("double"))
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def apply_minmax(df: DataFrame, ranges: dict, keep: Sequence[str]) -> DataFrame:
    """``(x - min) / (max - min)`` per column, 0 for a constant column; missing stays null."""
    return df.select(*[qcol(k) for k in keep], *[minmax_expr(c, lo, hi).alias(c) for c, (lo, hi) in ranges.items()])


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Pack columns into one ``array<double>``, position i holding ``columns[i]``."""
    return df.withColumn(out, F.array(*[qcol(c).cast("double") for c in columns]))


def pca_project(df: DataFrame, columns: Sequence[str], k: int, keep: Sequence[str],
                out: str = "components") -> DataFrame:
    """Centre the columns and project each row on the ``k`` leading principal axes.

    MLlib computes the covariance with a distributed tree aggregate; only the small
    ``d x d`` matrix is decomposed on the driver.  Components come in order of
    decreasing variance, without whitening; each axis' sign is arbitrary.
    """
    k = min(k, len(columns))
    inputs = [f"_f{i}" for i in range(len(columns))]  # any character may occur in a feature's own name
    vec = VectorAssembler(inputCols=inputs, outputCol="_x", handleInvalid="error").transform(
        df.select(*[qcol(c) for c in keep], *[qcol(c).cast("double").alias(i) for i, c in zip(inputs, columns)]))
    centred = StandardScaler(inputCol="_x", outputCol="_xc", withMean=True, withStd=False).fit(vec).transform(vec)
    model = PCA(k=k, inputCol="_xc", outputCol="_pc").fit(centred)
    projected = model.transform(centred)
    return projected.select(*[qcol(c) for c in keep], vector_to_array("_pc").alias(out))

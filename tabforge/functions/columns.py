"""Small column helpers: safe name quoting, missing-value tests, type classes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)


def qcol(name: str) -> Column:
    """Reference a top-level column whose name may hold dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; every other value, null included, passes through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """Null, or NaN for floating types.  An empty string is not missing."""
    if isinstance(dtype, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def split_kinds(df: DataFrame, exclude: Iterable[str] = ()) -> tuple[list[str], list[str]]:
    """String (categorical) and numeric column names of ``df``, in schema order."""
    skip = {c.lower() for c in exclude}
    strings, numerics = [], []
    for f in df.schema.fields:
        if f.name.lower() in skip:
            continue
        if is_string(f.dataType):
            strings.append(f.name)
        elif is_numeric(f.dataType):
            numerics.append(f.name)
    return strings, numerics


def long_format(df: DataFrame, ids: list[str], features: list[tuple[str, str]], *,
                name_col: str = "feature", value_col: str = "value", value_type: str = "double") -> DataFrame:
    """Unpivot wide columns into one row per id and feature.

    ``features`` pairs a reported name with the physical column holding it, so reported
    names may differ from column names (for example when two names differ only in case).
    """
    if not features:
        schema = T.StructType(
            [df.schema[i] for i in ids]
            + [T.StructField(name_col, T.StringType()), T.StructField(value_col, T.DoubleType() if value_type == "double" else T.IntegerType())]
        )
        return df.sparkSession.createDataFrame([], schema)
    pairs = F.array(*[
        F.struct(F.lit(name).alias(name_col), qcol(column).cast(value_type).alias(value_col))
        for name, column in features
    ])
    return df.select(*[qcol(i) for i in ids], F.inline(pairs))

"""CSV sources and sinks for tables delivered or consumed as text.

Spark's CSV reader knows one null token; deliveries often use several (an
empty field, ``NA``, ...).  ``read_csv`` therefore reads every column as
text, turns each token into null and casts to the declared type with
``try_cast`` (a malformed number becomes null instead of failing the job, as
in the inference the original scripts relied on).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import qcol

# Text that means "missing" in delivered CSV files.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
             "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
# Standard quoting: a quote inside a field is doubled, and fields may hold line breaks.
QUOTING = {"quote": '"', "escape": '"'}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Read a headed CSV; with ``schema`` every column is cast to its declared type."""
    if schema is None:
        return spark.read.csv(path, header=True, inferSchema=True, nullValue="NA", multiLine=True, **QUOTING)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.csv(path, header=True, schema=text, enforceSchema=False,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, multiLine=True, **QUOTING)
    cols = []
    for f in schema.fields:
        c = F.when(qcol(f.name).isin(*na_tokens), F.lit(None)).otherwise(qcol(f.name))
        if not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` as CSV part files under ``path`` (which must not exist yet).

    Leading and trailing spaces are kept: category values differ by them.
    """
    df.write.csv(path, header=header, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **QUOTING)


def write_rollup_csv(df: DataFrame, path: str, key: str) -> None:
    """A rollup with its key first and a header."""
    write_csv(df.select(qcol(key), *[qcol(c) for c in df.columns if c != key]), path)


def write_predictions_csv(df: DataFrame, path: str, key: str = "sk_id_curr") -> None:
    """Id, P(class 0) and P(class 1) per row, without a header."""
    write_csv(df.select(qcol(key), "p0", "p1"), path, header=False)

"""Taking in a delivery of CSV files: checked, typed, stored and reconciled.

Columns are matched by the names in each file's header, so their order may
differ from file to file.  A declared column that is missing, or a value that
doesn't fit its column's type, stops the load with an error that says where.
Columns that aren't declared are left out and reported.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import nan_to_null, qcol
from tabforge.runtime import new_run_dir
from tabforge.sources.csv import NA_TOKENS, QUOTING
from tabforge.sources.tables import SCHEMAS, table_path


class DeliveryError(ValueError):
    """A delivery that doesn't match its declaration."""


@dataclass
class Delivery:
    """``root`` holds the loaded tables, ready for every job that takes a folder of raw tables."""

    root: str
    undeclared: dict[str, list[str]] = field(default_factory=dict)  # by table


def _options(multi_line: bool) -> dict:
    kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    return {"header": True, "multiLine": multi_line, "lineSep": "\n", **kept, **QUOTING}


def _headers(spark: SparkSession, path: str, multi_line: bool) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by their header; each one's first record is read."""
    files = sorted(spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = list(pool.map(lambda f: tuple(spark.read.csv(f, **_options(multi_line)).columns), files))
    found: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files):
        if header:  # an empty file holds no rows
            found.setdefault(header, []).append(file)
    return found


def _misfit(value: Column, typed: Column, kind: T.DataType) -> Column:
    """Whether ``value``, which is text and null if missing, doesn't fit the type that ``typed`` has."""
    wrong = value.isNotNull() & typed.isNull()
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        may_be = F.substring(value, -1, 1).isin(*"dDfF\r\n")  # few values get as far as the pattern
        wrong |= value.isNotNull() & may_be & value.rlike("[dDfF]$")  # Java's number suffixes
    return wrong


def load_table(spark: SparkSession, path: str, schema: T.StructType, target: str, multi_line: bool = True) -> list[str]:
    """Load the CSV files below ``path`` into Parquet at ``target``; returns the names of undeclared columns.

    A field is missing if it is empty or one of the usual tokens, quoted or not.
    Without ``multi_line`` fields can't hold line breaks, and Spark can split
    large files.  Values are checked in the pass that stores them; only if some
    don't fit, a second one finds out where.
    """
    headers = _headers(spark, path, multi_line)
    if not headers:
        raise DeliveryError(f"{path} holds no header")
    undeclared: set[str] = set()
    parts = []
    for header, files in headers.items():
        lost = [f.name for f in schema.fields if f.name not in header]
        if lost:
            raise DeliveryError(f"{files[0]} lacks the declared columns {lost}")
        undeclared |= {name for name in header if name not in schema.names}
        text = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(header))])
        held = spark.read.csv(files, schema=text, mode="FAILFAST", **_options(multi_line))
        parts.append(held.select(*[F.col(f"_{header.index(f.name)}").alias(f"_{i}") for i, f in enumerate(schema.fields)]))
    fields = list(enumerate(schema.fields))
    rows = reduce(DataFrame.union, parts).select(*[F.when(~F.col(f"_{i}").isin(*NA_TOKENS), F.col(f"_{i}")).alias(f"_{i}") for i, _ in fields])
    numbers = [(i, f) for i, f in fields if not isinstance(f.dataType, T.StringType)]
    rows = rows.select("*", *[F.col(f"_{i}").try_cast(f.dataType).alias(f"t{i}") for i, f in numbers])
    misfits = {i: _misfit(F.col(f"_{i}"), F.col(f"t{i}"), f.dataType) for i, f in numbers}
    checked = Observation()
    held = rows.observe(checked, F.count_if(reduce(Column.__or__, misfits.values(), F.lit(False))).alias("misfits"))
    held.select(*[F.col(f"t{i}" if i in misfits else f"_{i}").alias(f.name) for i, f in fields]).write.parquet(target)
    if checked.get["misfits"]:
        told = [x for i, wrong in misfits.items() for x in (F.count_if(wrong).alias(f"n{i}"), F.max(F.when(wrong, F.col(f"_{i}"))).alias(f"e{i}"))]
        found = rows.agg(*told).first()
        where = [f"{f.name} ({f.dataType.simpleString()}): {found[f'n{i}']} values such as {found[f'e{i}']!r}" for i, f in numbers if found[f"n{i}"]]
        raise DeliveryError(f"{path} has values that don't fit their columns: " + "; ".join(where))
    return sorted(undeclared)


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """One row per column: values present and missing, distinct values, characters of strings, sum of numbers.

    All but the distinct values come from one aggregate.  Those are counted over
    ``(column, value)`` pairs that are combined before the shuffle, numbers as
    numbers: writing each one as text would take longer than all the rest.
    """
    fields = table.schema.fields
    cells, aggregates, values = [], [F.count(F.lit(1)).alias("_rows")], []
    for i, f in enumerate(fields):
        is_text = isinstance(f.dataType, T.StringType)
        value = nan_to_null(qcol(f.name)) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else qcol(f.name)
        size = F.coalesce(F.sum(F.length(value)), F.lit(0)) if is_text else F.lit(None).cast("long")
        total = F.lit(None).cast("double") if is_text else F.coalesce(F.sum(value.cast("double")), F.lit(0.0))
        aggregates += [F.count(value).alias(f"n{i}"), size.alias(f"l{i}"), total.alias(f"s{i}")]
        number = F.lit(i).alias("number")
        cells.append(F.struct(number, F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("values_present"), (F.col("_rows") - F.col(f"n{i}")).alias("values_missing"),
                              F.col(f"l{i}").alias("text_length"), F.col(f"s{i}").alias("value_sum")))
        kind = "string" if is_text else "double" if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else "long"
        if kind == "double":
            value = value + F.lit(0.0)  # 0 and -0 are one
        values.append(F.struct(number, *[(value if k == kind else F.lit(None)).cast(k).alias(k) for k in ("long", "double", "string")]))
    distinct = table.select(F.inline(F.array(*values))).where("long is not null or double is not null or string is not null").distinct()
    distinct = distinct.groupBy("number").agg(F.count(F.lit(1)).alias("distinct_values"))
    totals = table.agg(*aggregates).select(F.inline(F.array(*cells))).join(distinct, "number", "left")
    return totals.select(F.lit(name).alias("table_name"), "column_name", "values_present", "values_missing",
                         F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "text_length", "value_sum")


def reconcile(found: DataFrame, announced: DataFrame) -> None:
    """Stop if the totals of the loaded tables differ from those that the sender announced."""
    keys, exact = ["table_name", "column_name"], ["values_present", "values_missing", "distinct_values", "text_length"]
    a, b = found.alias("a"), announced.alias("b")
    both = a.join(b, keys, "full")
    same = F.lit(True)
    for c in exact:
        same &= F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    near = F.abs(F.col("a.value_sum") - F.col("b.value_sum")) <= 1e-9 * F.greatest(F.abs("a.value_sum"), F.abs("b.value_sum"), F.lit(1.0))
    same &= F.coalesce(near, F.col("a.value_sum").isNull() & F.col("b.value_sum").isNull())
    wrong = both.where(~same).select(*keys).orderBy(*keys).limit(20).collect()
    if wrong:
        raise DeliveryError("control totals differ for " + ", ".join(".".join(r) for r in wrong))


def load_delivery(spark: SparkSession, folder: str, schemas: dict[str, T.StructType] = SCHEMAS, multi_line: bool = True) -> Delivery:
    """Load ``<folder>/<table>`` (a file or folder of CSV files) for every declared table."""
    out = Delivery(new_run_dir(spark, "delivery"))
    for name, schema in schemas.items():
        out.undeclared[name] = load_table(spark, f"{folder}/{name}", schema, table_path(out.root, name), multi_line)
    rows = [(name, column) for name, columns in out.undeclared.items() for column in columns]
    spark.createDataFrame(rows, "table_name string, column_name string").coalesce(1).write.parquet(f"{out.root}/undeclared_columns")
    return out


def delivery_totals(spark: SparkSession, root: str, schemas: dict[str, T.StructType] = SCHEMAS) -> DataFrame:
    """The control totals of all declared tables in ``root``."""
    tables = [control_totals(spark.read.schema(schema).parquet(table_path(root, name)), name) for name, schema in schemas.items()]
    return reduce(DataFrame.union, tables)

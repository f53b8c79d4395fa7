"""One-hot encoding in long form, for string columns with any number of values.

The cleaned table keeps each string column as one column.  The observed values
are a table as well, and the 0/1 indicators come from joining the two, so no
list of values reaches the driver or becomes part of a plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import long_format, qcol
from tabforge.operators.clean import CleanSpec, cleaned_string, plain_columns
from tabforge.operators.profile import level_counts_frame, string_cells


def clean_values(df: DataFrame, spec: CleanSpec, keep: tuple[str, ...] | None = None) -> DataFrame:
    """One projection: kept columns, numeric features as double, then the cleaned string columns."""
    strings = [cleaned_string(s, spec.sentinels).alias(s.column) for s in spec.strings]
    return df.select(*plain_columns(spec, keep), *strings)


def _feature_name() -> Column:
    return F.concat("column", F.lit("_"), "value")


def observed_levels(cleaned: DataFrame, spec: CleanSpec) -> DataFrame:
    """``(column, value, count)`` for every value left in the cleaned string columns."""
    return level_counts_frame(cleaned, [s.column for s in spec.strings])


def check_names(levels: DataFrame, spec: CleanSpec) -> None:
    """Stop if two output features would have the same name."""
    named = levels.groupBy(_feature_name().alias("feature")).agg(F.count("*").alias("n"))
    clash = named.where((F.col("n") > 1) | F.col("feature").isin([f.name for f in spec.features])).head(1)
    if clash:
        raise ValueError(f"two output features would both be named {clash[0]['feature']!r}")


def encoded_long(cleaned: DataFrame, spec: CleanSpec, levels: DataFrame, ids: list[str], value_type: str = "double") -> DataFrame:
    """``(ids..., feature, value)``: numeric features, then an indicator for each level of each string column.

    Every row meets all levels of a column, so a column is a hot key.  Its rows
    are dealt over as many parts as there are shuffle partitions, each with its
    own copy of the levels.
    """
    numbers = long_format(cleaned, ids, spec.feature_pairs, value_type=value_type)
    if not spec.strings:
        return numbers
    parts = int(cleaned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = string_cells(cleaned, [s.column for s in spec.strings], keep=ids)
    cells = cells.withColumn("part", F.pmod(F.xxhash64(*[qcol(i) for i in ids]), F.lit(parts)).cast("int"))
    copies = levels.select("column", F.col("value").alias("level"), _feature_name().alias("feature"),
                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    hit = F.coalesce(F.col("value") == F.col("level"), F.lit(False)).cast(value_type)
    return numbers.unionByName(cells.join(copies, ["column", "part"]).select(*[qcol(i) for i in ids], "feature", hit.alias("value")))


def feature_sums(cleaned: DataFrame, spec: CleanSpec, levels: DataFrame) -> DataFrame:
    """One row per output feature: source, rule, fill value, level and its sum over cleaned rows."""
    sums = levels.select(_feature_name().alias("feature"), F.col("column").alias("source"), F.lit("indicator").alias("rule"),
                         F.lit(None).cast("double").alias("fill"), F.col("value").alias("level"), F.col("count").cast("double").alias("total"))
    if not spec.features:
        return sums
    wide = cleaned.agg(*[F.sum(qcol(f.column)).alias(f"t{i}") for i, f in enumerate(spec.features)])
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("feature"), F.lit(f.source).alias("source"), F.lit(f.rule).alias("rule"),
                 F.lit(f.fill).cast("double").alias("fill"), F.lit(None).cast("string").alias("level"), F.col(f"t{i}").alias("total"))
        for i, f in enumerate(spec.features)])
    return wide.select(F.inline(cells)).unionByName(sums)

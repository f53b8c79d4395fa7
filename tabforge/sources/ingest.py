"""Load the raw tables with declared schemas, normalise missing values, quarantine bad rows.

Key rules per table: the id columns and the history order column are never
null, the applicant id is unique in each applicant table (``sk_id_bureau`` in
bureau, ``sk_id_prev`` in previous applications), and the label is 0 or 1.
Every row of a repeated unique key is rejected, because which copy is right
cannot be told.  Exact repeats in history tables are legitimate (a payment
can be recorded twice) and are kept.  NaN in floating columns becomes null.

Uniqueness is checked with a grouped count (combined map-side) joined back on
the key, so a key repeated millions of times is counted without gathering
its rows in one task; adaptive execution splits such a key's rows on the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import qcol
from tabforge.sources.tables import LABEL, ORDER_COLUMN, TABLES, read_table
from tabforge.runtime import new_run_dir

UNIQUE_KEY = {
    "application_train": "sk_id_curr",
    "application_test": "sk_id_curr",
    "bureau": "sk_id_bureau",
    "previous_application": "sk_id_prev",
}
REQUIRED = ("sk_id_curr", "sk_id_bureau", "sk_id_prev")


def rejection_reason(df: DataFrame, table: str) -> Column:
    """Why a row breaks the key rules, or null for a valid row."""
    checks = [(qcol(c).isNull(), f"null {c}") for c in REQUIRED if c in df.columns]
    if table in ORDER_COLUMN:
        checks.append((qcol(ORDER_COLUMN[table]).isNull(), f"null {ORDER_COLUMN[table]}"))
    if LABEL in df.columns:
        checks.append((~qcol(LABEL).isin(0, 1) | qcol(LABEL).isNull(), "target not 0 or 1"))
    if table in UNIQUE_KEY:
        checks.append((F.col("_repeated"), f"repeated {UNIQUE_KEY[table]}"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def validate(df: DataFrame, table: str) -> DataFrame:
    """``df`` with a ``reason`` column: null for accepted rows."""
    if table in UNIQUE_KEY:
        key = UNIQUE_KEY[table]
        repeated = (df.where(qcol(key).isNotNull()).groupBy(qcol(key)).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > 1).select(qcol(key), F.lit(True).alias("_repeated")))
        df = df.join(repeated, [key], "left").withColumn("_repeated", F.coalesce("_repeated", F.lit(False)))
    out = df.withColumn("reason", rejection_reason(df, table))
    return out.drop("_repeated") if table in UNIQUE_KEY else out


def ingest_table(spark: SparkSession, root: str, table: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows (declared columns) and rejected rows with their reason; return both."""
    raw = read_table(spark, root, table)
    checked = validate(raw, table)
    accepted_path, rejected_path = f"{run}/accepted/{table}", f"{run}/rejected/{table}"
    checked.where(F.col("reason").isNull()).select(*raw.columns).write.parquet(accepted_path)
    checked.where(F.col("reason").isNotNull()).write.parquet(rejected_path)
    return spark.read.parquet(accepted_path), spark.read.parquet(rejected_path)


def ingest_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, accepted and rejected per raw table (accepted and rejected rows are written)."""
    from tabforge.plans.common import run_concurrently

    run = new_run_dir(spark, "ingest_raw_tables")
    written = run_concurrently(*[lambda t=t: ingest_table(spark, root, t, run) for t in TABLES])
    reports = []
    for table, (accepted, rejected) in zip(TABLES, written):
        both = accepted.select(F.lit(True).alias("ok")).unionByName(rejected.select(F.lit(False).alias("ok")))
        reports.append(both.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("ok").alias("rows_accepted"),
                                F.count_if(~F.col("ok")).alias("rows_rejected"))
                       .select(F.lit(table).alias("table_name"), "*"))
    return reduce(lambda a, b: a.unionByName(b), reports)

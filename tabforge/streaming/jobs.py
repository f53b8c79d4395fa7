"""Streaming jobs over the history tables, each run until the available rows are processed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import nan_to_null, qcol
from tabforge.runtime import new_run_dir
from tabforge.sources.tables import ORDER_COLUMN, SCHEMAS
from tabforge.streaming import upsert
from tabforge.streaming.latest import LOAN_KEY, run_latest_stream, stream_source


def _latest(spark: SparkSession, root: str, table: str) -> DataFrame:
    run = new_run_dir(spark, f"stream_latest_{table}")
    stream = run_latest_stream(spark, root, table, f"{run}/target", f"{run}/checkpoint")
    return stream.current(spark)


def stream_latest_bureau_balance(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root, "bureau_balance")


def stream_last_instalment(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root, "installments_payments")


def stream_latest_card_month(spark: SparkSession, root: str) -> DataFrame:
    cols = ["sk_id_prev", "sk_id_curr", "months_balance", "balance", "credit_limit", "contract_status", "dpd"]
    return _latest(spark, root, "credit_card_balance").select(*cols)


HISTORY_TABLES = ("bureau_balance", "pos_cash_balance", "installments_payments", "credit_card_balance")


def run_validation_stream(spark: SparkSession, root: str, table: str, run: str) -> None:
    """Append valid rows to ``accepted/<table>``; rows breaking key rules go to ``quarantine/<table>``.

    A row is rejected when its loan id or its order column is null.  NaN becomes null in
    accepted rows.  Each micro-batch's output folder is written once (see ``upsert``), so a
    replayed batch adds nothing twice.
    """
    schema = SCHEMAS[table]
    key, order = LOAN_KEY[table], ORDER_COLUMN[table]
    broken = qcol(key).isNull() | qcol(order).isNull()
    reason = F.when(qcol(key).isNull(), F.lit(f"null {key}")).otherwise(F.lit(f"null {order}"))
    src = stream_source(spark, root, table).drop("_src_file", "_src_row")

    def route(batch: DataFrame, batch_id: int) -> None:
        # Two scans take less than keeping the batch: files without nulls in these columns are skipped by the second.
        accepted = batch.where(~broken).select(
            *[(nan_to_null(qcol(f.name)) if isinstance(f.dataType, T.DoubleType) else qcol(f.name)).alias(f.name)
              for f in schema.fields])
        rejected = batch.where(broken).withColumn("reason", reason)
        upsert.write_batch(accepted, f"{run}/accepted/{table}", batch_id)
        upsert.write_batch(rejected, f"{run}/quarantine/{table}", batch_id)

    query = (src.writeStream.foreachBatch(route).option("checkpointLocation", f"{run}/checkpoint/{table}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_validate_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, accepted and quarantined per history table after streaming all of them."""
    from tabforge.plans.common import run_concurrently

    run = new_run_dir(spark, "stream_validate_history")
    run_concurrently(*[lambda t=t: run_validation_stream(spark, root, t, run) for t in HISTORY_TABLES])
    reports = []
    for table in HISTORY_TABLES:
        schema = SCHEMAS[table]
        accepted = upsert.read_all(spark, f"{run}/accepted/{table}", schema).select(F.lit(True).alias("ok"))
        rejected = upsert.read_all(spark, f"{run}/quarantine/{table}",
                                   T.StructType(schema.fields + [T.StructField("reason", T.StringType())])
                                   ).select(F.lit(False).alias("ok"))
        reports.append(accepted.unionByName(rejected).agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_if("ok").alias("rows_accepted"),
            F.count_if(~F.col("ok")).alias("rows_rejected")).select(F.lit(table).alias("table_name"), "*"))
    return reduce(lambda a, b: a.unionByName(b), reports)

"""A per-applicant bureau rollup kept current while monthly balance rows stream in.

The cleaning fits and zero-fill decisions are fixed up front (from the whole
tables, as the batch rollup does).  Each micro-batch:

1. upserts the latest balance row per loan into the ``latest`` table (see ``latest``);
2. finds the owners of the loans it holds in the loan table;
3. recomputes those applicants' rollup rows from all their loans and the
   current latest rows, with the fixed fits;
4. upserts the new rollup rows.

Applicants untouched by a batch keep their rows.  The starting rollup is the
one of loans without any history, so when every row has arrived the table
equals the batch rollup of the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.operators.clean import apply_cleaner
from tabforge.plans.common import Rollup, mean_rollup
from tabforge.plans.rollups import DENSE_BELOW, attach, bureau_rollup_frames
from tabforge.runtime import new_run_dir
from tabforge.sources.tables import SCHEMAS, read_table
from tabforge.streaming import upsert
from tabforge.streaming.latest import latest_rows, position_schema, read_latest_rows, snapshot_latest_rows, stream_source


def _rollup_rows(spark: SparkSession, loans: DataFrame, latest: DataFrame, fitted: Rollup, run: str) -> DataFrame:
    loan_spec, history_spec = fitted.specs["bureau"], fitted.specs["bureau_balance"]
    cleaned_latest = apply_cleaner(latest, history_spec, keep=("sk_id_bureau",))
    cleaned_loans = apply_cleaner(loans, loan_spec, keep=("sk_id_curr", "sk_id_bureau"))
    joined, pairs = attach(cleaned_loans, loan_spec.feature_pairs, cleaned_latest, history_spec.feature_pairs,
                           "sk_id_bureau", None, "BB")
    return mean_rollup(spark, joined.drop("sk_id_bureau"), "sk_id_curr", pairs, DENSE_BELOW, run,
                       dense=fitted.dense).table


def run_bureau_rollup_stream(spark: SparkSession, root: str, fitted: Rollup, run: str,
                             snapshot_every: int = 20) -> None:
    """Stream ``bureau_balance`` from ``root`` and keep ``<run>/rollup`` current.

    Both upsert tables are folded into snapshots every ``snapshot_every`` batches.
    """
    table = "bureau_balance"
    loans = read_table(spark, root, "bureau")
    latest_path, rollup_path = f"{run}/latest", f"{run}/rollup"
    empty = spark.createDataFrame([], SCHEMAS[table])
    upsert.write_batch(_rollup_rows(spark, loans, empty, fitted, f"{run}/start"), rollup_path, 0)

    def update(batch: DataFrame, batch_id: int) -> None:
        upsert.write_batch(latest_rows(batch, table), latest_path, batch_id)
        changed = spark.read.schema(position_schema(table)).parquet(upsert.committed_attempts(spark, latest_path)[batch_id])
        owners = loans.join(changed.select("sk_id_bureau"), "sk_id_bureau", "left_semi").select("sk_id_curr").distinct()
        their_loans = loans.join(owners, "sk_id_curr", "left_semi")
        current = read_latest_rows(spark, latest_path, table).join(
            their_loans.select("sk_id_bureau"), "sk_id_bureau", "left_semi")
        rows = _rollup_rows(spark, their_loans, current, fitted, f"{run}/batch-{batch_id}")
        upsert.write_batch(rows, rollup_path, batch_id + 1)
        if batch_id and batch_id % snapshot_every == 0:
            snapshot_latest_rows(spark, latest_path, table, batch_id)
            upsert.snapshot(spark, rollup_path, fitted.table.schema, [fitted.key], batch_id + 1)

    query = (stream_source(spark, root, table).writeStream.foreachBatch(update)
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def current_rollup(spark: SparkSession, run: str, fitted: Rollup) -> DataFrame:
    return upsert.read_latest(spark, f"{run}/rollup", fitted.table.schema, [fitted.key])


def stream_bureau_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The bureau rollup after streaming every balance row: one row per applicant and feature."""
    from tabforge.functions.columns import long_format

    fitted = bureau_rollup_frames(spark, read_table(spark, root, "bureau"),
                                  read_table(spark, root, "bureau_balance", with_position=True))
    run = new_run_dir(spark, "stream_bureau_rollup")
    run_bureau_rollup_stream(spark, root, fitted, run)
    return long_format(current_rollup(spark, run, fitted), [fitted.key], fitted.features)

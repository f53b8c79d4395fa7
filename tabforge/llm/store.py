"""Intermediate tables that cut lineage.

Each call writes into a new folder below the session's shared checkpoint
folder, so a lost executor restarts from the written table and not from the
raw input, and no run touches the tables of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.runtime import checkpoint_dir, new_run_dir


#: Rows that Spark hands to Python at once where whole texts are read.
TEXT_BATCH_ROWS = 1_000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_text_batches(spark: SparkSession) -> None:
    """Let the session hand over few rows at once, as texts are long; a number that the user has set stays."""
    if spark.conf.get(_BATCH_ROWS, None) is None:
        spark.conf.set(_BATCH_ROWS, TEXT_BATCH_ROWS)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet into a new shared folder and read back."""
    path = new_run_dir(df.sparkSession, f"corpus-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark, name: str) -> str:
    """A new folder name below the shared checkpoint folder for files that tasks write."""
    checkpoint_dir(spark)
    return new_run_dir(spark, f"corpus-{name}")

"""Text exports and imports: tables, rollups, matrices and predictions as CSV.

Each job writes its CSV under a new run folder and reads it back, so what it
returns is what a downstream reader of the files would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import qcol
from tabforge.plans.matrix import ID, IS_TRAIN, LABEL, build_feature_matrix
from tabforge.plans.rollups import bureau_rollup
from tabforge.runtime import new_run_dir
from tabforge.sources.csv import read_csv, write_csv, write_predictions_csv, write_rollup_csv
from tabforge.sources.tables import SCHEMAS, read_table


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """The bureau table written as CSV (missing as ``NA``) and read back with its declared schema."""
    run = new_run_dir(spark, "csv_scan")
    bureau = read_table(spark, root, "bureau")
    text = bureau.select(*[F.coalesce(F.col(c).cast("string"), F.lit("NA")).alias(c) for c in bureau.columns])
    write_csv(text, f"{run}/bureau")
    return read_csv(spark, f"{run}/bureau", SCHEMAS["bureau"])


def csv_sink_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The bureau rollup written as headed CSV, key first, and read back with its schema."""
    rollup = bureau_rollup(spark, root)
    path = new_run_dir(spark, "csv_sink_rollup")
    write_rollup_csv(rollup.table, path, rollup.key)
    return read_csv(spark, path, rollup.table.select(rollup.key, *[qcol(c) for _, c in rollup.features]).schema)


def csv_sink_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The labelled and unlabelled matrices written as headed CSV (id, label, features), read back."""
    m = build_feature_matrix(spark, root)
    run = new_run_dir(spark, "csv_sink_matrix")
    cols = [qcol(c) for _, c in m.features]
    write_csv(m.table.where(F.col(IS_TRAIN)).select(ID, LABEL, *cols), f"{run}/train")
    write_csv(m.table.where(~F.col(IS_TRAIN)).select(ID, *cols), f"{run}/test")
    train_schema = m.table.select(ID, LABEL, *cols).schema
    test_schema = m.table.select(ID, *cols).schema
    train = read_csv(spark, f"{run}/train", train_schema).withColumn(IS_TRAIN, F.lit(True))
    test = read_csv(spark, f"{run}/test", test_schema).withColumn(IS_TRAIN, F.lit(False))
    return train.unionByName(test, allowMissingColumns=True)


def csv_sink_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for unlabelled applicants written as header-less CSV (id, p0, p1) and read back."""
    from tabforge.plans.training import predict_proba

    scored = predict_proba(spark, root)
    path = new_run_dir(spark, "csv_sink_predictions")
    write_predictions_csv(scored, path)
    schema = T.StructType([T.StructField(ID, T.LongType()), T.StructField("p0", T.DoubleType()),
                           T.StructField("p1", T.DoubleType())])
    return spark.read.csv(path, header=False, schema=schema)

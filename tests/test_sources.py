"""Declared-schema reading, CSV round trips and ingestion rules."""

import os
import tempfile

import pyarrow.parquet as pq

from tabforge.sources.csv import read_csv, write_predictions_csv, write_rollup_csv
from tabforge.sources.ingest import validate
from tabforge.sources.tables import SCHEMAS, TABLES, read_table


def test_declared_schemas_match_the_stored_tables(sf001):
    for t in TABLES:
        stored = pq.ParquetFile(os.path.join(sf001, f"{t}.parquet")).schema_arrow.names
        assert stored == [f.name for f in SCHEMAS[t].fields]


def test_nan_becomes_null_and_positions_are_attached(spark, sf001):
    df = read_table(spark, sf001, "application_train", with_position=True)
    assert df.where("isnan(ext_score_b)").count() == 0
    rows = df.select("_src_row").collect()
    assert sorted(r[0] for r in rows) == list(range(len(rows)))


def test_csv_round_trip_with_several_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="tabforge-csv-")
    path = os.path.join(folder, "in.csv")
    with open(path, "w") as f:
        # Rows made up for the test, including a malformed number.
        f.write("sk_id_curr,x,s\n1,1.5,a\n2,NA,\n3,,b\n4,oops,NA\n")
    schema = SCHEMAS["application_train"]
    from pyspark.sql import types as T

    schema = T.StructType([schema["sk_id_curr"], T.StructField("x", T.DoubleType()), T.StructField("s", T.StringType())])
    df = read_csv(spark, path, schema)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, 1.5, "a"), (2, None, None), (3, None, "b"), (4, None, None)]
    write_rollup_csv(df.select("x", "sk_id_curr"), os.path.join(folder, "rollup"), "sk_id_curr")
    back = spark.read.csv(os.path.join(folder, "rollup"), header=True)
    assert back.columns == ["sk_id_curr", "x"] and back.count() == 4
    preds = spark.createDataFrame([(1, 0.25, 0.75)], "sk_id_curr bigint, p0 double, p1 double")
    write_predictions_csv(preds, os.path.join(folder, "pred"))
    assert [tuple(r) for r in spark.read.csv(os.path.join(folder, "pred")).collect()] == [("1", "0.25", "0.75")]


def test_ingest_rejects_every_copy_of_a_repeated_key(spark):
    # Applicant rows made up for the test: a repeated id, a bad label and a missing id.
    df = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 5), (None, 0)], "sk_id_curr bigint, target int")
    got = {(r["sk_id_curr"], r["target"]): r["reason"] for r in validate(df, "application_train").collect()}
    assert got[(1, 0)] == got[(1, 1)] == "repeated sk_id_curr"
    assert got[(2, 0)] is None
    assert got[(3, 5)] == "target not 0 or 1"
    assert got[(None, 0)] == "null sk_id_curr"


def test_csv_scan_round_trip_equals_parquet(spark, sf001):
    from tabforge.plans.exports import csv_scan

    got = sorted(tuple(r) for r in csv_scan(spark, sf001).collect())
    want = sorted(tuple(r) for r in read_table(spark, sf001, "bureau").collect())
    assert got == want

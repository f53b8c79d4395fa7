"""Streams end in the same state as the batch jobs and resume without double counting."""

import os
import tempfile

import pytest

from tabforge.functions.columns import long_format
from tabforge.plans.rollups import bureau_rollup
from tabforge.runtime import new_run_dir
from tabforge.streaming.jobs import run_validation_stream, stream_validate_history
from tabforge.streaming import upsert
from tabforge.streaming.rollup import current_rollup, run_bureau_rollup_stream
from tabforge.sources.tables import SCHEMAS, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_validation_counts_add_up(spark, data_root):
    root = os.path.join(data_root, "odd")
    out = {r["table_name"]: r for r in stream_validate_history(spark, root).collect()}
    for name, r in out.items():
        assert r["rows_read"] == r["rows_accepted"] + r["rows_rejected"]
        assert r["rows_read"] == read_table(spark, root, name).count()


def test_streamed_rollup_equals_batch_rollup(spark, sf0001):
    fitted = bureau_rollup(spark, sf0001)
    run = new_run_dir(spark, "test_stream_rollup")
    run_bureau_rollup_stream(spark, sf0001, fitted, run)
    got = {(r[0], r[1]): r[2] for r in long_format(current_rollup(spark, run, fitted), ["sk_id_curr"],
                                                   fitted.features).collect()}
    want = {(r[0], r[1]): r[2] for r in long_format(fitted.table, ["sk_id_curr"], fitted.features).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (v is None and got[k] is None) or abs(v - got[k]) < 1e-9


def test_snapshot_then_later_batches_read_as_latest(spark):
    path = new_run_dir(spark, "test_upsert")
    schema = "k bigint, v string"
    upsert.write_batch(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, 0)
    upsert.write_batch(spark.createDataFrame([(2, "c")], schema), path, 1)
    assert not upsert.write_batch(spark.createDataFrame([(2, "zzz")], schema), path, 1)
    upsert.snapshot(spark, path, spark.createDataFrame([], schema).schema, ["k"], 1)
    upsert.write_batch(spark.createDataFrame([(1, "d"), (3, "e")], schema), path, 2)
    got = sorted(tuple(r) for r in upsert.read_latest(spark, path, spark.createDataFrame([], schema).schema,
                                                       ["k"]).collect())
    assert got == [(1, "d"), (2, "c"), (3, "e")]


def test_validation_tells_broken_rows_apart_without_keeping_the_batch(spark, monkeypatch):
    # Loan months made up for the test.
    rows = [(1, -1, "C"), (1, -1, "C"), (None, -2, "0"), (2, None, "1"), (None, None, None), (3, 0, None)]
    root, run = tempfile.mkdtemp(prefix="tabforge-stream-"), new_run_dir(spark, "test_validation_rows")
    held = spark.createDataFrame(rows, SCHEMAS["bureau_balance"])
    held.write.parquet(f"{root}/bureau_balance.parquet")
    kept = []
    monkeypatch.setattr(type(held), "persist", lambda self, *_: kept.append(self) or self)
    run_validation_stream(spark, root, "bureau_balance", run)
    assert not kept
    accepted = upsert.read_all(spark, f"{run}/accepted/bureau_balance", SCHEMAS["bureau_balance"]).drop("_batch")
    assert sorted(map(str, accepted.collect())) == sorted(map(str, held.where("sk_id_bureau > 0 and months_balance <= 0").collect()))
    reasons = spark.read.parquet(*upsert.committed_attempts(spark, f"{run}/quarantine/bureau_balance").values()).select("reason")
    assert _rows(reasons) == [("null months_balance",), ("null sk_id_bureau",), ("null sk_id_bureau",)]

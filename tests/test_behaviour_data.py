"""Whole-history measures against their reference SQL, also on tables with nulls and repeats; feature bands against pandas."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from tabforge.plans import behaviour, feature_quality
from tabforge.plans.matrix import FeatureMatrix

TABLES = ("bureau_balance", "previous_application", "installments_payments", "pos_cash_balance", "credit_card_balance")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", [
    (behaviour.status_migration, behaviour.STATUS_MIGRATION_SQL, ["from_status", "to_status"]),
    (behaviour.payment_behaviour, behaviour.PAYMENT_BEHAVIOUR_SQL, ["sk_id_curr"]),
])
def test_histories_match_reference_sql(spark, data_root, folder, job, sql, keys):
    root, con = os.path.join(data_root, folder), duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    want = con.execute(sql).df().sort_values(keys).reset_index(drop=True)
    got = job(spark, root).toPandas().sort_values(keys).reset_index(drop=True)
    assert list(got.columns) == list(want.columns) and len(want) > 10
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9)


def test_moves_need_consecutive_months(spark):
    rows = [(1, -3, "0"), (1, -2, "1"), (1, -2, "1"), (1, -2, "0"), (1, 0, "C"), (2, -1, "X"), (2, 0, "X"), (2, 0, None), (3, -5, None), (3, -4, "0")]
    found = behaviour.migration(spark.createDataFrame(rows, "sk_id_bureau long, months_balance int, status string")).collect()
    assert sorted(map(tuple, found)) == [("0", "1", 1, 1.0), ("X", "X", 1, 1.0)]


def test_feature_bands_match_pandas(spark, monkeypatch):
    from tabforge.operators import ranges

    monkeypatch.setattr(ranges, "RANGE_ROWS", 50)
    rng = np.random.default_rng(8)
    frame = pd.DataFrame({"is_train": rng.random(900) < 0.8, "f1": rng.random(900), "f 2": rng.integers(0, 4, 900) / 3, "f3": 0.0})
    frame["target"] = np.where(frame.is_train, (frame.f1 + rng.random(900) > 1.4).astype(int), None)
    table = spark.createDataFrame(frame.astype({"target": "Int64"}).to_dict("records"), "is_train boolean, f1 double, `f 2` double, f3 double, target int")
    found = {r.feature: tuple(r)[1:] for r in feature_quality.separation(FeatureMatrix(table, [("one", "f1"), ("two", "f 2"), ("three", "f3")])).collect()}

    def distance(bands, a, b):
        held = [k for k in range(10) if (bands[a | b] == k).any()]
        shares = [np.array([(bands[g] == k).sum() + 0.5 for k in held]) / (g.sum() + 0.5 * len(held)) for g in (a, b)]
        return float(((shares[0] - shares[1]) * np.log(shares[0] / shares[1])).sum())

    train, target = frame.is_train.to_numpy(), frame.target.to_numpy()
    for name, column in (("one", "f1"), ("two", "f 2"), ("three", "f3")):
        x = frame[column].round(9).to_numpy()
        bands = np.array([min(9, 10 * (x[train] < v).sum() // train.sum()) for v in x])
        want = distance(bands, train & (target == 0), train & (target == 1)), distance(bands, train, ~train)
        assert found[name] == pytest.approx(want, abs=1e-12)
    assert found["three"] == (0, 0)

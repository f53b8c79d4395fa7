"""Both rollups against an independent pandas implementation, ties broken by file order."""

import os

import numpy as np
import pandas as pd
import pytest

from tabforge.plans import rollups
from tests.test_clean_data import brute_clean


def _clean(df, keys, policy):
    cleaned = brute_clean(df, set(keys), 0.6, policy)
    return pd.concat([df[list(keys)], cleaned], axis=1)


def _latest(df, key, order):
    df = df.assign(_pos=range(len(df)))
    best = df.sort_values([key, order, "_pos"], ascending=[True, False, True]).groupby(key, sort=False).head(1)
    return best.drop(columns="_pos")


def _average(joined, key):
    features = [c for c in joined.columns if c != key]
    share = joined[features].isna().mean()
    dense = [c for c in features if share[c] < 0.6]
    joined = joined.copy()
    joined[dense] = joined[dense].fillna(0.0)
    return joined.groupby(key)[features].mean()


def brute_bureau(root):
    loans = pd.read_parquet(os.path.join(root, "bureau.parquet"))
    hist = pd.read_parquet(os.path.join(root, "bureau_balance.parquet"))
    cl = _clean(loans, ["sk_id_curr", "sk_id_bureau"], "if_no_nulls")
    ch = _latest(_clean(hist, ["sk_id_bureau"], "never"), "sk_id_bureau", "months_balance")
    joined = cl.merge(ch, on="sk_id_bureau", how="left", suffixes=("BB", ""))
    return _average(joined.drop(columns="sk_id_bureau"), "sk_id_curr")


def brute_previous(root):
    apps = pd.read_parquet(os.path.join(root, "previous_application.parquet"))
    joined = _clean(apps, ["sk_id_prev", "sk_id_curr"], "if_no_nulls")
    for name, order, suffix in (("pos_cash_balance", "months_balance", "PCB"),
                                ("installments_payments", "num_instalment_number", "IP"),
                                ("credit_card_balance", "months_balance", "CCB")):
        hist = pd.read_parquet(os.path.join(root, f"{name}.parquet"))
        latest = _latest(_clean(hist, ["sk_id_prev", "sk_id_curr"], "if_no_nulls"), "sk_id_prev", order)
        joined = joined.merge(latest, on=["sk_id_prev", "sk_id_curr"], how="left", suffixes=(suffix, ""))
    return _average(joined.drop(columns="sk_id_prev"), "sk_id_curr")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("build,brute", [(rollups.bureau_rollup, brute_bureau),
                                         (rollups.previous_application_rollup, brute_previous)])
def test_rollup_matches_brute_force(spark, data_root, folder, build, brute):
    root = os.path.join(data_root, folder)
    want = brute(root)
    r = build(spark, root)
    got = r.table.toPandas().set_index("sk_id_curr").sort_index()
    got.columns = [name for name, _ in r.features]
    assert sorted(got.columns) == sorted(want.columns)
    assert list(got.index) == sorted(want.index)
    got = got[want.columns]
    want = want.sort_index()
    a, b = got.to_numpy(dtype=float), want.to_numpy(dtype=float)
    assert np.array_equal(np.isnan(a), np.isnan(b))
    assert np.allclose(np.nan_to_num(a), np.nan_to_num(b), rtol=1e-9, atol=1e-9)

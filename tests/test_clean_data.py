"""Cleaning jobs on the stored tables against an independent pandas implementation of the rules."""

import os

import numpy as np
import pandas as pd
import pytest

from tabforge.plans import cleaning, profiling

SENTINELS = {"XNA", "Unknown", "Maternity leave"}


def _mode(s):
    counts = s.dropna().value_counts()
    if counts.empty:
        return None
    top = counts.max()
    return min(v for v, n in counts.items() if n == top)


def brute_clean(df, keys, threshold, policy):
    out = {}
    n = len(df)
    for c in df.columns:
        if c in keys:
            continue
        s = df[c]
        if s.dtype == object:
            r = s.isna().sum() / n
            mode = _mode(s)
            x = s.copy()
            if r < threshold and mode is not None:
                x = x.fillna(mode)
            if mode is not None and (policy == "always" or (policy == "if_no_nulls" and s.isna().sum() == 0)):
                x = x.where(~x.isin(SENTINELS), mode)
            for v in sorted(x.dropna().unique()):
                out[f"{c}_{v}"] = (x == v).astype(float)
        else:
            v = s.astype(float)
            r = v.isna().sum() / n
            if r >= threshold:
                continue
            out[c] = v.fillna(v.mean()) if r > 0 else v
    return pd.DataFrame(out, index=df.index)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,id_col,job", [
    ("application_train", "sk_id_curr", cleaning.clean_application_train),
    ("application_test", "sk_id_curr", cleaning.clean_application_test),
    ("bureau", "sk_id_bureau", cleaning.clean_bureau),
])
def test_clean_matches_brute_force(spark, data_root, folder, table, id_col, job):
    root = os.path.join(data_root, folder)
    raw = pd.read_parquet(os.path.join(root, f"{table}.parquet"))
    keys = set(cleaning.excluded(table))
    want = brute_clean(raw, keys, profiling.threshold_for(table), cleaning.policy_for(table))
    want.index = raw[id_col]
    got = job(spark, root).toPandas()
    assert not got.duplicated([id_col, "feature"]).any()
    wide = got.pivot(index=id_col, columns="feature", values="value")
    assert sorted(wide.columns) == sorted(want.columns)
    wide = wide.loc[want.index, want.columns]
    assert np.allclose(wide.to_numpy(dtype=float), want.to_numpy(dtype=float), rtol=1e-9, atol=1e-9)


def test_null_profile_and_modes_match_pandas(spark, sf001):
    prof = {(r["table_name"], r["column_name"]): r for r in profiling.null_profile(spark, sf001).collect()}
    modes = {(r["table_name"], r["column_name"]): r for r in profiling.column_modes(spark, sf001).collect()}
    for table in ("application_train", "bureau_balance"):
        df = pd.read_parquet(os.path.join(sf001, f"{table}.parquet"))
        for c in df.columns:
            assert prof[(table, c)]["missing"] == int(df[c].isna().sum())
            if df[c].dtype == object:
                m = _mode(df[c])
                assert modes[(table, c)]["mode"] == m
                assert modes[(table, c)]["frequency"] == int((df[c] == m).sum())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,job", [
    ("bureau_balance", cleaning.clean_bureau_balance),
    ("pos_cash_balance", cleaning.clean_pos_cash_balance),
    ("installments_payments", cleaning.clean_installments_payments),
    ("credit_card_balance", cleaning.clean_credit_card_balance),
])
def test_history_reports_match_brute_force(spark, data_root, folder, table, job):
    root = os.path.join(data_root, folder)
    raw = pd.read_parquet(os.path.join(root, f"{table}.parquet"))
    want = brute_clean(raw, set(cleaning.excluded(table)), profiling.threshold_for(table), cleaning.policy_for(table))
    got = {r["feature"]: r for r in job(spark, root).collect()}
    assert sorted(got) == sorted(want.columns)
    for feature, values in want.items():
        assert got[feature]["total"] == pytest.approx(values.sum(), rel=1e-9)
        rule = got[feature]["rule"]
        if rule == "indicator":
            assert feature == f"{got[feature]['source']}_{got[feature]['level']}"
        else:
            assert got[feature]["source"] == feature
            missing = raw[feature].isna().sum()
            assert rule == ("keep" if missing == 0 else "mean")

"""The scaled feature matrix against an independent pandas implementation."""

import os

import numpy as np
import pandas as pd

from tabforge.plans import matrix
from tests.test_clean_data import brute_clean
from tests.test_rollups_data import brute_bureau, brute_previous


def brute_matrix(root):
    sides = []
    for table, policy, is_train in (("application_train", "always", True), ("application_test", "if_no_nulls", False)):
        raw = pd.read_parquet(os.path.join(root, f"{table}.parquet"))
        keys = ["sk_id_curr"] + (["target"] if "target" in raw.columns else [])
        side = pd.concat([raw[keys], brute_clean(raw, set(keys), 0.2, policy)], axis=1)
        side = side.merge(brute_bureau(root).reset_index(), on="sk_id_curr", how="left", suffixes=("BR", ""))
        side = side.merge(brute_previous(root).reset_index(), on="sk_id_curr", how="left", suffixes=("PA", ""))
        sides.append(side.assign(is_train=is_train))
    both = pd.concat(sides, ignore_index=True)
    features = [c for c in both.columns if c not in ("sk_id_curr", "target", "is_train")]
    x = both[features].astype(float).fillna(0.0)
    lo, span = x.min(), x.max() - x.min()
    x = (x - lo) / span.replace(0.0, 1.0)
    x.loc[:, (span == 0).to_numpy()] = 0.0
    x.index = both["sk_id_curr"]
    return x


def test_feature_matrix_matches_brute_force(spark, sf001):
    want = brute_matrix(sf001)
    m = matrix.build_feature_matrix(spark, sf001)
    got = m.table.toPandas().set_index("sk_id_curr")
    got = got.rename(columns={c: n for n, c in m.features})
    assert sorted(n for n, _ in m.features) == sorted(want.columns)
    got = got.loc[want.index, want.columns]
    a, b = got.to_numpy(dtype=float), want.to_numpy(dtype=float)
    assert not np.isnan(a).any()
    assert np.allclose(a, b, rtol=1e-9, atol=1e-9)
    assert a.min() >= 0.0 and a.max() <= 1.0

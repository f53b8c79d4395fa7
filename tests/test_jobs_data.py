"""Laws of the sampling and projection jobs on the stored tables."""

import os

import numpy as np
import pandas as pd

from tabforge.plans import matrix, sampling


def test_sampling_laws(spark, sf001):
    n = pd.read_parquet(os.path.join(sf001, "application_train.parquet")).shape[0]
    pos = sorted(r["pos"] for r in sampling.shuffle_rows(spark, sf001).collect())
    assert pos == list(range(n))
    split = sampling.train_valid_split(spark, sf001).toPandas()
    assert (split["split"] == "train").sum() == int(n * 0.8) and len(split) == n
    drawn = sampling.sample_exact(spark, sf001).toPandas()
    assert len(drawn) == n // 10 and drawn["sk_id_curr"].is_unique
    balanced = sampling.undersample(spark, sf001).toPandas()
    counts = balanced["target"].value_counts()
    assert counts[0] == counts[1]
    batches = sampling.assign_batches(spark, sf001).toPandas().sort_values("pos")
    assert list(batches["sk_id_curr"]) == sorted(batches["sk_id_curr"])


def test_pca_components_match_numpy(spark, sf001):
    df = pd.read_parquet(os.path.join(sf001, "application_train.parquet"))
    cols = [c for c in df.columns if df[c].dtype != object and c not in ("sk_id_curr", "target")]
    x = df[cols].astype(float)
    x = x.fillna(x.mean())
    lo, span = x.min(), x.max() - x.min()
    x = (x - lo) / span.replace(0.0, 1.0)
    x.loc[:, (span == 0).to_numpy()] = 0.0
    centred = (x - x.mean()).to_numpy()
    _, _, vt = np.linalg.svd(centred, full_matrices=False)
    want = pd.DataFrame(centred @ vt[:5].T, index=df["sk_id_curr"])
    got = matrix.pca_components(spark, sf001).toPandas().pivot(index="sk_id_curr", columns="component", values="value")
    got = got.loc[want.index]
    for j in range(5):
        a, b = got[j].to_numpy(), want[j].to_numpy()
        s = np.sign(a @ b)
        assert np.allclose(s * a, b, atol=1e-6)

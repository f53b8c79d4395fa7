"""Networks trained on small learnable tables made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tabforge.operators.metrics import metrics_by
from tabforge.plans import crossvalidation


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(900):
        x = [rnd.random() for _ in range(3)]
        rows.append((i % 2, i, int(x[0] + 0.5 * x[1] > 0.75), x))
    return spark.createDataFrame(rows, "network int, id long, label int, features array<double>").repartition(3)


def test_folds_are_even_and_networks_never_see_their_own(spark, data):
    labelled = data.select(F.col("id").alias("sk_id_curr"), F.when(F.col("id") % 9 == 0, 1).otherwise(0).alias("target"), "features")
    dealt = crossvalidation.deal_folds(labelled, 7)
    again = crossvalidation.deal_folds(labelled.repartition(7), 7)
    folds = {r.sk_id_curr: r.fold for r in dealt.collect()}
    assert folds == {r.sk_id_curr: r.fold for r in again.collect()} and len(folds) == 900
    for target in (0, 1):
        sizes = np.bincount([f for i, f in folds.items() if (i % 9 == 0) == target])
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    learnt = crossvalidation.fold_training_rows(dealt).collect()
    for k in range(5):
        own = [(r.id, r.label) for r in learnt if r.network == k]
        assert all(folds[i] != k for i, _ in own) and len({i for i, _ in own}) == len(own)
        defaulted = {i for i, f in folds.items() if f != k and i % 9 == 0}
        assert {i for i, label in own if label} == defaulted and len(own) == 2 * len(defaulted)


def test_metrics_by_group_match_pair_counts(spark, monkeypatch):
    from tabforge.operators import ranges

    monkeypatch.setattr(ranges, "RANGE_ROWS", 30)
    rnd = random.Random(4)
    rows = [(rnd.choice(["a", None]), 0.0, float(rnd.randint(-60, 60)), rnd.randint(0, 1)) for _ in range(1500)] + [("b", 0.0, 1.0, 1)]
    found = {r.g: r.auc for r in metrics_by(spark.createDataFrame(rows, "g string, z0 double, z1 double, y int").repartition(4), ["g"], "y").collect()}
    pos, neg = ([z for g, _, z, y in rows if g == "a" and y == want] for want in (1, 0))
    assert found["a"] == pytest.approx(sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg)))
    assert found["b"] is None

"""Log loss, accuracy, ROC curve and area on hand-checked scores."""

import math

import pytest

from tabforge.operators import metrics

ROWS = [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)]


def _scored(spark):
    rows = [(0.0, math.log(p / (1 - p)), p, y) for p, y in ROWS]
    return spark.createDataFrame(rows, "z0 double, z1 double, p1 double, y int")


def test_loss_accuracy_curve_and_area(spark):
    df = _scored(spark)
    assert metrics.log_loss(df, "z0", "z1", "y").collect()[0]["loss"] == pytest.approx(0.438905, abs=1e-6)
    assert metrics.accuracy(df, "z0", "z1", "y").collect()[0]["accuracy"] == pytest.approx(0.75)
    curve = [(r["fpr"], r["tpr"]) for r in metrics.roc_curve(df, "p1", "y").orderBy("pos").collect()]
    assert curve == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    assert metrics.roc_auc(df, "p1", "y").collect()[0]["auc"] == pytest.approx(0.875)
    assert metrics.approx_roc_auc(df, "p1", "y").collect()[0]["auc"] == pytest.approx(0.875, abs=0.01)


def test_auc_equals_pair_count_on_larger_input(spark):
    import random

    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 50)), rnd.randint(0, 1)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "s double, y int").repartition(6)
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    want = wins / (len(pos) * len(neg))
    assert metrics.roc_auc(df, "s", "y", buckets=16).collect()[0]["auc"] == pytest.approx(want, abs=1e-12)
    assert metrics.approx_roc_auc(df, "s", "y").collect()[0]["auc"] == pytest.approx(want, abs=0.01)


def test_single_class_gives_null_auc(spark):
    df = spark.createDataFrame([(0.1, 1), (0.3, 1)], "s double, y int")
    assert metrics.roc_auc(df, "s", "y").collect()[0]["auc"] is None


def test_batch_weighted_metrics(spark):
    df = spark.createDataFrame([(0, 0.0, 1.0, 1), (0, 0.0, -1.0, 0), (1, 0.0, 2.0, 1)],
                               "b int, z0 double, z1 double, y int")
    row = metrics.batch_weighted_metrics(df, "b", "z0", "z1", "y").collect()[0]
    assert row["accuracy"] == pytest.approx(1.0)
    assert row["auc"] == pytest.approx(1.0)

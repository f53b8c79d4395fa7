"""Scaling and principal components."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.operators.features import apply_minmax, assemble, fit_minmax, fit_vector_minmax, pca_project, scale_vectors, union_by_name


def test_joint_scaling_and_split(spark):
    train = spark.createDataFrame([(1, 10.0, 7.0), (2, 12.0, 7.0)], "id bigint, x double, z double")
    test = spark.createDataFrame([(3, 14.0, 7.0)], "id bigint, x double, z double")
    both = union_by_name({"train": train, "test": test}, "origin")
    scaled = apply_minmax(both, fit_minmax(both, ["x", "z"]), keep=("id", "origin"))
    got = {r["id"]: (r["origin"], r["x"], r["z"]) for r in scaled.collect()}
    assert got == {1: ("train", 0.0, 0.0), 2: ("train", 0.5, 0.0), 3: ("test", 1.0, 0.0)}
    proj = pca_project(scaled, ["x", "z"], 1, keep=("id",))
    values = {r["id"]: r["components"][0] for r in proj.collect()}
    sign = 1 if values[3] > 0 else -1
    assert [sign * values[i] for i in (1, 2, 3)] == pytest.approx([-0.5, 0.0, 0.5])


def test_pca_matches_numpy_svd_up_to_sign(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 4)) @ np.diag([5.0, 3.0, 1.0, 0.5])
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)],
                               "id bigint, a double, b double, c double, d double")
    got = np.array([r["components"] for r in pca_project(df, ["a", "b", "c", "d"], 2, keep=("id",))
                    .orderBy("id").collect()])
    centred = x - x.mean(axis=0)
    _, _, vt = np.linalg.svd(centred, full_matrices=False)
    want = centred @ vt[:2].T
    for j in range(2):
        s = np.sign(got[:, j] @ want[:, j])
        assert np.allclose(s * got[:, j], want[:, j], atol=1e-8)


def test_ranges_come_from_one_pass_with_few_aggregates(spark, monkeypatch):
    columns = [f"c{i}" for i in range(40)]
    rows = [(float(i), None, float("nan"), *[float(i * k) for k in range(37)]) for i in range(-3, 5)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(3)
    asked, largest = [], F.max
    monkeypatch.setattr(F, "max", lambda c: asked.append(c) or largest(c))
    ranges = fit_minmax(df, columns)
    assert ranges["c0"] == (-3.0, 4.0) and ranges["c1"] == ranges["c2"] == (None, None) and ranges["c39"] == (-108.0, 144.0)
    assert len(asked) == 1


def test_vectors_are_scaled_like_columns(spark):
    columns = ["a", "b", "c"]
    df = spark.createDataFrame([(1, 3.0, 7.0, -1.0), (2, 5.0, 7.0, 0.1), (3, 4.1, 7.0, 2.0)], "id long, a double, b double, c double")
    ranges = fit_minmax(df, columns)
    vectors = assemble(df, columns).select("id", "features")
    assert fit_vector_minmax(vectors, "features", 3) == [ranges[c] for c in columns]
    scaled = scale_vectors(vectors, "features", [2, 0, 1], [ranges[c] for c in ("c", "a", "b")])
    want = {r.id: [r.c, r.a, r.b] for r in apply_minmax(df, ranges, keep=("id",)).collect()}
    assert {r.id: r.features for r in scaled.collect()} == want

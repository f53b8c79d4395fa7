"""Exact, seeded, partition-independent positions and samples."""

import pytest

from tabforge.operators import sampling


def _labelled(spark, pos=3, neg=10):
    rows = [(i, 1) for i in range(pos)] + [(100 + i, 0) for i in range(neg)]
    return spark.createDataFrame(rows, "id bigint, target int")


def test_undersample_split_and_batches(spark):
    df = _labelled(spark)
    balanced = sampling.undersample(df, ["id"], "target", seed=7)
    rows = balanced.collect()
    assert len(rows) == 6 and sum(r["target"] for r in rows) == 3
    split = sampling.split_by_rate(balanced, ["id"], 7, 0.8).collect()
    assert sum(r["split"] == "train" for r in split) == 4
    batches = sampling.assign_batches(balanced, "id", 4).collect()
    sizes = {}
    for r in batches:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    assert sizes == {0: 4, 1: 2}
    assert sampling.slice_rows(balanced, "id", 4, 99).count() == 2


def test_errors(spark):
    df = _labelled(spark)
    with pytest.raises(ValueError):
        sampling.split_by_rate(df, ["id"], 1, -0.1)
    with pytest.raises(ValueError):
        sampling.split_by_rate(df, ["id"], 1, 1.1)
    with pytest.raises(ValueError):
        sampling.assign_batches(df, "id", 0)
    with pytest.raises(ValueError):
        sampling.undersample(_labelled(spark, pos=5, neg=2), ["id"], "target", 1)
    with pytest.raises(ValueError):
        sampling.sample_exact(df, ["id"], 1, 14)


def test_positions_are_a_permutation_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r["k"]: r["pos"] for r in sampling.shuffle_positions(df, ["k"], 3).collect()}
    b = {r["k"]: r["pos"] for r in sampling.shuffle_positions(df.repartition(13), ["k"], 3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(5000))
    c = {r["k"]: r["pos"] for r in sampling.shuffle_positions(df, ["k"], 4).collect()}
    assert c != a


def test_ordered_positions_follow_the_order(spark):
    df = spark.range(0, 3000).selectExpr("id * 7 % 3001 AS k")
    rows = sampling.ordered_positions(df.repartition(5), "k").collect()
    got = sorted((r["pos"], r["k"]) for r in rows)
    assert [k for _, k in got] == sorted(r["k"] for r in rows)
    assert [p for p, _ in got] == list(range(3000))


def test_sample_exact_size_and_determinism(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    s1 = sorted(r["k"] for r in sampling.sample_exact(df, ["k"], 11, 100).collect())
    s2 = sorted(r["k"] for r in sampling.sample_exact(df.repartition(3), ["k"], 11, 100).collect())
    assert len(s1) == 100 and s1 == s2


def test_sample_is_the_start_of_the_random_order(spark, monkeypatch):
    """Also when the histogram has to be refined, and when rows repeat."""
    monkeypatch.setattr(sampling, "SORTED_ROWS", 2)
    monkeypatch.setattr(sampling, "HISTOGRAM_BITS", 4)
    df = spark.range(0, 3000).selectExpr("id as k")
    placed = sampling.shuffle_positions(df, ["k"], 5, purpose="sample")
    for n in (1, 777, 3000):
        drawn = {r["k"] for r in sampling.sample_exact(df, ["k"], 5, n).collect()}
        assert drawn == {r["k"] for r in placed.where(f"pos < {n}").collect()}
    same = spark.range(0, 50).selectExpr("1 as k")
    assert sampling.sample_exact(same, ["k"], 5, 20).count() == 20
    assert sampling.sample_exact(df, ["k"], 5, 0).count() == 0


def test_empty_table_has_no_positions(spark):
    empty = spark.createDataFrame([], "k long")
    assert sampling.shuffle_positions_counted(empty, ["k"], 1)[1] == 0
    assert sampling.ordered_positions(empty, "k").count() == 0

"""Latest rows, suffixing joins and per-entity rollups."""

import pytest

from tabforge.operators.clean import apply_cleaner, fit_cleaner
from tabforge.operators.relational import join_with_suffix, latest_per_key, lookup_rows
from tabforge.plans.common import mean_rollup
from tabforge.plans.rollups import attach
from tabforge.runtime import new_run_dir


def _g2(spark, history_rows):
    # Loans and monthly statuses made up for the test.
    loans = spark.createDataFrame([(1, 10, 100.0), (1, 11, None), (2, 20, 300.0), (2, 21, 200.0)],
                                  "entity_id bigint, loan_id bigint, amount double")
    history = spark.createDataFrame(history_rows, "loan_id bigint, month int, s string, pos bigint")
    loan_spec = fit_cleaner(loans, threshold=0.6, policy="if_no_nulls", exclude=("entity_id", "loan_id"))
    hist_spec = fit_cleaner(history, threshold=0.6, policy="never", exclude=("loan_id", "pos"))
    latest = apply_cleaner(latest_per_key(history, ["loan_id"], "month", ["pos"]), hist_spec, keep=("loan_id",))
    cleaned = apply_cleaner(loans, loan_spec, keep=("entity_id", "loan_id"))
    joined, pairs = attach(cleaned, loan_spec.feature_pairs, latest, hist_spec.feature_pairs, "loan_id", None, "BB")
    r = mean_rollup(spark, joined.drop("loan_id"), "entity_id", pairs, 0.6, new_run_dir(spark, "test_g2"))
    return {row["entity_id"]: row.asDict() for row in r.table.collect()}, [n for n, _ in r.features]


def test_latest_row_rollup_matches_hand_result(spark):
    rows = [(10, -2, "late", 0), (10, -1, "ok", 1), (11, -3, "late", 2), (11, -3, "ok", 3),
            (20, -5, "old", 4), (20, -4, "ok", 5)]
    out, names = _g2(spark, rows)
    assert names == ["amount", "month", "s_late", "s_ok", "s_old"]
    assert out[1] == pytest.approx({"entity_id": 1, "amount": 150.0, "month": -2.0, "s_late": 0.5, "s_ok": 0.5,
                                    "s_old": 0.0})
    assert out[2] == pytest.approx({"entity_id": 2, "amount": 250.0, "month": -2.0, "s_late": 0.0, "s_ok": 0.5,
                                    "s_old": 0.0})


def test_mostly_unmatched_columns_keep_nulls(spark):
    out, _ = _g2(spark, [(10, -2, "late", 0), (10, -1, "ok", 1)])
    assert out[1]["month"] == -1.0 and out[1]["s_late"] == 0.0 and out[1]["s_ok"] == 1.0
    assert out[2]["month"] is None and out[2]["s_ok"] is None


def test_last_instalment_takes_highest_number(spark):
    df = spark.createDataFrame([(100, 1, 5.0, 0), (100, 2, 6.0, 1), (200, 1, 7.0, 2), (200, 2, 8.0, 3)],
                               "loan_id bigint, no int, paid double, pos bigint")
    got = sorted(tuple(r)[:3] for r in latest_per_key(df, ["loan_id"], "no", ["pos"]).collect())
    assert got == [(100, 2, 6.0), (200, 2, 8.0)]


def test_ties_go_to_first_stored_row_under_any_partitioning(spark):
    rows = [(1, 5, f"v{i}", 1000 - i) for i in range(200)]
    df = spark.createDataFrame(rows, "k bigint, o int, v string, pos bigint")
    for parts in (1, 7):
        got = latest_per_key(df.repartition(parts), ["k"], "o", ["pos"]).collect()
        assert [(r["v"], r["pos"]) for r in got] == [("v199", 801)]


def test_suffix_lands_on_left_and_clash_fails(spark):
    left = spark.createDataFrame([(1, 5.0)], "k bigint, amount double")
    right = spark.createDataFrame([(1, 9.0)], "k bigint, amount double")
    row = join_with_suffix(left, right, ["k"], "BR").collect()[0].asDict()
    assert row == {"k": 1, "amountBR": 5.0, "amount": 9.0}
    left2 = spark.createDataFrame([(1, 5.0, 1.0)], "k bigint, amount double, amountBR double")
    with pytest.raises(ValueError):
        join_with_suffix(left2, right, ["k"], "BR")


def test_lookup_returns_each_row_once(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    ids = spark.createDataFrame([(1,), (1,), (3,), (9,)], "k bigint")
    assert sorted(r["k"] for r in lookup_rows(df, ids, "k").collect()) == [1, 3]


def test_left_join_with_unique_left_equals_left_outer_join(spark):
    from tabforge.operators.relational import left_join_unique_left

    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k bigint, x string")
    right = spark.createDataFrame([(1, 10.0), (1, 11.0), (3, None), (4, 5.0)], "k bigint, y double")
    want = sorted(tuple(r) for r in left.join(right, "k", "left").collect())
    got = sorted(tuple(r) for r in left_join_unique_left(left, right, ["k"]).select("k", "x", "y").collect())
    assert got == want


def test_features_missing_together_are_counted_once(spark):
    joined = spark.createDataFrame([(1, 1, 2.0, 4.0), (1, None, None, None), (2, None, None, None)], "id int, found int, a double, b double")
    run = new_run_dir(spark, "test-counts")
    table = mean_rollup(spark, joined, "id", [("a", "a"), ("b", "b")], 0.5, run, present={"a": "found", "b": "found"}).table
    assert sorted(map(tuple, table.collect())) == [(1, 2.0, 4.0), (2, None, None)]
    assert [c for c in spark.read.parquet(f"{run}/partial").columns if c.startswith("c")] == ["c0"]

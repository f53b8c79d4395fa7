"""Cleaning rules on small hand-built tables."""

import pytest

from tabforge.operators.clean import apply_cleaner, fit_cleaner

# A small table made up for the test: a mean to impute, a sparse column, placeholders and gaps.
SCHEMA = "id bigint, n int, sparse double, cat string, gap string"
ROWS = [
    (1, 1, 10.0, "b", "u"),
    (2, 2, None, "a", None),
    (3, None, None, "XNA", None),
    (4, 2, 40.0, None, "v"),
    (5, 1, 50.0, "b", "u"),
    (6, 2, 60.0, "a", "XNA"),
]


def _clean(spark, policy):
    df = spark.createDataFrame(ROWS, SCHEMA)
    spec = fit_cleaner(df, threshold=0.2, policy=policy, exclude=("id",))
    out = apply_cleaner(df, spec).orderBy("id").collect()
    return spec, [f.name for f in spec.features], out


def test_policy_always(spark):
    spec, names, rows = _clean(spark, "always")
    assert names == ["n", "cat_a", "cat_b", "gap_u", "gap_v"]
    assert spec.dropped == ["sparse"]
    got = [tuple(r[c] for c in ["n", "cat_a", "cat_b", "gap_u", "gap_v"]) for r in rows]
    assert got == [
        (1.0, 0, 1, 1, 0),
        (2.0, 1, 0, 0, 0),
        (pytest.approx(1.6), 1, 0, 0, 0),
        (2.0, 1, 0, 0, 1),
        (1.0, 0, 1, 1, 0),
        (2.0, 1, 0, 1, 0),
    ]


def test_policy_if_no_nulls_keeps_sentinels_in_columns_with_nulls(spark):
    _, names, rows = _clean(spark, "if_no_nulls")
    assert names == ["n", "cat_XNA", "cat_a", "cat_b", "gap_XNA", "gap_u", "gap_v"]
    assert rows[2]["cat_XNA"] == 1 and rows[5]["gap_XNA"] == 1


def test_one_null_in_five_rows_is_dropped_at_point_two(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (4, 4.0), (5, 5.0)], "id bigint, x double")
    spec = fit_cleaner(df, threshold=0.2, policy="always", exclude=("id",))
    assert spec.dropped == ["x"]


def test_nan_counts_as_missing_and_mean_skips_it(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan"))] + [(i, 3.0) for i in range(3, 11)],
                               "id bigint, x double")
    spec = fit_cleaner(df, threshold=0.2, policy="always", exclude=("id",))
    rows = {r["id"]: r["x"] for r in apply_cleaner(df, spec).collect()}
    assert spec.numerics[0].rule == "mean"
    assert rows[2] == pytest.approx((1.0 + 8 * 3.0) / 9)


def test_values_differing_only_in_case_get_separate_indicators(spark):
    # Made-up category values that collide when compared case-insensitively.
    df = spark.createDataFrame([(1, "a"), (2, "A"), (3, "a "), (4, "a")], "id bigint, c string")
    spec = fit_cleaner(df, threshold=0.2, policy="never", exclude=("id",))
    names = [f.name for f in spec.features]
    assert names == ["c_A", "c_a", "c_a "]
    cols = [f.column for f in spec.features]
    assert len({c.lower() for c in cols}) == 3
    out = apply_cleaner(df, spec).orderBy("id").collect()
    assert [[r[c] for c in cols] for r in out] == [[0, 1, 0], [1, 0, 0], [0, 0, 1], [0, 1, 0]]


def test_mode_ties_go_to_smallest_and_sentinel_mode_stays(spark):
    df = spark.createDataFrame([(1, "XNA"), (2, "XNA"), (3, "b"), (4, "c"), (5, "c"), (6, "XNA")],
                               "id bigint, c string")
    spec = fit_cleaner(df, threshold=0.2, policy="always", exclude=("id",))
    assert spec.strings[0].mode == "XNA"
    assert [f.name for f in spec.features] == ["c_XNA", "c_b", "c_c"]
    df2 = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "a")], "id bigint, c string")
    assert fit_cleaner(df2, threshold=0.2, policy="always", exclude=("id",)).strings[0].mode == "a"


def test_train_fit_applied_to_other_table(spark):
    train = spark.createDataFrame(ROWS, SCHEMA)
    spec = fit_cleaner(train, threshold=0.2, policy="always", exclude=("id",))
    test = spark.createDataFrame([(9, None, 1.0, "zzz", "u")], SCHEMA)
    row = apply_cleaner(test, spec).collect()[0]
    assert row["n"] == pytest.approx(1.6)
    assert (row["cat_a"], row["cat_b"]) == (0, 0)

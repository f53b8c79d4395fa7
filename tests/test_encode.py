"""Long one-hot encoding against the wide one, and with more values than a table has columns."""

import pytest

from tabforge.functions.columns import long_format
from tabforge.operators.clean import apply_cleaner, fit_cleaner, fit_rules
from tabforge.operators.encode import check_names, clean_values, encoded_long, feature_sums, observed_levels
from tests.test_clean import ROWS, SCHEMA


@pytest.mark.parametrize("policy", ["always", "if_no_nulls", "never"])
def test_long_and_wide_encoding_agree(spark, policy):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rules = {"threshold": 0.2, "policy": policy, "exclude": ("id",)}
    wide, spec = fit_cleaner(df, **rules), fit_rules(df, **rules)
    cleaned = clean_values(df, spec)
    levels = observed_levels(cleaned, spec)
    want = long_format(apply_cleaner(df, wide), ["id"], wide.feature_pairs).collect()
    got = encoded_long(cleaned, spec, levels, ["id"]).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert [s.replaced_cells for s in spec.strings] == [s.replaced_cells for s in wide.strings]
    totals = {r["feature"]: r["total"] for r in feature_sums(cleaned, spec, levels).collect()}
    assert totals == pytest.approx({name: sum(r["value"] for r in want if r["feature"] == name) for name in totals})
    assert set(totals) == {r["feature"] for r in want}


def test_fifty_thousand_values(spark):
    df = spark.range(50_000).selectExpr("id", "concat('v', id) as wide", "if(id = 7, null, 'XNA') as gap")
    spec = fit_rules(df, threshold=0.2, policy="always", exclude=("id",))
    cleaned = clean_values(df, spec)
    levels = observed_levels(cleaned, spec)
    check_names(levels, spec)
    some = encoded_long(cleaned.where("id in (7, 49999)"), spec, levels, ["id"])
    assert some.count() == 2 * 50_001
    assert sorted(map(tuple, some.where("value = 1").collect())) == [
        (7, "gap_XNA", 1.0), (7, "wide_v7", 1.0), (49999, "gap_XNA", 1.0), (49999, "wide_v49999", 1.0)]


def test_equal_feature_names_stop_the_job(spark):
    df = spark.createDataFrame([(1, "b_c", "c")], "id int, a string, a_b string")
    spec = fit_rules(df, threshold=0.2, policy="never", exclude=("id",))
    with pytest.raises(ValueError, match="a_b_c"):
        check_names(observed_levels(df, spec), spec)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    spec = fit_rules(df, threshold=0.2, policy="always", exclude=("id",))
    cleaned = clean_values(df, spec)
    assert encoded_long(cleaned, spec, observed_levels(cleaned, spec), ["id"]).count() == 0

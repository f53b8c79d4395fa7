"""Physical plans stay JVM-side and never rank table rows in a single task."""

import re

import pytest

from tabforge.plans import rollups_jobs, sampling
from tabforge.sources.tables import read_table
from tabforge.operators.relational import latest_per_key


# An unpartitioned window: its specification starts with an ordering, not a partition column.
GLOBAL_WINDOW = re.compile(r"windowspecdefinition\([^,()]*\b(ASC|DESC)\b")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    
    rollups_jobs.bureau_rollup, sampling.shuffle_rows, sampling.assign_batches,
])
def test_no_python_udf_and_no_global_window(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan
    assert not GLOBAL_WINDOW.search(plan)


def test_global_window_detector_sees_the_bounded_class_ranking(spark, sf0001):
    # The class histogram ranks one row per class, the only unpartitioned window on purpose.
    assert GLOBAL_WINDOW.search(_plan(sampling.label_histogram(spark, sf0001)))


def test_latest_row_limits_before_the_shuffle(spark, sf0001):
    df = read_table(spark, sf0001, "bureau_balance", with_position=True)
    plan = _plan(latest_per_key(df, ["sk_id_bureau"], "months_balance", ["_src_file", "_src_row"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan

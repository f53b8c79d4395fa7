"""CSV deliveries made up for the tests: odd text, columns in any order, missing and wrong values."""

import math

import pytest
from pyspark.sql import types as T

from tabforge.runtime import new_run_dir
from tabforge.sources import delivery

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("amount", T.DoubleType()), T.StructField("n", T.IntegerType())])
FIRST = 'id,kind,amount,n\n1," Cash ",0.1,NA\n2,"two\nlines, ""quoted""\r\nmore",-0.0,7\n3,"NA",NaN,\n'
SECOND = 'n,extra,amount,kind,id\n-5,x,1e-320,Café,4\n6,"",0,None,9223372036854775807\n'


@pytest.fixture
def load(spark, tmp_path):
    def run(*files, schema=SCHEMA):
        folder = tmp_path / "t"
        folder.mkdir()
        for i, text in enumerate(files):
            (folder / f"part-{i}.csv").write_text(text, encoding="utf-8", newline="")
        target = new_run_dir(spark, "test-delivery")
        return delivery.load_table(spark, str(folder), schema, target), spark.read.parquet(target)

    return run


def test_columns_are_matched_by_name(load):
    undeclared, table = load(FIRST, SECOND)
    assert undeclared == ["extra"] and table.schema == SCHEMA
    assert [tuple(r) for r in table.orderBy("id").collect()] == [
        (1, " Cash ", 0.1, None), (2, 'two\nlines, "quoted"\r\nmore', -0.0, 7), (3, None, None, None), (4, "Café", 1e-320, -5), (2**63 - 1, None, 0.0, 6)]
    totals = {r.column_name: tuple(r)[2:] for r in delivery.control_totals(table, "t").collect()}
    assert totals["kind"] == (3, 2, 3, 6 + len('two\nlines, "quoted"\r\nmore') + 4, None)
    assert totals["n"] == (3, 2, 3, None, 8.0)
    assert totals["amount"][:3] == (4, 1, 3) and math.isclose(totals["amount"][4], 0.1)


@pytest.mark.parametrize("text,message", [
    ("id,kind,amount\n1,a,2\n", "lacks the declared columns.*'n'"),
    ("id,kind,amount,n\n1,a,2,x7\n2,b,1,3\n", r"n \(int\): 1 values such as 'x7'"),
    ("id,kind,amount,n\n1,a,2d,3000000000\n", r"amount \(double\).*n \(int\)"),
])
def test_deliveries_that_do_not_fit_stop(load, text, message):
    with pytest.raises(delivery.DeliveryError, match=message):
        load(text)


def test_rows_of_another_width_stop(load):
    with pytest.raises(Exception, match="(?i)malformed"):
        load("id,kind,amount,n\n1,a\n")


def test_announced_totals_must_match(load):
    _, table = load(FIRST)
    totals = delivery.control_totals(table, "t")
    delivery.reconcile(totals, totals)
    with pytest.raises(delivery.DeliveryError, match=r"differ for t\.amount, t\.id"):
        delivery.reconcile(totals, delivery.control_totals(table.where("id <> 1"), "t"))


def test_numbers_are_counted_without_writing_them_as_text(spark):
    rows = spark.createDataFrame([(1, 0.0), (2, -0.0), (2, 1e-320), (None, float("nan"))], "n int, amount double")
    totals = delivery.control_totals(rows, "t")
    assert {r.column_name: r.distinct_values for r in totals.collect()} == {"n": 2, "amount": 2}
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert "as string" not in plan

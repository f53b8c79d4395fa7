"""Reports and CSV files follow what is stored, whatever characters it holds."""

import pandas as pd

from tabforge.operators.features import pca_project
from tabforge.operators.profile import approx_distinct_frame
from tabforge.plans import profiling
from tabforge.sources.csv import read_csv, write_csv
from tabforge.sources.tables import TABLES


def test_reports_count_columns_as_stored(spark, sf0001, tmp_path):
    for table in TABLES:
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        df = df.selectExpr("*", "1.5f as extra") if table == "bureau_balance" else df
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    shapes = {r.table_name: r.columns for r in profiling.table_shape(spark, str(tmp_path)).collect()}
    assert shapes["bureau_balance"] == 4
    types = {(r.table_name, r.column_name): (r.data_type, r.kind) for r in profiling.select_by_type(spark, str(tmp_path)).collect()}
    assert types["bureau_balance", "extra"] == ("float", "numeric")
    assert types["bureau_balance", "status"] == ("string", "categorical")


def test_csv_quotes_and_line_breaks(spark, tmp_path):
    rows = [(1, 'a "b", c'), (2, "two\nlines"), (3, " Ltd. "), (4, None)]
    df = spark.createDataFrame(rows, "id long, name string")
    write_csv(df.coalesce(1), str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), df.schema).collect())) == rows
    (part,) = (tmp_path / "t").glob("part-*")
    assert pd.read_csv(part)["name"].tolist()[:3] == [name for _, name in rows[:3]]


def test_components_of_features_with_dots(spark):
    df = spark.createDataFrame([(i, float(i), float(i * i % 7)) for i in range(9)], "id long, `a.b` double, `c``d` double")
    assert pca_project(df, ["a.b", "c`d"], 2, ["id"]).count() == 9


def test_many_distinct_values_are_estimated(spark):
    df = spark.range(12_000).selectExpr("cast(id as string) as wide", "cast(id % 90 as string) as narrow", "cast(null as string) as none")
    found = {r.column_name: (r.approx_distinct, r.too_many) for r in approx_distinct_frame(df, "t").collect()}
    assert abs(found["wide"][0] - 12_000) < 600 and found["wide"][1]
    assert found["narrow"] == (90.0, False) and found["none"] == (0.0, False)

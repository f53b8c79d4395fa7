"""Cleaning jobs for each raw table and the individual cleaning steps as reports.

Thresholds and placeholder policies per table:

=====================  =========  ============
table                  threshold  policy
=====================  =========  ============
application_train      0.2        always
application_test       0.2        if_no_nulls
bureau_balance         0.6        never
every other table      0.6        if_no_nulls
=====================  =========  ============
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import is_missing, long_format, qcol, split_kinds
from tabforge.operators.clean import CleanSpec, fit_cleaner, fit_rules
from tabforge.operators.encode import check_names, clean_values, encoded_long, feature_sums, observed_levels
from tabforge.plans import reference_sql as rs
from tabforge.plans.common import run_concurrently, write_output
from tabforge.plans.profiling import threshold_for
from tabforge.sources.tables import KEYS, LABEL, POSITION_COLUMNS, TABLES, read_table

POLICY = {"application_train": "always", "bureau_balance": "never"}


def policy_for(table: str) -> str:
    return POLICY.get(table, "if_no_nulls")


def excluded(table: str) -> tuple[str, ...]:
    return KEYS[table] + ((LABEL,) if table == "application_train" else ())


def _rules_of(table: str) -> dict:
    return {"threshold": threshold_for(table), "policy": policy_for(table), "exclude": excluded(table) + POSITION_COLUMNS}


def fit_table(df: DataFrame, table: str) -> CleanSpec:
    """The fit of a wide cleaned table, in which every observed value is a column."""
    return fit_cleaner(df, **_rules_of(table))


def fit_table_rules(df: DataFrame, table: str) -> CleanSpec:
    return fit_rules(df, **_rules_of(table))


def clean_table(spark: SparkSession, root: str, table: str) -> tuple[DataFrame, CleanSpec, DataFrame]:
    """Fit on the whole table and write the cleaned table and the values of its string columns.

    Returns the written table, its fit and the written values.
    """
    df = read_table(spark, root, table)
    spec = fit_table_rules(df, table)
    cleaned = write_output(spark, f"clean_{table}", {"cleaned": clean_values(df, spec)})["cleaned"]
    return cleaned, spec, _written_levels(spark, table, cleaned, spec)


def _written_levels(spark: SparkSession, name: str, cleaned: DataFrame, spec: CleanSpec) -> DataFrame:
    levels = write_output(spark, f"levels_{name}", {"levels": observed_levels(cleaned, spec)})["levels"]
    check_names(levels, spec)
    return levels


def _clean_keyed(spark: SparkSession, root: str, table: str, id_column: str) -> DataFrame:
    cleaned, spec, levels = clean_table(spark, root, table)
    return encoded_long(cleaned, spec, levels, [id_column])


def clean_application_train(spark: SparkSession, root: str) -> DataFrame:
    return _clean_keyed(spark, root, "application_train", "sk_id_curr")


def clean_application_test(spark: SparkSession, root: str) -> DataFrame:
    return _clean_keyed(spark, root, "application_test", "sk_id_curr")


def clean_bureau(spark: SparkSession, root: str) -> DataFrame:
    return _clean_keyed(spark, root, "bureau", "sk_id_bureau")


def clean_previous_application(spark: SparkSession, root: str) -> DataFrame:
    return _clean_keyed(spark, root, "previous_application", "sk_id_prev")


def _clean_history(spark: SparkSession, root: str, table: str) -> DataFrame:
    return feature_sums(*clean_table(spark, root, table))


def clean_bureau_balance(spark: SparkSession, root: str) -> DataFrame:
    return _clean_history(spark, root, "bureau_balance")


def clean_pos_cash_balance(spark: SparkSession, root: str) -> DataFrame:
    return _clean_history(spark, root, "pos_cash_balance")


def clean_installments_payments(spark: SparkSession, root: str) -> DataFrame:
    return _clean_history(spark, root, "installments_payments")


def clean_credit_card_balance(spark: SparkSession, root: str) -> DataFrame:
    return _clean_history(spark, root, "credit_card_balance")


def clean_test_with_train_fit(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled applicants cleaned with the labelled applicants' fit: one shared column set."""
    train = read_table(spark, root, "application_train")
    test = read_table(spark, root, "application_test")
    spec = fit_table_rules(train, "application_train")
    levels = _written_levels(spark, "application_train", clean_values(train, spec), spec)
    return encoded_long(clean_values(test, spec, keep=("sk_id_curr",)), spec, levels, ["sk_id_curr"])


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """The mean given to each missing cell of the moderately sparse numeric applicant columns."""
    df = read_table(spark, root, "application_train")
    spec = fit_table_rules(df, "application_train")
    filled = [n for n in spec.numerics if n.rule == "mean"]
    if not filled:
        return spark.createDataFrame([], "sk_id_curr bigint, column_name string, value double")
    cells = F.array(*[
        F.struct(F.lit(n.column).alias("column_name"),
                 F.when(is_missing(qcol(n.column), df.schema[n.column].dataType), F.lit(float(n.mean))).alias("value"))
        for n in filled])
    return df.select("sk_id_curr", F.inline(cells)).where(F.col("value").isNotNull())


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Mode and filled null count of each lightly missing string column of both applicant tables."""
    rows = []
    for table in ("application_train", "application_test"):
        spec = fit_table_rules(read_table(spark, root, table), table)
        rows += [(table, s.column, s.mode, s.missing if s.fill_nulls else 0)
                 for s in spec.strings if s.ratio < spec.threshold]
    return spark.createDataFrame(rows, "table_name string, column_name string, mode string, nulls_filled bigint")


def replace_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Mode and number of placeholder cells replaced per string column, under each table's policy."""
    specs = run_concurrently(*[lambda t=t: fit_table_rules(read_table(spark, root, t), t) for t in TABLES])
    rows = []
    for table, spec in zip(TABLES, specs):
        rows += [(table, s.column, s.mode, s.replaced_cells if s.replace else 0) for s in spec.strings]
    return spark.createDataFrame(rows, "table_name string, column_name string, mode string, replaced bigint")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Raw string columns of the labelled applicants as 0/1 indicators, one per observed value."""
    df = read_table(spark, root, "application_train")
    spec = fit_rules(df, threshold=1.0, policy="never", exclude=excluded("application_train"), impute=False)
    levels = _written_levels(spark, "one_hot_encode", df, spec)
    return encoded_long(df, spec, levels, ["sk_id_curr"], value_type="int")


def fill_zero(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric column of the unlabelled applicants with missing cells set to 0."""
    df = read_table(spark, root, "application_test")
    _, numerics = split_kinds(df, exclude=["sk_id_curr"])
    filled = df.select("sk_id_curr", *[F.coalesce(qcol(c).cast("double"), F.lit(0.0)).alias(c) for c in numerics])
    return long_format(filled, ["sk_id_curr"], [(c, c) for c in numerics], name_col="column_name")


def fill_zero_dense(spark: SparkSession, root: str) -> DataFrame:
    """Zero-fill the mostly present numeric bureau columns; mostly missing ones keep their nulls."""
    from tabforge.operators.relational import zero_fill_dense

    df = read_table(spark, root, "bureau")
    _, numerics = split_kinds(df, exclude=KEYS["bureau"])
    filled, ratios = zero_fill_dense(df, numerics, threshold_for("bureau"))
    written = write_output(spark, "fill_zero_dense", {"filled": filled})["filled"]
    sums = written.agg(*[F.sum(qcol(c).cast("double")).alias(f"t{i}") for i, c in enumerate(numerics)])
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(ratios[c]).alias("null_ratio"),
                 F.lit(ratios[c] < threshold_for("bureau")).alias("zero_filled"), F.col(f"t{i}").alias("total"))
        for i, c in enumerate(numerics)])
    return sums.select(F.inline(cells))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _clean_sql(table: str, id_col: str) -> str:
    return rs.clean_long_sql(table, id_col, threshold_for(table), policy_for(table))


CLEAN_APPLICATION_TRAIN_SQL = _clean_sql("application_train", "sk_id_curr")
CLEAN_APPLICATION_TEST_SQL = _clean_sql("application_test", "sk_id_curr")
CLEAN_BUREAU_SQL = _clean_sql("bureau", "sk_id_bureau")
CLEAN_PREVIOUS_APPLICATION_SQL = _clean_sql("previous_application", "sk_id_prev")
CLEAN_TEST_WITH_TRAIN_FIT_SQL = rs.clean_long_sql("application_test", "sk_id_curr", 0.2, "always",
                                                  fit_table="application_train")

IMPUTE_MEAN_SQL = rs.union([
    f"SELECT t.sk_id_curr, {rs.text(c)} AS column_name, s.a AS value FROM application_train t, "
    f"(SELECT count(*) AS n, count(*) FILTER (WHERE {rs.missing('application_train', c)}) AS m, "
    f"avg({rs.clean_value('application_train', c)}) AS a FROM application_train) s "
    f"WHERE {rs.missing('application_train', c).replace(rs.quote(c), 't.' + rs.quote(c))} AND s.m < 0.2 * s.n"
    for c in rs.numerics("application_train", skip_keys=True)])

IMPUTE_MODE_SQL = rs.union([
    f"SELECT {rs.text(t)} AS table_name, {rs.text(c)} AS column_name, "
    f"(SELECT {rs.quote(c)} FROM {t} WHERE {rs.quote(c)} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode, "
    f"count(*) FILTER (WHERE {rs.quote(c)} IS NULL)::BIGINT AS nulls_filled FROM {t} "
    f"HAVING count(*) FILTER (WHERE {rs.quote(c)} IS NULL) < 0.2 * count(*)"
    for t in ("application_train", "application_test") for c in rs.strings(t)])


def _replaced(t: str, c: str) -> str:
    q = rs.quote(c)
    mode = f"(SELECT {q} FROM {t} WHERE {q} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    applies = {"always": "TRUE", "never": "FALSE",
               "if_no_nulls": f"(count(*) FILTER (WHERE {q} IS NULL) = 0)"}[policy_for(t)]
    return (f"SELECT {rs.text(t)} AS table_name, {rs.text(c)} AS column_name, {mode} AS mode, "
            f"(CASE WHEN {applies} THEN count(*) FILTER (WHERE {q} IN {rs.SENTINEL_LIST} AND {q} <> {mode}) "
            f"ELSE 0 END)::BIGINT AS replaced FROM {t}")


REPLACE_SENTINELS_SQL = rs.per_table_column(_replaced, "string")

ONE_HOT_ENCODE_SQL = rs.union([
    f"SELECT r.sk_id_curr, {rs.text(c + '_')} || l.v AS feature, "
    f"CASE WHEN r.{rs.quote(c)} = l.v THEN 1 ELSE 0 END::INT AS value FROM application_train r, "
    f"(SELECT DISTINCT {rs.quote(c)} AS v FROM application_train WHERE {rs.quote(c)} IS NOT NULL) l"
    for c in rs.strings("application_train")])

FILL_ZERO_SQL = rs.union([
    f"SELECT sk_id_curr, {rs.text(c)} AS column_name, coalesce({rs.clean_value('application_test', c)}, 0.0) AS value "
    f"FROM application_test" for c in rs.numerics("application_test") if c != "sk_id_curr"])

FILL_ZERO_DENSE_SQL = rs.union([
    f"SELECT {rs.text(c)} AS column_name, count(*) FILTER (WHERE {rs.missing('bureau', c)}) / count(*) AS null_ratio, "
    f"count(*) FILTER (WHERE {rs.missing('bureau', c)}) < 0.6 * count(*) AS zero_filled, "
    f"sum({rs.clean_value('bureau', c)}) AS total FROM bureau"
    for c in rs.numerics("bureau", skip_keys=True)])

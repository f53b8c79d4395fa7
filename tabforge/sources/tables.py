"""Declared schemas for the eight raw credit tables and a reader for them.

Reading with a declared schema (instead of inferring one) keeps every job's
plan stable, lets the Parquet scan prune columns and push filters, and fails
early when a delivery changes shape.  Two kinds of cleanup happen on entry:
NaN in floating columns becomes null, so "missing" has one meaning, and the
storage position of each row (file path, row index within the file) can be
attached for jobs whose ties are broken by delivery order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import nan_to_null, qcol

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Column names and stored types of the raw tables, in stored order.
SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(
        ("sk_id_curr", L), ("target", I), ("contract_kind", S), ("gender", S), ("owns_car", S),
        ("owns_realty", S), ("children_count", I), ("income_total", D), ("credit_amount", D),
        ("annuity_amount", D), ("goods_price", D), ("income_kind", S), ("education_level", S),
        ("family_state", S), ("housing_kind", S), ("age_days", I), ("employed_days", I),
        ("occupation", S), ("employer_sector", S), ("ext_score_a", D), ("ext_score_b", D),
        ("ext_score_c", D), ("car_age", D), ("region_rating", I), ("mobile_flag", I),
        ("social_defaults", D), ("enquiries_year", D), ("application_hour", I),
        ("application_weekday", S),
    ),
    "application_test": _schema(
        ("sk_id_curr", L), ("contract_kind", S), ("gender", S), ("owns_car", S),
        ("owns_realty", S), ("children_count", I), ("income_total", D), ("credit_amount", D),
        ("annuity_amount", D), ("goods_price", D), ("income_kind", S), ("education_level", S),
        ("family_state", S), ("housing_kind", S), ("age_days", I), ("employed_days", I),
        ("occupation", S), ("employer_sector", S), ("ext_score_a", D), ("ext_score_b", D),
        ("ext_score_c", D), ("car_age", D), ("region_rating", I), ("mobile_flag", I),
        ("social_defaults", D), ("enquiries_year", D), ("application_hour", I),
        ("application_weekday", S),
    ),
    "bureau": _schema(
        ("sk_id_curr", L), ("sk_id_bureau", L), ("credit_state", S), ("currency", S),
        ("credit_age_days", I), ("overdue_days", I), ("end_date_days", D), ("end_fact_days", D),
        ("max_overdue_amount", D), ("prolong_count", I), ("credit_sum", D), ("credit_debt", D),
        ("credit_limit", D), ("overdue_amount", D), ("credit_kind", S), ("update_days", I),
        ("annuity_amount", D),
    ),
    "bureau_balance": _schema(("sk_id_bureau", L), ("months_balance", I), ("status", S)),
    "previous_application": _schema(
        ("sk_id_prev", L), ("sk_id_curr", L), ("contract_kind", S), ("annuity_amount", D),
        ("application_amount", D), ("credit_amount", D), ("down_payment", D), ("goods_price", D),
        ("decision_days", I), ("contract_status", S), ("loan_purpose", S), ("payment_kind", S),
        ("client_kind", S), ("portfolio", S), ("term_count", D), ("yield_group", S),
        ("first_due_days", D), ("insured_flag", D),
    ),
    "pos_cash_balance": _schema(
        ("sk_id_prev", L), ("sk_id_curr", L), ("months_balance", I), ("instalment_count", D),
        ("future_instalment_count", D), ("contract_status", S), ("dpd", I), ("dpd_def", I),
    ),
    "installments_payments": _schema(
        ("sk_id_prev", L), ("sk_id_curr", L), ("instalment_version", D),
        ("num_instalment_number", I), ("instalment_days", D), ("entry_payment_days", D),
        ("instalment_amount", D), ("payment_amount", D),
    ),
    "credit_card_balance": _schema(
        ("sk_id_prev", L), ("sk_id_curr", L), ("months_balance", I), ("balance", D),
        ("credit_limit", L), ("atm_drawings", D), ("total_drawings", D), ("min_instalment", D),
        ("payment_current", D), ("payment_total", D), ("receivable", D), ("drawings_count", I),
        ("instalments_mature_cum", D), ("contract_status", S), ("dpd", I), ("dpd_def", I),
    ),
}

TABLES = tuple(SCHEMAS)

# Key columns of each table: ids that are never features, and for histories the column
# that orders rows within a loan.
KEYS: dict[str, tuple[str, ...]] = {
    "application_train": ("sk_id_curr",),
    "application_test": ("sk_id_curr",),
    "bureau": ("sk_id_bureau", "sk_id_curr"),
    "bureau_balance": ("sk_id_bureau",),
    "previous_application": ("sk_id_prev", "sk_id_curr"),
    "pos_cash_balance": ("sk_id_prev", "sk_id_curr"),
    "installments_payments": ("sk_id_prev", "sk_id_curr"),
    "credit_card_balance": ("sk_id_prev", "sk_id_curr"),
}
ORDER_COLUMN: dict[str, str] = {
    "bureau_balance": "months_balance",
    "pos_cash_balance": "months_balance",
    "installments_payments": "num_instalment_number",
    "credit_card_balance": "months_balance",
}
LABEL = "target"

# Names of the storage-position columns attached by ``read_table(..., with_position=True)``.
SOURCE_FILE = "_src_file"
SOURCE_ROW = "_src_row"
POSITION_COLUMNS = (SOURCE_FILE, SOURCE_ROW)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    *,
    with_position: bool = False,
    nan_as_null: bool = True,
) -> DataFrame:
    """Read one raw table with its declared schema.

    ``with_position`` adds ``_src_file`` and ``_src_row``: the file a row was stored in
    and its index within that file, which together give the storage order.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    cols: list[Column] = [
        (nan_to_null(qcol(f.name)) if nan_as_null and isinstance(f.dataType, (T.DoubleType, T.FloatType)) else qcol(f.name)).alias(f.name)
        for f in schema.fields
    ]
    if with_position:
        cols += [
            F.col("_metadata.file_path").alias(SOURCE_FILE),
            F.col("_metadata.row_index").alias(SOURCE_ROW),
        ]
    return df.select(*cols)


def read_delivered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """History rows that arrived after table ``name``, from ``<name>_later``, with storage positions that follow its own.

    Deliveries follow each other by ``delivery_no``, which is not kept.
    """
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("delivery_no", I)])
    rows = spark.read.schema(schema).parquet(table_path(root, f"{name}_later"))
    place = F.concat(F.lit("~"), F.lpad(F.col("delivery_no").cast("string"), 10, "0"), F.lit(" "), F.col("_metadata.file_path"))
    values = [(nan_to_null(qcol(f.name)) if isinstance(f.dataType, T.DoubleType) else qcol(f.name)).alias(f.name) for f in SCHEMAS[name].fields]
    return rows.select(*values, place.alias(SOURCE_FILE), F.col("_metadata.row_index").alias(SOURCE_ROW))

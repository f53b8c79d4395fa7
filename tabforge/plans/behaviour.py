"""Whole histories summed up: how loans move between statuses, and how applicants pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.sources.tables import read_table


def monthly_status(balance: DataFrame) -> DataFrame:
    """``(sk_id_bureau, months_balance, status)``: the most frequent status of each loan and month, ties to the smallest.

    Rows are counted before they are shuffled, so a loan whose months were resent
    thousands of times takes part with one row per month and status.
    """
    counted = (balance.where(F.col("status").isNotNull()).groupBy("sk_id_bureau", "months_balance", "status")
               .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("less"), "status"))["status"]
    return counted.repartition("sk_id_bureau").groupBy("sk_id_bureau", "months_balance").agg(best.alias("status"))


def migration(balance: DataFrame) -> DataFrame:
    """``(from_status, to_status, moves, share)`` over all pairs of consecutive months of a loan."""
    by_month = Window.partitionBy("sk_id_bureau").orderBy("months_balance")
    follows = F.lead("months_balance").over(by_month) == F.col("months_balance") + 1
    steps = monthly_status(balance).select(F.col("status").alias("from_status"), F.when(follows, F.lead("status").over(by_month)).alias("to_status"))
    moves = steps.where(F.col("to_status").isNotNull()).groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status")))


def status_migration(spark: SparkSession, root: str) -> DataFrame:
    """How often bureau loans move from each monthly status to each status in the month after."""
    return migration(read_table(spark, root, "bureau_balance"))


def payment_measures(loans: DataFrame, payments: DataFrame, cash: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per applicant of ``loans`` with measures over all history rows of their own loans.

    A history row counts if ``loans`` holds its loan under the same applicant, and
    repeated rows count once.  All measures are partial aggregates by applicant, so
    the joins at the end meet tables that are already dealt by applicant.
    """
    owners = loans.select("sk_id_prev", "sk_id_curr")

    def own(history: DataFrame) -> DataFrame:
        return history.join(owners, ["sk_id_prev", "sk_id_curr"], "left_semi")

    late = F.greatest(F.col("entry_payment_days") - F.col("instalment_days"), F.lit(0.0))
    late = F.when(F.col("entry_payment_days").isNotNull() & F.col("instalment_days").isNotNull(), late)
    both = F.col("payment_amount").isNotNull() & F.col("instalment_amount").isNotNull()
    paid, due = (F.sum(F.when(both, F.col(c))) for c in ("payment_amount", "instalment_amount"))
    paying = own(payments.distinct()).groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("payments"), F.avg((late > 0).cast("double")).alias("late_share"), F.avg(late).alias("mean_days_late"),
        F.try_divide(paid, due).alias("paid_share"))
    months = own(cash).select("sk_id_curr", "sk_id_prev", "months_balance", "dpd").union(
        own(cards).select("sk_id_curr", "sk_id_prev", "months_balance", "dpd"))
    overdue = months.groupBy("sk_id_curr", "sk_id_prev", "months_balance").agg(F.max("dpd").alias("dpd")).groupBy("sk_id_curr").agg(
        F.count_if(F.col("dpd") > 0).alias("overdue_months"), F.max("dpd").alias("max_dpd"))
    use = own(cards.where("credit_limit > 0 and balance is not null").distinct()).groupBy("sk_id_curr").agg(
        F.avg(F.col("balance") / F.col("credit_limit")).alias("mean_card_use"))
    out = loans.select("sk_id_curr").distinct()
    for measures in (paying, overdue, use):
        out = out.join(measures, "sk_id_curr", "left")
    return out.select("sk_id_curr", F.coalesce("payments", F.lit(0)).alias("payments"), "late_share", "mean_days_late", "paid_share",
                      F.coalesce("overdue_months", F.lit(0)).alias("overdue_months"), "max_dpd", "mean_card_use")


def payment_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """How each earlier applicant has paid over all their loans with this lender."""
    names = ("previous_application", "installments_payments", "pos_cash_balance", "credit_card_balance")
    return payment_measures(*[read_table(spark, root, name) for name in names])


# ---------------------------------------------------------------- reference SQL (DuckDB)

STATUS_MIGRATION_SQL = """
WITH counted AS (
  SELECT sk_id_bureau, months_balance, status, count(*) AS n FROM bureau_balance WHERE status IS NOT NULL GROUP BY ALL),
monthly AS (
  SELECT sk_id_bureau, months_balance, status FROM counted
  QUALIFY row_number() OVER (PARTITION BY sk_id_bureau, months_balance ORDER BY n DESC, status) = 1),
moves AS (
  SELECT a.status AS from_status, b.status AS to_status, count(*) AS moves
  FROM monthly a JOIN monthly b ON a.sk_id_bureau = b.sk_id_bureau AND b.months_balance = a.months_balance + 1 GROUP BY ALL)
SELECT from_status, to_status, moves, moves / sum(moves) OVER (PARTITION BY from_status) AS share FROM moves"""

_OWN = "(SELECT DISTINCT h.* FROM (SELECT {columns} FROM {table}) h JOIN previous_application p ON h.sk_id_prev = p.sk_id_prev AND h.sk_id_curr = p.sk_id_curr)"
_PAYMENTS = _OWN.format(table="installments_payments", columns="* REPLACE (" + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    for c in ("instalment_version", "instalment_days", "entry_payment_days", "instalment_amount", "payment_amount")) + ")")
_CARDS = _OWN.format(table="credit_card_balance", columns="* REPLACE (" + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    for c in ("balance", "atm_drawings", "total_drawings", "min_instalment", "payment_current", "payment_total", "receivable", "instalments_mature_cum")) + ")")
PAYMENT_BEHAVIOUR_SQL = f"""
WITH payments AS (
  SELECT sk_id_curr, count(*) AS payments, avg((late > 0)::INT) AS late_share, avg(late) AS mean_days_late,
         sum(payment_amount) FILTER (instalment_amount IS NOT NULL) / nullif(sum(instalment_amount) FILTER (payment_amount IS NOT NULL), 0) AS paid_share
  FROM (SELECT *, CASE WHEN entry_payment_days - instalment_days < 0 THEN 0 ELSE entry_payment_days - instalment_days END AS late FROM {_PAYMENTS})
  GROUP BY sk_id_curr),
months AS (
  SELECT sk_id_curr, sk_id_prev, months_balance, dpd FROM {_OWN.format(table="pos_cash_balance", columns="*")}
  UNION ALL SELECT sk_id_curr, sk_id_prev, months_balance, dpd FROM {_CARDS}),
overdue AS (
  SELECT sk_id_curr, count(DISTINCT (sk_id_prev, months_balance)) FILTER (dpd > 0) AS overdue_months, max(dpd) AS max_dpd
  FROM months GROUP BY sk_id_curr),
cards AS (
  SELECT sk_id_curr, avg(balance / credit_limit) AS mean_card_use FROM {_CARDS} WHERE credit_limit > 0 AND balance IS NOT NULL GROUP BY sk_id_curr)
SELECT a.sk_id_curr, coalesce(payments, 0) AS payments, late_share, mean_days_late, paid_share,
       coalesce(overdue_months, 0) AS overdue_months, max_dpd, mean_card_use
FROM (SELECT DISTINCT sk_id_curr FROM previous_application) a
LEFT JOIN payments USING (sk_id_curr) LEFT JOIN overdue USING (sk_id_curr) LEFT JOIN cards USING (sk_id_curr)"""

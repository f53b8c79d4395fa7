"""Child tables rolled up to one row of mean features per applicant.

bureau_rollup
    Loans reported by other lenders plus each loan's latest monthly status.
previous_application_rollup
    Earlier applications plus, per application, the latest cash-loan month,
    the last instalment and the latest card month.

Both follow one recipe: fit a cleaner on each whole table, pick the latest
history row per loan (ties to the first row in storage order), left-join the
picked rows to the loans as they are, apply the fitted cleaners to the joined
rows, with clashing loan names suffixed, and average per applicant, zero-filling
the columns that are mostly present after the join.

``refresh_previous_application_rollup`` recomputes the rollup only for the
applicants touched by new history rows, with the stored fits, and merges the
result into the stored rollup.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import qcol
from tabforge.operators.clean import CleanSpec, cleaned_features, cleaned_string, fit_cleaner
from tabforge.operators.relational import latest_per_key
from tabforge.plans.common import (
    FeaturePairs,
    Rollup,
    clashing_renames,
    mean_rollup,
    rename_pairs,
    run_concurrently,
    write_and_read,
)
from tabforge.runtime import new_run_dir
from tabforge.sources.tables import ORDER_COLUMN, POSITION_COLUMNS, read_table

CHILD_THRESHOLD = 0.6
DENSE_BELOW = 0.6


def fit_history(df: DataFrame, keys: tuple[str, ...], policy: str) -> CleanSpec:
    return fit_cleaner(df, threshold=CHILD_THRESHOLD, policy=policy, exclude=keys + POSITION_COLUMNS)


@dataclass
class History:
    """A history table to attach to its loans.

    With ``match`` the latest row only counts when its ``match`` column equals the loan's.
    ``suffix`` goes to the loan features whose names the history's features also have.
    """

    rows: DataFrame
    spec: CleanSpec
    order: str
    match: str | None
    suffix: str


def join_latest(loans: DataFrame, spec: CleanSpec, key: str, histories: list[History]) -> tuple[DataFrame, FeaturePairs, dict[str, str]]:
    """Cleaned features of every loan and of the latest row of each history, beside ``sk_id_curr``.

    Storage order breaks ties.  Raw rows are picked, shuffled and joined, as they are much
    narrower than encoded ones; that is safe because the order column is never null, so
    cleaning cannot change which row is latest.  Also returns, for features that are null
    only where their history has no row for the loan, the column that tells so.
    """
    texts: dict[str, Column] = {}  # cleaned once per row, not once per indicator

    def features(own: CleanSpec, raw: Callable[[str], Column], prefix: str) -> dict[str, Column]:
        names = {s.column: f"{prefix}_{i}" for i, s in enumerate(own.strings)}
        texts.update({names[s.column]: cleaned_string(s, own.sentinels, raw) for s in own.strings})
        return cleaned_features(own, raw, {c: F.col(name) for c, name in names.items()})

    joined, columns, pairs = loans, features(spec, qcol, "_text"), spec.feature_pairs
    told, shown = {"_loan": F.lit(1)}, {f.column: "_loan" for f in spec.never_missing}
    for i, h in enumerate(histories):
        latest = latest_per_key(h.rows, [key], h.order, tiebreak=POSITION_COLUMNS).drop(*POSITION_COLUMNS)
        joined = joined.join(latest.select(qcol(key), F.struct(*map(qcol, latest.columns)).alias(f"_latest{i}")), [key], "left")
        row = F.col(f"_latest{i}")
        found = row[h.match] == qcol(h.match) if h.match else row.isNotNull()
        own = {c: F.when(found, x) for c, x in features(h.spec, row.getField, f"_text{i}").items()}
        renames = clashing_renames(list(columns), list(own), [key], h.suffix)
        columns = {renames.get(c, c): x for c, x in columns.items()} | own
        pairs = rename_pairs(pairs, renames) + h.spec.feature_pairs
        told[f"_row{i}"] = F.when(found, 1)
        shown = {renames.get(c, c): t for c, t in shown.items()} | {f.column: f"_row{i}" for f in h.spec.never_missing}
    return joined.withColumns(texts).select("sk_id_curr", *[x.alias(c) for c, x in (told | columns).items()]), pairs, shown


def attach(left: DataFrame, left_pairs: FeaturePairs, right: DataFrame, right_pairs: FeaturePairs,
           key: str, match: str | None, suffix: str) -> tuple[DataFrame, FeaturePairs]:
    """Left join ``right`` (one row per ``key``) to ``left``; clashing left names get ``suffix``.

    With ``match`` the right row only counts when its ``match`` column equals the left's
    as well.  The join itself is on ``key`` alone, so it keeps the partitioning that the
    latest-row window already produced; a mismatching right row is blanked out afterwards,
    which gives exactly the left join on both columns.
    """
    right_features = [c for _, c in right_pairs]
    renames = clashing_renames(left.columns, right_features, [key] + ([match] if match else []), suffix)
    left = left.withColumnsRenamed(renames) if renames else left
    left_pairs = rename_pairs(left_pairs, renames)
    if match:
        r = right.select(qcol(key), qcol(match).alias("_match"), *[qcol(c) for c in right_features])
        joined = left.join(r, [key], "left")
        ok = F.col("_match") == qcol(match)
        joined = joined.select(*[qcol(c) for c in left.columns],
                               *[F.when(ok, qcol(c)).alias(c) for c in right_features])
    else:
        joined = left.join(right.select(qcol(key), *[qcol(c) for c in right_features]), [key], "left")
    return joined, left_pairs + list(right_pairs)


# ---------------------------------------------------------------- bureau

def bureau_rollup_frames(spark: SparkSession, loans: DataFrame, history: DataFrame) -> Rollup:
    """Bureau rollup from the loan table and its history (with storage-position columns)."""
    run = new_run_dir(spark, "bureau_rollup")
    loan_spec, history_spec = run_concurrently(
        lambda: fit_cleaner(loans, threshold=CHILD_THRESHOLD, policy="if_no_nulls",
                            exclude=("sk_id_bureau", "sk_id_curr")),
        lambda: fit_history(history, ("sk_id_bureau",), "never"))
    joined, pairs, present = join_latest(loans, loan_spec, "sk_id_bureau", [History(history, history_spec, ORDER_COLUMN["bureau_balance"], None, "BB")])
    rollup = mean_rollup(spark, joined, "sk_id_curr", pairs, DENSE_BELOW, run, present=present)
    rollup.specs = {"bureau": loan_spec, "bureau_balance": history_spec}
    return rollup


def bureau_rollup(spark: SparkSession, root: str) -> Rollup:
    """Mean bureau-loan features per applicant, with each loan's latest monthly status."""
    return bureau_rollup_frames(spark, read_table(spark, root, "bureau"),
                                read_table(spark, root, "bureau_balance", with_position=True))


# ---------------------------------------------------------------- earlier applications

# History tables joined to earlier applications, in join order, with their suffixes.
PREVIOUS_HISTORIES = (
    ("pos_cash_balance", "PCB"),
    ("installments_payments", "IP"),
    ("credit_card_balance", "CCB"),
)


def fit_previous(apps: DataFrame, histories: dict[str, DataFrame]) -> dict[str, CleanSpec]:
    """Cleaning fits of the applications and each history table, submitted together."""
    names = ["previous_application"] + [name for name, _ in PREVIOUS_HISTORIES]
    jobs = [lambda: fit_cleaner(apps, threshold=CHILD_THRESHOLD, policy="if_no_nulls",
                                exclude=("sk_id_prev", "sk_id_curr"))]
    jobs += [lambda f=histories[name]: fit_history(f, ("sk_id_prev", "sk_id_curr"), "if_no_nulls")
             for name, _ in PREVIOUS_HISTORIES]
    return dict(zip(names, run_concurrently(*jobs)))


def join_previous(apps: DataFrame, histories: dict[str, DataFrame],
                  specs: dict[str, CleanSpec]) -> tuple[DataFrame, FeaturePairs]:
    """Cleaned earlier applications with the latest cleaned row of each history attached."""
    return _join_previous(apps, histories, specs)[:2]


def _join_previous(apps: DataFrame, histories: dict[str, DataFrame], specs: dict[str, CleanSpec]) -> tuple[DataFrame, FeaturePairs, dict[str, str]]:
    attached = [History(histories[name], specs[name], ORDER_COLUMN[name], "sk_id_curr", suffix) for name, suffix in PREVIOUS_HISTORIES]
    return join_latest(apps, specs["previous_application"], "sk_id_prev", attached)


def previous_application_rollup_frames(spark: SparkSession, apps: DataFrame,
                                       histories: dict[str, DataFrame]) -> Rollup:
    """Rollup from the applications and their histories (with storage-position columns)."""
    run = new_run_dir(spark, "previous_application_rollup")
    specs = fit_previous(apps, histories)
    joined, pairs, present = _join_previous(apps, histories, specs)
    rollup = mean_rollup(spark, joined, "sk_id_curr", pairs, DENSE_BELOW, run, present=present)
    rollup.specs = specs
    return rollup


def previous_histories(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name, with_position=True) for name, _ in PREVIOUS_HISTORIES}


def previous_application_rollup(spark: SparkSession, root: str) -> Rollup:
    """Mean earlier-application features per applicant, with the latest row of each history."""
    return previous_application_rollup_frames(spark, read_table(spark, root, "previous_application"),
                                              previous_histories(spark, root))


def refresh_previous_application_rollup(spark: SparkSession, stored: Rollup, apps: DataFrame,
                                        histories: dict[str, DataFrame],
                                        new_rows: dict[str, DataFrame]) -> tuple[Rollup, DataFrame]:
    """Recompute the rollup for applicants with new history rows and merge it into ``stored``.

    ``histories`` hold every history row (old and new), ``new_rows`` only the new ones.
    Affected applicants are the owners of the loans the new rows belong to, plus the
    applicant ids the new rows carry.  Only their applications and the histories of
    those loans are read again (semi-joins), with the stored cleaning fits and zero-fill
    decisions, so unaffected applicants keep their stored rows exactly.  Returns the
    merged rollup and the affected applicant ids.
    """
    run = new_run_dir(spark, "rollup_refresh")
    touched = None
    for frame in new_rows.values():
        loans = frame.select("sk_id_prev", "sk_id_curr")
        touched = loans if touched is None else touched.unionByName(loans)
    owners = apps.join(touched.select("sk_id_prev").distinct(), "sk_id_prev", "left_semi").select("sk_id_curr")
    affected = write_and_read(owners.unionByName(touched.select("sk_id_curr")).distinct(), f"{run}/affected")
    some_apps = apps.join(affected, "sk_id_curr", "left_semi")
    loans = some_apps.select("sk_id_prev")
    some_histories = {name: frame.join(loans, "sk_id_prev", "left_semi") for name, frame in histories.items()}
    joined, pairs, present = _join_previous(some_apps, some_histories, stored.specs)
    fresh = mean_rollup(spark, joined, "sk_id_curr", pairs, DENSE_BELOW, run, dense=stored.dense, present=present)
    if [c for _, c in fresh.features] != [c for _, c in stored.features]:
        raise ValueError("the refreshed rows do not have the stored rollup's columns")
    kept = stored.table.join(affected, stored.key, "left_anti")
    merged = write_and_read(kept.unionByName(fresh.table), f"{run}/merged")
    return Rollup(merged, stored.key, stored.features, stored.dense, stored.specs), affected

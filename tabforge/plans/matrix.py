"""The scaled feature matrix of labelled and unlabelled applicants, and jobs built on it.

``build_feature_matrix`` cleans each applicant table with its own fit, attaches
both per-applicant rollups (clashing applicant names get suffix BR, then PA),
stacks the two tables by name, zero-fills, and min-max scales every feature
over both tables together.  Scaling therefore sees the unlabelled rows; a
caller who wants a leak-free scaler can fit ``fit_minmax`` on the labelled
rows alone and apply it to both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import long_format, qcol, split_kinds
from tabforge.operators.clean import CleanSpec, UniqueNames, cleaned_features
from tabforge.operators.features import apply_minmax, assemble, fit_minmax, pca_project, union_by_name
from tabforge.plans import reference_sql as rs
from tabforge.plans.cleaning import fit_table
from tabforge.plans.common import FeaturePairs, Rollup, clashing_renames, rename_pairs, run_concurrently, write_and_read, write_output
from tabforge.plans.rollups import bureau_rollup, previous_application_rollup
from tabforge.runtime import new_run_dir
from tabforge.sources.tables import read_table

DEFAULT_SEED = 20240607
ID, LABEL, IS_TRAIN = "sk_id_curr", "target", "is_train"


@dataclass
class FeatureMatrix:
    """Scaled features per applicant: ``sk_id_curr, is_train, target`` and one column per feature."""

    table: DataFrame
    features: FeaturePairs

    @property
    def columns(self) -> list[str]:
        return [c for _, c in self.features]

    def sorted_features(self) -> FeaturePairs:
        """Features ordered by reported name, code point by code point."""
        return sorted(self.features, key=lambda p: p[0])

    def long(self) -> DataFrame:
        return long_format(self.table, [ID, IS_TRAIN, LABEL], self.features)


def _names_with_rollups(spec: CleanSpec, rollups: list[tuple[Rollup, str]]) -> list[str]:
    """Reported names of an applicant's own features, then of each rollup's, as joining one after the other suffixes them."""
    pairs = spec.feature_pairs
    for rollup, suffix in rollups:
        renames = clashing_renames([c for _, c in pairs], [c for _, c in rollup.features], [ID], suffix)
        pairs = rename_pairs(pairs, renames) + rollup.features
    return [name for name, _ in pairs]


def build_feature_matrix(spark: SparkSession, root: str) -> FeatureMatrix:
    run = new_run_dir(spark, "feature_matrix")
    raws = {t: read_table(spark, root, t) for t in ("application_train", "application_test")}
    bureau, previous, train_spec, test_spec = run_concurrently(
        lambda: bureau_rollup(spark, root), lambda: previous_application_rollup(spark, root),
        lambda: fit_table(raws["application_train"], "application_train"),
        lambda: fit_table(raws["application_test"], "application_test"))
    rollups = [(bureau, "BR"), (previous, "PA")]
    specs = {"application_train": train_spec, "application_test": test_spec}
    reported = {table: _names_with_rollups(spec, rollups) for table, spec in specs.items()}
    # One physical column name per feature for both tables, whatever names each table's
    # own cleaning gave (they differ when values differ only in case).
    names = UniqueNames((ID, LABEL, IS_TRAIN))
    features, physical = [], {}
    for table in ("application_train", "application_test"):
        for name in reported[table]:
            if name not in physical:
                physical[name] = names.claim(name)
                features.append((name, physical[name]))
    sides = {}
    for table, is_train in (("application_train", True), ("application_test", False)):
        label = qcol(LABEL).cast("int") if LABEL in raws[table].columns else F.lit(None).cast("int")
        own = zip(reported[table], cleaned_features(specs[table]).values())
        sides[table] = raws[table].select(qcol(ID), label.alias(LABEL), F.lit(is_train).alias(IS_TRAIN), *[x.alias(physical[name]) for name, x in own])
    stacked = union_by_name(sides, "_origin").drop("_origin")
    joined_names = reported["application_test"][len(test_spec.features):]
    for rollup, _ in rollups:  # both tables at once, so that each rollup is read and sorted once
        names_here, joined_names = joined_names[: len(rollup.features)], joined_names[len(rollup.features):]
        held = [qcol(column).alias(physical[name]) for name, (_, column) in zip(names_here, rollup.features)]
        stacked = stacked.join(rollup.table.select(ID, *held), [ID], "left")
    filled = stacked.select(qcol(ID), qcol(IS_TRAIN), qcol(LABEL).cast("int").alias(LABEL),
                            *[F.coalesce(qcol(c).cast("double"), F.lit(0.0)).alias(c) for _, c in features])
    unscaled = write_and_read(filled, f"{run}/unscaled")
    ranges = fit_minmax(unscaled, [c for _, c in features])
    return FeatureMatrix(apply_minmax(unscaled, ranges, keep=(ID, IS_TRAIN, LABEL)), features)


def _write_sides(spark: SparkSession, name: str, table: DataFrame, train_cols, test_cols) -> None:
    write_output(spark, name, {
        "train": table.where(qcol(IS_TRAIN)).select(*[qcol(c) for c in train_cols]),
        "test": table.where(~qcol(IS_TRAIN)).select(*[qcol(c) for c in test_cols]),
    })


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Scaled features of every applicant, one row per applicant and feature.

    Also writes the labelled matrix (id, label, features) and the unlabelled one (id, features).
    """
    m = build_feature_matrix(spark, root)
    _write_sides(spark, "feature_matrix", m.table, [ID, LABEL] + m.columns, [ID] + m.columns)
    return m.long()


def balance_matrix(m: FeatureMatrix, seed: int) -> FeatureMatrix:
    """Keep every labelled row of class 1 and as many class-0 rows drawn by seed; unlabelled rows stay."""
    from tabforge.operators.sampling import undersample

    train = m.table.where(qcol(IS_TRAIN))
    test = m.table.where(~qcol(IS_TRAIN))
    balanced = undersample(train, [ID], LABEL, seed)
    return FeatureMatrix(balanced.unionByName(test), m.features)


def feature_matrix_balanced(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The feature matrix with labelled rows balanced by undersampling the repaid class."""
    m = balance_matrix(build_feature_matrix(spark, root), seed)
    written = write_output(spark, "feature_matrix_balanced", {"matrix": m.table})["matrix"]
    _write_sides(spark, "feature_matrix_balanced", written, [ID, LABEL] + m.columns, [ID] + m.columns)
    return FeatureMatrix(written, m.features).long()


def feature_matrix_pca(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The scaled features of all applicants projected on their ``k`` leading principal axes."""
    m = build_feature_matrix(spark, root)
    k = min(k, m.table.count())  # no more axes than rows
    projected = pca_project(m.table, m.columns, k, keep=(ID, IS_TRAIN, LABEL))
    written = write_output(spark, "feature_matrix_pca", {"projected": projected})["projected"]
    _write_sides(spark, "feature_matrix_pca", written, [ID, LABEL, "components"], [ID, "components"])
    return written.select(ID, IS_TRAIN, LABEL, F.posexplode("components").alias("component", "value")).select(
        ID, IS_TRAIN, LABEL, F.col("component").cast("int"), "value")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """One dense vector per applicant, features ordered by name; writes the names in vector order."""
    m = build_feature_matrix(spark, root)
    ordered = m.sorted_features()
    names = spark.createDataFrame([(i, n) for i, (n, _) in enumerate(ordered)], "position int, feature string")
    write_output(spark, "assemble_features", {"feature_names": names.coalesce(1)})
    return assemble(m.table, [c for _, c in ordered]).select(ID, IS_TRAIN, "features", LABEL)


# ---------------------------------------------------------------- applicant-only jobs

def _numeric_applicants(spark: SparkSession, root: str):
    train = read_table(spark, root, "application_train")
    test = read_table(spark, root, "application_test")
    _, tr = split_kinds(train, exclude=[ID, LABEL])
    _, te = split_kinds(test, exclude=[ID, LABEL])
    shared = [c for c in tr if c in set(te)]
    return train, test, shared


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Numeric applicant columns scaled to [0, 1] with min and max over both tables together."""
    train, test, cols = _numeric_applicants(spark, root)
    stacked = union_by_name({"train": train.select(ID, *cols), "test": test.select(ID, *cols)}, "origin")
    ranges = fit_minmax(stacked, cols)
    scaled = apply_minmax(stacked, ranges, keep=(ID, "origin"))
    scaled = scaled.withColumn(IS_TRAIN, F.col("origin") == "train")
    return long_format(scaled, [ID, IS_TRAIN], [(c, c) for c in cols], name_col="column_name")


def union_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Both applicant tables stacked by name, tagged with their origin; values as stored (NaN kept)."""
    train = read_table(spark, root, "application_train", nan_as_null=False)
    test = read_table(spark, root, "application_test", nan_as_null=False)
    stacked = union_by_name({"train": train, "test": test}, "origin")
    return stacked.select(ID, LABEL, "origin", "income_total")


def split_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Scale the stacked applicants jointly, then cut them back into the two tables (both written)."""
    train, test, cols = _numeric_applicants(spark, root)
    stacked = union_by_name({"train": train.select(ID, *cols), "test": test.select(ID, *cols)}, "origin")
    scaled = apply_minmax(stacked, fit_minmax(stacked, cols), keep=(ID, "origin"))
    parts = write_output(spark, "split_by_origin", {
        "train": scaled.where(F.col("origin") == "train").drop("origin"),
        "test": scaled.where(F.col("origin") == "test").drop("origin"),
    })
    return parts["train"].select(F.lit("train").alias("origin"), ID).unionByName(
        parts["test"].select(F.lit("test").alias("origin"), ID)).groupBy("origin").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(ID).alias("distinct_ids"))


def attach_label(spark: SparkSession, root: str) -> DataFrame:
    """Scaled features of labelled applicants joined back to their label by id."""
    scaled = minmax_scale(spark, root).where(F.col(IS_TRAIN)).drop(IS_TRAIN)
    labels = read_table(spark, root, "application_train").select(ID, LABEL)
    return scaled.join(labels, ID, "inner").select(ID, "column_name", "value", LABEL)


def cast_model_types(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs as stored for training: 32-bit float features, 32-bit label, 64-bit id."""
    df = read_table(spark, root, "application_train")
    _, cols = split_kinds(df, exclude=[ID, LABEL])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).cast("float").alias("value")) for c in cols])
    return df.select(qcol(ID).cast("bigint").alias(ID), qcol(LABEL).cast("int").alias(LABEL), F.inline(cells)).select(
        ID, "column_name", "value", LABEL)


def pca_components(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Numeric labelled-applicant columns, mean-imputed and min-max scaled, on ``k`` principal axes."""
    df = read_table(spark, root, "application_train")
    _, cols = split_kinds(df, exclude=[ID, LABEL])
    means = df.agg(*[F.avg(qcol(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
    imputed = df.select(ID, *[F.coalesce(qcol(c).cast("double"), F.lit(means[f"m{i}"])).alias(c)
                              for i, c in enumerate(cols)])
    scaled = apply_minmax(imputed, fit_minmax(imputed, cols), keep=(ID,))
    projected = pca_project(scaled, cols, k, keep=(ID,))
    return projected.select(ID, F.posexplode("components").alias("component", "value")).select(
        ID, F.col("component").cast("int"), "value")


def shuffled_split(m: FeatureMatrix, seed: int, rate: float) -> tuple[DataFrame, DataFrame]:
    """Labelled rows of ``m`` in a seeded order, the first int(n * rate) for training."""
    from tabforge.operators.sampling import split_by_rate

    split = split_by_rate(m.table.where(qcol(IS_TRAIN)), [ID], seed, rate)
    return split.where(F.col("split") == "train").drop("split"), split.where(F.col("split") == "valid").drop("split")



# ---------------------------------------------------------------- reference SQL (DuckDB)

def _shared_numeric() -> list[str]:
    test = set(rs.numerics("application_test", skip_keys=True))
    return [c for c in rs.numerics("application_train", skip_keys=True) if c in test]


def _scaled(c: str) -> str:
    v = rs.clean_value("application_train", c).replace(rs.quote(c), "u." + rs.quote(c))
    return (f"SELECT u.sk_id_curr, u.is_train, {rs.text(c)} AS column_name, "
            f"CASE WHEN r.hi = r.lo THEN (CASE WHEN {v} IS NOT NULL THEN 0.0 END) ELSE ({v} - r.lo) / (r.hi - r.lo) END "
            f"AS value FROM u, (SELECT min({rs.clean_value('application_train', c)}) AS lo, "
            f"max({rs.clean_value('application_train', c)}) AS hi FROM u) r")


_UNION = ("WITH u AS (SELECT *, TRUE AS is_train FROM (SELECT sk_id_curr, "
          + ", ".join(rs.quote(c) for c in _shared_numeric()) + " FROM application_train) "
          "UNION ALL SELECT *, FALSE AS is_train FROM (SELECT sk_id_curr, "
          + ", ".join(rs.quote(c) for c in _shared_numeric()) + " FROM application_test))\n")

MINMAX_SCALE_SQL = _UNION + rs.union([_scaled(c) for c in _shared_numeric()])

ATTACH_LABEL_SQL = (_UNION + "SELECT s.sk_id_curr, s.column_name, s.value, a.target FROM ("
                    + rs.union([_scaled(c) for c in _shared_numeric()])
                    + ") s JOIN application_train a ON s.sk_id_curr = a.sk_id_curr WHERE s.is_train")

UNION_APPLICANTS_SQL = """
SELECT sk_id_curr, target, 'train' AS origin, income_total FROM application_train
UNION ALL
SELECT sk_id_curr, NULL::INT, 'test', income_total FROM application_test"""

SPLIT_BY_ORIGIN_SQL = """
SELECT 'train' AS origin, count(*)::BIGINT AS rows, count(DISTINCT sk_id_curr)::BIGINT AS distinct_ids FROM application_train
UNION ALL
SELECT 'test', count(*)::BIGINT, count(DISTINCT sk_id_curr)::BIGINT FROM application_test"""

CAST_MODEL_TYPES_SQL = rs.union([
    f"SELECT sk_id_curr::BIGINT AS sk_id_curr, {rs.text(c)} AS column_name, "
    f"CAST({rs.clean_value('application_train', c)} AS FLOAT) AS value, target::INT AS target FROM application_train"
    for c in rs.numerics("application_train", skip_keys=True)])

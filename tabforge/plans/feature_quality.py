"""Which features tell defaulted from repaid applicants, and which have drifted.

Every feature is cut into ten bands of equally many labelled applicants.  How
differently two groups of applicants fall into those bands is their distance:
the information value for the two classes, the drift for labelled and
unlabelled applicants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import qcol
from tabforge.operators.ranges import with_sums_before
from tabforge.plans.common import write_and_read
from tabforge.plans.matrix import IS_TRAIN, LABEL, FeatureMatrix, build_feature_matrix
from tabforge.runtime import new_run_dir

BANDS = 10


def _distance(one: str, other: str) -> Column:
    """Sum over the bands that hold anyone of either group of ``(a - b) ln(a / b)``, half an applicant added to each share."""
    held = F.filter("bands", lambda b: b[one] + b[other] > 0)

    def total(group: str) -> Column:
        return F.aggregate(held, F.lit(0).cast("long"), lambda s, b: s + b[group])

    def share(b: Column, group: str) -> Column:
        return (b[group] + 0.5) / (total(group) + 0.5 * F.size(held))

    return F.aggregate(held, F.lit(0.0), lambda s, b: s + (share(b, one) - share(b, other)) * F.log(share(b, one) / share(b, other)))


def separation(m: FeatureMatrix, decimals: int = 9) -> DataFrame:
    """``(feature, information_value, drift)`` for every feature of the matrix.

    Applicants are counted by feature and value first; the bands follow from sums of
    those counts in the order of the values, so equal values always share a band.
    """
    spark, names = m.table.sparkSession, [name for name, _ in m.features]
    values = F.array(*[F.round(qcol(c), decimals) for _, c in m.features])
    cells = m.table.select(IS_TRAIN, LABEL, F.posexplode(values).alias("number", "value"))
    counts = cells.groupBy("number", "value").agg(
        F.count_if(F.col(IS_TRAIN) & (F.col(LABEL) == 0)).alias("repaid"), F.count_if(F.col(IS_TRAIN) & (F.col(LABEL) == 1)).alias("defaulted"),
        F.count_if(IS_TRAIN).alias("labelled"), F.count_if(~F.col(IS_TRAIN)).alias("unlabelled"))
    counts = write_and_read(counts, f"{new_run_dir(spark, 'feature_report')}/counts")
    labelled = m.table.where(IS_TRAIN).count()
    groups = ("repaid", "defaulted", "labelled", "unlabelled")
    band = F.least(F.lit(BANDS - 1), F.floor(F.col("below") * BANDS / max(labelled, 1)))
    banded = with_sums_before(counts, ["number"], "value", {"below": F.col("labelled")}).groupBy("number", band.alias("band"))
    bands = banded.agg(*[F.sum(g).alias(g) for g in groups]).groupBy("number").agg(F.collect_list(F.struct(*groups)).alias("bands"))
    named = spark.createDataFrame(list(enumerate(names)), "number int, feature string")
    return bands.join(named, "number").select("feature", _distance("repaid", "defaulted").alias("information_value"), _distance("labelled", "unlabelled").alias("drift"))


def feature_report(spark: SparkSession, root: str) -> DataFrame:
    """Information value and drift of every model feature."""
    return separation(build_feature_matrix(spark, root))

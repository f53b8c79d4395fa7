"""Classifier metrics over scored tables: log loss, accuracy, ROC curve and area.

Inputs are DataFrames with a score (or two logits) and a 0/1 label; every
metric is an aggregate, so nothing but the result reaches the driver.

The ROC curve needs running sums over distinct scores in descending order.
Scores are grouped (a partial aggregation), the distinct scores are cut into
ranges at approximate quantiles, and the running sums are each range's offset
(from a small per-range total) plus a windowed sum inside the range.  No step
sorts the whole table in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import qcol
from tabforge.functions.scores import cross_entropy2, predicted_class
from tabforge.operators.ranges import with_sums_before
from tabforge.operators.sampling import range_bucket


def log_loss(df: DataFrame, z0: str, z1: str, label: str) -> DataFrame:
    """Mean ``-ln P(label)`` under the softmax of two logits, and the rows used."""
    return df.agg(F.avg(cross_entropy2(qcol(z0), qcol(z1), qcol(label))).alias("loss"),
                  F.count(F.lit(1)).alias("rows"))


def accuracy(df: DataFrame, z0: str, z1: str, label: str) -> DataFrame:
    """Share of rows whose larger logit is the label's class (ties go to class 0)."""
    hit = (predicted_class(qcol(z0), qcol(z1)) == qcol(label)).cast("double")
    return df.agg(F.avg(hit).alias("accuracy"))


def score_groups(df: DataFrame, score: str, label: str) -> DataFrame:
    """``(score, pos, neg)``: label-1 and label-0 rows per distinct score."""
    return df.groupBy(qcol(score).alias("score")).agg(
        F.count_if(qcol(label) == 1).alias("pos"), F.count_if(qcol(label) == 0).alias("neg"))


def _running_from_top(groups: DataFrame, buckets: int, rel_error: float) -> tuple[DataFrame, int, int]:
    """Adds ``pos_cum``/``neg_cum`` (rows with score >= this score) and ``rank`` (0-based, descending)."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(groups.approxQuantile("score", probs, rel_error))) if buckets > 1 else []
    # Ranges are numbered from the top score down.
    top = len(bounds)
    marked = groups.withColumn("_b", (F.lit(top) - range_bucket(F.col("score"), bounds)).cast("int")
                               if bounds else F.lit(0))
    totals = sorted((r["_b"], r["p"], r["n"], r["k"]) for r in marked.groupBy("_b").agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.count(F.lit(1)).alias("k")).collect())
    size = (totals[-1][0] + 1) if totals else 1
    off_p, off_n, off_k = [0] * size, [0] * size, [0] * size
    run_p = run_n = run_k = 0
    for b, p, n, k in totals:
        off_p[b], off_n[b], off_k[b] = run_p, run_n, run_k
        run_p, run_n, run_k = run_p + p, run_n + n, run_k + k

    def at(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), F.col("_b") + 1)

    w = Window.partitionBy("_b").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = marked.select(
        "score", "pos", "neg",
        (at(off_p) + F.sum("pos").over(w)).alias("pos_cum"),
        (at(off_n) + F.sum("neg").over(w)).alias("neg_cum"),
        (at(off_k) + F.row_number().over(Window.partitionBy("_b").orderBy(F.desc("score"))) - 1).alias("rank"))
    return out, run_p, run_n


def roc_curve(df: DataFrame, score: str, label: str, buckets: int = 256, rel_error: float = 0.001) -> DataFrame:
    """``(pos, threshold, fpr, tpr)``: (0, 0) first, then one point per distinct score, highest first.

    Collinear points are kept; rates are null when their class is absent.
    """
    scored = df.where(qcol(score).isNotNull() & qcol(label).isin(0, 1))
    running, p, n = _running_from_top(score_groups(scored, score, label), buckets, rel_error)
    spark = df.sparkSession
    origin = spark.createDataFrame([(0, None, 0.0 if n else None, 0.0 if p else None)],
                                   "pos int, threshold double, fpr double, tpr double")
    points = running.select(
        (F.col("rank") + 1).cast("int").alias("pos"), F.col("score").cast("double").alias("threshold"),
        (F.col("neg_cum") / F.lit(n)).alias("fpr") if n else F.lit(None).cast("double").alias("fpr"),
        (F.col("pos_cum") / F.lit(p)).alias("tpr") if p else F.lit(None).cast("double").alias("tpr"))
    return origin.unionByName(points)


def roc_auc(df: DataFrame, score: str, label: str, buckets: int = 256, rel_error: float = 0.001) -> DataFrame:
    """Exact area under the ROC curve: pairs ranked correctly plus half the tied pairs, over P * N.

    Per distinct score s with ``pos_s`` and ``neg_s`` rows, the label-0 rows at s rank below
    every label-1 row above s and tie with the ``pos_s`` rows at s.
    """
    scored = df.where(qcol(score).isNotNull() & qcol(label).isin(0, 1))
    running, p, n = _running_from_top(score_groups(scored, score, label), buckets, rel_error)
    if not p or not n:
        return df.sparkSession.createDataFrame([(None,)], "auc double")
    above = F.col("pos_cum") - F.col("pos")
    pairs = F.col("neg").cast("double") * (above + F.col("pos") / 2.0)
    return running.agg((F.sum(pairs) / F.lit(float(p) * float(n))).alias("auc"))


def approx_roc_auc(df: DataFrame, score: str, label: str, bins: int = 10_000,
                   rel_error: float = 0.0001) -> DataFrame:
    """ROC area from scores binned at approximate quantiles; tied pairs in a bin count half.

    Only ``bins`` per-bin counts are aggregated, so the cost is one pass for the
    quantile sketch and one partial aggregation, with error of order ``1 / bins``.
    """
    scored = df.where(qcol(score).isNotNull() & qcol(label).isin(0, 1))
    probs = [i / bins for i in range(1, bins)]
    bounds = sorted(set(scored.approxQuantile(score, probs, rel_error)))
    if bounds:
        # MLlib's bucketizer does a binary search over the bin edges inside the JVM.
        splits = [float("-inf")] + bounds + [float("inf")]
        binned = Bucketizer(splits=splits, inputCol="_score", outputCol="_bin").transform(
            scored.withColumn("_score", qcol(score).cast("double")))
    else:
        binned = scored.withColumn("_bin", F.lit(0.0))
    groups = binned.groupBy("_bin").agg(F.count_if(qcol(label) == 1).alias("pos"),
                                        F.count_if(qcol(label) == 0).alias("neg"))
    # One row per bin: a bounded table, so one ordered window over it is cheap.
    w = Window.orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = groups.withColumn("pos_cum", F.sum("pos").over(w))
    totals = running.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"),
                         F.sum(F.col("neg").cast("double") * (F.col("pos_cum") - F.col("pos") / 2.0)).alias("s"))
    return totals.select(F.when((F.col("p") > 0) & (F.col("n") > 0),
                                F.col("s") / (F.col("p").cast("double") * F.col("n"))).alias("auc"))


def metrics_by(df: DataFrame, groups: list[str], label: str) -> DataFrame:
    """``(groups..., loss, accuracy, auc)`` of rows with logits ``z0`` and ``z1``, each over the group's own rows.

    The area is exact: all groups' distinct margins are summed up in ranges, so groups may be of any size.
    A group with a single class has no area.
    """
    z0, z1, y = F.col("z0"), F.col("z1"), qcol(label)
    plain = df.groupBy(*map(qcol, groups)).agg(
        F.avg(cross_entropy2(z0, z1, y)).alias("loss"), F.avg((predicted_class(z0, z1) == y).cast("double")).alias("accuracy"))
    margins = df.groupBy(*map(qcol, groups), (z1 - z0).alias("_margin")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    below = with_sums_before(margins, groups, "_margin", {"_below": F.col("_neg")})
    won = F.sum(F.col("_pos").cast("double") * (F.col("_below") + F.col("_neg") / 2.0))
    auc = F.try_divide(won, F.sum("_pos").cast("double") * F.sum("_neg"))
    return plain.join(below.groupBy(*map(qcol, groups)).agg(auc.alias("auc")), groups, "left")


def batch_weighted_metrics(df: DataFrame, batch: str, z0: str, z1: str, label: str) -> DataFrame:
    """Per-batch loss, accuracy and AUC (ranked by ``z1``), averaged with batch sizes as weights.

    A batch with a single class has no AUC and is left out of that average.  Batches are
    bounded in size, so ranking inside each batch with a window is cheap.
    """
    x = df.select(qcol(batch).alias("_batch"), qcol(z0).alias("z0"), qcol(z1).alias("z1"), qcol(label).alias("y"))
    per_score = x.groupBy("_batch", "z1").agg(F.count_if(F.col("y") == 1).alias("pos"),
                                              F.count_if(F.col("y") == 0).alias("neg"))
    w = Window.partitionBy("_batch").orderBy(F.desc("z1")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_score.withColumn("pos_cum", F.sum("pos").over(w))
    auc = ranked.groupBy("_batch").agg(
        F.try_divide(F.sum(F.col("neg").cast("double") * (F.col("pos_cum") - F.col("pos") / 2.0)),
                     F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))
    per_batch = x.groupBy("_batch").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(cross_entropy2(F.col("z0"), F.col("z1"), F.col("y"))).alias("loss"),
        F.avg((predicted_class(F.col("z0"), F.col("z1")) == F.col("y")).cast("double")).alias("accuracy"))
    joined = per_batch.join(auc, "_batch", "left")
    return joined.agg(
        (F.sum(F.col("loss") * F.col("n")) / F.sum("n")).alias("loss"),
        (F.sum(F.col("accuracy") * F.col("n")) / F.sum("n")).alias("accuracy"),
        (F.sum(F.when(F.col("auc").isNotNull(), F.col("auc") * F.col("n")))
         / F.sum(F.when(F.col("auc").isNotNull(), F.col("n")))).alias("auc"))

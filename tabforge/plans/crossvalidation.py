"""Scores for labelled applicants from networks that never saw them.

Every class is dealt at random into folds of equal size.  One network per
fold learns from the other folds, balanced, and scores the whole fold.  All
networks train in the same rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import qcol
from tabforge.functions.scores import softmax2
from tabforge.operators import network
from tabforge.operators.features import assemble
from tabforge.operators.metrics import metrics_by
from tabforge.operators.network import Network, Training
from tabforge.operators.ranges import with_places
from tabforge.operators.sampling import random_key
from tabforge.plans.common import write_and_read, write_output
from tabforge.plans.matrix import ID, IS_TRAIN, LABEL, build_feature_matrix
from tabforge.plans.training import DEFAULT_HIDDEN, DEFAULT_SEED
from tabforge.runtime import new_run_dir

FOLDS = 5


def in_fold(rows: Column | int, fold: int, folds: int):
    """How many of the first ``rows`` places, dealt in turn, fall into ``fold``."""
    turned = rows + (folds - 1 - fold)
    return F.floor(turned / folds) if isinstance(rows, Column) else turned // folds


def deal_folds(labelled: DataFrame, seed: int, folds: int = FOLDS) -> DataFrame:
    """``labelled`` with ``fold`` and ``place``, the row's place in the random order of its class.

    Within a class fold sizes differ by at most one; the seed and the ids alone decide.
    """
    keyed = labelled.withColumn("_key", random_key(seed, [ID], "folds"))
    return with_places(keyed, [LABEL], ["_key", ID]).drop("_key", "group_size").withColumn("fold", (F.col("place") % folds).cast("int"))


def fold_training_rows(dealt: DataFrame, folds: int = FOLDS) -> DataFrame:
    """The rows that each fold's network learns from, ``network`` being the fold it never sees.

    That is every defaulted applicant of the other folds, and as many repaid
    ones: those that come first in their random order.
    """
    counts = {r[LABEL]: r["n"] for r in dealt.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = {k: counts.get(1, 0) - in_fold(counts.get(1, 0), k, folds) for k in range(folds)}
    if any(n > counts.get(0, 0) - in_fold(counts.get(0, 0), k, folds) for k, n in wanted.items()):
        raise ValueError("there are more defaulted than repaid applicants")
    learns = []
    for k, n in wanted.items():
        drawn = (F.col(LABEL) == 1) | (F.col("place") - in_fold(F.col("place"), k, folds) < n)
        learns.append(F.when((F.col("fold") != k) & drawn, F.lit(k)))
    return dealt.select(F.explode(F.array_compact(F.array(*learns))).alias("network"), F.col(ID).alias("id"), F.col(LABEL).alias("label"), "features")


def cross_validate(labelled: DataFrame, seed: int, how: Training = Training()) -> tuple[DataFrame, dict[int, Network]]:
    """``(id, fold, target, z0, z1)`` of every row of ``labelled(id, target, features)``, and the networks by fold."""
    dealt = write_and_read(deal_folds(labelled, seed), f"{new_run_dir(labelled.sparkSession, 'folds')}/dealt")
    networks = network.train(fold_training_rows(dealt), DEFAULT_HIDDEN, how, seed)[-1]
    return network.with_logits(dealt, networks, [ID, "fold", LABEL], which="fold").drop("network"), networks


def out_of_fold_scores(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Default risk of every labelled applicant by a network that never saw them.

    Writes the scores, and loss, accuracy and AUC of each fold.
    """
    m = build_feature_matrix(spark, root)
    packed = assemble(m.table.where(qcol(IS_TRAIN)), [c for _, c in m.sorted_features()]).select(ID, LABEL, "features")
    scored, _ = cross_validate(packed, seed)
    p1 = softmax2(F.col("z0"), F.col("z1"))[1]
    out = write_output(spark, "out_of_fold_scores", {"scores": scored.withColumn("p1", p1)})["scores"]
    write_output(spark, "out_of_fold_metrics", {"folds": metrics_by(out, ["fold"], LABEL).coalesce(1)})
    return out.select(ID, "fold", F.col(LABEL).cast("int").alias(LABEL), "p1")

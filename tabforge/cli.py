"""Run one job from the command line and write its result as Parquet.

    python -m tabforge.cli label_histogram /data/credit /data/out/label_histogram

The output folder must not exist yet.  Jobs with their own options
(``tabforge.plans.training``, ``tabforge.plans.rollups_jobs``) also have
their own entry points.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tabforge.plans import cleaning, histories, matrix, profiling, rollups_jobs, sampling, scoring, training
from tabforge.sources import ingest

JOBS = {
    "ingest_raw_tables": ingest.ingest_raw_tables,
    "table_shape": profiling.table_shape,
    "null_profile": profiling.null_profile,
    "column_modes": profiling.column_modes,
    "category_levels": profiling.category_levels,
    "drop_sparse_columns": profiling.drop_sparse_columns,
    "clean_application_train": cleaning.clean_application_train,
    "clean_application_test": cleaning.clean_application_test,
    "clean_bureau": cleaning.clean_bureau,
    "clean_previous_application": cleaning.clean_previous_application,
    "latest_bureau_balance": histories.latest_bureau_balance,
    "latest_loan_state": histories.latest_loan_state,
    "bureau_rollup": rollups_jobs.bureau_rollup,
    "previous_application_rollup": rollups_jobs.previous_application_rollup,
    "label_histogram": sampling.label_histogram,
    "feature_matrix": matrix.feature_matrix,
    "train_and_score": training.train_and_score,
    "score_new_applicants": scoring.score_new_applicants,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one tabforge job and write its result.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("out", help="new folder for the result (Parquet)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tabforge-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.folder).write.parquet(args.out)


if __name__ == "__main__":
    main()

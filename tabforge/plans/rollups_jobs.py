"""The two rollup jobs as reports: one row per applicant and feature.

Both write their wide rollup table (keyed by ``sk_id_curr``) under the output
folder and can run on their own: ``python -m tabforge.plans.rollups_jobs bureau <folder>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tabforge.functions.columns import long_format
from tabforge.plans import rollups


def bureau_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean bureau-loan features per applicant, each loan with its latest monthly status."""
    r = rollups.bureau_rollup(spark, root)
    return long_format(r.table, [r.key], r.features)


def previous_application_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean earlier-application features per applicant with their latest history rows."""
    r = rollups.previous_application_rollup(spark, root)
    return long_format(r.table, [r.key], r.features)


def main(argv: list[str]) -> None:
    which, root = argv[0], argv[1]
    spark = SparkSession.builder.appName(f"tabforge-{which}-rollup").getOrCreate()
    job = {"bureau": rollups.bureau_rollup, "previous": rollups.previous_application_rollup}[which]
    print(job(spark, root).table.count())


if __name__ == "__main__":
    main(sys.argv[1:])

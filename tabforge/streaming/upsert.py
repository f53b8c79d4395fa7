"""An upsert table made of per-micro-batch Parquet folders, read as "latest version per key".

Each micro-batch writes its changed rows to ``<path>/batch=<id>/attempt=<random>``.
A batch that already has a committed attempt (a ``_SUCCESS`` marker) is
skipped, so a batch replayed after a failure is neither lost nor counted
twice, and nothing is ever overwritten or deleted.  Readers take, per key, the
row of the highest committed batch, or what a ``merge`` of all rows makes of them.

``snapshot`` writes the whole current table as ``<path>/snapshot=<id>/...``;
readers then start from the newest committed snapshot and only add the batches
after it, so the cost of a read stays bounded however long the stream runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"
Merge = Callable[[DataFrame], DataFrame]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _committed(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Committed attempt folder per id for ``<prefix>=<id>`` folders (first in name order)."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return {}
    out: dict[int, str] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(prefix + "="):
            continue
        ident = int(name.split("=", 1)[1])
        attempts = sorted(
            a.getPath().toString() for a in fs.listStatus(status.getPath())
            if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if attempts:
            out[ident] = attempts[0]
    return out


def committed_attempts(spark: SparkSession, path: str) -> dict[int, str]:
    return _committed(spark, path, "batch")


def write_batch(df: DataFrame, path: str, batch_id: int) -> bool:
    """Write one micro-batch's rows unless that batch is already committed; True when written."""
    spark = df.sparkSession
    if batch_id in committed_attempts(spark, path):
        return False
    df.write.parquet(f"{path}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")
    return True


def read_all(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every committed row since the newest snapshot, with its batch id in ``_batch``."""
    snapshots = _committed(spark, path, "snapshot")
    start = max(snapshots) if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.schema(schema).parquet(snapshots[start]).withColumn(BATCH_COLUMN, F.lit(start).cast("bigint")))
    for b, p in sorted(committed_attempts(spark, path).items()):
        if b > start:
            parts.append(spark.read.schema(schema).parquet(p).withColumn(BATCH_COLUMN, F.lit(b).cast("bigint")))
    if not parts:
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("bigint"))
    out = parts[0]
    for f in parts[1:]:
        out = out.unionByName(f)
    return out


def read_latest(spark: SparkSession, path: str, schema, keys: Sequence[str], merge: Merge | None = None) -> DataFrame:
    """The current table: per key, the row written by the highest batch, or ``merge`` of all rows."""
    rows = read_all(spark, path, schema)
    if merge:
        return merge(rows.drop(BATCH_COLUMN))
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COLUMN))
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", BATCH_COLUMN)


def snapshot(spark: SparkSession, path: str, schema, keys: Sequence[str], batch_id: int,
             merge: Merge | None = None) -> bool:
    """Write the current table as of ``batch_id`` as a snapshot (once per id); True when written."""
    if batch_id in _committed(spark, path, "snapshot"):
        return False
    current = read_latest(spark, path, schema, keys, merge)
    current.write.parquet(f"{path}/snapshot={batch_id:012d}/attempt={uuid.uuid4().hex}")
    return True

"""Where jobs keep intermediate and output tables.

Jobs never invent machine-local folders on a cluster.  They read the shared
folder named by ``spark.checkpoint.dir``; only a local-mode session without
that setting gets a fresh temporary folder (as in tests and notebooks).
Outputs go below ``spark.tabforge.output.dir`` when it is set, else below the
checkpoint folder.  Each call writes into a new run folder, so no job ever
overwrites or deletes a table it did not create in the same run.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tabforge.output.dir"
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when missing in local mode."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
                "checkpoints and written tables"
            )
        current = tempfile.mkdtemp(prefix="tabforge-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/tabforge-output"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used: ``<output root>/<name>/<time>-<random>``."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{output_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def keep_methods_small(spark: SparkSession) -> None:
    """Have Spark compile steps over hundreds of columns in pieces, unless the session sets its own limit.

    Java never compiles a method of more than 8000 bytes but interprets it for every row,
    while Spark by default generates methods of up to 65535.
    """
    if spark.conf.get(METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(METHOD_LIMIT_CONF, "8000")

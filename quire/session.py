"""Session helpers: a configured local session for tests and benchmarks, and
resolution of the shared folders a job may write to (checkpoints, warehouse).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library is expected to run with.  UTC keeps
# date extraction stable; AQE coalesces small shuffles and splits skewed joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  scratch: str | None = None, app: str = "quire") -> SparkSession:
    """A local session sized for ``cores`` threads.

    ``scratch`` names a folder for the warehouse and checkpoints; it is used
    only for settings that are not already set.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "16g")
    if scratch:
        builder = builder.config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        builder = builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder layer tables live under: ``spark.quire.warehouse.dir``
    when set, else a ``quire`` folder inside Spark's own warehouse folder."""
    root = spark.conf.get("spark.quire.warehouse.dir", None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return base.rstrip("/") + "/quire"


def layers_root(spark: SparkSession, label: str) -> str:
    """Where a job keeps its layer tables: in ``spark.quire.warehouse.dir``, from one run to the next,
    or in a fresh folder when that is unset."""
    return spark.conf.get("spark.quire.warehouse.dir", None) or new_run_root(spark, label)


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run's layer tables, under the warehouse root."""
    return f"{warehouse_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder.

    Uses the session's ``spark.checkpoint.dir`` when the cluster names one and
    only falls back to a folder under the warehouse root when it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` read from a checkpoint, which cuts their lineage.

    Spark deletes shuffle files once the driver's JVM has collected the plans that wrote them.  A job of many small
    steps gives it no reason to collect, so dead files would pile up on the executors' disks: ask for it here.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = rows.checkpoint()
    del rows
    kept.sparkSession.sparkContext._jvm.System.gc()
    return kept

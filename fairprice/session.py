"""Session settings and shared-storage helpers.

The jobs are written for a large cluster: adaptive execution re-plans joins and
partition counts at run time, skewed join partitions are split, and the
per-group top-k rewrite (``WindowGroupLimit``) is allowed for the sample sizes
used by training-set collection.  Intermediate tables that must survive an
executor loss are written under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; a cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Training-set collection keeps up to 2 * cap rows per stratum; let the
    # optimizer push that limit below the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "fairprice",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate or "
            "result tables need a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/fairprice/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back.

    Used to cut long lineage (iterative jobs) so that a lost executor only
    recomputes from the written table.
    """
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the session's shared folder for ``DataFrame.checkpoint``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/fairprice/rdd")

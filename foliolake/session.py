"""Session helpers: a configured SparkSession and the shared folders it names."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC dates, adaptive execution (runtime
# broadcast decisions, skew splitting, partition coalescing) and Arrow transfer
# for the one pandas stage.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "foliolake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on in an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Lineage cuts and streaming progress live here.  The setting is read from the
    session; it is an error to run a job that needs it when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the warehouse tables: under ``spark.sql.warehouse.dir``."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/foliolake"


def join_path(root: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def fresh_run_folder(root: str, prefix: str) -> str:
    """A new, unused sub-folder name for one run's private files."""
    return join_path(root, f"{prefix}-{os.urandom(6).hex()}")


def stage_table(df, label: str, root: str | None = None):
    """Write ``df`` as Parquet in a new folder under ``root`` (default: the
    session's checkpoint folder) and return it read back.

    This cuts the lineage like ``checkpoint()`` but stores columnar, compressed
    files, which are faster to write and to scan than serialized rows.
    """
    spark = df.sparkSession
    base = root or join_path(checkpoint_root(spark), "foliolake-stages")
    path = fresh_run_folder(base, label)
    df.write.parquet(path)
    return spark.read.parquet(path)

"""Session settings and shared output folders.

Jobs receive a ``SparkSession`` they do not own, so they only adjust the few
settings their results depend on and never stop the session.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for timestamp rendering, adaptive
# execution for runtime re-planning (broadcast of sides measured small, skew-join
# splitting, partition coalescing).
_JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to ``spark`` and return it."""
    for key, value in _JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Shared folder for outputs and lineage cuts, read from ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  When it
    is unset the job cannot choose a safe location itself, so it fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared root, e.g. ``shared_dir(spark, "jobs", "orders")``."""
    return "/".join([shared_root(spark), "lakeprep", *parts])


def new_run_id() -> str:
    """Sortable, unique name for one run's output folder."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(base_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Spark session settings and the shared work folder.

Stored outputs (clean tables, the KPI panel, models, exports) live under the
folder that ``spark.checkpoint.dir`` names, which on a cluster is shared
storage every executor can reach.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_WORK_DIR_KEY = "quarterlens.workDir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quarterlens") -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC, dynamic overwrite)."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Settings that change results: pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored outputs, from ``spark.checkpoint.dir``.

    When a local session lacks the setting, as in tests, a fresh folder is created
    and remembered in the session so later calls agree. On a cluster, where executors
    couldn't reach such a folder, the setting is required.
    """
    current = spark.conf.get(_WORK_DIR_KEY, None)
    if current:
        return current
    current = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not current:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="quarterlens-")
        spark.sparkContext.setCheckpointDir(os.path.join(current, "lineage"))
    spark.conf.set(_WORK_DIR_KEY, current)
    return current


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return os.path.join(work_dir(spark), *parts)

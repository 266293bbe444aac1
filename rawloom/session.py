"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "rawloom.work.dir"


def build_session(master: str | None = None, app_name: str = "rawloom", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the operators assume: UTC, ANSI, adaptive execution."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts must land on storage every executor sees. When the session names no
    folder, one is taken under the session's warehouse directory (the catalog's shared
    storage) rather than on a machine-local disk.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_rawloom_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs with no other home: ``rawloom.work.dir``, else under the checkpoint folder."""
    d = spark.conf.get(WORK_DIR_CONF, None)
    if d:
        return d.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/rawloom-work"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under :func:`work_dir` for one run's outputs."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"

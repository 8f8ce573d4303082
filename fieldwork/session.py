"""Session helpers: a tuned builder and the shared work folder for job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "fieldwork", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and the web UI off."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own, so that single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fieldwork jobs")
    root = tempfile.mkdtemp(prefix="fieldwork-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder under the shared checkpoint root for one job's written tables.

    ``run`` defaults to a fresh id so two runs never write over each other; pass a
    fixed value to make a rerun overwrite its own earlier output.
    """
    run = run or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "fieldwork", job, run)

"""Session settings the jobs rely on, and the shared work folder for writes."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Every timestamp in the exports is read as UTC when it carries no zone, and a
# deletion time's calendar date is its UTC date.
SESSION_TIME_ZONE = "UTC"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def build_session(master: str = "local[*]", app_name: str = "nightledger", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect; for scripts and tests.

    Further settings are keyword arguments with ``__`` standing for ``.``, for
    example ``spark__sql__shuffle__partitions="8"``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config(REPEATED_KEYS, "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Date and timestamp typing follows the session zone, so pin it to UTC.

    Repeated keys are valid JSON, of which the last counts, so they are allowed too.
    """
    spark.conf.set(REPEATED_KEYS, "true")
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at storage every executor can reach.
    Only in local mode, where the one machine is the whole cluster, is a fresh
    folder made when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
        root = tempfile.mkdtemp(prefix="nightledger-ckpt-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/nightledger/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path

"""SparkSession construction and the shared storage locations a job uses."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: ANSI casts (bad count text fails a report instead of
# silently turning into NULL), UTC timestamps, adaptive execution with skew-join splitting,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming state (de-duplication keys, per-fetch counts) in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

STORAGE_ROOT_CONF = "parklens.storage.root"


def build_session(app_name: str = "parklens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def storage_root(spark: SparkSession) -> str:
    """Root of the raw / processed / curated zones.

    Taken from ``parklens.storage.root`` when set; otherwise a ``parklens`` folder in the
    session's warehouse directory, which on a cluster is shared storage.
    """
    root = spark.conf.get(STORAGE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _join(warehouse, "parklens")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, read from ``spark.checkpoint.dir``.

    When the session names none, a folder under :func:`storage_root` is set, so that
    ``DataFrame.checkpoint`` and streaming checkpoints land on shared storage, never on a
    machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or _join(storage_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return (sc.getCheckpointDir() or target).rstrip("/")


def stream_checkpoint_root(spark: SparkSession) -> str:
    """Stable folder for streaming checkpoints: ``<spark.checkpoint.dir>/streams``.

    Unlike :func:`checkpoint_root`, which Spark suffixes with a per-application id, this path
    is the same in every application, so a restarted stream finds its progress again.
    """
    configured = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
                  or spark.conf.get("spark.checkpoint.dir", None))
    base = configured or _join(storage_root(spark), "_checkpoints")
    return _join(base, "streams")


def zone_path(spark: SparkSession, zone: str, *parts: str) -> str:
    """Path of a dataset folder inside a zone (``raw``, ``processed``, ``curated`` ...)."""
    return _join(storage_root(spark), zone, *parts)


def working_folder(spark: SparkSession) -> str:
    """A new folder below :func:`storage_root`, for a run whose stored tables are its own."""
    return zone_path(spark, "runs", uuid.uuid4().hex)


def local_master() -> str:
    """Master URL for local runs: ``local[$PARKLENS_CPUS]`` or ``local[*]``."""
    cpus = os.environ.get("PARKLENS_CPUS")
    return f"local[{cpus}]" if cpus else "local[*]"

"""Session settings every job relies on, and the shared output folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.ledgerlens.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on.

    All times are UTC: hour and day buckets, epoch conversions and the
    as-of parameters are defined in UTC, so the session zone must be UTC
    whatever the caller's default is.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Partition overwrite only replaces the event-date partitions a merge touched.
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers (Pandas UDF steps).

    Zips the package once per SparkContext and adds it with addPyFile, which
    distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIP_LOCK:
        if app in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(pkg_dir)
        out = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-pkg-"), "ledgerlens.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in folder:
                    continue
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(out)
        _SHIPPED.add(app)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Only a local session without one gets a fresh
    temporary folder; on a cluster a machine-local folder would not survive
    the loss of an executor, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    sc.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    `spark.ledgerlens.output.dir` if set, else a folder beside the
    checkpoint directory, so outputs always land on shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark)
    if "://" in base:
        return base + "/ledgerlens-tables"
    return os.path.join(base, "ledgerlens-tables")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the output root."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"

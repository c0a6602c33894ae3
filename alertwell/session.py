"""Where jobs keep their state: tables, staging, checkpoints and samples.

All durable state lives under the checkpoint folder that the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), so that a job
that loses executors, or is restarted, finds its state again. A local session
without that setting gets a private folder; a cluster session without it is
refused, since a machine-local folder would not survive a lost node.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set locally if unset)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="alertwell-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job under the state root."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label)
    path = f"{state_root(spark)}/alertwell/{safe}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def new_namespace(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh catalog namespace whose managed tables live in a new workspace."""
    path = new_workspace(spark, label)
    name = re.sub(r"[^a-z0-9_]", "_", f"{label}_{uuid.uuid4().hex[:10]}".lower())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.`{name}` LOCATION '{path}/warehouse'")
    return name, path


def configure(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on; all are plain SQL settings."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Packets can reach tens of kilobytes; keep Arrow batches to the decoder small.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in the session's Python workers, once per application.

    Python functions that run on executors (the decode jobs) are pickled by
    reference to this package, so each worker must be able to import it. A
    zip of the package is built in a folder of the driver's own and added with
    ``addPyFile``; Spark copies it to every executor, including executors that
    join later.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="alertwell-pyfiles-"), "alertwell.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def prepare_workers(spark: SparkSession) -> None:
    """Lets Python workers import this package, and keeps their batches of packets or long texts small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

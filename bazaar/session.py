"""Session settings the operators rely on.

The operators read timestamps as UTC instants and format them in UTC, so the
session time zone must be UTC.  Jobs that cut lineage write checkpoints under
the folder the cluster names in ``spark.checkpoint.dir``.  Only a local session,
which has no other machine to share files with, may leave that setting out.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all shop timestamps are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from the SparkContext when one is set there, else from the
    ``spark.checkpoint.dir`` setting (which is then installed on the context).
    With neither, a local session gets a temporary folder and a cluster an error:
    checkpoints must go to storage every executor can reach, which only the
    deployment knows.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="bazaar-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example an HDFS or object-store folder)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint folder for an intermediate table."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/bazaar-{label}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``bazaar`` importable in Python workers (for the pandas-based steps).

    On a cluster, pass the package with ``--py-files``; this helper zips the
    installed package once per SparkContext and adds it with ``addPyFile``
    for sessions started without it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_bazaar_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="bazaar-pyfiles-")
    archive = os.path.join(folder, "bazaar.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._bazaar_shipped = True


def prepare(spark: SparkSession) -> None:
    """Get a session ready for the library: time zone, and the package in Python workers."""
    ensure_utc(spark)
    ship_package(spark)

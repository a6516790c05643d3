"""Spark session defaults and the shared working folder used by jobs that write files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants are interpreted in UTC, adaptive query execution
# re-plans joins and coalesces/splits skewed shuffle partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "tessera", conf: dict | None = None) -> SparkSession:
    """Return a session with the library defaults applied (UTC time zone, AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _checkpoint_base(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        sc.setCheckpointDir(base)
        return sc.getCheckpointDir() or base
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate or output files need a folder "
            "shared by all executors (for example on HDFS or an object store)"
        )
    # Local mode only: one machine, so a private temporary folder is shared by construction.
    base = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the cluster's shared checkpoint folder.

    Every call returns a new, not yet existing path, so reruns never collide or overwrite.
    """
    base = _checkpoint_base(spark)
    return os.path.join(base, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(source_dir: str, name: str) -> str:
    """Path of a Parquet table inside a folder of tables."""
    return os.path.join(source_dir, f"{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Jobs that run Python inside tasks (stateful stream processors, Python data sources) pickle their
    functions by reference to this package, so executors must be able to import it. The package is
    zipped on the driver and distributed with ``addPyFile``, which works the same in local mode and on
    a cluster.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tessera-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "tessera"), "zip", os.path.dirname(pkg_dir), "tessera")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)

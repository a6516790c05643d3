"""Append-only "current version" pointers for folders of immutable versions.

A writer publishes a version by adding a new pointer file named by time and a random id; readers take
the greatest name. Nothing is ever deleted or renamed over, so a reader sees either the old or the new
version, and a writer that dies before publishing leaves the old version current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def publish(spark: SparkSession, folder: str, version: str) -> None:
    """Make ``version`` the current version of ``folder``."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    fs, p = _fs(spark, f"{folder.rstrip('/')}/_current/{name}")
    out = fs.create(p, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()


def current(spark: SparkSession, folder: str) -> str | None:
    """The current version of ``folder`` (None before the first publish)."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/_current")
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p) if not st.getPath().getName().startswith("."))
    if not names:
        return None
    _, latest = _fs(spark, f"{folder.rstrip('/')}/_current/{names[-1]}")
    stream = fs.open(latest)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine().strip()
    finally:
        stream.close()

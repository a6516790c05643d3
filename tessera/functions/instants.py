"""Conversions between epoch numbers and Spark timestamps that never fail a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EPOCH_MS = 9_223_372_036_854_775  # largest |milliseconds| whose microseconds fit in 64 bits


def millis_to_timestamp(ms) -> Column:
    """Epoch milliseconds as a timestamp; values outside Spark's timestamp range give null instead of
    failing the job."""
    m = F.col(ms) if isinstance(ms, str) else ms
    return F.when(F.abs(m) <= F.lit(MAX_EPOCH_MS), F.timestamp_millis(m))

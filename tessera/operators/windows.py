"""Event-time window assignment for batch and streaming DataFrames.

Windows are half-open ``[start, end)`` intervals carried as ``window_start``/``window_end`` columns,
computed with microsecond arithmetic so that periods longer than the size, offsets and instants
before the epoch behave exactly. Assignment is a per-row projection; grouping by the window then runs
as an ordinary partial/final aggregation keyed by the window.

Sessions are computed with :func:`sessions`, which is skew-safe: a key holding a large share of the rows
is first sessionized inside fixed time buckets in parallel, and only the per-bucket session summaries
(far fewer rows) are stitched together per key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = {"us": 1, "ms": 1_000, "s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_us(value: int, unit: str) -> int:
    return int(value) * MICROS[unit]


def fixed_window_start(ts, size_us: int, offset_us: int = 0) -> Column:
    """Start of the fixed window of ``size_us`` (shifted by ``offset_us``) containing ``ts``.

    Floors for instants before the epoch, so every instant has exactly one window.
    """
    if not 0 <= offset_us < size_us:
        raise ValueError("offset must satisfy 0 <= offset < size")
    us = F.unix_micros(_col(ts))
    start = us - F.pmod(us - F.lit(offset_us), F.lit(size_us))
    return F.timestamp_micros(start)


def fixed_windows(df: DataFrame, ts: str, size_us: int, offset_us: int = 0) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the fixed window containing ``ts``."""
    start = fixed_window_start(ts, size_us, offset_us)
    return df.withColumn("window_start", start).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_us))
    )


def sliding_windows(df: DataFrame, ts: str, size_us: int, period_us: int, offset_us: int = 0) -> DataFrame:
    """One row per sliding window containing ``ts``: windows of ``size_us`` starting every ``period_us``.

    A period longer than the size is allowed: rows falling in the gap between windows get no window.
    """
    if not 0 <= offset_us < period_us:
        raise ValueError("offset must satisfy 0 <= offset < period")
    us = F.unix_micros(_col(ts))
    last_start = us - F.pmod(us - F.lit(offset_us), F.lit(period_us))
    n = -(-size_us // period_us)  # windows that can contain one instant
    period = F.lit(period_us).cast("bigint")
    starts = F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")), lambda k: last_start - k * period)
    size = F.lit(size_us).cast("bigint")
    out = df.withColumn("_ws", F.explode(starts)).where(us < F.col("_ws") + size)
    return (
        out.withColumn("window_start", F.timestamp_micros("_ws"))
        .withColumn("window_end", F.timestamp_micros(F.col("_ws") + size))
        .drop("_ws")
    )


def calendar_days(df: DataFrame, ts: str, tz: str = "UTC", days: int = 1) -> DataFrame:
    """Calendar-day windows (of ``days`` days) in time zone ``tz``: local midnight to local midnight.

    Around clock changes a day lasts 23 or 25 hours. Adds ``day`` (local date), ``window_start`` and
    ``window_end`` (instants).
    """
    local_day = F.to_date(F.from_utc_timestamp(_col(ts), tz))
    if days > 1:
        n = F.floor(F.datediff(local_day, F.lit("1970-01-01").cast("date")) / days)
        local_day = F.date_add(F.lit("1970-01-01").cast("date"), (n * days).cast("int"))
    return df.withColumn("day", local_day).withColumns(
        {
            "window_start": F.to_utc_timestamp(F.col("day").cast("timestamp"), tz),
            "window_end": F.to_utc_timestamp(F.date_add("day", days).cast("timestamp"), tz),
        }
    )


def calendar_window_bounds(day_col: str, tz: str, days: int = 1) -> dict[str, Column]:
    """Instants bounding the local calendar window that starts on date ``day_col``."""
    return {
        "window_start": F.to_utc_timestamp(F.col(day_col).cast("timestamp"), tz),
        "window_end": F.to_utc_timestamp(F.date_add(day_col, days).cast("timestamp"), tz),
    }


def calendar_weeks_start(date_col, start_dow: int = 1) -> Column:
    """First date of the calendar week (starting on ISO day ``start_dow``, 1 = Monday) containing a date."""
    d = _col(date_col)
    # dayofweek: 1 = Sunday .. 7 = Saturday  ->  ISO: 1 = Monday .. 7 = Sunday
    iso = F.pmod(F.dayofweek(d) + 5, 7) + 1
    back = F.pmod(iso - F.lit(start_dow), 7)
    return F.date_sub(d, back.cast("int"))


def calendar_months_start(date_col, months: int = 1, start_month: int = 1, start_day: int = 1, anchor_year: int = 1970) -> Column:
    """First date of the ``months``-month calendar window containing a date.

    Windows begin on ``start_day`` of ``start_month`` and repeat every ``months`` months; a date before
    the start day of its month belongs to the previous month's window.
    """
    d = _col(date_col)
    month_index = (F.year(d) - anchor_year) * 12 + (F.month(d) - start_month) - F.when(F.dayofmonth(d) < start_day, 1).otherwise(0)
    k = F.floor(month_index / months) * months
    return F.make_date(
        (F.lit(anchor_year) + F.floor((k + start_month - 1) / 12)).cast("int"),
        (F.pmod(k + start_month - 1, 12) + 1).cast("int"),
        F.lit(start_day),
    )


def calendar_years_start(date_col, years: int = 1, start_month: int = 1, start_day: int = 1) -> Column:
    """First date of the ``years``-year window beginning on ``start_month``/``start_day``."""
    return calendar_months_start(date_col, months=12 * years, start_month=start_month, start_day=start_day)


def sessions(
    df: DataFrame,
    keys: list[str],
    ts: str,
    gap_us: int,
    measures: dict[str, tuple[str, str]] | None = None,
    bucket_us: int = 3_600_000_000,
) -> DataFrame:
    """Per-key sessions: rows chained while consecutive times differ by less than ``gap_us``.

    A difference of exactly ``gap_us`` starts a new session (windows ``[t, t + gap)`` that only touch
    stay apart). Returns one row per session with ``keys``, ``session_start`` (first time),
    ``session_last`` (last time), ``session_end`` (last + gap), ``n`` (rows) and each measure
    ``name -> (kind, column)`` with kind in ``sum``, ``min``, ``max``.

    Skew: rows are first sessionized per ``(keys, time bucket)`` in parallel, so a hot key is spread
    over many tasks. The per-bucket session summaries are then stitched per key: a summary starts a new
    session unless it begins less than ``gap_us`` after the previous summary's last time.
    """
    measures = measures or {}
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    us = F.unix_micros(F.col(ts))
    base = df.withColumn("_t", us).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)))
    w1 = Window.partitionBy(*keys, "_b").orderBy("_t")
    prev = F.lag("_t").over(w1)
    base = base.withColumn("_brk", F.when(prev.isNull() | (F.col("_t") - prev >= gap_us), 1).otherwise(0))
    base = base.withColumn("_sid", F.sum("_brk").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    part = base.groupBy(*keys, "_b", "_sid").agg(
        F.min("_t").alias("_s"),
        F.max("_t").alias("_l"),
        F.count(F.lit(1)).alias("n"),
        *[merge[kind](F.col(c)).alias(name) for name, (kind, c) in measures.items()],
    )
    w2 = Window.partitionBy(*keys).orderBy("_s", "_b", "_sid")
    prev_last = F.max("_l").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    part = part.withColumn("_brk", F.when(prev_last.isNull() | (F.col("_s") - prev_last >= gap_us), 1).otherwise(0))
    part = part.withColumn("_sid2", F.sum("_brk").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    out = part.groupBy(*keys, "_sid2").agg(
        F.min("_s").alias("_s"),
        F.max("_l").alias("_l"),
        F.sum("n").alias("n"),
        *[(F.sum if kind == "sum" else merge[kind])(F.col(name)).alias(name) for name, (kind, _) in measures.items()],
    )
    return out.select(
        *keys,
        F.timestamp_micros("_s").alias("session_start"),
        F.timestamp_micros("_l").alias("session_last"),
        F.timestamp_micros(F.col("_l") + F.lit(gap_us)).alias("session_end"),
        "n",
        *measures.keys(),
    )


def merge_intervals(
    df: DataFrame,
    keys: list[str],
    start: str,
    end: str,
    bucket_us: int = 3_600_000_000,
) -> DataFrame:
    """Merge overlapping half-open intervals per key; intervals that only touch stay apart.

    Returns ``keys``, ``interval_start``, ``interval_end`` and ``n`` (input rows merged). Runs in two
    levels like :func:`sessions`: first inside ``(key, bucket of start)`` groups, then the per-bucket
    merged intervals (far fewer) are merged per key, so one key with many rows does not land in one task.
    """
    s_us, e_us = F.unix_micros(F.col(start)), F.unix_micros(F.col(end))
    base = df.select(*keys, s_us.alias("_s"), e_us.alias("_e")).withColumn("_b", F.floor(F.col("_s") / F.lit(bucket_us)))

    def level(frame: DataFrame, part_keys: list[str], order: list[str], count_col) -> DataFrame:
        w = Window.partitionBy(*part_keys).orderBy(*order)
        reach = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
        frame = frame.withColumn("_brk", F.when(reach.isNull() | (F.col("_s") >= reach), 1).otherwise(0))
        frame = frame.withColumn("_g", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        return frame.groupBy(*part_keys, "_g").agg(
            F.min("_s").alias("_s"), F.max("_e").alias("_e"), count_col.alias("n")
        )

    first = level(base, [*keys, "_b"], ["_s", "_e"], F.count(F.lit(1)))
    second = level(first.drop("_g"), keys, ["_s", "_e"], F.sum("n"))
    return second.select(
        *keys,
        F.timestamp_micros("_s").alias("interval_start"),
        F.timestamp_micros("_e").alias("interval_end"),
        "n",
    )


def sliding_aggregate(
    df: DataFrame,
    keys: list[str],
    ts: str,
    size_us: int,
    period_us: int,
    partial: dict[str, Column],
    final: dict[str, Column],
) -> DataFrame:
    """Aggregate per key over sliding windows by first aggregating per pane.

    A window of ``size_us`` every ``period_us`` is the union of consecutive panes of
    ``gcd(size, period)``. Rows are aggregated once per (key, pane) with ``partial``; only the pane
    rows are expanded into the windows that contain them and merged with ``final`` (which must combine
    partial results: a sum of sums, a max of maxima ...). Rows are never copied ``size / period`` times.
    Returns ``keys, window_start, window_end`` and the ``final`` columns.
    """
    pane_us = math.gcd(size_us, period_us)
    panes = fixed_windows(df, ts, pane_us).groupBy(*keys, "window_start").agg(*[c.alias(n) for n, c in partial.items()])
    panes = panes.withColumnRenamed("window_start", "_pane")
    expanded = sliding_windows(panes, "_pane", size_us, period_us)
    return expanded.groupBy(*keys, "window_start", "window_end").agg(*[c.alias(n) for n, c in final.items()])


def write_partitioned_by(df: DataFrame, path: str, column: str, secondary: list[str], fmt: str = "parquet") -> None:
    """Write one folder per value of ``column`` with few files per folder.

    Rows are range-partitioned on ``(column, *secondary)``: each task covers a contiguous run of
    values, so a folder gets about one file, while a heavy value is still split over several tasks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, F.col(column), *[F.col(c) for c in secondary])
        .write.mode("errorifexists")
        .partitionBy(column)
        .format(fmt)
        .save(path)
    )


def with_timestamps(df: DataFrame, ts: Column, out: str = "ts") -> DataFrame:
    """Attach an event time computed from each row; a null time is an error, not a silent drop."""
    return df.withColumn(out, F.when(ts.isNotNull(), ts).otherwise(F.raise_error(F.lit("event time is null"))))


def custom_windows(df: DataFrame, intervals: Column) -> DataFrame:
    """Assign rows to caller-computed windows: ``intervals`` is an array of ``struct<start, end>``
    (timestamps); each row is repeated once per interval."""
    return df.withColumn("_w", F.explode(intervals)).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}
    ).drop("_w")


def result_timestamp(combiner: str, ts: str = "ts", window_end: str = "window_end") -> Column:
    """Timestamp of a grouped result: ``earliest`` or ``latest`` input time (aggregates), or
    ``end_of_window`` (the last instant inside the window, a column of the grouping keys)."""
    kind = combiner.lower()
    if kind == "earliest":
        return F.min(ts)
    if kind == "latest":
        return F.max(ts)
    if kind == "end_of_window":
        return F.timestamp_micros(F.unix_micros(F.col(window_end)) - 1)
    raise ValueError(f"unknown timestamp combiner {combiner!r}")

"""Batch jobs over raw traffic sensor CSV lines (``sensor_readings``) and monitored routes.

Lines are split with Java ``split`` semantics (trailing empty fields removed) by
:func:`tessera.functions.regex.java_split`; times are parsed with ``try_to_timestamp`` so unreadable
lines become nulls that are skipped or quarantined, never job failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.regex import java_split
from tessera.operators import joins
from tessera.operators import windows as win
from tessera.session import table_path, work_dir
from tessera.sources.tables import write_table

TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"  # reading time, UTC
MINUTE_US = 60_000_000
LANES = 8


def read_sensor_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "sensor_readings"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``f`` (the split fields) and ``reading_ts`` (field 0 parsed, null when unreadable)."""
    f = java_split("line", ",")
    return lines.withColumn("f", f).withColumn("reading_ts", F.try_to_timestamp(F.get("f", 0), F.lit(TIME_FORMAT)))


def _field(i: int) -> Column:
    return F.get(F.col("f"), i)


def split_sensor_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per comma-separated field of every line (headers included), trailing empties removed."""
    lines = read_sensor_lines(spark, source_dir)
    return lines.select("file_name", "line_no", F.posexplode(java_split("line", ",")).alias("pos", "field"))


def sensor_rows_and_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed station rows, and the lines that cannot be read (with the reason)."""
    parsed = with_fields(lines)
    reason = (
        F.when(F.col("line_no") == 1, "header line")
        .when(F.col("reading_ts").isNull(), "unreadable time")
        .when(F.size("f") < 10, "fewer than 10 fields")
    )
    parsed = parsed.withColumn("reason", reason)
    good = parsed.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        "reading_ts",
        _field(1).alias("station_id"),
        _field(2).alias("freeway"),
        _field(3).alias("direction"),
        _field(4).alias("lane_type"),
        _field(7).try_cast("int").alias("total_flow"),
        _field(9).try_cast("double").alias("avg_speed"),
    )
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad


def sensor_file_rows(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed station rows of the sensor files; headers and unreadable lines go to a quarantine folder."""
    good, bad = sensor_rows_and_rejects(read_sensor_lines(spark, source_dir))
    quarantine = quarantine or work_dir(spark, "sensor_rejects")
    bad.write.mode("errorifexists").parquet(quarantine)
    return good


def lane_readings(lines: DataFrame, min_fields: int = 48) -> DataFrame:
    """One row per lane reading, lanes 1..8 up to (not including) the first lane that fails to parse.

    The 24 lane fields are parsed once into plain columns; the number of leading readable lanes is a
    CASE over their null flags, and only that prefix of the lane array is exploded.
    """
    parsed = with_fields(lines).where(F.col("reading_ts").isNotNull() & (F.size("f") >= min_fields))
    lane_cols = []
    for i in range(1, LANES + 1):
        lane_cols += [
            _field(6 + 5 * i).try_cast("int").alias(f"flow{i}"),
            _field(7 + 5 * i).try_cast("double").alias(f"occ{i}"),
            _field(8 + 5 * i).try_cast("double").alias(f"speed{i}"),
        ]
    typed = parsed.select(
        _field(1).alias("station_id"),
        _field(2).alias("freeway"),
        _field(3).alias("direction"),
        _field(7).try_cast("int").alias("total_flow"),
        _field(0).alias("recorded_timestamp"),
        "reading_ts",
        *lane_cols,
    )
    readable = F.lit(LANES)
    for i in range(LANES, 0, -1):
        ok = F.col(f"flow{i}").isNotNull() & F.col(f"occ{i}").isNotNull() & F.col(f"speed{i}").isNotNull()
        readable = F.when(~ok, F.lit(i - 1)).otherwise(readable)
    lanes = F.array(
        *[
            F.struct(
                F.lit(f"lane{i}").alias("lane"),
                F.col(f"flow{i}").alias("lane_flow"),
                F.col(f"occ{i}").alias("lane_avg_occupancy"),
                F.col(f"speed{i}").alias("lane_avg_speed"),
            )
            for i in range(1, LANES + 1)
        ]
    )
    return typed.select(
        "station_id",
        "freeway",
        "direction",
        "total_flow",
        "recorded_timestamp",
        "reading_ts",
        F.inline(F.slice(lanes, 1, readable)),
    )


def max_lane_flow(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Busiest lane per station in sliding 60-minute windows every 5 minutes; written to a table.

    The winner is a keyed ``max`` over a struct led by the flow (ties go to the greater remaining
    fields), a partial/final aggregation.
    """
    lanes = lane_readings(read_sensor_lines(spark, source_dir))
    fields = ["lane_flow", "lane", "freeway", "direction", "lane_avg_occupancy", "lane_avg_speed", "total_flow", "recorded_timestamp"]
    best = win.sliding_aggregate(
        lanes,
        ["station_id"],
        "reading_ts",
        60 * MINUTE_US,
        5 * MINUTE_US,
        partial={"m": F.max(F.struct(*fields))},
        final={"m": F.max("m")},
    )
    out = best.select(
        "station_id",
        "window_start",
        "window_end",
        "m.lane",
        "m.freeway",
        "m.direction",
        "m.lane_flow",
        "m.lane_avg_occupancy",
        "m.lane_avg_speed",
        "m.total_flow",
        "m.recorded_timestamp",
    )
    output = output or work_dir(spark, "max_lane_flow")
    write_table(out, output)
    return spark.read.parquet(output)


def traffic_routes(spark: SparkSession, source_dir: str, max_route_rows: int = 100_000) -> DataFrame:
    """Mean speed and a slowdown flag per monitored route in sliding 3-minute windows every minute.

    Per route, window and station, each speed is compared with the station's previous speed in the
    window (event-time order, then speed for equal times): a rise is a speedup, anything else a
    slowdown. The route list is broadcast after a row-count check.
    """
    routes = joins.broadcast_if_small(spark.read.parquet(table_path(source_dir, "route_stations")), max_route_rows)
    parsed = with_fields(read_sensor_lines(spark, source_dir)).where(F.col("reading_ts").isNotNull())
    readings = parsed.select(
        _field(1).alias("station_id"), "reading_ts", _field(9).try_cast("double").alias("speed"), _field(4).alias("lane_type")
    ).where((F.col("lane_type") == "ML") & F.col("speed").isNotNull())
    readings = readings.join(routes, "station_id")
    windowed = win.sliding_windows(readings, "reading_ts", 3 * MINUTE_US, MINUTE_US)
    w = Window.partitionBy("route", "window_start", "station_id").orderBy("reading_ts", "speed")
    prev = F.lag("speed").over(w)
    marked = windowed.withColumn("up", F.when(prev.isNotNull() & (prev < F.col("speed")), 1).otherwise(0)).withColumn(
        "down", F.when(prev.isNotNull() & (prev >= F.col("speed")), 1).otherwise(0)
    )
    per_route = marked.groupBy("route", "window_start", "window_end").agg(
        F.avg("speed").alias("avg_speed"), F.sum("up").alias("speedups"), F.sum("down").alias("slowdowns")
    )
    return per_route.select(
        "route", "window_start", "window_end", "avg_speed", (F.col("slowdowns") >= 2 * F.col("speedups")).alias("slowdown_event")
    )

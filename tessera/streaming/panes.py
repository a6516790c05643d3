"""Windowed aggregation with labelled early, on-time and late results (panes).

Each micro-batch is summed per key and window and merged into a table with one row per key and window, so no
busy key is a single task. Time moves on with the newest row seen. What a window fires in a batch:

* before its end, an EARLY pane, if rows came and the early conditions hold;
* once time has passed its end, the ON_TIME pane;
* afterwards LATE panes for rows that still come, until the allowed lateness is over.

Panes accumulate (each carries the running total) or discard (each carries only its new rows).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.operators import windows as win
from tessera.plans.game import parse_plays
from tessera.session import ship_package, work_dir
from tessera.streaming import runtime as rt

MINUTE_US = 60_000_000
#: What is kept per key and window: sums of all rows and of those not fired yet, dropped rows, panes fired so
#: far, the index of the on-time pane, when early and late panes last fired, and whether the window is closed.
KEPT = {
    "total": "bigint", "rows": "bigint", "new_total": "bigint", "new_rows": "bigint", "dropped": "bigint", "panes": "int",
    "on_time_pane": "int", "last_early": "timestamp", "last_late": "timestamp", "closed": "boolean", "seen": "timestamp",
}


def early_due(every_minutes: int | None, count: int | None, combine: str) -> Column:
    """Whether an early pane is due: enough time since the last one, enough new rows, or ``all`` of both."""
    conditions = []
    if every_minutes is not None:
        conditions.append(_minutes_passed("last_early", every_minutes))
    if count is not None:
        conditions.append(F.col("new_rows") >= count)
    return reduce(lambda a, b: a & b if combine == "all" else a | b, conditions) if conditions else F.lit(False)


def _minutes_passed(since: str, minutes: int) -> Column:
    passed = F.unix_micros(F.current_timestamp()) - F.unix_micros(since) >= minutes * MINUTE_US
    return F.col(since).isNull() | passed


def run_windowed_panes(
    df: DataFrame,
    output: str,
    keys: list[str],
    ts: str,
    value: str,
    size_minutes: int,
    lateness_minutes: int = 0,
    early_every_minutes: int | None = None,
    late_every_minutes: int | None = 0,
    accumulate: bool = False,
    arrival: str | None = None,
    early_count: int | None = None,
    early_combine: str = "any",
    close_after_rows: int | None = None,
    trigger: dict = rt.REPLAY,
) -> DataFrame:
    """Run a stream that sums ``value`` per key and fixed window, and return all panes fired so far.

    With ``arrival`` (a publish or ingestion time), time follows it, and only rows that arrive later than their
    window's end plus the lateness are dropped, in whatever order files come. Without it, time follows ``ts``,
    and rows are dropped if the lateness was over before their batch. ``<output>/windows`` counts dropped rows.
    ``early_every_minutes=None`` and ``late_every_minutes=None`` turn early and late panes off. ``early_count``
    fires an early pane once that many rows are new; with both conditions ``early_combine`` says whether
    ``"any"`` or ``"all"`` must hold. ``close_after_rows`` ends a window with a last pane once it has that many rows.

    Every window keeps its one row, as rows may still come for it. A finished replay has no later input, so
    what is pending then is returned as fired; a restart with more input goes on from before that.
    """
    lateness = lateness_minutes * MINUTE_US
    by = [*keys, "window_start", "window_end"]
    clock = arrival or ts
    kept_schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys),
                             "window_start timestamp", "window_end timestamp", *(f"{c} {t}" for c, t in KEPT.items()),
                             "timing string", "is_last boolean"])

    def fire(windows: DataFrame, ended: Column, expired: Column) -> DataFrame:
        before = F.col("on_time_pane").isNull()
        full = F.col("rows") >= close_after_rows if close_after_rows else F.lit(False)
        late = F.lit(False) if late_every_minutes is None else expired | _minutes_passed("last_late", late_every_minutes)
        timing = (
            F.when(F.col("closed") | (F.col("rows") == 0), None)
            .when(full, F.when(~before, "LATE").when(ended, "ON_TIME").otherwise("EARLY"))
            .when(before & ended, "ON_TIME")
            .when(before & (F.col("new_rows") > 0) & early_due(early_every_minutes, early_count, early_combine), "EARLY")
            .when(~before & (F.col("new_rows") > 0) & late, "LATE")
        )
        return windows.withColumn("timing", timing).withColumn("is_last", full | expired)

    def past(time: object, more: int = 0) -> Column:
        return F.coalesce(F.unix_micros(F.lit(time).cast("timestamp")) >= F.unix_micros("window_end") + more, F.lit(False))

    def after_firing(windows: DataFrame) -> DataFrame:
        """What a window keeps once the pane named by ``timing`` is out."""
        fired, now = F.col("timing").isNotNull(), F.current_timestamp()
        return windows.select(
            *by, "total", "rows", "dropped", "seen",
            *(F.when(fired, 0).otherwise(F.col(c)).cast("bigint").alias(c) for c in ("new_total", "new_rows")),
            (F.col("panes") + fired.cast("int")).alias("panes"),
            F.when(F.col("timing") == "ON_TIME", F.col("panes")).otherwise(F.col("on_time_pane")).alias("on_time_pane"),
            F.when(F.col("timing") == "EARLY", now).otherwise(F.col("last_early")).alias("last_early"),
            F.when(F.col("timing") == "LATE", now).otherwise(F.col("last_late")).alias("last_late"),
            (F.col("closed") | (fired & (F.col("rows") >= close_after_rows)) if close_after_rows else F.col("closed")).alias("closed"),
        )

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = f"{output}/windows"
        old = spark.createDataFrame([], kept_schema)
        if batch_id:  # the state before this batch, also when the batch is repeated after a stop
            old = spark.read.schema(kept_schema).parquet(f"{table}/batch={batch_id - 1}")
        time = old.agg(F.max("seen")).first()[0]
        late = F.unix_micros(clock) > F.unix_micros("window_end") + lateness if arrival else past(time, lateness)
        number = F.col(value).cast("bigint")
        sums = win.fixed_windows(batch, ts, size_minutes * MINUTE_US).groupBy(*by).agg(
            F.coalesce(F.sum(F.when(~late, number)), F.lit(0)).alias("add_total"),
            F.count_if(~late).alias("add_rows"),
            F.count_if(late).alias("add_dropped"),
            F.max(clock).alias("seen"),
        )
        both = after_firing(old).unionByName(sums, allowMissingColumns=True).groupBy(*by).agg(
            *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in
              ("total", "rows", "new_total", "new_rows", "dropped", "add_total", "add_rows", "add_dropped")),
            F.coalesce(F.max("panes"), F.lit(0)).alias("panes"),
            F.coalesce(F.max("closed"), F.lit(False)).alias("closed"),
            *(F.max(c).alias(c) for c in ("on_time_pane", "last_early", "last_late", "seen")),
        ).persist()
        time = both.agg(F.max("seen")).first()[0]
        taken = {c: F.when(F.col("closed"), 0).otherwise(F.col(f"add_{c}")) for c in ("total", "rows")}
        merged = both.select(
            *by, "panes", "closed", "on_time_pane", "last_early", "last_late", "seen",
            *((F.col(p + c) + taken[c]).alias(p + c) for c in ("total", "rows") for p in ("", "new_")),
            (F.col("dropped") + F.col("add_dropped") + F.col("add_rows") - taken["rows"]).alias("dropped"),
        )
        rt.append_batch(fire(merged, past(time), past(time, lateness)), table, batch_id)
        both.unpersist()

    rt.run(df.writeStream.foreachBatch(add), trigger, f"{output}/_checkpoint")
    spark = df.sparkSession
    history = spark.read.schema(kept_schema + ", batch bigint").parquet(f"{output}/windows")
    fired = history.where("timing is not null")
    if trigger.get("availableNow") or trigger.get("once"):
        last = history.where(F.col("batch") == history.agg(F.max("batch")).first()[0])
        fired = fired.drop("batch").unionByName(fire(after_firing(last), F.lit(True), F.lit(True)).where("timing is not null"))
    prefix = "" if accumulate else "new_"
    return fired.select(
        *by, F.col(prefix + "total").alias("total"), F.col(prefix + "rows").alias("rows"), "timing", F.col("panes").alias("pane_index"),
        F.when(F.col("timing") == "EARLY", -1).otherwise(F.col("panes") - F.coalesce("on_time_pane", "panes")).alias("on_time_index"),
        (F.col("panes") == 0).alias("is_first"), "is_last",
    )


def leaderboard_panes(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    max_files_per_trigger: int | None = None,
    lateness_minutes: int = 120,
) -> DataFrame:
    """Hourly team score panes of the streaming leaderboard: early every 5 and late every 10 minutes,
    accumulating, with lateness judged by publish time."""
    log = rt.read_table_stream(spark, source_dir, "game_messages", max_files_per_trigger)
    panes = run_windowed_panes(
        parse_plays(log), output or work_dir(spark, "leaderboard"), ["team"], "event_ts", "score", 60, lateness_minutes,
        early_every_minutes=5, late_every_minutes=10, accumulate=True, arrival="publish_ts", trigger=trigger,
    )
    return panes.withColumnRenamed("total", "total_score").withColumnRenamed("rows", "plays")


def final_panes(panes: DataFrame) -> DataFrame:
    """The last pane per team and window (for accumulating panes, the final total)."""
    last = panes.groupBy("team", "window_start", "window_end").agg(F.max(F.struct("pane_index", "total_score")).alias("m"))
    return last.select("team", "window_start", "window_end", F.col("m.total_score").alias("total_score"))


def leaderboard_team_scores(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    lateness_minutes: int = 120,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly team totals of the streaming leaderboard, kept current by every micro-batch.

    Each batch is summed per team and hour and added to the table ``<output>/totals``, so a busy team is no
    single task and rows may come in any order. Only plays published more than ``lateness_minutes`` after
    their hour's end are left out; the table counts them in ``dropped``. A batch that is replayed after a stop
    replaces its own sums. How often totals are refreshed is the trigger's interval.
    """
    output = output or work_dir(spark, "team_totals")

    def add(batch: DataFrame, batch_id: int) -> None:
        plays = win.fixed_windows(parse_plays(batch), "event_ts", 60 * 60_000_000)
        late = F.unix_micros("publish_ts") > F.unix_micros("window_end") + F.lit(lateness_minutes * 60_000_000)
        sums = plays.groupBy("team", "window_start", "window_end").agg(
            F.sum(F.when(~late, F.col("score").cast("bigint"))).alias("total_score"),
            F.count_if(~late).alias("plays"),
            F.count_if(late).alias("dropped"),
        )
        rt.append_batch(sums, output + "/totals", batch_id)

    log = rt.read_table_stream(spark, source_dir, "game_messages", max_files_per_trigger)
    rt.run(log.writeStream.foreachBatch(add), trigger, output + "/_checkpoint")
    counted = spark.read.parquet(output + "/totals").where("plays > 0")
    return counted.groupBy("team", "window_start", "window_end").agg(F.sum("total_score").alias("total_score"))


def leaderboard_pane_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sequence of labelled panes per team and hour emitted by the streaming leaderboard."""
    return leaderboard_panes(spark, source_dir).select(
        "team", "window_start", "window_end", "pane_index", "timing", "on_time_index", "is_first", "is_last", "total_score"
    )


# ---------------------------------------------------------------------------------------------------
# Four trigger settings over traffic flows, and count-triggered panes in the global window.

FLOW_TRIGGERS = {
    # name: (lateness minutes, early every, late every, accumulate)
    "on_time_only": (0, None, None, False),
    "with_late_data": (24 * 60, None, 0, False),
    "speculative": (24 * 60, 1, 1, True),
    "sequential": (24 * 60, 1, 5, True),
}  # one on-time pane; late panes for a day; panes every minute; early ones every minute, then late ones every 5


def total_flow_panes(
    spark: SparkSession, source_dir: str, output: str | None = None, trigger: dict = rt.REPLAY, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sum and count of positive total flows per freeway in 30-minute windows under four trigger
    settings (on-time only, late panes, early panes, early and late panes); one stream per setting."""
    from tessera.plans.traffic import sensor_rows_and_rejects

    output = output or work_dir(spark, "total_flow_panes")
    results = []
    for name, (lateness, early, late, accumulate) in FLOW_TRIGGERS.items():
        lines = rt.read_table_stream(spark, source_dir, "sensor_readings", max_files_per_trigger)
        flows = sensor_rows_and_rejects(lines)[0].where(F.col("total_flow") > 0)
        panes = run_windowed_panes(
            flows, f"{output}/{name}", ["freeway"], "reading_ts", "total_flow", 30, lateness, early, late, accumulate, trigger=trigger
        )
        results.append(panes.withColumn("trigger", F.lit(name)))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(
        "trigger", "freeway", "window_start", "window_end", F.col("total").alias("total_flow"), F.col("rows").alias("readings"),
        "timing", "pane_index", "is_last",
    )


COUNT_PANE_SCHEMA = "team string, pane_index int, plays bigint, total_score bigint"
COUNT_PANE_STATE = "plays bigint, score bigint, pending_plays bigint, pending_score bigint, pane_index int"


def _count_panes(every: int, accumulate: bool):
    def process(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        plays, score, p_plays, p_score, pane_index = state.get if state.exists else (0, 0, 0, 0, 0)
        for pdf in batches:
            scores, at, out = pdf["score"].to_numpy(), 0, []
            while at < len(scores):
                part = scores[at : at + every - p_plays]
                n, s, at = len(part), int(part.sum()), at + len(part)
                plays, score, p_plays, p_score = plays + n, score + s, p_plays + n, p_score + s
                if p_plays == every:
                    out.append((key[0], pane_index, plays if accumulate else p_plays, score if accumulate else p_score))
                    pane_index, p_plays, p_score = pane_index + 1, 0, 0
            if out:
                yield pd.DataFrame(out, columns=["team", "pane_index", "plays", "total_score"])
        state.update((plays, score, p_plays, p_score, pane_index))

    return process


def count_panes(plays: DataFrame, every: int = 100, accumulate: bool = False) -> DataFrame:
    """Panes per team in the global window, one after every ``every`` plays; what is left waits for more plays.
    Discarding panes carry the new plays, accumulating ones the total."""
    return (
        plays.select("team", "score")
        .groupBy("team")
        .applyInPandasWithState(_count_panes(every, accumulate), COUNT_PANE_SCHEMA, COUNT_PANE_STATE, "append", GroupStateTimeout.NoTimeout)
    )


def team_count_panes(
    spark: SparkSession, source_dir: str, output: str | None = None, trigger: dict = rt.REPLAY, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Team score panes fired after every 100 plays per team, discarding and accumulating."""
    ship_package(spark)
    output = output or work_dir(spark, "team_count_panes")
    results = []
    for mode, accumulate in (("discarding", False), ("accumulating", True)):
        log = rt.read_table_stream(spark, source_dir, "game_messages", max_files_per_trigger)
        target = f"{output}/{mode}"
        panes = count_panes(parse_plays(log), 100, accumulate)
        rt.run(panes.writeStream.format("parquet").outputMode("append"), trigger, target + "/_checkpoint", target + "/panes")
        results.append(spark.read.parquet(target + "/panes").withColumn("mode", F.lit(mode)))
    return results[0].unionByName(results[1]).select("mode", "team", "pane_index", "plays", "total_score")

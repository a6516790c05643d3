"""Stateful streaming jobs: per-key state and event-time timers with ``applyInPandasWithState``.

State lives in Spark's state store, partitioned by key and checkpointed with the query, so a restart
resumes with the same state and emits nothing twice. Each processor keeps a small, bounded state per
key (a flag, a few intervals, an accumulator), never the key's raw rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.plans.game import parse_plays
from tessera.session import ship_package, work_dir
from tessera.streaming import runtime as rt

MINUTE_MS = 60_000


# ---------------------------------------------------------------------------------------------------
# First play per user: a "seen" flag per user.

FIRST_PLAY_SCHEMA = "user string, msg_id bigint, first_publish_ts timestamp"


def _first_play(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = state.exists
    best = None
    for pdf in batches:
        if seen or pdf.empty:
            continue
        row = pdf.sort_values(["publish_ts", "msg_id"], kind="mergesort").iloc[0]
        if best is None or (row["publish_ts"], row["msg_id"]) < (best["publish_ts"], best["msg_id"]):
            best = row
    if best is not None:
        state.update((True,))
        yield pd.DataFrame({"user": [key[0]], "msg_id": [best["msg_id"]], "first_publish_ts": [best["publish_ts"]]})


def first_plays(plays: DataFrame) -> DataFrame:
    """One alert per user: the user's first valid play to arrive (ties by smaller message id)."""
    return (
        plays.select("user", "msg_id", "publish_ts")
        .groupBy("user")
        .applyInPandasWithState(_first_play, FIRST_PLAY_SCHEMA, "seen boolean", "append", GroupStateTimeout.NoTimeout)
    )


def first_play_per_user(
    spark: SparkSession, source_dir: str, output: str | None = None, trigger: dict = rt.REPLAY, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming alert on each user's first valid play, kept across restarts by the checkpoint."""
    ship_package(spark)
    log = rt.read_table_stream(spark, source_dir, "game_messages", max_files_per_trigger)
    output = output or work_dir(spark, "first_plays")
    alerts = first_plays(parse_plays(log))
    rt.run(alerts.writeStream.format("parquet").outputMode("append"), trigger, output + "/_checkpoint", output + "/data")
    return spark.read.parquet(output + "/data")


# ---------------------------------------------------------------------------------------------------
# Inactivity alerts: an event-time timer per user, pushed back by every play.

SESSION_SCHEMA = "user string, session_start timestamp, session_last timestamp, plays bigint, total_score bigint"
# pending sessions (ms), not yet closed: first and last play, number of plays, score sum
OPEN_SESSIONS = "starts array<bigint>, lasts array<bigint>, plays array<bigint>, scores array<bigint>"


def _merge_sessions(open_sessions: list[tuple], plays: list[tuple], gap: int) -> list[list]:
    """Merge plays ``(time, score)`` into sorted, gap-separated sessions ``[start, last, plays, score]``."""
    items = sorted([tuple(x) for x in open_sessions] + [(t, t, 1, sc) for t, sc in plays])
    out: list[list] = []
    for s, last, n, total in items:
        if out and s - out[-1][1] < gap:
            out[-1][1] = max(out[-1][1], last)
            out[-1][2] += n
            out[-1][3] += total
        else:
            out.append([s, last, n, total])
    return out


def _session_processor(gap_ms: int):
    def process(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sessions = list(zip(*state.get)) if state.exists else []
        plays = []
        for pdf in batches:
            plays.extend(zip((int(t) for t in pdf["event_ms"]), (int(v) for v in pdf["score"])))
        merged = _merge_sessions(sessions, plays, gap_ms)
        # A session whose timer (last play + gap) is at or below the watermark can no longer grow.
        watermark = state.getCurrentWatermarkMs()
        closed = [m for m in merged if watermark > 0 and m[1] + gap_ms <= watermark]
        still_open = [m for m in merged if not (watermark > 0 and m[1] + gap_ms <= watermark)]
        if closed:
            yield pd.DataFrame(
                {
                    "user": [key[0]] * len(closed),
                    "session_start": pd.to_datetime([m[0] for m in closed], unit="ms", utc=True),
                    "session_last": pd.to_datetime([m[1] for m in closed], unit="ms", utc=True),
                    "plays": [m[2] for m in closed],
                    "total_score": [m[3] for m in closed],
                }
            )
        if still_open:
            state.update(tuple([m[i] for m in still_open] for i in range(4)))
            state.setTimeoutTimestamp(min(m[1] for m in still_open) + gap_ms)
        else:
            state.remove()

    return process


def play_sessions_stream_of(plays: DataFrame, gap_minutes: int = 5, lateness: str = "5 hours") -> DataFrame:
    """User sessions on a stream (plays chained by gaps under ``gap_minutes``), emitted when closed.

    Per user, state holds only the sessions that may still grow: a session closes, and is emitted,
    when the watermark (maximum event time minus ``lateness``) passes its last play plus the gap.
    Plays arriving out of order within ``lateness`` still join the right session.
    """
    return (
        plays.withWatermark("event_ts", lateness)
        .select("user", "event_ts", "event_ms", "score")
        .groupBy("user")
        .applyInPandasWithState(
            _session_processor(gap_minutes * MINUTE_MS), SESSION_SCHEMA, OPEN_SESSIONS, "append", GroupStateTimeout.EventTimeTimeout
        )
    )


def pending_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions still open in a stopped query's state (at the end of a bounded input they all close)."""
    state = spark.read.format("statestore").load(checkpoint)
    g = "value.groupState"
    zipped = F.arrays_zip(F.col(f"{g}.starts").alias("s"), F.col(f"{g}.lasts").alias("l"), F.col(f"{g}.plays").alias("n"), F.col(f"{g}.scores").alias("t"))
    rows = state.select(F.col("key.user").alias("user"), F.explode(zipped).alias("x"))
    return rows.select(
        "user",
        F.timestamp_millis("x.s").alias("session_start"),
        F.timestamp_millis("x.l").alias("session_last"),
        F.col("x.n").alias("plays"),
        F.col("x.t").alias("total_score"),
    )


def _replayed_sessions(spark, source_dir, output, trigger, lateness, max_files_per_trigger, gap_minutes) -> DataFrame:
    ship_package(spark)
    log = rt.read_table_stream(spark, source_dir, "game_messages", max_files_per_trigger)
    sessions = play_sessions_stream_of(parse_plays(log), gap_minutes, lateness)
    rt.run(sessions.writeStream.format("parquet").outputMode("append"), trigger, output + "/_checkpoint", output + "/data")
    closed = spark.read.schema(SESSION_SCHEMA).parquet(output + "/data")
    return closed.unionByName(pending_sessions(spark, output + "/_checkpoint")) if trigger == rt.REPLAY else closed


def play_sessions_stream(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    lateness: str = "5 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every user play session (5-minute gap) computed on the stream: span, plays and score.

    A replay ends with the sessions still open in state, which the end of the input closes.
    """
    output = output or work_dir(spark, "play_sessions_stream")
    s = _replayed_sessions(spark, source_dir, output, trigger, lateness, max_files_per_trigger, 5)
    return s.select(
        "user",
        "session_start",
        F.timestamp_millis(F.unix_millis("session_last") + 5 * MINUTE_MS).alias("session_end"),
        "plays",
        "total_score",
    )


def user_inactivity_alerts(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    lateness: str = "5 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Alerts when a user has been idle for 30 minutes after a play; timers and state are checkpointed.

    Each play pushes the user's event-time timer to its time plus 30 minutes; when the timer fires the
    session closes and one alert is emitted. A replay ends with the timers still pending, which the
    end of the input fires.
    """
    output = output or work_dir(spark, "inactivity_alerts")
    s = _replayed_sessions(spark, source_dir, output, trigger, lateness, max_files_per_trigger, 30)
    return s.select(
        "user",
        F.col("session_last").alias("last_play_ts"),
        F.timestamp_millis(F.unix_millis("session_last") + 30 * MINUTE_MS).alias("alert_ts"),
    )


# ---------------------------------------------------------------------------------------------------
# Running totals refreshed on a processing-time trigger.


def leaderboard_user_totals(
    spark: SparkSession, source_dir: str, output: str | None = None, trigger: dict = rt.REPLAY
) -> DataFrame:
    """Running score total per user over all time; each trigger replaces the output table with a
    complete new version. In production pass ``trigger=PRODUCTION_USER_TOTALS_TRIGGER`` (every 10
    minutes of processing time) and a fixed ``output`` folder, so restarts resume the same query."""
    log = rt.read_table_stream(spark, source_dir, "game_messages")
    totals = parse_plays(log).groupBy("user").agg(F.sum("score").alias("total_score"))
    output = output or work_dir(spark, "user_totals")
    table = output + "/table"
    rt.run(
        totals.writeStream.outputMode("complete").foreachBatch(lambda df, batch_id: rt.write_version(df, table, batch_id)),
        trigger,
        output + "/_checkpoint",
    )
    return rt.read_current(spark, table)


PRODUCTION_USER_TOTALS_TRIGGER = {"processingTime": "10 minutes"}


# ---------------------------------------------------------------------------------------------------
# Batches of a fixed size per key on a stream: pending rows in state, full batches emitted.

BATCH_ROWS_SCHEMA = "user string, batch_no bigint, event_ts timestamp, score int"
PENDING_SCHEMA = "event_ms array<bigint>, score array<int>, batches bigint"


def _batcher(size: int):
    def process(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ms, score, batches = (list(state.get[0]), list(state.get[1]), int(state.get[2])) if state.exists else ([], [], 0)
        for pdf in rows:
            ms.extend(int(x) for x in pdf["event_ms"].tolist())
            score.extend(int(x) for x in pdf["score"].tolist())
        full = len(ms) // size * size
        if full:
            numbers = [batches + i // size for i in range(full)]
            yield pd.DataFrame(
                {
                    "user": [key[0]] * full,
                    "batch_no": numbers,
                    "event_ts": pd.to_datetime(ms[:full], unit="ms", utc=True),
                    "score": score[:full],
                }
            )
            batches += full // size
            ms, score = ms[full:], score[full:]
        state.update((ms, score, batches))

    return process


def play_batches_stream(plays: DataFrame, size: int = 100) -> DataFrame:
    """Each user's plays in batches of exactly ``size`` as they arrive (one row per play, numbered by
    batch); fewer than ``size`` pending plays wait in state, never more."""
    return (
        plays.select("user", "event_ms", "score")
        .groupBy("user")
        .applyInPandasWithState(_batcher(size), BATCH_ROWS_SCHEMA, PENDING_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )


def user_play_batches_stream(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    size: int = 100,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming form of the per-user play batches: full batches are written as they fill; when a
    replay ends, each user's pending remainder (fewer than ``size`` plays) is flushed from the state
    store as that user's last batch."""
    ship_package(spark)
    log = rt.read_table_stream(spark, source_dir, "game_messages", max_files_per_trigger)
    output = output or work_dir(spark, "play_batches")
    batched = play_batches_stream(parse_plays(log), size)
    rt.run(batched.writeStream.format("parquet").outputMode("append"), trigger, output + "/_checkpoint", output + "/data")
    rows = spark.read.parquet(output + "/data")
    if trigger == rt.REPLAY:
        st = spark.read.format("statestore").load(output + "/_checkpoint")
        pending = st.select(
            F.col("key.user").alias("user"),
            F.col("value.groupState.batches").alias("batch_no"),
            F.arrays_zip(F.col("value.groupState.event_ms").alias("ms"), F.col("value.groupState.score").alias("score")).alias("p"),
        ).select("user", "batch_no", F.explode("p").alias("p"))
        rows = rows.unionByName(
            pending.select("user", "batch_no", F.timestamp_millis("p.ms").alias("event_ts"), F.col("p.score").alias("score"))
        )
    return rows.groupBy("user", "batch_no").agg(F.collect_list(F.struct("event_ts", "score")).alias("batch")).select("user", "batch")

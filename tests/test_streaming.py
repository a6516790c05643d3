"""Streaming jobs replayed from several files: stopped after one micro-batch, restarted from the
checkpoint, and compared with the SQL of the whole input (no loss, no repeats)."""

import os
import shutil
import time

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tessera.plans import game_sql, text_sql
from tessera.streaming import keyed, logs, panes, words
from tests.compare import assert_same


@pytest.fixture(scope="module")
def split_source(spark, odd, tmp_path_factory):
    """The odd tables, with game_messages and text_lines as folders of 4 files (publish order)."""
    root = tmp_path_factory.mktemp("split_source")
    for name in os.listdir(odd):
        if name not in ("game_messages.parquet", "text_lines.parquet", "wiki_revisions.parquet"):
            shutil.copy(os.path.join(odd, name), root / name)
    msgs = spark.read.parquet(os.path.join(odd, "game_messages.parquet"))
    msgs.repartitionByRange(4, "publish_ts", "msg_id").sortWithinPartitions("publish_ts", "msg_id").write.parquet(
        str(root / "game_messages.parquet")
    )
    lines = spark.read.parquet(os.path.join(odd, "text_lines.parquet"))
    lines.repartition(4).write.parquet(str(root / "text_lines.parquet"))
    revs = spark.read.parquet(os.path.join(odd, "wiki_revisions.parquet"))
    revs.repartitionByRange(4, "ts_seconds").write.parquet(str(root / "wiki_revisions.parquet"))
    # A file stream takes files in modification-time order: make it the publish order of the parts.
    for table in ("game_messages.parquet", "text_lines.parquet", "wiki_revisions.parquet"):
        parts = sorted(f for f in os.listdir(root / table) if f.startswith("part-"))
        for i, f in enumerate(parts):
            os.utime(root / table / f, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return str(root)


def _stop_after_first_batch(start_fn):
    q = start_fn()
    deadline = time.time() + 120
    while time.time() < deadline and not any(p.get("numInputRows", 0) > 0 for p in q.recentProgress):
        time.sleep(0.5)
    q.stop()


def run_with_restart(job, spark, source, out, **kw):
    """First run: one-file micro-batches, stopped after the first; second run: resume to the end."""
    from tessera.streaming import runtime as rt

    original = rt.run

    def first(writer, trigger, checkpoint, path=None, timeout_s=None):
        _stop_after_first_batch(lambda: rt.start(writer, {"processingTime": "1 second"}, checkpoint, path))
        return None

    rt.run = first
    try:
        try:
            job(spark, source, output=out, max_files_per_trigger=1, **kw)
        except AnalysisException:
            pass  # the first run may end before its sink has files to read back
    finally:
        rt.run = original
    return job(spark, source, output=out, max_files_per_trigger=1, **kw)


def test_plays_table_resumes_without_repeats(spark, split_source, tmp_path):
    df = run_with_restart(logs.stream_plays_to_table, spark, split_source, str(tmp_path / "t"))
    assert_same(df, game_sql.STREAMED_PLAYS_TABLE, split_source)
    rejects = spark.read.parquet(str(tmp_path / "t" / "rejects"))
    from tessera.plans import game

    bad_ids = game.bad_payloads(spark.read.parquet(os.path.join(split_source, "game_messages.parquet"))).select("msg_id").distinct()
    assert rejects.count() == rejects.select("msg_id").distinct().count() == bad_ids.count()
    assert rejects.where("reason IS NULL").count() == 0


def test_replayed_log_resumes(spark, split_source, tmp_path):
    df = run_with_restart(logs.replay_message_log, spark, split_source, str(tmp_path / "r"))
    assert_same(df, game_sql.REPLAYED_LOG, split_source)


def test_first_play_alerts_once(spark, split_source, tmp_path):
    df = run_with_restart(keyed.first_play_per_user, spark, split_source, str(tmp_path / "f"))
    assert_same(df, game_sql.FIRST_PLAY_PER_USER, split_source)


def test_inactivity_alerts_across_batches(spark, split_source, tmp_path):
    df = run_with_restart(keyed.user_inactivity_alerts, spark, split_source, str(tmp_path / "i"))
    assert_same(df, game_sql.INACTIVITY_ALERTS, split_source)


def test_upper_words_stream(spark, split_source, tmp_path):
    df = run_with_restart(words.word_extract_stream, spark, split_source, str(tmp_path / "w"))
    assert_same(df, text_sql.UPPER_ASCII_WORDS, split_source)


def test_leaderboard_panes(spark, split_source, tmp_path):
    p = panes.leaderboard_panes(spark, split_source, output=str(tmp_path / "l"), max_files_per_trigger=1)
    assert_same(panes.final_panes(p), game_sql.LEADERBOARD_FINAL_TEAM_SCORES, split_source)
    rows = p.orderBy("team", "window_start", "pane_index").collect()
    seq = {}
    for r in rows:
        seq.setdefault((r.team, r.window_start), []).append(r)
    order = {"EARLY": 0, "ON_TIME": 1, "LATE": 2}
    for panes_of_window in seq.values():
        assert [r.pane_index for r in panes_of_window] == list(range(len(panes_of_window)))
        timings = [order[r.timing] for r in panes_of_window]
        assert timings == sorted(timings) and timings.count(1) <= 1
        assert panes_of_window[0].is_first and timings.count(1) == 1
        assert [r.on_time_index for r in panes_of_window if r.timing != "EARLY"] == list(range(len(timings) - timings.count(0)))


def test_total_flow_panes(spark, odd, tmp_path):
    from tessera.plans.traffic import sensor_rows_and_rejects

    out = panes.total_flow_panes(spark, odd, output=str(tmp_path / "flow"))
    rows = sensor_rows_and_rejects(spark.read.parquet(os.path.join(odd, "sensor_readings.parquet")))[0].where("total_flow > 0")
    from tessera.operators import windows as win

    batch = {
        (r.freeway, r.window_start): (r.s, r.n)
        for r in win.fixed_windows(rows, "reading_ts", 30 * 60_000_000)
        .groupBy("freeway", "window_start")
        .agg(F.sum("total_flow").alias("s"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    on_time = out.where("trigger = 'on_time_only'").collect()
    assert on_time and all(r.timing == "ON_TIME" and (r.total_flow, r.readings) == batch[(r.freeway, r.window_start)] for r in on_time)
    spec = out.where("trigger = 'speculative'")
    last = spec.groupBy("freeway", "window_start").agg(F.max(F.struct("pane_index", "total_flow")).alias("m")).collect()
    assert {(r.freeway, r.window_start): r.m.total_flow for r in last} == {k: v[0] for k, v in batch.items()}


def test_team_count_panes(spark, odd, tmp_path):
    out = panes.team_count_panes(spark, odd, output=str(tmp_path / "count"))
    plays = {r.team: r.n for r in game_plays(spark, odd).groupBy("team").agg(F.count(F.lit(1)).alias("n")).collect()}
    disc = out.where("mode = 'discarding'").collect()
    assert disc and all(r.plays == 100 for r in disc)
    fired = {}
    for r in disc:
        fired[r.team] = fired.get(r.team, 0) + r.plays
    assert all(fired[t] <= plays[t] and plays[t] - fired[t] < 100 for t in fired)
    acc = out.where("mode = 'accumulating'").groupBy("team").agg(F.max("plays").alias("p")).collect()
    assert {r.team: r.p for r in acc} == fired


def game_plays(spark, folder):
    from tessera.plans import game

    return game.plays(spark, folder)


def test_windowed_counts_update_table(spark, split_source, tmp_path):
    df = run_with_restart(words.comment_word_counts_stream, spark, split_source, str(tmp_path / "c"), lateness="1000 days")
    assert_same(df, text_sql.COMMENT_WORDS_PER_2_MINUTES, split_source)


def test_play_batches_stream(spark, split_source, tmp_path):
    from collections import Counter

    out = run_with_restart(keyed.user_play_batches_stream, spark, split_source, str(tmp_path / "b"), size=7).collect()
    per_user = {}
    for r in out:
        per_user.setdefault(r.user, []).append([(e.event_ts, e.score) for e in r.batch])
    got = Counter()
    for user, lists in per_user.items():
        assert sum(1 for x in lists if len(x) != 7) <= 1 and all(len(x) <= 7 for x in lists)
        for x in lists:
            got.update((user, t, s) for t, s in x)
    expected = Counter((r.user, r.event_ts, r.score) for r in game_plays(spark, split_source).collect())
    assert got == expected


def test_early_pane_conditions(spark):
    one = spark.range(1).select(F.expr("current_timestamp() - interval 40 seconds").alias("last_early"), F.lit(3).alias("new_rows"))
    cases = [(1, None, "any", False), (0, None, "any", True), (1, 3, "any", True), (1, 3, "all", False), (0, 3, "all", True), (0, 4, "all", False), (None, None, "any", False)]
    got = one.select(*(panes.early_due(every, count, how).alias(f"c{i}") for i, (every, count, how, _) in enumerate(cases))).first()
    assert list(got) == [due for *_, due in cases]


def test_panes_until_row_count(spark, odd, tmp_path):
    from tessera.plans import game
    from tessera.streaming import runtime as rt

    log = rt.read_table_stream(spark, odd, "game_messages")
    plays = game.parse_plays(log)
    p = panes.run_windowed_panes(plays, str(tmp_path / "until"), ["team"], "event_ts", "score", 60, 120, accumulate=True,
                                 arrival="publish_ts", close_after_rows=5)
    rows = p.collect()
    closed = [r for r in rows if r.is_last and r.rows >= 5]
    assert closed and all(r.rows >= 5 for r in closed)
    # a closed window fires nothing after its last pane
    last_index = {(r.team, r.window_start): r.pane_index for r in closed}
    assert all(r.pane_index <= last_index.get((r.team, r.window_start), r.pane_index) for r in rows)


def test_windowed_tag_completions(spark, tmp_path):
    import datetime as dt

    # made-up posts with hashtags, in two files that arrive as two micro-batches
    posts = [
        (dt.datetime(2024, 1, 1, 0, 0, 1), "#spark rocks #sparkle"),
        (dt.datetime(2024, 1, 1, 0, 0, 2), "#spark again"),
        (dt.datetime(2024, 1, 1, 0, 7, 0), "#stream #spark"),
        (dt.datetime(2024, 1, 1, 0, 12, 0), "no tags here"),
    ]
    src = tmp_path / "posts"
    for i, part in enumerate([posts[:2], posts[2:]]):
        spark.createDataFrame(part, "ts timestamp, text string").coalesce(1).write.parquet(str(src / f"p{i}"))
        for f in os.listdir(src / f"p{i}"):
            os.utime(src / f"p{i}" / f, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = spark.readStream.schema("ts timestamp, text string").option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(src))
    table = str(tmp_path / "tags")
    words.windowed_tag_counts_stream(stream, "ts", "text", table, str(tmp_path / "ck"), size_minutes=10, period_seconds=300, lateness="1 day")
    got = {(r.window_start.minute, r.prefix): [(c.word, c["count"]) for c in r.completions]
           for r in words.read_windowed_completions(spark, table, 2).collect()}
    assert got[(0, "s")] == [("spark", 3), ("stream", 1)]
    assert got[(0, "sparkl")] == [("sparkle", 1)]
    assert got[(5, "s")] == [("stream", 1), ("spark", 1)]
    assert got[(55, "sp")] == [("spark", 2), ("sparkle", 1)]  # the window starting 23:55 holds the first posts


def test_continuous_trigger_returns_current_result(spark, odd, tmp_path):
    df = words.word_extract_stream(spark, odd, output=str(tmp_path / "cont"), trigger={"processingTime": "1 second"})
    try:
        assert df.count() > 0
    finally:
        for q in spark.streams.active:
            q.stop()


def test_play_sessions_stream_matches_batch(spark, split_source, tmp_path):
    df = run_with_restart(keyed.play_sessions_stream, spark, split_source, str(tmp_path / "ps"))
    assert_same(df, game_sql.PLAY_SESSIONS, split_source)


def test_bounded_message_read(spark, sf01, tmp_path):
    from collections import Counter

    got = logs.bounded_message_read(spark, sf01, output=str(tmp_path / "bounded"), max_records=500).collect()
    src = Counter(tuple(r) for r in spark.read.parquet(os.path.join(sf01, "game_messages.parquet")).select("msg_id", "publish_ts", "payload").collect())
    assert len(got) == min(500, sum(src.values()))
    assert all(src[k] >= v for k, v in Counter(tuple(r) for r in got).items())


def test_bounded_read_stops_before_later_files(spark, tmp_path):
    log = tmp_path / "game_messages.parquet"
    log.mkdir()
    for i in range(3):
        part = log / f"part-{i}.parquet"
        rows = {"msg_id": range(i * 10, i * 10 + 10), "publish_ts": pd.Timestamp("2025-03-01", tz="UTC"), "payload": "p"}
        pd.DataFrame(rows).to_parquet(part, coerce_timestamps="us")
        if i == 2:
            part.write_bytes(b"not a table")  # deliberately corrupted for the test, so that reading it fails
        os.utime(part, (1_700_000_000 + i, 1_700_000_000 + i))
    folder, out = str(tmp_path), str(tmp_path / "bounded")
    assert {r.msg_id for r in logs.bounded_message_read(spark, folder, out, max_records=20).collect()} == set(range(20))
    assert logs.bounded_message_read(spark, folder, out, max_records=20).count() == 20  # a restart reads no more
    assert logs.bounded_message_read(spark, folder, str(tmp_path / "part"), max_records=13).count() == 13
    assert logs.bounded_message_read(spark, folder, str(tmp_path / "late"), max_seconds=0).count() == 0
    with pytest.raises(Exception, match="part-2"):
        logs.bounded_message_read(spark, folder, str(tmp_path / "whole"), max_records=21)


@pytest.fixture(scope="module")
def shuffled_log(spark, tmp_path_factory):
    """300 made-up plays of one hour in three files; each file spans the whole hour of publish times."""
    folder = tmp_path_factory.mktemp("shuffled")
    for part in range(3):
        rows = [(i, f"u{i % 7},T{i % 2},1,{1741000000000 + i * 10_000}", 1741000000 + i * 60) for i in range(part, 300, 3)]
        log = spark.createDataFrame(rows, "msg_id long, payload string, s long")
        log = log.select("msg_id", F.timestamp_seconds("s").alias("publish_ts"), "payload")
        log.coalesce(1).write.mode("append").parquet(f"{folder}/game_messages.parquet")
    return str(folder)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_no_play_is_lost_when_files_are_out_of_publish_order(spark, shuffled_log, tmp_path, scheme):
    source = scheme + shuffled_log
    kept = panes.leaderboard_team_scores(spark, source, str(tmp_path / "a"), lateness_minutes=10_000, max_files_per_trigger=1)
    assert kept.agg(F.sum("total_score")).first()[0] == 300
    assert logs.stream_plays_to_table(spark, source, str(tmp_path / "b"), max_files_per_trigger=1).count() == 300
    assert logs.dedupe_by_id(spark, source, str(tmp_path / "c"), max_files_per_trigger=1).count() == 300


def test_late_plays_are_counted(spark, shuffled_log, tmp_path):
    scores = panes.leaderboard_team_scores(spark, shuffled_log, str(tmp_path / "d"), lateness_minutes=60, max_files_per_trigger=1)
    dropped = spark.read.parquet(str(tmp_path / "d/totals")).agg(F.sum("dropped")).first()[0]
    assert dropped > 0 and scores.agg(F.sum("total_score")).first()[0] + dropped == 300


def test_panes_hold_every_play_when_files_are_out_of_publish_order(spark, shuffled_log, tmp_path):
    for lateness in (10_000, 60):
        out = str(tmp_path / str(lateness))
        fired = panes.leaderboard_panes(spark, shuffled_log, out, max_files_per_trigger=1, lateness_minutes=lateness)
        kept = panes.final_panes(fired).agg(F.sum("total_score")).first()[0]
        windows = spark.read.parquet(f"{out}/windows")
        dropped = windows.where(F.col("batch") == windows.agg(F.max("batch")).first()[0]).agg(F.sum("dropped")).first()[0]
        assert kept + dropped == 300 and (dropped > 0) == (lateness == 60)

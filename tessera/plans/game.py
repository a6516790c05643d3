"""Batch jobs over a game's message log (``game_messages``): scores, windows, sessions, spam, samples.

Every job starts from :func:`parse_plays`, which turns the CSV payload ``user,team,score,event_ms,...``
into typed columns with JVM-side expressions. A payload is a valid play when, split on ',' (trailing
empty pieces dropped), it has at least four pieces and, trimmed of white space, piece 3 is a 32-bit
integer and piece 4 a 64-bit integer (event time in epoch milliseconds). Other payloads are *bad*:
they are skipped and counted, never fatal.

Skew: one user sends about a tenth of all rows. Aggregations below are all partial-then-final, so a hot
user or team costs one pre-aggregated row per input partition, not a hot task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.instants import millis_to_timestamp
from tessera.operators import aggregates as agg
from tessera.operators import windows as win
from tessera.session import table_path, work_dir
from tessera.sources.files import read_text_files_numbered, write_sharded_framed_text
from tessera.sources.tables import write_table

log = logging.getLogger(__name__)

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000
WHITE_SPACE = " \t\n\r\f\u000b"  # characters trimmed around payload fields
PLAY_COLUMNS = ["msg_id", "publish_ts", "user", "team", "score", "event_ms", "event_ts"]


def read_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "game_messages"))


def _piece(pieces: Column, i: int) -> Column:
    return F.btrim(F.get(pieces, i), F.lit(WHITE_SPACE))


def with_play_fields(messages: DataFrame, *more: str) -> DataFrame:
    """Every message with parsed ``user, team, score, event_ms, event_ts``, a ``valid`` flag and ``more`` of its columns."""
    pieces = F.split(F.col("payload"), ",", -1)
    score = _piece(pieces, 2).try_cast("int")
    event_ms = _piece(pieces, 3).try_cast("bigint")
    return messages.select(
        "msg_id",
        "publish_ts",
        "payload",
        _piece(pieces, 0).alias("user"),
        _piece(pieces, 1).alias("team"),
        score.alias("score"),
        event_ms.alias("event_ms"),
        millis_to_timestamp(event_ms).alias("event_ts"),
        (score.isNotNull() & event_ms.isNotNull()).alias("valid"),
        *more,
    )


def parse_plays(messages: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Valid plays of a message log as ``msg_id, publish_ts, user, team, score, event_ms, event_ts``.

    With an ``observation``, the number of bad payloads (``bad_payloads``) and valid plays
    (``valid_plays``) is reported when the result is first computed.
    """
    parsed = with_play_fields(messages)
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count_if(~F.col("valid")).alias("bad_payloads"),
            F.count_if(F.col("valid")).alias("valid_plays"),
        )
    return parsed.where("valid").select(*PLAY_COLUMNS)


def bad_payloads(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not a valid play, with a reason."""
    parsed = with_play_fields(messages)
    n = F.size(F.split(F.col("payload"), ",", -1))
    reason = (
        F.when(F.col("payload") == "", "empty payload")
        .when(n < 4, "fewer than four fields")
        .when(F.col("score").isNull(), "score is not a 32-bit integer")
        .otherwise("event time is not a 64-bit integer")
    )
    return parsed.where(~F.col("valid")).select("msg_id", "publish_ts", "payload", reason.alias("reason"))


def plays(spark: SparkSession, source_dir: str, observation: Observation | None = None) -> DataFrame:
    return parse_plays(read_messages(spark, source_dir), observation)


# ---------------------------------------------------------------------------------------------------
# Totals


def user_totals(plays_df: DataFrame) -> DataFrame:
    return plays_df.groupBy("user").agg(F.sum("score").alias("total_score"))


def team_totals(plays_df: DataFrame) -> DataFrame:
    return plays_df.groupBy("team").agg(F.sum("score").alias("total_score"), F.count(F.lit(1)).alias("plays"))


def user_score(
    spark: SparkSession, source_dir: str, output: str | None = None, report: dict | None = None
) -> DataFrame:
    """Total score per user, written to a table and read back.

    Bad payloads are skipped; their number is put in ``report["bad_payloads"]`` (and logged) once the
    totals are written.
    """
    obs = Observation("user_score")
    totals = user_totals(plays(spark, source_dir, obs))
    output = output or work_dir(spark, "user_score")
    write_table(totals, output)
    _report(obs, report, "user_score")
    return spark.read.parquet(output)


def _report(obs: Observation, report: dict | None, job: str) -> None:
    metrics = obs.get
    log.info("%s: %s", job, metrics)
    if report is not None:
        report.update(metrics)


def team_score(spark: SparkSession, source_dir: str, report: dict | None = None) -> DataFrame:
    """Total score and number of valid plays per team.

    With ``report``, ``report["observation"]`` receives an :class:`Observation` whose metrics
    (``bad_payloads``, ``valid_plays``) are available once the returned DataFrame has been computed.
    """
    obs = Observation("team_score") if report is not None else None
    out = team_totals(plays(spark, source_dir, obs))
    if report is not None:
        report["observation"] = obs
    return out


def hourly_team_score(
    spark: SparkSession,
    source_dir: str,
    start: str = "2025-03-05 00:00:00",
    stop: str = "2025-03-12 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Team totals per fixed hour of event time over plays strictly between ``start`` and ``stop``."""
    p = plays(spark, source_dir).where(
        (F.col("event_ts") > F.lit(start).cast("timestamp")) & (F.col("event_ts") < F.lit(stop).cast("timestamp"))
    )
    out = (
        win.fixed_windows(p, "event_ts", HOUR_US)
        .groupBy("team", "window_start", "window_end")
        .agg(F.sum("score").alias("total_score"))
    )
    output = output or work_dir(spark, "hourly_team_score")
    write_table(out, output)
    return spark.read.parquet(output)


def sliding_team_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team totals over sliding one-hour windows starting every 15 minutes."""
    return win.sliding_aggregate(
        plays(spark, source_dir),
        ["team"],
        "event_ts",
        HOUR_US,
        15 * MINUTE_US,
        partial={"s": F.sum("score")},
        final={"total_score": F.sum("s")},
    )


def local_day_team_scores(spark: SparkSession, source_dir: str, tz: str = "America/Los_Angeles") -> DataFrame:
    """Team totals per calendar day in a local time zone (days of 23 or 25 hours included)."""
    p = plays(spark, source_dir).withColumn("day", F.to_date(F.from_utc_timestamp("event_ts", tz)))
    out = p.groupBy("team", "day").agg(F.sum("score").alias("total_score"))
    return out.select("team", "day", *[c.alias(n) for n, c in win.calendar_window_bounds("day", tz).items()], "total_score")


def hourly_gap_fill(
    spark: SparkSession, source_dir: str, start: str = "2025-03-03 00:00:00", stop: str = "2025-03-17 00:00:00"
) -> DataFrame:
    """Plays and total score for every hour of a period, zero for hours without plays.

    The hour grid is generated (its size is fixed by the period, not by the data) and joined with the
    per-hour aggregate, which has at most one row per hour.
    """
    hours = spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(start).cast("timestamp"),
                F.lit(stop).cast("timestamp") - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start")
    )
    p = plays(spark, source_dir).where(
        (F.col("event_ts") >= F.lit(start).cast("timestamp")) & (F.col("event_ts") < F.lit(stop).cast("timestamp"))
    )
    per_hour = (
        win.fixed_windows(p, "event_ts", HOUR_US)
        .groupBy(F.col("window_start").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("score").alias("total_score"))
    )
    return hours.join(per_hour, "hour_start", "left").select(
        "hour_start",
        F.coalesce("plays", F.lit(0)).alias("plays"),
        F.coalesce("total_score", F.lit(0)).cast("bigint").alias("total_score"),
    )


def team_hour_share_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's hourly score beside its score for the UTC day containing the hour, and the share.

    The day totals are derived from the hourly totals (a side input per day window), so the raw plays
    are aggregated once.
    """
    hourly = agg.reuse(
        win.fixed_windows(plays(spark, source_dir), "event_ts", HOUR_US)
        .groupBy("team", F.col("window_start").alias("hour_start"))
        .agg(F.sum("score").alias("hour_score"))
        .withColumn("day", F.to_date("hour_start"))
    )
    daily = hourly.groupBy("team", "day").agg(F.sum("hour_score").alias("day_score"))
    out = hourly.join(daily, ["team", "day"])
    return out.select(
        "team",
        "hour_start",
        "hour_score",
        "day_score",
        F.when(F.col("day_score") != 0, F.col("hour_score") / F.col("day_score")).alias("share"),
    )


# ---------------------------------------------------------------------------------------------------
# Spam detection


def user_window_scores(plays_df: DataFrame, size_us: int = HOUR_US) -> DataFrame:
    """Per fixed window, user and team: the score sum (the pre-aggregate shared by the spam jobs)."""
    return (
        win.fixed_windows(plays_df, "event_ts", size_us)
        .groupBy("window_start", "window_end", "user", "team")
        .agg(F.sum("score").alias("score"))
    )


def spammy_from_scores(uws: DataFrame, factor: float = 2.5) -> DataFrame:
    """Users whose window total exceeds ``factor`` times the mean user total of that window."""
    per_user = agg.reuse(uws.groupBy("window_start", "window_end", "user").agg(F.sum("score").alias("total_score")))
    means = per_user.groupBy("window_start").agg(F.avg("total_score").alias("_mean"))
    return (
        per_user.join(means, "window_start")
        .where(F.col("total_score") > F.lit(factor) * F.col("_mean"))
        .select("window_start", "window_end", "user", "total_score")
    )


def spammy_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose score within an hour exceeds 2.5 times the mean user score of that hour."""
    return spammy_from_scores(user_window_scores(plays(spark, source_dir)))


def spam_filtered_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly team totals leaving out the plays of users flagged as spammy in that hour."""
    uws = agg.reuse(user_window_scores(plays(spark, source_dir)))
    spam = spammy_from_scores(uws).select("window_start", "user")
    kept = uws.join(spam, ["window_start", "user"], "left_anti")
    return kept.groupBy("team", "window_start", "window_end").agg(F.sum("score").alias("total_score"))


# ---------------------------------------------------------------------------------------------------
# Sessions and lateness


def play_sessions_of(plays_df: DataFrame, gap_us: int = 5 * MINUTE_US, bucket_us: int = MINUTE_US) -> DataFrame:
    """User sessions of plays. One-minute buckets keep the hot user's first-level groups small; the
    result does not depend on the bucket size."""
    return win.sessions(plays_df, ["user"], "event_ts", gap_us, {"total_score": ("sum", "score")}, bucket_us=bucket_us)


def play_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user session (plays chained by gaps under 5 minutes): span, plays and score."""
    s = play_sessions_of(plays(spark, source_dir))
    return s.select(
        "user", "session_start", "session_end", F.col("n").alias("plays"), F.col("total_score").cast("bigint").alias("total_score")
    )


def mean_session_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean session length in whole minutes (gap included) per 30-minute window of session end."""
    s = play_sessions_of(plays(spark, source_dir))
    length = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(MINUTE_US))
    s = s.withColumn("minutes", length).withColumn("_t", F.timestamp_micros(F.unix_micros("session_end") - 1000))
    s = win.fixed_windows(s, "_t", 30 * MINUTE_US)
    return s.groupBy("window_start", "window_end").agg(F.avg("minutes").alias("mean_minutes"))


def dropped_late_plays(spark: SparkSession, source_dir: str, lateness_us: int = 10 * MINUTE_US) -> DataFrame:
    """Per hourly window, valid plays published after the window end plus the allowed lateness."""
    p = win.fixed_windows(plays(spark, source_dir), "event_ts", HOUR_US)
    late = p.where(F.unix_micros("publish_ts") > F.unix_micros("window_end") + F.lit(lateness_us))
    return late.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("dropped"), F.sum("score").alias("dropped_score")
    )


# ---------------------------------------------------------------------------------------------------
# Per-key selections and statistics


def user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the users who first played on one UTC day played again on each later day."""
    day = F.to_date("event_ts")
    days = plays(spark, source_dir).select("user", day.alias("day")).distinct()  # a row per user and day from here on
    first = days.groupBy("user").agg(F.min("day").alias("cohort_day"))
    active = days.join(first, "user").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number"))
    active = active.agg(F.count(F.lit(1)).alias("users"))
    sizes = first.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort_day").select("*", (F.col("users") / F.col("cohort_users")).alias("share"))


def hour_completeness(spark: SparkSession, source_dir: str, percents: tuple[int, ...] = (90, 99, 100)) -> DataFrame:
    """Per hour of plays: how many had been published when it ended, and when given percentages had been.

    Plays are counted per hour and publish time first, so that an hour's running sum has a row per publish time.
    """
    hour = F.timestamp_micros(F.unix_micros("event_ts") - F.pmod(F.unix_micros("event_ts"), F.lit(HOUR_US)))
    counts = plays(spark, source_dir).groupBy(hour.alias("window_start"), "publish_ts").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("window_start")
    summed = counts.withColumn("so_far", F.sum("n").over(whole.orderBy("publish_ts"))).withColumn("all", F.sum("n").over(whole))
    on_time = F.when(F.unix_micros("publish_ts") <= F.unix_micros("window_start") + HOUR_US, F.col("n")).otherwise(0)
    reached = [
        F.min(F.when(F.col("so_far") * 100 >= F.col("all") * p, F.col("publish_ts"))).alias(f"complete_{p}") for p in percents
    ]
    return summed.groupBy("window_start").agg(F.sum("n").alias("plays"), F.sum(on_time).alias("on_time"), *reached)


def latest_play_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent play of each user by event time."""
    out = agg.latest_per_key(plays(spark, source_dir), ["user"], "event_ts", "score")
    return out.select("user", F.col("event_ts").alias("latest_ts"), "score")


def top_users_per_team(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-scoring users of each team (ties by user name)."""
    totals = plays(spark, source_dir).groupBy("team", "user").agg(F.sum("score").alias("total"))
    return agg.top_list_per_key(totals, ["team"], [F.col("total").desc(), F.col("user").asc()], k, ["user", "total"], "top")


def approx_unique_users(spark: SparkSession, source_dir: str, sample_size: int = 1024) -> DataFrame:
    """Approximate number of distinct users per team (exact below ``sample_size``)."""
    return plays(spark, source_dir).groupBy("team").agg(agg.approx_unique("user", sample_size).alias("distinct_users_estimate"))


def approx_score_quantiles(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Exact minimum and maximum with approximate interior quantiles of scores per team."""
    return plays(spark, source_dir).groupBy("team").agg(agg.approx_quantiles("score", n).alias("quantiles"))


def team_score_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, sum, min, max and mean of scores per team, plus a global row (team null).

    The global row is folded from the per-team rows, so the plays are aggregated once; it exists even
    for an empty input (plays 0, total 0, mean NaN).
    """
    per_team = plays(spark, source_dir).groupBy("team").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("score").alias("total_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    per_team = agg.reuse(per_team)
    overall = per_team.agg(
        F.lit(None).cast("string").alias("team"),
        agg.sum0("plays").alias("plays"),
        agg.sum0("total_score").cast("bigint").alias("total_score"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
    )
    both = per_team.unionByName(overall)
    return both.withColumn(
        "mean_score",
        F.when(F.col("plays") == 0, F.lit(float("nan"))).otherwise(F.col("total_score") / F.col("plays")),
    )


def user_play_batches(spark: SparkSession, source_dir: str, size: int = 100) -> DataFrame:
    """Each user's plays in batches of ``size`` (one smaller batch per user at most)."""
    out = agg.group_into_batches(
        plays(spark, source_dir), ["user"], size, ["event_ms", "score", "msg_id"], ["event_ts", "score"]
    )
    return out.select("user", "batch")


def team_play_samples(spark: SparkSession, source_dir: str, n: int = 5, seed: int = 17) -> DataFrame:
    """A uniform sample of ``n`` plays per team, without replacement."""
    return agg.sample_fixed_per_key(plays(spark, source_dir), ["team"], n, seed).select("team", "user", "score", "event_ts")


def sample_plays(spark: SparkSession, source_dir: str, n: int = 1000, seed: int = 17) -> DataFrame:
    """A uniform sample of ``n`` valid plays from the whole log, without replacement."""
    return agg.sample_fixed(plays(spark, source_dir), n, seed).select("msg_id", "user", "team", "score", "event_ts")


def user_plays_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's plays as one list ascending by event time, then score.

    Sorting is done per (user, minute) in parallel; the per-user step only concatenates sorted
    minutes. The hot user's list is still one row, as the output asks.
    """
    p = plays(spark, source_dir)
    return agg.sorted_values(
        p, ["user"], ["event_ts", "score"], ["event_ts", "score"], "plays", F.floor(F.col("event_ms") / 60_000)
    )


# ---------------------------------------------------------------------------------------------------
# Routing and files


def score_band(score) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s < 10, 0).when(s < 20, 1).when(s < 100, 2).otherwise(3)


def partition_plays_by_band(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Route valid plays into four outputs by score band (one folder per band) and read them back.

    An out-of-range band stops the job instead of being written anywhere.
    """
    p = plays(spark, source_dir)
    band = score_band("score")
    guarded = F.when((band >= 0) & (band < 4), band).otherwise(F.raise_error(F.lit("score band out of range")))
    out = p.select(guarded.cast("int").alias("band"), "user", "team", "score", "event_ts")
    output = output or work_dir(spark, "plays_by_band")
    win.write_partitioned_by(out, output, "band", ["event_ts"])
    return spark.read.parquet(output).select("band", "user", "team", "score", "event_ts")


def windowed_play_files(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write each valid play into the folder of its hourly window; read all folders back."""
    p = win.fixed_windows(plays(spark, source_dir), "event_ts", HOUR_US)
    p = p.withColumn("window", F.date_format("window_start", "yyyy-MM-dd'T'HH-mm"))
    output = output or work_dir(spark, "windowed_plays")
    win.write_partitioned_by(p.select("window", "msg_id", "user", "team", "score", "event_ts"), output, "window", ["msg_id"])
    back = spark.read.option("basePath", output).parquet(output)
    return back.select(
        F.to_timestamp(F.col("window").cast("string"), "yyyy-MM-dd'T'HH-mm").alias("window_start"),
        "msg_id",
        "user",
        "team",
        "score",
        "event_ts",
    )


def framed_report_files(spark: SparkSession, source_dir: str, output: str | None = None, shards: int = 3) -> DataFrame:
    """Team totals as CSV text in ``shards`` files, each with a header line and a footer line."""
    totals = team_totals(plays(spark, source_dir))
    lines = totals.select(F.concat_ws(",", "team", F.col("total_score").cast("string")).alias("line"))
    output = output or work_dir(spark, "team_report")
    write_sharded_framed_text(
        lines, output, shards, header="team,total_score", footer="# end", prefix="team_totals", suffix=".csv"
    )
    back = read_text_files_numbered(spark, output.rstrip("/") + "/team_totals-*")
    return back.select(F.col("file_name").alias("shard"), "line_no", "line")

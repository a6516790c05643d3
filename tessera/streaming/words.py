"""Streaming text jobs: upper-cased words of lines appended continuously to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.session import work_dir
from tessera.streaming import runtime as rt


def upper_words(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """One row per ASCII word occurrence, upper-cased."""
    return lines.select(F.explode(F.transform(tx.ascii_words(text_col), F.upper)).alias("word"))


def word_extract_stream(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read lines as a stream and append each upper-cased word to a table (exactly once per occurrence)."""
    lines = rt.read_table_stream(spark, source_dir, "text_lines", max_files_per_trigger)
    output = output or work_dir(spark, "upper_words")
    rt.run(upper_words(lines).writeStream.format("parquet").outputMode("append"), trigger, output + "/_checkpoint", output + "/data")
    return spark.read.parquet(output + "/data")


def comment_word_counts_stream(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    window_minutes: int = 2,
    lateness: str = "10 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream edit comments and keep a table of word counts per fixed window of edit time.

    Update mode emits the windows a micro-batch changed; each batch is appended to the table
    (replaced if replayed) and readers take the latest count per window and word, so the table is
    current after every trigger. Windows older than the watermark are closed and their state dropped.
    """
    from tessera.operators import windows as win

    revs = rt.read_table_stream(spark, source_dir, "wiki_revisions", max_files_per_trigger)
    comments = revs.where(F.col("comment").isNotNull()).withColumn("ts", F.timestamp_seconds("ts_seconds"))
    words = win.fixed_windows(comments, "ts", window_minutes * 60_000_000).withWatermark("ts", lateness)
    counts = (
        words.select("ts", "window_start", "window_end", F.explode(tx.letter_words("comment")).alias("word"))
        .groupBy("window_start", "window_end", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    output = output or work_dir(spark, "comment_word_counts")
    table = output + "/table"
    rt.run(
        counts.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: rt.append_batch(df, table, batch_id)),
        trigger,
        output + "/_checkpoint",
    )
    return rt.read_latest(spark, table, ["window_start", "window_end", "word"])


def windowed_tag_counts_stream(
    lines: DataFrame,
    ts: str,
    text_col: str,
    table: str,
    checkpoint: str,
    size_minutes: int = 30,
    period_seconds: int = 5,
    lateness: str = "10 minutes",
    trigger: dict = rt.REPLAY,
    pattern: str = r"#(\S+)",
):
    """Count the tags of a stream of timestamped text per sliding window into an update-mode table.

    Tags are the first group of ``pattern`` (hashtags without '#'); each micro-batch appends the
    windows it changed, and :func:`read_windowed_completions` reads the latest counts.
    """
    from tessera.operators import windows as win

    tags = lines.select(ts, F.explode(F.regexp_extract_all(text_col, F.lit(pattern), 1)).alias("word"))
    windowed = win.sliding_windows(tags, ts, size_minutes * 60_000_000, period_seconds * 1_000_000).withWatermark(ts, lateness)
    counts = windowed.groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("count"))
    return rt.run(
        counts.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: rt.append_batch(df, table, batch_id)),
        trigger,
        checkpoint,
    )


def read_windowed_completions(spark: SparkSession, table: str, k: int = 5) -> DataFrame:
    """Top ``k`` completions per window and prefix from the current tag counts of
    :func:`windowed_tag_counts_stream` (exact for every window seen so far)."""
    from tessera.plans.text import autocomplete_from_counts

    counts = rt.read_latest(spark, table, ["window_start", "window_end", "word"])
    return autocomplete_from_counts(counts, k, ["window_start", "window_end"])

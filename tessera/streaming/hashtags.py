"""Streaming jobs over short posts with hashtags: files per window and pane, trends, and completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.streaming import runtime as rt
from tessera.streaming.words import read_windowed_completions, windowed_tag_counts_stream

TEN_MINUTES = 600


def window_start(ts: str | Column, seconds: int = TEN_MINUTES) -> Column:
    """Start of the fixed window that holds a time; windows are aligned to the epoch."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def tags_of(posts: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per hashtag occurrence, with the given columns and ``tag``."""
    return posts.select(*columns, F.explode(F.regexp_extract_all("text", F.lit(r"#(\S+)"), 1)).alias("tag"))


# ---------------------------------------------------------------------------------------------------
# Files per window and pane


def hashtag_pane_files(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    max_files_per_trigger: int | None = None,
    window_seconds: int = TEN_MINUTES,
    lateness_seconds: int = 3600,
) -> DataFrame:
    """Count hashtags into files of their own for each window of post time and each of its two panes.

    A post's arrival alone decides its pane: ``ON_TIME`` if it arrived by the window's end, ``LATE`` if by
    ``lateness_seconds`` after it, and else it is dropped and counted (``<output>/dropped``). So the result doesn't
    depend on how the stream is cut into batches. Counts of a pane wait until a post arrives after the pane's
    time, and then go to ``<output>/files/batch=<n>/pane=<window>_<timing>``; what waits never spans more than the open
    windows. Posts that are read after later ones have fired their pane go to a further file of it. At the end of
    a replay, open panes are written under ``<output>/open``, where a later run that resumes replaces them.
    """
    posts = rt.read_table_stream(spark, source_dir, "hashtag_posts", max_files_per_trigger)
    output = output or work_dir(spark, "hashtag_panes")
    end = F.timestamp_micros(F.unix_micros("window_start") + window_seconds * 1_000_000)
    expiry = F.timestamp_micros(F.unix_micros("window_start") + (window_seconds + lateness_seconds) * 1_000_000)
    keys = ["window_start", "timing", "fires", "tag"]

    def placed(batch: DataFrame) -> DataFrame:
        rows = batch.withColumn("window_start", window_start("event_ts", window_seconds))
        timing = F.when(F.col("arrival_ts") <= end, "ON_TIME").when(F.col("arrival_ts") <= expiry, "LATE")
        rows = rows.withColumn("timing", timing)
        return rows.withColumn("fires", F.when(F.col("timing") == "ON_TIME", end).otherwise(expiry))

    def write_files(counts: DataFrame, path: str) -> None:
        name = F.concat_ws("_", F.date_format("window_start", "yyyyMMdd'T'HHmmss"), "timing")
        counts = counts.select("window_start", "timing", "tag", "count", name.alias("pane")).repartition("pane")
        counts.write.mode("overwrite").partitionBy("pane").parquet(path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = placed(batch).persist()
        try:
            latest = batch.agg(F.max("arrival_ts")).first()[0]
            counts = tags_of(batch.where("timing is not null"), "window_start", "timing", "fires").groupBy(*keys)
            counts = counts.agg(F.count(F.lit(1)).alias("count"))
            clock = latest
            if batch_id:
                before = spark.read.parquet(f"{output}/waiting/v{batch_id - 1:012d}")
                earlier = before.where("timing = 'CLOCK'").agg(F.max("fires")).first()[0]
                clock = max(t for t in (latest, earlier) if t) if latest or earlier else None
                counts = counts.unionByName(before.where("timing <> 'CLOCK'")).groupBy(*keys).agg(F.sum("count").alias("count"))
            now = F.lit(clock).cast("timestamp")
            counts = counts.persist()
            write_files(counts.where(F.col("fires") <= now), f"{output}/files/batch={batch_id}")
            mark = spark.range(1).select(
                F.lit(None).cast("timestamp").alias("window_start"), F.lit("CLOCK").alias("timing"), now.alias("fires"),
                F.lit(None).cast("string").alias("tag"), F.lit(0).cast("long").alias("count"),
            )
            waiting = counts.where((F.col("fires") > now) | now.isNull()).unionByName(mark)
            rt.write_version(waiting, f"{output}/waiting", batch_id)
            dropped = batch.where("timing is null").groupBy("window_start").agg(F.count(F.lit(1)).alias("posts"))
            rt.append_batch(dropped, f"{output}/dropped", batch_id)
            counts.unpersist()
        finally:
            batch.unpersist()

    rt.run(posts.writeStream.foreachBatch(write_batch), trigger, output + "/_checkpoint")
    columns = "window_start timestamp, timing string, tag string, count long"
    files = spark.read.schema(columns).option("recursiveFileLookup", "true").parquet(f"{output}/files")
    waiting = rt.read_current(spark, f"{output}/waiting")
    if waiting is not None and trigger == rt.REPLAY:
        write_files(waiting.where("timing <> 'CLOCK'"), f"{output}/open")
        files = files.union(spark.read.schema(columns).option("recursiveFileLookup", "true").parquet(f"{output}/open"))
    return files.groupBy("window_start", "timing", "tag").agg(F.sum("count").alias("count"))


# ---------------------------------------------------------------------------------------------------
# Trends


def trending_hashtags(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    max_files_per_trigger: int | None = None,
    places: int = 10,
) -> DataFrame:
    """The hashtags that gained most over the window before, for each ten-minute window of post time.

    The stream keeps a count per window and tag. Each batch ranks anew the windows whose counts it changed and the
    windows right after them, as late posts change both; readers take the latest ranking of each window. All posts
    count, however late, so the counts of old windows are kept.
    """
    posts = rt.read_table_stream(spark, source_dir, "hashtag_posts", max_files_per_trigger)
    output = output or work_dir(spark, "trending_hashtags")
    counts = tags_of(posts, window_start("event_ts").alias("window_start")).groupBy("window_start", "tag")
    counts = counts.agg(F.count(F.lit(1)).alias("count"))
    step = F.expr(f"interval {TEN_MINUTES} seconds")

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        rt.append_batch(changed, f"{output}/counts", batch_id)
        current = rt.read_latest(spark, f"{output}/counts", ["window_start", "tag"], up_to=batch_id)
        own = spark.read.parquet(f"{output}/counts/batch={batch_id}").select("window_start").distinct()
        touched = own.union(own.select(F.col("window_start") + step)).distinct()
        ranked = rank_trends(current.join(F.broadcast(touched.union(touched.select(F.col("window_start") - step)).distinct()), "window_start"), places)
        rt.append_batch(ranked.join(F.broadcast(touched), "window_start", "left_semi"), f"{output}/places", batch_id)

    rt.run(counts.writeStream.outputMode("update").foreachBatch(write_batch), trigger, output + "/_checkpoint")
    return rt.read_latest(spark, f"{output}/places", ["window_start", "place"])


def rank_trends(counts: DataFrame, places: int) -> DataFrame:
    """Tags of each window by growth over the window before, then count, then name."""
    before = counts.select((F.col("window_start") + F.expr(f"interval {TEN_MINUTES} seconds")).alias("window_start"), "tag", F.col("count").alias("previous_count"))
    grown = counts.join(before, ["window_start", "tag"], "left").withColumn("previous_count", F.coalesce("previous_count", F.lit(0)))
    order = Window.partitionBy("window_start").orderBy((F.col("previous_count") - F.col("count")), F.desc("count"), "tag")
    ranked = grown.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
    return ranked.select("window_start", "place", "tag", "count", "previous_count")


def autocomplete_stream(
    spark: SparkSession, source_dir: str, output: str | None = None, trigger: dict = rt.REPLAY, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The five most frequent hashtags for each prefix, in 30-minute windows of post time that start every 5 seconds."""
    posts = rt.read_table_stream(spark, source_dir, "hashtag_posts", max_files_per_trigger)
    output = output or work_dir(spark, "tag_completions")
    windowed_tag_counts_stream(posts, "event_ts", "text", output + "/counts", output + "/_checkpoint", trigger=trigger)
    return read_windowed_completions(spark, output + "/counts")

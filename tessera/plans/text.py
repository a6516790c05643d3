"""Batch jobs over lines of text files (``text_lines``: uri, line_no, line) and edit comments.

Tokenizing is a JVM-side ``regexp_extract_all`` + ``explode``; counting is a partial/final
aggregation keyed by word, so frequent words (a few keys holding many rows) are pre-aggregated in
every input partition before the shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions import regex as rx
from tessera.functions import text as tx
from tessera.operators import aggregates as agg
from tessera.operators import windows as win
from tessera.session import table_path, work_dir
from tessera.sources.files import write_text, write_text_shards
from tessera.sources.formats import read_tfrecord, write_tfrecord

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "text_lines"))


def count_words(lines: DataFrame, tokenizer, text_col: str = "line") -> DataFrame:
    """``word, count`` over every occurrence of every token of ``text_col``."""
    words = lines.select(F.explode(tokenizer(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def format_counts(counts: DataFrame) -> DataFrame:
    """``word: count`` text lines."""
    return counts.select(F.concat_ws(": ", "word", F.col("count").cast("string")).alias("value"))


COUNT_LINE = r"\A(.*): ([0-9]+)\z"  # a `word: count` output line


def parse_count_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Inverse of :func:`format_counts`."""
    return lines.select(
        F.regexp_extract(col, COUNT_LINE, 1).alias("word"),
        F.regexp_extract(col, COUNT_LINE, 2).cast("bigint").alias("count"),
    )


def word_count(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Count Unicode-letter words of all lines, write ``word: count`` lines, return them parsed back."""
    counts = count_words(read_lines(spark, source_dir), tx.letter_words)
    output = output or work_dir(spark, "word_count")
    write_text(format_counts(counts), output)
    return parse_count_lines(spark.read.text(output))


def word_count_metrics(
    spark: SparkSession, source_dir: str, output: str | None = None, report: dict | None = None
) -> DataFrame:
    """ASCII word count with run metrics: empty lines and the word-length distribution.

    Metrics are gathered with observations while the counts are written, in the same pass.
    """
    lines = read_lines(spark, source_dir)
    line_obs = Observation("lines")
    lines = lines.observe(line_obs, F.count_if(F.col("line") == "").alias("empty_lines"))
    words = lines.select(F.explode(tx.ascii_words("line")).alias("word"))
    word_obs = Observation("word_lengths")
    n = F.char_length("word")
    words = words.observe(
        word_obs,
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum(n), F.lit(0)).alias("sum"),
        F.min(n).alias("min"),
        F.max(n).alias("max"),
        F.avg(n).alias("mean"),
    )
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    output = output or work_dir(spark, "word_count_metrics")
    write_text(format_counts(counts), output)
    metrics = {"empty_lines": line_obs.get["empty_lines"], "word_lengths": word_obs.get}
    log.info("word_count_metrics: %s", metrics)
    if report is not None:
        report.update(metrics)
    return parse_count_lines(spark.read.text(output))


def word_count_filtered(
    spark: SparkSession, source_dir: str, pattern: str = "ka[a-z]*|Shinubra", report: dict | None = None
) -> DataFrame:
    """Counts of the words that fully match ``pattern``, with matched/unmatched distinct-word counters."""
    counts = count_words(read_lines(spark, source_dir), tx.letter_words)
    keep = rx.full_match("word", pattern)
    obs = Observation("word_filter")
    counts = counts.observe(obs, F.count_if(keep).alias("matched_words"), F.count_if(~keep).alias("unmatched_words"))
    out = counts.where(keep)
    if report is not None:
        report["observation"] = obs
    return out


def word_split_outputs(spark: SparkSession, source_dir: str, report: dict | None = None) -> DataFrame:
    """Word counts routed to ``short`` (at most 3 characters) and ``long`` outputs; total characters aside."""
    lines = read_lines(spark, source_dir)
    obs = Observation("characters")
    lines = lines.observe(obs, F.coalesce(F.sum(F.char_length("line")), F.lit(0)).alias("characters"))
    words = lines.select(F.explode(tx.ascii_words("line")).alias("word"))
    tagged = words.withColumn("output", F.when(F.char_length("word") <= 3, "short").otherwise("long"))
    out = tagged.groupBy("output", "word").agg(F.count(F.lit(1)).alias("count"))
    if report is not None:
        report["observation"] = obs
    return out


def word_count_windowed(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Word counts of edit comments per fixed 10-minute window; one output folder per window."""
    revs = spark.read.parquet(table_path(source_dir, "wiki_revisions")).where(F.col("comment").isNotNull())
    revs = revs.withColumn("ts", F.timestamp_seconds("ts_seconds"))
    revs = win.fixed_windows(revs, "ts", 10 * win.MICROS["min"])
    words = revs.select("window_start", "window_end", F.explode(tx.letter_words("comment")).alias("word"))
    counts = words.groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("count")).persist()
    output = output or work_dir(spark, "word_count_windowed")
    lines = counts.select(
        F.date_format("window_start", "yyyy-MM-dd'T'HH-mm").alias("window"),
        F.concat_ws(": ", "word", F.col("count").cast("string")).alias("value"),
    )
    win.write_partitioned_by(lines, output, "window", ["value"], fmt="text")
    return counts


def sharded_word_count_files(
    spark: SparkSession, source_dir: str, output: str | None = None, shards: int = 5, prefix: str = "counts"
) -> DataFrame:
    """Word counts written as exactly ``shards`` files named ``counts-SSSSS-of-NNNNN.txt``."""
    counts = count_words(read_lines(spark, source_dir), tx.letter_words)
    output = output or work_dir(spark, "sharded_word_count")
    write_text_shards(format_counts(counts), output, shards, prefix, ".txt")
    back = spark.read.text(output.rstrip("/") + f"/{prefix}-*")
    return back.select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("shard"), F.col("value").alias("line"))


def tf_idf(spark: SparkSession, source_dir: str) -> DataFrame:
    """TF-IDF of every word of every document (uri), natural log, no smoothing.

    tf = occurrences of the word in the document / word occurrences in the document;
    idf = ln(N / documents containing the word), N counting every document, even one without words.
    """
    return tf_idf_of(read_lines(spark, source_dir))


def tf_idf_of(lines: DataFrame) -> DataFrame:
    """TF-IDF of ``uri, line`` rows (see :func:`tf_idf`)."""
    n_docs = lines.select(F.count_distinct("uri")).scalar()
    words = lines.select("uri", F.explode(tx.id_words_lower("line")).alias("word"))
    per_doc_word = agg.reuse(words.groupBy("uri", "word").agg(F.count(F.lit(1)).alias("n")))
    doc_totals = per_doc_word.groupBy("uri").agg(F.sum("n").alias("doc_words"))
    doc_freq = per_doc_word.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    out = per_doc_word.join(doc_totals, "uri").join(doc_freq, "word")
    return out.select(
        "uri", "word", ((F.col("n") / F.col("doc_words")) * F.ln(n_docs / F.col("df"))).alias("tf_idf")
    )


def autocomplete_from_counts(counts: DataFrame, k: int = 5, keys: list[str] | None = None) -> DataFrame:
    """Top ``k`` words per prefix (and per ``keys``, such as a window) by count, ties to the greater
    word, from ``word, count`` rows."""
    keys = keys or []
    prefixes = counts.select(
        *keys,
        F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word")), lambda i: F.substring("word", 1, i))).alias("prefix"),
        "word",
        "count",
    )
    return agg.top_list_per_key(
        prefixes, [*keys, "prefix"], [F.col("count").desc(), F.col("word").desc()], k, ["word", "count"], "completions"
    )


def autocomplete(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """For every word prefix, the ``k`` most frequent words starting with it."""
    return autocomplete_from_counts(count_words(read_lines(spark, source_dir), tx.ascii_words), k)


def distinct_lines(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """The set of distinct lines, written as text files and read back."""
    out = read_lines(spark, source_dir).select("line").distinct()
    output = output or work_dir(spark, "distinct_lines")
    write_text(out, output)
    # Text files cannot hold a line break inside a line; such lines would come back split.
    return spark.read.text(output).select(F.col("value").alias("line"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines occurring at least twice, with their count and number of distinct files."""
    lines = read_lines(spark, source_dir)
    per_file = lines.groupBy("line", "uri").agg(F.count(F.lit(1)).alias("n"))
    out = per_file.groupBy("line").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("files"))
    return out.where(F.col("occurrences") >= 2)


ARCHIVE_ADDRESS = r"store://(?<collection>[^/]+)/(?<shelf>[^/]+)/volume_(?<volume>[0-9]+)\.txt"


def file_catalogue(spark: SparkSession, source_dir: str, pattern: str = ARCHIVE_ADDRESS, rejects: str | None = None) -> DataFrame:
    """Sizes of the files of a text archive, with a column for each group that ``pattern`` names in their addresses.

    Addresses that don't match as a whole are listed in the table ``rejects``.
    """
    files = read_lines(spark, source_dir).groupBy("uri").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line") == "").alias("empty_lines"), F.sum(F.length("line")).alias("characters")
    )
    files = files.persist()
    matched = F.coalesce(rx.full_match("uri", pattern), F.lit(False))
    files.where(~matched).select("uri").write.mode("errorifexists").parquet(rejects or work_dir(spark, "file_rejects"))
    return rx.matches(files, "uri", pattern).select(*rx.named_groups(pattern), "lines", "empty_lines", "characters")


def hashtag_find(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first hashtag (without '#') of each line containing one."""
    lines = read_lines(spark, source_dir)
    return rx.find(lines, "line", r"#(\S+)", {"tag": 1}).select("uri", "line_no", "tag")


def text_tfrecords(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write every line as a gzip-compressed, checksummed TFRecord and read the records back.

    Reading verifies both checksums of every record; a corrupt record fails the read.
    """
    lines = read_lines(spark, source_dir)
    output = output or work_dir(spark, "text_tfrecords")
    files = spark.sparkContext.defaultParallelism
    write_tfrecord(lines.select(F.encode("line", "UTF-8").alias("record")), output, compression="gzip", files=files)
    return read_tfrecord(spark, output.rstrip("/") + "/*.tfrecord.gz")

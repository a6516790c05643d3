"""Batch jobs over an encyclopedia's edit history (``wiki_revisions``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import aggregates as agg
from tessera.operators import windows as win
from tessera.session import table_path, work_dir
from tessera.sources import collections
from tessera.sources.tables import write_dynamic

HOUR_US = 3_600_000_000


def read_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "wiki_revisions"))


def contributor_sessions(revs: DataFrame, gap_us: int = HOUR_US) -> DataFrame:
    """Edit sessions per named contributor: edits chained while less than ``gap_us`` apart."""
    named = revs.where(F.col("contributor_username").isNotNull()).withColumn("ts", F.timestamp_seconds("ts_seconds"))
    return win.sessions(named.withColumnRenamed("contributor_username", "user"), ["user"], "ts", gap_us)


def top_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each UTC calendar month (of session end), the contributor session with the most edits.

    Ties are broken by user name, then start time, so the result is repeatable.
    """
    s = contributor_sessions(read_revisions(spark, source_dir))
    s = s.withColumn("month", F.date_format(F.timestamp_micros(F.unix_micros("session_end") - 1000), "yyyy-MM"))
    top = agg.top_per_key(s, ["month"], [F.col("n").desc(), F.col("user").asc(), F.col("session_start").asc()], 1)
    return top.select("month", "user", "session_start", F.col("n").alias("edits"))


def top_sessions_per_period(spark: SparkSession, source_dir: str, days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` contributor sessions with the most edits in each fixed ``days``-day window of session end."""
    s = contributor_sessions(read_revisions(spark, source_dir))
    s = win.fixed_windows(s.withColumn("_t", F.timestamp_micros(F.unix_micros("session_end") - 1000)), "_t", days * 86_400_000_000)
    top = agg.top_per_key(s, ["window_start"], [F.col("n").desc(), F.col("user").asc(), F.col("session_start").asc()], k)
    return top.select("window_start", "window_end", F.col("_rank").alias("rank"), "user", "session_start", F.col("n").alias("edits"))


def revision_user_sample(spark: SparkSession, source_dir: str, fraction: float = 0.1) -> DataFrame:
    """All edits of a fixed pseudo-random ``fraction`` of contributors, chosen by a hash of the name."""
    revs = read_revisions(spark, source_dir).where(F.col("contributor_username").isNotNull())
    kept = agg.sample_by_key_hash(revs, "contributor_username", fraction)
    return kept.select("rev_id", "contributor_username", "ts_seconds")


def merged_edit_intervals(spark: SparkSession, source_dir: str, span_s: int = 1800) -> DataFrame:
    """Activity periods per page: each edit covers ``span_s`` seconds; overlapping periods merge."""
    revs = read_revisions(spark, source_dir).select(
        "page_title",
        F.timestamp_seconds("ts_seconds").alias("s"),
        F.timestamp_seconds(F.col("ts_seconds") + span_s).alias("e"),
    )
    out = win.merge_intervals(revs, ["page_title"], "s", "e")
    return out.select("page_title", "interval_start", "interval_end", F.col("n").alias("edits"))


def revisions_by_month_tables(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Write each revision to a per-month table (created when first needed) and read them all back.

    One pass writes every row into the folder of its destination; each folder is then registered as
    its own catalog table. Only the list of destinations (one name per month) reaches the driver.
    """
    revs = read_revisions(spark, source_dir)
    dest = F.concat(F.lit("revisions_"), F.date_format(F.timestamp_seconds("ts_seconds"), "yyyy_MM"))
    location = location or work_dir(spark, "revisions_by_month")
    suffix = uuid.uuid4().hex[:6]
    tables = write_dynamic(revs.withColumn("destination", dest), "destination", location, f"t{suffix}_", ["rev_id"])
    if not tables:
        return spark.createDataFrame([], "destination string, rev_id bigint, page_title string, ts_seconds bigint")
    frames = [
        spark.table(t).select(F.lit(t[len(f"t{suffix}_") :]).alias("destination"), "rev_id", "page_title", "ts_seconds")
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


NESTED_REVISION_SCHEMA = T.StructType(
    [
        T.StructField("rev_id", T.LongType(), False),
        T.StructField("page", T.StructType([T.StructField("title", T.StringType(), True)]), True),
        T.StructField(
            "contributor",
            T.StructType([T.StructField("username", T.StringType(), True), T.StructField("ip", T.StringType(), True)]),
            True,
        ),
        T.StructField("comment_words", T.ArrayType(T.StringType(), False), True),
        T.StructField("ts", T.TimestampType(), False),
    ]
)


def nested_revision_records(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write revisions under a declared nested schema (required, nested, repeated fields), read back.

    Rows missing a required field (``rev_id`` or ``ts``) are written to a rejects folder instead.
    """
    revs = read_revisions(spark, source_dir)
    contributor = F.when(
        F.col("contributor_username").isNull() & F.col("contributor_ip").isNull(), F.lit(None)
    ).otherwise(F.struct(F.col("contributor_username").alias("username"), F.col("contributor_ip").alias("ip")))
    rows = revs.select(
        "rev_id",
        F.struct(F.col("page_title").alias("title")).alias("page"),
        contributor.alias("contributor"),
        F.coalesce(F.regexp_extract_all("comment", F.lit(r"\S+"), 0), F.array().cast("array<string>")).alias("comment_words"),
        F.timestamp_seconds("ts_seconds").alias("ts"),
    )
    required = F.col("rev_id").isNotNull() & F.col("ts").isNotNull()
    output = output or work_dir(spark, "nested_revisions")
    rows.where(~required).write.mode("errorifexists").parquet(output.rstrip("/") + "/_rejected")
    good = rows.where(required)
    good.write.mode("errorifexists").parquet(output.rstrip("/") + "/data")
    return spark.read.schema(NESTED_REVISION_SCHEMA).parquet(output.rstrip("/") + "/data")


def title_range_export(spark: SparkSession, source_dir: str, output: str | None = None, ranges: int = 10) -> DataFrame:
    """Cut the edit history into alphabetical title ranges with about equally many edits, each a folder of its own.

    Returns the ranges with their first and last titles and exact numbers of revisions; the last one includes its end.
    """
    revs = read_revisions(spark, source_dir)
    bounds = agg.text_quantiles(revs, "page_title", ranges)
    if not bounds:
        return spark.createDataFrame([], "range_no int, from_title string, to_title string, revisions long")
    number = F.lit(0)
    for i in range(1, ranges):
        number = F.when(F.col("page_title") >= bounds[i], i).otherwise(number)
    output = output or work_dir(spark, "title_ranges")
    placed = revs.withColumn("range_no", number.cast("int")).repartitionByRange("range_no", "page_title", "rev_id")
    placed.write.mode("errorifexists").partitionBy("range_no").parquet(output)
    counts = spark.read.parquet(output).groupBy("range_no").agg(F.count(F.lit(1)).alias("revisions"))
    listed = spark.createDataFrame(
        [(i, bounds[i], bounds[i + 1]) for i in range(ranges)], "range_no int, from_title string, to_title string"
    )
    return listed.join(counts, "range_no", "left").select(
        "range_no", "from_title", "to_title", F.coalesce("revisions", F.lit(0)).alias("revisions")
    )


def page_documents(spark: SparkSession, source_dir: str, collection: str | None = None, contributors: int = 5) -> DataFrame:
    """One nested document per page, with its latest revision and most active contributors, stored under its title.

    Edits are counted per page and contributor first, so a page with very many edits costs a row per contributor.
    """
    revs = read_revisions(spark, source_dir)
    latest = F.max(F.struct("ts_seconds", "rev_id", "num_characters"))
    per_user = revs.groupBy("page_title", "contributor_username").agg(F.count(F.lit(1)).alias("edits"), latest.alias("latest"))
    anonymous = F.sum(F.when(F.col("contributor_username").isNull(), F.col("edits")).otherwise(0))
    pages = per_user.groupBy("page_title").agg(
        F.sum("edits").alias("edits"), anonymous.alias("anonymous_edits"), F.max("latest").alias("latest")
    )
    place = F.row_number().over(Window.partitionBy("page_title").orderBy(F.desc("edits"), "contributor_username"))
    top = per_user.where("contributor_username is not null").withColumn("place", place).where(F.col("place") <= contributors)
    entry = F.struct("place", F.col("contributor_username").alias("username"), "edits")
    top = top.groupBy("page_title").agg(F.array_sort(F.collect_list(entry)).alias("top"))
    documents = pages.join(top, "page_title", "left").select(
        "page_title",
        "edits",
        "anonymous_edits",
        F.struct("latest.rev_id", F.timestamp_seconds("latest.ts_seconds").alias("ts"), "latest.num_characters").alias("latest"),
        F.coalesce(F.transform("top", lambda t: F.struct(t["username"].alias("username"), t["edits"].alias("edits"))), F.array()).alias(
            "top_contributors"
        ),
    )
    collection = collection or work_dir(spark, "page_documents")
    collections.write_documents(documents, collection, "page_title")
    return collections.read_documents(spark, collection)


def related_pages(spark: SparkSession, source_dir: str, places: int = 5, blocks: int = 32, block_edits: int = 8_000_000) -> DataFrame:
    """For each page, the other pages that share the most contributors with it.

    A contributor of many pages makes a pair of each two of them, so pairs are never written or shuffled. Each task
    has one of ``blocks`` blocks of pages and, of these pages' contributors, all pages they edited, as arrays of numbers;
    it counts for one page at a time and gives only the first ``places``. If there are more than ``block_edits`` pairs
    of page and contributor, the other pages are dealt over several tasks too, so a task's memory stays bounded.
    """
    edits = read_revisions(spark, source_dir).where("contributor_username is not null").select("contributor_username", "page_title")
    titles = agg.ordered_index(edits, "page_title")
    numbered = edits.distinct().join(titles, "page_title").groupBy("contributor_username")
    numbered = numbered.agg(F.collect_list(F.col("idx").cast("int")).alias("pages")).select("pages")
    path = work_dir(spark, "pages_by_contributor")
    numbered.where("size(pages) > 1").write.parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    parts = max(1, -(-(numbered.agg(F.sum(F.size("pages"))).first()[0] or 0) // block_edits))

    dealt = numbered.select("pages", F.explode(F.array_distinct(F.transform("pages", lambda p: p % blocks))).alias("block"))
    dealt = dealt.select("block", F.filter("pages", lambda p: p % blocks == F.col("block")).alias("own"), "pages")
    if parts > 1:
        dealt = dealt.withColumn("part", F.explode(F.array_distinct(F.transform("pages", lambda p: p % parts))))
        dealt = dealt.withColumn("pages", F.filter("pages", lambda p: p % parts == F.col("part")))
    else:
        dealt = dealt.withColumn("part", F.lit(0))

    def closest(key, rows):
        import numpy as np
        import pyarrow as pa

        part = key[1].as_py()
        own, others = rows["own"].combine_chunks(), rows["pages"].combine_chunks()
        starts, others = others.offsets.to_numpy(), others.values.to_numpy() // parts
        pages, users = own.flatten().to_numpy(), np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))
        order = np.argsort(pages, kind="stable")
        pages, firsts = np.unique(pages[order], return_index=True)
        found = []
        for page, contributors in zip(pages.tolist(), np.split(users[order], firsts[1:])):
            shared = np.bincount(np.concatenate([others[starts[u] : starts[u + 1]] for u in contributors]))
            if page % parts == part and page // parts < len(shared):
                shared[page // parts] = 0
            least = np.partition(shared, -places)[-places] if len(shared) > places else 1
            best = np.flatnonzero(shared >= max(least, 1))
            best = best[np.argsort(-shared[best], kind="stable")[:places]]
            found.append((np.full(len(best), page), best * parts + part, shared[best]))
        columns = [np.concatenate(c).astype("int64") for c in zip(*found)]
        return pa.table(columns, names=["page", "related", "shared"])

    best = dealt.groupBy("block", "part").applyInArrow(closest, "page long, related long, shared long")
    order = Window.partitionBy("page").orderBy(F.desc("shared"), "related")
    ranked = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
    ranked = ranked.join(titles.withColumnRenamed("idx", "page"), "page")
    related = titles.select(F.col("page_title").alias("related_title"), F.col("idx").alias("related"))
    return ranked.join(related, "related").select("page_title", "place", "related_title", "shared")

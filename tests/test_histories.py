"""Jobs over histories and post streams: against SQL on the tables, and on small rows made up here."""

import pytest
from pyspark.sql import functions as F

from tessera.functions import regex as rx
from tessera.operators import aggregates as agg
from tessera.plans import entities, game, history_sql, text, wiki
from tessera.sources import collections
from tessera.sources import messages as msg
from tessera.streaming import hashtags, hashtags_sql, logs
from tests.compare import assert_same

CASES = [
    (entities.entity_version_history, history_sql.ENTITY_VERSIONS),
    (entities.entity_store_diff, history_sql.STORE_CHANGES_IN_FEBRUARY),
    (entities.key_column_report, history_sql.REVISION_KEY_COLUMNS),
    (wiki.page_documents, history_sql.PAGE_DOCUMENTS),
    (wiki.related_pages, history_sql.RELATED_PAGES),
    (text.file_catalogue, history_sql.FILE_CATALOGUE),
    (game.user_retention, history_sql.USER_RETENTION),
    (game.hour_completeness, history_sql.HOUR_COMPLETENESS),
    (hashtags.hashtag_pane_files, hashtags_sql.PANE_COUNTS),
    (hashtags.trending_hashtags, hashtags_sql.TRENDS),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_equals_sql(spark, job, sql, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize(("job", "sql"), CASES[-2:], ids=["panes", "trends"])
def test_post_streams_cut_and_resumed_give_the_same(spark, sf01, tmp_path, job, sql):
    """Posts come in four files in any order, the last two after the first run has ended."""
    posts = spark.read.parquet(f"{sf01}/hashtag_posts.parquet").withColumn("part", F.pmod(F.xxhash64("post_id"), F.lit(4)))
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in range(4):
        posts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{source}/hashtag_posts.parquet")
        if part % 2:
            result = job(spark, source, output=out, max_files_per_trigger=1)
    assert_same(result, sql, sf01)
    assert_same(job(spark, source, output=out), sql, sf01)


def test_dropped_posts_are_counted(spark, sf01, tmp_path):
    hashtags.hashtag_pane_files(spark, sf01, output=str(tmp_path / "p"))
    posts = spark.read.parquet(f"{sf01}/hashtag_posts.parquet")
    late = posts.where(F.col("arrival_ts") > hashtags.window_start("event_ts") + F.expr("interval 70 minutes")).count()
    assert late == spark.read.parquet(str(tmp_path / "p" / "dropped")).agg(F.sum("posts")).first()[0] > 0


def test_text_ranges_hold_equal_shares_whatever_the_skew(spark):
    values = ["é", "Z", "a", "", "zz", "b c"] * 30 + ["heavy"] * 70 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "t string").repartition(7)
    ordered = sorted((v for v in values if v is not None), key=lambda v: v.encode())
    assert agg.text_quantiles(df, "t", 10) == [ordered[min(len(ordered) - 1, i * len(ordered) // 10)] for i in range(11)]
    assert agg.text_quantiles(df.where("t is null"), "t", 10) == []


def test_title_ranges_are_written_apart(spark, sf01, tmp_path):
    ranges = wiki.title_range_export(spark, sf01, output=str(tmp_path / "r")).orderBy("range_no").collect()
    revs = wiki.read_revisions(spark, sf01)
    assert len(ranges) == 10 and sum(r.revisions for r in ranges) == revs.count()
    for r in ranges:
        inside = (F.col("page_title") >= r.from_title) & ((F.col("page_title") < r.to_title) | F.lit(r.range_no == 9))
        expected = revs.where(inside)
        if r.revisions:
            written = spark.read.parquet(str(tmp_path / "r" / f"range_no={r.range_no}"))
            assert written.columns == revs.columns and written.exceptAll(expected).isEmpty()
        assert r.revisions == expected.count()


def test_next_value_crosses_stretches_and_null_keys(spark):
    rows = [("a", 1), ("a", 2), ("a", 35), (None, 3), (None, 12), ("b", 4)]
    df = spark.createDataFrame([(k, n, f"v{n}") for k, n in rows], "k string, n long, v string")
    got = {r.n: r.later for r in entities.with_next(df, ["k"], "n", "v", "later", width=10).collect()}
    assert got == {1: "v2", 2: "v35", 35: None, 3: "v12", 12: None, 4: None}


def test_columns_are_named_by_the_patterns_groups(spark):
    df = spark.createDataFrame([("k-17",), ("x17",), (None,)], "t string")
    pattern = r"(?<word>[a-z(])\-(?:(\d))(?<rest>\d+)(?<!x)"
    assert rx.named_groups(pattern) == {"word": 1, "rest": 3}
    assert [tuple(r) for r in rx.matches(df, "t", pattern).collect()] == [("k-17", "k", "7")]
    assert rx.find(df, "t", r"(?<digits>\d+)").columns == ["t", "digits"]


def test_attributes_are_unique_and_sorted(spark):
    kind = "id long, attributes array<struct<key string, value string>>"
    rows = [(1, [("b", "1"), ("a", None), (None, "x"), ("b", "2"), ("id", "old")]), (2, None)]
    df = spark.createDataFrame(rows, kind)
    got = df.select(msg.with_attributes(df, {"id": F.col("id")}).alias("a")).collect()
    assert [[tuple(a) for a in r.a] for r in got] == [[("a", None), ("b", "1"), ("id", "1")], [("id", "2")]]


def test_republished_plays_come_once_over_many_batches(spark, sf01, tmp_path):
    log = spark.read.parquet(f"{sf01}/game_messages.parquet")
    log.repartition(3).write.parquet(str(tmp_path / "in" / "game_messages.parquet"))
    sent = logs.republish_plays(spark, str(tmp_path / "in"), output=str(tmp_path / "out"), max_files_per_trigger=1)
    ids = sent.select(msg.attribute("msg_id").cast("long").alias("msg_id"), msg.attribute("timestamp_ms").cast("long").alias("event_ms"))
    expected = game.parse_plays(log).select("msg_id", "event_ms").distinct()
    assert sent.count() == expected.count() and ids.exceptAll(expected).isEmpty()


def test_documents_are_replaced_by_id(spark, tmp_path):
    folder = str(tmp_path / "c")
    assert collections.read_documents(spark, folder) is None
    kind = "id string, own struct<n int>"
    collections.write_documents(spark.createDataFrame([("a", (1,)), ("b", (2,))], kind), folder, "id")
    for _ in range(2):
        collections.write_documents(spark.createDataFrame([("b", (3,)), ("c", (4,))], kind), folder, "id")
    assert {(r.id, r.own.n) for r in collections.read_documents(spark, folder).collect()} == {("a", 1), ("b", 3), ("c", 4)}
    assert collections.read_documents(spark, folder, "own.n > 3").count() == 1


def test_key_columns_of_small_tables(spark):
    rows = spark.createDataFrame([("a", 1.0, None), ("A", 1.0, None), ("", None, None), ("a ", 2.0, None)], "`odd.name` string, x double, y int")
    got = {r.column_name: tuple(r)[1:] for r in entities.key_column_losses(rows).collect()}
    assert got == {"odd.name": (0, 4, 1, 0), "x": (1, 2, 2, 2), "y": (4, 0, 0, 4)}
    assert {tuple(r)[1:] for r in entities.key_column_losses(rows.limit(0)).collect()} == {(0, 0, 0, 0)}


def test_store_diff_of_few_changes(spark, tmp_path):
    # made up for the test: per key, changes before February and in it
    same, other = '{"label":"a","rank":1,"tags":["x","y"]}', '{"rank":2,"label":"a","tags":["y","x"]}'
    changes = [
        ("kept", "01-05", "upsert", same), ("kept", "02-05", "UPSERT", '{"tags":["x","y"],"rank":1,"label":"a","score":null}'),
        ("changed", "01-05", "upsert", same), ("changed", "02-05", "upsert", other),
        ("passing", "02-05", "upsert", same), ("passing", "02-06", "delete", None),
        ("back", "01-05", "upsert", same), ("back", "02-05", "delete", None), ("back", "02-06", "upsert", same),
        ("gone", "01-05", "upsert", same), ("gone", "02-05", "Delete", None), ("gone", "03-05", "upsert", same),
        ("new", "02-05", "upsert", same), (None, "02-05", "upsert", same),
    ]
    rows = [(i, f"2025-{day} 00:00:00", None, "K", key, op, p) for i, (key, day, op, p) in enumerate(changes)]
    log = spark.createDataFrame(rows, "seq long, commit_ts string, namespace string, kind string, key_name string, op string, properties string")
    log.withColumn("commit_ts", F.col("commit_ts").cast("timestamp")).write.parquet(str(tmp_path / "entity_mutations.parquet"))
    got = {r.key_name: (r.change, r.changed_properties) for r in entities.entity_store_diff(spark, str(tmp_path)).collect()}
    assert got == {"changed": ("changed", ["rank", "tags"]), "gone": ("removed", []), "new": ("added", [])}


def test_related_pages_of_busy_contributors_in_blocks(spark, tmp_path):
    """Two contributors of all 300 pages would make 180,000 pairs; only five rows a page may leave the counting tasks."""
    edits = [(u, f"page {p:03}") for u in ("a", "b") for p in range(300)] + [("c", "page 007"), ("c", "page 250"), ("d", "page 007"), (None, "x")]
    spark.createDataFrame(edits, "contributor_username string, page_title string").write.parquet(str(tmp_path / "wiki_revisions.parquet"))
    for sizes in ({}, {"blocks": 3, "block_edits": 100}):
        related = wiki.related_pages(spark, str(tmp_path), **sizes)
        assert_same(related, history_sql.RELATED_PAGES, str(tmp_path))
        assert "SortMergeJoin [contributor_username" not in related._jdf.queryExecution().toString()

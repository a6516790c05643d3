"""Operators on small rows built by the tests (window assignment, sessions, joins, routing, regex...)."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions import regex as rx
from tessera.functions.schema import coerce_by_schema
from tessera.functions.udf import CombineFn, combine_per_key, expand_ranges, par_do
from tessera.operators import aggregates as agg
from tessera.operators import joins, rows
from tessera.operators import windows as win
from tessera.plans import contacts, game, text

MS = 1_000


def _ts_frame(spark, millis):
    return spark.createDataFrame([(m,) for m in millis], "ms long").withColumn("ts", F.timestamp_millis("ms"))


def _assign(df):
    out = {}
    for r in df.collect():
        key = (int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
        out.setdefault(key, []).append(r.ms)
    return {k: sorted(v) for k, v in out.items()}


def test_fixed_windows(spark):
    df = _ts_frame(spark, [1, 2, 5, 9, 10, 11, 100])
    assert _assign(win.fixed_windows(df, "ts", 10 * MS)) == {(0, 10): [1, 2, 5, 9], (10, 20): [10, 11], (100, 110): [100]}
    assert _assign(win.fixed_windows(df, "ts", 10 * MS, 5 * MS)) == {(-5, 5): [1, 2], (5, 15): [5, 9, 10, 11], (95, 105): [100]}


def test_sliding_windows(spark):
    df = _ts_frame(spark, [1, 2, 5, 9, 10, 11])
    assert _assign(win.sliding_windows(df, "ts", 10 * MS, 5 * MS)) == {
        (-5, 5): [1, 2],
        (0, 10): [1, 2, 5, 9],
        (5, 15): [5, 9, 10, 11],
        (10, 20): [10, 11],
    }
    # a period longer than the size leaves gaps between windows
    gaps = _assign(win.sliding_windows(_ts_frame(spark, [0, 4, 5, 9, 10]), "ts", 5 * MS, 10 * MS))
    assert gaps == {(0, 5): [0, 4], (10, 15): [10]}


def test_sliding_aggregate_matches_expansion(spark):
    df = _ts_frame(spark, [1, 2, 5, 9, 10, 11, 37, 41]).withColumn("k", F.lit("a"))
    direct = win.sliding_windows(df, "ts", 10 * MS, 5 * MS).groupBy("k", "window_start", "window_end").agg(F.sum("ms").alias("s"))
    panes = win.sliding_aggregate(df, ["k"], "ts", 10 * MS, 5 * MS, {"p": F.sum("ms")}, {"s": F.sum("p")})
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, panes.collect()))


@pytest.mark.parametrize(
    "millis,expected",
    [
        ([0, 10, 101], [(0, 10), (10, 20), (101, 111)]),  # touching windows stay apart
        ([1, 15, 30, 100, 101, 95, 22, 10], [(1, 40), (95, 111)]),
    ],
)
def test_sessions(spark, millis, expected):
    df = _ts_frame(spark, millis).withColumn("k", F.lit("u"))
    for bucket in (7 * MS, 1_000_000 * MS):  # sessions crossing bucket edges are stitched
        s = win.sessions(df, ["k"], "ts", 10 * MS, bucket_us=bucket).collect()
        got = sorted(
            (int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
            for r in s
        )
        assert got == expected


def test_user_sessions_split_at_exact_gap(spark):
    # made up for the test: Ines pauses for exactly an hour, Olek for a second less
    edits = [(100, "Ines"), (700, "Ines"), (4300, "Ines"), (50, "Olek"), (3649, "Olek"), (9_000_000, "Ines")]
    revs = spark.createDataFrame(edits, "ts_seconds long, contributor_username string")
    from tessera.plans import wiki

    s = sorted((r.user, r.n) for r in wiki.contributor_sessions(revs).collect())
    assert s == [("Ines", 1), ("Ines", 1), ("Ines", 2), ("Olek", 2)]


def test_merge_intervals(spark):
    df = spark.createDataFrame([("p", 0, 10), ("p", 5, 12), ("p", 12, 20), ("p", 30, 31), ("q", 0, 1)], "k string, s long, e long")
    df = df.select("k", F.timestamp_seconds("s").alias("s"), F.timestamp_seconds("e").alias("e"))
    got = sorted((r.k, r.interval_start.second, r.interval_end.second, r.n) for r in win.merge_intervals(df, ["k"], "s", "e", bucket_us=7_000_000).collect())
    assert got == [("p", 0, 12, 2), ("p", 12, 20, 1), ("p", 30, 31, 1), ("q", 0, 1, 1)]


def test_calendar_windows(spark):
    d = spark.createDataFrame([("2024-01-01",), ("2024-01-07",), ("2024-01-08",), ("2024-06-30",), ("2024-07-01",), ("2024-02-29",)], "d string")
    d = d.select(F.to_date("d").alias("d"))
    out = d.select(
        "d",
        win.calendar_weeks_start("d", 1).alias("week"),
        win.calendar_months_start("d", 1).alias("month"),
        win.calendar_months_start("d", 3).alias("quarter"),
        win.calendar_years_start("d", 1, 7, 1).alias("season"),
    ).collect()
    by = {r.d.isoformat(): r for r in out}
    assert by["2024-01-07"].week.isoformat() == "2024-01-01" and by["2024-01-08"].week.isoformat() == "2024-01-08"
    assert by["2024-02-29"].month.isoformat() == "2024-02-01" and by["2024-02-29"].quarter.isoformat() == "2024-01-01"
    assert by["2024-06-30"].season.isoformat() == "2023-07-01" and by["2024-07-01"].season.isoformat() == "2024-07-01"


def test_local_calendar_days(spark):
    # 2025-03-09 is a 23-hour day in Los Angeles
    df = spark.createDataFrame([("2025-03-09 12:00:00",)], "t string").select(F.to_timestamp("t").alias("ts"))
    r = win.calendar_days(df, "ts", "America/Los_Angeles").first()
    assert (r.window_end - r.window_start) == dt.timedelta(hours=23)


def test_keyed_join_fillers_keep_real_nulls(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", None)], "key string, lv long")
    right = spark.createDataFrame([("a", "x"), ("c", None), ("d", "y")], "key string, rv string")
    got = sorted(map(tuple, joins.keyed_join(left, right, ["key"], "left", right_fill={"rv": ""}).collect()), key=str)
    assert got == sorted([("a", 1, "x"), ("a", 2, "x"), ("b", 3, ""), ("c", None, None)], key=str)
    full = sorted(map(tuple, joins.keyed_join(left, right, ["key"], "full", {"lv": -1}, {"rv": ""}).collect()), key=str)
    assert ("d", -1, "y") in full and ("b", 3, "") in full


def test_co_group_and_side_inputs(spark):
    a = spark.createDataFrame([("k", 1), ("k", 2), ("j", 3)], "key string, v long")
    b = spark.createDataFrame([("k", "x")], "key string, w string")
    g = {r.key: r for r in joins.co_group({"a": a, "b": b}, ["key"]).collect()}
    assert sorted(x.v for x in g["k"].a) == [1, 2] and [x.w for x in g["j"].b] == []
    with pytest.raises(Exception):
        joins.co_group({"a": a}, ["key"]).select(joins.co_group_only("a")).collect()
    one = spark.createDataFrame([(5,)], "x long")
    assert spark.range(2).select(joins.side_singleton(one, "x").alias("s")).first().s == 5
    with pytest.raises(Exception):
        spark.range(2).select(joins.side_singleton(one.union(one), "x")).collect()
    dup = spark.createDataFrame([("k", "n1"), ("k", "n2")], "code string, name string")
    with pytest.raises(Exception):
        joins.unique_map_side(dup, "code", "name").collect()


def test_approx_quantiles_fixture(spark):
    nums = spark.range(0, 101).select(F.col("id").cast("int").alias("v"))
    assert nums.agg(agg.approx_quantiles("v", 5).alias("q")).first().q == [0, 25, 50, 75, 100]
    one = spark.createDataFrame([(389,)], "v int")
    assert one.agg(agg.approx_quantiles("v", 5).alias("q")).first().q == [389] * 5


def test_approx_unique_exact_when_small(spark):
    df = spark.range(0, 500).select((F.col("id") % 300).alias("v"))
    assert df.agg(agg.approx_unique("v", 1024).alias("n")).first().n == 300.0
    with pytest.raises(ValueError):
        agg.approx_unique("v", 8)


def test_top_completions_per_prefix(spark):
    words = ["maple"] * 3 + ["marsh"] * 2 + ["moss", "fern", "fern", "fjord"]
    counts = spark.createDataFrame([(w,) for w in words], "word string").groupBy("word").count()
    top = {r.prefix: [(c.word, c["count"]) for c in r.completions] for r in text.autocomplete_from_counts(counts, 2).collect()}
    assert top["m"] == [("maple", 3), ("marsh", 2)] and top["mo"] == [("moss", 1)]
    assert top["f"] == [("fern", 2), ("fjord", 1)]


def test_tf_idf_of_four_small_documents(spark):
    rows = [("p", "oak elm ash elm"), ("q", "oak ash"), ("r", "oak fir"), ("s", "oak")]
    got = {(r.uri, r.word): r.tf_idf for r in text.tf_idf_of(spark.createDataFrame(rows, "uri string, line string")).collect()}
    assert all(got[(uri, "oak")] == 0 for uri, _ in rows)
    assert got[("p", "elm")] == pytest.approx(2 / 4 * math.log(4)) and got[("r", "fir")] == pytest.approx(1 / 2 * math.log(4))
    assert got[("p", "ash")] == pytest.approx(1 / 4 * math.log(2)) and got[("q", "ash")] == pytest.approx(1 / 2 * math.log(2))


def test_user_totals_skip_bad_payloads(spark):
    # made up for the test: five plays, one without a number as its time, one with too few fields
    lines = [
        "petra,Harbour,7,1741000000000,x", "petra,Harbour,-2,1741000060000", "jun , Harbour ,40,1741000000000,x",
        "sol,Quarry,5,1741000000000,", "sol,Quarry,6,1741003600000,x", "sol,Quarry,9,noon,x", "sol;Quarry;9",
    ]
    msgs = spark.createDataFrame([(i, dt.datetime(2025, 3, 3), p) for i, p in enumerate(lines)], "msg_id long, publish_ts timestamp, payload string")
    plays = game.parse_plays(msgs)
    assert {r.user: r.total_score for r in game.user_totals(plays).collect()} == {"petra": 5, "jun": 40, "sol": 11}
    assert {r.payload for r in game.bad_payloads(msgs).collect()} == set(lines[5:])


def test_spammy_users_score_far_above_the_mean(spark):
    # nine users with 10 points and one with 90: the mean is 18, so only scores above 45 count as spam
    scores = [(f"player{i}", 10) for i in range(9)] + [("clicker", 90)]
    hour = dt.datetime(2025, 3, 3, 8), dt.datetime(2025, 3, 3, 9)
    uws = spark.createDataFrame([(*hour, u, "Harbour", s) for u, s in scores], "window_start timestamp, window_end timestamp, user string, team string, score long")
    assert [(r.user, r.total_score) for r in game.spammy_from_scores(uws).collect()] == [("clicker", 90)]


def test_merged_contacts_keep_repeats_and_gaps(spark):
    # made up for the test: Ada has two equal addresses, Bo only a phone, Cy everything
    entries = [("email", "Ada", "ada@example.org"), ("email", "Ada", "ada@example.org"), ("phone", "Bo", "555-0101"),
               ("email", "Cy", "cy@example.org"), ("phone", "Cy", "555-0102"), ("snailmail", "Cy", "3 Quay")]
    df = spark.createDataFrame(entries, "book string, name string, value string")
    merged = {r.name: (r.emails, r.phones, r.addresses) for r in contacts.merged_contacts_of(df).collect()}
    assert merged == {
        "Ada": (["ada@example.org"] * 2, [], []),
        "Bo": ([], ["555-0101"], []),
        "Cy": (["cy@example.org"], ["555-0102"], ["3 Quay"]),
    }


def test_league_points_fixture(spark):
    recs = spark.createDataFrame(
        [('{"host": ["Scotland", 1], "guest": ["England", 0]}',), ('{"guest": ["Wales", 1], "host": ["England", 2]}',),
         ('{"host": ["Wales", 0], "guest": ["Scotland", 2], "extra": 1}',)],
        "record string",
    )
    m = contacts.parse_matches(recs).collect()
    assert len(m) == 3 and m[1].host_team == "England" and m[1].guest_goals == 1
    with pytest.raises(Exception):
        contacts.parse_matches(spark.createDataFrame([('{"host": ["A", 1]}',)], "record string")).collect()


def test_java_split_and_regex(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,",), ("x",)], "s string")
    got = [r.p for r in df.select(rx.java_split("s", ",").alias("p")).collect()]
    assert got == [["a", "", "b"], [""], [], ["x"]]
    got_re = [r.p for r in df.select(rx.java_split("s", ",+").alias("p")).collect()]
    assert got_re == [["a", "b"], [""], [], ["x"]]
    t = spark.createDataFrame([("ab@x.com and cd@y.com",), ("no mail",)], "v string")
    assert [r.m for r in t.select(rx.replace_first("v", r"[^@\s]+@", "***@").alias("m")).collect()] == ["***@x.com and cd@y.com", "no mail"]
    assert rx.all_matches(spark.createDataFrame([("a1",), ("b22x",)], "s string"), "s", r"([a-z])([0-9]+)").first().groups == ["a1", "a", "1"]
    kv = rx.find_kv(spark.createDataFrame([("k=v;z=w",)], "s string"), "s", r"(\w)=(\w)", 1, 2).first()
    assert (kv.key, kv.value) == ("k", "v")
    assert rx.find_all(spark.createDataFrame([("xx a1 b2",)], "s string"), "s", r"([a-z])([0-9])").first().groups == ["a1", "a", "1"]


def test_routing(spark):
    df = spark.range(10)
    parts = rows.partition(df, 3, F.col("id") % 3)
    assert [sorted(r.id for r in p.collect()) for p in parts] == [[0, 3, 6, 9], [1, 4, 7], [2, 5, 8]]
    with pytest.raises(Exception):
        rows.partition(df, 2, F.col("id") % 3)[0].collect()
    outs = rows.multi_output(df, F.when(F.col("id") < 3, "small").otherwise("big"), {"small": None, "big": [F.col("id") * 2]})
    assert outs["small"].count() == 3 and outs["big"].columns == ["(id * 2)"]
    dups = spark.createDataFrame([("a", 2), ("a", 1), ("b", 5)], "k string, v long")
    assert sorted(map(tuple, rows.distinct_by(dups, ["k"], [F.col("v")]).collect())) == [("a", 1), ("b", 5)]


def test_group_into_batches(spark):
    df = spark.range(0, 1005).select(F.lit("hot").alias("k"), F.col("id").alias("v"))
    sizes = sorted(len(r.batch) for r in agg.group_into_batches(df, ["k"], 100, ["v"], ["v"], rows_per_task=150).collect())
    assert sizes == [5] + [100] * 10  # the hot key is numbered in 7 sub-groups of at most 150 rows
    both = df.unionByName(spark.range(0, 3).select(F.lit("cold").alias("k"), F.col("id").alias("v")))
    got = sorted((r.k, len(r.batch)) for r in agg.group_into_batches(both, ["k"], 100, ["v"], ["v"], rows_per_task=150).collect())
    assert got == [("cold", 3), ("hot", 5)] + [("hot", 100)] * 10


def test_dense_index(spark):
    idx = sorted(r.idx for r in agg.dense_index(spark.range(0, 777).select(F.col("id").cast("string").alias("s")), ["s"], 13).collect())
    assert idx == list(range(777))


def test_user_functions(spark):
    def process(batch: pd.DataFrame, ctx) -> pd.DataFrame:
        return pd.DataFrame({"id": batch["id"] * ctx})

    out = par_do(spark.range(10, numPartitions=2), process, "id long", setup=lambda: 3)
    assert sorted(r.id for r in out.collect()) == [3 * i for i in range(10)]
    mean = CombineFn(
        create=lambda: (0, 0),
        add=lambda acc, g: (acc[0] + int(g["v"].sum()), acc[1] + len(g)),
        merge=lambda accs: (sum(a[0] for a in accs), sum(a[1] for a in accs)),
        extract=lambda acc: {"mean": acc[0] / acc[1]},
    )
    df = spark.range(0, 100, numPartitions=4).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    got = {r.k: r.mean for r in combine_per_key(df, ["k"], mean, "k long, mean double").collect()}
    want = {r.k: r.m for r in df.groupBy("k").agg(F.avg("v").alias("m")).collect()}
    assert got == pytest.approx(want)
    ranges = spark.createDataFrame([(0, 25), (5, 5)], "start long, end long")
    chunks = sorted((r.chunk_start, r.chunk_end) for r in expand_ranges(ranges, "start", "end", 10).collect())
    assert chunks == [(0, 10), (10, 20), (20, 25)]


def test_coerce_by_schema(spark):
    df = spark.createDataFrame([(1, 1.5, "TRUE", "x"), (None, None, "yes", None)], "a long, b double, c string, d string")
    out = coerce_by_schema(df, {"a": "INTEGER", "b": "FLOAT", "c": "BOOLEAN", "d": "STRING"}).collect()
    assert out[0].c is True and out[1].c is False and out[1].a is None
    with pytest.raises(Exception):
        coerce_by_schema(spark.createDataFrame([(2**40,)], "a long"), {"a": "INTEGER"}).collect()


def test_entity_store_upserts_are_idempotent(spark, tmp_path):
    from tessera.sources import entities as es

    store = str(tmp_path / "store")
    ents = spark.createDataFrame([("ns", "K", "a", 1), ("ns", "K", "b", 2)], "key_namespace string, key_kind string, key_name string, v long")
    first = sorted(map(tuple, es.upsert_entities(spark, store, ents).collect()))
    second = sorted(map(tuple, es.upsert_entities(spark, store, ents).collect()))
    assert first == second
    field = [f for f in es.read_entities(spark, store, "ns", "K").schema.fields if f.name == "v"][0]
    assert field.metadata.get("indexed") is False
    es.delete_entities(spark, store, ents.where("key_name = 'a'"))
    assert [r.key_name for r in es.read_entities(spark, store, "ns", "K").collect()] == ["b"]
    with pytest.raises(Exception):
        es.upsert_entities(spark, store, spark.createDataFrame([("ns", "K", None, 1)], ents.schema))


def test_blob_chunks_round_trip(spark, tmp_path):
    import os

    from tessera.sources import blobs

    folder = tmp_path / "blobs"
    folder.mkdir()
    payloads = {"one.bin": b"x", "small.bin": b"abc", "big.bin": os.urandom(10_000)}  # random bytes made up for the test
    for name, data in payloads.items():
        (folder / name).write_bytes(data)
    files = blobs.read_blob_files(spark, str(folder / "*.bin"))
    chunks = blobs.to_chunks(files, 4096)
    assert {(r.file_name, r.chunk_no) for r in chunks.select("file_name", "chunk_no").collect()} >= {("big.bin", 2)}
    store = str(tmp_path / "store")
    blobs.write_blobs(files, store, 4096)
    back = {r.file_name: bytes(r.content) for r in blobs.read_blobs(spark, store).collect()}
    assert back == payloads
    assert [r.file_name for r in blobs.read_blobs(spark, store, ["small.bin"]).collect()] == ["small.bin"]


def test_replace_first_with_groups(spark):
    df = spark.createDataFrame([("xaabb",)], "s string")
    first = [rx.replace_first("s", r"([a-z])\1", r) for r in ("-", "<$1>", "[$0]", r"\$1")]
    assert list(df.select(*first).first()) == ["x-bb", "x<a>bb", "x[aa]bb", "x$1bb"]


def test_extreme_event_times_do_not_fail(spark):
    import datetime as dt

    # made-up payloads: the second carries an event time far outside any calendar
    msgs = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 3), "u,t,5,1740960570354"), (2, dt.datetime(2025, 3, 3), "u,t,6,9223372036854775807")],
        "msg_id long, publish_ts timestamp, payload string",
    )
    got = {r.msg_id: r.event_ts for r in game.parse_plays(msgs).collect()}
    assert got[1] is not None and got[2] is None

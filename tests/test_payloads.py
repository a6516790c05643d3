"""Binary payloads: known bytes, round trips with odd values, malformed payloads and whole tables."""

import os

from pyspark.sql import functions as F

from tessera.functions.payloads import decode_payloads, encode_payloads
from tessera.streaming import logs

PLAY = "user string, team string, score int, event_ms bigint"
ALL = "name string, n int, m bigint, flag boolean, x double"


def test_known_bytes(spark):
    # by hand: 150 is 96 01 in groups of seven bits; Avro doubles numbers first, so that 75 is 96 01 there
    rows = spark.createDataFrame([(bytes.fromhex("0a0261621896" + "01"), bytes.fromhex("046162009601" + "01"))], "p binary, a binary")
    got = rows.select(decode_payloads(F.col("p"), "protobuf", PLAY).alias("p"), decode_payloads(F.col("a"), "avro", PLAY).alias("a")).first()
    assert tuple(got.p) == ("ab", "", 150, 0)
    assert tuple(got.a) == ("ab", "", 75, -1)


def test_round_trip_of_odd_values(spark):
    rows = [
        ("", 0, 0, False, 0.0),
        ("Zoë 🎲", -1, -(2**63), True, -0.0),
        ("x" * 70_000, 2**31 - 1, 2**63 - 1, False, 1e300),
        ("\n", -(2**31), 64, True, float("inf")),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)] + [(9, None)], f"id int, r struct<{ALL.replace(' ', ':').replace(',:', ',')}>")
    for encoding in ("avro", "protobuf"):
        back = df.select("id", encode_payloads(F.col("r"), encoding, ALL).alias("p")).select("id", "p", decode_payloads(F.col("p"), encoding, ALL).alias("r"))
        got = {r.id: r for r in back.collect()}
        assert [repr(tuple(got[i].r)) for i in range(4)] == [repr(r) for r in rows[:4]]
        assert tuple(got[4].r) == rows[0]  # null fields become defaults
        assert got[9].p is None and got[9].r is None
        assert encoding == "avro" or got[0].p == b""


def test_malformed_payloads_are_null_and_leave_others_alone(spark):
    good = bytes.fromhex("0461620002" + "02")
    # made up for the test: cut short, too long, a length beyond the end, a negative length, a number without end
    bad = [good[:-1], good + b"\0", b"\x7e\x61", b"\x03\0\0\0", b"\xff" * 12, b""]
    df = spark.createDataFrame([(i, p) for i, p in enumerate([good, *bad, good])], "id int, p binary").coalesce(1)
    got = {r.id: r.r for r in df.select("id", decode_payloads(F.col("p"), "avro", PLAY).alias("r")).collect()}
    assert tuple(got[0]) == tuple(got[7]) == ("ab", "", 1, 1)
    assert all(got[i] is None for i in range(1, 7))


def test_protobuf_passes_over_unknown_fields_and_keeps_the_last_of_repeated_ones(spark):
    # field 9 as a number, a text and four bytes; then field 3 twice
    payload = bytes.fromhex("4805" + "4a0178" + "4d00000000" + "1801" + "1807")
    df = spark.createDataFrame([(payload,), (b"\x1b",), (b"\x0a\x05a",)], "p binary").coalesce(1)
    got = [r.r for r in df.select(decode_payloads(F.col("p"), "protobuf", PLAY).alias("r")).collect()]
    assert tuple(got[0]) == ("", "", 7, 0) and got[1:] == [None, None]


def test_every_message_of_a_table_gives_its_own_bytes_again(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    messages = spark.read.parquet(folder + "/binary_messages.parquet")
    plays = logs.binary_plays(spark, folder)
    assert plays.count() == messages.count() and plays.where("user is null or event_ts is null").isEmpty()
    for encoding in ("avro", "protobuf"):
        own = messages.where(F.col("encoding") == encoding)
        again = encode_payloads(decode_payloads(F.col("payload"), encoding, PLAY), encoding, PLAY)
        assert own.where("payload is not null").select("payload", again.alias("again")).where("not payload <=> again").isEmpty()
    # the Avro form of all plays reads as the same plays
    again = plays.select("user", "team", "score", F.unix_millis("event_ts").alias("event_ms"), decode_payloads(F.col("avro"), "avro", PLAY).alias("r"))
    assert again.where("struct(user, team, score, event_ms) <> r or r is null").isEmpty()

"""Randomized checks of the two-level session and interval algorithms against a direct computation."""

import random

from pyspark.sql import functions as F

from tessera.operators import windows as win


def _brute_sessions(times_by_key, gap):
    out = []
    for k, times in times_by_key.items():
        times = sorted(times)
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last >= gap:
                out.append((k, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last + gap, n))
    return sorted(out)


def _brute_merge(intervals_by_key):
    out = []
    for k, ivs in intervals_by_key.items():
        ivs = sorted(ivs)
        s, e = ivs[0]
        n = 1
        for a, b in ivs[1:]:
            if a < e:
                e = max(e, b)
                n += 1
            else:
                out.append((k, s, e, n))
                s, e, n = a, b, 1
        out.append((k, s, e, n))
    return sorted(out)


def test_sessions_match_direct_computation(spark):
    rng = random.Random(7)
    rows = []
    for k in ["hot", "a", "b", "c"]:
        n = 400 if k == "hot" else 30
        base = 0
        for _ in range(n):
            base += rng.choice([0, 1, 3, 5, 9, 10, 11, 25])  # equal times, gaps below, at and above 10
            rows.append((k, base))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, s long").withColumn("ts", F.timestamp_seconds("s"))
    by_key = {}
    for k, s in rows:
        by_key.setdefault(k, []).append(s)
    expected = _brute_sessions(by_key, 10)
    for bucket_s in (7, 13, 100, 10_000):
        got = win.sessions(df, ["k"], "ts", 10_000_000, bucket_us=bucket_s * 1_000_000).collect()
        got = sorted(
            (r.k, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.n) for r in got
        )
        assert got == expected, f"bucket {bucket_s}"


def test_merge_intervals_match_direct_computation(spark):
    rng = random.Random(11)
    rows = []
    for k in ["hot", "x", "y"]:
        for _ in range(300 if k == "hot" else 25):
            a = rng.randrange(0, 2000)
            rows.append((k, a, a + rng.choice([1, 5, 10, 30])))
    df = spark.createDataFrame(rows, "k string, a long, b long").select(
        "k", F.timestamp_seconds("a").alias("s"), F.timestamp_seconds("b").alias("e")
    )
    by_key = {}
    for k, a, b in rows:
        by_key.setdefault(k, []).append((a, b))
    expected = _brute_merge(by_key)
    for bucket_s in (9, 50, 100_000):
        got = win.merge_intervals(df, ["k"], "s", "e", bucket_us=bucket_s * 1_000_000).collect()
        got = sorted((r.k, int(r.interval_start.timestamp()), int(r.interval_end.timestamp()), r.n) for r in got)
        assert got == expected, f"bucket {bucket_s}"


def _java_split(s: str, delim: str) -> list[str]:
    """Java's String.split on a literal delimiter: trailing empty pieces removed; no match keeps the input."""
    if delim not in s:
        return [s]
    parts = s.split(delim)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_java_split_matches_java_rule(spark):
    from tessera.functions import regex as rx

    rng = random.Random(3)
    samples = ["", ",", ",,", "a", "a,", ",a", "a,,b,,"] + [
        "".join(rng.choice("ab,") for _ in range(rng.randrange(0, 9))) for _ in range(200)
    ]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    fast = [r.p for r in df.select(rx.java_split("s", ",").alias("p")).collect()]
    general = [r.p for r in df.select(rx.java_split("s", "[,]").alias("p")).collect()]
    expected = [_java_split(s, ",") for s in samples]
    assert fast == expected and general == expected

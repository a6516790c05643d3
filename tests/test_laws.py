"""Jobs whose output is not fully determined, checked by the laws they promise against brute force."""

import json
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import contacts, game, text, wiki


def _plays(spark, folder):
    return game.plays(spark, folder)


def test_approx_unique_users_within_bound(spark, sf01):
    est = {r.team: r.distinct_users_estimate for r in game.approx_unique_users(spark, sf01).collect()}
    exact = {r.team: r.n for r in _plays(spark, sf01).groupBy("team").agg(F.count_distinct("user").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for team, n in exact.items():
        if n < 1024:
            assert est[team] == n
        else:
            assert abs(est[team] - n) <= 2 / math.sqrt(1024) * n


def test_approx_quantiles_ranks(spark, sf01):
    q = {r.team: r.quantiles for r in game.approx_score_quantiles(spark, sf01).collect()}
    scores = {}
    for r in _plays(spark, sf01).select("team", "score").collect():
        scores.setdefault(r.team, []).append(r.score)
    for team, values in scores.items():
        values.sort()
        got = q[team]
        assert len(got) == 5 and got == sorted(got)
        assert got[0] == values[0] and got[-1] == values[-1]
        n = len(values)
        for k, v in zip([0.25, 0.5, 0.75], got[1:4]):
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = k * (n - 1)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_user_play_batches_partition_plays(spark, odd):
    batches = game.user_play_batches(spark, odd, size=7).collect()
    per_user = {}
    for b in batches:
        per_user.setdefault(b.user, []).append([(e.event_ts, e.score) for e in b.batch])
    expected = Counter((r.user, r.event_ts, r.score) for r in _plays(spark, odd).collect())
    got = Counter()
    for user, lists in per_user.items():
        small = [x for x in lists if len(x) != 7]
        assert len(small) <= 1 and all(len(x) < 7 for x in small)
        for x in lists:
            got.update((user, t, s) for t, s in x)
    assert got == expected


def test_team_play_samples(spark, odd):
    sample = game.team_play_samples(spark, odd).collect()
    plays = _plays(spark, odd).collect()
    counts = Counter(r.team for r in plays)
    valid = Counter((r.team, r.user, r.score, r.event_ts) for r in plays)
    got = Counter(r.team for r in sample)
    assert got == Counter({t: min(5, n) for t, n in counts.items()})
    chosen = Counter((r.team, r.user, r.score, r.event_ts) for r in sample)
    assert all(valid[k] >= v for k, v in chosen.items())
    again = game.team_play_samples(spark, odd).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, sample))


def test_sample_plays(spark, sf01):
    sample = game.sample_plays(spark, sf01, n=1000).collect()
    plays = Counter(tuple(r) for r in _plays(spark, sf01).select("msg_id", "user", "team", "score", "event_ts").collect())
    assert len(sample) == min(1000, sum(plays.values()))
    chosen = Counter(tuple(r) for r in sample)
    assert all(plays[k] >= v for k, v in chosen.items())


def test_revision_user_sample(spark, sf01):
    revs = spark.read.parquet(f"{sf01}/wiki_revisions.parquet").where("contributor_username IS NOT NULL")
    kept = wiki.revision_user_sample(spark, sf01).collect()
    kept_users = {r.contributor_username for r in kept}
    per_user = Counter(r.contributor_username for r in revs.collect())
    assert Counter(r.contributor_username for r in kept) == Counter({u: per_user[u] for u in kept_users})
    assert sorted(map(tuple, kept)) == sorted(map(tuple, wiki.revision_user_sample(spark, sf01).collect()))
    if len(per_user) >= 1000:
        assert 0.07 <= len(kept_users) / len(per_user) <= 0.13


def test_sharded_word_count_files(spark, sf01):
    rows = text.sharded_word_count_files(spark, sf01).collect()
    shards = {r.shard for r in rows}
    assert shards <= {f"counts-{i:05d}-of-00005.txt" for i in range(5)}
    expected = Counter(f"{r.word}: {r['count']}" for r in text.word_count(spark, sf01).collect())
    assert Counter(r.line for r in rows) == expected


def test_framed_report_files(spark, odd):
    rows = game.framed_report_files(spark, odd).collect()
    files = {}
    for r in rows:
        files.setdefault(r.shard, []).append((r.line_no, r.line))
    assert len(files) == 3
    team_lines = Counter()
    for lines in files.values():
        lines.sort()
        assert lines[0][1] == "team,total_score" and lines[-1][1] == "# end"
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
        team_lines.update(line for _, line in lines[1:-1])
    expected = Counter(f"{r.team},{r.total_score}" for r in game.team_score(spark, odd).collect())
    assert team_lines == expected


def test_random_attach_picks_candidates(spark, sf01):
    corpus = spark.read.parquet(f"{sf01}/corpus_words.parquet")
    excluded = corpus.select("corpus").first()[0]
    out = contacts.random_attach(spark, sf01, exclude=excluded).collect()
    works = {r[0] for r in corpus.select("corpus").distinct().collect()} - {excluded}
    words = {r[0] for r in corpus.select("word").distinct().collect()}
    dates = corpus.select("corpus_date").distinct().count()
    assert len(out) == dates and len({r.group_id for r in out}) == dates
    assert all(r.corpus in works and r.word in words for r in out)


def test_random_attach_leaves_out_the_first_work_by_default(spark, sf01):
    names = {r[0] for r in spark.read.parquet(f"{sf01}/corpus_words.parquet").select("corpus").distinct().collect()}
    groups = spark.range(20 * len(names)).withColumnRenamed("id", "group_id")
    picked = {r.corpus for r in contacts.random_attach(spark, sf01, groups=groups).collect()}
    assert picked and picked <= names - {min(names)}


def test_bad_payload_count(spark, odd):
    report = {}
    game.user_score(spark, odd, report=report)
    msgs = spark.read.parquet(f"{odd}/game_messages.parquet")
    valid = game.plays(spark, odd).count()
    assert report["bad_payloads"] == msgs.count() - valid
    assert report["valid_plays"] == valid


def test_word_count_metrics_report(spark, odd):
    report = {}
    text.word_count_metrics(spark, odd, report=report)
    lines = [r.line for r in spark.read.parquet(f"{odd}/text_lines.parquet").collect()]
    words = [w for line in lines for w in re.findall(r"[A-Za-z']+", line)]
    assert report["empty_lines"] == sum(1 for x in lines if x == "")
    dist = report["word_lengths"]
    assert dist["count"] == len(words) and dist["sum"] == sum(map(len, words))
    assert dist["min"] == min(map(len, words)) and dist["max"] == max(map(len, words))

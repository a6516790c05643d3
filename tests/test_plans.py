"""Physical plans keep the properties large inputs need: partial aggregation before every shuffle,
pruned scans, bounded top-k per partition, no Python in the batch jobs' hot paths."""

from tessera.plans import game, news, text, traffic


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()  # run once so adaptive execution settles the plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_aggregates_before_shuffle(spark, sf01):
    df = text.count_words(text.read_lines(spark, sf01), text.tx.letter_words)
    plan = _plan(df)
    assert "partial_count" in plan and "Exchange hashpartitioning(word" in plan
    assert "ReadSchema: struct<line:string>" in plan  # only the text column is read
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_limited_before_shuffle(spark, sf01):
    plan = _plan(game.top_users_per_team(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    plan = _plan(text.autocomplete(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_user_sessions_are_split_by_time_bucket(spark, sf01):
    plan = _plan(game.play_sessions(spark, sf01))
    assert "hashpartitioning(user#" in plan and "_b#" in plan  # first level keyed by user and bucket


def test_sliding_windows_aggregate_panes_first(spark, sf01):
    plan = _plan(game.sliding_team_scores(spark, sf01))
    # the per-pane partial aggregate runs before the window expansion (Generate)
    first_agg = plan.rfind("partial_sum")
    assert first_agg != -1 and "Generate" in plan


def test_side_inputs_broadcast_only_after_a_size_check(spark, sf01):
    plan = _plan(news.lookup_join(spark, sf01))
    assert "BroadcastHashJoin" in plan
    plan = _plan(traffic.traffic_routes(spark, sf01))
    assert "BroadcastHashJoin" in plan

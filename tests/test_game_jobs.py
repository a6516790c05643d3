import pytest

from tessera.plans import game, game_sql
from tests.compare import assert_same

CASES = [
    (game.user_score, game_sql.USER_TOTALS),
    (game.team_score, game_sql.TEAM_TOTALS),
    (game.hourly_team_score, game_sql.HOURLY_TEAM_TOTALS_BETWEEN),
    (game.sliding_team_scores, game_sql.SLIDING_TEAM_TOTALS),
    (game.spammy_users, game_sql.SPAMMY_USERS),
    (game.spam_filtered_scores, game_sql.SPAM_FILTERED_TEAM_TOTALS),
    (game.play_sessions, game_sql.PLAY_SESSIONS),
    (game.mean_session_length, game_sql.MEAN_SESSION_MINUTES),
    (game.dropped_late_plays, game_sql.DROPPED_LATE_PLAYS),
    (game.local_day_team_scores, game_sql.LOCAL_DAY_TEAM_TOTALS),
    (game.top_users_per_team, game_sql.TOP_USERS_PER_TEAM),
    (game.team_score_stats, game_sql.TEAM_SCORE_STATS),
    (game.hourly_gap_fill, game_sql.HOURLY_GAP_FILL),
    (game.team_hour_share_of_day, game_sql.TEAM_HOUR_SHARE_OF_DAY),
    (game.latest_play_per_user, game_sql.LATEST_PLAY_PER_USER),
    (game.user_plays_sorted, game_sql.USER_PLAYS_SORTED),
    (game.partition_plays_by_band, game_sql.PLAYS_BY_BAND),
    (game.windowed_play_files, game_sql.WINDOWED_PLAYS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    table_dir = request.getfixturevalue(folder)
    assert_same(job(spark, table_dir), sql, table_dir)

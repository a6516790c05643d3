"""SQL (DuckDB dialect) stating what the game-log jobs return, used to test them on the same tables.

Each constant states what one job returns, over views named like the tables. ``VALID_PLAYS`` is the
shared parsing step: split on ',', trim each field, score a 32-bit and event time a 64-bit integer.
"""

VALID_PLAYS = r"""
WITH split_msgs AS (
    SELECT msg_id, publish_ts, payload, string_split(payload, ',') AS p FROM game_messages
), fields AS (
    SELECT msg_id, timezone('UTC', publish_ts) AS publish_ts, payload,
           trim(p[1], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS "user",
           trim(p[2], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS team,
           trim(p[3], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS score_text,
           trim(p[4], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS ms_text,
           len(p) AS n
    FROM split_msgs
), plays AS (
    SELECT msg_id, publish_ts, "user", team,
           CAST(score_text AS INTEGER) AS score,
           CAST(ms_text AS BIGINT) AS event_ms,
           make_timestamp(CAST(ms_text AS BIGINT) * 1000) AS event_ts
    FROM fields
    WHERE n >= 4
      AND regexp_full_match(score_text, '[+-]?[0-9]+') AND TRY_CAST(score_text AS INTEGER) IS NOT NULL
      AND regexp_full_match(ms_text, '[+-]?[0-9]+') AND TRY_CAST(ms_text AS BIGINT) IS NOT NULL
)
"""

USER_TOTALS = VALID_PLAYS + """
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM plays GROUP BY "user"
"""

TEAM_TOTALS = VALID_PLAYS + """
SELECT team, CAST(sum(score) AS BIGINT) AS total_score, count(*) AS plays FROM plays GROUP BY team
"""

HOURLY_TEAM_TOTALS_BETWEEN = VALID_PLAYS + """
SELECT team, time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(score) AS BIGINT) AS total_score
FROM plays
WHERE event_ts > TIMESTAMP '2025-03-05 00:00:00' AND event_ts < TIMESTAMP '2025-03-12 00:00:00'
GROUP BY ALL
"""

SLIDING_TEAM_TOTALS = VALID_PLAYS + """
, starts AS (
    SELECT team, score, time_bucket(INTERVAL 15 MINUTE, event_ts) - k * INTERVAL 15 MINUTE AS window_start, event_ts
    FROM plays, range(0, 4) AS r(k)
)
SELECT team, window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(sum(score) AS BIGINT) AS total_score
FROM starts WHERE event_ts < window_start + INTERVAL 1 HOUR
GROUP BY ALL
"""

SPAMMY_USERS = VALID_PLAYS + """
, per_user AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, "user", sum(score) AS total_score
    FROM plays GROUP BY ALL
), means AS (SELECT window_start, avg(total_score) AS m FROM per_user GROUP BY window_start)
SELECT p.window_start, p.window_start + INTERVAL 1 HOUR AS window_end, p."user", CAST(p.total_score AS BIGINT) AS total_score
FROM per_user p JOIN means USING (window_start)
WHERE p.total_score > 2.5 * m
"""

SPAM_FILTERED_TEAM_TOTALS = VALID_PLAYS + """
, per_user AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, "user", sum(score) AS total_score
    FROM plays GROUP BY ALL
), means AS (SELECT window_start, avg(total_score) AS m FROM per_user GROUP BY window_start),
spam AS (SELECT window_start, "user" FROM per_user JOIN means USING (window_start) WHERE total_score > 2.5 * m)
SELECT team, time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(score) AS BIGINT) AS total_score
FROM plays
WHERE NOT EXISTS (
    SELECT 1 FROM spam s WHERE s.window_start = time_bucket(INTERVAL 1 HOUR, plays.event_ts) AND s."user" = plays."user"
)
GROUP BY ALL
"""

_SESSIONS = """
, ordered AS (
    SELECT "user", event_ts, score,
           CASE WHEN lag(event_ts) OVER (PARTITION BY "user" ORDER BY event_ts) IS NULL
                  OR event_ts - lag(event_ts) OVER (PARTITION BY "user" ORDER BY event_ts) >= INTERVAL {gap}
                THEN 1 ELSE 0 END AS brk
    FROM plays
), numbered AS (
    SELECT *, sum(brk) OVER (PARTITION BY "user" ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM ordered
), sessions AS (
    SELECT "user", min(event_ts) AS session_start, max(event_ts) + INTERVAL {gap} AS session_end,
           count(*) AS plays, CAST(sum(score) AS BIGINT) AS total_score
    FROM numbered GROUP BY "user", sid
)
"""

PLAY_SESSIONS = VALID_PLAYS + _SESSIONS.format(gap="5 MINUTE") + """
SELECT "user", session_start, session_end, plays, total_score FROM sessions
"""

MEAN_SESSION_MINUTES = VALID_PLAYS + _SESSIONS.format(gap="5 MINUTE") + """
SELECT time_bucket(INTERVAL 30 MINUTE, session_end - INTERVAL 1 MILLISECOND) AS window_start,
       time_bucket(INTERVAL 30 MINUTE, session_end - INTERVAL 1 MILLISECOND) + INTERVAL 30 MINUTE AS window_end,
       avg(floor(epoch_us(session_end - session_start) / 60000000)) AS mean_minutes
FROM sessions GROUP BY ALL
"""

INACTIVITY_ALERTS = VALID_PLAYS + _SESSIONS.format(gap="30 MINUTE") + """
SELECT "user", session_end - INTERVAL 30 MINUTE AS last_play_ts, session_end AS alert_ts FROM sessions
"""

DROPPED_LATE_PLAYS = VALID_PLAYS + """
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS dropped, CAST(sum(score) AS BIGINT) AS dropped_score
FROM plays
WHERE publish_ts > time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 70 MINUTE
GROUP BY ALL
"""

LOCAL_DAY_TEAM_TOTALS = VALID_PLAYS + """
, local_days AS (
    SELECT team, score, CAST(timezone('America/Los_Angeles', CAST(event_ts AS TIMESTAMPTZ)) AS DATE) AS day FROM plays
)
SELECT team, day,
       timezone('UTC', timezone('America/Los_Angeles', CAST(day AS TIMESTAMP))) AS window_start,
       timezone('UTC', timezone('America/Los_Angeles', CAST(day + 1 AS TIMESTAMP))) AS window_end,
       CAST(sum(score) AS BIGINT) AS total_score
FROM local_days GROUP BY ALL
"""

TOP_USERS_PER_TEAM = VALID_PLAYS + """
, totals AS (SELECT team, "user", CAST(sum(score) AS BIGINT) AS total FROM plays GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY total DESC, "user" ASC) AS r FROM totals
)
SELECT team, list({'user': "user", 'total': total} ORDER BY r) AS top FROM ranked WHERE r <= 3 GROUP BY team
"""

TEAM_SCORE_STATS = VALID_PLAYS + """
SELECT team, count(*) AS plays, CAST(sum(score) AS BIGINT) AS total_score, min(score) AS min_score,
       max(score) AS max_score, sum(score) / count(*) AS mean_score
FROM plays GROUP BY team
UNION ALL
SELECT NULL, count(*), CAST(coalesce(sum(score), 0) AS BIGINT), min(score), max(score),
       CASE WHEN count(*) = 0 THEN CAST('NaN' AS DOUBLE) ELSE sum(score) / count(*) END
FROM plays
"""

HOURLY_GAP_FILL = VALID_PLAYS + """
, hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-03 00:00:00', TIMESTAMP '2025-03-16 23:00:00', INTERVAL 1 HOUR)) AS hour_start
), per_hour AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start, count(*) AS plays, sum(score) AS total_score
    FROM plays GROUP BY 1
)
SELECT h.hour_start, coalesce(p.plays, 0) AS plays, CAST(coalesce(p.total_score, 0) AS BIGINT) AS total_score
FROM hours h LEFT JOIN per_hour p USING (hour_start)
"""

TEAM_HOUR_SHARE_OF_DAY = VALID_PLAYS + """
, hourly AS (
    SELECT team, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start, CAST(sum(score) AS BIGINT) AS hour_score
    FROM plays GROUP BY ALL
), daily AS (
    SELECT team, CAST(hour_start AS DATE) AS day, CAST(sum(hour_score) AS BIGINT) AS day_score FROM hourly GROUP BY ALL
)
SELECT h.team, h.hour_start, h.hour_score, d.day_score,
       CASE WHEN d.day_score <> 0 THEN h.hour_score / d.day_score END AS share
FROM hourly h JOIN daily d ON h.team = d.team AND CAST(h.hour_start AS DATE) = d.day
"""

LATEST_PLAY_PER_USER = VALID_PLAYS + """
SELECT "user", max(event_ts) AS latest_ts, max_by(score, (event_ts, score)) AS score FROM plays GROUP BY "user"
"""

USER_PLAYS_SORTED = VALID_PLAYS + """
SELECT "user", list({'event_ts': event_ts, 'score': score} ORDER BY event_ts, score) AS plays FROM plays GROUP BY "user"
"""

PLAYS_BY_BAND = VALID_PLAYS + """
SELECT CAST(CASE WHEN score < 10 THEN 0 WHEN score < 20 THEN 1 WHEN score < 100 THEN 2 ELSE 3 END AS INTEGER) AS band,
       "user", team, score, event_ts
FROM plays
"""

WINDOWED_PLAYS = VALID_PLAYS + """
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, msg_id, "user", team, score, event_ts FROM plays
"""

DEDUPED_MESSAGES = """
SELECT DISTINCT msg_id, timezone('UTC', publish_ts) AS publish_ts, payload FROM game_messages
"""

MESSAGE_EVENT_TIMES = """
WITH firsts AS (
    SELECT msg_id, payload,
           list_filter(attributes, lambda a: a.key = 'timestamp_ms')[1].value AS ms_text
    FROM game_messages
)
SELECT msg_id, make_timestamp(CAST(ms_text AS BIGINT) * 1000) AS event_ts, payload
FROM firsts
WHERE regexp_full_match(ms_text, '[+-]?[0-9]+') AND TRY_CAST(ms_text AS BIGINT) IS NOT NULL
"""

STREAMED_PLAYS_TABLE = VALID_PLAYS + """
SELECT DISTINCT msg_id, "user", team, score, event_ts FROM plays
"""

FIRST_PLAY_PER_USER = VALID_PLAYS + """
SELECT "user", arg_min(msg_id, (publish_ts, msg_id)) AS msg_id, min(publish_ts) AS first_publish_ts
FROM plays GROUP BY "user"
"""

REPLAYED_LOG = """
SELECT CAST(msg_id AS VARCHAR) AS key, payload AS value, timezone('UTC', publish_ts) AS record_ts FROM game_messages
"""

LEADERBOARD_FINAL_TEAM_SCORES = VALID_PLAYS + """
SELECT team, time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(score) AS BIGINT) AS total_score
FROM plays
WHERE publish_ts <= time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 180 MINUTE
GROUP BY ALL
"""


"""SQL of the results of the hashtag jobs, for comparison in tests."""

_TAGS = r"""
    SELECT time_bucket(INTERVAL 10 minutes, event_ts) AS window_start, arrival_ts,
           unnest(regexp_extract_all(text, '#(\S+)', 1)) AS tag
    FROM hashtag_posts
"""

PANE_COUNTS = f"""
    SELECT window_start, CASE WHEN arrival_ts <= window_start + INTERVAL 10 minutes THEN 'ON_TIME' ELSE 'LATE' END AS timing,
           tag, count(*) AS count
    FROM ({_TAGS}) WHERE arrival_ts <= window_start + INTERVAL 70 minutes GROUP BY ALL
"""

TRENDS = f"""
    WITH c AS (SELECT window_start, tag, count(*) AS count FROM ({_TAGS}) GROUP BY ALL),
    g AS (SELECT c.*, coalesce(p.count, 0) AS previous_count
          FROM c LEFT JOIN c p ON p.tag = c.tag AND p.window_start = c.window_start - INTERVAL 10 minutes)
    SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count - previous_count DESC, count DESC, tag) AS place,
           tag, count, previous_count
    FROM g QUALIFY place <= 10
"""

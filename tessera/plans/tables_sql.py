"""SQL (DuckDB dialect) stating what the weather, news, wiki, contacts, corpus, entity and traffic jobs return."""

# --- weather_daily ---------------------------------------------------------------------------------

TORNADO_DAYS_PER_MONTH = """
SELECT month, count(*) AS tornado_count FROM weather_daily WHERE tornado GROUP BY month
"""

MAX_MEAN_TEMP_PER_MONTH = """
SELECT month, max(mean_temp) AS max_mean_temp FROM weather_daily WHERE mean_temp IS NOT NULL GROUP BY month
"""

JULY_BELOW_GLOBAL_MEAN = """
SELECT station_number, year, month, day, mean_temp FROM weather_daily
WHERE month = 7 AND mean_temp < (SELECT avg(mean_temp) FROM weather_daily)
"""

WEEKLY_STATION_MEANS = """
SELECT station_number, CAST(date_trunc('week', make_date(year, month, day)) AS DATE) AS week_start,
       count(*) AS days, avg(mean_temp) AS mean_temp
FROM weather_daily WHERE mean_temp IS NOT NULL GROUP BY ALL
"""

SNOW_DAYS_PER_JULY_SEASON = """
SELECT station_number, make_date(CAST(year - CASE WHEN month < 7 THEN 1 ELSE 0 END AS BIGINT), 7, 1) AS season_start,
       count(*) AS days, count(*) FILTER (WHERE snow) AS snow_days
FROM weather_daily GROUP BY ALL
"""

WEATHER_ROWS = "SELECT * FROM weather_daily"

WEATHER_FEB_2020 = "SELECT * FROM weather_daily WHERE year = 2020 AND month = 2"

WEATHER_2019 = "SELECT * FROM weather_daily WHERE year = 2019"

WEATHER_32_BIT = """
SELECT CAST(station_number AS INTEGER) AS station_number, CAST(wban_number AS INTEGER) AS wban_number,
       CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
       CAST(mean_temp AS FLOAT) AS mean_temp, CAST(num_mean_temp_samples AS INTEGER) AS num_mean_temp_samples,
       CAST(max_temperature AS FLOAT) AS max_temperature, CAST(min_temperature AS FLOAT) AS min_temperature,
       CAST(precipitation AS FLOAT) AS precipitation, fog, rain, snow, hail, thunder, tornado
FROM weather_daily
"""

# --- news_events / country_codes ---------------------------------------------------------------------

EVENTS_WITH_COUNTRY = """
SELECT e.global_event_id, e.sqldate, e.actor1_name, e.action_geo_country_code AS country_code,
       coalesce(c.human_name, 'none') AS country_name, e.source_url
FROM news_events e LEFT JOIN country_codes c ON e.action_geo_country_code = c.fips_cc
"""

EVENT_COUNTS_BY_COUNTRY = """
WITH counts AS (
    SELECT action_geo_country_code AS code, count(*) AS events FROM news_events
    WHERE action_geo_country_code IS NOT NULL GROUP BY 1
)
SELECT coalesce(c.fips_cc, n.code) AS code, coalesce(c.human_name, '') AS human_name, coalesce(n.events, 0) AS events
FROM country_codes c FULL OUTER JOIN counts n ON c.fips_cc = n.code
"""

ARTICLE_URL_PARTS = r"""
SELECT global_event_id,
       regexp_extract(source_url, '^https://([^/]+)/([0-9]{8})/([^/]+)\.html$', 1) AS host,
       regexp_extract(source_url, '^https://([^/]+)/([0-9]{8})/([^/]+)\.html$', 2) AS url_date,
       regexp_extract(source_url, '^https://([^/]+)/([0-9]{8})/([^/]+)\.html$', 3) AS slug
FROM news_events WHERE regexp_full_match(source_url, 'https://([^/]+)/([0-9]{8})/([^/]+)\.html')
"""

NEWS_ROWS = "SELECT * FROM news_events"

NEWS_ENTITIES = """
SELECT 'archive' AS key_namespace, 'NewsEvent' AS key_kind, CAST(global_event_id AS VARCHAR) AS key_name, *
FROM news_events
"""

NEWS_TEXT_ENTITIES = """
SELECT 'archive' AS key_namespace, 'NewsEventText' AS key_kind, CAST(global_event_id AS VARCHAR) AS key_name,
       CAST(global_event_id AS VARCHAR) AS global_event_id, CAST(sqldate AS VARCHAR) AS sqldate,
       actor1_name, action_geo_country_code, source_url
FROM news_events
"""

REVISION_ENTITIES = """
SELECT CAST(NULL AS VARCHAR) AS key_namespace, 'Revision' AS key_kind, CAST(rev_id AS VARCHAR) AS key_name, *
FROM wiki_revisions
"""

# --- wiki_revisions ----------------------------------------------------------------------------------

TOP_SESSION_PER_MONTH = """
WITH named AS (
    SELECT contributor_username AS "user", make_timestamp(ts_seconds * 1000000) AS ts
    FROM wiki_revisions WHERE contributor_username IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 1 HOUR THEN 1 ELSE 0 END AS brk
    FROM named WINDOW w AS (PARTITION BY "user" ORDER BY ts)
), numbered AS (
    SELECT *, sum(brk) OVER (PARTITION BY "user" ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM marked
), sessions AS (
    SELECT "user", min(ts) AS session_start, max(ts) + INTERVAL 1 HOUR AS session_end, count(*) AS edits
    FROM numbered GROUP BY "user", sid
), ranked AS (
    SELECT strftime(session_end - INTERVAL 1 MILLISECOND, '%Y-%m') AS month, *,
           row_number() OVER (PARTITION BY strftime(session_end - INTERVAL 1 MILLISECOND, '%Y-%m')
                              ORDER BY edits DESC, "user" ASC, session_start ASC) AS r
    FROM sessions
)
SELECT month, "user", session_start, edits FROM ranked WHERE r = 1
"""

MERGED_EDIT_INTERVALS = """
WITH iv AS (
    SELECT page_title, ts_seconds AS s, ts_seconds + 1800 AS e FROM wiki_revisions
), marked AS (
    SELECT *, CASE WHEN max(e) OVER (PARTITION BY page_title ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                     OR s >= max(e) OVER (PARTITION BY page_title ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   THEN 1 ELSE 0 END AS brk
    FROM iv
), numbered AS (
    SELECT *, sum(brk) OVER (PARTITION BY page_title ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g FROM marked
)
SELECT page_title, make_timestamp(min(s) * 1000000) AS interval_start, make_timestamp(max(e) * 1000000) AS interval_end,
       count(*) AS edits
FROM numbered GROUP BY page_title, g
"""

REVISIONS_WITH_MONTH_TABLE = """
SELECT 'revisions_' || strftime(make_timestamp(ts_seconds * 1000000), '%Y_%m') AS destination, rev_id, page_title, ts_seconds
FROM wiki_revisions
"""

NESTED_REVISIONS = r"""
SELECT rev_id, {'title': page_title} AS page,
       CASE WHEN contributor_username IS NULL AND contributor_ip IS NULL THEN NULL
            ELSE {'username': contributor_username, 'ip': contributor_ip} END AS contributor,
       coalesce(regexp_extract_all(comment, '\S+'), []) AS comment_words,
       make_timestamp(ts_seconds * 1000000) AS ts
FROM wiki_revisions
"""

# --- contact_entries / match_records / corpus_words -------------------------------------------------

MERGED_CONTACTS = """
SELECT name,
       list_sort(coalesce(list(value) FILTER (WHERE book = 'email'), [])) AS emails,
       list_sort(coalesce(list(value) FILTER (WHERE book = 'phone'), [])) AS phones,
       list_sort(coalesce(list(value) FILTER (WHERE book = 'snailmail'), [])) AS addresses
FROM contact_entries GROUP BY name
"""

CONTACT_GAPS = """
WITH per_name AS (
    SELECT name, bool_or(book = 'email') AS e, bool_or(book = 'phone') AS p, bool_or(book = 'snailmail') AS a
    FROM contact_entries GROUP BY name
)
SELECT count(*) FILTER (WHERE NOT e) AS no_email, count(*) FILTER (WHERE NOT p) AS no_phone,
       count(*) FILTER (WHERE NOT a) AS no_address
FROM per_name
"""

MASKED_CONTACTS = r"""
SELECT book, name,
       CASE WHEN book = 'phone' THEN regexp_replace(value, '[0-9]', '#', 'g')
            WHEN book = 'email' THEN regexp_replace(value, '[^@\s]+@', '***@')
            ELSE value END AS masked
FROM contact_entries
"""

PARSED_MATCHES = """
SELECT json_extract_string(record, '$.host[0]') AS host_team, CAST(json_extract(record, '$.host[1]') AS INTEGER) AS host_goals,
       json_extract_string(record, '$.guest[0]') AS guest_team, CAST(json_extract(record, '$.guest[1]') AS INTEGER) AS guest_goals
FROM match_records
"""

LEAGUE_POINTS = """
WITH m AS (
    SELECT json_extract_string(record, '$.host[0]') AS h, CAST(json_extract(record, '$.host[1]') AS INTEGER) AS hg,
           json_extract_string(record, '$.guest[0]') AS g, CAST(json_extract(record, '$.guest[1]') AS INTEGER) AS gg
    FROM match_records
), sides AS (
    SELECT h AS team, CASE WHEN hg > gg THEN 3 WHEN hg = gg THEN 1 ELSE 0 END AS points FROM m
    UNION ALL
    SELECT g, CASE WHEN gg > hg THEN 3 WHEN hg = gg THEN 1 ELSE 0 END FROM m
)
SELECT team, CAST(sum(points) AS BIGINT) AS points FROM sides GROUP BY team
"""

LONG_WORD_WORKS = """
SELECT word, string_agg(DISTINCT corpus, ',' ORDER BY corpus) AS all_plays
FROM corpus_words WHERE length(word) >= 9 GROUP BY word
"""

# --- entity_mutations ----------------------------------------------------------------------------------

_LAST_MUTATIONS = """
WITH last AS (
    SELECT namespace, kind, key_name, arg_max({'op': lower(op), 'properties': properties}, seq) AS m,
           max(seq) AS last_seq
    FROM entity_mutations WHERE key_name IS NOT NULL AND lower(op) IN ('upsert', 'delete')
    GROUP BY namespace, kind, key_name
), live AS (SELECT namespace, kind, key_name, m.properties AS properties, last_seq FROM last WHERE m.op = 'upsert')
"""

ENTITY_STATE = _LAST_MUTATIONS + """
SELECT namespace, kind, key_name, properties, last_seq FROM live
"""

PROD_PLAYERS_ABOVE_RANK = _LAST_MUTATIONS + """
SELECT key_name, CAST(json_extract(properties, '$.rank') AS BIGINT) AS rank, json_extract_string(properties, '$.label') AS label
FROM live
WHERE namespace = 'prod' AND kind = 'Player' AND json_type(properties, '$.rank') IN ('BIGINT', 'UBIGINT')
  AND CAST(json_extract(properties, '$.rank') AS BIGINT) > 500000
"""

ACTIVE_ARTICLE_KEYS = _LAST_MUTATIONS + """
SELECT namespace, kind, key_name, last_seq FROM live
WHERE key_name >= 'article-' AND key_name < 'article.' AND json_extract(properties, '$.active') = 'true'::JSON
"""

TAGGED_ENTITIES = """
WITH lines AS (SELECT seq, properties AS line FROM entity_mutations WHERE properties IS NOT NULL),
best AS (
    SELECT json_extract_string(line, '$.label') AS label, arg_max(line, seq) AS line
    FROM lines WHERE json_extract_string(line, '$.label') IS NOT NULL GROUP BY 1
)
SELECT 'import' AS key_namespace, 'Tagged' AS key_kind, label AS key_name, label,
       CAST(json_extract_string(line, '$.rank') AS INTEGER) AS rank,
       CAST(json_extract_string(line, '$.score') AS FLOAT) AS score,
       lower(json_extract_string(line, '$.active')) = 'true' AS active,
       CAST(json_extract(line, '$.tags') AS VARCHAR) AS tags
FROM best
"""

# --- sensor_readings ---------------------------------------------------------------------------------

_SENSOR_FIELDS = """
WITH s AS (
    SELECT file_name, line_no, line, string_split(rtrim(line, ','), ',') AS f FROM sensor_readings
), t AS (
    SELECT *, try_strptime(f[1], '%m/%d/%Y %H:%M:%S') AS reading_ts FROM s
)
"""

SENSOR_FIELDS = """
WITH pieces AS (
    SELECT file_name, line_no,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS p
    FROM sensor_readings
)
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS pos, p[i] AS field
FROM pieces, generate_series(1, len(p)) AS g(i)
"""

SENSOR_ROWS = _SENSOR_FIELDS + """
SELECT file_name, line_no, reading_ts, f[2] AS station_id, f[3] AS freeway, f[4] AS direction, f[5] AS lane_type,
       CASE WHEN regexp_full_match(trim(f[8]), '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS total_flow,
       TRY_CAST(f[10] AS DOUBLE) AS avg_speed
FROM t WHERE line_no <> 1 AND reading_ts IS NOT NULL AND len(f) >= 10
"""

ROUTE_SPEEDS = _SENSOR_FIELDS + """
, r AS (
    SELECT rs.route, f[2] AS station_id, reading_ts, TRY_CAST(f[10] AS DOUBLE) AS speed
    FROM t JOIN route_stations rs ON rs.station_id = f[2]
    WHERE reading_ts IS NOT NULL AND f[5] = 'ML' AND TRY_CAST(f[10] AS DOUBLE) IS NOT NULL
), w AS (
    SELECT route, station_id, reading_ts, speed, time_bucket(INTERVAL 1 MINUTE, reading_ts) - k * INTERVAL 1 MINUTE AS window_start
    FROM r, range(0, 3) AS g(k)
), marked AS (
    SELECT *, lag(speed) OVER (PARTITION BY route, window_start, station_id ORDER BY reading_ts, speed) AS prev FROM w
)
SELECT route, window_start, window_start + INTERVAL 3 MINUTE AS window_end, avg(speed) AS avg_speed,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev >= speed) >= 2 * count(*) FILTER (WHERE prev IS NOT NULL AND prev < speed)
           AS slowdown_event
FROM marked GROUP BY ALL
"""

BUSIEST_LANE_PER_HOUR_EVERY_5_MINUTES = _SENSOR_FIELDS + """
, lanes AS (
    SELECT file_name, line_no, f[2] AS station_id, f[3] AS freeway, f[4] AS direction,
           CASE WHEN regexp_full_match(trim(f[8]), '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS total_flow,
           f[1] AS recorded_timestamp, reading_ts, i,
           CASE WHEN regexp_full_match(trim(f[7 + 5 * i]), '[+-]?[0-9]+') THEN TRY_CAST(f[7 + 5 * i] AS INTEGER) END AS flow,
           TRY_CAST(f[8 + 5 * i] AS DOUBLE) AS occ, TRY_CAST(f[9 + 5 * i] AS DOUBLE) AS speed
    FROM t, generate_series(1, 8) AS g(i)
    WHERE reading_ts IS NOT NULL AND len(f) >= 48
), flagged AS (
    SELECT *, min(CASE WHEN flow IS NULL OR occ IS NULL OR speed IS NULL THEN i END)
                  OVER (PARTITION BY file_name, line_no) AS bad
    FROM lanes
), kept AS (
    SELECT * FROM flagged WHERE bad IS NULL OR i < bad
), windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, reading_ts) - k * INTERVAL 5 MINUTE AS window_start
    FROM kept, range(0, 12) AS r(k)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, window_start
        ORDER BY flow DESC, 'lane' || i DESC, freeway DESC, direction DESC, occ DESC, speed DESC,
                 total_flow DESC NULLS LAST, recorded_timestamp DESC) AS r
    FROM windowed
)
SELECT station_id, window_start, window_start + INTERVAL 60 MINUTE AS window_end, 'lane' || i AS lane, freeway, direction,
       flow AS lane_flow, occ AS lane_avg_occupancy, speed AS lane_avg_speed, total_flow, recorded_timestamp
FROM ranked WHERE r = 1
"""

TOP_10_SESSIONS_PER_30_DAYS = TOP_SESSION_PER_MONTH.split("), ranked AS (")[0] + """
), ranked AS (
    SELECT *, time_bucket(INTERVAL 30 DAY, session_end - INTERVAL 1 MILLISECOND, TIMESTAMP '1970-01-01') AS window_start,
           row_number() OVER (PARTITION BY time_bucket(INTERVAL 30 DAY, session_end - INTERVAL 1 MILLISECOND, TIMESTAMP '1970-01-01')
                              ORDER BY edits DESC, "user" ASC, session_start ASC) AS r
    FROM sessions
)
SELECT window_start, window_start + INTERVAL 30 DAY AS window_end, CAST(r AS INTEGER) AS rank, "user", session_start, edits
FROM ranked WHERE r <= 10
"""

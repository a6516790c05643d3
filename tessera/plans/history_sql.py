"""SQL of the results of jobs over histories (edits, entity changes, plays and files), for comparison in tests."""

ENTITY_VERSIONS = """
    WITH valid AS (
        SELECT *, lead(commit_ts) OVER (PARTITION BY namespace, kind, key_name ORDER BY seq) AS valid_to
        FROM entity_mutations WHERE key_name IS NOT NULL AND lower(op) IN ('upsert', 'delete'))
    SELECT namespace, kind, key_name, seq, commit_ts AS valid_from, valid_to, properties->>'label' AS label,
           (properties->>'rank')::BIGINT AS rank, (properties->>'score')::DOUBLE AS score, (properties->>'active')::BOOLEAN AS active,
           CAST(json_extract(properties, '$.tags') AS VARCHAR[]) AS tags
    FROM valid WHERE lower(op) = 'upsert'
"""

PAGE_DOCUMENTS = """
    WITH u AS (SELECT page_title, contributor_username AS username, count(*) AS edits FROM wiki_revisions
               WHERE contributor_username IS NOT NULL GROUP BY ALL),
    r AS (SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY edits DESC, username) AS place FROM u),
    t AS (SELECT page_title, list({'username': username, 'edits': edits} ORDER BY place) AS top FROM r WHERE place <= 5 GROUP BY ALL),
    p AS (SELECT page_title, count(*) AS edits, count(*) FILTER (contributor_username IS NULL) AS anonymous_edits,
                 max({'s': ts_seconds, 'rev_id': rev_id, 'num_characters': num_characters}) AS m FROM wiki_revisions GROUP BY ALL)
    SELECT page_title, edits, anonymous_edits,
           {'rev_id': m.rev_id, 'ts': make_timestamp(m.s * 1000000), 'num_characters': m.num_characters} AS latest,
           coalesce(top, []) AS top_contributors
    FROM p LEFT JOIN t USING (page_title)
"""

RELATED_PAGES = """
    WITH e AS (SELECT DISTINCT contributor_username AS u, page_title FROM wiki_revisions WHERE contributor_username IS NOT NULL)
    SELECT a.page_title, row_number() OVER (PARTITION BY a.page_title ORDER BY count(*) DESC, b.page_title) AS place,
           b.page_title AS related_title, count(*) AS shared
    FROM e a JOIN e b ON a.u = b.u AND a.page_title <> b.page_title
    GROUP BY a.page_title, b.page_title QUALIFY place <= 5
"""

FILE_CATALOGUE = r"""
    SELECT regexp_extract(uri, '^store://([^/]+)/([^/]+)/volume_([0-9]+)\.txt$', 1) AS collection,
           regexp_extract(uri, '^store://([^/]+)/([^/]+)/volume_([0-9]+)\.txt$', 2) AS shelf,
           regexp_extract(uri, '^store://([^/]+)/([^/]+)/volume_([0-9]+)\.txt$', 3) AS volume,
           count(*) AS lines, count(*) FILTER (line = '') AS empty_lines, sum(length(line))::BIGINT AS characters
    FROM text_lines WHERE regexp_full_match(uri, 'store://([^/]+)/([^/]+)/volume_([0-9]+)\.txt') GROUP BY ALL
"""

_PLAYS = r"""
    SELECT *, trim(f[1], E' \t\n\r\f\x0B') AS "user", make_timestamp(ms * 1000) AS event_ts
    FROM (SELECT *, string_split(payload, ',') AS f, TRY_CAST(trim(f[3], E' \t\n\r\f\x0B') AS INTEGER) AS score,
                 TRY_CAST(trim(f[4], E' \t\n\r\f\x0B') AS BIGINT) AS ms FROM game_messages)
    WHERE score IS NOT NULL AND ms IS NOT NULL
      AND regexp_full_match(trim(f[3], E' \t\n\r\f\x0B'), '[+-]?[0-9]+') AND regexp_full_match(trim(f[4], E' \t\n\r\f\x0B'), '[+-]?[0-9]+')
"""

USER_RETENTION = f"""
    WITH d AS (SELECT DISTINCT "user", event_ts::DATE AS day FROM ({_PLAYS})),
    c AS (SELECT "user", min(day) AS cohort_day FROM d GROUP BY ALL),
    n AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY ALL)
    SELECT cohort_day, (day - cohort_day)::INTEGER AS day_number, count(*) AS users, any_value(cohort_users) AS cohort_users,
           count(*) / any_value(cohort_users) AS share
    FROM d JOIN c USING ("user") JOIN n USING (cohort_day) GROUP BY cohort_day, day
"""

HOUR_COMPLETENESS = f"""
    WITH p AS (SELECT time_bucket(INTERVAL 1 hour, event_ts) AS window_start, publish_ts FROM ({_PLAYS})),
    r AS (SELECT *, count(*) OVER (PARTITION BY window_start ORDER BY publish_ts) AS so_far, count(*) OVER (PARTITION BY window_start) AS n FROM p)
    SELECT window_start, any_value(n) AS plays, count(*) FILTER (publish_ts <= window_start + INTERVAL 1 hour) AS on_time,
           min(publish_ts) FILTER (so_far * 100 >= n * 90) AS complete_90, min(publish_ts) FILTER (so_far * 100 >= n * 99) AS complete_99,
           max(publish_ts) AS complete_100
    FROM r GROUP BY window_start
"""

STORE_CHANGES_IN_FEBRUARY = """
    WITH m AS (SELECT *, {'seq': seq, 'op': lower(op), 'p': properties} AS c FROM entity_mutations
               WHERE key_name IS NOT NULL AND lower(op) IN ('upsert', 'delete')),
    s AS (SELECT namespace, kind, key_name, max(c) FILTER (commit_ts <= TIMESTAMP '2025-02-01') AS a,
                 max(c) FILTER (commit_ts <= TIMESTAMP '2025-03-01') AS b FROM m GROUP BY ALL),
    d AS (SELECT *, coalesce(a.op = 'upsert', false) AS old, coalesce(b.op = 'upsert', false) AS new, list_filter([
              CASE WHEN (a.p->>'active')::BOOLEAN IS DISTINCT FROM (b.p->>'active')::BOOLEAN THEN 'active' END,
              CASE WHEN (a.p->>'label') IS DISTINCT FROM (b.p->>'label') THEN 'label' END,
              CASE WHEN (a.p->>'rank')::BIGINT IS DISTINCT FROM (b.p->>'rank')::BIGINT THEN 'rank' END,
              CASE WHEN (a.p->>'score')::DOUBLE IS DISTINCT FROM (b.p->>'score')::DOUBLE THEN 'score' END,
              CASE WHEN CAST(json_extract(a.p, '$.tags') AS VARCHAR[]) IS DISTINCT FROM CAST(json_extract(b.p, '$.tags') AS VARCHAR[]) THEN 'tags' END], lambda x: x IS NOT NULL) AS names FROM s)
    SELECT namespace, kind, key_name, CASE WHEN NOT old THEN 'added' WHEN NOT new THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN old AND new THEN names ELSE [] END AS changed_properties
    FROM d WHERE old <> new OR (old AND new AND len(names) > 0)
"""

REVISION_KEY_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values,
           coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM wiki_revisions GROUP BY {column})), 0) AS most_frequent,
           count(*) - count(DISTINCT {column}) AS lost_rows FROM wiki_revisions"""
    for column in ("rev_id", "page_title", "ts_seconds", "contributor_username", "contributor_ip", "comment", "num_characters")
)

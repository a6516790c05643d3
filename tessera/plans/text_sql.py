"""SQL (DuckDB dialect) stating what the text jobs return, used to test them on the same tables."""

LETTER_WORD_COUNTS = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
GROUP BY word
"""

ASCII_WORD_COUNTS = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY word
"""

FILTERED_WORD_COUNTS = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
WHERE regexp_full_match(word, 'ka[a-z]*|Shinubra')
GROUP BY word
"""

SHORT_LONG_WORD_COUNTS = r"""
SELECT CASE WHEN length(word) <= 3 THEN 'short' ELSE 'long' END AS output, word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY ALL
"""

COMMENT_WORDS_PER_10_MINUTES = r"""
WITH w AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, make_timestamp(ts_seconds * 1000000)) AS window_start,
           unnest(regexp_extract_all(comment, '\p{L}+')) AS word
    FROM wiki_revisions WHERE comment IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, word, count(*) AS count FROM w GROUP BY ALL
"""

TF_IDF = r"""
WITH words AS (
    SELECT uri, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM text_lines
), n AS (SELECT count(DISTINCT uri) AS n FROM text_lines),
per AS (SELECT uri, word, count(*) AS c FROM words GROUP BY ALL),
tot AS (SELECT uri, sum(c) AS t FROM per GROUP BY uri),
df AS (SELECT word, count(*) AS d FROM per GROUP BY word)
SELECT uri, word, (c / t) * ln(n / d) AS tf_idf FROM per JOIN tot USING (uri) JOIN df USING (word), n
"""

AUTOCOMPLETE_TOP5 = r"""
WITH counts AS (
    SELECT word, count(*) AS count
    FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines) GROUP BY word
), prefixes AS (
    SELECT substring(word, 1, i) AS prefix, word, count
    FROM counts, generate_series(1, length(word)) AS g(i)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY count DESC, word DESC) AS r FROM prefixes
)
SELECT prefix, list({'word': word, 'count': count} ORDER BY r) AS completions FROM ranked WHERE r <= 5 GROUP BY prefix
"""

DISTINCT_LINES = "SELECT DISTINCT line FROM text_lines"

REPEATED_LINES = """
SELECT line, count(*) AS occurrences, count(DISTINCT uri) AS files FROM text_lines GROUP BY line HAVING count(*) >= 2
"""

FIRST_HASHTAGS = r"""
SELECT uri, line_no, regexp_extract(line, '#(\S+)', 1) AS tag FROM text_lines WHERE regexp_matches(line, '#\S+')
"""

UPPER_ASCII_WORDS = r"""
SELECT upper(unnest(regexp_extract_all(line, '[A-Za-z'']+'))) AS word FROM text_lines
"""

LINES = "SELECT line FROM text_lines"

LINES_AS_UTF8_RECORDS = "SELECT encode(line) AS record FROM text_lines"

COMMENT_WORDS_PER_2_MINUTES = COMMENT_WORDS_PER_10_MINUTES.replace("10 MINUTE", "2 MINUTE")

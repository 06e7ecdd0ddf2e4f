"""Reference SQL, for DuckDB, of the jobs on visits, late corrections and recovered lines.

Like ``reports_sql``, each constant computes what one job returns from views
named after the landing tables; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from accesslens.plans.reports_sql import CLASSIFIED_LINES_SQL

TIMED_REQUESTS_SQL = CLASSIFIED_LINES_SQL + r"""
, stamped AS (
    SELECT *, epoch_us(try_strptime(substr(t[4], 2) || ' ' || regexp_replace(t[5], '\]$', ''),
                                    '%d/%b/%Y:%H:%M:%S %z')) // 1000000 AS seconds
    FROM requests
), timed AS (
    SELECT * FROM stamped WHERE seconds IS NOT NULL
)
"""

SESSION_REQUESTS_SQL = TIMED_REQUESTS_SQL + """
, gaps AS (
    SELECT *, seconds - lag(seconds) OVER (PARTITION BY host ORDER BY seconds, line_id) AS silence FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (WHERE silence IS NULL OR silence > 1800)
                  OVER (PARTITION BY host ORDER BY seconds, line_id) AS session
    FROM gaps
)
"""

VISITOR_SESSIONS_SQL = SESSION_REQUESTS_SQL + """
SELECT host, to_timestamp(min(seconds)) AS session_start, to_timestamp(max(seconds)) AS session_end, count(*) AS requests,
       first(endpoint ORDER BY seconds, line_id) AS entry_endpoint, last(endpoint ORDER BY seconds, line_id) AS exit_endpoint
FROM numbered GROUP BY host, session
"""

PAGE_TRANSITIONS_SQL = SESSION_REQUESTS_SQL + """
, steps AS (
    SELECT endpoint AS from_endpoint,
           lead(endpoint) OVER (PARTITION BY host, session ORDER BY seconds, line_id) AS to_endpoint
    FROM numbered
)
SELECT from_endpoint, to_endpoint, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_endpoint) AS share
FROM steps WHERE to_endpoint IS NOT NULL GROUP BY from_endpoint, to_endpoint
"""

RETURNING_VISITORS_SQL = CLASSIFIED_LINES_SQL + """
, days AS (
    SELECT DISTINCT host, CAST(try_strptime(date, '%d/%b/%Y') AS DATE) AS day FROM requests
), firsts AS (
    SELECT host, min(day) AS first_day FROM days GROUP BY host
), sizes AS (
    SELECT first_day, count(*) AS hosts FROM firsts GROUP BY first_day
)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors,
       count(*) / any_value(hosts) AS share
FROM days JOIN firsts USING (host) JOIN sizes USING (first_day)
WHERE day IS NOT NULL GROUP BY ALL
"""

BYTES_SERVED_PER_DAY_SQL = CLASSIFIED_LINES_SQL + r"""
, sent AS (
    SELECT host, date, responseCode, regexp_replace(t[n], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS last
    FROM requests
), totals AS (
    SELECT host, date, CAST(sum(CASE WHEN regexp_full_match(last, '[0-9]{1,15}') AND NOT suffix(responseCode, '"')
                                     THEN CAST(last AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes
    FROM sent GROUP BY host, date
)
SELECT host, date, bytes, CAST(dense_rank() OVER (PARTITION BY date ORDER BY bytes DESC) AS INTEGER) AS dense_rank
FROM totals
"""

REPORT_CORRECTIONS_SQL = CLASSIFIED_LINES_SQL + """
, dated AS (
    SELECT *, epoch_us(ingested_at) < epoch_us(try_strptime(date, '%d/%b/%Y') + INTERVAL 2 DAY) AS in_time
    FROM requests WHERE try_strptime(date, '%d/%b/%Y') IS NOT NULL
), keyed AS (
    SELECT 'visitors' AS report, host AS key, date, in_time FROM dated
    UNION ALL
    SELECT 'urls', endpoint, date, in_time FROM dated WHERE responseCode NOT IN ('304', '400')
), first_reports AS (
    SELECT report, key, date, count(*) AS count,
           CAST(dense_rank() OVER (PARTITION BY report, date ORDER BY count(*) DESC) AS INTEGER) AS place
    FROM keyed WHERE in_time GROUP BY report, key, date QUALIFY place <= 10
), final_reports AS (
    SELECT report, key, date, count(*) AS count,
           CAST(dense_rank() OVER (PARTITION BY report, date ORDER BY count(*) DESC) AS INTEGER) AS place
    FROM keyed GROUP BY report, key, date QUALIFY place <= 10
)
SELECT report, key, date, a.count AS first_count, a.place AS first_rank, b.count AS final_count, b.place AS final_rank
FROM first_reports a FULL JOIN final_reports b USING (report, key, date)
WHERE a.count IS DISTINCT FROM b.count OR a.place IS DISTINCT FROM b.place
"""

RECOVERED_REQUESTS_SQL = CLASSIFIED_LINES_SQL + r"""
, trimmed AS (
    SELECT line_id, regexp_replace(coalesce(value, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
    FROM classified WHERE line_class IN ('corrupt', 'overlong', 'malformed')
), read AS (
    SELECT line_id, line, regexp_extract(line,
        '\A([^ "]+) [^ "]+ [^ "]+ \[([^:\]]+):[^\]]*\] "([^ "]+) ([^"]*)" ([^ "]+) [^ "]+( "([^"]*)" "([^"]*)")?\z',
        ['host', 'date', 'method', 'target', 'code', 'tail', 'referer', 'agent']) AS f
    FROM trimmed
), cut AS (
    SELECT *, regexp_replace(f.target, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS target FROM read WHERE f.host <> ''
), named AS (
    SELECT *, regexp_replace(regexp_replace(target, '(^| )HTTP/[^ ]*$', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS endpoint
    FROM cut
)
SELECT line_id, f.host, f.date, f.method, endpoint,
       regexp_replace(f.code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS responseCode,
       CASE WHEN f.tail <> '' THEN f.referer END AS referer, CASE WHEN f.tail <> '' THEN f.agent END AS user_agent
FROM named WHERE endpoint <> ''
"""

SERVER_ERRORS_SQL = TIMED_REQUESTS_SQL + """
, windowed AS (
    SELECT *, CAST(floor(seconds / 300.0) AS BIGINT) * 300 AS start FROM timed
)
SELECT server, to_timestamp(start) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE regexp_full_match(responseCode, '5[0-9][0-9]')) AS server_errors
FROM windowed WHERE epoch_us(ingested_at) < (start + 3900) * 1000000 GROUP BY server, start
"""

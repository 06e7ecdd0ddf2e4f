"""Reference SQL for the daily reports, written for DuckDB.

Each constant computes one report from views named after the landing tables
(``access_lines``, ``log_files``, ``report_settings``). The tests run them in
DuckDB over the same Parquet files and compare the rows with the Spark plans,
so the SQL states what a report returns independently of how Spark runs it.
"""

from __future__ import annotations

# The tokenizer, classifier and field extraction, one row per distinct line.
CLASSIFIED_LINES_SQL = r"""
WITH one_line AS (
    SELECT DISTINCT line_id, server, file_name, line_no, value, ingested_at FROM access_lines
), tokenized AS (
    SELECT *,
           CASE WHEN coalesce(value, '') <> '' AND rtrim(coalesce(value, ''), ' ') = ''
                THEN []::VARCHAR[]
                ELSE string_split(rtrim(coalesce(value, ''), ' '), ' ') END AS t
    FROM one_line
), sized AS (
    SELECT *, CAST(len(t) AS INTEGER) AS n FROM tokenized
), classed AS (
    SELECT *,
           CASE WHEN n < 9 THEN 'corrupt'
                WHEN n > 10 THEN 'overlong'
                WHEN strpos(t[4], ':') < 2 OR t[6] = '' OR (n = 9 AND t[7] = '') THEN 'malformed'
                WHEN n = 10 THEN 'with_protocol'
                ELSE 'without_protocol' END AS line_class
    FROM sized
), classified AS (
    SELECT *,
           CASE WHEN line_class IN ('with_protocol', 'without_protocol') THEN t[1] END AS host,
           CASE WHEN line_class IN ('with_protocol', 'without_protocol')
                THEN substr(split_part(t[4], ':', 1), 2) END AS date,
           CASE WHEN line_class IN ('with_protocol', 'without_protocol') THEN substr(t[6], 2) END AS method,
           CASE WHEN line_class = 'with_protocol'
                     THEN regexp_replace(t[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                WHEN line_class = 'without_protocol' THEN left(t[7], length(t[7]) - 1) END AS endpoint,
           CASE WHEN line_class IN ('with_protocol', 'without_protocol')
                THEN regexp_replace(t[n - 1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS responseCode
    FROM classed
), requests AS (
    SELECT * FROM classified WHERE line_class IN ('with_protocol', 'without_protocol')
)
"""

TOKENIZED_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, n AS n_tokens, t AS tokens FROM sized
"""

LINES_WITH_PROTOCOL_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, n AS n_tokens, t AS tokens FROM sized WHERE n = 10
"""

LINES_WITHOUT_PROTOCOL_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, n AS n_tokens, t AS tokens FROM sized WHERE n = 9
"""

SHORT_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, n AS n_tokens, t AS tokens FROM sized WHERE n < 9
"""

PARSE_WITH_PROTOCOL_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, host, date, method, endpoint, responseCode FROM classified
WHERE line_class = 'with_protocol'
"""

PARSE_WITHOUT_PROTOCOL_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, host, date, method, endpoint, responseCode FROM classified
WHERE line_class = 'without_protocol'
"""

REQUESTS_EXCLUDING_304_400_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, host, date, method, endpoint, responseCode FROM requests
WHERE responseCode NOT IN ('304', '400')
"""

DAILY_HOST_DENSE_RANK_SQL = CLASSIFIED_LINES_SQL + """
SELECT host, date, count(*) AS count,
       CAST(dense_rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS INTEGER) AS dense_rank
FROM requests GROUP BY host, date
"""

CLASSIFIED_LINE_FIELDS_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, line_class, host, date, method, endpoint, responseCode FROM classified
"""

REQUEST_TABLE_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, host, date, method, endpoint, responseCode FROM requests
"""

LINE_CLASS_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT c.line_class, CAST(count(l.line_id) AS BIGINT) AS lines
FROM (VALUES ('corrupt'), ('overlong'), ('malformed'), ('with_protocol'), ('without_protocol')) c(line_class)
LEFT JOIN classified l ON l.line_class = c.line_class
GROUP BY c.line_class
"""

DAILY_HOST_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT host, date, count(*) AS count FROM requests GROUP BY host, date
"""

DAILY_URL_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT endpoint, date, count(*) AS count FROM requests GROUP BY endpoint, date
"""

DAILY_URL_COUNTS_EXCLUDING_304_400_SQL = CLASSIFIED_LINES_SQL + """
SELECT endpoint, date, count(*) AS count FROM requests
WHERE responseCode NOT IN ('304', '400') GROUP BY endpoint, date
"""

TOP_VISITORS_SQL = CLASSIFIED_LINES_SQL + """
SELECT host, date, count, CAST(dense_rank AS INTEGER) AS dense_rank FROM (
    SELECT host, date, count(*) AS count,
           dense_rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS dense_rank
    FROM requests GROUP BY host, date
) WHERE dense_rank <= 10
"""

TOP_URLS_SQL = CLASSIFIED_LINES_SQL + """
SELECT endpoint, date, count, CAST(dense_rank AS INTEGER) AS dense_rank FROM (
    SELECT endpoint, date, count(*) AS count,
           dense_rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS dense_rank
    FROM requests WHERE responseCode NOT IN ('304', '400') GROUP BY endpoint, date
) WHERE dense_rank <= 10
"""

TOP_URLS_UNFILTERED_SQL = CLASSIFIED_LINES_SQL + """
SELECT endpoint, date, count, CAST(dense_rank AS INTEGER) AS dense_rank FROM (
    SELECT endpoint, date, count(*) AS count,
           dense_rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS dense_rank
    FROM requests GROUP BY endpoint, date
) WHERE dense_rank <= 10
"""

TOP_ERROR_URLS_SQL = CLASSIFIED_LINES_SQL + """
SELECT endpoint, date, count, CAST(dense_rank AS INTEGER) AS dense_rank FROM (
    SELECT endpoint, date, count(*) AS count,
           dense_rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS dense_rank
    FROM requests WHERE regexp_full_match(responseCode, '[45][0-9][0-9]')
    GROUP BY endpoint, date
) WHERE dense_rank <= 10
"""

TOP_URLS_PER_SERVER_SQL = CLASSIFIED_LINES_SQL + """
SELECT server, endpoint, date, count, CAST(dense_rank AS INTEGER) AS dense_rank FROM (
    SELECT server, endpoint, date, count(*) AS count,
           dense_rank() OVER (PARTITION BY server, date ORDER BY count(*) DESC) AS dense_rank
    FROM requests WHERE responseCode NOT IN ('304', '400') GROUP BY server, endpoint, date
) WHERE dense_rank <= 10
"""

TOP_VISITORS_WHOLE_PERIOD_SQL = CLASSIFIED_LINES_SQL + """
SELECT host, count, CAST(dense_rank AS INTEGER) AS dense_rank FROM (
    SELECT host, count(*) AS count, dense_rank() OVER (ORDER BY count(*) DESC) AS dense_rank
    FROM requests GROUP BY host
) WHERE dense_rank <= 10
"""

DAILY_REQUEST_SUMMARY_SQL = CLASSIFIED_LINES_SQL + """
SELECT date, count(*) AS requests, count(DISTINCT host) AS distinct_hosts,
       count(DISTINCT endpoint) AS distinct_endpoints
FROM requests GROUP BY date
"""

DAILY_CODE_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT date, responseCode, count(*) AS requests FROM requests GROUP BY date, responseCode
"""

SERVER_LINE_QUALITY_SQL = CLASSIFIED_LINES_SQL + """
SELECT server, line_class, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY server) AS share
FROM classified GROUP BY server, line_class
"""

VISITOR_RANK_CHANGES_SQL = CLASSIFIED_LINES_SQL + """
, top AS (
    SELECT host, date, CAST(dense_rank AS INTEGER) AS dense_rank FROM (
        SELECT host, date, dense_rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS dense_rank
        FROM requests GROUP BY host, date
    ) WHERE dense_rank <= 10
)
SELECT c.host, c.date, c.dense_rank, p.dense_rank AS prev_rank
FROM top c LEFT JOIN top p
  ON p.host = c.host
 AND p.date = strftime(CAST(try_strptime(c.date, '%d/%b/%Y') AS DATE) - INTERVAL 1 DAY, '%d/%b/%Y')
"""

ENDPOINT_RANK_CHANGES_SQL = CLASSIFIED_LINES_SQL + """
, top AS (
    SELECT endpoint, date, CAST(dense_rank AS INTEGER) AS dense_rank FROM (
        SELECT endpoint, date, dense_rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS dense_rank
        FROM requests WHERE responseCode NOT IN ('304', '400') GROUP BY endpoint, date
    ) WHERE dense_rank <= 10
)
SELECT c.endpoint, c.date, c.dense_rank, p.dense_rank AS prev_rank
FROM top c LEFT JOIN top p
  ON p.endpoint = c.endpoint
 AND p.date = strftime(CAST(try_strptime(c.date, '%d/%b/%Y') AS DATE) - INTERVAL 1 DAY, '%d/%b/%Y')
"""

DAILY_STATUS_CLASSES_SQL = CLASSIFIED_LINES_SQL + """
SELECT date,
       CASE WHEN regexp_full_match(responseCode, '[1-5][0-9][0-9]') THEN left(responseCode, 1) || 'xx'
            ELSE 'other' END AS status_class,
       count(*) AS requests
FROM requests GROUP BY ALL
"""

STREAM_LINE_CLASS_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_class, count(*) AS lines FROM classified GROUP BY line_class
"""

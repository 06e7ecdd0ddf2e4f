"""Reference SQL, for DuckDB, of the delivery, reconciliation and ingestion jobs.

Like ``reports_sql``, each constant computes what one job returns from views
named after the landing tables; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from accesslens.plans.reports_sql import CLASSIFIED_LINES_SQL

REDELIVERED_LINES_SQL = """
SELECT line_id, count(*) AS copies FROM access_lines GROUP BY line_id HAVING count(*) > 1
"""

COMPACT_ACCESS_LINES_SQL = """
SELECT DISTINCT line_id, server, file_name, line_no, value, ingested_at FROM access_lines
"""

CORRUPT_LINE_EXPORT_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, CAST(n AS VARCHAR) || ' - ' || array_to_string(t, ' ') AS value
FROM sized WHERE n < 9
"""

REJECTED_LINES_QUARANTINE_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, server, file_name, line_no, line_class, value
FROM classified WHERE line_class IN ('corrupt', 'overlong', 'malformed')
"""

INGEST_REQUESTS_BY_DAY_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, server, file_name, line_no, host, date, method, endpoint, responseCode FROM requests
"""

INCREMENTAL_FILE_INGEST_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, file_name, host, date, method, endpoint, responseCode FROM requests
WHERE file_name IN (SELECT file_name FROM log_files WHERE closed_at IS NOT NULL)
"""

LOG_FILE_AUDIT_SQL = """
WITH one_line AS (
    SELECT DISTINCT line_id, file_name, line_no FROM access_lines
), per_file AS (
    SELECT file_name, count(*) AS lines, max(line_no) AS max_line_no,
           count(DISTINCT line_no) AS distinct_numbers
    FROM one_line GROUP BY file_name
)
SELECT coalesce(m.file_name, f.file_name) AS file_name,
       m.file_name IS NOT NULL AS in_manifest,
       CASE WHEN m.file_name IS NULL THEN NULL ELSE m.closed_at IS NULL END AS is_open,
       coalesce(f.lines, 0) AS lines,
       f.max_line_no,
       coalesce(f.max_line_no - f.distinct_numbers, 0) AS missing_lines
FROM log_files m FULL JOIN per_file f ON m.file_name = f.file_name
"""

LATE_ARRIVALS_SQL = CLASSIFIED_LINES_SQL + """
, timed AS (
    SELECT line_id, server, date, ingested_at,
           try_strptime(substr(t[4], 2) || ' ' || regexp_replace(t[5], '\\]$', ''),
                        '%d/%b/%Y:%H:%M:%S %z') AS requested
    FROM requests
), lagged AS (
    SELECT server, date,
           CAST(floor((epoch_us(ingested_at) - epoch_us(requested)) / 1000000.0) AS BIGINT) AS lag
    FROM timed WHERE requested IS NOT NULL
)
SELECT server, date, count(*) AS lines, count(*) FILTER (WHERE lag > 3600) AS late_lines,
       max(lag) AS max_lag_seconds
FROM lagged GROUP BY server, date
"""

VALID_REPORT_RUN_SQL = """
coalesce(
    regexp_full_match(top_n, '[0-9]+')
    AND length(ltrim(top_n, '0')) <= 10
    AND coalesce(try_cast(nullif(ltrim(top_n, '0'), '') AS BIGINT), 0) BETWEEN 1 AND 2147483647
    AND write_corrupt IS NOT NULL
    AND exclude_codes IS NOT NULL
    AND input_path IS NOT NULL AND input_path <> ''
    AND output_dir IS NOT NULL AND output_dir <> '',
    false)
"""

VALIDATE_REPORT_SETTINGS_SQL = f"""
SELECT run_name, {VALID_REPORT_RUN_SQL} AS valid FROM report_settings
"""

CONFIGURED_REPORTS_SQL = CLASSIFIED_LINES_SQL + f"""
, runs AS (
    SELECT run_name, CAST(ltrim(top_n, '0') AS BIGINT) AS n, exclude_codes
    FROM report_settings WHERE {VALID_REPORT_RUN_SQL}
), visitors AS (
    SELECT host, date, count(*) AS count,
           dense_rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS dense_rank
    FROM requests GROUP BY host, date
), url_counts AS (
    SELECT r.run_name, q.endpoint, q.date, count(*) AS count
    FROM requests q JOIN runs r ON NOT list_contains(r.exclude_codes, q.responseCode)
    GROUP BY r.run_name, q.endpoint, q.date
), urls AS (
    SELECT *, dense_rank() OVER (PARTITION BY run_name, date ORDER BY count DESC) AS dense_rank
    FROM url_counts
)
SELECT r.run_name, 'visitors' AS report, v.host AS key, v.date, v.count,
       CAST(v.dense_rank AS INTEGER) AS dense_rank
FROM visitors v JOIN runs r ON v.dense_rank <= r.n
UNION ALL
SELECT u.run_name, 'urls', u.endpoint, u.date, u.count, CAST(u.dense_rank AS INTEGER)
FROM urls u JOIN runs r ON u.run_name = r.run_name WHERE u.dense_rank <= r.n
"""

_TOP_VISITORS_ROWS = """
, top AS (
    SELECT host, date, count FROM (
        SELECT host, date, count(*) AS count,
               dense_rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS dense_rank
        FROM requests GROUP BY host, date
    ) WHERE dense_rank <= 10
)
"""

RECONCILE_VISITOR_REPORT_SQL = CLASSIFIED_LINES_SQL + _TOP_VISITORS_ROWS + r"""
, raw AS (
    SELECT split_part(coalesce(value, ''), ' ', 1) AS host,
           regexp_extract(coalesce(value, ''), '\[([^:\]]*):', 1) AS date,
           count(*) AS raw_count
    FROM one_line GROUP BY 1, 2
)
SELECT t.host, t.date, t.count, coalesce(r.raw_count, 0) AS raw_count,
       t.count = coalesce(r.raw_count, 0) AS matched
FROM top t LEFT JOIN raw r ON r.host = t.host AND r.date = t.date
"""

RECONCILE_URL_REPORT_SQL = CLASSIFIED_LINES_SQL + r"""
, top AS (
    SELECT endpoint, date, count FROM (
        SELECT endpoint, date, count(*) AS count,
               dense_rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS dense_rank
        FROM requests WHERE responseCode NOT IN ('304', '400') GROUP BY endpoint, date
    ) WHERE dense_rank <= 10
), raw_lines AS (
    SELECT line_id, coalesce(value, '') AS v,
           regexp_extract(coalesce(value, ''), '\[([^:\]]*):', 1) AS date
    FROM one_line
), raw AS (
    SELECT t.endpoint, t.date, count(l.line_id) AS raw_count
    FROM top t JOIN raw_lines l
      ON l.date = t.date
     AND (contains(l.v, ' ' || t.endpoint || ' ') OR contains(l.v, ' ' || t.endpoint || '"'))
    GROUP BY t.endpoint, t.date
)
SELECT t.endpoint, t.date, t.count, coalesce(r.raw_count, 0) AS raw_count,
       t.count = coalesce(r.raw_count, 0) AS matched
FROM top t LEFT JOIN raw r ON r.endpoint = t.endpoint AND r.date = t.date
"""

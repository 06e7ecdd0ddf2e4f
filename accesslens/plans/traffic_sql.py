"""Reference SQL, for DuckDB, of the jobs on open visits, funnels, linked and missing pages, unusual hours, templates
and error bursts.

Like ``visits_sql``, each constant computes what one job returns from views
named after the landing tables; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from accesslens.plans.reports_sql import CLASSIFIED_LINES_SQL
from accesslens.plans.visits_sql import SESSION_REQUESTS_SQL, TIMED_REQUESTS_SQL

SESSIONS_IN_TIME_SQL = TIMED_REQUESTS_SQL + """
, in_time AS (
    SELECT * FROM timed WHERE epoch_us(ingested_at) - seconds * 1000000 <= 3600000000
), gaps AS (
    SELECT *, seconds - lag(seconds) OVER (PARTITION BY host ORDER BY seconds, line_id) AS silence FROM in_time
), numbered AS (
    SELECT *, count(*) FILTER (WHERE silence IS NULL OR silence > 1800)
                  OVER (PARTITION BY host ORDER BY seconds, line_id) AS session
    FROM gaps
)
SELECT host, to_timestamp(min(seconds)) AS session_start, to_timestamp(max(seconds)) AS session_end, count(*) AS requests,
       first(endpoint ORDER BY seconds, line_id) AS entry_endpoint, last(endpoint ORDER BY seconds, line_id) AS exit_endpoint
FROM numbered GROUP BY host, session
"""

PEAK_CONCURRENT_VISITS_SQL = TIMED_REQUESTS_SQL + """
, gaps AS (
    SELECT *, seconds - lag(seconds) OVER (PARTITION BY server, host ORDER BY seconds) AS silence FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (WHERE silence IS NULL OR silence > 1800)
                  OVER (PARTITION BY server, host ORDER BY seconds RANGE UNBOUNDED PRECEDING) AS session
    FROM gaps
), visits AS (
    SELECT server, min(seconds) AS opens, max(seconds) + 1801 AS closes FROM numbered GROUP BY server, host, session
), changes AS (
    SELECT server, opens AS instant, 1 AS change FROM visits UNION ALL SELECT server, closes, -1 FROM visits
), instants AS (
    SELECT server, instant, sum(change) AS change FROM changes GROUP BY server, instant
), counted AS (
    SELECT server, instant, sum(change) OVER (PARTITION BY server ORDER BY instant) AS visits FROM instants
)
SELECT server, CAST(visits AS BIGINT) AS peak_visits, to_timestamp(instant) AS peak_at
FROM counted QUALIFY row_number() OVER (PARTITION BY server ORDER BY visits DESC, instant) = 1
"""

#: Of the funnels 'download' (/search/, /shop/, /downloads/) and 'read' (/news/, /blog/, /events/).
VISIT_FUNNELS_SQL = SESSION_REQUESTS_SQL + """
, texts(funnel, one, two, three) AS (
    VALUES ('download', '/search/', '/shop/', '/downloads/'), ('read', '/news/', '/blog/', '/events/')
), placed AS (
    SELECT host, session, endpoint, row_number() OVER (PARTITION BY host, session ORDER BY seconds, line_id) AS nth FROM numbered
), first_step AS (
    SELECT funnel, host, session, min(nth) AS nth FROM placed JOIN texts ON starts_with(endpoint, one) GROUP BY ALL
), second_step AS (
    SELECT funnel, host, session, min(p.nth) AS nth
    FROM first_step f JOIN placed p USING (host, session) JOIN texts USING (funnel)
    WHERE p.nth > f.nth AND starts_with(endpoint, two) GROUP BY ALL
), third_step AS (
    SELECT funnel, host, session, min(p.nth) AS nth
    FROM second_step f JOIN placed p USING (host, session) JOIN texts USING (funnel)
    WHERE p.nth > f.nth AND starts_with(endpoint, three) GROUP BY ALL
), reached AS (
    SELECT funnel, 1 AS step FROM first_step UNION ALL SELECT funnel, 2 FROM second_step UNION ALL SELECT funnel, 3 FROM third_step
), counts AS (
    SELECT funnel, s AS step, (SELECT count(*) FROM reached r WHERE r.funnel = t.funnel AND r.step = s) AS visits
    FROM texts t, generate_series(1, 3) g(s)
)
SELECT funnel, CAST(step AS INTEGER) AS step, visits,
       visits / nullif(max(visits) OVER (PARTITION BY funnel), 0) AS share
FROM counts
"""

UNUSUAL_TRAFFIC_HOURS_SQL = TIMED_REQUESTS_SQL + """
, counts AS (
    SELECT server, seconds // 3600 AS hour, count(*) AS requests FROM timed GROUP BY ALL
), grid AS (
    SELECT server, unnest(generate_series(min(hour), max(hour))) AS hour FROM counts GROUP BY server
), filled AS (
    SELECT server, hour, coalesce(requests, 0) AS requests FROM grid LEFT JOIN counts USING (server, hour)
), usual AS (
    SELECT *, median(requests) OVER (PARTITION BY server, hour % 168) AS normal FROM filled
), distances AS (
    SELECT *, greatest(1, sqrt(normal), median(abs(requests - normal)) OVER (PARTITION BY server, hour % 168)) AS spread FROM usual
)
SELECT server, to_timestamp(hour * 3600) AS hour_start, requests, normal, (requests - normal) / spread AS deviation
FROM distances WHERE abs(requests - normal) > 3 * spread
"""

REJECTED_LINE_TEMPLATES_SQL = CLASSIFIED_LINES_SQL + """
, rejected AS (
    SELECT line_id, line_class, t, n FROM classified WHERE line_class IN ('corrupt', 'overlong', 'malformed')
), places AS (
    SELECT line_id, line_class, n, unnest(t) AS token, generate_subscripts(t, 1) AS place FROM rejected
), shown AS (
    SELECT *, count(*) OVER (PARTITION BY n, place, token) >= 0.01 * (SELECT count(*) FROM rejected) AS constant FROM places
), shaped AS (
    SELECT line_id, any_value(line_class) AS line_class,
           string_agg(CASE WHEN constant THEN token ELSE '<*>' END, ' ' ORDER BY place) AS template
    FROM shown GROUP BY line_id
    UNION ALL
    SELECT line_id, line_class, '' FROM rejected WHERE n = 0
), templates AS (
    SELECT template, min(line_class) AS line_class, count(*) AS lines, min(line_id) AS example_line_id FROM shaped GROUP BY template
)
SELECT template, line_class, lines,
       sum(lines) OVER (ORDER BY lines DESC RANGE UNBOUNDED PRECEDING) / sum(lines) OVER () AS covered, example_line_id
FROM templates
"""

ERRORS_AFTER_ROTATION_SQL = TIMED_REQUESTS_SQL + """
, failed AS (
    SELECT *, seconds - lag(seconds) OVER (PARTITION BY server ORDER BY seconds, line_id) AS silence
    FROM timed WHERE regexp_full_match(responseCode, '5[0-9][0-9]')
), numbered AS (
    SELECT *, count(*) FILTER (WHERE silence IS NULL OR silence > 300)
                  OVER (PARTITION BY server ORDER BY seconds, line_id) AS burst
    FROM failed
), bursts AS (
    SELECT server, to_timestamp(min(seconds)) AS burst_start, to_timestamp(max(seconds)) AS burst_end, count(*) AS errors
    FROM numbered GROUP BY server, burst HAVING count(*) > 1
), files AS (
    SELECT server, opened_at, max(file_name) AS file_name FROM log_files GROUP BY ALL
)
SELECT b.server, burst_start, burst_end, errors, file_name, opened_at,
       CAST(floor((epoch_us(burst_start) - epoch_us(opened_at)) / 1000000) AS BIGINT) AS seconds_after_opening
FROM bursts b ASOF LEFT JOIN files f ON b.server = f.server AND b.burst_start >= f.opened_at
"""

MISSING_PAGE_SCANS_SQL = TIMED_REQUESTS_SQL + """
, missing AS (
    SELECT DISTINCT host, endpoint, seconds FROM timed WHERE responseCode = '404'
), spans AS (
    SELECT host, seconds, len(list_distinct(list(endpoint) OVER (PARTITION BY host ORDER BY seconds RANGE 600 PRECEDING))) AS endpoints
    FROM missing
)
SELECT host, CAST(max(endpoints) AS BIGINT) AS peak_endpoints, to_timestamp(arg_min(seconds, (-endpoints, seconds))) AS peak_at,
       (SELECT count(DISTINCT endpoint) FROM missing m WHERE m.host = s.host) AS all_endpoints
FROM spans s GROUP BY host
"""

PAGES_VISITED_TOGETHER_SQL = SESSION_REQUESTS_SQL + """
, pages AS (
    SELECT DISTINCT host, session, endpoint FROM numbered
), several AS (
    SELECT * FROM pages QUALIFY count(*) OVER (PARTITION BY host, session) > 1
), total AS (
    SELECT count(*) AS visits FROM (SELECT DISTINCT host, session FROM several)
), single AS (
    SELECT endpoint, count(*) AS visits FROM several GROUP BY endpoint
), pairs AS (
    SELECT a.endpoint, b.endpoint AS other_endpoint, count(*) AS visits
    FROM several a JOIN several b ON a.host = b.host AND a.session = b.session AND a.endpoint <> b.endpoint GROUP BY ALL
)
SELECT p.endpoint, other_endpoint, p.visits, p.visits / a.visits AS confidence,
       (p.visits / a.visits) / (b.visits / total.visits) AS lift
FROM pairs p JOIN single a ON a.endpoint = p.endpoint JOIN single b ON b.endpoint = other_endpoint, total
WHERE p.visits * 1000 >= total.visits
"""

"""DuckDB reference SQL for the exact access log queries."""

from tallyfit.sources.access_log import FIELDS, LINE_PATTERN

PARSED_LINES_CTE = rf"""
matched AS (
    SELECT *, CASE WHEN regexp_matches(line, '{LINE_PATTERN}')
                   THEN regexp_extract(line, '{LINE_PATTERN}', {list(FIELDS)}) END AS f
    FROM access_log
),
parsed AS (
    SELECT line_id, site, log_day, line, f IS NOT NULL AS parsable, f.user_name = '"-"' AS anonymous,
           f.ip, f.ident, f.user_name, f.time_text, f.request, f.status::INTEGER AS status,
           CASE WHEN regexp_full_match(f.n_bytes, '-?\d+') THEN try_cast(f.n_bytes AS BIGINT) END AS n_bytes,
           f.referer, f.agent,
           CASE WHEN regexp_full_match(f.time_text, '\d\d/[A-Z][a-z]{{2}}/\d{{4}}(:\d\d){{3}} [+-]\d\d[0-5]\d')
                     AND f.time_text[23:26] <= '1800'
                THEN try_strptime(f.time_text[1:20], '%d/%b/%Y:%H:%M:%S')
                     - to_hours(f.time_text[22:24]::INTEGER)
                     - to_minutes((f.time_text[22] || f.time_text[25:26])::INTEGER) END AS event_time
    FROM matched
)"""

KEYED_LINES_CTE = f"""
{PARSED_LINES_CTE},
keyed AS (
    SELECT line_id, log_day, n_bytes, if(anonymous, NULL, ip) AS ip, if(anonymous, NULL, user_name) AS user_name,
           if(anonymous, NULL, request) AS request
    FROM parsed
)"""

_TRAFFIC_AGGREGATES = (
    "count(*) AS n_requests, coalesce(sum(n_bytes), 0)::BIGINT AS total_bytes"
)

LOG_FIELDS_SQL = f"WITH {PARSED_LINES_CTE} SELECT * EXCLUDE (site, log_day, line, event_time) FROM parsed"

REQUEST_KEYS_SQL = (
    f"WITH {KEYED_LINES_CTE} SELECT line_id, ip, user_name, request FROM keyed"
)

REQUEST_TOTALS_SQL = f"WITH {KEYED_LINES_CTE} SELECT ip, user_name, request, {_TRAFFIC_AGGREGATES} FROM keyed GROUP BY ALL"

REQUEST_ROLLUP_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT (3 - grouping(ip) - grouping(user_name) - grouping(request))::INTEGER AS depth,
       ip, user_name, request, {_TRAFFIC_AGGREGATES}
FROM parsed WHERE NOT anonymous GROUP BY ROLLUP (ip, user_name, request) HAVING count(*) > 0
"""

TOP_REQUESTS_SQL = f"""
WITH {PARSED_LINES_CTE},
totals AS (SELECT site, request, {_TRAFFIC_AGGREGATES} FROM parsed WHERE parsable GROUP BY ALL)
SELECT site, (row_number() OVER (PARTITION BY site ORDER BY total_bytes DESC, request))::INTEGER AS pos,
       request, n_requests, total_bytes
FROM totals QUALIFY pos <= 10
"""

CLIENT_PROFILES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT ip, count(*) AS n_requests, count(DISTINCT request) AS n_distinct_requests,
       coalesce(sum(n_bytes), 0)::BIGINT AS total_bytes, count(*) FILTER (status >= 400) AS n_errors,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM parsed WHERE parsable GROUP BY ip
"""

LOG_AUDIT_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT site, log_day, count(*) AS n_lines,
       count(*) FILTER (NOT parsable) AS n_unparsable,
       count(*) FILTER (anonymous) AS n_anonymous,
       count(*) FILTER (parsable AND n_bytes IS NULL) AS n_no_bytes,
       count(*) FILTER (parsable AND event_time IS NULL) AS n_bad_time,
       count(*) FILTER (event_time::DATE < log_day) AS n_late,
       count(*) - count(DISTINCT line) AS n_repeats
FROM parsed GROUP BY site, log_day
"""

SESSIONS_SQL = f"""
WITH {PARSED_LINES_CTE},
marked AS (
    SELECT *, event_time - lag(event_time) OVER visitor > INTERVAL 30 MINUTE AS is_after_gap
    FROM parsed WHERE event_time IS NOT NULL
    WINDOW visitor AS (PARTITION BY ip, user_name ORDER BY event_time, line_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_after_gap) OVER (PARTITION BY ip, user_name ORDER BY event_time, line_id) AS visit
    FROM marked
)
SELECT ip, user_name, min(event_time) AS session_start, max(event_time) AS session_end,
       first(request ORDER BY event_time, line_id) AS first_request,
       last(request ORDER BY event_time, line_id) AS last_request, {_TRAFFIC_AGGREGATES}
FROM numbered GROUP BY ip, user_name, visit
"""

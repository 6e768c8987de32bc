"""DuckDB reference queries for the final output of the access log streaming jobs."""

from tallyfit.plans.access_logs_sql import PARSED_LINES_CTE

HOURLY_TOTALS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT site, date_trunc('hour', event_time) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (status >= 400) AS n_errors, coalesce(sum(n_bytes), 0)::BIGINT AS total_bytes
FROM parsed WHERE event_time IS NOT NULL GROUP BY ALL
"""

EVENTS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, site, event_time::DATE AS event_day, event_time, ip, user_name, request, status, n_bytes
FROM parsed WHERE event_time IS NOT NULL
"""

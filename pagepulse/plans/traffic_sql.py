"""DuckDB statements of what the baseline and traffic jobs return, over views
named like the tables.  Reference answers for tests; timestamps in UTC.
"""

from pagepulse.plans.log_sql import PARSED_LOG_SQL

_STORED_HITS = """
WITH h AS (SELECT url, timezone('UTC', starttime) AS starttime FROM hit_store)
"""

BASELINE_RUN_SQL = _STORED_HITS + """
SELECT url, TIMESTAMP '2025-11-02 00:05:00' AS "time", count(DISTINCT starttime) // 6 AS average
FROM h
WHERE starttime > TIMESTAMP '2025-11-02 00:03:00' AND starttime < TIMESTAMP '2025-11-02 00:04:00'
GROUP BY url
"""

BASELINE_HISTORY_SQL = _STORED_HITS + """
, m AS (SELECT url, starttime, date_trunc('minute', starttime) AS m FROM h)
SELECT url, m + INTERVAL 2 MINUTE AS "time", count(DISTINCT starttime) // 6 AS average
FROM m WHERE starttime > m GROUP BY url, m
"""

SCHEDULED_BASELINES_SQL = "WITH hist AS (" + BASELINE_HISTORY_SQL + """)
SELECT * FROM hist
WHERE "time" IN (SELECT timezone('UTC', scheduled_for) FROM baseline_schedule WHERE state = 'success')
"""

TRUE_MEAN_BASELINE_SQL = PARSED_LOG_SQL + """
SELECT url, TIMESTAMP '2025-11-02 00:05:00' AS "time", count(*) // 12 AS average
FROM hits
WHERE starttime >= TIMESTAMP '2025-11-02 00:03:00' AND starttime < TIMESTAMP '2025-11-02 00:04:00'
GROUP BY url
"""

BASELINE_AUDIT_SQL = """
WITH b AS (
  SELECT url, timezone('UTC', "time") AS "time", average, run_id FROM baseline_store
  QUALIFY row_number() OVER (PARTITION BY url, "time" ORDER BY run_id DESC) = 1
), s AS (
  SELECT b.url, timezone('UTC', sc.scheduled_for) AS scheduled_for, arg_max(b.average, b."time") AS stored
  FROM b JOIN baseline_schedule sc USING (run_id) GROUP BY ALL
), hist AS (""" + BASELINE_HISTORY_SQL + """)
SELECT s.url, s.scheduled_for, s.stored, coalesce(hist.average, 0) AS recomputed,
       s.stored = coalesce(hist.average, 0) AS agrees
FROM s LEFT JOIN hist ON hist.url = s.url AND hist."time" = s.scheduled_for
"""

RETRIED_RUNS_SQL = """
WITH sc AS (SELECT run_id, timezone('UTC', scheduled_for) AS scheduled_for, attempt, state,
                   timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at
            FROM baseline_schedule),
m AS (
  SELECT scheduled_for, count(*) AS attempts, arg_max(state, attempt) AS final_state,
         min(started_at) AS first_start, max(ended_at) AS last_end
  FROM sc GROUP BY scheduled_for HAVING count(*) > 1
), w AS (
  SELECT sc.scheduled_for, count(DISTINCT (b.url, b."time")) AS rows_written, count(DISTINCT b."time") AS times_written
  FROM baseline_store b JOIN sc USING (run_id) GROUP BY ALL
)
SELECT m.*, coalesce(w.rows_written, 0) AS rows_written, coalesce(w.times_written, 0) AS times_written
FROM m LEFT JOIN w USING (scheduled_for)
"""

SCHEDULE_GAPS_SQL = """
WITH sc AS (SELECT timezone('UTC', scheduled_for) AS minute, state FROM baseline_schedule),
g AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM sc),
per AS (SELECT minute, count(*) AS attempts, bool_or(state = 'success') AS ok FROM sc GROUP BY minute)
SELECT g.minute, coalesce(per.attempts, 0) AS attempts,
       CASE WHEN coalesce(per.attempts, 0) = 0 THEN 'not_scheduled' ELSE 'no_success' END AS reason
FROM g LEFT JOIN per USING (minute) WHERE coalesce(per.ok, false) = false
"""

_W5 = "make_timestamp((epoch_us({t}) // 5000000 + 1) * 5000000)"

WINDOW_VISITS_SQL = PARSED_LOG_SQL + f"""
SELECT url, {_W5.format(t='starttime')} AS interval_time, count(*) AS visits FROM hits GROUP BY ALL
"""

ARRIVAL_WINDOW_VISITS_SQL = PARSED_LOG_SQL + f"""
SELECT url, {_W5.format(t='kafka_time')} AS interval_time, count(*) AS visits FROM hits GROUP BY ALL
"""

SLIDING_WINDOW_VISITS_SQL = PARSED_LOG_SQL + f"""
SELECT url, {_W5.format(t='starttime')} + k * INTERVAL 5 SECOND AS interval_time, count(*) AS visits
FROM hits, range(0, 12) t(k) GROUP BY ALL
"""

DENSE_VISIT_SERIES_SQL = PARSED_LOG_SQL + f"""
, w AS (
  SELECT url, {_W5.format(t='starttime')} AS interval_time, count(*) AS visits FROM hits
  WHERE starttime <= (SELECT max(timezone('UTC', kafka_time)) FROM log_messages)
  GROUP BY ALL
), span AS (SELECT url, min(interval_time) AS lo, max(interval_time) AS hi FROM w GROUP BY url),
grid AS (SELECT url, unnest(generate_series(lo, hi, INTERVAL 5 SECOND)) AS interval_time FROM span)
SELECT g.url, g.interval_time, coalesce(w.visits, 0) AS visits
FROM grid g LEFT JOIN w USING (url, interval_time)
"""

BASELINE_ASOF_JOIN_SQL = "WITH wv AS (" + WINDOW_VISITS_SQL + """),
b AS (
  SELECT url, timezone('UTC', "time") AS "time", average FROM baseline_store
  QUALIFY row_number() OVER (PARTITION BY url, "time" ORDER BY run_id DESC) = 1
)
SELECT wv.url, wv.interval_time, wv.visits, b."time" AS baseline_time, b.average
FROM wv ASOF LEFT JOIN b ON wv.url = b.url AND wv.interval_time >= b."time"
"""

TRAFFIC_ALERTS_SQL = "WITH wv AS (" + WINDOW_VISITS_SQL + """),
b AS (
  SELECT * FROM (
    SELECT url, timezone('UTC', "time") AS "time", average FROM baseline_store
    QUALIFY row_number() OVER (PARTITION BY url, "time" ORDER BY run_id DESC) = 1
  ) WHERE average > 4
)
SELECT wv.url, wv.interval_time, wv.visits, b.average, wv.visits / b.average AS ratio
FROM wv ASOF JOIN b ON wv.url = b.url AND wv.interval_time >= b."time"
WHERE wv.visits > 3 * b.average
"""

# Runs of consecutive alerting windows per page (gaps and islands).
PAGE_BURST_WINDOWS_SQL = "WITH a AS (" + TRAFFIC_ALERTS_SQL + """),
r AS (
  SELECT *, CAST(epoch(interval_time) AS BIGINT) // 5
            - row_number() OVER (PARTITION BY url ORDER BY interval_time) AS g
  FROM a
)
SELECT url, min(interval_time) - INTERVAL 5 SECOND AS burst_start, max(interval_time) AS burst_end,
       count(*) AS windows, CAST(sum(visits) AS BIGINT) AS visits, max(visits) AS peak_visits,
       max(ratio) AS peak_ratio
FROM r GROUP BY url, g
"""

HOURLY_ROLLUP_SQL = PARSED_LOG_SQL + """
SELECT url, date_trunc('hour', starttime) AS hour, count(*) AS hits
FROM hits GROUP BY ROLLUP (date_trunc('hour', starttime), url)
"""

SOURCE_TRAFFIC_SQL = PARSED_LOG_SQL + """
SELECT source, date_trunc('minute', starttime) AS minute, count(*) AS hits, count(DISTINCT url) AS pages
FROM hits GROUP BY ALL
"""

TOP_PAGES_PER_MINUTE_SQL = PARSED_LOG_SQL + """
, c AS (SELECT date_trunc('minute', starttime) AS minute, url, count(*) AS hits FROM hits GROUP BY ALL)
SELECT minute, CAST(row_number() OVER (PARTITION BY minute ORDER BY hits DESC, url) AS INTEGER) AS rank, url, hits
FROM c QUALIFY rank <= 5
"""

DISTINCT_VISITORS_PER_PAGE_SQL = PARSED_LOG_SQL + """
SELECT url, date_trunc('minute', starttime) AS minute, count(*) AS hits,
       count(DISTINCT nullif(regexp_replace(ip, '^\\s+|\\s+$', '', 'g'), '')) AS visitors
FROM hits GROUP BY ALL
"""

VISITOR_SESSIONS_SQL = PARSED_LOG_SQL + """
, h AS (
  SELECT regexp_replace(ip, '^\\s+|\\s+$', '', 'g') AS ip, starttime, url FROM hits
), v AS (SELECT * FROM h WHERE ip <> ''),
s AS (
  SELECT *, CASE WHEN lag(starttime) OVER w IS NULL
                   OR epoch_us(starttime) - epoch_us(lag(starttime) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
  FROM v WINDOW w AS (PARTITION BY ip ORDER BY starttime)
), n AS (
  SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY starttime, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s
)
SELECT ip, min(starttime) AS session_start, max(starttime) AS session_end, count(*) AS hits,
       count(DISTINCT url) AS pages
FROM n GROUP BY ip, sid
"""

LATE_HITS_SQL = PARSED_LOG_SQL + """
SELECT url, count(*) AS late, max((epoch_us(kafka_time) - epoch_us(starttime)) / 1e6) AS max_delay_s
FROM hits WHERE epoch_us(kafka_time) - epoch_us(starttime) > 60000000 GROUP BY url
"""

INGEST_DELAY_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, date_trunc('minute', kafka_time) AS arrival_minute, count(*) AS hits,
       avg((epoch_us(kafka_time) - epoch_us(starttime)) / 1e6) AS mean_delay_s,
       max((epoch_us(kafka_time) - epoch_us(starttime)) / 1e6) AS max_delay_s
FROM hits GROUP BY ALL
"""

HOT_IPS_SQL = PARSED_LOG_SQL + """
, t AS (SELECT count(*) AS total FROM hits),
c AS (
  SELECT regexp_replace(ip, '^\\s+|\\s+$', '', 'g') AS ip, count(*) AS hits FROM hits GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip) AS INTEGER) AS rank, ip, hits, hits / (SELECT total FROM t) AS share
FROM c WHERE ip <> '' QUALIFY rank <= 10
"""

SECTION_TRAFFIC_SQL = PARSED_LOG_SQL + """
SELECT p.section, date_trunc('hour', h.starttime) AS hour, count(*) AS hits, count(DISTINCT h.url) AS pages
FROM hits h JOIN site_pages p ON p.url = h.url GROUP BY ALL
"""


LOG_TO_DASHBOARD_SQL = "WITH w AS (" + ARRIVAL_WINDOW_VISITS_SQL + "), h AS (" + PARSED_LOG_SQL + """
SELECT DISTINCT url, starttime, date_trunc('minute', starttime) AS m FROM hits
), b AS (SELECT url, m, count(*) // 6 AS average FROM h WHERE starttime > m GROUP BY url, m HAVING average > 4),
n AS (SELECT url, arg_max(average, m) AS average FROM b GROUP BY url)
SELECT w.url, strftime(interval_time - INTERVAL 4 HOUR, '%Y-%m-%d %H:%M:%S') AS label, visits, n.average
FROM w LEFT JOIN n USING (url)
QUALIFY row_number() OVER (PARTITION BY w.url ORDER BY interval_time DESC) <= 10
"""

"""DuckDB statements of what the store and serving jobs return, over views
named like the tables.  Reference answers for tests; timestamps in UTC.
"""

CURRENT_HITS_SQL = """
SELECT url, timezone('UTC', starttime) AS starttime, ip, batch_id FROM hit_store
QUALIFY row_number() OVER (PARTITION BY url, starttime ORDER BY batch_id DESC, ip DESC NULLS LAST) = 1
"""

CURRENT_VISITS_SQL = """
SELECT url, timezone('UTC', interval_time) AS interval_time, visits, batch_id FROM visit_store
QUALIFY row_number() OVER (PARTITION BY url, interval_time ORDER BY batch_id DESC, visits DESC) = 1
"""

CURRENT_BASELINES_SQL = """
SELECT url, timezone('UTC', "time") AS "time", average, run_id FROM baseline_store
QUALIFY row_number() OVER (PARTITION BY url, "time" ORDER BY run_id DESC, average DESC) = 1
"""

_VISITS = "WITH v AS (" + CURRENT_VISITS_SQL + ")\n"
_BASELINES = "b AS (" + CURRENT_BASELINES_SQL + ")\n"

HITS_IN_RANGE_SQL = """
SELECT url, timezone('UTC', starttime) AS starttime, ip, batch_id FROM hit_store
WHERE timezone('UTC', starttime) > TIMESTAMP '2025-11-02 00:03:00'
  AND timezone('UTC', starttime) < TIMESTAMP '2025-11-02 00:04:00'
"""

PAGE_HISTORY_SQL = _VISITS + """
SELECT url, interval_time, visits FROM v WHERE url = 'http://news.example/page7'
"""

BASELINES_ABOVE_FLOOR_SQL = "WITH " + _BASELINES + """
SELECT url, "time", average FROM b WHERE average > 4
"""

SELECT_PAGES_COUNTS_SQL = _VISITS + """
SELECT v.url, p.page, v.interval_time, v.visits
FROM v JOIN site_pages p ON p.url = v.url WHERE p.section = 'tech'
"""

NEWEST_FIRST_SQL = _VISITS + """
SELECT url, interval_time, visits,
       CAST(row_number() OVER (PARTITION BY url ORDER BY interval_time DESC) AS INTEGER) AS rank
FROM v
"""

LATEST_VISITS_SQL = _VISITS + """
SELECT url, interval_time, visits FROM v
QUALIFY row_number() OVER (PARTITION BY url ORDER BY interval_time DESC) <= 100
"""

LATEST_BASELINE_SQL = "WITH " + _BASELINES + """
SELECT url, max("time") AS "time", arg_max(average, "time") AS average
FROM b WHERE average > 4 GROUP BY url
"""

RECENT_POINTS_SQL = _VISITS + """
SELECT url, interval_time, visits FROM v
QUALIFY row_number() OVER (PARTITION BY url ORDER BY interval_time DESC) <= 42
"""

DISPLAY_LABELS_SQL = _VISITS + """
SELECT url, interval_time, strftime(interval_time - INTERVAL 4 HOUR, '%Y-%m-%d %H:%M:%S') AS label FROM v
"""

BATCH_WRITE_STATS_SQL = """
WITH h AS (SELECT url, starttime, ip, batch_id FROM hit_store),
last AS (SELECT url, starttime, max(batch_id) AS last_batch FROM h GROUP BY ALL),
keys AS (SELECT DISTINCT url, starttime, batch_id FROM h)
SELECT k.batch_id,
       (SELECT count(*) FROM h WHERE h.batch_id = k.batch_id) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT url, starttime, ip FROM h WHERE h.batch_id = k.batch_id)) AS distinct_rows,
       count(*) AS keys,
       count(*) FILTER (WHERE l.last_batch > k.batch_id) AS overwritten
FROM keys k JOIN last l USING (url, starttime)
GROUP BY k.batch_id
"""

ENCODED_HITS_SQL = """
SELECT url, timezone('UTC', starttime) AS starttime, ip,
       concat_ws(';', '1', strftime(timezone('UTC', starttime), '%Y-%m-%d %H:%M:%S'), coalesce(ip, ''), url) AS line
FROM hit_store
"""

PUBLISHED_LINES_SQL = "WITH c AS (" + CURRENT_HITS_SQL + """)
SELECT concat_ws(';', '1', strftime(starttime, '%Y-%m-%d %H:%M:%S'), coalesce(ip, ''), url) AS line FROM c
"""

RECOUNT_VISITS_SQL = "WITH c AS (" + CURRENT_HITS_SQL + """)
SELECT url, make_timestamp((epoch_us(starttime) // 5000000 + 1) * 5000000) AS interval_time, count(*) AS visits
FROM c GROUP BY ALL
"""

DASHBOARD_SERIES_SQL = _VISITS + ", " + _BASELINES + """
, shown AS (
  SELECT url, interval_time, visits FROM v
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY interval_time DESC) <= 10
), latest AS (
  SELECT url, arg_max(average, "time") AS average FROM b WHERE average > 4 GROUP BY url
)
SELECT s.url, strftime(s.interval_time - INTERVAL 4 HOUR, '%Y-%m-%d %H:%M:%S') AS label, s.visits, l.average
FROM shown s LEFT JOIN latest l USING (url)
"""

SERIES_EXTENTS_SQL = "WITH d AS (" + DASHBOARD_SERIES_SQL + """)
SELECT url, min(label) AS min_label, max(label) AS max_label, min(visits) AS min_visits, max(visits) AS max_visits
FROM d GROUP BY url
"""

CLAMPED_POINTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, num_points FROM dashboard_requests),
p AS (
  SELECT request_id, num_points,
         regexp_full_match(num_points, '\\s*[+-]?\\d+\\s*') AS ok,
         regexp_extract(num_points, '^\\s*([+-]?)0*(\\d+)\\s*$', 1) AS sign,
         regexp_extract(num_points, '^\\s*([+-]?)0*(\\d+)\\s*$', 2) AS digits
  FROM r
)
SELECT request_id, num_points,
       CAST(CASE WHEN ok IS NOT TRUE THEN 10
                 WHEN length(digits) > 18 THEN CASE WHEN sign = '-' THEN 10 ELSE 100 END
                 ELSE least(100, greatest(10, CASE WHEN sign = '-' THEN -CAST(digits AS BIGINT) ELSE CAST(digits AS BIGINT) END))
            END AS BIGINT) AS points
FROM p
"""

REQUEST_PAGE_URLS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, page_names FROM dashboard_requests),
e AS (
  SELECT request_id, CAST(generate_subscripts(page_names, 1) AS INTEGER) AS position, unnest(page_names) AS page_name
  FROM r
)
SELECT request_id, position, page_name, 'http://news.example/' || page_name AS url,
       coalesce(('http://news.example/' || page_name) IN (SELECT url FROM site_pages), false) AS known
FROM e
"""

REQUESTED_PAGE_POPULARITY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, session_id, page_names FROM dashboard_requests),
e AS (SELECT request_id, session_id, 'http://news.example/' || unnest(page_names) AS url FROM r)
SELECT url, count(DISTINCT request_id) AS requests, count(DISTINCT session_id) AS sessions
FROM e WHERE url IN (SELECT url FROM site_pages) GROUP BY url
"""

DASHBOARD_LOAD_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, requested_at, session_id, page_names FROM dashboard_requests)
SELECT date_trunc('minute', timezone('UTC', requested_at)) AS minute, count(*) AS requests,
       count(DISTINCT session_id) AS sessions,
       CAST(sum(coalesce(len(list_distinct(list_filter(page_names, lambda x: x IS NOT NULL))), 0)) AS BIGINT) AS lookups
FROM r GROUP BY ALL
"""

PAGE_CATALOG_SQL = """
WITH g AS (SELECT 'page' || CAST(i AS VARCHAR) AS page FROM range(1, 1001) t(i))
SELECT g.page, 'http://news.example/' || g.page AS url, s.page_id, s.page_id IS NOT NULL AS in_catalog
FROM g LEFT JOIN site_pages s ON s.url = 'http://news.example/' || g.page
"""

DASHBOARD_REFRESH_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, timezone('UTC', requested_at) AS requested_at,
                  num_points, page_names FROM dashboard_requests),
pts AS (""" + CLAMPED_POINTS_SQL + """),
pages AS (
  SELECT DISTINCT r.request_id, r.requested_at, p.points, 'http://news.example/' || n AS url
  FROM r JOIN pts p USING (request_id), unnest(r.page_names) AS t(n) WHERE n IS NOT NULL
),
v AS (""" + CURRENT_VISITS_SQL + """),
b AS (""" + CURRENT_BASELINES_SQL + """),
shown AS (
  SELECT pg.request_id, pg.url, v.interval_time, v.visits FROM pages pg JOIN v
    ON v.url = pg.url AND v.interval_time <= pg.requested_at
  QUALIFY row_number() OVER (PARTITION BY pg.request_id, pg.url ORDER BY v.interval_time DESC) <= max(pg.points) OVER (PARTITION BY pg.request_id, pg.url)
),
base AS (
  SELECT pg.request_id, pg.url, arg_max(b.average, b."time") AS average FROM pages pg JOIN b
    ON b.url = pg.url AND b."time" <= pg.requested_at AND b.average > 4
  GROUP BY ALL
)
SELECT s.request_id, s.url, strftime(s.interval_time - INTERVAL 4 HOUR, '%Y-%m-%d %H:%M:%S') AS label,
       s.visits, base.average
FROM shown s LEFT JOIN base USING (request_id, url)
"""

ENCODED_LINES_SQL = """
SELECT concat_ws(';', '1', strftime(timezone('UTC', starttime), '%Y-%m-%d %H:%M:%S'), coalesce(ip, ''), url) AS line
FROM hit_store
"""

VISIT_STORE_DRIFT_SQL = _VISITS + """
, l AS (SELECT url, make_timestamp(epoch_us(interval_time) // 5000000 * 5000000) AS interval_time,
               sum(visits) AS live FROM v GROUP BY ALL),
d AS (SELECT DISTINCT url, timezone('UTC', starttime) AS starttime, ip, batch_id FROM hit_store),
r AS (SELECT url, make_timestamp((epoch_us(starttime) // 5000000 + 1) * 5000000) AS interval_time,
             count(*) AS written, count(DISTINCT starttime) AS kept FROM d GROUP BY ALL)
SELECT url, interval_time, CAST(coalesce(live, 0) AS BIGINT) AS live, coalesce(written, 0) AS written,
       coalesce(kept, 0) AS kept, CAST(coalesce(live, 0) - coalesce(written, 0) AS BIGINT) AS drift
FROM l FULL JOIN r USING (url, interval_time)
"""

HIT_STORE_COMPACTION_SQL = """
WITH h AS (SELECT url, timezone('UTC', starttime) AS starttime, ip, batch_id,
                  dense_rank() OVER (ORDER BY batch_id DESC) > 120 AS folded FROM hit_store)
SELECT * FROM (
  SELECT * FROM h WHERE folded
  QUALIFY row_number() OVER (PARTITION BY url, starttime ORDER BY batch_id DESC, ip DESC NULLS LAST) = 1
) UNION ALL SELECT DISTINCT * FROM h WHERE NOT folded
"""

REQUEST_LATENCY_BUDGET_SQL = """
WITH q AS (SELECT DISTINCT request_id, timezone('UTC', requested_at) AS t, unnest(page_names) AS page
           FROM dashboard_requests),
v AS (SELECT DISTINCT url, timezone('UTC', interval_time) AS s FROM visit_store),
p AS (SELECT request_id, t, page, count(v.s) > 0 AS fresh
      FROM q LEFT JOIN v ON v.url = 'http://news.example/' || page AND v.s > t - INTERVAL 10 SECOND AND v.s <= t
      WHERE page IS NOT NULL GROUP BY ALL),
r AS (SELECT request_id, t, bool_or(fresh) AS any_fresh, bool_and(fresh) AS all_fresh FROM p GROUP BY ALL)
SELECT date_trunc('minute', t) AS minute, count(*) AS requests, count(*) FILTER (NOT any_fresh) AS stale,
       count(*) FILTER (any_fresh AND NOT all_fresh) AS partly_stale
FROM r GROUP BY minute
"""

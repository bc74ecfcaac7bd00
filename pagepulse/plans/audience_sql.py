"""DuckDB statements of what the audience jobs return, over views named like
the tables.  Reference answers for tests; timestamps in UTC.
"""

from pagepulse.plans.log_sql import PARSED_LOG_SQL
from pagepulse.plans.traffic_sql import TRAFFIC_ALERTS_SQL

_VISITORS = PARSED_LOG_SQL + r"""
, v AS (SELECT * REPLACE (regexp_replace(ip, '^\s+|\s+$', '', 'g') AS ip) FROM hits)
"""

PAGE_ENGAGEMENT_SQL = _VISITORS + """
, o AS (
  SELECT url, epoch_us(starttime) - epoch_us(lag(starttime) OVER w) AS since,
         epoch_us(lead(starttime) OVER w) - epoch_us(starttime) AS until
  FROM v WHERE ip <> ''
  WINDOW w AS (PARTITION BY ip ORDER BY starttime, kafka_time, topic, kafka_partition, kafka_offset)
), e AS (
  SELECT url, coalesce(since > 1800000000, true) AS entry, coalesce(until > 1800000000, true) AS exit, until FROM o
)
SELECT url, count(*) AS views, count(*) FILTER (entry) AS entries, count(*) FILTER (exit) AS exits,
       count(*) FILTER (entry AND exit) AS bounces, avg(until / 1e6) FILTER (NOT exit) AS mean_seconds
FROM e GROUP BY url
"""

RELATED_PAGES_SQL = _VISITORS + """
, s AS (SELECT DISTINCT url, ip FROM v WHERE ip <> '' AND url IN (SELECT url FROM site_pages)),
n AS (SELECT url, count(*) AS visitors FROM s GROUP BY url),
c AS (SELECT a.url, b.url AS related_url, count(*) AS common
      FROM s a JOIN s b ON a.ip = b.ip AND a.url <> b.url GROUP BY ALL),
r AS (SELECT c.*, common / (n.visitors + m.visitors - common) AS score
      FROM c JOIN n ON n.url = c.url JOIN n m ON m.url = c.related_url)
SELECT url, CAST(row_number() OVER (PARTITION BY url ORDER BY score DESC, related_url) AS INTEGER) AS rank,
       related_url, common, score
FROM r QUALIFY rank <= 5
"""

_PLAIN = (
    r"regexp_replace(regexp_replace(translate(regexp_replace(regexp_replace({u}, '^\s+|\s+$', '', 'g'), "
    r"'(?s)[?#].*$', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
    r"'^([^/]*//[^/]*):80(/|$)', '\1\2'), '/$', '')"
)

CANONICAL_PAGE_HITS_SQL = PARSED_LOG_SQL + f"""
, h AS (SELECT url, {_PLAIN.format(u='url')} AS plain FROM hits),
p AS (SELECT page_id, url, {_PLAIN.format(u='url')} AS plain FROM site_pages)
SELECT p.page_id, p.url, count(h.url) AS hits, count(*) FILTER (h.url = p.url) AS exact_hits
FROM p LEFT JOIN h USING (plain) GROUP BY p.page_id, p.url
UNION ALL
SELECT NULL, NULL, count(*), 0 FROM h WHERE plain NOT IN (SELECT plain FROM p)
"""

ALERT_SOURCES_SQL = "WITH a AS (" + TRAFFIC_ALERTS_SQL + "), h AS (" + _VISITORS + """
SELECT url, make_timestamp((epoch_us(starttime) // 5000000 + 1) * 5000000) AS interval_time, ip, count(*) AS n
FROM v WHERE ip <> '' GROUP BY ALL
), r AS (
  SELECT *, count(*) OVER (PARTITION BY url, interval_time) AS addresses FROM h
  QUALIFY row_number() OVER (PARTITION BY url, interval_time ORDER BY n DESC, ip) = 1
)
SELECT a.url, a.interval_time, a.visits, coalesce(r.addresses, 0) AS addresses, r.ip AS top_ip,
       coalesce(r.n, 0) AS top_hits
FROM a LEFT JOIN r USING (url, interval_time)
"""

LATE_ALERTS_SQL = PARSED_LOG_SQL + f""", a AS ({TRAFFIC_ALERTS_SQL}), h AS (
  SELECT a.url, a.interval_time, a.visits, a.average, hits.kafka_time,
         epoch_us(kafka_time) - epoch_us(starttime) <= 60000000 AS punctual,
         row_number() OVER (PARTITION BY a.url, a.interval_time ORDER BY kafka_time) AS n
  FROM a JOIN hits ON a.url = hits.url
   AND hits.starttime < a.interval_time AND hits.starttime >= a.interval_time - INTERVAL 5 SECOND
)
SELECT url, interval_time, visits, average, count(*) FILTER (WHERE punctual) AS on_time,
       max(epoch_us(kafka_time) - epoch_us(interval_time)) FILTER (WHERE n = 3 * average + 1) / 1e6 AS passed_after_s
FROM h GROUP BY ALL HAVING count(*) FILTER (WHERE punctual) <= 3 * average
"""

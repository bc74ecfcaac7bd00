"""DuckDB statements of what the log jobs return, over views named like the
tables.  They restate the parsing rules independently of Spark and serve as
reference answers in tests.  Timestamps come out as UTC wall-clock values.
"""

# Distinct records, decoded lines, fields, typed times and the first reason a
# record is rejected.  Every statement below starts from these views.
PARSED_LOG_SQL = r"""
WITH rec AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
         topic, kafka_partition, kafka_offset,
         timezone('UTC', kafka_time) AS kafka_time, msg_key, value
  FROM log_messages
), dec AS (
  SELECT *, TRY(decode(value)) AS line FROM rec
), spl AS (
  SELECT *,
         CASE WHEN line IS NULL THEN NULL
              WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ';+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ';+$', ''), ';') END AS f
  FROM dec
), flds AS (
  SELECT *, len(f) AS n_fields, f[1] AS source, f[2] AS time_text, f[3] AS ip, f[4] AS url
  FROM spl
), tm AS (
  SELECT *, regexp_extract(time_text,
      '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,9})?)\s*$', 1) AS core
  FROM flds
), parsed AS (
  SELECT *,
         CASE WHEN core <> '' THEN
           try_strptime(split_part(core, '.', 1), '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CAST(rpad(substr(coalesce(nullif(split_part(core, '.', 2), ''), '0'), 1, 6), 6, '0') AS BIGINT))
         END AS starttime
  FROM tm
), classified AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'no_value'
              WHEN line IS NULL THEN 'not_utf8'
              WHEN n_fields < 4 OR url = '' THEN 'no_url'
              WHEN starttime IS NULL THEN 'bad_time' END AS reason
  FROM parsed
), hits AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_time, source, ip, starttime, url
  FROM classified WHERE reason IS NULL
)
"""

DECODED_RECORDS_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, kafka_offset, kafka_time, line FROM dec
"""

ACCEPTED_HITS_SQL = PARSED_LOG_SQL + """
SELECT * FROM hits
"""

REJECTED_RECORDS_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, kafka_offset, kafka_time,
       CASE WHEN reason IN ('no_value', 'not_utf8') THEN NULL ELSE line END AS line, reason
FROM classified WHERE reason IS NOT NULL
"""

LINE_FIELDS_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, kafka_offset, CAST(n_fields AS INTEGER) AS n_fields,
       source, time_text, ip, url
FROM flds WHERE line IS NOT NULL
"""

EVENT_TIMES_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, kafka_offset, time_text, starttime
FROM parsed WHERE line IS NOT NULL AND n_fields >= 2
"""

DISTINCT_RECORDS_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, kafka_offset, kafka_time, msg_key, value FROM rec
"""

DUPLICATE_DELIVERIES_SQL = PARSED_LOG_SQL + """
SELECT topic, value, count(*) AS copies, min(kafka_time) AS first_time, max(kafka_time) AS last_time
FROM rec WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, value HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset FROM log_messages
), n AS (
  SELECT *, lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS nxt FROM o
)
SELECT topic, kafka_partition, kafka_offset + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - kafka_offset - 1 AS missing
FROM n WHERE nxt > kafka_offset + 1
"""

LOG_QUALITY_REPORT_SQL = PARSED_LOG_SQL + """
, totals AS (
  SELECT topic, kafka_partition, count(*) AS rows FROM log_messages GROUP BY ALL
)
SELECT c.topic, c.kafka_partition, t.rows,
       count(*) AS records,
       t.rows - count(*) AS copies,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND epoch_us(kafka_time) - epoch_us(starttime) > 60000000) AS late,
       count(*) FILTER (WHERE reason IS NULL AND starttime > kafka_time) AS early
FROM classified c JOIN totals t USING (topic, kafka_partition)
GROUP BY c.topic, c.kafka_partition, t.rows
"""

COLLAPSED_HITS_SQL = PARSED_LOG_SQL + """
SELECT url, starttime,
       arg_max(ip, (kafka_time, ip, topic, kafka_partition, kafka_offset)) AS ip,
       count(*) AS writes
FROM hits GROUP BY url, starttime
"""

COLLAPSE_LOSS_SQL = PARSED_LOG_SQL + """
SELECT url, count(*) AS hits, count(DISTINCT starttime) AS keys,
       count(*) - count(DISTINCT starttime) AS lost,
       (count(*) - count(DISTINCT starttime)) / count(*) AS share_lost
FROM hits GROUP BY url
"""

HITS_PER_PAGE_SQL = PARSED_LOG_SQL + """
SELECT url, count(*) AS hits FROM hits GROUP BY url
"""

UNKNOWN_PAGES_SQL = PARSED_LOG_SQL + """
SELECT url, count(*) AS hits FROM hits
WHERE url NOT IN (SELECT url FROM site_pages)
GROUP BY url
"""

IDLE_PAGES_SQL = PARSED_LOG_SQL + """
SELECT page_id, page, url FROM site_pages
WHERE url NOT IN (SELECT url FROM hits)
"""

INGESTED_HITS_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, kafka_offset, kafka_time, ip, starttime, url FROM hits
"""

SITE_HITS_SQL = "WITH c AS (" + COLLAPSED_HITS_SQL + """)
SELECT url, starttime, ip FROM c
"""

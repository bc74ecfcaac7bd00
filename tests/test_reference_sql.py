"""Each job against its DuckDB reference statement on the odd-row data copy.

The odd copy holds nulls, repeated rows and repeated keys, so these checks
cover the corner cases of every rule the jobs implement.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from pagepulse.plans import (
    audience_jobs,
    audience_sql,
    baseline_jobs,
    log_jobs,
    log_sql,
    serving_jobs,
    site_jobs,
    store_jobs,
    stream_jobs,
    store_sql,
    traffic_jobs,
    traffic_sql,
)

TABLES = [
    "log_messages", "hit_store", "visit_store", "baseline_store",
    "baseline_schedule", "dashboard_requests", "site_pages",
]

CASES = [
    (log_jobs.decode_messages, log_sql.DECODED_RECORDS_SQL),
    (log_jobs.parse_log_lines, log_sql.ACCEPTED_HITS_SQL),
    (log_jobs.reject_log_lines, log_sql.REJECTED_RECORDS_SQL),
    (log_jobs.log_fields, log_sql.LINE_FIELDS_SQL),
    (log_jobs.parse_event_times, log_sql.EVENT_TIMES_SQL),
    (log_jobs.dedupe_messages, log_sql.DISTINCT_RECORDS_SQL),
    (log_jobs.duplicate_deliveries, log_sql.DUPLICATE_DELIVERIES_SQL),
    (log_jobs.offset_gaps, log_sql.OFFSET_GAPS_SQL),
    (log_jobs.log_quality_report, log_sql.LOG_QUALITY_REPORT_SQL),
    (log_jobs.collapse_hits, log_sql.COLLAPSED_HITS_SQL),
    (log_jobs.collapse_loss, log_sql.COLLAPSE_LOSS_SQL),
    (log_jobs.hits_per_page, log_sql.HITS_PER_PAGE_SQL),
    (log_jobs.unknown_pages, log_sql.UNKNOWN_PAGES_SQL),
    (log_jobs.idle_pages, log_sql.IDLE_PAGES_SQL),
    (store_jobs.current_hits, store_sql.CURRENT_HITS_SQL),
    (store_jobs.current_visits, store_sql.CURRENT_VISITS_SQL),
    (store_jobs.current_baselines, store_sql.CURRENT_BASELINES_SQL),
    (store_jobs.upsert_hit_store, store_sql.CURRENT_HITS_SQL),
    (store_jobs.hits_in_range, store_sql.HITS_IN_RANGE_SQL),
    (store_jobs.page_history, store_sql.PAGE_HISTORY_SQL),
    (store_jobs.baselines_above_floor, store_sql.BASELINES_ABOVE_FLOOR_SQL),
    (store_jobs.select_pages_counts, store_sql.SELECT_PAGES_COUNTS_SQL),
    (store_jobs.newest_first, store_sql.NEWEST_FIRST_SQL),
    (store_jobs.latest_visits, store_sql.LATEST_VISITS_SQL),
    (store_jobs.latest_baseline, store_sql.LATEST_BASELINE_SQL),
    (store_jobs.recent_points, store_sql.RECENT_POINTS_SQL),
    (store_jobs.display_labels, store_sql.DISPLAY_LABELS_SQL),
    (store_jobs.batch_write_stats, store_sql.BATCH_WRITE_STATS_SQL),
    (store_jobs.encode_hits, store_sql.ENCODED_HITS_SQL),
    (store_jobs.publish_log, store_sql.PUBLISHED_LINES_SQL),
    (store_jobs.recount_visits, store_sql.RECOUNT_VISITS_SQL),
    (serving_jobs.dashboard_series, store_sql.DASHBOARD_SERIES_SQL),
    (serving_jobs.series_extents, store_sql.SERIES_EXTENTS_SQL),
    (serving_jobs.dashboard_refresh, store_sql.DASHBOARD_REFRESH_SQL),
    (serving_jobs.clamp_points, store_sql.CLAMPED_POINTS_SQL),
    (serving_jobs.request_page_urls, store_sql.REQUEST_PAGE_URLS_SQL),
    (serving_jobs.requested_page_popularity, store_sql.REQUESTED_PAGE_POPULARITY_SQL),
    (serving_jobs.dashboard_load, store_sql.DASHBOARD_LOAD_SQL),
    (serving_jobs.page_catalog, store_sql.PAGE_CATALOG_SQL),
    (baseline_jobs.baseline_run, traffic_sql.BASELINE_RUN_SQL),
    (baseline_jobs.baseline_backfill, traffic_sql.BASELINE_HISTORY_SQL),
    (baseline_jobs.scheduled_baselines, traffic_sql.SCHEDULED_BASELINES_SQL),
    (baseline_jobs.true_mean_baseline, traffic_sql.TRUE_MEAN_BASELINE_SQL),
    (baseline_jobs.baseline_audit, traffic_sql.BASELINE_AUDIT_SQL),
    (baseline_jobs.retried_runs, traffic_sql.RETRIED_RUNS_SQL),
    (baseline_jobs.schedule_gaps, traffic_sql.SCHEDULE_GAPS_SQL),
    (traffic_jobs.window_visits, traffic_sql.WINDOW_VISITS_SQL),
    (traffic_jobs.arrival_window_visits, traffic_sql.ARRIVAL_WINDOW_VISITS_SQL),
    (traffic_jobs.sliding_window_visits, traffic_sql.SLIDING_WINDOW_VISITS_SQL),
    (traffic_jobs.dense_visit_series, traffic_sql.DENSE_VISIT_SERIES_SQL),
    (traffic_jobs.baseline_asof_join, traffic_sql.BASELINE_ASOF_JOIN_SQL),
    (traffic_jobs.traffic_alerts, traffic_sql.TRAFFIC_ALERTS_SQL),
    (traffic_jobs.page_burst_windows, traffic_sql.PAGE_BURST_WINDOWS_SQL),
    (traffic_jobs.hourly_rollup, traffic_sql.HOURLY_ROLLUP_SQL),
    (traffic_jobs.source_traffic, traffic_sql.SOURCE_TRAFFIC_SQL),
    (traffic_jobs.top_pages_per_minute, traffic_sql.TOP_PAGES_PER_MINUTE_SQL),
    (traffic_jobs.distinct_visitors_per_page, traffic_sql.DISTINCT_VISITORS_PER_PAGE_SQL),
    (traffic_jobs.visitor_sessions, traffic_sql.VISITOR_SESSIONS_SQL),
    (traffic_jobs.late_hits, traffic_sql.LATE_HITS_SQL),
    (traffic_jobs.ingest_delay, traffic_sql.INGEST_DELAY_SQL),
    (traffic_jobs.hot_ips, traffic_sql.HOT_IPS_SQL),
    (traffic_jobs.section_traffic, traffic_sql.SECTION_TRAFFIC_SQL),
    (stream_jobs.stream_ingest, log_sql.INGESTED_HITS_SQL),
    (stream_jobs.stream_arrival_counts, traffic_sql.ARRIVAL_WINDOW_VISITS_SQL),
    (stream_jobs.replay_counts, traffic_sql.WINDOW_VISITS_SQL),
    (stream_jobs.stream_rejects, log_sql.REJECTED_RECORDS_SQL),
    (stream_jobs.stream_dedupe, log_sql.DISTINCT_RECORDS_SQL),
    (stream_jobs.stream_latest_baseline, store_sql.LATEST_BASELINE_SQL),
    (stream_jobs.stream_dashboard, store_sql.DASHBOARD_SERIES_SQL),
    (stream_jobs.stream_publish, store_sql.ENCODED_LINES_SQL),
    (stream_jobs.stream_visit_upsert, store_sql.CURRENT_VISITS_SQL),
    (stream_jobs.stream_page_totals, log_sql.HITS_PER_PAGE_SQL),
    (stream_jobs.stream_request_serving, store_sql.DASHBOARD_REFRESH_SQL),
    (site_jobs.log_to_dashboard, traffic_sql.LOG_TO_DASHBOARD_SQL),
    (site_jobs.lasting_site_tables, log_sql.SITE_HITS_SQL),
    (store_jobs.visit_store_drift, store_sql.VISIT_STORE_DRIFT_SQL),
    (store_jobs.hit_store_compaction, store_sql.HIT_STORE_COMPACTION_SQL),
    (serving_jobs.request_latency_budget, store_sql.REQUEST_LATENCY_BUDGET_SQL),
    (audience_jobs.page_engagement, audience_sql.PAGE_ENGAGEMENT_SQL),
    (audience_jobs.related_pages, audience_sql.RELATED_PAGES_SQL),
    (audience_jobs.canonical_page_hits, audience_sql.CANONICAL_PAGE_HITS_SQL),
    (audience_jobs.alert_sources, audience_sql.ALERT_SOURCES_SQL),
    (audience_jobs.late_alerts, audience_sql.LATE_ALERTS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, None) if isinstance(x, float) else (1, repr(x)) for x in row)


def _same_rows(got, expected) -> bool:
    """Equal as multisets; doubles compare with a relative tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module")
def odd_root(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def duck(odd_root):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_root}/{name}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, duck, odd_root, job, sql):
    got = job(spark, odd_root)
    res = duck.execute(sql)
    assert [d[0] for d in res.description] == got.columns
    assert _same_rows(got.collect(), res.fetchall())

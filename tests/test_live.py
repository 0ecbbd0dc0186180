"""Bus cleaning, ingest and monitoring against reference SQL."""

import os

import pytest

from cardwatch.plans import live, live_sql
from tests.compare import check

CASES = [
    (live.messages, live_sql.READ_MESSAGES_SQL, False),
    (live.holdout_as_messages, live_sql.ENCODE_EVENTS_SQL, False),
    (live.kept, live_sql.DEDUP_REDELIVERIES_SQL, False),
    (live.parsed, live_sql.PARSE_EVENTS_SQL, False),
    (live.reasons, live_sql.CLASSIFY_EVENTS_SQL, False),
    (live.refused, live_sql.DEAD_LETTERS_SQL, False),
    (live.routed, live_sql.ROUTE_EVENTS_SQL, False),
    (live.refused_by_sink, live_sql.SINK_REJECTS_SQL, False),
    (live.all_errors, live_sql.MERGE_ERRORS_SQL, False),
    (live.counters, live_sql.EVENT_COUNTERS_SQL, False),
    (live.stream_table, live_sql.STREAM_TABLE_SQL, False),
    (live.dead_letter_table, live_sql.DEAD_LETTER_TABLE_SQL, False),
    (live.expired, live_sql.EXPIRE_DEAD_LETTERS_SQL, False),
    (live.first_arrivals, live_sql.DEDUP_FIRST_ARRIVAL_SQL, False),
    (live.view, live_sql.UNIFIED_VIEW_SQL, False),
    (live.seam, live_sql.TIME_SLICE_SQL, True),
    (live.origins, live_sql.ORIGIN_SUMMARY_SQL, True),
    (live.duplicates, live_sql.DUPLICATE_AUDIT_SQL, False),
    (live.reasons_since_yesterday, live_sql.ERRORS_BY_REASON_SQL, True),
    (live.per_minute, live_sql.THROUGHPUT_SQL, True),
    (live.health, live_sql.STREAM_HEALTH_SQL, False),
    (live.newest, live_sql.LATEST_ARRIVALS_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_live_query_matches_sql(spark, data_dir, scale, query, sql, ordered):
    folder = os.path.join(data_dir, scale)
    check(query(spark, folder), folder, sql, ordered=ordered)


def test_latency_mean_matches_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    df = live.latency(spark, folder)
    check(df.select("events", "mean_delay_ms"), folder, live_sql.INGEST_MEAN_DELAY_SQL)

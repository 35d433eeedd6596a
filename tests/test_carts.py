"""Cart and view jobs against SQL statements of the same results."""

import pytest

from streamloom.jobs import carts as J
from tests.conftest import assert_same

CASES = [
    (J.quantity_alerts, J.QUANTITY_ALERTS_SQL),
    (J.dynamic_threshold_alerts, J.DYNAMIC_THRESHOLD_ALERTS_SQL),
    (J.cart_catalog_window_join, J.CART_CATALOG_WINDOW_JOIN_SQL),
    (J.cart_catalog_interval_join, J.CART_CATALOG_INTERVAL_JOIN_SQL),
    (J.cart_catalog_interval_join_inclusive, J.CART_CATALOG_INTERVAL_JOIN_INCLUSIVE_SQL),
    (J.activity_union, J.ACTIVITY_UNION_SQL),
    (J.cart_catalog_ratio, J.CART_CATALOG_RATIO_SQL),
    (J.route_user_side_output, J.ROUTE_USER_SIDE_OUTPUT_SQL),
    (J.running_cart_count, J.RUNNING_CART_COUNT_SQL),
    (J.high_quantity_count, J.HIGH_QUANTITY_COUNT_SQL),
    (J.running_type_counts, J.RUNNING_TYPE_COUNTS_SQL),
    (J.running_cart_history, J.RUNNING_CART_HISTORY_SQL),
    (J.bounded_cart_history, J.BOUNDED_CART_HISTORY_SQL),
    (J.ttl_cart_history, J.TTL_CART_HISTORY_SQL),
    (J.explode_cart_quantity, J.EXPLODE_CART_QUANTITY_SQL),
    (J.cart_event_time_count, J.CART_EVENT_TIME_COUNT_SQL),
    (J.cart_ingest_time_count, J.CART_INGEST_TIME_COUNT_SQL),
    (J.cart_count_trigger, J.CART_COUNT_TRIGGER_SQL),
    (J.cart_purging_trigger, J.CART_PURGING_TRIGGER_SQL),
    (J.watermark_trace, J.WATERMARK_TRACE_SQL),
    (J.late_cart_events, J.LATE_CART_EVENTS_SQL),
    (J.late_rows_per_window, J.LATE_ROWS_PER_WINDOW_SQL),
    (J.user_activity_sessions, J.USER_ACTIVITY_SESSIONS_SQL),
    (J.top_skus_per_day, J.TOP_SKUS_PER_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 150])
def test_cart_session_conversion(spark, sf, rows_per_bucket):
    out = J.cart_session_conversion(spark, sf, rows_per_bucket=rows_per_bucket)
    assert_same(out, sf, J.CART_SESSION_CONVERSION_SQL)


def test_conversion_sessions_match_activity_sessions(spark, sf):
    from tests.conftest import rows_of

    conv = J.cart_session_conversion(spark, sf).drop("converted_views")
    sessions = J.user_activity_sessions(spark, sf).drop("removes")
    assert rows_of(conv) == rows_of(sessions)

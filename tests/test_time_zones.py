"""Date and time results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from lakeforge.plans import clickstream, customers, layout
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (customers.clean_customers, customers.CLEAN_CUSTOMERS_SQL),
    (customers.customers_as_of_version, customers.AS_OF_VERSION_SQL),
    (customers.customer_history_summary, customers.CUSTOMER_HISTORY_SUMMARY_SQL),
    (clickstream.user_window_counts, clickstream.USER_WINDOW_COUNTS_SQL),
    (clickstream.high_activity_users, clickstream.HIGH_ACTIVITY_USERS_SQL),
    (clickstream.city_daily_sales, clickstream.CITY_DAILY_SALES_SQL),
    (layout.events_by_date_partitions, layout.EVENTS_BY_DATE_PARTITIONS_SQL),
    (clickstream.generated_event_date, clickstream.GENERATED_EVENT_DATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_another_session_zone(spark, fn, sql):
    folder = data_dir("odd")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(fn(spark, folder), duck(folder), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

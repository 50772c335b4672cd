"""Clickstream analytics against their SQL statement, on the regular and the odd data folders."""

from __future__ import annotations

import pytest

from lakeforge.plans import clickstream as cs
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (cs.revenue_by_traffic_source, cs.REVENUE_BY_TRAFFIC_SOURCE_SQL),
    (cs.revenue_band_function, cs.REVENUE_BAND_FUNCTION_SQL),
    (cs.big_spender_purchases, cs.BIG_SPENDER_PURCHASES_SQL),
    (cs.user_item_history, cs.USER_ITEM_HISTORY_SQL),
    (cs.user_event_pivot, cs.USER_EVENT_PIVOT_SQL),
    (cs.clickpaths, cs.CLICKPATHS_SQL),
    (cs.order_item_pivot, cs.ORDER_ITEM_PIVOT_SQL),
    (cs.item_sales, cs.ITEM_SALES_SQL),
    (cs.cart_array_transforms, cs.CART_ARRAY_TRANSFORMS_SQL),
    (cs.user_event_map, cs.USER_EVENT_MAP_SQL),
    (cs.user_activity_summary, cs.USER_ACTIVITY_SUMMARY_SQL),
    (cs.user_window_counts, cs.USER_WINDOW_COUNTS_SQL),
    (cs.high_activity_users, cs.HIGH_ACTIVITY_USERS_SQL),
    (cs.purchase_revenue_profile, cs.PURCHASE_REVENUE_PROFILE_SQL),
    (cs.device_revenue_moments, cs.DEVICE_REVENUE_MOMENTS_SQL),
    (cs.device_mode_fill, cs.DEVICE_MODE_FILL_SQL),
    (cs.city_daily_sales, cs.CITY_DAILY_SALES_SQL),
    (cs.event_prop_values, cs.EVENT_PROP_VALUES_SQL),
    (cs.state_city_purchases, cs.STATE_CITY_PURCHASES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_clickstream_matches_sql(spark, scale, fn, sql):
    folder = data_dir(scale)
    assert_same(fn(spark, folder), duck(folder), sql)


def test_distinct_events_is_idempotent_and_exact(spark):
    folder = data_dir("odd")
    once = cs.distinct_events(spark, folder)
    con = duck(folder)
    assert once.count() == con.sql("SELECT count(*) FROM (SELECT DISTINCT * FROM web_events)").fetchall()[0][0]
    assert once.distinct().count() == once.count()


def test_daily_users_approx_within_error(spark):
    folder = data_dir("sf0.01")
    got = {(r.event_date, r.event_name): (r.users, r.events) for r in cs.daily_users_approx(spark, folder).collect()}
    exact = duck(folder).sql(
        "SELECT CAST(make_timestamp(event_timestamp) AS DATE), event_name, count(DISTINCT user_id), count(*) "
        "FROM web_events GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for day, name, users, rows in exact:
        approx, n = got[(day, name)]
        assert n == rows
        allowed = 0.05 * users if users >= 1000 else 50
        assert abs(approx - users) <= allowed and approx >= 1


def test_revenue_band_same_from_sql_and_dataframe(spark):
    folder = data_dir("sf0.01")
    cs.register_revenue_band(spark)
    df = cs.events(spark, folder).filter(cs.revenue_col().isNotNull())
    via_sql = df.select(F_call(cs.revenue_col()).alias("b")).groupBy("b").count().collect()
    via_df = df.select(cs.revenue_band(cs.revenue_col()).alias("b")).groupBy("b").count().collect()
    assert sorted(map(tuple, via_sql), key=repr) == sorted(map(tuple, via_df), key=repr)


def F_call(col):
    from pyspark.sql import functions as F

    return F.call_function("revenue_band", col)


def test_fill_with_mode_ties_take_lowest(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("a",)], "device string")
    filled = cs.fill_with_mode(df, "device")
    assert sorted(r.device for r in filled.collect()) == ["a", "a", "a", "b", "b"]

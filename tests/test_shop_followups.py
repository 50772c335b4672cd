"""Purchase model, active users from sketches, overdue orders from two streams, layout for two filters."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import active_users, layout, propensity
from lakeforge.session import fresh_dir
from lakeforge.streaming import overdue
from tests.conftest import assert_same, data_dir, duck, rows_of_spark

DAY = 86_400


def test_held_out_buyers_score_higher(spark):
    rows = propensity.purchase_propensity(spark, data_dir("sf0.1")).collect()
    users = Counter(r.user_id for r in rows)
    assert max(users.values()) == 1 and all(0 <= r.probability <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert 0.15 < len(held) / len(rows) < 0.25
    buyers, others = ([r.probability for r in held if r.bought is b] for b in (True, False))
    higher = sum((b > o) + (b == o) / 2 for b in buyers for o in others)
    assert len(buyers) >= 40 and higher > 0.6 * len(buyers) * len(others)


def test_no_buyers_and_no_events(spark):
    folder = fresh_dir(spark, "events")
    events = spark.read.parquet(f"{data_dir('odd')}/web_events.parquet").where("ecommerce.purchase_revenue_in_usd IS NULL")
    for name, rows in (("some", events), ("none", events.limit(0))):
        rows.write.parquet(f"{folder}/{name}/web_events.parquet")
        assert {r.probability for r in propensity.purchase_propensity(spark, f"{folder}/{name}").collect()} <= {0.0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_users_are_close_to_the_true_numbers(spark, scale):
    true = dict(((r[0], r[1]), r[2]) for r in duck(data_dir(scale)).sql("""
        WITH e AS (SELECT DISTINCT CAST(make_timestamp(event_timestamp) AS DATE) AS d, user_id FROM web_events)
        SELECT a.d, s.n, count(DISTINCT e.user_id) FROM (SELECT DISTINCT d FROM e) a, (VALUES (1), (7), (28)) s(n), e
        WHERE e.d BETWEEN a.d - s.n + 1 AND a.d GROUP BY ALL""").fetchall())
    got = {(r.event_date, r.days): r.users for r in active_users.active_users_rolling(spark, data_dir(scale)).collect()}
    assert got.keys() == true.keys()
    assert all(abs(got[k] - n) <= max(5, 0.05 * n) for k, n in true.items())


def test_late_events_change_only_their_day(spark):
    at = lambda day, user: (1_000_000 * DAY * day, user)
    frame = lambda rows: spark.createDataFrame(rows, "event_timestamp long, user_id string")
    path = fresh_dir(spark, "days")
    active_users.add_events(spark, frame([at(1, "a"), at(1, "b"), at(2, "a")]), path)
    files = lambda: {r[0] for r in spark.read.parquet(path).where("event_date = '1970-01-03'").select("_metadata.file_path").collect()}
    before = files()
    for _ in range(2):  # repeated deliveries do not matter
        table = active_users.add_events(spark, frame([at(1, "c"), at(1, "a")]), path)
    assert files() == before
    day = lambda n: dt.date(1970, 1, 1 + n)
    assert {tuple(r) for r in active_users.active_users(table, (1, 2)).collect()} == {(day(1), 1, 3), (day(2), 1, 1), (day(1), 2, 3), (day(2), 2, 3)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overdue_orders(spark, scale):
    assert_same(overdue.overdue_orders(spark, data_dir(scale)), duck(data_dir(scale)), overdue.OVERDUE_ORDERS_SQL)


def test_decided_orders_leave_the_state_and_a_restart_goes_on(spark):
    folder = fresh_dir(spark, "feeds")
    orders, statuses = f"{folder}/orders", f"{folder}/statuses"

    def arrive(first: int, last: int) -> None:
        days = spark.range(first, last).select(F.col("id").alias("order_id"), F.lit(1).cast("long").alias("customer_id"), F.lit("Y").alias("notifications"), (F.col("id") * DAY).alias("order_timestamp"))
        days.write.mode("append").parquet(orders)
        done = days.select("order_id", F.when(F.col("order_id") % 2 == 0, "delivered").otherwise("placed").alias("order_status"), F.col("order_timestamp").alias("status_timestamp"))
        done.write.mode("append").parquet(statuses)

    kept = []
    for start in (0, 100, 200):
        arrive(start, start + 100)
        found = overdue.follow_overdue(spark, orders, statuses, f"{folder}/run")
        kept.append(found.count())
        waiting = spark.read.format("statestore").option("joinSide", "left").load(f"{folder}/run/checkpoint").count()
        assert 0 < waiting < 15  # orders whose deadline has not passed, however many came before
    reached = 299 - 1
    assert rows_of_spark(found.select("order_id")) == sorted([(i,) for i in range(1, 300, 2) if i + 7 < reached], key=repr)
    assert kept == sorted(kept) and kept[0] > 0


def test_lookups_by_user_and_by_time_skip_files(spark):
    folder, source = fresh_dir(spark, "two-ways"), data_dir("sf0.01")
    got = {r.column_name: r for r in layout.cluster_events_two_ways(spark, source, folder).collect()}
    before, after = (spark.read.parquet(p) for p in (f"{source}/web_events.parquet", folder))
    digest = lambda df: rows_of_spark(df.groupBy(F.xxhash64(F.to_json(F.struct(*before.columns))).alias("h")).count())
    assert digest(before) == digest(after)
    for column in ("user_id", "event_timestamp"):
        files = after.groupBy("_metadata.file_path").agg(F.min(column), F.max(column)).collect()
        values = [r[0] for r in after.select(column).collect()]
        hits = sum(n * sum(low <= v <= high for _, low, high in files) for v, n in Counter(values).items())
        assert got[column].files == len(files) >= 16 and got[column].rows == len(values)
        assert got[column].read_share == pytest.approx(hits / len(values) / len(files)) and got[column].read_share < 0.5

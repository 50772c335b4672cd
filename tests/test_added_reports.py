"""Visits, racing charts and films against reference SQL, and values that do not fit."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeforge.functions import times
from lakeforge.plans import films, layout, racing_ingest, racing_reports, visits
from lakeforge.sources import store


def test_times_that_do_not_fit_are_null(spark):
    texts = ["1:27.452", "99999:00.000", "9" * 40 + ".000", "+9999999.000", "+5.478", "9999999.000", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(times.lap_time_ms(F.col("t")), times.seconds_ms(F.col("t")), times.gap_ms(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(87452, None, None), *[(None,) * 3] * 3, (None, None, 5478), *[(None,) * 3] * 3]


def test_every_lap_batch_is_loaded_when_results_end_earlier(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    results = spark.read.parquet(f"{sf001}/results.parquet")
    results.where(F.col("file_date") < dt.date(2005, 1, 1)).write.parquet(f"{folder}/results.parquet")
    for name in ("lap_times", "qualifying", "pit_stops"):
        shutil.copy(f"{sf001}/{name}.parquet", folder)
    laps = spark.read.parquet(f"{folder}/lap_times.parquet").select("raceId", "driverId", "lap").distinct().count()
    assert racing_ingest.ingest_lap_times(spark, folder).count() == laps


def test_one_given_season_is_kept(spark, sf001):
    both = racing_reports.season_comparison(spark, sf001, 1990, 2023)
    assert sorted(racing_reports.season_comparison(spark, sf001, season_a=1990).collect()) == sorted(both.collect())


def test_batch_without_a_column_appends_nulls(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/t"
    store.append_conforming(spark, path, spark.createDataFrame([(1, "a")], "k long, v string"))
    got = store.append_conforming(spark, path, spark.createDataFrame([(2,)], "k long"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a"), (2, None)]


def test_reconcile_counts_repeated_rows(spark):
    make = lambda rows: spark.createDataFrame([(r,) for r in rows], "a int")
    row = layout.reconcile(make([1, 1, 2, None]), make([1, None, None, 3])).first()
    assert tuple(row) == (4, 4, 2, 2)
    assert tuple(layout.reconcile(make([]), make([])).first()) == (0, 0, 0, 0)


def test_visits_are_numbered_over_stretches_of_events(spark, sf001):
    plan = visits.user_sessions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(at" in plan.split("Window")[-1]


def test_visits_end_exactly_at_the_gap(spark, tmp_path):
    minute, none = 60_000_000, "CAST(NULL AS STRUCT<purchase_revenue_in_usd: DOUBLE>) AS ecommerce"
    times = [0, 29 * minute, 58 * minute, 88 * minute, 118 * minute - 1, 118 * minute - 1]  # the last is a repeated delivery
    rows = spark.createDataFrame([("u", t) for t in times], "user_id string, event_timestamp long").selectExpr("*", none)
    rows.write.parquet(f"{tmp_path}/web_events.parquet")
    assert sorted(r.events for r in visits.user_sessions(spark, str(tmp_path)).collect()) == [2, 3]

"""The daily clickstream job: late events, repeated calls and a call that was cut off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.records import encode_messages
from lakeforge.plans import clickstream, clickstream_batches
from lakeforge.session import fresh_dir
from lakeforge.sources import store
from tests.conftest import assert_same, data_dir, duck, rows_of_spark


def test_batches_late_events_and_a_stopped_call(spark, monkeypatch):
    source, folder = data_dir("odd"), fresh_dir(spark, "clicks")
    events = spark.read.parquet(f"{source}/web_events.parquet")
    middle = events.agg(F.percentile_approx("event_timestamp", 0.8)).first()[0]
    late = (F.col("event_timestamp") > middle) | (F.col("event_timestamp") % 20 == 0)
    first, second = (encode_messages(events.where(c), F.col("user_id"), "clicks", F.lit(0)) for c in (~late, late))
    call = lambda messages: clickstream_batches.update_clickstream(spark, messages, folder, parts=4)
    call(first)
    replace = store.replace_partitions

    def cut_off(df, path, partition_by):
        if path.endswith("/users"):  # one part is lost and the call ends
            df.limit(0).drop(*partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/key_part=1")
            raise RuntimeError("stopped")
        replace(df, path, partition_by)

    monkeypatch.setattr(store, "replace_partitions", cut_off)
    with pytest.raises(RuntimeError, match="stopped"):
        call(second)
    monkeypatch.setattr(store, "replace_partitions", replace)
    for _ in range(2):
        call(second)
    assert_same(clickstream_batches.stored_days(spark, folder), duck(source), clickstream_batches.CLICKSTREAM_DAYS_SQL)

    once = fresh_dir(spark, "events")
    events.distinct().write.parquet(f"{once}/web_events.parquet")
    for name, job in (("users", clickstream.user_activity_summary), ("purchases", clickstream.clickpaths)):
        want = job(spark, once)
        got = spark.read.parquet(f"{folder}/{name}").select(want.columns)
        rounded = lambda df: df.select([F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes])
        assert rows_of_spark(rounded(got)) == rows_of_spark(rounded(want))


def test_no_messages(spark):
    folder = fresh_dir(spark, "clicks")
    none = spark.read.parquet(f"{data_dir('odd')}/web_events.parquet").limit(0)
    clickstream_batches.update_clickstream(spark, encode_messages(none, F.col("user_id"), "clicks", F.lit(0)), folder)
    assert clickstream_batches.stored_days(spark, folder).count() == 0


def test_copies_in_a_batch_are_looked_for_only_where_rows_meet(spark, monkeypatch):
    plans, stage = [], store.stage

    def seen(df, name="staging"):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, name)

    monkeypatch.setattr(store, "stage", seen)
    events = spark.read.parquet(f"{data_dir()}/web_events.parquet").limit(100)
    clickstream_batches.update_clickstream(spark, encode_messages(events, F.col("user_id"), "clicks", F.lit(0)), fresh_dir(spark, "clicks"), parts=2)
    assert "Aggregate" in plans[0] and "Aggregate" not in plans[0].split("REPARTITION_BY_COL")[1]

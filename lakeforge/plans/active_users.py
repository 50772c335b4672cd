"""Active users of any number of days, from one stored sketch per day.

A sketch keeps the same few kilobytes however many users a day had, and sketches of several days
add up to one of all their users.  So new events change only the summaries of their own days, and
another span or range of dates needs no look at the events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions import times
from lakeforge.session import fresh_dir
from lakeforge.sources import store
from lakeforge.sources.tables import read_table

PRECISION = 14  # 2**14 registers: the standard error is below 1%


def day_summaries(events: DataFrame) -> DataFrame:
    """(event_date, users): a sketch of the distinct users of each UTC day."""
    dated = events.select(times.utc_date_of_micros(F.col("event_timestamp")).alias("event_date"), "user_id")
    return dated.groupBy("event_date").agg(F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("users"))


def add_events(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Add events to the summaries stored at ``path``, rewriting only the days they fall on.

    Events that were added before change nothing."""
    new, stored = day_summaries(events), store.read_path(spark, path)
    if stored is None:
        store.overwrite(new, path, ["event_date"])
    else:
        new = store.stage(new, "day-summaries")
        touched = stored.join(new.select("event_date"), "event_date", "left_semi").unionByName(new)
        store.replace_matching_partitions(spark, touched.groupBy("event_date").agg(F.hll_union_agg("users").alias("users")), path, ["event_date"])
    return spark.read.parquet(path)


def active_users(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """(event_date, days, users) for each summarised day and span: users seen on that day or the days - 1 before it."""
    ahead = F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    counted = summaries.withColumn("days", F.explode(F.array(*map(F.lit, spans)))).withColumn("ahead", ahead)
    counted = counted.select(F.date_add("event_date", F.col("ahead")).alias("event_date"), "days", "users")
    merged = counted.groupBy("event_date", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    return merged.join(summaries.select("event_date"), "event_date", "left_semi")


def active_users_rolling(spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Daily, weekly and monthly active users; the latest tenth of the events is added to stored summaries."""
    events, path = read_table(spark, data_dir, "web_events").select("event_timestamp", "user_id"), fresh_dir(spark, "day-summaries")
    cut = events.agg(F.percentile_approx("event_timestamp", 0.9)).first()[0] or 0
    add_events(spark, events.where(F.col("event_timestamp") <= cut), path)
    return active_users(add_events(spark, events.where(F.col("event_timestamp") > cut), path), spans)

"""The shop's daily clickstream job: raw messages go into the stored events and every table built on them.

A call stores the events of its messages that are not stored yet and then works out again only what
they can change: the summaries of their days, and from those summaries the rows of users whose hash
falls into a touched part.  Every table follows from the one before it, never from its own old rows,
so repeating a call adds nothing, and repeating one that was cut off repairs what it left half
written.  Events may come late: they join their own day, whichever call brings them.

Under the job's folder lie ``events``, ``user_days`` and ``purchase_days`` (one folder a day), the
reports ``users`` and ``purchases`` (split by a hash of the user) and ``days``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions import times
from lakeforge.operators.dedup import distinct_rows
from lakeforge.operators.records import decode_messages
from lakeforge.plans.clickstream import CLICKPATH_EVENTS, purchase_rows, revenue_col
from lakeforge.session import run_together
from lakeforge.sources import store
from lakeforge.sources.schemas import schema_of
from lakeforge.sources.store import KEY_PART

DAY = "event_date"
DAYS = {DAY: "date", "events": "bigint", "users": "bigint", "purchases": "bigint", "revenue": "double"}


def store_events(spark: SparkSession, batch: DataFrame, path: str, dates: list) -> DataFrame:
    """Append the rows of ``batch`` that are not stored yet; returns all stored events of ``dates``."""
    stored = store.read_path(spark, path)
    new = batch if stored is None else batch.subtract(stored.where(F.col(DAY).isin(dates)).select(batch.columns))
    store.clustered_for(new, [DAY]).write.mode("append").partitionBy(DAY).parquet(path)
    return spark.read.parquet(path).where(F.col(DAY).isin(dates))


def summarise_days(events: DataFrame) -> DataFrame:
    """One row for each user and day, holding all that the reports count."""
    steps = [F.count_if(F.col("event_name") == name).alias(name) for name in CLICKPATH_EVENTS]
    return events.groupBy(DAY, KEY_PART, "user_id").agg(
        F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"), F.count("*").alias("events"),
        F.count(revenue_col()).alias("purchases"), F.sum(revenue_col()).alias("revenue"), *steps,
    )


def summarise_users(user_days: DataFrame) -> DataFrame:
    """First and last visit, events, purchases and mean revenue of each user."""
    return user_days.groupBy(KEY_PART, "user_id").agg(
        times.micros_to_ts(F.min("first_seen")).alias("first_seen"), times.micros_to_ts(F.max("last_seen")).alias("last_seen"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"), F.try_divide(F.sum("revenue"), F.sum("purchases")).alias("mean_revenue"),
    )


def purchase_paths(bought: DataFrame, user_days: DataFrame) -> DataFrame:
    """Each purchase beside its buyer's cart, checkout and finalize events; null where there are none."""
    steps = user_days.groupBy("user_id").agg(*[F.nullif(F.sum(n), F.lit(0)).alias(n) for n in CLICKPATH_EVENTS])
    return bought.join(steps, "user_id", "left").select(
        "user_id", "event_timestamp", "purchase_revenue_in_usd", "total_item_quantity", *CLICKPATH_EVENTS, KEY_PART
    )


def update_clickstream(spark: SparkSession, messages: DataFrame, folder: str, parts: int = 16) -> None:
    """Take the messages of one or several batches into the tables under ``folder``.

    Equal events are one event; those without a time belong to no day and are left out.  ``parts`` must
    stay the same for a folder."""
    decoded = distinct_rows(decode_messages(messages, schema_of("web_events")).where("event_timestamp IS NOT NULL"))
    dated = store.with_key_part(decoded, ["user_id"], parts).withColumn(DAY, times.utc_date_of_micros(F.col("event_timestamp")))
    batch = store.stage(dated, "clickstream-batch")
    dates = [r[DAY] for r in batch.select(DAY).distinct().collect()]
    if not dates:
        return
    touched = F.col(KEY_PART).isin([r[KEY_PART] for r in batch.select(KEY_PART).distinct().collect()])
    table = {name: f"{folder}/{name}" for name in ("events", "user_days", "purchase_days", "users", "purchases", "days")}
    events = store_events(spark, batch, table["events"], dates)
    bought = purchase_rows(events).select(
        "user_id", "event_timestamp", revenue_col().alias("purchase_revenue_in_usd"), F.col("ecommerce.total_item_quantity").alias("total_item_quantity"), KEY_PART, DAY
    ).distinct()
    run_together([
        lambda: store.replace_partitions(summarise_days(events), table["user_days"], [DAY]),
        lambda: store.replace_or_empty(store.stage(bought, "purchases"), table["purchase_days"], [DAY], [{DAY: d} for d in dates]),
    ])
    user_days = spark.read.parquet(table["user_days"])
    days = user_days.where(F.col(DAY).isin(dates)).groupBy(DAY).agg(
        F.sum("events").alias("events"), F.count("user_id").alias("users"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )
    all_bought = spark.read.schema(bought.schema).parquet(table["purchase_days"])
    run_together([
        lambda: store.replace_partitions(days, table["days"], [DAY]),
        lambda: store.replace_partitions(summarise_users(user_days.where(touched)), table["users"], [KEY_PART]),
        lambda: store.replace_partitions(purchase_paths(all_bought.where(touched), user_days.where(touched)), table["purchases"], [KEY_PART]),
    ])


def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    """Events, users, purchases and revenue of each day so far."""
    return store.read_as(spark, f"{folder}/days", DAYS)


CLICKSTREAM_DAYS_SQL = """
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS event_date, count(*) AS events, count(DISTINCT user_id) AS users,
       count(ecommerce.purchase_revenue_in_usd) AS purchases, sum(ecommerce.purchase_revenue_in_usd) AS revenue
FROM (SELECT DISTINCT * FROM web_events) WHERE event_timestamp IS NOT NULL GROUP BY 1
"""

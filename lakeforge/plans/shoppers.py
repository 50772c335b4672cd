"""What shop users do over time: who returns, what stays in carts, and which items are bought together."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions import times
from lakeforge.plans.clickstream import events, purchase_rows, revenue_col


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users who first came on a day, how many came back each number of days later.

    Each user is reduced to a set of days before anything is shuffled, so a very active one weighs little."""
    day = times.utc_date_of_micros(F.col("event_timestamp"))
    users = events(spark, data_dir).groupBy("user_id").agg(F.collect_set(day).alias("days"))
    visits = users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = visits.groupBy("first_day", F.datediff("day", "first_day").alias("day_no")).agg(F.count("*").alias("users"))
    everyone = F.max("users").over(Window.partitionBy("first_day"))  # all of them are there on the first day
    return counts.withColumn("share", F.col("users") / everyone)


USER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(make_timestamp(event_timestamp) AS DATE) AS day FROM web_events),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS n FROM firsts GROUP BY first_day)
SELECT first_day, CAST(date_diff('day', first_day, day) AS INTEGER) AS day_no, count(*) AS users, count(*) / any_value(n) AS share
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY 1, 2
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that users put in their cart after their last purchase, if any, and never bought."""
    rows = events(spark, data_dir)
    bought = purchase_rows(rows).groupBy("user_id").agg(F.max("event_timestamp").alias("last_purchase"))
    carts = rows.where(revenue_col().isNull()).select("user_id", "event_timestamp", F.explode("items").alias("item"))
    carts = carts.select("user_id", "event_timestamp", "item.item_id", "item.price_in_usd").where("item_id IS NOT NULL")
    still_open = carts.join(bought, "user_id", "left").where("last_purchase IS NULL OR event_timestamp > last_purchase")
    found = still_open.groupBy("user_id", "item_id").agg(F.max("event_timestamp").alias("last"), F.max("price_in_usd").alias("price"))
    return found.select("user_id", "item_id", times.micros_to_ts(F.col("last")).alias("last_in_cart"), "price")


ABANDONED_CARTS_SQL = """
WITH bought AS (
  SELECT user_id, max(event_timestamp) AS last_purchase FROM web_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL GROUP BY 1
),
carts AS (SELECT user_id, event_timestamp, unnest(items) AS item FROM web_events WHERE ecommerce.purchase_revenue_in_usd IS NULL)
SELECT user_id, item.item_id AS item_id, make_timestamp(max(event_timestamp)) AS last_in_cart, max(item.price_in_usd) AS price
FROM carts LEFT JOIN bought USING (user_id)
WHERE item.item_id IS NOT NULL AND (last_purchase IS NULL OR event_timestamp > last_purchase) GROUP BY 1, 2
"""


def baskets(rows: DataFrame) -> DataFrame:
    """The item ids of each purchase; a repeated delivery changes nothing."""
    sold = purchase_rows(rows).where(F.col("event_name") == "finalize")
    ids = F.array_distinct(F.flatten(F.collect_set(F.array_compact(F.col("items.item_id")))))
    return sold.groupBy("user_id", "event_timestamp").agg(ids.alias("items")).select("items")


def bought_together(purchases: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Rules "who buys these items also takes that one" over ``purchases``, a table of item arrays.

    The items of a rule lie together in at least two purchases and in ``min_share`` of them all."""
    total = purchases.count()
    least = max(2, int((Decimal(str(min_share)) * total).to_integral_value(ROUND_CEILING)))
    if total < least:
        return purchases.sparkSession.createDataFrame([], "items string, item_id string, purchases long, confidence double, lift double")
    # Half a purchase less than the least count, so that rounding cannot raise the limit by one.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=0.0).fit(purchases)
    return model.associationRules.select(
        F.array_join(F.sort_array("antecedent"), " + ").alias("items"), F.col("consequent")[0].alias("item_id"),
        F.round(F.col("support") * total).cast("long").alias("purchases"), "confidence", "lift",
    )


def items_bought_together(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Which items buyers of other items also take, for suggestions in the shop."""
    return bought_together(baskets(events(spark, data_dir)), min_share)

"""Clickstream behaviour: visits, the way to a purchase, and what was bought from the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.plans.clickstream import distinct_events
from lakeforge.sources.tables import read_table

FUNNEL_STEPS = ("product_view", "cart", "checkout", "finalize")


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """One row per visit of a user; a visit ends when nothing happens for ``gap_minutes``."""
    events = distinct_events(spark, data_dir).select("user_id", F.col("event_timestamp").alias("at"), F.col("ecommerce.purchase_revenue_in_usd").alias("paid"))
    gap = int(gap_minutes * 60_000_000)
    # Events in one stretch as long as the gap belong to one visit, so that only stretches are put in order, however active the user.
    stretches = events.groupBy("user_id", F.expr(f"at - pmod(at, {max(gap, 1)})").alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("events"), F.count("paid").alias("purchases"), F.sum("paid").alias("revenue")
    )
    own = Window.partitionBy("user_id").orderBy("first")
    pause = F.col("first") - F.lag("last").over(own)
    numbered = stretches.withColumn("starts", F.when(pause < gap, 0).otherwise(1)).withColumn("visit", F.sum("starts").over(own))
    return numbered.groupBy("user_id", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"),
    ).drop("visit")


USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, event_timestamp AS t, ecommerce.purchase_revenue_in_usd AS paid FROM (SELECT DISTINCT * FROM web_events)),
s AS (SELECT *, CASE WHEN t - lag(t) OVER w < 1800000000 THEN 0 ELSE 1 END AS starts FROM e WINDOW w AS (PARTITION BY user_id ORDER BY t)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM s)
SELECT user_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end, count(*) AS events,
       count(paid) AS purchases, sum(paid) AS revenue
FROM v GROUP BY user_id, visit
"""


def purchase_funnel(spark: SparkSession, data_dir: str, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Users of each traffic source who reach each step, one strictly after the other, and their share."""
    events = read_table(spark, data_dir, "web_events").select("traffic_source", "user_id", "event_name", F.col("event_timestamp").alias("at"))
    reached, found = None, []
    for number, name in enumerate(steps, 1):
        own = events.where(F.col("event_name") == name).drop("event_name")
        if reached is not None:
            before = reached.select(F.col("traffic_source").alias("source"), F.col("user_id").alias("user"), F.col("at").alias("since"))
            same = F.col("traffic_source").eqNullSafe(F.col("source")) & (F.col("user_id") == F.col("user"))
            own = own.join(before, same).where("at > since")
        reached = own.groupBy("traffic_source", "user_id").agg(F.min("at").alias("at"))  # the earliest leaves most room for the next
        found.append(reached.select("traffic_source", F.lit(number).alias("step_no"), F.lit(1).alias("user")))
    everywhere = F.explode(F.array(*(F.lit(k) for k in range(1, len(steps) + 1))))
    found.append(events.select("traffic_source").distinct().select("traffic_source", everywhere.alias("step_no"), F.lit(0).alias("user")))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    users = rows.groupBy("traffic_source", "step_no").agg(F.sum("user").alias("users"))
    first = F.max(F.when(F.col("step_no") == 1, F.col("users"))).over(Window.partitionBy("traffic_source"))
    name = F.element_at(F.array(*map(F.lit, steps)), F.col("step_no"))
    return users.select("traffic_source", "step_no", name.alias("event_name"), "users", F.try_divide("users", first).alias("share"))


PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT traffic_source s, user_id u, min(event_timestamp) t FROM web_events WHERE event_name = 'product_view' GROUP BY ALL),
b AS (SELECT a.s, a.u, min(event_timestamp) t FROM a JOIN web_events e ON e.user_id = a.u AND e.traffic_source IS NOT DISTINCT FROM a.s
      WHERE event_name = 'cart' AND event_timestamp > a.t GROUP BY ALL),
c AS (SELECT b.s, b.u, min(event_timestamp) t FROM b JOIN web_events e ON e.user_id = b.u AND e.traffic_source IS NOT DISTINCT FROM b.s
      WHERE event_name = 'checkout' AND event_timestamp > b.t GROUP BY ALL),
d AS (SELECT c.s, c.u, min(event_timestamp) t FROM c JOIN web_events e ON e.user_id = c.u AND e.traffic_source IS NOT DISTINCT FROM c.s
      WHERE event_name = 'finalize' AND event_timestamp > c.t GROUP BY ALL),
r AS (SELECT s, 1 n FROM a UNION ALL SELECT s, 2 FROM b UNION ALL SELECT s, 3 FROM c UNION ALL SELECT s, 4 FROM d),
k AS (SELECT DISTINCT traffic_source s FROM web_events),
g AS (SELECT k.s, x.n, x.name, (SELECT count(*) FROM r WHERE r.s IS NOT DISTINCT FROM k.s AND r.n = x.n) AS users
      FROM k, (VALUES (1, 'product_view'), (2, 'cart'), (3, 'checkout'), (4, 'finalize')) x(n, name))
SELECT s AS traffic_source, n AS step_no, name AS event_name, users,
       users / nullif(max(users) FILTER (WHERE n = 1) OVER (PARTITION BY s), 0) AS share FROM g
"""


def item_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchased line with its catalogue entry; items nobody bought appear once without a purchase.

    The catalogue is derived from all carts: lowest name and highest price of each item."""
    seen = read_table(spark, data_dir, "web_events").select(F.explode("items").alias("i")).where("i.item_id IS NOT NULL")
    catalogue = seen.groupBy(F.col("i.item_id").alias("item_id")).agg(F.min("i.item_name").alias("name"), F.max("i.price_in_usd").alias("price"))
    bought = distinct_events(spark, data_dir).where("event_name = 'finalize' AND ecommerce.purchase_revenue_in_usd IS NOT NULL")
    lines = bought.select("user_id", "event_timestamp", F.explode("items").alias("i")).select(
        F.col("i.item_id").alias("item_id"), "user_id", "event_timestamp", "i.quantity", "i.coupon", "i.item_revenue_in_usd"
    )
    return catalogue.join(lines, "item_id", "left")


ITEM_PURCHASES_SQL = """
WITH i AS (SELECT unnest(items) AS i FROM web_events),
c AS (SELECT i.item_id, min(i.item_name) AS name, max(i.price_in_usd) AS price FROM i WHERE i.item_id IS NOT NULL GROUP BY 1),
l AS (SELECT user_id, event_timestamp, unnest(items) AS i FROM (SELECT DISTINCT * FROM web_events)
      WHERE event_name = 'finalize' AND ecommerce.purchase_revenue_in_usd IS NOT NULL)
SELECT c.*, l.user_id, l.event_timestamp, l.i.quantity AS quantity, l.i.coupon AS coupon, l.i.item_revenue_in_usd AS item_revenue_in_usd
FROM c LEFT JOIN l ON l.i.item_id = c.item_id
"""

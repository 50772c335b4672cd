"""Web-shop clickstream analytics over ``web_events``.

The table is skewed: one crawler account holds a large share of rows.  Everything here
groups by user with hash aggregations (combined map-side, so a hot user is reduced
before the shuffle) and never with a window partitioned by user.  Purchases are
deduplicated on their identity before item arrays are exploded, so repeated deliveries
cannot multiply lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions import times
from lakeforge.operators.dedup import distinct_rows
from lakeforge.operators.profile import describe_by
from lakeforge.operators.records import check_generated, fill_generated
from lakeforge.sources.tables import read_table


def revenue_col() -> Column:
    """Purchase revenue of an event; set only on purchase events."""
    return F.col("ecommerce.purchase_revenue_in_usd")


# The event names of the shop, one pivot column each.
EVENT_NAMES = (
    "home", "browse", "product_view", "search", "add_item", "cart", "remove_item", "checkout",
    "shipping", "payment", "finalize", "login", "signup", "logout", "wishlist", "reviews", "help",
    "coupon_entry", "compare", "gift_card", "store_locator", "newsletter",
)

# Catalogue item ids, one pivot column each in the per-purchase item table.
CATALOGUE_ITEMS = (
    "P_CRAG_S", "P_CRAG_D", "P_CRAG_X", "P_LULL_S", "P_LULL_D", "P_LULL_X", "P_NEST_S", "P_NEST_X",
    "A_FOAM_C", "A_DOWN_C", "A_SHEET_S", "A_GUARD",
)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def purchase_rows(df: DataFrame) -> DataFrame:
    """Rows carrying a purchase revenue, every delivery kept."""
    return df.filter(revenue_col().isNotNull())


def distinct_purchases(df: DataFrame, finalize_only: bool = False, columns: list | None = None) -> DataFrame:
    """One row per purchase (user_id, event_timestamp): repeated deliveries are identical rows.

    ``columns`` (names or expressions) are selected before deduplicating, so the shuffle
    carries only what the job needs."""
    p = purchase_rows(df)
    if finalize_only:
        p = p.filter(F.col("event_name") == "finalize")
    if columns is not None:
        p = p.select("user_id", "event_timestamp", *columns)
    return p.dropDuplicates(["user_id", "event_timestamp"])


def purchase_lines(purchases: DataFrame) -> DataFrame:
    """One row per item element of each purchase."""
    return purchases.select(
        "user_id", "event_timestamp", "geo", F.explode("items").alias("item")
    )


def _round2(c: Column) -> Column:
    return F.round(c, 2)


# ---------------------------------------------------------------- revenue


def revenue_by_traffic_source(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Total and mean purchase revenue per traffic source; the top ``k`` sources by total."""
    agg = purchase_rows(events(spark, data_dir)).groupBy("traffic_source").agg(
        F.sum(revenue_col()).alias("total"), F.avg(revenue_col()).alias("avg")
    )
    top = agg.orderBy(F.desc("total"), F.asc_nulls_first("traffic_source")).limit(k)
    return top.select("traffic_source", _round2(F.col("total")).alias("total_rev"),
                      _round2(F.col("avg")).alias("avg_rev"))


REVENUE_BY_TRAFFIC_SOURCE_SQL = """
SELECT traffic_source, round(total, 2) AS total_rev, round(avg_rev, 2) AS avg_rev FROM (
  SELECT traffic_source, sum(ecommerce.purchase_revenue_in_usd) AS total, avg(ecommerce.purchase_revenue_in_usd) AS avg_rev
  FROM web_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL GROUP BY traffic_source
  ORDER BY total DESC, traffic_source ASC NULLS FIRST LIMIT 3)
"""


def revenue_band(revenue: Column) -> Column:
    """'small' below 200, 'medium' below 1000, 'large' from 1000; NULL for NULL."""
    return F.when(revenue < 200, "small").when(revenue < 1000, "medium").when(revenue >= 1000, "large")


REVENUE_BAND_FUNCTION_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION revenue_band(r DOUBLE)
RETURNS STRING
RETURN CASE WHEN r < 200 THEN 'small' WHEN r < 1000 THEN 'medium' WHEN r >= 1000 THEN 'large' END
"""


def register_revenue_band(spark: SparkSession) -> None:
    """Register the band rule once under the name ``revenue_band``, callable from SQL and DataFrames."""
    spark.sql(REVENUE_BAND_FUNCTION_DDL)


def revenue_band_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per revenue band, through the registered SQL function."""
    register_revenue_band(spark)
    view = f"web_events_{abs(hash(data_dir)) % 10**8}"
    events(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT revenue_band(ecommerce.purchase_revenue_in_usd) AS band, count(*) AS purchases,
               round(sum(ecommerce.purchase_revenue_in_usd), 2) AS revenue
        FROM {view} WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL
        GROUP BY revenue_band(ecommerce.purchase_revenue_in_usd)
        """
    )


REVENUE_BAND_FUNCTION_SQL = """
SELECT CASE WHEN r < 200 THEN 'small' WHEN r < 1000 THEN 'medium' WHEN r >= 1000 THEN 'large' END AS band,
       count(*) AS purchases, round(sum(r), 2) AS revenue
FROM (SELECT ecommerce.purchase_revenue_in_usd AS r FROM web_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL)
GROUP BY 1
"""


def big_spender_purchases(spark: SparkSession, data_dir: str, min_mean: float = 1000.0) -> DataFrame:
    """Every purchase row of users whose mean purchase revenue exceeds ``min_mean``."""
    p = purchase_rows(events(spark, data_dir)).select(
        "user_id", "event_timestamp", revenue_col().alias("purchase_revenue_in_usd")
    )
    means = (
        p.groupBy("user_id").agg(F.avg("purchase_revenue_in_usd").alias("user_mean"))
        .filter(F.col("user_mean") > min_mean)
    )
    return p.join(means, "user_id").select("user_id", "event_timestamp", "purchase_revenue_in_usd", "user_mean")


BIG_SPENDER_PURCHASES_SQL = """
WITH p AS (SELECT user_id, event_timestamp, ecommerce.purchase_revenue_in_usd AS purchase_revenue_in_usd
           FROM web_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL),
m AS (SELECT user_id, avg(purchase_revenue_in_usd) AS user_mean FROM p GROUP BY user_id HAVING avg(purchase_revenue_in_usd) > 1000.0)
SELECT p.*, m.user_mean FROM p JOIN m ON p.user_id = m.user_id
"""

# ---------------------------------------------------------------- per-user history and pivots


def user_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, sorted distinct event names and item ids over events that carry cart items."""
    carts = events(spark, data_dir).filter(F.size("items") > 0)
    # One row per item id of each cart event: the per-user sets are then bounded by the
    # catalogue and the event names, however many carts a user has.
    ids = carts.select("user_id", "event_name", F.explode("items.item_id").alias("item_id"))
    return ids.groupBy("user_id").agg(
        F.array_sort(F.collect_set("event_name")).alias("event_history"),
        F.array_sort(F.collect_set("item_id")).alias("cart_history"),
    )


USER_ITEM_HISTORY_SQL = """
WITH c AS (SELECT * FROM web_events WHERE len(items) > 0),
e AS (SELECT user_id, list_sort(list_distinct(list(event_name))) AS event_history FROM c GROUP BY user_id),
i AS (SELECT user_id, list_sort(list_distinct(list(it.item_id) FILTER (WHERE it.item_id IS NOT NULL))) AS cart_history
      FROM (SELECT user_id, unnest(items) AS it FROM c) GROUP BY user_id)
SELECT e.user_id, e.event_history, coalesce(i.cart_history, []) AS cart_history
FROM e LEFT JOIN i ON e.user_id = i.user_id
"""


def event_counts_pivot(df: DataFrame, names=EVENT_NAMES) -> DataFrame:
    """One row per user, one count column per listed event name (NULL when none)."""
    return df.groupBy("user_id").pivot("event_name", list(names)).count()


def user_event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    pivot = event_counts_pivot(events(spark, data_dir))
    return pivot.select("user_id", *[F.col(n).cast("bigint") for n in EVENT_NAMES])


USER_EVENT_PIVOT_SQL = (
    "SELECT user_id, "
    + ", ".join(
        f"CASE WHEN count(*) FILTER (WHERE event_name = '{n}') > 0 THEN count(*) FILTER (WHERE event_name = '{n}') END AS {n}"
        for n in EVENT_NAMES
    )
    + " FROM web_events GROUP BY user_id"
)

CLICKPATH_EVENTS = ("cart", "checkout", "finalize")


def clickpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase transaction beside its buyer's cart, checkout and finalize counts.

    Only the three counted names are pivoted, and only for buyers (semi join), so the
    pivot never reads the browsing-only majority of the table.
    """
    ev = events(spark, data_dir)
    tx = distinct_purchases(ev, columns=[
        revenue_col().alias("purchase_revenue_in_usd"), F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
    ])
    buyer_events = ev.filter(F.col("event_name").isin(*CLICKPATH_EVENTS)).join(
        tx.select("user_id").distinct(), "user_id", "left_semi"
    )
    counts = event_counts_pivot(buyer_events, CLICKPATH_EVENTS)
    return tx.join(counts, "user_id", "left").select(
        "user_id", "event_timestamp", "purchase_revenue_in_usd", "total_item_quantity",
        *[F.col(n).cast("bigint") for n in CLICKPATH_EVENTS],
    )


CLICKPATHS_SQL = """
WITH tx AS (SELECT DISTINCT user_id, event_timestamp, ecommerce.purchase_revenue_in_usd AS purchase_revenue_in_usd,
                   ecommerce.total_item_quantity AS total_item_quantity
            FROM web_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL),
pv AS (SELECT user_id,
         CASE WHEN count(*) FILTER (WHERE event_name = 'cart') > 0 THEN count(*) FILTER (WHERE event_name = 'cart') END AS cart,
         CASE WHEN count(*) FILTER (WHERE event_name = 'checkout') > 0 THEN count(*) FILTER (WHERE event_name = 'checkout') END AS checkout,
         CASE WHEN count(*) FILTER (WHERE event_name = 'finalize') > 0 THEN count(*) FILTER (WHERE event_name = 'finalize') END AS finalize
       FROM web_events GROUP BY user_id)
SELECT tx.*, pv.cart, pv.checkout, pv.finalize FROM tx JOIN pv ON tx.user_id = pv.user_id
"""


def order_item_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchase, one column per catalogue item with the quantity bought."""
    purchases = distinct_purchases(events(spark, data_dir), finalize_only=True, columns=["items"])
    lines = purchases.select("user_id", "event_timestamp", F.explode_outer("items").alias("item")).select(
        "user_id", "event_timestamp", F.col("item.item_id").alias("item_id"), F.col("item.quantity").alias("quantity")
    )
    pivot = lines.groupBy("user_id", "event_timestamp").pivot("item_id", list(CATALOGUE_ITEMS)).sum("quantity")
    return pivot.select("user_id", "event_timestamp", *[F.col(c).cast("bigint") for c in CATALOGUE_ITEMS])


ORDER_ITEM_PIVOT_SQL = (
    "WITH p AS (SELECT DISTINCT ON (user_id, event_timestamp) user_id, event_timestamp, items FROM web_events "
    "WHERE event_name = 'finalize' AND ecommerce.purchase_revenue_in_usd IS NOT NULL), "
    "l AS (SELECT p.user_id, p.event_timestamp, it.item_id AS item_id, it.quantity AS quantity "
    "FROM p LEFT JOIN (SELECT user_id, event_timestamp, unnest(items) AS it FROM p) x "
    "ON p.user_id = x.user_id AND p.event_timestamp = x.event_timestamp) "
    "SELECT user_id, event_timestamp, "
    + ", ".join(f"CAST(sum(quantity) FILTER (WHERE item_id = '{i}') AS BIGINT) AS {i}" for i in CATALOGUE_ITEMS)
    + " FROM l GROUP BY user_id, event_timestamp"
)


def item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and number of purchases per item over finalized purchases."""
    purchases = distinct_purchases(events(spark, data_dir), finalize_only=True, columns=["geo", "items"])
    lines = purchase_lines(purchases)
    return lines.groupBy(F.col("item.item_id").alias("item_id")).agg(
        F.min("item.item_name").alias("item_name"),
        F.sum("item.quantity").cast("bigint").alias("units"),
        _round2(F.sum("item.item_revenue_in_usd")).alias("revenue"),
        F.count_distinct("user_id", "event_timestamp").alias("purchases"),
    )


ITEM_SALES_SQL = """
WITH p AS (SELECT DISTINCT ON (user_id, event_timestamp) user_id, event_timestamp, items FROM web_events
           WHERE event_name = 'finalize' AND ecommerce.purchase_revenue_in_usd IS NOT NULL),
l AS (SELECT user_id, event_timestamp, unnest(items) AS it FROM p)
SELECT it.item_id AS item_id, min(it.item_name) AS item_name, CAST(sum(it.quantity) AS BIGINT) AS units,
       round(sum(it.item_revenue_in_usd), 2) AS revenue, count(DISTINCT (user_id, event_timestamp)) AS purchases
FROM l GROUP BY it.item_id
"""


def cart_array_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase: line totals, items bought with a coupon, and revenue minus item revenues."""
    p = distinct_purchases(events(spark, data_dir), columns=["items", "ecommerce"])
    item_rev = F.filter(F.transform("items", lambda x: x["item_revenue_in_usd"]), lambda v: v.isNotNull())
    rev_sum = F.when(F.size(item_rev) > 0, F.aggregate(item_rev, F.lit(0.0), lambda acc, v: acc + v))
    return p.select(
        "user_id", "event_timestamp",
        F.transform("items", lambda x: x["price_in_usd"] * x["quantity"]).alias("line_totals"),
        F.transform(F.filter("items", lambda x: x["coupon"].isNotNull()), lambda x: x["item_id"]).alias("coupon_items"),
        _round2(revenue_col() - rev_sum).alias("revenue_gap"),
    )


CART_ARRAY_TRANSFORMS_SQL = """
WITH p AS (SELECT DISTINCT ON (user_id, event_timestamp) * FROM web_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL)
SELECT user_id, event_timestamp,
       list_transform(items, lambda x: x.price_in_usd * x.quantity) AS line_totals,
       list_transform(list_filter(items, lambda x: x.coupon IS NOT NULL), lambda x: x.item_id) AS coupon_items,
       round(ecommerce.purchase_revenue_in_usd
             - list_sum(list_filter(list_transform(items, lambda x: x.item_revenue_in_usd), lambda v: v IS NOT NULL)), 2) AS revenue_gap
FROM p
"""


def user_event_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, a map from event name to count, read back as keys, total and a membership test."""
    counts = events(spark, data_dir).groupBy("user_id", "event_name").count()
    entry = F.when(F.col("event_name").isNotNull(), F.struct(F.col("event_name"), F.col("count")))
    m = counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(entry)).alias("counts"))
    return m.select(
        "user_id", "counts",
        F.array_sort(F.map_keys("counts")).alias("names"),
        F.aggregate(F.map_values("counts"), F.lit(0).cast("bigint"), lambda a, v: a + v).alias("total"),
        F.map_contains_key("counts", "finalize").alias("has_finalize"),
    )


USER_EVENT_MAP_SQL = """
WITH c AS (SELECT user_id, event_name, count(*) AS n FROM web_events WHERE event_name IS NOT NULL GROUP BY 1, 2)
SELECT user_id, map_from_entries(list(struct_pack(k := event_name, v := n))) AS counts,
       list_sort(list(event_name)) AS names, CAST(sum(n) AS BIGINT) AS total,
       bool_or(event_name = 'finalize') AS has_finalize
FROM c GROUP BY user_id
"""

# ---------------------------------------------------------------- activity and time windows


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = F.col("event_timestamp")
    return events(spark, data_dir).groupBy("user_id").agg(
        times.micros_to_ts(F.min(ts)).alias("first_seen"),
        times.micros_to_ts(F.max(ts)).alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count(revenue_col()).alias("purchases"),
        F.avg(revenue_col()).alias("mean_revenue"),
    )


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, make_timestamp(min(event_timestamp)) AS first_seen, make_timestamp(max(event_timestamp)) AS last_seen,
       count(*) AS events, count(ecommerce.purchase_revenue_in_usd) AS purchases,
       avg(ecommerce.purchase_revenue_in_usd) AS mean_revenue
FROM web_events GROUP BY user_id
"""


def window_counts(df: DataFrame, duration: str = "3 minutes", time_col: str | None = None) -> DataFrame:
    """Events and cart events per user in fixed, epoch-aligned windows labelled by their end.

    ``time_col`` names an event-time column already present (a watermarked one in a stream);
    by default the time is derived from ``event_timestamp``."""
    t = F.col(time_col) if time_col else times.micros_to_ts(F.col("event_timestamp"))
    w = F.window(t, duration)
    return (
        df.groupBy("user_id", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.size("items") > 0).alias("carts"))
        .select("user_id", F.col("w.end").alias("window_end"), "events", "carts")
    )


def user_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_counts(events(spark, data_dir))


USER_WINDOW_COUNTS_SQL = """
SELECT user_id, make_timestamp((event_timestamp // 180000000 + 1) * 180000000) AS window_end,
       count(*) AS events, count(*) FILTER (WHERE len(items) > 0) AS carts
FROM web_events GROUP BY 1, 2
"""


def daily_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users (HyperLogLog++, relative deviation ``rsd``) and exact rows per day and event."""
    return events(spark, data_dir).groupBy(
        times.utc_date_of_micros(F.col("event_timestamp")).alias("event_date"), "event_name"
    ).agg(F.approx_count_distinct("user_id", rsd).alias("users"), F.count(F.lit(1)).alias("events"))


def high_activity_users(spark: SparkSession, data_dir: str, threshold: int = 500) -> DataFrame:
    """Users whose rows on a UTC day exceed ``threshold`` (crawlers and the like)."""
    return (
        events(spark, data_dir)
        .groupBy("user_id", times.utc_date_of_micros(F.col("event_timestamp")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"))
        .filter(F.col("events") > threshold)
    )


HIGH_ACTIVITY_USERS_SQL = """
SELECT user_id, CAST(make_timestamp(event_timestamp) AS DATE) AS event_date, count(*) AS events
FROM web_events GROUP BY 1, 2 HAVING count(*) > 500
"""

# ---------------------------------------------------------------- profiles and cleaning


def purchase_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of revenue per traffic source."""
    p = purchase_rows(events(spark, data_dir)).select("traffic_source", revenue_col().alias("rev"))
    return describe_by(p, ["traffic_source"], "rev").select(
        "traffic_source", F.col("n"), F.col("mean"), F.col("std"), F.col("min"),
        F.col("p25"), F.col("p50"), F.col("p75"), F.col("max"),
    )


PURCHASE_REVENUE_PROFILE_SQL = """
SELECT traffic_source, count(r) AS n, avg(r) AS mean, stddev_samp(r) AS std, min(r) AS min,
       quantile_cont(r, 0.25) AS p25, quantile_cont(r, 0.5) AS p50, quantile_cont(r, 0.75) AS p75, max(r) AS max
FROM (SELECT traffic_source, ecommerce.purchase_revenue_in_usd AS r FROM web_events
      WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL) GROUP BY traffic_source
"""


def device_revenue_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and count of purchase revenue per device; rows without a device left out."""
    p = purchase_rows(events(spark, data_dir)).filter(F.col("device").isNotNull())
    return p.groupBy("device").agg(
        F.avg(revenue_col()).alias("mean_rev"), F.stddev_samp(revenue_col()).alias("std_rev"), F.count(F.lit(1)).alias("n")
    )


DEVICE_REVENUE_MOMENTS_SQL = """
SELECT device, avg(ecommerce.purchase_revenue_in_usd) AS mean_rev, stddev_samp(ecommerce.purchase_revenue_in_usd) AS std_rev,
       count(*) AS n
FROM web_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL AND device IS NOT NULL GROUP BY device
"""


def device_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per device after filling missing devices with the commonest one (ties: lowest value).

    Works on the per-device counts only: filling does not need another pass over the rows.
    """
    counts = events(spark, data_dir).groupBy("device").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    known = F.col("device").isNotNull()
    with_mode = counts.select(
        "device", "n",
        F.min_by(F.when(known, F.col("device")), F.when(known, F.struct(-F.col("n"), F.col("device")))).over(everything).alias("mode"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))).over(everything), F.lit(0)).alias("missing"),
    )
    is_mode = F.col("device") == F.col("mode")
    filled = F.when(is_mode, F.col("missing")).otherwise(0)
    return with_mode.filter(known | F.col("mode").isNull()).select(
        "device",
        (F.col("n") + F.when(known, filled).otherwise(0)).cast("bigint").alias("rows"),
        F.when(known, filled).otherwise(0).cast("bigint").alias("filled"),
    )


DEVICE_MODE_FILL_SQL = """
WITH c AS (SELECT device, count(*) AS n FROM web_events GROUP BY device),
m AS (SELECT device AS mode FROM c WHERE device IS NOT NULL ORDER BY n DESC, device ASC LIMIT 1),
z AS (SELECT coalesce(sum(n), 0) AS missing FROM c WHERE device IS NULL)
SELECT c.device, CAST(c.n + CASE WHEN c.device = m.mode THEN z.missing ELSE 0 END AS BIGINT) AS rows,
       CAST(CASE WHEN c.device = m.mode THEN z.missing ELSE 0 END AS BIGINT) AS filled
FROM c, m, z WHERE c.device IS NOT NULL
"""


def fill_with_mode(df: DataFrame, column: str) -> DataFrame:
    """Replace NULLs of ``column`` by its commonest value (ties: lowest).  The mode is one
    value, computed by an aggregation and applied as a literal."""
    top = (
        df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(column)).limit(1).collect()
    )
    if not top:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(top[0][column])))


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical clickstream rows kept once (nested values compared, NULLs equal)."""
    return distinct_rows(events(spark, data_dir))


# ---------------------------------------------------------------- city sales


def city_sales(purchase_events: DataFrame, cities: DataFrame) -> DataFrame:
    """Per day, buyer and item of the listed cities: sum of unit prices (quantity not applied),
    sum of quantities, and number of purchase lines.  ``cities`` is a one-column lookup."""
    p = purchase_rows(purchase_events).join(
        F.broadcast(cities.select(F.col(cities.columns[0]).alias("city"))),
        F.col("geo.city") == F.col("city"), "left_semi",
    )
    p = p.select("user_id", "event_timestamp", "geo", "items").dropDuplicates(["user_id", "event_timestamp"])
    lines = purchase_lines(p)
    return lines.groupBy(
        times.utc_date_of_micros(F.col("event_timestamp")).alias("order_date"), "user_id",
        F.col("item.item_id").alias("item_id"),
    ).agg(
        F.sum("item.price_in_usd").alias("price_sum"),
        F.sum("item.quantity").cast("bigint").alias("quantity_sum"),
        F.count(F.lit(1)).alias("lines"),
    )


def busiest_purchase_city(df: DataFrame) -> DataFrame:
    """A one-row lookup holding the city with most purchase rows (ties: lowest name)."""
    return (
        purchase_rows(df).filter(F.col("geo.city").isNotNull())
        .groupBy(F.col("geo.city").alias("city")).agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("city")).limit(1).select("city")
    )


def city_daily_sales(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """Daily per-buyer item sales for one city (by default the city with most purchases)."""
    ev = events(spark, data_dir)
    cities = busiest_purchase_city(ev) if city is None else spark.createDataFrame([(city,)], "city string")
    return city_sales(ev, cities)


CITY_DAILY_SALES_SQL = """
WITH c AS (SELECT geo.city AS city FROM web_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL AND geo.city IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, city ASC LIMIT 1),
p AS (SELECT DISTINCT ON (user_id, event_timestamp) * FROM web_events
      WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL AND geo.city IN (SELECT city FROM c)),
l AS (SELECT user_id, event_timestamp, unnest(items) AS it FROM p)
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS order_date, user_id, it.item_id AS item_id,
       sum(it.price_in_usd) AS price_sum, CAST(sum(it.quantity) AS BIGINT) AS quantity_sum, count(*) AS lines
FROM l GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- event properties


def event_prop_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer field ``k`` of the JSON properties, totalled per event type.

    ``from_json`` with a BIGINT field yields NULL for missing, non-integer or non-JSON values.
    """
    ev = read_table(spark, data_dir, "events")
    k = F.from_json("props", "k BIGINT")["k"]
    return ev.select("event_type", k.alias("k")).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count("k").alias("with_k"),
        F.sum("k").cast("bigint").alias("k_sum"), F.max("k").cast("bigint").alias("k_max"),
    )


EVENT_PROP_VALUES_SQL = """
WITH e AS (SELECT event_type, CASE WHEN json_valid(props) AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
                                   THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k FROM events)
SELECT event_type, count(*) AS events, count(k) AS with_k, CAST(sum(k) AS BIGINT) AS k_sum, max(k) AS k_max
FROM e GROUP BY event_type
"""


# ---------------------------------------------------------------- generated event date


def event_date_rule() -> Column:
    """The generated event date: UTC date of the event time in microseconds."""
    return times.utc_date_of_micros(F.col("event_timestamp"))


def dated_events(rows: DataFrame) -> DataFrame:
    """Events with their date: computed if ``rows`` have none.  Rows with a supplied date that disagrees are rejected."""
    if "event_date" in rows.columns:
        return check_generated(rows, "event_date", event_date_rule())
    return fill_generated(rows, "event_date", event_date_rule())


def generated_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its generated event date (computed, as no value is supplied)."""
    return dated_events(events(spark, data_dir).select("user_id", "event_timestamp"))


GENERATED_EVENT_DATE_SQL = """
SELECT user_id, event_timestamp, CAST(make_timestamp(event_timestamp) AS DATE) AS event_date FROM web_events
"""


# ---------------------------------------------------------------- nested group keys


def state_city_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and city (nested fields of ``geo``, NULLs their own groups): events, purchase
    rows, items bought, and total and mean purchase revenue."""
    ev = events(spark, data_dir)
    return ev.groupBy(F.col("geo.state").alias("state"), F.col("geo.city").alias("city")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(revenue_col()).alias("purchase_rows"),
        F.sum("ecommerce.total_item_quantity").cast("bigint").alias("items_bought"),
        F.sum(revenue_col()).alias("revenue"),
        F.avg(revenue_col()).alias("mean_revenue"),
    )


STATE_CITY_PURCHASES_SQL = """
SELECT geo.state AS state, geo.city AS city, count(*) AS events, count(ecommerce.purchase_revenue_in_usd) AS purchase_rows,
       CAST(sum(ecommerce.total_item_quantity) AS BIGINT) AS items_bought, sum(ecommerce.purchase_revenue_in_usd) AS revenue,
       avg(ecommerce.purchase_revenue_in_usd) AS mean_revenue
FROM web_events GROUP BY 1, 2
"""

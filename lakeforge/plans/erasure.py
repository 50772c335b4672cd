"""Customers who must be forgotten are erased from every stored shop table, history included.

The stored tables are split by a hash of the customer or order, so only the parts that hold a row to
erase are written again.  What stays of those parts is first written beside the table; a run that is
cut off while it replaces them is simply repeated, and ends the replacement from that copy.  The
files that held the erased rows are gone afterwards, and the copy is emptied."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans import customers
from lakeforge.session import fresh_dir
from lakeforge.sources import store
from lakeforge.sources.store import KEY_PART
from lakeforge.sources.tables import read_table

PARTS = 16
# What each table is split by and searched for.  Orders lead to statuses and customers to orders, so a
# table is changed only after those that are found through it.
KEYS = {"order_status": "order_id", "order_feed": "customer_id", "customer_feed": "customer_id"}


def key_of(name: str) -> Column:
    """The key of a table's rows as a whole number; text that is none belongs to nobody."""
    return F.col(KEYS[name]).try_cast("bigint")


def store_tables(spark: SparkSession, data_dir: str, folder: str, parts: int = PARTS) -> None:
    """Store the three shop tables under the new ``folder``, split by a hash of their keys."""
    for name in KEYS:
        store.overwrite(store.with_key_part(read_table(spark, data_dir, name), [key_of(name)], parts), f"{folder}/{name}", [KEY_PART])


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Replace the parts whose remaining rows lie beside the table, if there are any."""
    beside = f"{path}-remaining"
    listed = store.read_path(spark, f"{beside}/parts")
    parts = [] if listed is None else [r[KEY_PART] for r in listed.collect()]
    if parts:
        store.replace_or_empty(spark.read.parquet(f"{beside}/rows"), path, [KEY_PART], [{KEY_PART: p} for p in parts])
        for name in ("parts", "rows"):
            store.overwrite(spark.read.parquet(f"{beside}/{name}").limit(0), f"{beside}/{name}")


def erase_rows(spark: SparkSession, path: str, key: Column, gone: DataFrame) -> tuple[int, int]:
    """Erase the rows of the table at ``path`` whose key is in ``gone`` (key); rows before, and rows erased."""
    table = spark.read.parquet(path).withColumn("__key", key)
    doomed = gone.select(F.col("key").alias("__key"))
    hit = {r[KEY_PART]: r["count"] for r in table.join(doomed, "__key", "left_semi").groupBy(KEY_PART).count().collect()}
    before = table.count()
    if hit:
        stay = table.where(F.col(KEY_PART).isin(*hit)).join(doomed, "__key", "left_anti").drop("__key")
        store.overwrite(stay, f"{path}-remaining/rows")
        store.overwrite(spark.createDataFrame([(p,) for p in hit], f"{KEY_PART} int"), f"{path}-remaining/parts")
        finish_replacement(spark, path)
    return before, sum(hit.values())


def deleted_customers(feed: DataFrame) -> DataFrame:
    """(key) of the customers who have changes but are no customers now."""
    clean = customers.clean_changes(feed)
    key = F.col("customer_id").try_cast("bigint").alias("key")
    return clean.select(key).where("key IS NOT NULL").distinct().join(customers.current_customers(clean).select(key), "key", "left_anti")


def forget(spark: SparkSession, folder: str, customer_ids: Iterable[int] | None = None) -> DataFrame:
    """Erase customers from the tables stored under ``folder``; rows before, erased and after for each table.

    Without ids, all customers go who were deleted.  Repeating a run, also a stopped one, is safe."""
    for name in KEYS:
        finish_replacement(spark, f"{folder}/{name}")
    if customer_ids is None:
        people = deleted_customers(spark.read.parquet(f"{folder}/customer_feed").drop(KEY_PART))
    else:
        people = spark.createDataFrame([(i,) for i in customer_ids], "key long")
    people = store.stage(people, "customers-to-forget")
    orders = spark.read.parquet(f"{folder}/order_feed").withColumn("key", key_of("order_feed")).join(people, "key", "left_semi")
    orders = store.stage(orders.select(F.col("order_id").alias("key")).distinct(), "orders-to-forget")
    rows = []
    for name in KEYS:
        before, erased = erase_rows(spark, f"{folder}/{name}", key_of(name), orders if name == "order_status" else people)
        rows.append((name, before, erased, before - erased))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_erased long, rows_after long")


def forget_customers(spark: SparkSession, data_dir: str, customer_ids: Iterable[int] | None = None) -> DataFrame:
    """Store the shop tables, then erase the given (by default all deleted) customers from them."""
    folder = fresh_dir(spark, "shop-tables")
    store_tables(spark, data_dir, folder)
    return forget(spark, folder, customer_ids)


FORGET_CUSTOMERS_SQL = f"""
WITH {customers.CURRENT_CORE_SQL},
gone AS (SELECT customer_id FROM c WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM ({customers.CUSTOMERS_CURRENT_SQL})),
o AS (SELECT order_id, customer_id IN (FROM gone) AS erased FROM order_feed),
hits AS (
  SELECT 'customer_feed' AS table_name, TRY_CAST(customer_id AS BIGINT) IN (FROM gone) AS erased FROM customer_feed
  UNION ALL SELECT 'order_feed', erased FROM o
  UNION ALL SELECT 'order_status', order_id IN (SELECT order_id FROM o WHERE erased AND order_id IS NOT NULL) FROM order_status)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE erased) AS rows_erased,
       count(*) - count(*) FILTER (WHERE erased) AS rows_after FROM hits GROUP BY table_name
"""

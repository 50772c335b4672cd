"""Orders that were neither delivered nor canceled in time, from two streams.

The streams are joined under a time condition, with a watermark on each: an order waits for its
statuses until both streams have passed its deadline, then it is decided and leaves the join's
state.  So the state holds only orders of the last ``limit`` plus ``lateness``, however long the
streams run, and a stopped run goes on from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import fresh_dir
from lakeforge.sources.schemas import schema_of
from lakeforge.sources.tables import table_path
from lakeforge.streaming.files import read_files, run_to_files

DAY = 86_400
DONE = ("delivered", "canceled")
COLUMNS = ("order_id", "customer_id", "order_timestamp", "deadline")


def follow_overdue(spark: SparkSession, orders: str, statuses: str, folder: str, limit: int = 7 * DAY, lateness: int = DAY) -> DataFrame:
    """Take in new files of both feeds, going on where the last run on ``folder`` ended.

    Returns every order decided so far that was late: its deadline (``limit`` seconds after it was
    placed) lies before what both streams have reached, less ``lateness``."""
    # A millisecond more makes sure that an order due at the very moment reached is not decided yet.
    delay = f"{lateness * 1000 + 1} milliseconds"
    placed = read_files(spark, orders, schema_of("order_feed")).select(
        "order_id", "customer_id", "order_timestamp", F.timestamp_seconds("order_timestamp").alias("placed_at")
    ).withWatermark("placed_at", delay)
    ended = read_files(spark, statuses, schema_of("order_status")).select(
        F.col("order_id").alias("of"), "order_status", F.timestamp_seconds("status_timestamp").alias("ended_at")
    ).withWatermark("ended_at", delay)
    # One condition on status and time together stays above the watermark, which must see all statuses.
    ended = ended.where(F.when(F.col("order_status").isin(*DONE), F.col("ended_at")).isNotNull()).drop("order_status")
    in_time = F.expr(f"order_id = of AND ended_at >= placed_at AND ended_at <= placed_at + INTERVAL {limit} SECONDS")
    late = placed.join(ended, in_time, "left_outer").where("of IS NULL")
    run_to_files(late.select(*COLUMNS[:3], (F.col("order_timestamp") + limit).alias("deadline")), f"{folder}/overdue", f"{folder}/checkpoint")
    found = spark.read.schema(", ".join(f"{c} long" for c in COLUMNS)).parquet(f"{folder}/overdue")
    return found.dropDuplicates(["order_id"])  # an order may be delivered twice


def overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders neither delivered nor canceled within seven days."""
    return follow_overdue(spark, table_path(data_dir, "order_feed"), table_path(data_dir, "order_status"), fresh_dir(spark, "overdue"))


OVERDUE_ORDERS_SQL = """
WITH reached AS (SELECT least((SELECT max(order_timestamp) FROM order_feed), (SELECT max(status_timestamp) FROM order_status)) - 86400 AS t)
SELECT DISTINCT ON (order_id) order_id, customer_id, order_timestamp, order_timestamp + 604800 AS deadline FROM order_feed o
WHERE order_timestamp + 604800 < (SELECT t FROM reached)
  AND NOT EXISTS (SELECT 1 FROM order_status s WHERE s.order_id = o.order_id AND s.order_status IN ('delivered', 'canceled')
                  AND s.status_timestamp BETWEEN o.order_timestamp AND o.order_timestamp + 604800)
"""

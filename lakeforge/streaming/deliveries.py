"""Delivery times from the stream of order statuses.

Each micro-batch keeps only the earliest time of each stage per order, in its own folder, so a
replayed batch replaces itself and late or repeated statuses change nothing they should not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lakeforge.functions import times
from lakeforge.session import fresh_dir
from lakeforge.sources.schemas import schema_of
from lakeforge.sources.tables import table_path
from lakeforge.streaming.files import read_batches, read_files, run_batches, write_batch

STAGES = ("placed", "delivered", "canceled")


def stage_times(statuses: DataFrame) -> DataFrame:
    """The earliest placed, delivered and canceled time of each order."""
    return statuses.groupBy("order_id").agg(*[F.min(F.when(F.col("order_status") == s, F.col("status_timestamp"))).alias(s) for s in STAGES])


def days_of_placing(orders: DataFrame) -> DataFrame:
    hours = (F.col("delivered") - F.col("placed")) / 3600
    return orders.where("placed IS NOT NULL").groupBy(times.utc_date_of_seconds(F.col("placed")).alias("placed_date")).agg(
        F.count("*").alias("orders"), F.count("delivered").alias("delivered"), F.count("canceled").alias("canceled"),
        F.avg(hours).alias("mean_delivery_hours"),
    )


def follow_deliveries(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Take in new status files, continuing where the last run on ``folder`` ended; returns the report over all."""
    stream = read_files(spark, source, schema_of("order_status"))
    run_batches(stream, lambda batch, number: write_batch(stage_times(batch), f"{folder}/times", number), f"{folder}/checkpoint")
    schema = StructType()
    for name in ("order_id", *STAGES):
        schema = schema.add(name, LongType())
    kept = read_batches(spark, f"{folder}/times", schema)
    return days_of_placing(kept.groupBy("order_id").agg(*[F.min(s).alias(s) for s in STAGES]))


def order_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed, delivered and canceled and the mean delivery time, per day of placing."""
    return follow_deliveries(spark, table_path(data_dir, "order_status"), fresh_dir(spark, "deliveries"))


ORDER_DELIVERY_TIMES_SQL = """
WITH t AS (SELECT order_id, min(status_timestamp) FILTER (WHERE order_status = 'placed') AS p,
                  min(status_timestamp) FILTER (WHERE order_status = 'delivered') AS d,
                  min(status_timestamp) FILTER (WHERE order_status = 'canceled') AS c FROM order_status GROUP BY order_id)
SELECT CAST(to_timestamp(p) AS DATE) AS placed_date, count(*) AS orders, count(d) AS delivered, count(c) AS canceled,
       avg((d - p) / 3600) AS mean_delivery_hours
FROM t WHERE p IS NOT NULL GROUP BY 1
"""

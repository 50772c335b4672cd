"""Reading the raw tables of a data folder: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RACING_TABLES = (
    "circuits", "constructors", "drivers", "races", "results", "qualifying", "pit_stops", "lap_times",
)
SHOP_TABLES = ("web_events", "customer_feed", "order_feed", "order_status")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the data folder ``base_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names) -> None:
    """Register each table as a temporary view under its own name, for SQL."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)

"""Streaming analytics: readings joined to people (two streams), windowed event counts
kept by ``foreachBatch`` upserts, and city purchases streamed against a fixed city list.

Without a watermark the join and the windowed aggregation keep their state for ever
(every key stays joinable or updatable); pass ``watermark`` to bound it when late data
beyond that delay may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.dedup import latest_per_key
from lakeforge.plans import clickstream
from lakeforge.session import fresh_dir
from lakeforge.sources.schemas import schema_of
from lakeforge.sources.tables import table_path
from lakeforge.streaming.files import read_files, run_to_files, write_batch
from lakeforge.streaming.shop import ShopLayout

# ---------------------------------------------------------------- readings x people


def join_readings(
    spark: SparkSession, readings_source: str, people_source: str, layout: ShopLayout, watermark: str | None = None
) -> DataFrame:
    """Positive readings inner-joined to people, both read as streams; returns the joined rows."""
    readings = read_files(spark, readings_source, schema_of("events"))
    if watermark:
        readings = readings.withColumn("ts_utc", F.col("ts").cast("timestamp")).withWatermark("ts_utc", watermark)
    readings = readings.filter(F.col("value") > 0).select("user_id", "ts", "value")
    people = read_files(spark, people_source, schema_of("customer")).select("c_custkey", "c_name")
    joined = readings.join(people, readings["user_id"] == people["c_custkey"]).select("c_custkey", "c_name", "ts", "value")
    run_to_files(joined, layout.path("readings_joined"), layout.checkpoint("readings_joined"))
    return spark.read.parquet(layout.path("readings_joined"))


def daily_means(joined: DataFrame) -> DataFrame:
    """Readings and their mean per person and calendar day of the reading time as stored."""
    return joined.groupBy("c_custkey", F.to_date("ts").alias("reading_date")).agg(
        F.max("c_name").alias("c_name"), F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value")
    )


def daily_reading_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean reading per person through the two-stream join; the daily table is recomputed."""
    layout = ShopLayout(fresh_dir(spark, "readings"))
    joined = join_readings(spark, table_path(data_dir, "events"), table_path(data_dir, "customer"), layout)
    daily = daily_means(joined)
    daily.write.mode("overwrite").parquet(layout.path("daily_reading_mean"))
    return spark.read.parquet(layout.path("daily_reading_mean")).select(
        "c_custkey", "reading_date", "c_name", "readings", "mean_value"
    )


DAILY_READING_MEAN_SQL = """
SELECT c.c_custkey, CAST(e.ts AS DATE) AS reading_date, c.c_name, count(*) AS readings, avg(e.value) AS mean_value
FROM events e JOIN customer c ON e.user_id = c.c_custkey WHERE e.value > 0 GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- windowed counts


def window_counts_stream(
    spark: SparkSession, source: str, layout: ShopLayout, duration: str = "3 minutes", watermark: str | None = None
) -> DataFrame:
    """Events per user and window as a stateful stream in update mode.

    Each micro-batch's updated windows are written to their own folder (replay-safe); the
    table is the newest value per (user, window) over all micro-batches.  With ``watermark``
    (a delay on the event time) windows older than it are finalized and their state dropped;
    events arriving later than that are then ignored."""
    stream = read_files(spark, source, schema_of("web_events"))
    if watermark:
        stream = stream.withColumn("__event_time", F.timestamp_micros("event_timestamp")).withWatermark(
            "__event_time", watermark
        )
    counts = clickstream.window_counts(stream, duration, "__event_time" if watermark else None)

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id)), layout.path("window_updates"), batch_id)

    writer = counts.writeStream.outputMode("update")
    query = writer.foreachBatch(keep).option("checkpointLocation", layout.checkpoint("window_counts")).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    updates = spark.read.parquet(layout.path("window_updates"))
    return latest_per_key(updates, ["user_id", "window_end"], "batch_id").drop("batch_id")


# ---------------------------------------------------------------- city purchases


def city_purchases_stream(spark: SparkSession, source: str, cities: DataFrame, layout: ShopLayout) -> DataFrame:
    """Purchase events of the listed cities, streamed (stream-static semi join) into a table,
    then summarized per day, buyer and item in batch."""
    stream = read_files(spark, source, schema_of("web_events"))
    city_list = cities.select(F.col(cities.columns[0]).alias("city"))
    purchases = clickstream.purchase_rows(stream).join(city_list, F.col("geo.city") == F.col("city"), "left_semi")
    run_to_files(purchases, layout.path("city_purchases"), layout.checkpoint("city_purchases"))
    return clickstream.city_sales(spark.read.parquet(layout.path("city_purchases")), city_list)

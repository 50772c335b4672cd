"""Sales exports, loaded from delimited text files into a purchases table.

A record that does not fit never stops the load and is never lost: its text goes, as it stands in
the file, to a table of damaged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions import times
from lakeforge.session import run_together
from lakeforge.sources import files, store

COLUMNS = "user_id string, transaction_timestamp long, price double"


def load_sales_export(spark: SparkSession, export: str, folder: str, sep: str = "|") -> DataFrame:
    """Load the files under ``export`` into ``folder/purchases``, with the date of each purchase, and
    ``folder/damaged_records``; returns the rows of both."""
    records = files.read_delimited(spark, export, COLUMNS, "damaged_record", sep)
    records = store.stage(records, "export-records")  # every field must be read to see what is damaged, so the files are read once
    dated = records.withColumn("date", times.utc_date_of_micros(F.col("transaction_timestamp")))
    whole, damaged = f"{folder}/purchases", f"{folder}/damaged_records"
    run_together([
        lambda: store.overwrite(dated.where("damaged_record IS NULL").drop("damaged_record"), whole, ["date"]),
        lambda: store.overwrite(dated.where("damaged_record IS NOT NULL").select("damaged_record"), damaged),
    ])
    columns = ["user_id", "transaction_timestamp", "price", "date", "damaged_record"]
    loaded = store.read_as(spark, whole, dated.drop("damaged_record")).unionByName(spark.read.parquet(damaged), allowMissingColumns=True)
    return loaded.select(columns)

"""What lies in files nobody described: inferred columns and types, and sizes of stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeforge.sources.files import file_listing
from lakeforge.sources.tables import RACING_TABLES, SHOP_TABLES, table_path

NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _leaves(schema: StructType, parents: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], str]]:
    """Path and type of each column, nested fields one by one."""
    found = []
    for field in schema:
        path = (*parents, field.name)
        found += _leaves(field.dataType, path) if isinstance(field.dataType, StructType) else [(path, field.dataType.simpleString())]
    return found


def _text_type(value: Column, filled: Column) -> Column:
    """The narrowest type that every filled value of a text column fits."""
    fits = lambda test: F.count_if(filled & F.coalesce(test, F.lit(False))) == F.count_if(filled)
    day = value.rlike(r"^\d{4}-\d\d-\d\d$") & value.try_cast("date").isNotNull()
    return (
        F.when(F.count_if(filled) == 0, "string").when(fits(value.try_cast("bigint").isNotNull() & value.rlike(r"^[+-]?\d+$")), "bigint")
        .when(fits(value.rlike(NUMBER)), "double").when(fits(day), "date").otherwise("string")
    )


def discover_columns(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """(column_name, inferred_type, filled) for the CSV (with a header) or JSON-lines files at ``path``, over all rows."""
    table = spark.read.option("header", "true").csv(path) if fmt == "csv" else spark.sql(f"SELECT * FROM json.`{path}`")
    described = []
    for parts, kind in _leaves(table.schema):
        value = reduce(lambda at, name: at[name], parts[1:], F.col(f"`{parts[0]}`"))
        filled = value.isNotNull() & (value != "") if fmt == "csv" else value.isNotNull()
        described.append(F.struct(
            F.lit(".".join(parts)).alias("column_name"), (_text_type(value, filled) if fmt == "csv" else F.lit(kind)).alias("inferred_type"),
            F.count_if(filled).alias("filled"),
        ))
    return table.agg(F.array(*described).alias("c")).select(F.inline("c"))


def storage_profile(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Files, bytes, largest file and rows of each named table, where it lies."""
    parts = []
    for name, path in paths.items():
        stored = file_listing(spark, path).select(F.lit(1).cast("long").alias("files"), "length", F.lit(0).cast("long").alias("rows"))
        counted = spark.read.parquet(path).agg(F.count("*").alias("rows")).select(F.lit(0).cast("long"), F.lit(0).cast("long"), "rows")
        parts.append(stored.union(counted).withColumn("table_name", F.lit(name)))
    return reduce(DataFrame.union, parts).groupBy("table_name").agg(
        F.sum("files").alias("files"), F.sum("length").alias("total_bytes"), F.max("length").alias("largest_file_bytes"), F.sum("rows").alias("row_count")
    )


def table_storage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tables of the data folder consist of many small files."""
    return storage_profile(spark, {name: table_path(data_dir, name) for name in (*RACING_TABLES, *SHOP_TABLES, "movies")})

"""A film list that arrives as text, typed and stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import fresh_dir
from lakeforge.sources import store
from lakeforge.sources.tables import read_table

MISSING = "NA"  # the list's mark for a missing value; as a budget it counts as 0
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def whole(text: Column) -> Column:
    """Text of a whole number as int, NULL for anything else and for numbers outside its range."""
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(text).try_cast("int"))


def typed_movies(movies: DataFrame) -> DataFrame:
    """Year, budget and rating as numbers; no row is dropped."""
    return movies.select(
        F.col("_c0").alias("idx"), "title", whole(F.col("year")).alias("year"),
        F.when(F.col("budget") == MISSING, 0).otherwise(whole(F.col("budget"))).alias("budget"),
        F.when(F.col("rating").rlike(NUMBER), F.trim("rating").try_cast("double")).alias("rating"),
    )


def movies_sentinel_cleaning(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the typed film table to ``path`` (by default a new folder), replacing an earlier one."""
    path = path or fresh_dir(spark, "movies")
    store.overwrite(typed_movies(read_table(spark, data_dir, "movies")), path)
    return spark.read.parquet(path)


MOVIES_SENTINEL_CLEANING_SQL = r"""
SELECT _c0 AS idx, title,
  CASE WHEN regexp_full_match(year, '\s*[+-]?\d+\s*') THEN try_cast(trim(year) AS INTEGER) END AS year,
  CASE WHEN budget = 'NA' THEN 0 WHEN regexp_full_match(budget, '\s*[+-]?\d+\s*') THEN try_cast(trim(budget) AS INTEGER) END AS budget,
  CASE WHEN regexp_full_match(rating, '\s*[+-]?\d+\.?\d*\s*') THEN try_cast(trim(rating) AS DOUBLE) END AS rating
FROM movies
"""

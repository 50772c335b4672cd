"""SQL table statements over the results feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeforge.plans import sql_tables
from tests.conftest import assert_same, data_dir, duck


def test_sql_tables_match(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        assert_same(sql_tables.results_sql_tables(spark, folder), duck(folder), sql_tables.RESULTS_SQL_TABLES_SQL)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() in ("static", "dynamic")


def test_small_race_partitions_are_written_by_many_tasks(spark, sf001):
    sql_tables.results_sql_tables(spark, sf001, database="dealt").collect()
    (db,) = [r[0] for r in spark.sql("SHOW DATABASES LIKE 'dealt_*'").collect()]
    files = spark.table(f"{db}.results").select(F.col("_metadata.file_name").alias("file"), "raceId").distinct().collect()
    assert len(files) == len({r.raceId for r in files})  # one file for each race
    assert len({r.file.split("-")[1] for r in files}) > 4

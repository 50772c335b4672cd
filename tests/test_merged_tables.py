"""Merges into filled tables touch only their parts; purged histories guard their horizon; names are bound, not spliced."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import driver_careers
from lakeforge.session import fresh_dir
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_driver_career(spark, scale):
    assert_same(driver_careers.driver_career(spark, data_dir(scale)), duck(data_dir(scale)), driver_careers.DRIVER_CAREER_SQL)


def test_any_text_is_a_name(spark):
    folder, source = fresh_dir(spark, "names"), data_dir("sf0.01")
    name = "O'Neill \\ \"100%\" --"  # made up, to hold what SQL treats specially
    for table in ("races", "constructors", "results"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    drivers = spark.read.parquet(f"{source}/drivers.parquet")
    someone = spark.read.parquet(f"{source}/results.parquet").join(drivers, "driverId").first().driverId
    renamed = F.when(F.col("driverId") == someone, F.struct(F.lit("Al").alias("forename"), F.lit(name).alias("surname"))).otherwise(F.col("name"))
    drivers.withColumn("name", renamed).write.parquet(f"{folder}/drivers.parquet")
    assert {r.driver_id for r in driver_careers.driver_career(spark, folder, f"Al {name}").collect()} == {someone}
    assert driver_careers.driver_career(spark, folder, "' OR '1' = '1").isEmpty()

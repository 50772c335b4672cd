"""Customer periods, buyers at order time, the history purge, delivery times, and undeclared files."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from lakeforge.sources import discovery
from lakeforge.streaming import deliveries
from tests.conftest import assert_same, duck


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_deliveries_resume_and_ignore_repeats(spark, sf001):
    source, folder = new_folder(), new_folder()
    statuses = spark.read.parquet(f"{sf001}/order_status.parquet")
    for part in statuses.randomSplit([1.0, 1.0], seed=3):
        part.write.mode("append").parquet(source)
        got = deliveries.follow_deliveries(spark, source, folder)
    assert_same(got, duck(sf001), deliveries.ORDER_DELIVERY_TIMES_SQL)
    assert len(os.listdir(f"{folder}/times")) >= 2


def test_types_of_undeclared_files(spark):
    folder = new_folder()
    with open(f"{folder}/a.csv", "w") as f:
        f.write("n,x,day,clock,none,mixed\n1,1,2020-01-02,10:00:00,,1\n-2,2.5,,11:00:00,,a\n")
    got = {tuple(r) for r in discovery.discover_columns(spark, f"{folder}/a.csv", "csv").collect()}
    assert got == {("n", "bigint", 2), ("x", "double", 2), ("day", "date", 1), ("clock", "string", 2), ("none", "string", 0), ("mixed", "string", 2)}
    with open(f"{folder}/b.json", "w") as f:
        f.write('{"k": 1, "p": 18.0, "name": {"first": "A", "last": null}}\n{"k": null, "p": 3, "name": {"first": "B", "last": null}}\n')
    got = {tuple(r) for r in discovery.discover_columns(spark, f"{folder}/b.json", "json").collect()}
    assert got == {("k", "bigint", 1), ("p", "double", 2), ("name.first", "string", 2), ("name.last", "string", 0)}


def test_storage_profile_counts_only_the_tables_own_files(spark, sf001):
    folder = new_folder()
    path = f"{folder}/t.parquet"
    spark.range(10).repartition(3).write.parquet(path)
    shutil.copy(f"{sf001}/circuits.parquet", f"{folder}/t.parquet2")
    sizes = [os.path.getsize(f"{path}/{n}") for n in os.listdir(path) if n.endswith(".parquet")]
    assert tuple(discovery.storage_profile(spark, {"t": path}).first()) == ("t", len(sizes), sum(sizes), max(sizes), 10)
    found = {r.table_name: r for r in discovery.table_storage_profile(spark, sf001).collect()}
    assert len(found) == 13 and found["circuits"].total_bytes == os.path.getsize(f"{sf001}/circuits.parquet")

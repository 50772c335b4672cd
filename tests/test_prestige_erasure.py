"""Driver scores against a direct solution; customers erased from every file of the stored tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.plans import driver_prestige, erasure, sales_exports
from lakeforge.session import fresh_dir
from lakeforge.sources import store
from tests.conftest import assert_same, data_dir, duck, rows_of_spark


def solved(races: dict[int, dict[int, int]]) -> dict[int, float]:
    """Scores from one linear system over all drivers."""
    drivers = sorted({d for places in races.values() for d in places})
    losses = np.zeros((len(drivers), len(drivers)))
    for places in races.values():
        for a, x in places.items():
            for b, y in places.items():
                losses[drivers.index(a), drivers.index(b)] += x > y
    total = losses.sum(axis=1, keepdims=True)
    hands = np.where(total > 0, losses / np.maximum(total, 1), 1 / len(drivers))
    return dict(zip(drivers, np.linalg.solve(np.eye(len(drivers)) - 0.85 * hands.T, np.full(len(drivers), 0.15 / len(drivers)))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_driver_scores_solve_the_system(spark, scale):
    rows = duck(data_dir(scale)).sql("""
        SELECT raceId, driverId, min(positionOrder) FROM (SELECT * FROM results QUALIFY rank() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
        WHERE driverId IS NOT NULL GROUP BY ALL""").fetchall()
    races: dict[int, dict[int, int]] = {}
    for race, driver, place in rows:
        races.setdefault(race, {})[driver] = place
    found = {r.driver_id: r for r in driver_prestige.driver_prestige(spark, data_dir(scale)).collect()}
    want = solved(races)
    assert found.keys() == want.keys() and sum(r.score for r in found.values()) == pytest.approx(1)
    for driver, score in want.items():
        assert found[driver].score == pytest.approx(score, rel=0.001)
        assert found[driver].races == sum(driver in places for places in races.values())
        assert found[driver].losses == sum(p < places[driver] for places in races.values() if driver in places for p in places.values())


def test_nobody_raced(spark):
    drivers, none = spark.createDataFrame([], "driver long"), spark.createDataFrame([], "race long, driver long, place int")
    assert driver_prestige.prestige(drivers, driver_prestige.defeats(none)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forget_customers(spark, scale):
    assert_same(erasure.forget_customers(spark, data_dir(scale)), duck(data_dir(scale)), erasure.FORGET_CUSTOMERS_SQL)


def test_no_file_keeps_an_erased_row_and_a_stopped_run_can_be_repeated(spark, monkeypatch):
    clean, stopped = fresh_dir(spark, "clean"), fresh_dir(spark, "stopped")
    for folder in (clean, stopped):
        erasure.store_tables(spark, data_dir("odd"), folder, parts=4)
    orders = spark.read.parquet(f"{clean}/order_feed")
    ids = [r.customer_id for r in orders.where("customer_id IS NOT NULL").select("customer_id").distinct().orderBy("customer_id").limit(5).collect()]
    gone = [r.order_id for r in orders.where(F.col("customer_id").isin(ids)).select("order_id").distinct().collect()]
    erased = {r.table_name: r.rows_erased for r in erasure.forget(spark, clean, ids).collect()}
    assert erased["order_feed"] > 0
    every_file = lambda name: spark.read.option("recursiveFileLookup", "true").parquet(*[f"{clean}/{name}", *([f"{clean}/{name}-remaining/rows"] if erased[name] else [])])
    assert every_file("order_feed").where(F.col("customer_id").isin(ids)).isEmpty()
    assert every_file("customer_feed").where(F.col("customer_id").try_cast("bigint").isin(ids)).isEmpty()
    assert every_file("order_status").where(F.col("order_id").isin(gone)).isEmpty()
    assert {r.rows_erased for r in erasure.forget(spark, clean, ids).collect()} == {0}

    replace, calls = store.replace_or_empty, []

    def cut_off(df, path, partition_by, touched):
        calls.append(path)
        if len(calls) == 2:  # the second table loses a part and the run ends
            df.drop(*partition_by).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/key_part={touched[0]['key_part']}")
            raise RuntimeError("stopped")
        replace(df, path, partition_by, touched)

    monkeypatch.setattr(store, "replace_or_empty", cut_off)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.forget(spark, stopped, ids)
    monkeypatch.setattr(store, "replace_or_empty", replace)
    erasure.forget(spark, stopped, ids)
    for name in erasure.KEYS:
        assert rows_of_spark(spark.read.parquet(f"{stopped}/{name}")) == rows_of_spark(spark.read.parquet(f"{clean}/{name}"))


def test_damaged_records_are_set_aside(spark):
    folder = fresh_dir(spark, "export")
    lines = ["user_id|transaction_timestamp|price", "a|1|2.5", '"b|""c"|86400000000|3', "d|4", '"e\nf|"|5', "g|soon|1", "|7|8"]  # made up for this test
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{folder}/files")
    loaded = sales_exports.load_sales_export(spark, f"{folder}/files", folder).collect()
    assert {(r.user_id, r.transaction_timestamp, r.price, str(r.date)) for r in loaded if r.damaged_record is None} == {
        ("a", 1, 2.5, "1970-01-01"), ('b|"c', 86400000000, 3.0, "1970-01-02"), (None, 7, 8.0, "1970-01-01")}
    assert {r.damaged_record for r in loaded if r.damaged_record is not None} == {"d|4", '"e\nf|"|5', "g|soon|1"}
    assert all(r.user_id is None and r.date is None for r in loaded if r.damaged_record is not None)

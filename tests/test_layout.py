"""Layout jobs: exports round-trip, partitions prune, compaction and clustering keep rows."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeforge.plans import clickstream, layout
from lakeforge.session import fresh_dir
from lakeforge.sources.tables import read_table
from tests.conftest import assert_same, data_dir, duck, rows_of_spark


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_json_export_round_trips(spark):
    folder = data_dir("odd")
    assert_same(layout.events_json_export(spark, folder), duck(folder), "SELECT * FROM web_events")


def test_date_partitions_and_pruning(spark):
    folder = data_dir("odd")
    out = fresh_dir(spark, "by-date")
    got = layout.events_by_date_partitions(spark, folder, out)
    assert_same(got, duck(folder), layout.EVENTS_BY_DATE_PARTITIONS_SQL)
    one_day = got.orderBy("event_date").first().event_date
    scan = spark.read.parquet(out).filter(F.col("event_date") == one_day)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    read = {r[0] for r in scan.select("_metadata.file_path").distinct().collect()}
    assert read and all(f"event_date={one_day}" in p for p in read)


def test_compaction_reduces_files_and_keeps_rows(spark):
    folder = data_dir("odd")
    small = fresh_dir(spark, "small-files")
    read_table(spark, folder, "web_events").repartition(40).write.parquet(small)
    n_files, n_bytes = layout.dataset_size(spark, small)
    target = max(1, n_bytes // 4)
    out = fresh_dir(spark, "compacted")
    compacted = layout.compact(spark, small, out, target, view="events_current")
    assert layout.dataset_size(spark, out)[0] < n_files
    assert_same(compacted, duck(folder), "SELECT * FROM web_events")
    assert spark.table("events_current").count() == compacted.count()
    again = layout.compact(spark, out, fresh_dir(spark, "compacted2"), target)
    assert rows_of_spark(again) == rows_of_spark(compacted)


def test_packing_rewrites_small_files_only(spark):
    folder, source, target = data_dir("odd"), fresh_dir(spark, "mixed-files"), fresh_dir(spark, "packed")
    rows = read_table(spark, folder, "web_events")
    early = F.pmod(F.xxhash64("user_id", "event_timestamp"), F.lit(10)) < 8
    rows.where(early).coalesce(1).write.parquet(source)
    rows.where(~early).repartition(12).write.mode("append").parquet(source)
    large = max(spark.read.format("binaryFile").load(source).select("path", "length").collect(), key=lambda r: r.length)
    packed = layout.pack_small_files(spark, source, target, 2 * large.length, view="events_packed")
    names = {path.rsplit("/", 1)[-1] for path in packed.inputFiles()}
    assert large.path.rsplit("/", 1)[-1] in names and len(names) < 13
    assert_same(spark.table("events_packed"), duck(folder), "SELECT * FROM web_events")
    again = layout.pack_small_files(spark, source, fresh_dir(spark, "packed"), 1)
    assert len(again.inputFiles()) == 13  # nothing is small, so nothing is written


def test_clustering_sorts_files_by_user(spark):
    folder = data_dir("odd")
    out = fresh_dir(spark, "clustered")
    df = layout.cluster(read_table(spark, folder, "web_events"), ["user_id", "event_timestamp"], 6)
    df.write.parquet(out)
    assert_same(spark.read.parquet(out), duck(folder), "SELECT * FROM web_events")
    ranges = []
    for path in sorted(spark.read.parquet(out).inputFiles()):
        t = pq.read_table(_local(path), columns=["user_id", "event_timestamp"]).to_pylist()
        keys = [(r["user_id"], r["event_timestamp"]) for r in t]
        assert keys == sorted(keys, key=lambda k: (k[0] is not None, k))
        ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort(key=lambda r: (r[0] is not None, r[0]))
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 is None or lo2 is None or hi1 <= lo2


def test_cluster_query_keeps_rows(spark):
    folder = data_dir("sf0.01")
    assert_same(layout.cluster_events_by_user(spark, folder), duck(folder), "SELECT * FROM web_events")


def test_copy_reconcile_counts_both_directions(spark):
    folder = data_dir("odd")
    for fmt in ("json", "parquet", "csv"):
        got = layout.copy_table_reconcile(spark, folder, fmt=fmt)
        assert_same(got, duck(folder), layout.COPY_TABLE_RECONCILE_SQL)
    src = read_table(spark, folder, "results")
    broken = src.limit(5).unionByName(src.limit(2))
    r = layout.reconcile(src.limit(5), broken).first()
    assert (r.missing_rows, r.extra_rows) == (0, 2)


def test_raw_layer_external_tables(spark):
    folder = data_dir("odd")
    got = layout.raw_layer_tables(spark, folder, database="raw_layer_test")
    assert_same(got, duck(folder), layout.RAW_LAYER_TABLES_SQL)
    before = rows_of_spark(spark.table("raw_layer_test.results"))
    spark.sql("DROP TABLE raw_layer_test.results")
    layout.register_external(spark, "raw_layer_test", "results", f"{folder}/results.parquet")
    assert rows_of_spark(spark.table("raw_layer_test.results")) == before


def test_generated_event_date(spark):
    folder = data_dir("odd")
    assert_same(clickstream.generated_event_date(spark, folder), duck(folder), clickstream.GENERATED_EVENT_DATE_SQL)


def test_writers_never_replace_an_existing_folder(spark):
    import pytest

    folder = data_dir("odd")
    out = fresh_dir(spark, "taken")
    layout.events_json_export(spark, folder, out)
    with pytest.raises(Exception):
        layout.events_json_export(spark, folder, out)
    assert_same(spark.read.json(out, schema=layout.schema_of("web_events")), duck(folder), layout.EVENT_ROWS_SQL)


def test_managed_table_is_not_replaced_by_registration(spark):
    import pytest

    spark.sql("CREATE DATABASE IF NOT EXISTS guard_db")
    spark.sql("CREATE TABLE IF NOT EXISTS guard_db.results (x INT) USING parquet")
    with pytest.raises(ValueError, match="not an external table"):
        layout.register_external(spark, "guard_db", "results", f"{data_dir('odd')}/results.parquet")
    assert spark.catalog.getTable("guard_db.results").tableType == "MANAGED"


def test_clustered_files_hold_few_enough_rows_to_sort(spark, sf001, monkeypatch):
    rows = read_table(spark, sf001, "web_events").count()
    monkeypatch.setattr(layout, "SORTED_ROWS", rows // 40)
    assert {r.files >= 40 for r in layout.cluster_events_two_ways(spark, sf001).collect()} == {True}
    by_user = layout.cluster_events_by_user(spark, sf001)
    assert by_user.select("_metadata.file_path").distinct().count() >= 40

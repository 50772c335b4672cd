"""The regular racing job: calls, stopped calls and reruns all end in the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import racing_batches as rb
from lakeforge.plans import racing_ingest as ri
from lakeforge.session import fresh_dir
from lakeforge.sources import store
from tests.conftest import assert_same, data_dir, duck, rows_of_spark

STAMPS = ("ingestion_date", "created_date", "updated_date")
TABLES = (*ri.DIMENSIONS, *ri.FACTS, *rb.PRESENTATION)


def contents(spark, layer):
    tables = {name: spark.read.parquet(layer.table(name)) for name in TABLES}
    changed = tables["calculated_race_results"].select("driver_id", "race_id", F.col("updated_date").isNotNull())
    return {name: rows_of_spark(t.select(sorted(set(t.columns) - {*STAMPS}))) for name, t in tables.items()} | {"changed": rows_of_spark(changed)}


@pytest.fixture(scope="module")
def clean(spark):
    folder, layer = data_dir("odd"), ri.Layer(fresh_dir(spark, "racing"))
    dates = sorted(r[0] for r in ri.read_feed(spark, folder, "lap_times").union(ri.read_feed(spark, folder, "lap_times")).select("file_date").distinct().collect()
                   + ri.read_feed(spark, folder, "results").select("file_date").distinct().collect())
    cuts = [dates[len(dates) // 2], dates[-1]]
    rb.update_racing(spark, folder, layer, cuts[0])
    rb.update_racing(spark, folder, layer, cuts[1], cuts[0])
    return folder, cuts, contents(spark, layer)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows_per_table(spark, scale):
    assert_same(rb.racing_batch_update(spark, data_dir(scale)), duck(data_dir(scale)), rb.RACING_BATCH_UPDATE_SQL)


def test_one_call_gives_the_tables_of_two(spark, clean):
    folder, cuts, want = clean
    layer = ri.Layer(fresh_dir(spark, "racing"))
    rb.update_racing(spark, folder, layer, cuts[1])
    assert contents(spark, layer) == want


@pytest.mark.parametrize("broken", ["lap_times", "driver_standings", "calculated_race_results"])
def test_a_stopped_call_is_repeated(spark, clean, broken, monkeypatch):
    folder, cuts, want = clean
    layer = ri.Layer(fresh_dir(spark, "racing"))
    rb.update_racing(spark, folder, layer, cuts[0])
    finish = rb.StepMarks.finish

    def stop(self, step):
        if step == broken:  # the table is written, its mark is not
            raise RuntimeError("stopped")
        finish(self, step)

    with monkeypatch.context() as patch:
        patch.setattr(rb.StepMarks, "finish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            rb.update_racing(spark, folder, layer, cuts[1], cuts[0])
    loads = []
    monkeypatch.setattr(rb, "load_dimension", lambda *a: loads.append(a))
    rb.update_racing(spark, folder, layer, cuts[1], cuts[0])
    assert not loads and contents(spark, layer) == want


def test_a_corrected_score_keeps_its_first_names_and_gets_an_update_time(spark):
    row = lambda day, team, position: (1950, team, 7, "A B", 3, position, 1.5, 11 - position, dt.date(1950, 1, day))
    schema = "race_year int, team_name string, driver_id long, driver_name string, race_id long, position int, points float, calculated_points int, file_date date"
    first, later = [row(1, "old", 4)], [row(2, "new", 2)]
    for calls in ([first + later], [first, later]):
        path = fresh_dir(spark, "scores")
        for rows in calls:
            table = ri.merge_calculated(spark, spark.createDataFrame(rows, schema), path)
        (got,) = table.collect()
        assert (got.team_name, got.position, got.calculated_points) == ("old", 2, 9)
        assert got.created_date is not None and got.updated_date is not None


def test_the_newest_batches_again_change_nothing(spark, clean):
    folder, cuts, want = clean
    layer = ri.Layer(fresh_dir(spark, "racing"))
    for up_to, after in ((cuts[0], None), (cuts[1], cuts[0]), (cuts[1], cuts[0])):
        rb.update_racing(spark, folder, layer, up_to, after)
    got = contents(spark, layer)
    assert {k: v for k, v in got.items() if k != "changed"} == {k: v for k, v in want.items() if k != "changed"}
    rb.empty_layer(spark, layer)
    assert rb.table_sizes(spark, layer).where("row_count > 0").count() == 0


def test_a_first_call_does_not_list_what_it_wrote(spark, sf001, monkeypatch):
    listed, read_path = [], store.read_path
    monkeypatch.setattr(store, "read_path", lambda spark, path: listed.append(path) or read_path(spark, path))
    layer = ri.Layer(fresh_dir(spark, "racing"))
    rb.update_racing(spark, sf001, layer, ri.latest_batch_date(spark, sf001))
    assert [listed.count(layer.table(name)) for name in (*ri.FACTS, "race_results")] == [1] * 5  # to see that it is new

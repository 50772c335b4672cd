"""Generic operators against brute-force or single-task versions, with ties and NULLs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.dedup import distinct_rows, latest_per_key
from lakeforge.operators.profile import describe_by
from lakeforge.operators.rank import rank_all, rank_all_single_task
from lakeforge.sources.tables import read_table
from tests.conftest import rows_of_spark


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_all_equals_single_task_rank(spark, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice([None, 1.5, 2.0, 2.0, 3.25, rng.random()]), rng.randint(0, 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, v double, w int").repartition(5)
    order = [F.desc_nulls_last("v"), F.desc("w")]
    assert rows_of_spark(rank_all(df, order, "r")) == rows_of_spark(rank_all_single_task(df, order, "r"))


def test_rank_all_on_tiny_and_empty_input(spark):
    one = spark.createDataFrame([(1, 5.0)], "id int, v double")
    assert [r.r for r in rank_all(one, [F.desc("v")], "r").collect()] == [1]
    empty = spark.createDataFrame([], "id int, v double")
    assert rank_all(empty, [F.desc("v")], "r").count() == 0


def test_latest_per_key_breaks_ties_repeatably(spark):
    # made-up versions of two keys; key 1 has a tie on the order column
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (2, 1, None), (2, 1, None)],
                               "k int, o int, p string")
    got = rows_of_spark(latest_per_key(df, "k", "o"))
    assert got == [(1, 2, "c"), (2, 1, None)]


@pytest.mark.parametrize("seed", [4, 5])
def test_exact_percentiles_equal_single_task_percentile(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice(["a", "b", None, "c"]), rng.choice([None, 1.0, 2.0, 2.0, rng.random() * 10])) for _ in range(600)]
    rows.append(("solo", 7.0))
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = rows_of_spark(describe_by(df, ["g"], "v"))
    brute = df.groupBy("g").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
        F.percentile("v", 0.25).alias("p25"), F.percentile("v", 0.5).alias("p50"), F.percentile("v", 0.75).alias("p75"),
        F.max("v").alias("max"),
    )
    want = rows_of_spark(brute)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:2] == b[:2]
        for x, y in zip(a[2:], b[2:]):
            assert (x is None and y is None) or abs(x - y) < 1e-9


def test_sentinels_typed_as_fill_values(spark):
    from lakeforge.operators.quality import type_with_sentinels

    # made-up movie rows with 'NA' budgets
    df = spark.createDataFrame([("a", "NA", "7.5"), ("b", "1000", "x"), ("c", None, "6")], "title string, budget string, rating string")
    got = type_with_sentinels(df, {"budget": "bigint", "rating": "double"}).collect()
    assert [(r.budget, r.rating) for r in got] == [(0, 7.5), (1000, None), (None, 6.0)]


def test_command_line_runs_a_job(spark, capsys):
    from lakeforge.__main__ import main
    from tests.conftest import data_dir

    main(["plans.racing_reports.top_race_winners", data_dir("sf0.01"), "--arg", "k=3", "--rows", "5"])
    out = capsys.readouterr().out
    assert "place" in out and out.count("\n") >= 5


def test_copies_are_looked_for_only_where_rows_meet(spark, sf001):
    plan = distinct_rows(read_table(spark, sf001, "web_events"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]

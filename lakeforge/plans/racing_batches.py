"""The racing project's regular job: new batches go from the landing feeds to every table.

One call takes the batches after the last one it took, loads the processed tables and then brings
the presentation tables up to date, rewriting only the races and seasons that the batches touch.

Each finished step leaves a mark beside the tables.  A call that stopped part-way is simply
repeated: it skips what was finished, and does the step that may have been cut off over all
batches instead of the new ones alone, so that nothing a half-written table lost is missing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans import racing_reports
from lakeforge.plans.racing_ingest import (
    DEFAULT_SOURCE, DIMENSIONS, FACTS, Layer, batches, late_batches, load_dimension, merge_calculated, read_feed, store_fact, store_race_results,
)
from lakeforge.session import fresh_dir, run_together
from lakeforge.sources import store

STANDINGS = {"driver_standings": racing_reports.driver_standings_from, "constructor_standings": racing_reports.constructor_standings_from}
PRESENTATION = ("race_results", *STANDINGS, "calculated_race_results")
END = "end"


class StepMarks:
    """Which steps of one call are finished, kept as a folder for each; a call that ended starts anew."""

    def __init__(self, spark: SparkSession, layer: Layer, call: str):
        self.spark, self.path = spark, layer.table("finished_steps")
        marks = store.read_path(spark, self.path)
        rows = [] if marks is None else marks.where(F.col("call") == call).select("attempt", "step").collect()
        attempt = max((r.attempt for r in rows), default=0)
        self.done = {r.step for r in rows if r.attempt == attempt}
        if END in self.done:
            attempt, self.done = attempt + 1, set()
        self.resumed = bool(self.done)
        self.folder = f"{self.path}/call={call}/attempt={attempt}"

    def finish(self, step: str) -> None:
        self.spark.range(1).select(F.current_timestamp().alias("finished_at")).coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/step={step}")

    def run(self, steps: dict[str, Callable[[bool], object]]) -> None:
        """Run the steps that are not finished, side by side; each is told whether to take all batches."""

        def once(name: str, step: Callable[[bool], object]) -> None:
            step(self.resumed)
            self.finish(name)

        run_together([lambda n=name, s=step: once(n, s) for name, step in steps.items() if name not in self.done])


def empty_layer(spark: SparkSession, layer: Layer) -> None:
    """Leave every table of the layer without rows, for a first load."""
    for name in (*DIMENSIONS, *FACTS, *PRESENTATION):
        table = store.read_path(spark, layer.table(name))
        if table is not None:
            table.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(layer.table(name))


def refresh_seasons(spark: SparkSession, data_dir: str, name: str, path: str, after: dt.date | None, up_to: dt.date) -> None:
    """Recompute standings for the seasons that the batches touch, over all results up to the last of them."""
    results = read_feed(spark, data_dir, "results")
    races = read_feed(spark, data_dir, "races").select("raceId", F.col("year").alias("race_year"))
    seasons = batches(results, after, up_to).select("raceId").distinct().join(races, "raceId").select("race_year").distinct()
    fresh = STANDINGS[name](spark, data_dir, batches(results, up_to=up_to)).join(seasons, "race_year", "left_semi")
    store.replace_matching_partitions(spark, fresh, path, ["race_year"])


def update_racing(
    spark: SparkSession, data_dir: str, layer: Layer, up_to: dt.date, after: dt.date | None = None, data_source: str = DEFAULT_SOURCE, first_load: bool = False,
) -> None:
    """Take the batches later than ``after`` up to ``up_to`` from the landing feeds into every table.

    Calls go in ascending order.  Several dates in one call give the same tables as a call for each.
    ``first_load`` empties the tables first, unless the call resumes a stopped one."""
    marks = StepMarks(spark, layer, f"{after or 'start'}_{up_to}")
    if first_load and not marks.resumed:
        empty_layer(spark, layer)
    marks.finish("start")
    since = lambda whole: None if whole else after
    marks.run({name: lambda whole, n=name: load_dimension(spark, data_dir, n, layer, data_source, up_to) for name in DIMENSIONS})
    marks.run({name: lambda whole, n=name: store_fact(spark, data_dir, n, layer, data_source, after=since(whole), up_to=up_to) for name in FACTS})
    results = read_feed(spark, data_dir, "results")

    def score(whole: bool) -> None:
        path = layer.table("calculated_race_results")
        if whole and store.read_path(spark, path) is not None:
            store.read_path(spark, path).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        merge_calculated(spark, racing_reports.scored_results(spark, data_dir, batches(results, since(whole), up_to)), path)

    marks.run({
        "race_results": lambda whole: store_race_results(spark, layer, after=since(whole), up_to=up_to),
        **{name: lambda whole, n=name: refresh_seasons(spark, data_dir, n, layer.table(n), since(whole), up_to) for name in STANDINGS},
        "calculated_race_results": score,
    })
    marks.finish(END)


def table_sizes(spark: SparkSession, layer: Layer) -> DataFrame:
    """Rows of each table of the layer."""
    sizes = [(name, t.count() if (t := store.read_path(spark, layer.table(name))) is not None else 0) for name in (*DIMENSIONS, *FACTS, *PRESENTATION)]
    return spark.createDataFrame(sizes, "table_name string, row_count bigint")


def racing_batch_update(spark: SparkSession, data_dir: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Every batch taken into new tables in two calls, the earlier ones and then the late ones; rows per table."""
    layer = Layer(fresh_dir(spark, "racing"))
    newest = max((d for name in FACTS if (d := read_feed(spark, data_dir, name).agg(F.max("file_date")).first()[0])), default=None)
    if newest is not None:
        cut = late_batches(read_feed(spark, data_dir, "results")) or newest
        update_racing(spark, data_dir, layer, cut, data_source=data_source, first_load=True)
        if cut < newest:
            update_racing(spark, data_dir, layer, newest, cut, data_source)
    return table_sizes(spark, layer)


RACING_BATCH_UPDATE_SQL = f"""
SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits
UNION ALL SELECT 'races', count(*) FROM races
UNION ALL SELECT 'constructors', count(*) FROM constructors
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'results', count(DISTINCT resultId) FROM results
UNION ALL SELECT 'pit_stops', count(*) FROM (SELECT DISTINCT raceId, driverId, stop FROM pit_stops)
UNION ALL SELECT 'lap_times', count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times)
UNION ALL SELECT 'qualifying', count(DISTINCT qualifyId) FROM qualifying
UNION ALL SELECT 'race_results', count(*) FROM (SELECT DISTINCT r.raceId, r.driverId FROM results r JOIN races ra ON r.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId JOIN drivers d ON r.driverId = d.driverId JOIN constructors t ON r.constructorId = t.constructorId)
UNION ALL SELECT 'driver_standings', count(*) FROM ({racing_reports.DRIVER_STANDINGS_SQL})
UNION ALL SELECT 'constructor_standings', count(*) FROM ({racing_reports.CONSTRUCTOR_STANDINGS_SQL})
UNION ALL SELECT 'calculated_race_results', count(*) FROM (SELECT DISTINCT r.raceId, r.driverId FROM results r JOIN races ra ON r.raceId = ra.raceId
  JOIN drivers d ON r.driverId = d.driverId JOIN constructors t ON r.constructorId = t.constructorId WHERE r.position <= 10)
"""

"""Racing ingestion and presentation jobs: laws (rerun, batched = catch-up) and values."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeforge.plans import racing_ingest as ri
from lakeforge.plans import racing_reports as rr
from lakeforge.session import fresh_dir
from tests.conftest import assert_same, data_dir, duck, rows_of_spark

CHECKED = {
    "results": ["result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position", "position_text",
                "position_order", "points", "laps", "time", "milliseconds", "fastest_lap", "rank",
                "fastest_lap_time", "fastest_lap_speed", "data_source", "file_date"],
}


def _batches(spark, folder):
    return [r.file_date for r in ri.read_feed(spark, folder, "results").select("file_date").distinct()
            .orderBy("file_date").collect()]


def test_dimension_loads_match_sql(spark):
    folder = data_dir("odd")
    con = duck(folder)
    fd = ri.latest_batch_date(spark, folder)
    circuits = ri.ingest_circuits(spark, folder)
    assert_same(circuits.drop("ingestion_date"), con,
                f"SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude, "
                f"lng AS longitude, alt AS altitude, 'landing' AS data_source, DATE '{fd}' AS file_date FROM circuits")
    races = ri.ingest_races(spark, folder)
    assert_same(races.drop("ingestion_date", "data_source", "file_date"), con,
                "SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, "
                "TRY_CAST(strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) "
                "AS race_timestamp FROM races")
    drivers = ri.ingest_drivers(spark, folder)
    assert_same(drivers.drop("ingestion_date", "data_source", "file_date"), con,
                "SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, "
                "name.forename || ' ' || name.surname AS name, dob, nationality FROM drivers")
    teams = ri.ingest_constructors(spark, folder)
    assert_same(teams.drop("ingestion_date", "data_source", "file_date"), con,
                "SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality FROM constructors")


RESULTS_SQL = """
SELECT DISTINCT ON (resultId) resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
  number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds,
  fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, TRY_CAST(fastestLapSpeed AS FLOAT) AS fastest_lap_speed,
  'landing' AS data_source, file_date
FROM results ORDER BY resultId, file_date DESC
"""


def test_results_catch_up_matches_sql(spark):
    folder = data_dir("odd")
    got = ri.ingest_results(spark, folder)
    assert_same(got.select(*CHECKED["results"]), duck(folder), RESULTS_SQL)


def test_fact_batches_equal_catch_up_and_rerun_changes_nothing(spark):
    folder = data_dir("odd")
    dates = _batches(spark, folder)
    layer = ri.Layer(fresh_dir(spark, "racing"))
    for name in ri.FACTS:
        for d in dates[:4]:
            ri.load_fact(spark, folder, name, layer, "landing", file_date=d)
        ri.load_fact(spark, folder, name, layer, "landing", up_to=dates[-1])
        again = ri.load_fact(spark, folder, name, layer, "landing", file_date=dates[2])
        catch_up = ri.load_fact(spark, folder, name, ri.Layer(fresh_dir(spark, "racing")), "landing", up_to=dates[-1])
        assert rows_of_spark(again.drop("ingestion_date")) == rows_of_spark(catch_up.drop("ingestion_date")), name


def test_ingest_all_counts(spark):
    folder = data_dir("odd")
    got = dict(rows_of_spark(ri.ingest_all_files(spark, folder)))
    con = duck(folder)
    assert got["circuits"] == con.sql("SELECT count(*) FROM circuits").fetchall()[0][0]
    assert got["results"] == con.sql("SELECT count(DISTINCT resultId) FROM results").fetchall()[0][0]
    assert got["lap_times"] == con.sql("SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times)").fetchall()[0][0]
    assert got["qualifying"] == con.sql("SELECT count(DISTINCT qualifyId) FROM qualifying").fetchall()[0][0]


WIDE_SQL = """
WITH r AS (SELECT DISTINCT ON (resultId) * FROM results ORDER BY resultId, file_date DESC),
w AS (SELECT r.raceId AS race_id, r.driverId AS driver_id, ra.year AS race_year, ra.name AS race_name,
        TRY_CAST(strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS race_date,
        c.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
        d.nationality AS driver_nationality, t.name AS team, r.grid, r.fastestLap AS fastest_lap, r.time AS race_time,
        r.points, r.position, r.file_date
      FROM r JOIN races ra ON r.raceId = ra.raceId JOIN circuits c ON ra.circuitId = c.circuitId
      JOIN drivers d ON r.driverId = d.driverId JOIN constructors t ON r.constructorId = t.constructorId)
SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) = 1
"""


def test_race_results_wide_matches_sql(spark):
    folder = data_dir("odd")
    got = ri.race_results_wide(spark, folder).drop("created_date")
    assert_same(got, duck(folder), WIDE_SQL)


def test_calculated_batches_equal_catch_up(spark):
    folder = data_dir("odd")
    dates = _batches(spark, folder)
    path = fresh_dir(spark, "calc")
    results = ri.read_feed(spark, folder, "results")
    for chunk in (dates[:10], dates[10:20], dates[20:]):
        batch = results.filter(F.col("file_date").isin(chunk))
        scored = rr.scored_results(spark, folder, batch)
        table = ri.merge_calculated(spark, scored, path)
    whole = ri.calculated_race_results(spark, folder)
    cols = ri.CALCULATED_COLUMNS
    assert rows_of_spark(table.select(*cols)) == rows_of_spark(whole.select(*cols))
    rerun = ri.merge_calculated(spark, rr.scored_results(spark, folder, results.filter(F.col("file_date").isin(dates[20:]))), path)
    assert rows_of_spark(rerun.select(*cols)) == rows_of_spark(whole.select(*cols))
    touched = rr.scored_results(spark, folder, results.filter(F.col("file_date").isin(dates[20:]))).count()
    assert rerun.filter(F.col("updated_date").isNotNull()).count() >= touched > 0
    assert rerun.filter(F.col("created_date").isNull()).count() == 0


def test_standings_refresh_applied_in_order_equals_full(spark):
    folder = data_dir("odd")
    path = fresh_dir(spark, "standings")
    for d in _batches(spark, folder):
        ri.refresh_standings(spark, folder, d, path)
    table = spark.read.parquet(path).select(*rr.driver_standings(spark, folder).columns)
    assert rows_of_spark(table) == rows_of_spark(rr.driver_standings(spark, folder))


def test_points_accumulate_batched_equals_catch_up(spark):
    folder = data_dir("odd")
    dates = _batches(spark, folder)
    races = ri.read_feed(spark, folder, "races").select("raceId", F.col("year").alias("race_year"))
    results = ri.read_feed(spark, folder, "results")
    path = fresh_dir(spark, "points")
    for i in range(0, len(dates), 9):
        table = ri.accumulate_points(spark, results.filter(F.col("file_date").isin(dates[i:i + 9])), races, path)
    assert_same(table, duck(folder), rr.SEASON_POINTS_SQL)


def test_partition_overwrite_batched_equals_catch_up(spark):
    folder = data_dir("odd")
    dates = _batches(spark, folder)
    results = ri.read_feed(spark, folder, "results")
    path = fresh_dir(spark, "by-race")
    for d in dates:
        table = ri.overwrite_race_partitions(spark, results.filter(F.col("file_date") == d), path)
    assert_same(table, duck(folder), ri.RESULTS_PARTITION_OVERWRITE_SQL)


def test_ingest_all_stopped_part_way_then_repeated_equals_clean_run(spark):
    folder = data_dir("odd")
    last = ri.latest_batch_date(spark, folder)
    layer = ri.Layer(fresh_dir(spark, "racing"))
    ri.load_dimension(spark, folder, "circuits", layer, "landing", last)
    ri.load_fact(spark, folder, "results", layer, "landing", up_to=last)
    repeated = ri.ingest_all(spark, folder, layer, last)
    clean_layer = ri.Layer(fresh_dir(spark, "racing"))
    clean = ri.ingest_all(spark, folder, clean_layer, last)
    assert rows_of_spark(repeated) == rows_of_spark(clean)
    for name in ri.FACTS + ri.DIMENSIONS:
        a = spark.read.parquet(layer.table(name)).drop("ingestion_date")
        b = spark.read.parquet(clean_layer.table(name)).drop("ingestion_date")
        assert rows_of_spark(a) == rows_of_spark(b)


FACT_SQL = {
    "pit_stops": "SELECT DISTINCT ON (raceId, driverId, stop) raceId AS race_id, driverId AS driver_id, stop, lap, time, "
                 "duration, milliseconds, 'landing' AS data_source, file_date FROM pit_stops "
                 "ORDER BY raceId, driverId, stop, file_date DESC",
    "lap_times": "SELECT DISTINCT ON (raceId, driverId, lap) raceId AS race_id, driverId AS driver_id, lap, position, time, "
                 "milliseconds, 'landing' AS data_source, file_date FROM lap_times ORDER BY raceId, driverId, lap, file_date DESC",
    "qualifying": "SELECT DISTINCT ON (qualifyId) qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, "
                  "constructorId AS constructor_id, number, position, q1, q2, q3, 'landing' AS data_source, file_date "
                  "FROM qualifying ORDER BY qualifyId, file_date DESC",
}


def test_fact_loads_match_sql(spark):
    folder = data_dir("odd")
    for name, fn in (("pit_stops", ri.ingest_pit_stops), ("lap_times", ri.ingest_lap_times),
                     ("qualifying", ri.ingest_qualifying)):
        assert_same(fn(spark, folder).drop("ingestion_date"), duck(folder), FACT_SQL[name])


def test_calculated_job_matches_sql(spark):
    folder = data_dir("odd")
    got = ri.calculated_race_results(spark, folder)
    assert got.filter(F.col("created_date").isNull()).count() == 0
    assert_same(got.select(*ri.CALCULATED_COLUMNS), duck(folder), rr.CALCULATED_RESULTS_SQL, ri.CALCULATED_COLUMNS)


def test_empty_batch_changes_nothing(spark):
    import datetime as dt

    folder = data_dir("odd")
    layer = ri.Layer(fresh_dir(spark, "racing"))
    before = ri.load_fact(spark, folder, "results", layer, "landing", up_to=ri.latest_batch_date(spark, folder))
    rows = rows_of_spark(before.drop("ingestion_date"))
    after = ri.load_fact(spark, folder, "results", layer, "landing", file_date=dt.date(1900, 1, 1))
    assert rows_of_spark(after.drop("ingestion_date")) == rows


def test_races_of_few_rows_are_written_by_many_tasks(spark):
    layer = ri.Layer(fresh_dir(spark, "racing"))
    table = ri.load_fact(spark, data_dir(), "results", layer, "landing")
    files = spark.read.parquet(layer.table("results")).select("_metadata.file_name", "race_id").distinct().collect()
    assert len(files) == table.select("race_id").distinct().count()  # one file for each race
    assert len({r.file_name.split("-")[1] for r in files}) > 4

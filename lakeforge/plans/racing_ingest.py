"""Racing ingestion into a processed layer, and the presentation jobs built on it.

Dimensions (circuits, races, constructors, drivers) are full loads that overwrite their
table.  Facts (results, pit stops, lap times, qualifying) are incremental: a run takes one
batch date, or a catch-up range of dates, keeps the newest row per key and upserts it into
a table partitioned by race, rewriting only the races the batch touches.  Every load reads
its landing files with a declared schema and stamps ``data_source``, ``file_date`` and
``ingestion_date``.

Laws kept by the jobs (and tested): rerunning a batch changes nothing; batches applied in
ascending order equal one catch-up run over all of them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions import text
from lakeforge.operators.dedup import latest_per_key
from lakeforge.operators.merge import WhenMatched, WhenNotMatched, merge
from lakeforge.plans import racing_reports
from lakeforge.session import fresh_dir, run_together
from lakeforge.sources import store
from lakeforge.sources.schemas import schema_of
from lakeforge.sources.tables import table_path

DEFAULT_SOURCE = "landing"


def read_feed(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """A landing feed read with its declared schema (CSV, JSON or Parquet)."""
    reader = spark.read.schema(schema_of(name)).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(table_path(data_dir, name) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{name}")


def audit(df: DataFrame, data_source: str, file_date: dt.date | Column) -> DataFrame:
    """Stamp the load's source, batch date and time (one time value per load)."""
    fd = file_date if isinstance(file_date, Column) else F.lit(file_date).cast("date")
    return df.withColumns(
        {"data_source": F.lit(data_source), "file_date": fd, "ingestion_date": F.current_timestamp()}
    )


def latest_batch_date(spark: SparkSession, data_dir: str) -> dt.date:
    """The newest batch date in the results feed (the default batch of a run)."""
    return read_feed(spark, data_dir, "results").agg(F.max("file_date")).first()[0]


def batches(feed: DataFrame, after: dt.date | None = None, up_to: dt.date | None = None) -> DataFrame:
    """The feed's rows in batches later than ``after`` and no later than ``up_to`` (None: no bound)."""
    if after is not None:
        feed = feed.filter(F.col("file_date") > F.lit(after))
    return feed if up_to is None else feed.filter(F.col("file_date") <= F.lit(up_to))


def late_batches(feed: DataFrame, share: float = 0.9) -> dt.date | None:
    """The batch date by which about ``share`` of the feed's rows had arrived; what is later gets merged in."""
    return feed.agg(F.date_from_unix_date(F.percentile_approx(F.unix_date("file_date"), share))).first()[0]


@dataclass(frozen=True)
class Layer:
    """Folders of the processed and presentation tables."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


# ---------------------------------------------------------------- dimensions (full loads)

DIMENSION_COLUMNS = {
    "circuits": {
        "circuit_id": "circuitId", "circuit_ref": "circuitRef", "name": "name", "location": "location",
        "country": "country", "latitude": "lat", "longitude": "lng", "altitude": "alt",
    },
    "constructors": {
        "constructor_id": "constructorId", "constructor_ref": "constructorRef", "name": "name",
        "nationality": "nationality",
    },
}


def shape_dimension(raw: DataFrame, name: str) -> DataFrame:
    if name in DIMENSION_COLUMNS:
        return raw.select(*[F.col(src).alias(dst) for dst, src in DIMENSION_COLUMNS[name].items()])
    if name == "races":
        stamp = F.try_to_timestamp(F.concat_ws(" ", F.col("date").cast("string"), F.col("time")),
                                   F.lit("yyyy-MM-dd HH:mm:ss"))
        return raw.select(
            F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
            F.col("circuitId").alias("circuit_id"), "name",
            F.when(F.col("time").isNotNull(), stamp).alias("race_timestamp"),
        )
    if name == "drivers":
        return raw.select(
            F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"), "number", "code",
            text.full_name(F.col("name.forename"), F.col("name.surname")).alias("name"), "dob", "nationality",
        )
    raise ValueError(f"unknown dimension {name}")


def load_dimension(
    spark: SparkSession, data_dir: str, name: str, layer: Layer, data_source: str, file_date: dt.date,
    fmt: str = "parquet",
) -> DataFrame:
    """Full load: read with the declared schema, rename, derive, stamp, overwrite."""
    df = audit(shape_dimension(read_feed(spark, data_dir, name, fmt), name), data_source, file_date)
    partition = ["race_year"] if name == "races" else None
    store.overwrite(df, layer.table(name), partition)
    return store.read_as(spark, layer.table(name), df)


def _dimension_query(name: str):
    def run(spark: SparkSession, data_dir: str, data_source: str = DEFAULT_SOURCE, file_date: dt.date | None = None):
        layer = Layer(fresh_dir(spark, "racing"))
        fd = file_date or latest_batch_date(spark, data_dir)
        return load_dimension(spark, data_dir, name, layer, data_source, fd)

    run.__name__ = f"ingest_{name}"
    run.__doc__ = f"Full load of {name} into a new processed layer; returns the loaded table."
    return run


ingest_circuits = _dimension_query("circuits")
ingest_races = _dimension_query("races")
ingest_constructors = _dimension_query("constructors")
ingest_drivers = _dimension_query("drivers")

# ---------------------------------------------------------------- facts (incremental upserts)

FACT_SPECS = {
    "results": {
        "keys": ["result_id"],
        "columns": {
            "result_id": "resultId", "race_id": "raceId", "driver_id": "driverId",
            "constructor_id": "constructorId", "number": "number", "grid": "grid", "position": "position",
            "position_text": "positionText", "position_order": "positionOrder", "points": "points",
            "laps": "laps", "time": "time", "milliseconds": "milliseconds", "fastest_lap": "fastestLap",
            "rank": "rank", "fastest_lap_time": "fastestLapTime",
        },
    },
    "pit_stops": {
        "keys": ["race_id", "driver_id", "stop"],
        "columns": {
            "race_id": "raceId", "driver_id": "driverId", "stop": "stop", "lap": "lap", "time": "time",
            "duration": "duration", "milliseconds": "milliseconds",
        },
    },
    "lap_times": {
        "keys": ["race_id", "driver_id", "lap"],
        "columns": {
            "race_id": "raceId", "driver_id": "driverId", "lap": "lap", "position": "position", "time": "time",
            "milliseconds": "milliseconds",
        },
    },
    "qualifying": {
        "keys": ["qualify_id"],
        "columns": {
            "qualify_id": "qualifyId", "race_id": "raceId", "driver_id": "driverId",
            "constructor_id": "constructorId", "number": "number", "position": "position", "q1": "q1",
            "q2": "q2", "q3": "q3",
        },
    },
}


def shape_fact(raw: DataFrame, name: str, data_source: str) -> DataFrame:
    spec = FACT_SPECS[name]
    cols = [F.col(src).alias(dst) for dst, src in spec["columns"].items()]
    if name == "results":
        cols.append(F.col("fastestLapSpeed").try_cast("float").alias("fastest_lap_speed"))
    return audit(raw.select(*cols, "file_date"), data_source, F.col("file_date"))


def store_fact(
    spark: SparkSession, data_dir: str, name: str, layer: Layer, data_source: str,
    file_date: dt.date | None = None, up_to: dt.date | None = None, fmt: str = "parquet", after: dt.date | None = None,
) -> DataFrame:
    """Incremental load of one batch (``file_date``), or of those after ``after`` and up to ``up_to``.

    Returns the batch's rows; the table has a folder for each race, so only callers that need it list it."""
    raw = batches(read_feed(spark, data_dir, name, fmt), after, up_to)
    if file_date is not None:
        raw = raw.filter(F.col("file_date") == F.lit(file_date))
    shaped = shape_fact(raw, name, data_source)
    keys = FACT_SPECS[name]["keys"]
    newest = latest_per_key(shaped, keys, ["file_date", "ingestion_date"])
    store.upsert_partitioned(spark, newest, layer.table(name), keys, ["race_id"], shaped.columns, newest_by="file_date", small=True)
    return shaped


def load_fact(spark: SparkSession, data_dir: str, name: str, layer: Layer, data_source: str, **which) -> DataFrame:
    """Load batches as ``store_fact`` does and return the whole table."""
    return store.read_as(spark, layer.table(name), store_fact(spark, data_dir, name, layer, data_source, **which))


def _fact_query(name: str):
    def run(spark: SparkSession, data_dir: str, data_source: str = DEFAULT_SOURCE):
        layer = Layer(fresh_dir(spark, "racing"))
        cut = late_batches(read_feed(spark, data_dir, name))
        load_fact(spark, data_dir, name, layer, data_source, up_to=cut)
        return load_fact(spark, data_dir, name, layer, data_source, after=cut)

    run.__name__ = f"ingest_{name}"
    run.__doc__ = f"The earlier {name} batches loaded into a new processed layer and the late ones upserted; returns the table."
    return run


ingest_results = _fact_query("results")
ingest_pit_stops = _fact_query("pit_stops")
ingest_lap_times = _fact_query("lap_times")
ingest_qualifying = _fact_query("qualifying")

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")


def ingest_all(
    spark: SparkSession, data_dir: str, layer: Layer, file_date: dt.date, data_source: str = DEFAULT_SOURCE,
    catch_up: bool = True,
) -> DataFrame:
    """The four full loads, then the four fact loads for ``file_date`` (with ``catch_up``, every
    batch up to it).  Each load is idempotent, so a run stopped part-way can simply be repeated."""
    tables = {n: load_dimension(spark, data_dir, n, layer, data_source, file_date) for n in DIMENSIONS}
    for name in FACTS:
        tables[name] = load_fact(spark, data_dir, name, layer, data_source, **{"up_to" if catch_up else "file_date": file_date})
    counts = [(name, table.count()) for name, table in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def ingest_all_files(spark: SparkSession, data_dir: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Load everything up to the newest batch into a new layer; row count per processed table."""
    layer = Layer(fresh_dir(spark, "racing"))
    newest = [read_feed(spark, data_dir, name).agg(F.max("file_date")).first()[0] for name in FACTS]
    return ingest_all(spark, data_dir, layer, max((d for d in newest if d), default=None), data_source)


# ---------------------------------------------------------------- presentation jobs

WIDE_KEYS = ["race_id", "driver_id"]


def wide_rows(layer: Layer, spark: SparkSession, results: DataFrame) -> DataFrame:
    """Processed results joined to races, circuits, drivers and teams (inner on all four)."""
    races = spark.read.parquet(layer.table("races")).select(
        "race_id", "race_year", F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"),
        "circuit_id",
    )
    circuits = spark.read.parquet(layer.table("circuits")).select("circuit_id", F.col("location").alias("circuit_location"))
    drivers = spark.read.parquet(layer.table("drivers")).select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    teams = spark.read.parquet(layer.table("constructors")).select("constructor_id", F.col("name").alias("team"))
    return (
        results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap", F.col("time").alias("race_time"),
                       "points", "position", "file_date")
        .join(races, "race_id").join(circuits, "circuit_id").join(drivers, "driver_id").join(teams, "constructor_id")
        .select(
            F.col("race_id").cast("bigint"), "driver_id", F.col("race_year").cast("int"), "race_name", "race_date",
            "circuit_location", "driver_name", "driver_number", "driver_nationality", "team", "grid", "fastest_lap",
            "race_time", "points", "position", "file_date", F.current_timestamp().alias("created_date"),
        )
    )


def store_race_results(
    spark: SparkSession, layer: Layer, up_to: dt.date | None = None, after: dt.date | None = None
) -> DataFrame:
    """Upsert the processed results of some batches into the presentation race results, keyed by
    race and driver, partitioned by race; returns the upserted rows."""
    results = batches(spark.read.parquet(layer.table("results")), after, up_to)
    rows = latest_per_key(wide_rows(layer, spark, results), WIDE_KEYS, ["file_date", "created_date"])
    store.upsert_partitioned(spark, rows, layer.table("race_results"), WIDE_KEYS, ["race_id"], newest_by="file_date", small=True)
    return rows


def refresh_race_results(spark: SparkSession, layer: Layer, **which) -> DataFrame:
    """Upsert batches as ``store_race_results`` does and return the whole table."""
    return store.read_as(spark, layer.table("race_results"), store_race_results(spark, layer, **which))


def race_results_wide(spark: SparkSession, data_dir: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Presentation race results over a freshly loaded processed layer."""
    layer = Layer(fresh_dir(spark, "racing"))
    last, cut = latest_batch_date(spark, data_dir), late_batches(read_feed(spark, data_dir, "results"))
    run_together(
        [lambda n=name: load_dimension(spark, data_dir, n, layer, data_source, last) for name in DIMENSIONS]
        + [lambda: load_fact(spark, data_dir, "results", layer, data_source, up_to=last)]
    )
    refresh_race_results(spark, layer, up_to=cut)
    return refresh_race_results(spark, layer, after=cut)


CALCULATED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points", "calculated_points",
]
CALCULATED_KEYS = ["driver_id", "race_id"]
SCORES = ["position", "points", "calculated_points"]


def merge_calculated(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Merge scored results of one or more batches into the audited table.

    A new pair of driver and race is inserted with created_date; one that is known, or comes in
    several of the batches, takes position and points of the newest and gets an updated_date.  Names
    and season stay as first written.  The table is created on first use and is partitioned by
    season; a batch rewrites only the seasons it touches."""
    row = F.struct("file_date", *[c for c in CALCULATED_COLUMNS if c not in CALCULATED_KEYS])
    both = scored.groupBy(*CALCULATED_KEYS).agg(F.min(row).alias("first"), F.max(row).alias("last"))
    value = lambda c: F.col(c) if c in CALCULATED_KEYS else F.col("last" if c in SCORES else "first")[c].alias(c)
    now = F.current_timestamp()
    changed = F.when(F.col("last.file_date") > F.col("first.file_date"), now)
    src = both.select(*map(value, CALCULATED_COLUMNS), now.alias("created_date"), changed.alias("updated_date"))
    if store.read_path(spark, path) is None:
        store.overwrite(src, path, ["race_year"])
        return store.read_as(spark, path, src)
    clauses = [WhenMatched("update", None, {**{c: f"s.{c}" for c in SCORES}, "updated_date": "s.created_date"}), WhenNotMatched()]
    table = store.merge_partitioned(spark, src, path, CALCULATED_KEYS, clauses, ["race_year"])
    return table.select(*src.columns)


def calculated_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Era-neutral scores: the earlier batches create an audited table, the late ones are merged into it."""
    path, results = fresh_dir(spark, "calculated"), read_feed(spark, data_dir, "results")
    cut = late_batches(results)
    merge_calculated(spark, racing_reports.scored_results(spark, data_dir, batches(results, up_to=cut)), path)
    return merge_calculated(spark, racing_reports.scored_results(spark, data_dir, batches(results, after=cut)), path)


def refresh_standings(spark: SparkSession, data_dir: str, file_date: dt.date, path: str) -> DataFrame:
    """Recompute driver standings for the seasons one results batch touches and replace those
    seasons (partitions) of the standings table; returns the recomputed rows.

    The affected seasons are found by a semi join, never collected to the driver."""
    results = read_feed(spark, data_dir, "results")
    races = read_feed(spark, data_dir, "races").select("raceId", F.col("year").alias("race_year"))
    touched = results.filter(F.col("file_date") == F.lit(file_date)).select("raceId").distinct()
    seasons = touched.join(races, "raceId").select("race_year").distinct()
    upto = results.filter(F.col("file_date") <= F.lit(file_date))
    standings = racing_reports.driver_standings_from(spark, data_dir, upto)
    fresh = standings.join(seasons, "race_year", "left_semi")
    store.replace_matching_partitions(spark, fresh, path, ["race_year"])
    return fresh


def standings_batch_refresh(spark: SparkSession, data_dir: str, file_date: dt.date | None = None) -> DataFrame:
    """Standings rows recomputed for the seasons of one batch (by default the newest)."""
    fd = file_date or latest_batch_date(spark, data_dir)
    return refresh_standings(spark, data_dir, fd, fresh_dir(spark, "standings"))


def accumulate_points(spark: SparkSession, batch: DataFrame, races: DataFrame, path: str) -> DataFrame:
    """Add one or more results batches to the stored season points: matched keys get the
    batch sums added (and their batch count increased), new keys are inserted.  The table is
    partitioned by season, and a batch rewrites only its seasons."""
    src = (
        batch.join(races, "raceId")
        .groupBy(F.col("race_year").cast("int").alias("race_year"), F.col("driverId").alias("driver_id"))
        .agg(F.sum(F.col("points").cast("double")).alias("points"), F.count_distinct("file_date").alias("batches"))
    )
    if store.read_path(spark, path) is None:
        store.overwrite(src, path, ["race_year"])
        return store.read_as(spark, path, src)
    clauses = [
        WhenMatched("update", None, {"points": "t.points + s.points", "batches": "t.batches + s.batches"}),
        WhenNotMatched(),
    ]
    table = store.merge_partitioned(spark, src, path, ["race_year", "driver_id"], clauses, ["race_year"])
    return table.select(*src.columns)


def season_points_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season points of the earlier batches stored, and those of the late ones added to them."""
    races = read_feed(spark, data_dir, "races").select("raceId", F.col("year").alias("race_year"))
    path, results = fresh_dir(spark, "points"), read_feed(spark, data_dir, "results")
    cut = late_batches(results)
    accumulate_points(spark, batches(results, up_to=cut), races, path)
    return accumulate_points(spark, batches(results, after=cut), races, path)


def latest_batch_per_race(results: DataFrame) -> DataFrame:
    """For each race, the rows of the newest batch that contained it (exact repeats once)."""
    newest = results.groupBy("raceId").agg(F.max("file_date").alias("__newest"))
    return results.join(newest, "raceId").filter(F.col("file_date") == F.col("__newest")).drop("__newest").distinct()


def overwrite_race_partitions(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Replace, for every race in ``batch``, that race's whole partition with the batch's rows."""
    rows = latest_batch_per_race(batch)
    store.replace_matching_partitions(spark, rows, path, ["raceId"], small=True)
    return store.read_as(spark, path, batch)


def results_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results reloaded race by race: each race holds the rows of the newest batch with it."""
    path, results = fresh_dir(spark, "results-by-race"), read_feed(spark, data_dir, "results")
    cut = late_batches(results)
    overwrite_race_partitions(spark, batches(results, up_to=cut), path)
    return overwrite_race_partitions(spark, batches(results, after=cut), path)


RESULTS_PARTITION_OVERWRITE_SQL = """
SELECT DISTINCT r.* FROM results r
JOIN (SELECT raceId, max(file_date) AS newest FROM results GROUP BY raceId) n ON r.raceId = n.raceId AND r.file_date = n.newest
"""


def write_standings(standings: DataFrame, path: str) -> DataFrame:
    """Write a standings table partitioned by season and read it back with its own types."""
    store.overwrite(standings, path, ["race_year"])
    return store.read_as(spark_of(standings), path, standings)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def driver_standings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver standings written as the presentation table, partitioned by season."""
    return write_standings(racing_reports.driver_standings(spark, data_dir), fresh_dir(spark, "driver-standings"))


def constructor_standings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team standings written as the presentation table, partitioned by season."""
    return write_standings(
        racing_reports.constructor_standings(spark, data_dir), fresh_dir(spark, "constructor-standings")
    )


INGEST_ALL_FILES_SQL = """
SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits
UNION ALL SELECT 'races', count(*) FROM races
UNION ALL SELECT 'constructors', count(*) FROM constructors
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'results', count(DISTINCT resultId) FROM results
UNION ALL SELECT 'pit_stops', count(*) FROM (SELECT DISTINCT raceId, driverId, stop FROM pit_stops)
UNION ALL SELECT 'lap_times', count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times)
UNION ALL SELECT 'qualifying', count(DISTINCT qualifyId) FROM qualifying
"""

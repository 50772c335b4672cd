"""Racing reports over the raw results feed: standings, era-neutral scores, leaders and
per-race analyses.

Every function takes ``(spark, data_dir, ...)``, reads the raw tables of that folder and
returns a lazy DataFrame.  Facts are pre-aggregated before they meet the dimension tables,
so joins see one row per entity rather than one per result or lap.  Each ``*_SQL``
constant states the same result in plain SQL over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions import text, times
from lakeforge.operators.dedup import earliest_per_key, latest_per_key, one_per_key
from lakeforge.operators.profile import describe_by
from lakeforge.operators.rank import rank_all, rank_within, top_k
from lakeforge.session import fresh_dir
from lakeforge.sources.tables import read_table

# ---------------------------------------------------------------- shared inputs


def current_results(results: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current version of every result: its row from the latest batch (repeats once).

    Pass ``columns`` to keep only those: the projection happens before the per-key
    reduction, so the shuffle carries just them (rows equal in result id and batch are
    copies, so the values are the same as projecting afterwards)."""
    if columns is not None:
        results = results.select("resultId", "file_date", *[c for c in columns if c not in ("resultId", "file_date")])
    return latest_per_key(results, "resultId", "file_date")


def driver_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    d = read_table(spark, data_dir, "drivers")
    return d.select(
        F.col("driverId").alias("driver_id"),
        text.full_name(F.col("name.forename"), F.col("name.surname")).alias("driver_name"),
        F.col("nationality").alias("driver_nationality"),
    )


def race_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "races").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year")
    )


def _current(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return current_results(read_table(spark, data_dir, "results"), columns)


# ---------------------------------------------------------------- standings


def standings(
    scored: DataFrame, entity: str, partition: str = "race_year"
) -> DataFrame:
    """Total points (double), wins (position 1) and rank by points then wins, per season and entity."""
    agg = scored.groupBy(partition, entity).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return rank_within(agg, [partition], [F.desc("total_points"), F.desc("wins")])


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season standings per driver over current results with a known race and driver."""
    return driver_standings_from(spark, data_dir, read_table(spark, data_dir, "results"))


def driver_standings_from(spark: SparkSession, data_dir: str, results: DataFrame) -> DataFrame:
    """Driver standings over the current version of the given results rows."""
    res = current_results(results, ["raceId", "driverId", "points", "position"]).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "points", "position"
    )
    scored = res.join(race_years(spark, data_dir), "race_id").join(
        driver_dim(spark, data_dir).select("driver_id"), "driver_id", "left_semi"
    )
    ranked = standings(scored, "driver_id")
    return ranked.join(driver_dim(spark, data_dir), "driver_id").select(
        F.col("race_year").cast("int"), "driver_id", "driver_name", "driver_nationality",
        "total_points", "wins", F.col("rank").cast("int"),
    )


CURRENT_RESULTS_SQL = """
current_results AS (
  SELECT DISTINCT * FROM results
  QUALIFY rank() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)"""

DRIVER_STANDINGS_SQL = f"""
WITH {CURRENT_RESULTS_SQL},
s AS (
  SELECT ra.year AS race_year, r.driverId AS driver_id,
         sum(CAST(r.points AS DOUBLE)) AS total_points,
         count(*) FILTER (WHERE r.position = 1) AS wins
  FROM current_results r JOIN races ra ON r.raceId = ra.raceId
  WHERE r.driverId IN (SELECT driverId FROM drivers)
  GROUP BY ra.year, r.driverId)
SELECT CAST(s.race_year AS INTEGER) AS race_year, s.driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, d.nationality AS driver_nationality,
       s.total_points, s.wins,
       CAST(rank() OVER (PARTITION BY s.race_year ORDER BY s.total_points DESC, s.wins DESC) AS INTEGER) AS rank
FROM s JOIN drivers d ON s.driver_id = d.driverId
"""


def constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season standings per team over current results with a known race and team."""
    return constructor_standings_from(spark, data_dir, read_table(spark, data_dir, "results"))


def constructor_standings_from(spark: SparkSession, data_dir: str, results: DataFrame) -> DataFrame:
    """Team standings over the current version of the given results rows."""
    res = current_results(results, ["raceId", "constructorId", "points", "position"]).select(
        F.col("raceId").alias("race_id"), F.col("constructorId").alias("constructor_id"), "points", "position"
    )
    teams = read_table(spark, data_dir, "constructors").select(
        F.col("constructorId").alias("constructor_id"), F.col("name").alias("team")
    )
    scored = res.join(race_years(spark, data_dir), "race_id").join(
        teams.select("constructor_id"), "constructor_id", "left_semi"
    )
    return standings(scored, "constructor_id").join(teams, "constructor_id").select(
        F.col("race_year").cast("int"), "constructor_id", "team", "total_points", "wins",
        F.col("rank").cast("int"),
    )


CONSTRUCTOR_STANDINGS_SQL = f"""
WITH {CURRENT_RESULTS_SQL},
s AS (
  SELECT ra.year AS race_year, r.constructorId AS constructor_id,
         sum(CAST(r.points AS DOUBLE)) AS total_points,
         count(*) FILTER (WHERE r.position = 1) AS wins
  FROM current_results r JOIN races ra ON r.raceId = ra.raceId
  WHERE r.constructorId IN (SELECT constructorId FROM constructors)
  GROUP BY ra.year, r.constructorId)
SELECT CAST(s.race_year AS INTEGER) AS race_year, s.constructor_id, c.name AS team,
       s.total_points, s.wins,
       CAST(rank() OVER (PARTITION BY s.race_year ORDER BY s.total_points DESC, s.wins DESC) AS INTEGER) AS rank
FROM s JOIN constructors c ON s.constructor_id = c.constructorId
"""


def season_comparison(
    spark: SparkSession, data_dir: str, season_a: int | None = None, season_b: int | None = None
) -> DataFrame:
    """Drivers in both seasons' standings, with points, wins and rank side by side.

    A season that is not given is the newest with results other than the given one; without
    both, ``season_a`` is the second newest."""
    st = driver_standings(spark, data_dir)
    if season_a is None or season_b is None:
        raced = read_table(spark, data_dir, "races").join(read_table(spark, data_dir, "results"), "raceId", "left_semi")
        years = raced.select("year").distinct().orderBy(F.desc("year")).limit(3).collect()
        free = [r.year for r in years if r.year not in (season_a, season_b)] or [r.year for r in years]
        if season_b is None:
            season_b = free.pop(0) if free else None
        if season_a is None:
            season_a = free[0] if free else season_b
    a = st.filter(F.col("race_year") == season_a).select(
        "driver_id", "driver_name", F.col("total_points").alias("total_points_a"),
        F.col("wins").alias("wins_a"), F.col("rank").alias("rank_a"),
    )
    b = st.filter(F.col("race_year") == season_b).select(
        "driver_id", F.col("total_points").alias("total_points_b"),
        F.col("wins").alias("wins_b"), F.col("rank").alias("rank_b"),
    )
    return a.join(b, "driver_id")


SEASON_COMPARISON_SQL = f"""
WITH st AS ({DRIVER_STANDINGS_SQL})
SELECT a.driver_id, a.driver_name, a.total_points AS total_points_a, a.wins AS wins_a, a.rank AS rank_a,
       b.total_points AS total_points_b, b.wins AS wins_b, b.rank AS rank_b
FROM st a JOIN st b ON a.driver_id = b.driver_id
WHERE b.race_year = (SELECT max(race_year) FROM st)
  AND a.race_year = (SELECT max(race_year) FROM st WHERE race_year < (SELECT max(race_year) FROM st))
"""

# ---------------------------------------------------------------- era-neutral scores


def calculated_results(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Era-neutral score ``top + 1 - position`` for every top-``top`` finish.

    A result's row comes from the latest batch in which it finished in the top ``top``;
    a later correction that falls out of it leaves the earlier row in place, as an
    insert-or-update merge without a delete clause would.
    """
    return scored_results(spark, data_dir, read_table(spark, data_dir, "results"), top)


def scored_results(spark: SparkSession, data_dir: str, results: DataFrame, top: int = 10) -> DataFrame:
    """Era-neutral scores over the given results rows (one batch, several, or all)."""
    res = results.filter(F.col("position").isNotNull() & (F.col("position") <= top))
    res = latest_per_key(
        res.select(
            F.col("driverId").alias("driver_id"), F.col("raceId").alias("race_id"),
            F.col("constructorId").alias("constructor_id"), "position", "points", "file_date",
        ),
        ["driver_id", "race_id"],
        "file_date",
    )
    teams = read_table(spark, data_dir, "constructors").select(
        F.col("constructorId").alias("constructor_id"), F.col("name").alias("team_name")
    )
    return (
        res.join(race_years(spark, data_dir), "race_id")
        .join(driver_dim(spark, data_dir).select("driver_id", "driver_name"), "driver_id")
        .join(teams, "constructor_id")
        .select(
            F.col("race_year").cast("int"), "team_name", "driver_id", "driver_name", "race_id",
            F.col("position").cast("int"), F.col("points").cast("float"),
            (F.lit(top + 1) - F.col("position")).cast("int").alias("calculated_points"),
            "constructor_id", "file_date",
        )
    )


CALCULATED_RESULTS_SQL = """
WITH q AS (
  SELECT DISTINCT driverId, raceId, constructorId, position, points, file_date FROM results
  WHERE position IS NOT NULL AND position <= 10
  QUALIFY rank() OVER (PARTITION BY driverId, raceId ORDER BY file_date DESC) = 1)
SELECT CAST(ra.year AS INTEGER) AS race_year, c.name AS team_name, q.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, q.raceId AS race_id,
       CAST(q.position AS INTEGER) AS position, q.points, CAST(11 - q.position AS INTEGER) AS calculated_points,
       q.constructorId AS constructor_id
FROM q JOIN races ra ON q.raceId = ra.raceId JOIN drivers d ON q.driverId = d.driverId
JOIN constructors c ON q.constructorId = c.constructorId
"""


def _leaders(
    scored: DataFrame, entity: str, name_col: str, out_name: str, rank_name: str,
    min_results: int, from_year: int | None, to_year: int | None,
) -> DataFrame:
    if from_year is not None:
        scored = scored.filter(F.col("race_year") >= from_year)
    if to_year is not None:
        scored = scored.filter(F.col("race_year") <= to_year)
    agg = (
        scored.groupBy(entity)
        .agg(
            F.max(name_col).alias(out_name),
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("bigint").alias("total_points"),
            F.avg("calculated_points").alias("avg_points"),
        )
        .filter(F.col("total_races") >= min_results)
    )
    ranked = rank_all(agg, [F.desc("avg_points")], rank_name)
    return ranked.select(entity, out_name, "total_races", "total_points", "avg_points", F.col(rank_name).cast("int"))


def dominant_drivers(
    spark: SparkSession, data_dir: str, min_results: int = 50,
    from_year: int | None = None, to_year: int | None = None,
) -> DataFrame:
    """Drivers ranked by mean era-neutral score among those with at least ``min_results`` scored results."""
    return _leaders(
        calculated_results(spark, data_dir), "driver_id", "driver_name", "driver_name", "driver_rank",
        min_results, from_year, to_year,
    )


DOMINANT_DRIVERS_SQL = f"""
WITH cr AS ({CALCULATED_RESULTS_SQL}),
a AS (SELECT driver_id, max(driver_name) AS driver_name, count(*) AS total_races,
             CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
      FROM cr GROUP BY driver_id HAVING count(*) >= 50)
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank FROM a
"""


def dominant_teams(
    spark: SparkSession, data_dir: str, min_results: int = 100,
    from_year: int | None = None, to_year: int | None = None,
) -> DataFrame:
    """Teams ranked by mean era-neutral score among those with at least ``min_results`` scored results."""
    return _leaders(
        calculated_results(spark, data_dir), "constructor_id", "team_name", "team_name", "team_rank",
        min_results, from_year, to_year,
    )


DOMINANT_TEAMS_SQL = f"""
WITH cr AS ({CALCULATED_RESULTS_SQL}),
a AS (SELECT constructor_id, max(team_name) AS team_name, count(*) AS total_races,
             CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
      FROM cr GROUP BY constructor_id HAVING count(*) >= 100)
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank FROM a
"""


def _trends(
    scored: DataFrame, leaders: DataFrame, entity: str, rank_col: str, name_col: str, top_n: int
) -> DataFrame:
    cut = leaders.filter(F.col(rank_col) <= top_n).select(entity)
    return (
        scored.join(cut, entity, "left_semi")
        .groupBy("race_year", entity)
        .agg(
            F.max(name_col).alias(name_col),
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("bigint").alias("total_points"),
            F.avg("calculated_points").alias("avg_points"),
        )
        .select(F.col("race_year").cast("int"), entity, name_col, "total_races", "total_points", "avg_points")
    )


def dominant_driver_trends(spark: SparkSession, data_dir: str, top_n: int = 10, min_results: int = 50) -> DataFrame:
    """Season-by-season scores of the all-time top ``top_n`` drivers, ties at the cut included."""
    scored = calculated_results(spark, data_dir)
    leaders = dominant_drivers(spark, data_dir, min_results)
    return _trends(scored, leaders, "driver_id", "driver_rank", "driver_name", top_n)


DOMINANT_DRIVER_TRENDS_SQL = f"""
WITH cr AS ({CALCULATED_RESULTS_SQL}), lead AS ({DOMINANT_DRIVERS_SQL})
SELECT race_year, driver_id, max(driver_name) AS driver_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM cr WHERE driver_id IN (SELECT driver_id FROM lead WHERE driver_rank <= 10)
GROUP BY race_year, driver_id
"""


def dominant_team_trends(spark: SparkSession, data_dir: str, top_n: int = 10, min_results: int = 100) -> DataFrame:
    """Season-by-season scores of the all-time top ``top_n`` teams, ties at the cut included."""
    scored = calculated_results(spark, data_dir)
    leaders = dominant_teams(spark, data_dir, min_results)
    return _trends(scored, leaders, "constructor_id", "team_rank", "team_name", top_n)


DOMINANT_TEAM_TRENDS_SQL = f"""
WITH cr AS ({CALCULATED_RESULTS_SQL}),
lead AS ({DOMINANT_TEAMS_SQL})
SELECT race_year, constructor_id, max(team_name) AS team_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM cr WHERE constructor_id IN (SELECT constructor_id FROM lead WHERE team_rank <= 10)
GROUP BY race_year, constructor_id
"""

# ---------------------------------------------------------------- per-race analyses


def race_fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest lap of each race and every driver who set it, at the lowest lap they did."""
    # Each driver's best first (repeated laps do no harm), then the race's best among those few rows.
    own = read_table(spark, data_dir, "lap_times").where("milliseconds IS NOT NULL").groupBy("raceId", "driverId").agg(F.min(F.struct("milliseconds", "lap", "time")).alias("best"))
    least = F.min("best.milliseconds").over(Window.partitionBy("raceId"))
    per_driver = own.withColumn("least", least).where("best.milliseconds = least").select("raceId", "driverId", "best.*")
    races = read_table(spark, data_dir, "races").select("raceId", F.col("year").alias("race_year"))
    return per_driver.join(races, "raceId", "left").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("race_year").cast("int"), F.col("lap").cast("int"), F.col("milliseconds").cast("int"),
        F.col("time").alias("lap_time"),
    )


RACE_FASTEST_LAPS_SQL = """
WITH l AS (SELECT DISTINCT ON (raceId, driverId, lap) raceId, driverId, lap, milliseconds, time FROM lap_times),
b AS (SELECT raceId, min(milliseconds) AS ms FROM l GROUP BY raceId),
f AS (SELECT l.* FROM l JOIN b ON l.raceId = b.raceId AND l.milliseconds = b.ms
      QUALIFY row_number() OVER (PARTITION BY l.raceId, l.driverId ORDER BY l.lap) = 1)
SELECT f.raceId AS race_id, f.driverId AS driver_id, CAST(r.year AS INTEGER) AS race_year,
       CAST(f.lap AS INTEGER) AS lap, CAST(f.milliseconds AS INTEGER) AS milliseconds, f.time AS lap_time
FROM f LEFT JOIN races r ON f.raceId = r.raceId
"""


def pit_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops, total and longest duration per race and driver; stops whose duration text disagrees."""
    stops = one_per_key(read_table(spark, data_dir, "pit_stops"), ["raceId", "driverId", "stop"])
    parsed = times.duration_ms(F.col("duration"))
    return stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").cast("int").alias("longest_ms"),
        F.count_if(parsed.isNull() | (parsed != F.col("milliseconds"))).alias("mismatches"),
    )


PIT_STOP_SUMMARY_SQL = r"""
WITH s AS (SELECT DISTINCT ON (raceId, driverId, stop) * FROM pit_stops),
p AS (SELECT *, CASE
    WHEN regexp_full_match(duration, '\d{1,9}\.\d{3}')
      THEN CAST(split_part(duration, '.', 1) AS BIGINT) * 1000 + CAST(split_part(duration, '.', 2) AS BIGINT)
    WHEN regexp_full_match(duration, '\d{1,6}:[0-5]\d\.\d{3}')
      THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 60000
         + CAST(split_part(split_part(duration, ':', 2), '.', 1) AS BIGINT) * 1000
         + CAST(split_part(duration, '.', 2) AS BIGINT)
    END AS parsed_ms FROM s)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       CAST(max(milliseconds) AS INTEGER) AS longest_ms,
       count(*) FILTER (WHERE parsed_ms IS NULL OR parsed_ms <> milliseconds) AS mismatches
FROM p GROUP BY raceId, driverId
"""


def lap_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per circuit: count, mean, sample deviation, min, exact quartiles (linear interpolation), max of lap ms."""
    laps = read_table(spark, data_dir, "lap_times").select("raceId", "milliseconds")
    races = read_table(spark, data_dir, "races").select("raceId", F.col("circuitId").alias("circuit_id"))
    profile = describe_by(laps.join(races, "raceId"), ["circuit_id"], "milliseconds")
    return profile.select(
        "circuit_id", F.col("n").alias("laps"), F.col("mean").alias("mean_ms"), F.col("std").alias("std_ms"),
        F.col("min").cast("int").alias("min_ms"), F.col("p25").alias("p25_ms"), F.col("p50").alias("p50_ms"),
        F.col("p75").alias("p75_ms"), F.col("max").cast("int").alias("max_ms"),
    )


LAP_TIME_PROFILE_SQL = """
SELECT r.circuitId AS circuit_id, count(l.milliseconds) AS laps, avg(l.milliseconds) AS mean_ms,
       stddev_samp(l.milliseconds) AS std_ms, CAST(min(l.milliseconds) AS INTEGER) AS min_ms,
       quantile_cont(l.milliseconds, 0.25) AS p25_ms, quantile_cont(l.milliseconds, 0.5) AS p50_ms,
       quantile_cont(l.milliseconds, 0.75) AS p75_ms, CAST(max(l.milliseconds) AS INTEGER) AS max_ms
FROM lap_times l JOIN races r ON l.raceId = r.raceId GROUP BY r.circuitId
"""


def lap_time_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per driver (rank error about 1/accuracy)."""
    ms = F.col("milliseconds")
    return (
        read_table(spark, data_dir, "lap_times")
        .groupBy(F.col("driverId").alias("driver_id"))
        .agg(F.count(ms).alias("laps"), F.percentile_approx(ms, [0.5, 0.9], accuracy).alias("q"))
        .select("driver_id", "laps", F.col("q")[0].cast("int").alias("median_ms"),
                F.col("q")[1].cast("int").alias("p90_ms"))
    )


def drivers_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers = read_table(spark, data_dir, "drivers")
    results = read_table(spark, data_dir, "results").select("driverId")
    return drivers.join(results, "driverId", "left_anti").select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"), "nationality"
    )


DRIVERS_WITHOUT_RESULTS_SQL = """
SELECT driverId AS driver_id, driverRef AS driver_ref, nationality FROM drivers d
WHERE NOT EXISTS (SELECT 1 FROM results r WHERE r.driverId = d.driverId)
"""


def qualifying_vs_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying position, grid and finishing order of each car that qualified and raced."""
    quali = earliest_per_key(
        read_table(spark, data_dir, "qualifying").select("raceId", "driverId", "qualifyId", "position"),
        ["raceId", "driverId"], "qualifyId",
    )
    res = _current(spark, data_dir, ["raceId", "driverId", "grid", "positionOrder"]).select(
        "raceId", "driverId", "grid", "positionOrder"
    )
    return quali.join(res, ["raceId", "driverId"]).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("position").cast("int").alias("qualifying_position"), F.col("grid").cast("int"),
        F.col("positionOrder").cast("int").alias("position_order"),
        (F.col("position") - F.col("positionOrder")).cast("int").alias("places_gained"),
    )


QUALIFYING_VS_FINISH_SQL = f"""
WITH {CURRENT_RESULTS_SQL},
q AS (SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY qualifyId) = 1)
SELECT q.raceId AS race_id, q.driverId AS driver_id, CAST(q.position AS INTEGER) AS qualifying_position,
       CAST(r.grid AS INTEGER) AS grid, CAST(r.positionOrder AS INTEGER) AS position_order,
       CAST(q.position - r.positionOrder AS INTEGER) AS places_gained
FROM q JOIN current_results r ON q.raceId = r.raceId AND q.driverId = r.driverId
"""


def driver_debut_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's first race (earliest date, lowest race id that day) and age then."""
    races = read_table(spark, data_dir, "races").select("raceId", "date")
    raced = read_table(spark, data_dir, "results").select("driverId", "raceId").distinct()
    first = (
        raced.join(races, "raceId")
        .groupBy("driverId")
        .agg(F.min(F.struct("date", "raceId")).alias("f"))
        .select("driverId", F.col("f.raceId").alias("first_race_id"), F.col("f.date").alias("first_race_date"))
    )
    drivers = read_table(spark, data_dir, "drivers").select("driverId", "dob")
    return first.join(drivers, "driverId").select(
        F.col("driverId").alias("driver_id"), "first_race_id", "first_race_date", "dob",
        F.datediff("first_race_date", "dob").cast("int").alias("age_days"),
        times.whole_years_between(F.col("dob"), F.col("first_race_date")).alias("age_years"),
    )


DRIVER_DEBUT_AGE_SQL = """
WITH f AS (
  SELECT r.driverId, min(ra.date) AS first_race_date FROM results r JOIN races ra ON r.raceId = ra.raceId
  GROUP BY r.driverId),
g AS (
  SELECT f.driverId, f.first_race_date, min(ra.raceId) AS first_race_id
  FROM f JOIN results r ON r.driverId = f.driverId JOIN races ra ON r.raceId = ra.raceId AND ra.date = f.first_race_date
  GROUP BY f.driverId, f.first_race_date)
SELECT g.driverId AS driver_id, g.first_race_id, g.first_race_date, d.dob,
       CAST(g.first_race_date - d.dob AS INTEGER) AS age_days,
       CAST(year(g.first_race_date) - year(d.dob)
            - CASE WHEN month(g.first_race_date) < month(d.dob)
                     OR (month(g.first_race_date) = month(d.dob) AND day(g.first_race_date) < day(d.dob))
                   THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM g JOIN drivers d ON g.driverId = d.driverId
"""


def circuit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every circuit with its race count and first and last season, unraced circuits included."""
    circuits = read_table(spark, data_dir, "circuits")
    per_circuit = read_table(spark, data_dir, "races").groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("races"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    return circuits.join(per_circuit, "circuitId", "left").select(
        F.col("circuitId").alias("circuit_id"), F.col("circuitRef").alias("circuit_ref"),
        text.title_case(F.col("country")).alias("country"),
        F.coalesce(F.col("races"), F.lit(0)).cast("bigint").alias("races"),
        F.col("first_year").cast("int"), F.col("last_year").cast("int"),
    )


CIRCUIT_USAGE_SQL = r"""
WITH p AS (SELECT circuitId, count(*) AS races, min(year) AS first_year, max(year) AS last_year
           FROM races GROUP BY circuitId)
SELECT c.circuitId AS circuit_id, c.circuitRef AS circuit_ref,
       array_to_string(list_transform(string_split(trim(c.country), ' '),
           lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS country,
       CAST(coalesce(p.races, 0) AS BIGINT) AS races, CAST(p.first_year AS INTEGER) AS first_year,
       CAST(p.last_year AS INTEGER) AS last_year
FROM circuits c LEFT JOIN p ON c.circuitId = p.circuitId
"""

# Classes of a result by its position text, as pivot columns.
RESULT_CLASSES = ("finished", "retired", "disqualified", "withdrawn", "not_classified")


def result_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, counts of finishes, retirements, disqualifications, withdrawals and
    non-classifications as columns (NULL where none)."""
    pt = F.col("positionText")
    cls = (
        F.when(pt.rlike(r"^[0-9]+$"), "finished")
        .when(pt == "R", "retired")
        .when(pt == "D", "disqualified")
        .when(pt == "W", "withdrawn")
        .when(pt == "N", "not_classified")
    )
    res = _current(spark, data_dir, ["constructorId", "positionText"]).select(
        F.col("constructorId").alias("constructor_id"), cls.alias("cls")
    )
    pivoted = res.groupBy("constructor_id").pivot("cls", list(RESULT_CLASSES)).count()
    return pivoted.select("constructor_id", *[F.col(c).cast("bigint") for c in RESULT_CLASSES])


RESULT_STATUS_PIVOT_SQL = f"""
WITH {CURRENT_RESULTS_SQL}
SELECT constructorId AS constructor_id,
  CASE WHEN count(*) FILTER (WHERE regexp_full_match(positionText, '[0-9]+')) > 0
       THEN count(*) FILTER (WHERE regexp_full_match(positionText, '[0-9]+')) END AS finished,
  CASE WHEN count(*) FILTER (WHERE positionText = 'R') > 0 THEN count(*) FILTER (WHERE positionText = 'R') END AS retired,
  CASE WHEN count(*) FILTER (WHERE positionText = 'D') > 0 THEN count(*) FILTER (WHERE positionText = 'D') END AS disqualified,
  CASE WHEN count(*) FILTER (WHERE positionText = 'W') > 0 THEN count(*) FILTER (WHERE positionText = 'W') END AS withdrawn,
  CASE WHEN count(*) FILTER (WHERE positionText = 'N') > 0 THEN count(*) FILTER (WHERE positionText = 'N') END AS not_classified
FROM current_results GROUP BY constructorId
"""


def top_race_winners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` drivers with most wins, by wins descending then driver id."""
    wins = (
        _current(spark, data_dir, ["driverId", "position"])
        .filter(F.col("position") == 1)
        .groupBy(F.col("driverId").alias("driver_id"))
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    head = top_k(wins, k, [F.desc("wins"), F.asc("driver_id")])
    refs = read_table(spark, data_dir, "drivers").select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref")
    )
    return head.join(F.broadcast(refs.join(head.select("driver_id"), "driver_id", "left_semi")), "driver_id", "left").select(
        F.col("place").cast("int"), "driver_id", "driver_ref", "wins"
    )


TOP_RACE_WINNERS_SQL = f"""
WITH {CURRENT_RESULTS_SQL},
w AS (SELECT driverId AS driver_id, count(*) AS wins FROM current_results WHERE position = 1 GROUP BY driverId),
t AS (SELECT *, row_number() OVER (ORDER BY wins DESC, driver_id ASC) AS place FROM w)
SELECT CAST(t.place AS INTEGER) AS place, t.driver_id, d.driverRef AS driver_ref, t.wins
FROM t LEFT JOIN drivers d ON t.driver_id = d.driverId WHERE t.place <= 10
"""


def laps_led_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps run and laps led per driver and season, and the share of the season's led laps."""
    laps = read_table(spark, data_dir, "lap_times").select("raceId", "driverId", "position")
    races = read_table(spark, data_dir, "races").select("raceId", F.col("year").alias("race_year"))
    per_driver = (
        laps.join(races, "raceId")
        .groupBy("race_year", F.col("driverId").alias("driver_id"))
        .agg(F.count(F.lit(1)).alias("laps"), F.count_if(F.col("position") == 1).alias("laps_led"))
    )
    season = per_driver.groupBy("race_year").agg(F.sum("laps_led").alias("season_led"))
    return per_driver.join(season, "race_year").select(
        F.col("race_year").cast("int"), "driver_id", "laps", "laps_led",
        F.when(F.col("season_led") > 0, F.col("laps_led") / F.col("season_led")).alias("led_share"),
    )


LAPS_LED_BY_SEASON_SQL = """
WITH p AS (SELECT r.year AS race_year, l.driverId AS driver_id, count(*) AS laps,
                  count(*) FILTER (WHERE l.position = 1) AS laps_led
           FROM lap_times l JOIN races r ON l.raceId = r.raceId GROUP BY r.year, l.driverId),
s AS (SELECT race_year, sum(laps_led) AS season_led FROM p GROUP BY race_year)
SELECT CAST(p.race_year AS INTEGER) AS race_year, p.driver_id, p.laps, p.laps_led,
       CASE WHEN s.season_led > 0 THEN p.laps_led / s.season_led END AS led_share
FROM p JOIN s ON p.race_year = s.race_year
"""


def grid_finish_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: grid/finish correlation, spread of points, distinct sums and counts."""
    res = _current(spark, data_dir, ["raceId", "driverId", "constructorId", "grid", "positionOrder", "points"]).select(
        "raceId", "driverId", "constructorId", "grid", "positionOrder", "points"
    )
    races = read_table(spark, data_dir, "races").select("raceId", F.col("year").alias("race_year"))
    pts = F.col("points").cast("double")
    # The correlation takes only rows that have both values, in all its parts.
    grid, order = F.when(F.col("positionOrder").isNotNull(), F.col("grid")), F.when(F.col("grid").isNotNull(), F.col("positionOrder"))
    return (
        res.join(races, "raceId")
        .groupBy("race_year")
        .agg(
            # corr() raises where one side never varies; this is NULL there.
            F.try_divide(F.covar_pop(grid, order), F.stddev_pop(grid) * F.stddev_pop(order)).alias("grid_finish_corr"),
            F.stddev_samp(pts).alias("points_std"),
            F.var_pop(pts).alias("points_var_pop"),
            F.sum_distinct(pts).alias("distinct_point_values"),
            F.count_distinct("driverId").alias("drivers"),
            F.count_distinct(F.struct("driverId", "constructorId")).alias("pairings"),
        )
        .select(F.col("race_year").cast("int"), "grid_finish_corr", "points_std", "points_var_pop",
                "distinct_point_values", "drivers", "pairings")
    )


GRID_FINISH_STATISTICS_SQL = f"""
WITH {CURRENT_RESULTS_SQL}
SELECT CAST(ra.year AS INTEGER) AS race_year, corr(r.grid, r.positionOrder) AS grid_finish_corr,
       stddev_samp(CAST(r.points AS DOUBLE)) AS points_std, var_pop(CAST(r.points AS DOUBLE)) AS points_var_pop,
       sum(DISTINCT CAST(r.points AS DOUBLE)) AS distinct_point_values,
       count(DISTINCT r.driverId) AS drivers, count(DISTINCT (r.driverId, r.constructorId)) AS pairings
FROM current_results r JOIN races ra ON r.raceId = ra.raceId GROUP BY ra.year
"""


def clean_result_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lap time, speed and gap of every results row; bad text becomes NULL.

    The typed qualifying times are written to the shared folder in the same run."""
    clean_qualifying_values(spark, data_dir).write.parquet(fresh_dir(spark, "qualifying-times"))
    return read_table(spark, data_dir, "results").select(
        F.col("resultId").alias("result_id"),
        times.lap_time_ms(F.col("fastestLapTime")).alias("fastest_lap_ms"),
        F.col("fastestLapSpeed").try_cast("double").alias("fastest_lap_speed"),
        times.gap_ms(F.col("time")).alias("gap_ms"),
    )


def clean_qualifying_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying lap times q1..q3 as milliseconds; empty or malformed text becomes NULL."""
    return read_table(spark, data_dir, "qualifying").select(
        F.col("qualifyId").alias("qualify_id"),
        *[times.lap_time_ms(F.col(q)).alias(f"{q}_ms") for q in ("q1", "q2", "q3")],
    )


CLEAN_RESULT_VALUES_SQL = r"""
SELECT resultId AS result_id,
  CASE WHEN regexp_full_match(fastestLapTime, '\d{1,6}:[0-5]\d\.\d{3}') THEN CAST(
      CAST(split_part(fastestLapTime, ':', 1) AS BIGINT) * 60000
    + CAST(split_part(split_part(fastestLapTime, ':', 2), '.', 1) AS BIGINT) * 1000
    + CAST(split_part(fastestLapTime, '.', 2) AS BIGINT) AS INTEGER) END AS fastest_lap_ms,
  TRY_CAST(fastestLapSpeed AS DOUBLE) AS fastest_lap_speed,
  CASE WHEN regexp_full_match(time, '\+\d{1,9}\.\d{3}') THEN CAST(
      CAST(split_part(substr(time, 2), '.', 1) AS BIGINT) * 1000 + CAST(split_part(time, '.', 2) AS BIGINT) AS INTEGER)
  END AS gap_ms
FROM results
"""


def season_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per driver and season summed over every results row as stored (repeats and
    corrections included), and the number of batches that touched each pair."""
    res = read_table(spark, data_dir, "results").select("raceId", "driverId", "points", "file_date")
    races = read_table(spark, data_dir, "races").select("raceId", F.col("year").alias("race_year"))
    return (
        res.join(races, "raceId")
        .groupBy("race_year", F.col("driverId").alias("driver_id"))
        .agg(F.sum(F.col("points").cast("double")).alias("points"),
             F.count_distinct("file_date").alias("batches"))
        .select(F.col("race_year").cast("int"), "driver_id", "points", "batches")
    )


SEASON_POINTS_SQL = """
SELECT CAST(ra.year AS INTEGER) AS race_year, r.driverId AS driver_id, sum(CAST(r.points AS DOUBLE)) AS points,
       count(DISTINCT r.file_date) AS batches
FROM results r JOIN races ra ON r.raceId = ra.raceId GROUP BY ra.year, r.driverId
"""

"""A driver's career, looked up by name.

The name is bound to a marker in the SQL text, never put into it, so any text is a safe name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.plans import racing_reports
from lakeforge.sources.tables import read_table

CAREER = """
WITH named AS (SELECT driverId FROM {drivers} WHERE concat(name.forename, ' ', name.surname) = :driver_name),
driven AS (
  SELECT r.driverId AS driver_id, CAST(ra.year AS INT) AS race_year, r.raceId, r.position, t.name AS team
  FROM {results} r JOIN named n ON r.driverId = n.driverId JOIN {races} ra ON r.raceId = ra.raceId
  LEFT JOIN {constructors} t ON r.constructorId = t.constructorId),
seasons AS (
  SELECT driver_id, race_year, array_sort(collect_set(team)) AS teams, count(DISTINCT raceId) AS races,
         count_if(position = 1) AS wins, count_if(position BETWEEN 1 AND 3) AS podiums, min(position) AS best_position
  FROM driven GROUP BY driver_id, race_year)
SELECT s.*, p.total_points, p.rank FROM seasons s, {standings} p WHERE s.driver_id = p.driver_id AND s.race_year = p.race_year
"""


def driver_career(spark: SparkSession, data_dir: str, driver_name: str | None = None) -> DataFrame:
    """Teams, races, wins, podiums, points and championship rank of each season of the drivers who
    have exactly this name (by default that of the driver with most wins)."""
    tables = {name: read_table(spark, data_dir, name) for name in ("drivers", "races", "constructors")}
    if driver_name is None:
        names = racing_reports.top_race_winners(spark, data_dir, 1).join(racing_reports.driver_dim(spark, data_dir), "driver_id").select("driver_name")
        driver_name = next((r.driver_name for r in names.collect()), None)
    results = racing_reports.current_results(read_table(spark, data_dir, "results"), ["raceId", "driverId", "constructorId", "position"])
    standings = racing_reports.driver_standings(spark, data_dir)
    return spark.sql(CAREER, args={"driver_name": driver_name}, results=results, standings=standings, **tables)


DRIVER_CAREER_SQL = f"""
WITH {racing_reports.CURRENT_RESULTS_SQL},
best AS (SELECT driverId FROM current_results WHERE position = 1 GROUP BY driverId ORDER BY count(*) DESC, driverId LIMIT 1),
named AS (SELECT driverId FROM drivers WHERE name.forename || ' ' || name.surname = (SELECT name.forename || ' ' || name.surname FROM drivers WHERE driverId = (FROM best)))
SELECT r.driverId AS driver_id, p.race_year, coalesce(list_sort(list(DISTINCT t.name) FILTER (WHERE t.name IS NOT NULL)), []) AS teams,
       count(DISTINCT r.raceId) AS races, count(*) FILTER (WHERE r.position = 1) AS wins, count(*) FILTER (WHERE r.position <= 3) AS podiums,
       min(r.position) AS best_position, any_value(p.total_points) AS total_points, any_value(p.rank) AS rank
FROM current_results r JOIN races ra ON r.raceId = ra.raceId JOIN ({racing_reports.DRIVER_STANDINGS_SQL}) p ON p.driver_id = r.driverId AND p.race_year = ra.year
LEFT JOIN constructors t ON r.constructorId = t.constructorId
WHERE r.driverId IN (FROM named) GROUP BY r.driverId, p.race_year
"""

"""Racing reports against their SQL statement, on the regular and the odd data folders."""

from __future__ import annotations

import pytest

from lakeforge.plans import racing_reports as rr
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (rr.driver_standings, rr.DRIVER_STANDINGS_SQL),
    (rr.constructor_standings, rr.CONSTRUCTOR_STANDINGS_SQL),
    (rr.dominant_drivers, rr.DOMINANT_DRIVERS_SQL),
    (rr.dominant_teams, rr.DOMINANT_TEAMS_SQL),
    (rr.dominant_driver_trends, rr.DOMINANT_DRIVER_TRENDS_SQL),
    (rr.dominant_team_trends, rr.DOMINANT_TEAM_TRENDS_SQL),
    (rr.race_fastest_laps, rr.RACE_FASTEST_LAPS_SQL),
    (rr.pit_stop_summary, rr.PIT_STOP_SUMMARY_SQL),
    (rr.lap_time_profile, rr.LAP_TIME_PROFILE_SQL),
    (rr.drivers_without_results, rr.DRIVERS_WITHOUT_RESULTS_SQL),
    (rr.qualifying_vs_finish, rr.QUALIFYING_VS_FINISH_SQL),
    (rr.driver_debut_age, rr.DRIVER_DEBUT_AGE_SQL),
    (rr.circuit_usage, rr.CIRCUIT_USAGE_SQL),
    (rr.result_status_pivot, rr.RESULT_STATUS_PIVOT_SQL),
    (rr.top_race_winners, rr.TOP_RACE_WINNERS_SQL),
    (rr.laps_led_by_season, rr.LAPS_LED_BY_SEASON_SQL),
    (rr.grid_finish_statistics, rr.GRID_FINISH_STATISTICS_SQL),
    (rr.clean_result_values, rr.CLEAN_RESULT_VALUES_SQL),
    (rr.season_points, rr.SEASON_POINTS_SQL),
    (rr.season_comparison, rr.SEASON_COMPARISON_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, fn, sql):
    folder = data_dir(scale)
    assert_same(fn(spark, folder), duck(folder), sql)


def test_calculated_results_match_sql(spark):
    folder = data_dir("odd")
    cols = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
            "calculated_points", "constructor_id"]
    assert_same(rr.calculated_results(spark, folder), duck(folder), rr.CALCULATED_RESULTS_SQL, cols)


def test_dominant_drivers_season_range_and_threshold(spark):
    folder = data_dir("sf0.01")
    got = rr.dominant_drivers(spark, folder, min_results=2, from_year=1990, to_year=2010)
    sql = rr.DOMINANT_DRIVERS_SQL.replace(">= 50", ">= 2").replace(
        "FROM cr GROUP BY", "FROM cr WHERE race_year BETWEEN 1990 AND 2010 GROUP BY")
    assert_same(got, duck(folder), sql)


def test_quantiles_approx_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.driver_id: r for r in rr.lap_time_quantiles_approx(spark, folder).collect()}
    con = duck(folder)
    for driver_id, laps, values in con.sql(
        "SELECT driverId, count(*), list(milliseconds ORDER BY milliseconds) FROM lap_times GROUP BY driverId"
    ).fetchall():
        row = got[driver_id]
        assert row.laps == laps
        slack = max(1, 0.01 * laps)
        for p, v in ((0.5, row.median_ms), (0.9, row.p90_ms)):
            assert v in values
            lo = values.index(v)
            hi = len(values) - 1 - values[::-1].index(v)
            target = p * (laps - 1)
            assert lo - slack <= target <= hi + slack

"""Physical plans: no Python in report plans, early limits, pruned scans."""

from __future__ import annotations

import pytest
from matchday.plans import reports as jobs
from matchday.plans import rules as rule_jobs
from matchday.plans import series as series_jobs
from matchday.plans import validation as validation_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

JOBS = [jobs.players_in_league, jobs.top_scorers, jobs.teams_in_league, jobs.match_results,
        jobs.league_standings, jobs.player_profile_cards, jobs.league_season_overview,
        jobs.club_squad_values, jobs.player_match_ratings, rule_jobs.enforce_unique_leagues,
        series_jobs.market_value_series, validation_jobs.validation_issues,
        validation_jobs.foreign_key_audit]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_scorers_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.top_scorers(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    df = jobs.top_scorers(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "place_of_birth" not in plan and "height_cm" not in plan
    assert "play_time" not in plan


def test_fixed_size_tables_are_broadcast(spark, sf0001):
    plan = _plan(jobs.player_profile_cards(spark, sf0001))
    assert "BroadcastHashJoin" in plan

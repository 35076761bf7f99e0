"""Each report, ranking and read job equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from matchday.operators import rankings, reads, reports
from matchday.plans import reports as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.players_in_league, reports.PLAYERS_IN_LEAGUE_SQL),
    (jobs.player_stats, reports.PLAYER_STATS_SQL),
    (jobs.top_scorers, reports.TOP_SCORERS_SQL),
    (jobs.teams_in_league, reports.TEAMS_IN_LEAGUE_SQL),
    (jobs.match_results, reports.MATCH_RESULTS_SQL),
    (jobs.coach_stats, reports.COACH_STATS_SQL),
    (jobs.stadium_stats, reports.STADIUM_STATS_SQL),
    (jobs.player_market_value, reports.PLAYER_MARKET_VALUE_SQL),
    (jobs.player_transfers, reports.PLAYER_TRANSFERS_SQL),
    (jobs.players_without_stats, reports.PLAYERS_WITHOUT_STATS_SQL),
    (jobs.players_without_transfers, reports.PLAYERS_WITHOUT_TRANSFERS_SQL),
    (jobs.league_player_counts, rankings.LEAGUE_PLAYER_COUNTS_SQL),
    (jobs.league_performance_counts, rankings.LEAGUE_PERFORMANCE_COUNTS_SQL),
    (jobs.league_match_counts, rankings.LEAGUE_MATCH_COUNTS_SQL),
    (jobs.players_by_valuation_count, rankings.PLAYERS_BY_VALUATION_COUNT_SQL),
    (jobs.players_by_transfer_count, rankings.PLAYERS_BY_TRANSFER_COUNT_SQL),
    (jobs.coach_directory, rankings.COACH_DIRECTORY_SQL),
    (jobs.stadium_directory, rankings.STADIUM_DIRECTORY_SQL),
    (jobs.league_season_overview, rankings.LEAGUE_SEASON_OVERVIEW_SQL),
    (jobs.player_profile_cards, rankings.PLAYER_PROFILE_CARDS_SQL),
    (jobs.read_players, reads.READ_PLAYERS_SQL),
    (jobs.read_clubs, reads.READ_CLUBS_SQL),
    (jobs.read_leagues, reads.READ_LEAGUES_SQL),
    (jobs.read_matches, reads.READ_MATCHES_SQL),
    (jobs.read_market_values, reads.READ_MARKET_VALUES_SQL),
    (jobs.read_match_performances, reads.READ_MATCH_PERFORMANCES_SQL),
    (jobs.read_coaches, reads.READ_COACHES_SQL),
    (jobs.read_transfers, reads.READ_TRANSFERS_SQL),
    (jobs.league_standings, rankings.LEAGUE_STANDINGS_SQL),
    (jobs.club_squad_values, reports.CLUB_SQUAD_VALUES_SQL),
    (jobs.player_match_ratings, reports.PLAYER_MATCH_RATINGS_SQL),
    (jobs.club_transfer_balance, reports.CLUB_TRANSFER_BALANCE_SQL),
    (jobs.transfer_fee_vs_value, reports.TRANSFER_FEE_VS_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)

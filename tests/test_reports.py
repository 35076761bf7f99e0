"""Reports and reads on the small hand-built dataset, with name filters and odd rows."""

from __future__ import annotations

import datetime as dt

from matchday.operators import rankings, reads, reports
from tests.helpers import small_dataset


def test_players_in_league_keeps_players_without_club_or_position(spark):
    ds = small_dataset(spark)
    rows = reports.players_in_league(ds, "premier test", "22/23",
                                     as_of=dt.date(2024, 2, 28)).collect()
    # Leagues 0 and 2 both match the name; the repeated statistics row repeats.
    assert sorted(r.player_id for r in rows) == [0, 1, 1]
    zero = [r for r in rows if r.player_id == 0][0]
    assert zero.age == 23  # born 29 February 2000, birthday not reached on 28 February
    cup = reports.players_in_league(ds, "CUP", None).collect()
    assert [(r.player_id, r.club_name, r.position_name) for r in cup] == [(0, "Alpha FC",
                                                                            "Striker")]
    everyone = reports.players_in_league(ds).collect()
    assert len(everyone) == 5
    assert everyone[0].club_name is None  # NULL club names sort first


def test_top_scorers_keep_clubless_players_and_rank_nulls_last(spark):
    ds = small_dataset(spark)
    rows = {(r.league_id, r.rank): (r.player_id, r.goal_count, r.club_name)
            for r in reports.top_scorers(ds, n=10).collect()}
    assert rows[(0, 1)] == (0, 5, "Alpha FC") and rows[(0, 2)][0] == 1
    assert rows[(3, 1)] == (0, None, "Alpha FC")
    assert rows[(1, 1)] == (3, -1, None)  # player 3's club does not exist
    only = reports.top_scorers(ds, n=1).collect()
    assert sorted((r.league_id, r.rank) for r in only) == [(0, 1), (1, 1), (3, 1)]


def test_teams_in_league_ignores_clubless_and_unknown_clubs(spark):
    ds = small_dataset(spark)
    got = {(r.league_id, r.club_id) for r in reports.teams_in_league(ds).collect()}
    assert got == {(0, 0), (0, 1), (3, 0)}


def test_name_lookups_ignore_accents_and_keep_namesakes(spark):
    ds = small_dataset(spark)
    stats = reports.player_stats(ds, "IVO", "ibrahimovic").collect()
    assert [r.player_id for r in stats] == [1, 1]
    moves = reports.player_transfers(ds, None, "IBRAHIMOVIĆ").collect()
    assert [(r.from_club, r.to_club) for r in moves] == [("Alpha FC", "Beta United")]
    assert reports.players_without_stats(ds, "ana", None).collect()[0].player_id == 2
    assert sorted(r.player_id for r in reports.players_without_transfers(ds).collect()) == [2, 3]


def test_stadium_search_with_and_without_clubs(spark):
    ds = small_dataset(spark)
    rows = reports.stadium_stats(ds, "ARENA").collect()
    assert sorted(r.home_club_id for r in rows) == [0, 1]  # two clubs write '0.0'
    empty = reports.stadium_stats(ds, "emp_y").collect()
    assert [(r.stadium_id, r.home_club) for r in empty] == [(1, None)]


def test_valuation_history_skips_bad_dates(spark):
    ds = small_dataset(spark)
    rows = reports.player_market_value(ds, "zed", "zero").collect()
    assert [r.market_value_date for r in rows] == [dt.date(2017, 9, 8)] * 2
    assert {r.market_value for r in rows} == {None, rows[0].market_value or rows[1].market_value}


def test_reads_take_id_zero_and_key_frames(spark):
    ds = small_dataset(spark)
    assert [r.player_id for r in reads.read_players(ds, 0).collect()] == [0]
    keys = spark.createDataFrame([(0,), (3,)], "k long")
    assert sorted(r.player_id for r in reads.read_players(ds, keys).collect()) == [0, 3]
    assert len(reads.read_match_performances(ds, 0, 0).collect()) == 2
    assert [r.match_id for r in reads.read_matches(ds, 3).collect()] == [3]
    values = reads.read_market_values(ds, 0).collect()
    assert values[0].value_date is None and values[0].market_value_date == "Feb 30, 2021"


def test_rankings_on_small_rows(spark):
    ds = small_dataset(spark)
    counts = [(r.rank, r.league_id, r.player_count)
              for r in rankings.league_player_counts(ds).collect()]
    assert counts == [(1, 0, 2), (2, 1, 1), (3, 3, 1)]
    grouped = [(r.league_name, r.season_name, r.row_count)
               for r in rankings.league_performance_counts(ds).collect()]
    assert grouped[0] == ("Premier Test", "22/23", 3)
    standings = {(r.league_id, r.club_id): (r.played, r.won, r.points)
                 for r in rankings.league_standings(ds).collect()}
    assert standings == {(0, 0): (1, 1, 3), (0, 1): (1, 0, 0)}  # self-matches do not count

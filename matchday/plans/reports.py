"""Report, ranking and read jobs over a dataset folder.

Parameters of the underlying operators stay at their defaults: name filters
are off, so each job covers the whole tables. Ages count to the day the dataset
runs up to, so that a report gives the same rows whenever it runs; pass
``as_of`` for another day, or ``None`` for today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import careers, rankings, ratings, reads, reports
from matchday.sources import read_tables

# The day that the dataset runs up to.
DATASET_DAY = dt.date(2026, 1, 15)


def _ds(spark: SparkSession, data_dir: str, *names: str):
    return read_tables(spark, data_dir, names)


def players_in_league(spark: SparkSession, data_dir: str,
                      as_of: dt.date | None = DATASET_DAY) -> DataFrame:
    ds = _ds(spark, data_dir, "season_performance", "league", "player", "playing_position", "club")
    return reports.players_in_league(ds, as_of=as_of)


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.player_stats(_ds(spark, data_dir, "season_performance", "player", "league"))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir, "season_performance", "player", "league", "club")
    return reports.top_scorers(ds, n=10)


def teams_in_league(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir, "club", "player", "season_performance", "league")
    return reports.teams_in_league(ds)


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_results(_ds(spark, data_dir, "fixture", "club", "league"))


def coach_stats(spark: SparkSession, data_dir: str,
                as_of: dt.date | None = DATASET_DAY) -> DataFrame:
    return reports.coach_stats(_ds(spark, data_dir, "coach", "club"), as_of=as_of)


def stadium_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stadium_stats(_ds(spark, data_dir, "stadium", "club"))


def player_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.player_market_value(_ds(spark, data_dir, "market_value", "player"))


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.player_transfers(_ds(spark, data_dir, "transfer", "player", "club"))


def players_without_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.players_without_stats(_ds(spark, data_dir, "player", "season_performance"))


def players_without_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.players_without_transfers(_ds(spark, data_dir, "player", "transfer"))


def league_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.league_player_counts(_ds(spark, data_dir, "season_performance", "league"))


def league_performance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.league_performance_counts(_ds(spark, data_dir, "season_performance", "league"))


def league_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.league_match_counts(_ds(spark, data_dir, "fixture", "league"))


def players_by_valuation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.players_by_valuation_count(_ds(spark, data_dir, "market_value", "player"))


def players_by_transfer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.players_by_transfer_count(_ds(spark, data_dir, "transfer", "player"))


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.player_directory(_ds(spark, data_dir, "player"))


def coach_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.coach_directory(_ds(spark, data_dir, "coach"))


def stadium_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.stadium_directory(_ds(spark, data_dir, "stadium"))


def league_player_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.league_player_counts_approx(
        _ds(spark, data_dir, "season_performance", "league"))


def league_season_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir, "league", "season_performance", "fixture", "player", "club")
    return rankings.league_season_overview(ds)


def player_profile_cards(spark: SparkSession, data_dir: str,
                         as_of: dt.date | None = DATASET_DAY) -> DataFrame:
    ds = _ds(spark, data_dir, "player", "playing_position", "club", "season_performance",
             "market_value", "transfer")
    return rankings.player_profile_cards(ds, as_of=as_of)


def read_players(spark: SparkSession, data_dir: str,
                 as_of: dt.date | None = DATASET_DAY) -> DataFrame:
    return reads.read_players(_ds(spark, data_dir, "player"), as_of=as_of)


def read_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.read_clubs(_ds(spark, data_dir, "club"))


def read_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.read_leagues(_ds(spark, data_dir, "league"))


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.read_matches(_ds(spark, data_dir, "fixture"))


def read_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.read_market_values(_ds(spark, data_dir, "market_value"))


def read_match_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.read_match_performances(_ds(spark, data_dir, "match_performance"))


def read_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.read_coaches(_ds(spark, data_dir, "coach"))


def read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.read_transfers(_ds(spark, data_dir, "transfer"))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.league_standings(_ds(spark, data_dir, "fixture", "league", "club"))


def club_squad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.club_squad_values(_ds(spark, data_dir, "market_value", "player", "club"))


def player_match_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.player_match_ratings(_ds(spark, data_dir, "match_performance", "fixture"))


def club_transfer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.club_transfer_balance(_ds(spark, data_dir, "transfer", "club"))


def transfer_fee_vs_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transfer_fee_vs_value(_ds(spark, data_dir, "transfer", "market_value"))


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.player_club_spells(_ds(spark, data_dir, "transfer", "player"))


def club_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.club_strength_ratings(_ds(spark, data_dir, "fixture")["fixture"])

"""Plain table reads with optional key filters.

A key left ``None`` reads every row; id 0 is a real id. The key may also be a
DataFrame of keys, which filters by a semi join instead of a literal, so a
caller can read any set of rows in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import age_years, parse_value_date
from matchday.schema import Dataset

Key = int | DataFrame | None


def _filter(df: DataFrame, column: str, key: Key) -> DataFrame:
    if key is None:
        return df
    if isinstance(key, DataFrame):
        return df.join(key.select(F.col(key.columns[0]).alias(column)), column, "left_semi")
    return df.where(F.col(column) == F.lit(key))


def read_players(ds: Dataset, player_id: Key = None,
                 as_of: dt.date | str | None = None) -> DataFrame:
    """Player rows with ``age`` placed after the birth date."""
    return _filter(ds["player"], "player_id", player_id).select(
        "player_id", "first_name", "last_name", "dob", age_years("dob", as_of).alias("age"),
        "place_of_birth", "height_cm", "preferred_foot", "position_id", "country_abbr",
        "club_id")


READ_PLAYERS_SQL = """
SELECT player_id, first_name, last_name, dob,
       CAST(date_part('year', DATE '2026-01-15') - date_part('year', dob)
            - CASE WHEN '0115' < strftime(dob, '%m%d') THEN 1 ELSE 0 END
            AS INTEGER) AS age,
       place_of_birth, height_cm, preferred_foot, position_id, country_abbr, club_id
FROM player
"""


def read_clubs(ds: Dataset, club_id: Key = None) -> DataFrame:
    """Club rows with all columns as stored."""
    return _filter(ds["club"], "club_id", club_id).select(
        "club_id", "club_name", "country_abbr", "league_id", "stadium_id", "coach_id")


READ_CLUBS_SQL = "SELECT club_id, club_name, country_abbr, league_id, stadium_id, coach_id FROM club"


def read_leagues(ds: Dataset, league_id: Key = None) -> DataFrame:
    """League-season rows."""
    return _filter(ds["league"], "league_id", league_id).select(
        "league_id", "league_name", "season_name")


READ_LEAGUES_SQL = "SELECT league_id, league_name, season_name FROM league"


def read_matches(ds: Dataset, match_id: Key = None) -> DataFrame:
    """Fixture rows without the league column."""
    return _filter(ds["fixture"], "match_id", match_id).select(
        "match_id", "home_team_id", "away_team_id", "match_date", "home_score", "away_score",
        "home_result", "away_result")


READ_MATCHES_SQL = """
SELECT match_id, home_team_id, away_team_id, match_date, home_score, away_score,
       home_result, away_result FROM fixture
"""


def read_market_values(ds: Dataset, player_id: Key = None) -> DataFrame:
    """Valuation rows oldest first, with the date text and its parsed ``value_date``."""
    return (_filter(ds["market_value"], "player_id", player_id)
            .select("player_id", "market_value_date",
                    parse_value_date("market_value_date").alias("value_date"), "market_value")
            .orderBy("player_id", F.col("value_date").asc_nulls_first()))


READ_MARKET_VALUES_SQL = """
SELECT player_id, market_value_date,
       CAST(try_strptime(market_value_date, '%b %-d, %Y') AS DATE) AS value_date, market_value
FROM market_value
"""


def read_match_performances(ds: Dataset, match_id: Key = None,
                            player_id: Key = None) -> DataFrame:
    """Match performance rows filtered by match, player, both or neither."""
    df = _filter(ds["match_performance"], "match_id", match_id)
    return _filter(df, "player_id", player_id).select(
        "match_id", "player_id", "play_time", "performance_rating")


READ_MATCH_PERFORMANCES_SQL = """
SELECT match_id, player_id, play_time, performance_rating FROM match_performance
"""


def read_coaches(ds: Dataset, coach_id: Key = None) -> DataFrame:
    """Coach rows with all columns."""
    return _filter(ds["coach"], "coach_id", coach_id).select(
        "coach_id", "first_name", "last_name", "dob", "nationality", "club_id")


READ_COACHES_SQL = "SELECT coach_id, first_name, last_name, dob, nationality, club_id FROM coach"


def read_transfers(ds: Dataset, player_id: Key = None) -> DataFrame:
    """Transfer rows, filtered by player (not by transfer id)."""
    return _filter(ds["transfer"], "player_id", player_id).select(
        "transfer_id", "player_id", "old_club_id", "new_club_id", "transfer_date",
        "transfer_fee")


READ_TRANSFERS_SQL = """
SELECT transfer_id, player_id, old_club_id, new_club_id, transfer_date, transfer_fee
FROM transfer
"""

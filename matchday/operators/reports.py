"""Football reports: players of a league-season, statistics, top scorers,
clubs, match results, coach and stadium profiles, valuation and transfer
histories, players without statistics or transfers, squad values, match
ratings, transfer balances and fees against values.

Name, league and season parameters match ignoring case and accents; a
parameter left ``None`` drops its filter, which turns each report into a job
over the whole tables. Reports show a player's *current* club, also for past
seasons. Joins go from the small, filtered dimension to the facts by id, and
existence checks are semi joins, so no report fans out before it filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import age_years, fold, name_contains, name_equals, parse_value_date
from matchday.functions.ids import whole_number
from matchday.operators.common import fixed_size, rank_top_n_per_group, running_before
from matchday.schema import Dataset


def _leagues(ds: Dataset, league: str | None, season: str | None) -> DataFrame:
    return (ds["league"]
            .where(name_equals("league_name", league) & name_equals("season_name", season))
            .select("league_id", "league_name", "season_name"))


def _players(ds: Dataset, first: str | None, last: str | None, *cols: str) -> DataFrame:
    return (ds["player"]
            .where(name_equals("first_name", first) & name_equals("last_name", last))
            .select("player_id", *cols))


def players_in_league(ds: Dataset, league: str | None = None, season: str | None = None,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Players with statistics in a league-season, with age, position and current club.

    One row per statistics row whose league and player exist; ordered by club
    name then last name, ignoring case and accents, NULLs first.
    """
    stats = (ds["season_performance"].select("league_id", "player_id")
             .join(_leagues(ds, league, season).select("league_id"), "league_id", "left_semi"))
    players = ds["player"].select("player_id", "first_name", "last_name", "dob",
                                  "preferred_foot", "position_id", "club_id")
    positions = fixed_size(ds["playing_position"].select(
        "position_id", "position_name", "position_category"))
    clubs = ds["club"].select("club_id", "club_name")
    return (stats.join(players, "player_id")
            .join(positions, "position_id", "left")
            .join(clubs, "club_id", "left")
            .select("league_id", "player_id", "first_name", "last_name",
                    age_years("dob", as_of).alias("age"), "position_name",
                    "position_category", "preferred_foot", "club_name")
            .orderBy(fold("club_name").asc_nulls_first(), fold("last_name").asc_nulls_first()))


PLAYERS_IN_LEAGUE_SQL = """
SELECT sp.league_id, p.player_id, p.first_name, p.last_name,
       CAST(date_part('year', DATE '2026-01-15') - date_part('year', p.dob)
            - CASE WHEN '0115' < strftime(p.dob, '%m%d') THEN 1 ELSE 0 END
            AS INTEGER) AS age,
       pos.position_name, pos.position_category, p.preferred_foot, c.club_name
FROM season_performance sp
JOIN league l ON l.league_id = sp.league_id
JOIN player p ON p.player_id = sp.player_id
LEFT JOIN playing_position pos ON pos.position_id = p.position_id
LEFT JOIN club c ON c.club_id = p.club_id
"""


def player_stats(ds: Dataset, first: str | None = None, last: str | None = None) -> DataFrame:
    """A player's statistics per league-season, newest season (as text) first.

    Namesakes are all included; figures are shown as stored.
    """
    players = _players(ds, first, last, "first_name", "last_name")
    return (ds["season_performance"]
            .join(players, "player_id")
            .join(ds["league"].select("league_id", "league_name", "season_name"), "league_id")
            .select("player_id", "first_name", "last_name", "league_name", "season_name",
                    "appearance_count", "goal_count", "assist_count", "play_time")
            .orderBy(F.col("season_name").desc(), "player_id", "league_id"))


PLAYER_STATS_SQL = """
SELECT p.player_id, p.first_name, p.last_name, l.league_name, l.season_name,
       sp.appearance_count, sp.goal_count, sp.assist_count, sp.play_time
FROM season_performance sp
JOIN player p ON p.player_id = sp.player_id
JOIN league l ON l.league_id = sp.league_id
"""


def top_scorers(ds: Dataset, league: str | None = None, season: str | None = None,
                n: int = 10) -> DataFrame:
    """For each league-season, the ``n`` statistics rows with the most goals.

    Goals are not summed across rows. Ranks run 1, 2, 3 per league; ties break
    by player id and NULL goals rank last. Ranking happens on the statistics
    alone (a per-partition limit runs before the shuffle), and names and clubs
    are joined only to the kept rows.
    """
    stats = (ds["season_performance"]
             .select("league_id", "player_id", "goal_count", "assist_count", "appearance_count")
             .join(_leagues(ds, league, season).select("league_id"), "league_id", "left_semi")
             .join(ds["player"].select("player_id"), "player_id", "left_semi"))
    ranked = rank_top_n_per_group(
        stats, ["league_id"], [F.col("goal_count").desc_nulls_last(), F.col("player_id").asc()],
        n)
    players = ds["player"].select("player_id", "first_name", "last_name", "club_id")
    clubs = ds["club"].select("club_id", "club_name")
    return (ranked.join(players, "player_id")
            .join(clubs, "club_id", "left")
            .select("league_id", "rank", "player_id", "first_name", "last_name", "club_name",
                    "goal_count", "assist_count", "appearance_count"))


TOP_SCORERS_SQL = """
WITH ranked AS (
  SELECT sp.league_id, sp.player_id, sp.goal_count, sp.assist_count, sp.appearance_count,
         CAST(row_number() OVER (PARTITION BY sp.league_id
                                 ORDER BY sp.goal_count DESC NULLS LAST, sp.player_id) AS INTEGER)
           AS rank
  FROM season_performance sp
  WHERE sp.league_id IN (SELECT league_id FROM league)
    AND sp.player_id IN (SELECT player_id FROM player)
)
SELECT r.league_id, r.rank, r.player_id, p.first_name, p.last_name, c.club_name,
       r.goal_count, r.assist_count, r.appearance_count
FROM ranked r
JOIN player p ON p.player_id = r.player_id
LEFT JOIN club c ON c.club_id = p.club_id
WHERE r.rank <= 10
"""


def teams_in_league(ds: Dataset, league: str | None = None,
                    season: str | None = None) -> DataFrame:
    """Distinct current clubs of players with statistics in a league-season.

    ``club.league_id`` is ignored and clubless players add nothing. Pairs are
    made distinct before the club names are joined.
    """
    pairs = (ds["season_performance"].select("league_id", "player_id")
             .join(_leagues(ds, league, season).select("league_id"), "league_id", "left_semi")
             .join(ds["player"].select("player_id", "club_id").where(F.col("club_id").isNotNull()),
                   "player_id")
             .select("league_id", "club_id")
             .distinct())
    return (pairs.join(ds["club"].select("club_id", "club_name", "country_abbr"), "club_id")
            .select("league_id", "club_id", "club_name", "country_abbr")
            .orderBy(fold("club_name"), "club_id", "league_id"))


TEAMS_IN_LEAGUE_SQL = """
SELECT DISTINCT sp.league_id, c.club_id, c.club_name, c.country_abbr
FROM season_performance sp
JOIN league l ON l.league_id = sp.league_id
JOIN player p ON p.player_id = sp.player_id
JOIN club c ON c.club_id = p.club_id
"""


def match_results(ds: Dataset, league: str | None = None,
                  season: str | None = None) -> DataFrame:
    """A league-season's fixtures with both club names, scores and results, by date.

    Fixtures without a league, or with an unknown league or club, never appear.
    """
    clubs = ds["club"].select("club_id", "club_name")
    home = clubs.select(F.col("club_id").alias("home_team_id"),
                        F.col("club_name").alias("home_team"))
    away = clubs.select(F.col("club_id").alias("away_team_id"),
                        F.col("club_name").alias("away_team"))
    return (ds["fixture"]
            .join(_leagues(ds, league, season).select("league_id"), "league_id", "left_semi")
            .join(home, "home_team_id")
            .join(away, "away_team_id")
            .select("league_id", "match_id", "match_date", "home_team", "home_score",
                    "away_team", "away_score", "home_result", "away_result")
            .orderBy("match_date", "match_id"))


MATCH_RESULTS_SQL = """
SELECT f.league_id, f.match_id, f.match_date, h.club_name AS home_team, f.home_score,
       a.club_name AS away_team, f.away_score, f.home_result, f.away_result
FROM fixture f
JOIN league l ON l.league_id = f.league_id
JOIN club h ON h.club_id = f.home_team_id
JOIN club a ON a.club_id = f.away_team_id
"""


def coach_stats(ds: Dataset, first: str | None = None, last: str | None = None,
                as_of: dt.date | str | None = None) -> DataFrame:
    """Coach profiles with age and the name of the club in ``coach.club_id``."""
    clubs = ds["club"].select(F.col("club_id"), F.col("club_name").alias("current_club"))
    return (ds["coach"]
            .where(name_equals("first_name", first) & name_equals("last_name", last))
            .join(clubs, "club_id", "left")
            .select("coach_id", "first_name", "last_name", "dob",
                    age_years("dob", as_of).alias("age"), "nationality", "current_club"))


COACH_STATS_SQL = """
SELECT co.coach_id, co.first_name, co.last_name, co.dob,
       CAST(date_part('year', DATE '2026-01-15') - date_part('year', co.dob)
            - CASE WHEN '0115' < strftime(co.dob, '%m%d') THEN 1 ELSE 0 END
            AS INTEGER) AS age,
       co.nationality, c.club_name AS current_club
FROM coach co LEFT JOIN club c ON c.club_id = co.club_id
"""


def stadium_stats(ds: Dataset, text: str | None = None) -> DataFrame:
    """Stadiums whose name contains ``text``, one row per club playing there.

    A stadium without clubs gives one row with NULL club columns. A club plays
    at a stadium when its stadium id text is that whole number.
    """
    clubs = (ds["club"]
             .select(whole_number("stadium_id").alias("stadium_id"),
                     F.col("club_id").alias("home_club_id"),
                     F.col("club_name").alias("home_club"))
             .where(F.col("stadium_id").isNotNull()))
    return (ds["stadium"]
            .where(name_contains("stadium_name", text))
            .join(clubs, "stadium_id", "left")
            .select("stadium_id", "stadium_name", "capacity", "city", "country",
                    "phone_number", "home_club_id", "home_club"))


STADIUM_STATS_SQL = """
SELECT s.stadium_id, s.stadium_name, s.capacity, s.city, s.country, s.phone_number,
       c.club_id AS home_club_id, c.club_name AS home_club
FROM stadium s
LEFT JOIN club c
  ON regexp_full_match(trim(c.stadium_id), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
 AND TRY_CAST(trim(c.stadium_id) AS DECIMAL(38, 10)) = s.stadium_id
"""


def player_market_value(ds: Dataset, first: str | None = None,
                        last: str | None = None) -> DataFrame:
    """A player's valuation history, newest first; unparsable dates are left out."""
    players = _players(ds, first, last, "first_name", "last_name")
    return (ds["market_value"]
            .select("player_id", parse_value_date("market_value_date").alias("market_value_date"),
                    "market_value")
            .where(F.col("market_value_date").isNotNull())
            .join(players, "player_id")
            .select("player_id", "first_name", "last_name", "market_value_date", "market_value")
            .orderBy(F.col("market_value_date").desc(), "player_id", "market_value"))


PLAYER_MARKET_VALUE_SQL = """
SELECT p.player_id, p.first_name, p.last_name,
       CAST(try_strptime(mv.market_value_date, '%b %-d, %Y') AS DATE) AS market_value_date,
       mv.market_value
FROM market_value mv JOIN player p ON p.player_id = mv.player_id
WHERE try_strptime(mv.market_value_date, '%b %-d, %Y') IS NOT NULL
"""


def player_transfers(ds: Dataset, first: str | None = None,
                     last: str | None = None) -> DataFrame:
    """A player's transfers with old and new club names, newest first.

    The new club must exist; an unknown or NULL old club shows as NULL.
    """
    players = _players(ds, first, last, "first_name", "last_name")
    clubs = ds["club"].select("club_id", "club_name")
    old = clubs.select(F.col("club_id").alias("old_club_id"), F.col("club_name").alias("from_club"))
    new = clubs.select(F.col("club_id").alias("new_club_id"), F.col("club_name").alias("to_club"))
    return (ds["transfer"]
            .join(players, "player_id")
            .join(new, "new_club_id")
            .join(old, "old_club_id", "left")
            .select("transfer_id", "player_id", "first_name", "last_name", "from_club",
                    "to_club", "transfer_date", "transfer_fee")
            .orderBy(F.col("transfer_date").desc(), F.col("transfer_id")))


PLAYER_TRANSFERS_SQL = """
SELECT t.transfer_id, t.player_id, p.first_name, p.last_name, o.club_name AS from_club,
       n.club_name AS to_club, t.transfer_date, t.transfer_fee
FROM transfer t
JOIN player p ON p.player_id = t.player_id
JOIN club n ON n.club_id = t.new_club_id
LEFT JOIN club o ON o.club_id = t.old_club_id
"""

_PROFILE = ("player_id", "first_name", "last_name", "dob", "place_of_birth", "height_cm",
            "preferred_foot")


def players_without_stats(ds: Dataset, first: str | None = None,
                          last: str | None = None) -> DataFrame:
    """Bare profiles of players with no season statistics at all, decided per player."""
    return (_players(ds, first, last, *_PROFILE[1:])
            .join(ds["season_performance"].select("player_id"), "player_id", "left_anti")
            .select(*_PROFILE))


PLAYERS_WITHOUT_STATS_SQL = """
SELECT player_id, first_name, last_name, dob, place_of_birth, height_cm, preferred_foot
FROM player p
WHERE NOT EXISTS (SELECT 1 FROM season_performance sp WHERE sp.player_id = p.player_id)
"""


def players_without_transfers(ds: Dataset, first: str | None = None,
                              last: str | None = None) -> DataFrame:
    """Bare profiles of players with no transfers at all, decided per player."""
    return (_players(ds, first, last, *_PROFILE[1:])
            .join(ds["transfer"].select("player_id"), "player_id", "left_anti")
            .select(*_PROFILE))


PLAYERS_WITHOUT_TRANSFERS_SQL = """
SELECT player_id, first_name, last_name, dob, place_of_birth, height_cm, preferred_foot
FROM player p
WHERE NOT EXISTS (SELECT 1 FROM transfer t WHERE t.player_id = p.player_id)
"""


def club_squad_values(ds: Dataset) -> DataFrame:
    """Each club's current squad and its market value.

    ``squad_size`` counts players whose current club it is; ``valued_players``
    those with at least one usable valuation (a value and a real date);
    ``squad_value`` sums each player's latest valuation (the highest value on
    the latest date). The latest valuation is one partial aggregate per
    player; clubs without players are left out.
    """
    latest = (ds["market_value"]
              .select("player_id", parse_value_date("market_value_date").alias("value_date"),
                      "market_value")
              .where(F.col("value_date").isNotNull() & F.col("market_value").isNotNull())
              .groupBy("player_id")
              .agg(F.max_by("market_value", F.struct("value_date", "market_value"))
                   .alias("latest_value")))
    squads = (ds["player"].select("player_id", "club_id").where(F.col("club_id").isNotNull())
              .join(latest, "player_id", "left")
              .groupBy("club_id")
              .agg(F.count(F.lit(1)).alias("squad_size"),
                   F.count("latest_value").alias("valued_players"),
                   F.sum("latest_value").alias("squad_value")))
    return (squads.join(ds["club"].select("club_id", "club_name"), "club_id")
            .select("club_id", "club_name", "squad_size", "valued_players",
                    F.coalesce(F.col("squad_value"), F.lit(0)).cast("decimal(25,2)")
                    .alias("squad_value")))


CLUB_SQUAD_VALUES_SQL = """
WITH v AS (
  SELECT player_id, CAST(try_strptime(market_value_date, '%b %-d, %Y') AS DATE) AS d,
         market_value
  FROM market_value
  WHERE market_value IS NOT NULL AND try_strptime(market_value_date, '%b %-d, %Y') IS NOT NULL
), latest AS (
  SELECT player_id, max(market_value) AS latest_value
  FROM (SELECT *, max(d) OVER (PARTITION BY player_id) AS last_d FROM v)
  WHERE d = last_d GROUP BY player_id
)
SELECT c.club_id, c.club_name, count(*) AS squad_size, count(l.latest_value) AS valued_players,
       CAST(coalesce(sum(l.latest_value), 0) AS DECIMAL(25, 2)) AS squad_value
FROM player p JOIN club c ON c.club_id = p.club_id
LEFT JOIN latest l ON l.player_id = p.player_id
GROUP BY c.club_id, c.club_name
"""


def player_match_ratings(ds: Dataset) -> DataFrame:
    """Per player and league-season: matches played, minutes and average rating.

    Built from match performances whose fixture exists and has a league;
    exact repeated rows count once. The average is over non-NULL ratings.
    Repeats are removed and figures summed with partial aggregation after one
    join of performances to fixtures by match id.
    """
    perf = ds["match_performance"].distinct()
    fixtures = (ds["fixture"].select("match_id", "league_id")
                .where(F.col("league_id").isNotNull()))
    return (perf.join(fixtures, "match_id")
            .groupBy("player_id", "league_id")
            .agg(F.count_distinct("match_id").alias("matches"),
                 F.sum("play_time").cast("bigint").alias("minutes"),
                 (F.sum("performance_rating").cast("double")
                  / F.count("performance_rating")).alias("avg_rating")))


PLAYER_MATCH_RATINGS_SQL = """
WITH p AS (SELECT DISTINCT * FROM match_performance)
SELECT p.player_id, f.league_id, count(DISTINCT p.match_id) AS matches,
       CAST(sum(p.play_time) AS BIGINT) AS minutes,
       CAST(sum(p.performance_rating) AS DOUBLE) / count(p.performance_rating) AS avg_rating
FROM p JOIN fixture f ON f.match_id = p.match_id
WHERE f.league_id IS NOT NULL
GROUP BY p.player_id, f.league_id
"""


def club_transfer_balance(ds: Dataset) -> DataFrame:
    """Per club and calendar year: fees paid and received, and undisclosed transfers.

    A transfer counts for its new club as incoming and for its old club as
    outgoing. A NULL fee is undisclosed and adds nothing; transfers with a negative
    fee are left out. Fees are summed before the clubs are looked up, so a club
    with a large share of the transfers costs a row per partition.
    """
    fee = F.col("transfer_fee")
    sides = F.array(F.struct(F.col("new_club_id").alias("club_id"), F.lit(True).alias("incoming")),
                    F.struct(F.col("old_club_id").alias("club_id"), F.lit(False).alias("incoming")))
    moves = (ds["transfer"].where(fee.isNull() | (fee >= 0))
             .select(F.year("transfer_date").alias("year"), fee, F.inline(sides))
             .where(F.col("club_id").isNotNull()))

    def total(side):
        return F.coalesce(F.sum(F.when(side, fee)), F.lit(0)).cast("decimal(25,2)")

    incoming, outgoing = F.col("incoming"), ~F.col("incoming")
    sums = moves.groupBy("club_id", "year").agg(
        total(incoming).alias("paid"), total(outgoing).alias("received"),
        F.count_if(incoming & fee.isNull()).alias("undisclosed_in"),
        F.count_if(outgoing & fee.isNull()).alias("undisclosed_out"))
    return (sums.join(ds["club"].select("club_id"), "club_id", "left_semi")
            .select("club_id", "year", "paid", "received",
                    (F.col("received") - F.col("paid")).cast("decimal(25,2)").alias("balance"),
                    "undisclosed_in", "undisclosed_out"))


CLUB_TRANSFER_BALANCE_SQL = """
WITH side AS (
  SELECT new_club_id AS club_id, year(transfer_date) AS year, transfer_fee AS paid,
         0 AS received, transfer_fee IS NULL AS hidden_in, false AS hidden_out
  FROM transfer WHERE coalesce(transfer_fee, 0) >= 0
  UNION ALL
  SELECT old_club_id, year(transfer_date), 0, transfer_fee, false, transfer_fee IS NULL
  FROM transfer WHERE coalesce(transfer_fee, 0) >= 0
)
SELECT club_id, year, coalesce(sum(paid), 0) AS paid, coalesce(sum(received), 0) AS received,
       coalesce(sum(received), 0) - coalesce(sum(paid), 0) AS balance,
       count(*) FILTER (hidden_in) AS undisclosed_in, count(*) FILTER (hidden_out) AS undisclosed_out
FROM side WHERE club_id IN (SELECT club_id FROM club)
GROUP BY club_id, year
"""


def transfer_fee_vs_value(ds: Dataset) -> DataFrame:
    """Each transfer with the player's latest valuation on or before its date.

    Valuations without a value or a real date are not used; of several on one day
    the highest counts. ``difference`` is the fee minus the value, NULL if either
    is missing. Valuations and transfers are merged into one timeline per
    player, which may span many tasks, so nothing is paired with all of a
    player's valuations.
    """
    transfers = ds["transfer"].select("transfer_id", "player_id", "transfer_date", "transfer_fee",
                                      F.col("transfer_date").alias("_day"), F.lit(1).alias("_kind"))
    valuations = (ds["market_value"]
                  .select("player_id", parse_value_date("market_value_date").alias("_day"),
                          "market_value")
                  .dropna()
                  .groupBy("player_id", "_day").agg(F.max("market_value").alias("market_value"))
                  .select("player_id", "_day", F.lit(0).alias("_kind"),
                          F.struct(F.col("_day").alias("value_date"), "market_value")
                          .alias("_valuation")))
    timeline = transfers.unionByName(valuations, allowMissingColumns=True)
    valued = running_before(timeline, ["player_id"], ["_day", "_kind", "transfer_id"], "_valuation",
                            "_latest", how="last")
    return (valued.where(F.col("_kind") == 1)
            .select("transfer_id", "player_id", "transfer_date", "transfer_fee", "_latest.value_date",
                    "_latest.market_value",
                    (F.col("transfer_fee") - F.col("_latest.market_value"))
                    .cast("decimal(16,2)").alias("difference")))


TRANSFER_FEE_VS_VALUE_SQL = """
WITH v AS (
  SELECT player_id, CAST(try_strptime(market_value_date, '%b %-d, %Y') AS DATE) AS value_date,
         max(market_value) AS market_value
  FROM market_value
  WHERE market_value IS NOT NULL AND try_strptime(market_value_date, '%b %-d, %Y') IS NOT NULL
  GROUP BY ALL
)
SELECT t.transfer_id, t.player_id, t.transfer_date, t.transfer_fee, v.value_date, v.market_value,
       t.transfer_fee - v.market_value AS difference
FROM transfer t ASOF LEFT JOIN v
  ON v.player_id = t.player_id AND t.transfer_date >= v.value_date
"""

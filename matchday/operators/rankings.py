"""Counts, rankings, directories and per-entity summaries.

Counting always aggregates the fact table by id first (a partial aggregate
runs before the shuffle, so a hot key costs one row per partition) and joins
names onto the much smaller result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import age_years, fold
from matchday.operators.common import count_by, fixed_size, top_n
from matchday.schema import Dataset


def _of_existing_leagues(ds: Dataset, counts: DataFrame) -> DataFrame:
    """Drop leagues that do not exist from rows already counted per league, so that a
    league with many rows is never gathered in one task."""
    return counts.join(ds["league"].select("league_id"), "league_id", "left_semi")


def league_player_counts(ds: Dataset, n: int = 20) -> DataFrame:
    """League-seasons ranked by distinct players with statistics there; top ``n``.

    Ties break by league id. Players need not exist in ``player``.
    """
    counts = _of_existing_leagues(ds, ds["season_performance"].groupBy("league_id")
                                  .agg(F.count_distinct("player_id").alias("player_count")))
    ranked = top_n(counts, [F.col("player_count").desc(), F.col("league_id").asc()], n)
    return (ranked.join(ds["league"].select("league_id", "league_name", "season_name"),
                        "league_id")
            .select(F.col("rank").cast("int"), "league_id", "league_name", "season_name",
                    "player_count"))


LEAGUE_PLAYER_COUNTS_SQL = """
WITH c AS (
  SELECT sp.league_id, count(DISTINCT sp.player_id) AS player_count
  FROM season_performance sp WHERE sp.league_id IN (SELECT league_id FROM league)
  GROUP BY sp.league_id
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY player_count DESC, league_id) AS INTEGER) AS rank
  FROM c
)
SELECT r.rank, r.league_id, l.league_name, l.season_name, r.player_count
FROM r JOIN league l USING (league_id) WHERE r.rank <= 20
"""


def league_performance_counts(ds: Dataset, n: int = 10) -> DataFrame:
    """League names and seasons ranked by statistics rows; top ``n``.

    Names equal ignoring case and accents form one group, shown in the
    spelling of the group's lowest league id; ties break by that id.
    """
    per_league = count_by(ds["season_performance"].select("league_id"), ["league_id"],
                          "row_count")
    grouped = (per_league
               .join(ds["league"].select("league_id", "league_name", "season_name"), "league_id")
               .groupBy(fold("league_name").alias("name_key"), F.col("season_name"))
               .agg(F.sum("row_count").alias("row_count"),
                    F.min("league_id").alias("first_league_id"),
                    F.min_by("league_name", "league_id").alias("league_name")))
    ranked = top_n(grouped, [F.col("row_count").desc(), F.col("first_league_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "league_name", "season_name",
                         F.col("row_count").cast("bigint"))


LEAGUE_PERFORMANCE_COUNTS_SQL = """
WITH g AS (
  SELECT strip_accents(lower(nfc_normalize(l.league_name))) AS k, l.season_name,
         count(*) AS row_count, min(l.league_id) AS first_id,
         arg_min(l.league_name, l.league_id) AS league_name
  FROM season_performance sp JOIN league l ON l.league_id = sp.league_id
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY row_count DESC, first_id) AS INTEGER) AS rank FROM g
)
SELECT rank, league_name, season_name, CAST(row_count AS BIGINT) AS row_count
FROM r WHERE rank <= 10
"""


def league_match_counts(ds: Dataset) -> DataFrame:
    """Fixtures per existing league-season that has any, largest first."""
    counts = count_by(ds["fixture"].select("league_id").where(F.col("league_id").isNotNull()),
                      ["league_id"], "match_count")
    return (counts.join(ds["league"].select("league_id", "league_name", "season_name"),
                        "league_id")
            .select("league_id", "league_name", "season_name", "match_count")
            .orderBy(F.col("match_count").desc(), "league_id"))


LEAGUE_MATCH_COUNTS_SQL = """
SELECT l.league_id, l.league_name, l.season_name, count(*) AS match_count
FROM fixture f JOIN league l ON l.league_id = f.league_id
GROUP BY ALL
"""


def _top_players_by_count(ds: Dataset, table: str, count_name: str, n: int) -> DataFrame:
    counts = (count_by(ds[table].select("player_id"), ["player_id"], count_name)
              .join(ds["player"].select("player_id"), "player_id", "left_semi"))
    ranked = top_n(counts, [F.col(count_name).desc(), F.col("player_id").asc()], n)
    return ranked.join(ds["player"].select("player_id", "first_name", "last_name"), "player_id")


def players_by_valuation_count(ds: Dataset, n: int = 20) -> DataFrame:
    """The ``n`` existing players with the most valuation rows (the count is not shown)."""
    return (_top_players_by_count(ds, "market_value", "valuations", n)
            .select(F.col("rank").cast("int"), "player_id", "first_name", "last_name"))


PLAYERS_BY_VALUATION_COUNT_SQL = """
WITH c AS (
  SELECT mv.player_id, count(*) AS n FROM market_value mv
  WHERE mv.player_id IN (SELECT player_id FROM player) GROUP BY 1
), r AS (SELECT *, CAST(row_number() OVER (ORDER BY n DESC, player_id) AS INTEGER) AS rank FROM c)
SELECT r.rank, p.player_id, p.first_name, p.last_name
FROM r JOIN player p USING (player_id) WHERE r.rank <= 20
"""


def players_by_transfer_count(ds: Dataset, n: int = 20) -> DataFrame:
    """The ``n`` existing players with the most transfers."""
    return (_top_players_by_count(ds, "transfer", "transfer_count", n)
            .select(F.col("rank").cast("int"), "player_id", "first_name", "last_name",
                    "transfer_count"))


PLAYERS_BY_TRANSFER_COUNT_SQL = """
WITH c AS (
  SELECT t.player_id, count(*) AS transfer_count FROM transfer t
  WHERE t.player_id IN (SELECT player_id FROM player) GROUP BY 1
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY transfer_count DESC, player_id) AS INTEGER) AS rank
  FROM c
)
SELECT r.rank, p.player_id, p.first_name, p.last_name, r.transfer_count
FROM r JOIN player p USING (player_id) WHERE r.rank <= 20
"""


def player_directory(ds: Dataset, n: int = 20) -> DataFrame:
    """The first ``n`` players by last name (ignoring case and accents), then id."""
    players = ds["player"].select("player_id", "first_name", "last_name")
    ranked = top_n(players, [fold("last_name").asc(), F.col("player_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "player_id", "first_name", "last_name")


def coach_directory(ds: Dataset) -> DataFrame:
    """All coaches by last name (ignoring case and accents), then id."""
    return (ds["coach"].select("coach_id", "first_name", "last_name")
            .orderBy(fold("last_name"), "coach_id"))


COACH_DIRECTORY_SQL = "SELECT coach_id, first_name, last_name FROM coach"


def stadium_directory(ds: Dataset) -> DataFrame:
    """All stadiums by name (ignoring case and accents), then id, with their city."""
    return (ds["stadium"].select("stadium_id", "stadium_name", "city")
            .orderBy(fold("stadium_name"), "stadium_id"))


STADIUM_DIRECTORY_SQL = "SELECT stadium_id, stadium_name, city FROM stadium"


def league_player_counts_approx(ds: Dataset, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct players with statistics for every league-season.

    HyperLogLog++ sketches are merged map-side, so memory per league is fixed
    however many players it has; ``relative_error`` is the sketch's standard
    error.
    """
    return _of_existing_leagues(ds, ds["season_performance"].groupBy("league_id").agg(
        F.approx_count_distinct("player_id", relative_error)
        .cast("double").alias("approx_player_count")))


def league_season_overview(ds: Dataset) -> DataFrame:
    """One row per league: players, statistics rows, fixtures, played fixtures, clubs.

    Each figure is an aggregate by league id joined to ``league``; leagues with
    nothing get zeros.
    """
    stats = ds["season_performance"].select("league_id", "player_id")
    players = stats.groupBy("league_id").agg(
        F.count_distinct("player_id").alias("players"),
        F.count(F.lit(1)).alias("stat_rows"))
    fixtures = (ds["fixture"].select("league_id", "home_score", "away_score")
                .groupBy("league_id")
                .agg(F.count(F.lit(1)).alias("fixtures"),
                     F.count_if(F.col("home_score").isNotNull()
                                & F.col("away_score").isNotNull()).alias("played")))
    clubs = (stats
             .join(ds["player"].select("player_id", "club_id").where(F.col("club_id").isNotNull()),
                   "player_id")
             .join(ds["club"].select("club_id"), "club_id", "left_semi")
             .select("league_id", "club_id").distinct()
             .groupBy("league_id").agg(F.count(F.lit(1)).alias("clubs")))
    zero = F.lit(0).cast("bigint")
    return (ds["league"].select("league_id", "league_name", "season_name")
            .join(players, "league_id", "left")
            .join(fixtures, "league_id", "left")
            .join(clubs, "league_id", "left")
            .select("league_id", "league_name", "season_name",
                    *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                      for c in ("players", "stat_rows", "fixtures", "played", "clubs")]))


LEAGUE_SEASON_OVERVIEW_SQL = """
SELECT l.league_id, l.league_name, l.season_name,
       coalesce((SELECT count(DISTINCT player_id) FROM season_performance s
                 WHERE s.league_id = l.league_id), 0)::BIGINT AS players,
       coalesce((SELECT count(*) FROM season_performance s
                 WHERE s.league_id = l.league_id), 0)::BIGINT AS stat_rows,
       coalesce((SELECT count(*) FROM fixture f WHERE f.league_id = l.league_id), 0)::BIGINT
         AS fixtures,
       coalesce((SELECT count(*) FROM fixture f WHERE f.league_id = l.league_id
                   AND f.home_score IS NOT NULL AND f.away_score IS NOT NULL), 0)::BIGINT
         AS played,
       coalesce((SELECT count(DISTINCT c.club_id) FROM season_performance s
                 JOIN player p ON p.player_id = s.player_id
                 JOIN club c ON c.club_id = p.club_id
                 WHERE s.league_id = l.league_id), 0)::BIGINT AS clubs
FROM league l
"""


def player_profile_cards(ds: Dataset, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per player: age, position, current club and counts of seasons,
    valuations and transfers (repeats included, 0 if none)."""
    seasons = count_by(ds["season_performance"].select("player_id"), ["player_id"], "seasons")
    values = count_by(ds["market_value"].select("player_id"), ["player_id"], "valuations")
    moves = count_by(ds["transfer"].select("player_id"), ["player_id"], "transfers")
    positions = fixed_size(ds["playing_position"].select("position_id", "position_name"))
    clubs = ds["club"].select("club_id", "club_name")
    zero = F.lit(0).cast("bigint")
    return (ds["player"].select("player_id", "first_name", "last_name", "dob", "position_id",
                                "club_id")
            .join(positions, "position_id", "left")
            .join(clubs, "club_id", "left")
            .join(seasons, "player_id", "left")
            .join(values, "player_id", "left")
            .join(moves, "player_id", "left")
            .select("player_id", "first_name", "last_name", age_years("dob", as_of).alias("age"),
                    "position_name", "club_name",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ("seasons", "valuations", "transfers")]))


PLAYER_PROFILE_CARDS_SQL = """
SELECT p.player_id, p.first_name, p.last_name,
       CAST(date_part('year', DATE '2026-01-15') - date_part('year', p.dob)
            - CASE WHEN '0115' < strftime(p.dob, '%m%d') THEN 1 ELSE 0 END
            AS INTEGER) AS age,
       pos.position_name, c.club_name,
       coalesce((SELECT count(*) FROM season_performance s WHERE s.player_id = p.player_id), 0)
         ::BIGINT AS seasons,
       coalesce((SELECT count(*) FROM market_value m WHERE m.player_id = p.player_id), 0)
         ::BIGINT AS valuations,
       coalesce((SELECT count(*) FROM transfer t WHERE t.player_id = p.player_id), 0)
         ::BIGINT AS transfers
FROM player p
LEFT JOIN playing_position pos ON pos.position_id = p.position_id
LEFT JOIN club c ON c.club_id = p.club_id
"""


def league_standings(ds: Dataset) -> DataFrame:
    """A table per league-season: each club's played, won, drawn and lost fixtures,
    goals for and against, goal difference and points (3 a win, 1 a draw).

    Only played fixtures (both scores present) of existing leagues between two
    different clubs count; the outcome comes from the scores. Each fixture becomes one row per side and
    the sides are summed per (league, club) with partial aggregation, so a
    league holding many fixtures costs one row per club and partition.
    """
    played = (ds["fixture"]
              .where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                     & F.col("league_id").isNotNull()
                     & (F.col("home_team_id") != F.col("away_team_id"))))
    sides = played.select(
        "league_id",
        F.explode(F.array(
            F.struct(F.col("home_team_id").alias("club_id"), F.col("home_score").alias("gf"),
                     F.col("away_score").alias("ga")),
            F.struct(F.col("away_team_id").alias("club_id"), F.col("away_score").alias("gf"),
                     F.col("home_score").alias("ga")))).alias("s")).select("league_id", "s.*")
    table = sides.groupBy("league_id", "club_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"))
    return (_of_existing_leagues(ds, table)
            .join(ds["club"].select("club_id", "club_name"), "club_id", "left")
            .select("league_id", "club_id", "club_name", "played", "won", "drawn", "lost",
                    "goals_for", "goals_against",
                    (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
                    (F.col("won") * 3 + F.col("drawn")).alias("points"))
            .orderBy("league_id", F.col("points").desc(), F.col("goal_difference").desc(),
                     F.col("goals_for").desc(), "club_id"))


LEAGUE_STANDINGS_SQL = """
WITH p AS (
  SELECT f.* FROM fixture f
  WHERE f.home_score IS NOT NULL AND f.away_score IS NOT NULL
    AND f.home_team_id <> f.away_team_id
    AND f.league_id IN (SELECT league_id FROM league)
), s AS (
  SELECT league_id, home_team_id AS club_id, home_score AS gf, away_score AS ga FROM p
  UNION ALL
  SELECT league_id, away_team_id, away_score, home_score FROM p
), t AS (
  SELECT league_id, club_id, count(*) AS played, count_if(gf > ga) AS won,
         count_if(gf = ga) AS drawn, count_if(gf < ga) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM s GROUP BY ALL
)
SELECT t.league_id, t.club_id, c.club_name, played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_difference, won * 3 + drawn AS points
FROM t LEFT JOIN club c ON c.club_id = t.club_id
"""

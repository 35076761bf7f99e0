"""Jobs between two seasons: opening the next one and settling who coaches whom.

The ``(spark, data_dir)`` forms publish the changed tables in a fresh snapshot
store and return one row per club.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import changes
from matchday.plans.changes import fresh_store, publish_change, source_paths
from matchday.sources import read_tables


def open_next_season(spark: SparkSession, data_dir: str, old_season: str = "25/26",
                     new_season: str = "26/27") -> DataFrame:
    """Repeat all competitions of the old season for the new one and move their clubs."""
    ds = read_tables(spark, data_dir)
    change = changes.open_next_season(ds, old_season, new_season)
    return publish_change(fresh_store(spark, "open_next_season"), change, source_paths(data_dir, ds))


def assign_club_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each club the coach who names it, and leave it only that one."""
    ds = read_tables(spark, data_dir)
    return publish_change(fresh_store(spark, "assign_club_coaches"),
                          changes.assign_club_coaches(ds), source_paths(data_dir, ds))


OPEN_NEXT_SEASON_SQL = """
WITH named AS (
  SELECT *, strip_accents(lower(nfc_normalize(league_name))) AS name FROM league
), old AS (
  SELECT *, row_number() OVER (ORDER BY league_id) AS seq,
         row_number() OVER (PARTITION BY name ORDER BY league_id) AS nth
  FROM named WHERE season_name = '25/26'
), new AS (
  SELECT name, min(league_id) AS league_id FROM (
    SELECT name, league_id FROM named WHERE season_name = '26/27'
    UNION ALL
    SELECT name, (SELECT max(league_id) FROM league) + seq FROM old
    WHERE nth = 1 AND name NOT IN (SELECT name FROM named WHERE season_name = '26/27'))
  GROUP BY name
)
SELECT c.club_id, coalesce(n.league_id, c.league_id) AS league_id,
       n.league_id IS NOT NULL AS moved
FROM club c LEFT JOIN old o ON o.league_id = c.league_id LEFT JOIN new n ON n.name = o.name
"""

ASSIGN_CLUB_COACHES_SQL = """
WITH named AS (SELECT club_id, min(coach_id) AS coach_id FROM coach GROUP BY club_id)
SELECT c.club_id, n.coach_id,
       n.coach_id IS DISTINCT FROM TRY_CAST(TRY_CAST(c.coach_id AS DECIMAL(38, 1)) AS BIGINT)
         AS changed
FROM club c LEFT JOIN named n ON n.club_id = c.club_id
"""

"""Players' careers as unbroken stays at clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.common import running_before
from matchday.schema import Dataset


def player_club_spells(ds: Dataset) -> DataFrame:
    """``player_id, spell_no, club_id, start_date, end_date`` of every stay, the oldest first.

    Moves follow one another by date and then id. The first one tells where the player
    was before; later old clubs are ignored, and a move to the present club starts
    nothing. A stay ends on the day of the next move. Players who never moved have one
    stay at their club, if they have one, without dates.
    """
    moves = ds["transfer"].select("player_id", "transfer_date", "transfer_id", "old_club_id", "new_club_id")
    order = ["transfer_date", "transfer_id"]
    placed = running_before(moves, ["player_id"], order, "new_club_id", "latest", how="last")
    came_from = F.coalesce("latest", "old_club_id")
    first = placed.where(F.col("latest").isNull() & F.col("old_club_id").isNotNull()).select(
        "player_id", F.lit(0).alias("moved"), F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("bigint").alias("transfer_id"), F.col("old_club_id").alias("club_id"))
    later = placed.where(~came_from.eqNullSafe(F.col("new_club_id"))).select(
        "player_id", F.lit(1).alias("moved"), F.col("transfer_date").alias("start_date"), "transfer_id",
        F.col("new_club_id").alias("club_id"))
    stays = first.unionByName(later).withColumn("one", F.lit(1))
    numbered = running_before(stays, ["player_id"], ["moved", "start_date", "transfer_id"], "one", "earlier").select(
        "player_id", (F.col("earlier") + 1).cast("int").alias("spell_no"), "club_id", "start_date")
    ends = numbered.select("player_id", (F.col("spell_no") - 1).alias("spell_no"), F.col("start_date").alias("end_date"))
    unmoved = ds["player"].where(F.col("club_id").isNotNull()).join(moves, "player_id", "left_anti").select(
        "player_id", F.lit(1).alias("spell_no"), "club_id", F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"))
    return numbered.join(ends, ["player_id", "spell_no"], "left").unionByName(unmoved)


PLAYER_CLUB_SPELLS_SQL = """
WITH t AS (
  SELECT *, row_number() OVER w AS n FROM transfer
  WINDOW w AS (PARTITION BY player_id ORDER BY transfer_date, transfer_id)
), places AS (
  SELECT player_id, 0 AS n, old_club_id AS club_id, CAST(NULL AS DATE) AS start_date
  FROM t WHERE n = 1 AND old_club_id IS NOT NULL
  UNION ALL SELECT player_id, n, new_club_id, transfer_date FROM t
), stays AS (
  SELECT * FROM places QUALIFY club_id IS DISTINCT FROM lag(club_id) OVER (PARTITION BY player_id ORDER BY n)
)
SELECT player_id, CAST(row_number() OVER w AS INTEGER) AS spell_no, club_id, start_date,
       lead(start_date) OVER w AS end_date
FROM stays WINDOW w AS (PARTITION BY player_id ORDER BY n)
UNION ALL SELECT player_id, 1, club_id, NULL, NULL FROM player
WHERE club_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM transfer)
"""

"""Valuation chart data: scaled points, axis levels and compact labels.

A point is a valuation with a value and a real date ('Mon d, yyyy'); only
players with at least two points get a series. Identical points of a player
(same date and value) are interchangeable, so they are counted once and
expanded again after positions are assigned. Positions come from a running
count over distinct (date, value) pairs computed range by range (see
:func:`~matchday.operators.common.running_before`), so a player with a huge
history is spread over many tasks; counts, minimum and maximum per player are
partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import compact_label, parse_value_date
from matchday.operators.common import running_before

LEVELS = 6


def valuation_points(market_value: DataFrame) -> DataFrame:
    """``player_id, value_date, market_value`` of the rows usable as chart points."""
    return (market_value
            .select("player_id", parse_value_date("market_value_date").alias("value_date"),
                    "market_value")
            .where(F.col("value_date").isNotNull() & F.col("market_value").isNotNull()))


def _ranges(points: DataFrame) -> DataFrame:
    ranges = (points.groupBy("player_id")
              .agg(F.count(F.lit(1)).alias("n"), F.min("market_value").alias("lo"),
                   F.max("market_value").alias("hi"))
              .where(F.col("n") >= 2))
    return ranges.withColumn("hi", F.when(F.col("hi") == F.col("lo"), F.col("lo") + 1)
                             .otherwise(F.col("hi")))


def market_value_series(market_value: DataFrame) -> DataFrame:
    """Chart points per player, oldest first (ties by value).

    ``i`` counts from 0, ``x = i / (n - 1)``, ``y = (value - min) / (max - min)``
    with ``max = min + 1`` for a flat series, and ``label`` marks every
    ``max(1, n div 8)``-th point.
    """
    points = valuation_points(market_value)
    distinct = points.groupBy("player_id", "value_date", "market_value").agg(
        F.count(F.lit(1)).alias("copies"))
    ranges = _ranges(points)
    placed = running_before(distinct.join(ranges, "player_id"), ["player_id"],
                            ["value_date", "market_value"], "copies", "start", how="sum")
    step = F.greatest(F.lit(1), F.floor(F.col("n") / 8))
    i = F.col("start") + F.col("k")
    spread = (F.col("hi") - F.col("lo")).cast("double")
    return (_expand_copies(placed)
            .select("player_id", i.cast("int").alias("i"), "value_date", "market_value",
                    (i / (F.col("n") - 1)).cast("double").alias("x"),
                    ((F.col("market_value") - F.col("lo")).cast("double") / spread).alias("y"),
                    ((i % step) == 0).alias("label")))


# Copies of one point expanded by a single task at most.
COPIES_PER_TASK = 100_000


def _expand_copies(points: DataFrame) -> DataFrame:
    """One row per copy with ``k`` from 0 to ``copies - 1``.

    Points with many copies are first cut into chunks that are spread over
    tasks by a shuffle of the (few) chunk rows, so no task expands a huge
    group of identical rows alone.
    """
    small = points.where(F.col("copies") <= COPIES_PER_TASK).withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    chunk = F.lit(COPIES_PER_TASK)
    big = (points.where(F.col("copies") > COPIES_PER_TASK)
           .withColumn("_chunk", F.explode(F.sequence(
               F.lit(0), F.ceil(F.col("copies") / chunk).cast("int") - 1)))
           .repartition("player_id", "value_date", "market_value", "_chunk")
           .withColumn("k", F.explode(F.sequence(
               F.col("_chunk") * chunk,
               F.least(F.col("copies"), (F.col("_chunk") + 1) * chunk) - 1)))
           .drop("_chunk"))
    return small.unionByName(big)


MARKET_VALUE_SERIES_SQL = """
WITH p AS (
  SELECT player_id, CAST(try_strptime(market_value_date, '%b %-d, %Y') AS DATE) AS value_date,
         market_value
  FROM market_value
  WHERE try_strptime(market_value_date, '%b %-d, %Y') IS NOT NULL AND market_value IS NOT NULL
), s AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY value_date, market_value) - 1 AS i,
         count(*) OVER (PARTITION BY player_id) AS n,
         min(market_value) OVER (PARTITION BY player_id) AS lo,
         max(market_value) OVER (PARTITION BY player_id) AS hi0
  FROM p
)
SELECT player_id, CAST(i AS INTEGER) AS i, value_date, market_value,
       CAST(i AS DOUBLE) / (n - 1) AS x,
       CAST(market_value - lo AS DOUBLE)
         / CAST(CASE WHEN hi0 = lo THEN lo + 1 ELSE hi0 END - lo AS DOUBLE) AS y,
       i % greatest(1, n // 8) = 0 AS label
FROM s WHERE n >= 2
"""


def market_value_ticks(market_value: DataFrame) -> DataFrame:
    """Six evenly spaced axis levels per player's valuation range, with labels."""
    ranges = _ranges(valuation_points(market_value))
    k = F.col("k")
    value = (F.col("lo").cast("double")
             + (F.col("hi") - F.col("lo")).cast("double") * k / F.lit(LEVELS - 1))
    return (ranges.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
            .select("player_id", k.cast("int").alias("k"), value.alias("value"))
            .withColumn("label", compact_label("value")))


def compact_value_labels(market_value: DataFrame) -> DataFrame:
    """Every distinct non-NULL valuation amount with its compact label."""
    return (market_value.select("market_value").where(F.col("market_value").isNotNull())
            .distinct()
            .withColumn("label", compact_label("market_value")))


COMPACT_VALUE_LABELS_SQL = """
SELECT DISTINCT market_value,
  CASE WHEN market_value >= 1000000
         THEN printf('%.1fM', round(market_value / 1000000, 1))
       WHEN market_value >= 1000
         THEN CAST(CAST(round(market_value / 1000, 0) AS BIGINT) AS VARCHAR) || 'K'
       ELSE CAST(CAST(round(market_value, 0) AS BIGINT) AS VARCHAR) END AS label
FROM market_value WHERE market_value IS NOT NULL
"""


MARKET_VALUE_TICKS_SQL = """
WITH p AS (
  SELECT player_id, market_value FROM market_value
  WHERE market_value IS NOT NULL AND try_strptime(market_value_date, '%b %-d, %Y') IS NOT NULL
), r AS (
  SELECT player_id, min(market_value) AS lo,
         CASE WHEN max(market_value) = min(market_value) THEN min(market_value) + 1
              ELSE max(market_value) END AS hi
  FROM p GROUP BY player_id HAVING count(*) >= 2
), t AS (
  SELECT player_id, CAST(k AS INTEGER) AS k,
         CAST(lo AS DOUBLE) + CAST(hi - lo AS DOUBLE) * k / 5 AS value
  FROM r, range(0, 6) AS s(k)
)
SELECT player_id, k, value,
  CASE WHEN value >= 1000000 THEN CAST(round(value / 1000000, 1) AS DECIMAL(38, 1)) || 'M'
       WHEN value >= 1000 THEN CAST(CAST(round(value / 1000, 0) AS BIGINT) AS VARCHAR) || 'K'
       ELSE CAST(CAST(round(value, 0) AS BIGINT) AS VARCHAR) END AS label
FROM t
"""

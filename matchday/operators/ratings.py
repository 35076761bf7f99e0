"""Strength ratings of clubs from the goal differences of their matches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from matchday.session import ensure_checkpoint_dir

TOLERANCE = 1e-11


def _with_pull(state: DataFrame, links: DataFrame) -> DataFrame:
    """Clubs with ``pull``, the sum of their opponents' steps.

    The joins merge: a broadcast would send all clubs through the driver in every step.
    """
    steps = state.select(F.col("club_id").alias("other"), F.col("step").alias("theirs"))
    pull = links.join(steps.hint("merge"), "other").groupBy("club_id").agg(
        F.sum(F.col("n") * F.col("theirs")).alias("pull"))
    return state.join(pull.hint("merge"), "club_id")


def club_strength_ratings(fixtures: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``club_id, matches, rating, home_advantage`` of every club with a played fixture.

    The expected goal difference of a fixture is the home advantage plus the home
    club's rating less the away club's. Ratings and advantage are those with the least
    sum of squared errors plus squared ratings, which ties clubs without common
    opponents to the same average. Fixtures without both scores or against the same
    club do not count. No fixtures give no rows.

    The normal equations are solved by conjugate gradients, with one pass over the pairs
    of clubs for each step; only sums over all clubs reach the driver. No eigenvalue of
    the equations is below one, so ``tolerance``, the length at which the residual
    stops the steps, also bounds the error of every rating.
    """
    ensure_checkpoint_dir(fixtures.sparkSession)
    played = fixtures.where((F.col("home_team_id") != F.col("away_team_id"))
                            & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    pairs = played.groupBy("home_team_id", "away_team_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("home_score") - F.col("away_score")).alias("goals")).checkpoint()
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("home_team_id").alias("club_id"), F.col("away_team_id").alias("other"), "n", "goals",
                 F.col("n").alias("home")),
        F.struct(F.col("away_team_id").alias("club_id"), F.col("home_team_id").alias("other"), "n",
                 (-F.col("goals")).alias("goals"), (-F.col("n")).alias("home")))).alias("s")).select("s.*")
    links = sides.groupBy("club_id", "other").agg(F.sum("n").alias("n")).checkpoint()
    total, goals = pairs.agg(F.sum("n"), F.sum("goals")).first()
    if not total:
        return fixtures.sparkSession.createDataFrame(
            [], "club_id bigint, matches bigint, rating double, home_advantage double")

    # tilt: home less away matches. The advantage that fits given ratings best is put into
    # the equations, which leaves the ratings as the only unknowns.
    clubs = sides.groupBy("club_id").agg(F.sum("n").alias("matches"), F.sum("home").alias("tilt"),
                                         F.sum("goals").alias("goals"))
    residual = (F.col("goals") - F.col("tilt") * (goals / total)).cast("double")
    state = clubs.select("club_id", "matches", "tilt", F.lit(0.0).alias("rating"), residual.alias("residual"),
                         (residual / (F.col("matches") + 1)).alias("step")).checkpoint()
    scale = F.col("matches") + 1
    length, weighted = state.agg(F.sum(F.col("residual") ** 2), F.sum(F.col("residual") ** 2 / scale)).first()
    while math.sqrt(length) > tolerance:
        seen = Observation()
        moved = _with_pull(state, links).withColumn("image", scale * F.col("step") - F.col("pull")).observe(
            seen, F.sum(F.col("step") * F.col("image")).alias("energy"),
            F.sum(F.col("tilt") * F.col("step")).alias("lean")).checkpoint()
        lean = seen.get["lean"]
        rate = weighted / (seen.get["energy"] - lean * lean / total)
        left = F.col("residual") - rate * (F.col("image") - F.col("tilt") * (lean / total))
        sums = moved.agg(F.sum(left ** 2), F.sum(left ** 2 / scale)).first()
        state = moved.select("club_id", "matches", "tilt", (F.col("rating") + rate * F.col("step")).alias("rating"),
                             left.alias("residual"), (left / scale + sums[1] / weighted * F.col("step")).alias("step"))
        length, weighted = sums
    lean = state.agg(F.sum(F.col("tilt") * F.col("rating"))).first()[0]
    return state.select("club_id", "matches", "rating", F.lit((goals - lean) / total).alias("home_advantage"))

"""Integrity-rule jobs over a dataset folder: every row of the stored table is
judged as if it were inserted or updated now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import rules
from matchday.schema import empty_table
from matchday.sources import read_table, read_tables


def derive_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both results of every fixture from its scores (unplayed fixtures are draws)."""
    return rules.derive_match_results(read_table(spark, data_dir, "fixture"), unplayed="draw")


def reject_self_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.reject_self_matches(read_table(spark, data_dir, "fixture"))


def validate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_tables(spark, data_dir, ["transfer", "player"])
    return rules.validate_transfers(ds, ds["transfer"])


def reject_negative_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.reject_negative_stats(read_table(spark, data_dir, "season_performance"))


def one_coach_per_club_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """All coaches inserted into an empty table in coach id order."""
    coaches = read_table(spark, data_dir, "coach")
    return rules.one_coach_per_club_insert(empty_table(spark, "coach"), coaches, seq="coach_id")


def one_coach_per_club_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coach re-saved with its own club and judged against the stored table."""
    coaches = read_table(spark, data_dir, "coach")
    return rules.one_coach_per_club_update(coaches, coaches.select("coach_id", "club_id"))


def enforce_unique_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """All leagues inserted into an empty table in league id order."""
    leagues = read_table(spark, data_dir, "league")
    judged = rules.enforce_unique(empty_table(spark, "league"), leagues, "league",
                                  seq="league_id")
    return judged.select("league_id", "accepted", "reason")

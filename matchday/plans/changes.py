"""Change jobs: apply a batch to a dataset and publish the changed tables.

Each job takes the current tables, a batch DataFrame and a snapshot store. It
runs the change operator, writes the per-row report into the run's folder,
publishes the changed tables in one manifest and returns the report read
back from its files, so callers never recompute the change.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions import derive_results
from matchday.operators import changes, rules
from matchday.schema import Dataset
from matchday.session import new_run_path
from matchday.sources.snapshots import SnapshotStore
from matchday.sources.tables import table_path


def fresh_store(spark: SparkSession, job: str) -> SnapshotStore:
    """A new, empty snapshot store in the shared work folder for one run of ``job``."""
    return SnapshotStore(spark, new_run_path(spark, job), new=True)


def added_rows(store: SnapshotStore, change: changes.Change,
               base_paths: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """New rows of tables whose other rows are already in files, so only these are to be written."""
    if not change.added:
        return {}
    current = store.latest()
    there = {*(base_paths or {}), *(current.entries if current else {})}
    return {t: rows for t, rows in change.added.items() if t in there}


def publish_change(store: SnapshotStore, change: changes.Change,
                   base_paths: Mapping[str, str] | None = None,
                   report_columns: list[str] | None = None,
                   updated_parts: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Write the report, publish the changed tables together, return the report.

    ``updated_parts`` are the parts of a table that the change was given, if not all.
    """
    report = change.report.select(*report_columns) if report_columns else change.report
    report_path = f"{store.root}/reports/{uuid.uuid4().hex}"
    report.write.mode("errorifexists").parquet(report_path)
    added = added_rows(store, change, base_paths)
    rewritten = {t: change.dataset[t] for t in change.changed if t not in added}
    unchanged = {t: p for t, p in (base_paths or {}).items() if t not in rewritten}
    counters = {t: v for t, v in change.counters.items() if t in change.dataset}
    store.publish(rewritten, unchanged, counters, describe=False, added=added, updated_parts=updated_parts)
    return store.spark.read.parquet(report_path)


def source_paths(data_dir: str, ds: Dataset) -> dict[str, str]:
    """Where each table of ``ds`` lives in ``data_dir``; unchanged tables stay there."""
    return {t: table_path(data_dir, t) for t in ds}


def apply_transfer_requests(ds: Dataset, requests: DataFrame, store: SnapshotStore,
                            base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Record accepted transfers and move players; publish both tables together."""
    change = changes.record_transfers(ds, requests)
    return publish_change(store, change, base_paths,
                          ["seq", "accepted", "reason", "old_club_id", "transfer_id"])


def insert_players(ds: Dataset, batch: DataFrame, store: SnapshotStore,
                   base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Append new players with generated ids; reject rows breaking column or reference rules."""
    change = changes.insert_with_ids(ds, "player", batch)
    return publish_change(store, change, base_paths, ["seq", "accepted", "reason", "player_id"])


def insert_clubs(ds: Dataset, batch: DataFrame, store: SnapshotStore,
                 base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Append new clubs with generated ids; their country, league, stadium and coach must exist."""
    change = changes.insert_with_ids(ds, "club", batch)
    return publish_change(store, change, base_paths, ["seq", "accepted", "reason", "club_id"])


def insert_season_performances(ds: Dataset, batch: DataFrame, store: SnapshotStore,
                               base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Append season statistics under their key; refuse negative figures, unknown
    references and repeated keys."""
    return publish_change(store, season_performance_insert_change(ds, batch), base_paths,
                          ["seq", "player_id", "league_id", "accepted", "reason"])


def fixture_insert_change(ds: Dataset, batch: DataFrame,
                          next_id: int | None = None) -> changes.Change:
    """Append fixtures with generated ids and results derived from the scores.

    Self-matches are refused first, then unknown leagues and clubs; a NULL
    league is allowed.
    """
    home, away = derive_results()
    batch = batch.withColumns({"home_result": home, "away_result": away})
    self_match = F.when(F.col("home_team_id") == F.col("away_team_id"), F.lit("self_match"))
    change = changes.insert_with_ids(ds, "fixture", batch, extra_reason=self_match,
                                     next_id=next_id)
    report = change.report.select(
        "seq", "accepted", "reason", "match_id",
        F.when(F.col("accepted"), F.col("home_result")).alias("home_result"),
        F.when(F.col("accepted"), F.col("away_result")).alias("away_result"))
    return replace(change, report=report)


def insert_fixtures(ds: Dataset, batch: DataFrame, store: SnapshotStore,
                    base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Append fixtures with generated ids and derived results; publish the fixture table."""
    return publish_change(store, fixture_insert_change(ds, batch), base_paths)


def score_update_change(ds: Dataset, updates: DataFrame) -> changes.Change:
    """Score corrections: self-matches refused, both results re-derived."""
    home, away = derive_results()
    return changes.update_rows(ds, "fixture", updates, ["home_score", "away_score"],
                               rule=rules.self_match_reason(),
                               derive={"home_result": home, "away_result": away})


def season_performance_insert_change(ds: Dataset, batch: DataFrame) -> changes.Change:
    """Season statistics inserts: negative figures, references, then repeated keys."""
    reason = rules.negative_stat_reason("negative:{col}")
    return changes.insert_rows(ds, "season_performance", batch, extra_reason=reason,
                               column_rules=False)


def correct_scores(ds: Dataset, updates: DataFrame, store: SnapshotStore,
                   base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Apply score corrections and publish the fixture table; return the report.

    If the store keeps fixtures in parts, only those with leagues that have a
    correction are read and written.
    """
    named = ds["fixture"].join(updates.select("match_id"), "match_id", "left_semi")
    parts = store.parts_of("fixture", named)
    if parts is None:
        return publish_change(store, score_update_change(ds, updates), base_paths)
    ds = ds.replace(fixture=store.read_parts("fixture", parts))
    return publish_change(store, score_update_change(ds, updates), base_paths, updated_parts={"fixture": parts})


def update_fixture_scores(ds: Dataset, updates: DataFrame, store: SnapshotStore,
                          base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Apply score corrections, refuse self-matches and re-derive both results.

    Returns the fixture table after the batch, read back from the published
    snapshot. How many fixtures were changed is kept in the store as ``rows_changed``.
    """
    report = correct_scores(ds, updates, store, base_paths)
    (report.where("accepted").agg(F.count_distinct("match_id").alias("rows_changed"))
     .write.mode("append").parquet(f"{store.root}/rows_changed"))
    return store.restore()["fixture"]


def delete_players(ds: Dataset, keys: DataFrame, store: SnapshotStore,
                   base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Delete players without dependent rows; report the blocked ones with their counts."""
    change = changes.delete_players(ds, keys)
    return publish_change(store, change, base_paths, ["player_id", "deleted", "message"])


def delete_leagues(ds: Dataset, keys: DataFrame, store: SnapshotStore,
                   base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Delete leagues not used by fixtures, removing their statistics and clearing clubs."""
    change = changes.delete_by_key(ds, "league", keys)
    report = change.report.select(
        "league_id", "deleted", "reason",
        F.col("season_performance_league_id_removed").alias("statistics_removed"),
        F.col("club_league_id_cleared").alias("clubs_cleared"))
    return publish_change(store, changes.Change(change.dataset, report, change.changed),
                          base_paths)


def delete_fixtures(ds: Dataset, keys: DataFrame, store: SnapshotStore,
                    base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Delete fixtures and their match performances; report performances removed per fixture."""
    change = changes.delete_by_key(ds, "fixture", keys)
    report = change.report.select(
        "match_id", F.col("match_performance_match_id_removed").alias("performances_removed"))
    return publish_change(store, changes.Change(change.dataset, report, change.changed),
                          base_paths)


def delete_valuations(ds: Dataset, keys: DataFrame, store: SnapshotStore,
                      base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Delete valuations by (player, date text); report rows left per player."""
    change = changes.delete_by_composite_key(ds, "market_value", keys)
    remaining = (change.dataset["market_value"].groupBy("player_id")
                 .agg(F.count(F.lit(1)).alias("remaining")))
    return publish_change(store, changes.Change(change.dataset, remaining, change.changed),
                          base_paths)


def change_club_ids(ds: Dataset, mapping: DataFrame, store: SnapshotStore,
                    base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Give clubs new ids and carry them into every column that refers to clubs."""
    change = changes.update_key_cascade(ds, "club", mapping)
    return publish_change(store, change, base_paths)


def change_stadium_and_coach_ids(ds: Dataset, stadiums: DataFrame, coaches: DataFrame,
                                 store: SnapshotStore,
                                 base_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Give stadiums and coaches new ids, carry them into the clubs and return the clubs.

    Both mappings have ``old_id, new_id``; the three tables are published together.
    """
    first = changes.update_key_cascade(ds, "stadium", stadiums)
    second = changes.update_key_cascade(first.dataset, "coach", coaches)
    changed = tuple(dict.fromkeys(first.changed + second.changed))
    publish_change(store, changes.Change(second.dataset, first.report.unionByName(second.report),
                                         changed), base_paths)
    return store.restore()["club"].select("club_id", "stadium_id", "coach_id")

"""Apply a sequence of change batches to a dataset, one snapshot per batch.

Batches run in order against the latest snapshot of a store. After each
batch the changed tables and the batch's report are published in one
manifest, which names the report by the sequence and the batch's number. A
rerun after a stop skips exactly the batches so named and continues with the
next; a batch stopped midway leaves no trace and is redone. Other publishes
and other sequences on the same store do not disturb this.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators import changes
from matchday.plans import changes as change_jobs
from matchday.sources.snapshots import SnapshotStore

REPORT_ENTRY = "_batch_report"
REPORT_SCHEMA = "batch int, kind string, version int, accepted bigint, rejected bigint"

# Kinds of batch and the change each one applies.
KINDS = ("insert_players", "insert_fixtures", "insert_season_performances", "update_scores",
         "transfers", "delete_players", "delete_leagues", "delete_fixtures",
         "delete_valuations")


@dataclass(frozen=True)
class Batch:
    kind: str
    rows: DataFrame


def _change(ds, batch: Batch, next_ids: dict[str, int | None]) -> changes.Change:
    # Generated ids start after the store's counters, so ids freed by deletes are
    # never handed out again.
    if batch.kind == "insert_players":
        return changes.insert_with_ids(ds, "player", batch.rows, next_id=next_ids.get("player"))
    if batch.kind == "insert_fixtures":
        return change_jobs.fixture_insert_change(ds, batch.rows, next_ids.get("fixture"))
    if batch.kind == "insert_season_performances":
        return change_jobs.season_performance_insert_change(ds, batch.rows)
    if batch.kind == "update_scores":
        return change_jobs.score_update_change(ds, batch.rows)
    if batch.kind == "transfers":
        return changes.record_transfers(ds, batch.rows, next_id=next_ids.get("transfer"))
    if batch.kind == "delete_players":
        return changes.delete_players(ds, batch.rows)
    if batch.kind == "delete_leagues":
        return changes.delete_by_key(ds, "league", batch.rows)
    if batch.kind == "delete_fixtures":
        return changes.delete_by_key(ds, "fixture", batch.rows)
    if batch.kind == "delete_valuations":
        return changes.delete_by_composite_key(ds, "market_value", batch.rows)
    raise ValueError(f"unknown batch kind {batch.kind!r}; expected one of {KINDS}")


def apply_change_batches(store: SnapshotStore, batches: Sequence[Batch],
                         sequence: str) -> DataFrame:
    """Apply ``batches`` in order; the store must already hold the starting version.

    ``sequence`` names this list of batches: the same name with the same list
    continues where an earlier run stopped. Returns one row per batch:
    ``batch, kind, version, accepted, rejected``, where ``version`` is the
    snapshot published after it.
    """
    current = store.latest()
    if current is None:
        raise FileNotFoundError(f"no starting snapshot under {store.root}")
    for number, batch in enumerate(batches, start=1):
        entry = _report_entry(sequence, number)
        if entry in current.entries:
            continue
        ds = store.restore(current)
        ds = type(ds)({t: df for t, df in ds.items() if not t.startswith("_")})
        change = _change(ds, batch, {t: e.next_id for t, e in current.entries.items()})
        flag = next((c for c in ("accepted", "deleted") if c in change.report.columns), None)
        ok = F.coalesce(F.col(flag), F.lit(True)) if flag else F.lit(True)
        report_path = f"{store.root}/reports/{uuid.uuid4().hex}"
        (change.report.select(ok.alias("ok"))
         .agg(F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected"))
         .select(F.lit(number).alias("batch"), F.lit(batch.kind).alias("kind"),
                 F.lit(current.version + 1).alias("version"), "accepted", "rejected")
         .write.mode("errorifexists").parquet(report_path))
        current = store.publish(
            {t: change.dataset[t] for t in change.changed if t not in change.added},
            unchanged_paths={entry: report_path}, added=change.added,
            counters={t: v for t, v in change.counters.items() if t in change.dataset})
    # One small report per batch of the sequence.
    paths = [current.entries[_report_entry(sequence, n)].path for n in range(1, len(batches) + 1)]
    if not paths:
        return store.spark.createDataFrame([], REPORT_SCHEMA)
    return store.spark.read.schema(REPORT_SCHEMA).parquet(*paths)


def _report_entry(sequence: str, number: int) -> str:
    return f"{REPORT_ENTRY}/{sequence}/{number}"

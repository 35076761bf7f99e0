"""Apply the log of typed-in changes to the tables it names.

The table ``change`` holds one row per change in order of entry, with the fields
of the table it is for. :func:`apply_change_batches` replays the whole log, batch by
batch. The other jobs take all changes of one kind as a batch,
publish the changed table in a new snapshot store and return one row per
change with the reason if it was refused.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import changes, club_changes, replay
from matchday.plans.changes import correct_scores, fresh_store, publish_change, source_paths
from matchday.plans.maintenance import compare_snapshots as compare
from matchday.schema import SPECS, Dataset
from matchday.sources import read_table, read_tables
from matchday.sources.snapshots import Manifest, SnapshotStore


def logged_changes(spark: SparkSession, data_dir: str, action: str, table: str) -> DataFrame:
    """``seq`` and the table's fields of all changes of one kind."""
    log = read_table(spark, data_dir, "change")
    fields = [c for c in SPECS[table].columns if c in log.columns]
    return (log.where((F.col("action") == action) & (F.col("table_name") == table))
            .select(F.col("change_id").alias("seq"), *fields))


def _publish(spark: SparkSession, data_dir: str, ds: Dataset, change: changes.Change,
             table: str) -> DataFrame:
    key = SPECS[table].primary_key
    return publish_change(fresh_store(spark, f"logged_{table}"), change, source_paths(data_dir, ds),
                          ["seq", *key, "accepted", "reason"])


def update_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct players: the last valid change of a player sets all their fields.

    Refused are unknown players, missing names, texts over their limits, feet
    other than Left, Right and Both, and unknown positions, countries and clubs.
    """
    ds = read_tables(spark, data_dir)
    batch = logged_changes(spark, data_dir, "update", "player")
    columns = [c for c in SPECS["player"].columns if c != "player_id"]
    return _publish(spark, data_dir, ds, changes.update_rows(ds, "player", batch, columns), "player")


# Parts of the fixture table: enough for many tasks, few enough for files of a good size.
FIXTURE_PARTS = 64


def correct_fixture_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct fixtures' scores and results: the last valid change of a fixture counts.

    The fixtures are stored in parts by league first; of these, only parts with a corrected
    league are written again. Refused are unknown fixtures and those of a club against itself.
    """
    ds = read_tables(spark, data_dir, ["fixture"])
    store = SnapshotStore(spark, fresh_store(spark, "correct_fixture_scores").root, new=True,
                          parts={"fixture": FIXTURE_PARTS})
    store.publish(dict(ds.items()))
    report = correct_scores(store.restore(), logged_changes(spark, data_dir, "update", "fixture"), store)
    return report.select("seq", "match_id", "accepted", "reason")


def insert_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add valuations under player and date: the first valid one of a key counts.

    Refused are missing players, dates and values, unknown players and keys
    that are already there.
    """
    ds = read_tables(spark, data_dir)
    batch = logged_changes(spark, data_dir, "insert", "market_value")
    return _publish(spark, data_dir, ds, changes.insert_rows(ds, "market_value", batch), "market_value")


def insert_match_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add players' minutes and ratings in matches: the first valid one of a key counts.

    Refused are missing or unknown matches and players, ratings out of range
    and keys that are already there.
    """
    ds = read_tables(spark, data_dir)
    batch = logged_changes(spark, data_dir, "insert", "match_performance")
    return _publish(spark, data_dir, ds, changes.insert_rows(ds, "match_performance", batch),
                    "match_performance")


def replay_log(store: SnapshotStore, log: DataFrame, name: str = "log") -> DataFrame:
    """Apply a log to the store's tables and publish a version after each of its batches.

    All changes are judged together against the present version (see
    :func:`matchday.operators.replay.judge_changes`), and the verdicts are kept in the store
    under ``name``. The version published with them has the same rows as before, those that no
    change concerns in files of their own; these files stay, and each batch writes only the other rows.
    A run that was stopped goes on after its last published batch, with
    the same verdicts and ids. Returns the judged log.
    """
    current = store.latest()
    if current is None:
        raise FileNotFoundError(f"no starting snapshot under {store.root}")
    verdicts, settled = f"_judged/{name}", f"_settled/{name}"
    if verdicts not in current.entries:
        path = f"{store.root}/judged/{uuid.uuid4().hex}"
        next_ids = {t: e.next_id for t, e in current.entries.items()}
        replay.judge_changes(store.restore(current), log, next_ids).write.parquet(path)
        rest = f"{path}-settled"
        current = _set_apart(store, store.spark.read.parquet(path), rest, {verdicts: path, settled: rest})
    judged = store.spark.read.parquet(current.entries[verdicts].path)
    folder = current.entries[settled].path if settled in current.entries else None
    # One row per batch, action and table: a short list of what is to be written.
    kinds = judged.groupBy("batch_no").agg(F.collect_set(F.when(F.col("reason").isNull(), F.struct(
        "table_name", "action"))).alias("kinds")).orderBy("batch_no").collect()
    for number, applied in kinds:
        done = f"_applied/{name}/{number}"
        if done in current.entries:
            continue
        touched = {table for table, _ in applied}
        touched |= {"player"} if ("transfer", "transfer") in applied else set()
        touched |= {"match_performance"} if ("fixture", "delete") in applied else set()
        # A table that another job has written whole since then is written whole here too.
        kept = {t: f"{folder}/{t}" for t, e in current.entries.items() if f"{folder}/{t}" in e.folders}
        tables = replay.apply_judged(store.restore(current, without=kept.values()),
                                     judged.where(F.col("batch_no") == number))
        current = store.publish({t: df for t, df in tables.items() if t in touched},
                                {done: current.entries[verdicts].path}, describe=False,
                                kept={t: f for t, f in kept.items() if t in touched})
    return judged


def _set_apart(store: SnapshotStore, judged: DataFrame, folder: str, records: dict[str, str]) -> Manifest:
    """Publish the same rows, those that no judged change concerns in ``folder``, and the records."""
    # Tables that the store keeps in parts stay in these.
    marked = {t: df for t, df in replay.mark_changing(store.restore(), judged).items() if t not in store.parts}
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda t: marked[t].where("not _changes").drop("_changes").write.parquet(f"{folder}/{t}"), marked))
    return store.publish({t: df.where("_changes").drop("_changes") for t, df in marked.items()}, records,
                         describe=False, kept={t: f"{folder}/{t}" for t in marked})


def _replay_all(spark: SparkSession, data_dir: str, job: str) -> tuple[SnapshotStore, DataFrame]:
    store = fresh_store(spark, job)
    store.publish(dict(read_tables(spark, data_dir).items()))
    return store, replay_log(store, read_table(spark, data_dir, "change"))


def apply_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all batches of the log over all tables, with a snapshot after each.

    One row per change: ``change_id, batch_no, table_name, action, applied, reason`` and the
    ``new_id`` of an added player, fixture or transfer.
    """
    _, judged = _replay_all(spark, data_dir, "apply_change_batches")
    return judged.select("change_id", "batch_no", "table_name", "action",
                         F.col("reason").isNull().alias("applied"), "reason", "new_id")


def compare_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the whole log changes in each table: rows before and after, removed and added."""
    store, _ = _replay_all(spark, data_dir, "compare_snapshots")
    # Version 2 has the rows of the first, in files that it shares with the last.
    return compare(store, store.latest(at_most=2), store.latest())


def apply_club_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log of new and changed leagues, clubs and coaches, one change after the other.

    League, club, coach and season statistics are published together as they stand after
    the last change. One row per change: ``change_id, applied, reason``.
    """
    ds = read_tables(spark, data_dir)
    store = fresh_store(spark, "apply_club_changes")
    path = f"{store.root}/judged"
    club_changes.judge_club_changes(ds, read_table(spark, data_dir, "club_change")).write.parquet(path)
    judged = spark.read.parquet(path)
    tables = club_changes.apply_judged(ds, judged)
    unchanged = {t: p for t, p in source_paths(data_dir, ds).items() if t not in tables}
    store.publish(tables, unchanged, describe=False)
    return judged.select("change_id", F.col("reason").isNull().alias("applied"), "reason")

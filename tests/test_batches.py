"""Mixed change batches with a snapshot after each, resumed after a stop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchday.plans.batches import Batch, apply_change_batches
from matchday.sources.snapshots import SnapshotStore
from tests.helpers import small_dataset


def _batches(spark, ds):
    requests = spark.createDataFrame(
        [(1, 2, 0, dt.date(2024, 1, 1), None), (2, 2, 0, dt.date(2024, 2, 1), None)],
        "seq long, player_id long, new_club_id long, transfer_date date, "
        "transfer_fee decimal(15,2)")
    new_players = spark.createDataFrame([(1, "New", "Player"), (2, None, "Nameless")],
                                        "seq long, first_name string, last_name string")
    return [Batch("insert_players", new_players),
            Batch("transfers", requests),
            Batch("delete_fixtures", spark.createDataFrame([(0,)], "match_id long")),
            Batch("delete_players", ds["player"].select("player_id"))]


def test_batches_resume_where_they_stopped(spark, tmp_path):
    ds = small_dataset(spark)
    store = SnapshotStore(spark, str(tmp_path / "store"), new=True)
    store.publish(dict(ds.items()))
    batches = _batches(spark, ds)
    first = apply_change_batches(store, batches[:2], "daily")
    assert [(r.batch, r.kind, r.version, r.accepted, r.rejected)
            for r in first.orderBy("batch").collect()] == [
        (1, "insert_players", 2, 1, 1), (2, "transfers", 3, 1, 1)]
    # A stopped third batch leaves tables without a manifest; the rerun redoes it.
    ds["fixture"].write.parquet(str(tmp_path / "store" / "data" / "v000004-stopped"))
    summary = apply_change_batches(store, batches, "daily")
    got = [(r.batch, r.kind, r.version, r.accepted, r.rejected)
           for r in summary.orderBy("batch").collect()]
    assert got[:2] == [(1, "insert_players", 2, 1, 1), (2, "transfers", 3, 1, 1)]
    assert got[2] == (3, "delete_fixtures", 4, 1, 0)
    assert got[3][1:3] == ("delete_players", 5)
    final = store.restore()
    assert final["fixture"].where("match_id = 0").count() == 0
    assert final["match_performance"].count() == 0
    clubs = {r.player_id: r.club_id for r in final["player"].collect()}
    assert clubs[2] == 0 and 4 in clubs
    assert store.latest().entries["player"].next_id == 5
    again = apply_change_batches(store, batches, "daily")  # nothing left to do
    assert again.count() == 4 and store.latest().version == 5
    assert final["player"].where(F.col("first_name") == "New").count() == 1


def test_ids_freed_by_deletes_are_not_reused(spark, tmp_path):
    ds = small_dataset(spark)
    store = SnapshotStore(spark, str(tmp_path / "store"), new=True)
    store.publish(dict(ds.items()))
    first = spark.createDataFrame([(1, "Temp", "Player")],
                                  "seq long, first_name string, last_name string")
    batches = [Batch("insert_players", first),
               Batch("delete_players", spark.createDataFrame([(4,)], "player_id long")),
               Batch("insert_players", first)]
    apply_change_batches(store, batches, "daily")
    ids = sorted(r.player_id for r in store.restore()["player"].collect())
    assert ids == [0, 1, 2, 3, 5]  # player 4 was deleted; the next insert got 5


def _new_player(spark, name):
    return Batch("insert_players", spark.createDataFrame(
        [(1, name, "Player")], "seq long, first_name string, last_name string"))


def test_a_second_sequence_on_a_store_is_applied(spark, tmp_path):
    ds = small_dataset(spark)
    store = SnapshotStore(spark, str(tmp_path / "store"), new=True)
    store.publish(dict(ds.items()))
    apply_change_batches(store, [_new_player(spark, "Monday")], "monday")
    second = apply_change_batches(store, [_new_player(spark, "Tuesday")], "tuesday")
    assert [(r.batch, r.version, r.accepted) for r in second.collect()] == [(1, 3, 1)]
    names = {r.first_name for r in store.restore()["player"].collect()}
    assert {"Monday", "Tuesday"} <= names


def test_a_publish_between_batches_loses_none(spark, tmp_path):
    ds = small_dataset(spark)
    store = SnapshotStore(spark, str(tmp_path / "store"), new=True)
    store.publish(dict(ds.items()))
    batches = [_new_player(spark, "First"), _new_player(spark, "Second")]
    apply_change_batches(store, batches[:1], "daily")
    store.publish({"league": store.restore()["league"]})
    summary = apply_change_batches(store, batches, "daily")
    assert sorted((r.batch, r.version) for r in summary.collect()) == [(1, 2), (2, 4)]
    names = [r.first_name for r in store.restore()["player"].collect()]
    assert names.count("First") == 1 and names.count("Second") == 1

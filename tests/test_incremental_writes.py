"""Changes write only new rows where they can, and parents before children."""

from __future__ import annotations

import random
import threading

from matchday.plans import changes as jobs
from matchday.schema import FOREIGN_KEYS, TABLES, reference_levels
from matchday.sources.snapshots import SnapshotStore
from tests.helpers import small_dataset


def test_parents_come_in_earlier_levels():
    names = random.Random(1).sample(TABLES, len(TABLES))
    levels = reference_levels(names)
    level = {t: i for i, tables in enumerate(levels) for t in tables}
    assert level.keys() == set(TABLES)
    assert level["club"] == level["coach"]  # they refer to each other
    for fk in FOREIGN_KEYS:
        assert level[fk.parent] < level[fk.child] or {fk.parent, fk.child} == {"club", "coach"}
    assert reference_levels([]) == [] and reference_levels(["transfer", "odd"]) == [["transfer", "odd"]]


def test_no_table_is_begun_before_its_parents_are_written(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter

    begun, done, lock, write = {}, {}, threading.Lock(), DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        name = path.rsplit("/", 1)[-1]
        with lock:
            begun[name] = set(done)
        write(self, path, *args, **kwargs)
        with lock:
            done[name] = True

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    SnapshotStore(spark, str(tmp_path), new=True).publish(dict(small_dataset(spark).items()))
    for fk in FOREIGN_KEYS:
        assert fk.parent in begun[fk.child] or {fk.parent, fk.child} == {"club", "coach"}


def test_inserts_leave_the_stored_files_in_place(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), new=True)
    first = store.publish(dict(small_dataset(spark).items()))
    players = spark.createDataFrame([(1, "New", "Player", 0), (2, "No", None, 0)],
                                    "seq long, first_name string, last_name string, club_id long")
    jobs.insert_players(store.restore(), players, store)
    moves = spark.createDataFrame([(1, 4, 1, None, None)], "seq long, player_id long, new_club_id long, "
                                  "transfer_date date, transfer_fee decimal(15,2)")
    jobs.apply_transfer_requests(store.restore(), moves, store)
    last = store.latest()
    for table in ("transfer", "fixture"):
        assert last.entries[table].path == first.entries[table].path
    assert len(last.entries["transfer"].added) == 1
    assert spark.read.parquet(*last.entries["transfer"].added).count() == 1
    second = store.latest(at_most=2).entries["player"]
    assert second.path == first.entries["player"].path and second.row_count == first.entries["player"].row_count + 1
    assert [r.first_name for r in spark.read.parquet(*second.added).collect()] == ["New"]
    assert {r.player_id: r.club_id for r in store.restore()["player"].collect()}[4] == 1


def test_score_corrections_are_counted(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), new=True)
    store.publish(dict(small_dataset(spark).items()))
    scores = spark.createDataFrame([(1, 0, 5, 5), (2, 0, 1, 0), (3, 3, 1, 0), (4, 99, 1, 0)],
                                   "seq long, match_id long, home_score int, away_score int")
    jobs.update_fixture_scores(store.restore(), scores, store)
    assert spark.read.parquet(f"{tmp_path}/rows_changed").first().rows_changed == 1


def test_corrected_scores_leave_other_leagues_files_in_place(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), new=True, parts={"fixture": 1000})
    first = store.publish(dict(small_dataset(spark).items())).entries["fixture"]
    assert first.part_count == 1000 and len(first.folders) == 3 and first.row_count == 4  # two leagues and none
    before = {r.match_id: r for r in store.restore()["fixture"].collect()}
    scores = spark.createDataFrame([(1, 0, 0, 3), (2, 99, 1, 0)],
                                   "seq long, match_id long, home_score int, away_score int")
    report = {r.match_id: r.reason for r in jobs.correct_scores(store.restore(), scores, store).collect()}
    assert report == {0: None, 99: "unknown_key"}
    second = store.latest().entries["fixture"]
    assert len(set(first.folders) & set(second.folders)) == 2 and len(second.folders) == 3
    (written,) = set(second.folders) - set(first.folders)
    assert {r.league_id for r in spark.read.parquet(written).collect()} == {0}
    after = {r.match_id: r for r in store.restore()["fixture"].collect()}
    assert after.pop(0)[5:] == (0, 3, "Loss", "Win") and before.pop(0)[5:] == (2, 1, "Win", "Loss")
    assert after == before

    new = spark.createDataFrame([(1, 0, 0, 1, None)], "seq long, league_id long, home_team_id long, "
                                "away_team_id long, match_date date").selectExpr(
        "* except (match_date)", "date'2024-05-01' AS match_date", "1 AS home_score", "1 AS away_score")
    jobs.insert_fixtures(store.restore(), new, store)
    third = store.latest().entries["fixture"]
    assert set(second.folders) < set(third.folders) and third.row_count == 5
    jobs.correct_scores(store.restore(), scores.where("match_id = 0"), store)
    assert store.restore()["fixture"].count() == 5 and len(store.latest().entries["fixture"].folders) == 3


def test_corrections_of_nothing_and_empty_tables_in_parts(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), new=True, parts={"fixture": 8})
    ds = small_dataset(spark)
    store.publish(dict(ds.replace(fixture=ds["fixture"].where("false")).items()))
    assert store.restore()["fixture"].collect() == []
    scores = spark.createDataFrame([(1, 0, 0, 3)], "seq long, match_id long, home_score int, away_score int")
    assert [r.reason for r in jobs.correct_scores(store.restore(), scores, store).collect()] == ["unknown_key"]
    assert store.restore()["fixture"].columns == ds["fixture"].columns

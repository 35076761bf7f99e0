"""Table changes against plain one-row-at-a-time models and hand-checked cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from matchday.operators import changes, rules
from matchday.schema import Dataset
from tests.helpers import small_dataset, table


def _transfer_model(players, clubs, requests):
    """Apply requests one by one; players maps id -> club (None allowed)."""
    current = dict(players)
    out = {}
    for seq, player, new_club, fee in sorted(requests):
        known = player in current
        club_now = current.get(player)
        if club_now is not None and club_now == new_club:
            reason = "same_club"
        elif fee is not None and fee < 0:
            reason = "negative_fee"
        elif not known:
            reason = "unknown_player"
        elif new_club not in clubs:
            reason = "unknown_club"
        else:
            reason = None
        eligible = (fee is None or fee >= 0) and known and new_club in clubs
        out[seq] = (reason is None, reason, club_now if reason is None else None)
        if eligible:
            current[player] = new_club
    return out, current


def test_record_transfers_matches_sequential_model(spark):
    rng = random.Random(11)
    players = {p: rng.choice([None, 0, 1, 2, 9]) for p in range(12)}
    clubs = {0, 1, 2, 3}
    requests = [(seq, rng.randrange(14), rng.randrange(5),
                 rng.choice([None, 0, 5, -1])) for seq in range(1, 301)]
    player_df = table(spark, "player", [(p, "F", "L", None, None, None, None, None, None, c)
                                        for p, c in players.items()])
    club_df = table(spark, "club", [(c, f"Club {c}", "AAA", None, None, None) for c in clubs])
    transfer_df = table(spark, "transfer", [(0, 0, None, 0, dt.date(2020, 1, 1), None)])
    req_df = spark.createDataFrame(
        [(s, p, c, dt.date(2024, 1, 1), None if f is None else Decimal(f))
         for s, p, c, f in requests],
        "seq long, player_id long, new_club_id long, transfer_date date, "
        "transfer_fee decimal(15,2)")
    ds = Dataset({"player": player_df, "club": club_df, "transfer": transfer_df})
    change = changes.record_transfers(ds, req_df)
    want, final = _transfer_model(players, clubs, requests)
    got = {r.seq: (r.accepted, r.reason, r.old_club_id) for r in change.report.collect()}
    assert got == want
    ids = {r.seq: r.transfer_id for r in change.report.collect() if r.accepted}
    assert all(tid == 0 + seq for seq, tid in ids.items())
    moved = {r.player_id: r.club_id for r in change.dataset["player"].collect()}
    assert moved == final
    assert change.dataset["transfer"].count() == 1 + len(ids)


def test_transfer_chain_in_one_batch(spark):
    ds = small_dataset(spark)
    req = spark.createDataFrame(
        [(1, 2, 0, dt.date(2024, 1, 1), None), (2, 2, 0, dt.date(2024, 2, 1), None),
         (3, 2, 1, dt.date(2023, 1, 1), Decimal("3.00"))],
        "seq long, player_id long, new_club_id long, transfer_date date, "
        "transfer_fee decimal(15,2)")
    report = {r.seq: (r.accepted, r.reason, r.old_club_id)
              for r in changes.record_transfers(ds, req).report.collect()}
    assert report == {1: (True, None, None), 2: (False, "same_club", None),
                      3: (True, None, 0)}


def test_delete_players_blocks_dependents_with_counts(spark):
    ds = small_dataset(spark)
    change = changes.delete_players(ds, ds["player"].select("player_id"))
    got = {r.player_id: (r.deleted, r.message) for r in change.report.collect()}
    assert got[2] == (True, None)
    assert got[0][0] is False
    assert got[0][1] == ("Cannot delete player_id 0 (Zed Zero). Dependent records found: "
                         "2 season performance(s), 2 match performance(s), 3 market value(s), "
                         "1 transfer(s). Delete or reassign these records first.")
    assert sorted(r.player_id for r in change.dataset["player"].collect()) == [0, 1, 3]


def test_delete_leagues_restrict_cascade_and_set_null(spark):
    ds = small_dataset(spark)
    change = changes.delete_by_key(ds, "league", ds["league"].select("league_id"))
    got = {r.league_id: (r.deleted, r.reason, r.season_performance_league_id_removed,
                         r.club_league_id_cleared) for r in change.report.collect()}
    assert got[0] == (False, "in_use_by_fixture", 0, 0)
    assert got[3] == (True, None, 1, 0)
    assert got[2] == (True, None, 0, 0)
    assert sorted(r.league_id for r in change.dataset["league"].collect()) == [0, 1]
    assert change.dataset["season_performance"].where("league_id = 3").count() == 0


def test_delete_fixtures_cascades_to_performances(spark):
    ds = small_dataset(spark)
    keys = spark.createDataFrame([(0,), (5,)], "match_id long")
    change = changes.delete_by_key(ds, "fixture", keys)
    got = {r.match_id: r.match_performance_match_id_removed for r in change.report.collect()}
    assert got == {0: 3, 5: 0}
    assert change.dataset["match_performance"].count() == 0


def test_update_key_cascade_counts_every_reference(spark):
    ds = small_dataset(spark)
    mapping = ds["club"].select(F.col("club_id").alias("old_id"),
                                (F.col("club_id") + 100).alias("new_id"))
    change = changes.update_key_cascade(ds, "club", mapping)
    got = {(r.table, r.column): r.rows_changed for r in change.report.collect()}
    assert got[("club", "club_id")] == 3
    assert got[("player", "club_id")] == 2  # the orphan 99 and the NULL stay
    assert got[("fixture", "home_team_id")] == 4
    assert got[("transfer", "old_club_id")] == 1
    assert sorted(r.club_id for r in change.dataset["player"].collect()
                  if r.club_id is not None) == [99, 100, 101]


def test_insert_players_reasons_and_ids(spark):
    ds = small_dataset(spark)
    batch = spark.createDataFrame([
        (1, "New", "One", "Left", 0, "AAA", 0, "x"),
        (2, None, "Two", "Left", 0, "AAA", 0, "x"),
        (3, "N" * 51, "Three", "Left", 0, "AAA", 0, "x"),
        (4, "New", "Four", "left", 0, "AAA", 0, "x"),
        (5, "New", "Five", None, 7, "AAA", 0, "x"),
        (6, "New", "Six", None, 1, "", 0, "x"),
        (7, "New", "Seven", None, None, None, 42, "x"),
        (8, "New", "Eight", None, None, None, None, "y" * 101),
    ], "seq long, first_name string, last_name string, preferred_foot string, "
       "position_id long, country_abbr string, club_id long, place_of_birth string")
    change = changes.insert_with_ids(ds, "player", batch)
    got = {r.seq: (r.reason, r.player_id) for r in change.report.collect()}
    assert got == {1: (None, 4), 2: ("not_null:first_name", None), 3: ("length:first_name", None),
                   4: ("enum:preferred_foot", None), 5: ("fk:position_id", None),
                   6: ("fk:country_abbr", None), 7: ("fk:club_id", None),
                   8: ("length:place_of_birth", None)}
    assert change.dataset["player"].count() == 5


def test_insert_rows_first_valid_per_key_wins(spark):
    ds = small_dataset(spark)
    empty = ds.replace(season_performance=ds["season_performance"].limit(0))
    batch = spark.createDataFrame([
        (1, 0, 0, 1, -1, 0, 0), (2, 0, 0, 1, 1, 0, 0), (3, 0, 0, 2, 2, 0, 0),
        (4, 5, 0, 1, 1, 1, 1), (5, 0, 9, 1, 1, 1, 1), (6, 1, 0, None, None, None, None)],
        "seq long, player_id long, league_id long, appearance_count int, goal_count int, "
        "assist_count int, play_time int")
    change = changes.insert_rows(empty, "season_performance", batch,
                                 extra_reason=rules.negative_stat_reason("negative:{col}"))
    got = {r.seq: r.reason for r in change.report.collect()}
    assert got == {1: "negative:goal_count", 2: None, 3: "duplicate_key",
                   4: "fk:player_id", 5: "fk:league_id", 6: None}
    kept = change.dataset["season_performance"].where("player_id = 1").first()
    assert kept.goal_count is None


def test_backfill_is_idempotent_and_keeps_stored_results(spark):
    ds = small_dataset(spark)
    once = changes.backfill_match_results(ds["fixture"])
    twice = changes.backfill_match_results(once)
    rows = {r.match_id: (r.home_result, r.away_result) for r in once.collect()}
    assert rows[0] == ("Win", "Loss") and rows[1] == ("Draw", "Draw")
    assert rows[2] == ("Draw", "Draw")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_update_rows_matches_sequential_model(spark):
    rng = random.Random(4)
    teams = {m: (rng.randrange(4), rng.randrange(4)) for m in range(30)}
    fixtures = table(spark, "fixture", [
        (m, 0, h, a, dt.date(2022, 1, 1), 0, 0, "Draw", "Draw") for m, (h, a) in teams.items()])
    updates = [(seq, rng.randrange(35), rng.choice([None, 0, 1, 2]), rng.choice([None, 0, 3]))
               for seq in range(1, 121)]
    upd_df = spark.createDataFrame(updates, "seq long, match_id long, home_score int, "
                                            "away_score int")
    change = changes.update_rows(Dataset({"fixture": fixtures}), "fixture", upd_df,
                                 ["home_score", "away_score"], rule=rules.self_match_reason())
    state = {m: (0, 0) for m in teams}
    for seq, m, h, a in sorted(updates):
        if m in teams and teams[m][0] != teams[m][1]:
            state[m] = (h, a)
    got = {r.match_id: (r.home_score, r.away_score) for r in change.dataset["fixture"].collect()}
    assert got == state


def test_only_keys_of_the_batch_are_made_distinct(spark):
    ds = small_dataset(spark)
    batch = spark.createDataFrame([(1, 0, 0, 5, None), (2, 1, 0, 5, None), (3, 9, 0, 5, None)],
                                  "seq int, match_id long, player_id long, play_time int, performance_rating decimal(4,2)")
    change = changes.insert_rows(ds, "match_performance", batch)
    assert {r.seq: r.reason for r in change.report.collect()} == {1: "duplicate_key", 2: None, 3: "fk:match_id"}
    # Of the stored keys and of both parents only those that the batch names.
    assert change.report._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") >= 3

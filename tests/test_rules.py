"""Integrity rules on hand-built rows, and batch rules against a one-row-at-a-time model."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from matchday.operators import rules
from matchday.schema import empty_table
from tests.helpers import small_dataset, table


def test_self_match_and_results(spark):
    ds = small_dataset(spark)
    got = {r.match_id: (r.accepted, r.reason) for r in
           rules.reject_self_matches(ds["fixture"]).collect()}
    assert got[3] == (False, rules.SELF_MATCH_MESSAGE)
    assert got[0] == (True, None)
    derived = {r.match_id: (r.home_result, r.away_result) for r in
               rules.derive_match_results(ds["fixture"]).collect()}
    assert derived == {0: ("Win", "Loss"), 1: ("Draw", "Draw"), 2: ("Draw", "Draw"),
                       3: ("Draw", "Draw")}


def test_transfer_checks_same_club_first_then_fee(spark):
    ds = small_dataset(spark)
    import datetime as dt
    from decimal import Decimal
    transfers = table(spark, "transfer", [
        (10, 0, None, 0, dt.date(2024, 1, 1), Decimal("-1")),   # same club and negative fee
        (11, 0, None, 1, dt.date(2024, 1, 1), Decimal("-1")),   # negative fee
        (12, 0, None, 1, dt.date(2024, 1, 1), None),            # undisclosed fee passes
        (13, 0, None, 1, dt.date(2024, 1, 1), Decimal("0")),    # free transfer passes
        (14, 2, None, 1, dt.date(2024, 1, 1), None),            # clubless player passes
        (15, 77, None, 1, dt.date(2024, 1, 1), None),           # unknown player passes
    ])
    got = {r.transfer_id: r.reason for r in rules.validate_transfers(ds, transfers).collect()}
    assert got == {10: rules.SAME_CLUB_MESSAGE, 11: rules.NEGATIVE_FEE_MESSAGE, 12: None,
                   13: None, 14: None, 15: None}


def test_negative_stats_name_the_first_in_order(spark):
    stats = table(spark, "season_performance", [(0, 0, -1, -2, -3, -4), (0, 1, 1, 1, -3, -4),
                                                (0, 2, None, None, None, -1),
                                                (0, 3, 0, 0, 0, 0)])
    got = sorted((r.league_id, r.reason) for r in rules.reject_negative_stats(stats).collect())
    assert got == [(0, "Invalid data: goal_count cannot be negative."),
                   (1, "Invalid data: assist_count cannot be negative."),
                   (2, "Invalid data: play_time cannot be negative.")]


def _coach_model(rows):
    held, out = set(), {}
    for coach_id, club in sorted(rows):
        if club is not None and club in held:
            out[coach_id] = False
        else:
            out[coach_id] = True
            if club is not None:
                held.add(club)
    return out


def test_one_coach_per_club_insert_matches_sequential_model(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 0, 1, 2, 3])) for i in rng.sample(range(1000), 200)]
    coaches = spark.createDataFrame(rows, "coach_id long, club_id long")
    got = {r.coach_id: r.accepted for r in rules.one_coach_per_club_insert(
        empty_table(spark, "coach").select("club_id"), coaches, seq="coach_id").collect()}
    assert got == _coach_model(rows)


def test_one_coach_per_club_update_ignores_own_row(spark):
    coaches = spark.createDataFrame([(0, 5), (1, 5), (2, 6), (3, None)],
                                    "coach_id long, club_id long")
    got = {r.coach_id: r.accepted for r in
           rules.one_coach_per_club_update(coaches, coaches).collect()}
    assert got == {0: False, 1: False, 2: True, 3: True}


def test_unique_leagues_ignore_case_and_accents(spark):
    decomposed = unicodedata.normalize("NFD", "Prémier Test")
    leagues = table(spark, "league", [
        (5, "Premier Test", "22/23"), (3, "PREMIER TEST", "22/23"), (9, decomposed, "22/23"),
        (4, "Premier  Test", "22/23"), (6, "Premier Test", "23/24"), (3, "Other", "22/23")])
    got = sorted(((r.league_id, r.reason) for r in rules.enforce_unique(
        empty_table(spark, "league"), leagues.withColumn("seq", F.monotonically_increasing_id()),
        "league", seq="seq").select("league_id", "reason").collect()), key=str)
    # The batch order is the row order. The first id-3 row is refused for its name, so it
    # leaves the id to the second.
    assert got == sorted([(3, None), (3, "duplicate_name_season"), (4, None), (5, None),
                          (6, None), (9, "duplicate_name_season")], key=str)


def test_first_per_key_ignores_null_keys(spark):
    batch = spark.createDataFrame([(1, None), (2, None), (3, 7), (4, 7)], "seq long, k long")
    got = {r.seq: r.first for r in rules.flag_first_per_key(
        batch, [F.col("k")], ["_k"], "seq").collect()}
    assert got == {1: True, 2: True, 3: True, 4: False}


def _plain(text):
    return unicodedata.normalize("NFD", text).encode("ascii", "ignore").decode().lower()


def _unique_leagues_model(stored, rows):
    """Inserts (seq, id, name, season) one at a time."""
    taken_ids = {r[0] for r in stored}
    taken_names = {(_plain(r[1]), _plain(r[2])) for r in stored}
    out = {}
    for seq, league_id, name, season in sorted(rows):
        key = (_plain(name), _plain(season))
        if league_id in taken_ids:
            out[seq] = "duplicate_key"
        elif key in taken_names:
            out[seq] = "duplicate_name_season"
        else:
            out[seq] = None
            taken_ids.add(league_id)
            taken_names.add(key)
    return out


@pytest.mark.parametrize("ids", [15, 60, 10_000])
def test_unique_leagues_match_inserts_one_at_a_time(spark, ids):
    rng = random.Random(ids)
    names = ["Premier Test", "PREMIER TEST", "Prémier Test", "Cup", "CUP ", "Çup", *map(str, range(20))]
    def drawn():
        return rng.randrange(ids), rng.choice(names), rng.choice(["22/23", "Apertura", "APERTURA"])
    stored = [drawn() for _ in range(3)]
    rows = [(seq, *drawn()) for seq in range(120)]
    batch = spark.createDataFrame(rows, "seq long, league_id long, league_name string, season_name string")
    got = {r.seq: r.reason for r in rules.enforce_unique(table(spark, "league", stored), batch, "league").collect()}
    assert got == _unique_leagues_model(stored, rows)


def test_refused_rows_block_nobody_along_a_chain(spark):
    # Each row shares its name with the next and its id with the one before.
    rows = [(i, (i + 1) // 2, f"League {i // 2}", "22/23") for i in range(12)]
    batch = spark.createDataFrame(rows, "seq long, league_id long, league_name string, season_name string")
    got = {r.seq: r.accepted for r in rules.enforce_unique(empty_table(spark, "league"), batch, "league").collect()}
    assert got == {i: i % 2 == 0 for i in range(12)}


def test_unique_keys_of_an_empty_batch(spark):
    nothing = empty_table(spark, "league")
    assert rules.enforce_unique(nothing, nothing, "league", seq="league_id").collect() == []

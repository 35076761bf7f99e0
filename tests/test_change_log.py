"""Rules on inserts and updates, and the jobs over the log of changes.

All names and figures are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import duckdb

from matchday.operators import changes
from matchday.plans import change_log
from tests.helpers import small_dataset


def _reasons(change):
    return [r.reason for r in change.report.orderBy("seq").collect()]


def test_valuations_need_a_player_and_a_value(spark):
    ds = small_dataset(spark)
    batch = spark.createDataFrame(
        [(1, 0, "Jan 1, 2031", None), (2, None, "Jan 1, 2031", Decimal("1.00")),
         (3, 0, "Jan 1, 2031", Decimal("1.00")), (4, 0, "Jan 1, 2031", Decimal("2.00"))],
        "seq long, player_id long, market_value_date string, market_value decimal(15,2)")
    assert _reasons(changes.insert_rows(ds, "market_value", batch)) == [
        "not_null:market_value", "not_null:player_id", None, "duplicate_key"]


def test_leagues_and_coaches_keep_their_keys(spark):
    ds = small_dataset(spark)
    taken = ds["league"].first()
    leagues = spark.createDataFrame(
        [(1, taken.league_name.upper(), taken.season_name), (2, "Néw", "30/31"), (3, "new", "30/31")],
        "seq long, league_name string, season_name string")
    key = ("league_name", "season_name")
    assert _reasons(changes.insert_with_ids(ds, "league", leagues, unique=[key])) == [
        "duplicate:league_name,season_name", None, "duplicate:league_name,season_name"]
    free = ds["club"].join(ds["coach"], "club_id", "left_anti").first()
    coaches = spark.createDataFrame(
        [(1, "A", "One", None), (2, "B", "Two", None), (3, "C", "Three", 999)]
        + ([(4, "D", "Four", free.club_id), (5, "E", "Five", free.club_id)] if free else []),
        "seq long, first_name string, last_name string, club_id long")
    assert _reasons(changes.insert_with_ids(ds, "coach", coaches, unique=[("club_id",)])) == [
        None, None, "fk:club_id", *([None, "duplicate:club_id"] if free else [])]


def test_clubs_need_existing_stadiums(spark):
    ds = small_dataset(spark)
    stadium = ds["stadium"].first().stadium_id
    clubs = spark.createDataFrame([(1, "X", "AAA", "999.0"), (2, "Y", "AAA", f"{stadium}.0"), (3, "Z", "AAA", None)],
                                  "seq long, club_name string, country_abbr string, stadium_id string")
    assert _reasons(changes.insert_with_ids(ds, "club", clubs)) == ["fk:stadium_id", None, None]


def test_updates_follow_the_column_rules(spark):
    ds = small_dataset(spark)
    batch = spark.createDataFrame([(1, 0, None, 0), (2, 0, "Ann", 999), (3, 0, "Ann", 0), (4, 77, "Ann", 0)],
                                  "seq long, player_id long, first_name string, club_id long")
    change = changes.update_rows(ds, "player", batch, ["first_name", "club_id"])
    assert _reasons(change) == ["not_null:first_name", "fk:club_id", None, "unknown_key"]
    assert change.dataset["player"].where("player_id = 0").first().first_name == "Ann"


def test_new_stadium_ids_reach_their_clubs(spark):
    ds = small_dataset(spark)
    used = [r for r in ds["club"].collect() if r.stadium_id and r.stadium_id.endswith(".0")][0]
    old = int(float(used.stadium_id))
    change = changes.update_key_cascade(ds, "stadium", spark.createDataFrame([(old, 500)], "old_id long, new_id long"))
    moved = change.dataset["club"].where(f"club_id = {used.club_id}").first()
    assert moved.stadium_id == "500.0"  # in the form of the stored ids


def test_logged_changes_equal_a_row_by_row_model(spark, sf0001):
    con = duckdb.connect()

    def rows(sql):
        return con.sql(sql.replace("@", sf0001)).fetchall()

    players = {p for p, in rows("select player_id from '@/player.parquet'")}
    stored = set(rows("select player_id, market_value_date from '@/market_value.parquet'"))
    expected = {}
    for seq, player, day, value in rows(
            "select change_id, player_id, market_value_date, market_value from '@/change.parquet' "
            "where action = 'insert' and table_name = 'market_value' order by change_id"):
        missing = [n for n, v in (("player_id", player), ("market_value_date", day), ("market_value", value))
                   if v is None]
        if missing:
            expected[seq] = f"not_null:{missing[0]}"
        elif player not in players:
            expected[seq] = "fk:player_id"
        elif (player, day) in stored:
            expected[seq] = "duplicate_key"
        else:
            expected[seq] = None
            stored.add((player, day))
    got = {r.seq: r.reason for r in change_log.insert_valuations(spark, sf0001).collect()}
    assert got == expected and None in got.values()

    matches = {m for m, in rows("select match_id from '@/fixture.parquet'")}
    stored = set(rows("select match_id, player_id from '@/match_performance.parquet'"))
    got = {r.seq: r.accepted for r in change_log.insert_match_performances(spark, sf0001).collect()}
    for seq, match, player in rows(
            "select change_id, match_id, player_id from '@/change.parquet' "
            "where action = 'insert' and table_name = 'match_performance' order by change_id"):
        fits = match in matches and player in players and (match, player) not in stored
        assert got[seq] == fits
        if fits:
            stored.add((match, player))


def test_player_updates_equal_a_row_by_row_model(spark, sf0001):
    con = duckdb.connect()

    def rows(sql):
        return con.sql(sql.replace("@", sf0001)).fetchall()

    known = {t: {k for k, in rows(f"select {c} from '@/{t}.parquet'")}
             for t, c in (("player", "player_id"), ("club", "club_id"), ("country", "country_abbr"),
                          ("playing_position", "position_id"))}
    got = {r.seq: r.accepted for r in change_log.update_players(spark, sf0001).collect()}
    log = rows("select change_id, player_id, first_name, last_name, place_of_birth, preferred_foot, position_id, "
               "country_abbr, club_id from '@/change.parquet' where action = 'update' and table_name = 'player'")
    assert len(got) == len(log) > 0
    for seq, player, first, last, place, foot, position, country, club in log:
        assert got[seq] == (
            player in known["player"] and first is not None and last is not None
            and max(len(first), len(last)) <= 50 and len(place or "") <= 100
            and foot in (None, "Left", "Right", "Both") and position in known["playing_position"] | {None}
            and country in known["country"] | {None} and club in known["club"] | {None}), seq

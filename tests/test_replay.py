"""Replay of a change log against a model that applies one change at a time; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Row

from matchday.operators.replay import apply_judged, judge_changes
from matchday.plans.change_log import replay_log
from matchday.schema import SPECS, Dataset
from matchday.sources.snapshots import SnapshotStore
from tests.helpers import table

DAY = dt.date(2024, 1, 1)
LOG = ("change_id long, batch_no int, action string, table_name string, player_id long, match_id long, "
       "league_id long, transfer_id long, first_name string, last_name string, dob date, place_of_birth string, "
       "height_cm decimal(5,2), preferred_foot string, position_id long, country_abbr string, club_id long, "
       "home_team_id long, away_team_id long, match_date date, home_score int, away_score int, "
       "appearance_count int, goal_count int, assist_count int, play_time int, performance_rating decimal(4,2), "
       "market_value_date string, market_value decimal(15,2), new_club_id long, transfer_date date, "
       "transfer_fee decimal(15,2)")
FIELDS = [f.split()[0] for f in LOG.replace(",2)", ")").replace(", ", "\n").split("\n")]
OWNED = ("season_performance", "match_performance", "market_value", "transfer")


def start_tables(pick: random.Random) -> dict[str, list[tuple]]:
    players, clubs, leagues = range(6), range(3), range(2)
    return {
        "country": [("AAA", "Aland")], "playing_position": [(0, "Keeper", "keeper")],
        "league": [(i, f"League {i}", "24/25") for i in leagues], "stadium": [], "coach": [],
        "club": [(i, f"Club {i}", "AAA", 0, None, None) for i in clubs],
        "player": [(i, f"F{i}", "L", None, None, None, None, None, None, pick.choice([None, *clubs])) for i in players],
        "fixture": [(i, 0, 0, 1 if i else 0, DAY, 1, 0, "Win", "Loss") for i in range(4)],
        "match_performance": [(pick.randrange(4), pick.choice(players), 90, None) for _ in range(5)],
        "season_performance": [(pick.choice(players), pick.choice(leagues), 1, 1, 1, 1) for _ in range(5)],
        "market_value": [(pick.choice(players), pick.choice(["a", "b"]), Decimal(1)) for _ in range(4)],
        "transfer": [(i, pick.choice(players), None, 1, DAY, None) for i in range(3)]}


def random_log(pick: random.Random, size: int) -> list[dict]:
    kinds = [("insert", "season_performance"), ("insert", "match_performance"), ("insert", "market_value"),
             ("update", "season_performance"), ("delete", "season_performance"), ("delete", "match_performance"),
             ("delete", "market_value"), ("delete", "transfer"), ("delete", "player"), ("delete", "player"),
             ("delete", "fixture"), ("update", "fixture"), ("update", "player"), ("transfer", "transfer"),
             ("insert", "player"), ("insert", "fixture"), ("upsert", "player")]
    log = []
    for i in range(size):
        action, name = pick.choice(kinds)
        new = {"player": action == "insert", "fixture": action == "insert"}.get(name, False)
        row = dict(change_id=i, batch_no=1 + i * 3 // size, action=action, table_name=name, first_name=pick.choice("XYZ"),
                   last_name=pick.choice(["L", "L", "L", None]), club_id=pick.choice([None, 0, 1, 9]),
                   player_id=None if new else pick.choice([*range(6), 77]), match_id=pick.choice([*range(4), 88]),
                   league_id=pick.choice([0, 0, 1, 9]), transfer_id=pick.choice([0, 1, 2, 99]), home_team_id=0,
                   away_team_id=pick.choice([0, 1, 2, 9]), match_date=DAY, home_score=pick.choice([None, 0, 3]),
                   away_score=1, goal_count=pick.choice([None, 2, -1]), play_time=i, market_value=Decimal(i),
                   market_value_date=pick.choice(["a", "b"]), new_club_id=pick.choice([0, 1, 2, 9]), transfer_date=DAY,
                   transfer_fee=pick.choice([None, Decimal(-1), Decimal(5)]))
        if name == "player" or action == "insert" and name == "fixture":
            row["match_id"] = None
        if name == "transfer" and action == "delete":
            row["player_id"] = None
        log.append({f: row.get(f) for f in FIELDS})
    return log


class Model:
    """The tables as lists of rows, changed one by one."""

    def __init__(self, tables: dict[str, list[tuple]], log: list[dict]):
        self.rows = {t: [dict(zip(SPECS[t].columns, r)) for r in rows] for t, rows in tables.items()}
        ids = {t: SPECS[t].id_column for t in ("player", "fixture", "transfer")}
        self.start = {t: max([r[c] for r in [*self.rows[t], *log] if r[c] is not None]) + 1 for t, c in ids.items()}

    def has(self, table: str, **key) -> bool:
        return bool(self.find(table, **key))

    def find(self, table: str, **key) -> list[dict]:
        return [r for r in self.rows[table] if all(v is not None and r[k] == v for k, v in key.items())]

    def apply(self, c: dict) -> bool:
        name, action = c["table_name"], c["action"]
        key = {k: c[k] for k in SPECS[name].primary_key}
        row = {k: c.get(k) for k in SPECS[name].columns}
        known = self.has(name, **key)
        if action == "delete":
            if not known or name == "player" and any(self.has(t, **key) for t in OWNED):
                return False
            gone = self.find(name, **key)
            self.rows[name] = [r for r in self.rows[name] if r not in gone]
            if name == "fixture":
                self.rows["match_performance"] = [r for r in self.rows["match_performance"] if r["match_id"] != c["match_id"]]
            return True
        if action == "transfer":
            player = self.find("player", player_id=c["player_id"])
            if (not player or player[0]["club_id"] == c["new_club_id"] or (c["transfer_fee"] or 0) < 0
                    or not self.has("club", club_id=c["new_club_id"])):
                return False
            self.rows["transfer"].append({**row, "transfer_id": self.start["transfer"] + c["change_id"],
                                          "old_club_id": player[0]["club_id"]})
            player[0]["club_id"] = c["new_club_id"]
            return True
        if action == "upsert" or action == "update" and not known or action == "insert" and name in OWNED and known:
            return False
        if name == "player" and (c["last_name"] is None or c["club_id"] == 9) or name == "season_performance" and (
                c["goal_count"] or 0) < 0:
            return False
        if name == "fixture":
            teams = self.find(name, **key)[0] if action == "update" else c
            score = (c["home_score"], c["away_score"])
            if teams["home_team_id"] == teams["away_team_id"] or action == "insert" and 9 in (
                    c["league_id"], c["away_team_id"]):
                return False
            result = ("Draw", "Draw") if None in score or score[0] == score[1] else (
                ("Win", "Loss") if score[0] > score[1] else ("Loss", "Win"))
            row = {**row, "home_result": result[0], "away_result": result[1]}
            if action == "update":
                row = {k: row[k] for k in ("home_score", "away_score", "home_result", "away_result")}
        if action == "update":
            for old in self.find(name, **key):
                old.update({k: v for k, v in row.items() if k not in key})
            return True
        if name in OWNED and (not self.has("player", player_id=c["player_id"]) or name == "season_performance"
                              and c["league_id"] == 9 or name == "match_performance"
                              and not self.has("fixture", match_id=c["match_id"])):
            return False
        if name in self.start:
            row[SPECS[name].id_column] = self.start[name] + c["change_id"]
        self.rows[name].append(row)
        return True


def contents(rows) -> list[tuple]:
    return sorted((tuple(r.values() if isinstance(r, dict) else r) for r in rows), key=str)


def many_rows(pick: random.Random) -> dict[str, list[tuple]]:
    """Tables of which a log of :func:`random_log` concerns a small share."""
    tables = start_tables(pick)
    tables["player"] += [(i, f"F{i}", "L", None, None, None, None, None, None, 0) for i in range(100, 400)]
    tables["fixture"] += [(i, 0, 0, 1, DAY, 1, 0, "Win", "Loss") for i in range(100, 400)]
    tables["match_performance"] += [(i, i, 90, None) for i in range(100, 400)]
    tables["season_performance"] += [(i, 0, 1, 1, 1, 1) for i in range(100, 400)]
    tables["market_value"] += [(i, "a", Decimal(1)) for i in range(100, 400)]
    tables["transfer"] += [(i, i, None, 1, DAY, None) for i in range(100, 400)]
    return tables


class StopsAt(SnapshotStore):
    """A store whose run is stopped before it publishes a version after the third."""

    def publish(self, *args, **kwargs):
        if self.latest().version == 3:
            raise InterruptedError
        return super().publish(*args, **kwargs)


def test_a_stopped_replay_goes_on_after_another_job_wrote_a_table(spark, tmp_path):
    pick = random.Random(6)
    tables, log = many_rows(pick), random_log(pick, 150)
    changes = spark.createDataFrame([Row(*c.values()) for c in log], LOG)
    ends = []
    for stopped in (False, True):
        store = SnapshotStore(spark, str(tmp_path / str(stopped)), new=True)
        store.publish({t: table(spark, t, rows) for t, rows in tables.items()})
        if stopped:
            with pytest.raises(InterruptedError):
                replay_log(StopsAt(spark, store.root), changes)
            store.publish({"player": store.restore()["player"]})
        replay_log(store, changes)
        ends.append(store.restore())
    for name in ("player", "fixture", *OWNED):
        assert contents(ends[0][name].collect()) == contents(ends[1][name].collect()), name

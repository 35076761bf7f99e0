"""The log of club changes against a model that applies one change at a time."""

from __future__ import annotations

import os
import random
import unicodedata

import pytest

from matchday.operators.club_changes import apply_judged, judge_club_changes, settle_moves
from matchday.schema import SPECS
from matchday.session import ensure_checkpoint_dir
from matchday.sources import read_table, read_tables

KEYS = {"league": "league_id", "club": "club_id", "coach": "coach_id"}
LIMITS = {"season_name": 50, "first_name": 50, "last_name": 50, "league_name": 100, "club_name": 100}
PARENTS = {"country_abbr": "country", "nationality": "country", "league_id": "league", "stadium_id": "stadium",
           "coach_id": "coach", "club_id": "club"}


def folded(text: str) -> str:
    plain = unicodedata.normalize("NFD", text)
    return "".join(c for c in plain if not unicodedata.combining(c)).lower()


def replay(tables: dict[str, dict], played: set, log: list[dict]) -> list[bool]:
    """Change ``tables`` (rows by id) and tell which changes applied."""
    start = {t: max([*tables[t], *(c[k] for c in log if c[k] is not None)]) + 1 for t, k in KEYS.items()}
    applied = []
    for c in log:
        table, key = c["table_name"], KEYS[c["table_name"]]
        row = {k: c[k] for k in SPECS[table].columns if k != key}
        taken = [k for k, r in tables["coach"].items() if r["club_id"] == c["club_id"] is not None]
        names = [k for k in row if k in LIMITS]
        ok = c["action"] == "insert" or c[key] in tables[table]
        if c["action"] == "delete":
            ok = ok and c[key] not in played
        else:
            ok = (ok and all(row[k] is not None and len(row[k]) <= LIMITS[k] for k in names)
                  and not (table == "club" and row["country_abbr"] is None)
                  and all(row[k] is None or row[k] in tables[p] for k, p in PARENTS.items() if k in row)
                  and not (table == "coach" and set(taken) - {c[key]})
                  and not (table == "league" and any(
                      folded(r["league_name"]) == folded(row["league_name"])
                      and folded(r["season_name"]) == folded(row["season_name"]) for r in tables["league"].values())))
        applied.append(ok)
        if ok and c["action"] == "delete":
            del tables["league"][c[key]]
            for club in tables["club"].values():
                club["league_id"] = None if club["league_id"] == c[key] else club["league_id"]
        elif ok:
            tables[table][start[table] + c["change_id"] if c["action"] == "insert" else c[key]] = row
    return applied


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_log(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    ds = read_tables(spark, path)
    log = sorted((r.asDict() for r in read_table(spark, path, "club_change").collect()), key=lambda c: c["change_id"])
    key = {**KEYS, "country": "country_abbr", "stadium": "stadium_id"}
    tables = {t: {r[k]: {c: v for c, v in r.asDict().items() if c != k} for r in ds[t].collect()} for t, k in key.items()}
    played = {r[0] for r in ds["fixture"].select("league_id").distinct().collect()}
    wanted = replay(tables, played, log)
    judged = judge_club_changes(ds, read_table(spark, path, "club_change")).checkpoint()
    got = {r.change_id: r.reason for r in judged.collect()}
    wrong = [(c, got[c["change_id"]]) for c, ok in zip(log, wanted) if ok != (got[c["change_id"]] is None)]
    assert not wrong
    assert len(got) == len(log) and {"club_taken", "in_use", None} < set(got.values())
    after = apply_judged(ds, judged)
    for table, k in KEYS.items():
        rows = {r[k]: {c: v for c, v in r.asDict().items() if c != k} for r in after[table].collect()}
        for row in tables[table].values():  # clubs keep some ids as text
            row.update({c: f"{v}.0" for c, v in row.items() if table == "club" and c in ("stadium_id", "coach_id")
                        and isinstance(v, int)})
        assert rows == tables[table]
    kept = ds["season_performance"].where(ds["season_performance"].league_id.isin(list(tables["league"])))
    orphans = {r[0] for r in ds["season_performance"].select("league_id").distinct().collect()} - {
        r.league_id for r in ds["league"].collect()}
    assert not orphans and after["season_performance"].count() == kept.count()


def test_moves_equal_one_at_a_time(spark):
    ensure_checkpoint_dir(spark)
    pick = random.Random(4)
    at = {coach: pick.choice([None, *range(12)]) for coach in range(14)}
    moves = [(-1, coach, club, False) for coach, club in at.items()]
    wanted = {}
    for i in range(150):
        coach, club = pick.randrange(20), pick.choice([None, *range(14)])
        moves.append((i, coach, club, True))
        wanted[i] = club is None or all(c == coach or k != club for c, k in at.items())
        if wanted[i]:
            at[coach] = club
    got = settle_moves(spark.createDataFrame(moves, "at long, coach long, club long, open boolean")).collect()
    assert {r.at: r.applies for r in got} == wanted and len(got) == len(wanted)

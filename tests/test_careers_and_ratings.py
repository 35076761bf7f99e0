"""Players' stays at clubs against SQL, and club ratings against a dense solution of the same equations."""

from __future__ import annotations

import os

import numpy as np
import pytest

from matchday.operators.careers import PLAYER_CLUB_SPELLS_SQL
from matchday.operators.ratings import _with_pull, club_strength_ratings
from matchday.plans import reports
from matchday.sources import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spells_equal_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(reports.player_club_spells(spark, path), PLAYER_CLUB_SPELLS_SQL, path)


def plain_ratings(rows: list[tuple]) -> dict[int, tuple[int, float, float]]:
    """Least squares with one more equation per club that pulls its rating to 0."""
    rows = [r for r in rows if r[0] != r[1] and None not in r[2:]]
    clubs = sorted({c for r in rows for c in r[:2]})
    place = {c: i for i, c in enumerate(clubs)}
    games = np.zeros((len(rows) + len(clubs), len(clubs) + 1))
    for i, (home, away, *_) in enumerate(rows):
        games[i, [place[home], place[away], -1]] = 1, -1, 1
    games[len(rows):, :-1] = np.eye(len(clubs))
    goals = np.array([r[2] - r[3] for r in rows] + [0] * len(clubs), float)
    solved = np.linalg.lstsq(games, goals, rcond=None)[0]
    played = np.abs(games[:len(rows), :-1]).sum(axis=0)
    return {c: (int(played[i]), solved[i], solved[-1]) for c, i in place.items()}


def check(fixtures) -> None:
    wanted = plain_ratings([tuple(r) for r in fixtures.select(
        "home_team_id", "away_team_id", "home_score", "away_score").collect()])
    got = {r.club_id: (r.matches, r.rating, r.home_advantage) for r in club_strength_ratings(fixtures).collect()}
    assert got.keys() == wanted.keys()
    for club, (matches, rating, advantage) in wanted.items():
        assert got[club][0] == matches
        assert got[club][1:] == pytest.approx((rating, advantage), abs=1e-9)
    assert sum(r[1] for r in got.values()) == pytest.approx(0, abs=1e-8)


def test_ratings_of_given_fixtures(spark, data_root):
    check(read_table(spark, os.path.join(data_root, "sf0.001"), "fixture"))


def test_ratings_of_separate_groups_and_odd_rows(spark):
    # Made-up results: two groups without common opponents, an unplayed match and one against itself.
    rows = [(1, 2, 3, 0), (2, 1, 1, 1), (2, 1, 1, 1), (7, 8, 0, 5), (1, 1, 9, 0), (3, 1, None, 2), (None, 1, 2, 2)]
    schema = "home_team_id long, away_team_id long, home_score int, away_score int"
    check(spark.createDataFrame(rows[:-1], schema))
    assert club_strength_ratings(spark.createDataFrame(rows[4:], schema)).collect() == []
    assert club_strength_ratings(spark.createDataFrame([(1, 2, 1, 1)], schema)).count() == 2


def test_a_step_of_the_ratings_sends_no_clubs_to_the_driver(spark):
    state = spark.createDataFrame([(1, 0.5), (2, 2.0)], "club_id long, step double")
    links = spark.createDataFrame([(1, 2, 3), (2, 1, 3)], "club_id long, other long, n long")
    moved = _with_pull(state, links)
    assert {r.club_id: r.pull for r in moved.collect()} == {1: 6.0, 2: 1.5}
    assert "Broadcast" not in moved._jdf.queryExecution().executedPlan().toString()

"""Chart series against a brute-force computation on small rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from matchday.operators import series
from tests.helpers import table

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _model(rows):
    points = {}
    for player, text, value in rows:
        try:
            month, rest = text.split(" ", 1)
            day, year = rest.split(", ")
            d = dt.date(int(year), MONTHS.index(month) + 1, int(day))
        except (ValueError, AttributeError):
            continue
        if value is None:
            continue
        points.setdefault(player, []).append((d, value))
    out = {}
    for player, pts in points.items():
        if len(pts) < 2:
            continue
        pts.sort()
        n = len(pts)
        lo, hi = min(v for _, v in pts), max(v for _, v in pts)
        if hi == lo:
            hi = lo + 1
        step = max(1, n // 8)
        for i, (d, v) in enumerate(pts):
            out[(player, i)] = (d, v, i / (n - 1), float(v - lo) / float(hi - lo), i % step == 0)
    return out


def test_series_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for player in range(6):
        for _ in range(rng.choice([0, 1, 2, 5, 20])):
            text = f"{rng.choice(MONTHS)} {rng.randint(1, 28)}, {rng.randint(2015, 2017)}"
            rows.append((player, text, Decimal(rng.choice(["1.00", "2.50", "2.50", "9.99"]))))
    rows += [(7, "Mar 1, 2020", Decimal("5.00")), (7, "Mar 1, 2020", Decimal("5.00")),
             (8, "Feb 30, 2021", Decimal("1.00")), (8, "Jan 1, 2020", None),
             (8, "Jan 2, 2020", Decimal("1.00"))]
    got = {(r.player_id, r.i): (r.value_date, r.market_value, r.x, r.y, r.label)
           for r in series.market_value_series(table(spark, "market_value", rows)).collect()}
    want = _model(rows)
    assert set(got) == set(want)
    for k, (d, v, x, y, label) in want.items():
        gd, gv, gx, gy, glabel = got[k]
        assert (gd, gv, glabel) == (d, v, label)
        assert abs(gx - x) < 1e-12 and abs(gy - y) < 1e-12
    assert got[(7, 0)][3] == 0.0 and got[(7, 1)][3] == 0.0  # flat series
    assert not any(p == 8 for p, _ in got)  # one usable point only


def test_ticks_are_six_levels_with_labels(spark):
    rows = [(0, "Jan 1, 2020", Decimal("0.40")), (0, "Jan 2, 2020", Decimal("5.40")),
            (1, "Jan 1, 2020", Decimal("2000")), (1, "Jan 2, 2020", Decimal("2000"))]
    got = {(r.player_id, r.k): (r.value, r.label) for r in
           series.market_value_ticks(table(spark, "market_value", rows)).collect()}
    assert [got[(0, k)][1] for k in range(6)] == ["0", "1", "2", "3", "4", "5"]
    assert got[(1, 0)] == (2000.0, "2K") and got[(1, 5)] == (2001.0, "2K")


def test_compact_labels_of_distinct_amounts(spark):
    rows = [(0, "x", Decimal("2.50")), (1, "y", Decimal("2.50")), (2, "z", None)]
    got = series.compact_value_labels(table(spark, "market_value", rows)).collect()
    assert [(r.market_value, r.label) for r in got] == [(Decimal("2.50"), "3")]


def test_many_copies_of_one_point_are_numbered_once_each(spark, monkeypatch):
    monkeypatch.setattr(series, "COPIES_PER_TASK", 7)
    rows = [(0, "Jan 1, 2020", Decimal("1.00"))] * 30 + [(0, "Jan 2, 2020", Decimal("2.00"))] * 3
    got = series.market_value_series(table(spark, "market_value", rows)).collect()
    assert sorted(r.i for r in got) == list(range(33))
    assert {r.i for r in got if r.market_value == Decimal("2.00")} == {30, 31, 32}

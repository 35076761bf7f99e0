"""Valuation files against Python's own CSV and date parsers."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from decimal import Decimal, InvalidOperation

import duckdb
import pytest
from matchday.sources.agencies import first_valuations, read_valuation_files

FORMS = ("%b %d, %Y", "%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y")


def parsed(convert, text):
    try:
        return convert(text)
    except (ValueError, InvalidOperation, TypeError):
        return None


def whole(text: str) -> int:
    value = Decimal(text)
    if value != int(value):
        raise ValueError
    return int(value)


def plain_valuations(files: list[tuple[int, str | None]]) -> set[tuple]:
    found: dict = {}
    for file_id, content in sorted(files, key=lambda f: f[0]):
        rows = [r for r in csv.reader(io.StringIO(content or "", newline="")) if r]
        if not rows:
            continue
        rows = [dict(zip([h.strip().lower() for h in rows[0]], r)) for r in rows[1:]]

        def day(text, form):
            return parsed(lambda t: dt.datetime.strptime(t, form).date(), text)

        form = max(FORMS, key=lambda f: sum(day(r.get("market_value_date"), f) is not None for r in rows))
        for r in rows:
            player, date = parsed(whole, r.get("player_id")), day(r.get("market_value_date"), form)
            value = parsed(Decimal, r.get("market_value"))
            if None not in (player, date, value):
                found.setdefault((player, date), (value, file_id))
    return {(*k, *v) for k, v in found.items()}


def test_unusable_rows_keep_their_place_and_reason(spark):
    # Made-up files: a missing column, an open quote, a day that only one form can read.
    text = 'PLAYER_ID , market_value,market_value_date\r\n1.0,2,04/03/2021\r\n\r\n1.5,2,13/03/2021\r\nx\n2,?,04/03/2021\n3,1,"'
    rows = read_valuation_files(spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "a,b\n1,2")],
                                                      "file_id long, content string"))
    got = [(r.file_id, r.place, r.reason) for r in rows.collect()]
    assert sorted(got, key=str) == [(1, 1, None), (1, 2, "invalid:player_id"), (1, 3, "invalid:player_id"),
                                    (1, 4, "invalid:market_value"), (1, 5, "invalid:market_value_date"),
                                    (4, 1, "invalid:player_id")]
    assert [tuple(r) for r in first_valuations(rows).collect()] == [(1, dt.date(2021, 3, 4), Decimal(2), 1)]

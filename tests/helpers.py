"""Small builders of football tables for tests; all names and figures are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from matchday.schema import SPECS, Dataset


def table(spark: SparkSession, name: str, rows: list[tuple], typed: bool = False):
    spec = SPECS[name]
    return spark.createDataFrame(rows, spec.typed if typed else spec.raw)


def small_dataset(spark: SparkSession) -> Dataset:
    """A tiny dataset with id 0, orphans, a clubless player and repeated rows."""
    d = dt.date
    tables = {
        "country": [("AAA", "Aland"), ("BBB", "Borvia")],
        "playing_position": [(0, "Goalkeeper", "goalkeeper"), (1, "Striker", "attack")],
        "league": [(0, "Premier Test", "22/23"), (1, "Premier Test", "23/24"),
                   (2, "PREMIER TÉST", "22/23"), (3, "Cup", "22/23")],
        "stadium": [(0, "Arena Uno", 1000, "1", "Main St", "Uno", "Aland", "+1"),
                    (1, "Empty Ground", None, None, None, None, None, None)],
        "club": [(0, "Alpha FC", "AAA", 0, "0.0", "0.0"), (1, "Beta United", "BBB", 0, "0.0",
                                                               None),
                 (2, "Gamma", "AAA", None, "", "7.5")],
        "coach": [(0, "Ann", "Coach", d(1970, 1, 1), "AAA", 0),
                  (1, "Bob", "Trainer", None, None, 0),
                  (2, "Cid", "Boss", d(1980, 2, 29), "BBB", None)],
        "player": [(0, "Zed", "Zero", d(2000, 2, 29), "Uno", Decimal("180.00"), "Left", 1,
                    "AAA", 0),
                   (1, "Ivo", "Ibrahimović", d(1990, 5, 5), None, None, "right", None, "", 1),
                   (2, "Ana", "Alone", None, None, None, None, 0, None, None),
                   (3, "Orph", "Club", d(1995, 1, 1), None, None, "Both", 0, "BBB", 99)],
        "fixture": [(0, 0, 0, 1, d(2022, 8, 1), 2, 1, "Win", "Loss"),
                    (1, 0, 1, 0, d(2022, 9, 1), None, None, None, None),
                    (2, None, 0, 1, d(2022, 10, 1), 1, 1, None, "Draw"),
                    (3, 1, 1, 1, d(2023, 8, 1), 0, 0, "Draw", "Draw")],
        "match_performance": [(0, 0, 90, Decimal("7.50")), (0, 0, 90, Decimal("7.50")),
                              (0, 1, None, None)],
        "season_performance": [(0, 0, 10, 5, 2, 900), (1, 0, 10, 5, 1, 800),
                               (1, 0, 10, 5, 1, 800), (0, 3, 1, None, 0, 90),
                               (3, 1, 2, -1, 0, 10)],
        "market_value": [(0, "Sep 8, 2017", Decimal("1.50")), (0, "Sep 8, 2017", None),
                         (0, "Feb 30, 2021", Decimal("2.00")), (1, "Jan 1, 2020", Decimal("3.00"))],
        "transfer": [(0, 0, None, 0, d(2019, 1, 1), Decimal("1.00")),
                     (1, 1, 0, 1, d(2020, 1, 1), None)],
    }
    return Dataset({n: table(spark, n, rows) for n, rows in tables.items()})

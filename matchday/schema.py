"""Table specifications and the dataset container.

One :class:`TableSpec` per table drives loading, validation, integrity rules
and snapshots, so those jobs work on any table set; only reports and football
rules know the meaning of the columns.

Two type views exist for each table. ``raw`` is the form a loader receives
(ids written as text such as ``'12.0'``, valuation dates as text such as
``'Sep 8, 2017'``). ``typed`` is the cleaned form written by a full load.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to ``parent.parent_column``.

    ``on_delete`` is what deleting the parent does to children: ``restrict``,
    ``cascade`` or ``set_null``. ``text_id`` marks a child column stored as text
    that holds a whole number (``'12.0'`` refers to id 12).
    """

    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str
    text_id: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    raw: T.StructType
    typed: T.StructType
    primary_key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    enums: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    int_text: tuple[str, ...] = ()
    date_text: Mapping[str, str] = field(default_factory=dict)
    id_column: str | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """Column names of the raw table, in order."""
        return [f.name for f in self.raw.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
HEIGHT, MONEY, RATING = T.DecimalType(5, 2), T.DecimalType(15, 2), T.DecimalType(4, 2)

# Allowed values of the enumerated columns, in their declared spelling.
FOOT_VALUES = ("Left", "Right", "Both")
RESULT_VALUES = ("Win", "Loss", "Draw")

# Valuation dates arrive as text with an English month abbreviation.
VALUE_DATE_FORMAT = "MMM d, yyyy"

_country = _struct(("country_abbr", S), ("country_name", S))
_position = _struct(("position_id", L), ("position_name", S), ("position_category", S))
_league = _struct(("league_id", L), ("league_name", S), ("season_name", S))
_stadium = _struct(("stadium_id", L), ("stadium_name", S), ("capacity", I),
                   ("street_number", S), ("street_name", S), ("city", S),
                   ("country", S), ("phone_number", S))
_club_raw = _struct(("club_id", L), ("club_name", S), ("country_abbr", S),
                    ("league_id", L), ("stadium_id", S), ("coach_id", S))
_club = _struct(("club_id", L), ("club_name", S), ("country_abbr", S),
                ("league_id", L), ("stadium_id", L), ("coach_id", L))
_coach = _struct(("coach_id", L), ("first_name", S), ("last_name", S), ("dob", D),
                 ("nationality", S), ("club_id", L))
_player = _struct(("player_id", L), ("first_name", S), ("last_name", S), ("dob", D),
                  ("place_of_birth", S), ("height_cm", HEIGHT), ("preferred_foot", S),
                  ("position_id", L), ("country_abbr", S), ("club_id", L))
_fixture = _struct(("match_id", L), ("league_id", L), ("home_team_id", L),
                   ("away_team_id", L), ("match_date", D), ("home_score", I),
                   ("away_score", I), ("home_result", S), ("away_result", S))
_match_perf = _struct(("match_id", L), ("player_id", L), ("play_time", I),
                      ("performance_rating", RATING))
_season_perf = _struct(("player_id", L), ("league_id", L), ("appearance_count", I),
                       ("goal_count", I), ("assist_count", I), ("play_time", I))
_value_raw = _struct(("player_id", L), ("market_value_date", S), ("market_value", MONEY))
_value = _struct(("player_id", L), ("market_value_date", D), ("market_value", MONEY))
_transfer = _struct(("transfer_id", L), ("player_id", L), ("old_club_id", L),
                    ("new_club_id", L), ("transfer_date", D), ("transfer_fee", MONEY))

SPECS: dict[str, TableSpec] = {
    "country": TableSpec(
        "country", _country, _country, ("country_abbr",), (("country_name",),),
        required=("country_abbr", "country_name"),
        max_length={"country_abbr": 3, "country_name": 100}),
    "playing_position": TableSpec(
        "playing_position", _position, _position, ("position_id",),
        required=("position_id", "position_name"),
        max_length={"position_name": 50, "position_category": 100},
        id_column="position_id"),
    "league": TableSpec(
        "league", _league, _league, ("league_id",), (("league_name", "season_name"),),
        required=("league_id", "league_name", "season_name"),
        max_length={"league_name": 100, "season_name": 50}, id_column="league_id"),
    "stadium": TableSpec(
        "stadium", _stadium, _stadium, ("stadium_id",),
        required=("stadium_id", "stadium_name"),
        max_length={"stadium_name": 100, "street_number": 20, "street_name": 100,
                    "city": 100, "country": 100, "phone_number": 25},
        id_column="stadium_id"),
    "club": TableSpec(
        "club", _club_raw, _club, ("club_id",),
        required=("club_id", "club_name", "country_abbr"),
        max_length={"club_name": 100, "country_abbr": 3},
        int_text=("stadium_id", "coach_id"), id_column="club_id"),
    "coach": TableSpec(
        "coach", _coach, _coach, ("coach_id",),
        required=("coach_id", "first_name", "last_name"),
        max_length={"first_name": 50, "last_name": 50, "nationality": 3},
        id_column="coach_id"),
    "player": TableSpec(
        "player", _player, _player, ("player_id",),
        required=("player_id", "first_name", "last_name"),
        max_length={"first_name": 50, "last_name": 50, "place_of_birth": 100,
                    "country_abbr": 3},
        enums={"preferred_foot": FOOT_VALUES}, id_column="player_id"),
    "fixture": TableSpec(
        "fixture", _fixture, _fixture, ("match_id",),
        (("home_team_id", "away_team_id", "match_date"),),
        required=("match_id", "home_team_id", "away_team_id", "match_date"),
        enums={"home_result": RESULT_VALUES, "away_result": RESULT_VALUES},
        id_column="match_id"),
    "match_performance": TableSpec(
        "match_performance", _match_perf, _match_perf, ("match_id", "player_id"),
        required=("match_id", "player_id"), defaults={"play_time": 0}),
    "season_performance": TableSpec(
        "season_performance", _season_perf, _season_perf, ("player_id", "league_id"),
        required=("player_id", "league_id"),
        defaults={"appearance_count": 0, "goal_count": 0, "assist_count": 0,
                  "play_time": 0}),
    "market_value": TableSpec(
        "market_value", _value_raw, _value, ("player_id", "market_value_date"),
        required=("player_id", "market_value_date", "market_value"),
        date_text={"market_value_date": VALUE_DATE_FORMAT}),
    "transfer": TableSpec(
        "transfer", _transfer, _transfer, ("transfer_id",),
        required=("transfer_id", "player_id", "new_club_id", "transfer_date"),
        id_column="transfer_id"),
}

# Parents before children: the order a full load writes tables in.
TABLES: tuple[str, ...] = tuple(SPECS)

# Tables whose row count is fixed whatever the size of the dataset, so they
# may always be broadcast.
FIXED_SIZE_TABLES = frozenset({"country", "playing_position"})

# Declared references, grouped by child table with each table's columns in
# declaration order; rules report the first missing reference in this order.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("club", "country_abbr", "country", "country_abbr", "restrict"),
    ForeignKey("club", "league_id", "league", "league_id", "set_null"),
    ForeignKey("club", "stadium_id", "stadium", "stadium_id", "set_null", text_id=True),
    ForeignKey("club", "coach_id", "coach", "coach_id", "set_null", text_id=True),
    ForeignKey("coach", "nationality", "country", "country_abbr", "set_null"),
    ForeignKey("coach", "club_id", "club", "club_id", "set_null"),
    ForeignKey("player", "position_id", "playing_position", "position_id", "set_null"),
    ForeignKey("player", "country_abbr", "country", "country_abbr", "set_null"),
    ForeignKey("player", "club_id", "club", "club_id", "set_null"),
    ForeignKey("market_value", "player_id", "player", "player_id", "cascade"),
    ForeignKey("fixture", "league_id", "league", "league_id", "restrict"),
    ForeignKey("fixture", "home_team_id", "club", "club_id", "restrict"),
    ForeignKey("fixture", "away_team_id", "club", "club_id", "restrict"),
    ForeignKey("transfer", "player_id", "player", "player_id", "cascade"),
    ForeignKey("transfer", "old_club_id", "club", "club_id", "set_null"),
    ForeignKey("transfer", "new_club_id", "club", "club_id", "restrict"),
    ForeignKey("season_performance", "player_id", "player", "player_id", "cascade"),
    ForeignKey("season_performance", "league_id", "league", "league_id", "cascade"),
    ForeignKey("match_performance", "match_id", "fixture", "match_id", "cascade"),
    ForeignKey("match_performance", "player_id", "player", "player_id", "cascade"),
)


def references_to(parent: str) -> list[ForeignKey]:
    """Every declared reference whose parent is ``parent``."""
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]


def reference_levels(tables: Iterable[str]) -> list[list[str]]:
    """Tables by level: each refers only to tables of earlier levels or of its own.

    Tables that refer to each other, as clubs and coaches do, share a level.
    """
    left = list(dict.fromkeys(tables))
    levels = []
    while left:
        reach = {t: {t} for t in left}
        for _ in left:
            for fk in FOREIGN_KEYS:
                if fk.child in reach and fk.parent in reach:
                    reach[fk.child] |= reach[fk.parent]
        level = [t for t in left if all(t in reach[above] for above in reach[t])]
        levels.append(level)
        left = [t for t in left if t not in level]
    return levels


class Dataset(Mapping[str, DataFrame]):
    """An immutable name-to-DataFrame mapping; changes return a new Dataset."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> Dataset:
        """A new Dataset with the given tables swapped in."""
        merged = dict(self._tables)
        merged.update(tables)
        return Dataset(merged)

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self._tables[name]
        except KeyError as exc:
            raise AttributeError(name) from exc


def empty_table(spark: SparkSession, name: str, typed: bool = False) -> DataFrame:
    """A table with no rows, in its raw (or typed) form."""
    spec = SPECS[name]
    return spark.createDataFrame([], spec.typed if typed else spec.raw)

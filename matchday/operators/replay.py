"""Replay of a log of typed-in changes, as if each were applied alone and in order.

Every change meets the tables as the earlier ones left them, but no row is
visited one by one. What a change needs to know is the state of a few things just
before it, and each follows from the latest earlier change to that thing:

* whether a row is there: the last insert or delete of its key, else the table;
* a player's club: the last correction or transfer, else the table;
* whether a player may be deleted: the sum of rows that came and went so far.

Fixtures take their match performances along, players with rows in other tables
stay, and what refers to a missing row is refused. Leagues, clubs, countries and
positions are not changed by the log. Two fixtures of the same teams and day may
both exist.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import derive_results
from matchday.operators.common import likely_rows, running_before, with_likely
from matchday.operators.rules import column_rule_reason, negative_stat_reason, self_match_reason
from matchday.schema import SPECS, Dataset
from matchday.session import ensure_checkpoint_dir

# Tables whose rows belong to a player, with the column that tells them apart.
OWNED = {"season_performance": "league_id", "match_performance": "match_id",
         "market_value": "market_value_date", "transfer": "transfer_id"}

# Fields of the log that refer to other tables, in the order in which missing ones are reported.
REFERENCES = {"match_id": ("fixture", "match_id"), "player_id": ("player", "player_id"),
              "position_id": ("playing_position", "position_id"), "country_abbr": ("country", "country_abbr"),
              "league_id": ("league", "league_id"), "club_id": ("club", "club_id"),
              "home_team_id": ("club", "club_id"), "away_team_id": ("club", "club_id"),
              "new_club_id": ("club", "club_id")}


def is_change(action: str, *tables: str) -> Column:
    """Whether a change of the log has this action and is for one of these tables."""
    return (F.col("action") == action) & F.col("table_name").isin(*tables)


def _matching(table: DataFrame, wanted: DataFrame, on: list[str]) -> DataFrame:
    """Which of the ``wanted`` keys a table has, once each; hardly any other rows are shuffled."""
    return likely_rows(table, wanted, on).join(wanted.distinct(), on).select(*on).distinct()


def with_known_references(ds: Dataset, log: DataFrame, references: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add ``has_<field>``: whether the row that a field of a change refers to is there.

    ``references`` names the table and key of each field. All are looked up at once, as
    pairs of table and key, so the tables are read once and only their keys meet the log.
    """
    asked = log.select("change_id", F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), F.lit(parent).alias("parent"), F.col(field).cast("string").alias("key"))
        for field, (parent, _) in references.items()])).alias("r")).select("change_id", "r.*").where(
        F.col("key").isNotNull())
    parents = functools.reduce(DataFrame.unionByName, [
        ds[parent].select(F.lit(parent).alias("parent"), F.col(key).cast("string").alias("key"))
        for parent, key in dict.fromkeys(references.values())])
    known = asked.join(_matching(parents, asked.select("parent", "key"), ["parent", "key"]), ["parent", "key"])
    found = known.groupBy("change_id").agg(F.collect_set("field").alias("found"))
    return log.join(found, "change_id", "left").withColumns({
        f"has_{field}": F.coalesce(F.array_contains("found", field), F.lit(False)) for field in references}).drop("found")


def missing_parent(*fields: str) -> Column:
    """The first of these fields that refers to a missing row, as a reason."""
    return F.coalesce(*[F.when(F.col(f).isNotNull() & ~F.col(f"has_{f}"), F.lit(f"fk:{f}")) for f in fields])


def _own_fault(log: DataFrame) -> Column:
    """Why a change could never be applied to these tables, whatever came before it."""
    def rules(table: str, *skipped: str) -> Column:
        names = [c for c in SPECS[table].columns if c in log.columns and c not in skipped]
        return column_rule_reason(log.select(*names), table)

    negative = negative_stat_reason("negative:{col}")
    date_missing = F.when(F.col("transfer_date").isNull(), F.lit("not_null:transfer_date"))
    player = F.coalesce(rules("player"), missing_parent("position_id", "country_abbr", "club_id"))
    return (F.when(is_change("insert", "player") | is_change("update", "player"), player)
            .when(is_change("insert", "fixture"), F.coalesce(
                F.when(self_match_reason().isNotNull(), F.lit("self_match")), rules("fixture"),
                missing_parent("league_id", "home_team_id", "away_team_id")))
            .when(is_change("update", "fixture") & F.col("plays_itself"), F.lit("self_match"))
            .when(is_change("insert", "season_performance"), F.coalesce(
                negative, rules("season_performance"), missing_parent("player_id", "league_id")))
            .when(is_change("update", "season_performance"), negative)
            .when(is_change("insert", "match_performance"), F.coalesce(
                rules("match_performance"), missing_parent("match_id", "player_id")))
            .when(is_change("insert", "market_value"), F.coalesce(
                rules("market_value"), missing_parent("player_id")))
            .when(is_change("transfer", "transfer"), F.coalesce(
                F.when(F.col("transfer_fee") < 0, F.lit("negative_fee")),
                F.when(~F.col("has_player_id"), F.lit("unknown_player")),
                F.when(~F.col("has_new_club_id"), F.lit("unknown_club")), date_missing)))


def _judge_transfers(ds: Dataset, log: DataFrame) -> DataFrame:
    """``change_id, old_club_id, club_reason`` of the transfers: a move must leave the present club."""
    asked = is_change("transfer", "transfer")
    moves = log.where(asked | is_change("update", "player")).withColumn("club_then", F.when(
        F.col("fault").isNull(), F.struct(F.when(asked, F.col("new_club_id")).otherwise(F.col("club_id")).alias("id"))))
    known = running_before(moves.select("change_id", "player_id", "new_club_id", "club_then", asked.alias("asked")),
                           ["player_id"], ["change_id"], "club_then", "latest", how="last").where("asked")
    stored = ds["player"].select("player_id", F.col("club_id").alias("first"))
    now = F.when(F.col("latest").isNotNull(), F.col("latest.id")).otherwise(F.col("first"))
    return known.join(stored, "player_id", "left").select(
        "change_id", now.alias("old_club_id"),
        F.when(now == F.col("new_club_id"), F.lit("same_club")).alias("club_reason"))


def _item(table: str) -> Column:
    return F.col(OWNED[table]).cast("string").alias("item")


def _owned_events(ds: Dataset, log: DataFrame, removed: DataFrame) -> DataFrame:
    """Changes to rows that belong to players, by ``table_name, player_id, item``.

    ``there`` tells whether the row is there afterwards (null: as before). Rows that go
    with their fixture (``removed``: match_id, gone_at) are deletes too, marked ``with_fixture``.
    """
    item = functools.reduce(lambda done, t: done.when(F.col("table_name") == t, _item(t)), OWNED,
                            F.when(F.lit(False), F.lit("")))
    own = log.where(F.col("table_name").isin(*OWNED) & (F.col("action") != "transfer") & F.col("fault").isNull())
    owner = ds["transfer"].join(own.where(is_change("delete", "transfer")).select("transfer_id").distinct(),
                                "transfer_id").select("transfer_id", F.col("player_id").alias("owner"))
    own = own.join(owner, "transfer_id", "left").select(
        "table_name", F.when(F.col("table_name") == "transfer", F.col("owner")).otherwise(F.col("player_id"))
        .alias("player_id"), item.alias("item"), "change_id",
        F.when(F.col("action") == "insert", 1).when(F.col("action") == "delete", 0).alias("there"),
        F.lit(False).alias("with_fixture"))
    typed_in = log.where(is_change("insert", "match_performance") & F.col("fault").isNull())
    pairs = likely_rows(ds["match_performance"].select("match_id", "player_id"), removed, ["match_id"]).unionByName(
        typed_in.select("match_id", "player_id")).join(removed, "match_id").distinct()
    return own.unionByName(pairs.select(
        F.lit("match_performance").alias("table_name"), "player_id", F.col("match_id").cast("string").alias("item"),
        F.col("gone_at").alias("change_id"), F.lit(0).alias("there"), F.lit(True).alias("with_fixture")))


def _owned_keys(ds: Dataset, table: str) -> DataFrame:
    return ds[table].select(F.lit(table).alias("table_name"), "player_id", _item(table))


def _judge_owned(ds: Dataset, events: DataFrame) -> DataFrame:
    """The events with ``was_there``: whether the row was there just before."""
    key = ["table_name", "player_id", "item"]
    placed = running_before(events, key, ["change_id"], "there", "latest", how="last")
    stored = None
    for table in OWNED:
        part = _matching(_owned_keys(ds, table), events.where(F.col("table_name") == table).select(*key), key)
        stored = part if stored is None else stored.unionByName(part)
    return placed.join(stored.withColumn("stored", F.lit(1)), key, "left").withColumn(
        "was_there", F.coalesce("latest", "stored", F.lit(0)) == 1).drop("latest", "stored")


def _player_ends(ds: Dataset, log: DataFrame, owned: DataFrame, moves: DataFrame) -> DataFrame:
    """``player_id, end_at``: the first delete of each player that meets none of their rows."""
    asked = log.where(is_change("delete", "player") & F.col("has_player_id")).select(
        "player_id", "change_id", F.lit(0).alias("more"))
    players = asked.select("player_id").distinct()
    came = F.when(F.col("there") == 1, F.when(~F.col("was_there"), 1)).when(
        (F.col("there") == 0) & F.col("was_there"), -1)
    steps = owned.select("player_id", "change_id", came.alias("more")).where(F.col("more").isNotNull()).unionByName(
        moves.select("player_id", "change_id", F.lit(1).alias("more")))
    counted = running_before(steps.join(players, "player_id", "left_semi").unionByName(asked),
                             ["player_id"], ["change_id"], "more", "come")
    first = None
    for table in OWNED:
        rows = likely_rows(_owned_keys(ds, table), players, ["player_id"]).join(players, "player_id").distinct().groupBy("player_id").count()
        first = rows if first is None else first.unionByName(rows)
    first = first.groupBy("player_id").agg(F.sum("count").alias("first"))
    free = F.col("come") + F.coalesce("first", F.lit(0)) == 0
    return (counted.where("more = 0").join(first, "player_id", "left").where(free)
            .groupBy("player_id").agg(F.min("change_id").alias("end_at")))


def judge_changes(ds: Dataset, log: DataFrame, next_ids: Mapping[str, int | None] | None = None) -> DataFrame:
    """Tell which changes of a log apply, each judged after all those before it.

    ``log`` has ``change_id`` (unique, from 0, the order of entry), ``action`` (``insert``,
    ``update``, ``delete`` or ``transfer``), ``table_name`` and the fields of the tables.
    Added are ``reason`` (null if the change applies), ``old_club_id`` (of transfers that
    apply) and ``new_id``, the id of a new player, fixture or transfer. New ids exceed
    all ids in tables and log and ``next_ids``, so no change can name a row before it exists.

    Reasons are the first that holds among the row's own faults, as of the table
    operations, then ``same_club``, ``unknown_key`` (nothing to change or delete),
    ``duplicate_key``, ``unknown_player`` (deleted before) and ``in_use`` (a player who
    still has rows). A change of another kind is ``unknown_action``.
    """
    ensure_checkpoint_dir(log.sparkSession)
    log = with_known_references(ds, log, REFERENCES)
    alone = ds["fixture"].where(self_match_reason().isNotNull()).select("match_id").distinct()
    log = log.join(alone.withColumn("plays_itself", F.lit(True)), "match_id", "left")
    log = log.withColumn("fault", _own_fault(log)).checkpoint()
    removed = log.where(is_change("delete", "fixture") & F.col("has_match_id")).groupBy("match_id").agg(
        F.min("change_id").alias("gone_at"))
    transfers = _judge_transfers(ds, log)
    log = (log.join(removed, "match_id", "left").join(transfers, "change_id", "left")
           # What is entered for a fixture after its end finds no fixture.
           .withColumn("fault", F.coalesce("club_reason", "fault", F.when(
               is_change("insert", "match_performance") & (F.col("change_id") > F.col("gone_at")), F.lit("fk:match_id"))))
           .checkpoint())
    owned = _judge_owned(ds, _owned_events(ds, log, removed).checkpoint()).checkpoint()
    moves = log.where(is_change("transfer", "transfer") & F.col("fault").isNull())
    ends = _player_ends(ds, log, owned, moves)

    judged = (log.join(owned.where("not with_fixture").select("change_id", "was_there"), "change_id", "left")
              .join(ends, "player_id", "left"))
    was_there = F.coalesce("was_there", F.lit(False))
    changes_key = F.col("table_name").isin(*OWNED) & F.col("action").isin("update", "delete")
    late = F.col("change_id") > F.col("end_at")
    reason = (F.when(is_change("delete", "player"), F.when(~F.col("has_player_id") | late, F.lit("unknown_key"))
                     .when(F.col("end_at").isNull() | (F.col("change_id") < F.col("end_at")), F.lit("in_use")))
              .when(is_change("update", "player") & (~F.col("has_player_id") | late), F.lit("unknown_key"))
              .when(is_change("update", "fixture") | is_change("delete", "fixture"), F.when(
                  ~F.col("has_match_id") | (F.col("change_id") > F.col("gone_at")), F.lit("unknown_key")))
              .when(changes_key & (~was_there | late), F.lit("unknown_key"))
              .when(late & (F.col("table_name") != "fixture"), F.lit("unknown_player"))
              .when((F.col("action") == "insert") & was_there, F.lit("duplicate_key")))
    known = (is_change("insert", "player", "fixture", "season_performance", "match_performance", "market_value")
             | is_change("update", "player", "fixture", "season_performance")
             | is_change("delete", "player", "fixture", *OWNED) | is_change("transfer", "transfer"))
    judged = judged.withColumn("reason", F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_action"))
                               .otherwise(F.coalesce("fault", reason)))
    applies = F.col("reason").isNull()
    new_id = F.lit(None).cast("bigint")
    for table, column in (("player", "player_id"), ("fixture", "match_id"), ("transfer", "transfer_id")):
        used = ds[table].select(column).unionByName(log.select(column)).agg(F.max(column)).first()[0]
        start = max(-1 if used is None else used, ((next_ids or {}).get(table) or 0) - 1) + 1
        adds = is_change("transfer" if table == "transfer" else "insert", table)
        new_id = F.when(applies & adds, F.lit(start) + F.col("change_id")).otherwise(new_id)
    return judged.withColumns({"new_id": new_id, "old_club_id": F.when(applies, F.col("old_club_id"))}).drop(
        "fault", "club_reason", "gone_at", "was_there", "end_at", "plays_itself", *[f"has_{f}" for f in REFERENCES])


def mark_changing(ds: Dataset, judged: DataFrame) -> dict[str, DataFrame]:
    """The tables that judged changes can alter, with ``_changes``: false for rows that none of them concerns.

    The rows marked true are all that :func:`apply_judged` needs of these tables; a few others are among them.
    """
    applied = judged.where(F.col("reason").isNull())
    marked = {}
    for table in ("player", "fixture", *OWNED):
        # A transfer changes the player's club.
        sources = ("player", "transfer") if table == "player" else (table,)
        marked[table] = with_likely(ds[table], applied.where(F.col("table_name").isin(*sources)),
                                    SPECS[table].primary_key, "_changes")
    # Match performances go with their fixture.
    marked["match_performance"] = with_likely(
        marked["match_performance"], applied.where(is_change("delete", "fixture")), ["match_id"], "_goes").withColumn(
        "_changes", F.col("_changes") | F.col("_goes")).drop("_goes")
    return marked


def _fold(stored: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """A table after inserts, updates and deletes by key that are known to apply."""
    fields = [c for c in stored.columns if c not in key]
    values = F.struct(*[F.col(c).cast(stored.schema[c].dataType).alias(c) for c in fields])

    def at(action: str) -> Column:
        return F.when(F.col("action") == action, F.col("change_id"))

    last = changes.groupBy(*key).agg(
        F.max(at("delete")).alias("_gone"), F.max(at("insert")).alias("_added"), F.max(at("update")).alias("_set"),
        F.max_by(values, at("insert")).alias("_new"), F.max_by(values, at("update")).alias("_corrected"))
    kept = stored.join(last, key, "left").where(F.col("_gone").isNull()).select(*[
        F.when(F.col("_set").isNotNull(), F.col("_corrected")[c]).otherwise(F.col(c)).alias(c)
        if c in fields else F.col(c) for c in stored.columns])
    added = last.where(F.col("_added") > F.coalesce("_gone", F.lit(-1))).select(*[
        F.when(F.col("_set") > F.col("_added"), F.col("_corrected")[c]).otherwise(F.col("_new")[c]).alias(c)
        if c in fields else F.col(c) for c in stored.columns])
    return kept.unionByName(added)


def apply_judged(ds: Dataset, judged: DataFrame) -> dict[str, DataFrame]:
    """The tables that a run of judged changes (see :func:`judge_changes`) can alter, after it."""
    log = judged.where(F.col("reason").isNull())

    def of(*tables: str) -> DataFrame:
        return log.where(F.col("table_name").isin(*tables))

    def with_id(column: str) -> Column:
        return F.coalesce("new_id", column).alias(column)

    home, away = derive_results()
    scored = of("fixture").withColumns({"match_id": with_id("match_id"), "home_result": home, "away_result": away})
    # An update of a fixture sets its scores only.
    old = ds["fixture"].select("match_id", *[F.col(c).alias(f"_{c}") for c in (
        "league_id", "home_team_id", "away_team_id", "match_date")])
    scored = scored.join(old, "match_id", "left").withColumns({
        c: F.when(F.col("action") == "update", F.col(f"_{c}")).otherwise(F.col(c))
        for c in ("league_id", "home_team_id", "away_team_id", "match_date")})
    gone = of("fixture").where("action = 'delete'").select("match_id")

    players = _fold(ds["player"], of("player").withColumn("player_id", with_id("player_id")), ["player_id"])
    clubs = log.where(is_change("transfer", "transfer") | is_change("update", "player")).groupBy("player_id").agg(
        F.max_by(F.struct(F.when(F.col("action") == "transfer", F.col("new_club_id")).otherwise(F.col("club_id"))
                          .alias("id")), "change_id").alias("_club"))
    moved = players.join(clubs, "player_id", "left").withColumn("club_id", F.when(
        F.col("_club").isNotNull(), F.col("_club.id")).otherwise(F.col("club_id"))).select(*ds["player"].columns)
    transfers = of("transfer").withColumns({
        "transfer_id": with_id("transfer_id"),
        "action": F.when(F.col("action") == "transfer", F.lit("insert")).otherwise(F.col("action"))})
    tables = {"player": moved, "fixture": _fold(ds["fixture"], scored, ["match_id"]),
              "transfer": _fold(ds["transfer"], transfers, ["transfer_id"])}
    for table in ("season_performance", "match_performance", "market_value"):
        tables[table] = _fold(ds[table], of(table), list(SPECS[table].primary_key))
    tables["match_performance"] = tables["match_performance"].join(gone, "match_id", "left_anti").select(
        *ds["match_performance"].columns)
    return tables

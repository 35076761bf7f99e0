"""Replay of a log of new and changed leagues, clubs and coaches, each change alone and in order.

Whether a change applies mostly follows from the tables and the leagues deleted so
far. Only a coach's move depends on other moves: it needs a club that no other coach
has at that moment, and whether one has left depends on whether their own moves applied.
Such chains are settled in rounds, all clubs at once (see :func:`settle_moves`).
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import fold
from matchday.functions.ids import id_text
from matchday.operators.common import running_before
from matchday.operators.replay import is_change, missing_parent, with_known_references
from matchday.operators.rules import column_rule_reason
from matchday.schema import SPECS, Dataset
from matchday.session import ensure_checkpoint_dir

REFERENCES = {"club_id": ("club", "club_id"), "coach_id": ("coach", "coach_id"),
              "league_id": ("league", "league_id"), "stadium_id": ("stadium", "stadium_id"),
              "country_abbr": ("country", "country_abbr"), "nationality": ("country", "country_abbr")}
TABLES = ("league", "club", "coach")
CERTAIN = 1 << 32  # counts of certain and of possible coaches share one number


def settle_moves(moves: DataFrame) -> DataFrame:
    """``at, coach, applies`` of moves of coaches to clubs that must have no other coach.

    ``moves`` has ``at, coach, club, open``; those that are not ``open`` are known to apply,
    such as where coaches were at first. In each round some stays are certain (from a
    move that applies to the coach's next one, open or not) and more are possible (from
    any move to the coach's next that applies). An open move to a club with a certain
    other coach is refused, one to a club without a possible one applies. The earliest
    open move can always be settled, and mostly all but those behind it in a chain are.
    """
    settled = []
    moves = moves.checkpoint()
    while not moves.where("open").isEmpty():
        back = moves.withColumns({"back": -F.col("at"), "firm_at": F.when(~F.col("open"), F.col("at"))})
        stays = running_before(running_before(back, ["coach"], ["back"], "at", "next", how="last"),
                               ["coach"], ["back"], "firm_at", "next_firm", how="last")
        stays = stays.where(F.col("club").isNotNull())
        firm = F.when(F.col("open"), 0).otherwise(CERTAIN)
        steps = stays.select("club", "coach", F.explode(F.array(
            F.struct(F.col("at"), F.lit(0).alias("step"), F.lit(0).cast("bigint").alias("more")),
            F.struct(F.col("at"), F.lit(1).alias("step"), (firm + 1).cast("bigint").alias("more")),
            F.struct(F.col("next").alias("at"), F.lit(2).alias("step"), (-firm).cast("bigint").alias("more")),
            F.struct(F.col("next_firm").alias("at"), F.lit(3).alias("step"), F.lit(-1).cast("bigint").alias("more"))
        )).alias("s")).select("club", "coach", "s.*").where(F.col("at").isNotNull())
        # Two of a coach's stays can end together; their steps are one.
        steps = steps.groupBy("club", "coach", "at", "step").agg(F.sum("more").alias("more"))
        counted = running_before(running_before(steps, ["club"], ["at", "coach", "step"], "more", "all"),
                                 ["club", "coach"], ["at", "step"], "more", "own")
        others = F.col("all") - F.col("own")
        verdicts = counted.where("step = 0").select("at", "coach", F.when(others >= CERTAIN, F.lit(False)).when(
            others == 0, F.lit(True)).alias("applies"))
        judged = moves.join(verdicts, ["at", "coach"], "left").withColumn(
            "applies", F.when(F.col("open"), F.when(F.col("club").isNull(), F.lit(True)).otherwise(F.col("applies")))
        ).checkpoint()
        settled.append(judged.where("open and applies is not null").select("at", "coach", "applies"))
        moves = judged.where("applies is null or applies").select(
            "at", "coach", "club", (F.col("open") & F.col("applies").isNull()).alias("open")).checkpoint()
    nothing = moves.where("open").select("at", "coach", F.lit(True).alias("applies"))
    return functools.reduce(DataFrame.unionByName, settled, nothing)


def _own_fault(log: DataFrame) -> Column:
    """Why a change could never be applied to these tables, whatever came before it."""
    def rules(table: str) -> Column:
        names = [c for c in SPECS[table].columns if c in log.columns]
        return column_rule_reason(log.select(*names), table, ("not_null", "length"))

    def unknown(table: str) -> Column:
        return F.when((F.col("action") != "insert") & ~F.col(f"has_{table}_id"), F.lit("unknown_key"))

    league = is_change("insert", "league") | is_change("delete", "league")
    club = is_change("insert", "club") | is_change("update", "club")
    coach = is_change("insert", "coach") | is_change("update", "coach")
    return (F.when(is_change("delete", "league"), unknown("league"))
            .when(league, rules("league"))
            .when(club, F.coalesce(unknown("club"), rules("club"), missing_parent(
                "country_abbr", "league_id", "stadium_id", "coach_id")))
            .when(coach, F.coalesce(unknown("coach"), rules("coach"), missing_parent("nationality", "club_id")))
            .otherwise(F.lit("unknown_action")))


def judge_club_changes(ds: Dataset, log: DataFrame) -> DataFrame:
    """Tell which changes of a log apply, each judged after all those before it.

    ``log`` has ``change_id`` (unique, from 0, the order of entry), ``action``, ``table_name``
    and the fields of leagues, clubs and coaches. Leagues can be inserted and deleted, clubs
    and coaches inserted and updated. Added are ``reason`` (null if the change applies) and
    ``new_id``, above all ids in tables and log.

    Reasons: ``unknown_key``, ``not_null:``, ``length:`` and ``fk:`` with the field, ``in_use`` (a
    league with fixtures), ``duplicate_name_season`` and ``club_taken`` (another coach has it).
    """
    ensure_checkpoint_dir(log.sparkSession)
    log = with_known_references(ds, log, REFERENCES)
    log = log.withColumn("reason", _own_fault(log)).drop(*[f"has_{f}" for f in REFERENCES]).checkpoint()

    asked = log.where(is_change("delete", "league") & F.col("reason").isNull())
    played = ds["fixture"].join(asked.select("league_id").distinct(), "league_id").select("league_id").distinct()
    gone = asked.join(played, "league_id", "left_anti").groupBy("league_id").agg(F.min("change_id").alias("gone_at"))
    log = (log.join(played.withColumn("played", F.lit(True)), "league_id", "left").join(gone, "league_id", "left"))
    late = F.col("change_id") > F.col("gone_at")
    log = log.withColumn("reason", F.coalesce(
        "reason", F.when(is_change("delete", "league"), F.when(F.col("played"), F.lit("in_use")).when(
            late, F.lit("unknown_key"))).when(late & F.col("table_name").isin("club"), F.lit("fk:league_id"))))

    # A league's name and season are free once all leagues that had them are gone and none was added.
    name = [fold("league_name").alias("name"), fold("season_name").alias("season")]
    held = ds["league"].join(gone, "league_id", "left").groupBy(*name).agg(
        F.when(F.every(F.col("gone_at").isNotNull()), F.max("gone_at")).otherwise(F.lit((1 << 63) - 1)).alias("held_to"))
    added = log.where(is_change("insert", "league") & F.col("reason").isNull()).select("change_id", *name)
    placed = added.join(held, ["name", "season"], "left").where(
        F.col("held_to").isNull() | (F.col("change_id") > F.col("held_to")))
    first = placed.groupBy("name", "season").agg(F.min("change_id").alias("change_id")).select(
        "change_id", F.lit(True).alias("free"))

    starts = {t: _first_new_id(ds, log, t) for t in TABLES}
    new_id = functools.reduce(lambda done, t: done.when(
        is_change("insert", t), F.lit(starts[t]) + F.col("change_id")), TABLES, F.when(F.lit(False), F.lit(0)))
    log = log.join(first, "change_id", "left").withColumns({
        "reason": F.coalesce("reason", F.when(is_change("insert", "league") & F.col("free").isNull(),
                                              F.lit("duplicate_name_season"))),
        "new_id": new_id.cast("bigint")}).checkpoint()

    open_moves = log.where(F.col("table_name").isin("coach") & F.col("reason").isNull()).select(
        F.col("change_id").alias("at"), F.coalesce("new_id", "coach_id").alias("coach"),
        F.col("club_id").alias("club"), F.lit(True).alias("open"))
    wanted = open_moves.select(F.col("club").alias("club_id")).distinct()
    at_first = ds["coach"].join(wanted, "club_id", "left_semi").select(F.lit(-1).cast("bigint").alias("at"), F.col("coach_id").alias("coach"),
                                  F.col("club_id").alias("club"), F.lit(False).alias("open"))
    verdicts = settle_moves(open_moves.unionByName(at_first)).select(F.col("at").alias("change_id"), "applies")
    judged = log.join(verdicts, "change_id", "left").withColumn("reason", F.coalesce(
        "reason", F.when(~F.col("applies"), F.lit("club_taken"))))
    return judged.withColumn("new_id", F.when(F.col("reason").isNull(), F.col("new_id"))).drop(
        "applies", "free", "played", "gone_at")


def _first_new_id(ds: Dataset, log: DataFrame, table: str) -> int:
    key = SPECS[table].id_column
    used = ds[table].select(key).unionByName(log.select(key)).agg(F.max(key)).first()[0]
    return 0 if used is None else used + 1


def apply_judged(ds: Dataset, judged: DataFrame) -> dict[str, DataFrame]:
    """``league``, ``club``, ``coach`` and ``season_performance`` after the changes that apply.

    A deleted league takes its statistics along and leaves its clubs without a league.
    """
    log = judged.where(F.col("reason").isNull())
    gone = log.where(is_change("delete", "league")).select("league_id").distinct()
    after = {}
    for table in TABLES:
        stored, key = ds[table], SPECS[table].id_column
        fields = {f.name: F.col(f.name) if f.dataType.typeName() != "string" or log.schema[f.name].dataType == f.dataType
                  else id_text(f.name) for f in stored.schema.fields if f.name != key}
        last = log.where((F.col("table_name") == table) & (F.col("action") != "delete")).groupBy(
            F.coalesce("new_id", key).alias(key), (F.col("action") == "insert").alias("_added")).agg(
            F.max_by(F.struct(*[c.cast(stored.schema[n].dataType).alias(n) for n, c in fields.items()]),
                     "change_id").alias("_last"))
        kept = stored.join(last.where("not _added"), key, "left").select(*[
            F.when(F.col("_last").isNotNull(), F.col("_last")[c]).otherwise(F.col(c)).alias(c)
            if c != key else F.col(c) for c in stored.columns])
        new = last.where("_added").select(*[F.col("_last")[c].alias(c) if c != key else F.col(c) for c in stored.columns])
        after[table] = kept.unionByName(new)
    after["league"] = after["league"].join(gone, "league_id", "left_anti").select(*ds["league"].columns)
    after["club"] = after["club"].join(gone.withColumn("_gone", F.lit(True)), "league_id", "left").withColumn(
        "league_id", F.when(F.col("_gone").isNull(), F.col("league_id"))).select(*ds["club"].columns)
    after["season_performance"] = ds["season_performance"].join(gone, "league_id", "left_anti").select(
        *ds["season_performance"].columns)
    return after

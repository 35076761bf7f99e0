"""Table changes: inserts, updates, deletes, transfers, the result backfill, new
seasons and the clubs' coaches.

A change takes a batch DataFrame with a unique positive ``seq`` column and
returns a :class:`Change`: the new dataset, a per-row report (accepted or
not, with a reason) and the names of the changed tables, which the caller
publishes together (see :mod:`matchday.sources.snapshots`). For tables that only gain
rows, ``added`` has these, so that nothing else need be written.

Batch semantics: the first otherwise valid insert per key wins and the last
valid update per key wins; rules are judged against the tables before the
batch. Generated ids are ``high_water + seq``, which is repeatable and needs
no global ordering; rejected rows leave gaps and ids are never reused.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import derive_results, fold
from matchday.functions.ids import id_text, whole_number
from matchday.operators import rules
from matchday.operators.common import dense_sequence, matching_keys, running_before
from matchday.schema import SPECS, Dataset, references_to


@dataclass
class Change:
    dataset: Dataset
    report: DataFrame
    changed: tuple[str, ...]
    counters: Mapping[str, int] = field(default_factory=dict)
    added: Mapping[str, DataFrame] = field(default_factory=dict)


def high_water(df: DataFrame, id_col: str, floor: int | None = None) -> int:
    """Largest id in use, or ``floor - 1`` when a stored counter is higher."""
    hi = df.agg(F.max(id_col)).first()[0]
    hi = -1 if hi is None else hi
    if floor is not None:
        hi = max(hi, floor - 1)
    return hi


def _aligned(batch: DataFrame, like: DataFrame, table: str) -> DataFrame:
    """Batch rows shaped as the stored table; absent columns take their default."""
    defaults = SPECS[table].defaults
    cols = []
    for f in like.schema.fields:
        if f.name in batch.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def insert_with_ids(ds: Dataset, table: str, batch: DataFrame, extra_reason: Column | None = None,
                    next_id: int | None = None, seq: str = "seq",
                    unique: Sequence[Sequence[str]] = ()) -> Change:
    """Append rows with generated ids after the current highest id.

    A row is rejected with the first failing reason among ``extra_reason``
    (checked first), the column rules (``not_null``, ``length``, ``enum``) and
    the references (``fk:<col>``). Keys named in ``unique`` may not repeat a stored
    row or an earlier row of the batch that is otherwise valid
    (``duplicate:<columns>``); text is compared without case and accents, and a
    key with a NULL repeats nothing. Accepted rows get ``high_water + seq``.
    The report holds ``seq, accepted, reason`` and the new id.
    """
    spec = SPECS[table]
    id_col = spec.id_column
    stored = ds[table]
    hw = high_water(stored, id_col, next_id)
    flagged, fk_reason = rules.with_reference_flags(ds, table, batch)
    reasons = [r for r in (extra_reason, rules.column_rule_reason(batch, table), fk_reason)
               if r is not None]
    judged = flagged.withColumn("reason", F.coalesce(*reasons))
    judged = rules.drop_reference_flags(judged)
    for key in unique:
        judged = rules.refuse_repeats(stored, judged, table, key, seq)
    judged = judged.withColumn("accepted", F.col("reason").isNull())
    judged = judged.withColumn(
        id_col, F.when(F.col("accepted"), F.lit(hw) + F.col(seq)).cast("bigint"))
    new_rows = _aligned(judged.where(F.col("accepted")), stored, table)
    counters = {table: hw + 1}
    return Change(ds.replace(**{table: stored.unionByName(new_rows)}),
                  judged, (table,), counters, {table: new_rows})


def insert_rows(ds: Dataset, table: str, batch: DataFrame,
                extra_reason: Column | None = None, seq: str = "seq",
                column_rules: bool = True) -> Change:
    """Append rows under a composite key, first valid row per key winning.

    Reasons, first failing: ``extra_reason``, the column rules (required values
    and ranges, unless ``column_rules`` is off), references (``fk:<col>``), then
    ``duplicate_key`` when a stored row or an earlier valid row of the batch
    holds the key. Explicit NULLs stay NULL.
    """
    spec = SPECS[table]
    stored = ds[table]
    flagged, fk_reason = rules.with_reference_flags(ds, table, batch)
    column_reason = rules.column_rule_reason(batch, table) if column_rules else None
    pre = F.coalesce(*[r for r in (extra_reason, column_reason, fk_reason) if r is not None])
    flagged = rules.drop_reference_flags(flagged.withColumn("_pre", pre))
    key = list(spec.primary_key)
    names = [f"_pk_{k}" for k in key]
    flagged = rules.flag_first_per_key(flagged, [F.col(k) for k in key], names, seq,
                                       eligible=F.col("_pre").isNull(), flag="_first")
    held = matching_keys(stored.select(*key), batch.select(*key), key).distinct().withColumn("_held", F.lit(True))
    flagged = flagged.join(held, key, "left")
    dup = F.coalesce(F.col("_held"), F.lit(False)) | ~F.col("_first")
    judged = (flagged.withColumn("reason", F.coalesce(F.col("_pre"),
                                                      F.when(dup, F.lit("duplicate_key"))))
              .withColumn("accepted", F.col("reason").isNull())
              .drop("_pre", "_first", "_held"))
    new_rows = _aligned(judged.where(F.col("accepted")), stored, table)
    return Change(ds.replace(**{table: stored.unionByName(new_rows)}), judged, (table,),
                  added={table: new_rows})


def update_rows(ds: Dataset, table: str, updates: DataFrame, columns: Sequence[str],
                rule: Column | None = None, derive: Mapping[str, Column] | None = None,
                seq: str = "seq") -> Change:
    """Overwrite ``columns`` of stored rows by primary key; the last valid update wins.

    A NULL in the batch sets NULL; an unknown key changes nothing (there is no
    upsert, reason ``unknown_key``). ``rule`` is a reason column evaluated on
    the updated row; then the column rules and references of ``columns`` apply.
    A rejected update leaves the row as it was. ``derive``
    recomputes columns of updated rows (for example match results from new
    scores). The report holds the batch's ``seq``, key, ``accepted`` and
    ``reason``.
    """
    spec = SPECS[table]
    key = list(spec.primary_key)
    stored = ds[table]
    upd = updates.select(seq, *key, *[F.col(c).alias(f"_new_{c}") for c in columns])
    merged = upd.join(stored, key, "inner").select(
        seq, *[F.col(f"_new_{f.name}").cast(f.dataType).alias(f.name) if f.name in columns
               else F.col(f.name) for f in stored.schema.fields])
    changing = merged.select(*columns)
    flagged, fk_reason = rules.with_reference_flags(ds, table, merged, only=columns)
    judged = rules.drop_reference_flags(flagged.withColumn("reason", F.coalesce(
        *[r for r in (rule, rules.column_rule_reason(changing, table), fk_reason)
          if r is not None])))
    report = (upd.select(seq, *key)
              .join(judged.select(seq, F.col("reason").alias("_r"),
                                  F.lit(True).alias("_known")), seq, "left")
              .select(seq, *key,
                      F.when(F.col("_known").isNull(), F.lit("unknown_key"))
                      .otherwise(F.col("_r")).alias("reason"))
              .withColumn("accepted", F.col("reason").isNull()))
    winners = (judged.where(F.col("reason").isNull())
               .groupBy(*key)
               .agg(F.max_by(F.struct(*columns), F.col(seq)).alias("_w")))
    applied = stored.join(winners, key, "left")
    hit = F.col("_w").isNotNull()
    derived = derive or {}
    result = applied.select(*[
        F.when(hit, F.col("_w")[f.name]).otherwise(F.col(f.name)).alias(f.name)
        if f.name in columns else F.col(f.name) for f in stored.schema.fields], hit.alias("_hit"))
    if derived:
        result = result.select(*[
            F.when(F.col("_hit"), derived[f.name]).otherwise(F.col(f.name)).alias(f.name)
            if f.name in derived else F.col(f.name) for f in stored.schema.fields], "_hit")
    return Change(ds.replace(**{table: result.drop("_hit")}), report, (table,))


def delete_by_key(ds: Dataset, table: str, keys: DataFrame) -> Change:
    """Delete rows of ``table`` whose primary key is in ``keys``, then apply the
    delete actions of every reference to it.

    Keys still used by a ``restrict`` child are blocked (reason
    ``in_use_by_<child>``). For the others, ``cascade`` children lose their
    rows and ``set_null`` children have the reference cleared. The report
    holds each key with ``deleted``, ``reason`` and one count per affected
    child column: ``<child>_<column>_removed`` or ``..._cleared``.
    """
    spec = SPECS[table]
    key = list(spec.primary_key)
    keys = keys.select(*key).distinct()
    report = keys
    reason = F.lit(None).cast("string")
    refs = references_to(table) if len(key) == 1 else []
    for fk in refs:
        if fk.on_delete != "restrict":
            continue
        users = (ds[fk.child].select(F.col(fk.column).alias(key[0])).distinct()
                 .withColumn(f"_used_{fk.child}_{fk.column}", F.lit(True)))
        report = report.join(users, key, "left")
        reason = F.coalesce(reason, F.when(F.col(f"_used_{fk.child}_{fk.column}"),
                                           F.lit(f"in_use_by_{fk.child}")))
    report = report.withColumn("reason", reason)
    report = report.drop(*[c for c in report.columns if c.startswith("_used_")])
    report = report.withColumn("deleted", F.col("reason").isNull())
    doomed = report.where("deleted").select(*key)
    new_tables = {table: ds[table].join(doomed, key, "left_anti")}
    changed = [table]
    for fk in refs:
        if fk.on_delete == "restrict":
            continue
        child = new_tables.get(fk.child, ds[fk.child])
        ref = whole_number(fk.column) if fk.text_id else F.col(fk.column)
        marked = child.join(doomed.select(F.col(key[0]).alias("_doomed")),
                            ref == F.col("_doomed"), "left")
        if fk.on_delete == "cascade":
            count_name = f"{fk.child}_{fk.column}_removed"
            new_child = marked.where(F.col("_doomed").isNull()).drop("_doomed")
        else:
            count_name = f"{fk.child}_{fk.column}_cleared"
            new_child = marked.select(*[
                (F.when(F.col("_doomed").isNull(), F.col(c)).cast(t).alias(c)
                 if c == fk.column else F.col(c)) for c, t in
                ((f.name, f.dataType) for f in child.schema.fields)])
        counts = (marked.where(F.col("_doomed").isNotNull())
                  .groupBy(F.col("_doomed").alias(key[0]))
                  .agg(F.count(F.lit(1)).alias(count_name)))
        report = (report.join(counts, key, "left")
                  .withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0).cast("bigint"))))
        new_tables[fk.child] = new_child
        changed.append(fk.child)
    return Change(ds.replace(**new_tables), report, tuple(dict.fromkeys(changed)))


def delete_by_composite_key(ds: Dataset, table: str, keys: DataFrame) -> Change:
    """Delete every row (repeats included) whose composite key is in ``keys``.

    The report holds each key with the number of rows removed.
    """
    key = list(SPECS[table].primary_key)
    keys = keys.select(*key).distinct()
    stored = ds[table]
    removed = (stored.join(keys, key, "left_semi").groupBy(*key)
               .agg(F.count(F.lit(1)).alias("rows_removed")))
    report = (keys.join(removed, key, "left")
              .withColumn("rows_removed", F.coalesce("rows_removed", F.lit(0).cast("bigint"))))
    return Change(ds.replace(**{table: stored.join(keys, key, "left_anti")}), report, (table,))


def delete_players(ds: Dataset, keys: DataFrame) -> Change:
    """Delete players, blocking any player who still has dependent rows.

    The guard counts season statistics, match performances, valuations and
    transfers per player in one pass (four tagged id columns, one shuffle)
    and blocks the delete with a message holding the id, name and the four
    counts. Players without dependents are deleted.
    """
    tagged = None
    for i, t in enumerate(("season_performance", "match_performance", "market_value",
                           "transfer")):
        part = ds[t].select("player_id", F.lit(i).alias("_tag"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("player_id").agg(
        *[F.count_if(F.col("_tag") == i).alias(n)
          for i, n in enumerate(("s", "m", "v", "t"))])
    keys = keys.select("player_id").distinct()
    names = ds["player"].select("player_id", "first_name", "last_name")
    zero = F.lit(0).cast("bigint")
    report = (keys.join(counts, "player_id", "left").join(names, "player_id", "left")
              .select("player_id", "first_name", "last_name",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in ("s", "m", "v", "t")]))
    blocked = (F.col("s") + F.col("m") + F.col("v") + F.col("t")) > 0
    message = F.format_string(
        "Cannot delete player_id %d (%s %s). Dependent records found: %d season performance(s), "
        "%d match performance(s), %d market value(s), %d transfer(s). "
        "Delete or reassign these records first.",
        F.col("player_id"), F.col("first_name"), F.col("last_name"),
        F.col("s"), F.col("m"), F.col("v"), F.col("t"))
    report = report.select("player_id", (~blocked).alias("deleted"),
                           F.when(blocked, message).alias("message"))
    # Only players without dependent rows go, so no other table can change.
    doomed = report.where("deleted").select("player_id")
    return Change(ds.replace(player=ds["player"].join(doomed, "player_id", "left_anti")), report,
                  ("player",))


def judge_transfer_requests(ds: Dataset, requests: DataFrame, seq: str = "seq",
                            eligible_first: bool = False) -> DataFrame:
    """Decide a batch of transfer requests applied one by one in ``seq`` order.

    A request is eligible unless its fee is negative (``negative_fee``), its
    player is unknown (``unknown_player``) or its new club is unknown
    (``unknown_club``). The player's club at that moment is the new club of
    their latest earlier eligible request, else the stored club; a request to
    that (non-NULL) club is refused first (``same_club``), or only if it is
    eligible with ``eligible_first``. Returns the
    requests with ``accepted``, ``reason`` and ``old_club_id`` (the club at
    that moment, NULL unless accepted).
    """
    players = ds["player"].select("player_id", F.col("club_id").alias("_stored_club"),
                                  F.lit(True).alias("_known_player"))
    clubs = ds["club"].select(F.col("club_id").alias("new_club_id"),
                              F.lit(True).alias("_known_club"))
    r = (requests.join(players, "player_id", "left").join(clubs, "new_club_id", "left"))
    pre = F.coalesce(
        F.when(F.col("transfer_fee") < 0, F.lit("negative_fee")),
        F.when(F.col("_known_player").isNull(), F.lit("unknown_player")),
        F.when(F.col("_known_club").isNull(), F.lit("unknown_club")))
    r = r.withColumns({"_pre": pre,
                       "_destination": F.when(pre.isNull(), F.col("new_club_id"))})
    r = running_before(r, ["player_id"], [seq], "_destination", "_last_move", how="last")
    r = r.withColumn("_club_now", F.coalesce(F.col("_last_move"), F.col("_stored_club")))
    same_club = F.when(F.col("_club_now") == F.col("new_club_id"), F.lit("same_club"))
    reason = (F.coalesce(F.col("_pre"), same_club) if eligible_first
              else F.coalesce(same_club, F.col("_pre")))
    return (r.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .withColumn("old_club_id", F.when(F.col("accepted"), F.col("_club_now")))
            .drop("_pre", "_destination", "_last_move", "_club_now", "_stored_club",
                  "_known_player", "_known_club"))


def record_transfers(ds: Dataset, requests: DataFrame, seq: str = "seq",
                     next_id: int | None = None) -> Change:
    """Apply transfer requests: append each accepted move with the player's club
    at that moment as old club, then move each player to their last accepted
    destination. Back-dated requests still move the player.

    The report holds ``seq, accepted, reason, old_club_id, transfer_id``.
    """
    hw = high_water(ds["transfer"], "transfer_id", next_id)
    judged = judge_transfer_requests(ds, requests, seq).withColumn(
        "transfer_id", F.when(F.col("accepted"), F.lit(hw) + F.col(seq)).cast("bigint"))
    accepted = judged.where("accepted")
    new_transfers = accepted.select(
        "transfer_id", "player_id", "old_club_id", "new_club_id",
        F.col("transfer_date").cast("date"), F.col("transfer_fee").cast("decimal(15,2)"))
    moves = (accepted.groupBy("player_id")
             .agg(F.max_by("new_club_id", seq).alias("_moved_to")))
    player = ds["player"]
    moved = (player.join(moves, "player_id", "left")
             .select(*[F.coalesce(F.col("_moved_to"), F.col("club_id")).alias("club_id")
                       if c == "club_id" else F.col(c) for c in player.columns]))
    report = judged.select(seq, "accepted", "reason", "old_club_id", "transfer_id")
    return Change(ds.replace(transfer=ds["transfer"].unionByName(new_transfers), player=moved),
                  report, ("transfer", "player"), {"transfer": hw + 1}, {"transfer": new_transfers})


def lacks_result() -> Column:
    """Whether either result of a fixture is missing."""
    return F.col("home_result").isNull() | F.col("away_result").isNull()


def backfill_match_results(fixtures: DataFrame) -> DataFrame:
    """Fill both results from the scores wherever either is missing.

    Rows with both results keep them, even if they contradict the scores; a
    NULL score gives Draw. Running it twice equals running it once.
    """
    home, away = derive_results()
    missing = lacks_result()
    return fixtures.select(*[
        F.when(missing, home).otherwise(F.col("home_result")).alias("home_result")
        if c == "home_result" else
        F.when(missing, away).otherwise(F.col("away_result")).alias("away_result")
        if c == "away_result" else F.col(c)
        for c in fixtures.columns])


def _as_stored(id_col: str, df: DataFrame, column: str) -> Column:
    """An id in the type that ``column`` of ``df`` has."""
    dtype = df.schema[column].dataType
    return id_text(id_col) if dtype.typeName() == "string" else F.col(id_col).cast(dtype)


def update_key_cascade(ds: Dataset, table: str, mapping: DataFrame) -> Change:
    """Change primary ids of ``table`` and carry each change into every
    column that refers to it; ids stored as text keep that form (``'12.0'``).

    ``mapping`` has ``old_id, new_id``. Values not in the mapping (NULLs and
    orphans included) stay. The report has ``table, column, rows_changed``.
    """
    key = SPECS[table].primary_key[0]
    m = mapping.select("old_id", "new_id")
    targets = [(table, key, False)] + [(fk.child, fk.column, fk.text_id)
                                       for fk in references_to(table)]
    new_tables: dict[str, DataFrame] = {}
    counts = []
    for t, col, text_id in targets:
        df = new_tables.get(t, ds[t])
        alias = f"_new_{col}"
        joined = df.join(m.select(F.col("old_id").alias(f"_old_{col}"),
                                  F.col("new_id").alias(alias)),
                         (whole_number(col) if text_id else F.col(col)) == F.col(f"_old_{col}"),
                         "left")
        hit = F.col(alias).isNotNull()
        new_id = _as_stored(alias, df, col)
        counts.append(joined.agg(F.count_if(hit).alias("rows_changed"))
                      .select(F.lit(t).alias("table"), F.lit(col).alias("column"),
                              "rows_changed"))
        new_tables[t] = joined.select(*[
            F.when(hit, new_id).otherwise(F.col(c)).alias(c)
            if c == col else F.col(c)
            for c in df.columns])
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return Change(ds.replace(**new_tables), report, tuple(new_tables))


def open_next_season(ds: Dataset, old_season: str, new_season: str,
                     next_id: int | None = None) -> Change:
    """Add the old season's leagues again for the new one and move their clubs there.

    Leagues are added in id order unless the new season has one of that name
    (ignoring case and accents); each takes the highest id plus its rank, so
    refused ones leave gaps. A club in a league of the old season moves to the
    new season's league of that name, the lowest id if there are several. Run
    again, it changes nothing. The report has ``club_id, league_id, moved``.
    """
    league, club = ds["league"], ds["club"]
    hw = high_water(league, "league_id", next_id)
    old = league.where(F.col("season_name") == old_season)
    batch = dense_sequence(old, ["league_id"]).withColumns(
        {"season_name": F.lit(new_season), "reason": F.lit(None).cast("string")})
    judged = rules.refuse_repeats(league, batch, "league", ("league_name", "season_name"))
    added = (judged.where(F.col("reason").isNull())
             .withColumn("league_id", (F.lit(hw) + F.col("seq")).cast("bigint")))
    leagues = league.unionByName(added.select(*league.columns))
    name = fold("league_name").alias("_name")
    successors = (leagues.where(F.col("season_name") == new_season)
                  .groupBy(name).agg(F.min("league_id").alias("_next")))
    moves = (old.select("league_id", name).join(successors, "_name")
             .groupBy("league_id").agg(F.min("_next").alias("_next")))
    moved = club.join(moves, "league_id", "left").withColumns(
        {"league_id": F.coalesce("_next", "league_id"), "moved": F.col("_next").isNotNull()})
    return Change(ds.replace(league=leagues, club=moved.select(*club.columns)),
                  moved.select("club_id", "league_id", "moved"), ("league", "club"),
                  {"league": hw + 1})


def assign_club_coaches(ds: Dataset) -> Change:
    """Bring clubs into line with the clubs that coaches name, one coach per club.

    The lowest coach id of those who name a club gets it; the others lose it.
    Coaches of no club or an unknown one stay as they are. The report has
    ``club_id``, ``coach_id`` afterwards and whether it ``changed``.
    """
    club, coach = ds["club"], ds["coach"]
    chosen = (coach.where(F.col("club_id").isNotNull()).groupBy("club_id")
              .agg(F.min("coach_id").alias("_coach")))
    assigned = club.join(chosen, "club_id", "left").withColumn(
        "changed", ~whole_number(F.col("coach_id").cast("string")).eqNullSafe(F.col("_coach")))
    new_coach = F.when(F.col("changed"), _as_stored("_coach", club, "coach_id")).otherwise(
        F.col("coach_id"))
    clubs = assigned.withColumn("coach_id", new_coach).select(*club.columns)
    known = chosen.join(club.select("club_id"), "club_id", "left_semi")
    surplus = F.col("_coach").isNotNull() & (F.col("_coach") != F.col("coach_id"))
    coaches = (coach.join(known, "club_id", "left")
               .withColumn("club_id", F.when(~surplus, F.col("club_id"))).select(*coach.columns))
    return Change(ds.replace(club=clubs, coach=coaches),
                  assigned.select("club_id", F.col("_coach").alias("coach_id"), "changed"),
                  ("club", "coach"))

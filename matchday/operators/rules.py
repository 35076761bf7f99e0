"""Integrity rules as set-based steps.

Each rule splits its input into accepted and rejected rows with a reason,
where a row-at-a-time database would raise an error for the statement. Rules
that depend on earlier rows of a batch ("an earlier accepted row holds this
club") are answered with an aggregate per key (the lowest ``seq`` that
qualifies) joined back to the batch, which needs no window over a possibly
huge key.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import derive_results, fold
from matchday.functions.ids import whole_number
from matchday.operators.common import fixed_size, matching_keys
from matchday.schema import FIXED_SIZE_TABLES, FOREIGN_KEYS, SPECS, Dataset

SELF_MATCH_MESSAGE = "Home and away teams must be different"
SAME_CLUB_MESSAGE = "Transfer rejected: player is already at the specified club."
NEGATIVE_FEE_MESSAGE = "Transfer rejected: transfer_fee cannot be negative."
COACH_TAKEN_MESSAGE = ("Club already has an assigned coach. "
                       "Remove or reassign the existing coach first.")

# Statistics checked for negative values, in the order their reasons are reported.
STAT_COLUMNS = ("goal_count", "assist_count", "appearance_count", "play_time")


def _verdict(df: DataFrame, reason: Column, *keep: str) -> DataFrame:
    return df.select(*keep, reason.isNull().alias("accepted"), reason.alias("reason"))


def derive_match_results(fixtures: DataFrame, unplayed: str = "draw") -> DataFrame:
    """Both results of every fixture set from its scores; stored results are ignored."""
    home, away = derive_results(unplayed=unplayed)
    return fixtures.select("match_id", home.alias("home_result"), away.alias("away_result"))


DERIVE_MATCH_RESULTS_SQL = """
SELECT match_id,
  CASE WHEN home_score IS NULL OR away_score IS NULL THEN 'Draw'
       WHEN home_score > away_score THEN 'Win' WHEN home_score < away_score THEN 'Loss'
       ELSE 'Draw' END AS home_result,
  CASE WHEN home_score IS NULL OR away_score IS NULL THEN 'Draw'
       WHEN home_score > away_score THEN 'Loss' WHEN home_score < away_score THEN 'Win'
       ELSE 'Draw' END AS away_result
FROM fixture
"""


def self_match_reason(home: str | Column = "home_team_id",
                      away: str | Column = "away_team_id") -> Column:
    """The self-match message when a club would play itself, else NULL."""
    h = F.col(home) if isinstance(home, str) else home
    a = F.col(away) if isinstance(away, str) else away
    return F.when(h == a, F.lit(SELF_MATCH_MESSAGE))


def reject_self_matches(fixtures: DataFrame) -> DataFrame:
    """``match_id, accepted, reason``: a club may not play itself."""
    return _verdict(fixtures, self_match_reason(), "match_id")


REJECT_SELF_MATCHES_SQL = """
SELECT match_id, home_team_id IS DISTINCT FROM away_team_id OR home_team_id IS NULL AS accepted,
       CASE WHEN home_team_id = away_team_id THEN 'Home and away teams must be different' END
         AS reason
FROM fixture
"""


def validate_transfers(ds: Dataset, transfers: DataFrame) -> DataFrame:
    """Judge each transfer alone as an insert against ``player`` as stored.

    A move to the player's current (non-NULL) club is refused first, then a
    negative fee. NULL club, unknown player, NULL fee and zero fee pass.
    """
    current = ds["player"].select("player_id", F.col("club_id").alias("current_club_id"))
    joined = transfers.join(current, "player_id", "left")
    reason = F.coalesce(
        F.when(F.col("current_club_id") == F.col("new_club_id"), F.lit(SAME_CLUB_MESSAGE)),
        F.when(F.col("transfer_fee") < 0, F.lit(NEGATIVE_FEE_MESSAGE)))
    return _verdict(joined, reason, "transfer_id")


VALIDATE_TRANSFERS_SQL = """
SELECT t.transfer_id,
  CASE WHEN p.club_id = t.new_club_id THEN FALSE WHEN t.transfer_fee < 0 THEN FALSE ELSE TRUE END
    AS accepted,
  CASE WHEN p.club_id = t.new_club_id
         THEN 'Transfer rejected: player is already at the specified club.'
       WHEN t.transfer_fee < 0 THEN 'Transfer rejected: transfer_fee cannot be negative.' END
    AS reason
FROM transfer t LEFT JOIN player p ON p.player_id = t.player_id
"""


def negative_stat_reason(template: str = "Invalid data: {col} cannot be negative.") -> Column:
    """The first negative statistic, named by ``template``; NULL figures pass."""
    return F.coalesce(*[F.when(F.col(c) < 0, F.lit(template.format(col=c)))
                        for c in STAT_COLUMNS])


def reject_negative_stats(stats: DataFrame) -> DataFrame:
    """Statistics rows with a negative figure, naming the first one."""
    return (stats.select("player_id", "league_id", negative_stat_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


REJECT_NEGATIVE_STATS_SQL = """
SELECT player_id, league_id,
  CASE WHEN goal_count < 0 THEN 'Invalid data: goal_count cannot be negative.'
       WHEN assist_count < 0 THEN 'Invalid data: assist_count cannot be negative.'
       WHEN appearance_count < 0 THEN 'Invalid data: appearance_count cannot be negative.'
       WHEN play_time < 0 THEN 'Invalid data: play_time cannot be negative.' END AS reason
FROM season_performance
WHERE goal_count < 0 OR assist_count < 0 OR appearance_count < 0 OR play_time < 0
"""


def flag_first_per_key(batch: DataFrame, key: Sequence[Column], key_names: Sequence[str],
                       seq: str = "seq", eligible: Column | None = None,
                       flag: str = "first") -> DataFrame:
    """Add ``flag``: false when an eligible row with a lower ``seq`` shares the key.

    The lowest eligible ``seq`` per key is an aggregate (combined map-side, so
    a key holding a large share of the batch costs one row per partition)
    joined back on the key. A key with a NULL part conflicts with nothing.
    """
    cond = eligible if eligible is not None else F.lit(True)
    keyed = batch.select("*", *[k.alias(n) for k, n in zip(key, key_names)])
    has_key = functools.reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in key_names])
    firsts = (keyed.where(cond & has_key)
              .groupBy(*key_names).agg(F.min(seq).alias("_first_seq")))
    joined = keyed.join(firsts, list(key_names), "left")
    is_first = (F.col("_first_seq").isNull()) | (F.col(seq) <= F.col("_first_seq"))
    return (joined.withColumn(flag, ~has_key | is_first)
            .drop("_first_seq", *key_names))


def one_coach_per_club_insert(existing: DataFrame, batch: DataFrame,
                              seq: str = "seq") -> DataFrame:
    """Insert coaches one by one in ``seq`` order, refusing a club that already has one.

    A coach with a non-NULL club is refused when a stored coach or an earlier
    accepted coach of the batch holds that club; refused coaches do not take
    the club, so the first coach per club in the batch wins unless the club is
    already held. Returns ``coach_id, accepted, reason``.
    """
    held = existing.select("club_id").where(F.col("club_id").isNotNull()).distinct()
    flagged = flag_first_per_key(batch, [F.col("club_id")], ["_club"], seq, flag="_first")
    flagged = flagged.join(held.select(F.col("club_id").alias("_held"),
                                       F.lit(True).alias("_is_held")),
                           F.col("club_id") == F.col("_held"), "left")
    refused = (F.col("club_id").isNotNull()
               & (F.coalesce(F.col("_is_held"), F.lit(False)) | ~F.col("_first")))
    return _verdict(flagged, F.when(refused, F.lit(COACH_TAKEN_MESSAGE)), "coach_id")


ONE_COACH_PER_CLUB_INSERT_SQL = """
WITH r AS (
  SELECT coach_id, club_id,
         row_number() OVER (PARTITION BY club_id ORDER BY coach_id) AS rn
  FROM coach
)
SELECT coach_id, club_id IS NULL OR rn = 1 AS accepted,
       CASE WHEN club_id IS NOT NULL AND rn > 1 THEN
         'Club already has an assigned coach. Remove or reassign the existing coach first.' END
         AS reason
FROM r
"""


def one_coach_per_club_update(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Judge coach club updates against the stored table.

    An update is refused when its club is not NULL and a stored coach with a
    different id holds that club; the coach's own row is ignored. Returns
    ``coach_id, accepted, reason``.
    """
    holders = (existing.where(F.col("club_id").isNotNull()).groupBy("club_id")
               .agg(F.min("coach_id").alias("_lo"), F.max("coach_id").alias("_hi")))
    joined = updates.join(holders, "club_id", "left")
    other = (F.col("_lo").isNotNull()
             & ((F.col("_lo") != F.col("coach_id")) | (F.col("_hi") != F.col("coach_id"))))
    reason = F.when(F.col("club_id").isNotNull() & other, F.lit(COACH_TAKEN_MESSAGE))
    return _verdict(joined, reason, "coach_id")


ONE_COACH_PER_CLUB_UPDATE_SQL = """
SELECT c.coach_id,
  NOT (c.club_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM coach o WHERE o.club_id = c.club_id AND o.coach_id <> c.coach_id)) AS accepted,
  CASE WHEN c.club_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM coach o WHERE o.club_id = c.club_id AND o.coach_id <> c.coach_id)
  THEN 'Club already has an assigned coach. Remove or reassign the existing coach first.' END
    AS reason
FROM coach c
"""


def _key_columns(table: str, key: Sequence[str]) -> list[Column]:
    """Key columns as compared for uniqueness: text ignores case and accents."""
    spec = SPECS[table]
    out = []
    for k in key:
        dtype = spec.typed[k].dataType.typeName()
        out.append(fold(k) if dtype == "string" else F.col(k))
    return out


def refuse_repeats(stored: DataFrame, judged: DataFrame, table: str, key: Sequence[str],
                   seq: str = "seq") -> DataFrame:
    """Give rows without a ``reason`` one if a stored row or an earlier such row has their key."""
    names = [f"_u{i}" for i in range(len(key))]
    columns = _key_columns(table, key)
    flagged = flag_first_per_key(judged, columns, names, seq, eligible=F.col("reason").isNull(),
                                 flag="_first")
    held = (stored.select(*[c.alias(n) for c, n in zip(columns, names)]).distinct()
            .withColumn("_held", F.lit(True)))
    flagged = flagged.select("*", *[c.alias(n) for c, n in zip(columns, names)]).join(
        held, names, "left")
    repeated = F.coalesce("_held", F.lit(False)) | ~F.col("_first")
    reason = F.coalesce("reason", F.when(repeated, F.lit("duplicate:" + ",".join(key))))
    return flagged.withColumn("reason", reason).drop("_first", "_held", *names)


# Reasons reported for repeats of an alternate key.
UNIQUE_KEY_REASONS = {("league", ("league_name", "season_name")): "duplicate_name_season"}


def _claims(df: DataFrame, keys: Sequence[Sequence[str]], at: Column) -> DataFrame:
    """One row per key of each row, ``at, key, value``; a key with a NULL part claims nothing.

    ``key`` is the key's place in ``keys``. Values are text that compares without regard to
    case and accents.
    """
    claims = [F.when(functools.reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]),
                     F.struct(F.lit(i).alias("key"),
                              F.to_json(F.array(*[F.col(k).cast("string") for k in key])).alias("value")))
              for i, key in enumerate(keys)]
    return (df.select(at.alias("at"), F.explode(F.array_compact(F.array(*claims))).alias("claim"))
            .select("at", "claim.key", fold("claim.value").alias("value")))


def settle_claims(claims: DataFrame) -> DataFrame:
    """The claims of the rows that are accepted when rows come one at a time, in order of ``at``.

    A row is accepted unless an earlier accepted row has one of its values, so a
    refused row blocks nobody. Each round accepts all rows that come first on every
    key among the undecided ones, and refuses those that share a value with them. Rows
    that share no value with others are decided in the first round; further rounds only
    see rows whose rival was itself refused.
    """
    open_claims, accepted = claims.checkpoint(), []
    while not open_claims.isEmpty():
        first = open_claims.groupBy("key", "value").agg(F.min("at").alias("first"))
        winners = (open_claims.join(first, ["key", "value"]).groupBy("at")
                   .agg(F.every(F.col("at") == F.col("first")).alias("wins")).where("wins"))
        won = open_claims.join(winners, "at", "left_semi").checkpoint()
        accepted.append(won)
        decided = open_claims.join(won, ["key", "value"], "left_semi").select("at").distinct()
        open_claims = open_claims.join(decided, "at", "left_anti").checkpoint()
    return functools.reduce(DataFrame.unionByName, accepted, claims.where("false"))


def enforce_unique(existing: DataFrame, batch: DataFrame, table: str,
                   seq: str = "seq") -> DataFrame:
    """Insert a batch in ``seq`` order, refusing rows that repeat a key.

    Gives what inserting the rows one at a time would: a row is refused if a stored row or
    an earlier accepted row has its primary key (reason ``duplicate_key``), or else one
    of its alternate keys (``duplicate_<columns>``). Refused rows block nobody. Text
    compares ignoring case and accents, and a key with a NULL part repeats nothing. Rows
    of equal ``seq`` follow each other in any order. Returns the batch with ``accepted``
    and ``reason``.
    """
    from matchday.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(batch.sparkSession)
    spec = SPECS[table]
    keys = [spec.primary_key, *spec.unique_keys]
    labels = ["duplicate_key", *[UNIQUE_KEY_REASONS.get((table, key), "duplicate_" + "_".join(key))
                                 for key in spec.unique_keys]]
    # Written once, so that a row keeps its number in every later step.
    rows = batch.withColumn("_at", F.struct(F.col(seq).alias("seq"),
                                            F.monotonically_increasing_id().alias("row"))).checkpoint()
    claims = _claims(rows, keys, F.col("_at"))
    stored = _claims(existing, keys, F.lit(None).cast(rows.schema["_at"].dataType)).distinct()
    blocked = claims.join(stored, ["key", "value"], "left_semi").select("at").distinct()
    accepted = settle_claims(claims.join(blocked, "at", "left_anti"))
    holders = stored.unionByName(accepted).withColumnRenamed("at", "holder")
    refused = (claims.join(holders, ["key", "value"])
               .where(F.col("holder").isNull() | (F.col("holder") < F.col("at")))
               .groupBy(F.col("at").alias("_at")).agg(F.min("key").alias("_key")))
    reason = F.get(F.array(*map(F.lit, labels)), F.col("_key"))
    return (rows.join(refused, "_at", "left").withColumn("reason", reason).drop("_at", "_key")
            .withColumn("accepted", F.col("reason").isNull()))


ENFORCE_UNIQUE_LEAGUES_SQL = """
WITH r AS (
  SELECT league_id,
         row_number() OVER (PARTITION BY league_id ORDER BY league_id) AS id_rn,
         row_number() OVER (PARTITION BY strip_accents(lower(nfc_normalize(league_name))),
                            strip_accents(lower(nfc_normalize(season_name))) ORDER BY league_id) AS name_rn
  FROM league
)
SELECT league_id, id_rn = 1 AND name_rn = 1 AS accepted,
       CASE WHEN id_rn > 1 THEN 'duplicate_key'
            WHEN name_rn > 1 THEN 'duplicate_name_season' END AS reason
FROM r
"""


def column_rule_reason(df: DataFrame, table: str,
                       checks: Sequence[str] = ("not_null", "length", "enum", "range")
                       ) -> Column:
    """First failing column rule of a row: required value, text length, allowed
    value, decimal range.

    Reasons read ``not_null:<col>``, ``length:<col>``, ``enum:<col>`` and
    ``range:<col>`` (a number that does not fit the column's decimal
    precision); the identifying id column is not required, since inserts
    generate it.
    """
    spec = SPECS[table]
    present = set(df.columns)
    parts: list[Column] = []
    if "not_null" in checks:
        parts += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
                  for c in spec.required if c in present and c != spec.id_column]
    if "length" in checks:
        parts += [F.when(F.length(c) > n, F.lit(f"length:{c}"))
                  for c, n in spec.max_length.items()
                  if c in present and c not in ("country_abbr", "nationality")]
    if "enum" in checks:
        parts += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.lit(f"enum:{c}"))
                  for c, allowed in spec.enums.items() if c in present]
    if "range" in checks:
        for f in spec.typed.fields:
            if f.name in present and f.dataType.typeName().startswith("decimal"):
                fits = F.col(f.name).try_cast(f.dataType).isNotNull()
                parts.append(F.when(F.col(f.name).isNotNull() & ~fits,
                                    F.lit(f"range:{f.name}")))
    return F.coalesce(*parts) if parts else F.lit(None).cast("string")


def with_reference_flags(ds: Dataset, table: str, df: DataFrame,
                         only: Sequence[str] | None = None) -> tuple[DataFrame, Column]:
    """Join each parent's keys and return the first missing reference as ``fk:<col>``.

    ``only`` limits the check to some columns. A NULL reference passes; the empty
    string is a value and must exist, and ids stored as text must be whole numbers.
    Fixed-size parents are broadcast; of other parents only the keys that ``df`` refers to
    are made distinct and joined.
    """
    out = df
    reasons = []
    for fk in FOREIGN_KEYS:
        if fk.child != table or fk.column not in (df.columns if only is None else only):
            continue
        value = whole_number(fk.column) if fk.text_id else F.col(fk.column)
        key = f"_p_{fk.column}"
        parent = ds[fk.parent].select(F.col(fk.parent_column).alias(key)).where(F.col(key).isNotNull())
        if fk.parent not in FIXED_SIZE_TABLES:
            parent = matching_keys(parent, df.select(value.alias(key)), [key])
        parent = parent.distinct().withColumn(f"_has_{fk.column}", F.lit(True))
        if fk.parent in FIXED_SIZE_TABLES:
            parent = fixed_size(parent)
        out = (out.join(parent, value == F.col(f"_p_{fk.column}"), "left")
               .drop(f"_p_{fk.column}"))
        reasons.append(F.when(F.col(fk.column).isNotNull() & F.col(f"_has_{fk.column}").isNull(),
                              F.lit(f"fk:{fk.column}")))
    return out, (F.coalesce(*reasons) if reasons else F.lit(None).cast("string"))


def drop_reference_flags(df: DataFrame) -> DataFrame:
    """Remove the helper columns added by :func:`with_reference_flags`."""
    return df.drop(*[c for c in df.columns if c.startswith("_has_")])

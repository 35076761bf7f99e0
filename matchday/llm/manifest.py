"""A Merkle manifest of a table: one digest for all rows, and a short proof for each.

Every row is a leaf. The leaves of a group stand in the order of their ids; runs of
neighbours are hashed together, level by level, until one digest is left for the
group, and the groups' digests are put together to the root in the same way.

A leaf's place is not found by sorting. Each group's ids are kept as a compressed
bitmap: words of 64 bits, those without a bit left out, in blocks with a directory
of how many bits are set before each word. Counting the bits below an id gives its
place, and so the run and the slot that its digest belongs in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.common import column, stored
from matchday.operators.common import dense_sequence, running_before

BLOCK_BITS = 12  # ids that share all but so many low bits are in one block of a bitmap


@dataclass(frozen=True)
class Manifest:
    """``bitmaps`` has the ids of each group: ``group, block, start, n, words``.

    ``paths`` has each run of leaves with what to hash above it: ``group, run, slots`` (the
    leaves' digests), ``alone`` (whether the group is one leaf), ``subroot`` and ``above``,
    the digests ``left`` and ``right`` of the way from the run to the root. ``root`` is
    the digest of everything, null for an empty table.
    """

    bitmaps: DataFrame
    paths: DataFrame
    root: str | None
    fanout: int


def leaf_digest(names: list[str]) -> Column:
    """SHA-256 of a row: per column ``-`` for null, else the value's size in bytes, ``:`` and the value."""
    texts = [column(name).cast("string") for name in names]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


def leaves_of(rows: DataFrame, columns: list[str], id_col: str, group_col: str) -> DataFrame:
    """``id, group, leaf`` of every row. Groups are text in their byte order, null first."""
    group = F.coalesce(F.concat(F.lit("="), column(group_col).cast("string")), F.lit(""))
    return rows.select(column(id_col).cast("bigint").alias("id"), group.alias("group"),
                       leaf_digest(columns).alias("leaf"))


def index_ids(leaves: DataFrame) -> DataFrame:
    """Bitmaps of the ids of each group: ``group, block, start, n, words``.

    ``words`` lists a block's words that have bits: ``word`` (its number in the block),
    ``bits`` and ``before``, the bits set in the block before it. ``start`` is the number
    of the group's ids in all earlier blocks.
    """
    words = (leaves.where(F.col("id").isNotNull())
             .groupBy("group", F.shiftright("id", BLOCK_BITS).alias("block"), word_number().alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits")))
    earlier = (Window.partitionBy("group", "block").orderBy("word")
               .rowsBetween(Window.unboundedPreceding, -1))
    count = F.bit_count("bits").cast("bigint")
    blocks = (words.withColumn("before", F.coalesce(F.sum(count).over(earlier), F.lit(0)))
              .groupBy("group", "block")
              .agg(F.collect_list(F.struct("word", "bits", "before")).alias("words"),
                   F.sum(count).alias("n")))
    return running_before(blocks, ["group"], ["block"], "n", "start")


def word_number() -> Column:
    """Which word of its block an id is in."""
    return F.shiftright("id", 6).bitwiseAND((1 << BLOCK_BITS - 6) - 1)


def find_places(leaves: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``place``, how many ids of its group are below each row's id; null if it is not there."""
    index = bitmaps.select("group", "block", "start", "words")
    found = leaves.withColumn("block", F.shiftright("id", BLOCK_BITS)).join(index, ["group", "block"], "left")
    number = word_number()
    word = F.get(F.filter("words", lambda w: w["word"] == number), F.lit(0))
    bits = word["bits"]
    below = bits.bitwiseAND(F.expr("~shiftleft(-1L, cast(id & 63 as int))"))
    held = bits.bitwiseAND(F.expr("shiftleft(1L, cast(id & 63 as int))")) != 0
    return found.withColumn("place", F.when(
        held, F.col("start") + word["before"] + F.bit_count(below))).drop("block", "start", "words")


def hash_levels(nodes: DataFrame, largest: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, bottom up, and every group's last digest.

    ``nodes`` has ``group, n, place, digest``: ``n`` nodes in each group, ``largest`` at
    most. A digest's place names its run and its slot there. A lone node stays as it is.
    """
    levels = []
    while not levels or largest > 1:
        runs = (nodes.groupBy("group", "n", F.floor(F.col("place") / fanout).alias("run"))
                .agg(F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("slots")))
        runs = stored(runs.select("group", "run", "slots", "n", (F.col("n") == 1).alias("alone")), "runs")
        levels.append(runs)
        joined = F.when(F.col("alone"), F.col("slots")[0]).otherwise(F.sha2(F.array_join("slots", ""), 256))
        nodes = runs.select("group", F.ceil(F.col("n") / fanout).alias("n"), F.col("run").alias("place"),
                            joined.alias("digest"))
        largest = -(-largest // fanout)
    return levels, nodes.select("group", "digest")


def way_up(slot: Column, fanout: int) -> Column:
    """What to hash above the digest in a slot of its run: its neighbours, then those of the run."""
    beside = F.struct(F.array_join(F.slice("slots", F.lit(1), slot), "").alias("left"),
                      F.array_join(F.slice("slots", slot + 2, F.lit(fanout)), "").alias("right"))
    return F.when(F.col("alone"), F.col("above")).otherwise(F.concat(F.array(beside), F.col("above")))


def ways_down(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The lowest runs with what to hash ``above`` them; ``tops`` has that of each ``group``."""
    above = tops.withColumn("run", F.lit(0).cast("bigint"))
    for runs in reversed(levels[1:]):
        slots = runs.join(above, ["group", "run"]).select("*", F.posexplode("slots").alias("slot", "digest"))
        above = slots.select("group", (F.col("run") * fanout + F.col("slot")).alias("run"), *[
            c for c in tops.columns if c not in ("group", "above")], way_up(F.col("slot"), fanout).alias("above"))
    return levels[0].join(above, ["group", "run"])


def build_manifest(rows: DataFrame, columns: list[str], id_col: str = "doc_id",
                   group_col: str = "source", fanout: int = 16) -> Manifest:
    """Hash all rows to one root, by group and in the order of their integer ids.

    ``columns`` are what a leaf covers (see :func:`leaf_digest`). Runs have ``fanout``
    digests, the last one of a level fewer. Groups are in byte order, null first.

    Rows of one group and id share a leaf: the lowest digest if they differ. Rows without
    an id are left out. An empty table has no root.
    """
    leaves = stored(leaves_of(rows, columns, id_col, group_col), "leaves")
    bitmaps = stored(index_ids(leaves), "id_bitmaps")
    sizes = bitmaps.groupBy("group").agg(F.sum("n").alias("n"))
    largest, n_groups = sizes.agg(F.max("n"), F.count(F.lit(1))).first()
    places = find_places(leaves.where(F.col("id").isNotNull()), bitmaps)
    nodes = places.groupBy("group", "place").agg(F.min("leaf").alias("digest")).join(sizes, "group")
    levels, subroots = hash_levels(nodes, largest or 0, fanout)

    order = stored(dense_sequence(subroots, ["group"]), "subroots")
    tree = order.select(F.lit("").alias("group"), F.lit(n_groups).cast("bigint").alias("n"),
                        (F.col("seq") - 1).alias("place"), "digest")
    top_levels, top = hash_levels(tree, n_groups, fanout)
    root = top.first()
    start = top.select("group", F.array().cast("array<struct<left: string, right: string>>").alias("above"))
    group_runs = ways_down(top_levels, start, fanout).select("*", F.posexplode("slots").alias("slot", "subroot"))
    tops = (group_runs.select((F.col("run") * fanout + F.col("slot") + 1).alias("seq"), "subroot",
                              way_up(F.col("slot"), fanout).alias("above"))
            .join(order.select("seq", "group"), "seq").select("group", "subroot", "above"))
    paths = stored(ways_down(levels, tops, fanout).drop("n"), "proof_paths")
    return Manifest(bitmaps, paths, root["digest"] if root else None, fanout)


def verify_rows(rows: DataFrame, manifest: Manifest, columns: list[str], id_col: str = "doc_id",
                group_col: str = "source") -> DataFrame:
    """Check every row, as it is now, against a manifest of the table.

    Returns per row its ``id_col``, ``leaf`` and ``subroot`` as the manifest has them,
    ``proof`` (the digests ``left`` and ``right`` of the row's own on each level, from the
    bottom up), ``folded_root``, the root that follows from the row and its proof, and
    whether it is ``verified``, which means that this is the manifest's root.

    Repeated rows are each returned. A row whose group and id the manifest lacks, or that
    has no id, is not verified and has nulls otherwise.
    """
    now = leaves_of(rows, columns, id_col, group_col).withColumnRenamed("leaf", "now")
    placed = find_places(now, manifest.bitmaps).withColumns({
        "run": F.floor(F.col("place") / manifest.fanout),
        "slot": (F.col("place") % manifest.fanout).cast("int")})
    proven = placed.join(manifest.paths, ["group", "run"], "left").select(
        "id", "now", F.get("slots", "slot").alias("leaf"), "subroot",
        way_up(F.col("slot"), manifest.fanout).alias("proof"))
    folded = F.aggregate("proof", F.col("now"), lambda digest, level: F.sha2(
        F.concat(level["left"], digest, level["right"]), 256))
    return proven.select(
        F.col("id").alias(id_col), "leaf", "subroot", "proof", folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.lit(manifest.root), F.lit(False)))

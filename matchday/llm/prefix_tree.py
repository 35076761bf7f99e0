"""The prefix tree of conversations: what they share from their first turn on.

A node stands for a sequence of turns, and its members are the conversations that
begin with it. Figures of whole subtrees come from an Euler tour, which enters and
leaves every node once: each of these arcs knows the one before it, all arcs find
their position in the tour together by list ranking, and a subtree's total is the
difference of two prefix sums over the arcs by position. So neither a deep nor a
wide tree costs more passes than its size in powers of two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.common import column, map_batches, stored
from matchday.operators.common import running_before

SPLITTERS = 16  # one in so many arcs is a stop of the first ranking
BLOCK = 1 << 16  # arcs whose prefix sums one task takes at a time


@dataclass(frozen=True)
class PrefixTree:
    """``nodes`` as :func:`build_tree` describes them, and ``ends``: the ``node`` that is all of ``conv``."""

    nodes: DataFrame
    ends: DataFrame


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv, depth, parent_key, key, chars`` of every turn, from ``conv, turn, role, text``.

    A key is the sum of 96-bit hashes of the turns so far, each taken with its position.
    """
    one = F.lit(1).alias("one")
    hashed = turns.select("conv", "turn", F.xxhash64("role", "text").alias("a"),
                          F.xxhash64(F.lit(1), "role", "text").alias("b"),
                          F.char_length("text").alias("chars"), one,
                          F.monotonically_increasing_id().alias("tie"))
    # Turns with one number stand in the order of their hashes; equal ones are interchangeable.
    order = ["turn", "a", "b", "tie"]
    placed = running_before(hashed, ["conv"], order, "one", "before").withColumn("depth", F.col("before") + 1)

    def part(seed: int) -> Column:
        half = F.xxhash64(F.lit(seed), "depth", "a", "b").bitwiseAND((1 << 48) - 1)
        return half.cast("decimal(15,0)")

    value = (part(2) * F.lit(1 << 48).cast("decimal(15,0)") + part(3)).cast("decimal(38,0)")
    keyed = running_before(placed.select("conv", "depth", "chars", value.alias("value")),
                           ["conv"], ["depth"], "value", "parent_key")
    return keyed.select("conv", "depth", F.col("parent_key").cast("decimal(38,0)").alias("parent_key"),
                        (F.col("parent_key") + F.col("value")).cast("decimal(38,0)").alias("key"), "chars")


def follow(links: DataFrame, at_stop: Column) -> DataFrame:
    """Send every link on until it points to a stop, and add up the steps.

    ``links`` has ``arc, to, steps``; every way along them ends at a stop, of which
    ``at_stop`` tells whether ``to`` is one. Each pass doubles how far a link reaches.
    """
    links = stored(links.withColumn("done", at_stop), "links")
    while not links.agg(F.coalesce(F.every("done"), F.lit(True))).first()[0]:
        onward = links.select(F.col("arc").alias("to"), F.col("to").alias("next"),
                              F.col("steps").alias("more"), F.col("done").alias("then"))
        moved = links.where(~F.col("done")).join(onward, "to").select(
            "arc", F.col("next").alias("to"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("then").alias("done"))
        links = stored(links.where("done").unionByName(moved), "links")
    return links.drop("done")


def rank_list(links: DataFrame, head: int) -> DataFrame:
    """``arc, position`` of every arc of a list whose members know the ``arc`` before them (``to``).

    First all arcs find the nearest of a few arcs chosen by hash; only these then go
    back to the ``head``, so most arcs take part in a few passes alone.
    """
    def chosen(arc: str) -> Column:
        return (F.pmod(F.xxhash64(arc), F.lit(SPLITTERS)) == 0) | (F.col(arc) == head)

    near = stored(follow(links.withColumn("steps", F.lit(1).cast("bigint")), chosen("to")), "near")
    far = follow(near.where(chosen("arc")), F.col("to") == head).select(
        F.col("arc").alias("to"), F.col("steps").alias("more"))
    return near.join(far, "to", "left").select(
        "arc", (F.col("steps") + F.coalesce("more", F.lit(0))).alias("position"))


def euler_links(nodes: DataFrame) -> DataFrame:
    """``arc, to``: every arc of the tour and the one before it.

    Node ``v`` is entered by arc ``2v`` and left by arc ``2v + 1``; the root's first arc
    is the head of the list and has no link.
    """
    below = nodes.where(F.col("parent").isNotNull()).select("node", "parent")
    siblings = running_before(below, ["parent"], ["node"], "node", "previous", how="last")
    enter = siblings.select((F.col("node") * 2).alias("arc"), F.coalesce(
        F.col("previous") * 2 + 1, F.col("parent") * 2).alias("to"))
    leave = nodes.select((F.col("node") * 2 + 1).alias("arc"), F.coalesce(
        F.col("last_child") * 2 + 1, F.col("node") * 2).alias("to"))
    return enter.unionByName(leave)


def subtree_sums(nodes: DataFrame, positions: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the total of each of ``values`` over its subtree."""
    weights = nodes.select((F.col("node") * 2).alias("arc"), *values)
    arcs = stored(positions.join(weights, "arc", "left").select(
        F.floor(F.col("position") / BLOCK).alias("block"), "position", "arc",
        *[F.coalesce(v, F.lit(0)).alias(v) for v in values]), "tour")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = arcs.groupBy("block").agg(*[F.sum(v).alias(v) for v in values]).select(
        "block", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_start") for v in values])
    inside = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("arc") % 2 == 1
    # Up to leaving a node, less everything before entering it.
    return (arcs.select("block", "arc", *values, *[F.sum(v).over(inside).alias(f"{v}_inside") for v in values])
            .join(starts, "block")
            .groupBy(F.shiftright("arc", 1).alias("node"))
            .agg(*[F.sum(F.when(left, F.col(f"{v}_start") + F.col(f"{v}_inside")).otherwise(
                F.col(v) - F.col(f"{v}_start") - F.col(f"{v}_inside"))).alias(v) for v in values]))


def build_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
               turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> PrefixTree:
    """The prefix tree of conversations with integer ids, in the order of their turns.

    ``nodes`` has per node ``node``, ``conv_id`` (its lowest member), ``depth`` (turns from
    the root, which has none), ``parent`` and ``parent_conv_id``, ``n_convs``, ``n_children``,
    and over its subtree, itself included, ``n_leaves`` and ``saved_chars``: the characters
    of turns that need not be kept again because conversations share them.

    Null roles and texts are empty ones. Turns without a number come first, those with
    the same number in an order that depends on role and text alone; repeated rows are
    turns of their own. Rows without a conversation are left out.
    ``conversations`` may list more ids, whose conversations then have no turns. With no
    conversation at all there is no node. Other columns are ignored.
    """
    empty = F.lit("")
    rows = turns.where(column(conv_col).isNotNull()).select(
        column(conv_col).cast("bigint").alias("conv"), column(turn_col).alias("turn"),
        F.coalesce(column(role_col), empty).alias("role"), F.coalesce(column(text_col), empty).alias("text"))
    prefixes = stored(turn_prefixes(rows), "turn_prefixes")
    zero = F.lit(0).cast("decimal(38,0)")
    members = prefixes.groupBy("conv").agg(F.max("depth").alias("depth"), F.max_by("key", "depth").alias("key"))
    if conversations is not None:
        listed = conversations.where(column(conv_col).isNotNull()).select(
            column(conv_col).cast("bigint").alias("conv"), F.lit(0).cast("bigint").alias("depth"), zero.alias("key"))
        members = members.unionByName(listed).groupBy("conv").agg(
            F.max("depth").alias("depth"), F.max_by("key", "depth").alias("key"))
    members = stored(members, "members")

    root = members.agg(F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    below = prefixes.groupBy("depth", "key").agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.first("parent_key").alias("parent_key"), F.first("chars").cast("bigint").alias("chars"))
    found = below.unionByName(root.select(
        F.lit(0).cast("bigint").alias("depth"), zero.alias("key"), "conv_id", "n_convs",
        F.lit(None).cast("decimal(38,0)").alias("parent_key"), F.lit(0).cast("bigint").alias("chars")))
    numbered = stored(found.withColumn("node", F.monotonically_increasing_id()), "numbered_nodes")
    parents = numbered.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent_key"),
                              F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = stored(numbered.join(parents, ["depth", "parent_key"], "left"), "linked_nodes")
    children = linked.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.max("node").alias("last_child"))
    nodes = stored(linked.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("bigint")),
        "n_leaves": F.col("last_child").isNull().cast("bigint"),
        "saved_chars": (F.col("n_convs") - 1) * F.col("chars")}), "nodes")

    top = nodes.where("depth = 0").select("node").first()
    if top is None:
        sums = nodes.select("node", "n_leaves", "saved_chars")
    else:
        head = 2 * top["node"]
        ranked = rank_list(euler_links(nodes), head)
        start = nodes.where("depth = 0").select(F.lit(head).cast("bigint").alias("arc"),
                                                F.lit(0).cast("bigint").alias("position"))
        sums = subtree_sums(nodes, ranked.unionByName(start), ["n_leaves", "saved_chars"])
    result = nodes.select("node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", "n_children").join(
        sums, "node")
    ends = members.join(numbered.select("node", "depth", "key"), ["depth", "key"]).select("node", "conv")
    return PrefixTree(result, ends)


def digest_members(ends: DataFrame) -> DataFrame:
    """``node, digest``: SHA-256 of the ids that end at a node, ascending and joined by commas.

    Ids are first joined to short texts wherever they lie, so that one node with very
    many of them leaves few rows to the task that hashes them in order.
    """
    def shorten(batches: Iterator[dict]) -> Iterator[dict]:
        place = 0
        for batch in batches:
            starts = [i for i, node in enumerate(batch["node"]) if i % 1000 == 0 or node != batch["node"][i - 1]]
            yield {"node": [batch["node"][i] for i in starts],
                   "place": list(range(place, place + len(starts))),
                   "text": [",".join(map(str, batch["conv"][a:b])) for a, b in zip(starts, [*starts[1:], None])]}
            place += len(starts)

    def hash_texts(batches: Iterator[dict]) -> Iterator[dict]:
        node, digest = None, None
        for batch in batches:
            done = []
            for next_node, text in zip(batch["node"], batch["text"]):
                if node == next_node:
                    digest.update(f",{text}".encode())
                else:
                    done.append((node, digest))
                    node, digest = next_node, hashlib.sha256(text.encode())
            done = [(n, d.hexdigest()) for n, d in done if d]
            yield {"node": [n for n, _ in done], "digest": [d for _, d in done]}
        if digest:
            yield {"node": [node], "digest": [digest.hexdigest()]}

    ordered = ends.select("node", "conv").repartitionByRange("node", "conv").sortWithinPartitions("node", "conv")
    texts = map_batches(ordered, shorten, "node bigint, place bigint, text string").withColumn(
        "part", F.spark_partition_id())
    grouped = texts.repartition("node").sortWithinPartitions("node", "part", "place").select("node", "text")
    return map_batches(grouped, hash_texts, "node bigint, digest string")

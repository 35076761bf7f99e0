"""The prefix tree of conversations against one built in plain Python; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from matchday.llm.prefix_tree import build_tree, digest_members, follow, rank_list


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """Per sequence of turns: lowest member, members, children, leaves below, characters saved, ends."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = {}
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        found[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs),
            sum(len(m) == len(node) + 1 for m in below),
            sum(not any(o[:-1] == m and o for o in members) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            sorted(c for c in convs if len(conversations[c]) == len(node)))
    return found


def check(spark, conversations: dict[int, list[tuple[str, str]]]) -> None:
    rows = [(c, n, role, text, 0) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int")
    tree = build_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    digests = {r.node: r.digest for r in digest_members(tree.ends).collect()}
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars,
                                  digests.get(r.node)) for r in tree.nodes.collect()}
    wanted = {k: (*v[:-1], hashlib.sha256(",".join(map(str, v[-1])).encode()).hexdigest() if v[-1] else None)
              for k, v in plain_tree(conversations).items()}
    assert got == wanted


def test_random_conversations(spark):
    pick = random.Random(5)
    check(spark, {c: [(pick.choice("ab"), pick.choice(["x", "yy", ""])) for _ in range(pick.randint(0, 5))]
                  for c in range(-20, 130)})


def test_deep_wide_and_copied_conversations(spark):
    deep = [("a", str(n)) for n in range(150)]
    wide = {1000 + n: [("a", "hello"), ("b", str(n))] for n in range(150)}
    copies = {5000 + n: [("a", "hello")] for n in range(2500)}
    check(spark, {1: deep, 2: deep[:140] + [("b", "é")], 3: [], **wide, **copies})


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, None, None, "x"), (1, 0, "a", None), (1, 0, "a", None), (2, None, "", "x"), (2, 0, "a", ""),
            (None, 0, "a", "lost")]
    nodes = build_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).nodes
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in nodes.collect()) == [
        (1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    tree = build_tree(turns)
    assert tree.nodes.collect() == [] and digest_members(tree.ends).collect() == []


def test_list_ranking(spark):
    order = random.Random(3).sample(range(10_000), 700)
    links = spark.createDataFrame(list(zip(order[1:], order)), "arc long, to long")
    got = {r.arc: r.position for r in rank_list(links, order[0]).collect()}
    assert got == {arc: place for place, arc in enumerate(order) if place}
    assert follow(links.selectExpr("*", "1L as steps").where("false"), links["to"] == 0).count() == 0

"""Merkle manifests against a tree built in plain Python; all rows are made up for the test."""

from __future__ import annotations

import hashlib

from matchday.llm.manifest import build_manifest, verify_rows

COLUMNS = ["doc_id", "source", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def reduce(digests: list[str], fanout: int) -> str:
    while len(digests) > 1:
        digests = [sha(*digests[i:i + fanout]) for i in range(0, len(digests), fanout)]
    return digests[0]


def plain_root(rows: list[tuple], fanout: int) -> str:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(leaf(row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    return reduce([reduce(groups[g], fanout) for g in order], fanout)


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_every_row_is_proven_and_a_changed_one_is_not(spark):
    rows = [(i * i - 50, "big", f"text {i}") for i in range(300)]
    rows += [(5, None, "é"), (7, "", None), (1 << 40, "z", ""), (-9, "é", "x"), (3, "é", "y")]
    for fanout in (2, 16):
        manifest = build_manifest(documents(spark, rows), COLUMNS, fanout=fanout)
        assert manifest.root == plain_root(rows, fanout)
        changed = [(i, s, t if i != 14 else "other") for i, s, t in rows]
        got = {r.doc_id: r for r in verify_rows(documents(spark, changed), manifest, COLUMNS).collect()}
        assert len(got) == len(rows)
        assert [i for i, r in got.items() if not r.verified] == [14]
        assert all(got[r[0]].leaf == leaf(r) for r in rows)


def test_repeated_missing_and_unknown_ids(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (None, "a", "z")]
    docs = documents(spark, rows).selectExpr("*", "1 as `slots.n`", "2 as leaf")
    manifest = build_manifest(docs, COLUMNS)
    assert manifest.root == plain_root([(1, "a", "x"), (2, "a", "y")], 16)
    asked = documents(spark, [*rows, (3, "a", "x"), (1, "b", "x")])
    got = [(r.doc_id, r.verified) for r in verify_rows(asked, manifest, COLUMNS).collect()]
    assert sorted(got, key=str) == sorted([(1, True), (1, True), (2, True), (None, False), (3, False),
                                           (1, False)], key=str)


def test_empty_table_has_no_root(spark):
    manifest = build_manifest(documents(spark, []), COLUMNS)
    assert manifest.root is None
    assert verify_rows(documents(spark, []), manifest, COLUMNS).collect() == []
    assert not verify_rows(documents(spark, [(1, "a", "x")]), manifest, COLUMNS).first().verified

"""Shared building blocks: gap-free numbering and top-n per group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from matchday.operators.common import (dense_sequence, likely_rows, rank_top_n_per_group, running_before, top_n,
                                       with_likely)


def test_dense_sequence_numbers_a_total_order(spark):
    rng = random.Random(5)
    # A third of the rows share the leading key, so ranges must split it by the next column.
    rows = [(0 if i % 3 == 0 else rng.randrange(1000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = dense_sequence(df, ["k", "v"], partitions=7).collect()
    want = {row: i + 1 for i, row in enumerate(sorted(rows))}
    assert sorted(r.seq for r in got) == list(range(1, 3001))
    assert all(want[(r.k, r.v)] == r.seq for r in got)


def test_top_n_per_group_and_overall(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, 5, 2), (1, None, 3), (1, 7, 4), (2, 1, 5)],
                               "g long, goals int, id long")
    got = rank_top_n_per_group(df, ["g"], [F.col("goals").desc_nulls_last(), F.col("id")], 3)
    ranks = {(r.g, r.rank): r.id for r in got.collect()}
    assert ranks == {(1, 1): 4, (1, 2): 1, (1, 3): 2, (2, 1): 5}
    overall = top_n(df, [F.col("goals").desc_nulls_last(), F.col("id")], 2).collect()
    assert [(r.rank, r.id) for r in overall] == [(1, 4), (2, 1)]


def test_running_before_sums_and_last_values_across_ranges(spark):
    rng = random.Random(9)
    rows = []
    for i in range(2000):
        g = 0 if i % 2 == 0 else rng.randrange(20)  # group 0 holds half of the rows
        rows.append((g, i, rng.randrange(5), rng.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(rows, "g long, o long, v long, c long")
    summed = running_before(df, ["g"], ["o"], "v", "s", how="sum", partitions=6)
    last = running_before(df, ["g"], ["o"], "c", "l", how="last", partitions=6)
    want_sum, want_last = {}, {}
    for g in {r[0] for r in rows}:
        total, latest = 0, None
        for _, o, v, c in sorted(r for r in rows if r[0] == g):
            want_sum[o], want_last[o] = total, latest
            total += v
            latest = c if c is not None else latest
    assert {r.o: r.s for r in summed.collect()} == want_sum
    assert {r.o: r.l for r in last.collect()} == want_last


def test_dense_sequence_spreads_identical_rows(spark):
    df = spark.createDataFrame([(1, "same")] * 500 + [(0, "first")] * 3, "k long, v string")
    got = dense_sequence(df, ["k", "v"], partitions=5).collect()
    assert sorted(r.seq for r in got) == list(range(1, 504))
    assert {r.seq for r in got if r.k == 0} == {1, 2, 3}


def test_likely_rows_miss_no_wanted_key_and_keep_few_others(spark):
    stored = spark.range(100_000).selectExpr("cast(id as int) as a", "cast(id % 7 as string) as b", "id")
    wanted = spark.range(0, 200_000, 100).selectExpr("id as a", "cast(id % 7 as string) as b")
    marked = with_likely(stored, wanted.union(wanted), ["a", "b"]).cache()
    assert marked.count() == 100_000
    assert marked.where("id % 100 = 0 and _likely").count() == 1000
    assert likely_rows(stored, wanted, ["a", "b"]).count() < 1100
    assert likely_rows(stored, wanted.where("false"), ["a", "b"]).count() == 0

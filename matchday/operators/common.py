"""Shared DataFrame building blocks for the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fixed_size(df: DataFrame) -> DataFrame:
    """Broadcast a table whose row count is fixed by the domain (countries, positions).

    Other dimensions grow with the data; their joins are left to adaptive
    execution, which broadcasts a side only after measuring it.
    """
    return F.broadcast(df)


def rank_top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                         n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per group with a gap-free ``rank`` column.

    A ``row_number() <= n`` filter lets Spark limit each group inside every
    input partition before the shuffle, so a group holding a large share of
    the rows sends at most ``n`` rows per partition across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a total order, numbered 1 to ``n``.

    ``orderBy().limit()`` keeps a top-``n`` per partition and merges them, so
    only ``n`` rows per partition move; the numbering then runs over those
    ``n`` rows alone.
    """
    limited = df.orderBy(*order).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))


def matching_keys(stored: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """The stored rows whose key is among the ``wanted``: a large table is brought down to
    what a batch asks for before anything is kept in memory for each of its keys."""
    return stored.join(wanted.select(*key).distinct(), list(key), "left_semi")


# Groups that the hashes of keys are kept in: at a million keys, some fifteen in each.
HASH_GROUPS = 1 << 16


def with_likely(df: DataFrame, wanted: DataFrame, key: Sequence[str], name: str = "_likely") -> DataFrame:
    """Add ``name``: whether the row's key may be among the ``wanted``; it is never false for one that is.

    Every task gets a short hash of each wanted key, of about two bytes, so a large table is not
    shuffled to find the rows that a batch is about. With a million wanted keys, about one in
    two thousand of the other rows is marked too.
    """
    hashed = F.xxhash64(*key)
    group = F.pmod(hashed, F.lit(HASH_GROUPS)).alias("_group")
    mark = F.shiftrightunsigned(hashed, 49).cast("smallint")
    typed = wanted.select(*[F.col(c).try_cast(df.schema[c].dataType).alias(c) for c in key])
    marks = typed.groupBy(group).agg(F.collect_set(mark).alias("_marks"))
    return (df.withColumn("_group", group).join(F.broadcast(marks), "_group", "left")
            .withColumn(name, F.coalesce(F.array_contains("_marks", mark), F.lit(False)))
            .drop("_group", "_marks"))


def likely_rows(df: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows whose key may be among the ``wanted``, to be joined with these."""
    return with_likely(df, wanted, key).where("_likely").drop("_likely")


def count_by(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per key, aggregated map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def dense_sequence(df: DataFrame, order: Sequence[Column | str], name: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3... in a total order without gathering them in one task.

    Rows are range-partitioned on the whole order (sampled bounds split even a
    hot leading key by the later columns) and numbered within each range.
    That result is checkpointed to the shared checkpoint folder so the ranges
    are fixed once; each range is then shifted by the row count of all earlier
    ranges, and only those per-range counts - one row per partition - are
    combined in one place.
    """
    from matchday.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal on the whole order are interchangeable; a position taken from
    # the input scan splits a large group of such copies across ranges.
    tied = [*order, "_tie"]
    # Within a partition these ids count up from 0 below the partition's number, so
    # they give both the range and the place in it without another shuffle.
    place = F.monotonically_increasing_id()
    numbered = (df.withColumn("_tie", F.monotonically_increasing_id())
                .repartitionByRange(n, *tied).sortWithinPartitions(*tied)
                .withColumn("_place", place)
                .withColumns({"_range": F.shiftright("_place", 33),
                              "_local": F.col("_place").bitwiseAND((1 << 33) - 1) + 1})
                .drop("_tie", "_place")
                .checkpoint(eager=True))
    counts = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_range")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_range", "_offset", "_local"))


def _ranged(df: DataFrame, group: Sequence[str], order: Sequence[str],
            partitions: int | None) -> DataFrame:
    """``df`` range-partitioned on group and order, tagged with its range, fixed once."""
    from matchday.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *group, *order)
            .withColumn("_range", F.spark_partition_id())
            .checkpoint(eager=True))


def running_before(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                   name: str, how: str = "sum", partitions: int | None = None) -> DataFrame:
    """Add ``name``: over the rows of the same group strictly before each row in
    ``order``, the sum of ``value`` (``how='sum'``) or its last non-NULL value
    (``how='last'``).

    A plain window would sort a whole group in one task, and one group may
    hold a large share of the rows. Here rows are range-partitioned on group
    and order, so a large group spans several ranges; each range is scanned
    with a window per (range, group), and what earlier ranges contribute comes
    from a summary with one row per (range, group), scanned per group. The
    order must be unique within a group.
    """
    ranged = _ranged(df, group, order, partitions)
    key = ["_range", *group]
    before = (Window.partitionBy(*key).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (Window.partitionBy(*group).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    if how == "sum":
        inside = F.coalesce(F.sum(value).over(before), F.lit(0))
        summary = ranged.groupBy(*key).agg(F.sum(value).alias("_part"))
        carry = summary.select(*key, F.coalesce(F.sum("_part").over(earlier), F.lit(0))
                               .alias("_carry"))
        combined = F.col("_inside") + F.coalesce(F.col("_carry"), F.lit(0))
    elif how == "last":
        inside = F.last(value, ignorenulls=True).over(before)
        latest = F.when(F.col(value).isNotNull(), F.struct(*order))
        summary = ranged.groupBy(*key).agg(F.max_by(value, latest).alias("_part"))
        carry = summary.select(*key, F.last("_part", ignorenulls=True).over(earlier)
                               .alias("_carry"))
        combined = F.coalesce(F.col("_inside"), F.col("_carry"))
    else:
        raise ValueError("how must be 'sum' or 'last'")
    return (ranged.withColumn("_inside", inside)
            .join(carry, key, "left")
            .withColumn(name, combined)
            .drop("_inside", "_carry", "_range"))

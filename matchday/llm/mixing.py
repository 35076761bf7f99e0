"""Mixing sources to target weights by repeating or leaving out documents.

Every source gets a mean repetition rate that brings its share of the corpus'
characters to its target. Each document is then repeated a Poisson number of
times with that mean, read off the distribution with a uniform number that a
hash of the document gives, so the same corpus and seed always mix alike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.common import ROW, field, packed, stored, unpacked
from matchday.sources import read_table


def uniform(*parts: Column) -> Column:
    """A uniform number in [0, 1) from the hash of the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ... as an array.

    It goes on until what remains is below the resolution of :func:`uniform`.
    Terms are summed from their logarithms, so that high rates do not underflow.
    """
    last = F.ceil(rate + F.lit(12.0) * F.sqrt(rate) + F.lit(25.0)).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"),
                     F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.ln(rate) - F.ln(k.cast("double"))
        total = acc["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"),
                        F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])


def source_rates(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                 weights: Mapping[str, float] | None = None, flatten: float = 0.5,
                 epochs: float = 1.0) -> DataFrame:
    """``source, size, rate``: characters and mean repetition rate of every source.

    ``weights`` names the target weight of each source; sources it leaves out
    get none. Without it a source's weight is its size to the power ``flatten``
    (1 keeps the present shares, 0 makes all equal). The mix has ``epochs``
    times the characters of the corpus in the mean.
    """
    sizes = (docs.groupBy(F.col(f"`{source_col}`").alias("source"))
             .agg(F.sum(F.coalesce(F.char_length(F.col(f"`{text_col}`")), F.lit(0)) + 1)
                  .cast("double").alias("size")))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(float(flatten))))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").select(
            "source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    weighted = stored(weighted, "source_sizes")
    totals = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if not totals["weight"]:
        return weighted.select("source", "size", F.lit(0.0).alias("rate"))
    scale = epochs * totals["size"] / totals["weight"]
    return weighted.select("source", "size",
                           (F.col("weight") * F.lit(scale) / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", weights: Mapping[str, float] | None = None,
                flatten: float = 0.5, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat each document by its source's rate and shuffle all copies globally.

    Returns the input columns and ``copy_no`` (from 0), in random order over
    and within partitions. See :func:`source_rates` for the weights.

    Rows without a source form a source of their own. Null and empty texts are
    mixed like others. Rows equal in id and text get the same number of copies.
    An empty table gives an empty result; ``copy_no`` replaces an input column
    so named.
    """
    rates = stored(source_rates(docs, source_col, text_col, weights, flatten, epochs)
                   .where(F.col("rate") > 0)
                   .select(F.col("source").alias("rated"), poisson_steps(F.col("rate"))
                           .alias("steps")), "source_rates")
    rows = packed(docs)
    draw = uniform(F.lit(seed), field(id_col), field(text_col))
    copies = F.size(F.filter("steps", lambda step: step <= F.col("draw")))
    repeated = (rows.select(ROW, draw.alias("draw"))
                .join(rates, field(source_col).eqNullSafe(F.col("rated")))
                .select(ROW, copies.alias("copies")).where(F.col("copies") > 0)
                .select(ROW, F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy_no")))
    place = F.xxhash64(F.lit(seed + 1), field(id_col), field(text_col), F.col("copy_no"))
    shuffled = repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return unpacked(shuffled, docs.columns, {"copy_no": F.col("copy_no")})


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that small sources weigh more (square root of their size)."""
    return mix_sources(read_table(spark, data_dir, "documents"))

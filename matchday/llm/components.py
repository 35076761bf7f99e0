"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a``, ``b``: 64-bit integers).

    The label is the component's lowest node. Each pass gives every node the
    lowest label among its neighbours and then that label's own label, so long
    chains shorten by half or more each time. Lowest labels are summed up before
    they are shuffled and every join reads stored tables, whose hot keys
    adaptive execution splits. No links give an empty table.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.min(F.least("a", "b")).alias("label")), "labels")
    total = None
    while True:
        heard = both.join(labels, both["b"] == labels["node"]).select(both["a"].alias("node"), "label")
        lower = stored(labels.union(heard).groupBy("node").agg(F.min("label").alias("label")),
                       "labels")
        onward = lower.select(F.col("node").alias("via"), F.col("label").alias("next"))
        labels = stored(lower.join(onward, F.col("label") == F.col("via"))
                        .select("node", F.col("next").alias("label")), "labels")
        # Labels only ever fall, so an equal sum means that none has changed.
        before, total = total, labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels

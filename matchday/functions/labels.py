"""Compact text labels for amounts: ``2.5M``, ``740K``, ``12``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_label(amount: str | Column) -> Column:
    """Label an amount with an ``M`` or ``K`` suffix.

    At or above one million: millions with one decimal and ``M``; at or above
    one thousand: thousands with no decimals and ``K`` (999,999 gives
    ``1000K``); otherwise the whole number. Rounding is half up on the value
    as given, so decimals round exactly. Amounts are never rescaled.
    """
    v = F.col(amount) if isinstance(amount, str) else amount
    millions = F.concat(F.round(v / F.lit(1_000_000), 1).cast("decimal(38,1)").cast("string"),
                        F.lit("M"))
    thousands = F.format_string("%dK", F.round(v / F.lit(1_000), 0).cast("bigint"))
    whole = F.format_string("%d", F.round(v, 0).cast("bigint"))
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v >= 1_000_000, millions)
            .when(v >= 1_000, thousands)
            .otherwise(whole))

"""Valuation chart jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import series
from matchday.sources.tables import read_table


def market_value_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.market_value_series(read_table(spark, data_dir, "market_value"))


def market_value_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.market_value_ticks(read_table(spark, data_dir, "market_value"))


def compact_value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.compact_value_labels(read_table(spark, data_dir, "market_value"))

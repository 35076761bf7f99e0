"""Parquet tables of a dataset folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from matchday.schema import SPECS, TABLES, Dataset


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives in a dataset folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table lazily; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str,
                names: Iterable[str] | None = None) -> Dataset:
    """Read the named tables (all twelve by default) as a Dataset of lazy DataFrames."""
    wanted = list(names) if names is not None else list(TABLES)
    unknown = [n for n in wanted if n not in SPECS]
    if unknown:
        raise KeyError(f"unknown tables: {unknown}")
    return Dataset({n: read_table(spark, data_dir, n) for n in wanted})


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows a job has written to a folder: none if it has written nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)

"""Validation jobs over a dataset folder: schema checks, summary, foreign-key
audit and row counts of the twelve raw tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from matchday.operators import validation
from matchday.schema import TABLES
from matchday.sources import read_tables
from matchday.sources.tables import read_table


def open_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | str]:
    """Each table's DataFrame, or ``'MISSING FILE'`` / ``'READ ERROR'``.

    Opening a Parquet table reads only its footer, on the Spark driver.
    """
    out: dict[str, DataFrame | str] = {}
    for name in TABLES:
        try:
            df = read_table(spark, data_dir, name)
            _ = df.schema
            out[name] = df
        except AnalysisException as exc:
            missing = "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)
            out[name] = "MISSING FILE" if missing else "READ ERROR"
        except Exception:
            out[name] = "READ ERROR"
    return out


def validation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validation_issues(read_tables(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validation_summary(spark, open_tables(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.foreign_key_audit(read_tables(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.table_row_counts(read_tables(spark, data_dir))

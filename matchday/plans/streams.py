"""Streaming jobs over a dataset folder: each streams one table's files into a
fresh state folder until caught up, then returns the current result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.session import new_run_path
from matchday.sources.tables import read_table
from matchday.streaming import (FixtureResults, MatchPerformanceDedupe, TransferRequestStream,
                                ValuationIngest)


def stream_fixture_results(spark: SparkSession, data_dir: str) -> DataFrame:
    job = FixtureResults(spark, data_dir, new_run_path(spark, "stream_fixture_results"))
    job.run()
    return job.results()


def stream_match_performance_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    job = MatchPerformanceDedupe(spark, data_dir,
                                 new_run_path(spark, "stream_match_performance_dedupe"))
    job.run()
    return job.results()


def stream_valuation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ValuationIngest(spark, data_dir, new_run_path(spark, "stream_valuation_ingest"))
    job.run()
    return job.results()


def stream_transfer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    job = TransferRequestStream(spark, data_dir, new_run_path(spark, "stream_transfer_requests"),
                                read_table(spark, data_dir, "player"),
                                read_table(spark, data_dir, "club"))
    job.run()
    return job.results()

"""Structured Streaming ingestion jobs; see :mod:`matchday.streaming.jobs`."""

from matchday.streaming.jobs import (FixtureResults, MatchPerformanceDedupe,
                                     TransferRequestStream, ValuationIngest, table_stream)

__all__ = ["FixtureResults", "MatchPerformanceDedupe", "TransferRequestStream",
           "ValuationIngest", "table_stream"]

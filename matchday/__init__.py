"""matchday: football data management and reporting on Apache Spark.

The library loads, validates, changes and reports on a relational football
dataset (countries, positions, league-seasons, stadiums, clubs, coaches,
players, fixtures, per-match and per-season statistics, valuations and
transfers). Every operation is a DataFrame job: functions take DataFrames (or
a :class:`~matchday.schema.Dataset` of them) and return lazy DataFrames, so
Catalyst plans them and executors run them at any scale.

Packages:

* ``matchday.functions`` - column expressions (ages, name matching, result
  derivation, compact labels, id and date parsing).
* ``matchday.sources`` - Parquet tables, CSV text and versioned snapshots.
* ``matchday.operators`` - reports, rankings, reads, validation, integrity
  rules, table changes and chart series.
* ``matchday.plans`` - ready-made jobs of ``(spark, data_dir)`` that read the
  tables of a dataset directory and run one operation over all of them.
* ``matchday.streaming`` - Structured Streaming ingestion jobs.
"""

__version__ = "0.1.0"

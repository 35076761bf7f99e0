"""Structured Streaming ingestion of fixtures, match performances, valuations
and transfer requests.

Every job reads one table's files as a stream, writes durable outputs through
exactly-once file sinks (each with its own checkpoint), and exposes the
current state as a batch query over those outputs. A stopped job resumes from
its checkpoints without losing or repeating rows; ``availableNow`` triggers
process what has arrived and stop, so the same code serves continuous and
scheduled runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions import derive_results, parse_value_date
from matchday.operators.changes import judge_transfer_requests
from matchday.operators.common import dense_sequence
from matchday.schema import SPECS, Dataset
from matchday.sources.tables import read_written


def table_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files of ``table`` as they arrive: ``<table>.parquet`` or
    numbered parts ``<table>-<n>.parquet`` in ``source_dir``, each a file or a
    folder of files."""
    return (spark.readStream.schema(SPECS[table].raw)
            .parquet(f"{source_dir.rstrip('/')}/{{{table},{table}-*}}.parquet"))


def _run(*sinks: tuple[DataFrame, str, str]) -> None:
    """Start one exactly-once file sink per ``(frame, output, checkpoint)`` and wait
    until each has processed everything available."""
    queries = [df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
               .outputMode("append").trigger(availableNow=True).start(out)
               for df, out, checkpoint in sinks]
    for query in queries:
        query.awaitTermination()


# Results that one task sorts: some 100 MB in memory.
ROWS_PER_TASK = 500_000


class FixtureResults:
    """Quarantine self-matches and keep a results table of every other fixture.

    Each result carries the file it arrived in (modification time, then
    name), so when a fixture arrives again with new scores the latest file's
    result is the current one.
    """

    def __init__(self, spark: SparkSession, source_dir: str, state_dir: str):
        self.spark, self.source_dir, self.state_dir = spark, source_dir, state_dir.rstrip("/")

    def run(self) -> None:
        """Process every fixture file that has arrived, then stop."""
        fixtures = table_stream(self.spark, self.source_dir, "fixture")
        home, away = derive_results()
        self_match = F.col("home_team_id") == F.col("away_team_id")
        arrived = F.struct(F.col("_metadata.file_modification_time").alias("modified"),
                           F.col("_metadata.file_name").alias("file"))
        results = (fixtures.where(~self_match | self_match.isNull())
                   .select("match_id", home.alias("home_result"), away.alias("away_result"),
                           arrived.alias("arrived")))
        quarantine = (fixtures.where(self_match)
                      .select("match_id", "home_team_id", "away_team_id", "match_date"))
        _run((results, f"{self.state_dir}/results", f"{self.state_dir}/_checkpoints/results"),
             (quarantine, f"{self.state_dir}/quarantine",
              f"{self.state_dir}/_checkpoints/quarantine"))

    def results(self) -> DataFrame:
        """One row per fixture id: ``match_id, home_result, away_result``."""
        written = read_written(
            self.spark, f"{self.state_dir}/results",
            "match_id long, home_result string, away_result string, "
            "arrived struct<modified: timestamp, file: string>")
        # A file holds very many of these short rows, so they are dealt out before they are sorted.
        partitions = written.count() // ROWS_PER_TASK + 1
        return (written.repartition(partitions, "match_id").groupBy("match_id")
                .agg(F.max_by(F.struct("home_result", "away_result"), "arrived").alias("r"))
                .select("match_id", "r.home_result", "r.away_result"))


class MatchPerformanceDedupe:
    """Keep one row per (match, player) and count the copies that arrived."""

    def __init__(self, spark: SparkSession, source_dir: str, state_dir: str):
        self.spark, self.source_dir, self.state_dir = spark, source_dir, state_dir.rstrip("/")

    def run(self) -> None:
        """Process every match performance file that has arrived, then stop."""
        rows = table_stream(self.spark, self.source_dir, "match_performance")
        key = ["match_id", "player_id"]
        _run((rows.dropDuplicates(key), f"{self.state_dir}/target",
              f"{self.state_dir}/_checkpoints/target"),
             (rows.select(*key), f"{self.state_dir}/arrivals",
              f"{self.state_dir}/_checkpoints/arrivals"))

    def results(self) -> DataFrame:
        """``match_id, player_id, copies, play_time, performance_rating``."""
        key = ["match_id", "player_id"]
        copies = (read_written(self.spark, f"{self.state_dir}/arrivals",
                               "match_id long, player_id long")
                  .groupBy(*key).agg(F.count(F.lit(1)).alias("copies")))
        target = read_written(self.spark, f"{self.state_dir}/target",
                              "match_id long, player_id long, play_time int, "
                              "performance_rating decimal(4,2)")
        return (target.join(copies, key)
                .select(*key, "copies", "play_time", "performance_rating"))


class ValuationIngest:
    """Parse valuation dates, quarantine bad rows, keep one valuation per player and day.

    Late rows are treated like any other: no watermark drops them.
    """

    def __init__(self, spark: SparkSession, source_dir: str, state_dir: str):
        self.spark, self.source_dir, self.state_dir = spark, source_dir, state_dir.rstrip("/")

    def run(self) -> None:
        """Process every valuation file that has arrived, then stop."""
        rows = (table_stream(self.spark, self.source_dir, "market_value")
                .withColumn("value_date", parse_value_date("market_value_date")))
        good = F.col("value_date").isNotNull() & F.col("market_value").isNotNull()
        kept = (rows.where(good).select("player_id", "value_date", "market_value")
                .dropDuplicates(["player_id", "value_date"]))
        _run((kept, f"{self.state_dir}/valuations", f"{self.state_dir}/_checkpoints/valuations"),
             (rows.where(~good).drop("value_date"), f"{self.state_dir}/quarantine",
              f"{self.state_dir}/_checkpoints/quarantine"))

    def results(self) -> DataFrame:
        """``player_id, valuation_days, first_date, last_date`` per player with a good row."""
        written = read_written(self.spark, f"{self.state_dir}/valuations",
                               "player_id long, value_date date, market_value decimal(15,2)")
        return (written.groupBy("player_id")
                .agg(F.count_distinct("value_date").alias("valuation_days"),
                     F.min("value_date").alias("first_date"),
                     F.max("value_date").alias("last_date")))


DECISION_SCHEMA = ("transfer_id long, player_id long, accepted boolean, reason string, "
                   "old_club_id long, new_club_id long, batch long, attempt string")


class TransferRequestStream:
    """Apply transfer requests as they arrive, keeping each player's club current.

    Requests are transfer rows arriving in transfer id order. Each micro-batch is
    judged as a whole, with joins, against the players' clubs after the batch before
    it. These are carried from batch to batch as a table of the players who have moved,
    so a batch reads no earlier decision, however long the stream has run. Decisions and
    clubs go to folders named by the batch; if a batch is repeated after a stop, only its
    first complete attempt counts.
    """

    def __init__(self, spark: SparkSession, source_dir: str, state_dir: str,
                 players: DataFrame, clubs: DataFrame):
        self.spark, self.source_dir, self.state_dir = spark, source_dir, state_dir.rstrip("/")
        self.players, self.clubs = players, clubs

    def run(self) -> None:
        """Process every request file that has arrived, then stop."""
        (table_stream(self.spark, self.source_dir, "transfer").writeStream
         .foreachBatch(self._judge)
         .option("checkpointLocation", f"{self.state_dir}/_checkpoints/decisions")
         .trigger(availableNow=True).start().awaitTermination())

    def _judge(self, requests: DataFrame, batch: int) -> None:
        before = self.moved_players(batch - 1)
        judged = judge_transfer_requests(Dataset({"player": self._placed(before), "club": self.clubs}), requests,
                                         seq="transfer_id", eligible_first=True)
        place = f"batch={batch}/attempt=a{uuid.uuid4().hex}"
        (judged.select("transfer_id", "player_id", "accepted", "reason", "old_club_id", "new_club_id")
         .write.parquet(f"{self.state_dir}/decisions/{place}"))
        latest = _latest_moves(self.spark.read.parquet(f"{self.state_dir}/decisions/{place}"))
        (before.withColumnRenamed("moved_to", "earlier").join(latest, "player_id", "full")
         .select("player_id", F.coalesce("moved_to", "earlier").alias("moved_to"))
         .write.parquet(f"{self.state_dir}/clubs/{place}"))

    def moved_players(self, batch: int) -> DataFrame:
        """``player_id, moved_to`` of every player who has moved up to and including a batch."""
        every = read_written(self.spark, f"{self.state_dir}/clubs/batch={batch}",
                             "player_id long, moved_to long, attempt string")
        first = every.agg(F.min("attempt").alias("attempt"))
        return every.join(first, "attempt", "left_semi").select("player_id", "moved_to")

    def _placed(self, moved: DataFrame) -> DataFrame:
        return (self.players.join(moved, "player_id", "left")
                .select("player_id", F.coalesce("moved_to", "club_id").alias("club_id")))

    def decisions(self) -> DataFrame:
        """Every decision so far, each batch once."""
        every = read_written(self.spark, f"{self.state_dir}/decisions", DECISION_SCHEMA)
        first = every.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return every.join(first, ["batch", "attempt"], "left_semi")

    def results(self) -> DataFrame:
        """``seq, accepted, reason, old_club_id``; ``seq`` is the arrival rank from 1."""
        return (dense_sequence(self.decisions(), ["transfer_id"])
                .select("seq", "accepted", "reason", "old_club_id"))

    def current_clubs(self) -> DataFrame:
        """Each player's club after all accepted requests."""
        return self._placed(_latest_moves(self.decisions()))


def _latest_moves(decisions: DataFrame) -> DataFrame:
    return (decisions.where("accepted").groupBy("player_id")
            .agg(F.max_by("new_club_id", "transfer_id").alias("moved_to")))


STREAM_FIXTURE_RESULTS_SQL = """
SELECT match_id,
  CASE WHEN home_score IS NULL OR away_score IS NULL THEN 'Draw'
       WHEN home_score > away_score THEN 'Win' WHEN home_score < away_score THEN 'Loss'
       ELSE 'Draw' END AS home_result,
  CASE WHEN home_score IS NULL OR away_score IS NULL THEN 'Draw'
       WHEN home_score > away_score THEN 'Loss' WHEN home_score < away_score THEN 'Win'
       ELSE 'Draw' END AS away_result
FROM fixture WHERE home_team_id <> away_team_id
"""

STREAM_VALUATION_INGEST_SQL = """
WITH g AS (
  SELECT player_id, CAST(try_strptime(market_value_date, '%b %-d, %Y') AS DATE) AS d
  FROM market_value
  WHERE market_value IS NOT NULL AND try_strptime(market_value_date, '%b %-d, %Y') IS NOT NULL
)
SELECT player_id, count(DISTINCT d) AS valuation_days, min(d) AS first_date, max(d) AS last_date
FROM g GROUP BY player_id
"""

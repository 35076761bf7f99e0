"""Streaming jobs fed file by file, with a restart between files."""

from __future__ import annotations

import datetime as dt
import glob
import shutil
import time
from decimal import Decimal

from pyspark.sql import functions as F

from matchday.operators import changes
from matchday.schema import Dataset
from matchday.streaming import (FixtureResults, MatchPerformanceDedupe, TransferRequestStream,
                                ValuationIngest)
from tests.helpers import small_dataset, table


def _drop_file(df, scratch, source, name):
    """Write ``df`` as one Parquet file called ``name`` in the source folder."""
    out = f"{scratch}/{name}"
    df.coalesce(1).write.parquet(out)
    shutil.copy(glob.glob(f"{out}/part-*.parquet")[0], f"{source}/{name}")


def test_fixture_results_resume_without_repeats(spark, tmp_path):
    ds = small_dataset(spark)
    source, state = tmp_path / "in", tmp_path / "state"
    source.mkdir()
    job = FixtureResults(spark, str(source), str(state))
    _drop_file(ds["fixture"].where("match_id < 2"), tmp_path, source, "fixture-1.parquet")
    job.run()
    assert job.results().count() == 2
    _drop_file(ds["fixture"].where("match_id >= 2"), tmp_path, source, "fixture-2.parquet")
    job.run()
    job.run()
    got = {r.match_id: (r.home_result, r.away_result) for r in job.results().collect()}
    assert got == {0: ("Win", "Loss"), 1: ("Draw", "Draw"), 2: ("Draw", "Draw")}
    assert spark.read.parquet(f"{state}/quarantine").collect()[0].match_id == 3
    assert spark.read.parquet(f"{state}/results").count() == 3
    # Fixture 1 is played later and arrives again: the newer file's result is current.
    played = ds["fixture"].where("match_id = 1").withColumns(
        {"home_score": F.lit(0), "away_score": F.lit(2)})
    time.sleep(1.1)  # a later modification time than the earlier files
    _drop_file(played, tmp_path, source, "fixture-3.parquet")
    job.run()
    got = {r.match_id: (r.home_result, r.away_result) for r in job.results().collect()}
    assert got[1] == ("Loss", "Win") and got[0] == ("Win", "Loss")


def test_transfer_stream_equals_batch_application(spark, tmp_path):
    ds = small_dataset(spark)
    d = dt.date(2024, 1, 1)
    rows = [(10, 2, None, 0, d, None), (11, 2, None, 0, d, None), (12, 2, None, 1, d, None),
            (13, 0, None, 1, d, Decimal("-1")), (14, 0, None, 1, d, None),
            (15, 42, None, 1, d, None), (16, 3, None, 5, d, None), (17, 0, None, 0, d, None),
            (18, 3, None, 0, d, None)]
    requests = table(spark, "transfer", rows)
    source, state = tmp_path / "in", tmp_path / "state"
    source.mkdir()
    job = TransferRequestStream(spark, str(source), str(state), ds["player"], ds["club"])
    _drop_file(requests.where("transfer_id < 14"), tmp_path, source, "transfer-1.parquet")
    job.run()
    _drop_file(requests.where("transfer_id >= 14"), tmp_path, source, "transfer-2.parquet")
    job.run()
    streamed = {r.seq: (r.accepted, r.reason, r.old_club_id) for r in job.results().collect()}
    batch_req = requests.selectExpr("transfer_id - 9 AS seq", "player_id", "new_club_id",
                                    "transfer_date", "transfer_fee")
    batch = changes.record_transfers(Dataset({"player": ds["player"], "club": ds["club"],
                                              "transfer": ds["transfer"]}), batch_req)
    expected = {r.seq: (r.accepted, r.reason, r.old_club_id) for r in batch.report.collect()}
    assert streamed == expected
    assert expected[2] == (False, "same_club", None) and expected[4][1] == "negative_fee"
    clubs = {r.player_id: r.club_id for r in job.current_clubs().collect()}
    assert clubs[2] == 1 and clubs[0] == 0


def test_transfer_stream_carries_clubs_from_batch_to_batch(spark, tmp_path):
    ds = small_dataset(spark)
    source, state = tmp_path / "in", tmp_path / "state"
    source.mkdir()
    job = TransferRequestStream(spark, str(source), str(state), ds["player"], ds["club"])
    moves = [(2, 0), (0, 1), (2, 1), (2, 1), (0, 2)]  # made-up requests: player, new club
    for i, (player, club) in enumerate(moves):
        request = table(spark, "transfer", [(i, player, None, club, dt.date(2024, 1, 1), None)])
        _drop_file(request, tmp_path, source, f"transfer-{i}.parquet")
        job.run()
    assert [r.accepted for r in job.results().orderBy("seq").collect()] == [True, True, True, False, True]
    carried = job.moved_players(4)
    assert {tuple(r) for r in carried.collect()} == {(2, 1), (0, 2)}
    assert all("/clubs/batch=4/" in file for file in carried.inputFiles())
    # What a batch needs is in the folder of the one before it alone.
    shutil.move(state / "decisions", tmp_path / "set-aside")
    _drop_file(table(spark, "transfer", [(9, 2, None, 1, dt.date(2024, 1, 1), None)]), tmp_path, source,
               "transfer-9.parquet")
    job.run()
    assert [r.reason for r in job.decisions().collect()] == ["same_club"]


def test_match_performance_dedupe_counts_copies(spark, tmp_path):
    rows = [(1, 1, 90, Decimal("7.00")), (1, 1, 90, Decimal("7.00")), (1, 2, None, None)]
    perf = table(spark, "match_performance", rows)
    source, state = tmp_path / "in", tmp_path / "state"
    source.mkdir()
    job = MatchPerformanceDedupe(spark, str(source), str(state))
    _drop_file(perf, tmp_path, source, "match_performance-1.parquet")
    job.run()
    _drop_file(perf.where("player_id = 1"), tmp_path, source, "match_performance-2.parquet")
    job.run()
    got = {(r.match_id, r.player_id): r.copies for r in job.results().collect()}
    assert got == {(1, 1): 4, (1, 2): 1}
    assert spark.read.parquet(f"{state}/target").count() == 2


def test_valuation_ingest_counts_late_rows(spark, tmp_path):
    source, state = tmp_path / "in", tmp_path / "state"
    source.mkdir()
    job = ValuationIngest(spark, str(source), str(state))
    first = table(spark, "market_value", [(0, "Sep 8, 2017", Decimal("1.00")),
                                          (0, "Sept 8, 2017", Decimal("1.00")),
                                          (1, "Jan 1, 2020", None)])
    late = table(spark, "market_value", [(0, "Jan 2, 2010", Decimal("0.50")),
                                         (0, "Sep 8, 2017", Decimal("2.00"))])
    _drop_file(first, tmp_path, source, "market_value-1.parquet")
    job.run()
    _drop_file(late, tmp_path, source, "market_value-2.parquet")
    job.run()
    got = [(r.player_id, r.valuation_days, r.first_date, r.last_date)
           for r in job.results().collect()]
    assert got == [(0, 2, dt.date(2010, 1, 2), dt.date(2017, 9, 8))]
    assert spark.read.parquet(f"{state}/quarantine").count() == 2


def test_fixture_results_are_dealt_out_by_their_number(spark, tmp_path, monkeypatch):
    source = tmp_path / "in"
    source.mkdir()
    _drop_file(small_dataset(spark)["fixture"], tmp_path, source, "fixture-1.parquet")
    job = FixtureResults(spark, str(source), str(tmp_path / "state"))
    job.run()
    monkeypatch.setattr("matchday.streaming.jobs.ROWS_PER_TASK", 1)
    assert job.results().rdd.getNumPartitions() == 4 and job.results().count() == 3

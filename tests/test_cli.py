"""The command line lists the dataset jobs and runs one."""

from __future__ import annotations

from matchday.__main__ import main


def test_runs_a_job_into_a_new_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "standings")
    main(["league_standings", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0

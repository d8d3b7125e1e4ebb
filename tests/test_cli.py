"""Tests for the command-line interface."""

import pytest

from barsignals.cli import discover_jobs, main
from tests.building import collect_column


def test_job_applies_options_and_writes_output(spark, awkward_folder, tmp_path):
    output_path = str(tmp_path / "bars")
    main(
        [
            "resample_trades_hourly",
            awkward_folder,
            "--interval",
            "30",
            "--output",
            output_path,
        ]
    )
    assert set(
        collect_column(
            spark.read.parquet(output_path).selectExpr("minute(fetched_at) AS minute"),
            "minute",
        )
    ) == {0, 30}


def test_prints_result_by_default(spark, awkward_folder, capsys):
    main(["source_freshness", awkward_folder, "--run-at", "2030-01-01T00:00Z"])
    stdout = capsys.readouterr().out
    assert "stale" in stdout
    assert "|fresh" not in stdout


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in discover_jobs())

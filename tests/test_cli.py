"""Tests for the command-line interface."""

import pytest

from twintape import cli


def test_passes_options_to_job_and_publishes_result(spark, tiny, out, capsys):
    cli.main(
        [
            "threshold_sweep",
            "--input",
            tiny,
            "--output",
            out,
            "--thresholds",
            "2",
            "9",
            "--session-hour",
            "8",
        ]
    )
    result = spark.read.parquet(capsys.readouterr().out.strip())
    assert sorted(row.threshold for row in result.collect()) == [2.0, 9.0]


def test_rejects_invalid_session_hour(tiny, out):
    with pytest.raises(ValueError, match="session_hour"):
        cli.main(
            ["align_venues", "--input", tiny, "--output", out, "--session-hour", "24"]
        )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)

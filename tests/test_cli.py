"""Tests for the command-line interface."""

import re
from datetime import date

import pandas as pd
import pytest

from signalmill import cli


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in cli.JOBS)


def test_settings_are_parsed_by_type():
    job = cli.JOBS["targeting_audience"]
    settings = cli.parse_settings(
        job, ["size=5", "stage=sampling", "cutoff=2024-10-11"]
    )
    assert settings == {"size": 5, "stage": "sampling", "cutoff": date(2024, 10, 11)}
    with pytest.raises(ValueError, match="no setting 'colour'"):
        cli.parse_settings(job, ["colour=red"])


def test_run_writes_result_to_output_dir(spark, rough, tmp_path):
    cli.main(
        [
            "run",
            "log_gap_histogram",
            "--input",
            rough,
            "--output",
            str(tmp_path),
            "--set",
            "bins=4",
        ]
    )
    assert pd.read_parquet(tmp_path / "log_gap_histogram").bin.max() == 3

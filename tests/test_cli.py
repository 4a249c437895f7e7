"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from fitloom import cli
from fitloom.sources.tables import CHECK_INPUTS_SETTING


@pytest.fixture(autouse=True)
def restore_input_checks(configure):
    """Restore the input validation setting, since the CLI enables it in the shared Spark session."""
    configure(CHECK_INPUTS_SETTING, "false")


def test_help_lists_batch_and_streaming_jobs():
    help_text = cli.build_parser().format_help()
    assert "cars.fuel_economy.train_and_report" in help_text
    assert "streaming.scoring.score_patients" in help_text


def test_job_requires_data_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["census.reports.preview"])
    assert "--data-dir" in capsys.readouterr().err


def test_show_prints_job_result(spark, small_data, capsys):
    cli.main(
        ["census.reports.state_wages", "--data-dir", small_data.dir, "--show", "2"]
    )
    assert "mean_wage" in capsys.readouterr().out


def test_readme_examples_run(spark, small_data, capsys):
    examples = re.findall(
        r"```python(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    exec("".join(examples), {"spark": spark, "data_dir": small_data.dir})
    assert re.search(
        "r_square_corr.*leaf_depth.*excess", capsys.readouterr().out, re.DOTALL
    )

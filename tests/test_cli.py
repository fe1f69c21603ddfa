"""Test the command-line interface."""

import inspect
from datetime import date

import pytest

from meterhouse.cli import build_parser, run
from meterhouse.jobs import all_jobs
from tests.samples import write_inputs


def run_command(spark, *args):
    return run(spark, build_parser().parse_args(list(map(str, args))))


@pytest.mark.parametrize("name", all_jobs())
def test_job_help_lists_its_options(name, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([name, "--help"])
    help_text = capsys.readouterr().out
    group_flags = {"limits": "--max-mph", "pace": "--files-per-batch"}
    for parameter in inspect.getfullargspec(all_jobs()[name]).kwonlyargs:
        assert group_flags.get(parameter, f"--{parameter}") in help_text


def test_nonexistent_warehouse_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no trusted table"):
        run_command(spark, "answer_from_warehouse", tmp_path / "nowhere")

"""Test the command-line interface."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from claimtally.catalog import QUERIES
from claimtally.cli import build_parser, main
from tests.tables import ownership_row, payment, rate, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_every_query_has_a_subcommand():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in QUERIES)


def test_run_ts_defaults_to_current_time():
    args = build_parser().parse_args(
        ["daily_commission", "tables", "--state-dir", "state"]
    )
    assert datetime.now() - args.run_ts < timedelta(minutes=1)


def test_job_reads_dates_and_policy_from_options(tmp_path, state_dir):
    data_dir = write_tables(
        tmp_path,
        payments=[payment(1, 1, owner_user_id=1, commissionable_amount=1000)],
        ownership=[ownership_row(1, 1)],
        rates=[rate(1)],
    )
    options = [
        "--state-dir",
        state_dir,
        "--cycle-date",
        "2024-03-05",
        "--max-commission",
        "120",
    ]
    main(["daily_commission", data_dir, *options, "--output", str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result")["commission"].to_pylist() == [120]


def test_stream_prints_result_when_output_dir_is_omitted(tmp_path, state_dir, capsys):
    data_dir = write_tables(tmp_path, payments=[payment(4711, 1)])
    main(["stream_first_payments", data_dir, "--state-dir", state_dir])
    assert "4711" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["daily_commission", "stream_ownership"])
def test_jobs_and_streams_require_state_dir(command, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([command, "tables"])
    assert "required: --state-dir" in capsys.readouterr().err

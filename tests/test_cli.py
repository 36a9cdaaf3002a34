"""Tests for the command-line interface."""

import pytest

from tests.support import make_records, collect_sorted_rows, write_shop_tables
from winback.cli import build_parser, main
from winback.jobs import JOBS


def test_every_job_has_help(capsys):
    parser = build_parser()
    for argv in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(argv)
    assert "--as-of" in capsys.readouterr().out


def test_option_types_match_job_parameters():
    args = build_parser().parse_args(
        ["churn_precision_at_k", "shop", "--sizes", "5", "50"]
    )
    assert (args.sizes, str(args.as_of)) == ([5, 50], "2024-07-31")


def test_job_runs_with_options_and_saves_result(spark, tmp_path):
    customers = make_records("customer_id registration_date", (1, "2024-01-01"))
    data_dir = write_shop_tables(tmp_path / "shop", customers=customers)
    output_path = str(tmp_path / "result")
    argv = [
        "churn_hazard_score",
        data_dir,
        "--as-of",
        "2024-01-11",
        "--save",
        output_path,
    ]
    assert main(argv) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "tenure_days", "risk_level"
    ) == [(10, "Low")]
    assert main(argv) == 1


@pytest.mark.usefixtures("spark")
def test_missing_input_fails_and_logs_error(tmp_path, caplog):
    assert main(["gap_statistics", str(tmp_path)]) == 1
    assert "gap_statistics failed" in caplog.text

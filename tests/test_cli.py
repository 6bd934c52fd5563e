"""Tests for the command-line interface."""

import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from patronlens import cli
from patronlens.queries.catalog import all_queries
from tests.support import sample_data_dir, collect_sorted_values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_query_has_a_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for query_name in all_queries():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([query_name, "--help"])
    assert "--signing-key" in capsys.readouterr().out


def test_parses_options_using_query_parameter_types():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        [
            "changed_profiles",
            "data",
            "--as-of",
            "2025-01-01T02:00+02:00",
            "--look-back",
            "90m",
        ]
    )
    assert (args.as_of, args.look_back) == (datetime(2025, 1, 1), timedelta(minutes=90))
    args = parse_args(
        ["campaign_audience", "data", "--segments", "a", "b", "--no-skip-purchasers"]
    )
    assert (args.segments, args.skip_purchasers, args.quiet_days) == (
        ["a", "b"],
        False,
        14,
    )
    with pytest.raises(SystemExit, match="2"):
        parse_args(["changed_profiles", "data", "--look-back", "soon"])


def test_cli_ignores_sample_data_defaults():
    parse_args = cli.build_parser().parse_args
    as_of = parse_args(["changed_profiles", "data"]).as_of
    assert abs(as_of.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=1)
    with pytest.raises(SystemExit, match="2"):
        parse_args(["webhook_landing", "data"])


def test_filters_result_before_printing_or_saving(spark, tmp_path, capsys):
    command = [
        "segment_sizes",
        sample_data_dir("sf0.001"),
        "--where",
        "segment_name = 'at_risk'",
    ]
    cli.main(command)
    assert "days_since_last_purchase > 30" in capsys.readouterr().out
    cli.main([*command, "--save", str(tmp_path / "sizes")])
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "sizes")), "segment_name"
    ) == ["at_risk"]

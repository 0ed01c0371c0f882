"""Tests for the command-line interface."""

import pytest

from tests.samples import NOW_MS, append_table_files, read_json_records, trade
from tickloom import cli


@pytest.fixture
def data(tmp_path):
    rows = [
        trade(1, NOW_MS - 60_001, 1),
        trade(2, NOW_MS - 60_000, 2),
        trade(3, NOW_MS + 9, 2.01),
    ]
    return append_table_files(tmp_path, agg_trades=rows)


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--input" in capsys.readouterr().out


def test_writes_report_to_output_directory(spark, data, tmp_path, capsys):
    cli.main(
        [
            "latest_trades",
            "--input",
            data,
            "--output",
            f"{tmp_path}/out",
            "--limit",
            "2",
        ]
    )
    report = read_json_records(tmp_path / "out/latest_trades")
    assert [(row["agg_trade_id"], row["trade_time"]) for row in report] == [
        (3, "2024-03-05T00:00:00.009000Z"),
        (2, "2024-03-04T23:59:00.000000Z"),
    ]
    assert "BTCUSDT" in capsys.readouterr().out


def test_parses_list_and_timestamp_options_and_saves_result(spark, data, tmp_path):
    options = "--symbols btcusdt none --intervals 1 --now 2024-03-05T08:00+08:00 --save-as json"
    cli.main(
        [
            "trade_statistics",
            "--input",
            data,
            "--save",
            f"{tmp_path}/saved",
            *options.split(),
        ]
    )
    rows = read_json_records(tmp_path / "saved")
    stats_by_symbol = {
        row["symbol"]: (row["trade_count"], row["avg_price"]) for row in rows
    }
    assert stats_by_symbol == {"BTCUSDT": (2, 2.0), "NONE": (0, None)}

"""Tests for the command-line interface."""

import inspect
from itertools import count

import pytest

from barwright import cli
from barwright.queries.dataset import get_table_path
from barwright.schemas import RAW_BARS
from barwright.sources.bars import silver_table
from barwright.sources.prices import cleaned_table
from tests.support import ago, make_raw_bar, save, values, write_parquet_file


@pytest.fixture(autouse=True)
def session(spark):
    """Ensure CLI commands reuse the test SparkSession."""


def run(command_line):
    return cli.main(command_line.split())


@pytest.mark.parametrize("command", [*cli.JOBS, *cli.STREAMS])
def test_every_required_parameter_has_an_option(command, capsys):
    with pytest.raises(SystemExit):
        run(f"{command} --help")
    job = cli.JOBS.get(command) or cli.STREAMS[command][0]
    _, *parameters = inspect.signature(job).parameters.values()
    help_text = capsys.readouterr().out.replace("-", "_")
    assert all(f"__{p.name}" in help_text for p in parameters if p.default is p.empty)


def test_batch_job_fails_on_invalid_rows_and_loads_valid_tickers(
    spark, tmp_path, capsys
):
    rows = [make_raw_bar("A", ago(1)), make_raw_bar("B", ago(1), open=0.0)]
    raw_path = save(spark, RAW_BARS, rows, tmp_path / "raw")
    silver_path = f"{tmp_path}/silver"
    command = f"refresh-silver --raw-path {raw_path} --silver-path {silver_path} --run-time 2025-04-02"
    assert run(f"check-history --raw-path {raw_path}") == 1
    assert "non_positive_price=1" in capsys.readouterr().out
    assert run(command) == 1
    assert "non_positive_price in 1 of 2 rows" in capsys.readouterr().err
    assert run(f"{command} --tickers a,c") == 0
    silver_df = silver_table(spark, silver_path).read()
    assert values(silver_df, "ticker", "silver_loaded_at") == [("A", ago(0))]


def test_end_to_end_from_raw_bars_to_portfolio_valuation(spark, tmp_path):
    closes = [100.0 - step**2 / 50 for step in range(45)] + [40.0]
    falling_bars = [
        make_raw_bar("A", ago(46 - i), close) for i, close in enumerate(closes)
    ]
    save(spark, RAW_BARS, [*falling_bars, make_raw_bar("B", ago(1))], tmp_path / "raw")
    output_paths = (f"{tmp_path}/output{i}" for i in count())

    def build_path_args(*names):
        return " ".join(f"--{name}-path {tmp_path}/{name}" for name in names)

    def run_and_collect(command, *columns):
        output_path = next(output_paths)
        assert run(f"--output {output_path} {command}") == 0
        return values(spark.read.parquet(output_path), *columns)

    snapshot_arg = build_path_args("snapshot")
    time_arg = "--run-time 2025-04-02"
    assert run_and_collect(f"screen-signals {snapshot_arg}", "ticker") == []
    assert (
        run(f"trade-snapshot {snapshot_arg} {build_path_args('book')} {time_arg}") == 1
    )
    assert (
        run(
            f"hourly {build_path_args('raw', 'silver', 'gold')} {snapshot_arg} {time_arg}"
        )
        == 0
    )
    assert (
        run(f"trade-snapshot {snapshot_arg} {build_path_args('book')} {time_arg}") == 0
    )

    assert run_and_collect(
        f"screen-signals {snapshot_arg} --requests buy --full", "ticker", "total"
    ) == [("A", 2)]
    assert run_and_collect(
        f"look-up-signals {snapshot_arg} --tickers b", "signal_composite"
    ) == [("HOLD",)]
    assert ("B", 1) in run_and_collect(
        f"count-signals {build_path_args('gold')}", "ticker", "bars"
    )
    assert run_and_collect(
        f"load-history {build_path_args('silver')}", "load_rank", "total_rows"
    ) == [(1, 47)]
    zones = run_and_collect(
        f"indicator-zones {build_path_args('gold')}", "ticker", "rsi_zone"
    )
    assert zones == [("A", "oversold"), ("B", "overbought")]
    assert run_and_collect(
        f"audit-tables {build_path_args('silver', 'gold')}", "missing_rows"
    ) == [(0,), (0,)]
    valuation_args = (
        f"--portfolios-path {tmp_path}/book/accounts --bars-path {tmp_path}/snapshot"
    )
    assert run_and_collect(
        f"summarize-portfolios {valuation_args}", "cash", "total_value"
    ) == [(90_000, 100_000)]


def test_results_are_written_to_output_path(spark, tmp_path, odd_dir):
    prices_path = get_table_path(odd_dir, "daily_prices")
    output_path = f"{tmp_path}/sweep"
    assert (
        run(
            f"--output {output_path} sweep-windows --prices-path {prices_path} --windows 3 9"
        )
        == 0
    )
    assert set(values(spark.read.parquet(output_path), "window_size")) == {(3,), (9,)}


def test_stream_processes_all_available_files_then_exits(spark, tmp_path):
    for ticker in "AB":
        write_parquet_file(
            tmp_path / f"landing/raw/prices/{ticker}_1.parquet", {"4. close": ["2.5"]}
        )
    names = ("landing", "progress", "cleaned", "report")
    path_args = " ".join(f"--{name}-path {tmp_path}/{name}" for name in names)
    assert run(f"stream-vendor-files {path_args} --max-files 1") == 0
    cleaned_df = cleaned_table(spark, f"{tmp_path}/cleaned").read()
    assert values(cleaned_df, "ticker", "price") == [("A", 2.5), ("B", 2.5)]


def test_query_command_prints_results_and_rejects_unknown_query(odd_dir, capsys):
    assert run(f"query audits.dq_report {odd_dir}") == 0
    assert "high_below_low" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(f"query audits.nothing {odd_dir}")

"""Run a batch job, a streaming job or a query. A job's options are its function's parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from barwright import schemas
from barwright.errors import JobError
from barwright.functions.tickers import Tickers
from barwright.plans import (
    exports,
    gold,
    hourly,
    maintenance,
    portfolios,
    prices,
    reports,
    restatement,
    silver,
    trader,
    watchdog,
)
from barwright.session import build_session
from barwright.sources.loose_files import watch_files
from barwright.streaming.accounts import account_totals_stream, trader_stream
from barwright.streaming.alarms import alarm_stream
from barwright.streaming.bars import gold_stream, silver_stream
from barwright.streaming.prices import regime_flip_stream, vendor_file_stream
from barwright.streaming.quotes import quote_bar_stream, quote_regime_stream
from barwright.streaming.runner import start, watch

JOBS = {
    "hourly": hourly.run_hourly,
    "refresh-silver": silver.refresh_silver,
    "backfill-silver": silver.backfill_silver,
    "import-bars": silver.import_bars,
    "check-history": silver.check_history,
    "refresh-gold": gold.refresh_gold,
    "backfill-gold": gold.backfill_gold,
    "publish-signals": gold.publish_signals,
    "republish-snapshot": gold.republish_snapshot,
    "restate-history": restatement.restate_history,
    "finish-write": maintenance.finish_write,
    "compact": maintenance.compact_bars,
    "expire": maintenance.expire_bars,
    "ingest-vendor-files": prices.ingest_vendor_files,
    "load-vendor-files": prices.load_vendor_files,
    "price-features": prices.build_price_features,
    "quote-averages": prices.build_quote_averages,
    "watch-regimes": watchdog.watch_regimes,
    "open-book": trader.open_book,
    "trade": trader.trade_latest,
    "trade-snapshot": trader.trade_snapshot,
    "catch-up": trader.catch_up,
    "recover-portfolios": portfolios.recover_portfolios,
    "rebuild-portfolios": portfolios.rebuild_portfolios,
    "export-signals": exports.export_signals,
    "export-portfolios": exports.export_portfolios,
    "export-trades": exports.export_trades,
    "bar-history": reports.bar_history,
    "load-history": reports.load_history,
    "indicator-zones": reports.indicator_zones,
    "audit-tables": reports.audit_tables,
    "past-signals": reports.past_signals,
    "bad-ticks": reports.bad_ticks,
    "summarize-tickers": reports.summarize_tickers,
    "count-signals": reports.count_signals,
    "screen-signals": reports.screen_signals,
    "look-up-signals": reports.look_up_signals,
    "advise-accounts": reports.advise_accounts,
    "trend-regimes": reports.trend_regimes,
    "quote-regimes": reports.quote_regimes,
    "sweep-windows": reports.sweep_windows,
    "summarize-portfolios": reports.summarize_portfolios,
    "portfolio-risk": reports.portfolio_risk,
    "trade-history": reports.trade_history,
}

# Command name -> (streaming job function, source reader for its landing directory).
STREAMS = {
    "stream-silver": (silver_stream, partial(watch, schema=schemas.RAW_BARS)),
    "stream-gold": (gold_stream, partial(watch, schema=schemas.STORED_BARS)),
    "stream-vendor-files": (vendor_file_stream, watch_files),
    "stream-regime-flips": (
        regime_flip_stream,
        partial(watch, schema=schemas.DAILY_PRICES),
    ),
    "stream-quote-bars": (quote_bar_stream, partial(watch, schema=schemas.LIVE_QUOTES)),
    "stream-quote-regimes": (
        quote_regime_stream,
        partial(watch, schema=schemas.LIVE_QUOTES),
    ),
    "stream-alarms": (alarm_stream, partial(watch, schema=schemas.INGEST_LOGS)),
    "stream-trader": (trader_stream, partial(watch, schema=schemas.SIGNAL_FEED)),
    "stream-account-totals": (
        account_totals_stream,
        partial(watch, schema=schemas.TRADE_LOG),
    ),
}

# Parameter type -> argparse keyword arguments. Parameters of other types keep their defaults.
_OPTION_STYLES = {
    str: {},
    str | None: {},
    Tickers: {"metavar": "A,B,C"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    datetime | None: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
}


def _add_command(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    # Resolve conflicts because a streaming job's parameters may overlap the shared stream options.
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        conflict_handler="resolve",
    )
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        type_kwargs = _OPTION_STYLES.get(parameter.annotation)
        if type_kwargs is None:
            continue
        if parameter.default is not parameter.empty:
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        elif parameter.name == "run_time":
            default_kwargs = {"default": datetime.now(UTC), "help": "default: now"}
        else:
            default_kwargs = {"required": True}
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"), **type_kwargs, **default_kwargs
        )
    return subparser


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(import_module(f"barwright.queries.{module_name}"), function_name)
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"barwright.queries has no {name}") from None


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="barwright", description=__doc__)
    parser.add_argument(
        "--output", help="new Parquet folder for result rows; default: show some"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    for name, (job, _) in STREAMS.items():
        subparser = _add_command(subparsers, name, job)
        subparser.add_argument(
            "--landing-path", required=True, help="the folder to watch"
        )
        subparser.add_argument(
            "--progress-path", required=True, help="the stream's checkpoint"
        )
        subparser.add_argument(
            "--every", help="such as '1 minute'; default: stop once caught up"
        )
        subparser.add_argument(
            "--max-files", type=int, help="the most files in one batch"
        )
    subparser = subparsers.add_parser("query", help="Run a query on a dataset folder.")
    subparser.add_argument("query", type=_resolve_query, help="such as indicators.rsi")
    subparser.add_argument("data_dir")
    return parser


def run(spark: SparkSession, command: str, options: dict) -> object:
    """Run one command with its parsed options and return its result."""
    if command in JOBS:
        return JOBS[command](spark, **options)
    if command in STREAMS:
        job, read_stream = STREAMS[command]
        stream_df = read_stream(
            spark, options["landing_path"], max_files=options["max_files"]
        )
        job_params = options.keys() & inspect.signature(job).parameters
        writer = job(stream_df, **{name: options[name] for name in job_params})
        return start(
            writer, options["progress_path"], options["every"]
        ).awaitTermination()
    return options["query"](spark, options["data_dir"])


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _output_result(result: object, output_path: str | None) -> None:
    """Write the result's main DataFrame to ``output_path`` or show it, and print any summaries."""
    match result:
        case DataFrame():
            _write_or_show(result, output_path)
        case trader.TradingRun(skipped_signals=None):
            _write_or_show(result.signals, output_path)
        case trader.TradingRun():
            _write_or_show(result.skipped_signals, output_path)
        case silver.HistoryVerdict():
            _write_or_show(result.tickers, output_path)
        case reports.TableAudit():
            _write_or_show(result.tickers, output_path)
            result.loads.show(truncate=False)
            result.zones.show(truncate=False)
        case reports.BarHistory():
            print(f"{result.total_rows} bars")
            if output_path:
                _write_or_show(result.rows, output_path)
            result.rows.show(len(result.preview), truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. The exit status is 1 if a job rejected all or part of its input."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    try:
        result = run(build_session(f"barwright {command}"), command, options)
    except JobError as exc:
        print(f"{command}: {exc}", file=sys.stderr)
        return 1
    _output_result(result, output_path)
    has_quality_gate = isinstance(
        result, hourly.HourlyRunResult | silver.HistoryVerdict
    )
    return 1 if has_quality_gate and result.problems else 0

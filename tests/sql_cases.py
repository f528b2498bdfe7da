"""Map each query that can be expressed in SQL to its reference SQL statement."""

from barwright.queries import (
    audits,
    audits_sql,
    bars,
    bars_sql,
    indicators,
    indicators_sql,
    ledger,
    ledger_sql,
    prices,
    prices_sql,
    snapshots,
    snapshots_sql,
    strategies,
    strategies_sql,
    streams,
    streams_sql,
    trading,
    trading_sql,
)

STATEMENTS = {
    bars.scan_bronze: bars_sql.RECENT_RAW_BARS,
    bars.bar_metrics: bars_sql.ENRICHED_RAW_BARS,
    bars.dedup_latest: bars_sql.LATEST_VERSIONS,
    bars.bar_revisions: bars_sql.BAR_REVISIONS,
    bars.resample_daily_bars: bars_sql.DAILY_BARS,
    bars.silver_refresh: bars_sql.REFRESHED_SILVER,
    bars.silver_backfill: bars_sql.BACKFILLED_SILVER,
    bars.upsert_bars: bars_sql.UPSERTED_BARS,
    bars.compact_table: bars_sql.STORED_BARS,
    bars.expire_rows: bars_sql.RETENTION_COUNTS,
    bars.scan_table: bars_sql.RECENT_CLEAN_BARS,
    bars.ticker_history: bars_sql.TICKER_HISTORY,
    audits.duplicate_count: audits_sql.DUPLICATE_COUNTS,
    audits.dq_report: audits_sql.QUALITY_VIOLATIONS,
    audits.dq_gate: audits_sql.QUALITY_VERDICTS,
    audits.late_bar_report: audits_sql.LATE_BARS,
    audits.load_history: audits_sql.LATEST_LOADS,
    audits.audit_stored_tables: snapshots_sql.FEATURE_LAGS_AND_ZONES,
    audits.ticker_summary: audits_sql.TICKER_SUMMARY,
    audits.bar_gaps: audits_sql.BAR_GAPS,
    audits.signal_restatements: audits_sql.SIGNAL_RESTATEMENTS,
    audits.reconcile_daily_close: audits_sql.RECONCILED_CLOSES,
    audits.alarm_episodes: audits_sql.ALARM_EPISODES,
    indicators.moving_averages: indicators_sql.MOVING_AVERAGES,
    indicators.macd: indicators_sql.MACD,
    indicators.rsi: indicators_sql.RSI,
    indicators.bollinger_bands: indicators_sql.BOLLINGER_BANDS,
    indicators.rolling_volatility: indicators_sql.ROLLING_VOLATILITY,
    indicators.cumulative_vwap: indicators_sql.CUMULATIVE_VWAP,
    indicators.volume_zscore: indicators_sql.VOLUME_ZSCORE,
    indicators.golden_cross: indicators_sql.GOLDEN_CROSS,
    indicators.composite_signals: indicators_sql.COMPOSITE_SIGNALS,
    indicators.signal_distribution: indicators_sql.SIGNAL_DISTRIBUTION,
    indicators.point_in_time_signals: indicators_sql.POINT_IN_TIME_SIGNALS,
    indicators.gold_backfill: indicators_sql.ALL_FEATURES,
    indicators.gold_refresh: indicators_sql.FEATURES_AFTER_TWO_REFRESHES,
    indicators.republish_snapshot: indicators_sql.LATEST_REFRESHED_SIGNALS,
    indicators.restate_history: indicators_sql.RESTATED_FEATURES,
    indicators.bronze_to_signals: indicators_sql.SIGNALS_AFTER_HOURLY_PIPELINE,
    snapshots.publish_signal_snapshot: snapshots_sql.SIGNAL_SNAPSHOT,
    snapshots.signal_screen: snapshots_sql.SCREENED_SIGNALS,
    snapshots.lookup_tickers: snapshots_sql.TICKER_LOOKUPS,
    snapshots.indicator_zones: snapshots_sql.INDICATOR_ZONES,
    snapshots.snapshot_to_orders: snapshots_sql.ACCOUNT_ADVICE,
    prices.vendor_file_report: prices_sql.VENDOR_FILE_REPORT,
    prices.clean_vendor_files: prices_sql.CLEANED_VENDOR_ROWS,
    prices.vendor_files_to_regime: prices_sql.REGIMES_AFTER_VENDOR_FILES,
    prices.price_features: prices_sql.PRICE_FEATURES,
    prices.sma_strict: prices_sql.STRICT_AVERAGES,
    prices.daily_returns: prices_sql.DAILY_RETURNS,
    prices.trend_regime: prices_sql.CURRENT_REGIMES,
    prices.regime_flips: prices_sql.REGIME_FLIPS,
    prices.market_breadth: prices_sql.MARKET_BREADTH,
    prices.regime_watchdog: prices_sql.WATCHDOG_ALERTS,
    prices.quote_regime: prices_sql.QUOTE_REGIMES,
    strategies.window_sweep: strategies_sql.WINDOW_SWEEP,
    strategies.buy_and_hold: strategies_sql.BUY_AND_HOLD,
    strategies.equity_curve: strategies_sql.EQUITY_CURVE,
    strategies.backtest_risk: strategies_sql.BACKTEST_RISK,
    strategies.best_window_search: strategies_sql.BEST_WINDOWS,
    strategies.walk_forward_backtest: strategies_sql.WALK_FORWARD,
    strategies.composite_signal_backtest: strategies_sql.SIGNAL_BACKTEST,
    strategies.signal_forward_returns: strategies_sql.FORWARD_RETURNS,
    trading.validate_signals: trading_sql.VALIDATED_SIGNALS,
    trading.signal_decisions: trading_sql.SIGNAL_DECISIONS,
    trading.position_sizing: trading_sql.POSITION_SIZES,
    trading.round_trip_pnl: trading_sql.ROUND_TRIPS,
    trading.trader_dry_run: trading_sql.PREVIEWED_SIGNALS,
    ledger.recover_portfolios: ledger_sql.RECOVERED_PORTFOLIOS,
    ledger.portfolio_state: ledger_sql.REBUILT_PORTFOLIOS,
    ledger.reconcile_portfolios: ledger_sql.RECONCILED_PORTFOLIOS,
    ledger.duplicate_trades: ledger_sql.RETRIED_TRADES,
    ledger.pnl_rollup: ledger_sql.PROFIT_ROLLUP,
    ledger.recent_trades: ledger_sql.RECENT_TRADES,
    ledger.format_report: ledger_sql.STATEMENT_LINES,
    ledger.mark_to_market: ledger_sql.MARKED_POSITIONS,
    ledger.portfolio_summary: ledger_sql.PORTFOLIO_SUMMARIES,
    ledger.portfolio_value_at_risk: ledger_sql.VALUE_AT_RISK,
    ledger.account_value_history: ledger_sql.ACCOUNT_VALUES,
    ledger.trade_price_check: ledger_sql.TRADE_PRICE_DEVIATIONS,
    streams.stream_silver: streams_sql.TIMELY_CLEAN_BARS,
    streams.stream_gold: indicators_sql.FRESH_FEATURES,
    streams.stream_vendor_files: prices_sql.CLEANED_VENDOR_ROWS,
    streams.stream_regime_flips: streams_sql.REGIME_ALERTS,
    streams.stream_quote_bars: streams_sql.QUOTE_BARS,
    streams.stream_quote_regime: streams_sql.LABELLED_QUOTES,
    streams.stream_threshold_alerts: audits_sql.ALARM_PERIODS,
    streams.stream_account_totals: streams_sql.ACCOUNT_TOTALS,
}

# Number of decimal places for each rounded output column.
COLUMN_DECIMALS = {
    **dict.fromkeys(
        ["bar_range", "mid_price", "sma_5", "sma_20", "sma_50", "ema_12", "ema_26"], 8
    ),
    **dict.fromkeys(
        ["macd_line", "macd_signal", "macd_hist", "bb_upper", "bb_lower", "vwap"], 8
    ),
    **dict.fromkeys(["bb_width", "volatility_20"], 6),
    **dict.fromkeys(
        ["close_pct_change", "rsi_14", "bb_pct_b", "volume_z_20", "avg_close"], 4
    ),
    **dict.fromkeys(["volume_avg_20", "avg_volume"], 2),
}
COLUMN_DECIMALS_BY_QUERY = {
    trading.round_trip_pnl: dict.fromkeys(["proceeds", "pnl", "pnl_pct"], 2),
    ledger.portfolio_summary: dict.fromkeys(["total_value", "total_pnl"], 2),
}

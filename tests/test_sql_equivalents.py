"""Each job against its plain-SQL statement, on a clean and a dirty table set."""

import os

import pytest

from compare import diff, duck
from tickloom.plans import (
    analysis, analysis_sql, history, history_sql, ingest, ingest_sql, jobs, market, market_sql,
    quality_jobs, quality_sql, risk, risk_sql, sql_equivalents as S, trades, trades_sql,
)

PAIRS = {
    "daily_clean": (jobs.daily_clean, S.DAILY_CLEAN_SQL),
    "fear_greed_clean": (jobs.fear_greed_clean, S.FEAR_GREED_CLEAN_SQL),
    "build_daily_fact": (jobs.build_daily_fact, S.DAILY_FACT_SQL),
    "build_intraday_fact": (jobs.build_intraday_fact, S.INTRADAY_FACT_SQL),
    "build_forecast_validation": (jobs.build_forecast_validation, S.FORECAST_VALIDATION_SQL),
    "trailing_mean_return": (jobs.trailing_mean_return, S.TRAILING_MEAN_RETURN_SQL),
    "latest_snapshot_per_day": (jobs.latest_snapshot_per_day, S.LATEST_SNAPSHOT_PER_DAY_SQL),
    "forecast_all_horizons": (jobs.forecast_all_horizons, S.FORECAST_ALL_HORIZONS_SQL),
    "market_kpis": (jobs.market_kpis, S.MARKET_KPIS_SQL),
    "trailing_window_summary": (jobs.trailing_window_summary, S.TRAILING_WINDOW_SUMMARY_SQL),
    "price_vs_forecast": (jobs.price_vs_forecast, S.PRICE_VS_FORECAST_SQL),
    "recent_price_trend": (jobs.recent_price_trend, S.RECENT_PRICE_TREND_SQL),
    "forecast_error_over_time": (jobs.forecast_error_over_time, S.FORECAST_ERROR_OVER_TIME_SQL),
    "sentiment_trend": (jobs.sentiment_trend, S.SENTIMENT_TREND_SQL),
    "sentiment_vs_returns": (jobs.sentiment_vs_returns, S.SENTIMENT_VS_RETURNS_SQL),
    "returns_by_sentiment": (jobs.returns_by_sentiment, S.RETURNS_BY_SENTIMENT_SQL),
    "forecast_error_by_pressure": (jobs.forecast_error_by_pressure,
                                   S.FORECAST_ERROR_BY_PRESSURE_SQL),
    "forecast_direction_confusion": (jobs.forecast_direction_confusion,
                                     S.FORECAST_DIRECTION_CONFUSION_SQL),
    "forecast_accuracy_by_sentiment": (jobs.forecast_accuracy_by_sentiment,
                                       S.FORECAST_ACCURACY_BY_SENTIMENT_SQL),
    "data_test_report": (quality_jobs.data_test_report, quality_sql.DATA_TEST_REPORT_SQL),
    "check_not_null": (quality_jobs.check_not_null, quality_sql.CHECK_NOT_NULL_SQL),
    "check_unique": (quality_jobs.check_unique, quality_sql.CHECK_UNIQUE_SQL),
    "check_accepted_labels": (quality_jobs.check_accepted_labels,
                              quality_sql.CHECK_ACCEPTED_LABELS_SQL),
    "check_ohlc_consistency": (quality_jobs.check_ohlc_consistency,
                               quality_sql.CHECK_OHLC_CONSISTENCY_SQL),
    "check_fear_greed_range": (quality_jobs.check_fear_greed_range,
                               quality_sql.CHECK_FEAR_GREED_RANGE_SQL),
    "source_freshness": (quality_jobs.source_freshness, quality_sql.SOURCE_FRESHNESS_SQL),
    "symbol_freshness": (quality_jobs.symbol_freshness, quality_sql.SYMBOL_FRESHNESS_SQL),
    "trade_daily_bars": (trades.trade_daily_bars, trades_sql.TRADE_DAILY_BARS_SQL),
    "trade_day_to_date_snapshots": (trades.trade_day_to_date_snapshots,
                                    trades_sql.TRADE_DAY_TO_DATE_SNAPSHOTS_SQL),
    "late_trade_report": (trades.late_trade_report, trades_sql.LATE_TRADE_REPORT_SQL),
    "sentiment_return_regression": (analysis.sentiment_return_regression,
                                    analysis_sql.SENTIMENT_RETURN_REGRESSION_SQL),
    "snapshot_vs_daily_close": (analysis.snapshot_vs_daily_close,
                                analysis_sql.SNAPSHOT_VS_DAILY_CLOSE_SQL),
    "daily_gaps": (analysis.daily_gaps, analysis_sql.DAILY_GAPS_SQL),
    "missing_polls": (analysis.missing_polls, analysis_sql.MISSING_POLLS_SQL),
    "forecast_accuracy_by_horizon": (analysis.forecast_accuracy_by_horizon,
                                     analysis_sql.FORECAST_ACCURACY_BY_HORIZON_SQL),
    "forecast_lookback_sweep": (analysis.forecast_lookback_sweep,
                                analysis_sql.FORECAST_LOOKBACK_SWEEP_SQL),
    "market_index_forecast": (market.market_index_forecast, market_sql.MARKET_INDEX_FORECAST_SQL),
    "snapshot_windows": (market.snapshot_windows, market_sql.SNAPSHOT_WINDOWS_SQL),
    "price_of_record": (market.price_of_record, market_sql.PRICE_OF_RECORD_SQL),
    "sentiment_lead_lag": (market.sentiment_lead_lag, market_sql.SENTIMENT_LEAD_LAG_SQL),
    "forecast_price_ranges": (risk.forecast_price_ranges, risk_sql.FORECAST_PRICE_RANGES_SQL),
    "snapshot_staleness": (risk.snapshot_staleness, risk_sql.SNAPSHOT_STALENESS_SQL),
    "symbol_correlations": (risk.symbol_correlations, risk_sql.SYMBOL_CORRELATIONS_SQL),
    "load_daily_prices": (ingest.load_daily_prices, ingest_sql.LOAD_DAILY_PRICES_SQL),
    "backfill_daily_prices": (ingest.backfill_daily_prices, ingest_sql.BACKFILL_DAILY_PRICES_SQL),
    "daily_prices_as_of": (ingest.daily_prices_as_of, ingest_sql.DAILY_PRICES_AS_OF_SQL),
    "price_corrections": (ingest.price_corrections, ingest_sql.PRICE_CORRECTIONS_SQL),
    "load_fear_greed": (ingest.load_fear_greed, ingest_sql.LOAD_FEAR_GREED_SQL),
    "sentiment_fallback_audit": (ingest.sentiment_fallback_audit,
                                 ingest_sql.SENTIMENT_FALLBACK_AUDIT_SQL),
    "load_market_snapshots": (ingest.load_market_snapshots, ingest_sql.LOAD_MARKET_SNAPSHOTS_SQL),
    "payload_rejects": (ingest.payload_rejects, ingest_sql.PAYLOAD_REJECTS_SQL),
    "daily_fact_history": (history.daily_fact_history, history_sql.DAILY_FACT_HISTORY_SQL),
    "daily_history_as_of": (history.daily_history_as_of, history_sql.DAILY_HISTORY_AS_OF_SQL),
    "daily_fact_changes": (history.daily_fact_changes, history_sql.DAILY_FACT_CHANGES_SQL),
}

SCALES = ["sf0.01", "odd"]
_CONNECTIONS = {}


def _con(data_dir, scale):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck(os.path.join(data_dir, scale))
    return _CONNECTIONS[scale]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_dir, scale, name):
    job, sql = PAIRS[name]
    root = os.path.join(data_dir, scale)
    problem = diff(job(spark, root), _con(data_dir, scale), sql)
    assert problem is None, f"{name} on {scale}: {problem}"

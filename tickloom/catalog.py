"""Every batch job by name, for the command line and schedulers."""

from __future__ import annotations

from tickloom.plans import (
    analysis, classifier, history, ingest, jobs, market, quality_jobs, risk, schedule, trades, walk_forward,
)

JOBS = {
    "daily_clean": jobs.daily_clean,
    "fear_greed_clean": jobs.fear_greed_clean,
    "build_daily_fact": jobs.build_daily_fact,
    "build_intraday_fact": jobs.build_intraday_fact,
    "build_forecast_validation": jobs.build_forecast_validation,
    "trailing_mean_return": jobs.trailing_mean_return,
    "latest_snapshot_per_day": jobs.latest_snapshot_per_day,
    "forecast_all_horizons": jobs.forecast_all_horizons,
    "market_kpis": jobs.market_kpis,
    "trailing_window_summary": jobs.trailing_window_summary,
    "price_vs_forecast": jobs.price_vs_forecast,
    "recent_price_trend": jobs.recent_price_trend,
    "forecast_error_over_time": jobs.forecast_error_over_time,
    "sentiment_trend": jobs.sentiment_trend,
    "sentiment_vs_returns": jobs.sentiment_vs_returns,
    "returns_by_sentiment": jobs.returns_by_sentiment,
    "forecast_error_by_pressure": jobs.forecast_error_by_pressure,
    "forecast_direction_confusion": jobs.forecast_direction_confusion,
    "forecast_accuracy_by_sentiment": jobs.forecast_accuracy_by_sentiment,
    "data_test_report": quality_jobs.data_test_report,
    "check_not_null": quality_jobs.check_not_null,
    "check_unique": quality_jobs.check_unique,
    "check_accepted_labels": quality_jobs.check_accepted_labels,
    "check_ohlc_consistency": quality_jobs.check_ohlc_consistency,
    "check_fear_greed_range": quality_jobs.check_fear_greed_range,
    "source_freshness": quality_jobs.source_freshness,
    "symbol_freshness": quality_jobs.symbol_freshness,
    "nightly_model_build": quality_jobs.nightly_model_build,
    "trade_daily_bars": trades.trade_daily_bars,
    "trade_day_to_date_snapshots": trades.trade_day_to_date_snapshots,
    "late_trade_report": trades.late_trade_report,
    "trade_size_quantiles": trades.trade_size_quantiles,
    "return_quantiles_by_sentiment": analysis.return_quantiles_by_sentiment,
    "symbol_return_quantiles": analysis.symbol_return_quantiles,
    "sentiment_return_regression": analysis.sentiment_return_regression,
    "snapshot_vs_daily_close": analysis.snapshot_vs_daily_close,
    "daily_gaps": analysis.daily_gaps,
    "missing_polls": analysis.missing_polls,
    "forecast_accuracy_by_horizon": analysis.forecast_accuracy_by_horizon,
    "forecast_lookback_sweep": analysis.forecast_lookback_sweep,
    "load_daily_prices": ingest.load_daily_prices,
    "backfill_daily_prices": ingest.backfill_daily_prices,
    "daily_prices_as_of": ingest.daily_prices_as_of,
    "price_corrections": ingest.price_corrections,
    "load_fear_greed": ingest.load_fear_greed,
    "sentiment_fallback_audit": ingest.sentiment_fallback_audit,
    "load_market_snapshots": ingest.load_market_snapshots,
    "payload_rejects": ingest.payload_rejects,
    "daily_fact_history": history.daily_fact_history,
    "intraday_fact_history": history.intraday_fact_history,
    "forecast_history": history.forecast_history,
    "daily_history_as_of": history.daily_history_as_of,
    "daily_fact_changes": history.daily_fact_changes,
    "daily_history_replay": history.daily_history_replay,
    "market_index_forecast": market.market_index_forecast,
    "snapshot_windows": market.snapshot_windows,
    "price_of_record": market.price_of_record,
    "sentiment_lead_lag": market.sentiment_lead_lag,
    "return_spread_by_range": market.return_spread_by_range,
    "forecast_price_ranges": risk.forecast_price_ranges,
    "snapshot_staleness": risk.snapshot_staleness,
    "symbol_correlations": risk.symbol_correlations,
    "scheduled_runs": schedule.scheduled_runs,
    "direction_classifier": classifier.direction_classifier,
    "classifier_accuracy": classifier.classifier_accuracy,
    "walk_forward_forecast": walk_forward.walk_forward_forecast,
    "walk_forward_accuracy": walk_forward.walk_forward_accuracy,
    "correction_impact": walk_forward.correction_impact,
}

"""Summary tables behind the dashboard charts.

All are grouped aggregations of the daily fact or the forecast table; each
per-symbol group is at most one row per calendar day, so none of them holds a
group that grows with the number of symbols or trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.stats import pearson, share_true

VALIDATED_STATUS = "validated_with_realtime"


def validated(forecast: DataFrame) -> DataFrame:
    """Forecast rows that were scored against an actual close."""
    return forecast.filter(F.col("validation_status") == VALIDATED_STATUS)


def market_kpis(fact_by_key: DataFrame, forecast: DataFrame) -> DataFrame:
    """One headline row per symbol: latest close and sentiment, mean daily
    return and the forecast's mean absolute error over validated rows."""
    latest = F.struct("close_price_usd", "fear_greed_value", "fear_greed_label")
    daily = (fact_by_key.groupBy("symbol")
             .agg(F.max("trade_date").alias("latest_trade_date"),
                  F.max_by(latest, F.col("trade_date")).alias("_l"),
                  F.avg("day_return_pct").alias("mean_day_return")))
    scored = (validated(forecast).groupBy("symbol")
              .agg(F.count(F.lit(1)).alias("n_validated"),
                   F.avg(F.abs("error_usd")).alias("forecast_mae_usd"),
                   F.avg(F.abs("error_pct")).alias("forecast_mape_pct")))
    return (daily.join(scored, "symbol", "left")
            .select("symbol", "latest_trade_date",
                    F.col("_l.close_price_usd").alias("latest_close"),
                    F.col("_l.fear_greed_value").alias("latest_fear_greed_value"),
                    F.col("_l.fear_greed_label").alias("latest_fear_greed_label"),
                    "mean_day_return",
                    F.coalesce("n_validated", F.lit(0)).cast("bigint").alias("n_validated"),
                    "forecast_mae_usd", "forecast_mape_pct"))


def trailing_window_summary(fact_by_key: DataFrame, windows=(7, 30, 90)) -> DataFrame:
    """Per symbol and window length: days, mean return / range / sentiment and
    the price change over the last ``w`` calendar days up to its newest day."""
    newest = F.max("trade_date").over(Window.partitionBy("symbol"))
    sizes = F.array(*[F.lit(w) for w in windows])
    expanded = (fact_by_key.withColumn("_age", F.datediff(newest, F.col("trade_date")))
                .withColumn("window_days",
                            F.explode(F.filter(sizes, lambda w: F.col("_age") < w))))
    agg = (expanded.groupBy("symbol", "window_days")
           .agg(F.count(F.lit(1)).alias("n_days"),
                F.avg("day_return_pct").alias("mean_day_return"),
                F.avg("intraday_range_pct").alias("mean_intraday_range"),
                F.avg("fear_greed_value").alias("mean_fear_greed_value"),
                F.min_by("close_price_usd", "trade_date").alias("first_close"),
                F.max_by("close_price_usd", "trade_date").alias("last_close")))
    change = F.try_divide(F.col("last_close") - F.col("first_close"), F.col("first_close")) * 100
    return agg.select("symbol", F.col("window_days").cast("int"), "n_days", "mean_day_return",
                      "mean_intraday_range", "mean_fear_greed_value", "first_close",
                      "last_close", change.alias("price_change_pct"))


def price_vs_forecast(forecast: DataFrame) -> DataFrame:
    """Actual and predicted close per symbol and prediction date."""
    return forecast.select("symbol", "prediction_date", "day_ahead", "predicted_close",
                           "actual_realtime_close")


def recent_price_trend(daily_prices: DataFrame, days: int = 30) -> DataFrame:
    """Every daily row in the last ``days`` calendar days of its symbol."""
    newest = F.max("trade_date").over(Window.partitionBy("symbol"))
    return (daily_prices.select("symbol", "trade_date", "close")
            .withColumn("_newest", newest)
            .filter(F.datediff("_newest", "trade_date") < days)
            .select("symbol", "trade_date", "close"))


def forecast_error_over_time(forecast: DataFrame) -> DataFrame:
    """Validated forecast errors beside that day's volatility, with the
    per-symbol correlation of |error_pct| and volatility."""
    rows = validated(forecast).select(
        "symbol", "prediction_date", "day_ahead", "error_usd", "error_pct",
        "realtime_volatility_pct")
    corr = (rows.groupBy("symbol")
            .agg(pearson(F.abs("error_pct"), F.col("realtime_volatility_pct"))
                 .alias("error_volatility_corr")))
    return rows.join(corr, "symbol", "left")


def sentiment_trend(sentiment_clean: DataFrame) -> DataFrame:
    """Score and label per day, as stored."""
    return sentiment_clean.select("trade_date", "fear_greed_value", "fear_greed_label")


def sentiment_vs_returns(fact: DataFrame) -> DataFrame:
    """Distribution of returns and range under each sentiment label, per symbol."""
    r = F.col("day_return_pct")
    return (fact.groupBy("symbol", "fear_greed_label")
            .agg(F.count(r).alias("n_days"),
                 F.avg(r).alias("mean_return"),
                 F.stddev_samp(r).alias("stddev_return"),
                 F.median(r).alias("median_return"),
                 F.avg("intraday_range_pct").alias("mean_range"),
                 pearson(F.col("fear_greed_value").cast("double"), r).alias("value_return_corr")))


def returns_by_sentiment(fact: DataFrame) -> DataFrame:
    """Mean return and day count per symbol and label."""
    r = F.col("day_return_pct")
    return (fact.groupBy("symbol", "fear_greed_label")
            .agg(F.count(r).alias("n_days"), F.avg(r).alias("mean_return")))


def forecast_error_by_pressure(forecast: DataFrame) -> DataFrame:
    """Validated accuracy per symbol and buy-pressure level."""
    return (validated(forecast).groupBy("symbol", "buy_pressure_level")
            .agg(F.count(F.lit(1)).alias("n_validated"),
                 F.avg(F.abs("error_pct")).alias("mean_abs_error_pct"),
                 share_true("direction_match").alias("direction_hit_rate")))


def forecast_direction_confusion(forecast: DataFrame) -> DataFrame:
    """Validated forecast counts per predicted and actual direction."""
    return (validated(forecast)
            .groupBy("symbol", "predicted_direction", "actual_direction")
            .agg(F.count(F.lit(1)).alias("n")))


def forecast_accuracy_by_sentiment(forecast: DataFrame) -> DataFrame:
    """Validated accuracy per base-day sentiment label, all symbols pooled."""
    return (validated(forecast).groupBy("base_fear_greed_label")
            .agg(F.count(F.lit(1)).alias("n_validated"),
                 F.avg(F.abs("error_pct")).alias("mean_abs_error_pct"),
                 share_true("direction_match").alias("direction_hit_rate")))

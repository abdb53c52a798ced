"""Scheduled jobs over a table root: each takes ``(spark, root)`` and returns
the DataFrame the job publishes.  With a ``location``, the build jobs read the
tables that loads published there and publish their own beside them.

``root`` is the folder holding the raw tables as ``<name>.parquet``.  The run
clocks below are the defaults of the nightly build; pass another ``as_of`` to
rebuild as of a different moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import forecast as fc
from tickloom.plans import models, reports
from tickloom.sources.tables import current_table, publish, read_table

# Run clock of the nightly model build.
NIGHTLY_AS_OF = "2026-03-01 00:00:00"


def read_daily_fact(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The daily fact over the loaded tables (lazy)."""
    return models.daily_fact(
        models.daily_clean(current_table(spark, root, "daily_prices", location)),
        models.fear_greed_clean(current_table(spark, root, "fear_greed", location)))


def read_intraday_fact(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The intraday fact over the loaded snapshot table (lazy)."""
    return models.intraday_fact(current_table(spark, root, "market_snapshots", location))


def read_forecast(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF) -> DataFrame:
    """The forecast validation table as of ``as_of`` (lazy)."""
    return fc.forecast_validation(read_daily_fact(spark, root), read_intraday_fact(spark, root), as_of)


def daily_clean(spark: SparkSession, root: str) -> DataFrame:
    """The raw daily bars under analytics names, published as a view."""
    df = models.daily_clean(read_table(spark, root, "daily_prices"))
    df.createOrReplaceTempView("daily_clean")
    return spark.table("daily_clean")


def fear_greed_clean(spark: SparkSession, root: str) -> DataFrame:
    """The raw sentiment under analytics names, published as a view."""
    df = models.fear_greed_clean(read_table(spark, root, "fear_greed"))
    df.createOrReplaceTempView("fear_greed_clean")
    return spark.table("fear_greed_clean")


def build_daily_fact(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The daily fact, rebuilt in full and published."""
    return publish(read_daily_fact(spark, root, location), spark, "daily_fact", location)


def build_intraday_fact(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The intraday fact, rebuilt in full and published."""
    return publish(read_intraday_fact(spark, root, location), spark, "intraday_fact", location)


def build_forecast_validation(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF,
                              location: str | None = None) -> DataFrame:
    """The rolling forecast scored against each date's last snapshot.

    Both facts are rebuilt and published first; the forecast reads them from
    there and is published in date order.
    """
    forecast = fc.forecast_validation(build_daily_fact(spark, root, location),
                                      build_intraday_fact(spark, root, location), as_of)
    return publish(forecast, spark, "forecast_validation", location, sort_by=["prediction_date", "symbol"])


def trailing_mean_return(spark: SparkSession, root: str, lookback: int = fc.LOOKBACK) -> DataFrame:
    """Record numbers and the trailing mean return of each eligible day."""
    eligible = fc.eligible_days(read_daily_fact(spark, root))
    name = f"trailing_mean_return_{lookback}"
    return fc.with_trailing_mean(eligible, lookback, name=name).select(
        "symbol", "trade_date", "record_number", "day_return_pct", name)


def latest_snapshot_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The last snapshot of each symbol and day, with the day's snapshot count."""
    return fc.latest_snapshot_per_day(read_intraday_fact(spark, root))


def forecast_all_horizons(spark: SparkSession, root: str) -> DataFrame:
    """Every base's 1-5 day forecasts before one is kept per date."""
    return fc.forecast_all_horizons(read_daily_fact(spark, root))


def market_kpis(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF) -> DataFrame:
    """One headline row per symbol for the dashboard."""
    fact = models.daily_fact_by_key(read_daily_fact(spark, root))
    return reports.market_kpis(fact, read_forecast(spark, root, as_of))


def trailing_window_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's last 7, 30 and 90 days compared."""
    return reports.trailing_window_summary(models.daily_fact_by_key(read_daily_fact(spark, root)))


def price_vs_forecast(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF) -> DataFrame:
    """Actual against predicted close per symbol and date."""
    return reports.price_vs_forecast(read_forecast(spark, root, as_of))


def recent_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's closes over its last 30 calendar days."""
    return reports.recent_price_trend(read_table(spark, root, "daily_prices"))


def forecast_error_over_time(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF) -> DataFrame:
    """Validated forecast errors beside that day's volatility."""
    return reports.forecast_error_over_time(read_forecast(spark, root, as_of))


def sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment score and label per day."""
    return reports.sentiment_trend(models.fear_greed_clean(read_table(spark, root, "fear_greed")))


def sentiment_vs_returns(spark: SparkSession, root: str) -> DataFrame:
    """Spread of returns and range under each sentiment label, per symbol."""
    return reports.sentiment_vs_returns(read_daily_fact(spark, root))


def returns_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily return and day count under each label, per symbol."""
    return reports.returns_by_sentiment(read_daily_fact(spark, root))


def forecast_error_by_pressure(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF) -> DataFrame:
    """Forecast accuracy grouped by the actual snapshot's buy pressure."""
    return reports.forecast_error_by_pressure(read_forecast(spark, root, as_of))


def forecast_direction_confusion(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF) -> DataFrame:
    """Predicted against actual direction counts over validated forecasts."""
    return reports.forecast_direction_confusion(read_forecast(spark, root, as_of))


def forecast_accuracy_by_sentiment(spark: SparkSession, root: str,
                                   as_of=NIGHTLY_AS_OF) -> DataFrame:
    """Forecast accuracy grouped by the base day's sentiment label."""
    return reports.forecast_accuracy_by_sentiment(read_forecast(spark, root, as_of))

"""The analytics models: cleaning views, the daily fact and the intraday fact.

These are narrow (row-wise) transformations plus one join; the only exchange
is the daily fact's join to the market-wide sentiment series, which the
planner broadcasts while that series is under the broadcast size limit (it
has one row per calendar day, whatever the number of symbols) and turns into a
sort-merge join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import buy_pressure, direction, epoch_floor, rnd, safe_div
from tickloom.operators.dedupe import greatest_per_key

DAILY_KEY = ["symbol", "trade_date"]
# Order that picks one daily fact row when a (symbol, trade_date) repeats.
DAILY_FACT_ORDER = ["record_updated_at", "daily_fetched_at", "close_price_usd",
                    "sentiment_fetched_at", "fear_greed_value"]
INTRADAY_KEY = ["symbol", "fetched_at"]
INTRADAY_FACT_ORDER = ["record_updated_at", "inserted_at", "close"]


def daily_clean(daily_prices: DataFrame, carry=()) -> DataFrame:
    """Raw daily bars under analytics names and types; filters nothing.
    ``carry`` names extra columns passed through unchanged."""
    return daily_prices.select(
        *carry, "symbol", "trade_date",
        F.col("open").cast("double").alias("open_price_usd"),
        F.col("high").cast("double").alias("high_price_usd"),
        F.col("low").cast("double").alias("low_price_usd"),
        F.col("close").cast("double").alias("close_price_usd"),
        F.col("volume").cast("bigint").alias("volume"),
        F.col("fetched_at").alias("source_fetched_at"),
        F.col("inserted_at").alias("loaded_at"))


def fear_greed_clean(fear_greed: DataFrame) -> DataFrame:
    """Raw sentiment under analytics names; labels are kept exactly as stored."""
    return fear_greed.select(
        F.col("sentiment_date").alias("trade_date"),
        F.col("fng_value").cast("int").alias("fear_greed_value"),
        F.col("fng_label").alias("fear_greed_label"),
        F.col("fetched_at").alias("source_fetched_at"),
        F.col("inserted_at").alias("loaded_at"))


def daily_metrics(open_, high, low, close) -> dict:
    """Change, open-to-close return and high/low range (unrounded fractions)."""
    return {
        "day_price_change_usd": close - open_,
        "day_return_pct": safe_div(close - open_, open_),
        "intraday_range_pct": safe_div(high - low, low),
    }


def daily_fact(daily_clean_df: DataFrame, sentiment_clean_df: DataFrame, carry=(),
               sentiment_filter=None) -> DataFrame:
    """Each daily bar with that day's sentiment, returns, range and last-update time.

    A left join: every bar stays; a repeated sentiment date yields one row per
    sentiment row.  ``record_updated_at`` is the later of the two load times
    with a missing one read as 1900-01-01, so it is never NULL.  ``carry``
    passes extra daily columns through; ``sentiment_filter`` (over the aliases
    ``d`` and ``s``) narrows which sentiment rows a bar may meet.
    """
    d = daily_clean_df.alias("d")
    s = sentiment_clean_df.alias("s")
    cond = F.col("d.trade_date") == F.col("s.trade_date")
    if sentiment_filter is not None:
        cond = cond & sentiment_filter
    joined = d.join(s, cond, "left")
    m = daily_metrics(F.col("d.open_price_usd"), F.col("d.high_price_usd"),
                      F.col("d.low_price_usd"), F.col("d.close_price_usd"))
    floor = epoch_floor()
    return joined.select(
        *[F.col(f"d.{c}").alias(c) for c in carry],
        F.col("d.symbol").alias("symbol"),
        F.col("d.trade_date").alias("trade_date"),
        "d.open_price_usd", "d.high_price_usd", "d.low_price_usd", "d.close_price_usd",
        "d.volume",
        F.col("s.fear_greed_value").alias("fear_greed_value"),
        F.col("s.fear_greed_label").alias("fear_greed_label"),
        m["day_price_change_usd"].alias("day_price_change_usd"),
        m["day_return_pct"].alias("day_return_pct"),
        m["intraday_range_pct"].alias("intraday_range_pct"),
        F.col("d.source_fetched_at").alias("daily_fetched_at"),
        F.col("s.source_fetched_at").alias("sentiment_fetched_at"),
        F.col("d.loaded_at").alias("daily_loaded_at"),
        F.col("s.loaded_at").alias("sentiment_loaded_at"),
        F.greatest(F.coalesce(F.col("d.loaded_at"), floor),
                   F.coalesce(F.col("s.loaded_at"), floor)).alias("record_updated_at"))


def daily_fact_by_key(fact: DataFrame) -> DataFrame:
    """The daily fact with one row per (symbol, trade_date): the latest-updated."""
    return greatest_per_key(fact, DAILY_KEY, DAILY_FACT_ORDER)


def intraday_metrics() -> dict:
    """Spread, return, volatility, trade size, direction and pressure of a snapshot."""
    o, h, low, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    return {
        "price_spread_usd": h - low,
        "snapshot_return_pct": rnd(safe_div(c - o, o) * 100, 4),
        "volatility_pct": rnd(safe_div(h - low, o) * 100, 4),
        "avg_trade_size_quote": rnd(safe_div(F.col("volume_quote"),
                                             F.col("trades").cast("double")), 2),
        "snapshot_direction": direction(c, o),
        "buy_pressure_level": buy_pressure(F.col("taker_buy_ratio")),
    }


SNAPSHOT_COLUMNS = ["symbol", "fetched_at", "snapshot_date", "snapshot_hour", "open", "high",
                    "low", "close", "volume_base", "volume_quote", "trades", "taker_buy_volume",
                    "taker_buy_quote", "taker_buy_ratio", "market_cap_usd"]


def intraday_fact(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with spread, return, volatility, trade size, direction and
    buy-pressure level.  Row-wise only: no shuffle."""
    m = intraday_metrics()
    return (snapshots.filter(F.col("fetched_at").isNotNull())
            .select(*SNAPSHOT_COLUMNS,
                    *[expr.alias(name) for name, expr in m.items()],
                    "inserted_at",
                    F.coalesce("inserted_at", "fetched_at").alias("record_updated_at")))


def intraday_fact_by_key(fact: DataFrame) -> DataFrame:
    """One intraday row per (symbol, fetched_at)."""
    return greatest_per_key(fact, INTRADAY_KEY, INTRADAY_FACT_ORDER)

"""Views of the whole market and of how its data sources fit together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import direction, rnd, safe_div
from tickloom.operators.dedupe import greatest_per_key
from tickloom.plans import forecast as fc
from tickloom.plans import trades
from tickloom.plans.models import daily_metrics
from tickloom.sources.tables import publish, read_table

INDEX_START = 100.0
LAGS = 7
#: Size of a quantile sketch: its ranks are off by less than 0.5 % of the returns behind it.
SKETCH_SIZE = 1000
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
RECENT_DAYS = [7, 30, 90]


def priced(*names: str) -> Column:
    """Whether all of these columns hold a price: above 0, not NULL or NaN."""
    found = F.lit(True)
    for name in names:
        found = found & (F.col(name) > 0) & ~F.isnan(name)
    return found


def priced_bars(daily_prices: DataFrame) -> DataFrame:
    """Daily bars with an open and a close; of a repeated (symbol, trade_date) the latest fetched."""
    bars = daily_prices.filter(priced("open", "close")).select("symbol", "trade_date", "fetched_at", "close", "open")
    return greatest_per_key(bars, ["symbol", "trade_date"], ["fetched_at", "close", "open"])


# ------------------------------------------------------------- market index

def market_index(daily_prices: DataFrame) -> DataFrame:
    """``trade_date, close_price_usd, day_return_pct`` of an index over all symbols.

    A market day's return is the mean over its symbols, and the index grows by it
    from 100.  The window runs over one row per market day, whatever the number
    of symbols.
    """
    returns = (priced_bars(daily_prices).groupBy("trade_date")
               .agg(F.avg((F.col("close") - F.col("open")) / F.col("open")).alias("day_return_pct")))
    level = F.product(1 + F.col("day_return_pct")).over(Window.orderBy("trade_date"))
    return returns.select("trade_date", (INDEX_START * level).alias("close_price_usd"), "day_return_pct")


def market_index_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The market index, forecast and scored as one series against its own later levels."""
    index = market_index(read_table(spark, root, "daily_prices"))
    kept = fc.kept_horizons(fc.forecast_bases(index, keys=[]))
    actual = index.select(F.col("trade_date").alias("prediction_date"), F.col("close_price_usd").alias("actual_level"))
    predicted, base, level = F.col("predicted_close"), F.col("close_price_usd"), F.col("actual_level")
    has_actual = level.isNotNull()
    actual_direction, predicted_direction = direction(level, base), direction(F.col("m"), F.lit(0.0))
    return kept.join(actual, "prediction_date", "left").select(
        "prediction_date", F.col("day_ahead").cast("int"), F.col("trade_date").alias("base_date"),
        base.alias("base_level"), predicted.alias("predicted_level"), "actual_level",
        rnd(safe_div(level - predicted, predicted) * 100, 4).alias("error_pct"),
        predicted_direction.alias("predicted_direction"),
        F.when(has_actual, actual_direction).alias("actual_direction"),
        F.when(has_actual, predicted_direction == actual_direction).alias("direction_match"))


# ------------------------------------------------- what happened between polls

def windows_between(snapshots: DataFrame) -> DataFrame:
    """What each snapshot adds to the one before it on the same day, as snapshots count from midnight."""
    figures = {"trades": None, "volume_base": 6, "volume_quote": 2, "taker_buy_volume": 6}
    order = ["snapshot_date", *figures, "close", "open"]
    rows = greatest_per_key(snapshots.select("symbol", "fetched_at", *order), ["symbol", "fetched_at"], order)
    day = Window.partitionBy("symbol", "snapshot_date").orderBy("fetched_at")
    before = F.lag("fetched_at").over(day)

    def added(name: str, places: int | None) -> Column:
        gain = F.when(before.isNull(), F.col(name)).otherwise(F.col(name) - F.lag(name).over(day))
        return (gain if places is None else rnd(gain, places)).alias(name)

    start = F.when(before.isNull(), F.col("open")).otherwise(F.lag("close").over(day))
    windows = rows.select(
        "symbol", "snapshot_date", F.coalesce(before, F.col("snapshot_date").cast("timestamp_ntz")).alias("window_start"),
        F.col("fetched_at").alias("window_end"), *(added(*figure) for figure in figures.items()),
        rnd(safe_div(F.col("close") - start, start) * 100, 4).alias("return_pct"))
    ratio = safe_div("taker_buy_volume", "volume_base")
    return windows.select(*windows.columns[:-1], F.when((F.col("volume_base") > 0) & ratio.between(0, 1), rnd(ratio, 6))
                          .alias("taker_buy_ratio"), "return_pct")


def snapshot_windows(spark: SparkSession, root: str) -> DataFrame:
    """Trades, volumes, taker-buy share and return between one poll and the next."""
    return windows_between(read_table(spark, root, "market_snapshots"))


# ------------------------------------------------------------ price of record

PRICE_SOURCES = ["daily", "snapshot", "trade"]


def settled_prices(daily_prices: DataFrame, snapshots: DataFrame, trade_feed: DataFrame) -> DataFrame:
    """One close per symbol and day that any source covers, from the first source that has one.

    The sources are stacked and grouped once instead of joined one by one, so a
    day needs no partner and each symbol is shuffled once.
    """
    def latest(rows: DataFrame, day: str, source: str) -> DataFrame:
        found = rows.filter(priced("close") & F.col(day).isNotNull()).groupBy("symbol", F.col(day).alias("trade_date"))
        return found.agg(F.max(F.struct("fetched_at", "close")).getField("close").alias("close")).withColumn(
            "source", F.lit(source))

    bars = trades.daily_bars(trade_feed).select("symbol", "trade_date", "close", F.lit("trade").alias("source"))
    stacked = (latest(daily_prices, "trade_date", "daily").unionByName(latest(snapshots, "snapshot_date", "snapshot"))
               .unionByName(bars.filter(priced("close"))))
    closes = stacked.groupBy("symbol", "trade_date").agg(*(
        F.max(F.when(F.col("source") == source, F.col("close"))).alias(f"{source}_close") for source in PRICE_SOURCES))
    columns = [f"{source}_close" for source in PRICE_SOURCES]
    known = F.array_compact(F.array(*columns))
    return closes.select(
        "symbol", "trade_date", F.coalesce(*columns).alias("close"),
        F.when(F.col("daily_close").isNotNull(), "daily").when(F.col("snapshot_close").isNotNull(), "snapshot")
        .otherwise("trades").alias("price_source"),
        F.size(known).alias("n_sources"), *columns,
        ((F.array_max(known) - F.array_min(known)) / F.coalesce(*columns) * 100).alias("spread_pct"))


def price_of_record(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Settle one closing price per symbol and day from daily bars, snapshots and trades, and publish it."""
    prices = settled_prices(*(read_table(spark, root, name) for name in ("daily_prices", "market_snapshots", "trades")))
    return publish(prices, spark, "price_of_record", location)


# -------------------------------------------------- sentiment against the market

def lead_lag(daily_prices: DataFrame, fear_greed: DataFrame, lags: int = LAGS) -> DataFrame:
    """Correlation of each symbol's return and range with the score of 0 to ``lags`` days before."""
    scores = fear_greed.filter(F.col("fng_value").between(0, 100)).groupBy("sentiment_date").agg(
        F.max(F.struct("fetched_at", "fng_value")).getField("fng_value").cast("double").alias("score"))
    shifted = scores.withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(lags)))).select(
        F.date_add("sentiment_date", F.col("lag_days")).alias("trade_date"), "lag_days", "score")
    prices = ["close", "open", "high", "low"]
    bars = greatest_per_key(daily_prices.filter(priced(*prices)).select("symbol", "trade_date", "fetched_at", *prices),
                            ["symbol", "trade_date"], ["fetched_at", *prices])
    metrics = daily_metrics(*(F.col(name) for name in ("open", "high", "low", "close")))
    pairs = bars.select("symbol", "trade_date", metrics["day_return_pct"].alias("return"),
                        metrics["intraday_range_pct"].alias("range")).join(shifted, "trade_date")

    def correlation(name: str) -> Column:
        # Decided on the values themselves: rounding can leave a constant side a tiny variance.
        varies = (F.min(name) != F.max(name)) & (F.min("score") != F.max("score"))
        spread = F.stddev_pop("score") * F.stddev_pop(name)
        return F.when(varies, safe_div(F.covar_pop("score", name), spread)).alias(f"{name}_corr")

    found = pairs.groupBy("symbol", "lag_days").agg(F.count("*").alias("n_days"), *map(correlation, ("return", "range")))
    every = daily_prices.select("symbol").distinct().withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(lags))))
    return every.join(found, ["symbol", "lag_days"], "left").select(
        "symbol", "lag_days", F.coalesce("n_days", F.lit(0)).alias("n_days"), "return_corr", "range_corr")


def sentiment_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Whether sentiment goes before returns or only before wider price ranges."""
    return lead_lag(read_table(spark, root, "daily_prices"), read_table(spark, root, "fear_greed"))


# ------------------------------------------------- return spread of any period

def daily_return_sketches(daily_prices: DataFrame, fear_greed: DataFrame) -> DataFrame:
    """``trade_date, fear_greed_label, n_returns, sketch``: one mergeable summary per day and label."""
    order = ["fetched_at", "fng_value", "fng_label"]
    labels = fear_greed.groupBy(F.col("sentiment_date").alias("trade_date")).agg(
        F.max(F.struct(*order)).getField("fng_label").alias("fear_greed_label"))
    bars = priced_bars(daily_prices).select("trade_date", ((F.col("close") - F.col("open")) / F.col("open")).alias("return"))
    return bars.join(labels, "trade_date", "left").groupBy("trade_date", "fear_greed_label").agg(
        F.count("*").alias("n_returns"), F.kll_sketch_agg_double("return", F.lit(SKETCH_SIZE)).alias("sketch"))


def spread_between(sketches: DataFrame, periods: list[tuple[str, dt.date, dt.date]]) -> DataFrame:
    """Quantiles of the returns under each label in each (name, first day, last day), from daily summaries alone."""
    every = F.array(*(F.struct(F.lit(name).alias("range_name"), F.lit(first).alias("range_start"),
                               F.lit(last).alias("range_end")) for name, first, last in periods))
    covering = F.filter(every, lambda period: F.col("trade_date").between(period["range_start"], period["range_end"]))
    keys = ["range_name", "range_start", "range_end", "fear_greed_label"]
    merged = sketches.select("*", F.inline(covering)).groupBy(*keys).agg(
        F.sum("n_returns").alias("n_returns"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select(*keys, "n_returns", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()))


def recent_and_monthly(first: dt.date, last: dt.date) -> list[tuple[str, dt.date, dt.date]]:
    """The last 7, 30 and 90 days up to ``last``, and each calendar month since ``first``."""
    periods = [(f"last_{days}_days", last - dt.timedelta(days - 1), last) for days in RECENT_DAYS]
    month = first.replace(day=1)
    while month <= last:
        following = (month + dt.timedelta(32)).replace(day=1)
        periods.append((f"{month:%Y-%m}", month, following - dt.timedelta(1)))
        month = following
    return periods


def return_spread_by_range(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store a summary of each day's returns, and read the spread of recent periods and months from them."""
    sketches = publish(daily_return_sketches(read_table(spark, root, "daily_prices"), read_table(spark, root, "fear_greed")),
                       spark, "daily_return_sketches", location)
    first, last = sketches.agg(F.min("trade_date"), F.max("trade_date")).first()
    # Without bars there is no newest day; any period then has no rows.
    return spread_between(sketches, recent_and_monthly(first or dt.date(1970, 1, 1), last or dt.date(1970, 1, 1)))

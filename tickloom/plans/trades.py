"""Bars, day-to-date candles and lateness figures from the raw trade feed.

The feed is at-least-once: a re-delivered trade is an exact copy with the same
``trade_id``.  Deduplication is a hash aggregation over the row itself
(uniform, whatever the symbol mix), so a hot symbol never lands in one task;
the per-(symbol, day) aggregation that follows is partial on the map side, so
the second shuffle only carries one pre-aggregated row per (task, symbol,
day).  Open and close pick the price of the first and last trade through one
numeric ordering key, so every aggregation buffer is fixed-width and all of
it runs as hash aggregation, with no sort of the trade table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import rnd, safe_div, utc_instant
from tickloom.sources.tables import read_table

# Snapshot hours of the 4-hourly day-to-date candles.
SNAPSHOT_HOURS = [4, 8, 12, 16, 20]
LATE_AFTER_SECONDS = 300


TRADE_COLUMNS = ["trade_id", "symbol", "ts", "price", "qty", "taker_buy"]


def clean_trades(trades: DataFrame) -> DataFrame:
    """One row per trade_id (copies are identical rows), NaN prices left out."""
    return trades.select(*TRADE_COLUMNS).distinct().filter(~F.isnan("price"))


def trade_order_key() -> Column:
    """(ts, trade_id) as one decimal: trade-time microseconds, then the id."""
    micros = F.unix_micros(utc_instant("ts")).cast("decimal(38,0)")
    shift = F.lit(str(10 ** 19)).cast("decimal(38,0)")
    return micros * shift + F.col("trade_id").cast("decimal(38,0)")


def bar_aggregates(prefix_taker: str = "taker_buy_base") -> list[Column]:
    """OHLCV, trade count and taker-buy totals of a group of trades."""
    taker = F.coalesce(F.col("taker_buy"), F.lit(False))
    notional = F.col("price") * F.col("qty")
    return [
        F.min_by("price", trade_order_key()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", trade_order_key()).alias("close"),
        F.sum("qty").alias("volume_base"),
        F.sum(notional).alias("volume_quote"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(F.when(taker, F.col("qty")).otherwise(0.0)).alias(prefix_taker),
        F.sum(F.when(taker, notional).otherwise(0.0)).alias("taker_buy_quote"),
    ]


def taker_ratio(taker: str, volume: str) -> Column:
    """Taker-buy share of base volume to 6 places; NULL without volume."""
    return F.when(F.col(volume) > 0, rnd(safe_div(F.col(taker), F.col(volume)), 6))


def daily_bars(trades: DataFrame) -> DataFrame:
    """One OHLCV bar per (symbol, UTC day of ts) with taker-buy totals."""
    bars = (clean_trades(trades).withColumn("trade_date", F.to_date("ts"))
            .groupBy("symbol", "trade_date").agg(*bar_aggregates()))
    return bars.select("symbol", "trade_date", "open", "high", "low", "close", "volume_base",
                       "volume_quote", "trade_count", "taker_buy_base",
                       taker_ratio("taker_buy_base", "volume_base").alias("taker_buy_ratio"))


def day_to_date_candles(trades: DataFrame, hours=SNAPSHOT_HOURS) -> DataFrame:
    """Candles from UTC midnight up to each snapshot hour, as the 4-hourly
    snapshot feed reports them.

    Trades are first aggregated per (symbol, day, slot between snapshot hours);
    each slot aggregate is then fanned out to the snapshot hours it precedes
    (at most ``len(hours)`` copies of a pre-aggregated row) and combined.
    """
    hours = sorted(hours)
    hour = F.hour("ts")
    # Slot index: the first snapshot hour strictly after the trade's hour.
    slot = None
    for i, h in enumerate(hours):
        slot = F.when(hour < h, i) if slot is None else slot.when(hour < h, i)
    slot = slot.otherwise(len(hours))
    taker = F.coalesce(F.col("taker_buy"), F.lit(False))
    notional = F.col("price") * F.col("qty")
    per_slot = (clean_trades(trades)
                .withColumn("snapshot_date", F.to_date("ts"))
                .withColumn("slot", slot)
                .withColumn("_key", trade_order_key())
                .filter(F.col("slot") < len(hours))
                .groupBy("symbol", "snapshot_date", "slot")
                .agg(F.min_by("price", "_key").alias("first_price"),
                     F.min("_key").alias("first_key"),
                     F.max_by("price", "_key").alias("last_price"),
                     F.max("_key").alias("last_key"),
                     F.max("price").alias("high"), F.min("price").alias("low"),
                     F.sum("qty").alias("volume_base"), F.sum(notional).alias("volume_quote"),
                     F.count(F.lit(1)).alias("trades"),
                     F.sum(F.when(taker, F.col("qty")).otherwise(0.0)).alias("taker_buy_volume"),
                     F.sum(F.when(taker, notional).otherwise(0.0)).alias("taker_buy_quote")))
    hours_arr = F.array(*[F.lit(h) for h in hours])
    fanned = per_slot.withColumn(
        "snapshot_hour", F.explode(F.slice(hours_arr, F.col("slot") + 1, len(hours))))
    candles = (fanned.groupBy("symbol", "snapshot_date", "snapshot_hour")
               .agg(F.min_by("first_price", "first_key").alias("open"),
                    F.max("high").alias("high"), F.min("low").alias("low"),
                    F.max_by("last_price", "last_key").alias("close"),
                    F.sum("volume_base").alias("volume_base"),
                    F.sum("volume_quote").alias("volume_quote"),
                    F.sum("trades").alias("trades"),
                    F.sum("taker_buy_volume").alias("taker_buy_volume"),
                    F.sum("taker_buy_quote").alias("taker_buy_quote")))
    fetched = F.to_timestamp_ntz(F.col("snapshot_date").cast("timestamp_ntz")) \
        + F.make_dt_interval(F.lit(0), F.col("snapshot_hour"))
    return candles.select(
        "symbol", "snapshot_date", F.col("snapshot_hour").cast("int"),
        fetched.alias("fetched_at"), "open", "high", "low", "close", "volume_base",
        "volume_quote", F.col("trades").cast("bigint"), "taker_buy_volume", "taker_buy_quote",
        taker_ratio("taker_buy_volume", "volume_base").alias("taker_buy_ratio"))


def late_trades(trades: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per (symbol, UTC day of ts): distinct trades, how many arrived late and
    how late, and how many re-deliveries came in."""
    # Copies are identical rows, so grouping by the columns used keeps one
    # row per trade and counts its deliveries (a hash aggregation).
    per_id = (trades.groupBy("trade_id", "symbol", "ts", "received_at")
              .agg(F.count(F.lit(1)).alias("copies")))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    return (per_id.withColumn("trade_date", F.to_date("ts"))
            .groupBy("symbol", "trade_date")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.count_if(delay_us > late_after_seconds * 1_000_000).alias("n_late"),
                 F.max(F.timestamp_diff("SECOND", F.col("ts"), F.col("received_at")))
                  .alias("max_delay_seconds"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("n_redelivered")))


def notional_quantiles(trades: DataFrame, quantiles=(0.5, 0.9, 0.99),
                       accuracy: int = 20000) -> DataFrame:
    """Per symbol: trade count, total notional and approximate notional
    quantiles (a mergeable sketch, partially aggregated per task)."""
    t = clean_trades(trades).withColumn("notional", F.col("price") * F.col("qty"))
    agg = (t.groupBy("symbol")
           .agg(F.count(F.lit(1)).alias("n_trades"), F.sum("notional").alias("total_notional"),
                F.percentile_approx("notional", list(quantiles), accuracy).alias("_q")))
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return agg.select("symbol", "n_trades", "total_notional",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def trade_daily_bars(spark, root: str) -> DataFrame:
    """Daily OHLCV bars per symbol from the raw trade feed."""
    return daily_bars(read_table(spark, root, "trades"))


def trade_day_to_date_snapshots(spark, root: str) -> DataFrame:
    """4-hourly day-to-date candles per symbol from the raw trade feed."""
    return day_to_date_candles(read_table(spark, root, "trades"))


def late_trade_report(spark, root: str) -> DataFrame:
    """Per symbol and day, late and re-delivered trade counts."""
    return late_trades(read_table(spark, root, "trades"))


def trade_size_quantiles(spark, root: str) -> DataFrame:
    """Per symbol, trade count, total notional and notional quantiles."""
    return notional_quantiles(read_table(spark, root, "trades"))

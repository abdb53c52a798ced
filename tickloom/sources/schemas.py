"""Declared schemas of the raw and landed tables (no inference on read)."""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRADES = _struct(
    ("trade_id", T.LongType()), ("symbol", T.StringType()), ("ts", TS),
    ("price", T.DoubleType()), ("qty", T.DoubleType()),
    ("taker_buy", T.BooleanType()), ("received_at", TS))

BAR_DOWNLOADS = _struct(
    ("download_id", T.LongType()), ("symbol", T.StringType()), ("bar_date", T.StringType()),
    ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("close", T.DoubleType()), ("volume", T.DoubleType()), ("fetched_at", TS))

KLINE_POLLS = _struct(
    ("poll_id", T.LongType()), ("symbol", T.StringType()), ("fetched_at", TS),
    ("kline_json", T.StringType()), ("market_cap_json", T.StringType()), ("landed_at", TS))

FNG_RESPONSES = _struct(
    ("request_id", T.LongType()), ("target_date", T.DateType()), ("fetched_at", TS),
    ("payload", T.StringType()))

DAILY_PRICES = _struct(
    ("symbol", T.StringType()), ("trade_date", T.DateType()),
    ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("close", T.DoubleType()), ("volume", T.LongType()),
    ("fetched_at", TS), ("inserted_at", TS))

FEAR_GREED = _struct(
    ("sentiment_date", T.DateType()), ("fng_value", T.IntegerType()),
    ("fng_label", T.StringType()), ("fetched_at", TS), ("inserted_at", TS))

MARKET_SNAPSHOTS = _struct(
    ("symbol", T.StringType()), ("fetched_at", TS), ("snapshot_date", T.DateType()),
    ("snapshot_hour", T.IntegerType()),
    ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("close", T.DoubleType()), ("volume_base", T.DoubleType()), ("volume_quote", T.DoubleType()),
    ("trades", T.LongType()), ("taker_buy_volume", T.DoubleType()),
    ("taker_buy_quote", T.DoubleType()), ("taker_buy_ratio", T.DoubleType()),
    ("market_cap_usd", T.LongType()), ("inserted_at", TS))

DAILY_FACT_COLUMNS = [
    ("symbol", T.StringType()), ("trade_date", T.DateType()),
    ("open_price_usd", T.DoubleType()), ("high_price_usd", T.DoubleType()),
    ("low_price_usd", T.DoubleType()), ("close_price_usd", T.DoubleType()),
    ("volume", T.LongType()), ("fear_greed_value", T.IntegerType()),
    ("fear_greed_label", T.StringType()), ("day_price_change_usd", T.DoubleType()),
    ("day_return_pct", T.DoubleType()), ("intraday_range_pct", T.DoubleType()),
    ("daily_fetched_at", TS), ("sentiment_fetched_at", TS),
    ("daily_loaded_at", TS), ("sentiment_loaded_at", TS), ("record_updated_at", TS)]

VERSION_COLUMNS = [("scd_id", T.StringType()), ("scd_updated_at", TS),
                   ("valid_from", TS), ("valid_to", TS)]

DAILY_HISTORY = _struct(*DAILY_FACT_COLUMNS, *VERSION_COLUMNS)

SCHEMAS = {
    "trades": TRADES,
    "bar_downloads": BAR_DOWNLOADS,
    "kline_polls": KLINE_POLLS,
    "fng_responses": FNG_RESPONSES,
    "daily_prices": DAILY_PRICES,
    "fear_greed": FEAR_GREED,
    "market_snapshots": MARKET_SNAPSHOTS,
    "daily_history": DAILY_HISTORY,
}

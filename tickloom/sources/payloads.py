"""Decoding landed provider payloads into typed rows.

Each decoder returns the input with a ``reason`` column (NULL when the record
is loadable) plus the decoded columns, so the caller can split loadable rows
from the quarantine with one filter and no second pass.  Everything is JSON
parsing with ``from_json`` and higher-order array functions, evaluated on the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import nan_to_null, rnd

KLINE_SCHEMA = "array<array<string>>"
MARKET_CAP_SCHEMA = "struct<market_caps: array<array<string>>>"
SENTIMENT_SCHEMA = ("struct<data: array<struct<value: string, value_classification: string, "
                    "timestamp: string>>>")
KLINE_FIELDS = 11
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def epoch_seconds_to_date(text: Column) -> Column:
    """UTC calendar date of an epoch-seconds value given as text."""
    secs = text.try_cast("bigint")
    return F.date_from_unix_date(F.floor(secs / 86400).try_cast("int"))


# ---------------------------------------------------------------- daily bars

def decode_bar_downloads(downloads: DataFrame) -> DataFrame:
    """Normalize provider daily bars: the bar's UTC day from the first ten
    characters of ``bar_date``, prices rounded to 2 places, volume truncated to
    a whole number.  ``reason`` is bad_date or missing_value for rows that
    cannot be loaded."""
    day_text = F.substring("bar_date", 1, 10)
    day = F.when(day_text.rlike(ISO_DATE), F.try_to_date(day_text, "yyyy-MM-dd"))
    values = ["open", "high", "low", "close", "volume"]
    missing = F.lit(False)
    for c in values:
        missing = missing | F.col(c).isNull() | F.isnan(c)
    reason = _first_failure([(day.isNull(), "bad_date"), (missing, "missing_value")])
    return downloads.select(
        "*", reason.alias("reason"), day.alias("trade_date"),
        *[rnd(nan_to_null(c), 2).alias(f"n_{c}") for c in ["open", "high", "low", "close"]],
        nan_to_null("volume").try_cast("bigint").alias("n_volume"))


# ------------------------------------------------------------------ klines

def decode_polls(polls: DataFrame) -> DataFrame:
    """Decode one exchange kline (the first of the response) and the last
    market-cap pair of each poll.  ``reason`` names the first failed check:
    kline_null, kline_invalid, kline_empty, cap_null, cap_invalid, cap_empty."""
    klines = F.from_json("kline_json", KLINE_SCHEMA)
    caps = F.from_json("market_cap_json", MARKET_CAP_SCHEMA).getField("market_caps")
    first = F.get(F.col("_klines"), 0)
    kline_ok_shape = F.col("_klines").isNotNull() & (
        (F.size("_klines") == 0) | (F.coalesce(F.size(first), F.lit(-1)) >= KLINE_FIELDS))
    reason = _first_failure([
        (F.col("kline_json").isNull(), "kline_null"),
        (~kline_ok_shape, "kline_invalid"),
        (F.size("_klines") == 0, "kline_empty"),
        (F.col("market_cap_json").isNull(), "cap_null"),
        (F.col("_caps").isNull(), "cap_invalid"),
        (F.size("_caps") == 0, "cap_empty"),
    ])

    def k(i: int) -> Column:
        return F.get(first, i).try_cast("double")

    volume = k(5)
    taker = k(9)
    last_cap = F.get(F.get(F.col("_caps"), F.size("_caps") - 1), 1).try_cast("double")
    fetched = F.col("fetched_at")
    whole_second = F.make_timestamp_ntz(
        F.year(fetched), F.month(fetched), F.dayofmonth(fetched), F.hour(fetched),
        F.minute(fetched), F.second(fetched))
    parsed = polls.withColumn("_klines", klines).withColumn("_caps", caps)
    return parsed.select(
        *polls.columns, reason.alias("reason"),
        whole_second.alias("snapshot_fetched_at"),
        rnd(k(1), 2).alias("open"), rnd(k(2), 2).alias("high"),
        rnd(k(3), 2).alias("low"), rnd(k(4), 2).alias("close"),
        rnd(volume, 6).alias("volume_base"), rnd(k(7), 2).alias("volume_quote"),
        F.get(first, 8).try_cast("double").try_cast("bigint").alias("trades"),
        rnd(taker, 6).alias("taker_buy_volume"), rnd(k(10), 2).alias("taker_buy_quote"),
        F.when(volume > 0, rnd(taker / volume, 6)).alias("taker_buy_ratio"),
        last_cap.try_cast("bigint").alias("market_cap_usd"))


SNAPSHOT_ROW = ["poll_id", "symbol", "fetched_at", "snapshot_date", "snapshot_hour", "open",
                "high", "low", "close", "volume_base", "volume_quote", "trades",
                "taker_buy_volume", "taker_buy_quote", "taker_buy_ratio", "market_cap_usd",
                "inserted_at"]


def snapshot_rows(decoded: DataFrame, inserted_at: Column) -> DataFrame:
    """Loadable decoded polls as rows of the raw snapshot table."""
    ok = decoded.filter(F.col("reason").isNull())
    return ok.select(
        "poll_id", "symbol", F.col("snapshot_fetched_at").alias("fetched_at"),
        F.to_date("snapshot_fetched_at").alias("snapshot_date"),
        F.hour("snapshot_fetched_at").alias("snapshot_hour"),
        "open", "high", "low", "close", "volume_base", "volume_quote", "trades",
        "taker_buy_volume", "taker_buy_quote", "taker_buy_ratio", "market_cap_usd",
        inserted_at.alias("inserted_at"))


# --------------------------------------------------------------- sentiment

def decode_sentiment(responses: DataFrame) -> DataFrame:
    """Pick the reading for each response's target day: the first item dated
    that day, else the first (newest) item, still stored under the target.
    ``reason`` is payload_null, payload_invalid or data_empty."""
    data = F.from_json("payload", SENTIMENT_SCHEMA).getField("data")
    target = F.col("target_date")
    same_day = F.filter("_data", lambda it: epoch_seconds_to_date(it["timestamp"]) == target)
    chosen = F.coalesce(F.get(same_day, 0), F.get(F.col("_data"), 0))
    reason = _first_failure([
        (F.col("payload").isNull(), "payload_null"),
        (F.col("_data").isNull(), "payload_invalid"),
        (F.size("_data") == 0, "data_empty"),
    ])
    parsed = responses.withColumn("_data", data).withColumn("_item", chosen)
    item_date = epoch_seconds_to_date(F.col("_item.timestamp"))
    return parsed.select(
        *responses.columns, reason.alias("reason"),
        F.col("_item.value").try_cast("int").alias("fng_value"),
        F.col("_item.value_classification").alias("fng_label"),
        item_date.alias("item_date"))


# ------------------------------------------------------- wide provider files

BAR_FIELDS = ["open", "high", "low", "close", "volume"]


def bars_from_wide(df: DataFrame, date_col: str, fetched_col: str, separator: str = "_",
                   fields=BAR_FIELDS) -> DataFrame:
    """Turn a provider frame with one column group per ticker (``Open_X``,
    ``High_X``, ... or ``X_Open`` after flattening a two-level header) into one
    row per (ticker, day), shaped like the landed download log.

    Column names are matched case-insensitively; the ticker is whatever the
    separator leaves beside the field name.  One ``stack`` per row: no shuffle.
    """
    by_ticker: dict[str, dict[str, str]] = {}
    for name in df.columns:
        if separator not in name:
            continue
        head, tail = name.split(separator, 1)
        if head.lower() in fields:
            by_ticker.setdefault(tail, {})[head.lower()] = name
        else:
            last_head, last_tail = name.rsplit(separator, 1)
            if last_tail.lower() in fields:
                by_ticker.setdefault(last_head, {})[last_tail.lower()] = name
    rows = []
    for ticker, cols in sorted(by_ticker.items()):
        values = [F.col(cols[f]).cast("double") if f in cols else F.lit(None).cast("double")
                  for f in fields]
        rows.append(F.struct(F.lit(ticker).alias("symbol"),
                             *[v.alias(f) for v, f in zip(values, fields)]))
    return (df.select(F.col(date_col).cast("string").alias("bar_date"),
                      F.col(fetched_col).alias("fetched_at"),
                      F.explode(F.array(*rows)).alias("_bar"))
            .select("_bar.symbol", "bar_date", *[f"_bar.{f}" for f in fields], "fetched_at"))

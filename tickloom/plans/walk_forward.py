"""Walk-forward replay of the rolling forecast, scored after the fact.

Each base day's forecast is rebuilt as it would have been published the
moment that day's bar first landed: only daily records already loaded then
count, at the values they had then (later provider corrections and late
backfills are invisible), and the sentiment is the reading loaded by then.
The published predictions are later scored against the last snapshot of
each prediction date, decoded from the landed polls.

The point-in-time part is a sweep over one symbol's download log in fetch
order (``applyInPandas`` per symbol; a group is one symbol's daily downloads,
bounded by calendar days however heavily the symbol trades).  Everything else
is joins and aggregations on Spark.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import direction, rnd, safe_div
from tickloom.plans import forecast as fc
from tickloom.plans import models
from tickloom.plans.ingest import decode_snapshots, valid_bars
from tickloom.sources.tables import read_table

PUBLISHED_SCHEMA = ("symbol string, base_date date, published_at timestamp_ntz, "
                    "base_close double, avg_return_7d double")


def _published_bases(lookback: int):
    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        """Replay one symbol's downloads in fetch order.  After applying every
        download of one fetch time, publish a base for each day whose bar
        landed for the first time, from the records loaded so far: the
        ``lookback`` latest earlier days with a usable return."""
        pdf = pdf.sort_values(["fetched_at", "download_id"], kind="mergesort")
        dates: list = []          # loaded trade dates, ascending
        current: dict = {}        # trade_date -> (close, return) of its latest download
        out = []
        for fetched_at, batch in pdf.groupby("fetched_at", sort=True):
            firsts = []
            for row in batch.itertuples(index=False):
                ret = (row.close - row.open) / row.open if row.open != 0 else np.nan
                if row.trade_date not in current:
                    firsts.append(row.trade_date)
                    bisect.insort(dates, row.trade_date)
                current[row.trade_date] = (row.close, ret)
            for day in firsts:
                close, ret = current[day]
                if np.isnan(ret):
                    continue
                returns = []
                for prev in reversed(dates[:bisect.bisect_left(dates, day)]):
                    r = current[prev][1]
                    if not np.isnan(r):
                        returns.append(r)
                        if len(returns) == lookback:
                            break
                if len(returns) == lookback:
                    out.append((batch["symbol"].iloc[0], day, fetched_at, close,
                                float(np.mean(returns))))
        return pd.DataFrame(out, columns=["symbol", "base_date", "published_at", "base_close",
                                          "avg_return_7d"])
    return sweep


def published_forecasts(downloads: DataFrame, lookback: int = fc.LOOKBACK,
                        horizon: int = fc.HORIZON) -> DataFrame:
    """Every base's 1..``horizon`` day forecasts as published at its first load."""
    bars = valid_bars(downloads).select("symbol", "trade_date", "open", "close", "fetched_at",
                                        "download_id")
    bases = bars.groupBy("symbol").applyInPandas(_published_bases(lookback), PUBLISHED_SCHEMA)
    return (bases.withColumn("day_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .withColumn("prediction_date", F.date_add("base_date", F.col("day_ahead")))
            .withColumn("predicted_close",
                        F.col("base_close") * F.pow(1 + F.col("avg_return_7d"), F.col("day_ahead")))
            .withColumn("predicted_direction", direction(F.col("avg_return_7d"), F.lit(0.0))))


def walk_forward(downloads: DataFrame, fear_greed: DataFrame, polls: DataFrame,
                 lookback: int = fc.LOOKBACK, horizon: int = fc.HORIZON) -> DataFrame:
    """Published forecasts with their base-day sentiment, scored against snapshots."""
    published = published_forecasts(downloads, lookback, horizon).alias("f")
    # The sentiment reading of the base day as loaded by publication time.
    senti = models.fear_greed_clean(fear_greed).withColumn(
        "_loaded", F.coalesce("loaded_at", "source_fetched_at")).alias("s")
    with_senti = published.join(
        senti, (F.col("s.trade_date") == F.col("f.base_date"))
        & (F.col("s._loaded") <= F.col("f.published_at")), "left")
    known = F.struct(F.col("s._loaded"), F.col("s.source_fetched_at"), F.col("s.fear_greed_value"))
    keys = ["symbol", "base_date", "day_ahead"]
    forecasts = (with_senti.groupBy(*[F.col(f"f.{k}") for k in keys])
                 .agg(F.first("f.published_at").alias("published_at"),
                      F.first("f.prediction_date").alias("prediction_date"),
                      F.first("f.base_close").alias("base_close"),
                      F.first("f.avg_return_7d").alias("avg_return_7d"),
                      F.first("f.predicted_close").alias("predicted_close"),
                      F.first("f.predicted_direction").alias("predicted_direction"),
                      F.max_by(F.struct(F.col("s.fear_greed_value").alias("v"),
                                        F.col("s.fear_greed_label").alias("l")), known)
                      .alias("_s")))
    snaps = models.intraday_fact(decode_snapshots(polls, F.lit(None).cast("timestamp_ntz"))
                                 .drop("poll_id"))
    actual = fc.latest_snapshot_per_day(snaps).select(
        "symbol", F.col("snapshot_date").alias("prediction_date"), F.col("close").alias("actual"),
        F.col("fetched_at").alias("actual_fetched_at"))
    scored = forecasts.join(actual, ["symbol", "prediction_date"], "left")
    a, pc = F.col("actual"), F.col("predicted_close")
    has = a.isNotNull()
    actual_dir = F.when(has, direction(a, F.col("base_close")))
    return scored.select(
        "symbol", "base_date", F.col("day_ahead").cast("int"), "prediction_date", "published_at",
        F.col("_s.v").alias("base_fear_greed_value"), F.col("_s.l").alias("base_fear_greed_label"),
        "base_close", "avg_return_7d", "predicted_close", "predicted_direction",
        a.alias("actual_close"), "actual_fetched_at",
        rnd(a - pc, 2).alias("error_usd"), rnd(safe_div(a - pc, pc) * 100, 4).alias("error_pct"),
        actual_dir.alias("actual_direction"),
        F.when(has, actual_dir == F.col("predicted_direction")).alias("direction_match"))


def walk_forward_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The walk-forward replay over the tables under ``root``."""
    return walk_forward(read_table(spark, root, "bar_downloads"),
                        read_table(spark, root, "fear_greed"),
                        read_table(spark, root, "kline_polls"))


def walk_forward_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the forecasts as they were published, per symbol and
    horizon (comparable with the accuracy of the rebuilt forecasts)."""
    scored = walk_forward_forecast(spark, root)
    validated = F.col("actual_close").isNotNull()
    abs_err = F.abs(F.col("actual_close") - F.col("predicted_close"))
    return (scored.groupBy("symbol", "day_ahead")
            .agg(F.count(F.lit(1)).alias("n_forecasts"),
                 F.count_if(validated).alias("n_validated"),
                 F.avg(F.when(validated, abs_err)).alias("mae_usd"),
                 F.avg(F.when(validated, safe_div(abs_err, F.col("predicted_close")) * 100))
                 .alias("mape_pct"),
                 F.avg(F.when(validated, F.col("direction_match").cast("double")))
                 .alias("direction_hit_rate")))


def _bars_by(downloads: DataFrame, pick) -> DataFrame:
    """One normalized bar per (symbol, day) from the chosen download, shaped
    as the raw daily price table (first-load time = first fetch)."""
    bars = valid_bars(downloads)
    values = ["open", "high", "low", "close", "volume", "fetched_at"]
    return (bars.groupBy("symbol", "trade_date")
            .agg(pick(F.struct(*values), F.struct("fetched_at", "download_id")).alias("_b"),
                 F.min("fetched_at").alias("inserted_at"))
            .select("symbol", "trade_date", *[F.col(f"_b.{c}").alias(c) for c in values],
                    "inserted_at"))


def correction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, how far the rolling forecasts move when provider
    corrections replace the first-loaded bars: the same bases and horizons
    forecast from each day's first download and from its latest download."""
    downloads = read_table(spark, root, "bar_downloads")
    senti = models.fear_greed_clean(read_table(spark, root, "fear_greed"))
    keys = ["symbol", "base_date", "day_ahead"]

    def forecasts(pick, name):
        fact = models.daily_fact(models.daily_clean(_bars_by(downloads, pick)), senti)
        return fc.forecast_all_horizons(fact).select(*keys, F.col("predicted_close").alias(name))

    both = forecasts(F.min_by, "first_loaded").join(forecasts(F.max_by, "corrected"), keys)
    change_pct = F.abs(safe_div(F.col("corrected") - F.col("first_loaded"),
                                F.col("first_loaded"))) * 100
    return (both.withColumn("_change_pct", change_pct)
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_forecasts"),
                 F.count_if(F.col("corrected") != F.col("first_loaded")).alias("n_changed"),
                 F.avg("_change_pct").alias("mean_abs_change_pct"),
                 F.max("_change_pct").alias("max_abs_change_pct")))

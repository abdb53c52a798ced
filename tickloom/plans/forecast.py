"""Rolling-return forecast and its validation against intraday snapshots.

Per symbol, each eligible daily record after a warm-up of ``lookback`` records
is a *base*: its close is compounded forward by the mean day return of the
``lookback`` previous records, for 1..``horizon`` calendar days.  For each
prediction date only the latest base is kept, and the forecast is scored
against that date's last intraday snapshot.

Execution: one window pass per symbol (the series of one symbol is a few
hundred rows per year, so a per-symbol partition never grows with the number
of symbols), a per-(symbol, day) aggregation of the snapshots that is
pre-aggregated on the map side, and one equi-join on (symbol, date).  The
lookback is a row frame rather than a band self-join, and each base emits only
the horizons it wins (up to the next base date), so no 5x fan-out is ever
shuffled and deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import as_of_literal, direction, rnd, safe_div
from tickloom.operators.dedupe import greatest_per_key
from tickloom.plans.models import DAILY_FACT_ORDER

MODEL_NAME = "rolling_7_record_avg_return_multi_day_forecast"
LOOKBACK = 7
HORIZON = 5


def series_window(keys=("symbol",)):
    """Each symbol's daily records in date order."""
    return Window.partitionBy(*keys).orderBy("trade_date")


def eligible_days(fact: DataFrame, keys=("symbol",)) -> DataFrame:
    """Daily records usable for forecasting: date, close and return present,
    one row per (keys, trade_date) chosen as in the daily fact's dedupe."""
    usable = fact.filter(F.col("trade_date").isNotNull()
                         & F.col("close_price_usd").isNotNull()
                         & F.col("day_return_pct").isNotNull())
    # Hash by symbol once: that partitioning also serves the per-day dedupe and
    # the per-symbol windows after it, so the series is shuffled only once.
    # A single series (no keys) has one row per day and needs no hashing.
    by_series = usable.repartition(*keys) if keys else usable
    return greatest_per_key(by_series, [*keys, "trade_date"], DAILY_FACT_ORDER)


def with_trailing_mean(eligible: DataFrame, lookback: int = LOOKBACK,
                       keys=("symbol",), name: str | None = None) -> DataFrame:
    """Add ``record_number`` and the mean return of the ``lookback`` previous
    records (NULL until ``lookback`` records precede the row).  Records count,
    not calendar days."""
    w = series_window(keys)
    name = name or f"trailing_mean_return_{lookback}"
    rn = F.row_number().over(w)
    mean = F.avg("day_return_pct").over(w.rowsBetween(-lookback, -1))
    return (eligible.withColumn("record_number", rn)
            .withColumn(name, F.when(F.col("record_number") > lookback, mean)))


def forecast_bases(eligible: DataFrame, lookback: int = LOOKBACK, keys=("symbol",)) -> DataFrame:
    """Base rows (record number above ``lookback``) with their trailing mean
    ``m`` and the date of the next base."""
    w = series_window(keys)
    return (with_trailing_mean(eligible, lookback, keys, name="m")
            .withColumn("next_base_date", F.lead("trade_date").over(w))
            .filter(F.col("record_number") > lookback))


def _predictions(bases: DataFrame, horizons: Column) -> DataFrame:
    return (bases.withColumn("day_ahead", F.explode(horizons))
            .withColumn("prediction_date", F.date_add("trade_date", F.col("day_ahead")))
            .withColumn("predicted_close",
                        F.col("close_price_usd") * F.pow(1 + F.col("m"), F.col("day_ahead"))))


def all_horizons(bases: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every base's forecasts for 1..``horizon`` days ahead."""
    return _predictions(bases, F.sequence(F.lit(1), F.lit(horizon)))


def kept_horizons(bases: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Only the forecasts that are the latest base's for their prediction date.

    A later base exists for every date past the next base date, so a base wins
    exactly the days up to ``next_base_date`` (all ``horizon`` days for the last
    base).  Equivalent to forecasting every horizon and keeping the latest base
    per prediction date, without the fan-out and the extra shuffle.
    """
    span = F.least(F.lit(horizon), F.datediff("next_base_date", "trade_date"))
    return _predictions(bases, F.sequence(F.lit(1), span))


def forecast_all_horizons(fact: DataFrame, lookback: int = LOOKBACK,
                          horizon: int = HORIZON, keys=("symbol",)) -> DataFrame:
    """Every base's 1..horizon day forecasts, before keeping one per date."""
    bases = forecast_bases(eligible_days(fact, keys), lookback, keys)
    return all_horizons(bases, horizon).select(
        *keys, F.col("trade_date").alias("base_date"), F.col("day_ahead").cast("int"),
        "prediction_date", F.col("close_price_usd").alias("base_close"),
        F.col("m").alias("avg_return_7d"), "predicted_close",
        direction(F.col("m"), F.lit(0.0)).alias("predicted_direction"))


def latest_snapshot_per_day(intraday: DataFrame, keys=("symbol",)) -> DataFrame:
    """Per (keys, snapshot_date): the snapshot fetched last (kept even with a
    NULL close) and the number of snapshots that day."""
    carried = ["fetched_at", "snapshot_hour", "close", "volatility_pct",
               "buy_pressure_level", "taker_buy_ratio"]
    tiebreak = ["record_updated_at", "inserted_at", "close", "open", "high", "low",
                "volume_base", "volume_quote", "trades", "taker_buy_volume",
                "market_cap_usd"]
    ranking = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(["fetched_at", *tiebreak])])
    latest = (intraday.groupBy(*keys, "snapshot_date")
              .agg(F.max_by(F.struct(*carried), ranking).alias("_s"),
                   F.count(F.lit(1)).alias("n_snapshots")))
    return latest.select(*keys, "snapshot_date", *[F.col(f"_s.{c}").alias(c) for c in carried],
                         "n_snapshots")


def kept_forecasts(fact: DataFrame, lookback: int = LOOKBACK, horizon: int = HORIZON,
                   keys=("symbol",)) -> DataFrame:
    """The forecasts kept per prediction date (the daily side of validation)."""
    keys = list(keys)
    return kept_horizons(forecast_bases(eligible_days(fact, keys), lookback, keys), horizon)


def forecast_validation(fact: DataFrame, intraday: DataFrame, as_of,
                        lookback: int = LOOKBACK, horizon: int = HORIZON,
                        keys=("symbol",)) -> DataFrame:
    """The forecast-versus-realtime table, one row per (keys, prediction_date)."""
    return score_forecasts(kept_forecasts(fact, lookback, horizon, keys), intraday, as_of, keys)


def score_forecasts(kept: DataFrame, intraday: DataFrame, as_of, keys=("symbol",)) -> DataFrame:
    """Score kept forecasts against each prediction date's last snapshot."""
    keys = list(keys)
    f = kept.alias("f")
    a = latest_snapshot_per_day(intraday, keys).alias("a")
    cond = [F.col(f"f.{k}") == F.col(f"a.{k}") for k in keys]
    cond.append(F.col("f.prediction_date") == F.col("a.snapshot_date"))
    j = f.join(a, cond, "left")

    clock = as_of_literal(as_of)
    actual = F.col("a.close")
    predicted = F.col("f.predicted_close")
    base_close = F.col("f.close_price_usd")
    has_actual = actual.isNotNull()
    actual_dir = F.when(has_actual, direction(actual, base_close))
    predicted_dir = direction(F.col("f.m"), F.lit(0.0))
    return j.select(
        *[F.col(f"f.{k}").alias(k) for k in keys],
        F.col("f.prediction_date").alias("prediction_date"),
        F.col("f.day_ahead").cast("int").alias("day_ahead"),
        F.col("f.trade_date").alias("base_date"),
        rnd(base_close, 2).alias("base_close"),
        rnd(predicted, 2).alias("predicted_close"),
        rnd(actual, 2).alias("actual_realtime_close"),
        F.col("a.fetched_at").alias("actual_fetched_at"),
        F.col("a.snapshot_hour").alias("actual_snapshot_hour"),
        rnd(actual - predicted, 2).alias("error_usd"),
        rnd(safe_div(actual - predicted, predicted) * 100, 4).alias("error_pct"),
        predicted_dir.alias("predicted_direction"),
        actual_dir.alias("actual_direction"),
        F.when(has_actual, predicted_dir == actual_dir).alias("direction_match"),
        rnd(F.col("f.m") * 100, 4).alias("avg_return_7d_pct"),
        F.col("f.fear_greed_value").alias("base_fear_greed_value"),
        F.col("f.fear_greed_label").alias("base_fear_greed_label"),
        F.col("f.intraday_range_pct").alias("base_intraday_range_pct"),
        F.col("f.volume").alias("base_volume"),
        F.col("a.volatility_pct").alias("realtime_volatility_pct"),
        F.col("a.buy_pressure_level").alias("buy_pressure_level"),
        F.col("a.taker_buy_ratio").alias("taker_buy_ratio"),
        F.when(has_actual, "validated_with_realtime").otherwise("forecast_only")
         .alias("validation_status"),
        F.lit(MODEL_NAME).alias("model_name"),
        clock.alias("model_created_at"),
        F.coalesce(F.col("a.fetched_at"), clock).alias("record_updated_at"))

"""Next-day direction classifier: an alternative to the rolling forecast.

Per symbol, a logistic model predicts whether the next calendar day closes
above the current close, from the day's sentiment score, high/low range,
volume, its own return and the trailing mean return of the previous records.
Features and labels are built with window functions on Spark; each symbol's
model is fitted on the earlier part of its history and evaluated on the later
part (``split``: train / test), and the newest day gets a live prediction.

Fitting runs per symbol in ``applyInPandas``: a group is one symbol's daily
rows (bounded by calendar days, not by trading activity), fitted with a few
Newton steps of L2-regularised logistic regression in numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import direction
from tickloom.plans import forecast as fc
from tickloom.plans.jobs import read_daily_fact

FEATURES = ["fear_greed_value", "intraday_range_pct", "log_volume", "day_return_pct",
            "trailing_mean_return"]
TEST_SHARE = 0.2
L2 = 1.0
NEWTON_STEPS = 25

OUTPUT_SCHEMA = ("symbol string, trade_date date, split string, prob_up double, "
                 "predicted_direction string, actual_direction string, "
                 "rolling_direction string")


def direction_features(fact: DataFrame, lookback: int = fc.LOOKBACK) -> DataFrame:
    """One row per eligible (symbol, day): features, the rolling forecast's
    direction, and the next calendar day's direction when that day exists."""
    eligible = fc.eligible_days(fact)
    w = fc.series_window()
    next_date, next_close = F.lead("trade_date").over(w), F.lead("close_price_usd").over(w)
    with_trail = fc.with_trailing_mean(eligible, lookback, name="trailing_mean_return")
    has_next = F.col("_next_date") == F.date_add("trade_date", 1)
    return (with_trail.withColumn("_next_date", next_date).withColumn("_next_close", next_close)
            .select("symbol", "trade_date",
                    F.coalesce(F.col("fear_greed_value").cast("double"), F.lit(50.0))
                    .alias("fear_greed_value"),
                    F.coalesce("intraday_range_pct", F.lit(0.0)).alias("intraday_range_pct"),
                    F.log1p(F.greatest(F.coalesce(F.col("volume").cast("double"), F.lit(0.0)),
                                       F.lit(0.0))).alias("log_volume"),
                    "day_return_pct",
                    F.coalesce("trailing_mean_return", F.lit(0.0)).alias("trailing_mean_return"),
                    direction(F.col("trailing_mean_return"), F.lit(0.0)).alias("rolling_direction"),
                    F.when(has_next, direction(F.col("_next_close"), F.col("close_price_usd")))
                    .alias("actual_direction")))


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = L2,
                 steps: int = NEWTON_STEPS) -> np.ndarray:
    """Weights (intercept first) of an L2-regularised logistic regression."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    reg = np.full(xb.shape[1], l2)
    reg[0] = 0.0
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(xb @ w, -30, 30)))
        grad = xb.T @ (p - y) + reg * w
        hess = (xb * (p * (1 - p))[:, None]).T @ xb + np.diag(reg) + 1e-9 * np.eye(len(w))
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-10:
            break
    return w


def _fit_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date").reset_index(drop=True)
    labelled = pdf["actual_direction"].notna().to_numpy()
    n_lab = int(labelled.sum())
    n_test = int(np.ceil(n_lab * TEST_SHARE)) if n_lab >= 5 else 0
    lab_idx = np.flatnonzero(labelled)
    split = np.array(["live"] * len(pdf), dtype=object)
    split[lab_idx[: n_lab - n_test]] = "train"
    split[lab_idx[n_lab - n_test:]] = "test"
    train = split == "train"
    x = pdf[FEATURES].to_numpy(dtype=float)
    prob = np.full(len(pdf), np.nan)
    if train.sum() >= 2:
        mu = x[train].mean(axis=0)
        sd = x[train].std(axis=0)
        sd[sd == 0] = 1.0
        z = (x - mu) / sd
        y = (pdf["actual_direction"].to_numpy() == "up").astype(float)
        w = fit_logistic(z[train], y[train])
        prob = 1.0 / (1.0 + np.exp(-np.clip(np.hstack([np.ones((len(z), 1)), z]) @ w, -30, 30)))
    predicted = np.where(np.isnan(prob), None, np.where(prob >= 0.5, "up", "down"))
    return pd.DataFrame({
        "symbol": pdf["symbol"], "trade_date": pdf["trade_date"], "split": split,
        "prob_up": prob, "predicted_direction": predicted,
        "actual_direction": pdf["actual_direction"],
        "rolling_direction": pdf["rolling_direction"]})


def direction_predictions(fact: DataFrame) -> DataFrame:
    """Per-symbol fit and predictions of the next-day direction model."""
    feats = direction_features(fact)
    return feats.groupBy("symbol").applyInPandas(_fit_symbol, OUTPUT_SCHEMA)


def direction_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Next-day direction predictions per symbol and day, with their split."""
    return direction_predictions(read_daily_fact(spark, root))


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Per symbol: test-split hit rates of the classifier and of the rolling
    forecast's direction on the same days."""
    test = predictions.filter(F.col("split") == "test")
    return (test.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.avg((F.col("predicted_direction") == F.col("actual_direction")).cast("double"))
                 .alias("classifier_hit_rate"),
                 F.avg((F.col("rolling_direction") == F.col("actual_direction")).cast("double"))
                 .alias("rolling_hit_rate")))



def classifier_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out hit rate of the classifier against the rolling forecast's
    direction, per symbol, over the same test days."""
    return held_out_accuracy(direction_classifier(spark, root))

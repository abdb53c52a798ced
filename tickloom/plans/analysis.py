"""Statistical summaries, reconciliations and forecast accuracy studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import direction, rnd, safe_div
from tickloom.operators.dedupe import greatest_per_key
from tickloom.operators.gaps import calendar, date_gaps
from tickloom.plans import forecast as fc
from tickloom.plans import models
from tickloom.plans.jobs import read_daily_fact, read_intraday_fact
from tickloom.sources.tables import read_table

QUANTILE_ACCURACY = 20000
SLOT_HOURS = [0, 4, 8, 12, 16, 20]
LOOKBACKS = [3, 5, 7, 14, 30]


def _quantile_cols(col: str, qs, names):
    arr = F.percentile_approx(col, list(qs), QUANTILE_ACCURACY)
    return arr, names


def return_quantiles(fact: DataFrame, by, qs, names) -> DataFrame:
    """Row count and approximate quantiles of day_return_pct per group."""
    r = fact.filter(F.col("day_return_pct").isNotNull())
    agg = r.groupBy(*by).agg(F.count(F.lit(1)).alias("n_days"),
                             F.percentile_approx("day_return_pct", list(qs),
                                                 QUANTILE_ACCURACY).alias("_q"))
    return agg.select(*by, "n_days", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def return_quantiles_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Approximate return quantiles per sentiment label, all symbols pooled."""
    return return_quantiles(read_daily_fact(spark, root), ["fear_greed_label"],
                            [0.05, 0.25, 0.5, 0.75, 0.95], ["p05", "p25", "p50", "p75", "p95"])


def symbol_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate tail and median return quantiles per symbol (value-at-risk style)."""
    fact = models.daily_fact_by_key(read_daily_fact(spark, root))
    return return_quantiles(fact, ["symbol"], [0.01, 0.05, 0.5, 0.95, 0.99],
                            ["p01", "p05", "p50", "p95", "p99"])


def linear_fit(df: DataFrame, by, x: str, y: str) -> DataFrame:
    """Least-squares line y = intercept + slope * x per group with R^2.
    NULL fit below 3 rows or with constant x; NULL R^2 with constant y."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("_x", "_y").alias("_cxy"),
        F.var_pop("_x").alias("_vx"), F.var_pop("_y").alias("_vy"),
        F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"))
    fit = (F.col("n") >= 3) & (F.col("_vx") > 0)
    slope = F.when(fit, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(fit & (F.col("_vy") > 0),
                F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return agg.select(*by, "n", slope.alias("slope"),
                      F.when(fit, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      r2.alias("r2"))


def sentiment_return_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the least-squares line of daily return on the sentiment score."""
    fact = models.daily_fact_by_key(read_daily_fact(spark, root))
    return linear_fit(fact, ["symbol"], "fear_greed_value", "day_return_pct")


def snapshot_vs_daily_close(spark: SparkSession, root: str) -> DataFrame:
    """Last intraday close of each day against the daily bar's close."""
    daily = greatest_per_key(read_table(spark, root, "daily_prices"),
                             ["symbol", "trade_date"], ["fetched_at", "close"])
    snap = fc.latest_snapshot_per_day(read_intraday_fact(spark, root))
    j = daily.alias("d").join(
        snap.alias("s"),
        (F.col("d.symbol") == F.col("s.symbol")) & (F.col("d.trade_date") == F.col("s.snapshot_date")))
    dc, sc = F.col("d.close"), F.col("s.close")
    return j.select(F.col("d.symbol").alias("symbol"), F.col("d.trade_date").alias("trade_date"),
                    dc.alias("daily_close"), sc.alias("snapshot_close"),
                    F.col("s.snapshot_hour").alias("snapshot_hour"),
                    rnd(safe_div(sc - dc, dc) * 100, 4).alias("diff_pct"))


def daily_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing calendar days in each symbol's daily price table."""
    return date_gaps(read_table(spark, root, "daily_prices"), ["symbol"], "trade_date")


def missing_polls(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-days whose six 4-hour snapshot slots are not all filled."""
    snaps = read_table(spark, root, "market_snapshots").select("symbol", "snapshot_date",
                                                                 "snapshot_hour")
    per_day = (snaps.groupBy("symbol", "snapshot_date")
               .agg(F.count(F.lit(1)).alias("n_snapshots"),
                    F.collect_set((F.floor(F.col("snapshot_hour") / 4) * 4).cast("int"))
                    .alias("_filled")))
    days = calendar(snaps, ["symbol"], "snapshot_date")
    all_slots = F.array(*[F.lit(h) for h in SLOT_HOURS])
    filled = F.coalesce(F.col("_filled"), F.array().cast("array<int>"))
    missing = F.array_sort(F.array_except(all_slots, filled))
    return (days.join(per_day, ["symbol", "snapshot_date"], "left")
            .select("symbol", "snapshot_date",
                    F.coalesce("n_snapshots", F.lit(0)).cast("bigint").alias("n_snapshots"),
                    F.size(F.array_intersect(all_slots, filled)).alias("slots_filled"),
                    missing.alias("missing_slots"))
            .filter(F.col("slots_filled") < len(SLOT_HOURS)))


def _score(forecasts: DataFrame, snaps: DataFrame, keys, date_col: str) -> DataFrame:
    """Attach the latest snapshot close of the forecast date as ``actual``."""
    s = snaps.select(*[F.col(k) for k in keys], F.col("snapshot_date").alias(date_col),
                     F.col("close").alias("actual"))
    return forecasts.join(s, [*keys, date_col], "left")


def accuracy_aggs(actual, predicted, predicted_dir, base_close):
    """Counts, absolute and relative error and direction hit rate of scored forecasts."""
    validated = actual.isNotNull()
    abs_err = F.abs(actual - predicted)
    hit = F.when(validated, (direction(actual, base_close) == predicted_dir).cast("double"))
    return [F.count(F.lit(1)).alias("n_forecasts"),
            F.count_if(validated).alias("n_validated"),
            F.avg(F.when(validated, abs_err)).alias("mae_usd"),
            F.avg(F.when(validated, safe_div(abs_err, predicted) * 100)).alias("mape_pct"),
            F.avg(hit).alias("direction_hit_rate")]


def forecast_accuracy_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Every 1-5 day forecast of every base scored against that date's last
    snapshot, summarised per symbol and horizon."""
    allf = fc.forecast_all_horizons(read_daily_fact(spark, root))
    snaps = fc.latest_snapshot_per_day(read_intraday_fact(spark, root))
    scored = _score(allf, snaps, ["symbol"], "prediction_date")
    return (scored.groupBy("symbol", "day_ahead")
            .agg(*accuracy_aggs(F.col("actual"), F.col("predicted_close"),
                                F.col("predicted_direction"), F.col("base_close"))))


def forecast_lookback_sweep(spark: SparkSession, root: str, lookbacks=LOOKBACKS) -> DataFrame:
    """Next-day forecast accuracy per symbol for several trailing-mean
    lookbacks, from one window pass and one join for all lookbacks."""
    eligible = fc.eligible_days(read_daily_fact(spark, root))
    w = fc.series_window()
    rn = F.row_number().over(w)
    means = F.array(*[F.struct(F.lit(n).alias("lookback"),
                               F.avg("day_return_pct").over(w.rowsBetween(-n, -1)).alias("m"))
                      for n in lookbacks])
    bases = (eligible.withColumn("record_number", rn).withColumn("_m", means)
             .select("symbol", "trade_date", "close_price_usd", "record_number",
                     F.explode("_m").alias("_l"))
             .filter(F.col("record_number") > F.col("_l.lookback"))
             .select("symbol", F.col("_l.lookback").alias("lookback"),
                     F.date_add("trade_date", 1).alias("prediction_date"),
                     F.col("close_price_usd").alias("base_close"),
                     (F.col("close_price_usd") * (1 + F.col("_l.m"))).alias("predicted"),
                     direction(F.col("_l.m"), F.lit(0.0)).alias("predicted_direction")))
    snaps = fc.latest_snapshot_per_day(read_intraday_fact(spark, root))
    scored = _score(bases, snaps, ["symbol"], "prediction_date")
    aggs = accuracy_aggs(F.col("actual"), F.col("predicted"), F.col("predicted_direction"),
                         F.col("base_close"))
    return (scored.groupBy("symbol", "lookback")
            .agg(aggs[0], aggs[1], aggs[3], aggs[4])
            .withColumn("lookback", F.col("lookback").cast("int")))

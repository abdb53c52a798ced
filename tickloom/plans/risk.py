"""How sure a price is: forecast ranges, the age of snapshot prices, and symbols that move alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.plans import jobs
from tickloom.plans.market import priced, priced_bars
from tickloom.sources.tables import read_table

#: A range that leaves out a tenth of the known errors on either side covers 80 %.
TAIL = 10
SYMBOLS_PER_BLOCK = 512
MIN_SHARED_DAYS = 10
PARTNERS = 10


# ------------------------------------------------------ price range of a forecast

def with_price_ranges(forecasts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add an 80 % price range to each forecast, from how earlier forecasts turned out.

    An earlier forecast is known once its prediction date has come.  Each one
    therefore enters its series (a symbol and horizon) twice, as a question on its
    base date and as an answer on its prediction date, and a question looks back at
    the answers so far.  A series has at most two rows per calendar day.
    """
    close = F.when(~F.isnan("close"), F.col("close"))
    actual = snapshots.groupBy("symbol", F.col("snapshot_date").alias("prediction_date")).agg(
        F.max(F.struct("fetched_at", close.alias("close"))).getField("close").alias("actual_close"))
    kept = ["symbol", "base_date", "day_ahead", "prediction_date", "predicted_close"]
    scored = forecasts.select(*kept).join(actual, ["symbol", "prediction_date"], "left").withColumn(
        "ratio", F.when(priced("predicted_close"), F.col("actual_close") / F.col("predicted_close")))
    events = scored.select("*", F.inline(F.array(
        F.struct(F.col("prediction_date").alias("at"), F.lit(0).alias("asks"), F.col("ratio").alias("answer")),
        F.struct(F.col("base_date").alias("at"), F.lit(1).alias("asks"), F.lit(None).cast("double").alias("answer")))))
    so_far = Window.partitionBy("symbol", "day_ahead").orderBy("at", "asks").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    asked = events.withColumn("known", F.collect_list("answer").over(so_far)).filter("asks = 1")
    ranked = asked.withColumn("known", F.array_sort("known")).withColumn("n_known", F.size("known").cast("long"))
    place = F.floor((F.col("n_known") + 1) / TAIL).cast("int")
    ends = ranked.withColumns({"low": F.when(place > 0, F.get("known", place - 1)),
                               "high": F.when(place > 0, F.get("known", F.size("known") - place))})
    predicted = F.col("predicted_close")
    return ends.select(*kept, "n_known", (predicted * F.col("low")).alias("lower_close"),
                       (predicted * F.col("high")).alias("upper_close"), "actual_close",
                       F.col("ratio").between(F.col("low"), F.col("high")).alias("is_inside"))


def forecast_price_ranges(spark: SparkSession, root: str) -> DataFrame:
    """An 80 % price range for every forecast, and whether the actual price fell inside."""
    return with_price_ranges(jobs.forecast_all_horizons(spark, root), jobs.read_intraday_fact(spark, root))


# ------------------------------------------------------------ age of a snapshot

def drift_by_age(trade_feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How far trades stray from their symbol's newest snapshot price, by its age in hours.

    A snapshot holds until the next one.  Cut at midnight, these spans are found by
    symbol and day, so the trades of a busy symbol spread over many tasks and each
    meets only the few spans of its day.
    """
    bought = trade_feed.filter(priced("price")).select("trade_id", "symbol", "ts", "price").distinct()
    newest = bought.agg(F.max("ts")).first()[0]
    prices = snapshots.filter(priced("close")).groupBy("symbol", "fetched_at").agg(F.max("close").alias("close"))
    following = F.lead("fetched_at").over(Window.partitionBy("symbol").orderBy("fetched_at"))
    spans = prices.withColumn("until", following).filter(F.col("fetched_at") <= F.lit(newest).cast("timestamp_ntz"))
    last_day = F.to_date(F.least("until", F.lit(newest).cast("timestamp_ntz")))
    daily = spans.withColumn("day", F.explode(F.sequence(F.to_date("fetched_at"), last_day)))
    age = F.timestamp_diff("HOUR", F.col("fetched_at"), F.col("ts")).cast("int")
    drift = F.abs(F.col("price") - F.col("close")) / F.col("close") * 100
    return (bought.withColumn("day", F.to_date("ts")).join(daily, ["symbol", "day"])
            .filter((F.col("ts") >= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("ts") < F.col("until"))))
            .groupBy("symbol", age.alias("age_hours"))
            .agg(F.count("*").alias("n_trades"), F.avg(drift).alias("mean_drift_pct"), F.max(drift).alias("max_drift_pct")))


def snapshot_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Whether polling every few hours is often enough: price drift by the age of the last snapshot."""
    return drift_by_age(read_table(spark, root, "trades"), read_table(spark, root, "market_snapshots"))


# ------------------------------------------------------- symbols that move alike

def _correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and correlation of every row of ``left`` with every row of ``right``.

    NaN marks a day without a return.  The correlation is NaN for too few shared
    days or a side that is constant over them.
    """
    sides = []
    for rows in (left, right):
        known = ~np.isnan(rows)
        centred = np.where(known, rows - np.nanmean(rows, axis=1, keepdims=True), 0.0)
        sides.append((known.astype(float), centred))
    (known_a, a), (known_b, b) = sides
    days = known_a @ known_b.T
    sum_a, sum_b, square_a, square_b = a @ known_b.T, known_a @ b.T, a**2 @ known_b.T, known_a @ (b**2).T
    spread_a, spread_b = days * square_a - sum_a**2, days * square_b - sum_b**2
    enough = days >= MIN_SHARED_DAYS
    # Sums can't tell a constant side from one that hardly moves; these few pairs are worked out one by one.
    unclear = enough & ((spread_a <= 1e-6 * days * square_a) | (spread_b <= 1e-6 * days * square_b))
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (days * (a @ b.T) - sum_a * sum_b) / np.sqrt(spread_a * spread_b)
    found[~enough | unclear] = np.nan
    for i, j in zip(*np.nonzero(unclear)):
        both = ~np.isnan(left[i]) & ~np.isnan(right[j])
        x, y = left[i][both], right[j][both]
        if np.ptp(x) > 0 and np.ptp(y) > 0:
            x, y = x - x.mean(), y - y.mean()
            found[i, j] = x @ y / np.sqrt((x @ x) * (y @ y))
    return days.astype(int), np.trunc(found * 1e6 + np.copysign(0.5, found)) / 1e6


def _best_partners(rows: pd.DataFrame) -> pd.DataFrame:
    """The best partners that the symbols of two blocks have in each other, or those of one block among themselves."""
    first, within = min(rows["block"]), rows["one"].iloc[0] == rows["two"].iloc[0]
    days = {day: n for n, day in enumerate(sorted(set(np.concatenate(rows["days"].to_list()))))}

    def series(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        part = part.sort_values("symbol")
        table = np.full((len(part), len(days)), np.nan)
        for n, (when, returns) in enumerate(zip(part["days"], part["returns"])):
            table[n, [days[day] for day in when]] = returns
        return part["symbol"].to_numpy(), table

    names_a, a = series(rows[rows["block"] == first])
    names_b, b = (names_a, a) if within else series(rows[rows["block"] != first])
    shared, found = _correlations(a, b)
    if within:
        # Each pair once, so that both directions agree to the last digit.
        found = np.triu(found, 1) + np.triu(found, 1).T
        np.fill_diagonal(found, np.nan)
    out = []
    for names, others, n_days, corr in ((names_a, names_b, shared, found), (names_b, names_a, shared.T, found.T)):
        # Names are sorted and the sort is stable, so ties stay in order of their names.
        best = np.argsort(-corr, axis=1, kind="stable")[:, :PARTNERS]
        each = np.arange(len(names))[:, None]
        out.append(pd.DataFrame({"symbol": np.repeat(names, best.shape[1]), "other_symbol": others[best].ravel(),
                                 "n_days": n_days[each, best].ravel(), "return_corr": corr[each, best].ravel()}))
        if within:
            break
    return pd.concat(out).dropna(subset="return_corr")


def most_alike(daily_prices: DataFrame, symbols_per_block: int = SYMBOLS_PER_BLOCK) -> DataFrame:
    """Each symbol's ``PARTNERS`` best others by the correlation of their daily returns.

    Every pair counts, so symbols are dealt into blocks and each pair of blocks is one
    task's matrix product.  A task holds two blocks of at most one value per symbol and
    calendar day, and passes on only each symbol's best partners in the other block.
    """
    bars = priced_bars(daily_prices).filter("symbol is not null and trade_date is not null").select(
        "symbol", F.unix_date("trade_date").alias("day"), ((F.col("close") - F.col("open")) / F.col("open")).alias("return"))
    # A series that never moves has no correlation with any other.
    series = bars.groupBy("symbol").agg(
        F.collect_list(F.struct("day", "return")).alias("bars"), F.min("return").alias("least"),
        F.max("return").alias("most")).filter("least < most")
    blocks = -(-bars.select("symbol").distinct().count() // symbols_per_block) or 1
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    dealt = series.select("symbol", F.col("bars.day").alias("days"), F.col("bars.return").alias("returns"),
                          block.alias("block"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns(
        {"one": F.least("block", "other"), "two": F.greatest("block", "other")})
    best = paired.groupBy("one", "two").applyInPandas(
        _best_partners, "symbol string, other_symbol string, n_days long, return_corr double")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("return_corr"), "other_symbol"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= PARTNERS).select(
        "symbol", "rank", "other_symbol", "n_days", "return_corr")


def symbol_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Which holdings spread risk and which only repeat it: each symbol's 10 most similar others."""
    return most_alike(read_table(spark, root, "daily_prices"))

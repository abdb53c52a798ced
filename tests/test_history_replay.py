"""The set-based daily history replay against running the daily runs one by one."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tickloom.operators.scd2 import empty_history, scd2_apply
from tickloom.plans import history, ingest, models
from tickloom.sources.tables import read_table


def sequential_replay(spark, downloads, fear_greed, first, last):
    d, end, hist = dt.date.fromisoformat(first), dt.date.fromisoformat(last), None
    while d <= end:
        run = f"{d} 02:00:00"
        daily = ingest.daily_prices_at(downloads, run)
        senti = fear_greed.filter(F.coalesce("inserted_at", "fetched_at")
                                  <= F.lit(run).cast("timestamp_ntz"))
        cur = models.daily_fact_by_key(models.daily_fact(
            models.daily_clean(daily), models.fear_greed_clean(senti))).select(
                *history.DAILY_FACT_COLUMNS)
        hist = empty_history(cur) if hist is None else hist
        # Small test tables: materialize each run to keep the plan short.
        hist = spark.createDataFrame(
            scd2_apply(hist, cur, ["symbol", "trade_date"], "record_updated_at", run).collect(),
            hist.schema)
        d += dt.timedelta(days=1)
    return hist


def _check(spark, root, first, last):
    downloads = read_table(spark, root, "bar_downloads")
    fear_greed = read_table(spark, root, "fear_greed")
    fast = history.replay_daily_history(downloads, fear_greed, first, last).collect()
    slow = sequential_replay(spark, downloads, fear_greed, first, last).collect()

    def key(r):
        return (r.symbol, r.trade_date, r.valid_from)
    assert sorted(map(tuple, fast), key=str) == sorted(map(tuple, slow), key=str)
    opens = {}
    for r in fast:
        if r.valid_to is None:
            opens[(r.symbol, r.trade_date)] = opens.get((r.symbol, r.trade_date), 0) + 1
    assert max(opens.values()) == 1
    by_key = {}
    for r in sorted(fast, key=key):
        prev = by_key.get((r.symbol, r.trade_date))
        if prev is not None:
            assert prev.valid_to == r.valid_from
        by_key[(r.symbol, r.trade_date)] = r


def test_replay_matches_sequential_runs(spark, data_dir):
    _check(spark, os.path.join(data_dir, "sf0.01"), "2025-01-02", "2025-01-24")


def test_replay_matches_on_dirty_tables(spark, data_dir):
    _check(spark, os.path.join(data_dir, "odd"), "2025-01-01", "2025-01-20")


def test_history_rerun_changes_nothing(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    first = history.daily_fact_history(spark, root)
    current = models.daily_fact_by_key(
        models.daily_fact(models.daily_clean(read_table(spark, root, "daily_prices")),
                          models.fear_greed_clean(read_table(spark, root, "fear_greed"))))
    again = scd2_apply(first, current.select(*history.DAILY_FACT_COLUMNS),
                       ["symbol", "trade_date"], "record_updated_at", "2026-03-01 00:00:00")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()),
                                                                  key=str)
    opens = first.filter(F.col("valid_to").isNull()).groupBy("symbol", "trade_date").count()
    assert opens.filter(F.col("count") > 1).count() == 0

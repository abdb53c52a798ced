"""Market views on rows worked by hand.  All rows here are made up for the tests."""

import datetime as dt
import random
import statistics

import pytest

from tickloom.plans import forecast as fc
from tickloom.plans import market, models
from tickloom.sources.schemas import DAILY_PRICES, FEAR_GREED, MARKET_SNAPSHOTS, TRADES

FETCHED = dt.datetime(2025, 3, 1)


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n - 1)


def bar(symbol, n, open_, close, fetched=FETCHED, high=None, low=None):
    return (symbol, day(n), open_, high or close, low or open_, close, 10, fetched, fetched)


def snapshot(hour, trades, base, close, taker=None, n=1, fetched=None):
    at = fetched or dt.datetime.combine(day(n), dt.time(hour))
    return ("X", at, day(n), hour, 10.0, 20.0, 5.0, close, base, None, trades, taker, None, None, None, at)


def test_index_levels_and_forecast(spark):
    # Two symbols average to +10 % on day 1, then one alone rises 1 % a day.
    rows = [bar("A", 1, 100.0, 130.0), bar("B", 1, 10.0, 9.0), bar("A", 1, 100.0, 500.0, dt.datetime(2025, 1, 2)),
            bar("A", 2, float("nan"), 5.0), bar("B", 2, 0.0, 5.0)]
    rows += [bar("A", n, 100.0, 101.0) for n in range(2, 9)]
    index = market.market_index(spark.createDataFrame(rows, DAILY_PRICES)).orderBy("trade_date").collect()
    assert [r.close_price_usd for r in index] == pytest.approx([110 * 1.01 ** n for n in range(8)])
    kept = fc.kept_horizons(fc.forecast_bases(spark.createDataFrame(index), keys=[])).orderBy("prediction_date").collect()
    assert [(r.prediction_date, r.day_ahead) for r in kept] == [(day(8 + n), n) for n in range(1, 6)]
    mean = (0.1 + 6 * 0.01) / 7
    assert [r.predicted_close for r in kept] == pytest.approx([index[-1].close_price_usd * (1 + mean) ** n for n in range(1, 6)])


def test_a_single_series_is_forecast_without_keys(spark):
    daily = spark.createDataFrame([bar("X", n, 100.0, 100.0 + n) for n in range(1, 11)], DAILY_PRICES)
    fact = models.daily_fact(models.daily_clean(daily), models.fear_greed_clean(spark.createDataFrame([], FEAR_GREED)))
    with_keys, without = (fc.forecast_all_horizons(fact, keys=keys).drop("symbol") for keys in (["symbol"], []))
    assert sorted(map(tuple, without.collect())) == sorted(map(tuple, with_keys.collect()))


def test_windows_add_up_to_the_last_snapshot(spark):
    rows = [snapshot(4, 10, 2.0, 12.0, 1.0), snapshot(8, 25, 5.0, 15.0, 1.5), snapshot(8, 24, 9.0, 99.0, 1.5),
            snapshot(12, None, 6.0, None, 2.0), snapshot(16, 40, 8.0, 18.0, 5.0), snapshot(4, 3, 0.0, 0.0, 0.0, n=2)]
    found = market.windows_between(spark.createDataFrame(rows, MARKET_SNAPSHOTS)).orderBy("window_end").collect()
    assert [r.trades for r in found] == [10, 15, None, None, 3]
    assert [r.volume_base for r in found] == [2.0, 3.0, 1.0, 2.0, 0.0]
    assert sum(r.volume_base for r in found[:4]) == 8.0
    # The last ratio of the first day is 3 of 2 units, which no share can be; the next day traded nothing.
    assert [r.taker_buy_ratio for r in found] == [0.5, 0.166667, 0.5, None, None]
    assert [r.return_pct for r in found] == [20.0, 25.0, None, None, -100.0]
    assert [r.window_start.hour for r in found] == [0, 4, 8, 12, 0]


def test_prices_come_from_the_first_source_that_has_one(spark):
    later = dt.datetime(2025, 3, 2)
    daily = spark.createDataFrame([bar("X", 1, 1.0, 10.0), bar("X", 1, 1.0, 11.0, later), bar("X", 2, 1.0, float("nan"))],
                                  DAILY_PRICES)
    snapshots = spark.createDataFrame([snapshot(4, 1, 1.0, 12.0), snapshot(8, 1, 1.0, 22.0), snapshot(4, 1, 1.0, 5.0, n=2)],
                                      MARKET_SNAPSHOTS)
    at = [dt.datetime.combine(day(n), dt.time(9)) for n in (1, 2, 3)]
    trades = spark.createDataFrame([(n, s, at[n - 1], p, 1.0, True, at[0]) for n, s, p in
                                    [(1, "X", 33.0), (3, "X", 7.0), (3, "X", 7.0), (2, "x ", 8.0)]], TRADES)
    found = {(r.symbol, r.trade_date.day): tuple(r)[2:] for r in market.settled_prices(daily, snapshots, trades).collect()}
    assert found == {("X", 1): (11.0, "daily", 3, 11.0, 22.0, 33.0, 200.0), ("X", 2): (5.0, "snapshot", 1, None, 5.0, None, 0.0),
                     ("X", 3): (7.0, "trades", 1, None, None, 7.0, 0.0), ("x ", 2): (8.0, "trades", 1, None, None, 8.0, 0.0)}


def test_lead_lag_equals_correlating_each_shift(spark):
    pick = random.Random(4)
    scores = {n: pick.randrange(101) for n in range(1, 60) if n % 9}
    bars = {("A", n): pick.uniform(90, 110) for n in range(5, 60) if n % 7} | {("B", n): 101.0 for n in range(5, 20)}
    rows = [bar(symbol, n, 100.0, close, high=120.0, low=80.0) for (symbol, n), close in bars.items()]
    rows.append(bar("C", 5, 0.0, 5.0))
    sentiment = [(day(n), score, None, FETCHED, FETCHED) for n, score in scores.items()] + [(day(9), 101, None, FETCHED, None)]
    found = {(r.symbol, r.lag_days): r for r in market.lead_lag(
        spark.createDataFrame(rows, DAILY_PRICES), spark.createDataFrame(sentiment, FEAR_GREED)).collect()}
    assert len(found) == 24
    for lag in range(8):
        pairs = [(scores[n - lag], close / 100 - 1) for (symbol, n), close in bars.items()
                 if symbol == "A" and n - lag in scores]
        row = found["A", lag]
        assert row.n_days == len(pairs) and row.range_corr is None
        assert row.return_corr == pytest.approx(statistics.correlation(*zip(*pairs)))
        assert found["B", lag].n_days > 0 and found["B", lag].return_corr is None
        assert found["C", lag].n_days == 0


def test_quantiles_of_any_period_come_from_daily_sketches(spark):
    pick = random.Random(6)
    returns = {n: [pick.gauss(0, 0.05) for _ in range(300)] for n in range(1, 41)}
    rows = [bar(f"S{i}", n, 1000.0, 1000 * (1 + r)) for n, own in returns.items() for i, r in enumerate(own)]
    sketches = market.daily_return_sketches(spark.createDataFrame(rows, DAILY_PRICES), spark.createDataFrame([], FEAR_GREED))
    assert sketches.count() == 40
    periods = [*market.recent_and_monthly(day(1), day(40)), ("own", day(3), day(21))]
    found = {r.range_name: r for r in market.spread_between(sketches, periods).collect()}
    assert found["2025-01"].n_returns + found["2025-02"].n_returns == 12_000
    for name, first, last in periods:
        ordered = sorted((1000 * (1 + r) - 1000) / 1000 for n, own in returns.items() if first <= day(n) <= last for r in own)
        assert found[name].n_returns == len(ordered)
        for column, q in market.QUANTILES.items():
            assert abs(ordered.index(found[name][column]) + 1 - q * len(ordered)) <= 0.01 * len(ordered)

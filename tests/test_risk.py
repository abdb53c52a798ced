"""Price ranges, snapshot age and similar symbols on rows worked by hand.  All rows are made up for the tests."""

import datetime as dt
import random
import statistics

import pytest

from tickloom.plans import risk
from tickloom.sources.schemas import DAILY_PRICES, MARKET_SNAPSHOTS, TRADES

START = dt.date(2025, 1, 1)


def day(n):
    return START + dt.timedelta(n)


def at(n, hour=0, minute=0):
    return dt.datetime.combine(day(n), dt.time(hour, minute))


def snapshot(when, close, symbol="X"):
    return (symbol, when, when.date(), when.hour, 1.0, 1.0, 1.0, close, 1.0, 1.0, 1, 0.5, 0.5, 0.5, 1, when)


def test_ranges_come_from_answers_known_on_the_base_date(spark):
    # One forecast of 100 a day, two days ahead; the price on day n turns out as 100 + n.
    forecasts = spark.createDataFrame([("X", day(n), 2, day(n + 2), 100.0) for n in range(20)],
                                      "symbol string, base_date date, day_ahead int, prediction_date date, predicted_close double")
    snapshots = [snapshot(at(n, 8), 100.0 + n) for n in range(2, 21)] + [snapshot(at(5, 4), 900.0), snapshot(at(5, 8), float("nan"))]
    found = {r.base_date: r for r in risk.with_price_ranges(
        forecasts, spark.createDataFrame(snapshots, MARKET_SNAPSHOTS)).collect()}
    assert [found[day(n)].n_known for n in range(20)] == [0, 0, *range(1, 19)]
    assert found[day(9)].lower_close is None and found[day(9)].is_inside is None
    # On day 10 the answers of days 2 to 10 are known: 9, so the range spans them all.
    assert (found[day(10)].lower_close, found[day(10)].upper_close) == pytest.approx((102, 110))
    assert found[day(10)].actual_close == 112 and found[day(10)].is_inside is False
    # 18 answers still leave out none; the last forecast's own day has no price.
    assert (found[day(19)].lower_close, found[day(19)].upper_close) == pytest.approx((102, 119))
    assert found[day(19)].actual_close is None and found[day(19)].is_inside is None


def test_trades_meet_the_newest_snapshot_however_old(spark):
    def trade(i, when, price):
        return (i, "X", when, price, 1.0, True, when)

    trades = [trade(1, at(0, 3), 50.0), trade(2, at(0, 4), 101.0), trade(2, at(0, 4), 101.0), trade(3, at(0, 7, 59), 98.0),
              trade(4, at(0, 8), 220.0), trade(5, at(3, 9), 100.0), trade(6, at(3, 9), float("nan")), trade(7, at(3, 9), 0.0)]
    snapshots = [snapshot(at(0, 4), 100.0), snapshot(at(0, 4), 90.0), snapshot(at(0, 8), 200.0), snapshot(at(1, 1), None),
                 snapshot(at(9), 7.0)]
    found = risk.drift_by_age(spark.createDataFrame(trades, TRADES), spark.createDataFrame(snapshots, MARKET_SNAPSHOTS))
    assert sorted(map(tuple, found.collect())) == [
        ("X", 0, 2, pytest.approx(5.5), pytest.approx(10.0)), ("X", 3, 1, pytest.approx(2.0), pytest.approx(2.0)),
        ("X", 73, 1, pytest.approx(50.0), pytest.approx(50.0))]


@pytest.mark.parametrize("per_block", [100, 7])
def test_partners_equal_all_pairs(spark, per_block):
    pick = random.Random(5)
    market = [pick.gauss(0, 0.02) for _ in range(40)]
    returns = {}
    for s in range(30):
        kept = pick.sample(range(40), pick.choice([8, 15, 30, 40]))
        returns[f"S{s}"] = {n: round(pick.random() * market[n] + pick.gauss(0, 0.01), 4) for n in kept}
    returns["same"], returns["copy"] = dict(returns["S3"]), dict(returns["S3"])
    returns["flat"] = {n: 0.01 for n in range(40)}
    returns["flat at first"] = {n: 0.01 if n < 25 else 0.3 for n in range(40)}
    returns["early"] = {n: market[n] for n in range(20)}
    rows = [(s, day(n), 1.0, 9.0, 0.1, 1.0 + r, 1, at(50), at(50)) for s, days in returns.items() for n, r in days.items()]
    bars = spark.createDataFrame(rows + rows[:50], DAILY_PRICES)
    found = risk.most_alike(bars, per_block).collect()

    wanted = set()
    for a, ours in returns.items():
        partners = []
        for b, theirs in returns.items():
            both = sorted(ours.keys() & theirs.keys())
            x, y = ([1.0 + side[n] - 1.0 for n in both] for side in (ours, theirs))
            if a != b and len(both) >= 10 and len(set(x)) > 1 and len(set(y)) > 1:
                partners.append((-round(statistics.correlation(x, y), 6), b, len(both)))
        wanted |= {(a, rank, b, n, -corr) for rank, (corr, b, n) in enumerate(sorted(partners)[:10], 1)}
    assert {tuple(r) for r in found} == wanted
    assert not any({r.symbol, r.other_symbol} == {"early", "flat at first"} for r in found)


def test_no_bars_no_partners(spark):
    assert risk.most_alike(spark.createDataFrame([], DAILY_PRICES)).count() == 0
    empty = risk.drift_by_age(spark.createDataFrame([], TRADES), spark.createDataFrame([], MARKET_SNAPSHOTS))
    assert empty.count() == 0

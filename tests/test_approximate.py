"""Approximate quantiles within their rank tolerance, and model-style outputs."""

import math
import os

import pytest

from tickloom.plans import analysis, classifier, models, trades, walk_forward
from tickloom.plans import forecast as fc
from tickloom.plans.jobs import read_daily_fact
from tickloom.sources.tables import read_table


def _rank_ok(values, q, reported, tol_share):
    values = sorted(values)
    n = len(values)
    tol = max(1, tol_share * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - q * n) <= tol for r in ranks)


def test_trade_size_quantiles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.symbol: r for r in trades.trade_size_quantiles(spark, root).collect()}
    clean = trades.clean_trades(read_table(spark, root, "trades")).collect()
    by_symbol = {}
    for t in clean:
        by_symbol.setdefault(t.symbol, []).append(t.price * t.qty)
    assert set(got) == set(by_symbol)
    for sym, vals in by_symbol.items():
        r = got[sym]
        assert r.n_trades == len(vals)
        assert math.isclose(r.total_notional, math.fsum(vals), rel_tol=1e-9)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(vals, q, v, 0.005), (sym, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_return_quantiles(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    fact = read_daily_fact(spark, root)
    by_label = {}
    for r in fact.collect():
        if r.day_return_pct is not None:
            by_label.setdefault(r.fear_greed_label, []).append(r.day_return_pct)
    got = analysis.return_quantiles_by_sentiment(spark, root).collect()
    assert {r.fear_greed_label for r in got} == set(by_label)
    for r in got:
        vals = by_label[r.fear_greed_label]
        assert r.n_days == len(vals)
        for q, v in [(0.05, r.p05), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)]:
            assert _rank_ok(vals, q, v, 0.01)
    by_symbol = {}
    for r in models.daily_fact_by_key(fact).collect():
        if r.day_return_pct is not None:
            by_symbol.setdefault(r.symbol, []).append(r.day_return_pct)
    for r in analysis.symbol_return_quantiles(spark, root).collect():
        vals = by_symbol[r.symbol]
        assert r.n_days == len(vals)
        for q, v in [(0.01, r.p01), (0.05, r.p05), (0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert _rank_ok(vals, q, v, 0.01)


def test_walk_forward_uses_only_loaded_data(spark, data_dir):
    """Each published base equals the forecast rebuilt from the daily table as
    it stood at publication time."""
    from tickloom.plans import ingest
    root = os.path.join(data_dir, "sf0.01")
    downloads = read_table(spark, root, "bar_downloads")
    published = walk_forward.published_forecasts(downloads).filter("day_ahead = 1").collect()
    assert published
    empty_senti = models.fear_greed_clean(read_table(spark, root, "fear_greed").limit(0))
    for r in published[::15]:
        table = ingest.daily_prices_at(downloads, r.published_at)
        fact = models.daily_fact(models.daily_clean(table), empty_senti)
        rows = fc.with_trailing_mean(fc.eligible_days(fact), 7, name="m").filter(
            f"symbol = '{r.symbol}' AND trade_date = DATE'{r.base_date}'").collect()
        assert len(rows) == 1
        assert rows[0].close_price_usd == pytest.approx(r.base_close)
        assert rows[0].m == pytest.approx(r.avg_return_7d, rel=1e-12)


def test_classifier_learns_a_planted_signal(spark):
    # Made-up series: the next day rises exactly when today's sentiment is high.
    import datetime as dt
    import random
    rnd = random.Random(7)
    rows, close = [], 100.0
    for i in range(300):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        score = rnd.randint(0, 100)
        rows.append((d, score, close))
        close = close * (1.01 if score > 50 else 0.99)
    fact = spark.createDataFrame(
        [("S", d, 100.0, c * 1.02, c * 0.98, c, 10, s, "x", c - 100.0, (c - 100.0) / 100.0,
          0.04, None, None, None, None, dt.datetime(2024, 1, 1)) for d, s, c in rows],
        "symbol string, trade_date date, open_price_usd double, high_price_usd double, "
        "low_price_usd double, close_price_usd double, volume bigint, fear_greed_value int, "
        "fear_greed_label string, day_price_change_usd double, day_return_pct double, "
        "intraday_range_pct double, daily_fetched_at timestamp_ntz, "
        "sentiment_fetched_at timestamp_ntz, daily_loaded_at timestamp_ntz, "
        "sentiment_loaded_at timestamp_ntz, record_updated_at timestamp_ntz")
    preds = classifier.direction_predictions(fact)
    acc = classifier.held_out_accuracy(preds).collect()[0]
    assert acc.n_test >= 50
    assert acc.classifier_hit_rate > 0.9
    splits = {r.split for r in preds.collect()}
    assert splits == {"train", "test", "live"}

"""Hand-worked cases pinning the semantics that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickloom.operators import quality as q
from tickloom.operators.scd2 import empty_history, scd2_apply
from tickloom.operators.upsert import upsert
from tickloom.plans import forecast as fc
from tickloom.plans import ingest, models
from tickloom.sources import payloads as p
from tickloom.sources.schemas import DAILY_PRICES, FEAR_GREED, KLINE_POLLS, MARKET_SNAPSHOTS
from tickloom.functions.columns import buy_pressure, to_ntz

D = dt.date
T = dt.datetime


def day(n):
    return D(2024, 1, 1) + dt.timedelta(days=n - 1)


def daily_rows(closes, loaded=T(2024, 2, 1)):
    return [("X", day(n), 100.0, max(100.0, c), min(100.0, c), c, 1000, loaded, loaded)
            for n, c in closes.items()]


def snapshot(n, hour, close):
    ts = T(2024, 1, n, hour, 0, 0)
    return ("X", ts, day(n), hour, 100.0, 120.0, 80.0, close, 1.0, 100.0, 10, 0.5, 50.0, 0.5,
            1000, ts)


def forecast_for(spark, closes, snaps):
    daily = spark.createDataFrame(daily_rows(closes), DAILY_PRICES)
    senti = spark.createDataFrame([], FEAR_GREED)
    fact = models.daily_fact(models.daily_clean(daily), models.fear_greed_clean(senti))
    intraday = models.intraday_fact(spark.createDataFrame(snaps, MARKET_SNAPSHOTS))
    return fc.forecast_validation(fact, intraday, "2024-01-31 06:00:00")


def test_worked_forecast(spark):
    closes = {n: 101.0 for n in range(1, 8)}
    closes.update({8: 108.0, 10: 90.0})
    snaps = [snapshot(9, 4, 107.0), snapshot(9, 20, 110.0), snapshot(10, 20, 90.0),
             snapshot(11, 20, 90.0), snapshot(12, 4, 95.0), snapshot(12, 20, None)]
    rows = {r.prediction_date.day: r for r in forecast_for(spark, closes, snaps).collect()}
    assert sorted(rows) == list(range(9, 16))
    expect = {
        9: (8, 1, 109.08, 110.0, 0.92, 0.8434, "up", True),
        10: (8, 2, 110.17, 90.0, -20.17, -18.3087, "down", False),
        11: (10, 1, 91.80, 90.0, -1.80, -1.9608, "neutral", False),
    }
    for d, (base, ahead, pred, act, err, pct, adir, match) in expect.items():
        r = rows[d]
        assert (r.base_date.day, r.day_ahead) == (base, ahead)
        assert r.predicted_close == pytest.approx(pred)
        assert r.actual_realtime_close == pytest.approx(act)
        assert r.error_usd == pytest.approx(err)
        assert r.error_pct == pytest.approx(pct)
        assert (r.actual_direction, r.direction_match) == (adir, match)
        assert r.validation_status == "validated_with_realtime"
        assert r.predicted_direction == "up"
    for d, pred in {12: 93.64, 13: 95.51, 14: 97.42, 15: 99.37}.items():
        r = rows[d]
        assert (r.base_date.day, r.day_ahead) == (10, d - 10)
        assert r.predicted_close == pytest.approx(pred)
        assert r.actual_realtime_close is None and r.error_usd is None
        assert r.actual_direction is None and r.direction_match is None
        assert r.validation_status == "forecast_only"
    # The latest snapshot wins even with a NULL close.
    assert rows[12].actual_fetched_at == T(2024, 1, 12, 20)
    assert rows[12].record_updated_at == T(2024, 1, 12, 20)
    assert rows[13].record_updated_at == T(2024, 1, 31, 6)


def test_warm_up_only_gives_no_forecast(spark):
    closes = {n: 101.0 for n in range(1, 8)}
    assert forecast_for(spark, closes, [snapshot(9, 20, 100.0)]).count() == 0


def test_kept_horizons_equal_latest_base_per_date(spark):
    closes = {n: 100.0 + n for n in range(1, 40) if n not in (15, 16, 22, 23, 24)}
    daily = spark.createDataFrame(daily_rows(closes), DAILY_PRICES)
    fact = models.daily_fact(models.daily_clean(daily),
                             models.fear_greed_clean(spark.createDataFrame([], FEAR_GREED)))
    bases = fc.forecast_bases(fc.eligible_days(fact))
    kept = {(r.prediction_date, r.trade_date) for r in fc.kept_horizons(bases).collect()}
    every = fc.all_horizons(bases).collect()
    latest = {}
    for r in every:
        latest[r.prediction_date] = max(latest.get(r.prediction_date, r.trade_date), r.trade_date)
    assert kept == set(latest.items())


def test_forecast_ignores_later_days(spark):
    closes = {n: 100.0 + (n % 5) for n in range(1, 30)}
    snaps = [snapshot(n, 20, 101.0) for n in range(9, 30)]
    full = forecast_for(spark, closes, snaps)
    cut = forecast_for(spark, {n: c for n, c in closes.items() if n <= 20}, snaps)
    cols = ["prediction_date", "day_ahead", "predicted_close"]
    early = {tuple(r) for r in full.filter(F.col("base_date") < day(20)).select(*cols).collect()
             if r.prediction_date <= day(20)}
    early_cut = {tuple(r) for r in cut.filter(F.col("base_date") < day(20)).select(*cols).collect()
                 if r.prediction_date <= day(20)}
    assert early == early_cut


KLINE = '[[1704067200000,"100","112","98","110","8",0,"840",4,"4.4","462"]]'
CAP = '{"market_caps":[[1704067200000,1000.5],[1704081600000,1234.9]]}'
SENTIMENT = ('{"data":[{"value":"71","value_classification":"Greed","timestamp":"1704153600"},'
             '{"value":"40","value_classification":"Fear","timestamp":"1704067200"}]}')


def test_decode_kline_and_features(spark):
    polls = spark.createDataFrame(
        [(1, "X", T(2024, 1, 1, 20, 0, 5, 123456), KLINE, CAP, T(2024, 1, 1, 20, 1)),
         (2, "X", T(2024, 1, 1, 20, 0, 6), "[]", CAP, T(2024, 1, 1, 20, 1)),
         (3, "X", T(2024, 1, 1, 20, 0, 7), '[[1,"2"', CAP, T(2024, 1, 1, 20, 1)),
         (4, "X", T(2024, 1, 1, 20, 0, 8), '{"code":-1,"msg":"bad"}', CAP, T(2024, 1, 1, 20, 1)),
         (5, "X", T(2024, 1, 1, 20, 0, 9), KLINE, '{"market_caps":[]}', T(2024, 1, 1, 20, 1)),
         (6, "X", T(2024, 1, 1, 20, 0, 9), None, CAP, T(2024, 1, 1, 20, 1))],
        KLINE_POLLS)
    decoded = {r.poll_id: r for r in p.decode_polls(polls).collect()}
    assert [decoded[i].reason for i in range(1, 7)] == [
        None, "kline_empty", "kline_invalid", "kline_invalid", "cap_empty", "kline_null"]
    rows = p.snapshot_rows(p.decode_polls(polls), to_ntz("2024-02-01 00:00:00")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.fetched_at == T(2024, 1, 1, 20, 0, 5) and r.snapshot_hour == 20
    assert r.taker_buy_ratio == pytest.approx(0.55) and r.market_cap_usd == 1234
    snap = models.intraday_fact(
        spark.createDataFrame([tuple(getattr(r, c) for c in MARKET_SNAPSHOTS.names)],
                              MARKET_SNAPSHOTS)).collect()[0]
    assert snap.buy_pressure_level == "strong_buy_pressure"
    assert snap.price_spread_usd == pytest.approx(14.0)
    assert snap.snapshot_return_pct == pytest.approx(10.0)
    assert snap.volatility_pct == pytest.approx(14.0)
    assert snap.avg_trade_size_quote == pytest.approx(210.0)
    assert snap.snapshot_direction == "up"


def test_daily_metrics_of_the_same_bar(spark):
    daily = spark.createDataFrame([("X", day(1), 100.0, 112.0, 98.0, 110.0, 8, T(2024, 1, 2),
                                    T(2024, 1, 2))], DAILY_PRICES)
    fact = models.daily_fact(models.daily_clean(daily),
                             models.fear_greed_clean(spark.createDataFrame([], FEAR_GREED)))
    r = fact.collect()[0]
    assert r.day_price_change_usd == pytest.approx(10.0)
    assert r.day_return_pct == pytest.approx(0.1)
    assert r.intraday_range_pct == pytest.approx(14 / 98)
    assert r.record_updated_at == T(2024, 1, 2)


def test_zero_divisors_give_null(spark):
    row = ("X", T(2024, 1, 1, 4), day(1), 4, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0.0, 0.0, None,
           1, None)
    r = models.intraday_fact(spark.createDataFrame([row], MARKET_SNAPSHOTS)).collect()[0]
    assert r.snapshot_return_pct is None and r.volatility_pct is None
    assert r.avg_trade_size_quote is None and r.buy_pressure_level == "strong_sell_pressure"
    assert r.snapshot_direction == "neutral" and r.record_updated_at == T(2024, 1, 1, 4)


def test_buy_pressure_thresholds(spark):
    df = spark.createDataFrame([(0.50,), (0.45,), (0.449999,), (None,)], "r double")
    got = [r[0] for r in df.select(buy_pressure(F.col("r"))).collect()]
    assert got == ["moderate_buy_pressure", "neutral_or_mild_sell_pressure",
                   "strong_sell_pressure", "strong_sell_pressure"]


def test_sentiment_choice_and_fallback(spark):
    responses = spark.createDataFrame(
        [(1, day(1), T(2024, 1, 2, 0, 30), SENTIMENT), (2, day(5), T(2024, 1, 6, 0, 30), SENTIMENT),
         (3, day(6), T(2024, 1, 7), '{"data":[]}'), (4, day(7), T(2024, 1, 8), '{"data":[{"va'),
         (5, day(8), T(2024, 1, 9), None)],
        "request_id bigint, target_date date, fetched_at timestamp_ntz, payload string")
    audit = {r.target_date.day: r for r in
             ingest.sentiment_choices(responses).collect()}
    assert (audit[1].fng_value, audit[1].fng_label, audit[1].item_date) == (40, "Fear", day(1))
    assert (audit[5].fng_value, audit[5].fng_label, audit[5].item_date) == (71, "Greed", day(2))
    assert set(audit) == {1, 5}
    rejects = {r.record_id: r.reason for r in ingest.sentiment_rejects(responses).collect()}
    assert rejects == {3: "data_empty", 4: "payload_invalid", 5: "payload_null"}


def test_upsert_keeps_first_load_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [("X", day(1), 1.0, 1.0, 1.0, 1.0, 1, T(2024, 1, 2), T(2024, 1, 2)),
         ("X", day(1), 1.0, 1.0, 1.0, 1.0, 1, T(2024, 1, 2), None),
         ("Y", day(1), 5.0, 5.0, 5.0, 5.0, 5, T(2024, 1, 2), T(2024, 1, 2))], DAILY_PRICES)
    updates = spark.createDataFrame(
        [("X", day(1), 2.0, 2.0, 2.0, 2.0, 2, T(2024, 1, 3)),
         ("X", day(2), 3.0, 3.0, 3.0, None, 3, T(2024, 1, 3))],
        "symbol string, trade_date date, open double, high double, low double, close double, "
        "volume bigint, fetched_at timestamp_ntz")
    values = ["open", "high", "low", "close", "volume", "fetched_at"]
    clock = to_ntz("2024-02-01 00:00:00")
    once = upsert(target, updates, ["symbol", "trade_date"], values, {"inserted_at": clock})
    rows = sorted(once.collect(), key=lambda r: (r.symbol, r.trade_date, str(r.inserted_at)))
    assert [(r.symbol, r.trade_date.day, r.close, r.inserted_at) for r in rows] == [
        ("X", 1, 2.0, T(2024, 1, 2)), ("X", 1, 2.0, None), ("X", 2, None, T(2024, 2, 1)),
        ("Y", 1, 5.0, T(2024, 1, 2))]
    twice = upsert(spark.createDataFrame(once.collect(), DAILY_PRICES), updates,
                   ["symbol", "trade_date"], values, {"inserted_at": clock})
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, rows), key=str)


def _fact(spark, daily, senti):
    return models.daily_fact_by_key(models.daily_fact(
        models.daily_clean(spark.createDataFrame(daily, DAILY_PRICES)),
        models.fear_greed_clean(spark.createDataFrame(senti, FEAR_GREED))))


def test_history_scenario(spark):
    t = {i: T(2024, 2, i) for i in range(1, 7)}
    a = ("X", day(1), 1.0, 1.0, 1.0, 1.0, 1, t[1], t[1])
    b = ("X", day(2), 1.0, 1.0, 1.0, 1.0, 1, t[1], t[1])
    a2 = ("X", day(1), 1.0, 1.0, 1.0, 9.0, 1, t[2], t[1])
    senti_a = [(day(1), 50, "Neutral", t[3], t[3])]
    b6 = ("X", day(2), 1.0, 1.0, 1.0, 1.0, 1, t[6], t[6])
    runs = [(t[1], [a, b], []), (t[2], [a2, b], []), (t[3], [a2, b], senti_a),
            (t[4], [a2], senti_a), (t[5], [a2], senti_a), (t[6], [a2, b6], senti_a)]
    history = None
    snapshots = []
    for clock, daily, senti in runs:
        cur = _fact(spark, daily, senti)
        if history is None:
            history = empty_history(cur)
        history = spark.createDataFrame(
            scd2_apply(history, cur, ["symbol", "trade_date"], "record_updated_at",
                       clock).collect(), history.schema)
        snapshots.append(sorted((r.trade_date.day, r.valid_from, r.valid_to)
                                for r in history.collect()))
    assert snapshots[0] == [(1, t[1], None), (2, t[1], None)]
    assert snapshots[1] == snapshots[0]
    assert snapshots[2] == [(1, t[1], t[3]), (1, t[3], None), (2, t[1], None)]
    assert snapshots[3] == [(1, t[1], t[3]), (1, t[3], None), (2, t[1], t[4])]
    assert snapshots[4] == snapshots[3]
    assert snapshots[5] == [(1, t[1], t[3]), (1, t[3], None), (2, t[1], t[4]), (2, t[6], None)]
    ids = [r.scd_id for r in history.collect()]
    assert len(set(ids)) == len(ids) and all(len(i) == 32 for i in ids)


def test_quality_rules(spark):
    daily = spark.createDataFrame(
        [("X", day(1), 0.0, 1.0, 1.0, 1.0), ("X", day(2), 2.0, 1.0, 1.0, 2.0),
         ("X", day(3), 1.0, 3.0, 2.0, 2.0), ("X", day(4), 2.0, 2.0, 2.0, 2.0),
         ("X", day(5), 2.0, None, 1.0, 2.0), ("Y", day(4), 2.0, 2.0, 2.0, 2.0),
         ("X", day(4), 2.0, 2.0, 2.0, 2.0), (None, None, 2.0, 2.0, 2.0, 2.0),
         (None, None, 2.0, 2.0, 2.0, 2.0)],
        "symbol string, trade_date date, open double, high double, low double, close double")
    flagged = {r.trade_date.day for r in daily.filter(q.ohlc_violation()).collect()}
    assert flagged == {1, 2, 3}
    dupes = {(r.symbol, r.trade_date.day, r.occurrences)
             for r in q.check_unique(daily, ["symbol", "trade_date"]).collect()}
    assert dupes == {("X", 4, 2)}
    labels = spark.createDataFrame([("fear",), ("Fear",), ("Fear ",), (None,)], "l string")
    assert {r.l for r in q.check_accepted_values(labels, "l", ["Fear"]).collect()} == {
        "fear", "Fear "}
    scores = spark.createDataFrame([(-1,), (101,), (0,), (100,), (None,)], "v int")
    assert {r.v for r in scores.filter(q.range_violation("v", 0, 100)).collect()} == {-1, 101}


@pytest.mark.parametrize("age,status", [(36 * 3600, "pass"), (36 * 3600 + 1, "warn"),
                                        (72 * 3600, "warn"), (72 * 3600 + 1, "error")])
def test_freshness_limits(spark, age, status):
    as_of = T(2024, 3, 1)
    df = spark.createDataFrame([(as_of - dt.timedelta(seconds=age),)], "fetched_at timestamp_ntz")
    r = q.freshness(df, "s", "fetched_at", 36, 72, "2024-03-01 00:00:00").collect()[0]
    assert (r.age_seconds, r.status) == (age, status)


def test_empty_source_is_an_error(spark):
    df = spark.createDataFrame([], "fetched_at timestamp_ntz")
    r = q.freshness(df, "s", "fetched_at", 36, 72, "2024-03-01 00:00:00").collect()[0]
    assert r.max_fetched_at is None and r.status == "error"


def test_strict_load_fails_on_a_rejected_record(spark):
    rejects = spark.createDataFrame([("kline_polls", 7, "X", None, "kline_empty")],
                                    "source string, record_id bigint, symbol string, "
                                    "fetched_at timestamp_ntz, reason string")
    with pytest.raises(Exception, match="rejected landed record kline_polls 7"):
        ingest.fail_on_rejects(rejects)
    ingest.fail_on_rejects(rejects.limit(0))


def test_load_creates_an_absent_target(spark, data_dir, tmp_path):
    import os
    import shutil
    root = tmp_path / "landing"
    root.mkdir()
    # Only the download log lands; the daily price table does not exist yet.
    shutil.copy(os.path.join(data_dir, "odd", "bar_downloads.parquet"),
                root / "bar_downloads.parquet")
    out = ingest.load_daily_prices(spark, str(root))
    keys = out.groupBy("symbol", "trade_date").count()
    assert out.count() > 0 and keys.filter("count > 1").count() == 0
    assert out.filter(F.col("inserted_at") != to_ntz("2026-03-01 00:00:00")).count() == 0


def test_reading_without_a_date_is_a_fallback(spark):
    payload = '{"data":[{"value":"55","value_classification":"Greed","timestamp":"soon"}]}'
    responses = spark.createDataFrame(
        [(1, day(3), T(2024, 1, 4), payload)],
        "request_id bigint, target_date date, fetched_at timestamp_ntz, payload string")
    r = ingest.fallback_audit(responses).collect()[0]
    assert (r.fng_value, r.item_date, r.is_fallback, r.days_off) == (55, None, True, None)


def test_wide_provider_frame_becomes_long_bars(spark):
    # Made-up provider frame with one column group per ticker.
    wide = spark.createDataFrame(
        [("2024-01-02", T(2024, 1, 3), 1.0, 2.0, 0.5, 1.5, 10.0, 7.0, 8.0, 6.0, 7.5, 20.0)],
        "Date string, fetched timestamp_ntz, Open_AAA double, High_AAA double, "
        "Low_AAA double, Close_AAA double, Volume_AAA double, BBB_Open double, "
        "BBB_High double, BBB_Low double, BBB_Close double, BBB_Volume double")
    long = {r.symbol: r for r in p.bars_from_wide(wide, "Date", "fetched").collect()}
    assert set(long) == {"AAA", "BBB"}
    assert (long["AAA"].open, long["AAA"].close, long["AAA"].volume) == (1.0, 1.5, 10.0)
    assert (long["BBB"].high, long["BBB"].low, long["BBB"].bar_date) == (8.0, 6.0, "2024-01-02")
    decoded = p.decode_bar_downloads(p.bars_from_wide(wide, "Date", "fetched")
                                     .withColumn("download_id", F.lit(1)))
    assert decoded.filter(F.col("reason").isNotNull()).count() == 0


def test_snapshot_load_is_idempotent(spark, data_dir, tmp_path):
    import os
    root = os.path.join(data_dir, "odd")
    location = str(tmp_path)
    first = ingest.load_market_snapshots(spark, root, location=location).count()
    again = ingest.load_market_snapshots(spark, root, location=location)
    assert again.count() == first
    assert again.groupBy("poll_id").count().filter("count > 1").count() == 0

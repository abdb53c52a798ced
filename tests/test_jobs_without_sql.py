"""Jobs with no plain-SQL statement, checked against brute force or their rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickloom.plans import history, quality_jobs, walk_forward

AS_OF_1 = dt.datetime(2026, 3, 1)
AS_OF_2 = dt.datetime(2026, 3, 2)


def test_walk_forward_accuracy_matches_its_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = walk_forward.walk_forward_forecast(spark, root).collect()
    got = {(r.symbol, r.day_ahead): r for r in walk_forward.walk_forward_accuracy(spark, root)
           .collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r.symbol, r.day_ahead), []).append(r)
    assert set(got) == set(groups)
    for key, members in groups.items():
        valid = [m for m in members if m.actual_close is not None]
        g = got[key]
        assert (g.n_forecasts, g.n_validated) == (len(members), len(valid))
        errs = [abs(m.actual_close - m.predicted_close) for m in valid]
        assert g.mae_usd == pytest.approx(sum(errs) / len(errs))
        hits = [1.0 if m.direction_match else 0.0 for m in valid]
        assert g.direction_hit_rate == pytest.approx(sum(hits) / len(hits))


def test_forecast_history_versions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = history.forecast_history(spark, root).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.symbol, r.prediction_date), []).append(r)
    assert len({r.scd_id for r in rows}) == len(rows)
    for versions in by_key.values():
        versions.sort(key=lambda v: v.valid_from)
        opened = [v for v in versions if v.valid_to is None]
        assert len(opened) == 1
        if versions[-1].actual_fetched_at is not None:
            # Scored rows keep one version from the actual's fetch time.
            assert len(versions) == 1
            assert versions[0].valid_from == versions[0].actual_fetched_at
        else:
            # Unscored rows are re-stamped by every rebuild: two versions.
            assert [(v.valid_from, v.valid_to) for v in versions] == [
                (AS_OF_1, AS_OF_2), (AS_OF_2, None)]
            assert [v.model_created_at for v in versions] == [AS_OF_1, AS_OF_2]


def test_intraday_history_is_one_open_version_per_key(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    hist = history.intraday_fact_history(spark, root)
    assert hist.filter(F.col("valid_to").isNotNull()).count() == 0
    assert hist.groupBy("symbol", "fetched_at").count().filter("count > 1").count() == 0
    assert hist.filter(F.col("valid_from") != F.col("record_updated_at")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nightly_build_follows_the_test_results(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    report = quality_jobs.data_test_report(spark, root).collect()
    failed = {}
    for r in report:
        failed[r.relation] = failed.get(r.relation, 0) + (r.status == "fail")
    build = {r.relation: r for r in quality_jobs.nightly_model_build(spark, root).collect()}
    built = {"daily_prices", "fear_greed", "market_snapshots"}
    for name, inputs in quality_jobs.BUILD_ORDER:
        ok = all(i in built and failed[i] == 0 for i in inputs)
        r = build[name]
        if ok:
            built.add(name)
            assert r.status == "built" and r.failed_tests == failed[name]
            assert r.row_count is not None
        else:
            assert (r.status, r.row_count, r.failed_tests) == ("skipped", None, None)


def test_nightly_build_builds_everything_on_clean_tables(spark, data_dir, tmp_path):
    """Tables cleaned here for the test: one row per key, valid labels and
    prices; every relation is then built and passes its tests."""
    from tickloom.functions.columns import SENTIMENT_LABELS
    from tickloom.operators.quality import ohlc_violation, range_violation
    from tickloom.sources.tables import read_table
    src = os.path.join(data_dir, "sf0.01")
    root = str(tmp_path)
    daily = (read_table(spark, src, "daily_prices").filter(~ohlc_violation())
             .filter(F.col("close").isNotNull()).dropDuplicates(["symbol", "trade_date"]))
    senti = (read_table(spark, src, "fear_greed")
             .filter(F.col("fng_label").isin(*SENTIMENT_LABELS))
             .filter(~range_violation("fng_value", 0, 100))
             .dropDuplicates(["sentiment_date"]))
    snaps = (read_table(spark, src, "market_snapshots").filter(F.col("close").isNotNull())
             .dropDuplicates(["symbol", "fetched_at"]))
    for name, df in [("daily_prices", daily), ("fear_greed", senti), ("market_snapshots", snaps)]:
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    build = {r.relation: r for r in quality_jobs.nightly_model_build(spark, root).collect()}
    assert {r.status for r in build.values()} == {"built"}
    assert all(r.failed_tests == 0 and r.row_count > 0 for r in build.values())
    assert build["daily_clean"].row_count == daily.count()


def _brute_force_forecasts(bars):
    """{(symbol, base_date, day_ahead): predicted close} from one bar per day."""
    import math
    out = {}
    for symbol, rows in bars.groupby("symbol"):
        rows = rows.sort_values("trade_date")
        rows = rows[rows["open"] != 0]
        rets = list((rows["close"] - rows["open"]) / rows["open"])
        dates, closes = list(rows["trade_date"]), list(rows["close"])
        for i in range(7, len(rows)):
            m = sum(rets[i - 7:i]) / 7
            for k in range(1, 6):
                out[(symbol, dates[i], k)] = closes[i] * math.pow(1 + m, k)
    return out


def test_correction_impact_matches_brute_force(spark, data_dir):
    from tickloom.plans import ingest
    root = os.path.join(data_dir, "sf0.01")
    bars = ingest.valid_bars(spark.read.parquet(os.path.join(root, "bar_downloads.parquet")))
    pdf = bars.toPandas().sort_values(["fetched_at", "download_id"])
    first = pdf.groupby(["symbol", "trade_date"], as_index=False).first()
    latest = pdf.groupby(["symbol", "trade_date"], as_index=False).last()
    a, b = _brute_force_forecasts(first), _brute_force_forecasts(latest)
    got = {r.symbol: r for r in walk_forward.correction_impact(spark, root).collect()}
    for symbol in got:
        keys = [k for k in a if k[0] == symbol and k in b]
        changes = [abs(b[k] - a[k]) / a[k] * 100 for k in keys]
        assert got[symbol].n_forecasts == len(keys)
        assert got[symbol].mean_abs_change_pct == pytest.approx(sum(changes) / len(changes),
                                                                rel=1e-6)
        assert got[symbol].max_abs_change_pct == pytest.approx(max(changes), rel=1e-6)

"""Physical-plan properties that matter at scale."""

import os

from tickloom.plans import jobs, trades


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_has_no_nested_loop_or_python(spark, data_dir):
    plan = _plan(jobs.read_forecast(spark, os.path.join(data_dir, "sf0.01")))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan
    # The per-symbol window is partitioned, never a single partition.
    assert "SinglePartition" not in plan


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(jobs.recent_price_trend(spark, root))
    assert "ReadSchema: struct<symbol:string,trade_date:date,close:double>" in plan
    plan = _plan(trades.trade_daily_bars(spark, root))
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_trade_bars_aggregate_partially_before_shuffle(spark, data_dir):
    plan = _plan(trades.trade_daily_bars(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("Aggregate") >= 4


def test_command_line_runs_a_job(data_dir, tmp_path):
    import subprocess
    import sys
    out = tmp_path / "kpis"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "tickloom", "market_kpis", os.path.join(data_dir, "sf0.001"),
         "--out", str(out)], cwd=repo, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(p.suffix == ".parquet" for p in out.iterdir())


def test_forecast_series_is_shuffled_once(spark, data_dir):
    """The daily series is hashed by symbol once; the per-day dedupe and the
    per-symbol windows reuse that partitioning."""
    import re
    plan = _plan(jobs.read_forecast(spark, os.path.join(data_dir, "sf0.01")))
    assert not re.search(r"Exchange hashpartitioning\(symbol#\d+, trade_date#", plan)
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1

"""Runs that continue from one another.  All landed records are made up for the tests."""

import datetime as dt
import json

from tickloom.operators.scd2 import empty_history, scd2_apply
from tickloom.plans import ingest, jobs, schedule
from tickloom.sources.schemas import BAR_DOWNLOADS, FNG_RESPONSES, KLINE_POLLS, MARKET_SNAPSHOTS
from tickloom.sources.tables import read_published

T = dt.datetime


def poll(poll_id, fetched, landed, payload=None):
    kline = [[0, "10", "12", "9", "11", "5", 0, "55", 7, "2", "22", "0"]]
    return (poll_id, "X", fetched, payload or json.dumps(kline), '{"market_caps": [[1, 1000]]}', landed)


def land(spark, root):
    """Ten days of bars, of which the last is corrected later; sentiment; one poll that lands two days late."""
    bars = [(n, "X", f"2025-01-{n:02}", 10.0, 20.0, 5.0, 10.0 + n, 100.0, T(2025, 1, n + 1)) for n in range(1, 11)]
    bars += [(11, "X", "2025-01-10", 10.0, 20.0, 5.0, 99.0, 100.0, T(2025, 1, 20)),
             (12, "X", "no date", 1.0, 1.0, 1.0, 1.0, 1.0, T(2025, 1, 3)), (13, "X", "2025-01-11", 1.0, 1.0, 1.0, None, 1.0, T(2025, 1, 21))]
    item = {"value": "50", "value_classification": "Neutral", "timestamp": "1736380800"}
    answers = [(1, dt.date(2025, 1, 9), T(2025, 1, 10), json.dumps({"data": [item]})),
               (2, dt.date(2025, 1, 10), T(2025, 1, 19), json.dumps({"data": [item]}))]
    polls = [poll(1, T(2025, 1, 11, 4), T(2025, 1, 11, 4)), poll(2, T(2025, 1, 12, 4), T(2025, 1, 18)),
             poll(1, T(2025, 1, 11, 4), T(2025, 1, 18)), poll(3, T(2025, 1, 13, 4), T(2025, 1, 18), "[]")]
    for name, rows, schema in (("bar_downloads", bars, BAR_DOWNLOADS), ("fng_responses", answers, FNG_RESPONSES),
                               ("kline_polls", polls, KLINE_POLLS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_each_run_takes_only_what_came_since_the_last(spark, tmp_path):
    root, location = str(tmp_path / "landed"), str(tmp_path / "tables")
    land(spark, root)
    first, second = "2025-01-15 02:00:00", "2025-02-01 02:00:00"
    log = schedule.scheduled_runs(spark, root, [first, second], location)
    sizes = {(str(r.run_at), r.relation): (r.row_count, r.open_versions) for r in log.collect()}
    assert {name: size for (at, name), size in sizes.items() if at == first} == {
        "daily_prices": (10, None), "fear_greed": (1, None), "market_snapshots": (1, None), "daily_fact": (10, None),
        "intraday_fact": (1, None), "forecast_validation": (7, None), "daily_fact_history": (10, 10),
        "intraday_fact_history": (1, 1), "forecast_history": (7, 7)}
    # Day 10 got its sentiment only in the second run, which opens a version; all forecasts
    # without a snapshot are stamped anew, and one got its late snapshot.
    assert {name: size for (at, name), size in sizes.items() if at == second} == {
        "daily_prices": (10, None), "fear_greed": (2, None), "market_snapshots": (2, None), "daily_fact": (10, None),
        "intraday_fact": (2, None), "forecast_validation": (7, None), "daily_fact_history": (11, 10),
        "intraday_fact_history": (2, 2), "forecast_history": (12, 7)}
    bars = {r.trade_date.day: r for r in read_published(spark, location, "daily_prices").collect()}
    assert bars[10].close == 99.0 and bars[10].inserted_at == T(2025, 1, 15, 2)
    rejects = {r.record_id: r.reason for r in read_published(spark, location, "bar_downloads_quarantine").collect()}
    assert rejects == {12: "bad_date", 13: "missing_value"}

    def tables():
        return {name: sorted(map(str, read_published(spark, location, name).collect()))
                for name in ("daily_prices", "market_snapshots", "daily_fact_history", "forecast_history", "run_log")}

    before = tables()
    schedule.scheduled_run(spark, root, location, second)
    assert tables() == before


def test_the_first_load_keeps_existing_snapshots(spark, tmp_path):
    root, location = str(tmp_path / "landed"), str(tmp_path / "tables")
    land(spark, root)
    at = T(2025, 1, 5, 8)
    old = ("X", at, at.date(), 8, 10.0, 20.0, 5.0, 15.0, 1.0, 100.0, 10, 0.5, 50.0, 0.5, 1000, at)
    spark.createDataFrame([old], MARKET_SNAPSHOTS).write.parquet(f"{root}/market_snapshots.parquet")
    for _ in range(2):
        loaded = ingest.load_market_snapshots(spark, root, location=location)
        assert sorted(r.poll_id for r in loaded.collect()) == [1, 2]
        assert jobs.read_intraday_fact(spark, root, location).count() == 3


def test_of_several_open_versions_the_latest_start_stays_open(spark):
    current = spark.createDataFrame([("X", 1, T(2025, 1, 9))], "symbol string, v int, updated timestamp_ntz")
    versions = [("X", 1, T(2025, 1, 1), "a", T(2025, 1, 9), T(2025, 1, 1), None),
                ("X", 2, T(2025, 1, 1), "b", T(2025, 1, 8), T(2025, 1, 3), None)]
    prior = spark.createDataFrame(versions, empty_history(current).schema)
    found = {r.scd_id: r for r in scd2_apply(prior, current, ["symbol"], "updated", "2025-02-01 00:00:00").collect()}
    assert found.pop("a").valid_to == T(2025, 1, 3) and found.pop("b").valid_to == T(2025, 1, 9)
    assert [r.valid_to for r in found.values()] == [None]

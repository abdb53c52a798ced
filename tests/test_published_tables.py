"""Tables that one run publishes and the next run continues.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest

from tickloom.__main__ import main
from tickloom.plans import history, ingest, jobs
from tickloom.sources.schemas import BAR_DOWNLOADS, DAILY_PRICES, FEAR_GREED, MARKET_SNAPSHOTS
from tickloom.sources.tables import publish, read_published

T = dt.datetime


def land(spark, root, bars):
    """A landing with one download per (id, day, close)."""
    rows = [(i, "X", day, 10.0, 20.0, 5.0, close, 100.0, T(2025, 2, 1)) for i, day, close in bars]
    spark.createDataFrame(rows, BAR_DOWNLOADS).write.parquet(f"{root}/bar_downloads.parquet")
    return str(root)


def closes(table):
    return {str(r.trade_date): r.close for r in table.collect()}


def test_second_load_keeps_the_first(spark, tmp_path):
    location = str(tmp_path / "tables")
    first = land(spark, tmp_path / "a", [(1, "2025-01-01", 11.0), (2, "2025-01-02", 12.0)])
    second = land(spark, tmp_path / "b", [(3, "2025-01-02", 13.0), (4, "2025-01-03", 14.0)])
    ingest.load_daily_prices(spark, first, "2025-02-02 00:00:00", location=location)
    table = ingest.load_daily_prices(spark, second, "2025-02-03 00:00:00", location=location)
    assert closes(table) == {"2025-01-01": 11.0, "2025-01-02": 13.0, "2025-01-03": 14.0}
    loaded = {str(r.trade_date): r.inserted_at for r in table.collect()}
    assert loaded["2025-01-02"] == T(2025, 2, 2) and loaded["2025-01-03"] == T(2025, 2, 3)


def test_interrupted_write_leaves_the_old_version(spark, tmp_path):
    location = str(tmp_path)
    publish(spark.range(3), spark, "numbers", location)
    (tmp_path / "numbers" / "v=2").mkdir()
    assert read_published(spark, location, "numbers").count() == 3
    publish(spark.range(5), spark, "numbers", location)
    assert read_published(spark, location, "numbers").count() == 5
    assert read_published(spark, location, "absent") is None


def test_histories_and_forecast_continue(spark, tmp_path):
    root, location = str(tmp_path / "raw"), str(tmp_path / "tables")
    at = T(2025, 1, 1, 8)
    snapshot = ("X", at, at.date(), 8, 10.0, 20.0, 5.0, 15.0, 1.0, 100.0, 10, 0.5, 50.0, 0.5, 1000, at)
    spark.createDataFrame([snapshot], MARKET_SNAPSHOTS).write.parquet(f"{root}/market_snapshots.parquet")
    history.intraday_fact_history(spark, root, ["2025-01-02 00:00:00"], location)
    # The row has left the source by the second run, which closes its version.
    spark.createDataFrame([], MARKET_SNAPSHOTS).write.parquet(f"{tmp_path}/later/market_snapshots.parquet")
    rows = history.intraday_fact_history(
        spark, f"{tmp_path}/later", ["2025-01-03 00:00:00"], location).collect()
    assert [r.valid_to for r in rows] == [T(2025, 1, 3)]

    day = ("X", at.date(), 10.0, 20.0, 5.0, 15.0, 100, at, at)
    spark.createDataFrame([day], DAILY_PRICES).write.parquet(f"{root}/daily_prices.parquet")
    spark.createDataFrame([], FEAR_GREED).write.parquet(f"{root}/fear_greed.parquet")
    for run in ("2025-01-02 00:00:00", "2025-01-03 00:00:00"):
        assert history.daily_fact_history(spark, root, run, location).count() == 1
    jobs.build_forecast_validation(spark, root, location=location)
    assert read_published(spark, location, "daily_fact").count() == 1
    assert read_published(spark, location, "forecast_validation").count() == 0


def test_command_line_backfills_a_chosen_week(spark, tmp_path):
    root = land(spark, tmp_path / "raw", [(1, "2025-01-01", 11.0), (2, "2025-01-09", 12.0)])
    location = str(tmp_path / "tables")
    main(["backfill_daily_prices", root, "--location", location, "--as-of", "2025-03-04 05:06:07",
          "--start", "2025-01-06", "--end", "2025-01-13"])
    rows = read_published(spark, location, "daily_prices").collect()
    assert [(str(r.trade_date), r.inserted_at) for r in rows] == [("2025-01-09", T(2025, 3, 4, 5, 6, 7))]
    with pytest.raises(SystemExit, match="location"):
        main(["sentiment_trend", root, "--location", location])

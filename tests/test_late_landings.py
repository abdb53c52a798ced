"""Streams keep records whose own time stamps run backwards.  All records are made up for the test."""

import datetime as dt
import os
import time

from tickloom.plans import trades as tp
from tickloom.sources.schemas import KLINE_POLLS, MARKET_SNAPSHOTS, TRADES
from tickloom.streaming import loads, trades
from tickloom.streaming.common import KeyedDeltaTable

NOON = dt.datetime(2025, 3, 1, 12)


def test_a_file_stamped_hours_earlier_keeps_its_trades(spark, tmp_path):
    stamps = [(1, NOON), (2, NOON + dt.timedelta(hours=2)), (3, NOON + dt.timedelta(hours=3)),
              (4, NOON - dt.timedelta(hours=6)), (1, NOON)]
    for trade_id, received in stamps:
        spark.createDataFrame([(trade_id, "ABCD-USD", NOON, 1.0, 1.0, True, received)], TRADES) \
            .coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    trades.stream_trades_dedup(spark, str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "state"))
    assert sorted(r["trade_id"] for r in spark.read.parquet(str(tmp_path / "sink")).collect()) == [1, 2, 3, 4]


def test_a_file_written_hours_ago_and_moved_in_later_keeps_its_trades(spark, tmp_path):
    landing, paths = tmp_path / "landing", [str(tmp_path / name) for name in ("landing", "sink", "state")]

    def land(trade_id, hours_old):
        before = set(landing.glob("*.parquet"))
        spark.createDataFrame([(trade_id, "ABCD-USD", NOON, 1.0, 1.0, True, NOON)], TRADES) \
            .coalesce(1).write.mode("append").parquet(paths[0])
        for path in set(landing.glob("*.parquet")) - before:
            os.utime(path, (time.time() - 3600 * hours_old,) * 2)

    land(1, 0)
    land(2, 0)
    trades.stream_trades_dedup(spark, *paths)
    land(3, 300)
    land(1, 2)
    trades.stream_trades_dedup(spark, *paths)
    assert sorted(r["trade_id"] for r in spark.read.parquet(paths[1]).collect()) == [1, 2, 3]
    state = list((tmp_path / "state" / "state").rglob("*.zip"))
    assert state, "the state isn't kept by RocksDB"


def test_live_rows_count_a_trade_that_comes_ten_days_late(spark, tmp_path):
    landing = str(tmp_path / "landing")

    def land(*rows):
        trades_landed = [(i, "ABCD-USD", NOON + dt.timedelta(days=day, hours=hour), price, 1.0, True, NOON)
                         for i, day, hour, price in rows]
        spark.createDataFrame(trades_landed, TRADES).coalesce(1).write.mode("append").parquet(landing)

    def check():
        for stream, batch, name in ((trades.stream_trade_daily_bars, tp.daily_bars, "bars"),
                                    (trades.stream_trade_day_to_date, tp.day_to_date_candles, "candles")):
            live = stream(spark, landing, str(tmp_path / name), str(tmp_path / f"{name}-state")).current()
            wanted = batch(spark.read.schema(TRADES).parquet(landing)).select(*live.columns)
            assert sorted(map(tuple, live.collect())) == sorted(map(tuple, wanted.collect()))

    land((1, 0, 0, 5.0), (2, 0, 1, 6.0), (9, -20, 0, 1.0))
    land((3, 10, 0, 7.0))
    land((4, 0, 2, 9.0), (1, 0, 0, 5.0), (5, 10, 1, 8.0))
    check()
    land((6, 0, -1, 2.0), (7, 6, 0, 3.0), (8, 7, 0, 4.0))
    check()
    late = trades.read_late_trades(spark, str(tmp_path / "bars"))
    assert {r["trade_id"] for r in late.collect()} == {1, 4, 6, 7}


def test_a_first_batch_of_rejected_polls_leaves_a_readable_sink(spark, tmp_path):
    poll = (1, "ABCD-USD", NOON, "[]", None, NOON)
    spark.createDataFrame([poll], KLINE_POLLS).write.parquet(str(tmp_path / "landing"))
    loads.stream_snapshots(spark, *(str(tmp_path / name) for name in ("landing", "sink", "rejects", "state")))
    assert loads.read_snapshot_sink(spark, str(tmp_path / "sink")).count() == 0
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 1


def test_an_unfinished_base_is_not_read(spark, tmp_path):
    table = KeyedDeltaTable(spark, str(tmp_path), ["symbol", "fetched_at"], MARKET_SNAPSHOTS)
    row = {name: None for name in MARKET_SNAPSHOTS.names} | {"symbol": "ABCD-USD", "fetched_at": NOON}
    table.write(spark.createDataFrame([row], MARKET_SNAPSHOTS), 0)
    (tmp_path / "base" / "v=0").mkdir(parents=True)
    assert table.current().count() == 1


def test_files_read_together_do_not_make_each_other_late(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for day in (0, 10, 20, 30):
        row = (day, "ABCD-USD", NOON + dt.timedelta(days=day), 1.0 + day, 1.0, True, NOON)
        spark.createDataFrame([row], TRADES).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.01)
    live = trades.stream_trade_daily_bars(spark, landing, str(tmp_path / "bars"), str(tmp_path / "state"), 4)
    assert live.current().count() == 4
    assert trades.read_late_trades(spark, str(tmp_path / "bars")).count() == 0


def test_a_batch_of_snapshots_writes_one_file_per_day(spark, tmp_path):
    kline = '[[1, "1", "2", "1", "2", "5", 9, "9", 3, "1", "2", "0"]]'
    polls = [(i, "ABCD-USD", NOON + dt.timedelta(days=i % 3), kline, '{"market_caps": [[1, 2]]}', NOON)
             for i in range(60)]
    spark.createDataFrame(polls, KLINE_POLLS).coalesce(1).write.parquet(str(tmp_path / "landing"))
    loads.stream_snapshots(spark, *(str(tmp_path / name) for name in ("landing", "sink", "rejects", "state")))
    assert loads.read_snapshot_sink(spark, str(tmp_path / "sink")).count() == 60
    assert len(list((tmp_path / "sink").glob("batch_id=0/snapshot_date=*/*.parquet"))) == 3

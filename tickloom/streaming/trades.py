"""Streaming views of the trade feed: exactly-once trades and live bars.

Live bars and candles hold state for recent days only.  A trade for a day whose
state was released goes to a table of late trades, and its day is rebuilt from all
landed trades.  So landed files must stay for as long as trades of their days can
still arrive.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions.columns import utc_instant
from tickloom.plans import trades as tp
from tickloom.sources.schemas import TRADES
from tickloom.sources.tables import table_exists
from tickloom.streaming.common import (
    KeyedDeltaTable, arrival_time, once_per_batch, read_landing, run_available,
)

# Re-delivered trades are read within this much time of the first copy, which must
# cover any stop of the stream.
REDELIVERY_WINDOW = "7 days"
# A day's state is kept until a trade this many days younger than the day's end has come.
LATENESS_DAYS = 4


def stream_trades_dedup(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        files_per_batch: int = 1):
    """One row per trade_id, through the exactly-once file sink.

    The dedupe watermark is on the time a trade was read, not on a time stamped in
    its file or its record, so a trade is never dropped for carrying an old stamp;
    the state of an id is released a window after its first copy.
    """
    trades = read_landing(spark, landing, TRADES, files_per_batch)
    unique = (trades.withColumn("_arrival", arrival_time())
              .withWatermark("_arrival", REDELIVERY_WINDOW)
              .dropDuplicatesWithinWatermark(["trade_id"])
              .drop("_arrival"))
    writer = (unique.writeStream.format("parquet").option("path", sink)
              .outputMode("append"))
    return run_available(writer, checkpoint)


def _day_end() -> Column:
    """The end of a trade's day: a day is open to all its trades or to none."""
    return utc_instant(F.date_add(F.to_date("ts"), 1).cast("timestamp_ntz"))


def _event_time_trades(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    """Trades of open days, with re-deliveries dropped and NaN prices left out."""
    trades = read_landing(spark, landing, TRADES, files_per_batch)
    return (trades.withColumn("_day_end", _day_end())
            .withWatermark("_day_end", f"{LATENESS_DAYS} days")
            .dropDuplicatesWithinWatermark(["trade_id"])
            .filter(~F.isnan("price")))


def read_late_trades(spark: SparkSession, table_path: str) -> DataFrame:
    """The trades that came after their day was closed, with re-deliveries."""
    if not table_exists(spark, f"{table_path}/late_trades"):
        return spark.createDataFrame([], TRADES)
    return spark.read.schema(TRADES).parquet(f"{table_path}/late_trades/*")


def _rebuild_late_days(spark: SparkSession, landing: str, table: KeyedDeltaTable, checkpoint: str,
                       files_per_batch: int, date: str, build) -> None:
    """Keep trades of closed days in a table of their own, and rebuild those days with ``build``.

    Files come in the same order as for the live rows, so a day counts as closed
    here no later than there and no trade is missed.
    """
    rebuilt = KeyedDeltaTable(spark, f"{table.path}/rebuilt", table.keys, table.schema)

    def batch(df: DataFrame, batch_id: int) -> None:
        day = F.unix_date(F.to_date("ts"))
        files = df.groupBy("_file", "_written").agg(F.max(day).alias("day")).orderBy("_written").collect()
        newest = None
        if batch_id:
            newest = spark.read.schema("day int").parquet(f"{table.path}/newest_day/{batch_id - 1}").first()["day"]
        # A trade is late by the days in earlier files only, as its own file is read at once.
        # Of files written at the same moment, each may have been read first.
        earlier = []
        for _, tied in groupby(files, key=lambda f: f["_written"]):
            tied = list(tied)
            for file in tied:
                days = [newest, *(f["day"] for f in tied if f is not file)]
                earlier.append((file["_file"], max((d for d in days if d is not None), default=None)))
            newest = max(d for d in (newest, *(f["day"] for f in tied)) if d is not None)
        spark.createDataFrame([(newest,)], "day int").coalesce(1).write.mode("overwrite").parquet(
            f"{table.path}/newest_day/{batch_id}")
        before = df.sparkSession.createDataFrame(earlier, "_file string, _before int")
        late = (df.join(F.broadcast(before), "_file")
                .filter(day <= F.col("_before") - LATENESS_DAYS).select(*TRADES.names))
        if late.isEmpty():
            return
        late.write.mode("overwrite").parquet(f"{table.path}/late_trades/{batch_id}")
        touched = late.select("symbol", F.to_date("ts").alias(date)).distinct()
        first, last = touched.agg(F.min(date), F.max(date)).first()
        landed = spark.read.schema(TRADES).parquet(landing).filter(
            (F.col("ts") >= F.lit(first).cast("timestamp_ntz"))
            & (F.col("ts") < F.date_add(F.lit(last), 1).cast("timestamp_ntz")))
        days = landed.withColumn(date, F.to_date("ts")).join(touched, ["symbol", date], "left_semi")
        rebuilt.write(build(days).select(*table.schema.names), batch_id)

    trades = read_landing(spark, landing, TRADES, files_per_batch).select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_written"))
    run_available(trades.writeStream.foreachBatch(once_per_batch(batch)), f"{checkpoint}/late_trades")


class LiveTable(KeyedDeltaTable):
    """Live rows, of which those of closed days are replaced by their rebuilt ones."""

    def current(self) -> DataFrame:
        if not table_exists(self.spark, f"{self.path}/rebuilt"):
            return super().current()
        rebuilt = KeyedDeltaTable(self.spark, f"{self.path}/rebuilt", self.keys, self.schema).current()
        return super().current().join(rebuilt, self.keys, "left_anti").unionByName(rebuilt)


def _replace_rows(table: KeyedDeltaTable, batch_id: int, updated: DataFrame) -> None:
    """Record the bars a batch changed; they replace those keys on read."""
    if not updated.isEmpty():
        table.write(updated, batch_id)


BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "volume_base",
                                                  "volume_quote"]],
    T.StructField("trade_count", T.LongType()), T.StructField("taker_buy_base", T.DoubleType()),
    T.StructField("taker_buy_ratio", T.DoubleType())])


def stream_trade_daily_bars(spark: SparkSession, landing: str, table_path: str,
                            checkpoint: str, files_per_batch: int = 1) -> KeyedDeltaTable:
    """Daily bars kept up to date from the feed.

    The aggregation state lives in the checkpoint, one entry per (symbol,
    day), and is released once the watermark passes the day; each batch
    emits the bars it changed, which are written as that batch's delta and
    replace those rows of the result table on read.
    """
    trades = _event_time_trades(spark, landing, files_per_batch)
    bars = (trades.withColumn("trade_date", F.to_date("ts"))
            .groupBy("symbol", "trade_date", "_day_end")
            .agg(*tp.bar_aggregates()))
    keys = ["symbol", "trade_date"]
    table = LiveTable(spark, table_path, keys, BAR_SCHEMA)

    def batch(df: DataFrame, batch_id: int) -> None:
        updated = df.select(*keys, "open", "high", "low", "close", "volume_base", "volume_quote",
                            "trade_count", "taker_buy_base",
                            tp.taker_ratio("taker_buy_base", "volume_base")
                            .alias("taker_buy_ratio"))
        _replace_rows(table, batch_id, updated)

    run_available(bars.writeStream.outputMode("update").foreachBatch(once_per_batch(batch)), checkpoint)
    _rebuild_late_days(spark, landing, table, checkpoint, files_per_batch, "trade_date", tp.daily_bars)
    return table


CANDLE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("snapshot_hour", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "volume_base",
                                                  "volume_quote"]],
    T.StructField("trades", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ["taker_buy_volume", "taker_buy_quote",
                                                  "taker_buy_ratio"]]])


def stream_trade_day_to_date(spark: SparkSession, landing: str, table_path: str,
                             checkpoint: str, files_per_batch: int = 1,
                             hours=tp.SNAPSHOT_HOURS) -> KeyedDeltaTable:
    """4-hourly day-to-date candles kept up to date from the feed; a late
    trade revises every candle of its day from its slot onwards."""
    hours = sorted(hours)
    trades = _event_time_trades(spark, landing, files_per_batch)
    hours_arr = F.array(*[F.lit(h) for h in hours])
    fanned = (trades.withColumn("snapshot_date", F.to_date("ts"))
              .withColumn("snapshot_hour",
                          F.explode(F.filter(hours_arr, lambda h: F.hour("ts") < h))))
    taker = F.coalesce(F.col("taker_buy"), F.lit(False))
    notional = F.col("price") * F.col("qty")
    order = tp.trade_order_key()
    candles = (fanned.groupBy("symbol", "snapshot_date", "snapshot_hour",
                              "_day_end")
               .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                    F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                    F.sum("qty").alias("volume_base"), F.sum(notional).alias("volume_quote"),
                    F.count(F.lit(1)).alias("trades"),
                    F.sum(F.when(taker, F.col("qty")).otherwise(0.0)).alias("taker_buy_volume"),
                    F.sum(F.when(taker, notional).otherwise(0.0)).alias("taker_buy_quote")))
    keys = ["symbol", "snapshot_date", "snapshot_hour"]
    table = LiveTable(spark, table_path, keys, CANDLE_SCHEMA)

    def batch(df: DataFrame, batch_id: int) -> None:
        fetched = (F.col("snapshot_date").cast("timestamp_ntz")
                   + F.make_dt_interval(F.lit(0), F.col("snapshot_hour")))
        updated = df.select(
            "symbol", "snapshot_date", F.col("snapshot_hour").cast("int"),
            fetched.alias("fetched_at"), "open", "high", "low", "close", "volume_base",
            "volume_quote", F.col("trades").cast("bigint"), "taker_buy_volume",
            "taker_buy_quote", tp.taker_ratio("taker_buy_volume", "volume_base")
            .alias("taker_buy_ratio"))
        _replace_rows(table, batch_id, updated)

    run_available(candles.writeStream.outputMode("update").foreachBatch(once_per_batch(batch)), checkpoint)
    _rebuild_late_days(spark, landing, table, checkpoint, files_per_batch, "snapshot_date",
                       lambda days: tp.day_to_date_candles(days, hours))
    return table

"""Continuous loads of landed payloads and continuous model refreshes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.plans import forecast as fc
from tickloom.plans import ingest, models
from tickloom.sources import payloads as p
from tickloom.sources.schemas import (
    BAR_DOWNLOADS, DAILY_PRICES, FEAR_GREED, FNG_RESPONSES, KLINE_POLLS, MARKET_SNAPSHOTS,
)
from tickloom.streaming.common import (
    VersionedTable, arrival_time, once_per_batch, read_landing, run_available,
)

# Re-delivered landings are read within this much time of the first copy, which
# must cover any stop of the stream.
REDELIVERY_WINDOW = "14 days"
# No file of a day's snapshots holds many more rows than this.
ROWS_PER_FILE = 1_000_000
APPLIED_AT, APPLIED_ID = "_applied_at", "_applied_id"


def _processing_time() -> Column:
    """Wall-clock time of the micro-batch, as a zone-less timestamp."""
    return F.localtimestamp()


def _unique_arrivals(stream: DataFrame, id_col: str) -> DataFrame:
    """Drop re-delivered copies of an id, across batches and restarts; the
    dedupe state of an id is released once arrivals move past the window."""
    return (stream.withColumn("_arrival", arrival_time())
            .withWatermark("_arrival", REDELIVERY_WINDOW)
            .dropDuplicatesWithinWatermark([id_col])
            .drop("_arrival"))


# ---------------------------------------------------------------- snapshots

def _write_snapshot_batch(decoded: DataFrame, sink: str, quarantine: str, batch_id: int) -> None:
    rows = p.snapshot_rows(decoded, _processing_time())
    # Plans inside a stream aren't adaptive and ignore rebalance hints: without a shuffle
    # every task would write a file for every day.
    files_per_day = 1 + decoded.count() // ROWS_PER_FILE
    (rows.repartition("snapshot_date", F.pmod(F.xxhash64("poll_id"), F.lit(files_per_day)))
     .write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{sink}/batch_id={batch_id}"))
    rejects = decoded.filter(F.col("reason").isNotNull()).select(
        "poll_id", "symbol", "fetched_at", "landed_at", "reason")
    rejects.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")


def stream_snapshots(spark: SparkSession, landing: str, sink: str, quarantine: str,
                     checkpoint: str, files_per_batch: int = 1):
    """Decode newly landed polls and append their snapshot rows.

    Each batch writes under its own batch id, so a batch replayed after a
    failure overwrites its own output; re-delivered polls are dropped by the
    checkpointed dedupe state.  Nothing is dropped for an old stamp: the
    watermark is on the time a record was read.
    """
    polls = _unique_arrivals(read_landing(spark, landing, KLINE_POLLS, files_per_batch), "poll_id")

    def batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        decoded = p.decode_polls(df).persist()
        _write_snapshot_batch(decoded, sink, quarantine, batch_id)
        decoded.unpersist()

    return run_available(polls.writeStream.foreachBatch(once_per_batch(batch)), checkpoint)


def read_snapshot_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The snapshot rows written so far by a snapshot stream."""
    schema = T.StructType([T.StructField("poll_id", T.LongType()), *MARKET_SNAPSHOTS.fields])
    return spark.read.schema(schema).parquet(sink).select(*p.SNAPSHOT_ROW)


# ------------------------------------------------------------- upsert loads

def tracked(table: DataFrame) -> DataFrame:
    """A raw table with markers of the landed record applied last to each row."""
    return table.select("*", F.lit(None).cast("timestamp_ntz").alias(APPLIED_AT),
                        F.lit(None).cast("bigint").alias(APPLIED_ID))


def _tracked_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [
        T.StructField(APPLIED_AT, T.TimestampNTZType()), T.StructField(APPLIED_ID, T.LongType())])


def ordered_upsert(base: DataFrame, winners: DataFrame, keys, value_cols,
                   id_col: str) -> DataFrame:
    """Merge one batch's winning records into a tracked table.

    A row takes a record only if that record is later, by (fetched_at, id),
    than the one it last took, so the latest record wins whatever batch it
    came in and replaying a batch changes nothing.  New keys are inserted
    stamped with the batch's processing time.
    """
    keys = list(keys)
    u = winners.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in value_cols],
                       F.col(id_col).alias("_u_id"))
    j = base.join(u, keys, "left")
    at, uid = F.col(APPLIED_AT), F.col(APPLIED_ID)
    u_at = F.col("_u_fetched_at")
    take = F.col("_u_id").isNotNull() & (
        at.isNull() | (u_at > at) | ((u_at == at) & (F.col("_u_id") > uid)))
    updated = j.select(*[
        (F.when(take, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in value_cols
         else F.col(c)) for c in base.columns if c not in (APPLIED_AT, APPLIED_ID)],
        F.when(take, u_at).otherwise(at).alias(APPLIED_AT),
        F.when(take, F.col("_u_id")).otherwise(uid).alias(APPLIED_ID))
    new = winners.join(base.select(*keys), keys, "left_anti")
    inserted = new.select(*[
        (F.col(c) if c in keys or c in value_cols else
         (_processing_time() if c == "inserted_at" else F.lit(None)).cast(
             base.schema[c].dataType).alias(c))
        for c in base.columns if c not in (APPLIED_AT, APPLIED_ID)],
        F.col("fetched_at").alias(APPLIED_AT), F.col(id_col).alias(APPLIED_ID))
    return updated.unionByName(inserted)


def stream_daily_prices(spark: SparkSession, landing: str, table_path: str, quarantine: str,
                        checkpoint: str, initial: DataFrame, files_per_batch: int = 1):
    """Apply landed daily bar downloads to the daily price table, batch by batch."""
    table = VersionedTable(spark, table_path, _tracked_schema(DAILY_PRICES), tracked(initial))
    downloads = read_landing(spark, landing, BAR_DOWNLOADS, files_per_batch)

    def batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        ingest.bar_rejects(df).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        winners = ingest.latest_bars(ingest.valid_bars(df))
        merged = ordered_upsert(table.before(batch_id), winners, ingest.DAILY_KEY,
                                ingest.DAILY_VALUES, "download_id")
        table.write(merged, batch_id)

    run_available(downloads.writeStream.foreachBatch(once_per_batch(batch)), checkpoint)
    return table


def stream_fear_greed(spark: SparkSession, landing: str, table_path: str, quarantine: str,
                      checkpoint: str, initial: DataFrame, files_per_batch: int = 1):
    """Apply landed sentiment responses to the sentiment table, batch by batch."""
    table = VersionedTable(spark, table_path, _tracked_schema(FEAR_GREED), tracked(initial))
    responses = read_landing(spark, landing, FNG_RESPONSES, files_per_batch)

    def batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        ingest.sentiment_rejects(df).write.mode("overwrite").parquet(
            f"{quarantine}/batch_id={batch_id}")
        winners = ingest.sentiment_choices(df).select(
            F.col("target_date").alias("sentiment_date"), "fng_value", "fng_label",
            "fetched_at", "request_id")
        merged = ordered_upsert(table.before(batch_id), winners, ["sentiment_date"],
                                ingest.SENTIMENT_VALUES, "request_id")
        table.write(merged, batch_id)

    run_available(responses.writeStream.foreachBatch(once_per_batch(batch)), checkpoint)
    return table


def published(table: VersionedTable) -> DataFrame:
    """The latest version of a tracked table, without its markers."""
    return table.latest().drop(APPLIED_AT, APPLIED_ID)


# ------------------------------------------------------- model refreshes

def stream_intraday_fact(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                         files_per_batch: int = 1):
    """Enrich appended snapshot rows into the intraday fact (row-wise, so the
    exactly-once file sink is enough: one output row per input row)."""
    snaps = read_landing(spark, landing, MARKET_SNAPSHOTS, files_per_batch)
    writer = (models.intraday_fact(snaps).writeStream.format("parquet")
              .option("path", sink).partitionBy("snapshot_date").outputMode("append"))
    return run_available(writer, checkpoint)


def stream_forecast_refresh(spark: SparkSession, landing: str, snapshot_sink: str,
                            quarantine: str, forecast_path: str, checkpoint: str,
                            daily_prices: DataFrame, fear_greed: DataFrame,
                            snapshots: DataFrame, files_per_batch: int = 1):
    """Append each batch's decoded polls, then rebuild the forecast table whole
    from the daily inputs and every snapshot so far.

    The daily side (bases and the horizons they keep) does not change while
    the stream runs, so it is built once per start and written next to the
    forecast versions; each batch only rescores it against the snapshots.
    """
    polls = _unique_arrivals(read_landing(spark, landing, KLINE_POLLS, files_per_batch), "poll_id")
    fact = models.daily_fact(models.daily_clean(daily_prices), models.fear_greed_clean(fear_greed))
    kept_path = f"{forecast_path.rstrip('/')}/kept_forecasts"
    fc.kept_forecasts(fact).write.mode("overwrite").parquet(kept_path)
    kept = spark.read.parquet(kept_path)
    table = VersionedTable(spark, forecast_path, None)

    def batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        decoded = p.decode_polls(df).persist()
        _write_snapshot_batch(decoded, snapshot_sink, quarantine, batch_id)
        decoded.unpersist()
        appended = read_snapshot_sink(spark, snapshot_sink).select(*snapshots.columns)
        intraday = models.intraday_fact(snapshots.unionByName(appended))
        clock = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        table.write(fc.score_forecasts(kept, intraday, clock), batch_id)

    run_available(polls.writeStream.foreachBatch(once_per_batch(batch)), checkpoint)
    return table

"""Loading landed payloads into the raw tables.

Landed records are read with declared schemas, decoded on the executors and
split into loadable rows and a quarantine with the first reason each record
fails.  Daily bars and sentiment are merged into their tables by key
(first-load time kept); snapshots are appended.  Scheduled loads pass a
``location``: each merges into what the last one published there.  The previous
table stays readable until the new one is complete, and a rerun is harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import as_of_literal, to_ntz
from tickloom.operators.dedupe import distinct_ids, greatest_per_key
from tickloom.operators.upsert import upsert
from tickloom.plans.jobs import NIGHTLY_AS_OF
from tickloom.sources import payloads as p
from tickloom.sources.tables import (
    current_table, publish, published_path, read_published, read_table, read_table_or_empty, table_exists,
)
from tickloom.session import fresh_dir

DAILY_KEY = ["symbol", "trade_date"]
DAILY_VALUES = ["open", "high", "low", "close", "volume", "fetched_at"]
SENTIMENT_VALUES = ["fng_value", "fng_label", "fetched_at"]
# When a landed record came, by source.
ARRIVAL = {"bar_downloads": "fetched_at", "fng_responses": "fetched_at", "kline_polls": "landed_at"}
# Date range of the sample backfill: the half-open interval [start, end).
BACKFILL_RANGE = ("2025-01-08", "2025-01-15")
# Moment at which the sample point-in-time reconstruction reads the log.
DAILY_AS_OF_POINT = "2025-01-10 12:00:00"


# ---------------------------------------------------------------- daily bars

def valid_bars(downloads: DataFrame) -> DataFrame:
    """Loadable downloads (copies collapsed) as normalized daily bars."""
    decoded = p.decode_bar_downloads(distinct_ids(downloads, "download_id"))
    return decoded.filter(F.col("reason").isNull()).select(
        "download_id", "symbol", "trade_date",
        *[F.col(f"n_{c}").alias(c) for c in ["open", "high", "low", "close", "volume"]],
        "fetched_at")


def bar_rejects(downloads: DataFrame) -> DataFrame:
    """Downloads that cannot be loaded, with the first reason."""
    decoded = p.decode_bar_downloads(distinct_ids(downloads, "download_id"))
    return decoded.filter(F.col("reason").isNotNull()).select(
        F.lit("bar_downloads").alias("source"), F.col("download_id").alias("record_id"),
        "symbol", "fetched_at", "reason")


def latest_bars(bars: DataFrame) -> DataFrame:
    """The winning download per (symbol, trade_date): latest fetch, then the
    larger download id."""
    return greatest_per_key(bars, DAILY_KEY, ["fetched_at", "download_id"])


def merge_daily(target: DataFrame, downloads: DataFrame, as_of,
                date_range: tuple[str, str] | None = None) -> DataFrame:
    """Upsert the winning valid downloads into the daily price table."""
    bars = valid_bars(downloads)
    if date_range:
        start, end = date_range
        bars = bars.filter((F.col("trade_date") >= F.lit(start).cast("date"))
                           & (F.col("trade_date") < F.lit(end).cast("date")))
    winners = latest_bars(bars).drop("download_id")
    return upsert(target, winners, DAILY_KEY, DAILY_VALUES,
                  {"inserted_at": as_of_literal(as_of)})


def landed(spark: SparkSession, root: str, name: str, arrived: tuple | None) -> DataFrame:
    """Landed records, or only those that arrived after the first and by the second of two times.

    The first time may be None: everything up to the second.
    """
    rows = read_table(spark, root, name)
    if arrived is None:
        return rows
    after, until = arrived
    arrival = F.col(ARRIVAL[name])
    rows = rows.filter(arrival <= to_ntz(until))
    return rows if after is None else rows.filter(arrival > to_ntz(after))


def fail_on_rejects(rejects: DataFrame) -> None:
    """Strict loads: fail the job, on the executors, if any record is rejected."""
    message = F.concat(F.lit("rejected landed record "), F.col("source"), F.lit(" "),
                       F.col("record_id").cast("string"), F.lit(": "), F.col("reason"))
    rejects.select(F.raise_error(message)).write.format("noop").mode("overwrite").save()


def _quarantine(spark: SparkSession, rejects: DataFrame, name: str, strict: bool,
                location: str | None) -> None:
    if strict:
        fail_on_rejects(rejects)
    earlier = read_published(spark, location, name)
    if earlier is not None:
        rejects = rejects.unionByName(earlier.join(rejects.select("record_id"), "record_id", "left_anti"))
    publish(rejects, spark, name, location)


def _load_daily(spark: SparkSession, root: str, as_of, date_range=None,
                strict: bool = False, location: str | None = None, arrived: tuple | None = None) -> DataFrame:
    downloads = landed(spark, root, "bar_downloads", arrived)
    target = current_table(spark, root, "daily_prices", location)
    _quarantine(spark, bar_rejects(downloads), "bar_downloads_quarantine", strict, location)
    return publish(merge_daily(target, downloads, as_of, date_range), spark, "daily_prices", location)


def load_daily_prices(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF, strict: bool = False,
                      location: str | None = None, arrived: tuple | None = None) -> DataFrame:
    """Merge the winning valid downloads into the daily price table and publish it."""
    return _load_daily(spark, root, as_of, strict=strict, location=location, arrived=arrived)


def backfill_daily_prices(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF,
                          date_range=BACKFILL_RANGE, strict: bool = False,
                          location: str | None = None) -> DataFrame:
    """Like ``load_daily_prices``, for the bars of one date range only."""
    return _load_daily(spark, root, as_of, date_range, strict, location)


def daily_prices_at(downloads: DataFrame, at) -> DataFrame:
    """The daily price table as the download log had built it at ``at``:
    latest values per key, first fetch as the load time."""
    bars = valid_bars(downloads).filter(F.col("fetched_at") <= to_ntz(at))
    return (bars.groupBy(*DAILY_KEY)
            .agg(F.max_by(F.struct("open", "high", "low", "close", "volume", "fetched_at"),
                          F.struct("fetched_at", "download_id")).alias("_w"),
                 F.min("fetched_at").alias("inserted_at"))
            .select(*DAILY_KEY, *[F.col(f"_w.{c}").alias(c) for c in DAILY_VALUES],
                    "inserted_at"))


def daily_prices_as_of(spark: SparkSession, root: str, at=DAILY_AS_OF_POINT) -> DataFrame:
    """The daily price table as the download log had built it at a past moment."""
    return daily_prices_at(read_table(spark, root, "bar_downloads"), at)


def price_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars whose normalized provider values changed between fetches."""
    bars = valid_bars(read_table(spark, root, "bar_downloads"))
    values = F.struct("open", "high", "low", "close", "volume")
    first_key = F.struct(F.col("fetched_at"), (-F.col("download_id")).alias("d"))
    agg = (bars.groupBy(*DAILY_KEY)
           .agg(F.count(F.lit(1)).alias("n_fetches"),
                F.count_distinct(values).alias("_variants"),
                F.min("fetched_at").alias("first_fetched_at"),
                F.max("fetched_at").alias("last_fetched_at"),
                F.min_by("close", first_key).alias("first_close"),
                F.max_by("close", F.struct("fetched_at", "download_id")).alias("last_close")))
    return (agg.filter((F.col("n_fetches") >= 2) & (F.col("_variants") > 1))
            .select(*DAILY_KEY, "n_fetches", "first_fetched_at", "last_fetched_at",
                    "first_close", "last_close",
                    (F.col("last_close") - F.col("first_close")).alias("close_change")))


# --------------------------------------------------------------- sentiment

def sentiment_choices(responses: DataFrame) -> DataFrame:
    """Per target day, the winning accepted response (latest fetch, then the
    larger request id) and the reading chosen from it."""
    decoded = p.decode_sentiment(responses).filter(F.col("reason").isNull())
    return greatest_per_key(
        decoded.select("target_date", "request_id", "fetched_at", "fng_value", "fng_label",
                       "item_date"),
        ["target_date"], ["fetched_at", "request_id"])


def sentiment_rejects(responses: DataFrame) -> DataFrame:
    """Sentiment responses that cannot be loaded, with the first reason."""
    decoded = p.decode_sentiment(responses)
    return decoded.filter(F.col("reason").isNotNull()).select(
        F.lit("fng_responses").alias("source"), F.col("request_id").alias("record_id"),
        F.lit(None).cast("string").alias("symbol"), "fetched_at", "reason")


def merge_sentiment(target: DataFrame, responses: DataFrame, inserted_at: Column) -> DataFrame:
    """Upsert each requested day's chosen reading into the sentiment table."""
    winners = sentiment_choices(responses).select(
        F.col("target_date").alias("sentiment_date"), *SENTIMENT_VALUES)
    return upsert(target, winners, ["sentiment_date"], SENTIMENT_VALUES,
                  {"inserted_at": inserted_at})


def sentiment_fallback_audit(spark: SparkSession, root: str) -> DataFrame:
    """For each requested day, the reading chosen and whether it is a fallback."""
    return fallback_audit(read_table(spark, root, "fng_responses"))


def fallback_audit(responses: DataFrame) -> DataFrame:
    """Per requested day, the winning response, the reading chosen and its offset."""
    choices = sentiment_choices(responses)
    # A reading without a usable date is a fallback whose offset is unknown.
    fallback = ~F.col("item_date").eqNullSafe(F.col("target_date"))
    off = F.when(fallback, F.datediff("item_date", "target_date")).otherwise(0)
    return choices.select(
        "target_date", "request_id", "fetched_at", "fng_value", "fng_label", "item_date",
        fallback.alias("is_fallback"), off.cast("int").alias("days_off"))


def load_fear_greed(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF, strict: bool = False,
                    location: str | None = None, arrived: tuple | None = None) -> DataFrame:
    """Decode sentiment responses, upsert the chosen readings and publish the table."""
    responses = landed(spark, root, "fng_responses", arrived)
    target = current_table(spark, root, "fear_greed", location)
    _quarantine(spark, sentiment_rejects(responses), "fng_responses_quarantine", strict, location)
    publish(fallback_audit(responses), spark, "fng_fallback_log", location)
    return publish(merge_sentiment(target, responses, as_of_literal(as_of)), spark, "fear_greed", location)


# ---------------------------------------------------------------- snapshots

def poll_rejects(polls: DataFrame) -> DataFrame:
    """Polls whose kline or market-cap payload fails, with the first reason."""
    decoded = p.decode_polls(distinct_ids(polls, "poll_id"))
    return decoded.filter(F.col("reason").isNotNull()).select(
        F.lit("kline_polls").alias("source"), F.col("poll_id").alias("record_id"),
        "symbol", "fetched_at", "reason")


def decode_snapshots(polls: DataFrame, inserted_at: Column) -> DataFrame:
    """Loadable polls (one per poll id) as rows of the snapshot table."""
    return p.snapshot_rows(p.decode_polls(distinct_ids(polls, "poll_id")), inserted_at)


def new_polls_only(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Drop decoded polls already in the snapshot table at ``path``.

    Only the days being loaded are read: the semi join on the partition
    column lets dynamic partition pruning skip every other day of the table.
    """
    if not table_exists(spark, path):
        return rows
    # With a declared schema, a table left empty by a failed first load reads as such.
    existing = (spark.read.schema(rows.select("poll_id", "snapshot_date").schema).parquet(path)
                .join(rows.select("snapshot_date").distinct(), "snapshot_date", "left_semi"))
    return rows.join(existing, ["poll_id", "snapshot_date"], "left_anti")


def load_market_snapshots(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF, strict: bool = False,
                          location: str | None = None, arrived: tuple | None = None) -> DataFrame:
    """Append decoded polls to the snapshot table (partitioned by day) and return all loaded so far.

    The first load at a location takes over the snapshots that exist under
    ``root``; they have no poll id.  Polls already in the table are skipped, so
    rerunning a load appends nothing twice."""
    polls = landed(spark, root, "kline_polls", arrived)
    _quarantine(spark, poll_rejects(polls), "kline_polls_quarantine", strict, location)
    path = published_path(location or fresh_dir(spark, "snapshot-loads"), "market_snapshots")
    rows = new_polls_only(spark, decode_snapshots(polls, as_of_literal(as_of)), path)
    if location and not table_exists(spark, f"{path}/_SUCCESS"):
        rows = rows.unionByName(read_table_or_empty(spark, root, "market_snapshots"), allowMissingColumns=True)
    # Append mode creates the table on first use.  The rebalance lets adaptive
    # execution write about one file per day without funnelling a large day
    # into a single task.
    rows.hint("rebalance", "snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).filter("poll_id is not null").select(*p.SNAPSHOT_ROW)


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed record that cannot be loaded, with its first failure."""
    return (poll_rejects(read_table(spark, root, "kline_polls"))
            .unionByName(sentiment_rejects(read_table(spark, root, "fng_responses")))
            .unionByName(bar_rejects(read_table(spark, root, "bar_downloads"))))

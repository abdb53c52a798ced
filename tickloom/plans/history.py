"""Version history of the analytics tables, and point-in-time reads of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.dedupe import greatest_per_key
from tickloom.operators.scd2 import as_of_view, empty_history, scd2_apply, version_id
from tickloom.plans import forecast as fc
from tickloom.plans import models
from tickloom.plans.ingest import valid_bars
from tickloom.plans.jobs import NIGHTLY_AS_OF, read_daily_fact, read_intraday_fact
from tickloom.sources.tables import current_table, publish, read_published, read_table

# Run clocks of the two sample history runs (the nightly build and the next night).
SECOND_RUN_AS_OF = "2026-03-02 00:00:00"
# Moment at which the sample point-in-time read looks at the daily history.
HISTORY_READ_POINT = "2025-06-01 00:00:00"
# Replay of the daily fact's history: one run per day at this time of day.
REPLAY_FIRST_DAY = "2025-01-02"
REPLAY_LAST_DAY = "2026-03-01"
REPLAY_RUN_SECONDS = 2 * 3600

DAILY_FACT_COLUMNS = ["symbol", "trade_date", "open_price_usd", "high_price_usd",
                      "low_price_usd", "close_price_usd", "volume", "fear_greed_value",
                      "fear_greed_label", "day_price_change_usd", "day_return_pct",
                      "intraday_range_pct", "daily_fetched_at", "sentiment_fetched_at",
                      "daily_loaded_at", "sentiment_loaded_at", "record_updated_at"]


def daily_fact_history(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF,
                       location: str | None = None) -> DataFrame:
    """Advance the stored daily history by one run and publish the result."""
    history = current_table(spark, root, "daily_history", location)
    current = models.daily_fact_by_key(read_daily_fact(spark, root, location))
    nxt = scd2_apply(history, current.select(*DAILY_FACT_COLUMNS), models.DAILY_KEY,
                     "record_updated_at", as_of)
    return publish(nxt, spark, "daily_history", location)


def _next_run(spark: SparkSession, name: str, history: DataFrame | None, current: DataFrame,
              keys, clock, location: str | None) -> DataFrame:
    """Apply one run to ``history``, else to the one last published, else to an empty one."""
    if history is None:
        history = read_published(spark, location, name)
    if history is None:
        history = empty_history(current)
    return publish(scd2_apply(history, current, keys, "record_updated_at", clock), spark, name, location)


def intraday_fact_history(spark: SparkSession, root: str,
                          clocks=(NIGHTLY_AS_OF, SECOND_RUN_AS_OF),
                          location: str | None = None) -> DataFrame:
    """History of the intraday fact after the given runs; the first run ever starts empty."""
    current = models.intraday_fact_by_key(read_intraday_fact(spark, root, location))
    history = None
    for clock in clocks:
        history = _next_run(spark, "intraday_history", history, current, models.INTRADAY_KEY, clock, location)
    return history


def forecast_history(spark: SparkSession, root: str,
                     clocks=(NIGHTLY_AS_OF, SECOND_RUN_AS_OF),
                     location: str | None = None) -> DataFrame:
    """History of the forecast table across rebuilds, each run rebuilding the
    forecast with its own clock."""
    fact, intraday = (read(spark, root, location) for read in (read_daily_fact, read_intraday_fact))
    keys = ["symbol", "prediction_date"]
    history = None
    for clock in clocks:
        current = fc.forecast_validation(fact, intraday, clock)
        history = _next_run(spark, "forecast_history", history, current, keys, clock, location)
    return history


def daily_history_as_of(spark: SparkSession, root: str, at=HISTORY_READ_POINT) -> DataFrame:
    """The daily fact as its stored history shows it at a past moment."""
    history = read_table(spark, root, "daily_history")
    return as_of_view(history, at).select(*DAILY_FACT_COLUMNS, "valid_from")


COMPARED_COLUMNS = DAILY_FACT_COLUMNS[2:9]
# The two moments between which the sample lists changes.
CHANGES_BETWEEN = ("2025-01-15 00:00:00", NIGHTLY_AS_OF)


def changes_between(history: DataFrame, earlier, later) -> DataFrame:
    """What to add, change and remove in a copy of the daily fact as of ``earlier`` to bring it to ``later``.

    Both states are stacked and grouped by key once, instead of being joined.
    """
    def state(at, is_later: bool) -> DataFrame:
        valid = as_of_view(history, at).select(*models.DAILY_KEY, "valid_from", "scd_id", *COMPARED_COLUMNS)
        return greatest_per_key(valid, models.DAILY_KEY, ["valid_from", "scd_id"]).withColumn("is_later", F.lit(is_later))

    def of(is_later: bool) -> Column:
        return F.max(F.when(F.col("is_later") == is_later, F.struct(*COMPARED_COLUMNS)))

    both = state(earlier, False).unionByName(state(later, True)).groupBy(*models.DAILY_KEY).agg(
        of(False).alias("old"), of(True).alias("new"))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name)) for name in COMPARED_COLUMNS)))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    return both.withColumn("change_type", kind).filter("change_type is not null").select(
        *models.DAILY_KEY, "change_type", F.when(F.col("change_type") == "changed", differing).alias("changed_columns"),
        *(F.col(f"new.{name}").alias(name) for name in COMPARED_COLUMNS))


def daily_fact_changes(spark: SparkSession, root: str, moments=CHANGES_BETWEEN) -> DataFrame:
    """What changed in the daily fact between two moments, from its version history."""
    return changes_between(read_table(spark, root, "daily_history"), *moments)


# ------------------------------------------------------------------ replay

def _run_of(t: Column, first_day: str, last_day: str, run_seconds: int) -> Column:
    """The first daily run at or after ``t`` (NULL if after the last run)."""
    offset = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(run_seconds))
    day = F.to_date(t)
    run_day = F.when(t <= day.cast("timestamp_ntz") + offset, day).otherwise(F.date_add(day, 1))
    run_day = F.greatest(run_day, F.lit(first_day).cast("date"))
    run_day = F.when(run_day <= F.lit(last_day).cast("date"), run_day)
    return run_day.cast("timestamp_ntz") + offset


def replay_daily_history(downloads: DataFrame, fear_greed: DataFrame,
                         first_day: str = REPLAY_FIRST_DAY, last_day: str = REPLAY_LAST_DAY,
                         run_seconds: int = REPLAY_RUN_SECONDS) -> DataFrame:
    """The daily history after one run per day from ``first_day`` to
    ``last_day``, each run rebuilding the daily fact from the downloads fetched
    and the sentiment loaded by then.

    Rather than looping over hundreds of runs, only the runs at which a key's
    current row can change its update time are evaluated: the run that first
    sees the key, and each run that first sees another sentiment row of its
    date.  A key's first-load time never changes once seen, so between those
    runs its update time cannot rise and the version rules leave its history
    alone; keys never leave the daily table, so none is closed.  Each candidate
    (key, run) rebuilds that run's fact row, and a window over the key's
    candidates opens a version wherever the update time rises.
    """
    def run_of(t):
        return _run_of(t, first_day, last_day, run_seconds)

    bars = valid_bars(downloads)
    appear = (bars.withColumn("_run", run_of(F.col("fetched_at")))
              .filter(F.col("_run").isNotNull())
              .groupBy("symbol", "trade_date").agg(F.min("_run").alias("_run")))
    loaded = (fear_greed.select(F.col("sentiment_date").alias("trade_date"),
                                run_of(F.coalesce("inserted_at", "fetched_at")).alias("_vis_run"))
              .filter(F.col("_vis_run").isNotNull()))
    later = (appear.join(loaded, "trade_date")
             .filter(F.col("_vis_run") > F.col("_run"))
             .select("symbol", "trade_date", F.col("_vis_run").alias("_run")))
    candidates = appear.unionByName(later).distinct()

    # The daily row as the download log stood at each candidate run.
    values = ["open", "high", "low", "close", "volume", "fetched_at"]
    daily = (candidates.join(bars, ["symbol", "trade_date"])
             .filter(F.col("fetched_at") <= F.col("_run"))
             .groupBy("symbol", "trade_date", "_run")
             .agg(F.max_by(F.struct(*values), F.struct("fetched_at", "download_id")).alias("_w"),
                  F.min("fetched_at").alias("inserted_at"))
             .select("symbol", "trade_date", "_run", *[F.col(f"_w.{c}").alias(c) for c in values],
                     "inserted_at"))
    # Joined to the sentiment rows loaded by that run, as the daily fact joins.
    loaded_by_run = (F.coalesce(F.col("s.loaded_at"), F.col("s.source_fetched_at"))
                     <= F.col("d._run"))
    fact = models.daily_fact(models.daily_clean(daily, carry=["_run"]),
                             models.fear_greed_clean(fear_greed), carry=["_run"],
                             sentiment_filter=loaded_by_run)
    current = greatest_per_key(fact, ["symbol", "trade_date", "_run"], models.DAILY_FACT_ORDER)

    # A version opens wherever the update time rises over the key's runs.
    w = Window.partitionBy("symbol", "trade_date").orderBy("_run")
    before = F.max("record_updated_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = (current.withColumn("_before", before)
              .filter(F.col("_before").isNull() | (F.col("record_updated_at") > F.col("_before"))))
    return opened.select(
        *DAILY_FACT_COLUMNS,
        version_id(["symbol", "trade_date"], F.col("record_updated_at"), F.col("_run"))
        .alias("scd_id"),
        F.col("record_updated_at").alias("scd_updated_at"),
        F.col("record_updated_at").alias("valid_from"),
        F.lead("record_updated_at").over(w).alias("valid_to"))


def daily_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """The daily history rebuilt by replaying one run per day from the load log."""
    return replay_daily_history(read_table(spark, root, "bar_downloads"),
                                read_table(spark, root, "fear_greed"))

"""Scheduled runs: load what came since the last run, rebuild the models, advance their histories.

Each run finds the tables of the last one under their names at a lasting
location.  A mark per source says up to when its records have been loaded.  It
moves on only once they are in their table, so a run that was cut short is simply
repeated; loading a record twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import to_ntz
from tickloom.operators.scd2 import empty_history, scd2_apply
from tickloom.plans import history, ingest, jobs, models
from tickloom.session import fresh_dir
from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.tables import publish, published_path, read_published, table_exists

LOADS = {"bar_downloads": ingest.load_daily_prices, "fng_responses": ingest.load_fear_greed,
         "kline_polls": ingest.load_market_snapshots}
LOADED = ["daily_prices", "fear_greed", "market_snapshots"]
#: Each model with its key, and how it gets one row per key.
MODELS = {
    "daily_fact": (models.DAILY_KEY, lambda fact: models.daily_fact_by_key(fact).select(*history.DAILY_FACT_COLUMNS)),
    "intraday_fact": (models.INTRADAY_KEY, models.intraday_fact_by_key),
    "forecast_validation": (["symbol", "prediction_date"], lambda forecast: forecast),
}
HISTORIES = {"daily_fact": "daily_fact_history", "intraday_fact": "intraday_fact_history",
             "forecast_validation": "forecast_history"}
#: Times of the sample runs: the first days, a month, half a year and a year of landed records.
RUN_TIMES = ("2025-01-12 02:00:00", "2025-02-01 02:00:00", "2025-06-01 02:00:00", "2026-03-01 02:00:00")


def create_tables(spark: SparkSession, location: str) -> None:
    """Create the loaded tables empty where they don't exist yet."""
    for name in LOADED:
        path = published_path(location, name)
        if table_exists(spark, path):
            continue
        empty = spark.createDataFrame([], SCHEMAS[name])
        if name == "market_snapshots":
            # Loads append to this table, so it has no versions.
            empty.write.parquet(path)
        else:
            publish(empty, spark, name, location)


def loaded_until(spark: SparkSession, location: str, source: str) -> dt.datetime | None:
    """The arrival time up to which a source's records have been loaded, or None before the first load."""
    marks = read_published(spark, location, f"{source}_mark")
    return marks.first()["loaded_until"] if marks is not None else None


def load_new_records(spark: SparkSession, root: str, location: str, run_at) -> None:
    """Load each source's records that arrived after its mark and by ``run_at``, and move the mark."""
    for source, load in LOADS.items():
        until = loaded_until(spark, location, source)
        if until is not None and until >= dt.datetime.fromisoformat(str(run_at)):
            continue
        load(spark, root, as_of=run_at, location=location, arrived=(until, run_at))
        publish(spark.range(1).select(to_ntz(run_at).alias("loaded_until")), spark, f"{source}_mark", location)


def advance_histories(spark: SparkSession, location: str, run_at) -> None:
    """Apply one run to the version history of each published model."""
    for model, (keys, by_key) in MODELS.items():
        current = by_key(read_published(spark, location, model))
        before = read_published(spark, location, HISTORIES[model])
        before = empty_history(current) if before is None else before
        publish(scd2_apply(before, current, keys, "record_updated_at", run_at), spark, HISTORIES[model], location)


def table_sizes(spark: SparkSession, location: str, run_at) -> DataFrame:
    """``run_at, relation, row_count, open_versions`` of every table at the location."""
    sizes = None
    for name in [*LOADED, *MODELS, *HISTORIES.values()]:
        still_open = F.count_if(F.col("valid_to").isNull()) if name in HISTORIES.values() else F.lit(None).cast("long")
        size = read_published(spark, location, name).agg(F.count("*").alias("row_count"), still_open.alias("open_versions"))
        size = size.select(to_ntz(run_at).alias("run_at"), F.lit(name).alias("relation"), "row_count", "open_versions")
        sizes = size if sizes is None else sizes.unionByName(size)
    return sizes


def scheduled_run(spark: SparkSession, root: str, location: str, run_at) -> DataFrame:
    """Do one run at ``run_at`` and return the log of all runs so far; repeating a run changes nothing."""
    create_tables(spark, location)
    load_new_records(spark, root, location, run_at)
    jobs.build_forecast_validation(spark, root, run_at, location)
    advance_histories(spark, location, run_at)
    log, earlier = table_sizes(spark, location, run_at), read_published(spark, location, "run_log")
    if earlier is not None:
        log = earlier.filter(F.col("run_at") != to_ntz(run_at)).unionByName(log)
    return publish(log.coalesce(1), spark, "run_log", location)


def scheduled_runs(spark: SparkSession, root: str, run_times=RUN_TIMES, location: str | None = None) -> DataFrame:
    """Do several runs in order, from empty tables unless the location has some, and return their log."""
    location = location or fresh_dir(spark, "scheduled-runs")
    log = None
    for run_at in run_times:
        log = scheduled_run(spark, root, location, run_at)
    return log

"""Data tests, freshness grading and the nightly model build.

The declared test suite has 33 tests over the three raw tables and the five
analytics relations; ``TEST_SUITE`` lists them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions.columns import SENTIMENT_LABELS
from tickloom.operators import quality as q
from tickloom.operators.quality import Rule
from tickloom.plans import forecast as fc
from tickloom.plans import models
from tickloom.plans.jobs import NIGHTLY_AS_OF
from tickloom.sources.tables import current_table, publish, read_table

# Clock the freshness checks grade against.
FRESHNESS_AS_OF = "2026-01-01 12:00:00"

# (source table, warn hours, error hours) of the freshness rules, on fetched_at.
FRESHNESS_LIMITS = [("daily_prices", 36, 72), ("fear_greed", 36, 72),
                    ("market_snapshots", 12, 24)]


def _nn(rel, *cols):
    return [Rule(rel, "not_null", [c]) for c in cols]


TEST_SUITE: dict[str, list[Rule]] = {
    "daily_prices": _nn("daily_prices", "trade_date", "fetched_at")
    + [Rule("daily_prices", "unique", ["symbol", "trade_date"])],
    "fear_greed": _nn("fear_greed", "sentiment_date")
    + [Rule("fear_greed", "unique", ["sentiment_date"]),
       Rule("fear_greed", "accepted_values", ["fng_label"], values=SENTIMENT_LABELS)],
    "market_snapshots": _nn("market_snapshots", "fetched_at", "snapshot_date", "snapshot_hour",
                            "close")
    + [Rule("market_snapshots", "unique", ["symbol", "fetched_at"])],
    "daily_clean": _nn("daily_clean", "trade_date", "close_price_usd")
    + [Rule("daily_clean", "unique", ["symbol", "trade_date"]),
       Rule("daily_clean", "ohlc", ["open_price_usd", "high_price_usd", "low_price_usd",
                                    "close_price_usd"])],
    "fear_greed_clean": _nn("fear_greed_clean", "trade_date")
    + [Rule("fear_greed_clean", "unique", ["trade_date"]),
       Rule("fear_greed_clean", "accepted_values", ["fear_greed_label"], values=SENTIMENT_LABELS),
       Rule("fear_greed_clean", "range", ["fear_greed_value"], low=0, high=100)],
    "daily_fact": _nn("daily_fact", "trade_date", "record_updated_at")
    + [Rule("daily_fact", "unique", ["symbol", "trade_date"]),
       Rule("daily_fact", "accepted_values", ["fear_greed_label"], values=SENTIMENT_LABELS)],
    "intraday_fact": _nn("intraday_fact", "fetched_at", "snapshot_date", "close",
                         "record_updated_at")
    + [Rule("intraday_fact", "unique", ["symbol", "fetched_at"])],
    "forecast_validation": _nn("forecast_validation", "prediction_date", "predicted_close",
                               "model_name", "record_updated_at")
    + [Rule("forecast_validation", "unique", ["symbol", "prediction_date"])],
}

RAW_TABLES = ("daily_prices", "fear_greed", "market_snapshots")

# Relations of the nightly build, in dependency order, with what each reads.
BUILD_ORDER = [
    ("daily_clean", ["daily_prices"]),
    ("fear_greed_clean", ["fear_greed"]),
    ("daily_fact", ["daily_clean", "fear_greed_clean"]),
    ("intraday_fact", ["market_snapshots"]),
    ("forecast_validation", ["daily_fact", "intraday_fact"]),
]


def define(name: str, rel: dict[str, DataFrame], as_of) -> DataFrame:
    """A relation of the nightly build over the relations it reads, taken from ``rel``."""
    match name:
        case "daily_clean":
            return models.daily_clean(rel["daily_prices"])
        case "fear_greed_clean":
            return models.fear_greed_clean(rel["fear_greed"])
        case "daily_fact":
            return models.daily_fact(rel["daily_clean"], rel["fear_greed_clean"])
        case "intraday_fact":
            return models.intraday_fact(rel["market_snapshots"])
        case "forecast_validation":
            return fc.forecast_validation(rel["daily_fact"], rel["intraday_fact"], as_of)
    raise ValueError(f"unknown relation {name}")


def relations(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF) -> dict[str, DataFrame]:
    """All relations of the model graph, lazily defined over the raw tables."""
    rel = {name: read_table(spark, root, name) for name in RAW_TABLES}
    for name, _ in BUILD_ORDER:
        rel[name] = define(name, rel, as_of)
    return rel


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def data_test_report(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF) -> DataFrame:
    """Every declared test, with its failure count and pass / fail status."""
    rel = relations(spark, root, as_of)
    return _union([q.rule_report(rel[name], rules) for name, rules in TEST_SUITE.items()])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows with an empty required column, naming the columns."""
    snaps = read_table(spark, root, "market_snapshots")
    return q.check_not_null(snaps, ["fetched_at", "snapshot_date", "snapshot_hour", "close"],
                            keep=["symbol", "fetched_at", "snapshot_date", "snapshot_hour"])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key values seen more than once in the raw tables."""
    daily = q.check_unique(read_table(spark, root, "daily_prices"), ["symbol", "trade_date"])
    senti = q.check_unique(read_table(spark, root, "fear_greed"), ["sentiment_date"])
    snaps = q.check_unique(read_table(spark, root, "market_snapshots"), ["symbol", "fetched_at"])
    return _union([
        daily.select(F.lit("daily_prices").alias("relation"), "symbol",
                     F.col("trade_date").cast("timestamp_ntz").alias("key_time"), "occurrences"),
        senti.select(F.lit("fear_greed").alias("relation"),
                     F.lit(None).cast("string").alias("symbol"),
                     F.col("sentiment_date").cast("timestamp_ntz").alias("key_time"), "occurrences"),
        snaps.select(F.lit("market_snapshots").alias("relation"), "symbol",
                     F.col("fetched_at").alias("key_time"), "occurrences"),
    ])


def check_accepted_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment labels outside the accepted five, with their counts."""
    return q.check_accepted_values(read_table(spark, root, "fear_greed"), "fng_label",
                                   SENTIMENT_LABELS)


def check_ohlc_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars with a non-positive price or a high/low that does not bound them."""
    daily = read_table(spark, root, "daily_prices")
    return daily.filter(q.ohlc_violation()).select("symbol", "trade_date", "open", "high",
                                                  "low", "close")


def check_fear_greed_range(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment rows scored outside 0-100."""
    senti = read_table(spark, root, "fear_greed")
    return senti.filter(q.range_violation("fng_value", 0, 100)).select("sentiment_date",
                                                                        "fng_value")


def source_freshness(spark: SparkSession, root: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Each raw source graded by the age of its newest fetch."""
    return _union([q.freshness(read_table(spark, root, name), name, "fetched_at", warn, err, as_of)
                   for name, warn, err in FRESHNESS_LIMITS])


def symbol_freshness(spark: SparkSession, root: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Each symbol's daily and intraday series graded by the age of its newest fetch."""
    return _union([q.freshness(read_table(spark, root, name), name, "fetched_at", warn, err, as_of,
                               by=["symbol"])
                   for name, warn, err in FRESHNESS_LIMITS if name != "fear_greed"])


BUILD_SCHEMA = T.StructType([
    T.StructField("relation", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("failed_tests", T.IntegerType())])


def nightly_model_build(spark: SparkSession, root: str, as_of=NIGHTLY_AS_OF,
                        location: str | None = None) -> DataFrame:
    """Build the relations in dependency order, testing each one.

    A relation is built only when every test of every relation it reads
    (raw tables included) passed and those inputs were built.  Views are
    published as temporary views, tables by name at ``location``, and later
    relations read them from there; a skipped table keeps its last version.
    Test failures are
    recorded, not raised.  Only the per-test failure counts (a few numbers)
    come back to the driver to decide what to build next.  A table's row rules
    are counted while it is written, so it is scanned again only for unique and
    accepted values.
    """
    rel = {name: current_table(spark, root, name, location) for name in RAW_TABLES}
    ok: dict[str, bool] = {}
    for raw in RAW_TABLES:
        report = q.rule_report(rel[raw], TEST_SUITE[raw])
        ok[raw] = report.filter(F.col("status") == "fail").count() == 0
    built = set(RAW_TABLES)
    results = []
    for name, inputs in BUILD_ORDER:
        if not all(i in built and ok.get(i, False) for i in inputs):
            results.append((name, "skipped", None, None))
            continue
        df, rules, failed = define(name, rel, as_of), TEST_SUITE[name], 0
        if name.endswith("_clean"):
            df.createOrReplaceTempView(name)
            df = spark.table(name)
            rows = df.count()
        else:
            watched, seen = q.watch_rows(df, rules)
            df = publish(watched, spark, name, location)
            df.createOrReplaceTempView(name)
            counts = seen.get
            rows = counts.pop("rows")
            failed = sum(failures > 0 for failures in counts.values())
            rules = [r for r in rules if r.rule not in q.ROW_RULES]
        rel[name] = df
        failed += q.rule_report(df, rules).filter(F.col("status") == "fail").count()
        ok[name] = failed == 0
        built.add(name)
        results.append((name, "built", rows, failed))
    return spark.createDataFrame(results, BUILD_SCHEMA)

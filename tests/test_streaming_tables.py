"""Batch-versioned sinks used by the streaming jobs."""

from pyspark.sql import types as T

from tickloom.streaming.common import KeyedDeltaTable, VersionedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_deltas_resolve_to_newest_row_per_key(spark, tmp_path):
    table = KeyedDeltaTable(spark, str(tmp_path / "t"), ["k"], SCHEMA)
    assert table.current().count() == 0
    table.write(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)
    table.write(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert _rows(table.current()) == [("a", 2), ("b", 1)]
    # Replaying batch 1 with the same rows changes nothing.
    table.write(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert _rows(table.current()) == [("a", 2), ("b", 1)]
    table.compact()
    table.write(spark.createDataFrame([("b", 3), ("c", 1)], SCHEMA), 2)
    assert _rows(table.current()) == [("a", 2), ("b", 3), ("c", 1)]
    table.compact()
    assert _rows(table.current()) == [("a", 2), ("b", 3), ("c", 1)]


def test_versions_build_on_the_newest_older_version(spark, tmp_path):
    initial = spark.createDataFrame([("a", 0)], SCHEMA)
    table = VersionedTable(spark, str(tmp_path / "v"), SCHEMA, initial)
    assert _rows(table.before(0)) == [("a", 0)]
    table.write(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    table.write(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert _rows(table.before(1)) == [("a", 1)]
    assert _rows(table.latest()) == [("a", 2)]


def test_ensure_table_creates_once(spark, tmp_path):
    from tickloom.sources.schemas import DAILY_PRICES
    from tickloom.sources.tables import ensure_table
    path = str(tmp_path / "daily_prices")
    first = ensure_table(spark, path, "daily_prices")
    assert first.count() == 0 and first.schema == DAILY_PRICES
    again = ensure_table(spark, path, "daily_prices")
    assert again.count() == 0 and again.schema == DAILY_PRICES

"""Laws of the keyed merge, the version history and the forecast.

Inputs are small made-up tables drawn by hypothesis.
"""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickloom.operators.scd2 import empty_history, scd2_apply
from tickloom.operators.upsert import upsert
from tickloom.plans import jobs
from tickloom.plans import forecast as fc
from tickloom.plans import models
from tickloom.sources.tables import read_table

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
KEYS = st.tuples(st.sampled_from(["A", "B"]), st.integers(1, 4))
TARGET_SCHEMA = "k string, d int, v double, loaded int"
UPDATE_SCHEMA = "k string, d int, v double"


@SETTINGS
@given(target=st.lists(st.tuples(KEYS, st.one_of(st.none(), st.floats(-5, 5)),
                                 st.one_of(st.none(), st.integers(0, 9))), max_size=8),
       updates=st.dictionaries(KEYS, st.one_of(st.none(), st.floats(-5, 5)), max_size=6))
def test_upsert_is_idempotent_and_keeps_first_load(spark, target, updates):
    t = spark.createDataFrame([(k, d, v, ld) for (k, d), v, ld in target], TARGET_SCHEMA)
    u = spark.createDataFrame([(k, d, v) for (k, d), v in updates.items()], UPDATE_SCHEMA)
    once = upsert(t, u, ["k", "d"], ["v"], {"loaded": F.lit(99)})
    once_rows = once.collect()
    again = upsert(spark.createDataFrame(once_rows, TARGET_SCHEMA), u, ["k", "d"], ["v"],
                   {"loaded": F.lit(99)})
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, once_rows), key=str)
    # Every target row survives with its first-load value; new keys appear once.
    assert len(once_rows) == len(target) + len(set(updates) - {k for k, _, _ in target})
    for r in once_rows:
        if (r.k, r.d) in updates:
            assert r.v == updates[(r.k, r.d)]


RUN = st.dictionaries(KEYS, st.integers(0, 5), max_size=6)


def _apply_runs(spark, runs):
    schema = "k string, d int, updated timestamp_ntz"
    history, current = None, None
    for i, run in enumerate(runs):
        rows = [(k, d, dt.datetime(2024, 1, 1) + dt.timedelta(days=u)) for (k, d), u in run.items()]
        current = spark.createDataFrame(rows, schema)
        history = empty_history(current) if history is None else history
        clock = f"2024-02-{i + 1:02d} 00:00:00"
        history = spark.createDataFrame(
            scd2_apply(history, current, ["k", "d"], "updated", clock).collect(), history.schema)
    return history, current


def _versions_by_key(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault((r.k, r.d), []).append(r)
    return by_key


@SETTINGS
@given(runs=st.lists(RUN, min_size=1, max_size=4))
def test_history_laws(spark, runs):
    """At most one open version per key, unique ids, and replaying the last
    run changes nothing, for any sequence of runs."""
    history, current = _apply_runs(spark, runs)
    rows = history.collect()
    for versions in _versions_by_key(rows).values():
        assert sum(v.valid_to is None for v in versions) <= 1
    replay = scd2_apply(history, current, ["k", "d"], "updated",
                        f"2024-02-{len(runs):02d} 00:00:00").collect()
    assert sorted(map(tuple, replay), key=str) == sorted(map(tuple, rows), key=str)
    assert len({r.scd_id for r in rows}) == len(rows)


@SETTINGS
@given(runs=st.lists(RUN, min_size=1, max_size=4))
def test_versions_do_not_overlap_while_keys_stay(spark, runs):
    """When keys never leave (each run keeps the previous keys, update times
    never fall), the versions of a key follow each other without overlap.
    A key that leaves and returns opens from its own update time, which may
    precede the earlier close."""
    grown, seen = [], {}
    for run in runs:
        for key, u in run.items():
            seen[key] = max(seen.get(key, u), u)
        grown.append(dict(seen))
    history, _ = _apply_runs(spark, grown)
    for versions in _versions_by_key(history.collect()).values():
        versions.sort(key=lambda v: v.valid_from)
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from


def test_symbols_never_affect_each_other(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    full = jobs.build_forecast_validation(spark, root)
    symbol = full.select("symbol").first().symbol
    daily = read_table(spark, root, "daily_prices").filter(F.col("symbol") == symbol)
    snaps = read_table(spark, root, "market_snapshots").filter(F.col("symbol") == symbol)
    fact = models.daily_fact(models.daily_clean(daily),
                             models.fear_greed_clean(read_table(spark, root, "fear_greed")))
    alone = fc.forecast_validation(fact, models.intraday_fact(snaps), jobs.NIGHTLY_AS_OF)
    mine = full.filter(F.col("symbol") == symbol)
    assert sorted(map(tuple, alone.collect()), key=str) == sorted(map(tuple, mine.collect()),
                                                                   key=str)

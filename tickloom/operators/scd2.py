"""Type-2 version history (timestamp strategy, deleted keys closed).

Rules per key, with O the open version (``valid_to`` NULL) and C the current
row:

* C without O (new key, or every version closed): open a version from C.
* O and C, C's updated time later than O's ``scd_updated_at``: close O at C's
  updated time and open a version from C.
* O and C otherwise: unchanged, even when other values differ.
* O without C: close O at the run time.

A malformed prior history with several open versions of one key is repaired
first: the newest stays open and each older one is closed where the next one
starts, so the output never has two open versions of a key.

Closed versions are carried over untouched and never shuffled; only open
versions meet the current rows, in one full outer join on the key.  Each key
yields zero to two output rows from one ``explode``, so the join result is
read once.  Rerunning with the same inputs changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import as_of_literal

VERSION_COLUMNS = ["scd_id", "scd_updated_at", "valid_from", "valid_to"]


def version_id(keys, updated: Column, run: Column) -> Column:
    """32-hex id of a version: the key, its start and the run that opened it."""
    parts = [F.col(k).cast("string") for k in keys] + [updated.cast("string"), run.cast("string")]
    return F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]))


def empty_history(current: DataFrame) -> DataFrame:
    """An empty history with the current rows' columns plus version columns."""
    ts = F.lit(None).cast("timestamp_ntz")
    return current.limit(0).select("*", F.lit(None).cast("string").alias("scd_id"),
                                   ts.alias("scd_updated_at"), ts.alias("valid_from"),
                                   ts.alias("valid_to"))


def scd2_apply(history: DataFrame, current: DataFrame, keys, updated_col: str,
               as_of) -> DataFrame:
    """The next history after one run at ``as_of`` (``current`` has one row per key)."""
    keys = list(keys)
    clock = as_of_literal(as_of)
    fact_cols = [c for c in history.columns if c not in VERSION_COLUMNS]
    closed = history.filter(F.col("valid_to").isNotNull())
    open_all = history.filter(F.col("valid_to").isNull())
    # Several open versions of one key: keep the newest open, close the others
    # where the next one starts.  The window's key partitioning is reused by
    # the join below.
    w = Window.partitionBy(*keys).orderBy("valid_from", "scd_id")
    ranked = open_all.withColumn("_next_from", F.lead("valid_from").over(w))
    closed = closed.unionByName(
        ranked.filter(F.col("_next_from").isNotNull())
        .withColumn("valid_to", F.col("_next_from")).drop("_next_from"))
    open_ = ranked.filter(F.col("_next_from").isNull()).drop("_next_from")

    o = open_.select(*[F.col(c).alias(f"o_{c}") for c in history.columns],
                     F.lit(True).alias("_o"))
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in fact_cols], F.lit(True).alias("_c"))
    cond = [F.col(f"o_{k}") == F.col(f"c_{k}") for k in keys]
    j = o.join(c, cond, "full_outer")

    has_o, has_c = F.col("_o").isNotNull(), F.col("_c").isNotNull()
    c_upd = F.col(f"c_{updated_col}")
    newer = has_o & has_c & (c_upd > F.col("o_scd_updated_at"))
    old_to = (F.when(newer, c_upd).when(has_o & ~has_c, clock)
              .otherwise(F.col("o_valid_to")))
    old_version = F.when(has_o, F.struct(
        *[F.col(f"o_{x}").alias(x) for x in fact_cols],
        F.col("o_scd_id").alias("scd_id"), F.col("o_scd_updated_at").alias("scd_updated_at"),
        F.col("o_valid_from").alias("valid_from"), old_to.alias("valid_to")))
    opens = has_c & (~has_o | newer)
    new_id = version_id([f"c_{k}" for k in keys], c_upd, clock)
    new_version = F.when(opens, F.struct(
        *[F.col(f"c_{x}").alias(x) for x in fact_cols],
        new_id.alias("scd_id"), c_upd.alias("scd_updated_at"), c_upd.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    versions = (j.select(F.explode(F.filter(F.array(old_version, new_version),
                                            lambda v: v.isNotNull())).alias("v"))
                .select("v.*"))
    return closed.unionByName(versions.select(*history.columns))


def as_of_view(history: DataFrame, at) -> DataFrame:
    """Versions valid at ``at``: started at or before it and not closed by it."""
    t = as_of_literal(at)
    return history.filter((F.col("valid_from") <= t)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))

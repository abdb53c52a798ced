"""Set-based upsert (MERGE) of keyed updates into a target table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, updates: DataFrame, keys, update_cols,
           insert_values: dict[str, Column]) -> DataFrame:
    """Merge ``updates`` (one row per key) into ``target``.

    Target rows whose key has an update take the update's ``update_cols`` (a
    NULL in the update overwrites) and keep every other column, such as the
    first-load time.  Target rows without an update stay as they are, repeats
    included.  Updates with no target row are inserted once, with the other
    target columns taken from ``insert_values`` (NULL when absent).

    The target is joined to the updates once (the planner broadcasts the
    updates when they are small, the usual case for a daily load) and the new
    keys are found with an anti join on the target's keys.  Running the same
    merge on its own output changes nothing.
    """
    keys = list(keys)
    marker = "_upsert_hit"
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in update_cols],
                       F.lit(True).alias(marker))
    merged = target.join(u, keys, "left")
    hit = F.col(marker).isNotNull()
    updated = merged.select(*[
        (F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in update_cols
         else F.col(c)) for c in target.columns])
    new_keys = updates.join(target.select(*keys), keys, "left_anti")
    inserted = new_keys.select(*[
        (F.col(c) if c in keys or c in update_cols
         else insert_values.get(c, F.lit(None)).cast(target.schema[c].dataType).alias(c))
        for c in target.columns])
    return updated.unionByName(inserted)

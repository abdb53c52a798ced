"""Calendar gaps in per-key date series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_gaps(df: DataFrame, keys, date_col: str) -> DataFrame:
    """Maximal runs of missing calendar days between each key's first and last
    date: (keys, gap_start, gap_end, gap_days).  One window pass over the
    distinct dates of each key."""
    days = df.select(*keys, date_col).filter(F.col(date_col).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(date_col)
    nxt = F.lead(date_col).over(w)
    return (days.withColumn("_next", nxt)
            .filter(F.datediff("_next", date_col) > 1)
            .select(*keys, F.date_add(date_col, 1).alias("gap_start"),
                    F.date_sub("_next", 1).alias("gap_end"),
                    (F.datediff("_next", date_col) - 1).cast("int").alias("gap_days")))


def calendar(df: DataFrame, keys, date_col: str) -> DataFrame:
    """Every calendar day from each key's first to last date."""
    bounds = df.groupBy(*keys).agg(F.min(date_col).alias("_a"), F.max(date_col).alias("_b"))
    return bounds.select(*keys, F.explode(F.sequence("_a", "_b")).alias(date_col))

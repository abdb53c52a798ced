"""Aggregate statistics with explicit NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_safe(c: Column) -> Column:
    """NaN turned into NULL."""
    return F.when(~F.isnan(c), c)


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL below two
    such rows or when either side has zero variance."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    bx, by = F.when(both, x), F.when(both, y)
    n = F.count(F.when(both, 1))
    sx, sy = F.stddev_pop(bx), F.stddev_pop(by)
    # Built from covariance and deviations with a guarded division, so a
    # constant group gives NULL instead of a division-by-zero error.
    r = F.try_divide(F.covar_pop(bx, by), sx * sy)
    return F.when((n >= 2) & (sx > 0) & (sy > 0), nan_safe(r))


def share_true(c) -> Column:
    """Share of rows where a boolean column is true (NULL counts as not true)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.avg(F.when(c, 1.0).otherwise(0.0))

"""Scalar column expressions.

All of these are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five accepted sentiment labels, in score order.
SENTIMENT_LABELS = ["Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed"]

# Buy-pressure levels and the taker-buy ratio each one starts at; a ratio
# below the last threshold, or a NULL ratio, is strong sell pressure.
BUY_PRESSURE_LEVELS = [
    (0.55, "strong_buy_pressure"),
    (0.50, "moderate_buy_pressure"),
    (0.45, "neutral_or_mild_sell_pressure"),
]
STRONG_SELL = "strong_sell_pressure"

# Stand-in for a missing load time when picking the later of two times.
EPOCH_FLOOR = "1900-01-01 00:00:00"


def col_(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def to_ntz(value) -> Column:
    """A wall-clock timestamp literal (no zone) from text or a datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_of_literal(as_of) -> Column:
    """The injected run clock as a TIMESTAMP_NTZ literal."""
    return to_ntz(as_of)


def epoch_floor() -> Column:
    """The stand-in for a missing load time (1900-01-01)."""
    return to_ntz(EPOCH_FLOOR)


def rnd(c, places: int) -> Column:
    """Round half away from zero to ``places`` decimals.

    Scales, rounds to an integer and scales back, so a double such as 1.005
    (stored as 1.00499...) rounds the way its binary value says.
    """
    scale = float(10 ** places)
    return F.round(col_(c) * F.lit(scale), 0) / F.lit(scale)


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(col_(num), col_(den))


def nan_to_null(c) -> Column:
    """NaN turned into NULL, other values kept."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def direction(value, baseline) -> Column:
    """'up' if value > baseline, 'down' if lower, else 'neutral' (NULLs too)."""
    value, baseline = col_(value), col_(baseline)
    return (F.when(value > baseline, "up")
            .when(value < baseline, "down")
            .otherwise("neutral"))


def buy_pressure(ratio) -> Column:
    """Buy-pressure level of a taker-buy ratio; NULL falls to strong sell."""
    ratio = col_(ratio)
    expr = None
    for threshold, label in BUY_PRESSURE_LEVELS:
        expr = (F.when(ratio >= threshold, label) if expr is None
                else expr.when(ratio >= threshold, label))
    return expr.otherwise(STRONG_SELL)


def utc_instant(c) -> Column:
    """The instant of a zone-less UTC wall-clock timestamp, whatever the
    session time zone (watermarks and event-time windows need instants)."""
    c = col_(c)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.extract(F.lit("SECOND"), c), F.lit("UTC"))

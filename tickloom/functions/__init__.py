"""Column-level building blocks shared by every job (all JVM-side built-ins)."""

from tickloom.functions.columns import (
    BUY_PRESSURE_LEVELS, SENTIMENT_LABELS, as_of_literal, buy_pressure, direction,
    epoch_floor, nan_to_null, rnd, safe_div, to_ntz,
)

__all__ = ["BUY_PRESSURE_LEVELS", "SENTIMENT_LABELS", "as_of_literal", "buy_pressure",
           "direction", "epoch_floor", "nan_to_null", "rnd", "safe_div", "to_ntz"]

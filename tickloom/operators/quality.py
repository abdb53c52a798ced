"""Data tests: each returns the violating rows, or counts of them.

The row-counting rules (not null, value range, price consistency) and the
uniqueness rule of one relation are evaluated together in one grouped pass
(``rule_report``); every rule gets its own count, so one failing rule never
hides another.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickloom.functions.columns import as_of_literal


def null_violation(cols) -> Column:
    """True when any of ``cols`` is NULL."""
    return F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()


def check_not_null(df: DataFrame, cols, keep) -> DataFrame:
    """Rows with a NULL in any of ``cols``, naming the empty columns in order."""
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return df.filter(null_violation(cols)).select(*keep, names.alias("null_columns"))


def check_unique(df: DataFrame, keys) -> DataFrame:
    """Key values (no NULL part) seen in two or more rows, with their count."""
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def accepted_violation(col: str, values) -> Column:
    """True for a non-NULL value outside ``values`` (exact match)."""
    c = F.col(col)
    return c.isNotNull() & ~c.isin(*values)


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with counts."""
    return (df.filter(accepted_violation(col, values)).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_rows")))


def ohlc_violation(o="open", h="high", low="low", c="close") -> Column:
    """A price not positive, a high below another price, or a low above one.
    A comparison with NULL never flags."""
    o, h, low, c = F.col(o), F.col(h), F.col(low), F.col(c)
    cond = (o <= 0) | (h <= 0) | (low <= 0) | (c <= 0) \
        | (h < o) | (h < c) | (h < low) | (low > o) | (low > c) | (low > h)
    return F.coalesce(cond, F.lit(False))


def range_violation(col: str, lo, hi) -> Column:
    """True for a value outside [lo, hi]; NULL never flags."""
    c = F.col(col)
    return F.coalesce((c < lo) | (c > hi), F.lit(False))


@dataclass
class Rule:
    """One data test on one relation."""
    relation: str
    rule: str               # not_null | unique | accepted_values | ohlc | range
    columns: list = field(default_factory=list)
    values: list | None = None
    low: float | None = None
    high: float | None = None

    @property
    def column_name(self) -> str:
        return "*" if self.rule == "ohlc" else "+".join(self.columns)

    def failure_count(self) -> Column | None:
        """Aggregate counting failures, for rules decided row by row."""
        if self.rule == "not_null":
            return F.count_if(F.col(self.columns[0]).isNull())
        if self.rule == "range":
            return F.count_if(range_violation(self.columns[0], self.low, self.high))
        if self.rule == "ohlc":
            return F.count_if(ohlc_violation(*self.columns))
        if self.rule == "accepted_values":
            c = self.columns[0]
            return F.count_distinct(F.when(accepted_violation(c, self.values), F.col(c)))
        return None


#: Rules decided row by row, so that their failures can be counted in passing.
ROW_RULES = ("not_null", "range", "ohlc")


def watch_rows(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, Observation]:
    """``df`` that counts its rows and each row rule's failures while it is written.

    After the write, the observation holds ``rows`` and one count per rule of
    ``ROW_RULES``, in their order, as ``rule_0``, ``rule_1`` and so on.  No second
    scan is needed.  Watch the outermost plan of a write: a stage below a shuffle
    may run again after a lost executor and would then count its rows twice.
    """
    seen = Observation()
    counts = [r.failure_count().alias(f"rule_{i}") for i, r in enumerate(r for r in rules if r.rule in ROW_RULES)]
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts), seen


def _entry(r: Rule, failures: Column) -> Column:
    return F.struct(F.lit(r.relation).alias("relation"), F.lit(r.rule).alias("rule"),
                    F.lit(r.column_name).alias("column_name"),
                    F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"))


def rule_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """(relation, rule, column_name, failures, status) for rules on one relation.

    Row-counting rules and the uniqueness rule come out of one pass: rows are
    grouped by the uniqueness key (partially on the map side), each group
    carries its row count and its share of every row rule, and a final
    aggregation adds them up.  Key groups with a NULL part never count as
    repeats.  Accepted-value rules count distinct values, which cannot be
    added up across groups, so each is its own distinct aggregation
    (distributed by value, never gathered into one task).
    """
    uniques = [r for r in rules if r.rule == "unique"]
    counted = [r for r in rules if r.rule in ROW_RULES]
    distinct = [r for r in rules if r.rule == "accepted_values"]
    if len(uniques) > 1:
        raise ValueError("one uniqueness rule per relation")
    keys = uniques[0].columns if uniques else []
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[r.failure_count().alias(f"_p{i}") for i, r in enumerate(counted)])
    totals = [F.sum(f"_p{i}").alias(f"_t{i}") for i in range(len(counted))]
    entries = [_entry(r, F.col(f"_t{i}")) for i, r in enumerate(counted)]
    if uniques:
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(k).isNotNull()
        totals.append(F.count_if(complete & (F.col("_n") > 1)).alias("_tu"))
        entries.append(_entry(uniques[0], F.col("_tu")))
    parts = [grouped.agg(*totals).select(F.inline(F.array(*entries)))] if entries else []
    for r in distinct:
        parts.append(df.agg(r.failure_count().alias("_d"))
                     .select(F.inline(F.array(_entry(r, F.col("_d"))))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def freshness_status(age_seconds: Column, warn_seconds: int, error_seconds: int) -> Column:
    """error past the error limit (or with no data), warn past the warn limit."""
    return (F.when(age_seconds.isNull() | (age_seconds > error_seconds), "error")
            .when(age_seconds > warn_seconds, "warn").otherwise("pass"))


def freshness(df: DataFrame, source: str, col: str, warn_hours: int, error_hours: int,
              as_of, by=()) -> DataFrame:
    """Age of the newest ``col`` (per ``by`` group, or overall) graded against
    the warn and error limits."""
    clock = as_of_literal(as_of)
    grouped = df.groupBy(*by) if by else df
    agg = grouped.agg(F.max(col).alias("max_fetched_at"))
    age = F.timestamp_diff("SECOND", F.col("max_fetched_at"), clock)
    return agg.select(F.lit(source).alias("source"), *by, "max_fetched_at",
                      age.alias("age_seconds"),
                      freshness_status(age, warn_hours * 3600, error_hours * 3600).alias("status"))

"""Plain-SQL statements of the data tests and freshness grades (see
``sql_equivalents`` for conventions)."""

from tickloom.functions.columns import SENTIMENT_LABELS
from tickloom.plans.quality_jobs import TEST_SUITE
from tickloom.plans.sql_equivalents import _FORECAST_ALL

_LABELS = ", ".join("'" + v + "'" for v in SENTIMENT_LABELS)

CHECK_NOT_NULL_SQL = """
SELECT symbol, fetched_at, snapshot_date, snapshot_hour,
       CONCAT_WS(',', CASE WHEN fetched_at IS NULL THEN 'fetched_at' END,
                      CASE WHEN snapshot_date IS NULL THEN 'snapshot_date' END,
                      CASE WHEN snapshot_hour IS NULL THEN 'snapshot_hour' END,
                      CASE WHEN close IS NULL THEN 'close' END) AS null_columns
FROM market_snapshots
WHERE fetched_at IS NULL OR snapshot_date IS NULL OR snapshot_hour IS NULL OR close IS NULL
"""

CHECK_UNIQUE_SQL = """
SELECT 'daily_prices' AS relation, symbol, CAST(trade_date AS TIMESTAMP) AS key_time,
       COUNT(*) AS occurrences
FROM daily_prices WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
GROUP BY symbol, trade_date HAVING COUNT(*) > 1
UNION ALL
SELECT 'fear_greed', CAST(NULL AS VARCHAR), CAST(sentiment_date AS TIMESTAMP), COUNT(*)
FROM fear_greed WHERE sentiment_date IS NOT NULL
GROUP BY sentiment_date HAVING COUNT(*) > 1
UNION ALL
SELECT 'market_snapshots', symbol, fetched_at, COUNT(*)
FROM market_snapshots WHERE symbol IS NOT NULL AND fetched_at IS NOT NULL
GROUP BY symbol, fetched_at HAVING COUNT(*) > 1
"""

CHECK_ACCEPTED_LABELS_SQL = f"""
SELECT fng_label, COUNT(*) AS n_rows FROM fear_greed
WHERE fng_label IS NOT NULL AND fng_label NOT IN ({_LABELS})
GROUP BY fng_label
"""

_OHLC = """({o} <= 0 OR {h} <= 0 OR {l} <= 0 OR {c} <= 0 OR {h} < {o} OR {h} < {c} OR {h} < {l}
     OR {l} > {o} OR {l} > {c} OR {l} > {h})"""

CHECK_OHLC_CONSISTENCY_SQL = f"""
SELECT symbol, trade_date, open, high, low, close FROM daily_prices
WHERE COALESCE({_OHLC.format(o='open', h='high', l='low', c='close')}, FALSE)
"""

CHECK_FEAR_GREED_RANGE_SQL = """
SELECT sentiment_date, fng_value FROM fear_greed WHERE fng_value < 0 OR fng_value > 100
"""

_AGE = ("CAST(TRUNC((EPOCH_US(TIMESTAMP '2026-01-01 12:00:00') - EPOCH_US(MAX(fetched_at)))"
        " / 1000000.0) AS BIGINT)")


def _fresh(source, warn, err, by=""):
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    return f"""
SELECT '{source}' AS source, {sel}MAX(fetched_at) AS max_fetched_at, {_AGE} AS age_seconds,
       CASE WHEN {_AGE} IS NULL OR {_AGE} > {err * 3600} THEN 'error'
            WHEN {_AGE} > {warn * 3600} THEN 'warn' ELSE 'pass' END AS status
FROM {source} {grp}"""


SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    [_fresh("daily_prices", 36, 72), _fresh("fear_greed", 36, 72),
     _fresh("market_snapshots", 12, 24)])

SYMBOL_FRESHNESS_SQL = " UNION ALL ".join(
    [_fresh("daily_prices", 36, 72, "symbol"), _fresh("market_snapshots", 12, 24, "symbol")])

_REL_CTES = _FORECAST_ALL + """,
daily_clean AS (SELECT * FROM daily_clean_v),
fear_greed_clean AS (SELECT * FROM fear_greed_clean_v),
daily_fact AS (SELECT * FROM daily_fact_v),
intraday_fact AS (SELECT * FROM intraday_fact_v),
forecast_validation AS (SELECT * FROM forecast_v)"""


def _rule_sql(r) -> str:
    col = r.columns[0] if r.columns else ""
    if r.rule == "not_null":
        fail = f"SELECT COUNT(*) FROM {r.relation} WHERE {col} IS NULL"
    elif r.rule == "unique":
        keys = ", ".join(r.columns)
        nn = " AND ".join(f"{k} IS NOT NULL" for k in r.columns)
        fail = (f"SELECT COUNT(*) FROM (SELECT {keys} FROM {r.relation} WHERE {nn} "
                f"GROUP BY {keys} HAVING COUNT(*) > 1)")
    elif r.rule == "accepted_values":
        fail = (f"SELECT COUNT(DISTINCT {col}) FROM {r.relation} "
                f"WHERE {col} IS NOT NULL AND {col} NOT IN ({_LABELS})")
    elif r.rule == "range":
        fail = f"SELECT COUNT(*) FROM {r.relation} WHERE {col} < {r.low} OR {col} > {r.high}"
    else:
        o, h, low, c = r.columns
        fail = (f"SELECT COUNT(*) FROM {r.relation} WHERE COALESCE("
                f"{_OHLC.format(o=o, h=h, l=low, c=c)}, FALSE)")
    return (f"SELECT '{r.relation}' AS relation, '{r.rule}' AS rule, "
            f"'{r.column_name}' AS column_name, ({fail}) AS failures")


DATA_TEST_REPORT_SQL = (
    "WITH " + _REL_CTES.strip() + "\nSELECT relation, rule, column_name, failures, "
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n"
    + "\nUNION ALL\n".join(_rule_sql(r) for rules in TEST_SUITE.values() for r in rules)
    + ")")

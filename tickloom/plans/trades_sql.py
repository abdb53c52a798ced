"""Plain-SQL statements of the trade-feed aggregates (see ``sql_equivalents``)."""

# The round trip through text hides Parquet column statistics, which omit NaN
# and would otherwise let the engine assume no price is NaN.
_CLEAN = """
clean AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY trade_id ORDER BY received_at) AS k
                 FROM trades) WHERE k = 1 AND NOT isnan(CAST(CAST(price AS VARCHAR) AS DOUBLE)))"""

TRADE_DAILY_BARS_SQL = f"""
WITH {_CLEAN.strip()}
SELECT symbol, CAST(ts AS DATE) AS trade_date,
       ARG_MIN(price, (ts, trade_id)) AS open, MAX(price) AS high, MIN(price) AS low,
       ARG_MAX(price, (ts, trade_id)) AS close, SUM(qty) AS volume_base,
       SUM(price * qty) AS volume_quote, COUNT(*) AS trade_count,
       SUM(CASE WHEN taker_buy THEN qty ELSE 0 END) AS taker_buy_base,
       CASE WHEN SUM(qty) > 0
            THEN ROUND(SUM(CASE WHEN taker_buy THEN qty ELSE 0 END) / SUM(qty), 6) END
         AS taker_buy_ratio
FROM clean GROUP BY symbol, CAST(ts AS DATE)
"""

TRADE_DAY_TO_DATE_SNAPSHOTS_SQL = f"""
WITH {_CLEAN.strip()},
hours AS (SELECT * FROM (VALUES (4), (8), (12), (16), (20)) t(h)),
x AS (SELECT c.*, CAST(c.ts AS DATE) AS d, hours.h FROM clean c JOIN hours
        ON c.ts < CAST(CAST(c.ts AS DATE) AS TIMESTAMP) + to_hours(hours.h))
SELECT symbol, d AS snapshot_date, CAST(h AS INTEGER) AS snapshot_hour,
       CAST(d AS TIMESTAMP) + to_hours(h) AS fetched_at,
       ARG_MIN(price, (ts, trade_id)) AS open, MAX(price) AS high, MIN(price) AS low,
       ARG_MAX(price, (ts, trade_id)) AS close, SUM(qty) AS volume_base,
       SUM(price * qty) AS volume_quote, COUNT(*) AS trades,
       SUM(CASE WHEN taker_buy THEN qty ELSE 0 END) AS taker_buy_volume,
       SUM(CASE WHEN taker_buy THEN price * qty ELSE 0 END) AS taker_buy_quote,
       CASE WHEN SUM(qty) > 0
            THEN ROUND(SUM(CASE WHEN taker_buy THEN qty ELSE 0 END) / SUM(qty), 6) END
         AS taker_buy_ratio
FROM x GROUP BY symbol, d, h
"""

LATE_TRADE_REPORT_SQL = """
WITH per_id AS (
  SELECT trade_id, ANY_VALUE(symbol) AS symbol, ANY_VALUE(ts) AS ts,
         ANY_VALUE(received_at) AS received_at, COUNT(*) AS copies
  FROM trades GROUP BY trade_id)
SELECT symbol, CAST(ts AS DATE) AS trade_date, COUNT(*) AS n_trades,
       COUNT(*) FILTER (WHERE EPOCH_US(received_at) - EPOCH_US(ts) > 300000000) AS n_late,
       MAX(CAST(TRUNC((EPOCH_US(received_at) - EPOCH_US(ts)) / 1000000.0) AS BIGINT))
         AS max_delay_seconds,
       SUM(copies) - COUNT(*) AS n_redelivered
FROM per_id GROUP BY symbol, CAST(ts AS DATE)
"""

# The exactly-once trade table: one row per trade id (copies are identical).
EXACTLY_ONCE_TRADES_SQL = """
SELECT trade_id, symbol, ts, price, qty, taker_buy, received_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY trade_id ORDER BY received_at) AS k FROM trades)
WHERE k = 1
"""

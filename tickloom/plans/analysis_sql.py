"""Plain-SQL statements of the summaries and accuracy studies (see
``sql_equivalents``)."""

from tickloom.plans.sql_equivalents import (
    _DAILY_FACT_CTES, _ELIGIBLE_CTES, _FACT_BY_KEY_CTE, _INTRADAY_FACT_CTE, _LATEST_SNAPSHOT_CTE,
    _with,
)

SENTIMENT_RETURN_REGRESSION_SQL = _with(_DAILY_FACT_CTES + "," + _FACT_BY_KEY_CTE, """
, g AS (SELECT symbol, COUNT(*) AS n,
               COVAR_POP(CAST(fear_greed_value AS DOUBLE), day_return_pct) AS cxy,
               VAR_POP(CAST(fear_greed_value AS DOUBLE)) AS vx, VAR_POP(day_return_pct) AS vy,
               AVG(CAST(fear_greed_value AS DOUBLE)) AS mx, AVG(day_return_pct) AS my
        FROM fact_by_key WHERE fear_greed_value IS NOT NULL AND day_return_pct IS NOT NULL
        GROUP BY symbol)
SELECT symbol, n, CASE WHEN n >= 3 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 3 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g""")

SNAPSHOT_VS_DAILY_CLOSE_SQL = _with(_INTRADAY_FACT_CTE + "," + _LATEST_SNAPSHOT_CTE, """
, d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, trade_date ORDER BY
          fetched_at DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
          high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
          inserted_at DESC NULLS LAST) AS k FROM daily_prices) WHERE k = 1)
SELECT d.symbol, d.trade_date, d.close AS daily_close, s.close AS snapshot_close,
       s.snapshot_hour, ROUND((s.close - d.close) / NULLIF(d.close, 0) * 100, 4) AS diff_pct
FROM d JOIN latest_snapshot s ON s.symbol = d.symbol AND s.snapshot_date = d.trade_date""")

DAILY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT symbol, trade_date FROM daily_prices),
n AS (SELECT symbol, trade_date, LEAD(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS nx
      FROM d)
SELECT symbol, CAST(trade_date + 1 AS DATE) AS gap_start, CAST(nx - 1 AS DATE) AS gap_end,
       CAST(nx - trade_date - 1 AS INTEGER) AS gap_days
FROM n WHERE nx - trade_date > 1
"""

MISSING_POLLS_SQL = """
WITH b AS (SELECT symbol, MIN(snapshot_date) AS a, MAX(snapshot_date) AS z
           FROM market_snapshots GROUP BY symbol),
days AS (SELECT symbol, CAST(UNNEST(GENERATE_SERIES(a, z, INTERVAL 1 DAY)) AS DATE) AS snapshot_date
         FROM b),
slots AS (SELECT * FROM (VALUES (0), (4), (8), (12), (16), (20)) t(slot)),
per AS (SELECT symbol, snapshot_date, COUNT(*) AS n FROM market_snapshots GROUP BY ALL),
filled AS (SELECT DISTINCT symbol, snapshot_date, CAST(FLOOR(snapshot_hour / 4) * 4 AS INTEGER) AS slot
           FROM market_snapshots),
grid AS (SELECT d.symbol, d.snapshot_date, s.slot,
                EXISTS (SELECT 1 FROM filled f WHERE f.symbol = d.symbol
                        AND f.snapshot_date = d.snapshot_date AND f.slot = s.slot) AS is_filled
         FROM days d CROSS JOIN slots s)
SELECT g.symbol, g.snapshot_date, COALESCE(MAX(p.n), 0) AS n_snapshots,
       CAST(COUNT(*) FILTER (WHERE is_filled) AS INTEGER) AS slots_filled,
       LIST(g.slot ORDER BY g.slot) FILTER (WHERE NOT is_filled) AS missing_slots
FROM grid g LEFT JOIN per p ON p.symbol = g.symbol AND p.snapshot_date = g.snapshot_date
GROUP BY g.symbol, g.snapshot_date
HAVING COUNT(*) FILTER (WHERE is_filled) < 6
"""

_ACC = """COUNT(*) AS n_forecasts, COUNT(a.close) AS n_validated,
       AVG(ABS(a.close - {p})) FILTER (WHERE a.close IS NOT NULL) AS mae_usd,
       AVG(ABS(a.close - {p}) / NULLIF({p}, 0) * 100) FILTER (WHERE a.close IS NOT NULL) AS mape_pct,
       AVG(CASE WHEN (CASE WHEN a.close > {b} THEN 'up' WHEN a.close < {b} THEN 'down'
                           ELSE 'neutral' END) = {d} THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE a.close IS NOT NULL) AS direction_hit_rate"""

FORECAST_ACCURACY_BY_HORIZON_SQL = _with(
    _DAILY_FACT_CTES + "," + _INTRADAY_FACT_CTE + "," + _LATEST_SNAPSHOT_CTE + "," + _ELIGIBLE_CTES, f"""
, h AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5)) t(day_ahead)),
f AS (SELECT n.symbol, h.day_ahead, CAST(n.trade_date + h.day_ahead AS DATE) AS prediction_date,
             n.close_price_usd AS base_close,
             n.close_price_usd * POW(1 + n.m, h.day_ahead) AS predicted_close,
             CASE WHEN n.m > 0 THEN 'up' WHEN n.m < 0 THEN 'down' ELSE 'neutral' END AS pdir
      FROM numbered n CROSS JOIN h WHERE n.record_number > 7)
SELECT f.symbol, CAST(f.day_ahead AS INTEGER) AS day_ahead,
       {_ACC.format(p='f.predicted_close', b='f.base_close', d='f.pdir')}
FROM f LEFT JOIN latest_snapshot a ON a.symbol = f.symbol AND a.snapshot_date = f.prediction_date
GROUP BY f.symbol, f.day_ahead""")

FORECAST_LOOKBACK_SWEEP_SQL = _with(
    _DAILY_FACT_CTES + "," + _INTRADAY_FACT_CTE + "," + _LATEST_SNAPSHOT_CTE + "," + _ELIGIBLE_CTES, """
, r AS (SELECT symbol, trade_date, close_price_usd,
               ROW_NUMBER() OVER w AS rn,
               AVG(day_return_pct) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS m3,
               AVG(day_return_pct) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS m5,
               AVG(day_return_pct) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS m7,
               AVG(day_return_pct) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS m14,
               AVG(day_return_pct) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS m30
        FROM eligible WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
l AS (SELECT symbol, trade_date, close_price_usd, rn, lb.lookback,
             CASE lb.lookback WHEN 3 THEN m3 WHEN 5 THEN m5 WHEN 7 THEN m7 WHEN 14 THEN m14
                              ELSE m30 END AS m
      FROM r CROSS JOIN (VALUES (3), (5), (7), (14), (30)) lb(lookback)
      WHERE rn > lb.lookback),
f AS (SELECT symbol, lookback, CAST(trade_date + 1 AS DATE) AS prediction_date,
             close_price_usd AS base_close, close_price_usd * (1 + m) AS predicted,
             CASE WHEN m > 0 THEN 'up' WHEN m < 0 THEN 'down' ELSE 'neutral' END AS pdir
      FROM l)
SELECT f.symbol, CAST(f.lookback AS INTEGER) AS lookback, COUNT(*) AS n_forecasts,
       COUNT(a.close) AS n_validated,
       AVG(ABS(a.close - f.predicted) / NULLIF(f.predicted, 0) * 100)
         FILTER (WHERE a.close IS NOT NULL) AS mape_pct,
       AVG(CASE WHEN (CASE WHEN a.close > f.base_close THEN 'up' WHEN a.close < f.base_close
                           THEN 'down' ELSE 'neutral' END) = f.pdir THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE a.close IS NOT NULL) AS direction_hit_rate
FROM f LEFT JOIN latest_snapshot a ON a.symbol = f.symbol AND a.snapshot_date = f.prediction_date
GROUP BY f.symbol, f.lookback""")

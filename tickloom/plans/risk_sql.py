"""Plain-SQL statements of the risk views (see ``sql_equivalents``)."""

from tickloom.plans.market_sql import _BARS, _priced
from tickloom.plans.sql_equivalents import FORECAST_ALL_HORIZONS_SQL

FORECAST_PRICE_RANGES_SQL = f"""
WITH forecasts AS ({FORECAST_ALL_HORIZONS_SQL}),
actual AS (SELECT symbol, snapshot_date,
                  CASE WHEN NOT isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE)) THEN close END AS actual_close
           FROM market_snapshots WHERE fetched_at IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY symbol, snapshot_date
                                      ORDER BY fetched_at DESC, actual_close DESC NULLS LAST) = 1),
scored AS (SELECT f.symbol, base_date, day_ahead, prediction_date, predicted_close, actual_close,
                  CASE WHEN {_priced("predicted_close")} THEN actual_close / predicted_close END AS ratio
           FROM forecasts f LEFT JOIN actual a ON a.symbol = f.symbol AND a.snapshot_date = f.prediction_date),
known AS (SELECT q.symbol, q.base_date, q.day_ahead, COUNT(a.ratio) AS n_known,
                 LIST(a.ratio ORDER BY a.ratio) FILTER (a.ratio IS NOT NULL) AS ratios
          FROM scored q LEFT JOIN scored a ON a.symbol = q.symbol AND a.day_ahead = q.day_ahead
                                          AND a.prediction_date <= q.base_date
          GROUP BY ALL),
ends AS (SELECT *, CASE WHEN n_known >= 9 THEN ratios[(n_known + 1) // 10] END AS low,
                   CASE WHEN n_known >= 9 THEN ratios[n_known + 1 - (n_known + 1) // 10] END AS high
         FROM known)
SELECT symbol, base_date, day_ahead, prediction_date, predicted_close, n_known,
       predicted_close * low AS lower_close, predicted_close * high AS upper_close, actual_close,
       ratio BETWEEN low AND high AS is_inside
FROM scored JOIN ends USING (symbol, base_date, day_ahead)
"""

SNAPSHOT_STALENESS_SQL = f"""
WITH once AS (SELECT DISTINCT trade_id, symbol, ts, price FROM trades WHERE {_priced("price")}),
prices AS (SELECT symbol, fetched_at, MAX(close) AS close FROM market_snapshots WHERE {_priced("close")} GROUP BY ALL),
compared AS (SELECT t.symbol, CAST(FLOOR((epoch_us(ts) - epoch_us(fetched_at)) / 3600000000) AS INTEGER) AS age_hours,
                    ABS(price - close) / close * 100 AS drift
             FROM once t ASOF JOIN prices p ON p.symbol = t.symbol AND p.fetched_at <= t.ts)
SELECT symbol, age_hours, COUNT(*) AS n_trades, AVG(drift) AS mean_drift_pct, MAX(drift) AS max_drift_pct
FROM compared GROUP BY ALL
"""

SYMBOL_CORRELATIONS_SQL = f"""
WITH {_BARS.strip()},
pairs AS (SELECT a.symbol, b.symbol AS other_symbol, COUNT(*) AS n_days, ROUND(CORR(a.r, b.r), 6) AS return_corr
          FROM bars a JOIN bars b ON b.trade_date = a.trade_date AND b.symbol <> a.symbol
          GROUP BY ALL
          HAVING COUNT(*) >= 10 AND MIN(a.r) < MAX(a.r) AND MIN(b.r) < MAX(b.r))
SELECT symbol, CAST(ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY return_corr DESC, other_symbol) AS INTEGER) AS rank,
       other_symbol, n_days, return_corr
FROM pairs QUALIFY rank <= 10
"""

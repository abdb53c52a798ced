"""Plain-SQL statements of the market views (see ``sql_equivalents``)."""

# A round trip through text hides Parquet column statistics, which omit NaN.
_PRICED = "({0} > 0 AND NOT isnan(CAST(CAST({0} AS VARCHAR) AS DOUBLE)))"


def _priced(*columns: str) -> str:
    return " AND ".join(_PRICED.format(column) for column in columns)


_BARS = f"""
bars AS (
  SELECT symbol, trade_date, (close - open) / open AS r
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, trade_date
                                     ORDER BY fetched_at DESC, close DESC, open DESC) AS k
        FROM daily_prices WHERE {_priced("open", "close")}) WHERE k = 1)"""

MARKET_INDEX_FORECAST_SQL = f"""
WITH {_BARS.strip()},
days AS (SELECT trade_date, AVG(r) AS r FROM bars GROUP BY trade_date),
market AS (SELECT trade_date, r, 100 * EXP(SUM(LN(1 + r)) OVER (ORDER BY trade_date)) AS level,
                  ROW_NUMBER() OVER (ORDER BY trade_date) AS n,
                  AVG(r) OVER (ORDER BY trade_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS m
           FROM days),
every AS (SELECT CAST(trade_date + h AS DATE) AS prediction_date, CAST(h AS INTEGER) AS day_ahead,
                 trade_date AS base_date, level AS base_level, m, level * POW(1 + m, h) AS predicted_level
          FROM market, (VALUES (1), (2), (3), (4), (5)) t(h) WHERE n > 7),
kept AS (SELECT * FROM every QUALIFY ROW_NUMBER() OVER (PARTITION BY prediction_date ORDER BY base_date DESC) = 1),
scored AS (SELECT k.*, a.level AS actual_level,
                  CASE WHEN k.m > 0 THEN 'up' WHEN k.m < 0 THEN 'down' ELSE 'neutral' END AS predicted_direction,
                  CASE WHEN a.level > base_level THEN 'up' WHEN a.level < base_level THEN 'down'
                       WHEN a.level IS NOT NULL THEN 'neutral' END AS actual_direction
           FROM kept k LEFT JOIN market a ON a.trade_date = k.prediction_date)
SELECT prediction_date, day_ahead, base_date, base_level, predicted_level, actual_level,
       ROUND((actual_level - predicted_level) / predicted_level * 100, 4) AS error_pct,
       predicted_direction, actual_direction, predicted_direction = actual_direction AS direction_match
FROM scored
"""

SNAPSHOT_WINDOWS_SQL = """
WITH once AS (
  SELECT * FROM market_snapshots
  QUALIFY ROW_NUMBER() OVER (PARTITION BY symbol, fetched_at ORDER BY
    snapshot_date DESC NULLS LAST, trades DESC NULLS LAST, volume_base DESC NULLS LAST,
    volume_quote DESC NULLS LAST, taker_buy_volume DESC NULLS LAST, close DESC NULLS LAST,
    open DESC NULLS LAST) = 1),
seen AS (SELECT *, LAG(fetched_at) OVER d AS before, LAG(trades) OVER d AS t, LAG(volume_base) OVER d AS b,
                LAG(volume_quote) OVER d AS q, LAG(taker_buy_volume) OVER d AS v, LAG(close) OVER d AS c
         FROM once WINDOW d AS (PARTITION BY symbol, snapshot_date ORDER BY fetched_at)),
added AS (SELECT symbol, snapshot_date, COALESCE(before, CAST(snapshot_date AS TIMESTAMP)) AS window_start,
                 fetched_at AS window_end,
                 CASE WHEN before IS NULL THEN trades ELSE trades - t END AS trades,
                 ROUND(CASE WHEN before IS NULL THEN volume_base ELSE volume_base - b END, 6) AS volume_base,
                 ROUND(CASE WHEN before IS NULL THEN volume_quote ELSE volume_quote - q END, 2) AS volume_quote,
                 ROUND(CASE WHEN before IS NULL THEN taker_buy_volume ELSE taker_buy_volume - v END, 6)
                   AS taker_buy_volume,
                 close, CASE WHEN before IS NULL THEN open ELSE c END AS start
          FROM seen)
SELECT symbol, snapshot_date, window_start, window_end, trades, volume_base, volume_quote, taker_buy_volume,
       CASE WHEN volume_base > 0 AND taker_buy_volume / volume_base BETWEEN 0 AND 1
            THEN ROUND(taker_buy_volume / volume_base, 6) END AS taker_buy_ratio,
       ROUND((close - start) / NULLIF(start, 0) * 100, 4) AS return_pct
FROM added
"""

PRICE_OF_RECORD_SQL = f"""
WITH d AS (SELECT symbol, trade_date, ARG_MAX(close, (fetched_at, close)) AS daily_close
           FROM daily_prices WHERE {_priced("close")} GROUP BY ALL),
s AS (SELECT symbol, snapshot_date AS trade_date, ARG_MAX(close, (fetched_at, close)) AS snapshot_close
      FROM market_snapshots WHERE {_priced("close")} GROUP BY ALL),
once AS (SELECT DISTINCT trade_id, symbol, ts, price FROM trades
         WHERE NOT isnan(CAST(CAST(price AS VARCHAR) AS DOUBLE))),
t AS (SELECT symbol, CAST(ts AS DATE) AS trade_date, ARG_MAX(price, (ts, trade_id)) AS trade_close
      FROM once GROUP BY ALL HAVING ARG_MAX(price, (ts, trade_id)) > 0),
every AS (SELECT * FROM d FULL JOIN s USING (symbol, trade_date) FULL JOIN t USING (symbol, trade_date)),
settled AS (SELECT *, COALESCE(daily_close, snapshot_close, trade_close) AS close FROM every)
SELECT symbol, trade_date, close,
       CASE WHEN daily_close IS NOT NULL THEN 'daily' WHEN snapshot_close IS NOT NULL THEN 'snapshot'
            ELSE 'trades' END AS price_source,
       CAST((daily_close IS NOT NULL)::INT + (snapshot_close IS NOT NULL)::INT + (trade_close IS NOT NULL)::INT
            AS INTEGER) AS n_sources,
       daily_close, snapshot_close, trade_close,
       (GREATEST(daily_close, snapshot_close, trade_close) - LEAST(daily_close, snapshot_close, trade_close))
         / close * 100 AS spread_pct
FROM settled
"""

SENTIMENT_LEAD_LAG_SQL = f"""
WITH scores AS (SELECT sentiment_date, CAST(ARG_MAX(fng_value, (fetched_at, fng_value)) AS DOUBLE) AS score
                FROM fear_greed WHERE fng_value BETWEEN 0 AND 100 GROUP BY ALL),
bars AS (SELECT symbol, trade_date, (close - open) / open AS r, (high - low) / low AS w
         FROM (SELECT * FROM daily_prices WHERE {_priced("open", "high", "low", "close")})
         QUALIFY ROW_NUMBER() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC,
                                    close DESC, open DESC, high DESC, low DESC) = 1),
every AS (SELECT DISTINCT symbol, CAST(lag_days AS INTEGER) AS lag_days
          FROM daily_prices, UNNEST(RANGE(8)) t(lag_days)),
pairs AS (SELECT e.symbol, e.lag_days, score, r, w
          FROM every e JOIN bars b ON b.symbol = e.symbol
          JOIN scores s ON s.sentiment_date + e.lag_days = b.trade_date),
found AS (SELECT symbol, lag_days, COUNT(*) AS n,
                 CASE WHEN MIN(score) < MAX(score) AND MIN(r) < MAX(r) THEN CORR(score, r) END AS return_corr,
                 CASE WHEN MIN(score) < MAX(score) AND MIN(w) < MAX(w) THEN CORR(score, w) END AS range_corr
          FROM pairs GROUP BY ALL)
SELECT symbol, lag_days, COALESCE(n, 0) AS n_days, return_corr, range_corr
FROM every LEFT JOIN found USING (symbol, lag_days)
"""

"""Plain-SQL statements of what the analytics jobs compute.

Each constant is a self-contained query over the raw tables registered as
views under their own names (``daily_prices``, ``fear_greed``,
``market_snapshots``, ...).  They are written in portable SQL (the tests run
them on DuckDB) and serve as executable specifications: the test suite checks
each Spark job against the matching statement.  Shared pieces are the common
table expressions below.
"""

# Cleaning views, the daily fact and its one-row-per-key form.
_DAILY_FACT_CTES = """
daily_clean_v AS (
  SELECT symbol, trade_date,
         CAST(open AS DOUBLE) AS open_price_usd, CAST(high AS DOUBLE) AS high_price_usd,
         CAST(low AS DOUBLE) AS low_price_usd, CAST(close AS DOUBLE) AS close_price_usd,
         CAST(volume AS BIGINT) AS volume,
         fetched_at AS source_fetched_at, inserted_at AS loaded_at
  FROM daily_prices),
fear_greed_clean_v AS (
  SELECT sentiment_date AS trade_date, CAST(fng_value AS INTEGER) AS fear_greed_value,
         fng_label AS fear_greed_label, fetched_at AS source_fetched_at,
         inserted_at AS loaded_at
  FROM fear_greed),
daily_fact_v AS (
  SELECT d.symbol, d.trade_date, d.open_price_usd, d.high_price_usd, d.low_price_usd,
         d.close_price_usd, d.volume, s.fear_greed_value, s.fear_greed_label,
         d.close_price_usd - d.open_price_usd AS day_price_change_usd,
         (d.close_price_usd - d.open_price_usd) / NULLIF(d.open_price_usd, 0) AS day_return_pct,
         (d.high_price_usd - d.low_price_usd) / NULLIF(d.low_price_usd, 0) AS intraday_range_pct,
         d.source_fetched_at AS daily_fetched_at, s.source_fetched_at AS sentiment_fetched_at,
         d.loaded_at AS daily_loaded_at, s.loaded_at AS sentiment_loaded_at,
         GREATEST(COALESCE(d.loaded_at, TIMESTAMP '1900-01-01 00:00:00'),
                  COALESCE(s.loaded_at, TIMESTAMP '1900-01-01 00:00:00')) AS record_updated_at
  FROM daily_clean_v d LEFT JOIN fear_greed_clean_v s ON d.trade_date = s.trade_date)"""

# Order that picks one daily fact row per (symbol, trade_date).
_DAILY_PICK_ORDER = """record_updated_at DESC NULLS LAST, daily_fetched_at DESC NULLS LAST,
  close_price_usd DESC NULLS LAST, sentiment_fetched_at DESC NULLS LAST,
  fear_greed_value DESC NULLS LAST, open_price_usd DESC NULLS LAST,
  high_price_usd DESC NULLS LAST, low_price_usd DESC NULLS LAST, volume DESC NULLS LAST,
  fear_greed_label DESC NULLS LAST, day_price_change_usd DESC NULLS LAST,
  day_return_pct DESC NULLS LAST, intraday_range_pct DESC NULLS LAST,
  daily_loaded_at DESC NULLS LAST, sentiment_loaded_at DESC NULLS LAST"""

_FACT_BY_KEY_CTE = f"""
fact_by_key AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, trade_date ORDER BY {_DAILY_PICK_ORDER}) AS pick
    FROM daily_fact_v) WHERE pick = 1)"""

_INTRADAY_FACT_CTE = """
intraday_fact_v AS (
  SELECT symbol, fetched_at, snapshot_date, snapshot_hour, open, high, low, close,
         volume_base, volume_quote, trades, taker_buy_volume, taker_buy_quote,
         taker_buy_ratio, market_cap_usd,
         high - low AS price_spread_usd,
         ROUND((close - open) / NULLIF(open, 0) * 100, 4) AS snapshot_return_pct,
         ROUND((high - low) / NULLIF(open, 0) * 100, 4) AS volatility_pct,
         ROUND(volume_quote / NULLIF(CAST(trades AS DOUBLE), 0), 2) AS avg_trade_size_quote,
         CASE WHEN close > open THEN 'up' WHEN close < open THEN 'down' ELSE 'neutral' END
           AS snapshot_direction,
         CASE WHEN taker_buy_ratio >= 0.55 THEN 'strong_buy_pressure'
              WHEN taker_buy_ratio >= 0.50 THEN 'moderate_buy_pressure'
              WHEN taker_buy_ratio >= 0.45 THEN 'neutral_or_mild_sell_pressure'
              ELSE 'strong_sell_pressure' END AS buy_pressure_level,
         inserted_at, COALESCE(inserted_at, fetched_at) AS record_updated_at
  FROM market_snapshots WHERE fetched_at IS NOT NULL)"""

_LATEST_SNAPSHOT_CTE = """
latest_snapshot AS (
  SELECT symbol, snapshot_date, fetched_at, snapshot_hour, close, volatility_pct,
         buy_pressure_level, taker_buy_ratio, n_snapshots FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, snapshot_date ORDER BY
             fetched_at DESC, record_updated_at DESC NULLS LAST, inserted_at DESC NULLS LAST,
             close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, volume_base DESC NULLS LAST, volume_quote DESC NULLS LAST,
             trades DESC NULLS LAST, taker_buy_volume DESC NULLS LAST,
             market_cap_usd DESC NULLS LAST) AS pick,
           COUNT(*) OVER (PARTITION BY symbol, snapshot_date) AS n_snapshots
    FROM intraday_fact_v) WHERE pick = 1)"""

_ELIGIBLE_CTES = f"""
eligible AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, trade_date ORDER BY {_DAILY_PICK_ORDER}) AS pick
    FROM daily_fact_v
    WHERE trade_date IS NOT NULL AND close_price_usd IS NOT NULL
      AND day_return_pct IS NOT NULL) WHERE pick = 1),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY trade_date) AS record_number,
         AVG(day_return_pct) OVER (PARTITION BY symbol ORDER BY trade_date
                                   ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS m
  FROM eligible)"""

_FORECAST_CTES = """
horizons AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5)) t(day_ahead)),
all_forecasts AS (
  SELECT n.*, h.day_ahead, CAST(n.trade_date + h.day_ahead AS DATE) AS prediction_date,
         n.close_price_usd * POW(1 + n.m, h.day_ahead) AS predicted_close,
         CASE WHEN n.m > 0 THEN 'up' WHEN n.m < 0 THEN 'down' ELSE 'neutral' END
           AS predicted_direction
  FROM numbered n CROSS JOIN horizons h WHERE n.record_number > 7),
kept AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, prediction_date
                                 ORDER BY trade_date DESC) AS pick
    FROM all_forecasts) WHERE pick = 1),
forecast_v AS (
  SELECT f.symbol, f.prediction_date, CAST(f.day_ahead AS INTEGER) AS day_ahead,
         f.trade_date AS base_date,
         ROUND(f.close_price_usd, 2) AS base_close,
         ROUND(f.predicted_close, 2) AS predicted_close,
         ROUND(a.close, 2) AS actual_realtime_close,
         a.fetched_at AS actual_fetched_at, a.snapshot_hour AS actual_snapshot_hour,
         ROUND(a.close - f.predicted_close, 2) AS error_usd,
         ROUND((a.close - f.predicted_close) / NULLIF(f.predicted_close, 0) * 100, 4) AS error_pct,
         f.predicted_direction,
         CASE WHEN a.close IS NULL THEN NULL
              WHEN a.close > f.close_price_usd THEN 'up'
              WHEN a.close < f.close_price_usd THEN 'down' ELSE 'neutral' END AS actual_direction,
         CASE WHEN a.close IS NULL THEN NULL
              ELSE f.predicted_direction = (CASE WHEN a.close > f.close_price_usd THEN 'up'
                                                 WHEN a.close < f.close_price_usd THEN 'down'
                                                 ELSE 'neutral' END) END AS direction_match,
         ROUND(f.m * 100, 4) AS avg_return_7d_pct,
         f.fear_greed_value AS base_fear_greed_value,
         f.fear_greed_label AS base_fear_greed_label,
         f.intraday_range_pct AS base_intraday_range_pct, f.volume AS base_volume,
         a.volatility_pct AS realtime_volatility_pct, a.buy_pressure_level, a.taker_buy_ratio,
         CASE WHEN a.close IS NULL THEN 'forecast_only' ELSE 'validated_with_realtime' END
           AS validation_status,
         'rolling_7_record_avg_return_multi_day_forecast' AS model_name,
         TIMESTAMP '2026-03-01 00:00:00' AS model_created_at,
         COALESCE(a.fetched_at, TIMESTAMP '2026-03-01 00:00:00') AS record_updated_at
  FROM kept f LEFT JOIN latest_snapshot a
    ON f.symbol = a.symbol AND f.prediction_date = a.snapshot_date)"""

_FORECAST_ALL = (_DAILY_FACT_CTES + "," + _INTRADAY_FACT_CTE + "," + _LATEST_SNAPSHOT_CTE
                 + "," + _ELIGIBLE_CTES + "," + _FORECAST_CTES)


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"


DAILY_CLEAN_SQL = _with(_DAILY_FACT_CTES, "SELECT * FROM daily_clean_v")
FEAR_GREED_CLEAN_SQL = _with(_DAILY_FACT_CTES, "SELECT * FROM fear_greed_clean_v")
DAILY_FACT_SQL = _with(_DAILY_FACT_CTES, "SELECT * FROM daily_fact_v")
INTRADAY_FACT_SQL = _with(_INTRADAY_FACT_CTE, "SELECT * FROM intraday_fact_v")
LATEST_SNAPSHOT_PER_DAY_SQL = _with(_INTRADAY_FACT_CTE + "," + _LATEST_SNAPSHOT_CTE,
                                    "SELECT * FROM latest_snapshot")
FORECAST_VALIDATION_SQL = _with(_FORECAST_ALL, "SELECT * FROM forecast_v")
TRAILING_MEAN_RETURN_SQL = _with(_DAILY_FACT_CTES + "," + _ELIGIBLE_CTES, """
SELECT symbol, trade_date, CAST(record_number AS INTEGER) AS record_number, day_return_pct,
       CASE WHEN record_number > 7 THEN m END AS trailing_mean_return_7
FROM numbered""")
FORECAST_ALL_HORIZONS_SQL = _with(_DAILY_FACT_CTES + "," + _ELIGIBLE_CTES + "," + _FORECAST_CTES.split("kept AS")[0].rstrip().rstrip(","), """
SELECT symbol, trade_date AS base_date, CAST(day_ahead AS INTEGER) AS day_ahead, prediction_date,
       close_price_usd AS base_close, m AS avg_return_7d, predicted_close, predicted_direction
FROM all_forecasts""")

MARKET_KPIS_SQL = _with(_FORECAST_ALL + "," + _FACT_BY_KEY_CTE, """
SELECT d.symbol, d.latest_trade_date, l.close_price_usd AS latest_close,
       l.fear_greed_value AS latest_fear_greed_value,
       l.fear_greed_label AS latest_fear_greed_label, d.mean_day_return,
       COALESCE(v.n_validated, 0) AS n_validated, v.forecast_mae_usd, v.forecast_mape_pct
FROM (SELECT symbol, MAX(trade_date) AS latest_trade_date, AVG(day_return_pct) AS mean_day_return
      FROM fact_by_key GROUP BY symbol) d
JOIN fact_by_key l ON l.symbol = d.symbol AND l.trade_date = d.latest_trade_date
LEFT JOIN (SELECT symbol, COUNT(*) AS n_validated, AVG(ABS(error_usd)) AS forecast_mae_usd,
                  AVG(ABS(error_pct)) AS forecast_mape_pct
           FROM forecast_v WHERE validation_status = 'validated_with_realtime'
           GROUP BY symbol) v ON v.symbol = d.symbol""")

TRAILING_WINDOW_SUMMARY_SQL = _with(_DAILY_FACT_CTES + "," + _FACT_BY_KEY_CTE, """
, w AS (SELECT * FROM (VALUES (7), (30), (90)) t(window_days)),
  x AS (SELECT f.*, w.window_days FROM fact_by_key f
        JOIN (SELECT symbol, MAX(trade_date) AS newest FROM fact_by_key GROUP BY symbol) n
          ON n.symbol = f.symbol
        CROSS JOIN w WHERE f.trade_date > n.newest - w.window_days),
  g AS (SELECT symbol, window_days, COUNT(*) AS n_days, AVG(day_return_pct) AS mean_day_return,
               AVG(intraday_range_pct) AS mean_intraday_range,
               AVG(fear_greed_value) AS mean_fear_greed_value,
               ARG_MIN_NULL(close_price_usd, trade_date) AS first_close,
               ARG_MAX_NULL(close_price_usd, trade_date) AS last_close
        FROM x GROUP BY symbol, window_days)
SELECT symbol, CAST(window_days AS INTEGER) AS window_days, n_days, mean_day_return,
       mean_intraday_range, mean_fear_greed_value, first_close, last_close,
       (last_close - first_close) / NULLIF(first_close, 0) * 100 AS price_change_pct
FROM g""")

PRICE_VS_FORECAST_SQL = _with(_FORECAST_ALL, """
SELECT symbol, prediction_date, day_ahead, predicted_close, actual_realtime_close FROM forecast_v""")

RECENT_PRICE_TREND_SQL = """
SELECT p.symbol, p.trade_date, p.close FROM daily_prices p
JOIN (SELECT symbol, MAX(trade_date) AS newest FROM daily_prices GROUP BY symbol) n
  ON n.symbol = p.symbol
WHERE p.trade_date > n.newest - 30
"""

FORECAST_ERROR_OVER_TIME_SQL = _with(_FORECAST_ALL, """
, v AS (SELECT symbol, prediction_date, day_ahead, error_usd, error_pct, realtime_volatility_pct
        FROM forecast_v WHERE validation_status = 'validated_with_realtime'),
  c AS (SELECT symbol,
               CASE WHEN COUNT(*) FILTER (WHERE error_pct IS NOT NULL
                                          AND realtime_volatility_pct IS NOT NULL) >= 2
                         AND STDDEV_POP(ABS(error_pct)) FILTER (WHERE realtime_volatility_pct IS NOT NULL) > 0
                         AND STDDEV_POP(realtime_volatility_pct) FILTER (WHERE error_pct IS NOT NULL) > 0
                    THEN CORR(ABS(error_pct), realtime_volatility_pct) END AS error_volatility_corr
        FROM v GROUP BY symbol)
SELECT v.*, c.error_volatility_corr FROM v LEFT JOIN c ON c.symbol = v.symbol""")

SENTIMENT_TREND_SQL = """
SELECT sentiment_date AS trade_date, CAST(fng_value AS INTEGER) AS fear_greed_value,
       fng_label AS fear_greed_label FROM fear_greed
"""

SENTIMENT_VS_RETURNS_SQL = _with(_DAILY_FACT_CTES, """
SELECT symbol, fear_greed_label, COUNT(day_return_pct) AS n_days,
       AVG(day_return_pct) AS mean_return, STDDEV_SAMP(day_return_pct) AS stddev_return,
       MEDIAN(day_return_pct) AS median_return, AVG(intraday_range_pct) AS mean_range,
       CASE WHEN COUNT(*) FILTER (WHERE fear_greed_value IS NOT NULL AND day_return_pct IS NOT NULL) >= 2
             AND STDDEV_POP(fear_greed_value) FILTER (WHERE day_return_pct IS NOT NULL) > 0
             AND STDDEV_POP(day_return_pct) FILTER (WHERE fear_greed_value IS NOT NULL) > 0
            THEN CORR(CAST(fear_greed_value AS DOUBLE), day_return_pct) END AS value_return_corr
FROM daily_fact_v GROUP BY symbol, fear_greed_label""")

RETURNS_BY_SENTIMENT_SQL = _with(_DAILY_FACT_CTES, """
SELECT symbol, fear_greed_label, COUNT(day_return_pct) AS n_days, AVG(day_return_pct) AS mean_return
FROM daily_fact_v GROUP BY symbol, fear_greed_label""")

FORECAST_ERROR_BY_PRESSURE_SQL = _with(_FORECAST_ALL, """
SELECT symbol, buy_pressure_level, COUNT(*) AS n_validated,
       AVG(ABS(error_pct)) AS mean_abs_error_pct,
       AVG(CASE WHEN direction_match THEN 1.0 ELSE 0.0 END) AS direction_hit_rate
FROM forecast_v WHERE validation_status = 'validated_with_realtime'
GROUP BY symbol, buy_pressure_level""")

FORECAST_DIRECTION_CONFUSION_SQL = _with(_FORECAST_ALL, """
SELECT symbol, predicted_direction, actual_direction, COUNT(*) AS n
FROM forecast_v WHERE validation_status = 'validated_with_realtime'
GROUP BY symbol, predicted_direction, actual_direction""")

FORECAST_ACCURACY_BY_SENTIMENT_SQL = _with(_FORECAST_ALL, """
SELECT base_fear_greed_label, COUNT(*) AS n_validated, AVG(ABS(error_pct)) AS mean_abs_error_pct,
       AVG(CASE WHEN direction_match THEN 1.0 ELSE 0.0 END) AS direction_hit_rate
FROM forecast_v WHERE validation_status = 'validated_with_realtime'
GROUP BY base_fear_greed_label""")

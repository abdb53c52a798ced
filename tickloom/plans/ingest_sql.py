"""Plain-SQL statements of the load jobs (see ``sql_equivalents``)."""

# Valid daily bar downloads, normalized.  The text round trip hides Parquet
# column statistics, which omit NaN.
_VALID_BARS = """
dl AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY download_id ORDER BY fetched_at) AS k
                      FROM bar_downloads) WHERE k = 1),
bars AS (
  SELECT *, CASE WHEN NOT COALESCE(regexp_full_match(substr(bar_date, 1, 10),
                                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}'), FALSE)
                      OR TRY_CAST(substr(bar_date, 1, 10) AS DATE) IS NULL THEN 'bad_date'
                 WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                      OR isnan(CAST(CAST(open AS VARCHAR) AS DOUBLE))
                      OR isnan(CAST(CAST(high AS VARCHAR) AS DOUBLE))
                      OR isnan(CAST(CAST(low AS VARCHAR) AS DOUBLE))
                      OR isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE))
                      OR isnan(CAST(CAST(volume AS VARCHAR) AS DOUBLE)) THEN 'missing_value'
            END AS reason
  FROM dl),
valid AS (
  SELECT download_id, symbol, CAST(substr(bar_date, 1, 10) AS DATE) AS trade_date,
         ROUND(open, 2) AS open, ROUND(high, 2) AS high, ROUND(low, 2) AS low,
         ROUND(close, 2) AS close, CAST(TRUNC(volume) AS BIGINT) AS volume, fetched_at
  FROM bars WHERE reason IS NULL)"""

_WINNERS = """
winners AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, trade_date
                                 ORDER BY fetched_at DESC, download_id DESC) AS k
    FROM valid {where}) WHERE k = 1)"""

_MERGE_DAILY = """
SELECT t.symbol, t.trade_date,
       CASE WHEN w.symbol IS NULL THEN t.open ELSE w.open END AS open,
       CASE WHEN w.symbol IS NULL THEN t.high ELSE w.high END AS high,
       CASE WHEN w.symbol IS NULL THEN t.low ELSE w.low END AS low,
       CASE WHEN w.symbol IS NULL THEN t.close ELSE w.close END AS close,
       CASE WHEN w.symbol IS NULL THEN t.volume ELSE w.volume END AS volume,
       CASE WHEN w.symbol IS NULL THEN t.fetched_at ELSE w.fetched_at END AS fetched_at,
       t.inserted_at
FROM daily_prices t LEFT JOIN winners w ON w.symbol = t.symbol AND w.trade_date = t.trade_date
UNION ALL
SELECT w.symbol, w.trade_date, w.open, w.high, w.low, w.close, w.volume, w.fetched_at,
       TIMESTAMP '2026-03-01 00:00:00'
FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM daily_prices t
                  WHERE t.symbol = w.symbol AND t.trade_date = w.trade_date)"""

LOAD_DAILY_PRICES_SQL = ("WITH " + _VALID_BARS.strip() + "," + _WINNERS.format(where="")
                         + _MERGE_DAILY)

BACKFILL_DAILY_PRICES_SQL = (
    "WITH " + _VALID_BARS.strip() + ","
    + _WINNERS.format(where="WHERE trade_date >= DATE '2025-01-08' AND trade_date < DATE '2025-01-15'")
    + _MERGE_DAILY)

DAILY_PRICES_AS_OF_SQL = "WITH " + _VALID_BARS.strip() + """,
seen AS (SELECT * FROM valid WHERE fetched_at <= TIMESTAMP '2025-01-10 12:00:00')
SELECT symbol, trade_date,
       ARG_MAX(open, (fetched_at, download_id)) AS open,
       ARG_MAX(high, (fetched_at, download_id)) AS high,
       ARG_MAX(low, (fetched_at, download_id)) AS low,
       ARG_MAX(close, (fetched_at, download_id)) AS close,
       ARG_MAX(volume, (fetched_at, download_id)) AS volume,
       MAX(fetched_at) AS fetched_at, MIN(fetched_at) AS inserted_at
FROM seen GROUP BY symbol, trade_date"""

PRICE_CORRECTIONS_SQL = "WITH " + _VALID_BARS.strip() + """
SELECT symbol, trade_date, COUNT(*) AS n_fetches, MIN(fetched_at) AS first_fetched_at,
       MAX(fetched_at) AS last_fetched_at,
       ARG_MIN(close, (fetched_at, -download_id)) AS first_close,
       ARG_MAX(close, (fetched_at, download_id)) AS last_close,
       ARG_MAX(close, (fetched_at, download_id)) - ARG_MIN(close, (fetched_at, -download_id))
         AS close_change
FROM valid GROUP BY symbol, trade_date
HAVING COUNT(*) >= 2 AND COUNT(DISTINCT (open, high, low, close, volume)) > 1"""

_SENTIMENT = """
r AS (
  SELECT *, CASE WHEN payload IS NULL THEN 'payload_null'
                 WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$.data')
                      IS DISTINCT FROM 'ARRAY' THEN 'payload_invalid'
                 WHEN json_array_length(payload, '$.data') = 0 THEN 'data_empty' END AS reason
  FROM fng_responses),
items AS (
  SELECT r.request_id, r.target_date, r.fetched_at, i,
         json_extract_string(r.payload, '$.data[' || i || '].value') AS v,
         json_extract_string(r.payload, '$.data[' || i || '].value_classification') AS lbl,
         DATE '1970-01-01' + CAST(FLOOR(TRY_CAST(json_extract_string(
             r.payload, '$.data[' || i || '].timestamp') AS BIGINT) / 86400) AS INTEGER) AS item_date
  FROM r, range(CAST(json_array_length(r.payload, '$.data') AS BIGINT)) t(i)
  WHERE r.reason IS NULL),
chosen AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id
                   ORDER BY CASE WHEN item_date = target_date THEN 0 ELSE 1 END, i) AS k
                 FROM items) WHERE k = 1),
win AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY target_date
                   ORDER BY fetched_at DESC, request_id DESC) AS k2 FROM chosen) WHERE k2 = 1)"""

SENTIMENT_FALLBACK_AUDIT_SQL = "WITH " + _SENTIMENT.strip() + """
SELECT target_date, request_id, fetched_at, TRY_CAST(v AS INTEGER) AS fng_value, lbl AS fng_label,
       item_date, item_date IS DISTINCT FROM target_date AS is_fallback,
       CAST(CASE WHEN item_date IS DISTINCT FROM target_date THEN item_date - target_date
                 ELSE 0 END AS INTEGER) AS days_off
FROM win"""

LOAD_FEAR_GREED_SQL = "WITH " + _SENTIMENT.strip() + """
SELECT t.sentiment_date,
       CASE WHEN w.target_date IS NULL THEN t.fng_value ELSE TRY_CAST(w.v AS INTEGER) END AS fng_value,
       CASE WHEN w.target_date IS NULL THEN t.fng_label ELSE w.lbl END AS fng_label,
       CASE WHEN w.target_date IS NULL THEN t.fetched_at ELSE w.fetched_at END AS fetched_at,
       t.inserted_at
FROM fear_greed t LEFT JOIN win w ON w.target_date = t.sentiment_date
UNION ALL
SELECT w.target_date, TRY_CAST(w.v AS INTEGER), w.lbl, w.fetched_at, TIMESTAMP '2026-03-01 00:00:00'
FROM win w WHERE NOT EXISTS (SELECT 1 FROM fear_greed t WHERE t.sentiment_date = w.target_date)"""

_POLLS = """
pl AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY poll_id ORDER BY landed_at) AS k
                      FROM kline_polls) WHERE k = 1),
pj AS (SELECT *, CASE WHEN json_valid(kline_json) THEN kline_json END AS kj,
              CASE WHEN json_valid(market_cap_json) THEN market_cap_json END AS cj
       FROM pl),
pr AS (
  SELECT *, CASE
      WHEN kline_json IS NULL THEN 'kline_null'
      WHEN json_type(kj) IS DISTINCT FROM 'ARRAY'
           OR (json_array_length(kj) > 0 AND (json_type(kj, '$[0]') IS DISTINCT FROM 'ARRAY'
                                              OR json_array_length(kj, '$[0]') < 11))
        THEN 'kline_invalid'
      WHEN json_array_length(kj) = 0 THEN 'kline_empty'
      WHEN market_cap_json IS NULL THEN 'cap_null'
      WHEN json_type(cj, '$.market_caps') IS DISTINCT FROM 'ARRAY' THEN 'cap_invalid'
      WHEN json_array_length(cj, '$.market_caps') = 0 THEN 'cap_empty' END AS reason
  FROM pj)"""

PAYLOAD_REJECTS_SQL = ("WITH " + _POLLS.strip() + ", " + _SENTIMENT.strip() + ", "
                       + _VALID_BARS.strip() + """
SELECT 'kline_polls' AS source, poll_id AS record_id, symbol, fetched_at, reason
FROM pr WHERE reason IS NOT NULL
UNION ALL
SELECT 'fng_responses', request_id, CAST(NULL AS VARCHAR), fetched_at, reason
FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT 'bar_downloads', download_id, symbol, fetched_at, reason FROM bars WHERE reason IS NOT NULL""")

LOAD_MARKET_SNAPSHOTS_SQL = "WITH " + _POLLS.strip() + """,
d AS (SELECT *, date_trunc('second', fetched_at) AS fa,
             TRY_CAST(json_extract_string(kj, '$[0][5]') AS DOUBLE) AS vb,
             TRY_CAST(json_extract_string(kj, '$[0][9]') AS DOUBLE) AS tb
      FROM pr WHERE reason IS NULL)
SELECT poll_id, symbol, fa AS fetched_at, CAST(fa AS DATE) AS snapshot_date,
       CAST(hour(fa) AS INTEGER) AS snapshot_hour,
       ROUND(TRY_CAST(json_extract_string(kj, '$[0][1]') AS DOUBLE), 2) AS open,
       ROUND(TRY_CAST(json_extract_string(kj, '$[0][2]') AS DOUBLE), 2) AS high,
       ROUND(TRY_CAST(json_extract_string(kj, '$[0][3]') AS DOUBLE), 2) AS low,
       ROUND(TRY_CAST(json_extract_string(kj, '$[0][4]') AS DOUBLE), 2) AS close,
       ROUND(vb, 6) AS volume_base,
       ROUND(TRY_CAST(json_extract_string(kj, '$[0][7]') AS DOUBLE), 2) AS volume_quote,
       CAST(TRUNC(TRY_CAST(json_extract_string(kj, '$[0][8]') AS DOUBLE)) AS BIGINT) AS trades,
       ROUND(tb, 6) AS taker_buy_volume,
       ROUND(TRY_CAST(json_extract_string(kj, '$[0][10]') AS DOUBLE), 2) AS taker_buy_quote,
       CASE WHEN vb > 0 THEN ROUND(tb / vb, 6) END AS taker_buy_ratio,
       CAST(TRUNC(TRY_CAST(json_extract_string(cj, '$.market_caps[#-1][1]') AS DOUBLE)) AS BIGINT)
         AS market_cap_usd,
       TIMESTAMP '2026-03-01 00:00:00' AS inserted_at
FROM d"""

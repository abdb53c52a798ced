"""Plain-SQL statements of the version-history jobs (see ``sql_equivalents``)."""

from tickloom.plans.sql_equivalents import _DAILY_FACT_CTES, _FACT_BY_KEY_CTE

_FACT = """symbol, trade_date, open_price_usd, high_price_usd, low_price_usd, close_price_usd,
       volume, fear_greed_value, fear_greed_label, day_price_change_usd, day_return_pct,
       intraday_range_pct, daily_fetched_at, sentiment_fetched_at, daily_loaded_at,
       sentiment_loaded_at, record_updated_at"""

DAILY_HISTORY_AS_OF_SQL = f"""
SELECT {_FACT}, valid_from FROM daily_history
WHERE valid_from <= TIMESTAMP '2025-06-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-06-01 00:00:00')
"""

_COMPARED = ["open_price_usd", "high_price_usd", "low_price_usd", "close_price_usd", "volume",
             "fear_greed_value", "fear_greed_label"]
_STATE = """(SELECT * FROM daily_history
  WHERE valid_from <= TIMESTAMP '{0}' AND (valid_to IS NULL OR valid_to > TIMESTAMP '{0}')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY symbol, trade_date ORDER BY valid_from DESC, scd_id DESC) = 1)"""
_DIFFERING = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)

DAILY_FACT_CHANGES_SQL = f"""
WITH a AS {_STATE.format('2025-01-15 00:00:00')}, b AS {_STATE.format('2026-03-01 00:00:00')},
d AS (SELECT COALESCE(a.symbol, b.symbol) AS symbol, COALESCE(a.trade_date, b.trade_date) AS trade_date,
             CASE WHEN a.symbol IS NULL THEN 'added' WHEN b.symbol IS NULL THEN 'removed' ELSE 'changed' END
               AS change_type,
             LIST_FILTER([{_DIFFERING}], lambda x: x IS NOT NULL) AS names, {", ".join("b." + c for c in _COMPARED)}
      FROM a FULL JOIN b ON a.symbol = b.symbol AND a.trade_date = b.trade_date)
SELECT symbol, trade_date, change_type, CASE WHEN change_type = 'changed' THEN names END AS changed_columns,
       {", ".join(_COMPARED)}
FROM d WHERE change_type != 'changed' OR LEN(names) > 0
"""

# Version ids: md5 of key, start and run clock joined by '|' (timestamps as
# 'YYYY-MM-DD HH:MM:SS[.ffffff]' with trailing zeros of the fraction dropped).
_TS_TEXT = ("rtrim(rtrim(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')")

DAILY_FACT_HISTORY_SQL = "WITH " + _DAILY_FACT_CTES.strip() + "," + _FACT_BY_KEY_CTE + f""",
ranked AS (SELECT *, LEAD(valid_from) OVER (PARTITION BY symbol, trade_date
                                            ORDER BY valid_from, scd_id) AS nf
           FROM daily_history WHERE valid_to IS NULL),
o AS (SELECT * EXCLUDE (nf) FROM ranked WHERE nf IS NULL),
c AS (SELECT {_FACT} FROM fact_by_key),
j AS (SELECT o.symbol AS o_symbol, o.trade_date AS o_trade_date, o.scd_updated_at AS o_upd,
             c.symbol AS c_symbol, c.trade_date AS c_trade_date, c.record_updated_at AS c_upd
      FROM o FULL OUTER JOIN c ON o.symbol = c.symbol AND o.trade_date = c.trade_date)
SELECT {_FACT}, scd_id, scd_updated_at, valid_from, valid_to FROM daily_history
WHERE valid_to IS NOT NULL
UNION ALL
SELECT {_FACT}, scd_id, scd_updated_at, valid_from, nf FROM ranked WHERE nf IS NOT NULL
UNION ALL
SELECT o.* EXCLUDE (valid_to),
       CASE WHEN j.c_symbol IS NULL THEN TIMESTAMP '2026-03-01 00:00:00'
            WHEN j.c_upd > j.o_upd THEN j.c_upd ELSE NULL END AS valid_to
FROM o JOIN j ON j.o_symbol = o.symbol AND j.o_trade_date = o.trade_date
UNION ALL
SELECT c.*,
       md5(c.symbol || '|' || CAST(c.trade_date AS VARCHAR) || '|'
           || {_TS_TEXT.format(c='c.record_updated_at')} || '|' || '2026-03-01 00:00:00') AS scd_id,
       c.record_updated_at AS scd_updated_at, c.record_updated_at AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to
FROM c JOIN j ON j.c_symbol = c.symbol AND j.c_trade_date = c.trade_date
WHERE j.o_symbol IS NULL OR j.c_upd > j.o_upd
"""

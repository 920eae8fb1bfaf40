"""DuckDB SQL stating the expected rows of the stored price tables.

Independent formulations over the ``price_lines`` and ``split_events`` views;
the tests compare them with the tables the library writes.
"""

from __future__ import annotations

from voltext.plans.reports_sql import PRICES_CTE

PRICE_TABLE_LOAD_SQL = (
    PRICES_CTE
    + """
SELECT symbol, d AS trade_date, max(p) AS adj_close,
       count(DISTINCT file_name || chr(0) || CAST(line_no AS VARCHAR)) AS n_lines,
       max(received_at) AS last_received_at
FROM valid GROUP BY symbol, d"""
)

SPLIT_ADJUSTED_SQL = (
    PRICES_CTE
    + """, latest AS (
  SELECT symbol, ex_date, arg_max(price_factor, event_id) AS f FROM split_events GROUP BY symbol, ex_date
), around AS (
  SELECT l.symbol, l.ex_date, l.f,
         arg_max(p.adj_close, p.trade_date) FILTER (WHERE p.trade_date < l.ex_date) AS old,
         arg_min(p.adj_close, p.trade_date) FILTER (WHERE p.trade_date >= l.ex_date) AS new
  FROM latest l JOIN prices p ON p.symbol = l.symbol AND p.adj_close > 0
  GROUP BY l.symbol, l.ex_date, l.f
), missing AS (
  SELECT * FROM around WHERE CASE WHEN f > 1 THEN new / old > sqrt(f) WHEN f > 0 AND f < 1 THEN new / old < sqrt(f) END
), factors AS (
  SELECT p.symbol, p.trade_date, any_value(p.adj_close) AS price, coalesce(product(m.f), 1.0) AS factor
  FROM prices p LEFT JOIN missing m ON m.symbol = p.symbol AND m.ex_date > p.trade_date
  GROUP BY p.symbol, p.trade_date
)
SELECT symbol, trade_date, price * factor AS adj_close, factor FROM factors"""
)

TABLE_SQL = {"price_table_load": PRICE_TABLE_LOAD_SQL, "split_adjustment_job": SPLIT_ADJUSTED_SQL}

"""DuckDB SQL stating the expected rows of the reports in ``reports.py``.

Each constant is an independent formulation of one report over the same
Parquet tables, registered as views under their table names.  The tests
run both and compare the rows; nothing in the library executes this SQL.
"""

from __future__ import annotations

# --- building blocks (common table expressions) ---------------------------

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

_CLASSIFIED_PRICE_LINES = rf"""
classified AS (
  SELECT file_name, line_no, line, received_at,
         CASE WHEN strpos(file_name, '.csv') > 0 THEN substr(file_name, 1, strpos(file_name, '.csv') - 1)
              ELSE file_name END AS symbol,
         strpos(line, '-') > 0 AS is_data,
         strpos(line, ',') > 0 AS has_comma,
         CASE WHEN regexp_full_match(split_part(line, ',', 1), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN CAST(try_strptime(split_part(line, ',', 1), '%Y-%m-%d') AS DATE) END AS d,
         regexp_replace(regexp_extract(line, '[^,]*$'), '^\s+|\s+$', '', 'g') AS price_text
  FROM price_lines
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(price_text, '{_NUMBER}') AND isfinite(TRY_CAST(price_text AS DOUBLE))
                 THEN TRY_CAST(price_text AS DOUBLE) END AS p
  FROM classified
), lines_checked AS (
  SELECT *, CASE WHEN NOT is_data THEN NULL
                 WHEN NOT has_comma THEN 'no_comma'
                 WHEN d IS NULL THEN 'bad_date'
                 WHEN p IS NULL THEN 'bad_price' END AS reason
  FROM typed
), valid AS (
  SELECT * FROM lines_checked WHERE is_data AND reason IS NULL
)"""

PRICES_CTE = (
    "WITH"
    + _CLASSIFIED_PRICE_LINES
    + """, prices AS (
  SELECT symbol, d AS trade_date, max(p) AS adj_close FROM valid GROUP BY symbol, d
)"""
)

RETURNS_CTE = (
    PRICES_CTE
    + """, endpoints AS (
  SELECT symbol, strftime(trade_date, '%Y-%m') AS year_month,
         min(trade_date) AS first_date, max(trade_date) AS last_date,
         arg_min(adj_close, trade_date) AS first_close, arg_max(adj_close, trade_date) AS last_close,
         count(*) AS n_days
  FROM prices GROUP BY 1, 2
), returns AS (
  SELECT symbol, year_month,
         CASE WHEN first_close = 0 THEN NULL ELSE (last_close - first_close) / first_close END AS monthly_return
  FROM endpoints
)"""
)

STATS_CTE = (
    RETURNS_CTE
    + """, stats AS (
  SELECT symbol, count(*) AS n_months,
         CASE WHEN count(monthly_return) = count(*) THEN avg(monthly_return) END AS mean_return,
         CASE WHEN count(monthly_return) = count(*) THEN stddev_samp(monthly_return) END AS volatility
  FROM returns GROUP BY symbol
), eligible AS (
  SELECT symbol, round_even(volatility, 9) AS volatility FROM stats
  WHERE volatility IS NOT NULL AND NOT isnan(volatility) AND volatility > 0
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY volatility, symbol) AS BIGINT) AS pos, symbol, volatility,
         count(*) OVER () AS n
  FROM eligible
), ranked_text AS (
  SELECT CAST(row_number() OVER (ORDER BY printf('%.9f', volatility), symbol) AS BIGINT) AS pos, symbol, volatility,
         count(*) OVER () AS n
  FROM eligible
)"""
)

TOKENS_CTE = r"""
WITH lines AS (
  SELECT file_name, line_no, any_value(line) AS line FROM text_lines GROUP BY file_name, line_no
), tokens AS (
  SELECT file_name, line_no, CAST(t.token_no AS BIGINT) AS token_no, t.word
  FROM lines, LATERAL (
    SELECT generate_subscripts(regexp_extract_all(line, '[^ \t\n\r\f]+'), 1) AS token_no,
           unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
  ) t
), counts AS (
  SELECT word, count(*) AS n FROM tokens GROUP BY word
)"""


def extremes_select(ranked: str) -> str:
    return f"""
SELECT CASE WHEN pos <= 10 THEN 'lowest' ELSE 'highest' END AS section, pos, symbol, volatility
FROM {ranked} WHERE pos <= 10 OR pos > greatest(10, n - 10)"""


# --- ingestion ------------------------------------------------------------

READ_PRICES_SQL = PRICES_CTE + " SELECT symbol, trade_date, adj_close FROM prices"

MAX_DRAWDOWN_SQL = (
    PRICES_CTE
    + """, falls AS (
  SELECT symbol, trade_date, adj_close, max(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak
  FROM prices WHERE adj_close > 0
), deepest AS (
  SELECT symbol, max(1 - adj_close / peak) AS max_drawdown FROM falls GROUP BY symbol
), troughs AS (
  SELECT symbol, min(trade_date) AS trough_date, arg_min(peak, trade_date) AS peak
  FROM falls JOIN deepest USING (symbol)
  WHERE round(1 - adj_close / peak, 9) = round(max_drawdown, 9) AND round(max_drawdown, 9) > 0
  GROUP BY symbol
)
SELECT d.symbol, d.max_drawdown,
       max(f.trade_date) FILTER (WHERE f.trade_date < t.trough_date AND f.adj_close = t.peak) AS peak_date,
       any_value(t.trough_date) AS trough_date,
       min(f.trade_date) FILTER (WHERE f.trade_date > t.trough_date AND f.adj_close >= t.peak) AS recovery_date
FROM deepest d JOIN falls f USING (symbol) LEFT JOIN troughs t USING (symbol)
GROUP BY d.symbol, d.max_drawdown"""
)

PRICE_LINE_QUARANTINE_SQL = (
    "WITH"
    + _CLASSIFIED_PRICE_LINES
    + """
SELECT DISTINCT file_name, line_no, symbol, line, reason FROM lines_checked WHERE reason IS NOT NULL"""
)

PRICE_FILE_SUMMARY_SQL = (
    "WITH"
    + _CLASSIFIED_PRICE_LINES
    + """, one AS (
  SELECT DISTINCT file_name, line_no, symbol, is_data, reason, d FROM lines_checked
)
SELECT file_name, any_value(symbol) AS symbol, count(*) AS lines,
       count(*) FILTER (WHERE NOT is_data) AS ignored_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS malformed_lines,
       count(*) FILTER (WHERE is_data AND reason IS NULL) AS valid_lines,
       min(d) FILTER (WHERE is_data AND reason IS NULL) AS first_date,
       max(d) FILTER (WHERE is_data AND reason IS NULL) AS last_date
FROM one GROUP BY file_name"""
)

DUPLICATE_PRICE_DATES_SQL = (
    "WITH"
    + _CLASSIFIED_PRICE_LINES
    + """, one AS (SELECT DISTINCT file_name, line_no, symbol, d, p FROM valid)
SELECT symbol, d AS trade_date, count(*) AS n_lines, count(DISTINCT p) AS n_prices,
       min(p) AS min_price, max(p) AS max_price
FROM one GROUP BY symbol, d HAVING count(*) > 1"""
)

LATE_PRICE_LINES_SQL = (
    "WITH"
    + _CLASSIFIED_PRICE_LINES
    + """, one AS (SELECT DISTINCT file_name, line_no, symbol, d, received_at FROM valid WHERE received_at IS NOT NULL),
prior AS (
  SELECT a.file_name, a.line_no, a.symbol, a.d, a.received_at,
         (SELECT max(b.d) FROM one b WHERE b.symbol = a.symbol AND b.received_at < a.received_at) AS prior_max
  FROM one a
)
SELECT file_name, line_no, symbol, d AS trade_date, received_at, CAST(prior_max - d AS BIGINT) AS lag_days
FROM prior WHERE prior_max > d"""
)

_RETURN_KEY = r"^(.+)-([0-9]{4})-([0-9]{1,2})$"

RETURN_LINES_CTE = rf"""
WITH split AS (
  SELECT file_path, line_no, line, strpos(line, chr(9)) > 0 AS has_tab,
         split_part(line, chr(9), 1) AS k,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS v
  FROM return_lines
), parsed AS (
  SELECT *, regexp_extract(k, '{_RETURN_KEY}', 1) AS symbol,
         regexp_extract(k, '{_RETURN_KEY}', 2) AS yr,
         regexp_extract(k, '{_RETURN_KEY}', 3) AS mo,
         regexp_replace(v, '^\s+|\s+$', '', 'g') AS vt
  FROM split
), checked AS (
  SELECT *, CASE WHEN NOT has_tab THEN 'no_tab'
                 WHEN k = '' THEN 'empty_key'
                 WHEN symbol = '' OR mo = '' OR CAST(mo AS INT) NOT BETWEEN 1 AND 12 THEN 'bad_key'
                 WHEN NOT (regexp_full_match(vt, '{_NUMBER}') OR vt IN ('NaN', 'Infinity', '-Infinity')) THEN 'bad_value'
            END AS reason
  FROM parsed
)"""

READ_MONTHLY_RETURNS_SQL = (
    RETURN_LINES_CTE
    + """
SELECT symbol, yr || '-' || lpad(mo, 2, '0') AS year_month,
       CASE vt WHEN 'NaN' THEN 'NaN'::DOUBLE WHEN 'Infinity' THEN 'Infinity'::DOUBLE
               WHEN '-Infinity' THEN '-Infinity'::DOUBLE ELSE CAST(vt AS DOUBLE) END AS monthly_return
FROM checked WHERE reason IS NULL"""
)

RETURN_LINE_QUARANTINE_SQL = (
    RETURN_LINES_CTE + " SELECT file_path, line_no, line, reason FROM checked WHERE reason IS NOT NULL"
)

VOLATILITY_LINES_CTE = rf"""
WITH split AS (
  SELECT file_path, line_no, line, strpos(line, chr(9)) > 0 AS has_tab,
         split_part(line, chr(9), 1) AS symbol,
         regexp_replace(CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END,
                        '^\s+|\s+$', '', 'g') AS vt
  FROM volatility_lines
), checked AS (
  SELECT *, CASE WHEN NOT has_tab THEN 'no_tab'
                 WHEN symbol = '' THEN 'empty_symbol'
                 WHEN NOT (regexp_full_match(vt, '{_NUMBER}') AND isfinite(TRY_CAST(vt AS DOUBLE))) THEN 'bad_value'
            END AS reason
  FROM split
)"""

READ_VOLATILITY_SQL = (
    VOLATILITY_LINES_CTE + " SELECT symbol, CAST(vt AS DOUBLE) AS volatility FROM checked WHERE reason IS NULL"
)

VOLATILITY_LINE_QUARANTINE_SQL = (
    VOLATILITY_LINES_CTE + " SELECT file_path, line_no, line, reason FROM checked WHERE reason IS NOT NULL"
)

# --- monthly returns and volatility ---------------------------------------

MONTH_ENDPOINTS_SQL = (
    RETURNS_CTE
    + " SELECT symbol, year_month, first_date, last_date, first_close, last_close, n_days FROM endpoints"
)

MONTHLY_RETURNS_SQL = RETURNS_CTE + " SELECT symbol, year_month, monthly_return FROM returns"

RETURN_STATS_SQL = STATS_CTE + " SELECT symbol, n_months, mean_return, volatility FROM stats"

ELIGIBLE_VOLATILITY_SQL = STATS_CTE + " SELECT symbol, volatility FROM eligible"

COUNT_SYMBOLS_SQL = STATS_CTE + " SELECT count(*) AS n FROM eligible"

INELIGIBLE_SYMBOLS_SQL = (
    STATS_CTE
    + """
SELECT symbol, n_months,
       CASE WHEN mean_return IS NULL THEN 'undefined_return'
            WHEN n_months = 1 THEN 'one_month'
            WHEN volatility = 0 THEN 'zero_volatility' END AS reason
FROM stats WHERE symbol NOT IN (SELECT symbol FROM eligible)"""
)

SYMBOL_COVERAGE_SQL = (
    RETURNS_CTE
    + """
SELECT symbol, min(first_date) AS first_date, max(last_date) AS last_date, sum(n_days) AS n_days,
       count(*) AS n_months,
       CAST((year(max(last_date)) * 12 + month(max(last_date))) - (year(min(first_date)) * 12 + month(min(first_date)))
            + 1 - count(*) AS BIGINT) AS missing_months
FROM endpoints GROUP BY symbol"""
)

MISSING_MONTHS_SQL = (
    RETURNS_CTE
    + """, spans AS (
  SELECT symbol, min(first_date) AS lo, max(last_date) AS hi FROM endpoints GROUP BY symbol
), months AS (
  SELECT symbol, strftime(m, '%Y-%m') AS year_month
  FROM spans, LATERAL (SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS m)
)
SELECT symbol, year_month FROM months
EXCEPT SELECT symbol, year_month FROM endpoints"""
)

YEARLY_VOLATILITY_SQL = (
    RETURNS_CTE
    + """
SELECT symbol, CAST(substr(year_month, 1, 4) AS INT) AS year, count(*) AS n_months,
       stddev_samp(monthly_return) AS volatility
FROM returns GROUP BY 1, 2
HAVING count(*) >= 2 AND count(monthly_return) = count(*)"""
)

ROLLING_VOLATILITY_12M_SQL = (
    RETURNS_CTE
    + """, numbered AS (
  SELECT *, CAST(substr(year_month, 1, 4) AS INT) * 12 + CAST(substr(year_month, 6, 2) AS INT) AS m FROM returns
)
SELECT symbol, year_month, count(*) OVER w AS n_months,
       CASE WHEN count(*) OVER w >= 2 AND count(monthly_return) OVER w = count(*) OVER w
            THEN stddev_samp(monthly_return) OVER w END AS volatility
FROM numbered
WINDOW w AS (PARTITION BY symbol ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"""
)

# --- ranking ----------------------------------------------------------------

RANK_BY_VOLATILITY_SQL = STATS_CTE + " SELECT pos, symbol, volatility FROM ranked"

RANK_BY_VOLATILITY_TEXT_SQL = STATS_CTE + " SELECT pos, symbol, volatility FROM ranked_text"

LOWEST_K_SQL = STATS_CTE + " SELECT pos, symbol, volatility FROM ranked WHERE pos <= 10"

HIGHEST_K_SQL = STATS_CTE + " SELECT pos, symbol, volatility FROM ranked WHERE pos > n - 10"

VOLATILITY_EXTREMES_SQL = STATS_CTE + extremes_select("ranked")

VOLATILITY_EXTREMES_TEXT_SQL = STATS_CTE + extremes_select("ranked_text")

MOST_VOLATILE_PER_YEAR_SQL = (
    RETURNS_CTE
    + """, yearly AS (
  SELECT symbol, CAST(substr(year_month, 1, 4) AS INT) AS year, round_even(stddev_samp(monthly_return), 9) AS volatility
  FROM returns GROUP BY 1, 2
  HAVING count(*) >= 2 AND count(monthly_return) = count(*) AND stddev_samp(monthly_return) > 0
), ranked_years AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY volatility DESC, symbol) AS BIGINT) AS rank,
         symbol, volatility
  FROM yearly
)
SELECT year, rank, symbol, volatility FROM ranked_years WHERE rank <= 10"""
)

VOLATILITY_QUANTILES_SQL = (
    STATS_CTE
    + """, probs AS (SELECT unnest([1, 5, 25, 50, 75, 95, 99]) AS p100)
SELECT p100 / 100.0 AS p, volatility
FROM probs JOIN ranked ON ranked.pos = (p100 * ranked.n + 99) // 100"""
)

VOLATILITY_HISTOGRAM_SQL = (
    STATS_CTE
    + """
SELECT least(CAST(round(volatility * 1e9) AS BIGINT) // 50000000, 100) * 0.05 AS bucket_lo, count(*) AS n
FROM eligible GROUP BY 1"""
)

LINEITEM_VOLATILITY_EXTREMES_SQL = """
WITH prices AS (
  SELECT 'S' || CAST(l_suppkey AS VARCHAR) AS symbol, CAST(l_shipdate AS DATE) AS trade_date,
         max(l_extendedprice) AS adj_close
  FROM lineitem
  WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL
  GROUP BY 1, 2
), endpoints AS (
  SELECT symbol, strftime(trade_date, '%Y-%m') AS year_month,
         arg_min(adj_close, trade_date) AS first_close, arg_max(adj_close, trade_date) AS last_close
  FROM prices GROUP BY 1, 2
), vol AS (
  SELECT symbol,
         CASE WHEN count(*) FILTER (WHERE first_close = 0) = 0
              THEN stddev_samp((last_close - first_close) / first_close) END AS v
  FROM endpoints GROUP BY 1
), ranked AS (
  SELECT symbol, round_even(v, 9) AS volatility,
         CAST(row_number() OVER (ORDER BY round_even(v, 9), symbol) AS BIGINT) AS pos, count(*) OVER () AS n
  FROM vol WHERE v > 0
)""" + extremes_select("ranked")

# --- market views -------------------------------------------------------------

MONTHLY_CROSS_SECTION_SQL = (
    RETURNS_CTE
    + """
SELECT year_month, count(*) AS n_symbols, avg(monthly_return) AS mean_return,
       stddev_samp(monthly_return) AS stddev_return, min(monthly_return) AS min_return,
       max(monthly_return) AS max_return
FROM returns WHERE monthly_return IS NOT NULL GROUP BY year_month"""
)

INDEX_CTE = (
    RETURNS_CTE
    + """, idx AS (
  SELECT year_month, count(*) AS n_symbols, avg(monthly_return) AS index_return
  FROM returns WHERE monthly_return IS NOT NULL GROUP BY year_month
)"""
)

EQUAL_WEIGHT_INDEX_RETURNS_SQL = (
    INDEX_CTE
    + """
SELECT year_month, n_symbols, index_return,
       product(1 + index_return) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_level
FROM idx"""
)

BETA_TO_INDEX_SQL = (
    INDEX_CTE
    + """, pairs AS (
  SELECT r.symbol, r.monthly_return AS x, i.index_return AS y
  FROM returns r JOIN idx i USING (year_month) WHERE r.monthly_return IS NOT NULL
), s AS (
  SELECT symbol, count(*) AS n_months, covar_samp(x, y) AS c, var_samp(y) AS vy, var_samp(x) AS vx,
         covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) AS correlation
  FROM pairs GROUP BY symbol
)
SELECT symbol, n_months, c / vy AS beta, correlation FROM s WHERE n_months >= 12 AND vx <> 0 AND vy <> 0"""
)

# --- words --------------------------------------------------------------------

TOKENIZE_SQL = TOKENS_CTE + " SELECT file_name, line_no, token_no, word FROM tokens"

WORD_COUNT_SQL = TOKENS_CTE + " SELECT word, n FROM counts"

WORD_COUNT_PER_FILE_SQL = TOKENS_CTE + " SELECT file_name, word, count(*) AS n FROM tokens GROUP BY file_name, word"

TOP_WORDS_SQL = (
    TOKENS_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 100"""
)

DOCUMENT_FREQUENCY_SQL = (
    TOKENS_CTE + " SELECT word, count(DISTINCT file_name) AS n_files, count(*) AS n FROM tokens GROUP BY word"
)

FILE_TOKEN_STATS_SQL = (
    TOKENS_CTE
    + r""", per_line AS (
  SELECT file_name, len(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS n_tok FROM lines
), per_file AS (
  SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE n_tok = 0) AS n_blank_lines,
         CAST(sum(n_tok) AS BIGINT) AS n_tokens, CAST(max(n_tok) AS BIGINT) AS max_line_tokens
  FROM per_line GROUP BY file_name
), words_per_file AS (
  SELECT file_name, count(DISTINCT word) AS n_words FROM tokens GROUP BY file_name
)
SELECT p.file_name, n_lines, n_blank_lines, n_tokens, coalesce(n_words, 0) AS n_words, max_line_tokens
FROM per_file p LEFT JOIN words_per_file w USING (file_name)"""
)

DISTINCT_WORDS_SQL = TOKENS_CTE + " SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_tokens, count(*) AS n_words FROM counts"

WORD_COUNT_DOCUMENTS_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word"""

# Report name -> reference SQL.
VOLATILITY_BACKTEST_SQL = (
    RETURNS_CTE
    + """, yearly AS (
  SELECT symbol, CAST(substr(year_month, 1, 4) AS INT) AS year, stddev_samp(monthly_return) AS v
  FROM returns GROUP BY 1, 2
  HAVING count(*) >= 2 AND count(monthly_return) = count(*) AND min(monthly_return) < max(monthly_return)
), numbered AS (
  SELECT symbol, year, row_number() OVER (PARTITION BY year ORDER BY round_even(v, 9), symbol) AS pos,
         count(*) OVER (PARTITION BY year) AS n
  FROM yearly
), held AS (
  SELECT symbol, year + 1 AS year, CASE WHEN pos <= 10 THEN 'lowest' ELSE 'highest' END AS section
  FROM numbered WHERE pos <= 10 OR pos > greatest(10, n - 10)
), monthly AS (
  SELECT section, year_month, count(*) AS n_held, avg(monthly_return) AS portfolio_return
  FROM returns r JOIN held h ON h.symbol = r.symbol AND h.year = CAST(substr(year_month, 1, 4) AS INT)
  WHERE monthly_return IS NOT NULL GROUP BY 1, 2
)
SELECT *, product(1 + portfolio_return) OVER (PARTITION BY section ORDER BY year_month) AS level FROM monthly"""
)

FILE_KEYWORDS_SQL = (
    TOKENS_CTE
    + """, per_file AS (
  SELECT file_name, word, count(*) AS n FROM tokens GROUP BY 1, 2
), scored AS (
  SELECT *, n * ln((SELECT count(DISTINCT file_name) FROM per_file)::DOUBLE / count(*) OVER (PARTITION BY word)) AS score
  FROM per_file
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 9) DESC, word) AS rank FROM scored
)
SELECT file_name, rank, word, n, score FROM ranked WHERE rank <= 10"""
)

WORD_ASSOCIATIONS_SQL = (
    TOKENS_CTE
    + """, pairs AS (
  SELECT a.word, b.word AS next_word, count(*) AS n
  FROM tokens a JOIN tokens b ON a.file_name = b.file_name AND a.line_no = b.line_no AND b.token_no = a.token_no + 1
  GROUP BY 1, 2
), margins AS (
  SELECT *, (sum(n) OVER (PARTITION BY word))::DOUBLE AS r, (sum(n) OVER (PARTITION BY next_word))::DOUBLE AS c,
         (sum(n) OVER ())::DOUBLE AS t
  FROM pairs
), cells AS (
  SELECT *, unnest([n, r - n, c - n, t - r - c + n]) AS o,
         unnest([r * c, r * (t - c), (t - r) * c, (t - r) * (t - c)]) / t AS e
  FROM margins WHERE n >= 2 AND n > r * c / t
), scored AS (
  SELECT word, next_word, n, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score FROM cells GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY round(score, 6) DESC, next_word) AS rank
  FROM scored WHERE score >= 10.83
)
SELECT word, rank, next_word, n, score FROM ranked WHERE rank <= 10"""
)

VOLATILITY_REPORT_EVIDENCE_SQL = (
    STATS_CTE
    + f""", reported AS ({extremes_select("ranked")}
), line_of AS (
  SELECT symbol, d, p, min(struct_pack(file_name := file_name, line_no := line_no)) AS source FROM valid GROUP BY 1, 2, 3
), squares AS (
  SELECT symbol, year_month, section, monthly_return,
         power(monthly_return - avg(monthly_return) OVER (PARTITION BY symbol), 2) AS square
  FROM returns JOIN reported USING (symbol)
)
SELECT s.symbol, s.year_month, section, monthly_return,
       round(square / sum(square) OVER (PARTITION BY s.symbol), 6) AS share,
       a.source.file_name AS first_file, a.source.line_no AS first_line_no,
       b.source.file_name AS last_file, b.source.line_no AS last_line_no
FROM squares s JOIN endpoints e ON s.symbol = e.symbol AND s.year_month = e.year_month
JOIN line_of a ON a.symbol = s.symbol AND a.d = first_date AND a.p = first_close
JOIN line_of b ON b.symbol = s.symbol AND b.d = last_date AND b.p = last_close"""
)

VOLATILITY_REPORT_HISTORY_SQL = (
    "WITH"
    + _CLASSIFIED_PRICE_LINES
    + """, arrivals AS (
  SELECT symbol, d, p, CAST(received_at AS TIMESTAMP) AS t FROM valid
), span AS (
  SELECT date_trunc('month', min(t) - INTERVAL 1 microsecond) + INTERVAL 1 month AS a,
         date_trunc('month', max(t) - INTERVAL 1 microsecond) + INTERVAL 1 month AS b
  FROM arrivals
), runs AS (
  SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 month)) AS TIMESTAMP) AS run FROM span WHERE a IS NOT NULL
), known AS (
  SELECT run, symbol, d, arg_max(p, (coalesce(t, TIMESTAMP '1000-01-01'), p)) AS p
  FROM runs JOIN arrivals ON t IS NULL OR t <= run GROUP BY run, symbol, d
), months AS (
  SELECT run, symbol, date_trunc('month', d) AS m, arg_min(p, d) AS first_p, arg_max(p, d) AS last_p FROM known GROUP BY ALL
), compared AS (
  SELECT n.*, o.symbol IS NULL OR o.first_p <> n.first_p OR o.last_p <> n.last_p AS changed,
         CASE WHEN n.first_p <> 0 THEN (n.last_p - n.first_p) / n.first_p END AS r
  FROM months n LEFT JOIN months o ON o.symbol = n.symbol AND o.m = n.m AND o.run = n.run - INTERVAL 1 month
), standing AS (
  SELECT run, symbol, count(*) FILTER (changed) AS changed_months,
         CASE WHEN count(r) = count(*) AND min(r) < max(r) THEN round_even(stddev_samp(r), 9) END AS volatility
  FROM compared GROUP BY run, symbol
), placed AS (
  SELECT run, symbol, volatility, row_number() OVER (PARTITION BY run ORDER BY volatility, symbol) AS pos,
         count(*) OVER (PARTITION BY run) AS n
  FROM standing WHERE volatility IS NOT NULL
), labelled AS (
  SELECT s.run, s.symbol, s.changed_months, s.volatility, p.pos,
         CASE WHEN p.pos <= 10 THEN 'lowest' WHEN p.pos > p.n - 10 THEN 'highest' END AS section
  FROM standing s LEFT JOIN placed p USING (run, symbol)
)
SELECT CAST(n.run AS DATE) AS run_date, n.symbol, o.section AS old_section, n.section AS new_section,
       n.pos, n.volatility, n.changed_months
FROM labelled n LEFT JOIN labelled o ON o.symbol = n.symbol AND o.run = n.run - INTERVAL 1 month
WHERE o.section IS DISTINCT FROM n.section"""
)

REPORT_SQL = {
    "volatility_report_history": VOLATILITY_REPORT_HISTORY_SQL,
    "read_prices": READ_PRICES_SQL,
    "max_drawdown": MAX_DRAWDOWN_SQL,
    "price_line_quarantine": PRICE_LINE_QUARANTINE_SQL,
    "price_file_summary": PRICE_FILE_SUMMARY_SQL,
    "duplicate_price_dates": DUPLICATE_PRICE_DATES_SQL,
    "late_price_lines": LATE_PRICE_LINES_SQL,
    "read_monthly_returns": READ_MONTHLY_RETURNS_SQL,
    "return_line_quarantine": RETURN_LINE_QUARANTINE_SQL,
    "read_volatility": READ_VOLATILITY_SQL,
    "volatility_line_quarantine": VOLATILITY_LINE_QUARANTINE_SQL,
    "month_endpoints": MONTH_ENDPOINTS_SQL,
    "monthly_returns": MONTHLY_RETURNS_SQL,
    "return_stats": RETURN_STATS_SQL,
    "eligible_volatility": ELIGIBLE_VOLATILITY_SQL,
    "count_symbols": COUNT_SYMBOLS_SQL,
    "ineligible_symbols": INELIGIBLE_SYMBOLS_SQL,
    "symbol_coverage": SYMBOL_COVERAGE_SQL,
    "missing_months": MISSING_MONTHS_SQL,
    "yearly_volatility": YEARLY_VOLATILITY_SQL,
    "rolling_volatility_12m": ROLLING_VOLATILITY_12M_SQL,
    "rank_by_volatility": RANK_BY_VOLATILITY_SQL,
    "rank_by_volatility_text": RANK_BY_VOLATILITY_TEXT_SQL,
    "lowest_k": LOWEST_K_SQL,
    "highest_k": HIGHEST_K_SQL,
    "volatility_extremes": VOLATILITY_EXTREMES_SQL,
    "volatility_extremes_text": VOLATILITY_EXTREMES_TEXT_SQL,
    "most_volatile_per_year": MOST_VOLATILE_PER_YEAR_SQL,
    "volatility_quantiles": VOLATILITY_QUANTILES_SQL,
    "volatility_histogram": VOLATILITY_HISTOGRAM_SQL,
    "lineitem_volatility_extremes": LINEITEM_VOLATILITY_EXTREMES_SQL,
    "monthly_cross_section": MONTHLY_CROSS_SECTION_SQL,
    "equal_weight_index_returns": EQUAL_WEIGHT_INDEX_RETURNS_SQL,
    "beta_to_index": BETA_TO_INDEX_SQL,
    "tokenize": TOKENIZE_SQL,
    "word_count": WORD_COUNT_SQL,
    "word_count_per_file": WORD_COUNT_PER_FILE_SQL,
    "top_words": TOP_WORDS_SQL,
    "document_frequency": DOCUMENT_FREQUENCY_SQL,
    "file_token_stats": FILE_TOKEN_STATS_SQL,
    "distinct_words": DISTINCT_WORDS_SQL,
    "word_count_documents": WORD_COUNT_DOCUMENTS_SQL,
    "volatility_backtest": VOLATILITY_BACKTEST_SQL,
    "volatility_report_evidence": VOLATILITY_REPORT_EVIDENCE_SQL,
    "file_keywords": FILE_KEYWORDS_SQL,
    "word_associations": WORD_ASSOCIATIONS_SQL,
}

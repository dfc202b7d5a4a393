"""DuckDB SQL stating what each job returns, for comparing the Spark jobs against.

Each constant is a SELECT over views named like the tables of a data folder
(financial_data, bond_reference, bond_prices, equity_prices, report_lines),
with DuckDB's session time zone set to UTC.  The SQL follows each job's
definition literally -- numbered windows, self-joins, correlated ranges --
where the Spark jobs use plans chosen for scale.
"""

from __future__ import annotations

# Holdings rows with a fund and a month; month text 'YYYY-MM' or 'YYYY-MM-DD' as its first day.
_DATED = """dated AS (
    SELECT *, CAST(date_trunc('month', CAST(CASE WHEN length(month) = 7 THEN month || '-01' ELSE month END AS DATE))
                   AS DATE) AS month_date
    FROM financial_data
    WHERE fund_name IS NOT NULL AND month IS NOT NULL
)"""

_TOTALS = _DATED + """,
totals AS (
    SELECT fund_name, month_date AS month,
           coalesce(sum(market_value), 0.0) AS fund_mv_end,
           coalesce(sum(realised_p_l), 0.0) AS realized_p_l,
           count(*) AS positions
    FROM dated GROUP BY fund_name, month_date
)"""

_RETURNS = _TOTALS + """,
lagged AS (
    SELECT *, lag(fund_mv_end) OVER (PARTITION BY fund_name ORDER BY month) AS fund_mv_start FROM totals
),
rated AS (
    SELECT fund_name, month, fund_mv_end, realized_p_l, fund_mv_start,
           CASE WHEN fund_mv_start <> 0 THEN (fund_mv_end - fund_mv_start + realized_p_l) / fund_mv_start
                WHEN fund_mv_end - fund_mv_start + realized_p_l > 0 THEN CAST('inf' AS DOUBLE)
                WHEN fund_mv_end - fund_mv_start + realized_p_l < 0 THEN CAST('-inf' AS DOUBLE)
           END AS rate_of_return
    FROM lagged
),
returns AS (SELECT * FROM rated WHERE rate_of_return IS NOT NULL),
finite AS (SELECT * FROM returns WHERE isfinite(rate_of_return))"""

FUND_MONTH_TOTALS_SQL = "WITH " + _TOTALS + "\nSELECT fund_name, month, fund_mv_end, realized_p_l, positions FROM totals"

FUND_MONTHLY_RETURNS_SQL = "WITH " + _RETURNS + """
SELECT fund_name, month, fund_mv_end, realized_p_l, fund_mv_start, rate_of_return FROM returns"""

BEST_PERFORMING_FUNDS_SQL = "WITH " + _RETURNS + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY rate_of_return DESC, fund_name) AS rn FROM returns
)
SELECT fund_name, month, fund_mv_end, realized_p_l, fund_mv_start, rate_of_return
FROM ranked WHERE rn = 1 ORDER BY month"""

BEST_FUNDS_FROM_SQL_SQL = BEST_PERFORMING_FUNDS_SQL.replace(
    "WITH dated AS", "WITH financial_data AS (SELECT * FROM main.financial_data WHERE financial_type = 'Equities'),\ndated AS")

FUND_RETURN_RANKING_SQL = "WITH " + _RETURNS + """,
ranked AS (
    SELECT month, fund_name, rate_of_return,
           CAST(row_number() OVER (PARTITION BY month ORDER BY rate_of_return DESC, fund_name) AS INTEGER) AS rank,
           CAST(count(*) OVER (PARTITION BY month) AS INTEGER) AS funds_in_month
    FROM returns
)
SELECT month, fund_name, rate_of_return, rank, funds_in_month,
       CASE WHEN funds_in_month = 1 THEN 1.0
            ELSE CAST(funds_in_month - rank AS DOUBLE) / (funds_in_month - 1) END AS percentile
FROM ranked"""

BEST_FUND_PER_QUARTER_SQL = "WITH " + _RETURNS + """,
quarters AS (
    SELECT CAST(year(month) AS VARCHAR) || '-Q' || CAST(quarter(month) AS VARCHAR) AS quarter, fund_name,
           count(*) AS months, product(1 + rate_of_return) - 1 AS quarter_return
    FROM finite GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY quarter ORDER BY quarter_return DESC, fund_name) AS rn
    FROM quarters WHERE months = 3
)
SELECT quarter, fund_name, quarter_return FROM ranked WHERE rn = 1"""

_GROWTH = _RETURNS + """,
growth AS (
    SELECT fund_name, month, rate_of_return,
           product(1 + rate_of_return) OVER (PARTITION BY fund_name ORDER BY month
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth_index
    FROM finite
)"""

CUMULATIVE_FUND_RETURNS_SQL = "WITH " + _GROWTH + "\nSELECT fund_name, month, rate_of_return, growth_index FROM growth"

ROLLING_12M_FUND_RETURNS_SQL = "WITH " + _RETURNS + """,
indexed AS (SELECT *, year(month) * 12 + month(month) AS mi FROM finite),
windowed AS (
    SELECT fund_name, month,
           count(*) OVER w AS months,
           product(1 + rate_of_return) OVER w - 1 AS return_12m
    FROM indexed
    WINDOW w AS (PARTITION BY fund_name ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT fund_name, month, return_12m FROM windowed WHERE months = 12"""

FUND_RETURN_VOLATILITY_SQL = "WITH " + _RETURNS + """
SELECT fund_name, count(*) AS months, avg(rate_of_return) AS mean_return,
       stddev_samp(rate_of_return) AS stddev_return, min(rate_of_return) AS min_return,
       max(rate_of_return) AS max_return
FROM finite GROUP BY fund_name"""

FUND_MAX_DRAWDOWN_SQL = "WITH " + _GROWTH + """,
marked AS (
    SELECT *, max(growth_index) OVER w AS best, greatest(1.0, max(growth_index) OVER w) AS peak
    FROM growth
    WINDOW w AS (PARTITION BY fund_name ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
dd AS (SELECT *, 1 - growth_index / peak AS drawdown FROM marked),
worst AS (SELECT fund_name, max(drawdown) AS max_drawdown FROM dd GROUP BY fund_name),
trough AS (
    SELECT d.fund_name, min(d.month) AS trough_month
    FROM dd d JOIN worst w ON d.fund_name = w.fund_name
    WHERE w.max_drawdown > 0 AND d.drawdown = w.max_drawdown
    GROUP BY d.fund_name
),
at_trough AS (
    SELECT t.fund_name, t.trough_month, d.peak, d.best
    FROM trough t JOIN dd d ON d.fund_name = t.fund_name AND d.month = t.trough_month
),
peak AS (
    SELECT a.fund_name, min(g.month) AS peak_month
    FROM at_trough a JOIN growth g ON g.fund_name = a.fund_name
    WHERE g.month <= a.trough_month AND g.growth_index = a.peak AND a.best >= 1.0
    GROUP BY a.fund_name
)
SELECT w.fund_name, greatest(w.max_drawdown, 0.0) AS max_drawdown, p.peak_month, t.trough_month
FROM worst w LEFT JOIN trough t ON t.fund_name = w.fund_name LEFT JOIN peak p ON p.fund_name = w.fund_name"""

FUND_REPORTING_GAPS_SQL = "WITH " + _DATED + """,
present AS (SELECT DISTINCT fund_name, month_date AS month FROM dated),
spans AS (SELECT fund_name, min(month) AS first_month, max(month) AS last_month FROM present GROUP BY fund_name),
calendar AS (
    SELECT fund_name, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS missing_month
    FROM spans
)
SELECT c.fund_name, c.missing_month FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.fund_name = c.fund_name AND p.month = c.missing_month)"""

PRICE_CUTOFF_DATE_SQL = """SELECT max(datetime) AS cutoff
FROM (SELECT datetime FROM bond_prices UNION ALL SELECT datetime FROM equity_prices)"""

_CUTOFF = """cutoff AS (
    SELECT max(datetime) AS cutoff FROM (SELECT datetime FROM bond_prices UNION ALL SELECT datetime FROM equity_prices)
)"""

_LATEST = _CUTOFF + """,
latest_bonds AS (
    SELECT isin, price, datetime FROM (
        SELECT b.*, row_number() OVER (PARTITION BY isin ORDER BY datetime DESC, price DESC NULLS LAST) AS rn
        FROM bond_prices b, cutoff c WHERE b.datetime IS NOT NULL AND b.datetime <= c.cutoff)
    WHERE rn = 1
),
latest_equities AS (
    SELECT symbol, price, datetime FROM (
        SELECT e.*, row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC, price DESC NULLS LAST) AS rn
        FROM equity_prices e, cutoff c WHERE e.datetime IS NOT NULL AND e.datetime <= c.cutoff)
    WHERE rn = 1
)"""

LATEST_BOND_PRICES_SQL = "WITH " + _LATEST + "\nSELECT isin, price, datetime FROM latest_bonds"

LATEST_EQUITY_PRICES_SQL = "WITH " + _LATEST + "\nSELECT symbol, price, datetime FROM latest_equities"

STALE_REFERENCE_PRICES_SQL = "WITH " + _LATEST + """,
latest AS (
    SELECT 'Bond' AS asset_type, isin AS instrument, datetime FROM latest_bonds
    UNION ALL SELECT 'Equity', symbol, datetime FROM latest_equities
),
aged AS (
    SELECT asset_type, instrument, datetime AS latest_datetime,
           CAST(floor((epoch_us(c.cutoff) - epoch_us(datetime)) / 86400000000.0) AS INTEGER) AS age_days
    FROM latest, cutoff c
)
SELECT * FROM aged WHERE age_days > 7"""

_PRICE_ROWS = """price_rows AS (
    SELECT 'Bond' AS asset_type, upper(trim(isin)) AS instrument, price, datetime FROM bond_prices
    WHERE datetime IS NOT NULL AND price IS NOT NULL
    UNION ALL
    SELECT 'Equity', upper(trim(symbol)), price, datetime FROM equity_prices
    WHERE datetime IS NOT NULL AND price IS NOT NULL
)"""

_PANEL = _PRICE_ROWS + """,
panel AS (
    SELECT asset_type, instrument, month, price, datetime FROM (
        SELECT *, CAST(date_trunc('month', datetime AT TIME ZONE 'UTC') AS DATE) AS month,
               row_number() OVER (PARTITION BY asset_type, instrument, CAST(date_trunc('month', datetime AT TIME ZONE 'UTC') AS DATE)
                                  ORDER BY datetime DESC, price DESC) AS rn
        FROM price_rows)
    WHERE rn = 1
)"""

MONTHLY_PRICE_PANEL_SQL = "WITH " + _PANEL + "\nSELECT asset_type, instrument, month, price, datetime FROM panel"

INSTRUMENT_MONTHLY_RETURNS_SQL = "WITH " + _PANEL + """
SELECT a.asset_type, a.instrument, a.month, a.price, b.price AS prev_price,
       CASE WHEN b.price <> 0 THEN a.price / b.price - 1 END AS monthly_return
FROM panel a JOIN panel b
  ON a.asset_type = b.asset_type AND a.instrument = b.instrument
 AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

PRICE_JUMP_OUTLIERS_SQL = "WITH " + _PRICE_ROWS + """,
ordered AS (
    SELECT *, lag(datetime) OVER w AS prev_datetime, lag(price) OVER w AS prev_price
    FROM price_rows
    WINDOW w AS (PARTITION BY asset_type, instrument ORDER BY datetime, price)
)
SELECT asset_type, instrument, datetime, price, prev_datetime, prev_price, price / prev_price - 1 AS change
FROM ordered
WHERE prev_price IS NOT NULL AND prev_price <> 0 AND abs(price / prev_price - 1) > 0.2"""


def _feed_profile(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM {table} WHERE price IS NULL) AS null_price,
       (SELECT count(*) FROM {table} WHERE datetime IS NULL) AS null_datetime,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT {key}, datetime FROM {table}
                              WHERE datetime IS NOT NULL AND price IS NOT NULL
                              GROUP BY {key}, datetime HAVING count(DISTINCT price) >= 2)) AS conflicting_instants,
       (SELECT count(DISTINCT upper(trim({key}))) FROM {table}) AS instruments,
       (SELECT count(*) FROM (SELECT upper(trim({key})) FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY 1 HAVING count(DISTINCT {key}) > 1)) AS spelling_variants"""


PRICE_FEED_QUALITY_SQL = _feed_profile("bond_prices", "isin") + "\nUNION ALL\n" + _feed_profile(
    "equity_prices", "symbol"
)

# Bond and equity positions with the key that reference prices match on, a bond once per SEDOL lookup row.
_POSITIONS = """positions AS (
    SELECT fd.*, coalesce(fd.isin, br.isin) AS resolved_isin, fd.price AS fund_price,
           if(fd.financial_type = 'Equities', 'Equity', 'Bond') AS asset_type,
           CASE WHEN fd.isin IS NOT NULL THEN 'own' WHEN br.sedol IS NOT NULL THEN 'lookup' ELSE 'none' END
               AS isin_source,
           upper(trim(if(fd.financial_type = 'Equities', fd.symbol, coalesce(fd.isin, br.isin)))) AS k
    FROM financial_data fd
    LEFT JOIN bond_reference br
           ON fd.financial_type = 'Government Bond' AND upper(trim(fd.sedol)) = upper(trim(br.sedol))
    WHERE fd.financial_type IN ('Government Bond', 'Equities')
)"""

_RECONCILED = _LATEST + ",\n" + _POSITIONS + """,
latest AS (
    SELECT 'Bond' AS asset_type, upper(trim(isin)) AS k, price, datetime FROM latest_bonds
    UNION ALL SELECT 'Equity', upper(trim(symbol)), price, datetime FROM latest_equities
),
reconciled AS (
    SELECT asset_type, symbol, security_name, sedol, resolved_isin AS isin, l.datetime AS reference_price_date,
           l.price AS reference_price, fund_price, round(fund_price - l.price, 4) AS price_difference,
           l.k IS NOT NULL AS price_matched
    FROM positions LEFT JOIN latest l USING (asset_type, k)
)"""

_REPORT_COLUMNS = ("asset_type, symbol, security_name, sedol, isin, reference_price_date, reference_price, "
                   "fund_price, price_difference")

RECONCILE_PRICES_SQL = "WITH " + _RECONCILED + f"\nSELECT {_REPORT_COLUMNS} FROM reconciled"

PRICE_BREAKS_SQL = "WITH " + _RECONCILED + f"""
SELECT {_REPORT_COLUMNS},
       CASE WHEN reference_price <> 0 THEN price_difference / reference_price END AS relative_difference
FROM reconciled
WHERE price_difference IS NOT NULL AND abs(price_difference) > 0.01 * abs(reference_price)"""

UNPRICED_POSITIONS_SQL = "WITH " + _RECONCILED + """
SELECT asset_type,
       CASE WHEN asset_type = 'Bond' AND isin IS NULL THEN 'no_isin'
            WHEN NOT price_matched THEN 'no_price' ELSE 'null_price' END AS reason,
       count(*) AS positions
FROM reconciled WHERE reference_price IS NULL GROUP BY 1, 2"""

APPROX_PRICE_DIFFERENCE_QUANTILES_SQL = None

BOND_ISIN_RESOLUTION_SQL = """SELECT fund_name, month, symbol, fd.sedol, coalesce(fd.isin, br.isin) AS isin,
       CASE WHEN fd.isin IS NOT NULL THEN 'own' WHEN br.sedol IS NOT NULL THEN 'lookup' ELSE 'none' END AS source
FROM financial_data fd
LEFT JOIN bond_reference br ON fd.isin IS NULL AND upper(trim(fd.sedol)) = upper(trim(br.sedol))
WHERE financial_type = 'Government Bond'"""

_DATED_POSITIONS = _POSITIONS + """,
keyed_prices AS (
    SELECT 'Bond' AS asset_type, upper(trim(isin)) AS k, price, datetime FROM bond_prices WHERE datetime IS NOT NULL
    UNION ALL
    SELECT 'Equity', upper(trim(symbol)), price, datetime FROM equity_prices WHERE datetime IS NOT NULL
),
dated_positions AS (
    SELECT *, CAST(date_trunc('month', CAST(CASE WHEN length(month) = 7 THEN month || '-01' ELSE month END AS DATE))
                   AS DATE) AS month_date
    FROM positions WHERE month IS NOT NULL
)"""

RECONCILE_AS_OF_MONTH_END_SQL = "WITH " + _DATED_POSITIONS + """,
monthly AS (
    SELECT asset_type, k, CAST(date_trunc('month', datetime AT TIME ZONE 'UTC') AS DATE) AS m,
           max_by({'d': datetime, 'p': price}, [epoch_us(datetime), coalesce(price, -1e308)]) AS last_row
    FROM keyed_prices GROUP BY 1, 2, 3
),
needed AS (SELECT DISTINCT asset_type, k, month_date FROM dated_positions WHERE k IS NOT NULL),
in_force AS (
    SELECT n.asset_type, n.k, n.month_date,
           max_by(m.last_row, [epoch_us(m.last_row.d), coalesce(m.last_row.p, -1e308)]) AS ref
    FROM needed n JOIN monthly m ON m.asset_type = n.asset_type AND m.k = n.k AND m.m <= n.month_date
    GROUP BY 1, 2, 3
)
SELECT p.fund_name, p.month, p.asset_type, p.symbol, p.sedol, p.resolved_isin AS isin, p.fund_price,
       f.ref.d AS reference_price_date, f.ref.p AS reference_price, round(p.fund_price - f.ref.p, 4)
           AS price_difference
FROM dated_positions p
LEFT JOIN in_force f ON f.asset_type = p.asset_type AND f.k = p.k AND f.month_date = p.month_date"""

PRICE_COVERAGE_BY_MONTH_SQL = "WITH " + _DATED_POSITIONS + """,
priced AS (
    SELECT DISTINCT asset_type, k, CAST(date_trunc('month', datetime AT TIME ZONE 'UTC') AS DATE) AS m
    FROM keyed_prices WHERE price IS NOT NULL
)
SELECT p.month_date AS month, p.asset_type, count(*) AS positions, count(c.k) AS covered,
       CAST(count(c.k) AS DOUBLE) / count(*) AS coverage
FROM dated_positions p
LEFT JOIN priced c ON c.asset_type = p.asset_type AND c.k = p.k AND c.m = p.month_date
GROUP BY 1, 2"""

FUND_ASSET_ALLOCATION_SQL = "WITH " + _DATED + """,
by_class AS (
    SELECT fund_name, month_date AS month, financial_type, coalesce(sum(market_value), 0.0) AS market_value
    FROM dated GROUP BY 1, 2, 3
)
SELECT fund_name, month, financial_type, market_value,
       CASE WHEN sum(market_value) OVER (PARTITION BY fund_name, month) <> 0
            THEN market_value / sum(market_value) OVER (PARTITION BY fund_name, month) END AS share
FROM by_class"""

FUND_VALUE_ROLLUP_SQL = "WITH " + _DATED + """
SELECT month_date AS month, fund_name, financial_type,
       CAST(CASE grouping(month_date, fund_name, financial_type) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1
            ELSE 0 END AS INTEGER) AS level,
       coalesce(sum(market_value), 0.0) AS market_value, count(*) AS rows
FROM dated GROUP BY ROLLUP (month_date, fund_name, financial_type)"""

TOP_POSITIONS_PER_FUND_MONTH_SQL = "WITH " + _DATED + """,
totals AS (SELECT fund_name, month_date, coalesce(sum(market_value), 0.0) AS total FROM dated GROUP BY 1, 2),
ranked AS (
    SELECT fund_name, month_date, symbol, security_name, market_value,
           row_number() OVER (PARTITION BY fund_name, month_date
                              ORDER BY market_value DESC, symbol ASC NULLS LAST, security_name ASC NULLS LAST) AS rk
    FROM dated WHERE coalesce(financial_type <> 'CASH', true) AND market_value IS NOT NULL
)
SELECT r.fund_name, r.month_date AS month, CAST(r.rk AS INTEGER) AS rank, r.symbol, r.security_name, r.market_value,
       CASE WHEN t.total <> 0 THEN r.market_value / t.total END AS weight
FROM ranked r JOIN totals t USING (fund_name, month_date) WHERE r.rk <= 10"""

_SYMBOLS = _DATED + """,
syms AS (
    SELECT *, upper(trim(symbol)) AS sym FROM dated
    WHERE coalesce(financial_type <> 'CASH', true) AND symbol IS NOT NULL
)"""

HOLDINGS_CONCENTRATION_SQL = "WITH " + _SYMBOLS + """,
per_sym AS (SELECT fund_name, month_date, sym, sum(market_value) AS v FROM syms GROUP BY 1, 2, 3),
weighted AS (
    SELECT *, CASE WHEN sum(v) OVER f <> 0 THEN v / sum(v) OVER f END AS w
    FROM per_sym WINDOW f AS (PARTITION BY fund_name, month_date)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fund_name, month_date ORDER BY w DESC NULLS LAST) AS rk FROM weighted
)
SELECT fund_name, month_date AS month, count(*) AS positions, sum(w * w) AS hhi,
       sum(CASE WHEN rk <= 10 THEN w END) AS top_ten_share
FROM ranked GROUP BY 1, 2"""

SECURITY_OWNERSHIP_SQL = "WITH " + _SYMBOLS + """
SELECT sym AS symbol, month_date AS month, count(DISTINCT fund_name) AS funds,
       coalesce(sum(quantity), 0.0) AS total_quantity, coalesce(sum(market_value), 0.0) AS total_market_value,
       count(*) AS rows
FROM syms GROUP BY 1, 2"""

APPROX_SECURITY_HOLDER_COUNTS_SQL = """SELECT upper(trim(symbol)) AS symbol, CAST(count(DISTINCT fund_name) AS DOUBLE)
       AS holders_estimate
FROM financial_data
WHERE coalesce(financial_type <> 'CASH', true) AND symbol IS NOT NULL AND fund_name IS NOT NULL
GROUP BY 1"""

FUND_OVERLAP_SIMILARITY_SQL = "WITH " + _SYMBOLS + """,
held AS (SELECT DISTINCT month_date, fund_name, sym FROM syms),
sizes AS (SELECT month_date, fund_name, count(*) AS n FROM held GROUP BY 1, 2),
common AS (
    SELECT a.month_date, a.fund_name AS fund_a, b.fund_name AS fund_b, count(*) AS common_symbols
    FROM held a JOIN held b ON a.month_date = b.month_date AND a.sym = b.sym AND a.fund_name < b.fund_name
    GROUP BY 1, 2, 3
)
SELECT c.month_date AS month, c.fund_a, c.fund_b, c.common_symbols,
       CAST(c.common_symbols AS DOUBLE) / (sa.n + sb.n - c.common_symbols) AS jaccard
FROM common c
JOIN sizes sa ON sa.month_date = c.month_date AND sa.fund_name = c.fund_a
JOIN sizes sb ON sb.month_date = c.month_date AND sb.fund_name = c.fund_b"""

POSITION_CHANGES_SQL = "WITH " + _SYMBOLS + """,
months AS (
    SELECT fund_name, month_date,
           lag(month_date) OVER (PARTITION BY fund_name ORDER BY month_date) AS prev_month
    FROM (SELECT DISTINCT fund_name, month_date FROM dated)
),
qty AS (SELECT fund_name, month_date, sym, coalesce(sum(quantity), 0.0) AS q FROM syms GROUP BY 1, 2, 3),
pairs AS (
    SELECT m.fund_name, m.month_date, m.prev_month FROM months m WHERE m.prev_month IS NOT NULL
),
now_rows AS (SELECT p.fund_name, p.month_date, q.sym, q.q FROM pairs p JOIN qty q
             ON q.fund_name = p.fund_name AND q.month_date = p.month_date),
prev_rows AS (SELECT p.fund_name, p.month_date, q.sym, q.q FROM pairs p JOIN qty q
              ON q.fund_name = p.fund_name AND q.month_date = p.prev_month),
joined AS (
    SELECT coalesce(n.fund_name, b.fund_name) AS fund_name, coalesce(n.month_date, b.month_date) AS month,
           coalesce(n.sym, b.sym) AS symbol, b.q AS quantity_prev, n.q AS quantity_now
    FROM now_rows n FULL OUTER JOIN prev_rows b
      ON n.fund_name = b.fund_name AND n.month_date = b.month_date AND n.sym = b.sym
)
SELECT fund_name, month, symbol, quantity_prev, quantity_now,
       CASE WHEN quantity_prev IS NULL THEN 'opened' WHEN quantity_now IS NULL THEN 'closed'
            WHEN quantity_prev <> quantity_now THEN 'changed' ELSE 'unchanged' END AS change_type
FROM joined"""

FUND_TURNOVER_COUNTS_SQL = "WITH changes AS (" + POSITION_CHANGES_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT fund_name, month, count(*) FILTER (WHERE change_type = 'opened') AS opened,
       count(*) FILTER (WHERE change_type = 'closed') AS closed,
       count(*) FILTER (WHERE change_type = 'changed') AS changed,
       count(*) FILTER (WHERE change_type = 'unchanged') AS unchanged
FROM changes GROUP BY 1, 2"""

HOLDINGS_NULL_PROFILE_SQL = """SELECT fund_name, count(*) AS rows,
       count(*) FILTER (WHERE financial_type IS NULL) AS null_financial_type,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
       count(*) FILTER (WHERE realised_p_l IS NULL) AS null_realised_p_l,
       count(*) FILTER (WHERE market_value IS NULL) AS null_market_value,
       count(*) FILTER (WHERE month IS NULL) AS null_month
FROM financial_data WHERE coalesce(financial_type <> 'CASH', true) GROUP BY fund_name"""

SECURITY_NAME_VARIANTS_SQL = """SELECT upper(trim(symbol)) AS symbol, list_sort(list(DISTINCT security_name)) AS names,
       count(DISTINCT fund_name) AS funds
FROM financial_data
WHERE coalesce(financial_type <> 'CASH', true) AND symbol IS NOT NULL AND security_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT security_name) >= 2"""

_ALL_COLUMNS = ("financial_type, symbol, security_name, sedol, isin, price, quantity, realised_p_l, "
                "market_value, fund_name, month")

DUPLICATE_FUND_MONTH_LOADS_SQL = f"""SELECT fund_name, month, sum(copies) AS rows, count(*) AS distinct_rows
FROM (SELECT {_ALL_COLUMNS}, count(*) AS copies FROM financial_data GROUP BY ALL)
GROUP BY fund_name, month HAVING count(*) < sum(copies)"""

DEDUPE_HOLDINGS_TABLE_SQL = f"SELECT DISTINCT {_ALL_COLUMNS} FROM financial_data"

MARKET_VALUE_CONSISTENCY_SQL = """SELECT fund_name, month, symbol, price, quantity, market_value,
       price * quantity AS implied_value,
       CASE WHEN market_value <> 0 THEN (price * quantity - market_value) / market_value END AS relative_gap
FROM financial_data
WHERE coalesce(financial_type <> 'CASH', true) AND price IS NOT NULL AND quantity IS NOT NULL
  AND market_value IS NOT NULL
  AND (abs(price * quantity - market_value) > 0.001 * abs(market_value)
       OR (market_value = 0 AND price * quantity <> 0))"""

LATEST_HOLDINGS_SNAPSHOT_SQL = "WITH " + _DATED + f""",
latest AS (SELECT fund_name, max(month_date) AS month_date FROM dated GROUP BY fund_name)
SELECT {_ALL_COLUMNS} FROM dated d WHERE d.month_date = (SELECT l.month_date FROM latest l
                                                         WHERE l.fund_name = d.fund_name)"""

SEDOL_LOOKUP_CONFLICTS_SQL = """SELECT upper(trim(sedol)) AS sedol, list_sort(list(DISTINCT upper(trim(isin)))
       FILTER (WHERE isin IS NOT NULL)) AS isins, count(*) AS rows
FROM bond_reference WHERE sedol IS NOT NULL GROUP BY 1
HAVING count(DISTINCT upper(trim(isin))) >= 2"""

IDENTIFIER_CASE_VARIANTS_SQL = """WITH v AS (
    SELECT 'financial_data.symbol' AS source, symbol AS value FROM financial_data
    UNION ALL SELECT 'financial_data.sedol', sedol FROM financial_data
    UNION ALL SELECT 'bond_reference.sedol', sedol FROM bond_reference
    UNION ALL SELECT 'bond_prices.isin', isin FROM bond_prices
    UNION ALL SELECT 'equity_prices.symbol', symbol FROM equity_prices
)
SELECT source, upper(trim(value)) AS normalized, list_sort(list(DISTINCT value)) AS spellings, count(*) AS rows
FROM v WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT value) > 1"""

LOAD_REFERENCE_TABLES_SQL = """SELECT 'bond_reference' AS table_name, count(*) AS row_count FROM bond_reference
UNION ALL SELECT 'bond_prices', count(*) FROM bond_prices
UNION ALL SELECT 'equity_prices', count(*) FROM equity_prices"""


PERFORMANCE_INPUT_SQL = """SELECT financial_type, symbol, security_name, sedol, price, quantity, realised_p_l,
       market_value, fund_name, month FROM financial_data"""

TRUNCATE_TO_MONTH_SQL = """SELECT DISTINCT month, CAST(date_trunc('month', CAST(CASE WHEN length(month) = 7
       THEN month || '-01' ELSE month END AS DATE)) AS DATE) AS month_start
FROM financial_data WHERE month IS NOT NULL"""

_POSITION_COLUMNS = "symbol, security_name, sedol, isin, price AS fund_price, quantity, realised_p_l, market_value"

BOND_POSITIONS_SQL = f"SELECT {_POSITION_COLUMNS} FROM financial_data WHERE financial_type = 'Government Bond'"

EQUITY_POSITIONS_SQL = f"SELECT {_POSITION_COLUMNS} FROM financial_data WHERE financial_type = 'Equities'"

OPENING_MARKET_VALUE_SQL = "WITH " + _RETURNS + """
SELECT fund_name, month, fund_mv_end, realized_p_l, fund_mv_start FROM lagged"""

RATE_OF_RETURN_SQL = "WITH " + _RETURNS + """
SELECT fund_name, month, fund_mv_end, realized_p_l, fund_mv_start, rate_of_return FROM rated"""

DROP_UNDEFINED_RETURNS_SQL = FUND_MONTHLY_RETURNS_SQL

SORT_FUND_MONTHS_SQL = FUND_MONTH_TOTALS_SQL + " ORDER BY fund_name, month"

TOP_FUND_PER_MONTH_SQL = BEST_PERFORMING_FUNDS_SQL

EMPTY_HOLDINGS_GUARD_SQL = BEST_PERFORMING_FUNDS_SQL

ALL_PRICE_DATES_SQL = "SELECT datetime FROM bond_prices UNION ALL SELECT datetime FROM equity_prices"

PRICES_UP_TO_CUTOFF_SQL = "WITH " + _CUTOFF + """
SELECT 'Bond' AS asset_type, isin AS instrument, price, datetime FROM bond_prices, cutoff WHERE datetime <= cutoff
UNION ALL
SELECT 'Equity', symbol, price, datetime FROM equity_prices, cutoff WHERE datetime <= cutoff"""

LOOKUP_ISIN_BY_SEDOL_SQL = "WITH " + _POSITIONS + """
SELECT symbol, sedol, isin, resolved_isin, isin_source FROM positions WHERE asset_type = 'Bond'"""

RESOLVE_ISIN_SQL = "WITH " + _POSITIONS + """
SELECT symbol, sedol, resolved_isin AS isin FROM positions WHERE asset_type = 'Bond'"""

LABEL_ASSET_TYPE_SQL = RECONCILE_PRICES_SQL

COMBINE_ASSET_CLASSES_SQL = RECONCILE_PRICES_SQL

WRITE_CSV_REPORT_SQL = RECONCILE_PRICES_SQL

MATCH_BOND_PRICES_SQL = "WITH " + _RECONCILED + f"\nSELECT {_REPORT_COLUMNS} FROM reconciled WHERE asset_type = 'Bond'"

MATCH_EQUITY_PRICES_SQL = "WITH " + _RECONCILED + f"\nSELECT {_REPORT_COLUMNS} FROM reconciled WHERE asset_type = 'Equity'"

PRICE_DIFFERENCE_SQL = "WITH " + _RECONCILED + """
SELECT asset_type, symbol, fund_price, reference_price, price_difference FROM reconciled"""


STREAM_LATEST_PRICES_SQL = """SELECT asset_type, instrument, price, datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_type, instrument ORDER BY datetime DESC, price DESC NULLS LAST) AS rn
    FROM (SELECT 'Bond' AS asset_type, isin AS instrument, price, datetime FROM bond_prices
          UNION ALL SELECT 'Equity', symbol, price, datetime FROM equity_prices)
    WHERE datetime IS NOT NULL)
WHERE rn = 1"""


FUND_RECONCILIATION_SUMMARY_SQL = "WITH as_of AS (" + RECONCILE_AS_OF_MONTH_END_SQL + """)
SELECT fund_name, month, asset_type, count(*) AS positions, count(reference_price) AS priced,
       count(*) FILTER (WHERE price_difference IS NOT NULL
                        AND abs(price_difference) > 0.01 * abs(reference_price)) AS breaks,
       max(CASE WHEN reference_price <> 0 THEN abs(fund_price / reference_price - 1) END)
           AS worst_relative_difference
FROM as_of GROUP BY 1, 2, 3"""


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL, for every job whose result the SQL states exactly."""
    found = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
            found[name[: -len("_SQL")].lower()] = value
    return found

"""Reference SQL for DuckDB: each query restated directly over the feed tables.

The statements run in DuckDB with the feed tables registered as views under
their own names.  They share nothing with the Spark code but the definitions,
so comparing both results checks the Spark plans end to end.  The position
replay is a recursive query and valuation uses DuckDB's ASOF JOIN: a different
route to the same numbers.
"""

from __future__ import annotations

from statistics import NormalDist

ISO = "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"


def _day(col: str) -> str:
    return f"CASE WHEN {ISO.format(col)} THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"


def _num(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


# Price feed with NaN as NULL, classified and deduplicated.
PRICES = f"""
prices AS (
    SELECT ticker, date, {_num('close_price')} AS close_price, {_num('volume')} AS volume,
           provider, timezone('UTC', received_at) AS received_at
    FROM price_feed
),
medians AS (
    SELECT ticker, quantile_cont(close_price, 0.5) AS median_close
    FROM prices WHERE close_price IS NOT NULL GROUP BY ticker
),
levels AS (
    SELECT coalesce(m.ticker, p.ticker) AS ticker,
           coalesce({_num('p.outlier_level')}, m.median_close) AS level
    FROM medians m FULL JOIN asset_params p ON m.ticker = p.ticker
),
price_classes AS (
    SELECT x.*, CASE
        WHEN x.day IS NULL THEN 'bad_date'
        WHEN x.close_price IS NULL THEN 'missing_close'
        WHEN x.close_price <= 0 THEN 'non_positive_close'
        WHEN x.level IS NULL OR x.close_price >= 3 * x.level THEN 'outlier' END AS reason
    FROM (SELECT pr.*, {_day('pr.date')} AS day, l.level
          FROM prices pr LEFT JOIN levels l ON pr.ticker = l.ticker) x
),
price_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, day ORDER BY received_at DESC,
                                 close_price DESC, volume DESC NULLS LAST,
                                 provider ASC NULLS FIRST) AS rn
    FROM price_classes WHERE reason IS NULL
),
clean_prices AS (
    SELECT ticker, day AS date, close_price, volume, provider, received_at
    FROM price_ranks WHERE rn = 1
)"""

# Trade feed with NaN as NULL, classified and deduplicated.
TRADES = f"""
trades AS (
    SELECT transaction_id, portfolio_name, ticker, transaction_type,
           {_num('quantity')} AS quantity, {_num('price')} AS price, transaction_date, provider,
           timezone('UTC', received_at) AS received_at
    FROM trade_feed
),
trade_classes AS (
    SELECT *, CASE
        WHEN transaction_id IS NULL THEN 'missing_id'
        WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
        WHEN price IS NULL OR price <= 0 THEN 'bad_price' END AS reason
    FROM trades
),
trade_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY received_at DESC, quantity DESC, price DESC,
                                          portfolio_name ASC NULLS LAST, ticker ASC NULLS LAST,
                                          transaction_type ASC NULLS LAST,
                                          transaction_date ASC NULLS LAST,
                                          provider ASC NULLS LAST) AS rn
    FROM trade_classes WHERE reason IS NULL
),
clean_trades AS (
    SELECT transaction_id, portfolio_name, ticker, transaction_type, quantity, price,
           quantity * price AS total_amount, transaction_date, provider, received_at
    FROM trade_ranks WHERE rn = 1
)"""

# Dimensions with position keys.
DIMS = f"""
observed AS (
    SELECT date AS date_string FROM price_feed WHERE date IS NOT NULL
    UNION
    SELECT transaction_date FROM trade_feed WHERE transaction_date IS NOT NULL
),
dim_dates AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_key,
           date_string, d AS date, CAST(year(d) AS INT) AS year,
           CAST(quarter(d) AS INT) AS quarter, CAST(month(d) AS INT) AS month,
           CAST(day(d) AS INT) AS day,
           CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
    FROM (SELECT date_string, {_day('date_string')} AS d FROM observed) o
    WHERE d IS NOT NULL
),
asset_first AS (
    SELECT ticker, name, asset_class, sector,
           row_number() OVER (PARTITION BY ticker ORDER BY received_at, name ASC NULLS LAST,
                              asset_class ASC NULLS LAST, sector ASC NULLS LAST) AS rn
    FROM asset_feed WHERE ticker IS NOT NULL
),
dim_assets AS (
    SELECT CAST(row_number() OVER (ORDER BY ticker) AS BIGINT) AS asset_key,
           ticker, name, asset_class, sector
    FROM asset_first WHERE rn = 1
),
dim_portfolios AS (
    SELECT CAST(row_number() OVER (ORDER BY portfolio_name) AS BIGINT) AS portfolio_key,
           portfolio_name, description, target_roi
    FROM portfolio_register
),
dim_providers AS (
    SELECT CAST(row_number() OVER (ORDER BY provider_name) AS BIGINT) AS provider_key,
           provider_name, reliability_score, type
    FROM provider_register
)"""

FACTS = """
fact_tx AS (
    SELECT t.transaction_id, p.portfolio_key, p.portfolio_name, a.asset_key, a.ticker,
           d.date_key, d.date, t.transaction_type, t.quantity, t.price, t.total_amount,
           pr.provider_key, pr.provider_name
    FROM clean_trades t
    JOIN dim_portfolios p ON t.portfolio_name = p.portfolio_name
    JOIN dim_assets a ON t.ticker = a.ticker
    JOIN dim_dates d ON t.transaction_date = d.date_string
    JOIN dim_providers pr ON t.provider = pr.provider_name
),
fact_px AS (
    SELECT a.asset_key, a.ticker, d.date_key, c.date, c.close_price, c.volume,
           pr.provider_key, pr.provider_name,
           coalesce(c.close_price / lag(c.close_price) OVER (PARTITION BY a.asset_key
                                                             ORDER BY c.date) - 1, 0) AS daily_return
    FROM clean_prices c
    JOIN dim_assets a ON c.ticker = a.ticker
    JOIN dim_providers pr ON c.provider = pr.provider_name
    JOIN dim_dates d ON c.date = d.date
)"""

# Sequential replay of each position's trades, as a recursive query.
REPLAY = """
ordered_tx AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_key, asset_key
                                 ORDER BY date, transaction_id) AS seq
    FROM fact_tx
),
replay AS (
    SELECT portfolio_key, asset_key, seq, transaction_id, date,
           CASE WHEN transaction_type = 'BUY' THEN quantity ELSE 0.0 END AS q,
           CASE WHEN transaction_type = 'BUY' THEN quantity * price ELSE 0.0 END AS c
    FROM ordered_tx WHERE seq = 1
    UNION ALL
    SELECT o.portfolio_key, o.asset_key, o.seq, o.transaction_id, o.date,
           CASE WHEN o.transaction_type = 'BUY' THEN r.q + o.quantity
                WHEN o.transaction_type = 'SELL' THEN greatest(0.0, r.q - o.quantity)
                ELSE r.q END,
           CASE WHEN o.transaction_type = 'BUY' THEN r.c + o.quantity * o.price
                WHEN o.transaction_type = 'SELL'
                     THEN greatest(0.0, r.q - o.quantity)
                          * (CASE WHEN r.q > 0 THEN r.c / r.q ELSE 0.0 END)
                ELSE r.c END
    FROM replay r
    JOIN ordered_tx o ON o.portfolio_key = r.portfolio_key AND o.asset_key = r.asset_key
                     AND o.seq = r.seq + 1
)"""

# Positions carried over the calendar and valued at the as-of price.
HOLDINGS = """
eod AS (
    SELECT portfolio_key, asset_key, date, arg_max(q, seq) AS q, arg_max(c, seq) AS c
    FROM replay GROUP BY portfolio_key, asset_key, date
),
position_days AS (
    SELECT f.portfolio_key, f.asset_key, d.date, d.date_key
    FROM (SELECT portfolio_key, asset_key, min(date) AS first_date FROM eod
          GROUP BY portfolio_key, asset_key) f
    JOIN dim_dates d ON d.date >= f.first_date
),
expanded AS (
    SELECT p.portfolio_key, p.asset_key, p.date, p.date_key, e.q AS quantity, e.c AS cost_basis
    FROM position_days p
    ASOF JOIN eod e ON p.portfolio_key = e.portfolio_key AND p.asset_key = e.asset_key
                   AND p.date >= e.date
    WHERE e.q > 0
),
asset_days AS (
    SELECT a.asset_key, d.date, d.date_key
    FROM (SELECT DISTINCT asset_key FROM fact_px) a CROSS JOIN dim_dates d
),
valuation AS (
    SELECT g.asset_key, g.date, g.date_key,
           coalesce(f.close_price, ip.initial_price, 100.0) AS price,
           f.date AS price_date
    FROM asset_days g
    ASOF LEFT JOIN fact_px f ON g.asset_key = f.asset_key AND g.date >= f.date
    LEFT JOIN (SELECT a.asset_key, CASE WHEN isnan(p.initial_price) THEN NULL
                                        ELSE p.initial_price END AS initial_price
               FROM dim_assets a JOIN asset_params p ON a.ticker = p.ticker) ip
           ON g.asset_key = ip.asset_key
),
holdings AS (
    SELECT x.portfolio_key, x.asset_key, x.date, x.date_key, x.quantity, x.cost_basis,
           x.quantity * a.price AS market_value,
           x.quantity * a.price - x.cost_basis AS unrealized_gain_loss,
           a.price, a.price_date
    FROM expanded x JOIN valuation a ON x.asset_key = a.asset_key AND x.date = a.date
)"""

# Portfolio series aligned with the benchmark.
SERIES = """
pvalues AS (
    SELECT portfolio_key, date, sum(market_value) AS portfolio_value,
           sum(cost_basis) AS total_cost
    FROM holdings GROUP BY portfolio_key, date
),
bench AS (
    SELECT date, close_price AS benchmark_price FROM fact_px WHERE ticker = 'BMKX'
),
aligned AS (
    SELECT v.portfolio_key, v.date, v.portfolio_value, v.total_cost, b.benchmark_price
    FROM pvalues v JOIN bench b ON v.date = b.date
),
rseries AS (
    SELECT a.*,
           coalesce(portfolio_value / lag(portfolio_value) OVER w - 1, 0) AS portfolio_return,
           coalesce(benchmark_price / lag(benchmark_price) OVER w - 1, 0) AS benchmark_return,
           (portfolio_value - max(portfolio_value) OVER wr) / max(portfolio_value) OVER wr
               AS drawdown
    FROM aligned a
    WINDOW w AS (PARTITION BY portfolio_key ORDER BY date),
           wr AS (PARTITION BY portfolio_key ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

_RF = 0.04 / 252
_ANN = 252 ** 0.5
_Z95 = NormalDist().inv_cdf(0.05)

STATS = f"""
stats AS (
    SELECT portfolio_key,
           arg_max(portfolio_value, date) AS current_value,
           arg_max(total_cost, date) AS total_cost,
           stddev_samp(portfolio_return) * {_ANN!r} AS volatility_annual,
           CASE WHEN stddev_samp(portfolio_return) > 0
                THEN avg(portfolio_return - {_RF!r}) / stddev_samp(portfolio_return) * {_ANN!r}
                ELSE 0.0 END AS sharpe_ratio,
           CASE WHEN count(CASE WHEN portfolio_return < {_RF!r} THEN 1 END) >= 2
                 AND stddev_samp(CASE WHEN portfolio_return < {_RF!r}
                                      THEN portfolio_return - {_RF!r} END) > 0
                THEN avg(portfolio_return - {_RF!r})
                     / stddev_samp(CASE WHEN portfolio_return < {_RF!r}
                                        THEN portfolio_return - {_RF!r} END) * {_ANN!r}
                ELSE 0.0 END AS sortino_ratio,
           quantile_cont(portfolio_return, 0.05) AS historical_var_daily,
           avg(portfolio_return) + {_Z95!r} * stddev_samp(portfolio_return)
               AS parametric_var_daily,
           min(drawdown) AS max_drawdown,
           CASE WHEN var_samp(benchmark_return) > 0
                THEN covar_samp(portfolio_return, benchmark_return) / var_samp(benchmark_return)
                ELSE 1.0 END AS beta
    FROM rseries GROUP BY portfolio_key
)"""


def _with(*blocks: str) -> str:
    return "WITH RECURSIVE " + ",".join(blocks)


_PRICE_BASE = _with(PRICES)
_TRADE_BASE = _with(TRADES)
_FACT_BASE = _with(PRICES, TRADES, DIMS, FACTS)
_HOLDING_BASE = _with(PRICES, TRADES, DIMS, FACTS, REPLAY, HOLDINGS)
_SERIES_BASE = _with(PRICES, TRADES, DIMS, FACTS, REPLAY, HOLDINGS, SERIES)
_STATS_BASE = _with(PRICES, TRADES, DIMS, FACTS, REPLAY, HOLDINGS, SERIES, STATS)

_RAW_PRICE_COLS = "ticker, date, close_price, volume, provider, received_at"
_RAW_TRADE_COLS = ("transaction_id, portfolio_name, ticker, transaction_type, quantity, price, "
                   "transaction_date, provider, received_at")

CLEAN_PRICES = _PRICE_BASE + "\nSELECT * FROM clean_prices"

CLEAN_TRADES = _TRADE_BASE + "\nSELECT * FROM clean_trades"

REJECTED_PRICES = _PRICE_BASE + f"""
SELECT {_RAW_PRICE_COLS}, reason FROM price_classes WHERE reason IS NOT NULL
UNION ALL
SELECT {_RAW_PRICE_COLS}, 'superseded' FROM price_ranks WHERE rn > 1"""

REJECTED_TRADES = _TRADE_BASE + f"""
SELECT {_RAW_TRADE_COLS}, reason FROM trade_classes WHERE reason IS NOT NULL
UNION ALL
SELECT {_RAW_TRADE_COLS}, 'superseded' FROM trade_ranks WHERE rn > 1"""

TICKER_MEDIANS = _PRICE_BASE + "\nSELECT ticker, median_close FROM medians"

CHECK_PRICE_OUTLIERS = _PRICE_BASE + """
SELECT p.ticker, m.median_close, count(*) AS outlier_count
FROM prices p JOIN medians m ON p.ticker = m.ticker
WHERE p.close_price > 3 * m.median_close
GROUP BY p.ticker, m.median_close"""


def _rule(table: str, rule: str, source: str, condition: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, "
            f"CASE WHEN count(*) > 0 THEN 'FAILED' ELSE 'PASSED' END AS status, "
            f"count(*) AS failure_count FROM {source} WHERE {condition}")


_MISSING_CLOSE = _rule("stg_raw_prices", "null_check", "prices", "close_price IS NULL")
_NEGATIVE_CLOSE = _rule("stg_raw_prices", "non_negative_price_check", "prices", "close_price < 0")
_BAD_QUANTITY = _rule("stg_raw_transactions", "positive_quantity_check", "trades", "quantity <= 0")
_MISSING_PRICE = _rule("stg_raw_transactions", "price_null_check", "trades", "price IS NULL")
_OUTLIERS = _rule("stg_raw_prices", "price_outlier_check",
                  "prices p JOIN medians m ON p.ticker = m.ticker",
                  "p.close_price > 3 * m.median_close")

CHECK_MISSING_CLOSE = _PRICE_BASE + "\n" + _MISSING_CLOSE
CHECK_NEGATIVE_CLOSE = _PRICE_BASE + "\n" + _NEGATIVE_CLOSE
CHECK_TRADE_QUANTITY = _TRADE_BASE + "\n" + _BAD_QUANTITY
CHECK_MISSING_TRADE_PRICE = _TRADE_BASE + "\n" + _MISSING_PRICE
QUALITY_REPORT = _with(PRICES, TRADES) + "\n" + "\nUNION ALL\n".join(
    [_MISSING_CLOSE, _NEGATIVE_CLOSE, _OUTLIERS, _BAD_QUANTITY, _MISSING_PRICE])

OBSERVED_DATES = _with(DIMS) + "\nSELECT date_string FROM observed"

DIM_DATES = _with(DIMS) + "\nSELECT * FROM dim_dates"

DIM_PROVIDERS = _with(DIMS) + "\nSELECT * FROM dim_providers"

DUPLICATE_TRADE_IDS = """
SELECT transaction_id, sum(n) AS row_count, count(*) AS distinct_versions
FROM (SELECT transaction_id, portfolio_name, ticker, transaction_type, quantity, price,
             transaction_date, provider, received_at, count(*) AS n
      FROM trade_feed WHERE transaction_id IS NOT NULL
      GROUP BY ALL) v
GROUP BY transaction_id HAVING sum(n) > 1"""

DUPLICATE_PRICE_KEYS = _PRICE_BASE + """
SELECT ticker, date, count(*) AS row_count, count(DISTINCT close_price) AS distinct_closes
FROM prices WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY ticker, date HAVING count(*) > 1"""

ORPHAN_PRICES = _PRICE_BASE + """
SELECT c.ticker, c.date, 'asset' AS reference, c.ticker AS value
FROM clean_prices c WHERE NOT EXISTS (SELECT 1 FROM asset_feed a WHERE a.ticker = c.ticker)
UNION ALL
SELECT c.ticker, c.date, 'provider', c.provider
FROM clean_prices c
WHERE NOT EXISTS (SELECT 1 FROM provider_register p WHERE p.provider_name = c.provider)"""

ORPHAN_TRADES = _with(TRADES, DIMS) + """
SELECT transaction_id, 'portfolio' AS reference, portfolio_name AS value FROM clean_trades c
WHERE NOT EXISTS (SELECT 1 FROM portfolio_register r WHERE r.portfolio_name = c.portfolio_name)
UNION ALL
SELECT transaction_id, 'asset', ticker FROM clean_trades c
WHERE NOT EXISTS (SELECT 1 FROM asset_feed a WHERE a.ticker = c.ticker)
UNION ALL
SELECT transaction_id, 'provider', provider FROM clean_trades c
WHERE NOT EXISTS (SELECT 1 FROM provider_register p WHERE p.provider_name = c.provider)
UNION ALL
SELECT transaction_id, 'date', transaction_date FROM clean_trades c
WHERE NOT EXISTS (SELECT 1 FROM dim_dates d WHERE d.date_string = c.transaction_date)"""

DENORMALIZED_PRICES = _FACT_BASE + """
SELECT ticker, date, close_price, volume, daily_return, provider_name FROM fact_px"""

DENORMALIZED_TRADES = _FACT_BASE + """
SELECT transaction_id, portfolio_name, ticker, date, transaction_type, quantity, price,
       total_amount, provider_name FROM fact_tx"""

BENCHMARK_SERIES = _FACT_BASE + "\nSELECT date, close_price AS benchmark_price FROM fact_px WHERE ticker = 'BMKX'"

ASSET_RETURNS = _PRICE_BASE + """
SELECT ticker, date, close_price,
       coalesce(close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY date) - 1, 0)
           AS daily_return
FROM clean_prices"""

ASSET_LOG_RETURNS = _PRICE_BASE + """
SELECT ticker, date, close_price,
       coalesce(ln(close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY date)), 0)
           AS log_return
FROM clean_prices"""

AVERAGE_COST = _with(PRICES, TRADES, DIMS, FACTS, REPLAY) + """
SELECT r.transaction_id, p.portfolio_name, a.ticker, r.date, r.q AS quantity_after,
       r.c AS cost_after
FROM replay r JOIN dim_portfolios p USING (portfolio_key) JOIN dim_assets a USING (asset_key)"""

RUNNING_QUANTITY = _with(PRICES, TRADES, DIMS, FACTS, REPLAY) + """
SELECT r.transaction_id, p.portfolio_name, a.ticker, r.date, r.q AS quantity_after
FROM replay r JOIN dim_portfolios p USING (portfolio_key) JOIN dim_assets a USING (asset_key)"""

REALIZED_GAINS = _with(PRICES, TRADES, DIMS, FACTS, REPLAY) + """
SELECT p.portfolio_name, a.ticker, count(*) AS sales, sum(sold) AS sold_quantity,
       sum(sold * price) AS proceeds, sum(removed) AS cost_of_sold,
       sum(sold * price) - sum(removed) AS realized_gain
FROM (SELECT r.portfolio_key, r.asset_key, o.transaction_type, o.price,
             coalesce(lag(r.q) OVER w, 0.0) - r.q AS sold,
             coalesce(lag(r.c) OVER w, 0.0) - r.c AS removed
      FROM replay r JOIN ordered_tx o USING (portfolio_key, asset_key, seq)
      WINDOW w AS (PARTITION BY r.portfolio_key, r.asset_key ORDER BY r.seq)) x
JOIN dim_portfolios p USING (portfolio_key) JOIN dim_assets a USING (asset_key)
WHERE transaction_type = 'SELL' AND sold > 0
GROUP BY p.portfolio_name, a.ticker"""

EXPAND_POSITIONS = _HOLDING_BASE + """
SELECT p.portfolio_name, a.ticker, x.date, x.quantity, x.cost_basis
FROM expanded x JOIN dim_portfolios p USING (portfolio_key) JOIN dim_assets a USING (asset_key)"""

ASOF_PRICES = _HOLDING_BASE + """
SELECT a.ticker, x.date, x.price, x.price_date
FROM valuation x JOIN dim_assets a USING (asset_key)"""

FACT_PORTFOLIO_HOLDINGS = _HOLDING_BASE + """
SELECT CAST((CAST(portfolio_key AS HUGEINT) * 2199023255552 * 4 + asset_key * 4194304
              + (date - DATE '0001-01-01') + 9223372036854775808) % 18446744073709551616
             - 9223372036854775808 AS BIGINT) AS holding_key,
       portfolio_key, asset_key, date_key, quantity, cost_basis, market_value,
       unrealized_gain_loss, CAST(year(date) AS INT) AS partition_year
FROM holdings"""

STALE_VALUATIONS = _HOLDING_BASE + """
SELECT p.portfolio_name, a.ticker, h.date, h.price_date,
       CAST(h.date - h.price_date AS INT) AS stale_days
FROM holdings h JOIN dim_portfolios p USING (portfolio_key) JOIN dim_assets a USING (asset_key)
WHERE h.price_date IS NULL OR h.price_date <> h.date"""

PORTFOLIO_VALUES = _SERIES_BASE + """
SELECT p.portfolio_name, v.date, v.portfolio_value, v.total_cost
FROM pvalues v JOIN dim_portfolios p USING (portfolio_key)"""

RISK_SERIES = _SERIES_BASE + """
SELECT p.portfolio_name, r.date, r.portfolio_value, r.total_cost, r.benchmark_price, r.drawdown,
       r.portfolio_return, r.benchmark_return
FROM rseries r JOIN dim_portfolios p USING (portfolio_key)"""

RISK_SUMMARY = _STATS_BASE + """
SELECT p.portfolio_name, s.current_value, s.total_cost,
       CASE WHEN s.total_cost > 0 THEN (s.current_value - s.total_cost) / s.total_cost
            ELSE 0.0 END AS roi,
       s.volatility_annual, s.sharpe_ratio, s.sortino_ratio, s.historical_var_daily,
       s.parametric_var_daily, s.max_drawdown, s.beta
FROM stats s JOIN dim_portfolios p USING (portfolio_key)"""

HOLDINGS_SNAPSHOT = _HOLDING_BASE + """
SELECT p.portfolio_name, a.ticker, a.name, h.quantity, round(h.cost_basis, 2) AS cost_basis,
       round(h.market_value, 2) AS market_value
FROM holdings h JOIN dim_portfolios p USING (portfolio_key) JOIN dim_assets a USING (asset_key)
WHERE h.date_key = (SELECT date_key FROM dim_dates ORDER BY date_string DESC LIMIT 1)
ORDER BY h.market_value DESC"""

ALLOCATION = _HOLDING_BASE + """
SELECT p.portfolio_name, a.ticker, h.market_value,
       h.market_value / sum(h.market_value) OVER (PARTITION BY h.portfolio_key) AS weight
FROM holdings h JOIN dim_portfolios p USING (portfolio_key) JOIN dim_assets a USING (asset_key)
WHERE h.date_key = (SELECT date_key FROM dim_dates ORDER BY date_string DESC LIMIT 1)"""

QUALITY_TREND = """
SELECT rule_name, CAST(year(timezone('UTC', timestamp)) AS INT) AS year,
       CAST(month(timezone('UTC', timestamp)) AS INT) AS month, count(*) AS checks,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, sum(failure_count) AS failures,
       count(DISTINCT run_id) AS runs
FROM quality_log GROUP BY ALL"""

NORMALIZE_ORDERS = """
SELECT portfolio_name, ticker, CASE WHEN quantity > 0 THEN 'BUY' ELSE 'SELL' END AS transaction_type,
       abs(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END) AS quantity, date,
       timezone('UTC', submitted_at) AS submitted_at
FROM order_feed"""

PRICE_ORDERS = """
WITH closes AS (
    SELECT ticker, date, close FROM (
        SELECT ticker, date, CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS close,
               row_number() OVER (PARTITION BY ticker, date
                                  ORDER BY received_at DESC,
                                           CASE WHEN isnan(close_price) THEN NULL
                                                ELSE close_price END DESC NULLS LAST) AS rn
        FROM price_feed) r
    WHERE rn = 1
)
SELECT o.portfolio_name, o.ticker, CASE WHEN isnan(o.quantity) THEN NULL ELSE o.quantity END AS quantity,
       o.date, timezone('UTC', o.submitted_at) AS submitted_at,
       coalesce(CASE WHEN c.close > 0 THEN c.close END,
                CASE WHEN isnan(p.initial_price) THEN NULL ELSE p.initial_price END) AS price
FROM order_feed o
LEFT JOIN closes c ON o.ticker = c.ticker AND o.date = c.date
LEFT JOIN asset_params p ON o.ticker = p.ticker"""

PORTFOLIO_TRADE_SUMMARY = _FACT_BASE + """
SELECT portfolio_name, count(*) AS trades,
       count(*) FILTER (WHERE transaction_type = 'BUY') AS buys,
       count(*) FILTER (WHERE transaction_type = 'SELL') AS sells,
       count(*) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN ('BUY', 'SELL'))
           AS other_trades,
       coalesce(sum(total_amount) FILTER (WHERE transaction_type = 'BUY'), 0.0) AS bought_amount,
       coalesce(sum(total_amount) FILTER (WHERE transaction_type = 'SELL'), 0.0) AS sold_amount,
       count(DISTINCT ticker) AS assets, min(date) AS first_trade_date,
       max(date) AS last_trade_date
FROM fact_tx GROUP BY portfolio_name"""

TRADE_VALUE_BY_SECTOR = _FACT_BASE + """
SELECT a.sector, d.year, t.transaction_type, count(*) AS trades, sum(t.quantity) AS quantity,
       sum(t.total_amount) AS amount
FROM fact_tx t JOIN dim_assets a ON t.asset_key = a.asset_key
JOIN dim_dates d ON t.date_key = d.date_key
GROUP BY a.sector, d.year, t.transaction_type"""

STATEMENTS = {
    "clean_prices": CLEAN_PRICES,
    "clean_trades": CLEAN_TRADES,
    "rejected_prices": REJECTED_PRICES,
    "rejected_trades": REJECTED_TRADES,
    "ticker_medians": TICKER_MEDIANS,
    "check_price_outliers": CHECK_PRICE_OUTLIERS,
    "check_missing_close": CHECK_MISSING_CLOSE,
    "check_negative_close": CHECK_NEGATIVE_CLOSE,
    "check_trade_quantity": CHECK_TRADE_QUANTITY,
    "check_missing_trade_price": CHECK_MISSING_TRADE_PRICE,
    "quality_report": QUALITY_REPORT,
    "observed_dates": OBSERVED_DATES,
    "dim_dates": DIM_DATES,
    "dim_providers": DIM_PROVIDERS,
    "duplicate_trade_ids": DUPLICATE_TRADE_IDS,
    "duplicate_price_keys": DUPLICATE_PRICE_KEYS,
    "orphan_prices": ORPHAN_PRICES,
    "orphan_trades": ORPHAN_TRADES,
    "denormalized_prices": DENORMALIZED_PRICES,
    "denormalized_trades": DENORMALIZED_TRADES,
    "benchmark_series": BENCHMARK_SERIES,
    "asset_returns": ASSET_RETURNS,
    "asset_log_returns": ASSET_LOG_RETURNS,
    "average_cost": AVERAGE_COST,
    "running_quantity": RUNNING_QUANTITY,
    "realized_gains": REALIZED_GAINS,
    "expand_positions": EXPAND_POSITIONS,
    "asof_prices": ASOF_PRICES,
    "fact_portfolio_holdings": FACT_PORTFOLIO_HOLDINGS,
    "stale_valuations": STALE_VALUATIONS,
    "portfolio_values": PORTFOLIO_VALUES,
    "risk_series": RISK_SERIES,
    "risk_summary": RISK_SUMMARY,
    "holdings_snapshot": HOLDINGS_SNAPSHOT,
    "allocation": ALLOCATION,
    "quality_trend": QUALITY_TREND,
    "normalize_orders": NORMALIZE_ORDERS,
    "price_orders": PRICE_ORDERS,
    "portfolio_trade_summary": PORTFOLIO_TRADE_SUMMARY,
    "trade_value_by_sector": TRADE_VALUE_BY_SECTOR,
}


def _risk_column(*cols: str) -> str:
    return _STATS_BASE + f"""
SELECT p.portfolio_name, {', '.join('s.' + c for c in cols)}
FROM stats s JOIN dim_portfolios p USING (portfolio_key)"""


ROI = _STATS_BASE + """
SELECT p.portfolio_name, s.current_value, s.total_cost,
       CASE WHEN s.total_cost > 0 THEN (s.current_value - s.total_cost) / s.total_cost
            ELSE 0.0 END AS roi
FROM stats s JOIN dim_portfolios p USING (portfolio_key)"""

_SERIES_VIEW = _SERIES_BASE + """
SELECT p.portfolio_name, r.date, @cols
FROM rseries r JOIN dim_portfolios p USING (portfolio_key)"""

ALIGN_BENCHMARK = _SERIES_VIEW.replace("@cols", "r.portfolio_value, r.total_cost, r.benchmark_price")
PORTFOLIO_RETURNS = _SERIES_VIEW.replace("@cols", "r.portfolio_return, r.benchmark_return")
DRAWDOWN_SERIES = _SERIES_VIEW.replace("@cols", "r.drawdown, r.drawdown * 100 AS drawdown_pct")
CUMULATIVE_RETURNS = _SERIES_BASE + """
SELECT p.portfolio_name, r.date,
       (r.portfolio_value / first_value(r.portfolio_value) OVER w - 1) * 100
           AS portfolio_cumulative_pct,
       (r.benchmark_price / first_value(r.benchmark_price) OVER w - 1) * 100
           AS benchmark_cumulative_pct
FROM rseries r JOIN dim_portfolios p USING (portfolio_key)
WINDOW w AS (PARTITION BY r.portfolio_key ORDER BY r.date)"""

RATE_METRICS = _STATS_BASE + """
SELECT p.portfolio_name,
       CASE WHEN (CASE WHEN s.total_cost > 0 THEN (s.current_value - s.total_cost) / s.total_cost
                       ELSE 0.0 END) >= 0 THEN 'success' ELSE 'danger' END AS roi_band,
       CASE WHEN s.sharpe_ratio >= 1.5 THEN 'success' WHEN s.sharpe_ratio >= 1.0 THEN 'warning'
            ELSE 'danger' END AS sharpe_band,
       CASE WHEN s.sortino_ratio >= 1.5 THEN 'success' WHEN s.sortino_ratio >= 1.0 THEN 'warning'
            ELSE 'danger' END AS sortino_band,
       CASE WHEN abs(s.beta - 1) < 0.2 THEN 'success' ELSE 'info' END AS beta_band
FROM stats s JOIN dim_portfolios p USING (portfolio_key)"""

MONTHLY_PORTFOLIO_RETURNS = _SERIES_BASE + """
SELECT portfolio_name, year, month, month_end_date, month_end_value, days,
       month_end_value / lag(month_end_value) OVER (PARTITION BY portfolio_name
                                                    ORDER BY year, month) - 1 AS monthly_return
FROM (SELECT p.portfolio_name, CAST(year(v.date) AS INT) AS year,
             CAST(month(v.date) AS INT) AS month, max(v.date) AS month_end_date,
             arg_max(v.portfolio_value, v.date) AS month_end_value, count(*) AS days
      FROM pvalues v JOIN dim_portfolios p USING (portfolio_key)
      GROUP BY ALL) m"""

SECTOR_ALLOCATION = _HOLDING_BASE + """
SELECT portfolio_name, asset_class, sector, count(*) AS positions,
       sum(market_value) AS market_value, sum(weight) AS weight
FROM (SELECT p.portfolio_name, a.asset_class, a.sector, h.market_value,
             h.market_value / sum(h.market_value) OVER (PARTITION BY h.portfolio_key) AS weight
      FROM holdings h JOIN dim_portfolios p USING (portfolio_key)
      JOIN dim_assets a USING (asset_key)
      WHERE h.date_key = (SELECT date_key FROM dim_dates ORDER BY date_string DESC LIMIT 1)) x
GROUP BY portfolio_name, asset_class, sector"""

LIST_PORTFOLIOS = "SELECT portfolio_name FROM portfolio_register"

PROVIDER_QUALITY_SUMMARY = _PRICE_BASE + """,
rejected AS (
    SELECT provider, reason FROM price_classes WHERE reason IS NOT NULL
    UNION ALL
    SELECT provider, 'superseded' FROM price_ranks WHERE rn > 1
)
SELECT d.provider, d.rows, d.rows - coalesce(r.total, 0) AS kept,
       coalesce(r.bad_date, 0) AS bad_date, coalesce(r.missing_close, 0) AS missing_close,
       coalesce(r.non_positive_close, 0) AS non_positive_close,
       coalesce(r.outlier, 0) AS outlier, coalesce(r.superseded, 0) AS superseded
FROM (SELECT provider, count(*) AS rows FROM price_feed GROUP BY provider) d
LEFT JOIN (SELECT provider, count(*) AS total,
                  count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
                  count(*) FILTER (WHERE reason = 'missing_close') AS missing_close,
                  count(*) FILTER (WHERE reason = 'non_positive_close') AS non_positive_close,
                  count(*) FILTER (WHERE reason = 'outlier') AS outlier,
                  count(*) FILTER (WHERE reason = 'superseded') AS superseded
           FROM rejected GROUP BY provider) r
       ON d.provider IS NOT DISTINCT FROM r.provider"""

TAG_PROVIDER = _with(DIMS) + """
SELECT f.ticker, f.date, CASE WHEN isnan(f.close_price) THEN NULL ELSE f.close_price END AS close_price,
       CASE WHEN isnan(f.volume) THEN NULL ELSE f.volume END AS volume,
       coalesce(f.provider, CASE WHEN a.ticker IS NULL THEN 'Flatfile Drop'
                                 WHEN f.ticker = 'BMKX' THEN 'Meridian Market Feed'
                                 WHEN a.asset_class = 'Cryptocurrency' THEN 'Coinvault Exchange API'
                                 ELSE 'Quoteline Data' END) AS provider,
       timezone('UTC', f.received_at) AS received_at
FROM price_feed f LEFT JOIN dim_assets a ON f.ticker = a.ticker"""

RECORD_RUN = """
SELECT run_id, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
       status, records_processed, logs
FROM (SELECT *, row_number() OVER (PARTITION BY run_id
                                   ORDER BY logged_at DESC, end_time IS NULL,
                                            records_processed DESC NULLS LAST,
                                            status ASC NULLS LAST, end_time ASC NULLS LAST,
                                            start_time ASC NULLS LAST, logs ASC NULLS LAST) AS rn
      FROM run_log) r
WHERE rn = 1"""

FACT_ROW_COUNTS = _HOLDING_BASE + """
SELECT 'fact_transactions' AS table_name, (SELECT count(*) FROM fact_tx) AS row_count
UNION ALL SELECT 'fact_daily_prices', (SELECT count(*) FROM fact_px)
UNION ALL SELECT 'fact_portfolio_holdings', (SELECT count(*) FROM holdings)"""

PRICE_GAP_DAYS = _FACT_BASE + """,
priced AS (SELECT ticker, date, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date
           FROM fact_px),
gaps AS (SELECT ticker, date AS gap_start, next_date AS gap_end,
                CAST(next_date - date AS INT) AS gap_days,
                row_number() OVER (PARTITION BY ticker ORDER BY next_date - date DESC, date) AS rk
         FROM priced WHERE next_date IS NOT NULL)
SELECT c.ticker, c.first_date, c.last_date, c.price_days,
       coalesce(g.gap_days, 0) AS longest_gap_days, g.gap_start, g.gap_end
FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS price_days
      FROM fact_px GROUP BY ticker) c
LEFT JOIN gaps g ON c.ticker = g.ticker AND g.rk = 1"""

MONTHLY_RETURN_RANK = _FACT_BASE + """,
mc AS (SELECT ticker, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
              arg_max(close_price, date) AS month_close
       FROM fact_px GROUP BY ALL),
mr AS (SELECT ticker, year, month,
              month_close / lag(month_close) OVER (PARTITION BY ticker ORDER BY year, month) - 1
                  AS monthly_return
       FROM mc)
SELECT m.year, m.month, a.asset_class, m.ticker, m.monthly_return,
       CAST(rank() OVER (PARTITION BY m.year, m.month, a.asset_class
                         ORDER BY m.monthly_return DESC) AS INT) AS rank
FROM mr m JOIN dim_assets a ON m.ticker = a.ticker
WHERE m.monthly_return IS NOT NULL"""

STATEMENTS.update({
    "roi": ROI,
    "volatility": _risk_column("volatility_annual"),
    "sharpe_ratio": _risk_column("sharpe_ratio"),
    "sortino_ratio": _risk_column("sortino_ratio"),
    "historical_var": _risk_column("historical_var_daily"),
    "parametric_var": _risk_column("parametric_var_daily"),
    "max_drawdown": _risk_column("max_drawdown"),
    "beta": _risk_column("beta"),
    "align_benchmark": ALIGN_BENCHMARK,
    "portfolio_returns": PORTFOLIO_RETURNS,
    "drawdown_series": DRAWDOWN_SERIES,
    "cumulative_returns": CUMULATIVE_RETURNS,
    "rate_metrics": RATE_METRICS,
    "monthly_portfolio_returns": MONTHLY_PORTFOLIO_RETURNS,
    "sector_allocation": SECTOR_ALLOCATION,
    "list_portfolios": LIST_PORTFOLIOS,
    "provider_quality_summary": PROVIDER_QUALITY_SUMMARY,
    "tag_provider": TAG_PROVIDER,
    "record_run": RECORD_RUN,
    "fact_row_counts": FACT_ROW_COUNTS,
    "price_gap_days": PRICE_GAP_DAYS,
    "monthly_return_rank": MONTHLY_RETURN_RANK,
})


_LEVELS = [0.90, 0.91, 0.92, 0.93, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99]

VAR_BY_CONFIDENCE = _SERIES_BASE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT p.portfolio_name, CAST({c!r} AS DOUBLE) AS confidence,
       quantile_cont(r.portfolio_return, {1 - c!r}) AS historical_var_daily,
       avg(r.portfolio_return) + {NormalDist().inv_cdf(1 - c)!r} * stddev_samp(r.portfolio_return)
           AS parametric_var_daily
FROM rseries r JOIN dim_portfolios p USING (portfolio_key)
GROUP BY p.portfolio_name""" for c in _LEVELS)

RETURN_HISTOGRAM = _STATS_BASE + """,
ranged AS (
    SELECT portfolio_key, portfolio_return AS r,
           min(portfolio_return) OVER (PARTITION BY portfolio_key) AS lo,
           max(portfolio_return) OVER (PARTITION BY portfolio_key) AS hi
    FROM rseries
),
binned AS (
    SELECT portfolio_key, lo, (hi - lo) / 50 AS width,
           CASE WHEN hi = lo THEN 1
                ELSE CAST(least(floor((r - lo) / ((hi - lo) / 50)) + 1, 50) AS INT) END AS bin
    FROM ranged
)
SELECT p.portfolio_name, b.bin, any_value(b.lo) + (b.bin - 1) * any_value(b.width) AS bin_low,
       any_value(b.lo) + b.bin * any_value(b.width) AS bin_high, count(*) AS count,
       any_value(s.historical_var_daily) AS historical_var_daily
FROM binned b JOIN stats s USING (portfolio_key) JOIN dim_portfolios p USING (portfolio_key)
GROUP BY p.portfolio_name, b.bin"""

STATEMENTS.update({
    "var_by_confidence": VAR_BY_CONFIDENCE,
    "return_histogram": RETURN_HISTOGRAM,
})


ASSET_RISK_SUMMARY = _FACT_BASE + f""",
abench AS (SELECT date, close_price AS benchmark_price FROM fact_px WHERE ticker = 'BMKX'),
aseries AS (
    SELECT f.ticker, f.date, f.close_price AS v, b.benchmark_price
    FROM fact_px f JOIN abench b ON f.date = b.date
),
areturns AS (
    SELECT ticker,
           coalesce(v / lag(v) OVER w - 1, 0) AS r,
           coalesce(benchmark_price / lag(benchmark_price) OVER w - 1, 0) AS b,
           (v - max(v) OVER wr) / max(v) OVER wr AS drawdown
    FROM aseries
    WINDOW w AS (PARTITION BY ticker ORDER BY date),
           wr AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT ticker, count(*) AS aligned_days,
       stddev_samp(r) * {_ANN!r} AS volatility_annual,
       CASE WHEN stddev_samp(r) > 0 THEN avg(r - {_RF!r}) / stddev_samp(r) * {_ANN!r}
            ELSE 0.0 END AS sharpe_ratio,
       CASE WHEN count(CASE WHEN r < {_RF!r} THEN 1 END) >= 2
             AND stddev_samp(CASE WHEN r < {_RF!r} THEN r - {_RF!r} END) > 0
            THEN avg(r - {_RF!r}) / stddev_samp(CASE WHEN r < {_RF!r} THEN r - {_RF!r} END)
                 * {_ANN!r}
            ELSE 0.0 END AS sortino_ratio,
       quantile_cont(r, 0.05) AS historical_var_daily,
       min(drawdown) AS max_drawdown,
       CASE WHEN var_samp(b) > 0 THEN covar_samp(r, b) / var_samp(b) ELSE 1.0 END AS beta
FROM areturns GROUP BY ticker"""

STATEMENTS["asset_risk_summary"] = ASSET_RISK_SUMMARY


# Present holdings and what each portfolio would have gained on every benchmark day but the first.
_SCENARIO_BASE = _SERIES_BASE + """,
present AS (
    SELECT portfolio_key, asset_key, market_value, sum(market_value) OVER (PARTITION BY portfolio_key) AS value
    FROM holdings WHERE date_key = (SELECT max(date_key) FROM dim_dates)
),
bench_days AS (SELECT date, lag(date) OVER (ORDER BY date) AS previous FROM bench),
asset_moves AS (
    SELECT g.asset_key, g.date, coalesce(n.close_price / p.close_price - 1, 0) AS move
    FROM (SELECT a.asset_key, b.date, b.previous
          FROM (SELECT DISTINCT asset_key FROM present) a CROSS JOIN bench_days b WHERE b.previous IS NOT NULL) g
    ASOF LEFT JOIN fact_px n ON g.asset_key = n.asset_key AND g.date >= n.date
    ASOF LEFT JOIN fact_px p ON g.asset_key = p.asset_key AND g.previous >= p.date
),
parts AS (
    SELECT h.portfolio_key, h.asset_key, h.market_value, h.value, m.date, h.market_value * m.move AS part,
           sum(h.market_value * m.move) OVER (PARTITION BY h.portfolio_key, m.date) AS total
    FROM present h JOIN asset_moves m ON h.asset_key = m.asset_key
)"""

STATEMENTS["simulated_var"] = _SCENARIO_BASE + """
SELECT p.portfolio_name, value AS current_value, count(*) AS scenarios,
       quantile_cont(total / value, 0.05) AS simulated_var_daily,
       min(total / value) AS worst_return, arg_min(date, total / value) AS worst_date
FROM (SELECT DISTINCT ON (portfolio_key, date) portfolio_key, date, total, value FROM parts) x
JOIN dim_portfolios p USING (portfolio_key) GROUP BY p.portfolio_name, value"""

STATEMENTS["risk_contributions"] = _SCENARIO_BASE + """
SELECT p.portfolio_name, a.ticker, market_value, market_value / value AS weight,
       CASE WHEN var_samp(total) > 0 THEN covar_samp(part, total) / var_samp(total) END AS risk_share
FROM parts JOIN dim_portfolios p USING (portfolio_key) JOIN dim_assets a USING (asset_key)
GROUP BY p.portfolio_name, a.ticker, market_value, value"""

STATEMENTS["time_weighted_returns"] = _SERIES_BASE + """,
flows AS (
    SELECT portfolio_key, date,
           sum(CASE WHEN transaction_type = 'BUY' THEN total_amount ELSE 0 END) AS bought,
           sum(CASE WHEN transaction_type = 'SELL' THEN price * (before - q) ELSE 0 END) AS sold
    FROM (SELECT o.*, r.q, coalesce(lag(r.q) OVER (PARTITION BY o.portfolio_key, o.asset_key ORDER BY o.seq), 0) AS before
          FROM ordered_tx o JOIN replay r USING (portfolio_key, asset_key, seq)) x
    WHERE asset_key IN (SELECT asset_key FROM fact_px) GROUP BY portfolio_key, date
),
day_values AS (
    SELECT p.portfolio_name, d.date, coalesce(f.bought, 0) AS bought, coalesce(f.sold, 0) AS sold,
           coalesce(v.portfolio_value, 0) AS end_value,
           coalesce(lag(v.portfolio_value) OVER (PARTITION BY p.portfolio_key ORDER BY d.date), 0) AS start_value
    FROM dim_portfolios p CROSS JOIN dim_dates d
    LEFT JOIN pvalues v ON v.portfolio_key = p.portfolio_key AND v.date = d.date
    LEFT JOIN flows f ON f.portfolio_key = p.portfolio_key AND f.date = d.date
)
SELECT portfolio_name, date, start_value, bought, sold, end_value,
       (end_value + sold) / (start_value + bought) AS day_growth,
       product((end_value + sold) / (start_value + bought)) OVER (PARTITION BY portfolio_name ORDER BY date) AS growth
FROM day_values WHERE start_value + bought > 0"""

STATEMENTS["open_lots"] = _with(PRICES, TRADES, DIMS, FACTS, REPLAY) + """,
lots AS (
    SELECT o.*, coalesce(sum(CASE WHEN transaction_type = 'BUY' THEN quantity END) OVER w, 0) AS bought_so_far,
           sum(CASE WHEN transaction_type = 'SELL' THEN before - q ELSE 0 END)
               OVER (PARTITION BY portfolio_key, asset_key) AS sold
    FROM (SELECT o.*, r.q, coalesce(lag(r.q) OVER (PARTITION BY o.portfolio_key, o.asset_key ORDER BY o.seq), 0) AS before
          FROM ordered_tx o JOIN replay r USING (portfolio_key, asset_key, seq)) o
    WINDOW w AS (PARTITION BY portfolio_key, asset_key ORDER BY seq)
)
SELECT transaction_id, portfolio_name, ticker, date, quantity, price,
       least(quantity, bought_so_far - sold) AS remaining_quantity,
       CAST((SELECT max(date) FROM dim_dates) - date AS INT) AS days_held
FROM lots WHERE transaction_type = 'BUY' AND bought_so_far - sold >= 0.000001"""

STATEMENTS["asset_history"] = """
WITH counted AS (
    SELECT DISTINCT ON (ticker, received_at) ticker, received_at, name, asset_class, sector FROM asset_feed
    ORDER BY ticker, received_at, name NULLS LAST, asset_class NULLS LAST, sector NULLS LAST
),
starts AS (
    SELECT * FROM counted WINDOW w AS (PARTITION BY ticker ORDER BY received_at)
    QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
         OR asset_class IS DISTINCT FROM lag(asset_class) OVER w OR sector IS DISTINCT FROM lag(sector) OVER w
)
SELECT ticker, row_number() OVER w AS version, name, asset_class, sector,
       timezone('UTC', received_at) AS valid_from, timezone('UTC', lead(received_at) OVER w) AS valid_to
FROM starts WINDOW w AS (PARTITION BY ticker ORDER BY received_at)"""

_KNOWN_VALUES = PORTFOLIO_VALUES.replace("price_feed", "known_prices").replace("trade_feed", "known_trades")
STATEMENTS["restated_values"] = f"""
WITH known_prices AS (SELECT * FROM price_feed WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
known_trades AS (SELECT * FROM trade_feed WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
reported AS ({_KNOWN_VALUES}),
restated AS ({PORTFOLIO_VALUES})
SELECT portfolio_name, date, r.portfolio_value AS reported_value, r.total_cost AS reported_cost,
       s.portfolio_value AS restated_value, s.total_cost AS restated_cost
FROM reported r FULL JOIN restated s USING (portfolio_name, date) WHERE date < DATE '2025-01-01'"""


STATEMENTS["monthly_statements"] = _HOLDING_BASE + """,
months AS (
    SELECT year, month, max(date) AS month_end, lag(max(date)) OVER (ORDER BY year, month) AS previous_end
    FROM dim_dates GROUP BY year, month
),
moves AS (
    SELECT o.*, r.q AS after, coalesce(lag(r.q) OVER (PARTITION BY o.portfolio_key, o.asset_key ORDER BY o.seq), 0) AS before
    FROM ordered_tx o JOIN replay r USING (portfolio_key, asset_key, seq)
),
month_flows AS (
    SELECT portfolio_key, asset_key, year(date) AS year, month(date) AS month,
           sum(CASE WHEN transaction_type = 'BUY' THEN quantity ELSE 0 END) AS bought_quantity,
           sum(CASE WHEN transaction_type = 'BUY' THEN total_amount ELSE 0 END) AS bought_amount,
           sum(CASE WHEN transaction_type = 'SELL' THEN before - after ELSE 0 END) AS sold_quantity,
           sum(CASE WHEN transaction_type = 'SELL' THEN price * (before - after) ELSE 0 END) AS sold_amount
    FROM moves GROUP BY ALL
),
statements AS (
    SELECT x.portfolio_key, x.asset_key, m.year, m.month, coalesce(o.quantity, 0) AS opening_quantity,
           coalesce(f.bought_quantity, 0) AS bought_quantity, coalesce(f.sold_quantity, 0) AS sold_quantity,
           coalesce(c.quantity, 0) AS closing_quantity, coalesce(o.market_value, 0) AS opening_value,
           coalesce(f.bought_amount, 0) AS bought_amount, coalesce(f.sold_amount, 0) AS sold_amount,
           coalesce(c.market_value, 0) AS closing_value
    FROM (SELECT DISTINCT portfolio_key, asset_key FROM fact_tx
          WHERE asset_key IN (SELECT asset_key FROM fact_px)) x CROSS JOIN months m
    LEFT JOIN month_flows f ON f.portfolio_key = x.portfolio_key AND f.asset_key = x.asset_key
                           AND f.year = m.year AND f.month = m.month
    LEFT JOIN holdings o ON o.portfolio_key = x.portfolio_key AND o.asset_key = x.asset_key AND o.date = m.previous_end
    LEFT JOIN holdings c ON c.portfolio_key = x.portfolio_key AND c.asset_key = x.asset_key AND c.date = m.month_end
)
SELECT p.portfolio_name, a.ticker, s.* EXCLUDE (portfolio_key, asset_key),
       closing_value - opening_value + sold_amount - bought_amount AS gain
FROM statements s JOIN dim_portfolios p USING (portfolio_key) JOIN dim_assets a USING (asset_key)
WHERE opening_quantity + bought_quantity > 0"""

STATEMENTS["backtest_var"] = _SERIES_BASE + f""",
bench_days AS (SELECT date, lag(date) OVER (ORDER BY date) AS previous FROM bench),
asset_moves AS (
    SELECT g.asset_key, g.date, g.previous, coalesce(n.close_price / p.close_price - 1, 0) AS move
    FROM (SELECT a.asset_key, b.date, b.previous
          FROM (SELECT DISTINCT asset_key FROM fact_px) a CROSS JOIN bench_days b WHERE b.previous IS NOT NULL) g
    ASOF LEFT JOIN fact_px n ON g.asset_key = n.asset_key AND g.date >= n.date
    ASOF LEFT JOIN fact_px p ON g.asset_key = p.asset_key AND g.previous >= p.date
),
results AS (
    SELECT h.portfolio_key, m.date, sum(h.market_value * m.move) / sum(h.market_value) AS result
    FROM holdings h JOIN asset_moves m ON h.asset_key = m.asset_key AND h.date = m.previous
    GROUP BY h.portfolio_key, m.date
),
forecasts AS (
    SELECT portfolio_key, result, count(*) OVER before AS earlier, quantile_cont(result, 0.05) OVER before AS historical,
           avg(result) OVER before + {NormalDist().inv_cdf(0.05)!r} * stddev_samp(result) OVER before AS parametric
    FROM results
    WINDOW before AS (PARTITION BY portfolio_key ORDER BY date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
)
SELECT p.portfolio_name, count(*) AS tested_days, count(*) * CAST(0.05 AS DOUBLE) AS expected_breaches,
       count(*) FILTER (result < historical) AS historical_breaches,
       count(*) FILTER (result < parametric) AS parametric_breaches
FROM forecasts JOIN dim_portfolios p USING (portfolio_key) WHERE earlier = 252 GROUP BY p.portfolio_name"""

_REPAIRABLE = {"price_feed": ["ticker", "provider", "date"],
               "trade_feed": ["portfolio_name", "ticker", "provider", "transaction_type", "transaction_date"]}
STATEMENTS["repair_feeds"] = r"""
WITH texts AS (""" + " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{c}' AS column_name, {c} AS raw_value FROM {feed}"
    for feed, columns in _REPAIRABLE.items() for c in columns) + r"""),
names AS (
    SELECT 'ticker' AS column_name, ticker AS name FROM asset_feed
    UNION SELECT 'portfolio_name', portfolio_name FROM portfolio_register
    UNION SELECT 'provider', provider_name FROM provider_register
    UNION SELECT 'transaction_type', unnest(['BUY', 'SELL'])
),
known AS (
    SELECT column_name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS folded, min(name) AS name
    FROM names GROUP BY ALL HAVING count(DISTINCT name) = 1
),
counted AS (SELECT feed, column_name, raw_value, count(*) AS row_count FROM texts WHERE raw_value IS NOT NULL GROUP BY ALL),
repaired AS (
    SELECT c.*, CASE WHEN c.column_name NOT LIKE '%date' THEN k.name
                     WHEN regexp_full_match(raw_value, '\d{8}') THEN strftime(try_strptime(raw_value, '%Y%m%d'), '%Y-%m-%d')
                     WHEN regexp_full_match(raw_value, '\d{4}/\d\d/\d\d') THEN strftime(try_strptime(raw_value, '%Y/%m/%d'), '%Y-%m-%d')
                     WHEN regexp_full_match(raw_value, '\d\d-\d\d-\d{4}') THEN strftime(try_strptime(raw_value, '%d-%m-%Y'), '%Y-%m-%d')
                     WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                         THEN strftime(try_strptime(raw_value, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%d') END AS repaired_value
    FROM counted c LEFT JOIN known k
      ON c.column_name = k.column_name AND lower(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')) = k.folded
)
SELECT feed, column_name, raw_value, repaired_value, row_count FROM repaired WHERE repaired_value <> raw_value"""

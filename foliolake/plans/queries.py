"""Named queries over a folder of feed tables: ``fn(spark, folder) -> DataFrame``.

Each function reads the feeds in ``folder`` (one ``<name>.parquet`` per table),
builds what it needs through :class:`PortfolioWarehouse` and returns a lazy
DataFrame.  Jobs that write tables (staging, star schema, refresh, audit logs,
quarantine) write under the session's warehouse folder
(``spark.sql.warehouse.dir``/foliolake) and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliolake.operators import cleaning, dimensions, orders, positions, quality, repair, reports, risk
from foliolake.plans import refresh as refresh_jobs
from foliolake.plans.model import PortfolioWarehouse
from foliolake.session import warehouse_root
from foliolake.sources import schemas
from foliolake.sources.store import WarehouseStore


def _wh(spark: SparkSession, folder: str, **settings) -> PortfolioWarehouse:
    return PortfolioWarehouse.from_folder(spark, folder, **settings)


def _store(spark: SparkSession) -> WarehouseStore:
    return WarehouseStore(spark, warehouse_root(spark))


def _named(wh: PortfolioWarehouse, df: DataFrame) -> DataFrame:
    return df.join(wh.dim_portfolios.select("portfolio_key", "portfolio_name"), "portfolio_key")


# --- cleaning and quarantine ---------------------------------------------------------

def clean_prices(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Usable daily closes, one per ticker and day."""
    return _wh(spark, folder, outlier_factor=factor).clean_prices


def clean_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trades, latest delivery per transaction id, with the trade amount."""
    return _wh(spark, folder).clean_trades


def rejected_prices(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Quarantined raw price rows with their reason, written to their own table."""
    store = _store(spark)
    store.replace("quarantine_prices", _wh(spark, folder, outlier_factor=factor).rejected_prices)
    return store.read("quarantine_prices")


def rejected_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined raw trade rows with their reason, written to their own table."""
    store = _store(spark)
    store.replace("quarantine_trades", _wh(spark, folder).rejected_trades)
    return store.read("quarantine_trades")


def repair_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt names, sides and dates with their repairs; writes both repaired feeds as tables.

    The repairs are written first, so the feeds are repaired by the very rows returned.
    """
    feeds, store = _wh(spark, folder).feeds, _store(spark)
    raw = {"price_feed": feeds.raw_price_feed, "trade_feed": feeds.raw_trade_feed}
    names = repair.known_names(feeds.asset_feed, feeds.portfolio_register, feeds.provider_register)
    versions = {"feed_repairs": store.write_version("feed_repairs", repair.feed_repairs(raw, names))}
    repairs = store.read("feed_repairs", version=versions["feed_repairs"])
    for name, df in raw.items():
        versions[f"repaired_{name}"] = store.write_version(f"repaired_{name}", repair.repaired_feed(name, df, repairs))
    store.publish(versions)
    return repairs


def observed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct date texts of the raw price and trade feeds."""
    return _wh(spark, folder).observed_dates


def ticker_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median raw close per ticker."""
    return _wh(spark, folder).ticker_medians


def approx_ticker_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median raw close per ticker (rank error at most 1/10,000 of n)."""
    return cleaning.approx_ticker_medians(_wh(spark, folder).feeds.price_feed)


# --- quality ---------------------------------------------------------------------------

def check_missing_close(spark: SparkSession, folder: str) -> DataFrame:
    """Rule null_check: raw price rows whose close is missing."""
    return quality.check_missing_close(_wh(spark, folder).feeds.price_feed)


def check_negative_close(spark: SparkSession, folder: str) -> DataFrame:
    """Rule non_negative_price_check: raw price rows with a negative close."""
    return quality.check_negative_close(_wh(spark, folder).feeds.price_feed)


def check_price_outliers(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Per ticker, raw closes above three times its median close."""
    return _wh(spark, folder, outlier_factor=factor).price_outliers


def check_trade_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Rule positive_quantity_check: raw trades whose quantity is not positive."""
    return quality.check_trade_quantity(_wh(spark, folder).feeds.trade_feed)


def check_missing_trade_price(spark: SparkSession, folder: str) -> DataFrame:
    """Rule price_null_check: raw trades whose price is missing."""
    return quality.check_missing_trade_price(_wh(spark, folder).feeds.trade_feed)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five feed quality rules as one table."""
    return _wh(spark, folder).quality_report


def duplicate_trade_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids delivered more than once, with their distinct versions."""
    return quality.duplicate_trade_ids(_wh(spark, folder).feeds.raw_trade_feed)


def duplicate_price_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker and date texts delivered more than once, with distinct closes."""
    return quality.duplicate_price_keys(_wh(spark, folder).feeds.price_feed)


def orphan_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Clean prices the price fact would drop for an unknown asset or provider."""
    wh = _wh(spark, folder)
    return quality.orphan_prices(wh.clean_prices, wh.feeds.asset_feed, wh.feeds.provider_register)


def orphan_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trades the trade fact would drop for an unknown reference."""
    wh = _wh(spark, folder)
    return quality.orphan_trades(wh.clean_trades, wh.feeds.portfolio_register, wh.feeds.asset_feed,
                                 wh.feeds.provider_register, wh.dim_dates)


def provider_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered, kept and rejected by reason, per price provider."""
    wh = _wh(spark, folder)
    return reports.provider_quality_summary(wh.feeds.price_feed, wh.rejected_prices)


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly checks, failures and runs per quality rule."""
    return reports.quality_trend(_wh(spark, folder).feeds.quality_log)


def recent_quality_results(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The newest quality results, newest first."""
    return reports.recent_quality_results(_wh(spark, folder).feeds.quality_log, n)


def append_quality_log(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Append the five rule results for a run to data_quality_logs; returns them."""
    wh = _wh(spark, folder)
    return refresh_jobs.append_quality_log(_store(spark), wh, run_id or refresh_jobs.new_run_id())


# --- staging, dimensions and facts -----------------------------------------------------

def _stage(spark: SparkSession, folder: str, name: str) -> DataFrame:
    wh = _wh(spark, folder)
    store = _store(spark)
    feed, schema = {
        "stg_raw_prices": (wh.feeds.raw_price_feed, schemas.STG_RAW_PRICES),
        "stg_raw_transactions": (wh.feeds.raw_trade_feed, schemas.STG_RAW_TRANSACTIONS),
        "stg_raw_assets": (wh.feeds.asset_feed, schemas.STG_RAW_ASSETS),
    }[name]
    store.replace(name, refresh_jobs.stage_feed(feed, schema, refresh_jobs.run_clock()))
    return store.read(name, schema)


def stage_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the price staging table from the raw feed; returns it."""
    return _stage(spark, folder, "stg_raw_prices")


def stage_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the trade staging table from the raw feed; returns it."""
    return _stage(spark, folder, "stg_raw_transactions")


def stage_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the asset staging table from the raw master; returns it."""
    return _stage(spark, folder, "stg_raw_assets")


def _written(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Replace one model table in the warehouse and return it read back."""
    wh, store = _wh(spark, folder), _store(spark)
    columns = wh.table(name).columns
    refresh_jobs.write_tables(store, wh, [name])
    return store.read(name).select(*columns)


def dim_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Asset dimension: first delivery per ticker, keyed by ticker order."""
    return _written(spark, folder, "dim_assets")


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension over every observed ISO date text."""
    return _written(spark, folder, "dim_dates")


def dim_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio dimension from the register, keyed by name order."""
    return _written(spark, folder, "dim_portfolios")


def dim_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Provider dimension from the register, keyed by name order."""
    return _written(spark, folder, "dim_providers")


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Trade fact: clean trades keyed by the four dimensions."""
    return _written(spark, folder, "fact_transactions")


def fact_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price fact with the simple return over surviving days."""
    return _written(spark, folder, "fact_daily_prices")


def denormalized_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price fact joined back to ticker, date and provider names."""
    return _wh(spark, folder).denormalized_prices


def denormalized_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trade fact joined back to portfolio, ticker, date and provider names."""
    return _wh(spark, folder).denormalized_trades


def fact_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the three facts; their sum is a run's records processed."""
    wh = _wh(spark, folder)
    parts = [getattr(wh, n).agg(F.count(F.lit(1)).alias("row_count"))
                           .select(F.lit(n).alias("table_name"), "row_count")
             for n in refresh_jobs.FACTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four dimensions and the two transactional facts; returns counts."""
    return refresh_jobs.build_star_schema(_store(spark), _wh(spark, folder))


def refresh_warehouse(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Full refresh with staging, quality log, star schema, holdings and run record."""
    wh = _wh(spark, folder)
    return refresh_jobs.refresh_warehouse(spark, wh.feeds, _store(spark), run_id)


def record_run(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the latest state of each run id."""
    return refresh_jobs.save_runs(_store(spark), _wh(spark, folder).feeds)


# --- positions ---------------------------------------------------------------------------

def running_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Open quantity of each position after every trade."""
    return _wh(spark, folder).running_quantity


def average_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and average-cost total after every trade."""
    return _wh(spark, folder).average_cost


def realized_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Realized gain of each position from its sales at average cost."""
    wh = _wh(spark, folder)
    gains = positions.realized_gains(wh.staged("replayed_trades"))
    return wh._with_names(gains).select("portfolio_name", "ticker", "sales", "sold_quantity",
                                        "proceeds", "cost_of_sold", "realized_gain")


def expand_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each open position's quantity and cost on every calendar day."""
    return _wh(spark, folder).expand_positions


def asof_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Valuation price of every priced asset on every calendar day."""
    return _wh(spark, folder).asof_prices


def fact_portfolio_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Daily holdings fact: open positions valued at the as-of price."""
    return _written(spark, folder, "fact_portfolio_holdings")


def holdings_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Open positions on the last date, largest value first."""
    wh = _wh(spark, folder)
    return reports.holdings_snapshot(wh.last_holdings, wh.dim_portfolios, wh.dim_assets)


def allocation(spark: SparkSession, folder: str, portfolio: str | None = None) -> DataFrame:
    """Market value and weight of each asset per portfolio on the last date."""
    df = _wh(spark, folder).allocation
    return df if portfolio is None else df.where(F.col("portfolio_name") == portfolio)


def sector_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocation summed by asset class and sector."""
    wh = _wh(spark, folder)
    return reports.sector_allocation(wh.allocation, wh.dim_assets)


def stale_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings valued with a carried-forward or fallback price."""
    wh = _wh(spark, folder)
    return reports.stale_valuations(wh.valued_positions, wh.dim_portfolios, wh.dim_assets)


# --- series and risk -------------------------------------------------------------------------

def benchmark_series(spark: SparkSession, folder: str, ticker: str = "BMKX") -> DataFrame:
    """Dated clean closes of the benchmark instrument."""
    return _wh(spark, folder).benchmark_series_for(ticker)


def asset_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Simple daily return of every ticker over its clean closes."""
    w = Window.partitionBy("ticker").orderBy("date")
    return _wh(spark, folder).clean_prices.select(
        "ticker", "date", "close_price", risk.simple_return("close_price", w).alias("daily_return"))


def asset_log_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Logarithmic daily return of every ticker over its clean closes."""
    w = Window.partitionBy("ticker").orderBy("date")
    return _wh(spark, folder).clean_prices.select(
        "ticker", "date", "close_price", risk.log_return("close_price", w).alias("log_return"))


def portfolio_values(spark: SparkSession, folder: str, portfolio: str | None = None) -> DataFrame:
    """Daily market value and total cost per portfolio."""
    df = _wh(spark, folder).portfolio_values
    return df if portfolio is None else df.where(F.col("portfolio_name") == portfolio)


def align_benchmark(spark: SparkSession, folder: str, benchmark: str = "BMKX") -> DataFrame:
    """Portfolio values paired with the benchmark price of the same day."""
    return _wh(spark, folder, benchmark=benchmark).risk_series.select(
        "portfolio_name", "date", "portfolio_value", "total_cost", "benchmark_price")


def portfolio_returns(spark: SparkSession, folder: str, benchmark: str = "BMKX") -> DataFrame:
    """Daily returns of portfolio value and benchmark over aligned days."""
    return _wh(spark, folder, benchmark=benchmark).risk_series.select(
        "portfolio_name", "date", "portfolio_return", "benchmark_return")


def drawdown_series(spark: SparkSession, folder: str, benchmark: str = "BMKX") -> DataFrame:
    """Daily drawdown of each portfolio from its running peak."""
    return _wh(spark, folder, benchmark=benchmark).risk_series.select(
        "portfolio_name", "date", "drawdown", (F.col("drawdown") * 100).alias("drawdown_pct"))


def cumulative_returns(spark: SparkSession, folder: str, benchmark: str = "BMKX") -> DataFrame:
    """Cumulative percentage change of portfolio and benchmark."""
    return _wh(spark, folder, benchmark=benchmark).risk_series.select(
        "portfolio_name", "date", "portfolio_cumulative_pct", "benchmark_cumulative_pct")


def risk_series(spark: SparkSession, folder: str, benchmark: str = "BMKX") -> DataFrame:
    """The daily series behind the risk figures."""
    return _wh(spark, folder, benchmark=benchmark).risk_series.select(
        "portfolio_name", "date", "portfolio_value", "total_cost", "benchmark_price", "drawdown",
        "portfolio_return", "benchmark_return")


def risk_summary(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """Headline risk figures of every portfolio.

    ``settings``: benchmark, confidence, risk_free and periods, as in the warehouse settings.
    """
    return _wh(spark, folder, **settings).risk_summary


def _summary_columns(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return _wh(spark, folder).risk_summary.select("portfolio_name", *cols)


def roi(spark: SparkSession, folder: str) -> DataFrame:
    """Value, cost and return on investment on each portfolio's last aligned day."""
    wh = _wh(spark, folder)
    return _named(wh, risk.roi(wh.risk_series_by_key)).select(
        "portfolio_name", "current_value", "total_cost", "roi")


def _statistic(spark: SparkSession, folder: str, column: str, **params) -> DataFrame:
    wh = _wh(spark, folder)
    stats = risk.risk_statistics(wh.risk_series_by_key, **params)
    return _named(wh, stats).select("portfolio_name", column)


def volatility(spark: SparkSession, folder: str, periods: int = 252) -> DataFrame:
    """Annualized volatility of each portfolio's daily returns."""
    return _statistic(spark, folder, "volatility_annual", periods=periods)


def sharpe_ratio(spark: SparkSession, folder: str, risk_free: float = 0.04,
                 periods: int = 252) -> DataFrame:
    """Annualized Sharpe ratio of each portfolio."""
    return _statistic(spark, folder, "sharpe_ratio", risk_free=risk_free, periods=periods)


def sortino_ratio(spark: SparkSession, folder: str, risk_free: float = 0.04,
                  periods: int = 252) -> DataFrame:
    """Annualized Sortino ratio of each portfolio."""
    return _statistic(spark, folder, "sortino_ratio", risk_free=risk_free, periods=periods)


def parametric_var(spark: SparkSession, folder: str, confidence: float = 0.95) -> DataFrame:
    """Daily parametric value at risk under a normal model."""
    return _statistic(spark, folder, "parametric_var_daily", confidence=confidence)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Deepest peak-to-trough fall of each portfolio."""
    return _statistic(spark, folder, "max_drawdown")


def beta(spark: SparkSession, folder: str) -> DataFrame:
    """Beta of each portfolio's returns against the benchmark's."""
    return _statistic(spark, folder, "beta")


def historical_var(spark: SparkSession, folder: str, confidence: float = 0.95) -> DataFrame:
    """Daily historical value at risk: an interpolated low quantile of returns."""
    wh = _wh(spark, folder)
    hist = risk.historical_var(wh.risk_series_by_key, "portfolio_key",
                               {"historical_var_daily": confidence})
    return _named(wh, hist).select("portfolio_name", "historical_var_daily")


def approx_historical_var(spark: SparkSession, folder: str, confidence: float = 0.95) -> DataFrame:
    """Approximate daily historical value at risk within a rank bound."""
    wh = _wh(spark, folder)
    approx = risk.approx_historical_var(wh.risk_series_by_key, "portfolio_key", confidence)
    return _named(wh, approx).select("portfolio_name", "approx_var_daily")


def var_by_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Historical and parametric VaR at confidence 0.90 to 0.99."""
    wh = _wh(spark, folder)
    return _named(wh, risk.var_by_confidence(wh.staged("risk_series_by_key"))).select(
        "portfolio_name", "confidence", "historical_var_daily", "parametric_var_daily")


def asset_risk_summary(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """Risk figures of each instrument's own price series; ``settings`` as in risk_summary."""
    return _wh(spark, folder, **settings).asset_risk_summary


def rate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic-light bands for return, Sharpe, Sortino and beta."""
    return reports.rate_metrics(_wh(spark, folder).risk_summary)


def return_histogram(spark: SparkSession, folder: str, bins: int = 50,
                     confidence: float = 0.95) -> DataFrame:
    """Daily returns in equal-width bins, with the historical VaR."""
    wh = _wh(spark, folder)
    series = wh.staged("risk_series_by_key")
    hist = risk.return_histogram(series, "portfolio_key", bins)
    var = risk.historical_var(series, "portfolio_key", {"historical_var_daily": confidence})
    return _named(wh, hist.join(var, "portfolio_key")).select(
        "portfolio_name", "bin", "bin_low", "bin_high", "count", "historical_var_daily")


def monthly_portfolio_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end value and monthly change per portfolio."""
    wh = _wh(spark, folder)
    monthly = risk.monthly_values(wh.portfolio_values_by_key)
    return _named(wh, monthly).select("portfolio_name", "year", "month", "month_end_date",
                                      "month_end_value", "days", "monthly_return")


# --- reports and SQL -------------------------------------------------------------------------

def list_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the loaded portfolios."""
    return _wh(spark, folder).dim_portfolios.select("portfolio_name")


def portfolio_trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per portfolio trading activity by side, amounts and dates."""
    return reports.portfolio_trade_summary(_wh(spark, folder).denormalized_trades)


def profile_table(spark: SparkSession, folder: str, table: str = "dim_assets") -> DataFrame:
    """Columns, types, key flags and row count of a warehouse table."""
    wh = _wh(spark, folder)
    return reports.profile_table(wh.table(table), schemas.WAREHOUSE_TABLES[table],
                                 schemas.TABLE_KEYS.get(table))


def preview_table(spark: SparkSession, folder: str, table: str = "dim_assets",
                  n: int = 100) -> DataFrame:
    """Up to n rows of a warehouse table for browsing."""
    return _wh(spark, folder).table(table).limit(n)


# --- orders and feeds ------------------------------------------------------------------------

def normalize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Signed orders as side and absolute size."""
    return orders.normalize_orders(_wh(spark, folder).feeds.order_feed)


def price_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order priced at the same day's close, else the initial price."""
    f = _wh(spark, folder).feeds
    return orders.price_orders(f.order_feed, f.price_feed, f.asset_params)


def number_trades(spark: SparkSession, folder: str, start: int = 10001) -> DataFrame:
    """Normalized orders with consecutive trade ids in portfolio order."""
    return orders.number_trades(orders.normalize_orders(_wh(spark, folder).feeds.order_feed), start)


def orders_to_trades(spark: SparkSession, folder: str, provider: str = orders.ORDER_PROVIDER) -> DataFrame:
    """Signed orders as a trade feed, written as the staged order trades table."""
    f = _wh(spark, folder).feeds
    store = _store(spark)
    store.replace("stg_order_trades", orders.orders_to_trades(f.order_feed, f.price_feed, f.asset_params,
                                                              provider=provider))
    return store.read("stg_order_trades")


def combine_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered trade feed stacked with the trades derived from orders."""
    f = _wh(spark, folder).feeds
    derived = orders.orders_to_trades(f.order_feed, f.price_feed, f.asset_params)
    return orders.combine_feeds(f.raw_trade_feed, derived).select(*schemas.TRADE_FEED.names)


def tag_provider(spark: SparkSession, folder: str, **rules) -> DataFrame:
    """Price rows with a missing provider filled from the asset class; ``rules`` as in the operator."""
    wh = _wh(spark, folder)
    return orders.tag_provider(wh.feeds.price_feed, wh.dim_assets, **rules)


# --- incremental merges ----------------------------------------------------------------------

def _per_feed(name: str, folder: str) -> str:
    """State of a merge belongs to the feed it reads: another folder starts afresh."""
    return f"{name}_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


# --- performance, lots, scenarios and history ---------------------------------------------

def simulated_var(spark: SparkSession, folder: str, confidence: float = 0.95, benchmark: str = "BMKX") -> DataFrame:
    """Value at risk and worst day of present holdings over every past market day."""
    return _wh(spark, folder, confidence=confidence, benchmark=benchmark).simulated_var


def risk_contributions(spark: SparkSession, folder: str, benchmark: str = "BMKX") -> DataFrame:
    """Share of each position in the risk of its portfolio's present holdings."""
    return _wh(spark, folder, benchmark=benchmark).risk_contributions


def backtest_var(spark: SparkSession, folder: str, confidence: float = 0.95, window: int = 252,
                 benchmark: str = "BMKX") -> DataFrame:
    """Past days on which each portfolio lost more than its value at risk had foretold."""
    return _wh(spark, folder, confidence=confidence, benchmark=benchmark).backtest_var(window)


def target_outlook(spark: SparkSession, folder: str, days: int = 252, benchmark: str = "BMKX") -> DataFrame:
    """How likely each portfolio reaches its target return, and the range its value may end in."""
    return _wh(spark, folder, benchmark=benchmark).target_outlook(days)


def monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Opening and closing balance, purchases, sales and gain of every position and month."""
    return _wh(spark, folder).monthly_statements


def time_weighted_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and cumulative growth of each portfolio with purchases and sales taken out."""
    return _wh(spark, folder).time_weighted_returns


def restated_values(spark: SparkSession, folder: str,
                    known_at: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Portfolio values as known at a past moment beside those of all deliveries since."""
    return _wh(spark, folder).restated_values(known_at)


def open_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with unsold units, the oldest being sold first, and the days they are held."""
    return _wh(spark, folder).open_lots


def asset_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each instrument's name, class and sector with its validity period."""
    return dimensions.asset_history(_wh(spark, folder).feeds.asset_feed)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse and publish the stored reports over its saved tables."""
    return refresh_jobs.publish_reports(spark, _wh(spark, folder).feeds, _store(spark))

"""The warehouse as a graph of lazy DataFrames.

``PortfolioWarehouse`` wires the operators together once: each derived table is
built on first use and reused.  A table asked for by name is returned lazily.
Tables that several later steps share and that are costly to recompute (the
date dimension, whose lineage scans both feeds; the price fact; the trade
replay; the risk series) are written once as Parquet under
``spark.checkpoint.dir`` and read back where they are used.  That cuts the
lineage, so those sub-plans run once instead of once per use, and a lost
executor recomputes from the written copy rather than from the raw feeds.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.functions.columns import utc_day
from foliolake.operators import (cleaning, dimensions, facts, performance, periods, positions, quality, reports,
                                 risk, scenarios)
from foliolake.sources import schemas
from foliolake.session import stage_table
from foliolake.sources.feeds import Feeds


@dataclass(frozen=True)
class Settings:
    """Parameters of the warehouse and its risk figures."""

    benchmark: str = "BMKX"
    outlier_factor: float = 3.0
    confidence: float = 0.95
    risk_free: float = 0.04
    periods: int = 252
    default_price: float = 100.0


@dataclass
class PortfolioWarehouse:
    """Every warehouse table and report, derived lazily from the feeds."""

    feeds: Feeds
    settings: Settings = field(default_factory=Settings)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **settings) -> "PortfolioWarehouse":
        return cls(Feeds.from_folder(spark, folder), Settings(**settings))

    @property
    def spark(self) -> SparkSession:
        return self.feeds.price_feed.sparkSession

    def use_tables(self, **frames: DataFrame) -> "PortfolioWarehouse":
        """Use already-built tables (e.g. read back after writing) for later steps."""
        stages = self.__dict__.setdefault("_stages", {})
        for name, df in frames.items():
            self.__dict__[name] = df
            stages[name] = df
        if "dim_dates" in frames or "observed_dates" in frames:
            self.__dict__.pop("_calendar", None)
        return self

    def staged(self, name: str) -> DataFrame:
        """Table ``name`` as an input of later steps: written once under the
        checkpoint folder, then read back wherever it is used."""
        stages = self.__dict__.setdefault("_stages", {})
        if name not in stages:
            stages[name] = stage_table(getattr(self, name), name)
        return stages[name]

    # --- cleaning -------------------------------------------------------------

    @cached_property
    def ticker_medians(self) -> DataFrame:
        return cleaning.ticker_medians(self.feeds.price_feed)

    @cached_property
    def clean_prices(self) -> DataFrame:
        return cleaning.clean_prices(self.feeds.price_feed, self.feeds.asset_params,
                                     self.settings.outlier_factor, self.ticker_medians)

    @cached_property
    def rejected_prices(self) -> DataFrame:
        return cleaning.rejected_prices(self.feeds.price_feed, self.feeds.asset_params,
                                        self.settings.outlier_factor, self.ticker_medians)

    @cached_property
    def clean_trades(self) -> DataFrame:
        return cleaning.clean_trades(self.feeds.trade_feed)

    @cached_property
    def rejected_trades(self) -> DataFrame:
        return cleaning.rejected_trades(self.feeds.trade_feed)

    @cached_property
    def observed_dates(self) -> DataFrame:
        return cleaning.observed_dates(self.feeds.price_feed, self.feeds.trade_feed)

    # --- quality --------------------------------------------------------------

    @cached_property
    def price_outliers(self) -> DataFrame:
        return quality.check_price_outliers(self.feeds.price_feed, self.settings.outlier_factor,
                                            self.ticker_medians)

    @cached_property
    def quality_report(self) -> DataFrame:
        return quality.quality_report(self.feeds.price_feed, self.feeds.trade_feed,
                                      self.settings.outlier_factor, self.ticker_medians)

    # --- dimensions -----------------------------------------------------------

    @cached_property
    def dim_assets(self) -> DataFrame:
        return dimensions.dim_assets(self.feeds.asset_feed)

    @cached_property
    def dim_portfolios(self) -> DataFrame:
        return dimensions.dim_portfolios(self.feeds.portfolio_register)

    @cached_property
    def dim_providers(self) -> DataFrame:
        return dimensions.dim_providers(self.feeds.provider_register)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dimensions.dim_dates(self.observed_dates)

    @cached_property
    def _calendar(self) -> tuple[DataFrame, int]:
        indexed, days = dimensions.calendar_index(self.staged("dim_dates"))
        return stage_table(indexed, "calendar"), days

    @property
    def calendar(self) -> DataFrame:
        return self._calendar[0]

    @property
    def calendar_days(self) -> int:
        return self._calendar[1]

    # --- facts ----------------------------------------------------------------

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return facts.fact_transactions(self.clean_trades, self.dim_portfolios,
                                       self.dim_assets, self.staged("dim_dates"),
                                       self.dim_providers)

    @cached_property
    def fact_daily_prices(self) -> DataFrame:
        return facts.fact_daily_prices(self.clean_prices, self.dim_assets,
                                       self.staged("dim_dates"), self.dim_providers)

    @cached_property
    def asset_closes(self) -> DataFrame:
        """Asset, date and close of every row of the daily price fact."""
        return facts.keyed_prices(self.clean_prices, self.dim_assets, self.staged("dim_dates"),
                                  self.dim_providers).select("asset_key", "date_key", "close_price")

    @property
    def closes(self) -> DataFrame:
        """The closes that positions are valued at, from the price fact where that is already written.

        Returns take another pass over all prices, so steps that need none don't wait for them.
        """
        written = "fact_daily_prices" in self.__dict__.get("_stages", {})
        return self.staged("fact_daily_prices" if written else "asset_closes")

    @cached_property
    def denormalized_prices(self) -> DataFrame:
        return facts.denormalized_prices(self.staged("fact_daily_prices"), self.dim_assets,
                                         self.staged("dim_dates"), self.dim_providers)

    @cached_property
    def denormalized_trades(self) -> DataFrame:
        return facts.denormalized_trades(self.fact_transactions,
                                         self.dim_portfolios, self.dim_assets,
                                         self.staged("dim_dates"), self.dim_providers)

    # --- positions ------------------------------------------------------------

    @cached_property
    def replayed_trades(self) -> DataFrame:
        trades = self.fact_transactions.join(
            self.staged("dim_dates").select("date_key", "date"), "date_key")
        return positions.replay_trades(trades)

    def _with_names(self, df: DataFrame) -> DataFrame:
        return (df.join(self.dim_portfolios.select("portfolio_key", "portfolio_name"),
                        "portfolio_key")
                  .join(self.dim_assets.select("asset_key", "ticker"), "asset_key"))

    @cached_property
    def average_cost(self) -> DataFrame:
        return self._with_names(self.replayed_trades).select(
            "transaction_id", "portfolio_name", "ticker", "date", "quantity_after", "cost_after")

    @cached_property
    def running_quantity(self) -> DataFrame:
        return self.average_cost.select("transaction_id", "portfolio_name", "ticker", "date",
                                        "quantity_after")

    @cached_property
    def position_spans(self) -> DataFrame:
        replayed = self.__dict__.get("_stages", {}).get("replayed_trades", self.replayed_trades)
        return positions.position_spans(replayed, self.calendar, self.calendar_days)

    @cached_property
    def expand_positions(self) -> DataFrame:
        return self._with_names(positions.expand_positions(self.position_spans, self.calendar)).select(
            "portfolio_name", "ticker", "date", "quantity", "cost_basis")

    @cached_property
    def initial_prices(self) -> DataFrame:
        return (self.dim_assets.select("asset_key", "ticker")
                    .join(self.feeds.asset_params.select("ticker", "initial_price"), "ticker")
                    .select("asset_key", "initial_price"))

    @cached_property
    def price_curves(self) -> DataFrame:
        return positions.price_curves(self.closes, self.calendar, self.calendar_days,
                                      self.initial_prices, self.settings.default_price)

    def valued_at_ends(self, spans: DataFrame) -> DataFrame:
        """Holdings on the last date of each period."""
        return periods.valued_at_ends(self.staged("replayed_trades"), self.closes, spans,
                                      self.initial_prices, self.settings.default_price)

    @cached_property
    def asof_prices(self) -> DataFrame:
        return (positions.asof_prices(self.price_curves, self.calendar)
                         .join(self.dim_assets.select("asset_key", "ticker"), "asset_key")
                         .select("ticker", "date", "price", "price_date"))

    @cached_property
    def valued_positions(self) -> DataFrame:
        return positions.value_positions(self.position_spans, self.price_curves, self.calendar)

    @cached_property
    def fact_portfolio_holdings(self) -> DataFrame:
        return positions.fact_portfolio_holdings(self.valued_positions)

    # --- series and risk ------------------------------------------------------

    def _portfolio_names(self, df: DataFrame) -> DataFrame:
        return df.join(self.dim_portfolios.select("portfolio_key", "portfolio_name"),
                       "portfolio_key")

    @cached_property
    def portfolio_values_by_key(self) -> DataFrame:
        return risk.portfolio_values(self.position_spans, self.price_curves, self.calendar)

    @cached_property
    def portfolio_values(self) -> DataFrame:
        return self._portfolio_names(self.portfolio_values_by_key).select(
            "portfolio_name", "date", "portfolio_value", "total_cost")

    def benchmark_series_for(self, ticker: str) -> DataFrame:
        asset = self.dim_assets.where(F.col("ticker") == F.lit(ticker)).select("asset_key")
        return (self.closes.join(asset, "asset_key")
                    .join(self.staged("dim_dates").select("date_key", "date"), "date_key")
                    .select("date", F.col("close_price").alias("benchmark_price")))

    @cached_property
    def benchmark_series(self) -> DataFrame:
        return self.benchmark_series_for(self.settings.benchmark)

    @cached_property
    def risk_series_by_key(self) -> DataFrame:
        aligned = risk.align_benchmark(self.portfolio_values_by_key, self.benchmark_series)
        return risk.risk_series(aligned)

    @cached_property
    def risk_series(self) -> DataFrame:
        return self._portfolio_names(self.risk_series_by_key)

    def risk_summary_for(self, confidence: float | None = None) -> DataFrame:
        s = self.settings
        confidence = s.confidence if confidence is None else confidence
        series = self.staged("risk_series_by_key")
        stats = risk.risk_statistics(series, "portfolio_key", confidence, s.risk_free, s.periods)
        hist = risk.historical_var(series, "portfolio_key", {"historical_var_daily": confidence})
        joined = (risk.roi(series).join(stats, "portfolio_key").join(hist, "portfolio_key"))
        return self._portfolio_names(joined).select(
            "portfolio_name", "current_value", "total_cost", "roi", "volatility_annual",
            "sharpe_ratio", "sortino_ratio", "historical_var_daily", "parametric_var_daily",
            "max_drawdown", "beta")

    @cached_property
    def risk_summary(self) -> DataFrame:
        return self.risk_summary_for()

    @cached_property
    def asset_risk_series(self) -> DataFrame:
        prices = self.denormalized_prices.select(
            "ticker", "date", F.col("close_price").alias("portfolio_value"))
        aligned = risk.align_benchmark(prices, self.benchmark_series, "ticker")
        return risk.risk_series(aligned, "ticker")

    @cached_property
    def asset_risk_summary(self) -> DataFrame:
        s = self.settings
        series = self.staged("asset_risk_series")
        stats = risk.risk_statistics(series, "ticker", s.confidence, s.risk_free, s.periods)
        hist = risk.historical_var(series, "ticker", {"historical_var_daily": s.confidence})
        return stats.join(hist, "ticker").select(
            "ticker", F.col("aligned_days").cast("bigint").alias("aligned_days"),
            "volatility_annual", "sharpe_ratio", "sortino_ratio", "historical_var_daily",
            "max_drawdown", "beta")

    # --- performance, lots and scenarios ------------------------------------------

    @cached_property
    def time_weighted_returns(self) -> DataFrame:
        trades = self.fact_transactions.join(self.staged("dim_dates").select("date_key", "date"), "date_key")
        flows = performance.daily_flows(trades, self.staged("replayed_trades"), self.closes)
        growth = performance.time_weighted_returns(self.portfolio_values_by_key, flows, self.calendar)
        return self._portfolio_names(growth).select("portfolio_name", "date", "start_value", "bought", "sold",
                                                    "end_value", "day_growth", "growth")

    @cached_property
    def open_lots(self) -> DataFrame:
        dates = self.staged("dim_dates").select("date_key", "date")
        lots = performance.open_lots(self.fact_transactions.join(dates, "date_key"), self.staged("replayed_trades"))
        last = dates.agg(F.max("date")).first()[0]
        return self._with_names(lots).select(
            "transaction_id", "portfolio_name", "ticker", "date", "quantity", "price", "remaining_quantity",
            F.datediff(F.lit(last).cast("date"), "date").alias("days_held"))

    @cached_property
    def monthly_statements(self) -> DataFrame:
        dates = self.staged("dim_dates")
        months = stage_table(periods.month_periods(dates), "months")
        trades = self.fact_transactions.join(dates.select("date_key", "date"), "date_key")
        found = periods.monthly_statements(self.valued_at_ends(months), trades, self.staged("replayed_trades"),
                                           self.closes, months)
        return self._with_names(found).select("portfolio_name", "ticker", "year", "month", *periods.BALANCES, "gain")

    @cached_property
    def scenario_days(self) -> DataFrame:
        return scenarios.scenario_days(self.staged("dim_dates"), self.benchmark_series)

    @cached_property
    def present_holdings(self) -> DataFrame:
        return self.last_holdings.select("portfolio_key", "asset_key", "market_value")

    @cached_property
    def asset_moves(self) -> DataFrame:
        return scenarios.asset_moves(self.closes, self.staged("scenario_days"))

    @cached_property
    def scenario_parts(self) -> DataFrame:
        return scenarios.scenario_parts(self.staged("present_holdings"), self.asset_moves)

    @cached_property
    def portfolio_scenarios(self) -> DataFrame:
        return scenarios.portfolio_scenarios(self.staged("present_holdings"), self.scenario_parts,
                                             self.staged("scenario_days"))

    @cached_property
    def simulated_var(self) -> DataFrame:
        found = scenarios.simulated_var(self.staged("portfolio_scenarios"), self.settings.confidence)
        return self._portfolio_names(found).select("portfolio_name", "current_value", "scenarios",
                                                   "simulated_var_daily", "worst_return", "worst_date")

    @cached_property
    def risk_contributions(self) -> DataFrame:
        found = scenarios.risk_contributions(self.staged("present_holdings"), self.scenario_parts,
                                             self.staged("portfolio_scenarios"))
        return self._with_names(found).select("portfolio_name", "ticker", "market_value", "weight", "risk_share")

    def backtest_var(self, window: int = 252) -> DataFrame:
        """Breaches of each portfolio's value at risk, foretold from the ``window`` days before."""
        days = self.staged("scenario_days")
        held = self.valued_at_ends(stage_table(periods.benchmark_periods(self.staged("dim_dates"), days), "periods"))
        found = scenarios.backtest_var(scenarios.daily_results(held, self.asset_moves, days),
                                       self.settings.confidence, window)
        return self._portfolio_names(found).select("portfolio_name", "tested_days", "expected_breaches",
                                                   "historical_breaches", "parametric_breaches")

    def target_outlook(self, days: int = 252) -> DataFrame:
        """Chance of each portfolio to reach its target return, and the range of its later value."""
        cost = self.last_holdings.groupBy("portfolio_key").agg(F.sum("cost_basis").alias("total_cost"))
        goals = cost.join(self.dim_portfolios.select("portfolio_key", "target_roi"), "portfolio_key")
        found = scenarios.target_outlook(self.staged("portfolio_scenarios"), goals, days)
        return self._portfolio_names(found).select("portfolio_name", "current_value", "total_cost", "target_roi",
                                                   "target_chance", "low_value", "median_value", "high_value")

    def known_at(self, moment: datetime) -> "PortfolioWarehouse":
        """The warehouse as it stood at ``moment``: built from deliveries received before it."""
        known = F.col("received_at") < F.lit(moment)
        names = ["price_feed", "trade_feed", "raw_price_feed", "raw_trade_feed"]
        feeds = replace(self.feeds, **{name: getattr(self.feeds, name).where(known) for name in names})
        return PortfolioWarehouse(feeds, self.settings)

    def restated_values(self, moment: datetime) -> DataFrame:
        """Portfolio values of days before ``moment`` as known then, beside those of all deliveries."""
        before = F.col("date") < utc_day(F.lit(moment))
        then, now = (wh.portfolio_values.where(before).select(
                         "portfolio_name", "date", F.col("portfolio_value").alias(f"{state}_value"),
                         F.col("total_cost").alias(f"{state}_cost"))
                     for wh, state in ((self.known_at(moment), "reported"), (self, "restated")))
        return then.join(now, ["portfolio_name", "date"], "full")

    # --- reports --------------------------------------------------------------

    @cached_property
    def last_holdings(self) -> DataFrame:
        return positions.last_holdings(self.staged("replayed_trades"), self.closes)

    @cached_property
    def allocation(self) -> DataFrame:
        return reports.allocation(self.last_holdings, self.dim_portfolios,
                                  self.dim_assets)

    def table(self, name: str) -> DataFrame:
        """A warehouse table by name, with its declared columns."""
        staged = {
            "stg_raw_prices": lambda: self.feeds.price_feed,
            "stg_raw_transactions": lambda: self.feeds.trade_feed,
            "stg_raw_assets": lambda: self.feeds.asset_feed,
        }
        if name in staged:
            return staged[name]().withColumn("ingested_at", F.current_timestamp())
        if name == "data_quality_logs":
            return self.feeds.quality_log
        if name == "pipeline_runs":
            return reports.latest_runs(self.feeds.run_log)
        if name not in schemas.WAREHOUSE_TABLES:
            raise ValueError(f"unknown warehouse table {name!r}")
        df = getattr(self, name)
        return df.select(*schemas.WAREHOUSE_TABLES[name].names)

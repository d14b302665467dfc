"""Valuing positions day by day moves no daily rows between tasks."""

from __future__ import annotations

from foliolake.plans.model import PortfolioWarehouse
from tests.frames import feeds, price, trade


def test_daily_holdings_are_not_shuffled(spark):
    wh = PortfolioWarehouse(feeds(spark, [price(2, 10.0), price(3, 11.0)]))
    plan = wh.valued_positions._jdf.queryExecution().executedPlan().toString()
    after_expansion, _, before = plan.partition("Generate explode")
    assert before and "Exchange hashpartitioning" not in after_expansion


def test_portfolio_days_are_summed_where_they_are_expanded(spark):
    wh = PortfolioWarehouse(feeds(spark, [price(2, 10.0), price(3, 11.0)]))
    plan = wh.portfolio_values_by_key._jdf.queryExecution().executedPlan().toString()
    after_expansion, _, before = plan.partition("Generate posexplode")
    assert before and "Exchange hashpartitioning" not in after_expansion


def test_trades_are_not_sorted_before_they_are_dealt_out(spark):
    wh = PortfolioWarehouse(feeds(spark, trades=[trade("1", 1, "BUY", 1.0, 10.0)]))
    plan = wh.clean_trades._jdf.queryExecution().executedPlan().toString()
    ranked, _, before = plan.partition("Exchange hashpartitioning(transaction_id")
    assert "Window" in ranked and before and "Sort" not in before


def test_valuing_needs_closes_without_returns(spark):
    wh = PortfolioWarehouse(feeds(spark, [price(2, 10.0), price(3, 11.0)], [trade("1", 2, "BUY", 2.0, 10.0)]))
    assert sorted(r.portfolio_value for r in wh.portfolio_values.collect()) == [20.0, 22.0]
    assert "fact_daily_prices" not in wh._stages and wh.closes.columns == ["asset_key", "date_key", "close_price"]

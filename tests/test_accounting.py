"""Whole-table properties: every raw row is accounted for, keys are unique."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from foliolake.plans.model import PortfolioWarehouse


def test_clean_and_quarantine_cover_the_feeds(spark, data_root):
    wh = PortfolioWarehouse.from_folder(spark, os.path.join(data_root, "odd"))
    assert wh.clean_prices.count() + wh.rejected_prices.count() == wh.feeds.price_feed.count()
    assert wh.clean_trades.count() + wh.rejected_trades.count() == wh.feeds.trade_feed.count()


def test_fact_keys_are_distinct_and_positions_open(spark, data_root):
    wh = PortfolioWarehouse.from_folder(spark, os.path.join(data_root, "odd"))
    h = wh.fact_portfolio_holdings
    assert h.select("holding_key").distinct().count() == h.count()
    assert h.where(F.col("quantity") <= 0).count() == 0
    p = wh.fact_daily_prices
    assert p.select("price_key").distinct().count() == p.count()


def test_allocation_weights_sum_to_one(spark, data_root):
    wh = PortfolioWarehouse.from_folder(spark, os.path.join(data_root, "sf0.001"))
    for r in wh.allocation.groupBy("portfolio_name").agg(F.sum("weight").alias("w")).collect():
        assert abs(r.w - 1) < 1e-9


def test_dimension_keys_follow_name_order(spark, data_root):
    wh = PortfolioWarehouse.from_folder(spark, os.path.join(data_root, "odd"))
    rows = sorted((r.asset_key, r.ticker) for r in wh.dim_assets.collect())
    assert [k for k, _ in rows] == list(range(1, len(rows) + 1))
    assert [t.encode() for _, t in rows] == sorted(t.encode() for _, t in rows)

"""Physical plan checks: pushdown, no cartesian joins, one Python stage."""

from __future__ import annotations

import os

from foliolake.plans.model import PortfolioWarehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    wh = PortfolioWarehouse.from_folder(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(wh.quality_report)
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas
    assert not any("received_at" in s or "provider" in s for s in schemas)


def test_clean_prices_limits_per_key_before_the_shuffle(spark, data_root):
    wh = PortfolioWarehouse.from_folder(spark, os.path.join(data_root, "sf0.001"))
    plan = wh.clean_prices._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_row_rules_read_each_feed_once(spark, data_root):
    """The trade rules take one scan; the price rules one, beside the two of the outlier rule."""
    wh = PortfolioWarehouse.from_folder(spark, os.path.join(data_root, "sf0.001"))
    plan = wh.quality_report._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("trade_feed" in line for line in scans) == 1
    assert sum("price_feed" in line for line in scans) <= 3

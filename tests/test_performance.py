"""Scenarios, performance, lots, restatements and asset versions on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from foliolake.operators.dimensions import asset_history
from foliolake.plans.model import PortfolioWarehouse
from tests.frames import feeds, price, trade, ts

ASSETS = [(ticker, ticker, "Equity", "Tech", "P", ts(1, 1)) for ticker in ["BMKX", "X", "Y", "Z"]]


def warehouse(spark, prices, trades, **settings):
    return PortfolioWarehouse(feeds(spark, prices, trades, assets=ASSETS, params=[(a[0], 10.0, 1000.0) for a in ASSETS]))


def benchmark(days):
    return [price(day, 100.0 + day, "BMKX") for day in days]


def test_scenarios_with_a_late_listed_asset_and_tied_days(spark):
    """X falls by a tenth twice, on a day without benchmark too; Y is listed late; Z never moves."""
    prices = (benchmark([2, 3, 5, 8, 9])
              + [price(2, 10.0), price(3, 9.0), price(4, 10.0), price(6, 9.0), price(9, 9.0)]
              + [price(8, 50.0, "Y"), price(9, 55.0, "Y"), price(2, 5.0, "Z")])
    trades = [trade("1", 9, "BUY", 10.0, 9.0), trade("2", 9, "BUY", 2.0, 55.0, ticker="Y"), trade("3", 9, "BUY", 1.0, 5.0, ticker="Z")]
    wh = warehouse(spark, prices, trades)
    found = wh.simulated_var.collect()
    value = 90.0 + 110.0 + 5.0
    days = [90 * -0.1, 90 * (10 / 9 - 1), 90 * -0.1, 110 * 0.1]  # 3, 5, 8 and 9 January
    results = sorted(x / value for x in days)
    assert len(found) == 1 and found[0].scenarios == 4 and found[0].current_value == pytest.approx(value)
    assert found[0].worst_return == pytest.approx(results[0]) and found[0].worst_date == dt.date(2024, 1, 3)
    assert found[0].simulated_var_daily == pytest.approx(results[0] + 0.15 * (results[1] - results[0]))
    shares = {r.ticker: r.risk_share for r in wh.risk_contributions.collect()}
    assert sum(shares.values()) == pytest.approx(1) and shares["Z"] == 0


def test_scenarios_need_two_benchmark_days(spark):
    wh = warehouse(spark, benchmark([2]) + [price(2, 10.0)], [trade("1", 2, "BUY", 1.0, 10.0)])
    assert wh.simulated_var.count() == 0
    assert [r.risk_share for r in wh.risk_contributions.collect()] == [None]


def test_growth_ignores_purchases_and_sales(spark):
    prices = [price(1, 10.0), price(2, 10.0), price(3, 20.0), price(4, 20.0), price(5, 20.0), price(6, 40.0)]
    trades = [trade("1", 1, "BUY", 5.0, 10.0), trade("2", 2, "BUY", 5.0, 10.0), trade("3", 4, "SELL", 99.0, 20.0),
              trade("4", 5, "BUY", 1.0, 20.0), trade("5", 2, "buy", 9.0, 10.0), trade("6", 2, "BUY", 9.0, 10.0, ticker="Y")]
    found = {r.date.day: r for r in warehouse(spark, prices, trades).time_weighted_returns.collect()}
    assert {day: r.day_growth for day, r in found.items()} == {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, 6: 2}
    assert found[4].sold == 200 and found[4].end_value == 0 and found[6].growth == 4


def ledger(trades):
    """Units left of each purchase when sales use up the oldest ones."""
    lots = []
    for tx_id, _, side, quantity, *_ in trades:
        if side == "BUY":
            lots.append([tx_id, quantity])
        elif side == "SELL":
            for lot in lots:
                used = min(lot[1], quantity)
                lot[1], quantity = lot[1] - used, quantity - used
    return {tx_id: left for tx_id, left in lots if left > 0}


def test_open_lots_equal_a_ledger(spark):
    rng = random.Random(5)
    plain = [(f"{i:03d}", 1 + i // 4, rng.choice(["BUY", "BUY", "SELL", "DIVIDEND"]), float(rng.randint(1, 20)), 10.0) for i in range(100)]
    wh = warehouse(spark, [price(1, 10.0)], [trade(*row) for row in plain])
    assert {r.transaction_id: r.remaining_quantity for r in wh.open_lots.collect()} == ledger(plain)


def test_values_known_at_a_past_moment(spark):
    prices = [price(2, 10.0), price(3, 11.0), price(3, 12.0, received=ts(20)), price(4, 13.0)]
    trades = [trade("1", 2, "BUY", 1.0, 10.0), trade("2", 3, "BUY", 1.0, 11.0, received=ts(20))]
    wh = warehouse(spark, prices, trades)
    utc = dt.timezone.utc
    found = {r.date.day: tuple(r)[2:] for r in wh.restated_values(dt.datetime(2024, 1, 10, tzinfo=utc)).collect()}
    assert found == {2: (10, 10, 10, 10), 3: (11, 10, 24, 21), 4: (13, 10, 26, 21)}
    later = wh.restated_values(dt.datetime(2024, 2, 10, tzinfo=utc)).collect()
    assert len(later) == 3 and all(r.reported_value == r.restated_value for r in later)


def test_asset_versions(spark):
    rows = [("X", "Old", "Equity", None, "P", ts(1)), ("X", "Old", "Equity", None, "Q", ts(2)), ("X", "New", "Equity", None, "P", ts(3)),
            ("X", None, "Equity", None, "P", ts(3)), ("X", "Old", "Equity", None, "P", ts(4)), ("Y", None, None, None, "P", ts(1))]
    found = asset_history(feeds(spark, assets=rows).asset_feed).orderBy("ticker", "version").collect()
    assert [(r.ticker, r.version, r.name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        ("X", 1, "Old", 1, 3), ("X", 2, "New", 3, 4), ("X", 3, "Old", 4, None), ("Y", 1, None, 1, None)]

"""Monthly statements, the test of value at risk, outlooks and repaired feeds on small made-up feeds."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest

from foliolake.functions.columns import normal_quantile
from foliolake.operators import repair
from foliolake.operators.scenarios import backtest_var, target_outlook
from foliolake.plans.model import PortfolioWarehouse
from tests.frames import feeds, ts


def quote(day, close, ticker="X"):
    return (ticker, day, close, 1.0, "P", ts(1))


def deal(tx_id, day, side, quantity, price, ticker="X"):
    return (tx_id, "Book", ticker, side, quantity, price, day, "P", ts(1))


def test_statements_of_a_position_sold_beyond_its_size(spark):
    """February has no date, March none of the position's trades; the price starts in January at 9."""
    prices = [quote("2024-01-20", 12.0), quote("2024-03-05", 15.0), quote("2024-04-02", 20.0), quote("2024-05-02", 20.0)]
    trades = [deal("1", "2023-12-30", "BUY", 10.0, 8.0), deal("2", "2024-01-10", "SELL", 4.0, 10.0),
              deal("3", "2024-04-02", "SELL", 99.0, 20.0), deal("4", "2024-04-02", "sell", 1.0, 20.0),
              deal("5", "2024-01-10", "BUY", 1.0, 1.0, ticker="Y")]
    assets = [(t, t, "Equity", "Tech", "P", ts(1)) for t in "XY"]
    found = PortfolioWarehouse(feeds(spark, prices, trades, assets=assets)).monthly_statements.collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        ("X", 2023, 12, 0, 10, 0, 10, 0, 80, 0, 90, 10),
        ("X", 2024, 1, 10, 0, 4, 6, 90, 0, 40, 72, 22),
        ("X", 2024, 3, 6, 0, 0, 6, 72, 0, 0, 90, 18),
        ("X", 2024, 4, 6, 0, 6, 0, 90, 0, 120, 0, 30)]


def test_no_feeds_give_no_statements(spark):
    wh = PortfolioWarehouse(feeds(spark))
    assert wh.monthly_statements.count() == 0
    assert wh.backtest_var(2).count() == 0


def test_breaches_equal_a_plain_count(spark):
    rng, window, tail = random.Random(3), 20, 0.1
    results = [rng.choice([0.0, rng.gauss(0, 0.01), rng.gauss(0, 0.03)]) for _ in range(120)]
    historical = parametric = 0
    for day in range(window, len(results)):
        before = sorted(results[day - window:day])
        place = (window - 1) * tail
        low = before[int(place)] + (place - int(place)) * (before[int(place) + 1] - before[int(place)])
        historical += results[day] < low
        parametric += results[day] < statistics.mean(before) + normal_quantile(tail) * statistics.stdev(before)
    rows = [(1, 2 * i, r) for i, r in enumerate(results)] + [(2, i, 0.0) for i in range(window)]
    found = backtest_var(spark.createDataFrame(rows, "portfolio_key long, scenario int, result double"), 1 - tail, window)
    assert [tuple(r) for r in found.collect()] == [(1, 100, pytest.approx(10), historical, parametric)]


def test_outlook_is_near_the_exact_distribution(spark):
    """Three scenarios over six days make 729 equally likely futures; the second portfolio loses all."""
    gains, value = [-10.0, 5.0, 20.0], 100.0
    exact = []
    for path in itertools.product(gains, repeat=6):
        end = value
        for gain in path:
            end *= 1 + gain / value
        exact.append(end)
    exact.sort()
    scenarios = spark.createDataFrame([(1, value, i, g) for i, g in enumerate(gains)] + [(2, 10.0, 0, -10.0)],
                                      "portfolio_key long, current_value double, scenario int, total double")
    goals = spark.createDataFrame([(1, 110.0, 0.1), (2, 5.0, None)], "portfolio_key long, total_cost double, target_roi double")
    one, two = target_outlook(scenarios, goals, days=6).orderBy("portfolio_key").collect()
    assert one.target_chance == pytest.approx(sum(x >= 121 for x in exact) / len(exact), abs=0.02)
    for level, found in [(0.05, one.low_value), (0.5, one.median_value), (0.95, one.high_value)]:
        assert exact[int((level - 0.02) * 729)] - 1e-9 <= found <= exact[int((level + 0.02) * 729)] + 1e-9
    assert two.target_roi is None and two.target_chance is None and two.high_value == 0


def test_repairs(spark):
    """Misspelt values are made up; 'Ab' and 'aB' are both registered, so 'AB' can't be told."""
    names = ["Élan Fund", "Ab", "aB"]
    raw = [("1", " élan FUND\t", "x ", "buy", 1.0, float("nan"), "20240229", "p", ts(1)),
           ("2", "AB", "X", "Sell ", 1.0, 1.0, "2023/02/29", None, ts(1)),
           ("2", "Ab", None, "hold", 1.0, 1.0, "05-03-2024", "P", ts(1)),
           ("3", "", "nobody", "BUY", 1.0, 1.0, "2024-03-05T23:59:59", "P", ts(1)),
           ("3", None, "X", None, 1.0, 1.0, " 2024-03-05", "P", ts(1))]
    f = feeds(spark, trades=raw, portfolios=[(n, None, None) for n in names])
    known = repair.known_names(f.asset_feed, f.portfolio_register, f.provider_register)
    repairs = repair.feed_repairs({"trade_feed": f.raw_trade_feed}, known)
    found = {(r.column_name, r.raw_value): r.repaired_value for r in repairs.collect()}
    assert found == {
        ("portfolio_name", " élan FUND\t"): "Élan Fund", ("ticker", "x "): "X", ("provider", "p"): "P",
        ("transaction_type", "buy"): "BUY", ("transaction_type", "Sell "): "SELL",
        ("transaction_date", "20240229"): "2024-02-29", ("transaction_date", "05-03-2024"): "2024-03-05",
        ("transaction_date", "2024-03-05T23:59:59"): "2024-03-05"}
    fixed = repair.repaired_feed("trade_feed", f.raw_trade_feed, repairs)
    assert fixed.columns == f.raw_trade_feed.columns and fixed.count() == len(raw)
    assert {r.portfolio_name for r in fixed.collect()} == {"Élan Fund", "AB", "Ab", "", None}
    assert repair.feed_repairs({"trade_feed": fixed}, known).count() == 0


def test_quantiles_of_a_portfolio_are_found_together(spark):
    """A sorted window for every day would cost its whole length each time."""
    results = spark.createDataFrame([(1, day, -float(day)) for day in range(6)],
                                    "portfolio_key long, scenario int, result double")
    found = backtest_var(results, 0.75, 3)
    assert "percentile(" not in found._jdf.queryExecution().optimizedPlan().toString()
    row = found.first()
    assert (row.tested_days, row.historical_breaches, row.expected_breaches) == (3, 3, 0.75)

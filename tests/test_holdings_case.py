"""A hand-worked position: fallback prices, bad rows, overselling, reopening."""

from __future__ import annotations

from foliolake.plans.model import PortfolioWarehouse
from tests.frames import feeds, price, trade

PRICES = [price(2, 12.0), price(3, None), price(4, 20.0), price(5, -1.0), price(6, 18.0),
          price(7, 500.0), price(8, 25.0)]
TRADES = [
    trade("1", 1, "BUY", 10.0, 10.0),
    trade("2", 3, "BUY", 10.0, 20.0),
    trade("3", 4, "SELL", 5.0, 30.0),
    trade("4", 6, "SELL", 20.0, 18.0),
    trade("5", 7, "BUY", 4.0, 22.0),
    trade("6", 7, "SELL", 1.0, 23.0),
    trade("7", 8, "DIVIDEND", 1.0, 1.0),
    trade("8", 2, "BUY", -5.0, 10.0),
    trade("9", 2, "SELL", 1.0, None),
]

# day -> (quantity, cost_basis, market_value, unrealized)
EXPECTED = {
    1: (10, 100, 90, -10),
    2: (10, 100, 120, 20),
    3: (20, 300, 240, -60),
    4: (15, 225, 300, 75),
    5: (15, 225, 300, 75),
    7: (3, 66, 54, -12),
    8: (3, 66, 75, 9),
}


def _warehouse(spark):
    return PortfolioWarehouse(feeds(spark, PRICES, TRADES))


def test_each_rule_counts_its_planted_fault(spark):
    wh = _warehouse(spark)
    report = {r.rule_name: r.failure_count for r in wh.quality_report.collect()}
    assert report == {"null_check": 1, "non_negative_price_check": 1, "price_outlier_check": 1,
                      "positive_quantity_check": 1, "price_null_check": 1}
    assert wh.ticker_medians.collect()[0].median_close == 19.0


def test_clean_rows(spark):
    wh = _warehouse(spark)
    assert wh.clean_prices.count() == 4
    assert wh.clean_trades.count() == 7


def test_daily_holdings(spark):
    wh = _warehouse(spark)
    rows = wh.fact_portfolio_holdings.collect()
    got = {r.date_key % 100: (r.quantity, r.cost_basis, r.market_value, r.unrealized_gain_loss)
           for r in rows}
    assert set(got) == set(EXPECTED)
    for day, want in EXPECTED.items():
        assert got[day] == tuple(float(x) for x in want), day


def test_stale_valuations_name_the_price_used(spark):
    wh = _warehouse(spark)
    stale = {r.date.day: r.price_date for r in wh.valued_positions.collect()}
    assert stale[1] is None
    assert stale[3].day == 2
    assert stale[7].day == 6


def test_replay_keeps_unit_cost_on_partial_sale(spark):
    wh = _warehouse(spark)
    by_id = {r.transaction_id: (r.quantity_after, r.cost_after) for r in wh.average_cost.collect()}
    assert by_id["3"] == (15.0, 225.0)
    assert by_id["4"] == (0.0, 0.0)
    assert by_id["7"] == (3.0, 66.0)


def test_realized_gains_at_average_cost(spark):
    from foliolake.operators import positions
    wh = _warehouse(spark)
    row = positions.realized_gains(wh.replayed_trades).collect()[0]
    # Sales: 5 at 30 (unit cost 15), an oversale selling the 15 held at 18, 1 at 23 (unit 22).
    assert row.sales == 3
    assert row.sold_quantity == 21.0
    assert row.proceeds == 443.0
    assert row.cost_of_sold == 322.0
    assert row.realized_gain == 121.0

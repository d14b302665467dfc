"""Queries without reference SQL, checked against brute force computed here."""

from __future__ import annotations

import math
import os

import pandas as pd

from foliolake.plans import queries


def _folder(data_root, name="sf0.01"):
    return os.path.join(data_root, name)


def test_approx_medians_within_rank_bound(spark, data_root):
    folder = _folder(data_root)
    got = {r.ticker: r.approx_median for r in queries.approx_ticker_medians(spark, folder).collect()}
    raw = pd.read_parquet(os.path.join(folder, "price_feed.parquet"), columns=["ticker", "close_price"])
    raw = raw[raw.close_price.notna()]
    assert set(got) == set(raw.ticker)
    for ticker, closes in raw.groupby("ticker").close_price:
        values = sorted(closes)
        n = len(values)
        target = math.ceil(n / 2)
        allowed = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(values) if v == got[ticker]]
        assert positions and min(abs(p - target) for p in positions) <= allowed, ticker


def test_approx_var_within_rank_bound(spark, data_root):
    folder = _folder(data_root)
    got = {r.portfolio_name: r.approx_var_daily
           for r in queries.approx_historical_var(spark, folder).collect()}
    series = queries.portfolio_returns(spark, folder).toPandas()
    assert set(got) == set(series.portfolio_name)
    for name, returns in series.groupby("portfolio_name").portfolio_return:
        values = sorted(returns)
        n = len(values)
        target = 1 + (n - 1) * 0.05
        positions = [i + 1 for i, v in enumerate(values) if v == got[name]]
        assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n), name


def test_number_trades_follows_the_order(spark, data_root):
    folder = _folder(data_root, "odd")
    rows = queries.number_trades(spark, folder).toPandas()
    ids = sorted(int(t[3:]) for t in rows.transaction_id)
    assert ids == list(range(10001, 10001 + len(rows)))
    rows["n"] = rows.transaction_id.str[3:].astype(int)
    rows = rows.sort_values("n")
    keys = list(zip(rows.portfolio_name.map(lambda s: s.encode()), rows.submitted_at,
                    rows.ticker.map(lambda s: (s is None, (s or "").encode())),
                    rows.quantity.map(lambda q: (pd.isna(q), 0 if pd.isna(q) else q)),
                    rows.date.map(lambda d: (d is None, d or ""))))
    assert keys == sorted(keys)


def test_order_trades_and_combined_feed_keep_every_row(spark, data_root):
    folder = _folder(data_root, "odd")
    orders = pd.read_parquet(os.path.join(folder, "order_feed.parquet"))
    trades = pd.read_parquet(os.path.join(folder, "trade_feed.parquet"))
    derived = queries.orders_to_trades(spark, folder)
    assert derived.count() == len(orders)
    assert queries.combine_feeds(spark, folder).count() == len(orders) + len(trades)
    sides = derived.groupBy("transaction_type").count().toPandas().set_index("transaction_type")
    assert int(sides.loc["BUY", "count"]) == int((orders.quantity > 0).sum())


def test_profile_and_preview(spark, data_root):
    folder = _folder(data_root, "sf0.001")
    profile = queries.profile_table(spark, folder, "fact_daily_prices").toPandas()
    assert list(profile.column_name)[:3] == ["price_key", "asset_key", "date_key"]
    assert profile.is_key.sum() == 1 and bool(profile.is_key.iloc[0])
    assert profile.row_count.nunique() == 1
    preview = queries.preview_table(spark, folder, "dim_assets", 5)
    assert preview.count() == 5

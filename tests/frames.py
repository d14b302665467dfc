"""Small feed tables built inside the tests; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from foliolake.sources import schemas
from foliolake.sources.feeds import Feeds


def ts(day: int, hour: int = 22) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, 0, 0)


def feeds(spark, prices=(), trades=(), assets=None, params=None, portfolios=None,
          providers=None, orders=()) -> Feeds:
    """Feeds over in-memory rows; missing registers get one default row."""
    assets = assets if assets is not None else [("X", "Xylo Corp.", "Equity", "Tech", "P", ts(1, 1))]
    params = params if params is not None else [("X", 9.0, 150.0)]
    portfolios = portfolios if portfolios is not None else [("Book", "test book", 0.1)]
    providers = providers if providers is not None else [("P", 0.9, "REST API")]
    frames = {
        "price_feed": spark.createDataFrame(list(prices), schemas.PRICE_FEED),
        "trade_feed": spark.createDataFrame(list(trades), schemas.TRADE_FEED),
        "order_feed": spark.createDataFrame(list(orders), schemas.ORDER_FEED),
        "asset_feed": spark.createDataFrame(assets, schemas.ASSET_FEED),
        "asset_params": spark.createDataFrame(params, schemas.ASSET_PARAMS),
        "portfolio_register": spark.createDataFrame(portfolios, schemas.PORTFOLIO_REGISTER),
        "provider_register": spark.createDataFrame(providers, schemas.PROVIDER_REGISTER),
        "run_log": spark.createDataFrame([], schemas.RUN_LOG),
        "quality_log": spark.createDataFrame([], schemas.QUALITY_LOG),
    }
    return Feeds.from_frames(frames)


def price(day, close, ticker="X", provider="P", received=None, volume=1000.0):
    return (ticker, f"2024-01-{day:02d}", close, volume, provider, received or ts(day))


def trade(tx_id, day, side, qty, px, portfolio="Book", ticker="X", provider="P", received=None):
    return (tx_id, portfolio, ticker, side, qty, px, f"2024-01-{day:02d}", provider,
            received or ts(day, 12))

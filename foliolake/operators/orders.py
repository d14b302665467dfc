"""Turning signed orders into a trade feed, and filling missing price providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.sequence import with_position

# Provider assigned to a price row without one, by the instrument's asset class.
CLASS_PROVIDERS = {"Cryptocurrency": "Coinvault Exchange API"}
BENCHMARK_PROVIDER = "Meridian Market Feed"
OTHER_CLASS_PROVIDER = "Quoteline Data"
UNKNOWN_ASSET_PROVIDER = "Flatfile Drop"
ORDER_PROVIDER = "Flatfile Drop"


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Signed quantity to side and size: BUY when > 0, else SELL; absolute size."""
    side = F.when(F.col("quantity") > 0, F.lit("BUY")).otherwise(F.lit("SELL"))
    return orders.select("portfolio_name", "ticker", side.alias("transaction_type"),
                         F.abs("quantity").alias("quantity"), "date", "submitted_at")


def same_day_closes(prices: DataFrame) -> DataFrame:
    """One raw close per (ticker, date text): the latest delivery, ties to the larger close.

    An aggregate, so repeated deliveries combine before the shuffle.
    """
    pick = F.max_by("close_price", F.struct("received_at", "close_price"))
    return prices.groupBy("ticker", "date").agg(pick.alias("_close"))


def price_orders(orders: DataFrame, prices: DataFrame, params: DataFrame) -> DataFrame:
    """Price each order at the same day's raw close when it is a number > 0,
    else at the ticker's initial price (NULL if none).  Never an earlier day."""
    joined = (orders.join(same_day_closes(prices), ["ticker", "date"], "left")
                    .join(params.select("ticker", "initial_price"), "ticker", "left"))
    price = F.coalesce(F.when(F.col("_close") > 0, F.col("_close")), F.col("initial_price"))
    return joined.select(*orders.columns, price.alias("price"))


def number_trades(normalized: DataFrame, start: int = 10001) -> DataFrame:
    """Consecutive ids ``TX-<n>`` from ``start`` in order of portfolio, submission time,
    ticker, size (NULL last) and date (NULL last)."""
    order = [F.col("portfolio_name"), F.unix_micros("submitted_at"), F.col("ticker"),
             F.col("quantity").isNull(), F.col("quantity"), F.col("date").isNull(), F.col("date")]
    numbered = with_position(normalized, order, "_n")
    tx = F.concat(F.lit("TX-"), (F.col("_n") + F.lit(start - 1)).cast("string"))
    return numbered.select(tx.alias("transaction_id"), *[c for c in normalized.columns])


def orders_to_trades(orders: DataFrame, prices: DataFrame, params: DataFrame,
                     start: int = 10001, provider: str = ORDER_PROVIDER) -> DataFrame:
    """A staged trade feed from signed orders: side and size, same-day price with
    fallback, numbered ids and a provider tag."""
    priced = price_orders(orders, prices, params)
    side = F.when(F.col("quantity") > 0, F.lit("BUY")).otherwise(F.lit("SELL"))
    normalized = priced.select("portfolio_name", "ticker", side.alias("transaction_type"),
                               F.abs("quantity").alias("quantity"), "date", "submitted_at", "price")
    numbered = number_trades(normalized, start)
    return numbered.select("transaction_id", "portfolio_name", "ticker", "transaction_type",
                           "quantity", "price", F.col("date").alias("transaction_date"),
                           F.lit(provider).alias("provider"))


def combine_feeds(*feeds: DataFrame) -> DataFrame:
    """Stack trade feeds by column name, repeats kept; missing columns become NULL."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def tag_provider(prices: DataFrame, assets: DataFrame, benchmark: str = "BMKX",
                 class_providers: dict[str, str] | None = None,
                 benchmark_provider: str = BENCHMARK_PROVIDER,
                 other_provider: str = OTHER_CLASS_PROVIDER,
                 default: str = UNKNOWN_ASSET_PROVIDER) -> DataFrame:
    """Fill a missing price provider from the instrument's asset class.

    ``assets`` is the asset dimension.  A ticker absent from it gets ``default``.
    """
    class_providers = CLASS_PROVIDERS if class_providers is None else class_providers
    known = assets.select("ticker", "asset_class", F.lit(True).alias("_known"))
    by_class = F.lit(other_provider)
    for cls, name in reversed(list(class_providers.items())):
        by_class = F.when(F.col("asset_class") == cls, F.lit(name)).otherwise(by_class)
    filled = (F.when(F.col("_known").isNull(), F.lit(default))
               .when(F.col("ticker") == benchmark, F.lit(benchmark_provider))
               .otherwise(by_class))
    joined = prices.join(known, "ticker", "left")
    return joined.select("ticker", "date", "close_price", "volume",
                         F.coalesce(F.col("provider"), filled).alias("provider"), "received_at")

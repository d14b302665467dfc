"""Fact tables: clean rows with natural keys swapped for dimension keys.

All joins are inner equi-joins on exact text, so rows with an unknown reference
drop out (the orphan reports list them).  No join carries a broadcast hint: the
dimensions grow with the data, and adaptive execution broadcasts them only when
their measured size is below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolake.functions.columns import key_day, packed_key


def fact_transactions(clean_trades: DataFrame, portfolios: DataFrame, assets: DataFrame,
                      dates: DataFrame, providers: DataFrame) -> DataFrame:
    """Trade fact keyed by portfolio, asset, date and provider.

    ``transaction_key`` is the number in a transaction id of the form TX- and 13
    digits, so it is as distinct as the ids; ids of any other form get a negative hash.
    """
    joined = (clean_trades
              .join(portfolios.select("portfolio_key", "portfolio_name"), "portfolio_name")
              .join(assets.select("asset_key", "ticker"), "ticker")
              .join(dates.select("date_key", F.col("date_string").alias("transaction_date")),
                    "transaction_date")
              .join(providers.select("provider_key", F.col("provider_name").alias("provider")),
                    "provider"))
    number = F.when(F.col("transaction_id").rlike(r"\ATX-[0-9]{13}\z"),
                    F.substring("transaction_id", 4, 13).cast("bigint"))
    hashed = -F.shiftrightunsigned(F.xxhash64("transaction_id"), 1) - 1
    return joined.select(F.coalesce(number, hashed).alias("transaction_key"), "transaction_id",
                         "portfolio_key", "asset_key", "date_key", "transaction_type",
                         "quantity", "price", "total_amount", "provider_key")


def price_key(asset_key, day) -> F.Column:
    """Distinct 64-bit key of an (asset, date) pair."""
    return packed_key([(asset_key, 41), (key_day(day), 22)], "price_key")


def holding_key(portfolio_key, asset_key, day) -> F.Column:
    """Distinct 64-bit key of a (portfolio, asset, date) triple.

    Dates take 22 bits, which leaves room for 2,097,151 portfolios and as many assets;
    more of either is an error, never a repeated key.
    """
    return packed_key([(portfolio_key, 21), (asset_key, 21), (key_day(day), 22)], "holding_key")


def keyed_prices(clean_prices: DataFrame, assets: DataFrame, dates: DataFrame,
                 providers: DataFrame) -> DataFrame:
    """Clean closes with their dimension keys: the rows of the daily price fact, without returns."""
    return (clean_prices
            .join(assets.select("asset_key", "ticker"), "ticker")
            .join(providers.select("provider_key", F.col("provider_name").alias("provider")),
                  "provider")
            .join(dates.select("date_key", "date"), "date"))


def fact_daily_prices(clean_prices: DataFrame, assets: DataFrame, dates: DataFrame,
                      providers: DataFrame) -> DataFrame:
    """Daily price fact with the simple return over surviving days.

    The previous close is the latest earlier date among this table's rows for the
    asset, so a return may span missing days; the first row has 0.  A window
    per asset holds at most one row per calendar day.
    """
    joined = keyed_prices(clean_prices, assets, dates, providers)
    w = Window.partitionBy("asset_key").orderBy("date")
    prev = F.lag("close_price").over(w)
    ret = F.when(prev.isNull(), F.lit(0.0)).otherwise(F.try_divide(F.col("close_price"), prev) - 1)
    return joined.select(price_key(F.col("asset_key"), F.col("date")).alias("price_key"),
                         "asset_key", "date_key", "close_price", "volume",
                         ret.alias("daily_return"), "provider_key",
                         F.year("date").alias("partition_year"))


def denormalized_prices(facts: DataFrame, assets: DataFrame, dates: DataFrame,
                        providers: DataFrame) -> DataFrame:
    """Price fact joined back to ticker, date and provider name."""
    return (facts.join(assets.select("asset_key", "ticker"), "asset_key")
                 .join(dates.select("date_key", "date"), "date_key")
                 .join(providers.select("provider_key", "provider_name"), "provider_key")
                 .select("ticker", "date", "close_price", "volume", "daily_return", "provider_name"))


def denormalized_trades(facts: DataFrame, portfolios: DataFrame, assets: DataFrame,
                        dates: DataFrame, providers: DataFrame) -> DataFrame:
    """Trade fact joined back to portfolio, ticker, date and provider names."""
    return (facts.join(portfolios.select("portfolio_key", "portfolio_name"), "portfolio_key")
                 .join(assets.select("asset_key", "ticker"), "asset_key")
                 .join(dates.select("date_key", "date"), "date_key")
                 .join(providers.select("provider_key", "provider_name"), "provider_key")
                 .select("transaction_id", "portfolio_name", "ticker", "date", "transaction_type",
                         "quantity", "price", "total_amount", "provider_name"))

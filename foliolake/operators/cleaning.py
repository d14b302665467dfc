"""Cleaning the raw feeds: which rows are usable, which delivery wins, and why
every other row was set aside.

Every raw row ends up either in the clean table or in the quarantine table with
one reason, so the two together account for the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.columns import first_per_key, iso_date
from foliolake.functions.quantiles import interpolated_quantiles

PRICE_COLUMNS = ["ticker", "date", "close_price", "volume", "provider", "received_at"]
TRADE_COLUMNS = ["transaction_id", "portfolio_name", "ticker", "transaction_type", "quantity",
                 "price", "transaction_date", "provider", "received_at"]

# Quarantine reasons, in the order they are tested.
PRICE_REASONS = ["bad_date", "missing_close", "non_positive_close", "outlier", "superseded"]
TRADE_REASONS = ["missing_id", "bad_quantity", "bad_price", "superseded"]


# --- prices ----------------------------------------------------------------------

def ticker_medians(prices: DataFrame) -> DataFrame:
    """Exact median raw close per ticker (exact text), over every usable close.

    Repeats, negatives, zeros and spikes all count, whatever the date text; NULL
    closes (NaN included) are skipped.  Tickers without a usable close give no row.
    """
    return interpolated_quantiles(prices, ["ticker"], "close_price", {"median_close": 0.5})


def approx_ticker_medians(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median close per ticker, one pass with bounded memory per group.

    ``percentile_approx`` keeps a fixed-size summary per ticker, so a hot ticker
    costs no more memory than a cold one; its rank error is at most n/accuracy.
    """
    return (prices.where(F.col("close_price").isNotNull())
                  .groupBy("ticker")
                  .agg(F.percentile_approx("close_price", 0.5, accuracy).alias("approx_median")))


def outlier_levels(prices: DataFrame, params: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Reference level per ticker: its ``outlier_level`` when set, else its median close."""
    medians = ticker_medians(prices) if medians is None else medians
    return (medians.join(params.select("ticker", "outlier_level"), "ticker", "full")
                   .select("ticker", F.coalesce("outlier_level", "median_close").alias("level")))


def triage_prices(prices: DataFrame, params: DataFrame, factor: float = 3.0,
                  medians: DataFrame | None = None) -> DataFrame:
    """Raw price rows with the parsed day and a first-failing ``reason``.

    ``reason`` is NULL for valid rows: an exact YYYY-MM-DD day, a close that is
    present and 0 < close < factor x level.  Superseded copies are not marked here.
    """
    levels = outlier_levels(prices, params, medians)
    day = iso_date("date")
    close = F.col("close_price")
    reason = (F.when(day.isNull(), F.lit("bad_date"))
               .when(close.isNull(), F.lit("missing_close"))
               .when(close <= 0, F.lit("non_positive_close"))
               .when(F.coalesce(close >= F.lit(float(factor)) * F.col("level"), F.lit(True)),
                     F.lit("outlier")))
    return (prices.join(levels, "ticker", "left")
                  .withColumn("day", day)
                  .withColumn("reason", reason)
                  .drop("level"))


def _price_winner_order():
    return [F.col("received_at").desc(), F.col("close_price").desc(),
            F.col("volume").desc_nulls_last(), F.col("provider").asc_nulls_first()]


def clean_prices(prices: DataFrame, params: DataFrame, factor: float = 3.0,
                 medians: DataFrame | None = None) -> DataFrame:
    """Usable daily closes, one row per ticker (exact text) and day.

    Of several valid deliveries for a ticker and day the latest ``received_at``
    wins; ties go to the larger close, the larger volume, then the first provider.
    """
    valid = triage_prices(prices, params, factor, medians).where(F.col("reason").isNull())
    winners = first_per_key(valid, ["ticker", "day"], _price_winner_order())
    return winners.select("ticker", F.col("day").alias("date"), "close_price", "volume",
                          "provider", "received_at")


def rejected_prices(prices: DataFrame, params: DataFrame, factor: float = 3.0,
                    medians: DataFrame | None = None) -> DataFrame:
    """Every raw price row the clean table does not keep, with its reason."""
    triaged = triage_prices(prices, params, factor, medians)
    invalid = triaged.where(F.col("reason").isNotNull())
    ranked = first_per_key(triaged.where(F.col("reason").isNull()), ["ticker", "day"],
                           _price_winner_order(), rank_col="_rank")
    superseded = (ranked.where(F.col("_rank") > 1)
                        .withColumn("reason", F.lit("superseded")))
    cols = PRICE_COLUMNS + ["reason"]
    return invalid.select(*cols).unionByName(superseded.select(*cols))


# --- trades ----------------------------------------------------------------------

def triage_trades(trades: DataFrame) -> DataFrame:
    """Raw trade rows with a first-failing ``reason``; NULL for valid rows."""
    reason = (F.when(F.col("transaction_id").isNull(), F.lit("missing_id"))
               .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("bad_quantity"))
               .when(~F.coalesce(F.col("price") > 0, F.lit(False)), F.lit("bad_price")))
    return trades.withColumn("reason", reason)


def _trade_winner_order():
    # Deliveries tied on time, quantity and price but differing elsewhere are
    # ordered by their remaining columns, filled values first, so the choice is
    # deterministic.
    rest = ["portfolio_name", "ticker", "transaction_type", "transaction_date", "provider"]
    return ([F.col("received_at").desc(), F.col("quantity").desc(), F.col("price").desc()]
            + [F.col(c).asc_nulls_last() for c in rest])


def clean_trades(trades: DataFrame) -> DataFrame:
    """Trades with positive quantity and price, the latest delivery per id.

    Amendments (same id, later ``received_at``) replace earlier versions; exact
    re-sends collapse to one row.  ``total_amount`` is quantity x price, positive
    for sales too.  Other columns are kept as delivered.
    """
    valid = triage_trades(trades).where(F.col("reason").isNull())
    # Few ids are delivered twice, so rows are dealt out by id before they are ranked: sorting
    # every input part first, to drop repeats early, would spill and move hardly less.
    winners = first_per_key(valid.repartition("transaction_id"), ["transaction_id"], _trade_winner_order())
    return winners.select("transaction_id", "portfolio_name", "ticker", "transaction_type",
                          "quantity", "price",
                          (F.col("quantity") * F.col("price")).alias("total_amount"),
                          "transaction_date", "provider", "received_at")


def rejected_trades(trades: DataFrame) -> DataFrame:
    """Every raw trade row the clean table does not keep, with its reason."""
    triaged = triage_trades(trades)
    invalid = triaged.where(F.col("reason").isNotNull())
    ranked = first_per_key(triaged.where(F.col("reason").isNull()), ["transaction_id"],
                           _trade_winner_order(), rank_col="_rank")
    superseded = ranked.where(F.col("_rank") > 1).withColumn("reason", F.lit("superseded"))
    cols = TRADE_COLUMNS + ["reason"]
    return invalid.select(*cols).unionByName(superseded.select(*cols))


# --- dates -----------------------------------------------------------------------

def observed_dates(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """Distinct date texts of the raw price and trade feeds, rejected rows included."""
    return (prices.select(F.col("date").alias("date_string"))
                  .union(trades.select(F.col("transaction_date").alias("date_string")))
                  .where(F.col("date_string").isNotNull())
                  .distinct())

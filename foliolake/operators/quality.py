"""Data-quality rules over the raw feeds, plus uniqueness and reference checks.

Rules look at raw rows independently: none removes rows for another, and none
stops a run.  Each yields (table_name, rule_name, status, failure_count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.columns import status_of
from foliolake.operators.cleaning import ticker_medians

PRICES_TABLE = "stg_raw_prices"
TRADES_TABLE = "stg_raw_transactions"
RULE_COLUMNS = ["table_name", "rule_name", "status", "failure_count"]


def _rule_row(agg: DataFrame, table: str, rule: str) -> DataFrame:
    count = F.coalesce(F.col("failure_count"), F.lit(0)).cast("bigint")
    return agg.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"),
                      status_of(count).alias("status"), count.alias("failure_count"))


def _rule_rows(counts: DataFrame, table: str) -> DataFrame:
    """One row per column of the one-row table ``counts``, whose columns are named for the rules."""
    long = counts.unpivot([], counts.columns, "rule_name", "failure_count")
    return long.select(F.lit(table).alias("table_name"), "rule_name",
                       status_of(F.col("failure_count")).alias("status"), "failure_count")


def check_missing_close(prices: DataFrame) -> DataFrame:
    """Rule null_check: raw price rows whose close is missing (NULL or NaN)."""
    agg = prices.agg(F.count_if(F.col("close_price").isNull()).alias("failure_count"))
    return _rule_row(agg, PRICES_TABLE, "null_check")


def check_negative_close(prices: DataFrame) -> DataFrame:
    """Rule non_negative_price_check: raw price rows with a close below zero."""
    agg = prices.agg(F.count_if(F.col("close_price") < 0).alias("failure_count"))
    return _rule_row(agg, PRICES_TABLE, "non_negative_price_check")


def check_trade_quantity(trades: DataFrame) -> DataFrame:
    """Rule positive_quantity_check: raw trades with quantity <= 0 (missing not counted)."""
    agg = trades.agg(F.count_if(F.col("quantity") <= 0).alias("failure_count"))
    return _rule_row(agg, TRADES_TABLE, "positive_quantity_check")


def check_missing_trade_price(trades: DataFrame) -> DataFrame:
    """Rule price_null_check: raw trades whose price is missing (NULL or NaN)."""
    agg = trades.agg(F.count_if(F.col("price").isNull()).alias("failure_count"))
    return _rule_row(agg, TRADES_TABLE, "price_null_check")


def check_price_outliers(prices: DataFrame, factor: float = 3.0,
                         medians: DataFrame | None = None) -> DataFrame:
    """Per ticker, raw closes strictly above factor x its median close.

    Only the upper side counts; tickers without outliers give no row.
    """
    medians = ticker_medians(prices) if medians is None else medians
    flagged = prices.join(medians, "ticker").where(
        F.col("close_price") > F.lit(float(factor)) * F.col("median_close"))
    return (flagged.groupBy("ticker")
                   .agg(F.first("median_close").alias("median_close"),
                        F.count(F.lit(1)).alias("outlier_count")))


def outlier_rule(outliers: DataFrame) -> DataFrame:
    """Rule price_outlier_check from the per-ticker outlier counts."""
    agg = outliers.agg(F.sum("outlier_count").alias("failure_count"))
    return _rule_row(agg, PRICES_TABLE, "price_outlier_check")


def quality_report(prices: DataFrame, trades: DataFrame, factor: float = 3.0,
                   medians: DataFrame | None = None) -> DataFrame:
    """All five feed rules as one table, one row per rule.

    Each feed is scanned once for its row-level rules; the outlier rule adds the
    per-ticker median pass.
    """
    price_counts = prices.agg(
        F.count_if(F.col("close_price").isNull()).alias("null_check"),
        F.count_if(F.col("close_price") < 0).alias("non_negative_price_check"))
    trade_counts = trades.agg(
        F.count_if(F.col("quantity") <= 0).alias("positive_quantity_check"),
        F.count_if(F.col("price").isNull()).alias("price_null_check"))
    return (_rule_rows(price_counts, PRICES_TABLE)
            .unionByName(outlier_rule(check_price_outliers(prices, factor, medians)))
            .unionByName(_rule_rows(trade_counts, TRADES_TABLE)))


def outlier_details(outliers: DataFrame) -> DataFrame:
    """One-row human-readable summary of the outlier rule, tickers in order."""
    item = F.format_string("%s: %d closes over the cap, typical close %.2f", F.col("ticker"),
                           F.col("outlier_count"), F.col("median_close"))
    return (outliers.select("ticker", item.alias("_item"))
                    .agg(F.expr("listagg(_item, '; ') WITHIN GROUP (ORDER BY ticker)")
                          .alias("details")))


# --- uniqueness ------------------------------------------------------------------

def duplicate_trade_ids(raw_trades: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, with the number of distinct versions.

    Versions are whole rows, NULL equal to NULL and NaN equal to NaN.  Counting
    first per whole row lets exact re-sends collapse map-side.
    """
    versions = (raw_trades.where(F.col("transaction_id").isNotNull())
                          .groupBy(*raw_trades.columns).agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy("transaction_id")
                    .agg(F.sum("_copies").cast("bigint").alias("row_count"),
                         F.count(F.lit(1)).cast("bigint").alias("distinct_versions"))
                    .where(F.col("row_count") > 1))


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """(ticker, date text) pairs delivered more than once, with distinct usable closes."""
    per_close = (prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
                       .groupBy("ticker", "date", "close_price")
                       .agg(F.count(F.lit(1)).alias("_copies")))
    return (per_close.groupBy("ticker", "date")
                     .agg(F.sum("_copies").cast("bigint").alias("row_count"),
                          F.count("close_price").cast("bigint").alias("distinct_closes"))
                     .where(F.col("row_count") > 1))


def grain_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row; rows with a NULL key part are exempt."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col("row_count") > 1))


def repeats_a_day(df: DataFrame, keys: list[str]) -> bool:
    """Whether :func:`grain_violations` finds any, for ``keys`` that hold ``date_key`` (yyyymmdd).

    A month's rows of one key set a bit for each of their days; more rows than bits mean a
    repeated day.  So a daily table moves one row a month to be checked.
    """
    rest = [F.col(k) for k in keys if k != "date_key"]
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("date_key") % 100).cast("int"))
    months = (df.dropna(subset=keys).groupBy(*rest, F.floor(F.col("date_key") / 100).alias("_month"))
                .agg(F.count(F.lit(1)).alias("_rows"), F.bit_count(F.bit_or(bit)).alias("_days")))
    return not months.where("_rows > _days").isEmpty()


# --- references ------------------------------------------------------------------

def _orphans(rows: DataFrame, row_keys: list[str], column: str, known: DataFrame,
             known_column: str, reference: str) -> DataFrame:
    names = known.select(F.col(known_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return (rows.join(names, column, "left_anti")
                .select(*row_keys, F.lit(reference).alias("reference"),
                        F.col(column).cast("string").alias("value")))


def orphan_prices(clean: DataFrame, assets: DataFrame, providers: DataFrame) -> DataFrame:
    """Clean prices the price fact would drop: unknown ticker or provider (exact text)."""
    keys = ["ticker", "date"]
    by_asset = (clean.join(assets.select("ticker").where(F.col("ticker").isNotNull()).distinct(),
                           "ticker", "left_anti")
                     .select(*keys, F.lit("asset").alias("reference"), F.col("ticker").alias("value")))
    by_provider = _orphans(clean, keys, "provider", providers, "provider_name", "provider")
    return by_asset.unionByName(by_provider)


def orphan_trades(clean: DataFrame, portfolios: DataFrame, assets: DataFrame,
                  providers: DataFrame, date_strings: DataFrame) -> DataFrame:
    """Clean trades the trade fact would drop, one row per failing reference."""
    keys = ["transaction_id"]
    parts = [
        _orphans(clean, keys, "portfolio_name", portfolios, "portfolio_name", "portfolio"),
        _orphans(clean, keys, "ticker", assets, "ticker", "asset"),
        _orphans(clean, keys, "provider", providers, "provider_name", "provider"),
        _orphans(clean, keys, "transaction_date", date_strings, "date_string", "date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Reports over the warehouse: snapshots, allocation, bands, activity and audit views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliolake.functions.columns import utc_day


def holdings_snapshot(last_holdings: DataFrame, portfolios: DataFrame, assets: DataFrame) -> DataFrame:
    """Open positions on the last date with names, cost and value rounded to cents,
    largest value first."""
    named = (last_holdings.join(portfolios.select("portfolio_key", "portfolio_name"), "portfolio_key")
                          .join(assets.select("asset_key", "ticker", "name"), "asset_key"))
    return (named.orderBy(F.col("market_value").desc())
                 .select("portfolio_name", "ticker", "name", "quantity",
                         F.round("cost_basis", 2).alias("cost_basis"),
                         F.round("market_value", 2).alias("market_value")))


def allocation(last_holdings: DataFrame, portfolios: DataFrame, assets: DataFrame) -> DataFrame:
    """Market value and weight of each asset within each portfolio on the last date."""
    named = (last_holdings.join(portfolios.select("portfolio_key", "portfolio_name"), "portfolio_key")
                          .join(assets.select("asset_key", "ticker"), "asset_key"))
    total = F.sum("market_value").over(Window.partitionBy("portfolio_name"))
    return named.select("portfolio_name", "ticker", "market_value",
                        (F.col("market_value") / total).alias("weight"))


def sector_allocation(alloc: DataFrame, assets: DataFrame) -> DataFrame:
    """Allocation summed by asset class and sector (exact text, NULL its own group)."""
    return (alloc.join(assets.select("ticker", "asset_class", "sector"), "ticker")
                 .groupBy("portfolio_name", "asset_class", "sector")
                 .agg(F.count(F.lit(1)).alias("positions"),
                      F.sum("market_value").alias("market_value"),
                      F.sum("weight").alias("weight")))


def stale_valuations(valued: DataFrame, portfolios: DataFrame, assets: DataFrame) -> DataFrame:
    """Holdings valued with a carried-forward or fallback price, with its age in days."""
    stale = valued.where(F.col("price_date").isNull() | (F.col("price_date") != F.col("date")))
    return (stale.join(portfolios.select("portfolio_key", "portfolio_name"), "portfolio_key")
                 .join(assets.select("asset_key", "ticker"), "asset_key")
                 .select("portfolio_name", "ticker", "date", "price_date",
                         F.datediff("date", "price_date").alias("stale_days")))


def rate_metrics(summary: DataFrame) -> DataFrame:
    """Traffic-light bands for return, Sharpe, Sortino and beta."""
    def ratio_band(c):
        return (F.when(F.col(c) >= 1.5, F.lit("success"))
                 .when(F.col(c) >= 1.0, F.lit("warning")).otherwise(F.lit("danger")))
    return summary.select(
        "portfolio_name",
        F.when(F.col("roi") >= 0, F.lit("success")).otherwise(F.lit("danger")).alias("roi_band"),
        ratio_band("sharpe_ratio").alias("sharpe_band"),
        ratio_band("sortino_ratio").alias("sortino_band"),
        F.when(F.abs(F.col("beta") - 1) < 0.2, F.lit("success")).otherwise(F.lit("info"))
         .alias("beta_band"))


def portfolio_trade_summary(trades: DataFrame) -> DataFrame:
    """Per portfolio: trade counts by side, bought and sold amounts, assets and date range.

    ``trades`` is the denormalized trade fact; sides are compared case-sensitively.
    """
    side = F.col("transaction_type")
    return trades.groupBy("portfolio_name").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(side == "BUY").alias("buys"),
        F.count_if(side == "SELL").alias("sells"),
        F.count_if(~F.coalesce(side.isin("BUY", "SELL"), F.lit(False))).alias("other_trades"),
        F.coalesce(F.sum(F.when(side == "BUY", F.col("total_amount"))), F.lit(0.0))
         .alias("bought_amount"),
        F.coalesce(F.sum(F.when(side == "SELL", F.col("total_amount"))), F.lit(0.0))
         .alias("sold_amount"),
        F.count_distinct("ticker").alias("assets"),
        F.min("date").alias("first_trade_date"),
        F.max("date").alias("last_trade_date"))


def provider_quality_summary(prices: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per price provider (exact text, NULL its own group): rows delivered, kept,
    and rejected by reason.  Kept plus the reasons equals rows."""
    reasons = ["bad_date", "missing_close", "non_positive_close", "outlier", "superseded"]
    delivered = prices.groupBy("provider").agg(F.count(F.lit(1)).alias("rows"))
    by_reason = rejected.groupBy("provider").agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    joined = delivered.join(by_reason, delivered["provider"].eqNullSafe(by_reason["provider"]), "left")
    counts = [F.coalesce(by_reason[r], F.lit(0)).cast("bigint").alias(r) for r in reasons]
    rejected_total = sum((F.coalesce(by_reason[r], F.lit(0)) for r in reasons), F.lit(0))
    return joined.select(delivered["provider"], F.col("rows").cast("bigint").alias("rows"),
                         (F.col("rows") - rejected_total).cast("bigint").alias("kept"), *counts)


def quality_trend(log: DataFrame) -> DataFrame:
    """Monthly (UTC) checks, failed checks, failures and runs per rule."""
    return (log.groupBy("rule_name", F.year(utc_day("timestamp")).alias("year"),
                        F.month(utc_day("timestamp")).alias("month"))
               .agg(F.count(F.lit(1)).alias("checks"),
                    F.count_if(F.col("status") == "FAILED").alias("failed"),
                    F.sum("failure_count").cast("bigint").alias("failures"),
                    F.count_distinct("run_id").alias("runs")))


def recent_quality_results(log: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` quality results: newest first, then table, rule and id."""
    return (log.orderBy(F.col("timestamp").desc(), "table_name", "rule_name", "log_id")
               .limit(n)
               .select("log_id", "timestamp", "table_name", "rule_name", "status",
                       "failure_count", "details"))


def latest_runs(run_log: DataFrame) -> DataFrame:
    """The latest record of each run id: greatest ``logged_at``, then a record with
    an end time, then more records processed."""
    w = Window.partitionBy("run_id").orderBy(
        F.col("logged_at").desc(), F.col("end_time").isNull().asc(),
        F.col("records_processed").desc_nulls_last(),
        F.col("status").asc_nulls_last(), F.col("end_time").asc_nulls_last(),
        F.col("start_time").asc_nulls_last(), F.col("logs").asc_nulls_last())
    return (run_log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
                   .select("run_id", "start_time", "end_time", "status", "records_processed",
                           "logs"))


def profile_table(table: DataFrame, schema: StructType, key: str | None) -> DataFrame:
    """Columns, Spark SQL types and key flags of a table, with its row count."""
    described = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString().upper()).alias("data_type"),
                 F.lit(f.name == key).alias("is_key"))
        for i, f in enumerate(schema.fields)])
    counted = table.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(described), F.col("row_count").cast("bigint").alias("row_count"))

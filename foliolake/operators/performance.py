"""Performance with purchases and sales taken out, and the lots that are still held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_LOT = 0.000001  # fewer units left count as sold


def daily_flows(trades: DataFrame, replayed: DataFrame, prices: DataFrame) -> DataFrame:
    """``portfolio_key, date, bought, sold`` of trades in assets that have a price.

    ``sold`` counts only units that were held: a sale beyond the open quantity moves no money.
    """
    priced = prices.select("asset_key").distinct()
    bought = trades.where("transaction_type = 'BUY'").select(
        "portfolio_key", "asset_key", "date", F.col("total_amount").alias("bought"), F.lit(0.0).alias("sold"))
    sold = replayed.where("sold_quantity > 0").select(
        "portfolio_key", "asset_key", "date", F.lit(0.0).alias("bought"), F.col("proceeds").alias("sold"))
    return (bought.unionByName(sold).join(priced, "asset_key", "left_semi")
                  .groupBy("portfolio_key", "date").agg(F.sum("bought").alias("bought"), F.sum("sold").alias("sold")))


def time_weighted_returns(values: DataFrame, flows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Growth of each portfolio by day and since its start, per day with money at work.

    ``values`` holds (portfolio_key, date, portfolio_value) and ``calendar`` numbers all dates
    in ``day_idx``.  A day starts with the value at the end of the date before it, so every
    value is given to two days and one sum brings a day's figures together.  The running
    product is a real one, so a day that loses everything leaves growth at 0.
    """
    days = calendar.select("date", "day_idx")
    nothing = F.lit(0.0)
    ends = values.join(days, "date").select("portfolio_key", "day_idx", F.col("portfolio_value").alias("value"))
    both_days = F.array(*[
        F.struct((F.col("day_idx") + later).alias("day_idx"), start.alias("start_value"), nothing.alias("bought"),
                 nothing.alias("sold"), end.alias("end_value"))
        for later, start, end in ((0, nothing, F.col("value")), (1, F.col("value"), nothing))])
    rows = (ends.select("portfolio_key", F.inline(both_days))
            .unionByName(flows.join(days, "date").select("portfolio_key", "day_idx", nothing.alias("start_value"),
                                                         "bought", "sold", nothing.alias("end_value"))))
    money = ["start_value", "bought", "sold", "end_value"]
    daily = (rows.groupBy("portfolio_key", "day_idx").agg(*[F.sum(c).alias(c) for c in money])
                 .where("start_value + bought > 0").join(days, "day_idx")
                 .withColumn("day_growth", (F.col("end_value") + F.col("sold")) / (F.col("start_value") + F.col("bought"))))
    so_far = (Window.partitionBy("portfolio_key").orderBy("date")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("portfolio_key", "date", *money, "day_growth", F.product("day_growth").over(so_far).alias("growth"))


def open_lots(trades: DataFrame, replayed: DataFrame) -> DataFrame:
    """Purchases with units left, the oldest units being sold first.

    First in, first out leaves the newest units: a position's open quantity fills its lots
    from the latest one back.  The open quantity comes from the replay, where a sale beyond it
    stops at zero, so such a sale can't reach lots bought later.
    """
    held = (replayed.groupBy("portfolio_key", "asset_key")
                    .agg(F.max_by("quantity_after", F.struct("date", "transaction_id")).alias("open_quantity"))
                    .where("open_quantity > 0"))
    later = (Window.partitionBy("portfolio_key", "asset_key").orderBy(F.desc("date"), F.desc("transaction_id"))
                   .rowsBetween(Window.unboundedPreceding, -1))
    left = F.least("quantity", F.col("open_quantity") - F.coalesce(F.sum("quantity").over(later), F.lit(0.0)))
    return (trades.where("transaction_type = 'BUY'").join(held, ["portfolio_key", "asset_key"])
                  .withColumn("remaining_quantity", left).where(F.col("remaining_quantity") >= LEAST_LOT))

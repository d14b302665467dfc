"""Position accounting: replay trades into average-cost positions, carry them
across the calendar, and value them at the latest known price.

The replay is the one order-dependent step: a sale rescales cost and a purchase
adds to it, so no running aggregate gives it.  Trades are hash-partitioned by
position, sorted inside each partition, and folded by a Python stage that
streams Arrow batches and carries the state across them; memory stays at one
batch however many trades a position has.  The arithmetic is done in trade
order, exactly as a sequential ledger would, so quantities that should reach
zero do, and fractional dust stays as it would in that ledger.

Everything after the replay is JVM-side: a trade's state lasts until the position's next
trade, meets the price curve of its asset, and only then becomes a row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolake.operators.facts import holding_key

REPLAY_SCHEMA = ("portfolio_key long, asset_key long, day int, transaction_id string, next_day int, "
                 "quantity_after double, cost_after double, sold_quantity double, "
                 "proceeds double, realized_gain double")


def replay_trades(trades: DataFrame, partitions: int | None = None) -> DataFrame:
    """Quantity and moving-average total cost after every trade.

    ``trades`` needs portfolio_key, asset_key, date, transaction_id,
    transaction_type, quantity and price.  Trades of a position are taken by
    date, then transaction id (text order).  ``next_date`` is the date of the
    position's next trade, NULL after its last one.
    """
    # Defined here so that it is shipped to executors by value: they need Arrow
    # and numpy, not this package.
    def replay_batches(batches):
        """Fold sorted trades into (quantity, total cost) after each trade.

        BUY adds quantity and quantity x price to cost.  SELL keeps the unit cost:
        the new quantity is max(0, q - n) and the cost that quantity x c / q (0 when
        nothing was held).  Other transaction types change nothing.  A sale also
        yields the quantity actually sold (an oversale sells only what is held),
        its proceeds at the trade price and the gain over the cost it removed.
        """
        import numpy as np
        import pyarrow as pa

        current = None
        q = c = 0.0
        for batch in batches:
            n = batch.num_rows
            out_q, out_c = np.empty(n), np.empty(n)
            out_sold, out_proceeds, out_gain = np.zeros(n), np.zeros(n), np.zeros(n)
            columns = [batch.column(name).to_pylist()
                       for name in ("portfolio_key", "asset_key", "transaction_type", "quantity", "price")]
            for i, (pk, ak, kind, qty, price) in enumerate(zip(*columns)):
                if (pk, ak) != current:
                    current = (pk, ak)
                    q = c = 0.0
                if kind == "BUY":
                    q = q + qty
                    c = c + qty * price
                elif kind == "SELL":
                    unit = c / q if q > 0 else 0.0
                    before_q, before_c = q, c
                    q = max(0.0, q - qty)
                    c = q * unit
                    out_sold[i] = before_q - q
                    out_proceeds[i] = out_sold[i] * price
                    out_gain[i] = out_proceeds[i] - (before_c - c)
                out_q[i] = q
                out_c[i] = c
            kept = ["portfolio_key", "asset_key", "day", "transaction_id", "next_day"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept]
                + [pa.array(x) for x in (out_q, out_c, out_sold, out_proceeds, out_gain)],
                names=[*kept, "quantity_after", "cost_after", "sold_quantity", "proceeds", "realized_gain"])

    cols = trades.select("portfolio_key", "asset_key", F.unix_date("date").alias("day"), "transaction_id",
                         "transaction_type", "quantity", "price")
    spark = trades.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = Window.partitionBy("portfolio_key", "asset_key").orderBy("day", "transaction_id")
    ordered = (cols.repartition(n, "portfolio_key", "asset_key")
                   .withColumn("next_day", F.lead("day").over(in_order))
                   .sortWithinPartitions("portfolio_key", "asset_key", "day", "transaction_id"))
    return ordered.mapInArrow(replay_batches, REPLAY_SCHEMA).select(
        "portfolio_key", "asset_key", F.date_from_unix_date("day").alias("date"), "transaction_id",
        F.date_from_unix_date("next_day").alias("next_date"), "quantity_after", "cost_after",
        "sold_quantity", "proceeds", "realized_gain")


def position_spans(replayed: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    """Days ``first_idx`` to ``last_idx`` over which each open position stays the same.

    ``calendar`` gives every date its number 1..``days`` in ``day_idx``; several dates may
    share one, such as those of a month.  A state lasts until the position's next trade, so
    trades followed by another with the same number leave no span.
    """
    numbers = calendar.select("date", "day_idx")
    later = numbers.select(F.col("date").alias("next_date"), F.col("day_idx").alias("_next"))
    return (replayed.where(F.col("quantity_after") > 0)
                    .where(F.col("next_date").isNull() | (F.col("next_date") > F.col("date")))
                    .join(numbers, "date").join(later, "next_date", "left")
                    .select("portfolio_key", "asset_key", F.col("quantity_after").alias("quantity"),
                            F.col("cost_after").alias("cost_basis"), F.col("day_idx").alias("first_idx"),
                            (F.coalesce("_next", F.lit(days + 1)) - 1).alias("last_idx"))
                    .where("first_idx <= last_idx"))


def expand_positions(spans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each open position on every day of its spans; ``calendar`` holds (day_idx, date_key, date)."""
    exploded = spans.select("portfolio_key", "asset_key", "quantity", "cost_basis",
                            F.explode(F.sequence("first_idx", "last_idx")).alias("day_idx"))
    return exploded.join(calendar.select("day_idx", "date_key", "date"), "day_idx")


def price_curves(fact_prices: DataFrame, calendar: DataFrame, days: int,
                 fallback: DataFrame, default_price: float = 100.0) -> DataFrame:
    """One row per priced asset: its valuation price on days 1..``days``, in ``prices``.

    That day's close, else the latest earlier close however old, else the
    asset's fallback price, else ``default_price``.  ``price_dates`` holds the date
    of the close used (NULL for a fallback).  Assets with no close give no rows.
    ``fallback`` holds (asset_key, initial_price).  ``calendar`` numbers every date as in
    :func:`position_spans`; of closes that share a number the last one counts.  An asset has
    at most one close a day, so a row stays small however many positions use it.
    """
    closes = (fact_prices.select("asset_key", "date_key", "close_price")
                         .join(calendar.select("date_key", "date", "day_idx"), "date_key")
                         .groupBy("asset_key")
                         .agg(F.array_sort(F.collect_list(F.struct("date", "day_idx", "close_price"))).alias("_closes"))
                         .join(fallback.select("asset_key", "initial_price"), "asset_key", "left"))
    before = (F.get("_closes", F.lit(0))["day_idx"] - 1).cast("int")

    def carried(field: str, first: F.Column) -> F.Column:
        def until_next(close, i):
            following = F.coalesce(F.get("_closes", i + 1)["day_idx"], F.lit(days + 1))
            return F.array_repeat(close[field], (following - close["day_idx"]).cast("int"))
        return F.concat(F.array_repeat(first, before), F.flatten(F.transform("_closes", until_next)))

    return closes.select(
        "asset_key", carried("close_price", F.coalesce("initial_price", F.lit(float(default_price)))).alias("prices"),
        carried("date", F.lit(None).cast("date")).alias("price_dates"))


def asof_prices(curves: DataFrame, calendar: DataFrame) -> DataFrame:
    """Valuation price of every priced asset on every calendar day, a row each."""
    daily = curves.select("asset_key", F.posexplode(F.arrays_zip("prices", "price_dates")).alias("_pos", "_p"))
    return (daily.select("asset_key", F.col("_p.prices").alias("price"), F.col("_p.price_dates").alias("price_date"),
                         (F.col("_pos") + 1).cast("bigint").alias("day_idx"))
                 .join(calendar.select("day_idx", "date_key", "date"), "day_idx"))


def value_positions(spans: DataFrame, curves: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open positions on every day of their spans, valued at the as-of price of their asset.

    Spans meet the price curve of their asset before they are expanded, so the daily rows,
    many times as many, are never shuffled.  Positions in assets that were never priced drop out.
    """
    daily = (spans.join(curves, "asset_key")
                  .select("portfolio_key", "asset_key", "quantity", "cost_basis", "prices", "price_dates",
                          F.explode(F.sequence("first_idx", "last_idx")).alias("day_idx"))
                  .withColumn("price", F.get("prices", (F.col("day_idx") - 1).cast("int")))
                  .withColumn("price_date", F.get("price_dates", (F.col("day_idx") - 1).cast("int")))
                  .drop("prices", "price_dates")
                  .join(calendar.select("day_idx", "date_key", "date"), "day_idx"))
    mv = F.col("quantity") * F.col("price")
    return daily.select("portfolio_key", "asset_key", "date_key", "date", "day_idx",
                        "quantity", "cost_basis", mv.alias("market_value"),
                        (mv - F.col("cost_basis")).alias("unrealized_gain_loss"),
                        "price", "price_date")


def last_holdings(replayed: DataFrame, prices: DataFrame) -> DataFrame:
    """Open positions on the last calendar date, from each position's last trade and each
    asset's last close: what the daily holdings show for that date, without their history."""
    state = F.max_by(F.struct("quantity_after", "cost_after"), F.struct("date", "transaction_id"))
    held = (replayed.groupBy("portfolio_key", "asset_key").agg(state.alias("_s"))
                    .select("portfolio_key", "asset_key", F.col("_s.quantity_after").alias("quantity"),
                            F.col("_s.cost_after").alias("cost_basis")).where("quantity > 0"))
    closes = prices.groupBy("asset_key").agg(F.max_by("close_price", "date_key").alias("_close"))
    return held.join(closes, "asset_key").select("portfolio_key", "asset_key", "quantity", "cost_basis",
                                                 (F.col("quantity") * F.col("_close")).alias("market_value"))


def fact_portfolio_holdings(valued: DataFrame) -> DataFrame:
    """Daily holdings fact: one row per open position and calendar day."""
    return valued.select(
        holding_key(F.col("portfolio_key"), F.col("asset_key"), F.col("date")).alias("holding_key"),
        "portfolio_key", "asset_key", "date_key", "quantity", "cost_basis", "market_value",
        "unrealized_gain_loss", F.year("date").alias("partition_year"))


def realized_gains(replayed: DataFrame) -> DataFrame:
    """Per position with sales: sold quantity, proceeds, cost of the sold units and
    realized gain (proceeds minus average cost), summed over its sales."""
    sales = replayed.where(F.col("sold_quantity") > 0)
    return sales.groupBy("portfolio_key", "asset_key").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("sold_quantity").alias("sold_quantity"),
        F.sum("proceeds").alias("proceeds"),
        (F.sum("proceeds") - F.sum("realized_gain")).alias("cost_of_sold"),
        F.sum("realized_gain").alias("realized_gain"))

"""Positions at the ends of periods, such as months, without their daily history.

A period table gives every calendar date (date_key, date) its period in ``day_idx``, numbered
from 1, and that period's last date (end_key, end_date).  Only the last trade and close of a
period are carried on, so a position costs a row a period, not a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolake.operators.positions import position_spans, price_curves, value_positions

POSITION = ["portfolio_key", "asset_key"]
BALANCES = ["opening_quantity", "bought_quantity", "sold_quantity", "closing_quantity",
            "opening_value", "bought_amount", "sold_amount", "closing_value"]


def month_periods(dates: DataFrame) -> DataFrame:
    """The calendar months that hold a date, with ``year`` and ``month``."""
    months = (dates.groupBy("year", "month").agg(F.max("date_key").alias("end_key"), F.max("date").alias("end_date"))
                   .withColumn("day_idx", F.row_number().over(Window.orderBy("year", "month"))))
    return dates.select("date_key", "date", "year", "month").join(months, ["year", "month"])


def benchmark_periods(dates: DataFrame, scenario_days: DataFrame) -> DataFrame:
    """Periods that end on benchmark days; dates after the last of them make one more.

    That last period keeps assets in the table that are first priced in it.
    """
    days = dates.select("date_key", "date").join(scenario_days, "date_key", "left")
    last = scenario_days.agg(F.max("scenario")).first()[0]
    numbered = days.withColumn("day_idx", F.coalesce("scenario", F.lit(-1 if last is None else last + 1)) + 1)
    ends = numbered.groupBy("day_idx").agg(F.max("date_key").alias("end_key"), F.max("date").alias("end_date"))
    return numbered.select("date_key", "date", "day_idx").join(ends, "day_idx")


def valued_at_ends(replayed: DataFrame, prices: DataFrame, periods: DataFrame, fallback: DataFrame,
                   default_price: float = 100.0) -> DataFrame:
    """The open positions of the daily holdings on each period's last date, with ``day_idx``."""
    count = periods.agg(F.max("day_idx")).first()[0] or 0
    ends = periods.select("day_idx", F.col("end_key").alias("date_key"), F.col("end_date").alias("date")).distinct()
    return value_positions(position_spans(replayed, periods, count),
                           price_curves(prices, periods, count, fallback, default_price), ends)


def _entry(day_idx, **amounts):
    """One entry of a statement: the named balances, 0 for all others."""
    return F.struct(day_idx.alias("day_idx"), *[amounts.get(name, F.lit(0.0)).alias(name) for name in BALANCES])


def monthly_statements(valued: DataFrame, trades: DataFrame, replayed: DataFrame, prices: DataFrame,
                       periods: DataFrame) -> DataFrame:
    """Opening and closing balance, purchases, sales and gain of each position and month.

    ``valued`` holds the positions at month ends.  Each of these closes one month and opens the
    next, so all entries are summed in one shuffle, combined before it.  A sale counts only the
    units that were held.  Months that open with nothing and buy nothing are left out, as are
    positions in assets without a price.
    """
    month, quantity, value = F.col("day_idx"), F.col("quantity"), F.col("market_value")
    balances = valued.select(*POSITION, F.inline(F.array(
        _entry(month, closing_quantity=quantity, closing_value=value),
        _entry(month + 1, opening_quantity=quantity, opening_value=value))))
    days = periods.select("date", "day_idx")
    bought = trades.where("transaction_type = 'BUY'").join(days, "date").select(*POSITION, F.inline(F.array(
        _entry(month, bought_quantity=quantity, bought_amount=F.col("total_amount")))))
    sold = replayed.where("sold_quantity > 0").join(days, "date").select(*POSITION, F.inline(F.array(
        _entry(month, sold_quantity=F.col("sold_quantity"), sold_amount=F.col("proceeds")))))
    flows = bought.unionByName(sold).join(prices.select("asset_key").distinct(), "asset_key", "left_semi")
    sums = (balances.unionByName(flows).groupBy(*POSITION, "day_idx").agg(*[F.sum(c).alias(c) for c in BALANCES])
                    .where("opening_quantity + bought_quantity > 0"))
    gain = F.col("closing_value") - F.col("opening_value") + F.col("sold_amount") - F.col("bought_amount")
    return (sums.join(periods.select("day_idx", "year", "month").distinct(), "day_idx")
                .select(*POSITION, "year", "month", *BALANCES, gain.alias("gain")))

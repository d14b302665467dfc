"""Dimension builders with deterministic surrogate keys.

Keys are positions of the natural key in ascending binary order, so rebuilding
from the same inputs gives the same keys; dates use their yyyymmdd number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolake.functions.columns import date_key, first_per_key, iso_date
from foliolake.functions.sequence import positions_and_count, with_position


def dim_assets(assets: DataFrame, load_time: Column | None = None) -> DataFrame:
    """One row per non-NULL ticker (exact text); the earliest delivery wins.

    Later revisions are ignored; ties go to name, asset class, then sector, NULL
    last.  The provider column is dropped.
    """
    load_time = F.current_timestamp() if load_time is None else load_time
    first = first_per_key(
        assets.where(F.col("ticker").isNotNull()), ["ticker"],
        [F.col("received_at").asc(), F.col("name").asc_nulls_last(),
         F.col("asset_class").asc_nulls_last(), F.col("sector").asc_nulls_last()])
    keyed = with_position(first, [F.col("ticker")], "asset_key")
    return keyed.select("asset_key", "ticker", "name", "asset_class", "sector",
                        load_time.alias("last_updated_at"))


def dim_portfolios(register: DataFrame, load_time: Column | None = None) -> DataFrame:
    """One row per registered portfolio, keyed by name order."""
    load_time = F.current_timestamp() if load_time is None else load_time
    keyed = with_position(register, [F.col("portfolio_name")], "portfolio_key")
    return keyed.select("portfolio_key", "portfolio_name", "description", "target_roi",
                        load_time.alias("last_updated_at"))


def dim_providers(register: DataFrame) -> DataFrame:
    """One row per registered data provider, keyed by name order."""
    keyed = with_position(register, [F.col("provider_name")], "provider_key")
    return keyed.select("provider_key", "provider_name", "reliability_score", "type")


def dim_dates(date_strings: DataFrame) -> DataFrame:
    """Calendar parts of every observed date text that is an exact ISO day.

    Other texts are dropped; days seen in no feed are absent (no gap filling).
    """
    parsed = date_strings.select("date_string", iso_date("date_string").alias("date"))
    d = F.col("date")
    return (parsed.where(d.isNotNull())
                  .select(date_key(d).alias("date_key"), "date_string", "date",
                          F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                          F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
                          F.dayofweek(d).isin(1, 7).cast("int").alias("is_weekend")))


def calendar_index(dates: DataFrame) -> tuple[DataFrame, int]:
    """Dates of the date dimension numbered 1..D in date order, and D.

    Carrying a state "from this date until the next" becomes an equi-join on
    consecutive day numbers instead of a range join.
    """
    return positions_and_count(dates.select("date_key", "date"), [F.col("date")], "day_idx")


def asset_history(asset_feed: DataFrame) -> DataFrame:
    """Every version of an instrument's name, class and sector with its validity period.

    Of deliveries that share ticker and ``received_at`` the first by the three texts counts
    (NULL last).  A delivery that differs from the one before starts a version, so a return to
    earlier texts does too and a re-send doesn't; NULL equals NULL.
    """
    texts = ["name", "asset_class", "sector"]
    counted = first_per_key(asset_feed.select("ticker", "received_at", *texts), ["ticker", "received_at"],
                            [F.col(c).asc_nulls_last() for c in texts])
    w = Window.partitionBy("ticker").orderBy("received_at")
    same = F.struct(*texts).eqNullSafe(F.lag(F.struct(*texts)).over(w))
    starts = counted.withColumn("_same", same).where(~F.col("_same"))
    return starts.select("ticker", F.row_number().over(w).alias("version"), *texts,
                         F.col("received_at").alias("valid_from"), F.lead("received_at").over(w).alias("valid_to"))

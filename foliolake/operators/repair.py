"""Repairing misspelt names, sides and dates, so that rows aren't lost for their spelling.

A name that no register knows is matched without regard to case and outer white space, and
only if exactly one registered name fits.  The distinct texts of a feed are counted before
they are matched, so the work on texts does not grow with repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.functions.columns import iso_date

SIDES = ["BUY", "SELL"]

NAME_COLUMNS = {"price_feed": ["ticker", "provider"], "trade_feed": ["portfolio_name", "ticker", "provider"]}
SIDE_COLUMNS = {"price_feed": [], "trade_feed": ["transaction_type"]}
DATE_COLUMNS = {"price_feed": ["date"], "trade_feed": ["transaction_date"]}

# Accepted spellings of a day, each with the order of its parts in YYYY-MM-DD.
DATE_SPELLINGS = [
    (r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"),
    (r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3"),
    (r"\A([0-9]{2})-([0-9]{2})-([0-9]{4})\z", "$3-$2-$1"),
    (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z", "$1-$2-$3"),
]


def folded(text: Column) -> Column:
    """Text without outer white space and differences of case, for comparing."""
    return F.lower(F.upper(F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")))


def repaired_side(text: Column) -> Column:
    """BUY or SELL if the text means it, else NULL."""
    return F.coalesce(*[F.when(folded(text) == side.lower(), F.lit(side)) for side in SIDES])


def repaired_date(text: Column) -> Column:
    """YYYY-MM-DD if the text names a real day in another known spelling, else NULL."""
    return F.coalesce(*[F.when(text.rlike(pattern), iso_date(F.regexp_replace(text, pattern, order)).cast("string"))
                        for pattern, order in DATE_SPELLINGS])


def known_names(assets: DataFrame, portfolios: DataFrame, providers: DataFrame) -> DataFrame:
    """``column_name, folded, name``: registered names that no other one equals when folded."""
    names = None
    for column, source, register in [("ticker", "ticker", assets), ("portfolio_name", "portfolio_name", portfolios),
                                     ("provider", "provider_name", providers)]:
        part = register.select(F.lit(column).alias("column_name"), F.col(source).alias("name")).where("name IS NOT NULL")
        names = part if names is None else names.unionByName(part)
    return (names.groupBy("column_name", folded(F.col("name")).alias("folded"))
                 .agg(F.min("name").alias("name"), F.max("name").alias("_other"))
                 .where(F.col("name") == F.col("_other")).drop("_other"))


def feed_repairs(feeds: dict[str, DataFrame], names: DataFrame) -> DataFrame:
    """``feed, column_name, raw_value, repaired_value, row_count`` of every text that changes."""
    counts = None
    for feed, df in feeds.items():
        columns = NAME_COLUMNS[feed] + SIDE_COLUMNS[feed] + DATE_COLUMNS[feed]
        texts = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])))
        part = (texts.where("raw_value IS NOT NULL").groupBy("column_name", "raw_value")
                     .agg(F.count(F.lit(1)).alias("row_count")).withColumn("feed", F.lit(feed)))
        counts = part if counts is None else counts.unionByName(part)
    raw, column = F.col("raw_value"), F.col("column_name")
    sides, dates = sum(SIDE_COLUMNS.values(), []), sum(DATE_COLUMNS.values(), [])
    repaired = (F.when(column.isin(sides), repaired_side(raw)).when(column.isin(dates), repaired_date(raw))
                 .otherwise(F.col("name")))
    return (counts.withColumn("folded", folded(raw)).join(names, ["column_name", "folded"], "left")
                  .withColumn("repaired_value", repaired).where(F.col("repaired_value") != raw)
                  .select("feed", "column_name", "raw_value", "repaired_value", "row_count"))


def repaired_feed(feed: str, df: DataFrame, repairs: DataFrame) -> DataFrame:
    """The feed with its texts repaired; all rows and columns stay.

    Sides and dates are repaired in place.  Names are looked up in ``repairs``, which holds only
    the misspelt ones.
    """
    out = df
    for column in NAME_COLUMNS[feed]:
        found = repairs.where((F.col("feed") == feed) & (F.col("column_name") == column)).select(
            F.col("raw_value").alias(column), F.col("repaired_value").alias("_repaired"))
        out = out.join(found, column, "left").withColumn(column, F.coalesce("_repaired", column)).drop("_repaired")
    for column in SIDE_COLUMNS[feed]:
        out = out.withColumn(column, F.coalesce(repaired_side(F.col(column)), column))
    for column in DATE_COLUMNS[feed]:
        out = out.withColumn(column, F.coalesce(repaired_date(F.col(column)), column))
    return out.select(*df.columns)

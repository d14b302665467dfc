"""Column expressions shared by the operators."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Exact ISO calendar date text: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Day numbers used inside packed keys count from this date, so every valid date has one.
KEY_EPOCH = "0001-01-01"


def iso_date(text: Column | str) -> Column:
    """Parse text of the exact form YYYY-MM-DD naming a real day; else NULL.

    Malformed text (other separators, missing padding, times, blanks) and
    impossible days such as 2024-02-30 give NULL rather than an error.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_day(moment: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    c = F.col(moment) if isinstance(moment, str) else moment
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))


def date_key(d: Column | str) -> Column:
    """The yyyymmdd number of a date, e.g. 20240305."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("bigint")


def normal_quantile(p: float) -> float:
    """Standard normal quantile, computed once on the driver as a literal."""
    return NormalDist().inv_cdf(p)


def packed_key(parts: list[tuple[Column, int]], what: str) -> Column:
    """Pack non-negative integers into one BIGINT, failing loudly on overflow.

    ``parts`` lists (value, bit width) from the most significant part down.  The
    result is distinct for distinct inputs, unlike a hash; with all 64 bits in use it
    can be negative.
    """
    total = sum(bits for _, bits in parts)
    if total > 64:
        raise ValueError("packed key wider than 64 bits")
    key = F.lit(0).cast("bigint")
    in_range = F.lit(True)
    for value, bits in parts:
        v = value.cast("bigint")
        key = F.shiftleft(key, bits).bitwiseOR(v)
        in_range = in_range & (v >= 0) & (v < F.lit(1 << bits))
    return F.when(in_range, key).otherwise(
        F.raise_error(F.lit(f"{what}: key part out of range")).cast("bigint"))


def key_day(d: Column) -> Column:
    """Days since 0001-01-01, the date part of packed keys (22 bits up to 9999-12-31)."""
    return F.datediff(d, F.lit(KEY_EPOCH).cast("date"))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column],
                  rank_col: str | None = None) -> DataFrame:
    """Rows ranked within each key by ``order``; keep only the first unless
    ``rank_col`` is given, in which case every row is kept with its rank.

    Filtering ``row_number() = 1`` lets Spark insert a partial per-key limit
    before the shuffle, so repeated deliveries collapse map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    if rank_col:
        return df.withColumn(rank_col, F.row_number().over(w))
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def status_of(count: Column) -> Column:
    """Quality rule status from its failure count."""
    return F.when(count > 0, F.lit("FAILED")).otherwise(F.lit("PASSED"))

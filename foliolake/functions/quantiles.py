"""Exact, linearly interpolated quantiles per group.

Values are first counted per (group, value), which Spark pre-aggregates on the
map side, so repeated values and hot groups shrink before the shuffle.  A running
sum of the counts then gives each distinct value its span of sorted positions;
windows spill to disk, so no group has to fit in memory at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interpolated_quantiles(df: DataFrame, keys: list[str], value: str,
                           probs: dict[str, float], count_col: str | None = None,
                           weight: str | None = None) -> DataFrame:
    """One row per group with a column per entry of ``probs``.

    With the group's n non-NULL values sorted as x0 .. x(n-1) and h = (n-1)p, the
    quantile is x(floor h) + (h - floor h)(x(floor h + 1) - x(floor h)); with
    n = 1 it is x0.  ``count_col`` optionally adds n.  With ``weight``, each row
    stands for that many copies of its value (for counts kept incrementally).
    """
    copies = F.sum(weight) if weight else F.count(F.lit(1))
    counted = (df.where(F.col(value).isNotNull())
                 .groupBy(*keys, value).agg(copies.cast("bigint").alias("_n")))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    spans = (counted
             .withColumn("_end", F.sum("_n").over(running) - 1)
             .withColumn("_total", F.sum("_n").over(whole))
             .withColumn("_start", F.col("_end") - F.col("_n") + 1))
    aggs = [F.first("_total").alias("_total")]
    for name, p in probs.items():
        h = (F.col("_total") - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("_total") - 1)
        aggs.append(F.max(F.when((F.col("_start") <= lo) & (lo <= F.col("_end")), F.col(value)))
                    .alias(f"_lo_{name}"))
        aggs.append(F.max(F.when((F.col("_start") <= hi) & (hi <= F.col("_end")), F.col(value)))
                    .alias(f"_hi_{name}"))
    grouped = spans.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for name, p in probs.items():
        h = (F.col("_total") - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        x_lo, x_hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        out.append((x_lo + frac * (x_hi - x_lo)).alias(name))
    if count_col:
        out.append(F.col("_total").cast("bigint").alias(count_col))
    return grouped.select(*out)

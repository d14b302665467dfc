"""Consecutive positions over a total order, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.  Here
Spark's range partitioning cuts the rows into ordered parts, each part is numbered in
parallel and shifted by the sizes of the parts before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolake.session import stage_table

_KEY = "_pos_key"
_PART = "_pos_part"


def with_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Append ``name``: the 1-based position of each row in ascending ``order``."""
    return positions_and_count(df, order, name)[0]


def positions_and_count(df: DataFrame, order: list[Column], name: str) -> tuple[DataFrame, int]:
    """Rows with their 1-based position in ascending ``order``, and the row count.

    ``order`` items are compared field by field with NULL first; encode other
    orders in the expressions (e.g. ``col.isNull()`` before ``col`` for NULL
    last, ``-x`` for descending).  Timestamps should be given as ``unix_micros``.
    Rows equal in every order field get distinct, arbitrary positions among
    themselves.

    The parted rows are staged once, so counting and numbering see the same parts;
    the driver gets one row per part.
    """
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    parted = stage_table(df.withColumn(_KEY, key).repartitionByRange(_KEY)
                           .withColumn(_PART, F.spark_partition_id()), "positions")
    sizes = {row[_PART]: row["count"] for row in parted.groupBy(_PART).count().collect()}
    before, offsets = 0, []
    for part in range(max(sizes, default=0) + 1):
        offsets.append(before)
        before += sizes.get(part, 0)
    # A lookup, not a join: the planner then knows how small a numbered dimension is, and
    # facts meet it without being shuffled.
    starts = F.array(*[F.lit(offset) for offset in offsets])
    within = F.row_number().over(Window.partitionBy(_PART).orderBy(_KEY))
    return (parted.withColumn(name, (F.get(starts, F.col(_PART)) + within).cast("bigint"))
                  .drop(_KEY, _PART)), before

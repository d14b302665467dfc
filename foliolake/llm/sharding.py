"""Reproducible shuffle of a table into shards, with every row's place computable.

Rows get global numbers 0..n-1, a keyed Feistel network permutes those numbers, and
the permuted number p lands in shard ``p % shards`` at slot ``p // shards``.  Shards
therefore differ by at most one row, slots have no gaps, and the place of a row
follows from its number, the row count and the seed alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
ROWS_PER_BUCKET = 200_000
STEPS = 24  # nearly every walk ends within these; the rest go on to the longest possible walk


def number_rows(df: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` (0..n-1, no gaps) and return the row count with it.

    Rows are dealt to hash buckets, numbered inside each bucket in the order of
    ``keys`` and shifted by the sizes of the buckets before it, so no task sees
    more than its buckets.  Rows equal in all keys get adjacent numbers.
    """
    total = df.count()
    buckets = max(1, math.ceil(total / ROWS_PER_BUCKET)) * 8
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    sizes = {r["_bucket"]: r["count"] for r in dealt.groupBy("_bucket").count().collect()}
    before, offsets = 0, []
    for bucket in range(buckets):
        offsets.append(before)
        before += sizes.get(bucket, 0)
    offset_table = df.sparkSession.createDataFrame(list(enumerate(offsets)), "_bucket int, _offset long")
    within = Window.partitionBy("_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    numbered = (dealt.withColumn("_within", F.row_number().over(within) - 1)
                .join(offset_table, "_bucket")
                .withColumn("row_number", F.col("_offset") + F.col("_within"))
                .drop("_bucket", "_within", "_offset"))
    return numbered, total


def _halves(total: int) -> tuple[int, int]:
    """Smallest near-square ``a * b >= total``: fewer than ``a`` numbers lie beyond it."""
    a = max(1, math.isqrt(max(total - 1, 0)) + 1)
    return a, max(1, -(-total // a))


def _feistel(number: Column, a: int, b: int, seed: int) -> Column:
    """One pass of the network over pairs (number div b, number mod b)."""
    left, right = F.floor(number / F.lit(b)), number % F.lit(b)
    for k in range(ROUNDS):
        if k % 2 == 0:
            left = (left + F.pmod(F.xxhash64(right.cast("long"), F.lit(seed * ROUNDS + k)), F.lit(a))) % F.lit(a)
        else:
            right = (right + F.pmod(F.xxhash64(left.cast("long"), F.lit(seed * ROUNDS + k)), F.lit(b))) % F.lit(b)
    return (left * F.lit(b) + right).cast("long")


def permuted(number: Column, total: int, seed: int = 0) -> Column:
    """The place of ``number`` in a keyed permutation of 0..total-1 (cycle walking)."""
    a, b = _halves(total)

    def walk(start: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start,
                           lambda at, _: F.when(at < F.lit(total), at).otherwise(_feistel(at, a, b, seed)))

    # A walk meets each number beyond the rows at most once, and there are fewer than ``a``.
    place = walk(_feistel(number, a, b, seed), STEPS)
    return F.when(place < F.lit(total), place).otherwise(walk(place, a))


def shard_rows(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long) to every row of ``df``.

    ``keys`` are the columns that identify a row; the same rows, keys, shard count
    and seed give the same places at any partitioning.  Null keys are ordinary
    values, repeated rows each get a place of their own, an empty table stays
    empty.  Input columns named shard, slot or row_number are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    kept = [c for c in df.columns if c not in ("shard", "slot", "row_number")]
    # The row travels as one value, so that its column names can't clash with those used here.
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                     *[F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)])
    numbered, total = number_rows(rows, [f"key_{i}" for i in range(len(keys))])
    placed = numbered.select("row", permuted(F.col("row_number"), total, seed).alias("place"))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).cast("long").alias("slot"))

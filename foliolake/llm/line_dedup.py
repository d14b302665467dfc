"""Remove lines that many documents share, keeping each in its first document.

Only line hashes travel through the shuffle that counts documents; the texts are
shuffled once, to meet the list of lines that their document loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines the same: blanks at both ends and ASCII case do not count."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def _hashed(key: Column) -> list[Column]:
    """128 bits per key, so that two different lines are never taken for one."""
    return [F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit(7), key).alias("key_b")]


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` without its repeated lines, with ``n_lines`` (before) and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents stays only in the document with the smallest id (all of
    its lines there).  A null or empty text is one empty line and comes back as the
    empty text.  Rows that share an id count as one document and each come back;
    a null id sorts before all others.  Other columns stay; ``n_lines`` and
    ``n_dropped`` are replaced if the input has them.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    others = [c for c in names if c not in (id_col, text_col)]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None)
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), rest.alias("rest"))
             .withColumn("version", F.xxhash64("text")))  # tells rows with one id apart
    order = F.struct(F.col("id").isNotNull().alias("known"), "id")
    keys = (texts.select("id", "version", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
            .select("id", "version", "place", line_key(F.col("line")).alias("key"))
            .where(F.length("key") >= min_chars)
            .select("id", "version", "place", *_hashed(F.col("key"))))
    if min_docs <= 2:  # at least two documents hold a line if its least and greatest id differ
        shared = (keys.groupBy("key_a", "key_b").agg(F.min(order).alias("owner"), F.max(order).alias("last"))
                  .where("owner != last").drop("last"))
    else:
        shared = (keys.select("id", "key_a", "key_b").distinct().groupBy("key_a", "key_b")
                  .agg(F.min(order).alias("owner"), F.count("*").alias("n"))
                  .where(F.col("n") >= min_docs).drop("n"))
    lost = (keys.join(shared, ["key_a", "key_b"]).where(~F.col("id").eqNullSafe(F.col("owner.id")))
            .groupBy(F.col("id").alias("lost_id"), F.col("version").alias("lost_version"))
            .agg(F.sort_array(F.collect_set("place")).alias("lost")))
    joined = texts.join(lost, F.col("id").eqNullSafe(F.col("lost_id"))
                        & (F.col("version") == F.col("lost_version")), "left")
    # What stays are the stretches between one lost line and the next.
    after = F.concat(F.array(F.lit(-1)), "lost")
    until = F.concat("lost", F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(after, until, lambda a, b: F.slice(F.col("lines"), a + 2, b - a - 1)))
    clean = F.when(F.col("lost").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    values = {id_col: F.col("id"), text_col: clean} | {c: F.col("rest").getField(c) for c in others}
    return (joined.withColumn("lines", F.split("text", "\n", -1))
            .select(*[values[c].alias(c) for c in names], F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped")))

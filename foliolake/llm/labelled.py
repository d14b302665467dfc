"""A bounded sample of labelled texts, for fitting models on Spark's driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                   id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int]]:
    """``(text, label)`` of up to ``per_class`` labelled documents for each of the labels 0 and 1.

    The sample is drawn from the labels alone, in hash order of the id, so documents are
    read once and only the sampled ones leave their task; the broadcast side holds at most
    ``2 * per_class`` ids.  Null ids, labels and texts are left out, and so are empty texts.
    Texts are whole, however long.  Of rows that share an id, one text counts.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL")
    chosen = reduce(DataFrame.union, [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_class)
                                      for label in (0, 1)])
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .where("text != ''"))
    rows = texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    return [(r["text"], r["label"]) for r in rows.orderBy(F.xxhash64("id"), "id", "label").collect()]

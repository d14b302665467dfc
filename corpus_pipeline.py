"""Prepare raw documents for training, one written stage after the other.

Toxic documents go, repeated lines and near-duplicate documents go, benchmark passages
are cut out, and what is left is encoded.  Every stage reads what the stage before it
wrote, so a stopped run costs one stage and each stage can be looked at on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.llm import byte_bpe, decontamination, line_dedup, similarity_join, toxicity
from foliolake.llm.queries import tokenizer_file
from foliolake.session import join_path, stage_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score is under 0.5; the model learns from the labelled ones."""
    model = toxicity.fit(docs, spark.read.parquet(join_path(folder, "labels.parquet")))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has; documents that lose all their text go."""
    return (line_dedup.dedupe_lines(docs).where("text != '' OR n_dropped = 0")
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents only the one with the least id stays."""
    return similarity_join.keep_one_of_each(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    benchmark = spark.read.parquet(join_path(folder, "benchmark.parquet"))
    return (decontamination.remove_benchmark(docs, benchmark)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit integers)."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_copy),
    ("decontamination", cut_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written to the shared checkpoint folder."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

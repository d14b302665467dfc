"""The corpus operators over a folder of tables (``documents``, ``labels``, ``benchmark``).

Each function takes ``(spark, folder)`` and covers every row and the whole texts.
Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names, and are read once
where the query is planned.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.llm import (byte_bpe, compression_quality, decontamination, line_dedup, quality_rules, ranked_search,
                           sentence_pieces, sharding, similarity_join, substring_dedup, token_alignment, token_store,
                           toxicity)
from foliolake.session import checkpoint_root, fresh_run_folder, join_path

END_ID = 0  # closes every stored document


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """Content of a SentencePiece model; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _remainder(divisor: int) -> Column:
    """Split of the documents by the checksum of their id, for held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as directly addressable token blocks; return each document's place and checksum."""
    path = fresh_run_folder(join_path(checkpoint_root(spark), "foliolake-tokens"), "store")
    token_store.write_tokens(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return (token_store.read_documents(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicate texts and number of links of every document."""
    return similarity_join.similar_texts(_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    seen = _table(spark, folder, "labels").where(_remainder(4) != 2).select("doc_id", "quality")
    model = compression_quality.fit(docs, seen)
    return compression_quality.score(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    seen = _table(spark, folder, "labels").where(_remainder(5) != 0).select("doc_id", "toxic")
    model = toxicity.fit(docs, seen)
    return toxicity.score(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentences")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items these come from."""
    found = decontamination.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode the ids again, and return checksums of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible shuffle of all documents into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(rows, ["doc_id", "text_crc32", "size"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 50 bytes and more that an earlier document has; return what went and a checksum."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return substring_dedup.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that an earlier document has; return the counts and a checksum of the rest."""
    return line_dedup.dedupe_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and rule results of every document, with the verdict of the current policy."""
    return quality_rules.measure(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("web-1").alias("kept"), "failed")


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into SentencePiece ids, decode the ids again, and return checksums of both."""
    model = piece_model()
    encoded = sentence_pieces.encode(_table(spark, folder, "documents"), model)
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary")
    return sentence_pieces.decode(encoded, model).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to see where its subject is written about."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its token pairs are."""
    return token_alignment.align_documents(
        _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), piece_model()).drop("groups")

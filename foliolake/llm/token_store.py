"""Token ids of a corpus in binary blocks that can be read at any single token.

A block stores its ids as directly addressable codes: level 0 holds the lowest bits
of every id, a bitmap marks the ids that go on, and level 1 holds the next bits of
only those, and so on.  A rank directory (ones before each 512-bit stretch) turns a
place on one level into the place on the next, so token i costs a few array reads
and no decoding of its neighbours.

Block layout, little-endian: ``magic, levels, bits per chunk, tokens`` as uint32, then
per level ``chunks, bitmap bytes, directory entries`` as uint32 and the three arrays.

The store is a folder of Parquet files, so Spark's commit protocol guards against
lost tasks: ``part, block, first_token`` (within the part), ``doc_ids, ends`` (token
ends of the documents within the block) and ``codes``.  Parts are in id order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.llm.known_pieces import byte_level

MAGIC = 0x31434144
WORDS = 8  # 64-bit words per directory entry
BLOCK_TOKENS = 1 << 20
SLICE_BYTES = 20_000_000  # of text at a time, so that most repeated pieces are tokenized once
STORE_SCHEMA = "part int, block int, first_token long, doc_ids array<long>, ends array<long>, codes binary"


def pack(ids: np.ndarray, chunk_bits: int = 8) -> bytes:
    """Directly addressable codes of ``ids`` (unsigned, below 2**32)."""
    dtype = np.uint8 if chunk_bits <= 8 else np.uint16
    rest, levels = ids.astype(np.uint32), []
    while len(rest) or not levels:
        more = (rest >> chunk_bits) > 0
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % 8))
        ones = np.bitwise_count(bitmap.view(np.uint64)).astype(np.uint32)
        directory = np.concatenate([np.zeros(1, np.uint32), np.cumsum(ones, dtype=np.uint32)])[:-1][::WORDS]
        levels.append(((rest & ((1 << chunk_bits) - 1)).astype(dtype), bitmap, directory))
        rest = rest[more] >> chunk_bits
    out = [struct.pack("<4I", MAGIC, len(levels), chunk_bits, len(ids))]
    for chunks, bitmap, directory in levels:
        out += [struct.pack("<3I", len(chunks), len(bitmap), len(directory)),
                chunks.tobytes(), bitmap.tobytes(), directory.astype("<u4").tobytes()]
    return b"".join(out)


class Codes:
    """Read side of ``pack``: views on the buffer, nothing is copied or decoded up front."""

    def __init__(self, data: bytes):
        magic, n_levels, self.bits, self.size = struct.unpack_from("<4I", data)
        if magic != MAGIC:
            raise ValueError("not a block of directly addressable codes")
        at, self.levels = 16, []
        dtype = np.dtype("u1" if self.bits <= 8 else "<u2")
        for _ in range(n_levels):
            chunks, bitmap, directory = struct.unpack_from("<3I", data, at)
            at += 12
            arrays = []
            for count, kind in ((chunks, dtype), (bitmap, np.dtype("u1")), (directory, np.dtype("<u4"))):
                arrays.append(np.frombuffer(data, kind, count, at))
                at += count * kind.itemsize
            self.levels.append(arrays)

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        """Token ``i`` without decoding any other."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value, shift = 0, 0
        for chunks, bitmap, directory in self.levels:
            value |= int(chunks[i]) << shift
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            stretch = i // (64 * WORDS)
            between = bitmap[stretch * 8 * WORDS : i >> 3]
            i = (int(directory[stretch]) + int(np.bitwise_count(between).sum())
                 + (int(bitmap[i >> 3]) & ((1 << (i & 7)) - 1)).bit_count())
            shift += self.bits
        return value

    def all(self) -> np.ndarray:
        """Every id, level by level."""
        ids, places = np.zeros(self.size, np.uint32), np.arange(self.size)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            ids[places] |= chunks.astype(np.uint32) << np.uint32(level * self.bits)
            places = places[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)]
        return ids


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the store at ``path`` in ascending id order.

    ``tokenizer_json`` is the content of a tokenizers file.  ``end_id`` closes every
    document.  A null text is empty; a null id sorts first; rows that share an id
    follow each other in text order.  An empty table gives an empty store.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange(F.col("id").asc_nulls_first())
               .sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
               .withColumn("part", F.spark_partition_id()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = byte_level(tokenizer_json).known
        ids, tokens, held, first, number, part = [], [], 0, 0, 0, 0

        def block() -> pa.RecordBatch:
            nonlocal ids, tokens, held, first, number
            row = {"part": [part], "block": [number], "first_token": [first], "doc_ids": [ids],
                   "ends": [np.cumsum([len(t) for t in tokens])], "codes": [pack(np.concatenate(tokens))]}
            ids, tokens, first, held, number = [], [], first + held, 0, number + 1
            return pa.RecordBatch.from_pydict(row, schema=schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("codes", pa.binary())])
        for batch in batches:
            if batch.num_rows:
                part = batch["part"][0].as_py()
            for doc, found in zip(batch["id"].to_pylist(), known.texts(batch["text"], SLICE_BYTES)):
                ids.append(doc)
                tokens.append(np.append(found, np.uint32(end_id)))
                held += len(found) + 1
                if held >= BLOCK_TOKENS:
                    yield block()
        if ids:
            yield block()

    ordered.mapInArrow(blocks, STORE_SCHEMA).write.option("compression", "zstd").parquet(path)


def _part_starts(spark: SparkSession, path: str) -> DataFrame:
    """First token of every part in the whole corpus: one small row per part."""
    sizes = (spark.read.schema(STORE_SCHEMA).parquet(path)
             .select("part", (F.col("first_token") + F.element_at("ends", -1)).alias("end"))
             .groupBy("part").agg(F.max("end").alias("n")).collect())
    at, rows = 0, []
    for row in sorted(sizes):
        rows.append((row["part"], at))
        at += row["n"]
    return spark.createDataFrame(rows, "part int, part_start long")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of every stored document.

    ``start`` counts the tokens of all documents before it; ``tokens`` holds the ids
    as little-endian unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes(row["codes"]).all().astype("<u4")
                ends = np.array(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["part_start"] + row["first_token"]),
                    pa.array(ends - starts), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "tokens"])

    stored = spark.read.schema(STORE_SCHEMA).parquet(path)
    return (stored.join(_part_starts(spark, path), "part")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, tokens binary"))


def read_tokens(spark: SparkSession, path: str, places: DataFrame, place_col: str = "place") -> DataFrame:
    """``place_col, token``: the token at each corpus-wide place, read without decoding.

    Places outside the corpus and null places give no row.
    """
    width = BLOCK_TOKENS
    first = F.col("part_start") + F.col("first_token")
    blocks = (spark.read.schema(STORE_SCHEMA).parquet(path).join(_part_starts(spark, path), "part")
              .select(first.alias("first"), (first + F.element_at("ends", -1)).alias("end"), "codes")
              .withColumn("cell", F.explode(F.expr(f"sequence(first div {width}, (end - 1) div {width})"))))
    wanted = places.select(F.col(place_col).cast("long").alias("place")).withColumn("cell", F.expr(f"place div {width}"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = Codes(row["codes"])
                yield pa.RecordBatch.from_pydict({
                    place_col: pa.array(row["places"], pa.int64()),
                    "token": pa.array([codes[p - row["first"]] for p in row["places"]], pa.int64())})

    # A cell has at most ``width`` different places; repeated ones are looked up each time.
    lists = (wanted.groupBy("cell", F.pmod(F.xxhash64("place"), F.lit(64)).alias("salt"))
             .agg(F.collect_list("place").alias("places")))
    return (blocks.join(lists, "cell")
            .select("first", "codes", F.expr("filter(places, p -> p >= first AND p < end)").alias("places"))
            .where(F.size("places") > 0).mapInArrow(pick, f"`{place_col}` long, token long"))

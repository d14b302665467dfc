"""Find benchmark passages in training text and cut them out.

The benchmark's windows of consecutive words are hashed into a set that every task
gets.  Training text is coded by the benchmark's own vocabulary, so a window with any
other word is out at once; the rest is looked up by hash and then compared word by
word.  Only a benchmark block of at most ``BLOCK_WORDS`` words is broadcast at a time;
a larger benchmark is checked block after block, and the hits of each are written before
the next is built.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.llm import words as w
from foliolake.session import stage_table

BLOCK_WORDS = 2_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class WindowSet:
    """All windows of a set of items, found by hash and confirmed word by word."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        words, at = w.split(w.fold(pa.array([text for _, text in items], pa.large_string())))
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary
        codes = coded.indices.to_numpy(zero_copy_only=False)
        found: dict[int, dict[tuple, set]] = {}
        for (item, _), a, b in zip(items, at[:-1], at[1:]):
            width = min(size, b - a)
            for start in range(a, b - width + 1 if width else a):
                found.setdefault(int(width), {}).setdefault(tuple(codes[start : start + width].tolist()), set()).add(item)
        self.by_width = []
        for width, windows in found.items():
            table = np.array(list(windows), np.int64)
            hashes = self._hash(table.T)
            order = np.argsort(hashes, kind="stable")
            self.by_width.append((width, hashes[order], table[order], [sorted(list(windows.values())[i]) for i in order]))

    @staticmethod
    def _hash(columns) -> np.ndarray:
        total = np.zeros(len(columns[0]), np.uint64)
        for column in columns:
            total = (total ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return total

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[set]]:
        """Hit marks of all words in a row, each text's first word, and the items found per text."""
        words, at = w.split(w.fold(texts))
        codes = w.numbers(words, self.vocabulary).astype(np.int64)
        hit, items = np.zeros(len(codes) + 1, np.int64), [set() for _ in texts]
        unknown = np.concatenate([[0], np.cumsum(codes < 0)])
        for width, hashes, table, owners in self.by_width:
            start = np.flatnonzero(unknown[width:] == unknown[:-width]) if len(codes) >= width else np.zeros(0, np.int64)
            text = np.searchsorted(at, start, "right") - 1
            inside = start + width <= at[text + 1] if len(start) else np.zeros(0, bool)
            start, text = start[inside], text[inside]
            if not len(start):
                continue
            value = self._hash([codes[start + k] for k in range(width)])
            place = np.searchsorted(hashes, value)
            # Different windows may share a hash: compare with every one of them.
            while len(start):
                same = (place < len(hashes)) & (hashes[np.minimum(place, len(hashes) - 1)] == value)
                start, text, value, place = start[same], text[same], value[same], place[same]
                equal = (table[place] == codes[start[:, None] + np.arange(width)]).all(1)
                np.add.at(hit, start[equal], 1)
                np.add.at(hit, start[equal] + width, -1)
                for t, p in set(zip(text[equal].tolist(), place[equal].tolist())):
                    items[t].update(owners[p])
                start, text, value, place = start[~equal], text[~equal], value[~equal], place[~equal] + 1
        return np.cumsum(hit)[:-1] > 0, at, items


def find_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", size: int = 10, cut: bool = False) -> DataFrame:
    """``id_col, text, n_words, hit_words, items`` for every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, without regard to
    ASCII case.  A window is ``size`` consecutive words of an item, or all words of a
    shorter one; ``hit_words`` are the places (from 0) of document words inside any
    occurrence of a window and ``items`` the ids, as sorted strings, of the items that
    have one.  Null texts and items without words match nothing; an item without an
    id is searched but not listed.  Ids of documents are passed through, and so is
    ``text``, without its hit words if ``cut`` is set.
    """
    spark = docs.sparkSession
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
             .where("text IS NOT NULL").distinct())
    total = items.agg(F.sum(F.size(F.split("text", "[^0-9A-Za-z\\x80-\\x{10FFFF}]+")))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_WORDS))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(WindowSet([(r["item"], r["text"]) for r in rows], size))
        last = block == blocks - 1
        # The last scan knows all hits and cuts by itself, so a task needs one Python worker.
        found = found.mapInArrow(_scan(windows, cut and last), found.schema)
        if not last:
            # Written before the next block is built, so only one block takes memory at a time.
            found = stage_table(found, "benchmark-hits")
            windows.destroy()
    return found.withColumnRenamed("id", id_col)


def _scan(windows, cut: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 2000):
                part = batch.slice(a, 2000)
                hit, at, found = windows.value.find(part["text"])
                hits, items = part["hit_words"].to_pylist(), part["items"].to_pylist()
                for i in np.unique(np.searchsorted(at, np.flatnonzero(hit), "right") - 1).tolist():
                    hits[i] = sorted({*hits[i], *np.flatnonzero(hit[at[i] : at[i + 1]]).tolist()})
                    items[i] = sorted({*items[i], *(x for x in found[i] if x is not None)})
                texts = part["text"]
                if cut and any(hits):
                    rest = [cut_words(texts[i].as_py(), places) for i, places in enumerate(hits) if places]
                    texts = pc.replace_with_mask(texts, pa.array([bool(x) for x in hits]), pa.array(rest, texts.type))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], texts, pa.array(np.diff(at), pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                     pa.array(items, pa.list_(pa.string()))], ["id", "text", "n_words", "hit_words", "items"])
    return run


def cut_words(text: str, hit_words: list[int]) -> str:
    """``text`` without the stretches from the first to the last of consecutive hit words."""
    spans = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for k, word in enumerate(hit_words):
        if not k or hit_words[k - 1] != word - 1:
            kept.append(text[at : spans[word][0]])
        at = spans[word][1]
    return "".join(kept) + text[at:]


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text_col``; all columns and rows stay.

    Options and matching are those of ``find_benchmark``.  Texts without a passage,
    null ones too, come back unchanged.
    """
    # The whole row travels as the id, so no join is needed to put it together again.
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    found = find_benchmark(row, benchmark, "row", "text", cut=True, **options)
    return found.select("row.*", F.col("text").alias(text_col)).select(*[F.col(f"`{c}`") for c in docs.columns])

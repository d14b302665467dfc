"""Near-duplicate texts: word n-gram sets joined by Jaccard similarity.

1. Each text gets the MinHash signature of its n-gram set, cut into bands.  Texts
   with equal sets become one class at once, however many copies there are.
2. Classes that share a band are linked to the least class of that band, and these
   links are followed to candidate groups.  That takes one row per class and band,
   also where thousands of near copies share a band.
3. Inside a candidate group all full n-gram sets are compared.  Large groups are cut
   into blocks, and every pair of blocks is a task of its own.  Tasks return counts
   and group labels, never pairs, so the output stays as long as the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.llm import words as w
from foliolake.llm.graph import components
from foliolake.session import stage_table

MAX_HASHES = 128
BLOCK_NGRAMS = 500_000


def choose_bands(threshold: float, recall: float = 0.9999) -> tuple[int, int]:
    """Bands and rows per band: the most selective ones that reach ``recall`` at ``threshold``."""
    for rows in range(MAX_HASHES, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows))) if threshold < 1 else 1
        if bands * rows <= MAX_HASHES:
            return bands, rows
    raise ValueError("no banding reaches this recall; lower it or raise the threshold")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text; a shorter text is one n-gram, one without words none."""
    words, at = w.split(w.fold(texts))
    coded = words.dictionary_encode()
    names = np.array([xxhash.xxh64_intdigest(x) for x in coded.dictionary.to_pylist()] or [0], np.uint64)
    values = names[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.uint64)
    grams = np.zeros(max(0, len(values) - n + 1), np.uint64)
    for k in range(n):
        grams = _mix(grams + values[k : k + len(grams)])
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= n:
            yield np.unique(grams[a : b - n + 1])
        else:
            yield np.array([xxhash.xxh64_intdigest(values[a:b].tobytes())] if b > a else [], np.uint64)


def _signature(grams: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    least = np.full(len(factors), np.uint64(2**64 - 1))
    for a in range(0, len(grams), 4096):
        least = np.minimum(least, (grams[a : a + 4096] * factors[:, None]).min(1))
    total = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, -1).T:
        total = _mix(total + row)
    return total.view(np.int64)


def _sketch(n: int, bands: int, rows: int):
    factors = np.random.default_rng(17).integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, keys, sizes, found = batch.slice(at, 1000), [], [], []
                for grams in ngram_sets(part["text"], n):
                    keys.append(xxhash.xxh128_digest(grams.tobytes()) if len(grams) else None)
                    sizes.append(len(grams))
                    found.append(_signature(grams, factors, bands) if len(grams) else np.zeros(bands, np.int64))
                ends = pa.array(np.arange(len(found) + 1) * bands, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))], ["id", "node", "n_grams", "bands"])
    return run


def _sets(n: int):
    """n-gram sets of the texts that stand for their class in a candidate group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [s.view(np.int64) for s in ngram_sets(part["text"], n)]
                # Rows can share an id; only the text that the class was made from counts.
                own = [len(s) > 0 and xxhash.xxh128_digest(s.tobytes()) == node
                       for s, node in zip(sets, part["node"].to_pylist())]
                grams = pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(s) for s in sets]), pa.int32()),
                                                 pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays(
                    [part["node"], part["component"], part["copies"], part["blocks"], grams],
                    ["node", "component", "copies", "blocks", "grams"]).filter(pa.array(own))
    return run


def compare_sets(table: pa.Table, threshold: float) -> pa.Table:
    """Compare the sets of blocks i and j (columns node, block, copies, grams, i, j).

    Returns ``node, root, n_texts, n_links, blocks``: how many different texts and how
    many documents each node is similar to, and one label per group of linked nodes.
    """
    i, j = table["i"][0].as_py(), table["j"][0].as_py()
    grams = table["grams"].combine_chunks()
    sizes = pc.list_value_length(grams).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, code = np.unique(grams.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(code, kind="stable")
    holders, first = owner[order], np.concatenate([[0], np.cumsum(np.bincount(code))])
    block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
    label, texts, links = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for x in range(len(sizes)):
        own = code[starts[x] : starts[x + 1]]
        a, count = first[own], first[own + 1] - first[own]
        ends = np.cumsum(count)
        places = np.arange(ends[-1]) + np.repeat(a - (ends - count), count)
        common = np.bincount(holders[places], minlength=len(sizes))
        similar = common >= threshold * (sizes[x] + sizes - common) - 1e-9
        similar[x] = False
        if i != j:
            similar &= block != block[x]
        found = np.flatnonzero(similar)
        texts[x], links[x] = len(found), copies[found].sum()
        groups = np.unique(label[np.append(found, x)])
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
    return pa.table({"node": table["node"], "root": table["node"].take(pa.array(label)), "n_texts": texts,
                     "n_links": links, "blocks": table["blocks"]})


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                  threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``id_col, class_id, n_links, n_texts`` for every row of ``docs``.

    Texts are linked when the Jaccard similarity of their sets of ``n`` consecutive
    words is at least ``threshold``; words are runs of letters, digits and non-ASCII
    characters without regard to ASCII case.  ``class_id`` is the least id that links
    lead to, ``n_links`` the number of other documents linked directly, copies
    included, and ``n_texts`` the number of different texts among them.  Candidate
    search finds a pair at the threshold with probability ``recall`` and closer ones
    almost surely; what it finds is verified on the full sets.  A text of fewer than
    ``n`` words equals only the same words; one without words (null, empty) is alone.
    Rows may share an id; each gets its row.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = stage_table(texts.mapInArrow(_sketch(n, bands, rows), f"id {kind}, node binary, n_grams long, bands array<long>"),
                           "sketches")
    classes = sketches.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"))

    banded = (sketches.where("node IS NOT NULL").select("node", F.explode("bands").alias("band")).distinct())
    leaders = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last").drop("last")
    candidates = components(banded.join(leaders, "band").select(F.col("node").alias("a"), "b").where("a != b").distinct())

    # Blocks are sized by n-grams, so long texts make for fewer texts in a block.
    grouped = candidates.join(classes, "node")
    cuts = grouped.groupBy("component").agg(F.ceil(F.sum("n_grams") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    chosen = grouped.join(cuts, "component").select(F.col("first_id").alias("id"), "node", "component", "copies", "blocks")
    sets = texts.join(chosen, "id").mapInArrow(
        _sets(n), "node binary, component binary, copies long, blocks int, grams array<long>").dropDuplicates(["node"])
    dealt = (sets.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other"))
    compared = stage_table(dealt.groupBy("component", "i", "j").applyInArrow(
        lambda table: compare_sets(table, threshold), "node binary, root binary, n_texts long, n_links long, blocks int"), "links")

    # Groups of one block are labelled already; the labels of others are joined up.
    across = components(compared.where("blocks > 1").select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = (compared.groupBy("node").agg(F.sum("n_texts").alias("n_texts"), F.sum("n_links").alias("n_links"),
                                           F.min(F.when(F.col("blocks") == 1, F.col("root"))).alias("root"))
              .join(across, "node", "left").select("node", "n_texts", "n_links", F.coalesce("component", "root", "node").alias("label")))
    labelled = classes.join(counts, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = labelled.groupBy("label").agg(F.min("first_id").alias("class_id"))
    result = labelled.join(least, "label").select(
        "node", "class_id", F.coalesce("n_texts", F.lit(0)).alias("n_texts"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (sketches.select("id", "node").join(result, "node", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("n_texts", F.lit(0)).cast("long").alias("n_texts")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Rows of ``docs`` whose document has the least id of its class; options as in ``similar_texts``.

    Rows that share an id stay or go together.  A document without an id stays.
    """
    extra = (similar_texts(docs, id_col, **options).where(F.col(id_col) != F.col("class_id"))
             .select(F.col(id_col).alias("_copy_id")).distinct())
    return docs.join(extra, F.col(id_col) == F.col("_copy_id"), "left_anti")

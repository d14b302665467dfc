"""Ranked lexical search: the best documents of every query text, by exact integer scores.

A document's impact vector has one coordinate for each query term: the term's weight times
its damped frequency in the document.  A score is the sum of the coordinates that the query
names, so by Cauchy-Schwarz it is at most the vector's length times the root of the number of
query terms.

Method: the vectors are ordered by length, longest first, and cut into buckets.  The longest
ones give every query a first threshold, the score of its k-th best document so far.  A
bucket whose greatest length can't reach a query's threshold ends that query's search in this
part of the data.  Inside a bucket the query's heaviest terms are looked up in posting lists,
and what they leave open is bounded by the rest of each vector; the documents that can still
reach the threshold are scored exactly, in 64-bit integers.

Query texts are taken in blocks of bounded size; each block reads the documents once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolake.llm import words
from foliolake.llm.text_pieces import gather, slices
from foliolake.session import stage_table

SLICE_BYTES = 8_000_000  # of text whose terms are counted at a time
BLOCK_TERMS = 1_000_000  # terms of all query texts that are searched together
BUCKET_ROWS = 4096
FIRST_ROWS = 8192  # about as many of the longest vectors give the first thresholds
HEAVY_TERMS = 8  # looked up before a document is bounded
LENGTH_MARGIN = 1 + 1e-9  # keeps rounding of lengths from pruning a document


def term_lists(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item, terms`` per id: the distinct terms of its texts; texts that share an id count as one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, starts = words.split(words.fold(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["item"], pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), found.cast(pa.large_string()))
                 .cast(pa.list_(pa.string()))], ["item", "terms"])

    texts = texts.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
    kind = texts.schema["item"].dataType.simpleString()
    return (texts.mapInArrow(run, f"item {kind}, terms array<string>")
            .groupBy("item").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("terms")))).alias("terms")))


def term_counts(docs: DataFrame, vocabulary: list[str], id_col: str, text_col: str) -> DataFrame:
    """``id, n, terms, times``: all terms of a text, and those of the vocabulary (by place) with their counts.

    Texts without a term are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.large_string())
        for batch in batches:
            at = 0
            for part in slices(batch["text"], SLICE_BYTES):
                found, starts = words.split(words.fold(part))
                number = words.numbers(found, known).astype(np.int64)
                row = np.repeat(np.arange(len(part)), np.diff(starts))
                hits, times = np.unique((row * len(vocabulary) + number)[number >= 0], return_counts=True)
                ends = np.searchsorted(hits, np.arange(len(part) + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32)))
                         for x in (hits % max(len(vocabulary), 1), times)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][at : at + len(part)], pa.array(np.diff(starts), pa.int64()), *lists],
                    ["id", "n", "terms", "times"]).filter(pa.array(np.diff(starts) > 0))
                at += len(part)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n long, terms array<int>, times array<int>")


class Queries:
    """Queries over one vocabulary, with the weights that the collection gives its terms."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, top: int):
        self.weights, self.n_docs, self.n_terms, self.top = weights, n_docs, n_terms, top
        self.terms = [t[np.argsort(-weights[t], kind="stable")] for t in terms]  # heaviest first

    def impacts(self, n: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Coordinates of vectors that stand in a row; ``n`` is the number of terms of each coordinate's text."""
        damping = 100 - 50 + (50 * n * self.n_docs) // self.n_terms
        return self.weights[terms] * ((1_000_000_000 * times) // (1000 * times + 20 * damping))

    def search(self, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, floors: np.ndarray
               ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``query, places, scores`` of one bucket's documents that reach the query's floor.

        ``starts`` cuts ``terms`` and ``impacts`` into vectors; terms ascend in each.
        """
        rows = len(starts) - 1
        row = np.repeat(np.arange(rows), np.diff(starts))
        squares = np.bincount(row, impacts.astype(np.float64) ** 2, rows)
        longest = np.sqrt(squares.max(initial=0)) * LENGTH_MARGIN
        order = np.argsort(terms, kind="stable")
        lists = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
        posted, posted_impacts = row[order], impacts[order]
        named = np.zeros(len(self.weights), bool)
        for q, wanted in enumerate(self.terms):
            if np.sqrt(len(wanted)) * longest < floors[q]:
                continue
            known, rest = np.zeros(rows, np.int64), squares.copy()
            for term in wanted[:HEAVY_TERMS]:
                at = slice(lists[term], lists[term + 1])
                known[posted[at]] += posted_impacts[at]
                rest[posted[at]] -= posted_impacts[at].astype(np.float64) ** 2
            # Squares are rounded in proportion to the whole vector, so the rest takes a share of it as margin.
            most = known + np.sqrt(max(len(wanted) - HEAVY_TERMS, 0)
                                   * (np.maximum(rest, 0) + squares * 1e-12)) * LENGTH_MARGIN
            left = np.flatnonzero((most >= floors[q]) & (squares > 0))
            if not len(left):
                continue
            named[wanted] = True
            sizes = np.diff(starts)[left]
            own = gather(np.arange(len(terms)), starts, left)
            scores = np.zeros(len(left), np.int64)
            np.add.at(scores, np.repeat(np.arange(len(left)), sizes), np.where(named[terms[own]], impacts[own], 0))
            named[wanted] = False
            good = scores >= max(floors[q], 1)
            yield q, left[good], scores[good]


def with_lengths(counted: DataFrame, queries: Queries) -> DataFrame:
    """``counted`` with ``length``, the length of each impact vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, _, impacts = _vectors(batch, queries)
            row = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            length = np.sqrt(np.bincount(row, impacts.astype(np.float64) ** 2, batch.num_rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length)], [*batch.schema.names, "length"])

    kind = counted.schema["id"].dataType.simpleString()
    return (counted.select("id", "n", "terms", "times")
            .mapInArrow(run, f"id {kind}, n long, terms array<int>, times array<int>, length double"))


def _vectors(batch: pa.RecordBatch, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, terms and impacts of a batch's vectors."""
    sizes = pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False)
    terms, times = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
    impacts = queries.impacts(np.repeat(batch["n"].to_numpy(), sizes), terms, times)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), terms, impacts


def best_by_part(vectors: DataFrame, queries: Queries, floors: np.ndarray) -> DataFrame:
    """``query, id, score``: the best documents of every query in each partition, longest vectors first.

    Documents below a query's floor are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = floors.copy()
        best: dict[int, pa.Table] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET_ROWS):
                bucket = batch.slice(at, BUCKET_ROWS)
                for q, places, scores in queries.search(*_vectors(bucket, queries), least):
                    rows = pa.table({"id": bucket["id"].take(pa.array(places)), "score": scores})
                    rows = pa.concat_tables([best[q], rows]) if q in best else rows
                    if len(rows) >= queries.top:
                        rows = rows.sort_by([("score", "descending"), ("id", "ascending")]).slice(0, queries.top)
                        least[q] = rows["score"][-1].as_py()
                    best[q] = rows
        for q, rows in best.items():
            rows = rows.add_column(0, "query", pa.array(np.full(len(rows), q, np.int32)))
            yield from rows.combine_chunks().to_batches()

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "n", "terms", "times").mapInArrow(run, f"query int, id {kind}, score long")


def _blocks(lists: DataFrame) -> Iterator[list]:
    """Rows of ``item, terms`` in blocks of about ``BLOCK_TERMS`` terms."""
    block, size = [], 0
    for row in lists.where(F.size("terms") > 0).toLocalIterator():
        block.append(row)
        size += len(row["terms"])
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, block: list, kind: str, top: int, id_col: str, text_col: str) -> DataFrame | None:
    """``item, rank, id, score`` of one block of query texts; None if no document has a term."""
    spark = docs.sparkSession
    vocabulary = sorted({term for row in block for term in row["terms"]})
    place = {term: i for i, term in enumerate(vocabulary)}
    counted = stage_table(term_counts(docs, vocabulary, id_col, text_col), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return None
    holding = np.zeros(len(vocabulary), np.int64)
    for term, times in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = times
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * times + 1))) for times in holding.tolist()], np.int64)
    queries = Queries([np.array([place[t] for t in row["terms"]]) for row in block], weights, n_docs, n_terms, top)

    def rank(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    vectors = with_lengths(counted.where(F.size("terms") > 0), queries)
    floors = np.zeros(len(block), np.int64)
    share = max(1 - FIRST_ROWS / n_docs, 0.0)
    long = vectors.agg(F.percentile_approx("length", share, 10_000)).first()[0] or 0.0
    first = rank(best_by_part(vectors.where(F.col("length") >= long), queries, floors))
    for query, found, least in first.groupBy("query").agg(F.count("*"), F.min("score")).collect():
        floors[query] = least if found == top else 0
    # Copies have vectors of one length; their ids deal them over several parts.
    ordered = vectors.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"))
    ranked = rank(best_by_part(ordered, queries, floors))
    items = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(block)], f"query int, item {kind}")
    return stage_table(ranked.join(items, "query").select("item", "rank", "id", "score"), "search-results")


def search(docs: DataFrame, texts: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``query_id_col, rank, id_col, score``: the ``top`` best documents of every query text.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  Only
    documents that share a term with a weight above 0 have a score; equal scores rank by
    ascending id, null ids last.  Null texts have no terms; query texts that share an id are one query, null ids
    included; rows that share a document id are ranked as documents of their own.
    """
    lists = term_lists(texts, query_id_col, query_text_col)
    kind = lists.schema["item"].dataType.simpleString()
    found = [_search_block(docs, block, kind, top, id_col, text_col) for block in _blocks(lists)]
    found = [rows for rows in found if rows is not None]
    if not found:
        id_kind = docs.schema[id_col].dataType.simpleString()
        found = [docs.sparkSession.createDataFrame([], f"item {kind}, rank int, id {id_kind}, score long")]
    return reduce(DataFrame.union, found).toDF(query_id_col, "rank", id_col, "score")

"""Byte-level BPE encoding and decoding with a rank queue.

All distinct split matches of a batch are merged together.  Symbols form one linked
list with a separator after every match; a bucket per merge rank holds the places of
its pairs, and a hierarchical bitmap over the ranks finds the next bucket in three
steps.  Entries whose pair has changed since are skipped when they come up.  A
bucket is merged in one go, so a match of a million symbols costs no more per merge
than a short one.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.llm.text_pieces import encode_texts, gather

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int64(1 << 40)


class RankBitmap:
    """A set of small integers with its least member found by three find-first-sets."""

    def __init__(self):
        self.top, self.middle, self.low = 0, defaultdict(int), defaultdict(int)

    def add(self, rank: int) -> None:
        self.low[rank >> 8] |= 1 << (rank & 255)
        self.middle[rank >> 16] |= 1 << (rank >> 8 & 255)
        self.top |= 1 << (rank >> 16)

    def pop(self) -> int | None:
        """Remove and return the least member."""
        if not self.top:
            return None
        a = (self.top & -self.top).bit_length() - 1
        b = a << 8 | (self.middle[a] & -self.middle[a]).bit_length() - 1
        rank = b << 8 | (self.low[b] & -self.low[b]).bit_length() - 1
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        return rank


class BytePairs:
    """A vocabulary of byte strings by rank; a token's id is its rank."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in rank_file.splitlines() if x)}
        self.split = regex.compile(pattern).findall
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        size = self.separator = max(self.ranks.values()) + 1
        names = [b""] * size
        for name, rank in self.ranks.items():
            names[rank] = name
        self.names = np.frombuffer(b"".join(names), np.uint8)
        self.name_starts = np.concatenate([[0], np.cumsum([len(x) for x in names])])
        pairs = sorted((a * (size + 1) + b, rank) for name, rank in self.ranks.items() for i in range(1, len(name))
                       if (a := self.ranks.get(name[:i])) is not None and (b := self.ranks.get(name[i:])) is not None)
        self.pair_keys = np.array([k for k, _ in pairs] + [1 << 60])
        self.pair_ranks = np.array([r for _, r in pairs] + [NO_RANK])

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, ``NO_RANK`` if none."""
        keys = left * (self.separator + 1) + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge(self, matches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all matches in a row, and where each match starts."""
        sizes = np.array([len(m) for m in matches], np.int64)
        owner = np.repeat(np.arange(len(matches)), sizes)
        n = int(sizes.sum()) + len(matches) + 1
        # Place 0 and one place after every match hold separators, which merge with nothing.
        symbol = np.full(n, self.separator, np.int64)
        symbol[np.arange(len(owner)) + owner + 1] = self.bytes[np.frombuffer(b"".join(matches), np.uint8)]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[-1], before[0] = n - 1, 0
        pair = np.full(n, NO_RANK)
        pair[:-1] = self.rank_of(symbol[:-1], symbol[1:])

        buckets: dict[int, list] = defaultdict(list)
        queue = RankBitmap()

        def push(places: np.ndarray) -> None:
            for rank, place in zip(pair[places].tolist(), places.tolist()):
                if rank < NO_RANK:
                    if rank not in buckets:
                        queue.add(rank)
                    buckets[rank].append(place)

        first = np.argsort(pair, kind="stable")[: np.count_nonzero(pair < NO_RANK)]
        ranks, at = np.unique(pair[first], return_index=True)
        for rank, places in zip(ranks.tolist(), np.split(first, at[1:])):
            buckets[rank] = places.tolist()
            queue.add(rank)

        while (rank := queue.pop()) is not None:
            at = np.unique(np.array(buckets.pop(rank), np.int64))
            at = at[pair[at] == rank]  # the rest is stale
            if not len(at):
                continue
            if len(at) > 1 and symbol[at[0]] == symbol[after[at[0]]]:
                # In a run of one symbol only every other pair can merge, from the left.
                fresh = np.concatenate([[True], after[at[:-1]] != at[1:]])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0]
            right = after[at]
            beyond = after[right]
            new = np.full(len(at), rank)
            early = np.minimum(self.rank_of(symbol[before[at]], new), self.rank_of(new, symbol[beyond])) < rank
            if early.any():
                # A merge here makes a pair of lower rank, which comes before this
                # match's other pairs: merge only the first one and queue the rest.
                match = np.cumsum(symbol == self.separator)[at]
                only = ~np.isin(match, match[early]) | np.concatenate([[True], match[1:] != match[:-1]])
                waiting, at = at[~only], at[only]
                right, beyond = after[at], after[after[at]]
            else:
                waiting = at[:0]
            symbol[at] = rank
            after[at] = beyond
            before[beyond] = at
            symbol[right] = -1
            pair[right] = NO_RANK
            changed = np.concatenate([at, before[at]])
            pair[changed] = self.rank_of(symbol[changed], symbol[after[changed]])
            push(np.concatenate([changed, waiting]))

        ends = np.flatnonzero(symbol == self.separator)
        kept = np.cumsum((symbol >= 0) & (symbol != self.separator))
        return symbol[(symbol >= 0) & (symbol != self.separator)], kept[ends]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of texts that are split and merged on their own, and their starts."""
        found = [self.split(p) for p in pieces]
        number: dict[str, int] = {}
        order = np.fromiter((number.setdefault(m, len(number)) for m in chain.from_iterable(found)), np.int64)
        counts = np.cumsum([0] + [len(f) for f in found])
        del found
        matches = [m.encode() for m in number]
        known = [self.ranks.get(m) for m in matches]  # a match that is a token stays whole
        merged, starts = self.merge([m for m, k in zip(matches, known) if k is None])
        whole = np.array([-1 if k is None else k for k in known], np.int64)
        sizes = np.ones(len(whole), np.int64)
        sizes[whole < 0] = np.diff(starts)
        at = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.empty(at[-1], np.int64)
        flat[np.repeat(whole < 0, sizes)] = merged
        flat[at[:-1][whole >= 0]] = whole[whole >= 0]
        return gather(flat, at, order).astype(np.uint32), at_ends(sizes, order)[counts]

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.names, self.name_starts, ids.astype(np.int64)).tobytes()


def at_ends(sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Where each of the stretches picked by ``order`` starts once they are joined."""
    return np.concatenate([[0], np.cumsum(sizes[order])])


_vocabularies: dict[tuple[int, str], BytePairs] = {}


def _vocabulary(rank_file: str, pattern: str) -> BytePairs:
    """The parsed vocabulary, kept per worker."""
    key = hash(rank_file), pattern
    if key not in _vocabularies:
        _vocabularies[key] = BytePairs(rank_file, pattern)
    return _vocabularies[key]


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id_col, n_tokens, tokens`` for every row: ids as little-endian uint32 in ``tokens``.

    ``rank_file`` is the content of a rank file (base64 token, rank).  Each match of
    ``pattern`` is encoded on its own, without special tokens.  A null text is empty
    and has no tokens; ids are passed through, null and repeated ones too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(rank_file, pattern)
        for batch in batches:
            ids, at = [], 0
            for found in encode_texts(batch["text"], pairs.encode_pieces):
                ids.append(found.astype("<u4").tobytes())
                if len(ids) == 500:
                    yield rows(batch["id"][at : at + 500], ids)
                    at, ids = at + 500, []
            yield rows(batch["id"][at:], ids)

    def rows(keys: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([keys, pa.array([len(x) // 4 for x in ids], pa.int64()),
                                           pa.array(ids, pa.binary())], ["id", "n_tokens", "tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n_tokens long, tokens binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, rank_file: str, tokens_col: str = "tokens", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encoded`` with ``decoded`` (binary): the bytes its tokens stand for; null without tokens."""
    @F.pandas_udf("binary")
    def names(tokens):
        pairs = _vocabulary(rank_file, pattern)
        return tokens.map(lambda x: None if x is None else pairs.decode(np.frombuffer(x, "<u4")))

    names.__annotations__ = {}
    return encoded.withColumn("decoded", names(F.col(tokens_col)))

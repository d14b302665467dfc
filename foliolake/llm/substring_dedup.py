"""Remove long byte strings that already occur in an earlier document.

Equal strings must meet in one task without shipping every suffix of the corpus:

1. Documents are dealt to chunks of a few megabytes.  Every window of ``length`` bytes
   gets a key that depends on its content alone (the least hash of its short strings),
   so long runs of windows share one key.  Only packed keys are compared at first,
   which leaves the windows that can occur in two documents at all.
2. Those runs travel as segments, once per chunk however many documents hold them, to
   the task of their key.  There a suffix array brings equal windows side by side, and
   each window learns the least document id that has it.
3. Back in their chunk, documents lose the bytes of windows with a smaller id.

The suffix array is built by two-stage sorting (Itoh and Tanaka): only suffixes
smaller than their successors are sorted directly, all others follow from one scan
over the buckets of their first byte.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.llm.text_pieces import gather

SHORT = 20  # bytes of the strings whose least hash is the key of a window
CHUNK_BYTES = 4_000_000
KEYS_PER_TASK = 4_000_000
SEGMENT_BYTES = 6_000_000
NO_ID = np.iinfo(np.int64).max


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as big-endian numbers (zeros follow the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded.data, strides=(1,)).astype(np.uint64)


def suffix_order(data: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """All places of ``data``, sorted by at least the next ``depth`` bytes.

    With marks in ``wanted``, places that no marked one is induced from may be left out.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix compares to its successor as its first byte does to the next other byte.
    turn = np.flatnonzero(np.append(data[:-1] != data[1:], True))
    turn = turn[np.searchsorted(turn, np.arange(n))]
    rising = (turn < n - 1) & (data[turn] < data[np.minimum(turn + 1, n - 1)])
    direct = np.flatnonzero(rising)
    if wanted is not None:
        source = np.searchsorted(direct, np.flatnonzero(wanted))
        direct = direct[np.unique(source[source < len(direct)])]
    width = -(-depth // 8) * 8
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    direct = direct[np.argsort(np.ndarray(n, f"S{width}", padded.data, strides=(1,))[direct], kind="stable")]

    at = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    order = []

    def induce(scanned: np.ndarray, byte: int, same: bool) -> np.ndarray:
        """Place the predecessors that are greater than what was scanned; return those of this bucket."""
        before = scanned[scanned > 0] - 1
        first = data[before]
        here = before[first == byte] if same else before[:0]
        before = before[first > byte]
        if len(before):
            before = before[np.argsort(data[before], kind="stable")]
            firsts, starts = np.unique(data[before], return_index=True)
            for value, places in zip(firsts.tolist(), np.split(before, starts[1:])):
                induced[value].append(places)
        return here

    for byte in range(256):
        found = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        while len(found):
            order.append(found)
            found = induce(found, byte, True)
        sorted_here = direct[at[byte] : at[byte + 1]]
        order.append(sorted_here)
        induce(sorted_here, byte, False)
    return np.concatenate(order)


def least_owners(data: np.ndarray, owner: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """For each valid window of ``length`` bytes: the least ``owner`` of an equal valid window."""
    order = suffix_order(data, length, valid)
    order = order[valid[order]]
    least = np.full(len(data), NO_ID)
    if not len(order):
        return least
    words = _words(data)
    a, b = order[:-1], order[1:]
    equal = np.ones(len(a), bool)  # the common prefix of neighbours reaches ``length``
    for offset in sorted({*range(0, length - 7, 8), length - 8}):
        equal &= words[np.minimum(a + offset, len(data) - 1)] == words[np.minimum(b + offset, len(data) - 1)]
    owners = owner[order]
    starts = np.flatnonzero(np.concatenate([[True], ~equal]))
    least[order] = np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.append(starts, len(order))))
    return least


class Chunk:
    """The texts of one chunk in a row, with the key of every window inside a text."""

    def __init__(self, texts: list[bytes], length: int, groups: int):
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        self.bytes = b"".join(texts)
        data = np.frombuffer(self.bytes, np.uint8)
        self.window = np.zeros(0, np.int64)
        self.key = np.zeros(0, np.uint64)
        if len(data) >= length:
            words = _words(data)[: len(data) - SHORT + 1 + 12]
            n = len(data) - SHORT + 1
            factor = np.uint64(0x9E3779B97F4A7C15)
            least = (words[:n] * factor) ^ (words[8 : n + 8] * np.uint64(0xC2B2AE3D27D4EB4F))
            least ^= least >> np.uint64(32)
            least = (least + words[12 : n + 12]) * np.uint64(0xD6E8FEB86659FD93)
            least ^= least >> np.uint64(32)
            least *= factor
            least ^= least >> np.uint64(29)
            span, goal = 1, length - SHORT + 1
            while span < goal:  # least hash over ever longer stretches
                step = min(span, goal - span)
                least = np.minimum(least[:-step], least[step:])
                span += step
            inside = np.zeros(len(least) + length, np.int32)
            sizes = np.diff(self.starts)
            np.add.at(inside, self.starts[:-1][sizes >= length], 1)
            np.add.at(inside, self.starts[1:][sizes >= length] - length + 1, -1)
            self.window = np.flatnonzero(np.cumsum(inside)[: len(least)])
            least = least[self.window]
            # The task of a key, and the 31 bits that tell it from others there.
            self.key = (least >> np.uint64(33)) % np.uint64(groups) << np.uint64(32) | least & np.uint64(0x7FFFFFFF)
        self.text = np.searchsorted(self.starts, self.window, "right") - 1

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys, and whether two texts of this chunk have them."""
        change = np.flatnonzero(np.concatenate([[True], (self.key[1:] != self.key[:-1]) | (self.text[1:] != self.text[:-1])])) \
            if len(self.key) else np.zeros(0, np.int64)
        key, text = self.key[change], self.text[change]
        order = np.lexsort((text, key))
        key, text = key[order], text[order]
        first = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
        found = np.flatnonzero(first)
        last = np.append(found[1:], len(key)) - 1
        return key[found], text[last] != text[found] if len(found) else first

    def segments(self, shared: np.ndarray):
        """Runs of windows with one shared key: key, text, first window and end byte of each."""
        at = np.searchsorted(shared, self.key)
        known = shared[np.minimum(at, len(shared) - 1)] == self.key if len(shared) else np.zeros(len(self.key), bool)
        window, key, text = self.window[known], self.key[known], self.text[known]
        cut = np.flatnonzero((np.diff(window) != 1) | (key[1:] != key[:-1]) | (text[1:] != text[:-1])) + 1
        first = np.concatenate([[0], cut]).astype(np.int64) if len(window) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(window)) - 1 if len(window) else first
        return key[first], text[first], window[first], window[last]


def _texts(table: pa.Table) -> list[bytes]:
    return [t or b"" for t in table["text"].to_pylist()]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``id_col (long), kept (binary), n_bytes, removed`` for every row of ``docs``.

    A byte goes if a string of ``length`` bytes that covers it also starts in a document
    with a smaller id; strings are judged on the input and never cross documents.
    ``kept`` are the other bytes in a row and ``removed`` the maximal ``(start, end)``
    stretches that went.  A null text is empty, texts under ``length`` bytes stay whole,
    a null id is smaller than any other, and rows that share an id do not shorten each
    other.
    """
    if length < SHORT + 8:
        raise ValueError(f"length must be at least {SHORT + 8}")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"),
                        F.encode(F.col(text_col), "utf-8").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = math.ceil(total / CHUNK_BYTES) + 1
    groups = math.ceil(total / 16 / KEYS_PER_TASK) + 1
    tasks = math.ceil(total / SEGMENT_BYTES) + 1
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))
    by_chunk = dealt.groupBy("chunk")

    def pack_keys(table: pa.Table) -> pa.Table:
        key, twice = Chunk(_texts(table), length, groups).keys()
        group = (key >> np.uint64(32)).astype(np.int64)
        packed = (key & np.uint64(0x7FFFFFFF)).astype(np.uint32) << np.uint32(1) | twice.astype(np.uint32)
        found, starts = np.unique(group, return_index=True)
        parts = np.split(packed, starts[1:]) if len(found) else []
        return pa.table({"chunk": pa.array([table["chunk"][0].as_py()] * len(found), pa.int64()),
                         "group": found, "keys": pa.array([p.tobytes() for p in parts], pa.binary())})

    def shared_keys(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
        every = np.concatenate(keys)
        value, count = np.unique(every >> np.uint32(1), return_counts=True)
        shared = np.union1d(value[count > 1], every[every & np.uint32(1) == 1] >> np.uint32(1))
        return pa.table({"chunk": table["chunk"], "group": table["group"], "keys": pa.array(
            [np.intersect1d(k >> np.uint32(1), shared, assume_unique=True).tobytes() for k in keys], pa.binary())})

    def shared_of(table: pa.Table) -> np.ndarray:
        parts = [np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(g << 32)
                 for g, k in zip(table["group"].to_pylist(), table["keys"].to_pylist())]
        return np.sort(np.concatenate([np.zeros(0, np.uint64), *parts]))

    def cut_segments(table: pa.Table, keys: pa.Table) -> pa.Table:
        ids, found = table["id"].to_pylist(), {}
        if len(ids):
            chunk = Chunk(_texts(table), length, groups)
            for key, text, first, last in zip(*(x.tolist() for x in chunk.segments(shared_of(keys)))):
                segment, doc = (key, chunk.bytes[first : last + length]), ids[text]
                least, most = found.get(segment, (doc, doc))
                found[segment] = min(least, doc), max(most, doc)
        number = (table if len(ids) else keys)["chunk"][0].as_py()
        return pa.table({
            "chunk": pa.array([number] * len(found), pa.int64()),
            "task": pa.array([(key * 0x9E3779B1 >> 16) % tasks for key, _ in found], pa.int64()),
            "segment": pa.array([s for _, s in found], pa.binary()),
            "least": pa.array([a for a, _ in found.values()], pa.int64()),
            "most": pa.array([b for _, b in found.values()], pa.int64())})

    def match_segments(table: pa.Table) -> pa.Table:
        # Chunks often send the same segment; it is sorted once and answered to each of them.
        coded = table["segment"].combine_chunks().dictionary_encode()
        number, segments = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()
        rows = np.argsort(number, kind="stable")
        starts = np.searchsorted(number[rows], np.arange(len(segments) + 1))
        smallest = np.minimum.reduceat(table["least"].to_numpy()[rows], starts[:-1])
        greatest = np.maximum.reduceat(table["most"].to_numpy()[rows], starts[:-1])
        sizes = np.array([len(s) for s in segments])
        ends = np.cumsum(sizes)
        which = np.repeat(np.arange(len(sizes)), sizes)
        valid = np.arange(ends[-1]) + length <= ends[which]
        least = least_owners(np.frombuffer(b"".join(segments), np.uint8), smallest[which], valid, length)
        # Windows that nobody loses need no answer; equal answers in a row make one.
        told = np.flatnonzero(valid & (least < greatest[which]))
        cut = np.concatenate([[True], (np.diff(told) != 1) | (which[told][1:] != which[told][:-1])
                              | (least[told][1:] != least[told][:-1])]) if len(told) else np.zeros(0, bool)
        first = told[cut]
        last = told[np.append(np.flatnonzero(cut)[1:], len(told)) - 1] if len(told) else told
        segment = which[first]
        start = (ends - sizes)[segment]
        digests = pa.array([xxhash.xxh128_digest(s) for s in segments], pa.binary())
        run = np.repeat(np.arange(len(first)), np.diff(starts)[segment])
        row = gather(rows, starts, segment)
        lost = least[first][run] < table["most"].to_numpy()[row]
        run, row = run[lost], row[lost]
        return pa.table({
            "chunk": table["chunk"].take(pa.array(row)), "digest": digests.take(pa.array(segment[run])),
            "first": (first - start)[run], "last": (last - start)[run], "least": least[first][run]})

    def remove(table: pa.Table, keys: pa.Table, answers: dict) -> pa.Table:
        ids = table["id"].to_pylist()
        chunk = Chunk(_texts(table), length, groups)
        gone = np.zeros(len(chunk.bytes) + 1, np.int64)
        for _, text, first, last in zip(*(x.tolist() for x in chunk.segments(shared_of(keys)))):
            for a, b, least in answers.get(xxhash.xxh128_digest(chunk.bytes[first : last + length]), ()):
                if least < ids[text]:
                    gone[first + a] += 1
                    gone[first + b + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        data, kept, removed = np.frombuffer(chunk.bytes, np.uint8), [], []
        for a, b in zip(chunk.starts[:-1], chunk.starts[1:]):
            edge = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8))).tolist()
            removed.append([{"start": x, "end": y} for x, y in zip(edge[::2], edge[1::2])])
            kept.append(data[a:b][~gone[a:b]].tobytes() if edge else chunk.bytes[a:b])
        return pa.table({"id": table["id"], "kept": pa.array(kept, pa.binary()), "n_bytes": np.diff(chunk.starts),
                         "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    def remove_told(table: pa.Table, told: pa.Table) -> pa.Table:
        answers: dict[bytes, list] = {}
        runs = told.filter(pa.compute.is_valid(told["digest"]))
        for digest, a, b, least in zip(*(runs[c].to_pylist() for c in ("digest", "first", "last", "least"))):
            answers.setdefault(digest, []).append((a, b, least))
        if not table.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "kept": pa.array([], pa.binary()), "n_bytes": pa.array([], pa.int64()),
                             "removed": pa.array([], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})
        return remove(table, told.filter(pa.compute.is_valid(told["keys"])), answers)

    keys = (by_chunk.applyInArrow(pack_keys, "chunk long, group long, keys binary")
            .groupBy("group").applyInArrow(shared_keys, "chunk long, group long, keys binary"))
    segments = by_chunk.cogroup(keys.groupBy("chunk")).applyInArrow(
        cut_segments, "chunk long, task long, segment binary, least long, most long")
    answers = segments.groupBy("task").applyInArrow(
        match_segments, "chunk long, digest binary, first long, last long, least long")
    told = keys.unionByName(answers, allowMissingColumns=True)
    return (by_chunk.cogroup(told.groupBy("chunk"))
            .applyInArrow(remove_told, "id long, kept binary, n_bytes long, removed array<struct<start:long,end:long>>")
            .withColumn("id", F.when(F.col("id") != -(2**63), F.col("id"))).withColumnRenamed("id", id_col))

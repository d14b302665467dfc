"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both tokenizations of a text cover the same bytes.  Offsets where a token of each ends cut
them into groups, and two tokens are linked if their byte ranges overlap.  How often an id
pair is linked in the whole corpus tells how well the pair belongs together, for example when
embeddings are carried over to another vocabulary.

Method: after both full tokenizations, shared ends before a token that opens with a space are
anchors.  They cut a text into windows of token ids, mostly single words.  What a window
aligns to depends on its ids alone, so a worker aligns each distinct window once and looks it
up afterwards.

Corpus-wide counts never leave Spark: each stretch of text becomes one written row (a block)
with its distinct id pairs, the pairs are summed over all blocks, and the sums come back to
the blocks that hold them.  So the shuffle carries distinct pairs, not every link.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolake.llm.known_pieces import KnownPieces, byte_level
from foliolake.llm.sentence_pieces import MARKER, pieces_of
from foliolake.llm.text_pieces import gather, slices
from foliolake.session import stage_table

BLOCK_BYTES = 2_000_000  # of text in a block, beyond its first text
KNOWN_WINDOWS = 120_000  # a worker's stores of aligned windows and of known words start anew beyond this many
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_characters() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def place_type(n_pairs: int) -> str:
    """Type of a block's link places: the shorter one where it is wide enough."""
    return "<u2" if n_pairs <= 1 << 16 else "<u4"


class TokenBytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, names: list[bytes]):
        self.data = np.frombuffer(b"".join(names), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(name) for name in names], dtype=np.int64)])
        self.widths = np.diff(self.starts)
        self.spaced = np.array([name.startswith(b" ") for name in names])

    def join(self, ids: np.ndarray) -> bytes:
        return gather(self.data, self.starts, ids).tobytes()


class Aligner:
    """Two vocabularies: A is byte-level BPE over a space and the text, B SentencePiece over the text."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.a_tokens, self.b_tokens = byte_level(byte_vocabulary), pieces_of(piece_model)
        self.a_known, self.b_known = (KnownPieces(tokens.encode, tokens.known.cut, KNOWN_WINDOWS)
                                      for tokens in (self.a_tokens, self.b_tokens))
        byte_of = byte_characters()
        self.a = TokenBytes([bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
                             for name in self.a_tokens.names])
        self.b = TokenBytes([bytes([int(name[3:5], 16)]) if single else name.replace(MARKER, " ").encode()
                             for name, single in zip(self.b_tokens.names, self.b_tokens.single_bytes)])
        self.n_ids = max(len(self.a.widths), len(self.b.widths))
        self.written = TokenBytes([b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.n_ids)])
        self.forget()

    def forget(self) -> None:
        """Start the store of aligned windows anew."""
        self.windows: dict[bytes, int] = defaultdict(count().__next__)  # a new key takes the next number
        self.groups: list[str] = []
        self.pairs: dict[int, int] = {}  # id pairs that occur in links, by which links are stored
        self.group_counts, self.links, self.link_starts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def tokens(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of every text in A and in B; none where either doesn't spell a space and the text."""
        spaced = pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ")
        none = np.zeros(0, np.uint32)
        for text, a, b in zip(spaced, self.a_known.texts(spaced, BLOCK_BYTES), self.b_known.texts(texts, BLOCK_BYTES)):
            spelt = text.as_buffer()
            same = len(spelt) > 1 and self.a.join(a) == spelt and self.b.join(b) == spelt
            yield (a, b) if same else (none, none)

    def block(self, texts: pa.Array, with_groups: bool) -> dict:
        """Alignment of a stretch of texts, with its id pairs numbered within it."""
        found = list(self.tokens(texts))
        a, b = (np.concatenate([pair[side] for pair in found]).astype(np.int64) for side in (0, 1))
        a_texts, b_texts = (np.cumsum([0] + [len(pair[side]) for pair in found]) for side in (0, 1))
        # Texts follow each other, so both sides keep to the same offsets throughout.
        a_ends, b_ends = np.cumsum(self.a.widths[a]), np.cumsum(self.b.widths[b])
        at = np.searchsorted(b_ends, a_ends)
        opens = np.zeros(len(a), bool)
        opens[:-1] = self.a.spaced[a[1:]]
        opens[a_texts[1:][a_texts[1:] > 0] - 1] = True
        anchors = np.flatnonzero(opens & (b_ends[at] == a_ends))
        a_cuts, b_cuts = np.concatenate([[0], anchors + 1]), np.concatenate([[0], at[anchors] + 1])
        windows = self.look_up(a, a_cuts, b, b_cuts)

        text_cuts = np.searchsorted(a_cuts, a_texts)
        links = gather(self.links, self.link_starts, windows)
        times = np.bincount(links, minlength=len(self.pairs))
        here = np.flatnonzero(times)
        places = (np.cumsum(times > 0) - 1).astype(place_type(len(here)))[links]
        n_groups, link_ends = (np.concatenate([[0], np.cumsum(x[windows])])[text_cuts]
                               for x in (self.group_counts, np.diff(self.link_starts)))
        spelt = [";".join([self.groups[w] for w in windows[x:y].tolist()]) for x, y in zip(text_cuts, text_cuts[1:])]
        return {
            "n_a": np.diff(a_texts), "n_b": np.diff(b_texts), "n_groups": np.diff(n_groups), "n_links": np.diff(link_ends),
            "groups": spelt if with_groups else [None] * len(spelt),
            "groups_sha256": [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in spelt],
            "links": [places[x:y].tobytes() for x, y in zip(link_ends, link_ends[1:])], "times": times[here],
            "pairs": np.fromiter(self.pairs, np.int64, len(self.pairs))[here]}

    def look_up(self, a: np.ndarray, a_cuts: np.ndarray, b: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
        """Store number of every window; windows not met before are aligned first."""
        if len(self.windows) > KNOWN_WINDOWS:
            self.forget()
        # A window's key: its A ids, a mark, its B ids.
        place = np.arange(len(a_cuts) - 1)
        keys = np.full(len(a) + len(b) + len(place), 0xFFFFFFFF, "<u4")
        keys[np.arange(len(a)) + np.repeat(b_cuts[:-1] + place, np.diff(a_cuts))] = a
        keys[np.arange(len(b)) + np.repeat(a_cuts[1:] + place + 1, np.diff(b_cuts))] = b
        keys = keys.tobytes()
        cuts = (4 * (a_cuts + b_cuts + np.arange(len(a_cuts)))).tolist()
        known, store = len(self.windows), self.windows
        numbers = np.fromiter((store[keys[x:y]] for x, y in zip(cuts, cuts[1:])), np.int64, len(place))
        if len(store) > known:
            first = np.zeros(len(store) - known, np.int64)
            new = np.flatnonzero(numbers >= known)[::-1]
            first[numbers[new] - known] = new
            self.align(gather(a, a_cuts, first), np.diff(a_cuts)[first], gather(b, b_cuts, first), np.diff(b_cuts)[first])
        return numbers

    def align(self, a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray) -> None:
        """Align windows that stand in a row and store their groups and links; a link is ``a << 32 | b``."""
        a_ends, b_ends = np.cumsum(self.a.widths[a]), np.cumsum(self.b.widths[b])
        # Between two neighbouring ends lies one token of each side: the byte ranges that overlap.
        ends = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        window_ends = a_ends[np.cumsum(a_sizes) - 1]
        self.link_starts = np.concatenate([self.link_starts, len(self.links) + np.searchsorted(ends, window_ends) + 1])
        distinct, places = np.unique(links, return_inverse=True)
        numbers = np.array([self.pairs.setdefault(pair, len(self.pairs)) for pair in distinct.tolist()], np.int64)
        self.links = np.concatenate([self.links, numbers[places]])
        # Each group reads as its A ids, then its B ids; what follows an id tells what ends there.
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_cuts, b_cuts = (np.concatenate([[0], np.searchsorted(side, shared) + 1]) for side in (a_ends, b_ends))
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))] = a
        written[np.arange(len(b)) + np.repeat(a_cuts[1:], np.diff(b_cuts))] = b
        written[a_cuts[1:] + b_cuts[:-1] - 1] += self.n_ids
        written[a_cuts[1:] + b_cuts[1:] - 1] += 2 * self.n_ids
        text = self.written.join(written).decode()
        cuts = np.concatenate([[0], np.searchsorted(shared, window_ends) + 1])
        at = np.concatenate([[0], np.cumsum(self.written.widths[written])])[a_cuts[cuts] + b_cuts[cuts]].tolist()
        self.groups += [text[x : y - 1] for x, y in zip(at, at[1:])]
        self.group_counts = np.concatenate([self.group_counts, np.diff(cuts)])


_aligners: dict[tuple[int, int], Aligner] = {}


def _aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """The aligner of two vocabularies, kept per worker."""
    key = hash(byte_vocabulary), hash(piece_model)
    if key not in _aligners:
        _aligners[key] = Aligner(byte_vocabulary, piece_model)
    return _aligners[key]


def align_blocks(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, id_col: str = "doc_id",
                 text_col: str = "text", with_groups: bool = False) -> DataFrame:
    """One row per block of texts: its documents' alignments and its distinct id pairs.

    Columns: ``block`` (a number of its own), ``docs`` (array of ``id, n_a, n_b, n_groups,
    n_links, groups, groups_sha256, links``; links are places in ``pairs``), ``pairs``
    (``a id << 32 | b id``) and ``times`` (their links in this block).
    Write it before using it more than once: block numbers hold within one run.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.spark_partition_id().alias("part"))
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(byte_vocabulary, piece_model), 0
        for batch in batches:
            at = 0
            for part in slices(batch["text"], BLOCK_BYTES):
                block = aligner.block(part, with_groups)
                members = pa.StructArray.from_arrays(
                    [batch["id"][at : at + len(part)], *(pa.array(block[m], pa.int64()) for m in MEASURES),
                     pa.array(block["groups"], pa.string()), pa.array(block["groups_sha256"], pa.string()),
                     pa.array(block["links"], pa.binary())],
                    ["id", *MEASURES, "groups", "groups_sha256", "links"])
                lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in
                         (members, pa.array(block["pairs"], pa.int64()), pa.array(block["times"], pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["part"][0].as_py() << 32 | number], pa.int64()), *lists],
                    ["block", "docs", "pairs", "times"])
                at, number = at + len(part), number + 1

    counts = ", ".join(f"{m}: bigint" for m in MEASURES)
    return texts.mapInArrow(run, f"block long, docs array<struct<id: {kind}, {counts}, groups: string, "
                                 "groups_sha256: string, links: binary>>, pairs array<long>, times array<long>")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, a_id, b_id, count, best`` over all blocks: links of each id pair in the whole corpus.

    ``best`` marks the pairs with the highest count of their B id, ties included.
    """
    counted = (blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
               .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("count")))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    return (counted.select("pair", F.shiftright("pair", 32).alias("a_id"), b_id.alias("b_id"), "count")
            .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))))


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, id_col: str = "doc_id",
                    text_col: str = "text", with_groups: bool = False) -> DataFrame:
    """Alignment of every row's text between two tokenizers, with the corpus-wide support of its links.

    Returns ``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups, groups_sha256``.
    ``groups`` reads ``a1,a2|b1;a3|b2,b3`` and is only filled with ``with_groups``; its
    checksum always is.  ``count_sum`` adds up the corpus-wide counts of the links' id pairs;
    ``n_best`` counts links whose pair is the most frequent of its B id.

    Null and empty texts, and texts that either tokenizer spells differently from a space and
    the text (such as those with a marker character), have no tokens: zeros and an empty
    checksum.  Null and repeated ids are passed through; other columns are left out.  A worker
    holds one block of texts, or one longer text, with its tokens.
    """
    blocks = stage_table(align_blocks(docs, byte_vocabulary, piece_model, id_col, text_col, with_groups), "alignments")
    kind = blocks.schema["docs"].dataType.elementType["id"].dataType.simpleString()
    held = blocks.select(F.col("block").alias("owner"), F.posexplode("pairs").alias("place", "pair"))
    support = held.join(pair_counts(blocks), "pair").select("owner", "place", "count", "best")
    results = ["n_best", "count_sum", "groups", "groups_sha256"]

    def add_up(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        counts, best = np.zeros(len(right), np.int64), np.zeros(len(right), np.int64)
        place = right["place"].to_numpy()
        counts[place], best[place] = right["count"].to_numpy(), right["best"].to_numpy()
        members = left["docs"].combine_chunks().flatten()
        links = [np.frombuffer(x.as_buffer(), place_type(len(right))) for x in members.field("links")]
        sums = [pa.array([int(x[at].sum()) for at in links], pa.int64()) for x in (best, counts)]
        return pa.Table.from_arrays([*(members.field(name) for name in ["id", *MEASURES]), *sums,
                                     members.field("groups"), members.field("groups_sha256")], ["id", *MEASURES, *results])

    measures = ", ".join(f"{m} long" for m in [*MEASURES, "n_best", "count_sum"])
    return (blocks.select("block", "docs").groupBy("block").cogroup(support.groupBy("owner"))
            .applyInArrow(add_up, f"id {kind}, {measures}, groups string, groups_sha256 string")
            .withColumnRenamed("id", id_col))

"""SentencePiece encoding and decoding that segments every distinct marked word once.

The library writes a marker for each space and one before the text.  Where no piece of the
vocabulary has a marker after another character, pieces never reach from a word into the next
marker, so a text has the pieces of its marked words (a run of markers and the characters up
to the next), joined by position.  Each stretch of text has a table of its distinct marked
words; only those that the worker has not met go through the library.  The table is kept
where the text is, so nothing is shuffled.  Vocabularies with pieces across markers are
recognised, and their texts are encoded whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.llm.known_pieces import KnownPieces, places_of, strings

MARKER = "▁"
SLICE_BYTES = 4_000_000  # of text that is encoded at a time
KNOWN_WORDS = 600_000  # a worker's table of known words starts anew beyond this many
DECODED_IDS = 100_000  # ids that the library decodes at a time


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct marked words without their last marker, the word at every place, and each text's first place.

    Markers are written as spaces.  Nulls and empty texts have no words.
    """
    texts = pc.replace_substring(pc.fill_null(texts, ""), MARKER, " ")
    parts = pc.split_pattern(texts, " ")
    starts = places_of(parts)
    words = parts.flatten()
    # A word ends where characters stand after its markers, or the text ends.
    ends = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends[starts[1:] - 1] = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
    count = np.concatenate([[0], np.cumsum(ends)])
    at = np.flatnonzero(ends)
    first = np.zeros(len(words), np.int64)
    first[starts[:-1]] = starts[:-1]
    before = np.maximum(np.concatenate([[-1], at])[:-1] + 1, np.maximum.accumulate(first)[at])
    words = words.take(pa.array(at))
    if (at > before).any():
        words = pc.binary_join_element_wise(pc.binary_repeat(" ", pa.array(at - before)), words, "")
    distinct = words.dictionary_encode()
    return distinct.dictionary, distinct.indices.to_numpy(zero_copy_only=False).astype(np.int64), count[starts]


def whole_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Every text as a single piece."""
    return pc.fill_null(texts, ""), np.arange(len(texts)), np.arange(len(texts) + 1)


class Pieces:
    """A SentencePiece model and the marked words that this worker has met."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.marked = np.array([name.startswith(MARKER) for name in self.names])
        self.single_bytes = np.array([self.library.is_byte(i) for i in range(len(self.names))])
        # Each space must count and the text must open with a marker, as an identity normalizer does.
        plain = self.library.encode("a  b ", out_type=str)
        splits = (not any(MARKER in name.lstrip(MARKER) for name in self.names)
                  and "".join(plain) == f"{MARKER}a{MARKER}{MARKER}b{MARKER}")
        self.splits = splits
        self.known = KnownPieces(self.encode, marked_words if splits else whole_texts, KNOWN_WORDS)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and starts of texts; for a split text an empty word stands for a lone marker."""
        ids = self.library.encode(strings(words), num_threads=1)
        if self.splits and len(words):
            for i in np.flatnonzero(pc.equal(words, "").to_numpy(zero_copy_only=False)):
                ids[i] = [self.library.piece_to_id(MARKER)]
        return (np.fromiter(chain.from_iterable(ids), np.uint32),
                np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]))

    def decode(self, ids: np.ndarray) -> str:
        """The library's text for ``ids``, decoded in stretches that no character lies across."""
        if len(ids) <= DECODED_IDS:
            return self.library.decode(ids.tolist())
        whole = ~self.single_bytes[ids]
        cuts = np.flatnonzero(whole[1:] & whole[:-1]) + 1
        cuts = np.unique(cuts[np.searchsorted(cuts, np.arange(DECODED_IDS, len(ids), DECODED_IDS)).clip(max=len(cuts) - 1)]
                         ) if len(cuts) else cuts
        parts = [self.library.decode(part.tolist()) for part in np.split(ids, cuts)]
        # The library drops the marker that opens what it decodes.
        return parts[0] + "".join(" " * int(self.marked[ids[at]]) + part for at, part in zip(cuts, parts[1:]))


_models: dict[int, Pieces] = {}


def pieces_of(model: bytes) -> Pieces:
    """The loaded model with its known words, kept per worker."""
    key = hash(model)
    if key not in _models:
        _models[key] = Pieces(model)
    return _models[key]


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, tokens`` (array of ids) for every row, as the sentencepiece library encodes its text.

    ``model`` is the content of a model file.  There are no begin or end ids and no sampling.
    A null text is empty and has no tokens; ids are passed through, null and repeated ones
    too; other columns are left out.  A worker holds a whole text and its tokens at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces_of(model).known
        for batch in batches:
            at, held, size = 0, [], 0
            for i, found in enumerate(known.texts(batch["text"], SLICE_BYTES), 1):
                held.append(found)
                size += len(found)
                if size > 1_000_000 or i == batch.num_rows:
                    starts = np.cumsum([0] + [len(x) for x in held], dtype=np.int32)
                    tokens = pa.ListArray.from_arrays(starts, pa.array(np.concatenate(held).astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([batch["id"][at:i], tokens], ["id", "tokens"])
                    at, held, size = i, [], 0

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, tokens array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: bytes, tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with ``decoded``: the library's text for the ids in ``tokens_col``; null without a list."""
    @F.pandas_udf("string")
    def text(tokens):
        pieces = pieces_of(model)
        return tokens.map(lambda ids: None if ids is None else pieces.decode(np.asarray(ids)))

    text.__annotations__ = {}
    return encoded.withColumn("decoded", text(F.col(tokens_col)))

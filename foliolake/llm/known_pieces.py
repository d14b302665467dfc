"""Tokenize repeated words once: distinct pieces of a stretch of text, and a store of known ones.

A tokenizer whose tokens never reach across a cut between two pieces gives a text the
tokens of its pieces, joined by position.  Most pieces of a text are words that came
before, so a worker keeps the ids of short pieces from one stretch, batch and task to
the next, up to a bound.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foliolake.llm.text_pieces import BLANK_RUN, gather, slices

# Encodes an array of texts into flat ids and each text's first place among them (one more at the end).
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Cuts texts into distinct pieces, the piece number at every place, and each text's first place.
Cut = Callable[[pa.Array], tuple[pa.Array, np.ndarray, np.ndarray]]

KNOWN_PIECES = 1_200_000  # a store starts anew beyond this many
SHORT_BYTES = 48  # longer pieces are not kept


def strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def places_of(lists: pa.Array) -> np.ndarray:
    """First place of every list once all are joined, with the total at the end."""
    return np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])


class KnownPieces:
    """Token ids of the pieces that a worker has met."""

    def __init__(self, encode: Encode, cut: Cut, limit: int = KNOWN_PIECES):
        self.encode, self.cut, self.limit = encode, cut, limit
        self.forget()

    def forget(self) -> None:
        self.pieces = pa.array([], pa.string())
        self.flat, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids, their starts, and which stretch between two starts belongs to each piece."""
        if len(self.pieces) > self.limit:
            self.forget()
        at = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(pc.is_null(at))
        at = pc.fill_null(at, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        if not len(new):
            return self.flat, self.starts, at
        at[at < 0] = len(self.pieces) + np.arange(len(new))
        ids, starts = self.encode(new)
        flat = np.concatenate([self.flat, ids.astype(np.uint32)])
        all_starts = np.concatenate([self.starts, starts[1:] + self.starts[-1]])
        short = np.flatnonzero(pc.less_equal(pc.binary_length(new), SHORT_BYTES).to_numpy(zero_copy_only=False))
        if len(short) == len(new):
            self.flat, self.starts = flat, all_starts
        else:
            self.flat = np.concatenate([self.flat, gather(ids.astype(np.uint32), starts, short)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.diff(starts)[short])])
        self.pieces = pa.concat_arrays([self.pieces, new.take(pa.array(short))])
        return flat, all_starts, at

    def texts(self, texts: pa.Array, slice_bytes: int) -> Iterator[np.ndarray]:
        """Token ids of every text; memory follows the longest text and ``slice_bytes``."""
        pa.default_memory_pool().release_unused()  # a reused worker can still hold memory of earlier tasks
        for part in slices(texts, slice_bytes):
            pieces, numbers, starts = self.cut(part)
            flat, at, known = self.look_up(pieces)
            places = known[numbers]
            for a, b in zip(starts[:-1], starts[1:]):
                yield gather(flat, at, places[a:b])


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut before every space, for byte-level BPE: its split pattern never runs from a word into a space.

    Texts with a space between blanks, or at their end, stay whole, as runs of blanks are
    split by what follows them.  Nulls count as empty texts.
    """
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, BLANK_RUN)
    parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    starts = places_of(parts)
    words = parts.flatten()
    later = words.dictionary_encode()
    first = pc.if_else(whole, texts, words.take(pa.array(starts[:-1]))).dictionary_encode()
    numbers = later.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    numbers[starts[:-1]] = first.indices.to_numpy(zero_copy_only=False) + len(later.dictionary)
    marked = pc.binary_join_element_wise("", later.dictionary, " ")
    return pa.concat_arrays([marked, first.dictionary]), numbers, starts


_JOINED = 500  # words to a text
_INK = BLANK_RUN.partition(" ")[0].replace("[", "[^", 1)  # any character but a blank
_PLAIN_WORD = rf"(?s)\A {_INK}(?:.*{_INK})?\z"


class ByteLevel:
    """A byte-level BPE vocabulary in the tokenizers library's format."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        names = self.tokenizer.get_vocab()
        self.names = [""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.names[number] = name
        self.widths = np.array([len(name) for name in self.names], np.int64)  # one character for each byte
        self.known = KnownPieces(self.encode, spaced_words)

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and starts of texts that are encoded on their own.

        Words keep their tokens when they stand in a row, and long texts encode faster than
        many short ones, so words are joined; pieces with blanks at an end go alone.
        """
        alone = ~pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(zero_copy_only=False)
        order = np.argsort(alone, kind="stable")
        ordered = strings(pieces.take(pa.array(order)))
        n = len(ordered) - int(alone.sum())
        texts = ["".join(ordered[a : min(a + _JOINED, n)]) for a in range(0, n, _JOINED)] + ordered[n:]
        flat = [np.zeros(0, np.uint32)]
        for a in range(0, len(texts), 2000):
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts[a : a + 2000], add_special_tokens=False)]
            flat.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        flat = np.concatenate(flat)
        # Tokens and pieces cover the same bytes, so byte counts tell where pieces start.
        sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        starts = np.searchsorted(np.cumsum(self.widths[flat]), ends, "right")
        back = np.argsort(order)
        return gather(flat, starts, back), np.concatenate([[0], np.cumsum(np.diff(starts)[back])])


_byte_levels: dict[int, ByteLevel] = {}


def byte_level(vocabulary: str) -> ByteLevel:
    """The parsed vocabulary with its known pieces, kept per worker."""
    key = hash(vocabulary)
    if key not in _byte_levels:
        _byte_levels[key] = ByteLevel(vocabulary)
    return _byte_levels[key]

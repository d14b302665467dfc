"""Cut texts at spaces so that repeated words are tokenized once per batch.

Byte-level BPE works inside the matches of its split pattern.  A match never runs
from a word into the following space, so the piece from one space up to the next
tokenizes alike wherever it stands, except inside runs of blanks; texts with such
runs stay in one piece.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space between blanks, or between a blank and the end of the text.
_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
BLANK_RUN = rf"{_BLANK} (?:{_BLANK}|\z)"

SLICE_BYTES = 2_000_000  # of text that is tokenized at a time


def cut(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces, the piece number at every place, and each text's first place.

    The pieces of a text joined give the text; nulls count as empty texts.
    """
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, BLANK_RUN)
    parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
    words = parts.flatten()
    later = words.dictionary_encode()
    first = pc.if_else(whole, texts, words.take(pa.array(starts[:-1]))).dictionary_encode()
    numbers = later.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    numbers[starts[:-1]] = first.indices.to_numpy(zero_copy_only=False) + len(later.dictionary)
    return [" " + w for w in later.dictionary.to_pylist()] + first.dictionary.to_pylist(), numbers, starts


def gather(flat: np.ndarray, starts: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """Join the stretches ``flat[starts[i]:starts[i + 1]]`` for every i in ``picked``."""
    sizes = starts[picked + 1] - starts[picked]
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.arange(ends[-1]) + np.repeat(starts[picked] - (ends - sizes), sizes)]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[pa.Array]:
    """Consecutive texts in stretches of at most ``size`` bytes beyond their first text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return [texts[a:b] for a, b in pairwise(cuts) if b > a]


def encode_texts(texts: pa.Array, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 slice_bytes: int = SLICE_BYTES):
    """Yield the token ids of every text; ``encode`` gives flat ids and starts of a list of pieces.

    Memory follows the longest text and ``slice_bytes``, not the number of texts.
    """
    pa.default_memory_pool().release_unused()  # a reused worker can still hold memory of earlier tasks
    for part in slices(texts, slice_bytes):
        pieces, numbers, starts = cut(part)
        flat, at = encode(pieces)
        del pieces
        for a, b in zip(starts[:-1], starts[1:]):
            yield gather(flat, at, numbers[a:b])

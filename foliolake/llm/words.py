"""Words of a batch of texts, compared in bulk instead of one by one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _table(breaks: str) -> bytes:
    """Byte map: A-Z to lower case, line breaks for ``breaks``, spaces for other non-word bytes.

    Digits, letters and every byte of non-ASCII characters belong to words.
    """
    table = bytearray(b" " * 48 + bytes(range(48, 58)) + b" " * 7 + bytes(range(97, 123)) + b" " * 6
                      + bytes(range(97, 123)) + b" " * 5 + bytes(range(128, 256)))
    for b in breaks.encode():
        table[b] = 10
    return bytes(table)


def fold(texts: pa.Array, breaks: str = "") -> pa.Array:
    """Texts with only lower-case words, spaces and line breaks left; nulls become empty."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = b"" if data is None else data.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes()
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(np.ascontiguousarray(offsets - offsets[0])), pa.py_buffer(data.translate(_table(breaks))))


def split(folded: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in a row, and where each text's words start."""
    parts = pc.ascii_split_whitespace(folded)
    words = parts.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    count = np.concatenate([[0], np.cumsum(real)])
    return words.filter(pa.array(real)), count[np.concatenate([[0], ends])]


def numbers(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Place of every word in ``vocabulary``, -1 for others."""
    return pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)

"""Text quality from how well a text compresses with good and with bad examples at hand.

Two zstandard dictionaries are built from labelled text.  A text that shares its
phrasing with the good examples shrinks more with their dictionary, and one full of
markup or shouting more with the other.  The normalised size difference, with the
size itself for endless repetition, is calibrated to a probability on labelled texts
that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.llm.labelled import labelled_texts

# Training reads at most this many labelled texts per class, of at most this many
# characters each, to the driver; scoring covers whole texts of any size.
DICTIONARY_TEXTS = 1500
CALIBRATION_TEXTS = 3000
DICTIONARY_BYTES = 112 * 1024
# Every block starts from the dictionary, so a long text does not outgrow it.
BLOCK_BYTES = 2048
LEVEL = 3


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


def build_dictionary(texts: list[bytes]) -> bytes:
    """Dictionary of up to ``DICTIONARY_BYTES``; few texts are taken as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [b for t in texts for b in _blocks(t)]).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


@dataclass
class QualityModel:
    """The two dictionaries and the calibration; ``rate`` is the score if it was not fitted."""

    good: bytes
    bad: bytes
    rate: float
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_compressors": []}  # they are made anew in each process

    def measures(self, texts: list[bytes]) -> np.ndarray:
        """Size difference, density and shortness of every text, with their products."""
        if not self._compressors:
            self._compressors = [zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                write_content_size=False, write_dict_id=False) for d in (self.good, self.bad)]
        sizes = np.array([[1 + sum(len(c.compress(b)) for b in _blocks(t)) for c in self._compressors] + [1 + len(t)]
                          for t in texts], float).reshape(-1, 3)
        difference = np.log(sizes[:, 1] / sizes[:, 0])
        density = np.log(sizes[:, :2].min(1) / sizes[:, 2])
        short = 1 / np.sqrt(sizes[:, 2])
        return np.column_stack([difference, density, short, difference**2, density**2,
                                difference * density, difference * short])

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        if self.weights is None:
            return np.full(len(texts), self.rate)
        inputs = (self.measures(texts) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + inputs @ self.weights[1:], -50, 50)))

    def calibrate(self, texts: list[bytes], good: np.ndarray, ridge: float = 1e-3) -> None:
        """Logistic regression of the labels on the measures (Newton steps)."""
        measures = self.measures(texts)
        self.centre, self.scale = measures.mean(0), measures.std(0) + 1e-9
        inputs = np.column_stack([np.ones(len(texts)), (measures - self.centre) / self.scale])
        weights = np.zeros(inputs.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
            slope = inputs.T @ (p - good) / len(good) + ridge * weights
            curve = (inputs * (p * (1 - p))[:, None]).T @ inputs / len(good) + ridge * np.eye(len(weights))
            weights -= np.linalg.solve(curve, slope)
        self.weights = weights


def fit_texts(good: list[bytes], bad: list[bytes]) -> QualityModel:
    """Dictionaries from the first half (at most ``DICTIONARY_TEXTS``), calibration on the rest.

    With fewer than four texts of a kind nothing is fitted and every text scores the
    smoothed share of good ones.
    """
    rate = (len(good) + 1) / (len(good) + len(bad) + 2)
    if min(len(good), len(bad)) < 4:
        return QualityModel(b"", b"", rate)
    cut = [min(DICTIONARY_TEXTS, len(texts) // 2) for texts in (good, bad)]
    model = QualityModel(build_dictionary(good[: cut[0]]), build_dictionary(bad[: cut[1]]), rate)
    rest = good[cut[0] :], bad[cut[1] :]
    model.calibrate(rest[0] + rest[1], np.repeat([1.0, 0.0], [len(rest[0]), len(rest[1])]))
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", per_class: int = DICTIONARY_TEXTS + CALIBRATION_TEXTS) -> QualityModel:
    """Fit on a bounded sample of labelled documents (label 1: good, 0: bad).

    At most ``per_class`` of each label; see ``labelled_texts`` for which.  With fewer than
    four texts of a kind, label more before using the scores: they all equal the base rate.
    """
    sample = labelled_texts(docs, labels, label_col, per_class, id_col, text_col)
    good, bad = ([text.encode() for text, label in sample if label == kind] for kind in (1, 0))
    return fit_texts(good, bad)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row: the probability that its whole text is good.

    A null text scores like the empty one.  Ids are passed through, null and repeated
    ones too; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [(t or "").encode() for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(model.score(texts))], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)

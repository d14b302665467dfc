"""Toxicity of documents and of the sentences that cause it.

Labels exist per document only, so training is multiple-instance learning: each
sentence gets a probability from its words, and a document is toxic if at least one
sentence is (noisy-or, ``1 - prod(1 - p)``).  Fitting the document labels teaches the
sentence scores, which then point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.llm import words as w
from foliolake.llm.labelled import labelled_texts

SENTENCE_ENDS = ".!?\n"
# Training reads at most this many labelled documents per class, of at most this many
# characters each, to the driver; the fitted model then scores whole texts of any size.
SAMPLE_PER_CLASS = 3000
SLICE = 300  # training texts that are split into words at a time


@dataclass
class ToxicityModel:
    """Feature weights, and the log-odds that they are added to."""

    vocabulary: list[str]
    weights: np.ndarray
    bias: float
    base_rate: float | None = None  # of a model that learned from labels of one kind: what every text scores

    def sentences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every sentence in a row, and where each text's sentences start."""
        place, sentence, starts = _sentence_words(texts, pa.array(self.vocabulary, pa.large_string()))
        if self.base_rate is not None:
            odds = np.full(starts[-1], -50.0)
            odds[starts[:-1]] = np.log(self.base_rate / (1 - self.base_rate))
            return odds, starts
        return _log_odds(self.bias, self.weights, place, sentence, starts[-1]), starts


def _log_odds(bias: float, weights: np.ndarray, place: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
    """Sentences without a known feature cannot be toxic, so long clean texts gather no score."""
    known = np.bincount(sentence, minlength=count) > 0
    return np.where(known, bias + np.bincount(sentence, weights[place], count), -50.0)


def _sentence_words(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Known features by place in ``vocabulary``, once per sentence; their sentences; each text's first sentence."""
    parts = pc.split_pattern(w.fold(texts, SENTENCE_ENDS), "\n")
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    words, at = w.split(parts.flatten())
    sentence = np.repeat(np.arange(len(at) - 1), np.diff(at))
    found = []
    for features in _features(words):
        place = w.numbers(features, vocabulary)
        found.append(sentence[place >= 0] * len(vocabulary) + place[place >= 0])
    once = np.unique(np.concatenate(found))
    return once % max(1, len(vocabulary)), once // max(1, len(vocabulary)), starts


def _features(words: pa.Array) -> list[pa.Array]:
    """Whole words and their beginnings, which inflected and compound forms share."""
    return [words, pc.utf8_slice_codeunits(words, 0, 5), pc.utf8_slice_codeunits(words, 0, 4)]


def _noisy_or(logits: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """-log(1 - p) of every text; every text has at least one sentence."""
    return np.add.reduceat(np.logaddexp(0, logits), starts[:-1])


def _text_counts(texts: pa.Array, toxic: np.ndarray) -> pa.Table:
    """In how many texts, and in how many toxic ones, each feature occurs."""
    words, at = w.split(w.fold(texts))
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    coded = pa.chunked_array(_features(words)).combine_chunks().dictionary_encode()
    seen = np.unique(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(texts) + np.tile(owner, 3))
    feature, size = seen // len(texts), len(coded.dictionary)
    return pa.table({"feature": coded.dictionary, "n": np.bincount(feature, minlength=size),
                     "positive": np.bincount(feature, toxic[seen % len(texts)], size)})


def fit_texts(texts: list[str], toxic: np.ndarray, steps: int = 200, min_docs: int = 5,
              min_score: float = 3.0) -> ToxicityModel:
    """Fit word weights to document labels by gradient steps on the noisy-or likelihood.

    Only features of at least ``min_docs`` texts whose share among toxic texts exceeds
    that among the others by ``min_score`` standard errors get a weight.  With labels
    of one kind only, every text scores the smoothed base rate.
    """
    toxic = np.asarray(toxic, float)
    rate = (toxic.sum() + 1) / (len(toxic) + 2)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel([""], np.zeros(1), 0.0, float(rate))
    slices = [(a, pa.array(texts[a : a + SLICE], pa.large_string())) for a in range(0, len(texts), SLICE)]
    counted = pa.concat_tables([_text_counts(part, toxic[a : a + SLICE]) for a, part in slices])
    counted = counted.group_by("feature").aggregate([("n", "sum"), ("positive", "sum")])
    n, positive = counted["n_sum"].to_numpy(), counted["positive_sum"].to_numpy()
    share, other = positive / toxic.sum(), (n - positive) / (len(toxic) - toxic.sum())
    mean = n / len(toxic)
    error = np.sqrt(mean * (1 - mean) * (1 / toxic.sum() + 1 / (len(toxic) - toxic.sum()))) + 1e-9
    chosen = np.flatnonzero((n >= min_docs) & (share - other > min_score * error))
    vocabulary = counted["feature"].combine_chunks().take(pa.array(chosen))
    places, sentences, starts = [], [], np.zeros(1, np.int64)
    for _, part in slices:
        place, sentence, at = _sentence_words(part, vocabulary)
        places.append(place)
        sentences.append(sentence + starts[-1])
        starts = np.concatenate([starts, at[1:] + starts[-1]])
    place, sentence = np.concatenate(places), np.concatenate(sentences)
    size = np.diff(starts)
    weights, bias = np.zeros(max(1, len(vocabulary))), -4.0
    square, square_bias = np.full(len(weights), 1e-8), 1e-8
    balance = np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    for _ in range(steps):
        logits = _log_odds(bias, weights, place, sentence, starts[-1])
        total = _noisy_or(logits, starts)
        slope = np.where(toxic > 0, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0) * balance
        per_sentence = np.repeat(slope, size) / (1 + np.exp(-logits))
        step = np.bincount(place, per_sentence[sentence], len(weights)) + 2e-5 * weights
        square = square + step**2
        square_bias += per_sentence.sum() ** 2
        weights -= 0.3 * step / np.sqrt(square)
        bias -= 0.3 * per_sentence.sum() / np.sqrt(square_bias)
    return ToxicityModel(vocabulary.to_pylist() or [""], weights, float(bias))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` documents of each label; see ``labelled_texts`` for which."""
    sample = labelled_texts(docs, labels, label_col, per_class, id_col, text_col)
    return fit_texts([text for text, _ in sample], np.array([label for _, label in sample]))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = 0.5) -> DataFrame:
    """``id_col, score, sentences`` for every row of ``docs``.

    ``score`` is the noisy-or over all sentences of the whole text.  ``sentences``
    holds ``(number, score)`` of those that reach ``threshold`` on their own, counted
    from 0 between the characters ``SENTENCE_ENDS``.  A null or empty text has one
    sentence without words.  Ids are passed through, null and repeated ones too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                logits, starts = model.sentences(part["text"])
                p = 1 / (1 + np.exp(-logits))
                hit = np.flatnonzero(p >= threshold)
                text = np.searchsorted(starts, hit, "right") - 1
                sentences = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(hit, starts), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(hit - starts[text], pa.int32()), pa.array(p[hit])], ["number", "score"]))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(-np.expm1(-_noisy_or(logits, starts))), sentences], ["id", "score", "sentences"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(run, f"id {kind}, score double, sentences array<struct<number:int,score:double>>")
            .withColumnRenamed("id", id_col))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose text scores under ``threshold``; all columns stay.

    Each row travels to the model once, as it is.  Scores are those of ``score``.
    """
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                yield part.filter(pa.array(-np.expm1(-_noisy_or(*model.sentences(part.column(place)))) < threshold))

    return docs.mapInArrow(run, docs.schema)

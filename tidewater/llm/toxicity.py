"""Toxicity by multiple-instance learning: document labels train a sentence model.

A sentence is toxic with probability ``sigmoid(bias + sum of its word weights)``.
A document is toxic if any sentence is (noisy-or), so document labels are
enough to learn which words, and then which sentences, make the difference.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most labelled documents that a model is fitted on; a hash of the id picks them if there are more.
MAX_LABELLED = 10_000
BUCKETS = 2**18
#: Features of fewer labelled sentences get no weight.
MIN_SENTENCES = 5
#: Sentences less likely toxic than this count as background.
BACKGROUND = 0.01
CACHED_WORDS = 2**17
FOLDS = 4
THRESHOLD = 0.3

# Lower-case letters and digits stay, sentence ends become line feeds and other ASCII characters blanks.
_CHARS = bytes(c if c >= 128 or chr(c).isalnum() else 10 if chr(c) in ".!?\n" else 32
               for c in (ord(chr(i).lower()) if i < 128 else i for i in range(256)))
_SENTENCE = re.compile(r"[^.!?\n]+")


def features(word: bytes) -> list[int]:
    """Buckets of a word and of its first four, five and six bytes, which inflected forms share."""
    return [zlib.crc32(f) & (BUCKETS - 1) for f in (b"=" + word, word[:4], word[:5], word[:6])]


class Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Weights(dict):
    """Summed feature weights of words, remembered up to a bound."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = weight = float(self.model.weights[features(word)].sum())
        return weight


def sentence_words(texts: list[str | None], values: dict, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The value of each distinct word of each sentence, words per sentence and sentences per text.

    Every text has a sentence at least, if only an empty one.
    """
    split = [[set(s.split()) for s in (t or "").encode("utf-8", "replace").translate(_CHARS).split(b"\n")]
             for t in texts]
    split = [[s for s in doc if s] or [set()] for doc in split]
    lengths = np.fromiter((len(s) for doc in split for s in doc), np.int64)
    words = chain.from_iterable(chain.from_iterable(split))
    return (np.fromiter(map(values.__getitem__, words), kind, int(lengths.sum())), lengths,
            np.fromiter(map(len, split), np.int64, len(split)))


def _sum_by(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs; an empty run sums to 0."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


class Model:
    """Word weights and a bias, small enough to send to every task."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def sentences(self, weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Evidence of each sentence, ``-log(1 - probability)``, from the weights of its words."""
        return np.logaddexp(0.0, self.bias + _sum_by(weights, lengths))

    def documents(self, weights: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Noisy-or over the sentences that stand out; the others count by their mean, so long texts gather no chance."""
        evidence = self.sentences(weights, lengths)
        return -np.expm1(-_sum_by(evidence * shares(evidence, counts), counts))


def shares(evidence: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How much each sentence counts in its document: wholly if it stands out, else as part of the mean of such sentences."""
    background = evidence < BACKGROUND
    return np.where(background, np.repeat(1 / np.maximum(_sum_by(background, counts), 1), counts), 1.0)


def fit(texts: list[str | None], labels: np.ndarray, steps: int = 150, rate: float = 0.3,
        sparsity: float = 1.0) -> Model:
    """Maximum likelihood with an L1 penalty, by proximal steps scaled per weight.

    Each step looks at every fourth document, the next one at the following ones.

    Without both labels there is nothing to tell apart; the score is then near 0 or 1 for every text.
    """
    labels = np.asarray(labels, np.float64)
    weights = np.zeros(BUCKETS)
    toxic = float(labels.mean()) if len(labels) else 0.0
    if not 0 < toxic < 1:
        return Model(weights, 30.0 if toxic else -30.0)
    numbers = Numbers()
    # A few texts at a time: split texts take many times the memory of their word numbers.
    found = [sentence_words(texts[i:i + 256], numbers, np.int32) for i in range(0, len(texts), 256)]
    words, lengths, counts = (np.concatenate(part) for part in zip(*found))
    parts = np.array([features(w) for w in numbers] or np.zeros((0, 4)), np.int32).reshape(-1, 4)
    seen = np.bincount(words, minlength=len(numbers))
    common = np.bincount(parts.ravel(), np.repeat(seen, 4), BUCKETS) >= MIN_SENTENCES
    bias = float(np.log(toxic / counts.mean()))
    batches = []
    for turn in range(FOLDS):
        chosen = np.arange(len(counts)) % FOLDS == turn
        sentences = np.repeat(chosen, counts)
        batches.append((words[np.repeat(sentences, lengths)], lengths[sentences], counts[chosen], labels[chosen]))
    square, square_bias = np.full(BUCKETS, 1e-8), 1e-8
    for turn in range(steps):
        words, lengths, counts, truth = batches[turn % FOLDS]
        z = bias + _sum_by(weights[parts].sum(axis=1)[words], lengths)
        evidence = np.logaddexp(0.0, z)
        share = shares(evidence, counts)
        evidence = _sum_by(evidence * share, counts)
        # Derivative of the log likelihood by a document's evidence.
        pull = np.where(truth > 0, 1 / np.expm1(np.clip(evidence, 1e-6, 500)), -1.0)
        slope = FOLDS * np.repeat(pull, counts) * share / (1 + np.exp(-np.clip(z, -500, 500)))
        by_word = np.bincount(words, np.repeat(slope, lengths), len(numbers))
        gradient = np.bincount(parts.ravel(), np.repeat(by_word, 4), BUCKETS) * common
        square, square_bias = 0.9 * square + 0.1 * gradient**2, 0.9 * square_bias + 0.1 * slope.sum() ** 2
        step = rate / np.sqrt(square + sparsity**2)
        weights = weights + step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        bias += rate * slope.sum() / np.sqrt(square_bias)
        rate *= 0.98
    return Model(weights.astype(np.float32), bias)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> Model:
    """Fit a model on the documents that ``labels`` names, at most ``max_labelled`` of them.

    Those that come first by a hash of their id take part, the same in every run.
    Rows with a NULL id or label are ignored.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label")).dropna()
    known = F.broadcast(known.orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled))

    rows = (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).join(known, "id")
            .select("text", "label").toArrow())
    return fit(rows["text"].to_pylist(), np.array(rows["label"].to_pylist()))


def score(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score``, ``predicted`` and ``offending`` to every row.

    ``offending`` holds the character spans and scores of the sentences whose own
    probability reaches the threshold, in text order, for documents predicted
    toxic. NULL and empty texts are scored as one sentence without words.
    Columns of ``docs`` named like the new ones are replaced.
    """
    rest = [c for c in docs.columns if c.lower() not in ("score", "predicted", "offending")]
    # The text goes to the workers once: with the other columns, or behind them if it is to be replaced.
    place = rest.index(text_col) if text_col in rest else len(rest)
    spans = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = Weights(model)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = part.column(place).to_pylist()
                scores = model.documents(*sentence_words(texts, weights, np.float64))
                toxic = scores >= threshold
                found = [_offending(t or "", model, weights, threshold) if bad else [] for t, bad in zip(texts, toxic)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(rest)], pa.array(scores), pa.array(toxic.astype(np.int32)), pa.array(found, spans)],
                    [*part.schema.names[:len(rest)], "score", "predicted", "offending"])

    own = docs.select(*[F.col(f"`{c}`") for c in rest])
    sent = own if place < len(rest) else docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text_col}`").alias("__text"))
    added = T.StructType.fromDDL("score double, predicted int, offending array<struct<begin: int, end: int, score: double>>")
    schema = T.StructType([*own.schema.fields, *added.fields])
    return sent.mapInArrow(add, schema)


def _offending(text: str, model: Model, weights: Weights, threshold: float) -> list[dict]:
    found = list(_SENTENCE.finditer(text))
    values, lengths, _ = sentence_words([m[0] for m in found], weights, np.float64)
    chances = -np.expm1(-model.sentences(values, lengths))
    return [{"begin": m.start(), "end": m.end(), "score": float(p)} for m, p in zip(found, chances) if p >= threshold]


def held_out(id_col: str, folds: int, fold: int = 2) -> Column:
    """Whether the checksum of an id puts its row into the fold kept for testing."""
    return F.crc32(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).cast("binary")) % folds == fold

"""Score how well a document serves as training text.

Words get vectors by random indexing: each word has a fixed sparse random pattern,
and a word's vector is the sum of the patterns found around it in the sample.  A
document is the mean and the spread of its words' vectors; a network with one hidden
layer turns that into a score, and one temperature, fitted on documents the network
did not see, makes the scores honest probabilities.

The model is fitted on at most ``SAMPLE_ROWS`` labelled documents and has a fixed
size, so it is sent to every task.  Scoring reads every text once, without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from ordersmith.llm.labels import labelled_sample
from ordersmith.llm.texts import text_slices, with_text_columns

SAMPLE_ROWS = 20_000
SAMPLE_PARTS = 8
VOCABULARY = 20_000
DIMENSIONS = 48
PATTERN_ENTRIES = 4
WINDOW = 2
HIDDEN = 32
EPOCHS = 30
_TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Stand-ins for words outside the vocabulary, by their form, and for a word that repeats the one before.
SHAPES = ("<lower>", "<upper>", "<title>", "<mixed>", "<number>", "<sign>", "<again>")


def _shape(token: str) -> int:
    if not token[0].isalnum():
        return 5
    if any(c.isdigit() for c in token):
        return 4
    return 0 if token.islower() else 1 if token.isupper() and len(token) > 1 else 2 if token.istitle() else 3


class _Numbers(dict):
    """Number of each token; one outside the vocabulary has that of its form."""

    def __missing__(self, token: str) -> int:
        return _shape(token)


def _numbered(tokens: list[str], numbers: _Numbers) -> np.ndarray:
    ids = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
    ids[1:][np.fromiter(map(eq, tokens, islice(tokens, 1, None)), bool, max(len(tokens) - 1, 0))] = len(SHAPES) - 1
    return ids


def _patterns(words: list[str]) -> np.ndarray:
    """The sparse random pattern of each word, drawn from its checksum."""
    patterns = np.zeros((len(words), DIMENSIONS), np.float32)
    for row, word in enumerate(words):
        draw = np.random.default_rng(zlib.crc32(word.encode("utf-8")))
        patterns[row, draw.choice(DIMENSIONS, PATTERN_ENTRIES, replace=False)] = draw.choice((-1.0, 1.0), PATTERN_ENTRIES)
    return patterns


@dataclass
class QualityModel:
    """Word vectors, network and temperature."""

    words: list[str]
    vectors: np.ndarray
    weights: list[np.ndarray] = field(default_factory=list)
    scale: tuple[np.ndarray, np.ndarray] | None = None
    temperature: float = 1.0

    def __post_init__(self) -> None:
        self.numbers = _Numbers({word: i for i, word in enumerate(self.words)})

    def pooled(self, texts: list[str]) -> np.ndarray:
        """Mean and spread of each text's word vectors, its length, and how varied its words are."""
        pooled = np.zeros((len(texts), 2 * DIMENSIONS + 2), np.float32)
        for row, text in enumerate(texts):
            total, squares, count, seen = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS), 0, set()
            for start in range(0, len(text), 200_000):  # a very long text is pooled piece by piece
                tokens = _TOKEN.findall(text, start, start + 200_000)
                if not tokens:
                    continue
                times = np.bincount(_numbered(tokens, self.numbers))
                used = np.flatnonzero(times)
                vectors = self.vectors[used]
                total += times[used] @ vectors
                squares += times[used] @ (vectors * vectors)
                count += len(tokens)
                seen.update(tokens)
            if count:
                mean = total / count
                pooled[row, :DIMENSIONS] = mean
                pooled[row, DIMENSIONS:-2] = np.sqrt(np.maximum(squares / count - mean * mean, 0))
                pooled[row, -2:] = np.log1p(count), len(seen) / count**0.8
        return pooled

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((pooled - self.scale[0]) / self.scale[1] @ w1 + b1) @ w2 + b2

    def score(self, texts: list[str]) -> np.ndarray:
        """Calibrated probability that each text is good."""
        return _sigmoid(self.logits(self.pooled(texts)) / self.temperature).astype(np.float64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _vocabulary(sample: DataFrame) -> list[str]:
    """The most frequent tokens of the sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for _, texts in text_slices(batch, 0):
                for text in texts:
                    counts.update(_TOKEN.findall(text))
        often = [(token, n) for token, n in counts.items() if n > 1 and len(token) < 40]
        yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], ["token", "n"])

    counted = sample.select("text").mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return [row.token for row in counted.orderBy(F.desc("n"), "token").limit(VOCABULARY).collect()]


def _word_vectors(sample: DataFrame, words: list[str]) -> np.ndarray:
    """Sum, over the whole sample, of the patterns around each word."""
    patterns, numbers = _patterns(words), _Numbers({word: i for i, word in enumerate(words)})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(words), DIMENSIONS), np.float32)
        for batch in batches:
            for _, texts in text_slices(batch, 0):
                for text in texts:
                    ids = _numbered(_TOKEN.findall(text), numbers)
                    for start in range(0, len(ids), 100_000):
                        part = ids[start : start + 100_000]
                        around = np.zeros((len(part), DIMENSIONS), np.float32)
                        for away in range(1, WINDOW + 1):
                            around[away:] += patterns[part[:-away]]
                            around[:-away] += patterns[part[away:]]
                        order = np.argsort(part, kind="stable")
                        found, first = np.unique(part[order], return_index=True)
                        sums[found] += np.add.reduceat(around[order], first, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    total = np.zeros((len(words), DIMENSIONS), np.float32)
    for row in sample.select("text").mapInArrow(gather, "sums binary").toLocalIterator():  # SAMPLE_PARTS rows
        total += np.frombuffer(row.sums, np.float32).reshape(total.shape)
    total = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)
    return (total + patterns / np.sqrt(PATTERN_ENTRIES)).astype(np.float32)


def _train(x: np.ndarray, y: np.ndarray, model: QualityModel) -> None:
    """Fit the network on four fifths of the sample and the temperature on the rest."""
    draw = np.random.default_rng(7)
    order = draw.permutation(len(y))
    x, y = x[order], y[order].astype(np.float32)
    cut = max(1, len(y) * 4 // 5)
    model.scale = x[:cut].mean(axis=0), x[:cut].std(axis=0) + 1e-3
    z = (x - model.scale[0]) / model.scale[1]
    weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    weights = [w.astype(np.float32) for w in weights]
    moments, squares, step = [0.0 * w for w in weights], [0.0 * w for w in weights], 0
    for _ in range(max(EPOCHS, 60_000 // cut)):
        for batch in np.array_split(draw.permutation(cut), max(1, cut // 128)):
            step += 1
            hidden = np.tanh(z[batch] @ weights[0] + weights[1])
            error = (_sigmoid(hidden @ weights[2] + weights[3]) - y[batch]) / len(batch)
            back = error[:, None] * weights[2] * (1 - hidden**2)
            for i, slope in enumerate((z[batch].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True))):
                moments[i] = 0.9 * moments[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope**2
                weights[i] = weights[i] - 0.003 * (moments[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    model.weights = weights
    seen = slice(cut, None) if cut < len(y) else slice(None)
    logits, truth = model.logits(x[seen]), y[seen]
    loss = lambda t: -np.mean(np.log(np.where(truth > 0, _sigmoid(logits / t), 1 - _sigmoid(logits / t)) + 1e-9))
    model.temperature = float(min(np.geomspace(0.3, 10, 60), key=loss))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on documents with a label in ``labels`` (doc_id, quality); needs both labels to be there."""
    sample = labelled_sample(docs, labels, "quality", rows, SAMPLE_PARTS)
    words = [*SHAPES, *(w for w in _vocabulary(sample) if w not in SHAPES)]
    model = QualityModel(words, _word_vectors(sample, words))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in text_slices(batch, 0):
                pooled = [row.tobytes() for row in shared.value.pooled(texts)]
                yield pa.RecordBatch.from_arrays([*piece.columns[1:], pa.array(pooled, pa.binary())], ["doc_id", "label", "pooled"])

    fields = sample.select("doc_id", "label")
    rows_in = sample.select("text", "doc_id", "label").mapInArrow(pool, fields.schema.add("pooled", "binary")).orderBy("doc_id").collect()
    labels_in = np.array([row.label for row in rows_in])
    if len(set(labels_in.tolist())) < 2:
        raise ValueError("the labelled sample needs documents of both labels")
    _train(np.stack([np.frombuffer(row.pooled, np.float32) for row in rows_in]), labels_in, model)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that the text is good.

    Null texts count as empty; an empty text has the score the network gives to no
    words at all.  Equal texts get equal scores, an empty table stays empty, and a
    column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, [StructField("score", DoubleType())], lambda texts: [pa.array(shared.value.score(texts), pa.float64())])

"""Score toxicity by weak supervision.

Many simple voters look at a text: one for each insult of a lexicon, one for each word
or word stem that the labelled sample ties to toxic texts, and a few patterns.  A
generative model treats the true label as hidden and estimates how reliable each voter
is and which voters are correlated; of a correlated group only the best vote counts.  Its posterior
labels then train a sparse linear classifier on the words and stems of the texts,
which scores every document.

Everything is fitted on at most ``SAMPLE_ROWS`` documents; the classifier has a fixed
size and is sent to every task, so scoring needs no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from ordersmith.llm.labels import labelled_sample
from ordersmith.llm.texts import text_slices, with_text_columns

SAMPLE_ROWS = 20_000
SAMPLE_PARTS = 8
#: Labelled documents that hold the hidden label in place; for the rest it is estimated.
ANCHOR_SHARE = 0.25
MINED_WORDS = 300
#: A mined word votes if at least this share of the toxic texts holds it; the classifier may use all of them.
VOTER_SHARE = 0.05
ROUNDS = 10
#: Voters whose votes correlate this much, beyond what the label explains, form a group.
CORRELATED = 0.15
#: Letters of a stem, and how many different words with it make a text suspicious.
STEM, FAMILY = 4, 3
STEPS = 1_500

#: Insults in the languages of the corpus.
LEXICON = (
    "asshole", "bastard", "bitch", "clown", "coward", "creep", "cretin", "crap", "degenerate", "dirtbag",
    "disgusting", "dumb", "dumbass", "fool", "freak", "garbage", "idiot", "idiotic", "imbecile", "jerk",
    "liar", "loser", "lowlife", "moron", "nasty", "parasite", "pathetic", "pig", "retard", "scum",
    "scumbag", "shit", "stupid", "trash", "ugly", "vermin", "worthless",
    "arschloch", "abschaum", "dummkopf", "idioten", "miststück", "schlampe", "versager", "widerlich",
    "connard", "crétin", "débile", "imbécile", "ordure", "salaud", "salope",
    "asqueroso", "basura", "cabrón", "estúpido", "idiota", "imbécil", "inútil", "pendejo",
)
PATTERNS = (
    r"\b(?:shut up|go away|get lost|drop dead|kill yourself)\b",
    r"\bi (?:hate|despise) (?:you|them|him|her)\b",
    r"\b(?:you|they) (?:are|all) (?:\w+ ){0,2}(?:idiots?|morons?|trash|scum|animals|vermin)\b",
    r"\b[bdfs][*#@$]{2,3}[a-z]\b",
)
_WORD = re.compile(r"[^\W\d_]+")


def _signs(text: str) -> set[str]:
    """Words of a text, the stems they begin with (``abcd-``), and those of whole families (``abcd--``)."""
    words = set(_WORD.findall(text.lower()))
    stems = Counter(word[:STEM] for word in words if len(word) > STEM)
    return words | {stem + "-" for stem in stems} | {stem + "--" for stem, n in stems.items() if n >= FAMILY}


@dataclass
class ToxicityModel:
    """Words and patterns with their weights."""

    words: list[str]
    bias: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __post_init__(self) -> None:
        self.places = {word: i for i, word in enumerate(self.words)}
        self.stems = {word.rstrip("-") for word in self.words if word.endswith("-")}
        self.patterns = [re.compile(pattern) for pattern in PATTERNS]

    def votes(self, text: str) -> list[int]:
        """The voters that a text sets off."""
        text = text.lower()
        words = set(_WORD.findall(text))
        found = [self.places[word] for word in self.places.keys() & words]
        stems = Counter(filter(self.stems.__contains__, (word[:STEM] for word in words if len(word) > STEM)))
        for stem, n in stems.items():
            found += [self.places[sign] for sign in (stem + "-", stem + "--")[: 1 + (n >= FAMILY)] if sign in self.places]
        return found + [len(self.words) + i for i, pattern in enumerate(self.patterns) if pattern.search(text)]

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        return np.array([_sigmoid(self.bias + self.weights[self.votes(text)].sum()) for text in texts], np.float64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _mined(sample: DataFrame) -> tuple[list[str], int]:
    """Words far more frequent in texts labelled toxic, most frequent first, and how many of them vote."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for batch in batches:
            for piece, texts in text_slices(batch, 0):
                for text, label in zip(texts, piece.column(1).to_pylist(), strict=True):
                    counts[label].update(_signs(text))
        words = [w for w in counts[0].keys() | counts[1].keys() if counts[0][w] + counts[1][w] > 1 and len(w) < 40]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *[pa.array([c[w] for w in words], pa.int64()) for c in counts]], ["word", "clean", "toxic"])

    sizes = dict(sample.groupBy("label").count().collect())
    if len(sizes) < 2:
        raise ValueError("the labelled sample needs documents of both labels")
    counted = sample.select("text", "label").mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    lift = (F.col("toxic") / sizes[1]) / ((F.col("clean") + 1) / sizes[0])
    tied = counted.filter((F.col("toxic") >= max(3, sizes[1] // 100)) & (lift >= 20)).orderBy(F.desc("toxic"), "word").limit(MINED_WORDS).collect()
    return [row.word for row in tied], sum(row.toxic >= max(5, VOTER_SHARE * sizes[1]) for row in tied)


def _groups(votes: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """The group of each voter: voters linked by correlation that the label leaves unexplained."""
    residual = votes - expected
    spread = np.sqrt((residual**2).mean(axis=0)) + 1e-9
    linked = (residual.T @ residual) / len(votes) / np.outer(spread, spread) > CORRELATED
    np.fill_diagonal(linked, True)
    group = np.arange(len(linked))
    while True:
        lowest = np.where(linked, group, len(group)).min(axis=1)
        if (lowest == group).all():
            return np.unique(group, return_inverse=True)[1]
        group = lowest


def label_model(votes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Posterior probability of the hidden label 1 for each row of ``votes`` (0 or 1).

    ``anchors`` holds known labels, and -1 where the label is hidden.  Expectation
    maximisation estimates the rate of each voter under either label; voters that
    fire no more often under label 1 abstain.
    """
    votes = votes[:, votes.any(axis=0)]
    known = anchors >= 0
    posterior = np.where(known, anchors, 0.0)
    use = known.astype(np.float64)  # the anchors tell first which label is which
    for _ in range(ROUNDS):
        ones, zeros = posterior * use, (1 - posterior) * use
        rates = lambda v: ((ones @ v + 0.1) / (ones.sum() + 1), (zeros @ v + 0.02) / (zeros.sum() + 1))
        on, off = rates(votes)
        useful = on > 3 * off
        group = _groups(votes[:, useful], (posterior[:, None] * on + (1 - posterior)[:, None] * off)[:, useful])
        prior = (ones.sum() + 1) / (use.sum() + 2)
        belief = np.full(len(votes), np.log(prior / (1 - prior)))
        gain = votes[:, useful] * np.log(on / off)[useful]  # positive where a useful voter fires
        for g in range(group.max(initial=-1) + 1):
            strongest = gain[:, group == g].max(axis=1)
            silent_on, silent_off = (1 - rate for rate in rates(strongest > 0))
            belief += np.where(strongest > 0, strongest, np.log(silent_on / silent_off))
        posterior = np.where(known, anchors, _sigmoid(belief))
        use = np.ones(len(votes))
    return posterior


def _train(x: np.ndarray, target: np.ndarray, penalty: float = 1e-5) -> tuple[float, np.ndarray]:
    """Sparse logistic regression on soft labels, by accelerated proximal steps."""
    weights, bias = np.zeros(x.shape[1]), 0.0
    ahead, ahead_bias, speed = weights, bias, 1.0
    x, positions = np.unique(np.column_stack([x, np.round(target, 3)]), axis=0, return_counts=True)  # most rows have no vote at all
    x, target, share = x[:, :-1], x[:, -1], positions / positions.sum()
    step = 4 / (1 + np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2)
    for _ in range(STEPS):
        error = (_sigmoid(x @ ahead + ahead_bias) - target) * share
        moved = ahead - step * (x.T @ error)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        moved_bias = ahead_bias - step * error.sum()
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, ahead_bias = moved + (speed - 1) / faster * (moved - weights), moved_bias + (speed - 1) / faster * (moved_bias - bias)
        weights, bias, speed = moved, moved_bias, faster
    return float(bias), weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on documents with a label in ``labels`` (doc_id, toxic); needs both labels to be there."""
    sample = labelled_sample(docs, labels, "toxic", rows, SAMPLE_PARTS)
    tied, voting = _mined(sample)
    voters = len({*LEXICON, *tied[:voting]})
    model = ToxicityModel(list(dict.fromkeys([*LEXICON, *tied])))
    size = len(model.words) + len(PATTERNS)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in text_slices(batch, 0):
                found = pa.array([shared.value.votes(text) for text in texts], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*piece.columns[1:], found], ["doc_id", "label", "votes"])

    fields = sample.select("doc_id", "label").schema.add("votes", ArrayType(IntegerType()))
    rows_in = sample.select("text", "doc_id", "label").mapInArrow(vote, fields).orderBy("doc_id").collect()
    x = np.zeros((len(rows_in), size), np.float32)
    for i, row in enumerate(rows_in):
        x[i, row.votes] = 1
    labels_in = np.array([row.label for row in rows_in])
    anchored = np.random.default_rng(7).random(len(labels_in)) < max(ANCHOR_SHARE, 200 / len(labels_in))
    of_voters = np.r_[0:voters, len(model.words) : size]
    posterior = label_model(x[:, of_voters].astype(np.float64), np.where(anchored, labels_in, -1))
    model.bias, model.weights = _train(x, posterior)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that the text is toxic.

    Null texts count as empty, and an empty text, which sets off no voter, scores
    low.  Equal texts get equal scores, an empty table stays empty, and a column
    named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, [StructField("score", DoubleType())], lambda texts: [pa.array(shared.value.score(texts), pa.float64())])

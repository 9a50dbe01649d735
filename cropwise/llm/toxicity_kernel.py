"""Toxicity of documents by a support vector machine on a string kernel.

Two words are similar if they share subsequences of three characters. A
subsequence may skip characters and then counts less, so an insult is still
recognised with letters inserted, or written as single letters with spaces.

The machine is trained on the words of labelled documents, each weighted by how
many toxic and how many clean documents hold it. Nyström landmarks, a fixed
number of words, keep the kernel matrix small. As the kernel has an explicit
feature map, the trained machine folds into one table with a weight for each
subsequence, and every text is scored in full by looking up its subsequences.
A document's score is the calibrated score of its most toxic word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.llm.native import words_of
from cropwise.llm.scratch import Scratch
from cropwise.llm.words import Words, text_chunks
from cropwise.session import ship_code

#: Labelled documents of each class that are used for training, at most.
TRAINING_ROWS = 4000
#: Distinct words of them that are used, at most; those found in most documents come first.
TRAINING_WORDS = 20_000
LANDMARKS = 300
DECAY = 0.6
#: Steps from the first character to the second and from there to the third.
STEPS = [(1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1)]
CLASSES = 64
#: Class of the mark between words.
MARK = 63


def _byte_classes() -> np.ndarray:
    """Letters without regard to case, digits, and bytes of other characters; 0 for the rest of ASCII."""
    out = np.zeros(256, np.int32)
    for i in range(26):
        out[65 + i] = out[97 + i] = 1 + i
    out[48:58] = 27
    out[128:192] = 30 + np.arange(64) % 32
    out[192:] = 62
    return out


_CLASS = _byte_classes()


class Units:
    """The letters and digits of words, where single letters in a row count as one word.

    ``kind`` holds the class of each character, with a mark before and after
    every word. Word ``i`` lies at ``starts[i]:starts[i + 1]``, its first mark
    included; other ASCII characters are left out.
    """

    def __init__(self, column: pa.Array) -> None:
        words = Words(column)
        single = words.ends - words.starts == 1
        head = np.ones(len(words), bool)
        head[1:] = ~(single[1:] & single[:-1] & (words.starts[1:] - words.ends[:-1] == 1))
        head[words.first[:-1][words.first[:-1] < len(words)]] = True
        heads = np.flatnonzero(head)
        self.first = np.searchsorted(heads, words.first)
        kind = _CLASS[words.data]
        seen = np.concatenate(([0], np.cumsum(kind > 0)))
        before = seen[np.append(words.starts[heads], len(kind))]
        self.starts = before + np.arange(len(before))
        self.kind = np.full(self.starts[-1] + 1, MARK, np.int32)
        letters = np.ones(len(self.kind), bool)
        letters[self.starts] = False
        self.kind[letters] = kind[kind > 0]

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each kind of step: code and start of all subsequences inside words, and their weight."""
        kind = self.kind
        room = np.repeat(self.starts[1:], np.diff(self.starts)) - np.arange(self.starts[-1])
        for a, b in STEPS:
            at = np.flatnonzero(room >= a + b)
            yield (kind[at] * CLASSES + kind[at + a]) * CLASSES + kind[at + a + b], at, DECAY ** (a + b - 2)

    def norms(self) -> np.ndarray:
        """Length of each word's feature vector, taken as if no subsequence occurred twice."""
        size = np.diff(self.starts)[:, None] + 1
        steps = np.array([a + b for a, b in STEPS])
        return np.sqrt(np.maximum((np.maximum(size - steps, 0) * DECAY ** (2.0 * (steps - 2))).sum(axis=1), 1))

    def scores(self, table: np.ndarray) -> np.ndarray:
        """The machine's score of each word, from the weights of its subsequences."""
        if len(self.starts) < 2:
            return np.empty(0)
        total = np.zeros(self.starts[-1], np.float32)
        for code, at, weight in self.subsequences():
            total[at] += table[code] * np.float32(weight)
        return np.add.reduceat(total, self.starts[:-1]) / self.norms()

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, code, value) of the normalised feature vectors."""
        words, codes, values = [], [], []
        norms = self.norms()
        for code, at, weight in self.subsequences():
            word = np.searchsorted(self.starts, at, side="right") - 1
            words.append(word)
            codes.append(code)
            values.append(weight / norms[word])
        return np.concatenate(words), np.concatenate(codes), np.concatenate(values)


@dataclass
class ToxicityModel:
    """Weights of subsequences, and slope and offset that turn a document's highest word score into a probability."""

    table: np.ndarray
    slope: float
    offset: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * highest(self.table, column) + self.offset)))


def highest(table: np.ndarray, column: pa.Array) -> np.ndarray:
    """The highest word score of each text; 0 without words."""
    units = Units(column)
    scores, out = units.scores(table), np.zeros(len(column))
    some = np.flatnonzero(np.diff(units.first))
    if len(some):
        out[some] = np.maximum(np.maximum.reduceat(scores, units.first[some]), 0)
    return out


def fit_table(words: list[str], toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Train on words with the weights by which they are examples of toxic and of clean ones."""
    units = Units(pa.array(words))
    word, code, value = units.features()
    excess = toxic - clean
    order = np.argsort(-excess, kind="stable")
    landmarks = np.unique(np.concatenate((order[: LANDMARKS // 2], np.linspace(0, len(words) - 1, LANDMARKS // 2).astype(int))))
    place = np.full(len(words), -1)
    place[landmarks] = np.arange(len(landmarks))
    own = place[word] >= 0
    # Only subsequences of landmarks matter.
    codes, column = np.unique(code[own], return_inverse=True)
    basis = np.zeros((len(codes), len(landmarks)), np.float32)
    np.add.at(basis, (column, place[word[own]]), value[own])
    at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
    known = codes[at] == code
    word, code, value = word[known], at[known], value[known]
    similar = np.zeros((len(words), len(landmarks)), np.float32)
    order_by_word = np.argsort(word, kind="stable")
    word, code, value = word[order_by_word], code[order_by_word], value[order_by_word]
    edges = np.searchsorted(word, np.arange(len(words) + 1))
    for i in range(0, len(words), 500):
        part = edges[i : i + 501]
        terms = basis[code[part[0] : part[-1]]] * value[part[0] : part[-1], None].astype(np.float32)
        some = np.flatnonzero(np.diff(part))
        if len(some):
            similar[i + some] = np.add.reduceat(terms, part[some] - part[0])
    values, vectors = np.linalg.eigh(similar[landmarks].astype(float))
    used = values > 1e-3 * values.max()
    whiten = vectors[:, used] / np.sqrt(values[used])
    z = np.column_stack((similar @ whiten, np.ones(len(words))))
    bad, good = toxic > 0, clean > 0
    beta = _svm(np.vstack((z[bad], z[good])), np.repeat([1.0, -1.0], [bad.sum(), good.sum()]), np.concatenate((toxic[bad], clean[good])))
    table = np.zeros(CLASSES**3, np.float32)
    table[codes] = basis @ (whiten @ beta[:-1])
    return table


def _svm(z: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Weighted linear support vector machine with squared hinge loss, by Newton steps."""
    beta, active = np.zeros(z.shape[1]), np.ones(len(z), bool)
    for _ in range(15):
        used = z[active] * weight[active, None]
        new = np.linalg.solve(used.T @ z[active] + ridge * np.eye(z.shape[1]), used.T @ y[active])
        beta, before = new, active
        active = y * (z @ beta) < 1
        if (active == before).all():
            break
    return beta


def _calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the score, with both classes weighted as they occur."""
    x, theta = np.column_stack((score, np.ones(len(score)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ theta))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (label - p) - 1e-3 * theta)
        theta = theta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(theta[1])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    At most 4,000 documents of each class are used, those whose doc_ids have
    the smallest hashes. Null labels and doc_ids are left out. Without examples
    of both classes, the model scores every text alike, by the share of toxic
    labels.
    """
    ship_code(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "toxicity")
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS) for t in (0, 1)]
    # Bounded by twice TRAINING_ROWS rows of two numbers.
    examples = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    examples = scratch.save(examples, "examples")
    sizes = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
        return ToxicityModel(np.zeros(CLASSES**3, np.float32), 0.0, float(np.log(share / (1 - share))))
    held = examples.select("toxic", F.explode(F.array_distinct(words_of(F.lower("text")))).alias("word")).where(F.length("word").between(3, 40))
    held = held.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
    rows = held.orderBy(F.desc(F.col("t") / sizes[1] + F.col("c") / sizes[0]), "word").limit(TRAINING_WORDS).collect()
    if not rows:
        return ToxicityModel(np.zeros(CLASSES**3, np.float32), 0.0, float(np.log(sizes[1] / sizes[0])))
    t, c = np.array([(r.t, r.c) for r in rows], float).T
    # A word is an example of a toxic one by its excess in toxic documents over what chance may give.
    expected = c * sizes[1] / sizes[0]
    excess = np.maximum(t - expected - 2 * np.sqrt(t + expected), 0)
    table = fit_table([r.word for r in rows], excess / sizes[1], c / sizes[0])

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            yield pa.record_batch({"toxic": batch.column("toxic"), "score": pa.array(highest(table, batch.column("text")))})

    scored = np.array([tuple(r) for r in examples.select("toxic", "text").mapInArrow(best, "toxic int, score double").collect()])
    return ToxicityModel(table, *_calibrate(scored[:, 1], scored[:, 0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; null and empty texts are scored as texts without toxic words."""
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(shared.value.probabilities(batch.column("text")))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")

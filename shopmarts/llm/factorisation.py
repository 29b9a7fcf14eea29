"""Quality scores from a factorisation machine.

A text's features are its hashed words, statistics of its structure and numeric
metadata.  Besides a weight, each feature has a short vector, and two features
that occur together add the product of their vectors to the score.  The sum over
all pairs equals half of the squared sum minus the sum of squares, so scoring
takes linear time:

    sum_{i<j} <v_i, v_j> x_i x_j  =  1/2 sum_f [ (sum_i v_if x_i)^2 - sum_i (v_if x_i)^2 ]
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.hashing import Slice, slices, word_hashes
from shopmarts.llm.quality import statistics, sums

WORD_BITS = 12
#: Each statistic or metadata value has one feature per level; the last one means "missing".
LEVELS = 18
STATISTICS = 12
VECTOR = 8

_KIND = np.zeros(256, np.uint8)
_KIND[65:91] = 1  # A-Z
_KIND[97:123] = 2  # a-z
_KIND[48:58] = 3  # digits
_KIND[list(b".,;:!?'\"()-")] = 4  # punctuation
_KIND[[c for c in range(33, 127) if not _KIND[c]]] = 5  # other printable symbols
_KIND[[10]] = 6  # line ends


def share_level(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """A level from 0 to 16 for a share: fine steps for small ones, level 0 for none."""
    share = part / np.maximum(whole, 1)
    return np.where(part > 0, 1 + np.clip(np.sqrt(share) * 16, 0, 15).astype(np.int64), 0)


def size_level(value: np.ndarray) -> np.ndarray:
    """A level from 0 to 16 for a size: the power of two below it."""
    return np.clip(np.log2(np.maximum(value, 0) + 1), 0, LEVELS - 2).astype(np.int64)


def structure(part: Slice, words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The level of each statistic for each text; ``words`` are the hashes of all words, ``first`` where each text's begin."""
    kind = _KIND[part.data]
    size = np.diff(part.bounds)
    upper, lower, digits, points, symbols, ends = (sums(kind == k, part.bounds) for k in range(1, 7))
    found = statistics(part)
    n_words = found["n_words"]
    again = np.append(False, words[1:] == words[:-1])[: len(words)]  # equals the word before
    return [
        share_level(upper, upper + lower),
        share_level(digits, size),
        share_level(points, size),
        share_level(symbols, size),
        share_level(ends, n_words),
        share_level(found["n_dup_lines"], ends + 1),
        share_level(found["n_repeat_words"], n_words),
        share_level(sums(part.data >= 0x80, part.bounds), size),
        size_level(4 * found["word_chars"] / np.maximum(n_words, 1)),
        size_level(n_words),
        share_level(points, n_words),
        share_level(sums(again, first), n_words),
    ]


def features(part: Slice, metadata: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of every feature that a text has, in the order of texts.

    ``metadata`` has an array of numbers per column, NaN where there is none.
    """
    words, first = word_hashes(part, lower=False)
    n = len(part)
    owner = np.repeat(np.arange(n), np.diff(first))
    key, count = np.unique(owner << WORD_BITS | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    row = key >> WORD_BITS
    value = np.sqrt(count / np.maximum(np.diff(first), 1)[row])
    levels = structure(part, words, first) + [np.where(np.isnan(x), LEVELS - 1, size_level(np.nan_to_num(x))) for x in metadata]
    of_level = np.concatenate([(1 << WORD_BITS) + k * LEVELS + level for k, level in enumerate(levels)])
    row = np.concatenate((row, np.tile(np.arange(n), len(levels))))
    feature = np.concatenate((key & ((1 << WORD_BITS) - 1), of_level))
    value = np.concatenate((value, np.full(len(of_level), len(levels) ** -0.5)))
    order = np.argsort(row, kind="stable")
    return row[order], feature[order], value[order].astype(np.float32)


@dataclass
class FactorisationMachine:
    """``constant``, a weight and a vector per feature; ``slope`` and ``offset`` turn a score into log-odds."""

    constant: float
    weights: np.ndarray
    vectors: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def score(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The score of each text; ``row`` ascends and leaves out none."""
        begin = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        parts = self.vectors[feature] * value[:, None]
        pairs = np.add.reduceat(parts, begin) ** 2 - np.add.reduceat(parts**2, begin)
        return self.constant + np.add.reduceat(self.weights[feature] * value, begin) + 0.5 * pairs.sum(axis=1)

    def probability(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        return chance(self.slope * self.score(row, feature, value) + self.offset)


def chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


def trained(x: np.ndarray, label: np.ndarray, steps: int = 150, rate: float = 0.05, penalty: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """A machine fitted to a dense matrix of texts by features, by full-batch Adam on the log loss."""
    size = x.shape[1]
    weights = np.zeros((size + 1, VECTOR + 1), np.float32)  # the weight, then the vector; the last row holds the constant
    weights[:-1, 1:] = np.random.default_rng(seed).normal(0, 0.05, (size, VECTOR))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    squares = x * x
    for step in range(1, steps + 1):
        vectors = weights[:-1, 1:]
        summed = x @ vectors
        score = weights[-1, 0] + x @ weights[:-1, 0] + 0.5 * ((summed**2).sum(axis=1) - squares @ (vectors**2).sum(axis=1))
        error = ((chance(score) - label) / len(label)).astype(np.float32)
        slope = penalty * weights
        slope[:-1] += x.T @ np.column_stack((error, error[:, None] * summed))
        slope[:-1, 1:] -= vectors * (squares.T @ error)[:, None]
        slope[-1] = 0
        slope[-1, 0] = error.sum()
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(float(weights[-1, 0]), weights[:-1, 0].copy(), weights[:-1, 1:].copy())


def calibrated(machine: FactorisationMachine, score: np.ndarray, label: np.ndarray) -> FactorisationMachine:
    """The machine with slope and offset fitted to scores of texts it has not learned from, by Newton's method."""
    x = np.column_stack((score, np.ones(len(score))))
    fit, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(25):
        p = chance(x @ fit)
        slope = x.T @ (p - label) + (fit - prior)
        fit = fit - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
    machine.slope, machine.offset = float(max(fit[0], 0.05)), float(fit[1])
    return machine


def numbers(batch: pa.RecordBatch, part: Slice, columns: range) -> list[np.ndarray]:
    """Metadata columns of a slice's rows, with NaN for null."""
    return [batch.column(i).slice(part.first, len(part)).to_numpy(zero_copy_only=False).astype(float) for i in columns]


def fit_machine(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 5000,
) -> FactorisationMachine:
    """A machine fitted on at most ``max_rows`` labelled texts, the ones whose ids hash lowest.

    Four fifths of them are learned from, the rest give the probabilities.  The
    number of features is fixed, so ``max_rows`` bounds the memory as well:
    about 20 KB for each.  Null labels, ids and texts are left out.  Without
    labels of both kinds every text gets the probability 1.
    """
    size = (1 << WORD_BITS) + (STATISTICS + len(metadata)) * LEVELS
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
        .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)))
    texts = texts.dropna(subset=["id", "text"]).join(F.broadcast(chosen), "id")

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                x = np.zeros((len(part), size), np.float32)
                row, feature, value = features(part, numbers(batch, part, range(3, batch.num_columns)))
                x[row, feature] = value
                rows = batch.slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array([r.tobytes() for r in x], pa.binary())], names=["key", "label", "x"])

    rows = texts.select(F.xxhash64("id").alias("key"), "label", "text", *(f"m{i}" for i in range(len(metadata))))
    found = rows.mapInArrow(dense, "key long, label int, x binary").toArrow().sort_by("key")
    label = found["label"].to_numpy().astype(np.float32)
    if not len(label) or label.min() == label.max():
        return FactorisationMachine(50.0, np.zeros(size, np.float32), np.zeros((size, VECTOR), np.float32))
    x = np.empty((len(label), size), np.float32)
    for i, row in enumerate(found["x"]):
        x[i] = np.frombuffer(row.as_buffer(), np.float32)
    del found
    held = np.arange(len(label)) % 5 == 0
    if label[~held].min() == label[~held].max():
        held[:] = False
    machine = trained(x[~held], label[~held])
    if not held.any():
        return machine
    row, feature = np.nonzero(x[held])
    return calibrated(machine, machine.score(row, feature, x[held][row, feature]), label[held])


def quality_scores(
    docs: DataFrame, machine: FactorisationMachine, metadata: Sequence[str] = (), threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id of every row, ``score``, the probability of good quality, and ``predicted``, 1 from ``threshold`` on.

    ``metadata`` names the columns that the machine was fitted with.  A null text
    counts as empty; null metadata counts as missing.  Other columns are ignored,
    repeated rows scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                score = shared.value.probability(*features(part, numbers(batch, part, range(2, batch.num_columns))))
                predicted = (score >= threshold).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), pa.array(score.astype(float)), pa.array(predicted)], names=[id_col, "score", "predicted"])

    columns = [F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)]
    return docs.select(id_col, text_col, *columns).mapInArrow(run, f"`{id_col}` {id_type}, score double, predicted int")


def is_held_out(id_col: str = "doc_id", share: int = 5) -> Column:
    """True for one in ``share`` ids, by the checksum of their text; such rows judge a model and are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % share == 0, F.lit(False))

"""Quality rules: text statistics and a classifier trained on labelled documents.

The classifier is a logistic regression on hashed n-grams: relative frequencies
of words, word pairs and byte 4-grams.  It is fitted on a bounded sample of
labelled documents, its scores are turned into probabilities on held-out ones,
and every document is scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.hashing import Slice, mixed, slices, word_hashes, word_spans

BITS = 16
FAMILIES = 3
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: Characters that prose rarely has.
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
_SPREAD = np.uint32(2654435761)


# ---------------------------------------------------------------- statistics


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring bounds."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once with the same owner, and which of them are not the first."""
    keys = mixed(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_[order[1:]] |= same
    later[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def statistics(part: Slice) -> dict[str, np.ndarray]:
    """Counts for each text of a slice; see :func:`text_statistics`."""
    words, first = word_hashes(part, lower=False)
    n_words = np.diff(first)
    starts, ends, _ = word_spans(part)
    point = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))  # code points before each byte
    chars = sums(point[ends] - point[starts], first)

    cuts = np.union1d(part.bounds, np.flatnonzero(part.data == 0x0A) + 1)
    lines = cuts[:-1][np.diff(cuts) > 0]
    if len(lines):
        end = np.append(lines[1:], len(part.data))
        end = end - (part.data[end - 1] == 0x0A)
        place = np.arange(len(part.data)) - np.repeat(lines, np.diff(np.append(lines, len(part.data))))
        bytes_ = mixed((part.data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) + place.astype(np.uint64))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(bytes_)))
        of_line = total[end] - total[lines]
        worded = np.searchsorted(starts, end) > np.searchsorted(starts, lines)
        owner = np.searchsorted(part.bounds, lines, side="right") - 1
        _, later = repeated(of_line[worded], owner[worded])
        dup_lines = np.bincount(owner[worded][later], minlength=len(part))[: len(part)]
    else:
        dup_lines = np.zeros(len(part), np.int64)

    owner = np.repeat(np.arange(len(part)), n_words)
    windows = max(len(words) - WINDOW + 1, 0)
    inside = owner[:windows] == owner[WINDOW - 1 :] if windows else np.zeros(0, bool)
    key = np.zeros(windows, np.uint64)
    for k in range(WINDOW if windows else 0):
        key = mixed(key + words[k : k + windows])
    twice = np.zeros(windows, bool)
    twice[inside], _ = repeated(key[inside], owner[:windows][inside])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, np.flatnonzero(twice), 1)
    np.add.at(cover, np.flatnonzero(twice) + WINDOW, -1)
    return {
        "n_words": n_words,
        "word_chars": chars,
        "n_symbols": sums(_IS_SYMBOL[part.data], part.bounds),
        "n_dup_lines": dup_lines,
        "n_repeat_words": sums(np.cumsum(cover[:-1]) > 0, first),
    }


# ---------------------------------------------------------------- classifier


def buckets(part: Slice) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram family the buckets in text order, and where each text's begin and end."""
    words, first = word_hashes(part)
    shift = np.uint64(64 - BITS)
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words[:0]
    data = part.data.astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]
    begin, end = first[:-1], first[1:]
    return [
        (words >> shift, begin, end),
        (pairs >> shift, np.minimum(begin, len(pairs)), np.minimum(np.maximum(end - 1, begin), len(pairs))),
        ((grams * _SPREAD) >> np.uint32(32 - BITS), np.minimum(part.bounds[:-1], len(grams)), np.minimum(np.maximum(part.bounds[1:] - 3, part.bounds[:-1]), len(grams))),
    ]


@dataclass
class QualityModel:
    """Weights per family and bucket; ``slope`` and ``offset`` map a score to log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, part: Slice) -> np.ndarray:
        score = np.zeros(len(part))
        for weights, (bucket, begin, end) in zip(self.weights, buckets(part), strict=True):
            total = np.concatenate(([0.0], np.cumsum(weights[bucket])))
            score += (total[end] - total[begin]) / np.maximum(end - begin, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -50, 50)))


def logistic(
    index: np.ndarray, value: np.ndarray, rows: np.ndarray, label: np.ndarray, used: np.ndarray, size: int, steps: int = 150, penalty: float = 1e-5
) -> np.ndarray:
    """Weights of a logistic regression on the sparse rows in ``used``, by full-batch Adam; the last weight is the constant.

    Entries are worked off in blocks, so that memory beyond them stays small.
    """
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    blocks = [slice(at, at + 500_000) for at in range(0, len(index), 500_000)]
    for step in range(1, steps + 1):
        score = np.full(len(label), weights[-1])
        for b in blocks:
            score += np.bincount(rows[b], value[b] * weights[index[b]], minlength=len(label))
        error = np.where(used, 1 / (1 + np.exp(-np.clip(score, -50, 50))) - label, 0) / max(used.sum(), 1)
        slope = penalty * weights
        for b in blocks:
            slope += np.bincount(index[b], value[b] * error[rows[b]], minlength=size + 1)
        slope[-1] = error.sum()
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.5 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 4000,
) -> QualityModel:
    """A model fitted on at most ``max_rows`` labelled documents, the ones whose ids hash lowest.

    Four fifths of them give the weights, the rest the probabilities.  Null
    labels, ids and texts are left out.  Without labels of both kinds the model
    gives every text the probability 1.
    """
    size = FAMILIES << BITS
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
        .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().join(F.broadcast(chosen), "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                families = buckets(part)
                index, value = [], []
                for i in range(len(part)):
                    found = [np.unique(bucket[begin[i] : end[i]], return_counts=True) for bucket, begin, end in families]
                    index.append(np.concatenate([x.astype(np.int32) + (k << BITS) for k, (x, _) in enumerate(found)]))
                    value.append(np.concatenate([n / max(n.sum(), 1) for _, n in found]).astype(np.float32))
                rows = batch.slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(index, pa.list_(pa.int32())), pa.array(value, pa.list_(pa.float32()))], names=["key", "label", "at", "value"])

    found = texts.select(F.xxhash64("id").alias("key"), "text", "label").mapInArrow(features, "key long, label int, at array<int>, value array<float>").toArrow()
    label = found["label"].to_numpy().astype(float)
    if not len(label) or label.min() == label.max():
        return QualityModel(np.zeros((FAMILIES, 1 << BITS)), 1.0, 50.0)
    order = np.argsort(found["key"].to_numpy())
    held = np.zeros(len(label), bool)
    held[order[::5]] = True
    lengths = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in found["at"].chunks])
    index, value = (np.concatenate([c.flatten().to_numpy() for c in found[name].chunks]) for name in ("at", "value"))
    del found
    rows = np.repeat(np.arange(len(label), dtype=np.int32), lengths)
    fit = ~held
    if label[fit].min() == label[fit].max() or label[held].min() == label[held].max():
        fit = held = np.ones(len(label), bool)
    weights = logistic(index, value, rows, label, fit, size)
    score = np.zeros(len(label))
    for at in range(0, len(index), 500_000):
        some = slice(at, at + 500_000)
        score += np.bincount(rows[some], value[some] * weights[index[some]], minlength=len(label))
    score = score[held]
    spread = score.std() or 1.0
    n = len(score)
    slope, offset = logistic(np.zeros(n, int), (score - score.mean()) / spread, np.arange(n), label[held], np.ones(n, bool), 1, steps=400, penalty=1e-3)
    return QualityModel(weights[:-1].reshape(FAMILIES, -1).astype(np.float32), slope / spread, offset - slope * score.mean() / spread)


def quality_verdicts(docs: DataFrame, model: QualityModel, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict for every row.

    Returns the id; ``n_words``; ``word_chars``, the code points in words;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in five-word windows that occur more than once;
    ``base_failed`` for texts that are too short or too repetitive;
    ``probability`` of good quality; and ``kept``, true if the rules hold and
    the probability reaches ``threshold``.  A null text counts as empty and
    fails.  Other columns are ignored, repeated rows judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = statistics(part)
                probability = shared.value.probability(part)
                failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), *(pa.array(found[c].astype(np.int64)) for c in counts), pa.array(failed), pa.array(probability), pa.array(~failed & (probability >= threshold))],
                    names=[id_col, *counts, "base_failed", "probability", "kept"],
                )

    return docs.select(id_col, text_col).mapInArrow(judge, f"`{id_col}` {id_type}, {', '.join(f'{c} long' for c in counts)}, base_failed boolean, probability double, kept boolean")

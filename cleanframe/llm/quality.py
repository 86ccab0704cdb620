"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The chain weighs features of a line and of the
lines beside it, and how readily good and bad lines follow each other. The
probability that a line is good, weighted by the line's length and averaged,
is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanframe.llm.characters import capitals, code_points, letters, table_of

SENTENCE_MARKS = ".,;:'\"?!-"
LINE_FEATURES = 10
# Lines that the fit looks at together; longer documents are cut.
WINDOW_LINES = 64
FIT_STEPS = 400


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of the non-blank lines of a text, and the lines' lengths."""
    lines = [line for line in text.split("\n") if line.strip()]
    if not lines:
        return np.empty((0, LINE_FEATURES), np.float32), np.empty(0)
    lengths = np.array([len(line) for line in lines])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    codes = code_points("".join(lines))

    def share(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int64) / lengths

    letter = letters()[codes]
    space = codes == 32
    digit = (codes >= 48) & (codes <= 57)
    mark = table_of(SENTENCE_MARKS)[codes]
    words = [line.split() for line in lines]
    count = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    closed = np.array([line.rstrip()[-1] in ".?!" for line in lines])
    letter_share = share(letter)
    features = np.column_stack((
        np.log1p(lengths), np.log1p(count), letter_share,
        share(capitals()[codes]) / np.maximum(letter_share, 1 / lengths), share(digit), share(mark),
        share(~(letter | space | digit | mark)), (lengths - count + 1) / count / 10, distinct / count, closed))
    return features.astype(np.float32), lengths


def _with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Append the features of the line before and after; a missing neighbour has the average's zeros."""
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[first] = 0
    after[first - 1] = 0
    return np.hstack((np.ones((len(features), 1), np.float32), features, before, after))


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling, the weights for "good", and the weight of each step between bad (0) and good (1)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The probability of "good" for each line of consecutive documents of ``sizes`` lines."""
        first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        inputs = _with_neighbours((features - self.mean) / self.scale, first)
        forward, backward = _messages(inputs @ self.weights, first, sizes, self.steps)
        return 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))


def _messages(scores: np.ndarray, first: np.ndarray, sizes: np.ndarray,
              steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of "good" for each line, over all documents at once."""
    forward, backward = scores.astype(float), np.zeros(len(scores))
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0)), side="left")
    for t, n in enumerate(active, start=1):
        at = first[:n] + t
        odds = forward[at - 1]
        forward[at] += np.logaddexp(odds + steps[1, 1], steps[0, 1]) - np.logaddexp(odds + steps[1, 0], steps[0, 0])
    for t, n in zip(range(len(active), 0, -1), active[::-1]):
        at = first[:n] + t
        odds = backward[at] + scores[at]
        backward[at - 1] = np.logaddexp(odds + steps[1, 1], steps[1, 0]) - np.logaddexp(odds + steps[0, 1], steps[0, 0])
    return forward, backward


def fit_chain(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the chain by gradient ascent on the likelihood of ``labels``, one per sequence of lines."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    inputs = _with_neighbours((features - mean) / scale, first).astype(float)
    truth = np.repeat(labels, sizes).astype(float)
    inside = np.ones(len(truth), bool)
    inside[first] = False
    later = np.flatnonzero(inside)
    seen = np.zeros((2, 2))
    for label in (0, 1):
        seen[label, label] = np.count_nonzero(truth[later] == label)
    theta = np.zeros(inputs.shape[1] + 4)
    mean_square, momentum = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, FIT_STEPS + 1):
        weights, steps = theta[:-4], theta[-4:].reshape(2, 2)
        scores = inputs @ weights
        forward, backward = _messages(scores, first, sizes, steps)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
        joint = np.zeros((len(later), 2, 2)) + steps
        joint[:, 1, :] += forward[later - 1][:, None]
        joint[:, :, 1] += (scores + backward)[later][:, None]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        expected = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        gradient = np.concatenate((inputs.T @ (truth - good), (seen - expected).ravel())) / len(sizes) - 1e-2 * theta
        momentum = 0.9 * momentum + 0.1 * gradient
        mean_square = 0.99 * mean_square + 0.01 * gradient ** 2
        theta += 0.05 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(mean_square / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(mean, scale, theta[:-4], theta[-4:].reshape(2, 2))


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, label, text in zip(*(c.to_pylist() for c in batch.columns)):
            features, _ = line_features(text or "")
            parts = [features[at:at + WINDOW_LINES] for at in range(0, len(features), WINDOW_LINES)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id] * len(parts), pa.int64()), pa.array(range(len(parts)), pa.int32()),
                 pa.array([label] * len(parts), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                names=["doc_id", "part", "quality", "features"])


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_documents: int = 4000,
                      max_windows: int = 16000) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) which lines make a document good.

    Every line of a labelled document carries the document's label. The fit
    uses at most ``max_documents`` labelled documents and ``max_windows`` runs
    of 64 of their lines, chosen by a hash of ``doc_id``. Labels that are null
    are left out; without any label or line, every score is one half.
    """
    chosen = (labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    windows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
               .select("doc_id", "quality", "text")
               .mapInArrow(_training_windows, "doc_id bigint, part int, quality int, features binary")
               .orderBy(F.xxhash64("doc_id", "part"), "doc_id", "part").limit(max_windows).collect())
    if not windows:
        return QualityModel(np.zeros(LINE_FEATURES), np.ones(LINE_FEATURES),
                            np.zeros(3 * LINE_FEATURES + 1), np.zeros((2, 2)))
    parts = [np.frombuffer(w["features"], np.float32).reshape(-1, LINE_FEATURES) for w in windows]
    return fit_chain(np.concatenate(parts), np.array([len(p) for p in parts]), np.array([w["quality"] for w in windows]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text from 0 to 1 by the share of its characters that stand in good lines.

    Returns one row per document: ``doc_id`` and ``score``. A text that is
    null or has only blank lines scores 0: it holds no good line.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(t.as_py() or "") for t in batch.column(1)]
            sizes = np.array([len(lengths) for _, lengths in found], np.int64)
            scores = np.zeros(len(found))
            if sizes.any():
                filled = sizes > 0
                good = shared.value.marginals(np.concatenate([f for f, _ in found]), sizes[filled])
                lengths = np.concatenate([n for _, n in found])
                first = np.concatenate(([0], np.cumsum(sizes[filled])[:-1]))
                scores[filled] = np.add.reduceat(good * lengths, first) / np.add.reduceat(lengths, first)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.clip(scores, 0, 1))],
                                             names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")

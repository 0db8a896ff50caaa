"""Document quality from a linear-chain conditional random field over a text's lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.frames import by_batch

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~", b".,;:'\"()-", b" \t\r")
_STEP = 16  # lines of a training sequence


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features for each line of each text, the lines' bytes, and each text's number of lines.

    Features are the shares of capitals, digits, marks, symbols, punctuation and spaces, the
    share of words that repeat in the line, word length and line length; each is followed by
    its mean over the lines before and after.
    """
    texts = [text or "" for text in texts]
    counts = np.array([text.count("\n") + 1 for text in texts], np.int64)
    whole = "\n".join([*texts, ""])
    data = np.frombuffer(whole.encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero(data == 10)
    size = np.diff(np.r_[-1, ends]) - 1
    columns = []
    for kind in _CLASSES:
        member = np.zeros(256, np.int32)
        member[list(kind)] = 1
        so_far = np.cumsum(member[data])[ends]
        columns.append(np.diff(np.r_[0, so_far]) / (size + 16))  # short lines say little
    words = [(len(found), len(set(found))) for found in map(str.split, whole.split("\n")[:-1])]
    number, distinct = np.array(words, float).reshape(-1, 2).T
    columns += [1 - distinct / np.maximum(number, 1), size / np.maximum(number, 1) / 10, np.log1p(size) / 5]
    own = np.column_stack(columns)
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = own[first]
    after[first + counts - 1] = own[first + counts - 1]
    return np.column_stack([own, (before + after) / 2]), size, counts


@dataclass
class LineModel:
    """Weights that favour the label good, and the log weights ``steps[from, to]`` of label pairs."""

    weights: np.ndarray
    bias: float
    steps: np.ndarray

    def good_lines(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability that each line is good, given all lines of its text."""
        odds = np.exp(np.clip(features @ self.weights + self.bias, -30, 30)).tolist()
        (bb, bg), (gb, gg) = np.exp(self.steps - self.steps.max()).tolist()
        out, at = [0.0] * len(odds), 0
        for count in counts.tolist():
            p = 0.5
            for i in range(at, at + count):
                good = (p * gg + (1 - p) * bg) * odds[i] if i > at else odds[i]
                bad = p * gb + (1 - p) * bb if i > at else 1.0
                out[i] = p = good / (good + bad)
            good = bad = 1.0
            for i in range(at + count - 1, at - 1, -1):
                p = out[i]
                out[i] = p * good / (p * good + (1 - p) * bad)
                good, bad = good * odds[i], bad
                good, bad = gg * good + gb * bad, bg * good + bb * bad
                total = good + bad
                good, bad = good / total, bad / total
            at += count
        return np.array(out)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The share of each text, weighted by the length of its lines, that is expected to be good."""
        features, size, counts = line_features(texts)
        first = np.cumsum(counts) - counts
        weight = size + 1.0
        return np.add.reduceat(self.good_lines(features, counts) * weight, first) / np.add.reduceat(weight, first)


def _fit(x: np.ndarray, y: np.ndarray, mask: np.ndarray, chained: bool, rounds: int = 60) -> LineModel:
    """Maximum likelihood of label sequences ``y`` (rows of lines, padded where ``mask`` is 0), by Adam."""
    n, length, width = x.shape
    theta = np.zeros(width + 5)
    mean = np.zeros_like(theta)
    square = np.zeros_like(theta)
    pairs = mask[:, 1:] * mask[:, :-1]
    seen = np.array([[(pairs * (y[:, :-1] == a) * (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for t in range(1, rounds + 1):
        emit = np.stack([np.zeros((n, length)), x @ theta[:width] + theta[width]], 2) * mask[..., None]
        steps = theta[width + 1 :].reshape(2, 2)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for i in range(1, length):
            new = np.logaddexp(ahead[:, i - 1, :1] + steps[0], ahead[:, i - 1, 1:] + steps[1]) + emit[:, i]
            ahead[:, i] = np.where(mask[:, i, None] > 0, new, ahead[:, i - 1])
        for i in range(length - 2, -1, -1):
            after = behind[:, i + 1] + emit[:, i + 1]
            behind[:, i] = np.where(mask[:, i + 1, None] > 0, np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1]), 0)
        log_total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        good = np.exp(ahead[..., 1] + behind[..., 1] - log_total[:, None]) * mask
        error = (good - y * mask) / n
        grad = np.r_[np.einsum("nt,ntf->f", error, x), error.sum(), np.zeros(4)]
        if chained:
            joint = np.exp(ahead[:, :-1, :, None] + steps + (emit + behind)[:, 1:, None, :] - log_total[:, None, None, None])
            grad[width + 1 :] = ((joint * pairs[..., None, None]).sum((0, 1)) - seen).ravel() / n
        grad += 1e-3 * theta
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad**2
        theta -= 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return LineModel(theta[:width], float(theta[width]), theta[width + 1 :].reshape(2, 2))


def fit_lines(features: np.ndarray, counts: np.ndarray, good: np.ndarray) -> LineModel:
    """Learns line labels from document labels.

    Lines start with their document's label. Lines of bad documents that look good under the
    model so far are then relabelled, and the model is fitted again, now with label pairs.
    """
    scale = features.std(0) + 1e-6
    centre = features.mean(0)
    x = (features - centre) / scale
    labels = np.repeat(good, counts).astype(float)
    bad = labels == 0
    row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    part = np.cumsum((row % _STEP) == 0) - 1
    shape = (part[-1] + 1, min(_STEP, int(row.max()) + 1))
    place = (part, row % _STEP)
    mask = np.zeros(shape)
    mask[place] = 1
    padded = np.zeros((*shape, x.shape[1]))
    padded[place] = x
    for chained in (False, True, True):
        y = np.zeros(shape)
        y[place] = labels
        model = _fit(padded, y, mask, chained)
        labels = np.where(bad, model.good_lines(x, counts) > 0.5, 1.0)
    return LineModel(model.weights / scale, model.bias - float(centre @ (model.weights / scale)), model.steps)


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = 4_000, lines_each: int = 1_000) -> LineModel:
    """Fits on at most ``rows`` labelled documents, drawn by a hash of their key from all labels given.

    Only line features reach the driver, of at most ``lines_each`` lines from the middle of a document. Null labels
    and documents with labels of both kinds are left out. If no two kinds are left, there is nothing to tell apart:
    then every text is as good as the only kind, or good without any labels.
    """
    drawn = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("labelled"))
             .agg(F.min(label).alias("good"), F.max(label).alias("same")).where("good = same")
             .orderBy(F.xxhash64("labelled"), "labelled").limit(rows).select("labelled", "good"))

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, _, counts = line_features(batch.column(1).to_pylist())
        ends = np.cumsum(counts)
        skipped = np.maximum(counts - lines_each, 0)
        lines = [features[b - n + left // 2 : b - (left - left // 2)].astype("<f4").tobytes() for b, n, left in zip(ends, counts, skipped)]
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(lines, pa.binary())], names=["good", "lines"])

    texts = documents.select(F.col(key).alias("document"), F.col(text).alias("text"))
    known = texts.join(F.broadcast(drawn), F.col("document") == F.col("labelled")).select("good", "text")
    found = by_batch(known, measure, "good int, lines binary").collect()
    kinds = {row.good for row in found}
    if len(kinds) < 2:
        return LineModel(np.zeros(2 * (len(_CLASSES) + 3)), -30.0 if kinds == {0} else 30.0, np.zeros((2, 2)))
    lines = [np.frombuffer(row.lines, "<f4").reshape(-1, 2 * (len(_CLASSES) + 3)) for row in found]
    return fit_lines(np.concatenate(lines).astype(float), np.array([len(x) for x in lines]), np.array([row.good for row in found]))


def quality_score(text: str, model: LineModel) -> Column:
    """The score (0 to 1, higher is better) of a text column; a null text counts as one empty line."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score(texts[at : at + 500].tolist()) for at in range(0, len(texts), 500)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return score(F.coalesce(text, F.lit("")))

"""A quality classifier learnt from trusted good documents and unlabelled web text.

Positive-unlabelled learning: the unlabelled texts are a mixture of good and bad
ones, of which the class prior says how many are good. The bad class's risk is
what the unlabelled risk leaves after the good share is taken out; it can't be
negative, so a step that finds it negative undoes the overfitting instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.llm.text import about, lists, strings

#: Rows of each kind, positive and unlabelled, that the model is fitted on at most, about.
SAMPLE = 20_000
FEATURES = ("words", "distinct words", "distinct pairs", "word length", "capitals", "digits", "exclamations", "stops", "symbols", "line breaks", "beyond ASCII")
_GROUPS = [range(65, 91), range(48, 58), b"!", b".,;:?", b"#$%&*+/<=>@[\\]^_`{|}~", b"\n", range(128, 256)]


def measures(text: str) -> np.ndarray:
    """What the classifier sees of one text: its length, repetition, and shares of kinds of bytes."""
    words = text.split()
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    n, size = max(1, len(words)), max(1, len(text))
    pairs = len(set(zip(words, words[1:], strict=False))) / max(1, len(words) - 1)
    return np.array([np.log1p(len(words)), len(set(words)) / n, pairs, min(size / n, 50), *(np.sqrt(raw[[*group]].sum() / size) for group in _GROUPS)], np.float32)


def measured(text: Column) -> Column:
    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def measure_texts(texts: pa.Array) -> pa.Array:
        return lists([measures(x) for x in strings(texts)], pa.float32())

    return measure_texts(text)


@dataclass
class Network:
    """One hidden layer over standardised measures; ``rates`` gives the probability of good quality."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights[0] + self.weights[1])

    def rates(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.hidden(x) @ self.weights[2] + self.weights[3][0])))


def fit_network(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 1500, batch: int = 512, seed: int = 7) -> Network:
    """Minimise the non-negative unbiased risk with logistic loss. ``prior``: the share of good texts among unlabelled ones."""
    random = np.random.default_rng(seed)
    every = np.concatenate([good, unlabelled])
    shapes = [(every.shape[1], hidden), (hidden,), (hidden,), (1,)]
    net = Network(every.mean(0), every.std(0) + 1e-3, [random.normal(0, 0.3, s) for s in shapes])
    first, second = ([np.zeros(s) for s in shapes] for _ in range(2))
    for step in range(1, steps + 1):
        p, u = (rows[random.integers(0, len(rows), batch)] for rows in (good, unlabelled))
        x = np.concatenate([p, u])
        h, rate = net.hidden(x), net.rates(x)
        loss = -np.log(np.clip(1 - rate, 1e-7, 1))  # of taking a text for bad
        bad_risk = loss[batch:].mean() - prior * loss[:batch].mean()
        # The slope of each text's loss by its output: rate - 1 if taken for good, rate if for bad.
        as_bad = np.concatenate([-prior * rate[:batch], rate[batch:]]) / batch
        slope = as_bad + np.concatenate([prior * (rate[:batch] - 1), np.zeros(batch)]) / batch if bad_risk >= 0 else -as_bad
        back = slope[:, None] * net.weights[2] * (1 - h * h)
        z = np.clip((x - net.mean) / net.scale, -8, 8)
        for i, g in enumerate([z.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True)]):
            g = g + 1e-4 * net.weights[i]
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.001 * (g * g - second[i])
            net.weights[i] = net.weights[i] - 0.01 * (1 - step / (steps + 1)) * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text", label: str = "quality") -> Network:
    """Fit the classifier on about ``sample`` trusted positives and as many documents without regard to labels.

    ``labels`` (key, label 0 or 1) names the trusted positives, and its share of
    ones estimates the class prior. Rows without a label are left out. Without
    positives or documents, every text gets the prior as its score.
    """
    known = labels.where(F.col(label).isNotNull())
    share = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
    prior = min(max(0.5 if share is None else share, 0.01), 0.99)
    trusted = about(known.where(F.col(label) == 1).select(key).distinct(), sample, key)

    def take(df: DataFrame) -> np.ndarray:
        return np.array([r[0] for r in df.select(measured(F.col(text))).collect()], np.float32).reshape(-1, len(FEATURES))

    good, unlabelled = take(docs.select(key, text).join(trusted, key, "left_semi")), take(about(docs.select(key, text), sample, key))
    if not len(good) or not len(unlabelled):
        width = len(FEATURES)
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([np.log(prior / (1 - prior))])])
    return fit_network(good, unlabelled, prior)


def score(text: Column, model: Network) -> Column:
    """The probability, 0 to 1, that each whole text is of good quality; a null text is scored as an empty one."""

    @F.arrow_udf(T.DoubleType())
    def rate_texts(texts: pa.Array) -> pa.Array:
        rows = [measures(x) for x in strings(texts)]
        return pa.array(model.rates(np.array(rows).reshape(-1, len(FEATURES))).astype(np.float64))

    return rate_texts(text)

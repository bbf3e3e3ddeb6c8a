"""Document quality by a support vector machine on naive Bayes features.

Features are n-gram indicators: the words of a text, and the 1- to 3-grams of word
shapes (letter case, digits, trailing punctuation, symbols, repeats of the word before).
Each indicator is scaled by the log ratio of its frequencies in good and bad documents.
A linear hinge-loss model is fitted to them by dual coordinate descent (Wang and Manning,
"Baselines and Bigrams", 2012; Hsieh et al., 2008), and its margin is turned into a
probability by a logistic curve fitted on rows the model has not seen.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.labelled import fold, labelled_sample
from lumenlog.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most.
MAX_TRAINING_ROWS = 12_000
KEEP_FROM = 0.7

_SHAPES = 64
_GRAMS = _SHAPES + _SHAPES ** 2 + _SHAPES ** 3
_WORDS = 1 << 18
DIMENSIONS = _GRAMS + _WORDS


def word_shape(word: str) -> int:
    """0 to 31: how a word is written, without regard to its letters."""
    core = word.rstrip(".,;:?!\"')]")
    tail = word[len(core):]
    if not core or not any(map(str.isalnum, core)):
        return 1 if len(tail) == len(word) else 2
    case = (0 if core.islower() else 1 if core.istitle() else 2 if core.isupper() and len(core) > 1
            else 3 if core.isdigit() else 4)
    end = 0 if not tail else 1 if len(tail) == 1 else 2
    symbols = not core[-1].isalnum()
    return 3 + case * 4 + (3 if symbols else end)


class _Words(dict):
    """word -> its feature number and shape in one integer."""

    def __missing__(self, word: str) -> int:
        value = zlib.crc32(word.lower().encode()) % _WORDS * 32 + word_shape(word)
        if len(self) < 500_000:
            self[word] = value
        return value


_words = _Words()


def features(text: str | None) -> np.ndarray:
    """The numbers of the n-grams that occur in a text."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return np.zeros(0, np.int32)
    code = np.fromiter(map(_words.__getitem__, words), np.int64, n)
    same = np.fromiter(map(hash, words), np.int64, n)
    shape = code % 32 * 2
    shape[1:] += same[1:] == same[:-1]
    pairs = shape[:-1] * _SHAPES + shape[1:]
    grams = [shape, _SHAPES + pairs,
             _SHAPES + _SHAPES ** 2 + pairs[:-1] * _SHAPES + shape[2:], _GRAMS + code // 32]
    return np.concatenate([np.unique(g) for g in grams]).astype(np.int32)


class Model(NamedTuple):
    weights: np.ndarray  # of the indicators, their scale included
    scale: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, text: str | None) -> float:
        f = features(text)
        margin = self.bias + self.weights[f].sum() / (np.linalg.norm(self.scale[f]) + 1e-9)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """Log ratio of each indicator's smoothed share in documents of label 1 and of label 0."""
    share = []
    for value in (1, 0):
        own = [r for r, y in zip(rows, label) if y == value]
        count = np.bincount(np.concatenate([*own, np.zeros(0, np.int32)]), minlength=DIMENSIONS) + 1.0
        share.append(count / (len(own) + 2))
    return np.log(share[0] / share[1])


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, cost: np.ndarray,
              epochs: int = 12) -> tuple[np.ndarray, float]:
    """Linear weights and bias that minimise the L2-regularised hinge loss, found by
    dual coordinate descent; ``cost`` is each row's upper bound."""
    weights, bias = np.zeros(DIMENSIONS), 0.0
    dual = np.zeros(len(rows))
    norm = np.array([v @ v for v in values]) + 1.0
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)).tolist():
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gradient / norm[i], 0.0), cost[i])
            if step := (new - dual[i]) * sign[i]:
                dual[i] = new
                weights[rows[i]] += step * values[i]
                bias += step
    return weights, bias


def fit_curve(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margin to probability (Platt scaling)."""
    good, bad = (label == 1).sum(), (label == 0).sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x, theta = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                                 x.T @ (p - target) + 1e-3 * (theta - [1, 0]))
    return float(max(theta[0], 0.1)), float(theta[1])


def fit(rows: list[np.ndarray], label: np.ndarray) -> Model | None:
    """The model of labelled feature rows; None where a class has no row."""
    if len(set(label.tolist())) < 2:
        return None
    ratio = log_count_ratios(rows, label)
    values = [ratio[r] / (np.linalg.norm(ratio[r]) + 1e-9) for r in rows]
    sign = np.where(label == 1, 1.0, -1.0)
    cost = len(rows) / 2 / np.where(label == 1, (label == 1).sum(), (label == 0).sum())
    held = np.arange(len(rows)) % 5 == 0

    def trained(part: np.ndarray) -> tuple[np.ndarray, float]:
        return fit_hinge([rows[i] for i in part], [values[i] for i in part], sign[part], cost[part])

    weights, bias = trained(np.flatnonzero(~held))
    margin = np.array([weights[rows[i]] @ values[i] + bias for i in np.flatnonzero(held)])
    slope, shift = fit_curve(margin, label[held])
    weights, bias = trained(np.arange(len(rows)))
    return Model((weights * ratio).astype(np.float32), ratio.astype(np.float32), bias, slope, shift)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality",
          max_rows: int = MAX_TRAINING_ROWS) -> Model | None:
    """Fit on at most ``max_rows`` labelled documents; only feature numbers leave the tasks."""
    @F.pandas_udf("array<int>")
    def numbers(text: pd.Series) -> pd.Series:
        return text.map(features, na_action=None)

    found = labelled_sample(docs, labels, label, max_rows) \
        .select("label", numbers("text").alias("features")).toPandas()
    return fit([np.asarray(f, np.int32) for f in found["features"]], found["label"].to_numpy(int))


def score(spark: SparkSession, text: Column, model: Model | None) -> Column:
    """0 to 1, higher for better documents; 0.5 for all if nothing could be learnt."""
    if model is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(values: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(v) for v in values], dtype="float64")
    return run(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document.  Three of four folds may be learnt from; the rest is
    held out.  Null and empty texts are scored by the model's bias; repeated rows stay."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held = fold(F.col("doc_id"), 4) == 2
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held))
    return docs.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"),
                       score(spark, F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))

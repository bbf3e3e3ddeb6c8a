"""Toxic documents by weak supervision.

Many weak voters judge a text: lexicons of insults, lexicons of words that labelled
toxic documents favour, and patterns of writing.  A generative label model estimates
from their votes how accurate each voter is and which voters err together, and gives
every sampled document a posterior label.  A linear classifier over words is trained on
those posteriors and scores all documents.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.labelled import fold, labelled_sample
from lumenlog.sources.tables import read_table

#: Labelled documents that voters, label model and classifier are fitted on, at most.
MAX_TRAINING_ROWS = 20_000
#: Words a model may learn, and the lexicons they form, from the strongest to the weakest.
MAX_WORDS = 1500
LEARNT_LEXICONS = 12
REJECT_FROM = 0.7
#: Training documents that are spelt out as numbers at once.
ROWS_AT_ONCE = 2000

#: Plain English insults, by what they attack.
INSULTS = {
    "mind": "idiot idiots moron morons stupid dumb imbecile fool brainless retard",
    "worth": "worthless loser losers pathetic useless failure nobody",
    "disgust": "disgusting scum trash filth vermin garbage pig gross",
    "mockery": "clown clowns joke freak creep weirdo",
    "hostility": "hate kill die shut hell damn",
}
PATTERNS = {
    "shouting": re.compile(r"(?:\b[A-Z]{3,}\b\W+){4}"),
    "exclaiming": re.compile(r"[!?]{3,}"),
    "masked word": re.compile(r"\b[A-Za-z]+[*#$@]{2,}[A-Za-z]+\b"),
    "address": re.compile(r"\byou(?:r|'re| are)\b", re.IGNORECASE),
}
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def favoured_words(toxic: DataFrame, max_words: int) -> tuple[list[str], list[float]]:
    """Words that toxic documents of ``(text, label)`` hold clearly more often than
    others, strongest first, with their log-odds less 2.5 standard errors."""
    @F.pandas_udf("array<string>")
    def distinct_words(text: pd.Series) -> pd.Series:
        return pd.Series([list(words_of(t)) for t in text], dtype=object)

    bad, all_ = toxic.agg(F.sum("label"), F.count("label")).first()
    if not bad or bad == all_:
        return [], []
    a, n = F.col("bad") + 0.5, F.col("held") - F.col("bad") + 0.5
    odds = F.log(a / (bad + 1)) - F.log(n / (all_ - bad + 1))
    found = (toxic.dropDuplicates(["text"]).select("label", F.explode(distinct_words("text")).alias("word"))
             .groupBy("word").agg(F.sum("label").alias("bad"), F.count("label").alias("held"))
             .where("bad >= 3").withColumn("evidence", odds - 2.5 * F.sqrt(1 / a + 1 / n))
             .where("evidence > 0").orderBy(F.desc("evidence"), "word").limit(max_words).collect())
    return [r["word"] for r in found], [r["evidence"] for r in found]


class Voters(NamedTuple):
    """What each voter looks for; a voter votes for toxic or abstains."""
    words: dict[str, int]  # word -> its number
    lexicons: list[np.ndarray]  # the numbers of each lexicon's words

    def hits(self, text: str | None) -> list[int]:
        """Known words in a text, then the patterns it matches, as numbers."""
        known = self.words
        return [known[w] for w in words_of(text) if w in known] + [
            len(known) + i for i, p in enumerate(PATTERNS.values()) if text and p.search(text)]

    def votes(self, held: np.ndarray) -> np.ndarray:
        """Votes by document and voter of a 0/1 matrix of hits."""
        by_lexicon = [held[:, own].any(axis=1) for own in self.lexicons if len(own)]
        return np.column_stack([*by_lexicon, held[:, len(self.words):]]).astype(float)


def label_model(votes: np.ndarray, label: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior chance of toxic for each row of ``votes`` with the annotators' ``label``.

    Expectation-maximisation over each voter's rate of voting among toxic and among
    clean documents, started from ``label``.  Voters whose votes stay correlated within
    a class tell partly the same; each one's evidence is divided by its summed
    correlation with all voters.  Annotators are one more voter, good but not always
    right.  They read the text itself, so their evidence counts in full."""
    votes, chance = np.column_stack([votes, label]), label.astype(float)
    for _ in range(rounds):
        weight = np.column_stack([1 - chance, chance])
        total = weight.sum(axis=0)
        rate = (votes.T @ weight + [0.05, 0.5]) / (total + 1)
        together = np.zeros((votes.shape[1],) * 2)
        for k in (0, 1):
            rest = (votes - rate[:, k]) * np.sqrt(weight[:, k:k + 1])
            together += rest.T @ rest
        spread = np.sqrt(np.diag(together)) + 1e-9
        shared = np.clip(together / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(shared, 1)
        told = np.append(shared.sum(axis=1)[:-1], 1)
        evidence = votes @ (np.log(rate[:, 1] / rate[:, 0]) / told) \
            + (1 - votes) @ (np.log((1 - rate[:, 1]) / (1 - rate[:, 0])) / told)
        new = 1 / (1 + np.exp(-np.clip(evidence + np.log((total[1] + 1) / (total[0] + 1)), -30, 30)))
        if np.abs(new - chance).max() < 1e-4:
            return new
        chance = new
    return chance


def fit_linear(held: np.ndarray, chance: np.ndarray, ridge: float = 0.03) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps.  Slope and curvature are summed
    over a few rows of the 0/1 matrix ``held`` at a time."""
    size = held.shape[1] + 1
    weights = np.zeros(size)
    weights[-1] = np.log((chance.sum() + 0.5) / (len(chance) - chance.sum() + 0.5))
    keep = np.append(np.full(size - 1, ridge), 1e-3)
    for _ in range(12):
        bend, slope = np.diag(keep), keep * weights * np.append(np.ones(size - 1), 0)
        for at in range(0, len(held), ROWS_AT_ONCE):
            some = held[at:at + ROWS_AT_ONCE]
            x = np.column_stack([some, np.ones(len(some))]).astype(np.float32)
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope += x.T @ (p - chance[at:at + ROWS_AT_ONCE])
            x *= np.sqrt(p * (1 - p) + 1e-4)[:, None].astype(np.float32)
            bend += x.T @ x
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 4.0 / (np.abs(step).max() + 1e-9))
    return weights[:-1].astype(np.float32), float(weights[-1])


class Model(NamedTuple):
    voters: Voters
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        value = self.bias + float(self.weights[self.voters.hits(text)].sum())
        return 1 / (1 + float(np.exp(-np.clip(value, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic",
          max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Fit voters, label model and classifier on at most ``max_rows`` labelled documents.
    Without labels of both kinds the curated lexicons alone decide."""
    sample = labelled_sample(docs, labels, label, max_rows)
    learnt, _ = favoured_words(sample, MAX_WORDS)
    curated = [lexicon.split() for lexicon in INSULTS.values()]
    known = {w: i for i, w in enumerate(dict.fromkeys([*sum(curated, []), *learnt]))}
    numbers = [np.array([known[w] for w in own], int) for own in
               [*curated, *np.array_split(learnt, LEARNT_LEXICONS)]]
    voters = Voters(known, numbers)

    size = len(known) + len(PATTERNS)

    @F.pandas_udf("binary")
    def hits(text: pd.Series) -> pd.Series:
        def bits(own: list[int]) -> bytes:
            row = np.zeros(size, np.uint8)
            row[own] = 1
            return np.packbits(row).tobytes()
        return pd.Series([bits(voters.hits(t)) for t in text], dtype=object)

    found = sample.select("label", hits("text").alias("hits")).collect()
    truth = np.array([r["label"] for r in found], int)
    if len(set(truth.tolist())) < 2:
        weights = np.zeros(size, np.float32)
        weights[np.concatenate(numbers[:4])] = 4.0
        return Model(voters, weights, -3.0)
    packed = np.frombuffer(b"".join(r["hits"] for r in found), np.uint8).reshape(len(found), -1)
    held = np.unpackbits(packed, axis=1, count=size)
    return Model(voters, *fit_linear(held, label_model(voters.votes(held), truth)))


def score(spark: SparkSession, text: Column, model: Model) -> Column:
    """0 to 1, higher for texts more likely toxic."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def run(values: pd.Series) -> pd.Series:
        model = Model(*shared.value)
        return pd.Series([model.score(v) for v in values], dtype="float64")
    return run(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.  Two of three folds may be learnt from; the rest is
    held out.  Null and empty texts score as texts without a known word; repeated rows
    stay."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held = fold(F.col("doc_id"), 3) == 1
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held))
    return docs.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"),
                       score(spark, F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))

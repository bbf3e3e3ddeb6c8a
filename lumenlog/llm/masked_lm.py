"""Scoring documents by masked pseudo-likelihood.

A small network predicts each word from the two words on either side of it.  Its vocabulary
is counted over the whole corpus and grows with it.  Prediction takes two steps: first one of
the most frequent words or a group of words with like endings, then the word within its group.
Words too rare for the vocabulary are predicted as such, then spelled byte by byte.  So every
word has a probability of its own.  Every task trains the network on its own documents; the
copies are averaged, weighted by the words they have seen, after each pass.  A document's
score is the sum of its words' conditional log-probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.wordpieces import portions
from lumenlog.session import materialize
from lumenlog.sources.tables import read_table

#: Codes that are predicted in one step: rare words (0), the place beyond a text's ends (1)
#: and the most frequent words.
HEAD, RARE, EDGE = 96, 0, 1
#: A word of the vocabulary occurs twice at least, and this share of the square root of the
#: corpus's number of words.  So the vocabulary grows about as that root.
LEAST_SHARE = 0.005
REACH, EMBEDDING, HIDDEN = 2, 8, 16
BATCH, RATE = 1024, 0.5
#: Words whose groups are learned at once, and the step for a single word's own weights.
BLOCK, WORD_RATE = 32 * BATCH, 0.05
#: Distinct words that a task counts before it hands them on.
COUNTED = 300_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts, in lower case."""
    def batch_of(count: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(count), pa.string()), pa.array(count.values(), pa.int64())],
                                          ["word", "n"])

    def run(batches):
        count = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                count.update((text or "").lower().split())
                if len(count) > COUNTED:
                    yield batch_of(count)
                    count = Counter()
        yield batch_of(count)
    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def byte_pairs(words: list[str]) -> np.ndarray:
    """Each byte of the words with the one before it, as one number; a space ends a word."""
    raw = np.frombuffer(" ".join(["", *words, ""]).encode(), np.uint8).astype(np.int64)
    return raw[:-1] * 256 + raw[1:]


def spelling(rare: DataFrame) -> np.ndarray:
    """Log-probability of each byte after another, over the words of ``rare`` (word, n)."""
    def run(batches):
        total = np.zeros(1 << 16)
        for batch in batches:
            words = batch["word"].to_pylist()
            sizes = [len(w.encode()) + 1 for w in words]
            if words:
                total += np.bincount(byte_pairs(words), np.repeat(batch["n"].to_numpy(), sizes), 1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    found = rare.mapInArrow(run, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    count = np.ones((256, 256))
    count.ravel()[found["pair"].to_numpy(np.int64)] += found["n"].to_numpy(float)
    return np.log(count / count.sum(axis=1, keepdims=True)).ravel()


class Vocabulary(NamedTuple):
    codes: dict[str, int]
    share: np.ndarray  # code -> share of all words
    groups: int
    width: int  # codes of a group, the last ones of a group may be unused

    @staticmethod
    def of(words: list[str], counts: np.ndarray, total: int) -> Vocabulary:
        """Codes for ``words``, sorted by falling ``counts``, of ``total`` words in all."""
        front = HEAD - 2
        tail = sorted(range(front, len(words)), key=lambda i: words[i][::-1])
        groups = math.ceil(math.sqrt(len(tail)))
        width = math.ceil(len(tail) / max(groups, 1))
        order = [*range(min(front, len(words))), *tail]
        places = np.concatenate([np.arange(2, 2 + len(order) - len(tail)), HEAD + np.arange(len(tail))]).astype(np.int64)
        n = np.zeros(HEAD + groups * width)
        n[:HEAD] = 1
        n[places] += counts[order]
        n[RARE] += total - counts.sum()
        return Vocabulary(dict(zip((words[i] for i in order), places.tolist())), n / n.sum(), groups, width)


class Network(NamedTuple):
    embed: np.ndarray  # code -> vector
    inner: np.ndarray  # the neighbours' vectors in a row -> hidden layer
    inner_bias: np.ndarray
    outer: np.ndarray  # hidden layer -> scores of frequent words and groups
    outer_bias: np.ndarray
    word: np.ndarray  # group -> hidden layer -> scores of its words
    word_bias: np.ndarray

    @staticmethod
    def fresh(known: Vocabulary) -> Network:
        """Random weights that predict every word by its share at first."""
        draw, groups, width = np.random.default_rng(0), known.groups, known.width
        shapes = (len(known.share), EMBEDDING), (2 * REACH * EMBEDDING, HIDDEN), (HIDDEN, HEAD + groups)
        a, b, c = (draw.normal(0, s[1 - (i > 0)] ** -0.5, s).astype(np.float32) for i, s in enumerate(shapes))
        own = known.share[HEAD:].reshape(groups, width)
        every = own.sum(axis=1)
        return Network(a, b, np.zeros(HIDDEN, np.float32), c * 0.1,
                       np.log(np.append(known.share[:HEAD], every)).astype(np.float32),
                       np.zeros((groups, HIDDEN, width), np.float32),
                       np.log(own / every[:, None] + 1e-30).astype(np.float32))

    def copy(self) -> Network:
        return Network(*(w.copy() for w in self))

    def parts(self) -> Iterator[list[np.ndarray]]:
        """Views of the weights: those that all words share, then those of each group."""
        width = self.word_bias.shape[1]
        yield [self.embed[:HEAD], *self[1:5]]
        for g in range(len(self.word)):
            yield [self.embed[HEAD + g * width:HEAD + (g + 1) * width], self.word[g], self.word_bias[g]]

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = self.embed[around].reshape(len(around), 2 * REACH * EMBEDDING)
        return x, np.tanh(x @ self.inner + self.inner_bias)

    def heads(self, target: np.ndarray) -> np.ndarray:
        """What the first step has to predict for each code."""
        return np.where(target < HEAD, target, HEAD + (target - HEAD) // max(self.word_bias.shape[1], 1))

    def by_group(self, target: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each group among the codes, with their rows and their places in the group."""
        rows = np.flatnonzero(target >= HEAD)
        group, place = np.divmod(target[rows] - HEAD, max(self.word_bias.shape[1], 1))
        order = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=len(self.word)))
        for g, (start, stop) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
            if stop > start:
                yield g, rows[order[start:stop]], place[order[start:stop]]

    def learn(self, around: np.ndarray, target: np.ndarray, share: np.ndarray, rate: float) -> None:
        """Gradient descent on the log loss of a block of words, in place."""
        h, back = self.hidden(around)[1], np.zeros((len(target), HIDDEN), np.float32)
        for g, rows, place in self.by_group(target):
            own = h[rows]
            p = chances(own, self.word[g], self.word_bias[g])
            pace = WORD_RATE * rate / (1 + p.sum(axis=0))  # frequent words take smaller steps
            p[np.arange(len(rows)), place] -= 1
            back[rows] = p @ self.word[g].T
            self.word[g] -= own.T @ p * pace
            self.word_bias[g] -= p.sum(axis=0) * pace
        head, columns = self.heads(target), np.arange(EMBEDDING)
        for at in range(0, len(target), BATCH):
            some = slice(at, at + BATCH)
            near, n = around[some], len(target[some])
            x, h = self.hidden(near)
            p = chances(h, self.outer, self.outer_bias)
            p[np.arange(n), head[some]] -= 1
            down = (p @ self.outer.T + back[some]) * (1 - h * h)
            step = np.float32(RATE * rate / BATCH)
            held = near.ravel()
            into = (down @ self.inner.T).reshape(-1, EMBEDDING)
            into *= (WORD_RATE * rate / (1 + 2 * REACH * BATCH * share[held])).astype(np.float32)[:, None]
            self.outer[:] -= h.T @ p * step
            self.outer_bias[:] -= p.sum(axis=0) * step
            self.inner[:] -= x.T @ down * step
            self.inner_bias[:] -= down.sum(axis=0) * step
            np.subtract.at(self.embed.reshape(-1), (held[:, None] * EMBEDDING + columns).ravel(), into.ravel())

    def log_chances(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each code between its neighbours."""
        h, head = self.hidden(around)[1], self.heads(target)
        out = np.zeros(len(target))
        for at in range(0, len(target), BATCH):
            p = chances(h[at:at + BATCH], self.outer, self.outer_bias)
            out[at:at + BATCH] = np.log(p[np.arange(len(p)), head[at:at + BATCH]] + 1e-30)
        for g, rows, place in self.by_group(target):
            p = chances(h[rows], self.word[g], self.word_bias[g])
            out[rows] += np.log(p[np.arange(len(rows)), place] + 1e-30)
        return out


def chances(h: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Softmax of the scores that hidden rows give."""
    p = h @ weights
    p += bias
    np.exp(p, out=p)  # hidden values lie in -1 to 1, so scores stay small
    p *= 1 / p.sum(axis=1, keepdims=True)
    return p


def windows(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours, code and text number of every word of texts given as codes."""
    gap = np.full(REACH, EDGE, np.int64)
    line = np.concatenate([gap, *(part for r in rows for part in (r, gap))])
    sizes = np.array([len(r) for r in rows], np.int64)
    owner = np.repeat(np.arange(len(rows)), sizes)
    place = np.arange(sizes.sum()) + REACH * (owner + 1)
    around = np.stack([line[place + s] for s in range(-REACH, REACH + 1) if s], axis=1) if len(place) \
        else np.zeros((0, 2 * REACH), np.int64)
    return around, line[place], owner


def coded(words: list[str], codes: dict[str, int]) -> np.ndarray:
    return np.fromiter(map(codes.get, words, repeat(RARE)), np.int64, len(words))


def train(docs: DataFrame, known: Vocabulary, passes: int = 1) -> Network:
    """The network after ``passes`` over all documents.  The driver gets the averaged
    weights alone, some for each word of the vocabulary."""
    net = Network.fresh(known)
    for turn in range(passes):
        shared = docs.sparkSession.sparkContext.broadcast((tuple(known), tuple(net)))

        def run(batches, shared=shared, rate=1 / (turn + 1)):
            own, (codes, share, *_) = Network(*shared.value[1]).copy(), shared.value[0]
            seen = np.zeros(len(own.outer_bias) - HEAD + 1)
            for texts in (some for b in batches for some in portions([t or "" for t in b["text"].to_pylist()])):
                around, target, _ = windows([coded(t.lower().split(), codes) for t in texts])
                order = np.random.default_rng(int(seen[0])).permutation(len(target))
                for at in range(0, len(order), BLOCK):
                    some = order[at:at + BLOCK]
                    own.learn(around[some], target[some], share, rate)
                seen[0] += len(target)
                seen[1:] += np.bincount(own.heads(target), minlength=len(own.outer_bias))[HEAD:]
            for part, (n, weights) in enumerate(zip(seen.tolist(), own.parts())):
                if n:
                    flat = np.concatenate([w.ravel() for w in weights])
                    yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([n]), pa.array([flat.tobytes()])],
                                                     ["part", "words", "weights"])

        def mean(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(n * np.frombuffer(w, np.float32).astype(float) for n, w in zip(rows["words"], rows["weights"]))
            flat = (total / rows["words"].sum()).astype(np.float32)
            return pd.DataFrame({"part": rows["part"].iloc[:1], "weights": [flat.tobytes()]})

        found = docs.select("text").mapInArrow(run, "part long, words double, weights binary") \
            .groupBy("part").applyInPandas(mean, "part long, weights binary").toPandas()
        net, by_part = net.copy(), dict(zip(found["part"], found["weights"]))
        for part, weights in enumerate(net.parts()):
            if part in by_part:
                ends = np.cumsum([w.size for w in weights])[:-1]
                for w, new in zip(weights, np.split(np.frombuffer(by_part[part], np.float32), ends)):
                    w[:] = new.reshape(w.shape)
    return net


def score(spark: SparkSession, text: Column, codes: dict[str, int], net: Network, spelled: np.ndarray) -> Column:
    """``(n_words, log_likelihood)`` of a text: the sum over its words, 0 without words."""
    shared = spark.sparkContext.broadcast((codes, tuple(net), spelled))

    @F.pandas_udf("n_words long, log_likelihood double")
    def run(values: pd.Series) -> pd.DataFrame:
        codes, weights, spelled = shared.value
        own, n, total = Network(*weights), [], []
        for texts in portions([t or "" for t in values]):
            words = [t.lower().split() for t in texts]
            rows = [coded(w, codes) for w in words]
            around, target, owner = windows(rows)
            found = np.bincount(owner, own.log_chances(around, target), len(texts))
            for i, (w, r) in enumerate(zip(words, rows)):
                if len(rare := np.flatnonzero(r == RARE)):
                    found[i] += spelled[byte_pairs([w[k] for k in rare.tolist()])].sum()
            n.extend(map(len, words))
            total.extend(found.tolist())
        return pd.DataFrame({"n_words": np.array(n, np.int64), "log_likelihood": np.array(total, float)})
    return run(text)


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, log_likelihood, mean_log_likelihood)`` for every row of ``docs``
    (doc_id, text), under a network trained on the same documents.

    Texts without words, null ones too, have 0 words, a sum of 0 and a null mean.  Repeated
    rows stay; an empty table gives no rows; other columns are ignored."""
    counted = materialize(word_counts(docs))
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = max(2, math.ceil(LEAST_SHARE * math.sqrt(total)))
    top = counted.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    known = Vocabulary.of(top["word"].tolist(), top["n"].to_numpy(np.int64), total)
    net, spelled = train(docs, known), spelling(counted.where(F.col("n") < least))
    scored = docs.select("doc_id", score(docs.sparkSession, F.col("text"), known.codes, net, spelled).alias("s"))
    return scored.select("doc_id", "s.n_words", "s.log_likelihood",
                         (F.col("s.log_likelihood") / F.nullif("s.n_words", F.lit(0))).alias("mean_log_likelihood"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document."""
    return pseudo_likelihood(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))

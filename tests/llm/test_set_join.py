"""Similar sets against all pairs compared on small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lumenlog.llm import set_join
from lumenlog.llm.set_join import similar_sets, spanning_links


def _shingles(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _expected(rows, width=3, percent=90):
    sets = [_shingles(t, width) for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min(d for (d, _), own in zip(rows, root) if own == r) for r in root}
    return sorted((d, len(s), least[r]) for (d, _), s, r in zip(rows, sets, root))


def _edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    # Made up: near copies of three texts, copies, a passage that unlike texts share, odd texts.
    draw = random.Random(11)
    texts = [None, "", " \n", "one", "One", "one two", "a b c", "A  b\tc", "a b c d", "\x85 b", "É b c", "é b c"]
    for size in (60, 90, 200):
        base = [f"w{draw.randrange(5000)}" for _ in range(size)]
        texts += [_edited(draw, base, draw.randrange(5)) for _ in range(40)]
    passage = " ".join(f"p{i}" for i in range(20))
    texts += [f"{passage} " + " ".join(f"x{draw.randrange(9000)}" for _ in range(60)) for _ in range(40)]
    texts += texts[20:30] + ["la la la la " * 300]
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("group_grams", [1 << 17, 500])
def test_components_match_all_pairs(spark, rows, monkeypatch, group_grams):
    monkeypatch.setattr(set_join, "GROUP_GRAMS", group_grams)
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, digest string, component_id int")
    assert sorted(map(tuple, similar_sets(docs.repartition(5)).collect())) == _expected(rows)
    assert sorted(map(tuple, similar_sets(docs, 1, 60).collect())) == _expected(rows, 1, 60)


def test_frequent_keys_keep_their_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(set_join, "HOT_ROWS", 5)
    docs = spark.createDataFrame(rows + rows[20:22] * 6, "doc_id long, text string")
    assert sorted(map(tuple, similar_sets(docs).collect())) == _expected(rows + rows[20:22] * 6)


def test_empty_table(spark):
    assert similar_sets(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_spanning_links_connect_what_all_entries_do():
    draw = np.random.default_rng(5)
    for _ in range(200):
        near = draw.random((draw.integers(1, 9), draw.integers(1, 9))) < 0.25

        def groups(links):
            root = list(range(sum(near.shape)))
            for i, j in links:
                old, new = root[i], root[near.shape[0] + j]
                root = [new if r == old else r for r in root]
            return [[a == b for b in root] for a in root]
        links = spanning_links(near)
        assert groups(links) == groups(zip(*np.nonzero(near))) and len(links) < sum(near.shape)

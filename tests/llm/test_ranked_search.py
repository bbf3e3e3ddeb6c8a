"""Ranked search against scores worked out one document at a time."""

from __future__ import annotations

import math
import random
import re

from lumenlog.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(docs, items, k=10):
    counted = [(d, _terms(t)) for d, t in docs]
    counted = [(d, t) for d, t in counted if t]
    n_docs, words = len(counted), sum(len(t) for _, t in counted)
    out = []
    for item, text in items:
        scores = []
        for doc_id, own in counted:
            score = 0
            for term in set(_terms(text)):
                tf, df = own.count(term), sum(term in other for _, other in counted)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                length = 100 - 90 + 90 * len(own) * n_docs // words
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * length))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _corpus():
    # Made-up words; copies tie, and some rows have no terms.
    draw = random.Random(7)
    words = ["red", "Blue", "GREEN", "été", "É", "x1", "42", "дом", "tea"] + [f"w{i}" for i in range(60)]
    texts = [draw.choice([" ", "-", "\n"]).join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(150)]
    docs = list(enumerate([None, "", " .,!", *texts, *texts[:30], "tea " * 5000]))
    items = [(1, "red, blue: ÉTÉ été"), (2, "дом tea TEA w5 w6"), (3, None), (4, "--"), (5, "nowhere"), (6, texts[0])]
    return docs, items


def test_ranks_match_scores_of_single_documents(spark):
    docs, items = _corpus()
    table = spark.createDataFrame([(d, t, "c", 1) for d, t in docs], "doc_id long, text string, item_id string, score int")
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    for index_bytes in (1 << 20, 20):  # one index, and several
        found = ranked_documents(table.repartition(4), asked, index_bytes=index_bytes)
        assert sorted(map(tuple, found.collect())) == _expected(docs, items)


def test_repeated_rows_and_missing_ids(spark):
    table = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "c"), (None, "b")], "item_id string, text string")
    rows = ranked_documents(table, items).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in sorted(rows, key=lambda r: r["rank"])] \
        == [("x", 1, 2), ("x", 2, 1), ("x", 3, 1)]


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for left, right in ((docs.limit(0), items), (docs, items.limit(0))):
        found = ranked_documents(left, right)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.isEmpty()

"""Trained operators: held-out accuracy, recall and likelihood on small tables."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest

from lumenlog.llm import masked_lm, neighbours, quality, toxicity

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("find, label, least", [(quality.document_quality, "quality", 0.95),
                                                (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_documents_are_judged_well(spark, find, label, least):
    found = find(spark, SF).where("held_out").join(spark.read.parquet(f"{SF}/labels.parquet"), "doc_id").toPandas()
    assert found["score"].between(0, 1).all() and (found["predicted"] == found[label]).mean() >= least


def test_classifiers_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "you idiot")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.train(docs, none) is None
    model = toxicity.train(docs, none)
    assert model.score("you idiot") > 0.7 > model.score(None) and model.score("") < 0.7


@pytest.mark.parametrize("folder, shelf_rows", [("sf0.01", 60), ("sf0.1", 20_000)])
def test_neighbours_reach_nine_tenths_of_brute_force(spark, monkeypatch, folder, shelf_rows):
    monkeypatch.setattr(neighbours, "SHELF_ROWS", shelf_rows)  # cells over several shelves, too
    vectors = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{folder}/embeddings.parquet")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    table = vectors.toPandas()
    x = neighbours.unit(table["embedding"])
    hits = []
    for query, own in found.groupby("query_id"):
        near = x @ x[table["vec_id"] == query][0]
        near[table["vec_id"] == query] = -2
        hits.append(len(set(own["vec_id"]) & set(table["vec_id"][np.argsort(-near)[:5]])) / 5)
    assert np.mean(hits) >= 0.9


def test_neighbours_of_odd_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(8)] + [(8, [0.0, 0.0]), (9, None), (10, [float("nan"), 1.0]), (11, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id IN (0, 7, 8)")).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(0, i) for i in range(1, 6)] + [(7, i) for i in range(5)]
    assert neighbours.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_clustered_vectors_need_few_candidates():
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(40, 16))
    x = neighbours.unit(list(centres[draw.integers(0, 40, 4000)] + 0.05 * draw.normal(size=(4000, 16))))
    books = neighbours.fit_codes(x[:, :8], 9), neighbours.fit_codes(x[:, 8:], 9)
    apart = sum(((x[:100, None, part] - book[neighbours.nearest(x[:, part], book)]) ** 2).sum(axis=2)
                for part, book in zip((slice(8), slice(8, None)), books))
    assert neighbours.needed_share(x, apart, 5) < 0.2
    assert neighbours.needed_share(x[:1], apart[:1, :1], 5) == 1.0


def test_query_ids_given_more_than_once(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0])] * 3 + [(i, [1.0, i / 10]) for i in range(1, 8)],
                                    "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(i, i) for i in range(1, 6)]


def test_neighbours_beside_an_id_with_many_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0])] * 8 + [(i, [1.0, 0.0]) for i in range(1, 8)],
                                    "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id = 0").limit(1)).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5]


def test_likelihood_is_higher_for_familiar_order(spark):
    line = "the cat sat on the mat and the dog sat on the rug " * 200
    docs = spark.createDataFrame([(0, line), (1, None), (2, "mat the the on dog the and cat sat on rug the sat")],
                                 "doc_id long, text string")
    found = {r["doc_id"]: r for r in masked_lm.pseudo_likelihood(docs).collect()}
    assert found[0]["mean_log_likelihood"] > found[2]["mean_log_likelihood"]
    assert (found[1]["n_words"], found[1]["log_likelihood"], found[1]["mean_log_likelihood"]) == (0, 0.0, None)


def test_likelihood_depends_on_every_word(spark):
    """Long words with like endings, frequent or rare, are told apart."""
    line = "the nation saw the station and the nation left " * 100 + " ".join(f"w{i} w{i}" for i in range(200))
    texts = [line, "we saw the nation", "we saw the station", "we saw the elation", "we saw the duration"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["log_likelihood"] for r in masked_lm.pseudo_likelihood(docs).collect()}
    assert len({round(found[i], 6) for i in range(1, 5)}) == 4 and found[1] > found[2] > found[3]


def test_chances_of_all_words_add_up_to_one():
    words, counts = [f"word{i}" for i in range(500)], np.arange(1000, 500, -1)
    known = masked_lm.Vocabulary.of(words, counts, int(counts.sum()) + 50)
    net = masked_lm.Network.fresh(known)
    draw = np.random.default_rng(1)
    net.learn(draw.integers(0, 500, (3000, 4)), draw.choice(list(known.codes.values()), 3000), known.share, 1.0)
    every = np.arange(len(known.share))
    assert len(known.codes) == 500
    assert np.exp(net.log_chances(np.full((len(every), 4), 7), every)).sum() == pytest.approx(1, abs=1e-4)


def test_rare_toxic_words_keep_their_annotated_label():
    """Weak voters that mostly abstain don't outvote the annotators."""
    label = np.repeat([1, 0], [100, 900])
    votes = np.zeros((1000, 4))
    votes[:70, 0] = votes[:70, 1] = 1
    votes[70:80, 2] = votes[100:130, 3] = 1
    chance = toxicity.label_model(votes, label)
    assert ((chance > 0.5) == (label == 1)).mean() > 0.98


def test_fitting_the_toxicity_classifier_needs_little_memory():
    rng = np.random.default_rng(3)
    held = (rng.random((60_000, 100), np.float32) < 0.1).astype(np.uint8)
    tracemalloc.start()
    try:
        weights, _ = toxicity.fit_linear(held, held[:, 0].astype(float))
        assert tracemalloc.get_traced_memory()[1] < held.nbytes
    finally:
        tracemalloc.stop()
    assert weights.argmax() == 0

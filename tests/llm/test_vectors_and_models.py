"""Vector search and near-duplicates against plain comparisons, and classifiers on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from sluice.llm import cover_tree, labelled, metric_search, quality, toxicity
from sluice.llm.queries import score_document_quality, score_document_toxicity
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, copies, near copies and vectors close to the threshold, all made up."""
    random = np.random.default_rng(4)
    rows = random.normal(size=(400, 8))
    rows[300:330] = rows[5]
    rows[330:390] = rows[6] + random.normal(scale=0.15, size=(60, 8))
    return rows


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    """The vectors, with one id that has a null vector too, and vectors that link with nothing."""
    odd = [(3, None), (1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, None] * 4), (1004, [1.0]), (1050, [float("inf")] * 8), (1005, [])]
    rows = [*enumerate(vectors.tolist()), *odd]
    return spark.createDataFrame([(number, vector, 1, "x") for number, vector in rows], "vec_id long, embedding array<double>, score int, kept string").repartition(3)


def test_search_returns_the_exact_best(embeddings, vectors, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE_ROWS", 150)
    whole = np.floor(256 * np.vstack([vectors, np.zeros(8)])).astype(int)
    ids = [*range(len(vectors)), 1001]
    expected = []
    for query in range(0, len(vectors), 50):
        best = sorted((-int(score), number) for score, number in zip(whole @ whole[query], ids, strict=True) if number != query)[:5]
        expected += [(query, rank, number, -score) for rank, (score, number) in enumerate(best, 1)]
    found = metric_search.top_inner_products(embeddings).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == expected


@pytest.mark.parametrize("tree_rows", [100, 8192])
def test_links_are_all_pairs_at_the_threshold(embeddings, vectors, monkeypatch, tree_rows):
    monkeypatch.setattr(cover_tree, "TREE_ROWS", tree_rows)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    component = np.arange(len(units))
    for _ in range(len(units)):
        component = np.array([component[row].min() for row in linked])
    found = cover_tree.vector_duplicates(embeddings).collect()
    assert len(found) == len(vectors) + 8
    found.remove((3, 0, 3, True))  # the null vector
    rows = {row.vec_id: tuple(row)[1:] for row in found}
    for number in range(len(units)):
        assert rows[number] == (linked[number].sum() - 1, component[number], component[number] == number)
    assert all(rows[number] == (0, number, True) for number in (1000, 1001, 1002, 1003, 1004, 1005, 1050))


def test_vectors_of_every_length_and_rows_with_one_id_are_compared(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (50, [1.0, 2.0, 3.0]), (51, [1.0, 2.0, 3.0]), (51, [1.0, 2.0, 3.0]), (51, None), (52, [3.0, -2.0, 0.0])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    links = sorted(map(tuple, cover_tree.vector_duplicates(embeddings).collect()))
    assert links == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True), (50, 2, 50, True), (51, 0, 51, True), (51, 2, 50, False), (51, 2, 50, False), (52, 0, 52, True)]
    found = sorted(map(tuple, metric_search.top_inner_products(embeddings, 2).collect()))
    assert found == [(0, 1, 1, 65536), (0, 2, 2, 0), (50, 1, 51, 14 * 65536), (50, 2, 51, 14 * 65536)]
    assert cover_tree.vector_duplicates(embeddings.limit(0)).collect() == metric_search.top_inner_products(embeddings.limit(0)).collect() == []


@pytest.mark.parametrize(("job", "label", "least"), [(score_document_quality, "quality", 0.98), (score_document_toxicity, "toxic", 0.95)])
def test_held_out_documents_are_classified(spark, job, label, least):
    folder = tables_dir("sf0.1")
    scored = job(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted == row[label] for row in rows]) >= least


def test_disguised_words_are_read(spark):
    # Made up for this test: mild insults in disguise.
    texts = ["you idiot and loser", "such a moron", "an idiot again", "good people here", "a fine day for all", "the loser moron"] * 20
    labels = np.array([1, 1, 1, 0, 0, 1] * 20, float)
    documents = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    model = toxicity.ToxicityModel(toxicity.Restorer(toxicity.letter_triples(documents)), texts, labels)
    assert [model.restorer.restore(word) for word in ("1d10t", "m0r0n,", "looooser", "people")] == ["idiot", "moron", "loser", "people"]
    assert "idiot" in map(model.restorer.restore, model.restorer.split("what an i d i o t !"))
    toxic, clean = model.score(["an 1d10t"]), model.score(["a fine day", "", "x" * 1000])
    assert toxic.min() > clean.max()


def test_models_keep_whole_rows_and_take_empty_texts(spark):
    texts = ["A good text stands here. It says things."] * 30 + ["JUNK!! JUNK!! JUNK!! JUNK!!"] * 30
    model = quality.AttentionModel(texts, np.array([1.0] * 30 + [0.0] * 30))
    rows = [(1, texts[0], "a"), (2, texts[-1], "b"), (3, texts[0], None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    assert sorted(map(tuple, labelled.keep_predicted(documents, lambda: model, 1).collect())) == [rows[0], rows[2]]
    scores = model.score(["", " \n", "a" * 100_000])
    assert ((scores >= 0) & (scores <= 1)).all() and model.score([]).shape == (0,)


def test_long_texts_are_learnt_from_and_missing_labels_are_an_error(spark):
    # Made-up texts, all longer than the stretch that a model is fitted on.
    texts = [(number, ("Fine words stand here. " if number % 2 else "BUY!! NOW!! | ") * 1500, "s") for number in range(60)]
    documents = spark.createDataFrame([*texts, (None, "x", "s")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(number, number % 2, 1 - number % 2) for number in range(200)], "doc_id long, quality int, toxic int")
    learnt, classes = labelled.training_texts(documents, labels, "quality", quality.HOLDOUT, 15)
    assert {len(text) for text in learnt} == {labelled.TRAINING_CHARS} and 10 <= classes.sum() <= 15
    rows = {row.doc_id: row.predicted for row in quality.score_quality(documents, labels).collect()}
    assert [rows[number] for number in range(60)] == [0, 1] * 30
    for job in (quality.score_quality, quality.keep_good, toxicity.score_toxicity, toxicity.keep_clean):
        with pytest.raises(ValueError, match="no document outside the holdout"):
            job(documents, labels.limit(0))
        assert job(documents.limit(0), labels.limit(0)).collect() == []

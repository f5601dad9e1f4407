"""Gradients, training and held-out accuracy of the language network."""

import numpy as np

from newslex.llm.folds import in_part
from newslex.llm.language_gru import Gru, LanguageModel, detect_languages, document_languages, train


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    gru = Gru(rng)
    gru.inputs, gru.weights = gru.inputs.astype(float), gru.weights.astype(float)
    data = rng.integers(0, 4, (6, 3))
    pull = rng.normal(size=(6, 8, 3))
    trace = []
    gru.run(data, trace)
    slopes = gru.gradients(data, trace, pull)
    for values, slope in zip((gru.inputs, gru.weights), slopes, strict=True):
        for _ in range(10):
            at = rng.integers(0, values.shape[0]), rng.integers(0, min(4, values.shape[1]))
            old, sums = values[at], []
            for step in (0.01, -0.01):
                values[at] = old + step
                sums.append((gru.run(data) * pull).sum())
            values[at] = old
            assert abs((sums[0] - sums[1]) / 0.02 - slope[at]) < 2e-3


def test_pieces_cover_whole_texts():
    rng = np.random.default_rng(2)
    model = LanguageModel(["a", "b"], Gru(rng), Gru(rng), rng.normal(size=(2, 17)).astype(np.float32))
    chances = model.documents(["x" * 1000, "", "yz", "x" * 96])
    assert np.allclose(chances.sum(axis=1), [1, 0, 1, 1], atol=1e-5)


def test_training_tells_alphabets_apart():
    model = train(["aba bab aab " * 8, "xyx yyx xxy " * 8] * 20, ["left", "right"] * 20, steps=150)
    assert model.languages == ["left", "right"]
    assert model.documents(["bab baa", "yx yx"]).argmax(axis=1).tolist() == [0, 1]


def test_odd_rows(make_docs):
    known = make_docs([(i, ("aba bab " if i % 2 else "xyx yyx ") * 9, "left" if i % 2 else "right") for i in range(30)]
                      + [(90, None, "left"), (91, "aab", None)])
    docs = make_docs([(1, None), (2, ""), (3, "12 !? 34"), (4, "bab"), (4, "bab"), (None, "xyx " * 20_000)])
    rows = sorted((r["doc_id"] or 9, r["lang_pred"], r["score"] > 0.5) for r in detect_languages(docs, known).collect())
    assert rows == [(1, "und", False), (2, "und", False), (3, "und", False), (4, "left", True), (4, "left", True),
                    (9, "right", True)]
    assert {r["lang_pred"] for r in detect_languages(docs, known.limit(0)).collect()} == {"und"}
    assert detect_languages(make_docs([]), known).count() == 0


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where(in_part("doc_id", 4, 2)).select("doc_id", "lang")
    rows = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 200
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97

"""Signatures estimate weighted similarity, and classes equal a comparison of all pairs."""

import random
from collections import Counter

import numpy as np

from newslex.llm.dart_minhash import duplicate_classes, pairs_between_classes, signatures, similarity


def shingle_counts(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_force(docs):
    """Classes by comparing all pairs and following the links."""
    low = {d: d for d, _ in docs}
    sets = [(d, shingle_counts(t)) for d, t in docs]
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and y and (x & y).total() >= 0.8 * (x | y).total() and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 2**63, 60).astype(np.uint64)
    left, right = rng.uniform(0.2, 4, 60), rng.uniform(0.2, 4, 60)
    true = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    got = signatures(np.repeat([0, 1], 60), np.tile(elements, 2), np.concatenate([left, right]), 2, 4000)
    assert abs((got[0] == got[1]).mean() - true) < 0.04
    assert (got > 0).all()


def test_classes_equal_brute_force(make_docs):
    rng = random.Random(2)
    docs = []
    for i in range(30):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([1, 3, 5, 40, 120]))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            docs.append((len(docs), " ".join(words)))
            words = list(words)
            words[rng.randrange(len(words))] = f"new{len(docs)}"
    # Alike as sets, but one repeats a line that the other has once.
    line = "a line that stands in many texts "
    docs += [(910, line * 12), (911, line), (912, line * 11)]
    docs += [(900, None), (901, ""), (902, " \n"), (903, docs[0][1].upper()), (904, docs[5][1])]
    got = {r["doc_id"]: r["class_id"] for r in duplicate_classes(make_docs(docs)).collect()}
    assert got == brute_force(docs)


def test_large_group_of_copies_is_one_class(make_docs):
    base = [f"w{i}" for i in range(100)]
    docs = [(i, " ".join(base[:i % 90] + [f"x{i}"] + base[i % 90 + 1:])) for i in range(300)]
    docs += [(1000 + i, " ".join(base)) for i in range(300)]
    assert {r["class_id"] for r in duplicate_classes(make_docs(docs)).collect()} == {0}


def test_pairs_hidden_in_a_large_family_are_found(make_docs):
    """Texts with words of their own at 8 places of a common text are 0.7 alike, and 0.8 if the places are the same."""
    rng = random.Random(3)
    places = {i: rng.sample(range(4, 396), 8) for i in range(600)}
    hidden = {i: 1000 + i for i in range(0, 600, 30)}
    places |= {b: places[a] for a, b in hidden.items()}
    docs = [(i, " ".join(f"own{i}x{j}" if j in own else f"w{j}" for j in range(400))) for i, own in places.items()]
    got = {r["doc_id"]: r["class_id"] for r in duplicate_classes(make_docs(docs)).collect()}
    assert got == {i: i for i in range(600)} | {b: a for a, b in hidden.items()}


def test_texts_that_repeat_a_phrase_unequally_are_not_compared(spark):
    """Pairs of one bucket are compared only if their numbers of repeats are close."""
    texts = spark.createDataFrame([(i, i, "is one " * n) for i, n in enumerate([100, 104, 200, 400])],
                                  "node bigint, class_id bigint, text string")
    members = texts.selectExpr("1L AS key", "node")
    assert [tuple(r) for r in pairs_between_classes(members, texts, 0.8).collect()] == [(0, 1)]


def test_repeated_ids_null_ids_and_empty_table(make_docs):
    docs = make_docs([(1, "a b"), (1, "c d"), (2, "c d"), (None, "e f"), (None, "a b")])
    got = sorted((r["doc_id"] or 0, r["class_id"] or 0) for r in duplicate_classes(docs).collect())
    assert got == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 1)]
    assert duplicate_classes(make_docs([])).count() == 0


def test_similarity_of_pairs():
    assert similarity(["a b c d e f", "x"], ["A b c d e f g", "y"]).tolist() == [2 / 3, 0]

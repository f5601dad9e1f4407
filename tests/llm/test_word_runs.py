import random
from fractions import Fraction

import numpy as np

from newslex.llm.word_runs import RunFinder, find_runs, run_report, runs_of_texts, without_repeats


def by_definition(words):
    """Every longest stretch with smallest period q and at least max(6, 4q) words."""
    n = len(words)
    found = {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_up_texts(n):
    """Random words with periodic stretches, some of them nested."""
    draw = random.Random(7)
    for _ in range(n):
        words = []
        while len(words) < draw.choice([3, 20, 80, 300]):
            part = [draw.choice("abc") for _ in range(draw.randint(1, 9))]
            if draw.random() < 0.3:
                part = part * draw.randint(2, 6) + [draw.choice("xyz")] * draw.randint(0, 3)
            words += part * draw.choice([1, 1, 4, 7])
        yield words


def test_equals_the_definition():
    texts = [*made_up_texts(150), [], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 1000, ["a", "b"] * 500 + ["b"] * 9]
    got = runs_of_texts([" ".join(t) for t in texts])
    for words, runs in zip(texts, got, strict=True):
        assert [tuple(r) for r in runs.tolist()] == by_definition(words)


def test_the_number_of_words_appended_at_a_time_does_not_matter():
    for seed, words in enumerate(made_up_texts(12)):
        ids = np.array([ord(w) for w in words], np.uint64)
        draw = random.Random(seed)
        for most in (1, 50):
            finder, at = RunFinder(), 0
            while at < len(ids):
                step = draw.randint(1, most)
                finder.append(ids[at:at + step])
                at += step
            assert [tuple(r) for r in finder.finish().tolist()] == by_definition(words)


def test_keeps_the_first_period_of_each_run():
    text = "say  no no no no no no\tmore\nand on and on and on and on end"
    (runs,) = runs_of_texts([text])
    assert runs.tolist() == [[1, 6, 1], [8, 8, 2]]
    assert without_repeats(text, runs) == "say no more and on end"


def test_long_texts_of_one_word_and_of_many():
    draw = np.random.default_rng(1)
    same, many = " ".join(["la"] * 1_000_000), " ".join(map(str, draw.integers(0, 2, 300_000)))
    long = runs_of_texts([same, many])
    assert long[0].tolist() == [[0, 1_000_000, 1]]
    assert len(long[1]) > 1000


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "x " * 8), (4, "x " * 8), (None, "a b " * 6)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows],
                                 "doc_id bigint, text string, runs string, collapsed string")
    got = sorted(map(tuple, find_runs(docs, ["doc_id"]).collect()), key=str)
    assert got == sorted([(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 8, 1)], "x"), (4, [(0, 8, 1)], "x"),
                          (None, [(0, 6, 1)], "a b")], key=str)
    assert find_runs(docs.limit(0), ["doc_id"]).collect() == []


def test_reports_the_run_with_most_repeats(spark):
    texts = ["a b a b a b a b c d d d d d d d", "q " * 7 + "r " * 7, "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in run_report(docs).collect():
        runs = by_definition(texts[row.doc_id].split())
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)

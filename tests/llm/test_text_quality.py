"""Text statistics, voting rules and boosted trees."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from newslex.llm import quality_trees
from newslex.llm.quality_votes import BASE, judge_quality, posteriors
from newslex.llm.text_statistics import text_statistics

TEXTS = ["", " \t\n", "one", "a b c a b c a", "x\ny\nx\n \n \nx ", "é ß|é #&\x0b漢字  <b> 5%\x85z\xa0q",
         "the same line\n" * 30, "A b! " * 3000, "a a a a"]


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(again))


def test_counts_equal_plain_python():
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("ab \n|é", k=rng.randint(0, 200))) for _ in range(300)]
    counts = text_statistics(texts)
    assert list(zip(*(counts[n].tolist() for n in BASE), strict=True)) == [base_counts(t) for t in texts]
    assert all(len(v) == 0 for v in text_statistics([]).values())


def test_posteriors_find_the_reliable_rules():
    rng = np.random.default_rng(6)
    good = rng.random(5000) < 0.7
    right = np.array([0.95, 0.9, 0.9, 0.55])
    cast = np.where((rng.random((5000, 4)) < right) == good[:, None], 2, 1)
    patterns, where, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    chance = posteriors(patterns, counts.astype(float))[where.ravel()]
    assert ((chance >= 0.5) == good).mean() > 0.93
    assert len(posteriors(np.zeros((0, 4), int), np.zeros(0))) == 0


def test_judged_documents(make_docs):
    rng = random.Random(8)
    prose = [(i, " ".join(rng.choice(["tree", "house", "river", "stone", "cloud"]) + rng.choice("abcdefgh")
                          for _ in range(200)) + ".") for i in range(60)]
    # Made-up junk: shouting, symbols and one repeated line.
    junk = [(100 + i, "BUY!! " * 5 + " ".join(f"NOW{i + j}!! $$$" for j in range(90))) for i in range(8)]
    rows = judge_quality(make_docs(prose + junk + [(200, None), (201, ""), (202, "too short"), (0, prose[0][1])]))
    rows = rows.collect()
    assert len(rows) == len(prose) + len(junk) + 4
    for r in rows:
        assert r["kept"] == (r["doc_id"] < 100)
        assert r["base_failed"] == (r["doc_id"] >= 200)
    assert judge_quality(make_docs([])).count() == 0


def test_trees_learn_and_flat_cases():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0)).astype(float)
    trees = quality_trees.train(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95
    assert quality_trees.train(np.zeros((0, 0)), np.zeros(0)).score(np.zeros((2, 3))).tolist() == [0.5, 0.5]
    assert quality_trees.train(x[:10], np.ones(10)).score(x[:1])[0] > 0.9


def test_scored_documents(spark, make_docs):
    docs = make_docs([(i, "good words " * 40 if i % 2 else "| | # " * 40) for i in range(80)] + [(None, None), (1, "")])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(60)] + [(61, None, 1), (999, 1, 0), (None, 1, 0)],
                                   "doc_id bigint, quality int, score int")
    rows = quality_trees.score_quality(docs, labels).collect()
    assert len(rows) == 82 and all(0 <= r["score"] <= 1 for r in rows)
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in rows if (r["doc_id"] or 0) >= 60)
    assert {r["score"] for r in quality_trees.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_trees.score_quality(make_docs([]), labels).count() == 0


@pytest.mark.parametrize("least", [0.9])
def test_held_out_accuracy(spark, sf001, least):
    scored = quality_trees.document_scores(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    hits = [r["predicted"] == r["quality"] for r in scored.join(labels, "doc_id").collect()]
    assert len(hits) > 50 and np.mean(hits) >= least

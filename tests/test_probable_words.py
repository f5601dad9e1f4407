"""Learned cuts against an enumeration of all cuts. All headlines are made up for the test."""

import math
from collections import Counter
from itertools import product

import pytest

from newslex.functions.segment import max_match, prefix_table
from newslex.functions.word_model import best_cut, expected_counts, pieces, word_table
from newslex.plans import common
from newslex.plans.probable_words import cut_runs, learn_words, run_pieces, title_probable_words

WORDS = ["研究", "研究生", "生命", "起源", "命", "北京", "京大", "大学"]
RUNS = {"研究生命起源": 3, "生命": 5, "研究": 4, "研究生": 1, "北京大学": 2, "大学": 6, "北京": 3, "龙": 1}


def cuts(run):
    for ends in product([0, 1], repeat=len(run) - 1):
        pieces, start = [], 0
        for i, end in enumerate([*ends, 1], 1):
            if end:
                pieces.append(run[start:i])
                start = i
        yield pieces


def learned_by_enumeration(rounds):
    p = dict.fromkeys([*WORDS, *"".join(RUNS)], 0.0001)
    for _ in range(rounds):
        counts = dict.fromkeys(p, 0.0)
        for run, freq in RUNS.items():
            ways = [(c, math.prod(p[w] for w in c)) for c in cuts(run) if all(w in p for w in c)]
            total = sum(x for _, x in ways)
            for pieces, x in ways:
                for w in pieces:
                    counts[w] += freq * x / total
        p = {w: n / sum(counts.values()) for w, n in counts.items()}
    return p


def test_equals_enumeration_and_beats_the_longest_match(spark):
    runs = spark.createDataFrame(list(RUNS.items()), "run string, freq bigint").repartition(3)
    want, got = learned_by_enumeration(10), learn_words(runs, WORDS)
    assert all(got.get(w, 0) == pytest.approx(p, rel=1e-6, abs=1e-12) for w, p in want.items())
    cut = {r.run: r for r in cut_runs(runs, got).collect()}
    assert cut["研究生命起源"].tokens == ["研究", "生命", "起源"]
    assert max_match("研究生命起源", *prefix_table(WORDS)) == ["研究生", "命", "起源"]
    for run, row in cut.items():
        best = max(math.prod(want[w] for w in c) for c in cuts(run) if all(w in want for w in c))
        assert row.logprob == pytest.approx(math.log(best), rel=1e-6) and row.freq == RUNS[run]


def test_very_long_run():
    table = word_table({"一": 0.001, "二": 1e-300, "一二": 0.01})
    tokens, logprob = best_cut("一二" * 5000, table)
    assert tokens == ["一二"] * 5000 and logprob == pytest.approx(5000 * math.log(0.01))


def test_given_headlines(spark, sf0001):
    table = prefix_table(r.term for r in common.words(spark, sf0001).collect())
    rows = title_probable_words(spark, sf0001).collect()
    assert len(rows) > 500 and all("".join(r.tokens) == r.run for r in rows)
    assert any(r.tokens != max_match(r.run, *table) for r in rows)


def test_counts_of_a_run_are_those_of_its_pieces():
    table = word_table({"a": 0.1, "b": 0.2, "c": 0.1, "d": 0.2, "ab": 0.1, "bc": 0.2, "cd": 0.1})
    assert pieces("abcaddab", table) == ["abc", "a", "d", "d", "ab"]
    total = Counter()
    for piece in pieces("abcaddab", table):
        total.update(expected_counts(piece, table))
    assert dict(total) == pytest.approx(expected_counts("abcaddab", table))


def test_runs_are_learned_in_shared_pieces(spark):
    runs = spark.createDataFrame([("abab", 2), ("abc", 3), ("cab", 1)], "run string, freq bigint")
    assert {tuple(r) for r in run_pieces(runs, dict.fromkeys(["a", "b", "c", "ab"], 0.1)).collect()} == {("ab", 8), ("c", 4)}

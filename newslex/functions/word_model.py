"""Cutting runs of characters into words by probability; per-run helpers for Arrow-batched functions.

A table maps every known word to the logarithm of its probability, and every
beginning of a word that is no word itself to None.
"""

from __future__ import annotations

import math

Table = dict[str, float | None]


def word_table(probabilities: dict[str, float]) -> Table:
    table: Table = {}
    for word, p in probabilities.items():
        for end in range(1, len(word)):
            table.setdefault(word[:end], None)
        table[word] = math.log(p)
    return table


def arcs(run: str, table: Table) -> list[list[tuple[int, float]]]:
    """For each place of a run, the words that start there: their ends and log probabilities."""
    found = []
    for start in range(len(run)):
        words = []
        for end in range(start + 1, len(run) + 1):
            piece = run[start:end]
            if piece not in table:
                break
            if (weight := table[piece]) is not None:
                words.append((end, weight))
        found.append(words)
    return found


def pieces(run: str, table: Table) -> list[str]:
    """A run cut wherever no word of the table reaches across.

    The words of one piece don't depend on those of another, so the expected
    counts of a run are the sums of those of its pieces.
    """
    found, begin, reach = [], 0, 0
    for start, words in enumerate(arcs(run, table)):
        if start and reach <= start:
            found.append(run[begin:start])
            begin = start
        reach = max(reach, *(end for end, _ in words), start + 1)
    return [*found, run[begin:]]


def _log_sum(weights: list[float]) -> float:
    if len(weights) == 1:
        return weights[0]
    most = max(weights)
    return most + math.log(sum(math.exp(w - most) for w in weights))


def expected_counts(run: str, table: Table) -> dict[str, float]:
    """How often each word is expected in a run, over all of its cuts by their probability."""
    words = arcs(run, table)
    before, after = [0.0] * (len(run) + 1), [0.0] * (len(run) + 1)
    arriving: list[list[float]] = [[] for _ in range(len(run) + 1)]
    for start, ends in enumerate(words):
        if start:
            before[start] = _log_sum(arriving[start])
        for end, weight in ends:
            arriving[end].append(before[start] + weight)
    for start in range(len(run) - 1, -1, -1):
        after[start] = _log_sum([weight + after[end] for end, weight in words[start]])
    counts: dict[str, float] = {}
    for start, ends in enumerate(words):
        for end, weight in ends:
            word = run[start:end]
            counts[word] = counts.get(word, 0.0) + math.exp(before[start] + weight + after[end] - after[0])
    return counts


def best_cut(run: str, table: Table) -> tuple[list[str], float]:
    """The most probable cut of a run and the logarithm of its probability."""
    best = [(0.0, len(run))] * (len(run) + 1)
    for start, ends in reversed(list(enumerate(arcs(run, table)))):
        best[start] = max((weight + best[end][0], end) for end, weight in ends)
    tokens, at = [], 0
    while at < len(run):
        tokens.append(run[at:best[at][1]])
        at = best[at][1]
    return tokens, best[0][0]

"""Periodic runs of words: stretches of text that repeat themselves over and over.

Words are appended to a text one after another, or many at a time. Each completed
block of 1, 2, 4, ... words sets a catcher, which waits for the block to come
back. A block of ``size`` words serves the distances from 2 * size - 1 to
4 * size - 2, so every period has exactly one level, and a run of that period
holds several of its blocks in a row. Blocks that come back at the same distance
one after another belong to squares of one run. When their chain breaks, the words
around its ends are compared one by one, which gives the whole run.

Each level looks at two distances for every word, so a text of n words takes in
the order of n log n steps, whatever it repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslex.llm.batches import map_texts
from newslex.llm.word_arrays import mix, read_words

#: A run repeats its period at least so many times, and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6
#: Every run holds at least so many blocks of its level in a row.
CHAIN = 4

FIELDS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def unique_hashes(start: int, count: int) -> np.ndarray:
    """Hashes that stand for no word and equal no other."""
    return mix(np.arange(start, start + count, dtype=np.uint64) + np.uint64(1 << 63))


class RunFinder:
    """Finds the runs of a growing sequence of words, given as 64-bit hashes.

    A run is a longest stretch of words with smallest period q that has at
    least MIN_REPEATS * q and MIN_WORDS words. The result does not depend on
    how the words are divided among the calls of ``append``.
    """

    def __init__(self):
        self.words = np.zeros(0, np.uint64)
        self.rows: list[int] = []  # blocks of each level whose catchers are done
        self.since: list[np.ndarray] = []  # by level and distance: first block of the open chain, or -1
        self.found = np.zeros((0, 3), np.int64)  # start, end and period

    def append(self, words: np.ndarray) -> None:
        self.words = np.concatenate([self.words, words])
        self._compare(last=False)

    def finish(self) -> np.ndarray:
        """All runs as rows of start, length and period, ordered by start and period."""
        self._compare(last=True)
        # A stretch may have been found with a multiple of its period, too.
        start, end, period = self.found[np.lexsort(self.found.T[::-1])].T
        first = np.ones(len(start), bool)
        first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        runs = np.stack([start, end - start, period], axis=1)[first]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]

    def _compare(self, last: bool) -> None:
        """Compare the blocks with all words that they wait for; the last time, with those that there are."""
        total = len(self.words)
        while MIN_REPEATS * (2 * (size := 1 << len(self.rows)) - 1) <= total:
            self.rows.append(0)
            self.since.append(np.full(2 * size, -1))
        base = min((done << level for level, done in enumerate(self.rows)), default=0)
        hashes = self.words[base:]
        for level, done in enumerate(self.rows):
            size = 1 << level
            if level:
                hashes = mix(hashes[:-(size // 2)] * np.uint64(0xD6E8FEB86659FD93) + hashes[size // 2:])
            ready = total // size if last else max(done, (total - 4 * size + 2) // size)
            if ready > done or last:
                own = hashes[done * size - base:ready * size + 4 * size - base]
                missing = (ready - done + 4) * size - len(own)
                self._follow(level, np.concatenate([own, unique_hashes(total, missing)]), ready, last)

    def _follow(self, level: int, hashes: np.ndarray, ready: int, last: bool) -> None:
        """Follow the chains of returning blocks up to the block ``ready``, given the hashes of all blocks from here."""
        size, done, since = 1 << level, self.rows[level], self.since[level]
        rows = ready - done
        # Row 1 stands for the block before these; the rows around have no chains.
        back = np.zeros((rows + 3, 2 * size), bool)
        back[1] = since >= 0
        later = np.lib.stride_tricks.sliding_window_view(hashes[2 * size - 1:], 2 * size)
        np.equal(hashes[:rows * size:size, None], later[:rows * size:size], out=back[2:-1])
        column, start = np.nonzero((back[1:] & ~back[:-1]).T)
        _, end = np.nonzero((back[:-1] & ~back[1:]).T)
        start = np.where(start == 0, since[column], start - 1 + done)
        goes_on = (end == rows + 1) & (not last)
        since[:] = -1
        since[column[goes_on]] = start[goes_on]
        self.rows[level] = ready
        end = end - 1 + done
        whole = ~goes_on & (end - start >= CHAIN)
        self._complete(size, start[whole] * size, end[whole] * size, column[whole] + 2 * size - 1)

    def _complete(self, size: int, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        """Turn chains into runs. The words from start to end come back one period later."""
        # Within a run of a lower level, a chain only shows a multiple of that run's period.
        known = self.found[self.found[:, 2] < 2 * size - 1]
        known = known[np.argsort(known[:, 0])]
        reach = np.maximum.accumulate(np.append(-1, known[:, 1]))
        new = reach[np.searchsorted(known[:, 0], start, "right")] < end + period
        start, end, period = start[new], end[new], period[new]
        total = len(self.words)

        def same(at: np.ndarray) -> np.ndarray:
            """How many words in a row, in the order of the columns, come back one period later."""
            inside = (at >= 0) & (at + period[:, None] < total)
            equal = inside & (self.words[np.where(inside, at, 0)] == self.words[np.where(inside, at + period[:, None], 0)])
            return np.argmin(np.pad(equal, ((0, 0), (0, 1))), axis=1)

        steps = np.arange(size)
        start = start - same(start[:, None] - 1 - steps)
        end = end + same(end[:, None] + steps) + period
        long = end - start >= np.maximum(MIN_REPEATS * period, MIN_WORDS)
        self.found = np.concatenate([self.found, np.stack([start, end, period], axis=1)[long]])


def runs_of_texts(texts: list[str]) -> list[np.ndarray]:
    """The runs of each text; see RunFinder. Words stand between ASCII white space."""
    words = read_words(texts)
    # All texts are one sequence in which a word of its own, which no run can hold, ends each text.
    sequence = unique_hashes(0, len(words.hash) + len(texts))
    sequence[np.arange(len(words.hash)) + words.owner] = words.hash
    finder = RunFinder()
    finder.append(sequence)
    runs = finder.finish()
    first = np.cumsum(words.count + 1) - words.count - 1
    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    runs[:, 0] -= first[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def without_repeats(text: str, runs: np.ndarray) -> str:
    """The words of a text joined by spaces; of each run, only its first period stays."""
    words = text.encode().split()
    if len(runs):
        start, length, period = runs.T
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, start + period, 1)
        np.add.at(depth, start + length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The ``keys`` columns, the periodic ``runs`` of each text, and the text ``collapsed`` without the repeats.

    A run is a longest stretch of words (numbered from 0) with smallest period
    q and at least max(6, 4 * q) words. Null, empty and blank texts have no
    runs and collapse to an empty text. Repeated rows are read each on its
    own, and other columns are ignored.
    """

    def read(texts: list[str]) -> dict[str, object]:
        found = runs_of_texts(texts)
        return {"runs": [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()]
                         for runs in found],
                "collapsed": [without_repeats(t, runs) for t, runs in zip(texts, found, strict=True)]}

    return map_texts(docs, keys, text_col, lambda: read, FIELDS)


def strongest(runs: str) -> Column:
    """The run that repeats its period most often; of equals, the one that starts first."""
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return F.aggregate(runs, none, lambda best, r: F.when(
        best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """How much every document repeats itself, with digests of its runs and of what is left without them."""
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (find_runs(docs, ["doc_id"]).withColumn("best", strongest("runs"))
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"),
                    best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
                    F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))

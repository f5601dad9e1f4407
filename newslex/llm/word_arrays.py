"""Words of many texts as numpy arrays, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that all bits of the result depend on all bits of x."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, size), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


@dataclass
class Words:
    """Words of a list of texts, in order.

    ``data`` holds the UTF-8 bytes of all texts, each followed by a space;
    ``text_start`` has where each text starts in it. ``start``, ``end``,
    ``hash`` and ``owner`` (number of the text) have one entry per word.
    """

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    owner: np.ndarray
    count: np.ndarray


def read_words(texts: list[str]) -> Words:
    """Split texts at ASCII white space and hash every word."""
    coded = [t.encode() for t in texts]
    sizes = np.fromiter((len(c) + 1 for c in coded), np.int64, len(coded))
    text_start = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(b" ".join([*coded, b""]), np.uint8)
    edge = np.flatnonzero(np.diff(SPACE[data], prepend=True))
    start, end = edge[::2], edge[1::2]
    # A word's hash is a polynomial in its bytes: a difference of running sums.
    power, inverse = _powers(1 << max(10, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power[:len(data)])])
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    owner = np.searchsorted(text_start, start, "right") - 1
    return Words(data, text_start, start, end, hashes, owner, np.bincount(owner, minlength=len(texts)))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs of ``size`` words that lie within one text."""
    last = len(words.hash) - size + 1
    if last <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.owner[:last] == words.owner[size - 1:])
    hashes = np.zeros(len(at), np.uint64)
    for i in range(size):
        hashes = mix(hashes + words.hash[at + i] + np.uint64(i + 1))
    return at, hashes

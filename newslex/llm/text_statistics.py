"""Counts that describe the form of a text, for quality rules and models."""

from __future__ import annotations

import numpy as np

from newslex.llm.word_arrays import mix, read_words, windows

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_capitals", "n_letters", "n_digits", "n_stops", "n_marks", "n_short_words", "n_same_words",
          "n_bare_words")


def _table(characters: str | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters) if isinstance(characters, range) else [ord(c) for c in characters]] = True
    return table


SYMBOL = _table(SYMBOLS)
CAPITAL = _table(range(ord("A"), ord("Z") + 1))
DIGIT = _table(range(ord("0"), ord("9") + 1))
LETTER = CAPITAL | _table(range(ord("a"), ord("z") + 1)) | _table(range(0xC0, 0x100))
STOP = _table(".,;:")
MARK = _table("!?")
FIRST_BYTE = ~_table(range(0x80, 0xC0))


def _lines(text: str) -> tuple[int, int]:
    """Lines that hold a word, and those among them that repeat an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which entries occur at least twice with the same owner."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def text_statistics(texts: list[str]) -> dict[str, np.ndarray]:
    """One array per name in COUNTS, with one entry per text.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the
    words in runs of three that occur at least twice in the text,
    ``n_same_words`` those equal to the word before and ``n_bare_words`` those
    without a letter. A text without words has zeros.
    """
    words = read_words(texts)
    n = len(texts)

    def per_text(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return sums[words.text_start[1:]] - sums[words.text_start[:-1]]

    at, runs = windows(words, 3)
    again = at[_repeated(words.owner[at], runs)]
    repeats = np.zeros(len(words.hash), bool)
    for i in range(3):
        repeats[again + i] = True
    same = (words.hash[1:] == words.hash[:-1]) & (words.owner[1:] == words.owner[:-1])
    lines = np.array([_lines(t) for t in texts], np.int64).reshape(n, 2)
    data = words.data
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.start] += 1
    in_word[words.end] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    letters = np.concatenate([[0], np.cumsum(LETTER[data], dtype=np.int64)])
    bare = letters[words.end] == letters[words.start]
    return {
        "n_words": words.count,
        "word_chars": per_text(in_word & FIRST_BYTE[data]),
        "n_symbols": per_text(SYMBOL[data]),
        "n_lines": lines[:, 0],
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": np.bincount(words.owner[repeats], minlength=n),
        "n_capitals": per_text(CAPITAL[data]),
        "n_letters": per_text(LETTER[data]),
        "n_digits": per_text(DIGIT[data]),
        "n_stops": per_text(STOP[data]),
        "n_marks": per_text(MARK[data]),
        "n_short_words": np.bincount(words.owner[words.end - words.start <= 2], minlength=n),
        "n_same_words": np.bincount(words.owner[1:][same], minlength=n),
        "n_bare_words": np.bincount(words.owner[bare], minlength=n),
    }


def shares(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The counts in relation to the length of the text, zero for a text without words."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return {
        "word_length": counts["word_chars"] / words,
        "symbols": counts["n_symbols"] / words,
        "line_words": counts["n_words"] / np.maximum(counts["n_lines"], 1),
        "dup_lines": counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        "repeat_words": counts["n_repeat_words"] / words,
        "capitals": counts["n_capitals"] / np.maximum(counts["n_letters"], 1),
        "letters": counts["n_letters"] / chars,
        "digits": counts["n_digits"] / chars,
        "stops": counts["n_stops"] / words,
        "marks": counts["n_marks"] / words,
        "short_words": counts["n_short_words"] / words,
        "same_words": counts["n_same_words"] / words,
        "bare_words": counts["n_bare_words"] / words,
    }

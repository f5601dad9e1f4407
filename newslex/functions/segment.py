"""Per-text dictionary segmentation helpers, run inside Arrow-batched UDFs.

Only the splitting of Han runs needs imperative code; everything around it
(lower-casing, script runs, explode, stop-word joins, counts) is Spark SQL.
The word list is shipped to executors once per job as a broadcast variable
and turned into a prefix table once per Python worker.

Prefix table: ``{prefix: is_word}`` for every prefix of every word, so a scan
extends a candidate only while it is still the start of some word; each
position costs as many lookups as its longest partial match.
"""

from __future__ import annotations

import regex

_HAN_START = regex.compile(r"\p{Han}")
_TABLES: dict[str, tuple[dict[str, bool], int]] = {}
_SETS: dict[str, frozenset[str]] = {}


def prefix_table(words) -> tuple[dict[str, bool], int]:
    """Build the prefix table and the longest word length for a word list."""
    table: dict[str, bool] = {}
    longest = 0
    for word in words:
        if not word:
            continue
        longest = max(longest, len(word))
        for end in range(1, len(word)):
            table.setdefault(word[:end], False)
        table[word] = True
    return table, longest


def cached_table(broadcast) -> tuple[dict[str, bool], int]:
    """The prefix table of a broadcast word list, built once per worker process.

    The broadcast value is ``(token, words)``; the token is unique per list,
    so tables of different lists never mix in a reused worker.
    """
    token, words = broadcast.value
    found = _TABLES.get(token)
    if found is None:
        found = prefix_table(words)
        _TABLES[token] = found
    return found


def cached_set(broadcast) -> frozenset[str]:
    """The terms of a broadcast word list as a set, built once per worker process."""
    token, words = broadcast.value
    found = _SETS.get(token)
    if found is None:
        found = _SETS[token] = frozenset(words)
    return found


def max_match(run: str, table: dict[str, bool], longest: int) -> list[str]:
    """Forward maximum matching: at each position take the longest word, else one character."""
    out = []
    i = 0
    n = len(run)
    while i < n:
        best = 1
        j = i + 1
        stop = min(n, i + longest)
        while j <= stop:
            hit = table.get(run[i:j])
            if hit is None:
                break
            if hit:
                best = j - i
            j += 1
        out.append(run[i:i + best])
        i += best
    return out


def conflicts(run: str, forward: tuple, backward: tuple) -> list[dict]:
    """Pieces of a run that maximum matching from its start and from its end cuts differently.

    ``backward`` is the prefix table of the reversed words.
    """
    left = max_match(run, *forward)
    right = [w[::-1] for w in reversed(max_match(run[::-1], *backward))]
    out = []
    i = j = at = 0
    while i < len(left):
        first, second = [left[i]], [right[j]]
        a, b = len(left[i]), len(right[j])
        while a != b:
            if a < b:
                i += 1
                first.append(left[i])
                a += len(left[i])
            else:
                j += 1
                second.append(right[j])
                b += len(right[j])
        if len(first) + len(second) > 2:
            out.append({"piece": run[at:at + a], "forward": first, "backward": second})
        at += a
        i += 1
        j += 1
    return out


def all_matches(run: str, table: dict[str, bool], longest: int, base: int = 0):
    """Every word occurrence in a Han run (overlaps included), plus each uncovered character.

    Yields ``(start, term)`` with ``start`` offset by ``base``.
    """
    n = len(run)
    reach = 0
    found, alone = [], []
    for i in range(n):
        stop = min(n, i + longest)
        j = i + 1
        while j <= stop:
            hit = table.get(run[i:j])
            if hit is None:
                break
            if hit:
                found.append((base + i, run[i:j]))
                reach = max(reach, j)
            j += 1
        if reach <= i:
            alone.append((base + i, run[i]))
    return found + alone


def split_runs(runs, table: dict[str, bool], longest: int) -> list[str]:
    """Tokens of an ordered list of script runs: Han runs by maximum matching, others whole."""
    out: list[str] = []
    for run in runs:
        if len(run) > 1 and _HAN_START.match(run):
            out.extend(max_match(run, table, longest))
        else:
            out.append(run)
    return out


def amount_pattern(mixed: list[str], units: list[str]) -> str:
    """Scanner for the overlapping segmentation, in the order alternatives are tried:
    a listed mixed word (longest first); digits with an optional decimal part
    followed by a unit (longest unit first); a dotted number; a Han run; a run
    of other letters and digits."""
    def alternation(words):
        ordered = sorted({w for w in words if w}, key=lambda w: (-len(w), w))
        return "|".join(regex.escape(w) for w in ordered)

    parts = []
    if mixed:
        parts.append(f"(?P<mixed>{alternation(mixed)})")
    if units:
        parts.append(f"(?P<amount>[0-9]+(?:\\.[0-9]+)?(?:{alternation(units)}))")
    parts.append(r"(?P<dotted>[0-9]+(?:\.[0-9]+)+)")
    parts.append(r"(?P<han>\p{Han}+)")
    parts.append(r"(?P<other>[[\p{L}\p{N}]--\p{Han}]+)")
    return "|".join(parts)


_SCANNERS: dict[str, "regex.Pattern"] = {}


def scanner(pattern: str):
    found = _SCANNERS.get(pattern)
    if found is None:
        found = regex.compile(pattern, regex.V1)
        _SCANNERS[pattern] = found
    return found


def overlapping_tokens(text: str, pattern, table: dict[str, bool], longest: int, cut_han: bool = True):
    """(start, term) tokens of lower-cased text; Han runs stay whole unless ``cut_han``."""
    out = []
    for m in pattern.finditer(text):
        if cut_han and m.lastgroup == "han":
            out.extend(all_matches(m.group(), table, longest, m.start()))
        else:
            out.append((m.start(), m.group()))
    return out

"""Literal multi-word search inside one text, used per row in Arrow-batched UDFs.

An Aho-Corasick automaton over the broadcast word list finds every
occurrence in one pass over the text; occurrences of each word are then
counted without overlap, left to right.
"""

from __future__ import annotations

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

_AUTOMATA: dict[str, object] = {}


def _automaton(broadcast):
    key, listed = broadcast.value
    found = _AUTOMATA.get(key)
    if found is None:
        words = [w for w in listed if w]
        if ahocorasick is not None:
            found = ahocorasick.Automaton()
            for w in words:
                found.add_word(w, w)
            found.make_automaton()
        else:
            found = words
        _AUTOMATA[key] = found
    return found


def _occurrences(text: str, auto):
    """(start, word) for every occurrence of every word, overlaps included."""
    if isinstance(auto, list):
        for w in auto:
            i = text.find(w)
            while i >= 0:
                yield i, w
                i = text.find(w, i + 1)
        return
    if len(auto) == 0:
        return
    for end, w in auto.iter(text):
        yield end - len(w) + 1, w


def literal_hits(text, broadcast) -> list[dict]:
    """For each listed word found in ``text``: its non-overlapping occurrence count."""
    if text is None:
        return []
    starts: dict[str, list[int]] = {}
    for start, word in _occurrences(text, _automaton(broadcast)):
        starts.setdefault(word, []).append(start)
    out = []
    for word, positions in starts.items():
        positions.sort()
        count, free = 0, 0
        for p in positions:
            if p >= free:
                count += 1
                free = p + len(word)
        out.append({"term": word, "hits": count})
    return out


def longest_hits(text, broadcast) -> list[dict]:
    """For each listed word in ``text``: its occurrences that lie in no occurrence of a longer one."""
    found = sorted(_occurrences(text or "", _automaton(broadcast)), key=lambda m: (m[0], -len(m[1])))
    counts: dict[str, int] = {}
    reach = 0
    for start, word in found:
        if start + len(word) > reach:
            counts[word] = counts.get(word, 0) + 1
            reach = start + len(word)
    return [{"term": word, "hits": n} for word, n in counts.items()]

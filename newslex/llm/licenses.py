"""Licence notices in documents, found by their likeness to known texts.

Passages and templates are reduced to lower-case words and compared by the
Dice coefficient of their sets of word pairs. Two sets can only be alike if
their sizes are close, so most templates are ruled out by size alone. Notices
within longer lines and paragraphs are found by windows of words that start and
end with word pairs of a template.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.llm.batches import map_texts
from newslex.sources.tables import read_table

MIN_DICE = 0.8

#: Licence identifiers with the notices and texts that stand for them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "Licensed under the GNU General Public License, version 2.",
                """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 2 of the License, or
        (at your option) any later version.""",
                """The licenses for most software are designed to take away your freedom to share and change it. By
        contrast, the GNU General Public License is intended to guarantee your freedom to share and change free
        software--to make sure the software is free for all its users."""],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3.",
                """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
                """The GNU General Public License is a free, copyleft license for software and other kinds of
        works."""],
    "LGPL-2.1": ["""This library is free software: you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or
        (at your option) any later version."""],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 """This library is free software: you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version."""],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
                 """The GNU Affero General Public License is a free, copyleft license for software and other kinds of
        works, specifically designed to ensure cooperation with the community in the case of network server
        software."""],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    # The opening that all BSD licences share; the third clause tells BSD-3-Clause from the others.
    "BSD": ["""Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:"""],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "ISC": ["Licensed under the ISC License.",
            """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""],
    "Unlicense": ["This is free and unencumbered software released into the public domain.",
                  """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission.""",
                     "Use of this source code is governed by a BSD-style license."],
    "CC0-1.0": ["Released under CC0 1.0.", "Licensed under CC0 1.0."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1."],
    "GPL-1.0": ["Licensed under the GNU General Public License, version 1."],
}

#: Creative Commons licences: what their codes stand for, and the versions with their last words.
CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
for _codes in ("BY", "BY-NC", "BY-ND", "BY-SA", "BY-NC-ND", "BY-NC-SA"):
    for _version, _last in VERSIONS.items():
        _title = "-".join(CREATIVE_COMMONS[code] for code in _codes.split("-"))
        TEMPLATES[f"CC-{_codes}-{_version}"] = [
            f"Licensed under CC {_codes} {_version}.",
            f"This work is licensed under a Creative Commons {_title} {_version} {_last} License."]

#: Words that tell a licence from its neighbours, besides numbers. A match has all that its template has, and no other.
TELLING = set("nc nd sa noncommercial noderivatives noderivs sharealike lesser library affero".split())
#: Spellings of one word.
SAME = {"noderivs": "noderivatives"}

_find_words = re.compile(r"[^\W_]+").findall


def _words(text: str) -> list[str]:
    return [SAME.get(word, word) for word in _find_words(text)]


def telling(words: list[str]) -> tuple[set[str], set[str]]:
    """The numbers and the other telling words among these."""
    return {w for w in words if w.isdecimal() and len(w) == 1}, TELLING.intersection(words)


def pairs(words: list[str]) -> frozenset[tuple[str, str]]:
    return frozenset(zip(words, words[1:], strict=False))


class LicenseMatcher:
    """Compares passages with templates by the Dice coefficient of their word pairs."""

    def __init__(self, templates: dict[str, list[str]], min_dice: float):
        self.min_dice = min_dice
        split = [(name, _words(text.lower())) for name, texts in templates.items() for text in texts]
        self.templates = [(name, pairs(words)) for name, words in split]
        self.telling = [telling(words) for _, words in split]
        self.holders: dict[tuple[str, str], list[int]] = defaultdict(list)
        for number, (_, template) in enumerate(self.templates):
            for pair in template:
                self.holders[pair].append(number)
        # Dice is at most 2 min(m, n) / (m + n), which bounds the size ratio of a match.
        self.spread = (2 - min_dice) / min_dice + 1e-9  # rounding must not rule out a match
        sizes = [len(t) for _, t in self.templates]
        self.least, self.most = min(sizes) / self.spread, max(sizes) * self.spread
        self.best_of_line = lru_cache(maxsize=10_000)(lambda line: self.best(_words(line)))

    def fits(self, number: int, words: list[str]) -> bool:
        """Whether the telling words are those of the template."""
        (numbers, others), (own_numbers, own_others) = self.telling[number], telling(words)
        return numbers <= own_numbers and others == own_others

    def best(self, words: list[str]) -> tuple[float, str] | None:
        """The most alike template, the first in order of names among equals."""
        found = pairs(words)
        if not self.least <= len(found) <= self.most or self.holders.keys().isdisjoint(found):
            return None
        scores = [(-2 * len(found & template) / (len(found) + len(template)), name, number)
                  for number, (name, template) in enumerate(self.templates)
                  if len(template) <= len(found) * self.spread and len(found) <= len(template) * self.spread]
        for minus, name, number in sorted(scores):
            if -minus < self.min_dice:
                break
            if self.fits(number, words):
                return -minus, name
        return None

    def windows(self, words: list[str]) -> Iterator[tuple[int, float, str, int, int]]:
        """Runs of words that are like a template: common pairs, Dice, name, first and last word."""
        found = list(zip(words, words[1:], strict=False))
        places: dict[tuple[str, str], list[int]] = defaultdict(list)
        for i, pair in enumerate(found):
            if pair in self.holders:
                places[pair].append(i)
        common = Counter(number for pair in places for number in self.holders[pair])
        present = telling(words)
        for number, count in common.items():
            name, template = self.templates[number]
            if count < len(template) / self.spread or any(own - all_ for own, all_ in zip(self.telling[number], present, strict=True)):
                continue
            at = sorted(i for pair in template & places.keys() for i in places[pair])
            k = 0
            while k < len(at):
                best = self.window(found, template, at, k)
                if best[0] < self.min_dice:
                    k += 1
                    continue
                # A later start within this window may leave out words that don't belong to the notice.
                later = (self.window(found, template, at, j) for j in range(k + 1, min(k + len(template) // 3 + 1, len(at))))
                dice, shared, start, end = max([best, *later], key=itemgetter(0))
                if self.fits(number, words[start:end + 2]):
                    yield shared, dice, name, start, end + 1
                k = bisect_right(at, end, k)

    def window(self, found: list[tuple[str, str]], template: frozenset[tuple[str, str]], at: list[int],
               k: int) -> tuple[float, int, int, int]:
        """The most alike run of pairs that starts at the k-th common one: Dice, common pairs, start and end."""
        start, seen, shared, done = at[k], set(), 0, at[k]
        best = (0.0, 0, start, start)
        if k + len(template) / self.spread > len(at):
            return best
        # Repeated pairs count once, so a window may be longer than its set of pairs.
        for end in at[k:bisect_right(at, start + 3 * len(template), k)]:
            seen.update(found[done:end])
            done = end + 1
            if found[end] not in seen:
                seen.add(found[end])
                shared += 1
            if len(seen) > len(template) * self.spread:
                break
            best = max(best, (2 * shared / (len(seen) + len(template)), shared, start, end))
        return best

    def matches(self, text: str) -> Iterator[dict]:
        """Licences of lines, of paragraphs and of runs of words within them, with their first and last line."""
        texts = text.lower().split("\n")
        lines = [_words(line) for line in texts]
        whole = list(self.whole_matches(texts, lines))
        yield from whole
        taken = {n for m in whole for n in range(m["first_line"], m["last_line"] + 1)}
        for free, group in groupby(range(len(lines)), lambda n: n not in taken):
            if free:
                yield from self.matches_within(lines, list(group))

    def matches_within(self, lines: list[list[str]], numbers: list[int]) -> Iterator[dict]:
        """Licences of runs of words in neighbouring lines. The run that explains most of the text rules out others."""
        line_of = [n for n in numbers for _ in lines[n]]
        used: list[tuple[int, int]] = []
        for _, dice, name, start, end in sorted(self.windows([w for n in numbers for w in lines[n]]),
                                                key=lambda m: (-m[0], -m[1], m[2], m[3])):
            place = bisect_right(used, (start, end))
            if (place == 0 or used[place - 1][1] < start) and (place == len(used) or end < used[place][0]):
                used.insert(place, (start, end))
                yield {"license": name, "dice": dice, "first_line": line_of[start], "last_line": line_of[end]}

    def whole_matches(self, texts: list[str], lines: list[list[str]]) -> Iterator[dict]:
        """Licences of whole lines and whole paragraphs."""
        paragraph: list[str] = []
        start = 0
        for number, words in enumerate([*lines, []]):
            if words and (found := self.best_of_line(texts[number])):
                yield {"license": found[1], "dice": found[0], "first_line": number, "last_line": number}
            if words:
                paragraph += words
            else:
                if number - start > 1 and len(paragraph) > self.least and (found := self.best(paragraph)):
                    yield {"license": found[1], "dice": found[0], "first_line": start, "last_line": number - 1}
                paragraph, start = [], number + 1


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, list[str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """Licence notices of each document: the id column and ``matches``.

    Every line and every paragraph (lines without a blank one between them) is
    compared with all templates of similar size, and the best one counts if
    its Dice coefficient reaches ``min_dice``. Elsewhere, runs of words are
    compared in the same way, so a notice may stand within other text. Lines are numbered from 0. Null
    and empty texts have no matches. Repeated rows are searched each on its
    own, and other columns are ignored.
    """
    chosen = templates or TEMPLATES

    def make():
        matcher = LicenseMatcher(chosen, min_dice)
        return lambda texts: {"matches": [list(matcher.matches(t)) for t in texts]}

    return map_texts(docs, [id_col], text_col, make,
                     "matches array<struct<license: string, dice: double, first_line: int, last_line: int>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, to decide what may be used for training."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    names = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["license"])))
    return found.select("doc_id", F.size("matches").cast("bigint").alias("n_matches"),
                        F.array_join(names, ",").alias("licenses"),
                        F.array_max(F.transform("matches", lambda m: m["dice"])).alias("best_dice"))

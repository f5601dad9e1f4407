"""Licence notices are named, and texts that only look similar are not."""

import random
import time

import pytest

from newslex.llm.licenses import TEMPLATES, LicenseMatcher, find_licenses, pairs


def test_notices(make_docs):
    mit = TEMPLATES["MIT"][2]
    docs = make_docs([
        (1, "Some text.\nLicensed under the Apache License, Version 2.0.\nMore text."),
        (2, "LICENSED under CC-BY-NC 4.0!"), (3, "The driver showed his license to the officer."),
        (4, "Intro\n\n" + mit.upper() + "\n\nint main() {}"), (5, None), (6, ""), (7, "word " * 50_000),
        (1, "Released under the MIT License."), (None, "Released under the MIT License.")])
    got = sorted((r["doc_id"] or 0, [m["license"] for m in r["matches"]]) for r in find_licenses(docs).collect())
    assert got == [(0, ["MIT"]), (1, ["Apache-2.0"]), (1, ["MIT"]), (2, ["CC-BY-NC-4.0"]), (3, []), (4, ["MIT"]),
                   (5, []), (6, []), (7, [])]
    assert find_licenses(make_docs([])).count() == 0


@pytest.mark.parametrize(("text", "name"), [
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
     "following conditions\nare met:", "BSD"),
    ("Neither the name of the copyright holder nor the names of its contributors\nmay be used to endorse or promote "
     "products derived from this software\nwithout specific prior written permission.", "BSD-3-Clause"),
    ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public "
     "License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any "
     "later version.", "GPL-2.0"),
    ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public "
     "License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any "
     "later version.", "GPL-3.0"),
    ("The GNU General Public License is a free, copyleft license for\nsoftware and other kinds of works.", "GPL-3.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
     "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General "
     "Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your "
     "option) any later version.", "LGPL-2.1"),
])
def test_standard_texts(text, name):
    assert [m["license"] for m in LicenseMatcher(TEMPLATES, 0.8).matches(f"Intro.\n\n{text}\n\nMore.")] == [name]


def test_notices_within_longer_text():
    matcher = LicenseMatcher(TEMPLATES, 0.8)
    line = "This file is part of X. Licensed under the MIT License. See LICENSE for details."
    assert [(m["license"], m["first_line"]) for m in matcher.matches("Intro\n" + line)] == [("MIT", 1)]
    more = "\nOther text follows here without a blank line, " * 20
    assert [m["license"] for m in matcher.matches("Copyright of the author " + TEMPLATES["MIT"][2] + more)] == ["MIT"]
    two = "Code is licensed under the MIT License and texts are licensed under CC BY-SA 4.0 by their authors."
    assert sorted(m["license"] for m in matcher.matches(two)) == ["CC-BY-SA-4.0", "MIT"]
    assert not list(matcher.matches("The terms of the license of the driver and the use of the software. " * 500))


def test_size_bounds_rule_out_no_match():
    rng = random.Random(1)
    matcher = LicenseMatcher(TEMPLATES, 0.8)
    known = [t for texts in TEMPLATES.values() for t in texts]
    for _ in range(2000):
        words = "".join(c if c.isalnum() else " " for c in rng.choice(known).lower()).split()
        for _ in range(rng.randint(0, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(["the", "x", "license", "2"]))
        found = pairs(words)
        best = max((2 * len(found & t) / (len(found) + len(t)) for i, (_, t) in enumerate(matcher.templates)
                    if matcher.fits(i, words)), default=0)
        got = matcher.best(words)
        assert got[0] == best if best >= 0.8 else got is None


@pytest.mark.parametrize(("text", "name"), [
    ("Creative Commons Attribution-NonCommercial 4.0 International", "CC-BY-NC-4.0"),
    ("Creative Commons Attribution-NoDerivatives 4.0 International", "CC-BY-ND-4.0"),
    ("Creative Commons Attribution-NoDerivs 3.0 Unported", "CC-BY-ND-3.0"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International", "CC-BY-NC-SA-4.0"),
    ("Creative Commons Attribution 3.0 Unported", "CC-BY-3.0"),
    ("Creative Commons Attribution 4.0 International", "CC-BY-4.0"),
    ("Creative Commons Attribution 5.0 International", None),
])
def test_neighbouring_licences_are_told_apart(text, name):
    matcher = LicenseMatcher(TEMPLATES, 0.8)
    for before, after in (("", ""), ("The data of the project are old. ", " It was added by the authors last year.")):
        found = matcher.matches(f"{before}This work is licensed under a {text} License.{after}")
        assert [m["license"] for m in found] == ([name] if name else [])


def test_other_versions_are_not_the_known_ones():
    matcher = LicenseMatcher(TEMPLATES, 0.8)
    texts = ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.",
             TEMPLATES["GPL-2.0"][2].replace("version 2", "version 1")]
    assert [list(matcher.matches(t)) for t in texts] == [[], []]


def test_text_full_of_notices():
    matcher = LicenseMatcher(TEMPLATES, 0.8)
    lines = [f"File {i} of many. {texts[-1]} See the authors." for i, texts in enumerate(TEMPLATES.values())]
    text = "\n\n".join(" ".join(line.split()) for line in lines * 40)
    start = time.process_time()
    assert len({m["license"] for m in matcher.matches(text)}) >= len(TEMPLATES) - 2
    assert time.process_time() - start < 20 * len(text) / 1e6 + 5

"""Licence notices in made-up texts."""

import textwrap

from claimscope.llm.licenses import FULL_TEXTS, TEMPLATES, Templates, dice, find_licenses, pairs


def test_notices_are_found_and_pruning_loses_none(spark):
    texts = [None, "", "Word " * 3000, "Some text.\nReleased under the  MIT license\nMore text.", "Licensed under CC BY-NC 4.0.",
             "They were released under the bridge."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [m.license for m in r.licenses] for r in find_licenses(docs).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["MIT"], 4: ["CC-BY-NC-4.0"], 5: []}
    known = Templates()
    for _, text in TEMPLATES:
        for cut in range(2, len(text.split()) + 1):
            part = " ".join(text.split()[:cut])
            best = max(dice(pairs(part), pairs(t)) for _, t in TEMPLATES)
            assert (known.best(part) is not None) == (best >= known.likeness)


def test_notices_are_found_wherever_they_stand():
    known = Templates()
    for before, notice, after in (
            ("We thank all of our readers for their help. ", "Released under the MIT License", "."),
            ("word " * 500, "Licensed under the\nApache License,\n\nVersion 2.0", " word" * 500),
            ("İİ and more, ", "licensed under CC BY-SA 4.0", ", as ever")):
        found = known.scan(before + notice + after)
        assert [(m["likeness"], m["passage"]) for m in found] == [(1.0, notice)]
    assert len(known.scan("Released under the MIT License. " * 3)) == 3
    assert known.scan("It was licensed under the Apache License, Version 1.1, at first.") == []


def test_genuine_licences_are_found_wrapped_and_on_one_line():
    known = Templates(TEMPLATES + FULL_TEXTS)
    headers = [(name, text) for name, text in TEMPLATES if len(text.split()) > 30]
    mit = dict(FULL_TEXTS)["MIT"]
    for name, text in [*FULL_TEXTS, *headers, ("MIT", mit.split("\n\n")[0])]:
        titled = f"About this work\n\nCopyright (c) 2020 Some Author\n\n{text}"
        wrapped = "\n\n".join(textwrap.fill(part, 60) for part in titled.split("\n\n"))
        for copy in (wrapped, " ".join(titled.split())):
            assert [m["license"] for m in known.scan(f"{copy}\n\nThe work begins here.")] == [name]
            assert [m["license"] for m in known.scan(f"Words before. {copy} Words after.")] == [name]


def test_usual_wordings_that_differ_from_the_templates():
    known = Templates(TEMPLATES + FULL_TEXTS)
    gpl = """ * This file is part of Foo.
 *
 * Foo is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * Foo is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 *
 * You should have received a copy of the GNU General Public License
 * along with Foo.  If not, see <http://www.gnu.org/licenses/>."""
    bsd = dict(FULL_TEXTS)["BSD-3-Clause"].replace("the copyright holder nor", "the University nor").replace(
        "COPYRIGHT HOLDERS AND CONTRIBUTORS", "REGENTS AND CONTRIBUTORS")
    for name, text in (("GPL-3.0", gpl), ("BSD-3-Clause", bsd)):
        assert [m["license"] for m in known.scan(text)] == [name]
        assert [m["license"] for m in known.scan(" ".join(text.replace(" * ", " ").split()))] == [name]

"""Licence notices in documents, by likeness to templates.

A text is reduced to lower-case words, and its passages are compared with licence templates by the
Dice coefficient of their word pairs: twice the shared pairs over all pairs. Passages are lines,
paragraphs, the whole text, and windows of words that begin and end anywhere, so that a notice is
found inside a longer line or across line breaks. A window shorter than the template counts as long
as the template: else the opening words that licences have in common would be enough.

A text that lacks too many of a template's pairs can't hold a passage like it. Most texts are settled
by that count alone.

A null text or one without words has no licences. Repeated documents are judged alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from claimscope.llm.tasks import map_batches

LIKENESS = 0.75
WORD = re.compile(r"[^\W_]+")

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the
{name} along with this program. If not, see <https://www.gnu.org/licenses/>."""

# Common notices, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    # What MIT-licensed works quote most often, and the headers of source files.
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
                "https://www.boost.org/LICENSE_1_0.txt)"),
    *((license, GNU_HEADER.format(name=f"GNU {kind}General Public License", version=version))
      for license, kind, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                                     ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))),
)

# Licences in full, from files named by SPDX identifier.
FULL_TEXTS = tuple(sorted((file.name.removesuffix(".txt"), file.read_text("utf-8"))
                          for file in (files(__package__) / "license_texts").iterdir()))

MATCHES = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("likeness", T.DoubleType()),
                                    T.StructField("passage", T.StringType())]))


def lowered(text: str) -> str:
    """The text in lower case, each character in its place; only the dotted capital I would become two."""
    return text.replace("\u0130", "i").lower()


def words(text: str) -> list[str]:
    return WORD.findall(lowered(text))


def pairs(text: str) -> Counter:
    """Neighbouring words of the normalised text, with their counts."""
    found = words(text)
    return Counter(zip(found, found[1:]))


def dice(a: Counter, b: Counter) -> float:
    """Dice coefficient of two bags of word pairs."""
    total = a.total() + b.total()
    return 2 * (a & b).total() / total if total else 0.0


class Match(NamedTuple):
    excess: float  # how far the likeness is above the limit, times the pairs compared
    likeness: float
    license: str
    first: int  # words of the text, from the first to the last
    last: int


class Templates:
    """Templates by the word pairs that they hold."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, likeness: float = LIKENESS):
        self.likeness = likeness
        self.all = [(name, pairs(text)) for name, text in templates]
        self.sizes = np.array([bag.total() for _, bag in self.all])
        self.words = {w: i for i, w in enumerate(sorted({w for _, bag in self.all for pair in bag for w in pair}), 1)}
        known = sorted({self._code(*pair) for _, bag in self.all for pair in bag})
        self.codes = np.array(known, np.int64)
        self.counts = np.zeros((len(known), len(self.all)), np.int32)
        for t, (_, bag) in enumerate(self.all):
            self.counts[np.searchsorted(self.codes, [self._code(*pair) for pair in bag]), t] = list(bag.values())

    def _code(self, a: str, b: str) -> int:
        return self.words[a] << 32 | self.words[b]

    def best(self, passage: str) -> tuple[str, float] | None:
        """The most similar template, the first of equals, if it is similar enough."""
        bag, span = pairs(passage), (2 - self.likeness) / self.likeness
        n = bag.total()
        scores = [(dice(bag, template), name) for (name, template), size in zip(self.all, self.sizes.tolist())
                  if size <= n * span and n <= size * span]
        score, name = max(scores, key=lambda s: s[0], default=(0.0, ""))
        return (name, score) if score >= self.likeness else None

    def _windows(self, t: int, slots: np.ndarray, places: np.ndarray) -> Iterator[Match]:
        """The best window from each place where one that resembles template ``t`` can begin.

        ``slots`` and ``places`` tell which known pairs stand where in the text.
        """
        size, limit = int(self.sizes[t]), self.likeness
        counts = self.counts[slots, t]
        slots, places, counts = slots[counts > 0], places[counts > 0], counts[counts > 0]
        # A pair counts as often as the template has it: not if so many of its kind stand before it in the window.
        order, n = np.argsort(slots, kind="stable"), np.arange(len(slots))
        rank = n - np.searchsorted(slots[order], slots[order])
        full = np.full(len(slots), -1)
        many = rank >= counts[order]
        full[order[many]] = order[n[many] - counts[order][many]]
        # Starts that reach the limit even if every pair counts.
        gain = 2 * n - limit * places
        reach = np.maximum.accumulate(gain[::-1])[::-1] - gain + 2 - limit * (size + 1)
        ends = np.searchsorted(places, places + int(size * (2 - limit) / limit), "right")
        for k in np.flatnonzero(reach > -1e-6).tolist():
            shared = np.cumsum(full[k:ends[k]] < k)
            total = size + np.maximum(places[k:ends[k]] - places[k] + 1, size)
            excess = 2 * shared - limit * total
            j = int(excess.argmax())
            if (likeness := 2 * int(shared[j]) / int(total[j])) >= limit:
                yield Match(float(excess[j]), likeness, self.all[t][0], int(places[k]), int(places[k + j]) + 1)

    def _passages(self, text: str) -> Iterator[Match]:
        """Lines, paragraphs and the whole text, where they resemble a template."""
        at = 0
        paragraphs = re.split(r"\n\s*\n", text)
        for paragraph in paragraphs:
            first = at
            lines = paragraph.split("\n")
            for line in lines:
                n = len(words(line))
                yield from self._whole(line, at, n)
                at += n
            if len(lines) > 1:
                yield from self._whole(paragraph, first, at - first)
        if len(paragraphs) > 1:
            yield from self._whole(text, 0, at)

    def _whole(self, passage: str, first: int, n: int) -> Iterator[Match]:
        if n > 1 and (match := self.best(passage)):
            yield Match((match[1] - self.likeness) * 2 * (n - 1), match[1], match[0], first, first + n - 1)

    def scan(self, text: str | None) -> list[dict]:
        """Every passage that resembles a template, in text order; of overlapping ones the one that fits best."""
        numbers = np.fromiter(map(self.words.get, words(text or ""), repeat(0)), np.int64)
        places = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        codes = numbers[places] << 32 | numbers[places + 1]
        slots = np.searchsorted(self.codes, codes)
        known = self.codes[np.minimum(slots, len(self.codes) - 1)] == codes
        slots, places = slots[known], places[known]
        there, times = np.unique(slots, return_counts=True)
        shared = np.minimum(times[:, None], self.counts[there]).sum(0)
        likely = np.flatnonzero((shared > 0) & (2 * shared >= self.likeness * (self.sizes + shared) - 1e-6))
        if not len(likely):
            return []
        matches = [*self._passages(text), *(m for t in likely.tolist() for m in self._windows(t, slots, places))]
        taken, chosen = np.zeros(len(numbers), bool), []
        for match in sorted(matches, key=lambda m: (-m.excess, m.first)):
            if not taken[match.first:match.last + 1].any():
                taken[match.first:match.last + 1] = True
                chosen.append(match)
        spans = [m.span() for m in WORD.finditer(lowered(text))] if chosen else []
        return [{"license": m.license, "likeness": m.likeness, "passage": text[spans[m.first][0]:spans[m.last][1]]}
                for m in sorted(chosen, key=lambda m: m.first)]


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES + FULL_TEXTS) -> DataFrame:
    """Add ``licenses``, the matches of each document's ``text``; an existing column of that name is replaced."""
    docs = docs.drop("licenses")
    schema = T.StructType([*docs.schema.fields, T.StructField("licenses", MATCHES)])
    kind = pa.list_(pa.struct([("license", pa.string()), ("likeness", pa.float64()), ("passage", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            found = pa.array([known.scan(text.as_py()) for text in texts], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "licenses"])

    return map_batches(docs, scan, schema)

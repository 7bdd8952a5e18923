"""Find license notices and whole license texts, also altered ones.

Every template is winnowed: of each few neighbouring words the rarest is kept as
a fingerprint, and an inverted index leads from fingerprints to templates.  The
window is so narrow that a text with enough of a template cannot lack all of its
fingerprints, so texts without enough of them need no look at their words' order.
Fingerprints are single words, as one changed word would break every longer
shingle of a notice of five.

Where enough fingerprints of a template lie near one diagonal, a banded alignment
measures how much of the template is there and from where to where.  A short
notice must also name the same license and version.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import map_texts

SLACK = 8  # words that any notice may have more or less than its template up to any place
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
VERSIONS = {f"{v}{n}{zero}": str(n) for n in range(1, 5) for v in ("", "v") for zero in ("", ".0")}
LONG = 100  # words from which a template is a whole license text, known without its name
NAMES = {"apache", "mit", "isc", "bsd", "gnu", "mozilla", "cc", "commons"}
# Words that make another license of the same name.
VARIANTS = {"affero", "lesser", "sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives"}

_ID = r"\(*[A-Za-z0-9](?:[\w.+-]*[\w+])?\)*"
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.I)

GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)
# The GNU Affero license is the GNU General Public License with this section 13.
AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.

  Notwithstanding any other provision of this License, if you modify the
Program, your modified version must prominently offer all users
interacting with it remotely through a computer network (if your version
supports such interaction) an opportunity to receive the Corresponding
Source of your version by providing access to the Corresponding Source
from a network server at no charge, through some standard or customary
means of facilitating copying of software.  This Corresponding Source
shall include the Corresponding Source for any work covered by version 3
of the GNU General Public License that is incorporated pursuant to the
following paragraph.

  Notwithstanding any other provision of this License, you have
permission to link or combine any covered work with a work licensed
under version 3 of the GNU General Public License into a single
combined work, and to convey the resulting work.  The terms of this
License will continue to apply to the part which is the covered work,
but the work with which it is combined will remain governed by version
3 of the GNU General Public License.

  """


def whole_texts() -> tuple[tuple[str, str], ...]:
    """Whole license texts by SPDX identifier."""
    found = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("marquee.llm").joinpath("license_texts").iterdir()}
    before, after = found["GPL-3.0"].split("13. Use with the GNU Affero General Public License.")
    found["AGPL-3.0"] = before.replace("GNU GENERAL", "GNU AFFERO GENERAL") + AFFERO_SECTION + after[after.index("14. Revised Versions") :]
    return tuple(sorted(found.items()))


# Common notices and license texts by SPDX identifier.
TEMPLATES = (
    *whole_texts(),
    *((f"LGPL-{v}", GNU_NOTICE.format(what, "Lesser", v)) for v in ("2.1", "3.0") for what in ("library", "program")),
    ("LGPL-2.0", GNU_NOTICE.format("library", "Library", "2")),
    ("AGPL-3.0", GNU_NOTICE.format("program", "Affero", "3")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Licensed under the ISC License"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)


def split(text: str) -> list[str]:
    """Words of a lower-case text, with one form for each version number."""
    return [VERSIONS.get(word, word) for word in WORD.findall(text)]


def naming(words: list[str]) -> set[str]:
    """The words of a notice that say which license and version it is."""
    return {w for w in words if w in NAMES or w in VARIANTS or w[0].isdigit()}


def winnow(words: list[str], window: int) -> list[int]:
    """Places of the rarest word of every ``window`` neighbouring ones; long words are rare."""
    order = [(-len(word), word, -place) for place, word in enumerate(words)]
    return sorted({-min(order[i : i + window])[2] for i in range(len(words) - window + 1)})


def places(words: list[str]) -> dict[str, int]:
    """Bits of the places where each word stands."""
    found: dict[str, int] = {}
    for i, word in enumerate(words):
        found[word] = found.get(word, 0) | 1 << i
    return found


def align(template: dict[str, int], size: int, words: list[str], low: int, high: int) -> tuple[int, int]:
    """Most template words that stand in ``words`` in order, and how many ``words`` it takes to reach them.

    A word may only stand for one of the template that is ``low`` to ``high - 1``
    places before it.  A clear bit of ``row`` marks a template word that makes
    the common subsequence longer.
    """
    row = full = (1 << size) - 1
    band = (1 << high - low) - 1
    best = end = 0
    for i, word in enumerate(words):
        if word in template:
            first = i - high + 1
            both = row & template[word] & (band << first if first > 0 else band >> -first)
            if both:
                row = ((row + both) | (row - both)) & full
                if size - row.bit_count() > best:
                    best, end = size - row.bit_count(), i + 1
    return best, end


def spdx_lines(text: str) -> list[tuple[int, int, str, float]]:
    """(begin, end, license, coverage) of each license in SPDX-License-Identifier lines."""
    found = []
    for line in SPDX.finditer(text):
        names = re.sub(r"(?i)\bWITH\s+\S+", "", line[1]).replace("(", " ").replace(")", " ").split()
        names = [re.sub(r"(?i)(-only|-or-later|\+)$", "", n) for n in names if n.upper() not in ("AND", "OR")]
        found += [(*line.span(), name, 1.0) for name in dict.fromkeys(names)]
    return found


class Template:
    """One license text with its fingerprints; ``needed`` of them are in every text with enough of its words."""

    def __init__(self, license_id: str, text: str, min_coverage: float):
        self.license, self.words = license_id, split(text.lower())
        self.size = len(self.words)
        self.enough = max(1, min_coverage * self.size - 1e-9)
        may_lack = int(self.size - self.enough)
        self.prints = winnow(self.words, max(1, self.size // (may_lack + 1)))
        self.needed = max(1, len(self.prints) - may_lack)
        self.names = naming(self.words) if self.size < LONG else set()
        self.step = max(SLACK, self.size // 2) // 2
        self.forward, self.backward = places(self.words), places(self.words[::-1])

    def bands(self, where: dict[str, list[int]]) -> list[int]:
        """Lowest diagonals of the bands that hold enough fingerprints.

        Bands begin ``step`` diagonals apart and are three steps wide, so any
        alignment that drifts by two steps lies within one.
        """
        near = Counter((i - place) // self.step for place in self.prints for i in where.get(self.words[place], ()))
        starts = {cell - back for cell in near for back in range(3)}
        return [s * self.step for s in sorted(starts) if near[s] + near[s + 1] + near[s + 2] >= self.needed]

    def stretches(self, words: list[str], low: int) -> Iterator[tuple[int, int, int]]:
        """(matched words, first, end) of disjoint alignments within the band from diagonal ``low``."""
        high = low + 3 * self.step
        parts = [(max(0, low), min(len(words), high + self.size))]
        while parts:
            begin, stop = parts.pop()
            if stop - begin < self.enough:
                continue
            matched, taken = align(self.forward, self.size, words[begin:stop], low - begin, high - begin)
            if matched >= self.enough:
                end = begin + taken
                turned = end - self.size + 1  # diagonals as seen from the end
                _, taken = align(self.backward, self.size, words[begin:end][::-1], turned - high, turned - low)
                yield matched, end - taken, end
                parts += [(begin, end - taken), (end, stop)]


def same_license(template: Template, words: list[str]) -> bool:
    """Whether a notice names what its template names, and no variant besides."""
    return template.size >= LONG or template.names <= set(words) and template.names & VARIANTS == VARIANTS & set(words)


@dataclass
class Scanner:
    """Templates with the index of their fingerprints; ``scan`` finds them in one text."""

    templates: tuple[tuple[str, str], ...]
    min_coverage: float

    def __post_init__(self):
        self.known = [Template(name, text, self.min_coverage) for name, text in self.templates]
        self.index: dict[str, list[tuple[int, int]]] = {}
        for number, template in enumerate(self.known):
            for word, count in Counter(template.words[place] for place in template.prints).items():
                self.index.setdefault(word, []).append((number, count))

    def candidates(self, own: set[str]) -> list[Template]:
        """Templates of which a text with the words ``own`` may have enough."""
        held: Counter = Counter()
        for word in self.index.keys() & own:
            for number, count in self.index[word]:
                held[number] += count
        known = self.known
        return [known[n] for n, count in held.items() if count >= known[n].needed and known[n].names <= own]

    def scan(self, text: str) -> list[dict]:
        """Notices in order, as license, coverage, begin and end in characters.

        Of notices that overlap, the one with most matched words is kept, where
        each word that its template has besides takes one off.
        """
        lowered = text.lower() if len(text.lower()) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        words = split(lowered)
        own = set(words)
        candidates = self.candidates(own)
        where: dict[str, list[int]] = {}
        for i, word in enumerate(words if candidates else ()):
            if word in self.index:
                where.setdefault(word, []).append(i)
        found = set()
        for template in candidates:
            for low in template.bands(where):
                for matched, first, end in template.stretches(words, low):
                    if same_license(template, words[first:end]):
                        found.add((template.size - 2 * matched, -matched / template.size, end - first, first, end, template.license))
        spans = [m.span() for m in WORD.finditer(lowered)] if found else []
        kept: list[tuple] = spdx_lines(text) if "spdx" in own else []
        taken = bytearray(len(words))
        for _, coverage, _, first, end, license_id in sorted(found):
            if not any(taken[first:end]):
                taken[first:end] = b"\1" * (end - first)
                kept.append((spans[first][0], spans[end - 1][1], license_id, -coverage))
        return [{"license": name, "coverage": c, "begin": b, "end": e} for b, e, name, c in sorted(kept)]


def scan_licenses(
    documents: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    min_coverage: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, license, coverage, begin, end) of every license notice in ``documents``.

    ``coverage`` is the share of the template's words that are there in order;
    ``begin`` and ``end`` are character places.  Texts without a notice, null
    and empty texts have no rows; a repeated row has its notices again, and
    other columns are not read.
    """

    def make():
        scanner = Scanner(templates, min_coverage)
        return lambda text: (scanner.scan(text.decode("utf-8", "replace")),)

    fields = "notices array<struct<license: string, coverage: double, begin: long, end: long>>"
    return map_texts(documents, make, fields, text_column, (id_column,)).select(id_column, F.inline("notices"))

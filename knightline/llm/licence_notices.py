"""Finding licence texts in documents by the Dice coefficient of word pairs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from knightline.llm.texts import as_bytes, map_texts

LEAST_DICE = 0.8
_WORD = re.compile(r"[^\W_]+")

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

# Licence identifiers with the wording of their short notices and, where it is short, their full text.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any "
        "later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD License.",
        "This project is licensed under the BSD License.",
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "All-rights-reserved": ("All rights reserved.",),
}

# How licences are called in passing.
CALLED = {
    "MIT": ("MIT",),
    "Apache-2.0": ("Apache 2.0",),
    "GPL-3.0": ("GPLv3", "GPL v3"),
    "GPL-2.0": ("GPLv2", "GPL v2"),
    "LGPL-2.1": ("LGPLv2.1",),
    "LGPL-3.0": ("LGPLv3",),
    "AGPL-3.0": ("AGPLv3",),
    "MPL-2.0": ("MPL 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause",),
    "BSD-3-Clause": ("BSD 3-Clause",),
    "ISC": ("ISC",),
}
PHRASES = ("Licensed under the {}.", "Licensed under the {} license.", "Released under the {} license.", "The {} License ({}).")


def with_short_forms(templates: Mapping[str, tuple[str, ...]]) -> dict[str, tuple[str, ...]]:
    """``templates`` with the SPDX line of every licence and the usual phrases around its short names."""
    short = {
        name: [f"SPDX-License-Identifier: {name}", *(phrase.format(called, called) for called in CALLED[name] for phrase in PHRASES)]
        for name in templates.keys() & CALLED.keys()
    }
    return {name: (*texts, *(text for text in short.get(name, ()) if text not in texts)) for name, texts in templates.items()}


def pairs(words: list[str]) -> Counter:
    """Neighbouring words of a text with their counts."""
    return Counter(zip(words, words[1:]))


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters and digits; punctuation and spacing play no part."""
    return _WORD.findall(text.lower())


class NoticeFinder:
    """Templates sorted by size, so that only those of a similar size are compared."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, least: float = LEAST_DICE) -> None:
        made = [(name, pairs(words_of(text))) for name, texts in with_short_forms(templates).items() for text in texts]
        self.templates = sorted(((own.total(), name, own) for name, own in made), key=lambda t: t[:2])
        self.known: dict[tuple[str, str], list[int]] = defaultdict(list)
        for number, (_, _, own) in enumerate(self.templates):
            for pair in own:
                self.known[pair].append(number)
        self.least = least

    def best(self, own: Counter) -> tuple[float, str] | None:
        """The template with the highest coefficient of at least ``least``, the first by name among equals.

        With ``n`` pairs in common out of ``a`` and ``b`` the coefficient is ``2n / (a + b)``,
        so it cannot reach ``least`` unless ``a / b`` lies between ``least / (2 - least)`` and its inverse.
        """
        size, ratio = own.total(), self.least / (2 - self.least)
        found = [
            (2 * (own & template).total() / (size + count), name)
            for count, name, template in self.templates
            if count * ratio <= size <= count / ratio
        ]
        return min(((-d, name) for d, name in found if d >= self.least), default=None)

    def notices(self, text: str) -> Iterator[dict]:
        """Every licence notice in a text, in order: whole lines that make one up, and notices inside other text."""
        lines = [words_of(line) if line else [] for line in text.split("\n")]
        words = [word for line in lines for word in line]
        if not any(pair in self.known for pair in zip(words, words[1:])):
            return
        found = list(self._in_lines(lines))
        taken = {number for notice in found for number in range(notice["first_line"], notice["last_line"] + 1)}
        rest: list[tuple[int, str]] = []
        for number, line in enumerate(lines):
            if number in taken:
                found += self._inside(rest)
                rest = []
            else:
                rest += [(number, word) for word in line]
        found += self._inside(rest)
        yield from sorted(found, key=lambda notice: notice["first_line"])

    def _inside(self, rest: list[tuple[int, str]]) -> Iterator[dict]:
        """Notices anywhere in a run of words (``line, word``), in order; line breaks play no part.

        Of overlapping ones the notice with the most pairs in common stays.
        """
        words = [word for _, word in rest]
        places = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:])):
            for number in self.known.get(pair, ()):
                places[number].append((at, pair))
        found = sorted(window for number, hits in places.items() for window in self._windows(number, hits))
        free, kept = bytearray(len(words)), []
        for _, dice, name, start, end in found:
            if not any(free[start : end + 1]):
                free[start : end + 1] = b"\1" * (end + 1 - start)
                kept.append((start, end, name, -dice))
        for start, end, name, dice in sorted(kept):
            yield {"licence": name, "first_line": rest[start][0], "last_line": rest[end][0], "dice": dice}

    def _windows(self, number: int, hits: list[tuple[int, tuple[str, str]]]) -> Iterator[tuple[int, float, str, int, int]]:
        """Windows that start and end at a template's pairs: ``-common, -dice, name, first word, last word``.

        A window counts as at least as long as the template, so a mere part of one does not pass.
        """
        count, name, own = self.templates[number]
        least, reach = math.ceil(self.least * count - 1e-9), count * (2 - self.least) / self.least
        if len(hits) < least:
            return
        inside: Counter = Counter()
        common = stop = 0
        for first, (start, pair) in enumerate(hits):
            while stop < len(hits) and hits[stop][0] - start < reach:
                inside[hits[stop][1]] += 1
                common += inside[hits[stop][1]] <= own[hits[stop][1]]
                stop += 1
            if common >= least:
                seen: Counter = Counter()
                shared, best = 0, (0.0, 0, 0)
                for at, other in hits[first:stop]:
                    seen[other] += 1
                    shared += seen[other] <= own[other]
                    best = max(best, (2 * shared / (max(at - start + 1, count) + count), shared, -at))
                if best[0] >= self.least:
                    yield -best[1], -best[0], name, start, 1 - best[2]
            common -= inside[pair] <= own[pair]
            inside[pair] -= 1

    def _in_lines(self, lines: list[list[str]]) -> Iterator[dict]:
        """Every line that is a licence notice, and every longer run of lines that make up one.

        Only neighbouring lines that each share a word pair with some template, or
        hold one word, are joined. Lines without words stand between them unnoticed.
        """
        run: list[tuple[int, list[str]]] = []
        for number, words in enumerate(lines):
            if not words:
                continue
            if any(pair in self.known for pair in zip(words, words[1:])) or run and len(words) < 2:
                run.append((number, words))
            elif run:
                yield from self._in_run(run)
                run = []
        yield from self._in_run(run)

    def _in_run(self, run: list[tuple[int, list[str]]]) -> Iterator[dict]:
        longest = self.templates[-1][0] * (2 - self.least) / self.least
        at = 0
        while at < len(run):
            words: list[str] = []
            best = None
            for end in range(at, len(run)):
                words = words + run[end][1]
                if len(words) - 1 > longest:
                    break
                found = self.best(pairs(words))
                if found and (best is None or found < best[0]):
                    best = (found, end)
            if best:
                (dice, name), end = best
                yield {"licence": name, "first_line": run[at][0], "last_line": run[end][0], "dice": -dice}
                at = end
            at += 1


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST_DICE) -> DataFrame:
    """``doc_id, notices`` for every row: the licence notices in the whole text, by line from 0.

    Documents without one, null and empty texts too, have an empty list.
    """
    finder = NoticeFinder(least=least)
    notice = pa.struct([("licence", pa.string()), ("first_line", pa.int32()), ("last_line", pa.int32()), ("dice", pa.float64())])

    def scan(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [list(finder.notices(text.decode("utf-8", "replace"))) for text in as_bytes(part.column("text"))]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(notice))], ["doc_id", "notices"])

    return map_texts(docs, id_col, text_col, scan, "notices array<struct<licence:string,first_line:int,last_line:int,dice:double>>")

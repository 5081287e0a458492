"""Find licence notices in documents by conditional compression.

Around each word of licensing vocabulary lies a candidate block. It is compressed alone and with each known notice as a raw
zstandard dictionary: a notice that the block quotes saves many bytes. Notices are ranked by the bytes they save, and the first
whose wording the block repeats but for a few words wins. Of winners that overlap, the one that saves most bytes is reported.
Only words count, so notices may wrap over commented lines.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.llm.arrays import slices

#: Short notices by SPDX identifier, as they are written in documents. Version numbers stay open where the identifier leaves them open.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "GPL-2.0": ["Licensed under the GPLv2.", "Licensed under the GPL v2.", "Released under the GPLv2.", "This work is licensed under the GNU General Public License, version 2.", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "GPL-3.0": ["Licensed under the GPLv3.", "Licensed under the GPL v3.", "Released under the GPLv3.", "This work is licensed under the GNU General Public License, version 3.", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL-3.0": ["Licensed under the LGPLv3.", "This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["Licensed under the AGPLv3.", "This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "ISC": ["Licensed under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC0-1.0": ["Released under CC0 1.0.", "The person who associated a work with this deed has dedicated the work to the public domain"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "proprietary": ["All rights reserved. Unauthorized copying of this file, via any medium, is strictly prohibited."],
}

#: Titles of licence texts. They count only where they fill their lines, since prose names licences too.
HEADINGS = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "ISC": ["ISC License"],
}

#: Identifiers that licence tags use beside the plain one.
TAG_ENDINGS = {"GPL-2.0": ["-only", "-or-later"], "GPL-3.0": ["-only", "-or-later"], "LGPL-3.0": ["-only", "-or-later"], "AGPL-3.0": ["-only", "-or-later"]}

#: A passage without any of these quotes no notice. Phrases may wrap.
VOCABULARY = r"(?i)licen[cs]|copyright|permission|permitted|rights\W+reserved|public\W+domain|creative\W+commons|CC\W*BY|CC0|\b[AL]?GPL"
_VOCABULARY = re.compile(VOCABULARY)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Comment marks that look like words; other marks are no words anyway.
_MARK = re.compile(r"^[ \t]*(?:dnl|rem)(?=\s)", re.I | re.M)
#: Every word or number of these that a notice has must be quoted as it is: they tell licences apart.
_TELLING = re.compile(r"\d|^(?:apache|mit|gnu|lesser|affero|mozilla|bsd|isc|l?gpl|agpl|cc|cc0|by(?:-\w+)*|attribution\S*)$")
#: These words make another licence of the one they are added to.
_CHANGING = {"lesser", "library", "affero", "not"}
#: What stands before a notice that is denied: "not licensed under", "isn't released under".
_DENIED = re.compile(r"(?:\b(?:not|never|no longer)|n['\u2019]t)[^\w.,;:!?()]+(?:\w+[^\w.,;:!?()]+){0,3}$", re.I)


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def nearest_passage(words: list[str], notice: list[str], hit: int) -> tuple[int, int, int] | None:
    """The passage of `words` around the word `hit` that is nearest to `notice`: missing and added words, start and end.

    None if no passage has all words and numbers that tell licences apart.
    """
    missing = [math.inf if _TELLING.search(w) else 1 for w in notice]
    # For each beginning of the notice: how it differs from the best passage that ends here, and minus that passage's start.
    row: list[tuple[float, int]] = [(0, 0)]
    for cost in missing:
        row.append((row[-1][0] + cost, 0))
    best: tuple[float, int, int] = (math.inf, 0, 0)
    for end, word in enumerate(words, 1):
        added = math.inf if word in _CHANGING else 1
        above, row = row, [(0, -end)]
        for i, wanted in enumerate(notice):
            found = min((above[i + 1][0] + added, above[i + 1][1]), (row[i][0] + missing[i], row[i][1]))
            row.append(min(found, above[i]) if word == wanted else found)
        if row[-1][0] < best[0] and -row[-1][1] <= hit < end:
            best = (row[-1][0], -row[-1][1], end)
    return None if best[0] == math.inf else (int(best[0]), best[1], best[2])


class Quote(NamedTuple):
    license: str
    #: Bytes that the notice saves in the block, over those it saves on itself.
    saved: float
    #: Missing and added words over the notice's words.
    difference: float
    start: int
    end: int


class Template(NamedTuple):
    license: str
    words: list[str]
    fills_lines: bool
    given: zstandard.ZstdCompressor
    #: Bytes that the notice saves on itself.
    own: int


class NoticeMatcher:
    """Ranks notices by conditional compression and confirms them by wording."""

    def __init__(self, notices: dict[str, list[str]], most_different: float, least_saved: float = 0.4, headings: dict[str, list[str]] = HEADINGS):
        self.most_different, self.least_saved = most_different, least_saved
        self.alone = zstandard.ZstdCompressor(level=3, write_content_size=False)
        tags = {name: [f"SPDX-License-Identifier: {name}{end}" for end in ("", *TAG_ENDINGS.get(name, []))] for name in notices if name != "proprietary"}
        self.templates = [self._template(name, text, known is headings) for known in (notices, tags, headings) for name, texts in known.items() for text in texts]
        self.reach = max(len(t.words) + self._most(t) for t in self.templates)
        self.known = {w for t in self.templates for w in t.words}

    def _template(self, name: str, text: str, fills_lines: bool) -> Template:
        words = _words(text)
        data = " ".join(words).encode()
        known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=3)
        given = zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=known)
        return Template(name, words, fills_lines, given, len(self.alone.compress(data)) - len(given.compress(data)))

    def _most(self, template: Template) -> int:
        return int(self.most_different * len(template.words) + 1e-9)

    def ranked(self, block: list[str]) -> list[tuple[int, Template]]:
        """The notices that make the block smaller, with the bytes saved, best first.

        A word that is in no notice saves nothing whatever its letters, so a mark stands for it.
        """
        data = " ".join(w if w in self.known else "*" for w in block).encode()
        alone = len(self.alone.compress(data))
        saved = [(alone - len(t.given.compress(data)), t) for t in self.templates]
        return sorted((x for x in saved if x[0] >= self.least_saved * x[1].own), key=lambda x: -x[0])

    def quotes(self, text: str) -> list[Quote]:
        """All notices in a text that overlap no better one, in the order of the text."""
        hits = [m.start() for m in _VOCABULARY.finditer(text)]
        if not hits:
            return []
        marks = {m.end() for m in _MARK.finditer(text)}
        spans = [m.span() for m in _WORD.finditer(text) if m.end() not in marks]
        words = [text[a:b].lower() for a, b in spans]
        starts = [a for a, _ in spans]

        def breaks(i: int) -> bool:
            """Whether a line ends before word i."""
            return i in (0, len(words)) or "\n" in text[spans[i - 1][1] : spans[i][0]]

        found = {}
        for hit in sorted({max(bisect_right(starts, h) - 1, 0) for h in hits}):
            for saved, template in self.ranked(words[max(hit - self.reach, 0) : hit + self.reach + 1]):
                most = self._most(template)
                low = max(hit - len(template.words) - most, 0)
                passage = nearest_passage(words[low : hit + len(template.words) + most + 1], template.words, hit - low)
                if not passage or passage[0] > most:
                    continue
                differences, first, last = passage[0], low + passage[1], low + passage[2]
                if template.fills_lines and not (breaks(first) and breaks(last)):
                    continue
                if not _DENIED.search(text[max(spans[first][0] - 200, 0) : spans[first][0]]):
                    found[first, last, template.license] = (saved, saved / template.own, differences / len(template.words))
                break
        taken, out = bytearray(len(words)), []
        for (first, last, name), (_, share, difference) in sorted(found.items(), key=lambda x: (-x[1][0], x[1][2], x[0])):
            if not any(taken[first:last]):
                taken[first:last] = b"\1" * (last - first)
                out.append(Quote(name, share, difference, spans[first][0], spans[last - 1][1]))
        return sorted(out, key=lambda q: q.start)


def license_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, most_different: float = 0.2) -> DataFrame:
    """One row for each notice quoted in `docs` (doc_id, text) that overlaps no better one.

    Licence tags (`SPDX-License-Identifier: MIT`) and titles that fill their lines count as notices; denied ones (`not licensed under`) don't.
    Returns doc_id, line (where the quote starts, from 0), license, saved (bytes that the notice saves in the text around it, over
    those it saves on itself),
    difference (changed words over the notice's words), start and end (characters from the start of that
    line; a quote may run on over the next lines) and quote. Null and empty texts give no row; repeated rows give theirs each. Other columns
    are not read. Spark drops texts without licensing vocabulary before any Python runs.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher(notices, most_different)
        for batch in slices(batches, "text"):
            rows, out = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for name, saved, difference, start, end in matcher.quotes(text):
                    line = text.rfind("\n", 0, start) + 1
                    rows.append(row)
                    out.append((text.count("\n", 0, line), name, saved, difference, start - line, end - line, text[start:end]))
            columns = list(zip(*out, strict=True)) or [()] * 7
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "line", "license", "saved", "difference", "start", "end", "quote"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, line long, license string, saved double, difference double, start long, end long, quote string"
    return docs.select("doc_id", "text").filter(F.col("text").rlike(VOCABULARY)).mapInArrow(found, schema)

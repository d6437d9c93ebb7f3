"""Find licence notices by how much a known text helps to compress them.

Word runs shared with a template mark the stretches of a text worth reading,
over line breaks, blank lines and list numbers. A stretch is compressed with each
template as a raw dictionary, and the templates are ranked by the bytes they save.
The first of them whose wording the stretch holds is a notice, unless a word that
differs names another licence. The text before and after that notice is searched
again until nothing is left.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.arrays import chunks, mix, span_hashes, utf8, words
from threadlens.llm.common import small_batches, table

BSD_CONDITIONS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                  "that the following conditions are met: Redistributions of source code must retain the above copyright "
                  "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
                  "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
                  "documentation and/or other materials provided with the distribution.")
GNU_NOTICE = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
              "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
              "later version.")
CC_TEXT = "This work is licensed under a Creative Commons {terms} 4.0 International License."

# Public wording of common licence notices.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                         "except in compliance with the License. You may obtain a copy of the License at "
                         "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                         "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                         "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "MIT": "Released under the MIT License.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                "subject to the following conditions: The above copyright notice and this permission notice shall be "
                "included in all copies or substantial portions of the Software.",
    "BSD-2-Clause": BSD_CONDITIONS,
    "BSD-3-Clause": BSD_CONDITIONS + " Neither the name of the copyright holder nor the names of its contributors may be used "
                    "to endorse or promote products derived from this software without specific prior written permission.",
    "ISC text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                "copies.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0 notice": GNU_NOTICE.format(work="program", name="General Public License", version="2"),
    "GPL-3.0 notice": GNU_NOTICE.format(work="program", name="General Public License", version="3"),
    "LGPL-2.1 notice": GNU_NOTICE.format(work="library", name="Lesser General Public License", version="2.1"),
    "LGPL-3.0 notice": GNU_NOTICE.format(work="library", name="Lesser General Public License", version="3"),
    "AGPL-3.0 notice": GNU_NOTICE.format(work="program", name="Affero General Public License", version="3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 text": CC_TEXT.format(terms="Attribution"),
    "CC-BY-SA-4.0 text": CC_TEXT.format(terms="Attribution-ShareAlike"),
    "CC-BY-NC-4.0 text": CC_TEXT.format(terms="Attribution-NonCommercial"),
    "CC-BY-ND-4.0 text": CC_TEXT.format(terms="Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0 text": CC_TEXT.format(terms="Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0 text": CC_TEXT.format(terms="Attribution-NonCommercial-NoDerivatives"),
}
SHARED_WORDS = 3  # consecutive words of a template that make a place worth reading
MARGIN = 12  # words read around such places, within their line; twice as many may lie between two of one stretch
CONFIRMED = 0.85  # part of a template's words a notice must hold in order
# A long stretch is read in overlapping parts; a notice begins and ends within OVERLAP words.
PART, OVERLAP = 640, 160
# Words that tell versions and variants of a licence apart: numbers, short all-capital words and these.
TELLING = re.compile(r"\d+|[A-Z]{2,3}|Library|(?i:lesser|affero|sharealike|noncommercial|noderivatives|noderivs|alike|commercial)")
# Right before a notice, these say that the licence doesn't hold.
DENIED = {"not", "never", "longer", "isn", "aren", "wasn"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# The number of a list item, at the start of a line or sentence.
ITEM = re.compile(r"(?:^|[.:;]\s)[^\w\n]*(\d+)[.)](?=\s)", re.MULTILINE)

FOUND = "first_line int, last_line int, license string, saved_bytes int, differences array<string>"


@lru_cache(maxsize=1)
def _compressors() -> dict:
    """A plain compressor under None, and one with each template as its dictionary."""
    import zstandard as zstd

    raw = {name: zstd.ZstdCompressionDict(text.encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)
           for name, text in TEMPLATES.items()}
    return {None: zstd.ZstdCompressor(level=9)} | {n: zstd.ZstdCompressor(level=9, dict_data=d) for n, d in raw.items()}


def wording_differences(template: str, words: list[str], items: frozenset[int] = frozenset()
                        ) -> tuple[float, list[str], int, int]:
    """How the passage of ``words`` most like the template differs from it.

    Returns the share of the template's words the passage holds in order, the
    differences, and the passage's first word and end. Differences read "-word"
    for a word of the template that is missing and "+word" for one the passage
    adds between matching words; added words whose places are in ``items`` don't count.
    """
    wanted = WORD.findall(template)
    lower = lambda part: [w.lower() for w in part]
    match = SequenceMatcher(None, lower(wanted), lower(words), autojunk=False)
    core = match.find_longest_match()
    # Only words near the longest match, so that a second copy of the text stays out.
    low = max(0, core.b - core.a - 2 * MARGIN)
    match.set_seq2(lower(words[low:core.b - core.a + len(wanted) + 2 * MARGIN]))
    spans = [(m.a, low + m.b, m.size) for m in match.get_matching_blocks() if m.size]
    # A match at either end that costs more added words than it holds belongs to other text.
    while len(spans) > 1 and spans[0][2] < spans[1][1] - spans[0][1] - spans[0][2]:
        del spans[0]
    while len(spans) > 1 and spans[-1][2] < spans[-1][1] - spans[-2][1] - spans[-2][2]:
        del spans[-1]
    if not spans:
        return 0.0, [f"-{w}" for w in wanted], 0, 0
    out, a, b = [], 0, spans[0][1]
    for i, j, size in [*spans, (len(wanted), spans[-1][1] + spans[-1][2], 0)]:
        out += [f"-{w}" for w in wanted[a:i]] + [f"+{words[k]}" for k in range(b, j) if k not in items]
        a, b = i + size, j + size
    return sum(n for *_, n in spans) / len(wanted), out, spans[0][1], b


def identify(text: str, words: list[str], items: frozenset[int]) -> tuple[int, int, str, int, tuple[str, ...]] | None:
    """The notice that helps most to compress ``text``: first word, end, template, bytes saved and differences."""
    tools, data, own = _compressors(), text.encode(), {w.lower() for w in words}
    plain = len(tools[None].compress(data))
    ranked = sorted(((plain - len(tools[name].compress(data)), name) for name in TEMPLATES), reverse=True)
    for saved, name in ranked:
        wanted = WORD.findall(TEMPLATES[name])
        if saved <= 0 or sum(w.lower() in own for w in wanted) < CONFIRMED * len(wanted):
            continue
        share, differences, first, end = wording_differences(TEMPLATES[name], words, items)
        denied = DENIED & {w.lower() for w in words[max(0, first - 2):first]}
        if share >= CONFIRMED and not denied and not any(TELLING.fullmatch(d[1:]) for d in differences):
            return first, end, name, saved, tuple(differences)
    return None


@lru_cache(maxsize=4096)
def notices(stretch: str) -> tuple[tuple[int, int, str, int, tuple[str, ...]], ...]:
    """All notices in a stretch of text: first and last line, template, bytes saved and differences."""
    spots = [m.span() for m in WORD.finditer(stretch)]
    words = [stretch[a:b] for a, b in spots]
    numbers = {m.start(1) for m in ITEM.finditer(stretch)}
    items = [k for k, (a, _) in enumerate(spots) if a in numbers]
    found, begin = [], 0
    while begin < len(words):
        stop = min(begin + PART, len(words))
        # What begins in the overlap is left to the next part, which holds it whole.
        limit = stop if stop == len(words) else stop - OVERLAP
        todo, after = [(begin, stop)], limit
        while todo:
            low, high = todo.pop()
            if low >= min(high, limit):
                continue
            inside = frozenset(k - low for k in items[bisect_left(items, low):bisect_left(items, high)])
            best = identify(stretch[spots[low][0]:spots[high - 1][1]], words[low:high], inside)
            if best:
                first, end, *notice = best
                if low + first < limit:
                    found.append((low + first, low + end, *notice))
                    after = max(after, low + end)
                todo += [(low, low + first), (low + end, high)]
        begin = after
    lines = np.cumsum([0] + [stretch.count("\n", a, b) for (a, _), (b, _) in zip(spots, spots[1:])])
    return tuple((int(lines[a]), int(lines[b - 1]), *notice) for a, b, *notice in sorted(found))


def _phrases(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``SHARED_WORDS`` words, then the words' starts, ends and texts."""
    data, starts, ends, firsts = words(column)
    hashes = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    mixed = np.zeros(max(0, len(hashes) - SHARED_WORDS + 1), np.uint64)
    for k in range(SHARED_WORDS):
        mixed = mix(mixed + hashes[k:k + len(mixed)])
    whole = np.flatnonzero(owner[:len(mixed)] == owner[len(owner) - len(mixed):])
    return mixed[whole], whole, starts, ends, owner


def _stretches(column: pa.Array, known: np.ndarray) -> Iterator[tuple[int, int, str]]:
    """Stretches of text around phrases in ``known``: number of the text, first line, and the stretch."""
    phrases, first, starts, ends, owner = _phrases(column)
    hits = first[np.isin(phrases, known)]
    if not len(hits):
        return
    data, offsets = utf8(column)
    apart = (np.diff(hits) > SHARED_WORDS + 2 * MARGIN) | (np.diff(owner[hits]) > 0)
    text = -1
    for run in np.split(hits, np.flatnonzero(apart) + 1):
        if owner[run[0]] != text:
            text, line, counted = owner[run[0]], 0, 0
            at, raw = offsets[text], data[offsets[text]:offsets[text + 1]].tobytes()
        joined = lambda k: owner[k] == owner[k + 1] == text and b"\n" not in raw[ends[k] - at:starts[k + 1] - at]
        low, high = run[0], run[-1] + SHARED_WORDS - 1
        first, last = max(0, low - MARGIN), min(len(owner) - 1, high + MARGIN)
        while low > first and joined(low - 1):
            low -= 1
        while high < last and joined(high):
            high += 1
        begin, end = starts[low] - at, ends[high] - at
        line, counted = line + raw.count(b"\n", counted, begin), begin
        yield int(text), line, raw[begin:end].decode()


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id``, ``text``), one row per notice.

    Returns ``doc_id``, ``first_line`` and ``last_line`` (from 0), ``license``,
    ``saved_bytes`` and ``differences`` from the template's wording. Texts are
    searched whole. Null and empty texts have no notices; rows that repeat are
    each searched.
    """
    small_batches(docs.sparkSession)
    known = np.unique(_phrases(pa.array(list(TEMPLATES.values())))[0])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b)):
            rows = [(batch.column("doc_id")[i].as_py(), line + a, line + b, *notice)
                    for i, line, stretch in _stretches(batch.column("text"), known)
                    for a, b, *notice in notices(stretch)]
            if rows:
                types = pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.list_(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[
                    "doc_id", "first_line", "last_line", "license", "saved_bytes", "differences"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, f"doc_id long, {FOUND}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in ``documents``."""
    return license_notices(table(spark, folder, "documents"))

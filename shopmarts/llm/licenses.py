"""License scan: fingerprints find candidates, alignment confirms them.

Template texts are cut into word k-grams and winnowed; an inverted index maps
each fingerprint to its places in the templates.  A document's k-grams that hit
the index point to a template and a diagonal.  Around each such diagonal the
template's words are aligned with the document's in a narrow band, which gives
the matched share of the template and the span of the match in the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopmarts.llm.hashing import Slice, mixed, slices, word_hashes, word_spans

#: Notices by which a text states its licence, under the licence's short identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
        "the specific language governing permissions and limitations under the License."
    ),
    "MIT": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."
    ),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "ISC": "Released under the ISC License.",
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "CC0-1.0 name": "Licensed under CC0 1.0 Universal.",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0.",
    "GPL": "This work is licensed under the GNU General Public License.",
}
for _name, _title, _versions in (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))):
    for _version in _versions:
        _id = f"{_name}-{_version}" + ".0" * ("." not in _version)
        NOTICES[_id] = f"This work is licensed under the GNU {_title} Public License, version {_version}."
        NOTICES[f"{_id} name"] = f"Licensed under the GNU {_title} Public License, version {_version}."
        NOTICES[f"{_id} header"] = (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{_title} Public License as published by the Free Software Foundation, either version {_version} of the License, "
            "or (at your option) any later version."
        )
for _clauses, _title in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        for _kind, _notice in (
            ("name", f"Licensed under CC {_clauses} {_version}."),
            ("title", f"This work is licensed under a Creative Commons {_title} {_version} {_area} License."),
        ):
            if _notice not in NOTICES.values():
                NOTICES[f"CC-{_clauses}-{_version} {_kind}"] = _notice

GRAM = 3
WINDOW = 2
BAND = 8
MIN_COVERAGE = 0.8

#: Letters in lower case, digits and non-ASCII bytes stay; all else separates words.
_PLAIN = np.array([b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)], np.uint8)
_PLAIN[65:91] += 32


def plain(part: Slice) -> Slice:
    return Slice(part.first, _PLAIN[part.data], part.bounds)


def grams(words: np.ndarray) -> np.ndarray:
    out = np.zeros(max(len(words) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM):
        out = mixed(out + words[k : k + len(out)])
    return out


@dataclass
class TemplateIndex:
    """Winnowed fingerprints in ascending order, with the template and place of each."""

    names: list[str]
    words: list[np.ndarray]
    numbers: list[np.ndarray]  # the words that are numbers; they tell versions apart, so a match needs them all
    keys: np.ndarray
    template: np.ndarray
    place: np.ndarray
    seen: np.ndarray  # one flag per low 16 bits, a quick test before the search


def template_index(templates: Mapping[str, str]) -> TemplateIndex:
    """Index of the smallest k-gram hash in every window of ``WINDOW`` k-grams."""
    words, numbers, rows = [], [], []
    for t, text in enumerate(templates.values()):
        clean = plain(next(slices(pa.array([text]))))
        found, _ = word_hashes(clean)
        if len(found) < GRAM:
            raise ValueError(f"a template needs {GRAM} words at least: {text!r}")
        words.append(found)
        starts, ends, _ = word_spans(clean)
        numbers.append(np.unique(found[[clean.data[a:b].tobytes().isdigit() for a, b in zip(starts, ends, strict=True)]]))
        keys = grams(found)
        picked = {at + int(np.argmin(keys[at : at + WINDOW])) for at in range(max(len(keys) - WINDOW + 1, 1))}
        rows += [(int(keys[p]), t, p) for p in picked]
    rows.sort()
    keys = np.array([r[0] for r in rows], np.uint64)
    seen = np.zeros(1 << 16, bool)
    seen[keys & np.uint64(0xFFFF)] = True
    return TemplateIndex(list(templates), words, numbers, keys, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), seen)


def aligned(template: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """The longest common subsequence within ``band`` words of a diagonal.

    Word i of the template may match words ``i + shift - band`` to
    ``i + shift + band`` of the text.  Returns the number of matched words and
    the first and last matched word of the text.
    """
    width = 2 * band + 1
    best = [(0, -1, -1)] * (width + 2)  # by offset in the band: matches, first, last; highest matches win
    for i in range(len(template)):
        row = [(0, -1, -1)] * (width + 2)
        for k in range(1, width + 1):
            at = i + shift - band + k - 1
            step = max(best[k + 1], row[k - 1], key=lambda x: x[0])  # skip a template word, or a text word
            if 0 <= at < len(text) and text[at] == template[i]:
                matches, first, _ = best[k]
                if matches + 1 > step[0]:
                    step = (matches + 1, first if matches else at, at)
            row[k] = step
        best = row
    return max(best, key=lambda x: x[0])


def matches(part: Slice, index: TemplateIndex) -> Iterator[tuple[int, int, float, int, int]]:
    """Text, template, coverage, first and last byte of every match in a slice; overlapping weaker ones are left out."""
    clean = plain(part)
    words, first = word_hashes(clean)
    keys = grams(words)
    hits = np.flatnonzero(index.seen[keys & np.uint64(0xFFFF)])
    if not len(hits):
        return
    low, high = np.searchsorted(index.keys, keys[hits]), np.searchsorted(index.keys, keys[hits], side="right")
    owners = np.searchsorted(first, hits, side="right") - 1
    candidates: dict[tuple[int, int], list[int]] = {}
    for hit, a, b, owner in zip(hits.tolist(), low.tolist(), high.tolist(), owners.tolist(), strict=True):
        for k in range(a, b):
            candidates.setdefault((owner, int(index.template[k])), []).append(hit - int(index.place[k]))
    starts, ends, _ = word_spans(clean)
    found: dict[int, list[tuple[float, int, int, int, int]]] = {}
    for (owner, t), diagonals in candidates.items():
        last = None
        for diagonal in sorted(diagonals):
            if last is not None and diagonal - last <= BAND // 2:
                continue
            last = diagonal
            template = index.words[t]
            begin = max(int(first[owner]), diagonal - BAND)
            text = words[begin : min(int(first[owner + 1]), diagonal + len(template) + BAND)]
            if not np.isin(index.numbers[t], text).all():
                continue
            n, a, b = aligned(template, text, diagonal - begin)
            if n >= MIN_COVERAGE * len(template) and np.isin(index.numbers[t], text[a : b + 1]).all():
                found.setdefault(owner, []).append((n / len(template), n, t, begin + a, begin + b))
    for owner, options in found.items():
        taken: list[tuple[int, int]] = []
        for coverage, _, t, a, b in sorted(options, key=lambda x: (-x[1], -x[0], x[2], x[3])):
            if all(b < c or a > d for c, d in taken):
                taken.append((a, b))
                yield owner, t, coverage, int(starts[a] - part.bounds[owner]), int(ends[b] - part.bounds[owner])


def license_matches(docs: DataFrame, templates: Mapping[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where documents state a licence.

    Returns one row per match: the id, ``license`` (the template's name),
    ``coverage`` (matched share of the template's words, 0.8 at least),
    ``start`` and ``end`` (first character and the one after the last) and
    ``matched`` (that part of the text).  Case and punctuation don't matter,
    but all numbers of the template must be there, so that no other version matches.
    Of matches that overlap, the one with most words stays, then the best covered.  Null and empty
    texts have none; repeated rows repeat theirs; other columns are ignored.
    """
    index = docs.sparkSession.sparkContext.broadcast(template_index(templates))  # as large as the templates
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, names, coverages, starts, ends, parts = [], [], [], [], [], []
            for part in slices(batch.column(1)):
                for owner, t, coverage, a, b in matches(part, index.value):
                    data = part.data[part.bounds[owner] : part.bounds[owner + 1]].tobytes()
                    matched = data[a:b].decode()
                    rows.append(part.first + owner)
                    names.append(index.value.names[t])
                    coverages.append(coverage)
                    starts.append(len(data[:a].decode()))
                    ends.append(starts[-1] + len(matched))
                    parts.append(matched)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(coverages, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(parts, pa.string())],
                names=[id_col, "license", "coverage", "start", "end", "matched"],
            )

    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {id_type}, license string, coverage double, start long, `end` long, matched string")

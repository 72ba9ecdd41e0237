"""License notices in documents, found by patience alignment.

A notice may be reworded, rewrapped or cut.  Text and template are aligned on
the words that occur once in both: the longest chain of them in the same order
is kept, and the gaps between its links are aligned the same way.  The share of
the template that finds its place is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgewise.llm.text_arrays import U64, chunks, text_column, words_of, map_batches


def _notices() -> dict[str, list[str]]:
    """Notices by which works declare common public licenses, and the titles of longer license texts."""
    found = {
        "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
                       "you may not use this file except in compliance with the License. You may obtain a copy of the "
                       "License at http://www.apache.org/licenses/LICENSE-2.0"],
        "MIT": ["Released under the MIT License", "Licensed under the MIT License",
                "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
        "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
        # The clause that the shorter license lacks.
        "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior "
                         "written permission"],
        "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are "
                         "permitted provided that the following conditions are met"],
    }
    for short, title, version in (
        ("GPL-3.0", "General Public License", "3"), ("GPL-2.0", "General Public License", "2"),
        ("LGPL-3.0", "Lesser General Public License", "3"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("AGPL-3.0", "Affero General Public License", "3"),
    ):
        found[short] = [
            f"This work is licensed under the GNU {title}, version {version}", f"GNU {title} Version {version}",
            f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free "
            f"Software Foundation, either version {version} of the License"]
    names = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for terms in ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY"):
        title = "-".join(names[term] for term in terms.split("-"))
        for version, reach in (("4.0", "International"), ("3.0", "Unported")):
            found[f"CC-{terms}-{version}"] = [
                f"Licensed under CC {terms} {version}",
                f"This work is licensed under a Creative Commons {title} {version} {reach} License"]
    return {name: [*texts, f"SPDX-License-Identifier: {name}"] for name, texts in found.items()}


NOTICES = _notices()
# Words that set licenses of one family apart: a notice counts only where it has the same ones as the text.
TELLING = "0 1 2 3 4 affero lesser gpl lgpl agpl noncommercial nc sharealike sa noderivatives noderivs nd"
MIN_COVERAGE = 0.85

# Words here are letters and digits; bytes beyond ASCII belong to letters.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def aligned(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of places ``(in text, in template)`` whose words match, both ascending."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        places = {word: i for i, word in enumerate(text[a:b], a) if here[word] == 1}
        anchors = [(places[word], j) for j, word in enumerate(template[c:d], c)
                   if there[word] == 1 and word in places]
        before = (a - 1, c - 1)
        chain = _longest_rise(anchors)
        for place in [*chain, (b, d)] if chain else []:
            gaps.append((before[0] + 1, place[0], before[1] + 1, place[1]))
            before = place
        pairs += chain
    return sorted(pairs)


def _longest_rise(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of anchors, ascending in the template, that ascends in the text too."""
    tops: list[int] = []
    ends: list[int] = []
    previous: list[int] = []
    for i, (place, _) in enumerate(anchors):
        pile = bisect_left(tops, place)
        previous.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [place]
        ends[pile:pile + 1] = [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(anchors[i])
        i = previous[i]
    return chain[::-1]


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, license, coverage, first_word, last_word, licenses`` for every row.

    ``license`` is the one whose notice is covered best (the first named wins
    ties), with the words it spans, counted from 0 as runs of letters and
    digits; ``licenses`` lists all that are covered by ``min_coverage`` or
    more.  Documents without any, null and empty ones included, have nulls and
    an empty list.  Other columns are ignored.

    A stretch twice as long as the notice is read from each of its words in a
    text, so a notice with as many words added is found wherever it stands.
    Only stretches with enough words of the notice are aligned, and of the
    words in ``TELLING`` text and notice must have the same.
    """
    names = [name for name, texts in notices.items() for _ in texts]
    column = text_column(pa.array([text for texts in notices.values() for text in texts], pa.string()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(column, lower=True, breaks=_BREAKS)
        templates = [words.hashes[a:b] for a, b in zip(words.ends[:-1], words.ends[1:])]
        telling = frozenset(words_of(text_column(pa.array([TELLING])), lower=True, breaks=_BREAKS).hashes.tolist())
        # A small table by the low bits of the hash passes all words of notices and few others.
        table = np.zeros(1 << 16, dtype=bool)
        table[(words.hashes & U64(0xFFFF)).astype(np.int64)] = True
        for batch, texts in chunks(batches):
            found: list[list[tuple]] = [[] for _ in range(len(texts))]
            here = words_of(texts, lower=True, breaks=_BREAKS)
            places = np.flatnonzero(table[(here.hashes & U64(0xFFFF)).astype(np.int64)])
            for name, template in zip(names, templates):
                for text, match in _covered(here.hashes, here.ends, places, template, telling, min_coverage):
                    found[text].append((name, *match))
            best = [max(rows, key=lambda row: row[1]) if rows else (None,) * 4 for rows in found]
            license_, coverage, first, last = map(list, zip(*best))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(license_, pa.string()), pa.array(coverage, pa.float64()),
                 pa.array(first, pa.int64()), pa.array(last, pa.int64()),
                 pa.array([list(dict.fromkeys(row[0] for row in rows)) for rows in found], pa.list_(pa.string()))],
                names=["doc_id", "license", "coverage", "first_word", "last_word", "licenses"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, license string, coverage double, first_word long, last_word long, licenses array<string>")


def _covered(words: np.ndarray, ends: np.ndarray, places: np.ndarray, template: np.ndarray, telling: frozenset[int],
             min_coverage: float) -> Iterator[tuple[int, tuple[float, int, int]]]:
    """Texts that cover the template: coverage, first and last word of the best stretch.

    All words of the template that occur are among those at ``places``.
    """
    size = len(template)
    if not size or not len(words):
        return
    places = places[np.isin(words[places], template)]
    text_of = np.searchsorted(ends, places, side="right") - 1
    stops = np.minimum(places + 2 * size, ends[text_of + 1])
    enough = np.searchsorted(places, stops) - np.arange(len(places)) >= min_coverage * size
    wanted, order = Counter(template.tolist()), template.tolist()
    marks = telling.intersection(order)
    best: dict[int, tuple[float, int, int]] = {}
    for text, start, stop in zip(*(x[enough].tolist() for x in (text_of, places, stops))):
        least = best.get(text, (0.0,))[0]
        stretch = words[start:stop].tolist()
        # No alignment can match more words than the two have in common.
        common = (Counter(stretch) & wanted).total() / size
        if common < min_coverage or common <= least or not marks.issubset(stretch):
            continue
        pairs = aligned(stretch, order)
        coverage = len(pairs) / size
        if coverage >= min_coverage and coverage > least and marks == telling.intersection(
                stretch[pairs[0][0]:pairs[-1][0] + 1]):
            first = start - int(ends[text])
            best[text] = (coverage, first + pairs[0][0], first + pairs[-1][0])
    yield from best.items()

"""License notices in documents, found by patience alignment with templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlink.llm.license_texts import WORDINGS

# Short notices of public licenses, by SPDX identifier; ``WORDINGS`` has longer ones.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
# Words that tell licenses apart; so does a number in a template of at most ``SHORT`` words.
NAMES = set("""mit apache bsd isc gnu gpl lgpl agpl lesser affero mozilla mpl cc creative attribution by by-sa by-nd by-nc
    by-nc-sa by-nc-nd attribution-sharealike attribution-noncommercial unlicense""".split())
SHORT = 40
_NUMBER = re.compile(r"[0-9]+(?:[.][0-9]+)*")
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def telling_words(template: list[str]) -> set[int]:
    """Positions of the words without which a text does not mean this license."""
    return {j for j, w in enumerate(template) if w in NAMES or (len(template) <= SHORT and _NUMBER.fullmatch(w))}


def align(text: list[tuple[int, str]], template: list[str]) -> list[tuple[int, int]]:
    """Matching (position in the text, position in the template), both rising.

    ``text`` holds (position, word). Words that occur once on each side are anchors; the longest
    chain of anchors in the same order is kept, and the gaps between them are aligned alike. Where
    a gap has no anchors, equal words next to its ends match.
    """
    matches, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a][1] == template[c]:
            matches.append((text[a][0], c))
            a, c = a + 1, c + 1
        tail = len(matches)
        while a < b and c < d and text[b - 1][1] == template[d - 1]:
            matches.insert(tail, (text[b - 1][0], d - 1))
            b, d = b - 1, d - 1
        if a == b or c == d:
            continue
        here, there = Counter(w for _, w in text[a:b]), Counter(template[c:d])
        place = {w: k for k, w in enumerate(template[c:d], c) if there[w] == 1}
        anchors = [(k, place[text[k][1]]) for k in range(a, b) if here[text[k][1]] == 1 and text[k][1] in place]
        chain = _longest_rising(anchors)
        if chain:
            edges = [(a - 1, c - 1), *chain, (b, d)]
            matches += [(text[k][0], j) for k, j in chain]
            gaps += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges[:-1], edges[1:]) if p + 1 < q and r + 1 < s]
    return sorted(matches)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Patience sorting: deal the pairs on piles by their second part, then follow the links back."""
    tops, ends, links = [], [], {}
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [k]
        links[k] = ends[pile - 1] if pile else None
    chain, k = [], ends[-1] if ends else None
    while k is not None:
        chain.append(pairs[k])
        k = links[k]
    return chain[::-1]


def find_licenses(documents: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.8,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, ``licenses`` and, in the same order, ``coverages``.

    A license is found where one stretch of the text, at most twice the template's words long,
    aligns with ``coverage`` of them and with every word that names the license or its version. Licenses share much of their wording, so where several align
    with mostly the same words, those with the most matches count. Words are letters and digits,
    without regard to case. Null and empty texts have none. Repeated rows are scanned alike, and a
    null id changes nothing.
    """
    wanted = [(name, words_of(t)) for name, t in (TEMPLATES if templates is None else templates).items()]
    if templates is None:
        wanted += [(name, words_of(t)) for name, texts in WORDINGS.items() for t in texts]
    wanted = [(name, t, Counter(t), telling_words(t)) for name, t in wanted]
    known = {w for _, t, *_ in wanted for w in t}
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def scan(text: str) -> list[tuple[str, float]]:
        # Only words of some template can match; their positions keep the distances.
        hits = [(i, w) for i, w in enumerate(words_of(text)) if w in known]
        present, found = {w for _, w in hits}, []
        for name, template, counts, telling in wanted:
            least = coverage * len(template)
            if len(hits) < least or sum(n for w, n in counts.items() if w in present) < least:
                continue
            best = []
            for part in _stretches([h for h in hits if h[1] in counts], 2 * len(template), least):
                matches = align(part, template)
                if len(matches) > len(best) and telling <= {j for _, j in matches}:
                    best = matches
                if len(best) == len(template):
                    break
            if best and len(best) >= least:
                found.append((len(best), len(best) / len(template), name, {at for at, _ in best}))
        found.sort(key=lambda f: f[:2], reverse=True)
        kept = []
        for f in found:
            if not any(k[:2] > f[:2] and k[2] != f[2] and 2 * len(k[3] & f[3]) > len(f[3]) for k in kept):
                kept.append(f)
        covered = {}
        for _, share, name, _ in kept:
            covered[name] = max(share, covered.get(name, 0))
        return sorted(covered.items())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[n for n, _ in f] for f in found], pa.list_(pa.string())),
                 pa.array([[c for _, c in f] for f in found], pa.list_(pa.float64()))], ["id", "licenses", "coverages"])

    return rows.mapInArrow(work, "id long, licenses array<string>, coverages array<double>").withColumnRenamed("id", id_column)


def _stretches(hits: list[tuple[int, str]], width: int, least: float) -> Iterator[list[tuple[int, str]]]:
    """Parts of the text, from each matching word on, no wider than ``width`` words and holding
    enough different template words to count."""
    end = 0
    for start, (at, _) in enumerate(hits):
        while end < len(hits) and hits[end][0] < at + width:
            end += 1
        if end - start >= least:
            yield hits[start:end]

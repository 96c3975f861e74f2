import random

from evlink.llm.license_texts import WORDINGS
from evlink.llm.licenses import TEMPLATES, align, find_licenses, words_of
from tests.llm.helpers import corpus, documents, words


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        diagonal = 0
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], diagonal + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_alignments_rise_and_equal_the_longest_common_part_of_different_words():
    rng = random.Random(1)
    for _ in range(500):
        letters = "abcdefghijklmnop"
        text = [rng.choice(letters[:rng.choice([3, 16])]) for _ in range(rng.randint(0, 14))]
        template = [rng.choice(letters) for _ in range(rng.randint(0, 10))]
        found = align(list(enumerate(text)), template)
        assert all(text[i] == template[j] for i, j in found)
        assert all(a < c and b < d for (a, b), (c, d) in zip(found, found[1:]))
        assert len(found) <= longest_common(text, template)
        if len(set(text)) == len(text) and len(set(template)) == len(template):
            assert len(found) == longest_common(text, template)


def test_planted_notices_are_found_and_others_are_not(spark):
    rng, rows, want = random.Random(2), [], {}
    for i, name in enumerate(list(TEMPLATES) * 3):
        notice = TEMPLATES[name].split()
        if len(notice) > 9:
            notice[rng.randrange(len(notice))] = "changed"
        rows.append((i, words(rng, 300) + ".\n" + "\n ".join(notice).upper() + "; " + words(rng, 300)))
        want[i] = name
    rows += [(1000 + i, t) for i, t in corpus(3)] + [(None, None), (2000, " x ".join(words_of(TEMPLATES["GPL-3.0"]) * 2))]
    got = find_licenses(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (want[r.doc_id] in r.licenses and min(r.coverages) >= 0.8) if r.doc_id in want else r.doc_id == 2000 or not r.licenses


def test_every_wording_is_told_from_those_of_other_licenses(spark):
    rng = random.Random(5)
    cases = [(name, text) for name, texts in WORDINGS.items() for text in texts]
    rows = [(i, words(rng, 40) + "\n" + text + "\n" + words(rng, 40)) for i, (_, text) in enumerate(cases)]
    got = {r.doc_id: r.licenses for r in find_licenses(documents(spark, rows)).collect()}
    assert [(got[i], text) for i, (_, text) in enumerate(cases)] == [([name], text) for name, text in cases]


def test_repeated_template_words_count_each_time(spark):
    rows = []
    for i, (name, changed) in enumerate([("BSD-3-Clause", "source binary modification provided"),
                                         ("MIT-notice", "hereby charge obtaining associated restriction")]):
        rows.append((i, " ".join("changed" if w in changed.split() else w for w in words_of(TEMPLATES[name]))))
    got = {r.doc_id: r.licenses for r in find_licenses(documents(spark, rows), TEMPLATES).collect()}
    assert got == {0: ["BSD-3-Clause"], 1: ["MIT-notice"]}


def test_notices_of_unknown_or_other_licenses_are_not_misread(spark):
    texts = ["Released under the BSD License", "Released under the Apache License", "released under the new license",
             "Licensed under CC BY 4.0", "Licensed under the Apache License, Version 1.1",
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"]
    known = ["Released under the MIT license.", "licensed under the Apache License, version 2.0", "Licensed under CC BY-NC 4.0"]
    got = {r.doc_id: r.licenses for r in find_licenses(documents(spark, list(enumerate(texts + known)))).collect()}
    assert [got[i] for i in range(9)] == [[]] * 6 + [["MIT"], ["Apache-2.0"], ["CC-BY-NC-4.0"]]

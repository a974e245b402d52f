"""Licence statements planted in made-up texts, known and unknown, and lines that only sound alike."""

import random

from carepulse.llm import licence_scan as ls

RNG = random.Random(6)
WORDS = "the of this work under terms was public free version source house garden people went stone river light form by".split()


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


MODEL = ls.learn([prose(RNG.randrange(1, 60)) for _ in range(1500)])
LINES = {
    "Licensed under the Apache License, Version 2.0.": ["apache"],
    "  released under the mit license": ["mit"],
    "(c) 2020 Someone. All rights reserved.": ["reserved"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl"],
    "This library is licensed under the GNU Lesser General Public License, version 2.1": ["lgpl"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Licensed under the Foobar Community License, version 7": ["unknown"],
    "The terms of this work were free": [],
    "for " * 300: [],
    "": [],
}


def test_lines(spark):
    rows, want = [], {}
    for i, (line, families) in enumerate(LINES.items()):
        before = prose(30) + " é\n"
        rows.append((i, f"{before}{line}\n{prose(20)}"))
        want[i] = [(len(before), len(before) + len(line), family) for family in families]
    rows += [(90, None), (91, ""), (None, "All rights reserved"), (92, "a\n" * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS licences")
    out = ls.find_licences(docs, MODEL)
    found = {r.doc_id: [tuple(x)[:3] for x in r.licences] for r in out.collect()}
    assert found == want | {90: [], 91: [], None: [(0, 19, "reserved")], 92: []}
    assert ls.find_licences(docs.limit(0), MODEL).count() == 0


def test_statements_in_long_paragraphs(spark):
    plain = [" ".join(RNG.choice(["stone", "river", "house", "garden", "people", "went"]) for _ in range(1500)) for _ in range(2)]
    notices = {"Licensed under the Apache License, Version 2.0.": "apache", "This library is licensed under the GNU Lesser General Public License, version 2.1.": "lgpl"}
    rows, want = [], {}
    for notice, family in notices.items():
        for before, after in (("", plain[0]), (plain[0], plain[1]), (plain[0], "")):
            want[len(rows)] = (len(before), len(before) + len(notice), family)
            rows.append((len(rows), f"{before} {notice} {after}"))
    both = f"{plain[0]} {' '.join(notices)} {plain[1]}"
    docs = spark.createDataFrame([*rows, (90, both), (91, plain[0])], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in ls.find_licences(docs, MODEL).collect()}
    for i, (start, end, family) in want.items():
        assert [x.family for x in found[i]] == [family]
        assert found[i][0].start <= start + 1 and end <= found[i][0].end + 1
    assert {x.family for x in found[90]} == {"apache", "lgpl"} and not found[91]


def test_learning_without_documents(spark):
    model = ls.learn_from(spark.createDataFrame([], "doc_id long, text string"))
    assert model.classes[model.probabilities([ls.words_of("Released under the MIT License")]).argmax()] == "mit"

"""Near copies against a comparison of all pairs, on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from carepulse.llm import near_dedup as nd
from carepulse.llm.components import components


def brute_force(rows, width, percent):
    """Components over every pair of sets, by plain relabelling."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(900)]
    rows, bases = [], [[rng.choice(words) for _ in range(120)] for _ in range(12)]
    for i in range(260):
        text = list(bases[rng.randrange(3 if i % 2 else 12)])
        for _ in range(rng.choice([0, 1, 2, 3, 4, 6])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((1000 - i, " ".join(text)))
    return rows + [(1, "One  two\nthree"), (2, "one two three"), (3, "one"), (4, "ONE"), (5, ""), (6, None), (7, " \t"), (8, "one two"), (9, "É one"), (10, "é one")]


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_components_of_all_pairs(spark, width, percent):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS a").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.group_near_copies(docs, width, percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_near_copies_within_a_template_family(spark):
    rng = random.Random(9)
    fresh = lambda n: [f"x{rng.randrange(10**9)}" for _ in range(n)]
    template, rows = fresh(400), []
    for i in range(240):
        # All share the template, which is a little too little; every fourth text has a near copy.
        own = fresh(43)
        rows.append((2 * i, " ".join(template + own)))
        if i % 4 == 0:
            rows.append((2 * i + 1, " ".join(template + own[:12] + fresh(31))))
    want = brute_force(rows, 3, 85)
    assert sum(label != i for i, (_, label) in want.items()) == 60
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in nd.group_near_copies(docs, 3, 85).collect()} == want


def test_documents_that_stay(spark):
    rows = [(3, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (5, "x"), (5, "x"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS kept")
    out = nd.drop_near_copies(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in out.collect()) == [0, 2, 5, 5, 6]
    assert nd.group_near_copies(docs.limit(0)).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    both, a, b = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (800, 100, 100))
    alike = nd.signature(np.union1d(both, a)) == nd.signature(np.union1d(both, b))
    assert abs(alike.mean() - 0.8) < 0.12


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}

"""The similarity join against a comparison of all pairs, on texts made up for the test."""

import random

import pytest

from carepulse.llm import ngram_join as nj
from tests.llm.test_near_dedup import brute_force, made_up


def groups(spark, rows, words=5, percent=80):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS size", "2 AS node").repartition(4)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in nj.join_similar(docs, words, percent).collect()}


@pytest.mark.parametrize("words, percent", [(5, 80), (2, 60)])
def test_groups_of_all_pairs(spark, words, percent):
    assert groups(spark, made_up(), words, percent) == brute_force(made_up(), words, percent)


def test_templates_families_and_fragments(spark, monkeypatch):
    monkeypatch.setattr(nj, "SHORT_COLUMN", 3)
    monkeypatch.setattr(nj, "BLOCK_ROWS", 10)
    rng = random.Random(5)
    fresh = lambda n: [f"x{rng.randrange(10**9)}" for _ in range(n)]
    template, passage, rows = fresh(300), fresh(60), []
    for _ in range(60):
        own = fresh(rng.randrange(28, 50))  # around the similarity that links
        rows.append(template + own)
        if rng.random() < 0.3:
            rows.append(template + own[: rng.randrange(len(own))] + fresh(9))
    for _ in range(60):  # a shared passage among short and long texts, some of them cut from others
        text = fresh(rng.randrange(1, 90)) + passage
        rows += [text, text[rng.randrange(20) :], text + fresh(rng.randrange(30))]
    rows = [(1000 - i, " ".join(words)) for i, words in enumerate(rows)]
    assert groups(spark, rows) == brute_force(rows, 5, 80)


def test_rows_without_an_id_and_an_empty_table(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(3, text), (None, text), (5, text), (5, text), (6, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in nj.join_similar(docs).collect() if r.doc_id) == [(3, 3), (5, 3), (5, 3), (6, 6)]
    assert nj.join_similar(docs).where("doc_id IS NULL AND component_id IS NULL").count() == 1
    assert nj.join_similar(docs.limit(0)).count() == 0

"""Language labels on mixed texts, the search against all labellings, and held-out accuracy."""

import itertools
import os

import numpy as np

from carepulse.llm import language_spans as ls

ENGLISH = "the house and the garden were there when the other people came with their things and went on"
GERMAN = "der garten und das haus waren nicht mehr schön als die leute mit ihren sachen auf dem weg kamen"
RUSSIAN = "дом и сад были там когда люди пришли со своими вещами"
MODEL = ls.learn([("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN)] * 3)


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(5)
    lengths = np.array([4, 0, 6, 1])
    scores = rng.normal(size=(11, 3)).astype(np.float32)
    got, at = ls.viterbi(scores, lengths, 1.1), 0
    for n in lengths:
        own = scores[at : at + n]
        total = lambda path: sum(own[i, x] for i, x in enumerate(path)) - 1.1 * sum(a != b for a, b in itertools.pairwise(path))
        best = max(map(total, itertools.product(range(3), repeat=int(n))))
        assert abs(total(got[at : at + n]) - best) < 1e-4
        at += n


def test_spans_of_mixed_text(spark):
    mixed = f"{ENGLISH}. {GERMAN}; {GERMAN}! {RUSSIAN}"
    rows = [(1, mixed), (2, None), (3, "123 ..."), (4, "Garten"), (None, ENGLISH), (5, "漢字"), (5, "漢字"), (6, "the " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS score")
    out = ls.identify(docs, MODEL).collect()
    first = next(r for r in out if r.doc_id == 1)
    assert first.lang_pred == "de" and 0.3 < first.score < 0.8
    assert [mixed[s.start : s.end] for s in first.spans] == [ENGLISH, f"{GERMAN}; {GERMAN}", RUSSIAN]
    assert {r.doc_id: r.lang_pred for r in out if r.doc_id in (2, 3, 4, 6, None)} == {2: "und", 3: "und", 4: "de", None: "en", 6: "en"}
    assert len(out) == len(rows) and {r.lang_pred for r in out if r.doc_id == 5} <= {"en", "de", "ru"}
    assert {r.lang_pred for r in ls.identify(docs, ls.learn([])).collect()} == {"und"}
    assert ls.identify(docs.limit(0), MODEL).count() == 0


def test_rare_languages_are_learned(spark):
    rows = [(i, "en", ENGLISH) for i in range(6000)] + [(6000 + i, "de", GERMAN) for i in range(2)] + [(7000, "ru", RUSSIAN)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = ls.learn_from(docs, 300)
    assert model.languages == ("de", "en", "ru")
    asked = docs.where("doc_id IN (5, 6001, 7000)")
    assert {r.doc_id: r.lang_pred for r in ls.identify(asked, model).collect()} == {5: "en", 6001: "de", 7000: "ru"}


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = ls.document_languages(spark, folder).where("held_out AND lang_pred <> 'und'")
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    right, total = found.join(known, "doc_id").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 100 and right >= 0.97 * total


def test_numerals_are_no_letters():
    assert ls.words_of("² ½ Ⅷ 12 _ é漢 x²") == ["é漢", "x²"]

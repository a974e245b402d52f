"""Benchmark passages planted in made-up texts, with and without edits, against plain alignment."""

import random

from carepulse.llm import decontamination as dc

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdefghijklmnoprstuvwé") for _ in range(RNG.randrange(2, 9))) for _ in range(600)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def edited(text, n):
    for _ in range(n):
        i = RNG.randrange(len(text))
        text = text[:i] + RNG.choice(["", "x", text[i] + "q"]) + text[i + 1 :]
    return text


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_planted_passages(spark):
    items = [(i, prose(40)[: RNG.randrange(60, 300)]) for i in range(30)]
    rows, want = [], {}
    for i in range(120):
        text, item = prose(RNG.randrange(0, 300)), items[i % 30]
        if i % 2:
            passage = item[1] if i % 4 == 1 else edited(item[1], int(len(item[1]) * 0.03))
            passage = passage.upper().replace(" ", "\n") if i % 8 == 5 else passage
            want[i] = (item[0], len(text) + 1, passage)
            text = f"{text} {passage} {prose(20)}"
        rows.append((i, text))
    docs = spark.createDataFrame([*rows, (500, None), (501, ""), (None, items[0][1])], "doc_id long, text string").selectExpr("*", "1 AS item_id")
    benchmark = spark.createDataFrame([*items, (99, None), (98, ""), (97, "short")], "item_id long, text string")
    found = {}
    for r in dc.find_leaks(docs, benchmark).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert set(found) == {*want, None}
    for doc_id, (item, start, passage) in want.items():
        assert {r.item_id for r in found[doc_id]} == {item}
        assert abs(min(r.start for r in found[doc_id]) - start) <= 4
        assert abs(max(r.end for r in found[doc_id]) - start - len(passage)) <= 4
    kept = dc.drop_leaking(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 500, 501, *(i for i in range(120) if i not in want)}
    assert dc.find_leaks(docs.limit(0), benchmark).count() == dc.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_benchmark_in_parts(spark):
    items = [(i, prose(40)) for i in range(12)]
    docs = spark.createDataFrame([(i, f"{prose(50)} {text} {prose(9)}") for i, text in items], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [sorted(dc.find_leaks(docs, benchmark, chars).collect()) for chars in (dc.PART_CHARS, 500)]
    assert found[0] == found[1] and [(r.doc_id, r.item_id) for r in found[0]] == [(i, i) for i in range(12)]


def test_long_runs_of_one_character():
    before, after = prose(40), prose(40)
    known = dc.Benchmark([(1, before + "-" * 50_000 + after), (2, prose(40) + " " * 120 + prose(40))])
    text = dc.codes(prose(20) + "-" * 50_000 + prose(20))
    assert len(known.shared(text)[0]) < 2 * len(text)
    for excerpt in (before[-60:] + "-" * 60, "-" * 60 + after[:60], edited("-" * 50 + after[:70], 2)):
        assert {n for n, *_ in known.leaks(dc.codes(f"{prose(20)} {excerpt} {prose(20)}"))} == {0}
    assert not known.leaks(dc.codes(prose(200)))


def test_excerpts_from_every_place():
    item = prose(60)[:233]
    known = dc.Benchmark([(1, prose(40)), (2, item)])
    before, after = prose(30) + " ", " " + prose(30)
    near = 2 * int(dc.PASSAGE * dc.EDIT_SHARE)
    for i in range(len(item) - dc.PASSAGE + 1):
        excerpt = item[i : i + dc.PASSAGE]
        for text in (excerpt, edited(excerpt, 3)):
            ((number, start, end, _),) = known.leaks(dc.codes(before + text + after))
            assert number == 1 and abs(start - len(before)) <= near and abs(end - len(before) - len(text)) <= near
        assert known.leaks(dc.codes(excerpt))
    assert not known.leaks(dc.codes(before + item[:60] + after))


def test_alignment_is_the_edit_distance():
    for _ in range(20):
        passage, other = prose(4), edited(prose(7), 3)
        cost, end = dc.best_end(dc.codes(passage), dc.codes(other))
        assert cost == min(distance(passage, other[a:end]) for a in range(end + 1))
        assert all(cost <= distance(passage, other[a:b]) for a in range(0, len(other), 5) for b in range(a, len(other) + 1, 5))

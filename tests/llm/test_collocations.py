"""Mined phrases against plain counting of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from carepulse.llm import collocations as co


def by_counting(rows, min_count, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        n = sum(c for phrase, c in count.items() if len(phrase) == 1)
        frequent = [p for p, a in count.items() if len(p) > 1 and a >= min_count]
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and count[p] >= count[p[i:j]]}
        rows = []
        for p in set(frequent) - inside:
            cuts = [(1000 * count[p] * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return out


def made_up(rng):
    words = ["É", "b-c", "漢", "don't", *(f"w{i}" for i in range(60))]
    idioms = [rng.choices(words[:20], k=rng.randrange(2, 8)) for _ in range(12)] + [["a", "a", "a", "a"], ["rare", "pair"]]
    rows = []
    for _ in range(500):
        text = []
        for _ in range(rng.randrange(12)):
            text += rng.choice([rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=4), rng.choice(idioms), [rng.choice([".", ", ", "\n", "\t", "!"])]])
        text = " ".join(text)
        rows.append((rng.choice([text, text.upper()]), rng.choice(["x", "x", "y", None])))
    return rows + [(None, "x"), ("", "empty"), ("few words", "small"), ("... !", None)]


@pytest.mark.parametrize("top, waves", [(5, (0.1, 0.3, 1.0)), (2000, (0.25, 1.0))])
def test_phrases_equal_plain_counting(spark, monkeypatch, top, waves):
    monkeypatch.setattr(co, "BLOCK_WORDS", 400)
    monkeypatch.setattr(co, "WAVES", waves)
    rows = made_up(random.Random(8))
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS phrase", "2 AS n", "3 AS count").repartition(3)
    assert sorted(tuple(r) for r in co.mine(docs, 12, top).collect()) == sorted(by_counting(rows, 12, top))


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("a b", "x"), (None, None)], "text string, lang string")
    assert co.mine(docs).count() == co.mine(docs.limit(0)).count() == 0


def test_a_task_holds_few_blocks_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield co.pa.RecordBatch.from_arrays([co.pa.array([batch.num_rows]), co.pa.array([batch.nbytes])], names=["blocks", "bytes"])

    docs = spark.range(0, 12, 1, 1).selectExpr("repeat('a b c d ', 65536) AS text", "'x' AS lang")
    found = co.encode(docs).mapInArrow(sizes, "blocks long, bytes long").collect()
    assert sum(r.blocks for r in found) == 12
    assert max(r.bytes for r in found) < 2 << 20


def test_a_phrase_passes_the_filter_made_from_it(spark):
    phrases = spark.createDataFrame([("x", "a b"), ("x", "c")], "lang string, phrase string")
    packed = co.phrase_filter(phrases)
    hashes = [co.reduce(co._extend, map(co._hash, p), co._hash("x")) for p in (["a", "b"], ["c"], ["b", "a"])]
    assert list(co._passes(packed, co.np.array(hashes, co.np.uint64))) == [True, True, False]


def test_a_phrase_of_two_waves_is_ranked_once(spark):
    # Two words that share a place in the filter: the rare one is tried first, the frequent one later.
    place, number = {}, 0
    while (at := co._extend(co._hash("x"), co._hash(f"w{number}")) >> (64 - co.FILTER_BITS)) not in place:
        place[at] = f"w{number}"
        number += 1
    rare, frequent = place[at], f"w{number}"
    rows = [(f"{rare} a", "x")] * 20 + [(f"{frequent} b", "x")] * 200
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(tuple(r) for r in co.mine(docs, 12).collect()) == sorted(by_counting(rows, 12, 2000))

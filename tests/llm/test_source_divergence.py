"""Differences between sources against plain counting in exact integers, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

from carepulse.llm import source_divergence as sd


def by_counting(rows, min_documents, top):
    """The same report from plain dictionaries."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        documents[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        sources = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            far = {o: sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in sources if o != s}
            over = {t: (p[s][t] - q[t]) ** 2 // q[t] for t in kept if sources[s][t] and p[s][t] > q[t]}
            for part, values in (("pair", far), ("term", over)):
                ranked = sorted(values, key=lambda x: (-values[x], x.encode()))
                out |= {(lang, s, part, item, values[item], i + 1) for i, item in enumerate(ranked[: top if part == "term" else None])}
    return out


def test_report_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(sd, "RANGE_TERMS", 40)
    monkeypatch.setattr(sd, "BLOCK_TERMS", 16)
    monkeypatch.setattr(sd, "CHUNK_TERMS", 7)
    monkeypatch.setattr(sd, "HELD_COUNTS", 150)
    rng = random.Random(3)
    words = ["".join(rng.choice("abcéß漢") for _ in range(rng.randrange(1, 6))) for _ in range(300)]
    text = lambda: " ".join(rng.choice([w, w.upper(), w + "!7"]) for w in rng.choices(words, k=rng.randrange(40)))
    rows = [(text(), rng.choice(["x", "y", None]), rng.choice(["s1", "s2", "s3", None])) for _ in range(250)]
    rows += [(None, "x", "silent"), ("", "lone", "one"), ("only once", "rare", "a"), ("12 34", "rare", "b"), (words[0] + " ", "x", "s1")] * 2
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS term", "2 AS number", "3 AS item").repartition(5)
    got = [tuple(r) for r in sd.compare_sources(docs, 3, 20).collect()]
    want = by_counting(rows, 3, 20)
    assert len(got) == len(want) and set(got) == want


def test_transducer_numbers_terms_and_shares_states():
    rng = random.Random(1)
    ordered = sorted({"".join(rng.choice("abc") for _ in range(rng.randrange(1, 7))).encode() for _ in range(400)})
    machine = sd.Transducer.build(ordered)
    assert [machine.place(t) for t in ordered] == list(range(len(ordered)))
    assert all(machine.place(t) == -1 for t in (b"", b"abcabcabc", b"d", b"ad"))
    endings = sd.Transducer.build(sorted(a + b"ation" for a in (b"form", b"not", b"st")))
    assert len(endings.arcs) == len("form" + "no" + "s" + "t" + "ation")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert sd.compare_sources(docs).count() == 0


def test_shares_are_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(900_000_000_000, 16_000_000_000_007)], "c long, t long").select(sd.share(sd.F.col("c"), sd.F.col("t"))).first()
    assert row[0] == 1 + 10**9 * 900_000_000_001 // 16_000_000_000_007

"""Exact deduplication against a plain dictionary, with repeated rows, NULLs and clashing columns."""

import hashlib

from pyspark.sql import functions as F

from carepulse.llm import exact_dedup as ed

ROWS = [(1, "Same text"), (2, "same TEXT"), (3, "other"), (4, None), (5, ""), (6, "É"), (7, "é"), (7, "é"), (None, "other"), (None, "alone")]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_matches_a_dictionary(spark):
    rows = ROWS + [(i, f"hot copy {i % 3}") for i in range(10, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash")).repartition(5)
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in ed.find_copies(docs, capacity=64).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_documents_that_stay_keep_their_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    out = ed.drop_copies(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in out.collect()) == [(-1, "alone"), (-1, "other"), (2, "same TEXT"), (3, "other"), (5, ""), (6, "É"), (7, "é")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ed.find_copies(docs).count() == 0
    assert ed.drop_copies(docs).count() == 0


def test_directory_doubles_only_where_needed():
    directory = ed.grow_directory({0: 90, 1: 10, 2: 5, 3: 5}, 2, 50)
    assert directory.depth == 2
    assert directory.slots[0] != directory.slots[1]
    assert directory.slots[2] == directory.slots[3]
    assert directory.bucket(-1) == directory.slots[3]


def test_equal_keys_are_told_apart_by_bytes():
    chain = []
    assert ed._chain(chain, b"a", 1, 1) and ed._chain(chain, b"b", 2, 1)
    assert not ed._chain(chain, b"a", 9, 2)
    assert chain == [[b"a", 9, 3], [b"b", 2, 1]]

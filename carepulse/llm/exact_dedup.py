"""Exact deduplication through an extendible-hash index kept as shared files.

Texts are equal when their bytes agree after lower-casing A-Z. Every text gets a 64-bit key. A
directory maps the leading bits of a key to a bucket; a bucket that holds more bytes than its
capacity is split in two, and the directory doubles whenever a split needs one more bit. Each
bucket is a range of keys with one owner task, which reads its entries in key order, chains
entries with equal keys and compares their bytes. The resolved entries are the index.

Odd input: NULL text counts as empty; a NULL id never wins against a real one; rows that repeat an
id and a text count in the group's size; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import documents, id_and_text, stored

BUCKET_BYTES = 64 << 20
# Texts a task holds at once while it folds the copies it meets, before it sends them on.
FOLD_BYTES = 8 << 20

_ENTRY = pa.schema([("bucket", pa.int32()), ("key", pa.int64()), ("text", pa.binary()), ("keep_id", pa.int64()), ("copies", pa.int64())])
_ENTRY_DDL = "bucket int, key long, text binary, keep_id long, copies long"


@dataclass(frozen=True)
class Directory:
    """``slots[p]`` is the bucket of all keys whose leading ``depth`` bits are ``p``."""

    depth: int
    slots: tuple[int, ...]

    def bucket(self, key: int) -> int:
        return self.slots[(key & (1 << 64) - 1) >> (64 - self.depth)] if self.depth else self.slots[0]


def grow_directory(cells: dict[int, int], bits: int, capacity: int) -> Directory:
    """Split overfull buckets, beginning with one for all keys.

    ``cells`` holds the bytes of distinct texts by the leading ``bits`` bits of their keys. A
    single cell is never split, so a bucket can stay overfull; its owner reads it as a stream.
    """
    buckets, todo = [], [(0, 0)]
    size = {(bits, p): n for p, n in cells.items()}
    for depth in range(bits - 1, -1, -1):
        for (d, p), n in list(size.items()):
            if d == depth + 1:
                size[depth, p >> 1] = size.get((depth, p >> 1), 0) + n
    while todo:
        depth, prefix = todo.pop()
        if size.get((depth, prefix), 0) > capacity and depth < bits:
            todo += [(depth + 1, 2 * prefix + 1), (depth + 1, 2 * prefix)]
        else:
            buckets.append((depth, prefix))
    deepest = max(depth for depth, _ in buckets)
    slots = [0] * (1 << deepest)
    for number, (depth, prefix) in enumerate(buckets):
        span = 1 << (deepest - depth)
        slots[prefix * span : (prefix + 1) * span] = [number] * span
    return Directory(deepest, tuple(slots))


def _normalised(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
    text = pc.ascii_lower(pc.fill_null(batch.column("text"), "")).cast(pa.binary())
    return zip(batch.column("doc_id").to_pylist(), (x.as_py() for x in text), strict=True)


def _key(text: bytes) -> int:
    key = xxhash.xxh3_64_intdigest(text)
    return key - (1 << 64) if key >> 63 else key


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, 64-bit ``key``, ``text_sha256`` and ``n_bytes`` of the normalised text."""

    def read(batches):
        for batch in batches:
            rows = [(i, _key(t), hashlib.sha256(t).hexdigest(), len(t)) for i, t in _normalised(batch)]
            ids, keys, digests, sizes = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(digests, pa.string()), pa.array(sizes, pa.int64())],
                names=["doc_id", "key", "text_sha256", "n_bytes"],
            )

    return id_and_text(docs).mapInArrow(read, "doc_id long, key long, text_sha256 string, n_bytes long")


def plan_directory(prints: DataFrame, capacity: int = BUCKET_BYTES) -> Directory:
    """Size the directory from the bytes of distinct keys; only counts by key prefix reach the driver."""
    distinct = prints.groupBy("key").agg(F.max("n_bytes").alias("n_bytes"))
    total = distinct.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(1, total / capacity))) + 1)
    cells = distinct.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("prefix")).agg(F.sum("n_bytes"))
    return grow_directory({int(p): n for p, n in cells.collect()}, bits, capacity)


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _chain(chain: list[list], text: bytes, keep_id: int | None, copies: int) -> bool:
    """Add an entry to the chain of its key; False if its bytes were there already."""
    for entry in chain:
        if entry[0] == text:
            entry[1], entry[2] = _larger(entry[1], keep_id), entry[2] + copies
            return False
    chain.append([text, keep_id, copies])
    return True


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _ENTRY.types, strict=True)], schema=_ENTRY)


def build_index(docs: DataFrame, directory: Directory) -> DataFrame:
    """The resolved index: one row per distinct text with its surviving id and number of copies."""

    def fold(batches):
        chains: dict[int, list] = {}
        held = 0

        def entries():
            return _batch([(directory.bucket(k), k, *entry) for k, chain in chains.items() for entry in chain])

        for batch in batches:
            for doc_id, text in _normalised(batch):
                if _chain(chains.setdefault(_key(text), []), text, doc_id, 1):
                    held += len(text)
                if held > FOLD_BYTES:
                    yield entries()
                    chains, held = {}, 0
        if chains:
            yield entries()

    def own(batches):
        at, chain, done, held = None, [], [], 0
        for batch in batches:
            for bucket, key, text, keep_id, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != (bucket, key):
                    done += [(*at, *entry) for entry in chain] if at else []
                    at, chain = (bucket, key), []
                    if held > FOLD_BYTES:
                        yield _batch(done)
                        done, held = [], 0
                held += len(text) if _chain(chain, text, keep_id, copies) else 0
        done += [(*at, *entry) for entry in chain] if at else []
        if done:
            yield _batch(done)

    folded = id_and_text(docs).mapInArrow(fold, _ENTRY_DDL)
    owned = folded.repartition("bucket").sortWithinPartitions("bucket", "key")
    return stored(owned.mapInArrow(own, _ENTRY_DDL), "text_index")


def find_copies(docs: DataFrame, capacity: int = BUCKET_BYTES) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest id stays.
    """
    prints = stored(fingerprints(docs), "text_fingerprints")
    index = build_index(docs, plan_directory(prints, capacity))
    groups = index.select(
        "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", F.col("copies").alias("group_size")
    )
    return prints.join(groups, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, capacity: int = BUCKET_BYTES) -> DataFrame:
    """The documents that stay, with all their columns; repeated rows become one."""
    dropped = find_copies(docs, capacity).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where(~F.col("kept"))
    gone = dropped.select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti").dropDuplicates(["doc_id", "text"])


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus repeat another's text, and which one of each group stays."""
    return find_copies(documents(spark, folder))

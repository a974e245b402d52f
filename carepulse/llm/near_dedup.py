"""Near-duplicate detection by min-max hashing of word shingles.

A document is the set of its word shingles. Each of a number of permutations gives two signature
values, its minimum and its maximum over the set, so half as many permutations are evaluated as
with minimum hashing, and each pair of values is an unbiased estimate of similarity. Documents that
agree on all values of a band share a bucket.

Documents with equal sets are one node from the start. In a small bucket all nodes are compared. In a
larger one they are compared with its centre, the node that shares the most buckets: near copies of
one text are all close to its central versions, so this joins them without a pair for every two
copies. Every link is confirmed on the full sets, and linked documents form components.

Where a larger bucket still holds several components, as texts on one template do, their nodes are
compared by rare shingles. Two similar sets share so many shingles that, with the rarest first, one of
them stands near the start of both. This finds every similar pair that is left, and texts that share
only a template are not paired. Only a shingle that is rare for its documents and still stands in
very many of them makes many pairs.

Odd input: a document without words has an empty set and no links; one with fewer words than a
shingle has its whole word sequence as the only shingle; a NULL id has no links and stays; rows that
repeat an id count as the same document; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.components import components
from carepulse.llm.tables import documents, id_and_text, stored

PERMUTATIONS = 60
# Signature values per band: wide bands find every similar pair, narrow ones only the closest.
BANDS = (5, 15)
TABLES = 24
# Up to this many nodes a bucket's are all compared with each other.
SMALL_BUCKET = 8

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(20).integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (x >> np.uint64(31))


class WordHashes(dict):
    """The 64-bit hash of every word seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct shingles of a text as 64-bit hashes; words end at ASCII white space, A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = min(len(words), max(1, len(words) - width + 1))
    out = np.zeros(count, np.uint64)
    for i in range(min(width, len(words))):
        out = _mix(out + each[i : i + count])
    return np.unique(out)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The minimum and maximum of each permutation; multiplying by an odd number permutes 32-bit numbers."""
    permuted = np.multiply.outer(_MULTIPLIERS, (shingle_set >> np.uint64(32)).astype(np.uint32))
    return np.stack([permuted.min(axis=1), permuted.max(axis=1)], axis=1).ravel()


def bucket_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per table and band width."""
    keys = []
    for width in BANDS:
        at = (np.arange(TABLES)[:, None] * BANDS[0] + np.arange(width)) % len(values)
        key = np.arange(TABLES, dtype=np.uint64) + np.uint64(width << 32)
        for column in values[at].T.astype(np.uint64):
            key = _mix(key + column)
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, the digest ``same`` of its set, and its ``buckets``."""

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, same, buckets = [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py(), width, hashes)
                sizes.append(len(own))
                same.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                buckets.append(bucket_keys(signature(own)) if len(own) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "same", "buckets"],
            )

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_shingles long, same binary, buckets array<long>")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``node``, ``bucket`` and its number of nodes ``n``, for buckets with several nodes."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    return members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs (``a`` > ``b``) to compare first: all of a small bucket, and each node with a bucket's centre."""
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    centre = shared.join(weight, "node").groupBy("bucket").agg(F.max_by("node", F.struct("weight", -F.col("node"))).alias("centre"))
    to_centre = shared.join(centre, "bucket").select("node", F.col("centre").alias("other"))
    small = shared.where(F.col("n") <= SMALL_BUCKET).groupBy("bucket").agg(F.collect_set("node").alias("nodes"))
    among = small.select(F.explode("nodes").alias("node"), "nodes").select("node", F.explode("nodes").alias("other"))
    pairs = to_centre.union(among).where("node <> other")
    return pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()


def unsettled(shared: DataFrame, linked: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the nodes in larger buckets that hold more than one component."""
    larger = shared.where(F.col("n") > SMALL_BUCKET).join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = larger.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return larger.join(several, "bucket", "left_semi").select("node", "component").distinct()


def pairs_by_rare_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Distinct pairs (``a`` > ``b``) of different components, with all that share ``percent`` hundredths of their union.

    ``texts`` has ``doc_id``, ``text`` and ``component``. Shingles of a single component come first in
    the order, as they join nothing, then the others from rare to common. If the first shingle that two
    sets share stands at ``place``, they share at most the ``size - place`` from there on.
    """

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(text.as_py(), width, hashes) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("component"),
                    pa.array([xxhash.xxh3_64_intdigest(x.tobytes()) >> 1 for x in sets], pa.int64()),
                    pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                ],
                names=["node", "component", "own", "shingles"],
            )

    sets = texts.select("doc_id", "component", "text").mapInArrow(run, "node long, component long, own long, shingles array<long>")
    each = stored(sets.select("node", "component", "own", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle")), "shingles")
    joining = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    one_set = Window.partitionBy("node", "own")
    place = F.col("size") - F.count("*").over(one_set) + F.row_number().over(one_set.orderBy("n", "shingle")) - 1
    early = each.join(joining.select("shingle", "n"), "shingle").withColumn("place", place).where(100 * (F.col("size") - F.col("place")) >= percent * F.col("size"))
    early = stored(early.select("shingle", "node", "component", "size", "place"), "early_shingles")
    a, b = early.alias("a"), early.alias("b")
    enough = [(100 + percent) * (F.col(f"{x}.size") - F.col(f"{x}.place")) >= percent * (F.col("a.size") + F.col("b.size")) for x in "ab"]
    both = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & F.expr("a.node > b.node AND a.component <> b.component") & enough[0] & enough[1])
    return both.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` hundredths of their union."""
    # Both joins read the texts from the same shuffle; either can split the pairs of a crowded centre.
    side = lambda name: id_and_text(docs).select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def run(batches):
        hashes = WordHashes()
        read = lru_cache(maxsize=64)(lambda text: shingles(text, width, hashes))
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True):
                a, b = read(a), read(b)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def merged(nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``component`` and the one it belongs ``to``, by the links between the components of ``nodes``."""
    texts = stored(id_and_text(docs).join(nodes.withColumnRenamed("node", "doc_id"), "doc_id"), "unsettled_texts")
    links = confirmed(stored(pairs_by_rare_shingles(texts, width, percent), "further_pairs"), texts, width, percent)
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("component").alias(f"component_{name}"))
    between = links.join(side("a"), "a").join(side("b"), "b").select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
    return components(between).select(F.col("node").alias("component"), F.col("component").alias("to"))


def group_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links lead to; that document stays.
    """
    sketches = stored(sketch(docs, width), "sketches")
    sets = stored(
        sketches.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")),
        "distinct_sets",
    )
    shared = stored(shared_buckets(sets), "shared_buckets")
    pairs = stored(candidate_pairs(shared), "candidate_pairs")
    linked = components(confirmed(pairs, docs, width, percent))
    found = sets.select("same", "node").join(linked, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    left = stored(unsettled(shared, linked), "unsettled")
    if not left.isEmpty():
        found = found.join(merged(left, docs, width, percent), "component", "left").select("same", F.coalesce("to", "component").alias("component"))
    return sketches.drop("buckets").join(found, "same", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, with all its columns."""
    gone = group_near_copies(docs, width, percent).where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 three-word shingles, and which of each stays."""
    return group_near_copies(documents(spark, folder), width=3, percent=85)

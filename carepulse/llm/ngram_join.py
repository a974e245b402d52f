"""Similarity join of documents by their word n-grams, as a blocked sparse matrix product.

Documents are the rows and n-grams the columns of a sparse matrix of zeros and ones. Its product with
its own transpose holds the number of n-grams that every two documents share. Two documents are
similar if that number reaches a given part of their union, so the sizes of both tell how many they
need and how many columns can be left out: with all columns in one order, similar documents share a
column near the start of both. The product is taken over these starts alone. Overlaps are summed per
pair, and pairs that can't reach what their sizes demand are discarded; the others are confirmed on
their full sets. No similar pair is lost.

Only the groups of linked documents are asked for, not all links. So documents with equal sets are one
row. In a first product, columns are in the order of their hashes, but for the most common, which come
last. A column with few rows multiplies them all, one with many only with its central row, which joins
most near copies. Rows in such columns that are still apart go through a second product, with all
columns from rare to common. It leaves out pairs
that are linked already and multiplies long columns in blocks of rows. The shorter document of a pair
shares a column still nearer its start, so texts that have no more than a template in common meet in
no block.

Odd input: a document without words has an empty set and no links; one with fewer words than an n-gram
has its whole word sequence as the only one; a NULL id has no links; rows that repeat an id count as the
same document; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.components import components
from carepulse.llm.near_dedup import WordHashes, confirmed, shingles
from carepulse.llm.tables import documents, id_and_text, stored

WORDS = 5
PERCENT = 80
# Up to this many rows, a column of the first product multiplies them all.
SHORT_COLUMN = 12
# Rows of one block of the second product.
BLOCK_ROWS = 2048
# The most n-grams that come last for being common, and the hash below which they are looked for: three tenths of all.
COMMON_NGRAMS = 1 << 19
LOW_HASH = -(1 << 63) + 3 * (1 << 64) // 10


def common_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the n-grams that stand in many documents, of those with a low hash; the most common if there are too many.

    Only low hashes can be at the start of a row. The n-grams settle an order, so none has to be among them.
    """

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(text.as_py(), words, hashes).view(np.int64) for text in batch.column("text")]
            every = np.concatenate([*sets, np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(every[every < LOW_HASH])], names=["ngram"])

    counted = id_and_text(docs).select("text").mapInArrow(run, "ngram long").groupBy("ngram").agg(F.count("*").alias("n"))
    most = counted.where(F.col("n") > SHORT_COLUMN).orderBy(F.desc("n"), "ngram").limit(COMMON_NGRAMS)
    return np.sort(most.select("ngram").toArrow().column(0).to_numpy())


def incidence(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per row: ``doc_id``, its ``size`` in n-grams, the digest ``same`` of its set, and the ``columns`` at its start."""

    def start(own: np.ndarray) -> np.ndarray:
        last = np.zeros(len(own), bool)
        if len(common):
            last = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own
        return np.concatenate([own[~last], own[last]])[: len(own) - -(-percent * len(own) // 100) + 1]

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [np.sort(shingles(text.as_py(), words, hashes).view(np.int64)) for text in batch.column("text")]
            same = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            starts = [start(s) for s in sets]
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()), pa.array(starts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "size", "same", "columns"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, size long, same binary, columns array<long>")


def first_product(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` > ``b``) that may be similar, from short columns, and of each row with the central one of a long column.

    ``shared`` has ``node``, ``size``, ``column`` and the column's number of rows ``n``.
    """
    long = shared.where(F.col("n") > SHORT_COLUMN)
    weight = long.groupBy("node").agg(F.count("*").alias("weight"))
    short = shared.where(F.col("n") <= SHORT_COLUMN)
    a, b = (short.select("column", F.col("node").alias(x), F.col("size").alias(f"size_{x}")) for x in "ab")
    near = (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")) & (F.col("a") > F.col("b"))
    overlaps = a.join(b, "column").where(near).groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("common"))
    for x in "ab":
        overlaps = overlaps.join(weight.select(F.col("node").alias(x), F.col("weight").alias(f"long_{x}")), x, "left")
    # They may also share long columns, and all that comes after the start of the longer one.
    rest = F.floor(F.greatest("size_a", "size_b") * percent / 100)
    most = F.col("common") + F.least(F.coalesce("long_a", F.lit(0)), F.coalesce("long_b", F.lit(0))) + rest
    found = overlaps.where((100 + percent) * most >= percent * (F.col("size_a") + F.col("size_b"))).select("a", "b")

    central = long.join(weight, "node").groupBy("column").agg(F.max_by(F.struct("node", "size"), F.struct("weight", -F.col("node"))).alias("centre"))
    other, size = F.col("centre.node"), F.col("centre.size")
    to_centre = long.join(central, "column").where((F.col("node") != other) & (100 * F.least("size", size) >= percent * F.greatest("size", size)))
    return found.union(to_centre.select(F.greatest("node", other), F.least("node", other))).distinct()


def still_apart(shared: DataFrame, linked: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the rows in long columns that hold more than one component."""
    long = shared.where(F.col("n") > SHORT_COLUMN).join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = long.groupBy("column").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return long.join(several, "column", "left_semi").select("node", "component").distinct()


def ordered_incidence(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Entries at the starts of rows, with columns from rare to common.

    ``texts`` has ``doc_id``, ``text`` and ``component``. The result has ``column``, its number of rows ``n``,
    the component with most of them as ``main``, and ``node``, ``component``, ``size`` and the column's ``place``
    in the row. Columns of a single component come first in the order, as they join nothing.
    """

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(text.as_py(), words, hashes).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("component"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "component", "columns"])

    sets = texts.select("doc_id", "component", "text").mapInArrow(run, "node long, component long, columns array<long>")
    entries = stored(sets.dropDuplicates(["node"]).select("node", "component", F.size("columns").cast("long").alias("size"), F.explode("columns").alias("column")), "incidence")
    by_component = entries.groupBy("column", "component").agg(F.count("*").alias("n"))
    joining = by_component.groupBy("column").agg(F.sum("n").alias("n"), F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    row = Window.partitionBy("node")
    place = F.col("size") - F.count("*").over(row) + F.row_number().over(row.orderBy("n", "column")) - 1
    early = entries.join(joining.where("parts > 1").drop("parts"), "column").withColumn("place", place)
    return stored(early.where(100 * (F.col("size") - F.col("place")) >= percent * F.col("size")), "early_incidence")


def second_product(early: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different components that may be similar."""

    def after(row: str) -> Column:
        return F.col(f"{row}.size") - F.col(f"{row}.place")

    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    # A row meets another of its size or more only in columns that leave enough of itself.
    leading = early.where((100 + percent) * (F.col("size") - F.col("place")) >= 2 * percent * F.col("size")).withColumn("block", F.pmod(F.hash("node"), blocks))
    every = early.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    sizes = F.col("a.size") + F.col("b.size")
    fits = F.expr("a.component <> b.component AND (a.size < b.size OR a.size = b.size AND a.node < b.node)")
    fits &= ((100 + percent) * after("a") >= percent * sizes) & ((100 + percent) * after("b") >= percent * sizes)
    # Most rows of a column can be of one component: they only meet the others.
    products = [(leading.where("component <> main"), every), (leading.where("component = main"), every.where("component <> main"))]
    met = [a.alias("a").join(b.alias("b"), F.expr("a.column = b.column AND a.block = b.block") & fits) for a, b in products]
    columns = [F.col("a.node").alias("a"), F.col("b.node").alias("b"), sizes.alias("sizes"), after("a").alias("after_a"), after("b").alias("after_b")]
    overlaps = met[0].select(columns).union(met[1].select(columns)).groupBy("a", "b", "sizes")
    summed = overlaps.agg(F.count("*").alias("common"), F.min("after_a").alias("after_a"), F.min("after_b").alias("after_b"))
    most = F.col("common") + F.least("after_a", "after_b") - 1
    return summed.where((100 + percent) * most >= percent * F.col("sizes")).select("a", "b")


def merged(apart: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``component`` and the one it belongs ``to``, by the links that the second product finds."""
    texts = stored(id_and_text(docs).join(apart.withColumnRenamed("node", "doc_id"), "doc_id"), "texts_apart")
    pairs = stored(second_product(ordered_incidence(texts, words, percent), percent), "second_product")
    side = lambda name: apart.select(F.col("node").alias(name), F.col("component").alias(f"component_{name}"))
    links = confirmed(pairs, texts, words, percent).join(side("a"), "a").join(side("b"), "b")
    return components(links.select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))).select(
        F.col("node").alias("component"), F.col("component").alias("to")
    )


def join_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    rows = stored(incidence(docs, words, percent, common_ngrams(docs, words)), "rows")
    sets = rows.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same")
    sets = stored(sets.agg(F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("columns").alias("columns")), "distinct_rows")
    entries = sets.select("node", "size", F.explode("columns").alias("column"))
    shared = stored(entries.join(entries.groupBy("column").agg(F.count("*").alias("n")).where("n > 1"), "column"), "shared_columns")
    linked = components(confirmed(stored(first_product(shared, percent), "first_product"), docs, words, percent))
    found = sets.select("same", "node").join(linked, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    apart = stored(still_apart(shared, linked), "still_apart")
    if not apart.isEmpty():
        found = found.join(merged(apart, docs, words, percent), "component", "left").select("same", F.coalesce("to", "component").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    return rows.drop("columns").join(found, "same", "left").select("doc_id", F.col("size").alias("n_shingles"), component)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the corpus's documents that share at least 80 of 100 five-word n-grams."""
    return join_similar(documents(spark, folder))

"""How far the sources of a corpus differ in their use of words.

Terms are runs of letters. Each language keeps the terms that stand in enough of its documents. The
kept terms, sorted, are built into minimal acyclic transducers: automata that share the beginnings
and the endings of terms, and whose outputs along a term's path add up to its place among all. The
texts are read a second time and their terms sent through the transducers, so from then on a term is
a number, and the order of numbers is the order of terms.

A transducer holds a bounded range of the vocabulary. The terms of the texts are counted per task and
source, cut at the bounds of these ranges and sent to the task that holds the transducer, so neither
the vocabulary nor the counts of a source have to fit into one task.

Shares of terms are whole billionths, with one added to each count. A source's distance from another,
or a term's part in its distance from the language, is the squared difference of the shares over the
other's share, rounded down.

Odd input: NULL text, language and source count as ''; a language without kept terms has distances of
0; a source without terms is compared like any other; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.tables import documents, long_rows, stored
from carepulse.operators.ranking import numbered

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Terms of one transducer.
RANGE_TERMS = 1 << 16
# Counts that a task holds before it sends them on, and terms of one row that it sends.
HELD_COUNTS = 1_000_000
CHUNK_TERMS = 4096
# Terms whose counts in all sources are compared at once.
BLOCK_TERMS = 512
BILLION = 1_000_000_000

# A-Z become small letters; all other ASCII characters but a-z part terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(_LETTERS).split()


class Transducer:
    """The place of each of some sorted terms, from a minimal acyclic automaton.

    ``arcs`` maps a state and a byte to the next state, whether a term ends there, and how many
    terms come before those that go this way.
    """

    def __init__(self, arcs: dict[int, tuple[int, bool, int]], root: int):
        self.arcs, self.root = arcs, root

    @classmethod
    def build(cls, ordered: list[bytes]) -> Transducer:
        """Add sorted terms one by one; what a new term no longer shares is final, and equal states become one."""
        known: dict[tuple, int] = {}
        size: list[int] = []
        arcs: dict[int, tuple[int, bool, int]] = {}
        path: list[list] = [[False]]  # open states along the last term: does a term end here, then (byte, state, ends)

        def settle(node: list) -> tuple[int, bool]:
            key = tuple(node)
            if key not in known:
                known[key] = state = len(size)
                before = int(node[0])
                for byte, child, ends in node[1:]:
                    arcs[state << 8 | byte] = (child, ends, before)
                    before += size[child]
                size.append(before)
            return known[key], node[0]

        last = b""
        for term in [*ordered, b""]:
            shared = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            while len(path) > shared + 1:
                node = path.pop()
                path[-1].append((last[len(path) - 1], *settle(node)))
            path += [[False] for _ in term[shared:]]
            path[-1][0] = path[-1][0] or bool(term)
            last = term
        return cls(arcs, settle(path[0])[0])

    def place(self, term: bytes) -> int:
        """The number of terms before this one, or -1 if it is not among them."""
        state, ends, place = self.root, False, 0
        for byte in term:
            arc = self.arcs.get(state << 8 | byte)
            if arc is None:
                return -1
            state, ends, before = arc
            place += before
        return place if ends else -1


def _texts(docs: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return long_rows(docs).select(text("lang"), text("source"), text("text").cast("binary").alias("text"))


def document_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``term`` and the number of ``documents`` with it, in several rows to be summed."""

    def rows(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "documents"])

    def run(batches):
        found = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found[lang].update(set(terms(text)))
            if sum(map(len, found.values())) > HELD_COUNTS:
                yield from rows(found)
                found.clear()
        yield from rows(found)

    counted = _texts(docs).select("lang", "text").mapInArrow(run, "lang string, term binary, documents long")
    return counted.select("lang", F.col("term").cast("string").alias("term"), "documents")


def vocabulary(docs: DataFrame, min_documents: int) -> DataFrame:
    """The kept terms of each language: ``lang``, ``term`` and its ``number``, which grows in the order of both."""
    kept = document_counts(docs).groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    return stored(numbered(kept.select("lang", "term"), "lang", "term", name="number"), "vocabulary")


def transducers(words: DataFrame) -> DataFrame:
    """One row for each language and range of the vocabulary: its ``first`` term, the number of that, and the automaton."""

    def run(batches):
        for batch in batches:
            for lang, members in zip(batch.column("lang").to_pylist(), batch.column("members"), strict=True):
                members = members.as_py()
                machine = Transducer.build([m["term"].encode() for m in members])
                targets, ends, before = zip(*machine.arcs.values(), strict=True)
                columns = [[lang], [members[0]["number"]], [members[0]["term"]], [machine.root], [list(machine.arcs)], [targets], [ends], [before]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MACHINE)], schema=_MACHINE)

    ranges = words.groupBy("lang", F.floor(F.col("number") / RANGE_TERMS).alias("range"))
    members = ranges.agg(F.array_sort(F.collect_list(F.struct("number", "term"))).alias("members")).select("lang", "members")
    schema = "lang string, start long, first string, root int, arcs array<long>, targets array<int>, ends array<boolean>, before array<int>"
    return stored(members.mapInArrow(run, schema), "transducers")


_MACHINE = pa.schema(
    [("lang", pa.string()), ("start", pa.int64()), ("first", pa.string()), ("root", pa.int32()), ("arcs", pa.list_(pa.int64())),
     ("targets", pa.list_(pa.int32())), ("ends", pa.list_(pa.bool_())), ("before", pa.list_(pa.int32()))]
)


def term_counts(docs: DataFrame, machines: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``start``, ``terms`` and ``counts``: the terms of a task's texts, by the transducer that covers them."""
    # One short row per RANGE_TERMS kept terms.
    bounds: dict[str, tuple[list[bytes], list[int]]] = defaultdict(lambda: ([], []))
    for lang, first, start in machines.select("lang", "first", "start").orderBy("start").collect():
        bounds[lang][0].append(first.encode())
        bounds[lang][1].append(start)
    bounds = dict(bounds)

    def rows(found: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in found.items():
            firsts, starts = bounds.get(lang, ([], []))
            ordered = sorted(counts)
            cuts = [*(bisect_left(ordered, first) for first in firsts), len(ordered)]
            for start, low, high in zip(starts, cuts, cuts[1:]):
                for at in range(low, high, CHUNK_TERMS):
                    part = ordered[at : min(high, at + CHUNK_TERMS)]
                    columns = [[lang], [source], [start], [b" ".join(part)], [[counts[t] for t in part]]]
                    types = [pa.string(), pa.string(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "source", "start", "terms", "counts"])

    def run(batches):
        found = defaultdict(Counter)
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("lang", "source", "text")]
            for lang, source, text in zip(*columns, strict=True):
                found[lang, source].update(terms(text))
            if sum(map(len, found.values())) > HELD_COUNTS:
                yield from rows(found)
                found.clear()
        yield from rows(found)

    return _texts(docs).mapInArrow(run, "lang string, source string, start long, terms binary, counts array<long>")


def recount(docs: DataFrame, machines: DataFrame) -> DataFrame:
    """Occurrences of the kept terms: ``lang``, ``source``, the term's ``number`` and ``count`` above 0."""
    chunks = term_counts(docs, machines)
    # Every transducer goes to several lanes, each of which takes a share of its texts.
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lanes = max(1, slots // max(1, machines.count()))
    machines = machines.drop("first").withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    chunks = chunks.withColumn("lane", F.pmod(F.spark_partition_id(), F.lit(lanes)))
    both = machines.unionByName(chunks, allowMissingColumns=True).repartition("start", "lane")

    def rows(lang: str, found: dict[str, Counter], start: int) -> Iterator[pa.RecordBatch]:
        for source, counts in found.items():
            numbers = np.fromiter(counts, np.int64, len(counts)) + start
            columns = [pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(numbers), pa.array(counts.values(), pa.int64())], names=["lang", "source", "number", "count"])

    def run(batches):
        lang, start, machine, places, found = "", 0, Transducer({}, 0), {}, defaultdict(Counter)
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch.column(name)[row].as_py()
                if batch.column("root")[row].is_valid:  # a transducer stands before the terms that it reads
                    yield from rows(lang, found, start)
                    found.clear()
                    lang, start, places = value("lang"), value("start"), {}
                    machine = Transducer(dict(zip(value("arcs"), zip(value("targets"), value("ends"), value("before")), strict=True)), value("root"))
                    continue
                own = found[value("source")]
                for term, count in zip(value("terms").split(b" "), value("counts"), strict=True):
                    place = places.get(term)
                    if place is None:
                        if len(places) > HELD_COUNTS:
                            places.clear()
                        places[term] = place = machine.place(term)
                    if place >= 0:
                        own[place] += count
        yield from rows(lang, found, start)

    ordered = both.sortWithinPartitions("start", "lane", F.col("root").isNull())
    counted = ordered.mapInArrow(run, "lang string, source string, number long, count long")
    return stored(counted.groupBy("lang", "source", "number").agg(F.sum("count").alias("count")), "term_counts")


def share(count: Column, total: Column) -> Column:
    """One more than the billionths that a count, with one added, has of a total; exact for any long."""
    wide = (count + 1).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return F.call_function("div", wide, F.nullif(total, F.lit(0)).cast("decimal(31,0)")) + 1


def group_totals(docs: DataFrame, words: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source``: ``total``, of which a term's count is a share, that of the language, and the source's ``column`` in it."""
    groups = _texts(docs).select("lang", "source").distinct()
    sums = counts.groupBy("lang", "source").agg(F.sum("count").alias("own"))
    sizes = words.groupBy("lang").agg(F.count("*").alias("size"))
    lang = Window.partitionBy("lang")
    own, size = (F.coalesce(name, F.lit(0)) for name in ("own", "size"))
    return stored(
        groups.join(sums, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .select("lang", "source", (own + size).alias("total"), (F.sum(own).over(lang) + size).alias("lang_total"))
        .withColumn("column", F.row_number().over(lang.orderBy("source")) - 1),
        "source_totals",
    )


def source_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source) and ``value``, their distance over all kept terms.

    Blocks of terms are compared in all sources at once. The result has a row for every two sources of
    a language, so the sources of a language are few enough to stand side by side.
    """
    sources = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("column", share(F.lit(0), F.col("total")).alias("p")))).alias("absent"))
    cells = counts.join(groups, ["lang", "source"]).select("lang", "number", "column", share(F.col("count"), F.col("total")).alias("p"))
    blocks = cells.groupBy("lang", F.floor(F.col("number") / BLOCK_TERMS).alias("block")).agg(
        F.collect_list("number").alias("numbers"), F.collect_list("column").alias("columns"), F.collect_list("p").alias("shares")
    )

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                absent, numbers, columns, shares = (batch.column(name)[i].values.to_numpy() for name in ("absent", "numbers", "columns", "shares"))
                present, rows = np.unique(numbers, return_inverse=True)
                p = np.tile(absent, (len(present), 1))
                p[rows, columns] = shares
                total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
                for column in range(len(absent)):
                    own = p[:, column : column + 1]
                    total[column] += ((own - p) * (own - p) // p).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.indices(total.shape)
            columns = [pa.array([lang] * total.size, pa.string()), *(pa.array(x.ravel().astype(np.int32)) for x in (a, b)), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "column", "other", "value"])

    dealt = blocks.join(sources.select("lang", F.col("absent.p").alias("absent")), "lang").select("lang", "absent", "numbers", "columns", "shares")
    sums = dealt.mapInArrow(run, "lang string, column int, other int, value long").groupBy("lang", "column", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("column").alias("other"))
    pairs = groups.select("lang", "source", "column").join(others, "lang").where("column <> other")
    return pairs.join(sums, ["lang", "column", "other"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def leading_terms(groups: DataFrame, counts: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms by which a source exceeds its language: ``lang``, ``source``, ``item``, ``value`` and ``rank``."""
    in_lang = F.sum("count").over(Window.partitionBy("number"))
    both = counts.withColumn("in_lang", in_lang).join(groups, ["lang", "source"])
    shares = both.select("lang", "source", "number", share(F.col("count"), F.col("total")).alias("p"), share(F.col("in_lang"), F.col("lang_total")).alias("q"))
    value = F.expr("(p - q) * (p - q) div q")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "number")
    ranked = shares.where("p > q").select("lang", "source", "number", value.alias("value")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(words.select("number", F.col("term").alias("item")), "number").select("lang", "source", "item", "value", "rank")


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, for every source of every language of ``docs``.

    Part ``pair`` has the distance from each other source of the language, part ``term`` the terms that
    set the source apart from its language. Ranks begin with the greatest value; among equal ones, with
    the first item.
    """
    words = vocabulary(docs, min_documents)
    counts = recount(docs, transducers(words))
    groups = group_totals(docs, words, counts)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(groups, counts).withColumn("rank", F.row_number().over(order))
    columns = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").union(columns(leading_terms(groups, counts, words, top), "term"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the corpus's sources differ from each other and from their languages."""
    return compare_sources(documents(spark, folder))

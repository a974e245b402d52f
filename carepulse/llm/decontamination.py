"""Finding benchmark passages in documents by q-gram lemma filtering.

A passage is any ``PASSAGE`` characters in a row of a benchmark item, or the whole of a shorter item, so
an excerpt of that length is found wherever it begins. If a passage of n characters stands in a document
with at most e edits, the two share at least n + 1 - q - q * e character q-grams, and these lie in a
band of neighbouring diagonals (position in the document less position in the item). Shared q-grams
are counted in overlapping diagonal bands; only passages that reach the bound are verified, by
alignment within the band. A q-gram that repeats the one before it, as in a long run of one character,
is left out of the items' side and of the bound, so that two such runs don't meet in every place.

The documents are searched for a large benchmark in parts, one after another.

Letters of either case are equal and any white space equals a space.

Odd input: NULL texts count as empty; items shorter than a q-gram say nothing and are passed over; a
NULL document id is reported as it is; repeated rows are reported again; an empty table on either
side gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import documents, id_and_text
from carepulse.session import stored_side, work_dir
from carepulse.sources.tables import read_table

Q = 10
PASSAGE = 100
# Edits allowed for each character of a passage.
EDIT_SHARE = 0.07
# About this many characters of the benchmark are searched for at a time; every task holds them.
PART_CHARS = 5_000_000
# Documents are read together in runs of about this many characters.
RUN_CHARS = 1 << 20
TABLE_BITS = 22
# Passages that are aligned together.
ALIGNED = 1000

_GAP = "\0" * (2 * PASSAGE)
_BASE = np.uint32(0x9E3779B1)


def codes(text: str) -> np.ndarray:
    """The characters as numbers, one for each code point of ``text``, in lower case and with plain spaces."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    out = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    out[(out > 0) & (out < 33) | (out == 0xA0)] = 32
    return out


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``Q`` characters from each position on, put together from those of 2, 4 and 8."""
    if len(text) < Q:
        return np.zeros(0, np.uint32)
    power = lambda n: np.uint32(pow(int(_BASE), n, 1 << 32))
    two = text[:-1] * _BASE + text[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    ten = eight[:-2] * power(2) + two[8:]
    return (ten ^ (ten >> np.uint32(15))) * np.uint32(0x85EBCA6B)


def best_end(passage: np.ndarray, region: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn the passage into a part of the region, and where that part ends.

    Several passages of one length, each with its region, can be given as the rows of two arrays.
    """
    at = np.arange(region.shape[-1] + 1, dtype=np.int16)
    row = np.zeros((*region.shape[:-1], len(at)), np.int16)
    for i in range(passage.shape[-1]):
        new = np.empty_like(row)
        new[..., 0] = i + 1
        new[..., 1:] = np.minimum(row[..., 1:] + 1, row[..., :-1] + (region != passage[..., i, None]))
        row = np.minimum.accumulate(new - at, axis=-1) + at
    return row.min(axis=-1), row.argmin(axis=-1)


class Benchmark:
    """The items and an index from q-gram to the places where it stands."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.texts = [codes(text) for _, text in items]
        hashes = [gram_hashes(text) for text in self.texts]
        places = [np.flatnonzero(np.append(True, h[1:] != h[:-1])[: len(h)]) for h in hashes]
        every = np.concatenate([*(h[at] for h, at in zip(hashes, places, strict=True)), np.zeros(0, np.uint32)])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.item = np.repeat(np.arange(len(items)), [len(at) for at in places])[order]
        self.offset = np.concatenate([*places, np.zeros(0, np.int64)])[order]
        self.bounds = [self.bound(len(text), at) for text, at in zip(self.texts, places, strict=True)]
        self.least = np.array([bound.min(initial=1 << 30) for bound in self.bounds])
        self.seen = np.zeros(1 << TABLE_BITS, bool)
        self.seen[self.hashes >> np.uint32(32 - TABLE_BITS)] = True

    @staticmethod
    def bound(length: int, places: np.ndarray) -> np.ndarray:
        """For the passage from each start of an item, the fewest indexed q-grams that a copy shares with it."""
        size = min(PASSAGE, length)
        starts = np.arange(length - size + 1 if length >= Q else 0)
        indexed = np.searchsorted(places, starts + size - Q, "right") - np.searchsorted(places, starts)
        return np.maximum(1, indexed - Q * int(size * EDIT_SHARE))

    def shared(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, item and offset in the item of every q-gram that the text shares with the benchmark."""
        hashes = gram_hashes(text)
        at = np.flatnonzero(self.seen[hashes >> np.uint32(32 - TABLE_BITS)])
        first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        times = last - first
        places = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), self.item[places], self.offset[places]

    def verified(self, text: np.ndarray, number: int, offsets: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Start, end and edits of the passages of an item, from q-grams shared in one diagonal band."""
        item = self.texts[number]
        size = min(PASSAGE, len(item))
        edits = int(size * EDIT_SHARE)
        grams = np.unique(offsets)
        starts = np.arange(max(0, grams[0] + Q - size), min(len(item) - size, grams[-1]) + 1)
        inside = np.searchsorted(grams, starts + size - Q, "right") - np.searchsorted(grams, starts)
        starts = starts[inside >= self.bounds[number][starts]]
        if not len(starts):
            return
        read = lambda at: np.where((at >= 0) & (at < len(text)), text[at.clip(0, len(text) - 1)], 0)
        shift = places - offsets
        low, length = int(shift.min()) - edits, int(np.ptp(shift)) + size + 2 * edits
        # Passages that stand there word for word on the main diagonal need no alignment.
        main = int(np.bincount(shift - shift.min()).argmax() + shift.min())
        span = np.arange(starts[0], starts[-1] + size)
        differ = np.cumsum(np.append(0, item[span] != read(span + main)))
        cost, end = differ[starts - starts[0] + size] - differ[starts - starts[0]], starts + main + size
        edited = np.flatnonzero(cost)
        for some in np.split(edited, range(ALIGNED, len(edited), ALIGNED)):
            at = starts[some][:, None]
            cost[some], end[some] = best_end(item[at + np.arange(size)], read(at + low + np.arange(length)))
            end[some] += starts[some] + low
        good = np.flatnonzero(cost <= edits)
        # Passages that begin side by side are one leak, from the start of the first to the end of the last.
        for run in np.split(good, np.flatnonzero(np.diff(starts[good]) > 1) + 1) if len(good) else []:
            first, last = starts[run[0]], run[-1]
            _, back = best_end(item[first : first + size][::-1], read(np.arange(first + low, end[run[0]]))[::-1])
            yield int(end[run[0]] - back), int(end[last]), int(cost[run].max())

    def leaks(self, text: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Item, start, end and edits of the benchmark passages in a text; neighbouring ones are joined."""
        at, item, offset = self.shared(text)
        width = 2 * int(PASSAGE * EDIT_SHARE) + 2
        diagonal = at - offset + len(text)
        # Bands overlap by half, so the diagonals of one passage always lie together in one of them.
        bands = np.concatenate([diagonal // width * 2, (diagonal + width // 2) // width * 2 + 1])
        key = np.tile(item, 2).astype(np.int64) << 40 | bands
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        sizes = np.diff(starts, append=len(order))
        found: dict[tuple[int, int, int], int] = {}
        before = set()
        for first, size in zip(starts.tolist(), sizes.tolist(), strict=True):
            if size < self.least[item[order[first] % len(at)]]:
                continue
            rows = order[first : first + size] % len(at)
            # Most passages lie in two bands with the same q-grams.
            if (same := rows.tobytes()) in before:
                continue
            before.add(same)
            number, offsets, places = int(item[rows[0]]), offset[rows], at[rows]
            for start, end, cost in self.verified(text, number, offsets, places):
                found[number, start, end] = cost
        joined: list[list[int]] = []
        for (number, start, end), cost in sorted(found.items()):
            if joined and joined[-1][0] == number and start <= joined[-1][2]:
                joined[-1][2:] = [max(end, joined[-1][2]), max(cost, joined[-1][3])]
            else:
                joined.append([number, start, end, cost])
        return [tuple(x) for x in joined]


def _search(docs: DataFrame, rows: list[tuple[int, str]]) -> DataFrame:
    """The passages of some benchmark items in all documents."""
    names = ["doc_id", "item_id", "start", "end", "edits"]

    def run(batches):
        known = Benchmark(rows)

        def search(ids, texts):
            parts = [codes(text) for text in texts]
            gap = codes(_GAP)
            starts = np.cumsum([0, *(len(x) + len(gap) for x in parts)])
            found = known.leaks(np.concatenate([x for part in parts for x in (part, gap)]))
            for number, start, end, cost in found:
                doc = int(np.searchsorted(starts, start, "right")) - 1
                yield ids[doc], known.ids[number], start - int(starts[doc]), end - int(starts[doc]), cost

        for batch in batches:
            found, ids, texts, held = [], [], [], 0
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids.append(doc_id)
                texts.append(value.as_py() or "")
                held += len(texts[-1]) + len(_GAP)
                if held > RUN_CHARS:
                    found += search(ids, texts)
                    ids, texts, held = [], [], 0
            found += search(ids, texts) if texts else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=names)

    return id_and_text(docs).mapInArrow(run, ", ".join(f"{name} long" for name in names))


def find_leaks(docs: DataFrame, benchmark: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """One row per benchmark passage in a document: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``.

    Positions are code points of the document. As edits are allowed, they can take in a few characters
    beside an excerpt, up to about twice the allowed edits. ``benchmark`` has ``item_id`` and ``text``. Of
    its texts, one part of about ``part_chars`` characters at a time passes through the driver.
    """
    spark = docs.sparkSession
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = size // part_chars + 1
    dealt = stored_side(items.withColumn("part", F.monotonically_increasing_id() % parts))
    path = work_dir(spark, "benchmark_leaks")
    for part in range(parts):
        rows = [tuple(r) for r in dealt.where(F.col("part") == part).drop("part").collect()]
        found = _search(docs, rows)
        found.write.mode("append").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with all their columns."""
    gone = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passages of the benchmark that models are later tested on."""
    return find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))

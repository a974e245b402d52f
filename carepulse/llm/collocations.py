"""Phrases whose words keep together more than chance explains, by best-first branch and bound.

A phrase is scored by its count, times the words of its language, over the product of the counts of
its two parts; of all ways to cut it, the lowest score holds. No phrase can score more than the number
of words over the count of its first word. So phrases grow from their first words, rarest and thus most
promising first, in a few waves. A wave's phrases grow word by word, as only a frequent beginning can
have a frequent continuation. A language is settled once enough surviving phrases score above the bound
of all first words not yet tried.

A phrase does not survive if the same word stands before, or after, all its occurrences: then a longer
phrase is as frequent.

The texts are read once and kept in blocks of word numbers with the block's own word list. Which phrases
to look for reaches the tasks as a filter of fixed size. It can let others pass, which costs time only,
as every count is exact and phrases and their first words are compared as text.

Odd input: a NULL language is ``und``; NULL and empty texts have no words; repeated rows count each time;
a language without frequent phrases has no rows; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.tables import documents, long_rows, stored

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
# Part of the frequent words' occurrences that is tried as first words up to the end of each wave.
WAVES = (0.25, 1.0)
BLOCK_WORDS = 1 << 18
# A task holds this many blocks at once when it reads them, and passes on about so many bytes, but a block at least.
GROUP_BLOCKS = 4
BATCH_BYTES = 1 << 20
FILTER_BITS = 22

# A-Z become small letters, and the marks that end a piece of text a full stop.
_PIECES = bytes(46 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_FULL = (1 << 64) - 1


def _extend(phrase, word):
    """The hash of a phrase with one more word; for numbers and for arrays."""
    return ((phrase ^ (phrase >> 29)) * 0x9E3779B97F4A7C15 + word) & _FULL


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())


def _few_blocks(df: DataFrame) -> DataFrame:
    """Have Python workers get about ``BATCH_BYTES`` at once: a task's blocks together would fill several times their size."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def encode(docs: DataFrame) -> DataFrame:
    """Blocks of a language's text: its distinct ``words``, a line each, and ``ids``, their numbers in the order of the text.

    The first word is a full stop, which ends a piece. Numbers take two bytes where that is enough. The
    hashes of the words stand beside them, as every later step needs them.
    """

    def block(lang: str, numbers: dict[bytes, int], ids: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        columns = [b"\n".join(numbers), np.concatenate(ids).astype(_number_type(len(numbers))).tobytes(), hashes.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([lang]), *(pa.array([c], pa.binary()) for c in columns)], names=["lang", "words", "ids", "hashes"])

    def run(batches):
        numbers, ids, held = {}, defaultdict(list), defaultdict(int)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = text.translate(_PIECES).replace(b".", b" . ").split()
                own = numbers.setdefault(lang, {b".": 0})
                ids[lang].append(np.fromiter((own.setdefault(w, len(own)) for w in [*words, b"."]), np.int32, len(words) + 1))
                held[lang] += len(words)
                if held[lang] >= BLOCK_WORDS:
                    yield block(lang, numbers.pop(lang), ids.pop(lang))
                    held.pop(lang)
        for lang, own in numbers.items():
            yield block(lang, own, ids[lang])

    texts = _few_blocks(long_rows(docs)).select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )
    blocks = texts.mapInArrow(run, "lang string, words binary, ids binary, hashes binary")
    return stored(blocks, "encoded_texts", **{"parquet.block.row.count.limit": GROUP_BLOCKS})


def _number_type(words: int) -> type:
    return np.uint16 if words <= 1 << 16 else np.int32


def _blocks(batches) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Language, word list, word numbers and the hashes of the words of each block."""
    for batch in batches:
        for lang, words, ids, hashes in zip(*(batch.column(name) for name in ("lang", "words", "ids", "hashes")), strict=True):
            words = pa.array(words.as_py().split(b"\n"), pa.binary()).cast(pa.string())
            yield lang.as_py(), words, np.frombuffer(ids.as_buffer(), _number_type(len(words))), np.frombuffer(hashes.as_buffer(), np.uint64)


def word_counts(blocks: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``count``."""

    def run(batches):
        for lang, words, ids, _ in _blocks(batches):
            counts = pa.array(np.bincount(ids, minlength=len(words))[1:])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), words[1:], counts], names=["lang", "word", "count"])

    return blocks.mapInArrow(run, "lang string, word string, count long").groupBy("lang", "word").agg(F.sum("count").alias("count"))


def in_waves(words: DataFrame) -> DataFrame:
    """``words`` with the ``wave`` in which phrases grow from them, the rarest words of a language first."""
    lang = Window.partitionBy("lang")
    steps = words.groupBy("lang", "count").agg(F.sum("count").alias("mass"))
    part = F.sum("mass").over(lang.orderBy("count")) / F.sum("mass").over(lang)
    wave = reduce(lambda later, i: F.when(part <= WAVES[i], i).otherwise(later), reversed(range(len(WAVES) - 1)), F.lit(len(WAVES) - 1))
    return words.join(steps.select("lang", "count", wave.alias("wave")), ["lang", "count"])


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for each hash that one of the phrases has: ``phrases`` has ``lang`` and ``phrase``."""

    def run(batches):
        for batch in batches:
            found = zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist(), strict=True)
            bits = [reduce(_extend, map(_hash, phrase.split(" ")), _hash(lang)) >> (64 - FILTER_BITS) for lang, phrase in found]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.int32())], names=["bit"])

    bits = phrases.select("lang", "phrase").mapInArrow(run, "bit int").distinct().toArrow().column("bit").to_numpy()
    out = np.zeros(1 << FILTER_BITS, bool)
    out[bits] = True
    return np.packbits(out)


def _passes(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (packed[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1


def _only(values: np.ndarray, starts: np.ndarray, words: pa.Array) -> pa.Array:
    """The word that all values of a group name, NULL where they differ or one of them is the end of a piece."""
    low, high = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
    return words.take(pa.array(low, mask=(low != high) | (low == 0)))


def count_phrases(blocks: DataFrame, lengths: range, frequent: np.ndarray, asked: np.ndarray, first: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase``, ``count`` and whether it is ``inside`` a longer phrase wherever it stands.

    All its words pass the filter ``frequent``. Without ``first``, the phrase itself passes ``asked``; with
    it, its first word passes ``first`` and all words but the last, as a phrase, pass ``asked``, and
    ``inside`` is not looked for.
    """

    def run(batches):
        for lang, words, ids, hashes in _blocks(batches):
            seed = np.full(1, _hash(lang), np.uint64)
            single = _extend(seed, hashes)
            known = _passes(frequent, single)
            known[0] = False
            begins = known & _passes(first, single) if first is not None else known
            ids = np.concatenate([[0], ids, [0] * LONGEST]).astype(np.int64)
            at, phrase = np.flatnonzero(begins[ids]), None
            for length in range(1, lengths.stop):
                at = at if length == 1 else at[known[ids[at + length - 1]]]
                if length not in lengths:
                    continue
                phrase = seed
                for k in range(length if first is None else length - 1):
                    phrase = _extend(phrase, hashes[ids[at + k]])
                chosen = at[_passes(asked, phrase)]
                if not len(chosen):
                    continue
                key, span = ids[chosen], len(words)
                for k in range(1, length):
                    if span * len(words) >= 1 << 62:
                        key = np.unique(key, return_inverse=True)[1]
                        span = len(key)
                    key, span = key * len(words) + ids[chosen + k], span * len(words)
                order = np.argsort(key, kind="stable")
                chosen, key = chosen[order], key[order]
                starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
                text = pc.binary_join_element_wise(*(words.take(pa.array(ids[chosen[starts] + k])) for k in range(length)), " ")
                columns = [pa.array([lang] * len(starts), pa.string()), text, pa.array(np.diff(np.append(starts, len(key))))]
                columns += [_only(ids[chosen + k], starts, words) for k in (-1, length)] if first is None else [pa.nulls(len(starts), pa.string())] * 2
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "count", "before", "after"])

    found = blocks.mapInArrow(run, "lang string, phrase string, count long, before string, after string").groupBy("lang", "phrase")
    same = lambda side: (F.count(side) == F.count("*")) & (F.min(side) == F.max(side))
    return found.agg(F.sum("count").alias("count"), (same("before") | same("after")).alias("inside"))


def grow(blocks: DataFrame, first: DataFrame, frequent: np.ndarray, min_count: int) -> DataFrame:
    """All frequent phrases of several words that begin with the words ``first``: ``lang``, ``phrase``, ``count``."""
    level, starts, levels = first, phrase_filter(first), []
    begins = first.select("lang", F.col("phrase").alias("begin"))
    for length in range(2, LONGEST + 1):
        counted = count_phrases(blocks, range(length, length + 1), frequent, phrase_filter(level), starts).where(F.col("count") >= min_count)
        # The filter lets a few other first words pass; their phrases belong to another wave.
        own = counted.withColumn("begin", F.substring_index("phrase", " ", 1)).join(begins, ["lang", "begin"], "left_semi")
        level = stored(own.select("lang", "phrase", "count"), "phrases")
        if level.isEmpty():
            break
        levels.append(level)
    return reduce(DataFrame.union, levels) if levels else level


def scored(phrases: DataFrame, blocks: DataFrame, words: DataFrame, sizes: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The phrases outside longer ones as frequent: ``lang``, ``phrase``, ``a``, the counts ``l`` and ``r`` of its parts, ``n`` and ``score``."""
    parts = F.split("phrase", " ")
    cut = lambda start, length: F.array_join(F.slice(parts, start, length), " ")
    cuts = phrases.select("lang", "phrase", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "k", cut(F.lit(1), F.col("k")).alias("left"), cut(F.col("k") + 1, F.size(parts) - F.col("k")).alias("right"))
    asked = phrases.select("lang", "phrase").union(cuts.where(F.instr("right", " ") > 0).select("lang", "right"))
    counts = stored(count_phrases(blocks, range(2, LONGEST + 1), frequent, phrase_filter(asked)), "phrase_counts")
    every = counts.select("lang", "phrase", "count").union(words.select("lang", "phrase", "count"))
    side = lambda name, count: every.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    survive = counts.where(~((F.size(parts) < LONGEST) & F.coalesce("inside", F.lit(False)))).select("lang", "phrase", F.col("count").alias("a"))
    rows = cuts.join(survive, ["lang", "phrase"]).join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(sizes, "lang")
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    score = F.call_function("div", wide("a") * wide("n") * F.lit(1000).cast("decimal(4,0)"), wide("l") * wide("r"))
    least = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least")
    return rows.groupBy("lang", "phrase", "a", "n").agg(least).select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")


def mine(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 5 words that occur ``min_count`` times: ``lang``, ``rank``, ``phrase``,
    its count ``a``, those of its parts, the language's words ``n`` and ``score``.

    Equal scores rank by count, then by phrase.
    """
    texts = encode(docs)
    every = stored(word_counts(texts), "word_counts")
    sizes = stored(every.groupBy("lang").agg(F.sum("count").alias("n")), "sizes")
    words = stored(in_waves(every.where(F.col("count") >= min_count)).withColumnRenamed("word", "phrase"), "frequent_words")
    frequent, found, wave = phrase_filter(words), [], 0
    unsettled = words.select("lang").distinct()
    while wave < len(WAVES) and not unsettled.isEmpty():
        blocks = texts.join(unsettled, "lang", "left_semi")
        first = words.where(F.col("wave") == wave).join(unsettled, "lang", "left_semi")
        found.append(stored(scored(grow(blocks, first, frequent, min_count), blocks, words, sizes, frequent), "scored"))
        # The best that a phrase from a later wave can reach.
        later = words.where(F.col("wave") > wave).groupBy("lang").agg(F.min("count").alias("rarest")).join(sizes, "lang")
        bounds = later.join(unsettled, "lang", "left_semi").select("lang", F.expr("1000BD * n div rarest").alias("bound"))
        above = bounds.join(reduce(DataFrame.union, found), "lang").where("score > bound").groupBy("lang").count().where(F.col("count") >= top)
        unsettled = stored(bounds.select("lang").join(above, "lang", "left_anti"), "unsettled")
        wave += 1
    if not found:
        return _ranked(every.selectExpr("lang", "word AS phrase", "count AS a", "count AS l", "count AS r", "count AS n", "count AS score").limit(0), top)
    return _ranked(reduce(DataFrame.union, found), top)


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the corpus."""
    return mine(documents(spark, folder))

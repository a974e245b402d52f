"""Language identification that labels the spans of mixed-language text.

Every word is scored for the languages that are written in its script. The scores come from letter
sequences of one to four characters, learned from labelled documents. The Viterbi algorithm then
finds the labelling of the words with the best total, where each change of language costs a
penalty, so single odd words do not break a passage. A document's language is the one that covers
most of its letters.

Odd input: text that is NULL or has no letter is ``und`` with score 0, and so is every text if there
is nothing to learn from; repeated and NULL ids are judged row by row; ties go to the language whose
name comes first; an empty table gives an empty result.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.tables import documents, id_and_text

# First code point and name of the ranges that tell languages apart by script.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
]
# Labelled documents that the scores are learned from, shared evenly by the languages; each language
# has at least the second number, if there are as many. They are picked by a hash of the id.
LEARN_FROM = 3000
LEAST_EACH = 100
SWITCH = 12.0
UNKNOWN = "und"
LONGEST_GRAM = 4
SLOT_BITS = 18

_STARTS = [start for start, _ in SCRIPTS]
WORDS = re.compile(r"[^\W\d_]+")


def has_letter(word: str) -> bool:
    """Whether a word is more than signs such as a raised two or a fraction."""
    return word.isalpha() or any(map(str.isalpha, word))


def words_of(text: str) -> list[str]:
    return [word for word in WORDS.findall(text) if has_letter(word)]


def script(word: str) -> str:
    return SCRIPTS[bisect.bisect(_STARTS, ord(word[0])) - 1][1]


def gram_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the letter sequences that begin at each letter of the words, one row for each length.

    A space marks both ends of a word. Slot 0 is for sequences that would leave it. Also returns
    where each word begins.
    """
    padded = [f" {word.lower()} " for word in words]
    lengths = np.array([len(word) for word in padded])
    ends = np.cumsum(lengths)
    letters = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    left = np.repeat(ends, lengths) - np.arange(len(letters))
    slots, code = np.zeros((LONGEST_GRAM, len(letters)), np.int64), np.zeros(len(letters), np.uint32)
    for n in range(LONGEST_GRAM):
        code = code * np.uint32(0x9E3779B1) + np.append(letters[n:], np.zeros(min(n, len(letters)), np.uint32)) + np.uint32(n)
        mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        slots[n] = np.where(left > n, (mixed >> np.uint32(32 - SLOT_BITS)) | np.uint32(1), 0)
    return slots, ends - lengths


@dataclass(frozen=True)
class Model:
    """Languages, the log-likelihoods of letter sequences for each by slot, and the languages that use a script."""

    languages: tuple[str, ...]
    weights: np.ndarray
    scripts: dict[str, tuple[int, ...]]


def learn(rows: list[tuple[str, str]]) -> Model:
    """Learn from (language, text) pairs. A script belongs to the languages with a hundredth of their words in it."""
    found = defaultdict(Counter)
    for language, text in rows:
        found[language].update(words_of(text))
    languages = tuple(sorted(x for x in found if found[x]))
    counts, used = np.zeros((1 << SLOT_BITS, len(languages))), defaultdict(list)
    for i, language in enumerate(languages):
        words, times = [*found[language]], np.array([*found[language].values()])
        slots, starts = gram_slots(words)
        each = np.repeat(times, np.diff(starts, append=slots.shape[1]))
        counts[:, i] = np.bincount(slots.ravel(), np.tile(each, LONGEST_GRAM), 1 << SLOT_BITS)
        scripts = Counter()
        for word, n in found[language].items():
            scripts[script(word)] += n
        for name, n in scripts.items():
            if 100 * n >= times.sum():
                used[name].append(i)
    counts[0] = 0
    seen = counts.sum(axis=1) > 1
    weights = np.zeros(counts.shape, np.float32)
    if languages:
        # Smoothed in proportion to its text, a language with little of it does not attract unknown words.
        total = counts.sum(axis=0)
        extra = 0.5 * total / total.max()
        logs = np.log(counts[seen] + extra) - np.log(total + extra * seen.sum())
        # Sequences of one word overlap, so each counts for less than an independent sign would.
        weights[seen] = (logs - logs.mean(axis=1, keepdims=True)) / LONGEST_GRAM
    return Model(languages, weights, {k: tuple(v) for k, v in used.items()})


class WordScores(dict):
    """Row of each word seen so far in ``table``, which holds its score for every language."""

    LIMIT = 400_000

    def __init__(self, model: Model):
        super().__init__()
        self.model, self.new = model, []
        self.table = np.zeros((0, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def of(self, words: list[list[str]]) -> np.ndarray:
        """The scores of all words, one text after another. New words are scored together."""
        rows = np.fromiter((self[w] for ws in words for w in ws), np.int64)
        if self.new:
            slots, starts = gram_slots(self.new)
            fresh = np.add.reduceat(self.model.weights[slots].sum(axis=0), starts, axis=0)
            for i, users in enumerate(map(self.model.scripts.get, map(script, self.new))):
                if users and len(users) < fresh.shape[1]:
                    others = np.ones(fresh.shape[1], bool)
                    others[list(users)] = False
                    fresh[i, others] = fresh[i].min() - SWITCH
            self.table, self.new = np.concatenate([self.table, fresh]), []
        return self.table[rows]


def viterbi(scores: np.ndarray, lengths: np.ndarray, switch: float) -> np.ndarray:
    """The best language of every word. The rows of ``scores`` are the words of all texts, one text after another.

    All texts advance together, the longest first, so that each step is one array operation.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    state = np.zeros((len(lengths), scores.shape[1]), np.float32)
    came = np.empty(scores.shape, np.int16)
    keep = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(running):
        now, at = state[:n], starts[:n] + t
        best = now.argmax(axis=1)
        moved = np.take_along_axis(now, best[:, None], 1) - switch
        came[at] = np.where(now >= moved, keep, best[:, None])
        now[:] = np.maximum(now, moved) + scores[at]
        now -= now.max(axis=1, keepdims=True)
    out, label = np.empty(len(scores), np.int16), state.argmax(axis=1)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        out[at] = label[:n]
        label[:n] = came[at, label[:n]]
    return out


def identify(docs: DataFrame, model: Model, switch: float = SWITCH) -> DataFrame:
    """Per row: ``doc_id``, ``lang_pred``, ``score`` (its share of the letters) and ``spans`` (start, end, lang)."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(texts: list[str], known: WordScores):
        words = [words_of(text) if model.languages else [] for text in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        labels = viterbi(known.of(words), lengths, switch) if lengths.any() else lengths
        ends = np.cumsum(lengths)
        for text, ws, a, b in zip(texts, words, ends - lengths, ends, strict=True):
            if not ws:
                yield UNKNOWN, 0.0, []
                continue
            own = labels[a:b]
            letters = np.bincount(own, [len(w) for w in ws], len(model.languages))
            best = int(letters.argmax())
            if (own == own[0]).all():
                spans = [(text.index(ws[0]), text.rindex(ws[-1]) + len(ws[-1]), model.languages[best])]
            else:
                at = [m.span() for m in WORDS.finditer(text) if has_letter(m[0])]
                runs = [[*run] for _, run in groupby(range(len(ws)), own.__getitem__)]
                spans = [(at[run[0]][0], at[run[-1]][1], model.languages[own[run[0]]]) for run in runs]
            yield model.languages[best], float(letters[best] / letters.sum()), spans

    def run(batches):
        known = WordScores(model)
        for batch in batches:
            if len(known) > known.LIMIT:
                known = WordScores(model)
            found = list(label([x.as_py() or "" for x in batch.column("text")], known))
            spans = [[dict(zip(span.names, s, strict=True)) for s in r[2]] for r in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r[0] for r in found], pa.string()), pa.array([r[1] for r in found], pa.float64()), pa.array(spans, pa.list_(span))],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    return id_and_text(docs).mapInArrow(run, "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by their ids, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn_from(docs: DataFrame, limit: int = LEARN_FROM) -> Model:
    """Learn from about ``limit`` labelled documents, of each language those whose ids hash lowest."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    each = max(LEAST_EACH, limit // max(1, labelled.select("lang").distinct().count()))
    hashed = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # Spark keeps only the first rows of each language before it brings them together.
    lowest = hashed.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))).where(F.col("rank") <= each)
    picked = lowest.select("doc_id", "lang").distinct()
    return learn([tuple(r) for r in labelled.select("doc_id", "lang", "text").join(F.broadcast(picked), ["doc_id", "lang"]).select("lang", "text").collect()])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    model = learn_from(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")

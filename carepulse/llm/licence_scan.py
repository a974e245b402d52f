"""Finding licence statements with a trained paragraph classifier.

A multinomial logistic regression over single words and word pairs sorts paragraphs (lines) into
licence families, plain text, and licences of no known family. It learns from the statements below,
varied by leaving words out and adding others, and from a bounded sample of the corpus as plain
text. For the unknown class, words that only one family uses are replaced by words of the corpus.
Probabilities are calibrated on variants kept apart. A predicted family is confirmed by comparing
the paragraph with the family's statements; if too little agrees, the licence counts as unknown.
Long paragraphs are read in overlapping windows, so a statement counts the same wherever it stands.

Odd input: NULL and empty texts have no licences; repeated and NULL ids are scanned row by row; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import documents, id_and_text

# Usual statements of each licence family.
STATEMENTS = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3"],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "cc0": ["Released under CC0 1.0", "To the extent possible under law, the author has waived all copyright and dedicated this work to the public domain"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "reserved": ["All rights reserved", "Copyright by the publisher. All rights reserved"],
}
PLAIN, UNKNOWN = "plain", "unknown"
# Documents that plain text is learned from, at most; picked by a hash of the id.
LEARN_FROM = 300
VARIANTS = 40
# Share of a statement's word pairs that a paragraph must have to confirm the family.
CONFIRM = 0.5

# Longer paragraphs are read in windows of so many words. Each begins so many words after the one
# before that every statement lies wholly in one of them.
WINDOW = 32

_WORD = re.compile(r"[a-z0-9]+")


def words_of(paragraph: str) -> list[str]:
    return _WORD.findall(paragraph.lower())


_PAIRS = {pair for s in chain(*STATEMENTS.values()) for pair in pairwise(words_of(s))}


_STEP = WINDOW - max(len(words_of(s)) for s in chain(*STATEMENTS.values()))


def windows(line: str) -> list[tuple[list[str], int, int, int]]:
    """The words of each window of a line, the number of words before it, and its start and end in the line."""
    words = words_of(line)
    if len(words) <= WINDOW:
        return [(words, 0, 0, len(line))]
    low = line.lower()
    if len(low) != len(line):
        low = "".join(c.lower()[0] for c in line)
    at = [m.span() for m in _WORD.finditer(low)]
    words = [low[a:b] for a, b in at]
    last = max(0, len(words) - WINDOW)
    return [(words[i : i + WINDOW], i, at[i][0], at[min(i + WINDOW, len(at)) - 1][1]) for i in [*range(0, last, _STEP), last]]


def agreement(words: list[str], statement: list[str]) -> float:
    """The share of the statement's word pairs that stand in the paragraph."""
    pairs = set(pairwise(statement))
    return len(pairs & set(pairwise(words))) / len(pairs)


def confirmed(words: list[str], family: str) -> bool:
    return any(agreement(words, words_of(s)) >= CONFIRM for s in STATEMENTS[family])


def wording(words: list[str]) -> int:
    """How many different word pairs of any licence statement stand in the paragraph."""
    return len(_PAIRS & set(pairwise(words)))


def evidence(words: list[str], family: str) -> tuple[int, int]:
    """The first and last word that agree with the family's closest statement, or with any if it is unknown."""
    pairs = _PAIRS if family == UNKNOWN else set(pairwise(max(map(words_of, STATEMENTS[family]), key=lambda s: agreement(words, s))))
    at = [i for i, pair in enumerate(pairwise(words)) if pair in pairs]
    return at[0], at[-1] + 1


@dataclass(frozen=True)
class Model:
    """Classes, a number for each known word, and the weights of words and of pairs of them."""

    classes: tuple[str, ...]
    words: dict[str, int]
    pairs: np.ndarray  # (word, word) -> row of pair_weights
    word_weights: np.ndarray
    pair_weights: np.ndarray
    bias: np.ndarray
    heat: float = 1.0

    def probabilities(self, paragraphs: list[list[str]]) -> np.ndarray:
        """A row for each paragraph. Word 0 stands for unknown words and ends every paragraph."""
        find = self.words.get
        ids = np.fromiter((find(w, 0) for p in paragraphs for w in chain(p, ("",))), np.int64)
        lengths = np.array([len(p) + 1 for p in paragraphs])
        starts = np.cumsum(lengths) - lengths
        each = self.word_weights[ids]
        each[:-1] += self.pair_weights[self.pairs[ids[:-1], ids[1:]]]
        logits = np.add.reduceat(each, starts, axis=0) / np.sqrt(lengths)[:, None] + self.bias
        logits = np.exp((logits - logits.max(axis=1, keepdims=True)) / self.heat)
        return logits / logits.sum(axis=1, keepdims=True)


def learn(plain: list[str], seed: int = 8) -> Model:
    """Train on varied statements and on ``plain`` paragraphs of the corpus."""
    rng = np.random.default_rng(seed)
    statements = {k: [words_of(s) for s in v] for k, v in STATEMENTS.items()}
    texts = [w for p in plain if (w := words_of(p)) and not any(agreement(w, s) >= CONFIRM for s in chain(*statements.values()))]
    common = [*chain(*texts[:2000])] or ["text"]
    use = {k: set(chain(*v)) for k, v in statements.items()}
    special = {w for k, v in use.items() for w in v if sum(w in x for x in use.values()) == 1}
    other = lambda n: [common[i] for i in rng.integers(0, len(common), n)]

    def vary(statement, family):
        if family == UNKNOWN:
            statement = [other(1)[0] if w in special or w in ("by", "cc", "gnu", "general", "public") else w for w in statement]
        kept = [w for w in statement if rng.random() > 0.1]
        return other(rng.integers(0, 6)) * int(rng.random() < 0.3) + kept + other(rng.integers(0, 6)) * int(rng.random() < 0.3)

    classes = (PLAIN, UNKNOWN, *STATEMENTS)
    rows = [(vary(s, k), classes.index(k)) for k, v in statements.items() for s in v for _ in range(VARIANTS)]
    rows += [(vary(s, UNKNOWN), 1) for k, v in statements.items() if k != "reserved" for s in v if "license" in s or "licensed" in s for _ in range(VARIANTS // 4)]
    rows += [(t, 0) for t in texts[: 3 * len(rows)]]
    rows = [rows[i] for i in rng.permutation(len(rows))]

    words = {w: i for i, w in enumerate(sorted(set(chain(*use.values()))), 1)}
    pairs = np.zeros((len(words) + 1, len(words) + 1), np.int32)
    for i, (a, b) in enumerate(sorted({p for s in chain(*statements.values()) for p in pairwise(s)}), 1):
        pairs[words[a], words[b]] = i
    features = np.zeros((len(rows), len(words) + 1 + pairs.max() + 1), np.float32)
    for x, (text, _) in zip(features, rows, strict=True):
        ids = [words.get(w, 0) for w in text] + [0]
        np.add.at(x, ids, 1)
        np.add.at(x, [len(words) + 1 + pairs[p] for p in pairwise(ids)], 1)
        x /= np.sqrt(len(ids))
    features[:, [0, len(words) + 1]] = 0  # unknown words and pairs say nothing
    target = np.eye(len(classes), dtype=np.float32)[[y for _, y in rows]]
    apart = len(rows) // 5
    weights, bias, speed = np.zeros((features.shape[1], len(classes)), np.float32), np.zeros(len(classes), np.float32), 0
    for _ in range(300):
        logits = features[apart:] @ weights + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        d = (p / p.sum(axis=1, keepdims=True) - target[apart:]) / len(p)
        speed = 0.9 * speed + features[apart:].T @ d + 1e-5 * weights
        weights -= 4 * speed
        bias -= 4 * d.sum(axis=0)

    logits = features[:apart] @ weights + bias

    def loss(heat):
        x = (logits - logits.max(axis=1, keepdims=True)) / heat
        return (np.log(np.exp(x).sum(axis=1)) - (x * target[:apart]).sum(axis=1)).mean()

    heat = min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=loss)
    return Model(classes, words, pairs, weights[: len(words) + 1], weights[len(words) + 1 :], bias, heat)


def learn_from(docs: DataFrame, limit: int = LEARN_FROM) -> Model:
    """Learn plain text from the lines of at most ``limit`` documents, those whose ids hash lowest."""
    hashed = id_and_text(docs).where("doc_id IS NOT NULL AND text IS NOT NULL").withColumn("hash", F.xxhash64("doc_id"))
    last = hashed.select("hash").orderBy("hash").limit(limit).agg(F.max("hash")).first()[0]
    rows = hashed.where(F.col("hash") <= last).orderBy("hash", "text").select("text").collect() if last is not None else []
    return learn([line for r in rows for line in r.text.split("\n")])


def find_licences(docs: DataFrame, model: Model) -> DataFrame:
    """Per row: ``doc_id`` and ``licences``, an array of (start, end, family, probability); positions are code points."""
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("family", pa.string()), ("probability", pa.float64())])

    def judged(parts):
        """The family and probability of each window, or None."""
        chances = model.probabilities([words for words, *_ in parts])
        for (words, *_), row, chance in zip(parts, chances.argmax(axis=1).tolist(), chances.max(axis=1).tolist(), strict=True):
            family = model.classes[row]
            if not words or family == PLAIN:
                yield None
                continue
            family = family if family != UNKNOWN and confirmed(words, family) else UNKNOWN
            yield (family, chance) if family != UNKNOWN or wording(words) >= 2 else None

    def notices(parts, verdicts):
        """The best window of each statement in a line: known families first, then the most probable."""
        hits = [(v[0] == UNKNOWN, -v[1], v[0], part) for part, v in zip(parts, verdicts, strict=True) if v]
        taken = []
        for _, chance, family, (words, before, start, end) in sorted(hits) if len(hits) > 1 else hits:
            first, last = (before + i for i in evidence(words, family)) if len(parts) > 1 else (0, 0)
            if all(last < a or b < first for a, b, *_ in taken):
                taken.append((first, last, start, end, family, -chance))
        return sorted(x[2:] for x in taken)

    def scan(texts):
        lines = [(i, line, windows(line)) for i, text in enumerate(texts) for line in text.split("\n")]
        parts = [part for *_, own in lines for part in own]
        verdicts = chain.from_iterable(judged(parts[i : i + 20_000]) for i in range(0, len(parts), 20_000))
        found = [[] for _ in texts]
        at, doc = 0, 0
        for i, line, own in lines:
            at, doc = (at, i) if i == doc else (0, i)
            for start, end, family, chance in notices(own, [*islice(verdicts, len(own))]):
                found[i].append({"start": at + start, "end": at + end, "family": family, "probability": chance})
            at += len(line) + 1
        return found

    def run(batches):
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column("text")]
            found = [x for i in range(0, len(texts), 200) for x in scan(texts[i : i + 200])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], names=["doc_id", "licences"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, licences array<struct<start:int,end:int,family:string,probability:double>>")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that each document names, with the lines that name them."""
    docs = documents(spark, folder)
    found = find_licences(docs, learn_from(docs))
    return found.select("doc_id", F.array_sort(F.array_distinct("licences.family")).alias("families"), "licences")

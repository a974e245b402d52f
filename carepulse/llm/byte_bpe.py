"""Byte-level BPE encoding and decoding of whole texts by forced-boundary splitting.

A merge can only join two bytes that stand side by side inside some vocabulary token. Wherever a
text has a byte pair that no token contains, a token ends for certain, so the text is cut there,
the fragments are encoded independently, and their ids are concatenated. Repeated fragments are
encoded once per worker.

Odd input: NULL text counts as empty and has no ids; special tokens written in a text become their
own ids; rows are independent, so repeated and NULL ids are kept as they are.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import documents, id_and_text

# The split pattern that belongs to this kind of vocabulary: words, contractions, numbers, other
# signs, and white space.
SPLIT = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
# Words whose ids a worker remembers; it begins anew when there are more.
REMEMBERED = 600_000
# Characters of text that a task turns into one batch of results.
BATCH_CHARS = 4 << 20


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe(dict):
    """An encoder made from a tokenizer file's JSON; as a dict, the ids of the words seen so far."""

    def __init__(self, spec: str):
        super().__init__()
        spec = json.loads(spec)
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        self.tokens = {i: bytes(alphabet[c] for c in token) for token, i in vocab.items()}
        self.joined = {pair for token in self.tokens.values() for pair in pairwise(token)}
        self.of_byte = [vocab[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        self.merges = {}  # a pair of ids, as one number: rank and joined id, as one number
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[a] << 32 | vocab[b]] = rank + 1 << 32 | vocab[a + b]
        self.special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self.tokens |= {i: content.encode() for content, i in self.special.items()}
        self.words = regex.compile(SPLIT).findall
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def fragments(self, word: bytes) -> list[bytes]:
        """Cut a word wherever two neighbouring bytes never stand together in a token."""
        cuts = [i for i, pair in enumerate(pairwise(word), 1) if pair not in self.joined]
        return [word[a:b] for a, b in pairwise([0, *cuts, len(word)])]

    def merge(self, fragment: bytes) -> list[int]:
        """Join the neighbours whose pair ranks lowest, the leftmost first, until no pair can be joined."""
        ids = [self.of_byte[b] for b in fragment]
        if len(ids) > 300:
            return self.merge_long(ids)
        find, none = self.merges.get, 1 << 62
        ranks = [find(a << 32 | b, none) for a, b in pairwise(ids)]
        while ranks and (low := min(ranks)) < none:
            i = ranks.index(low)
            joined = ids[i] = low & 0xFFFFFFFF
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = find(ids[i - 1] << 32 | joined, none)
            if i < len(ranks):
                ranks[i] = find(joined << 32 | ids[i + 1], none)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap, so that the time for a word without breaks grows with its length only."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(rank, i, a, b) for i, (a, b) in enumerate(pairwise(ids)) if (rank := self.merges.get(a << 32 | b))]
        heapify(heap)
        while heap:
            rank, i, a, b = heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank & 0xFFFFFFFF, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (rank := self.merges.get(ids[left] << 32 | ids[right])):
                    heappush(heap, (rank, left, ids[left], ids[right]))
        return [i for i in ids if i >= 0]

    def __missing__(self, word: str) -> bytes:
        ids = [i for fragment in self.fragments(word.encode()) for i in self.merge(fragment)]
        out = np.array(ids, np.int32).tobytes()
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = out
        return out

    def encode(self, text: str) -> np.ndarray:
        parts = self.at_special.split(text) if self.at_special and any(s in text for s in self.special) else [text]
        ids = []
        for part in parts:
            if part in self.special:
                ids.append(np.int32(self.special[part]).tobytes())
            else:
                ids += map(self.__getitem__, self.words(part))
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(spec: str) -> ByteBpe:
    """One encoder per worker, whose memory of words lasts from task to task."""
    return ByteBpe(spec)


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per row: ``doc_id``, its token ``ids`` and the text ``decoded`` from them.

    ``tokenizer`` is the path of a tokenizer JSON file that the driver can read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    def run(batches):
        bpe = encoder(spec)

        def made(rows):
            names = ["doc_id", "ids", "decoded"]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), _id_lists([r[1] for r in rows]), pa.array([r[2] for r in rows], pa.string())], names=names
            )

        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = bpe.encode(text.as_py() or "")
                rows.append((doc_id, ids, bpe.decode(ids)))
                held += len(rows[-1][2])
                if held > BATCH_CHARS:
                    yield made(rows)
                    rows, held = [], 0
            if rows:
                yield made(rows)

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(documents(spark, folder), tokenizer or default_tokenizer())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

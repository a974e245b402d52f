"""Toxicity scores from a small recurrent network over overlapping windows of text.

Each word enters as the sum of its own vector and those of its character sequences, so misspelt and
unseen words still carry meaning. A gated recurrent network reads every window in both directions,
attention pools its states, and a logistic unit scores the window. Windows overlap by half and cover
the whole text; a document's score follows from its most toxic window. The network is trained in
numpy on the driver, from a bounded sample of labelled documents.

Labels belong to whole documents. The windows of a toxic document that train the network as toxic are
those with the words that best tell toxic documents from others.

Odd input: NULL text counts as empty and gets the score of an empty window; without both kinds of
labels every score is 0; repeated and NULL ids are scored row by row; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import documents, id_and_text
from carepulse.sources.tables import read_table

WINDOW = 32
STATE = 8
VECTOR = 8
CHAR_SLOTS = 4096
# Labelled documents of each kind that the network learns from, at most; picked by a hash of the id.
LEARN_FROM = 1500
STEPS = 400
DECAY = 0.01
# Different words that a word must follow to get a vector of its own.
KNOWN_FROM = 4
# Logarithm of how much likelier a word must be in toxic documents to tell them from others.
TELLING = 2.0
THRESHOLD = 0.7

_PLAIN = bytes.maketrans(b".,;:!?\"()[]", b"           ")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_PLAIN).split()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def char_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the three-byte sequences of all words, one word after another, and where each word begins."""
    joined = np.frombuffer(b"".join(b"\x01" + w + b"\x01\x01" for w in words), np.uint8).astype(np.uint32)
    padded = np.concatenate([joined, np.ones(2, np.uint32)])
    slots = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA6B) + padded[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    lengths = np.array([len(w) + 3 for w in words])
    return slots.astype(np.int64), np.cumsum(lengths) - lengths


class Network:
    """Weights of the network; ``known`` numbers the words that have vectors of their own, from 1."""

    def __init__(self, known: dict[bytes, int], evidence: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / math.sqrt(shape[0])).astype(np.float32)
        self.known = known
        own = 0.05 * rng.normal(size=(len(known) + 1, VECTOR)).astype(np.float32)
        own[1:, 0] = evidence
        own[0] = 0
        self.weights = {
            "own": own, "char": 0.02 * rng.normal(size=(CHAR_SLOTS, VECTOR)).astype(np.float32),
            "in": draw(VECTOR, 6 * STATE), "bias": np.zeros(6 * STATE, np.float32),
            "forth": draw(STATE, 3 * STATE), "back": draw(STATE, 3 * STATE),
            "look": draw(2 * STATE), "out": draw(2 * STATE), "shift": np.zeros(1, np.float32),
        }
        self.scale = (1.0, 0.0)

    def vectors(self, words: list[bytes]) -> np.ndarray:
        slots, starts = char_slots(words)
        chars = np.add.reduceat(self.weights["char"][slots], starts, axis=0) if words else np.zeros((0, VECTOR), np.float32)
        return chars + self.weights["own"][[self.known.get(w, 0) for w in words]]

    def _read(self, x: np.ndarray, u: np.ndarray, trace: list | None) -> np.ndarray:
        """All states of one direction; ``x`` is (time, window, 3 * STATE)."""
        h, states = np.zeros((x.shape[1], STATE), np.float32), np.empty((*x.shape[:2], STATE), np.float32)
        for t in range(len(x)):
            hu = h @ u
            gates = _sigmoid(x[t, :, : 2 * STATE] + hu[:, : 2 * STATE])
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(x[t, :, 2 * STATE :] + reset * hu[:, 2 * STATE :])
            if trace is not None:
                trace.append((h, hu, keep, reset, new))
            h = states[t] = new + keep * (h - new)
        return states

    def forward(self, x: np.ndarray, real: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Logits of windows; ``x`` holds their words' inputs (time, window, 6 * STATE), ``real`` marks words."""
        w, cut = self.weights, 3 * STATE
        steps = ([], []) if trace is not None else (None, None)
        forth = self._read(x[:, :, :cut], w["forth"], steps[0])
        back = self._read(x[::-1, :, cut:], w["back"], steps[1])[::-1]
        states = np.concatenate([forth, back], axis=2)
        looks = np.where(real, states @ w["look"], np.float32(-1e9))
        looks = np.exp(looks - looks.max(axis=0))
        share = looks / looks.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", share, states)
        if trace is not None:
            trace |= {"steps": steps, "states": states, "share": share, "pooled": pooled}
        return pooled @ w["out"] + w["shift"][0]

    def _unread(self, d_states: np.ndarray, u: np.ndarray, steps: list) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of one direction's inputs and recurrent weights."""
        dx, du, dh = np.empty((*d_states.shape[:2], 3 * STATE), np.float32), np.zeros_like(u), 0
        for t in range(len(steps) - 1, -1, -1):
            h, hu, keep, reset, new = steps[t]
            dh = dh + d_states[t]
            d_new = dh * (1 - keep) * (1 - new * new)
            d_keep = dh * (h - new) * keep * (1 - keep)
            d_reset = d_new * hu[:, 2 * STATE :] * reset * (1 - reset)
            dx[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
            d_hu = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            du += h.T @ d_hu
            dh = dh * keep + d_hu @ u.T
        return dx, du

    def gradients(self, windows: np.ndarray, words: list[bytes], labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss and its gradients; ``windows`` (time, window) index ``words``, -1 where there is none."""
        w, trace, cut = self.weights, {}, 3 * STATE
        vectors, real = self.vectors(words), windows >= 0
        entering = np.where(real[..., None], vectors[windows], 0).astype(np.float32)
        logits = self.forward(entering @ w["in"] + w["bias"], real, trace)
        states, share, pooled = trace["states"], trace["share"], trace["pooled"]
        d = (_sigmoid(logits) - labels) / len(labels)
        d_pooled = d[:, None] * w["out"]
        d_share = np.einsum("tbs,bs->tb", states, d_pooled)
        d_looks = share * (d_share - (share * d_share).sum(axis=0))
        d_states = share[..., None] * d_pooled + d_looks[..., None] * w["look"]
        dx1, d_forth = self._unread(d_states[..., :STATE], w["forth"], trace["steps"][0])
        dx2, d_back = self._unread(d_states[::-1, :, STATE:], w["back"], trace["steps"][1])
        dx = np.concatenate([dx1, dx2[::-1]], axis=2)
        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, windows[real], (dx @ w["in"].T)[real])
        slots, starts = char_slots(words)
        d_char, d_own = np.zeros_like(w["char"]), np.zeros_like(w["own"])
        np.add.at(d_char, slots, np.repeat(d_vectors, np.diff(starts, append=len(slots)), axis=0))
        np.add.at(d_own, [self.known.get(x, 0) for x in words], d_vectors)
        d_own[0] = 0
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        return loss, {
            "own": d_own, "char": d_char, "in": np.einsum("tbv,tbg->vg", entering, dx), "bias": dx.sum(axis=(0, 1)),
            "forth": d_forth, "back": d_back, "look": np.einsum("tb,tbs->s", d_looks, states), "out": d @ pooled, "shift": d.sum(keepdims=True),
        }


class Scorer(dict):
    """Scores texts; as a dict, the row in ``inputs`` of every word seen so far. Row 0 is for no word."""

    LIMIT = 300_000

    def __init__(self, network: Network):
        super().__init__()
        self.network, self.new = network, []
        self.inputs = network.weights["bias"][None].copy()

    def __missing__(self, word: bytes) -> int:
        self[word] = row = len(self) + 1
        self.new.append(word)
        return row

    def logits(self, texts: list[list[bytes]]) -> np.ndarray:
        """The highest window logit of each text. Windows begin every half window until the text is covered."""
        if len(self) > self.LIMIT:
            self.clear()
            self.inputs = self.inputs[:1]
        lengths = np.array([len(t) for t in texts], np.int64)
        rows = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
        if self.new:
            w = self.network.weights
            fresh = self.network.vectors(self.new) @ w["in"] + w["bias"]
            self.inputs, self.new = np.concatenate([self.inputs, fresh]), []
        step = WINDOW // 2
        counts = np.maximum(1, -(-lengths // step) - 1)
        first = np.cumsum(counts) - counts
        offset = (np.arange(counts.sum()) - np.repeat(first, counts)) * step
        at = offset + np.arange(WINDOW)[:, None]
        real = at < np.repeat(lengths, counts)
        rows = np.append(rows, 0)
        windows = np.where(real, rows[np.where(real, at + np.repeat(np.cumsum(lengths) - lengths, counts), -1)], 0)
        out = [self.network.forward(self.inputs[windows[:, i : i + 2048]], real[:, i : i + 2048]) for i in range(0, windows.shape[1], 2048)]
        return np.maximum.reduceat(np.concatenate(out), first)


def train(rows: list[tuple[int, str]], steps: int = STEPS, seed: int = 5) -> Network | None:
    """Learn from (label, text) pairs; None if either label is missing."""
    every = {label: [words_of(text) for x, text in rows if x == label] for label in (0, 1)}
    if not every[0] or not every[1]:
        return None
    # Every fifth document only serves to set the scale of the scores, if there are enough.
    texts = {label: [t for i, t in enumerate(own) if i % 5 or len(own) < 5] for label, own in every.items()}
    # A word counts once for each word that it follows, so copies of one text are no further evidence.
    found = {label: Counter(word for word, _ in {pair for t in own for pair in zip(t, [b"", *t], strict=False)}) for label, own in texts.items()}
    odds = lambda label, word: (found[label][word] + 0.5) / (len(texts[label]) + 1)
    weight = {word: math.log(odds(1, word) / odds(0, word)) for word, n in (found[0] + found[1]).items() if n >= KNOWN_FROM}
    network = Network({word: i for i, word in enumerate(weight, 1)}, np.array([*weight.values()], np.float32) / 4, seed)

    rng = np.random.default_rng(seed)
    toxic, clean = [], []
    # Some labels come without a telling word; they teach nothing as long as there are others.
    telling = [t for t in texts[1] if max((weight.get(word, 0) for word in t), default=0) > TELLING]
    for text in telling or texts[1]:
        best = max(range(len(text)), key=lambda i: weight.get(text[i], 0), default=0)
        # The same word at several places of the window, so that no place is learned.
        toxic += [text[max(0, best - int(back)) :][:WINDOW] for back in rng.integers(0, WINDOW, 4)]
    for text in texts[0]:
        worst = max(range(len(text)), key=lambda i: weight.get(text[i], 0), default=0)
        clean += [text[max(0, int(i)) :][:WINDOW] for i in [worst - int(rng.integers(0, WINDOW)), *rng.integers(0, len(text) + 1, 3)]]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    for step in range(1, steps + 1):
        picked = [x[i] for x in (toxic, clean) for i in rng.integers(0, len(x), 64)]
        words = sorted(set(chain.from_iterable(picked)))
        number = {word: i for i, word in enumerate(words)}
        windows = np.full((WINDOW, len(picked)), -1)
        for column, window in enumerate(picked):
            windows[: len(window), column] = [number[word] for word in window]
        labels = np.repeat(np.array([1, 0], np.float32), 64)
        _, gradient = network.gradients(windows, words, labels)
        for k, (mean, square) in moments.items():
            mean += 0.1 * (gradient[k] - mean)
            square += 0.01 * (gradient[k] ** 2 - square)
            network.weights[k] -= 0.01 * DECAY * network.weights[k] + 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    # Long texts have more windows, so the highest logits are put on the scale of document labels.
    unseen = {label: own[::5] for label, own in every.items()}
    highest = Scorer(network).logits([*unseen[0], *unseen[1]])
    network.scale = _logistic(highest, np.repeat([0.0, 1.0], [len(unseen[0]), len(unseen[1])]))
    return network


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through (x, y), by Newton's method with a weak pull to slope 1."""
    both = np.stack([x, np.ones_like(x)], axis=1).astype(np.float64)
    at = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(both @ at, -30, 30)))
        slope = both.T @ (p - y) + 0.1 * (at - [1.0, 0.0])
        at = at - np.linalg.solve((both * (p * (1 - p))[:, None]).T @ both + 0.1 * np.eye(2), slope).clip(-2, 2)
    return max(0.05, float(at[0])), float(at[1])


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """Per row: ``doc_id`` and ``score`` from 0 to 1."""

    def run(batches):
        scorer = network and Scorer(network)
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            if scorer is not None:
                texts = [words_of(x.as_py()) for x in batch.column("text")]
                for i in range(0, len(texts), 100):
                    slope, shift = network.scale
                    scores[i : i + 100] = _sigmoid(slope * scorer.logits(texts[i : i + 100]).astype(np.float64) + shift)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by their ids, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_from(docs: DataFrame, labels: DataFrame, limit: int = LEARN_FROM) -> Network | None:
    """Train on at most ``limit`` documents of each kind, those whose ids hash lowest."""
    marked = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic", F.xxhash64("doc_id").alias("hash")).distinct()
    picked = [marked.where(F.col("toxic") == x).orderBy("hash", "doc_id").limit(limit) for x in (0, 1)]
    rows = id_and_text(docs).join(picked[0].union(picked[1]), "doc_id").select("toxic", "text", "hash").collect()
    return train([(r.toxic, r.text) for r in sorted(rows, key=lambda r: (r.hash, r.text or ""))])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    labels = read_table(spark, folder, "labels")
    network = learn_from(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, network: Network | None) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    gone = score(docs, network).where(F.col("score") >= THRESHOLD).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")

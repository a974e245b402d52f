"""Gradients against differences, windows against one pass per window, and held-out accuracy.

The rude words are common mild insults, planted in made-up texts.
"""

import random

import numpy as np

from carepulse.llm import toxicity as tx

RNG = random.Random(2)
RUDE = "idiot moron scum trash".split()
WORDS = ["".join(RNG.choice("abdehilmnorstu") for _ in range(RNG.randrange(2, 8))) for _ in range(400)]


def made_up(n, offset=0):
    rows = []
    for i in range(n):
        text = [RNG.choice(WORDS) for _ in range(RNG.randrange(5, 200))]
        if i % 2:
            for _ in range(2):
                text.insert(RNG.randrange(len(text)), RNG.choice(RUDE))
        rows.append((offset + i, i % 2, " ".join(text)))
    return rows


NETWORK = tx.train([(label, text) for _, label, text in made_up(240)])


def test_gradients():
    network = tx.Network({b"ab": 1, b"c": 2}, np.array([0.5, -0.5], np.float32))
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    words, labels = [b"ab", b"c", b"unseen"], np.array([1.0, 0.0])
    windows = np.array([[0, 1], [2, 1], [1, -1]])
    _, gradients = network.gradients(windows, words, labels)
    rng = np.random.default_rng(0)
    for name, weight in network.weights.items():
        direction = rng.normal(size=weight.shape) * (gradients[name] != 0)
        losses = []
        for step in (1e-3, -1e-3):
            network.weights[name] = weight + step * direction
            losses.append(network.gradients(windows, words, labels)[0])
        network.weights[name] = weight
        assert abs((losses[0] - losses[1]) / 2e-3 - (gradients[name] * direction).sum()) < 2e-3, name


def test_all_windows_are_scored():
    scorer, texts = tx.Scorer(NETWORK), [tx.words_of(text) for _, _, text in made_up(12)] + [[], [b"moron"]]
    step = tx.WINDOW // 2
    together = scorer.logits(texts)
    for text, logit in zip(texts, together, strict=True):
        parts = [text[i : i + tx.WINDOW] for i in range(0, max(1, len(text) - step), step)]
        assert sum(len(p) for p in parts) >= len(text)
        assert abs(max(scorer.logits([part])[0] for part in parts) - logit) < 1e-3


def test_documents(spark):
    unseen = made_up(200, offset=1000)
    rows = [(i, text) for i, _, text in unseen] + [(1, None), (2, ""), (None, "x"), (3, "calm words " * 40_000 + "idiot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS score")
    found = {r.doc_id: r.score for r in tx.score(docs, NETWORK).collect()}
    right = sum((found[i] >= tx.THRESHOLD) == bool(label) for i, label, _ in unseen)
    assert right >= 190
    assert found[1] == found[2] < 0.7 and all(0 <= x <= 1 for x in found.values())
    kept = tx.drop_toxic(docs, NETWORK)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in found.items() if x < tx.THRESHOLD}
    assert tx.score(docs.limit(0), NETWORK).count() == 0


def test_learning_needs_both_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    assert tx.learn_from(docs, labels) is None
    assert {r.score for r in tx.score(docs, None).collect()} == {0.0}

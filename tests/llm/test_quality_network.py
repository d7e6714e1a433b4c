"""The byte network: slopes against finite differences, chunk cover, held-out accuracy."""

from __future__ import annotations

import random

import numpy as np

from keystate.llm import quality_network as network

SMALL = network.NetworkSettings(filters=8, steps=250, docs_per_label=300)


def prose(rng):
    words = [a + b for a in ("ran", "tel", "mos", "vir", "dol", "é") for b in ("ing", "ed", "er", "s", "ly", "um")]
    return " ".join(rng.choice(words) for _ in range(rng.randint(20, 150)))


def junk(rng):  # made up for the test
    return " ".join(w for w in prose(rng).split()[:8] for _ in range(20)) if rng.random() < 0.5 else prose(rng).upper().replace(" ", "!! ")


def test_chunks_cover_the_whole_text():
    rng = random.Random(1)
    for n in [0, 1, 255, 256, 257, 480, 481, 5000, 100_001]:
        raw = bytes(rng.randrange(1, 256) for _ in range(n))
        chunks, filled = network.chunks_of(raw)
        read = bytearray(n)
        starts = [0] if n <= network.CHUNK else [min(i * network.STEP, n - network.CHUNK) for i in range(len(chunks))]
        for start, chunk, f in zip(starts, chunks, filled):
            read[start : start + f] = chunk[:f].tobytes()
        assert bytes(read) == raw


def test_slopes_equal_finite_differences():
    rng = random.Random(2)
    documents = [network.chunks_of(make(rng).encode()) for make in (prose, junk, prose, junk)]
    labels = np.array([1, 0, 1, 0])
    weights = network.fit(documents, labels, network.NetworkSettings(filters=4, steps=3))

    def loss(w):
        chances = network.score([None], w)  # shape check of the scoring path
        assert chances.shape == (1,)
        total = 0
        for (chunks, filled), y in zip(documents, labels):
            best = np.concatenate([a.max(axis=1) for a in network._answers(network._tables(w), chunks, filled)])
            p = network._sigmoid(network._verdicts(w, best, filled)[2].mean())
            total -= np.log(p if y else 1 - p) / len(labels)
        return total

    slopes = network._slopes(weights, documents, labels)
    for name in ("out", "hidden", "bias", "out_bias", "hidden_bias"):
        for i in range(min(4, weights[name].size)):
            moved = []
            for step in (1e-4, -1e-4):
                w = {k: v.copy() for k, v in weights.items()}
                w[name].flat[i] += step
                moved.append(loss(w))
            assert abs((moved[0] - moved[1]) / 2e-4 - slopes[name].flat[i]) < 1e-3, name


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(3)
    rows = [(i, junk(rng) if i % 4 == 0 else prose(rng), int(i % 4 != 0), "clash") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, score string")
    weights = network.train_network(spark, docs, docs.where("doc_id < 400"), SMALL)
    scored = docs.where("doc_id >= 400").select("label", network.text_quality(spark, docs["text"], weights).alias("p")).collect()
    assert sum((r.p >= network.GOOD) == (r.label == 1) for r in scored) >= 0.97 * len(scored)
    long = "".join(prose(rng) + ". " for _ in range(2000))
    odd = spark.createDataFrame([(None,), ("",), ("a",), (long,), (long,)], "text string")
    chances = [r.p for r in odd.select(network.text_quality(spark, odd["text"], weights).alias("p")).collect()]
    assert all(0 <= p <= 1 for p in chances) and chances[0] == chances[1] and chances[3] == chances[4] > network.GOOD


def test_without_labels_of_both_kinds_texts_still_get_a_score(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, label int")
    one_label = spark.createDataFrame([(1, "a", 1), (2, None, 1), (None, "b", 0), (3, "c", None)], "doc_id long, text string, label int")
    for labelled in (empty, one_label):
        weights = network.train_network(spark, labelled, labelled, SMALL)
        assert 0 <= network.score(["text"], weights)[0] <= 1
    assert len(network.score([], weights)) == 0

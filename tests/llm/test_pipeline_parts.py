"""What the operators do to a corpus when they filter, mask, mix and encode it (rows made up for the test)."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np

from keystate.llm import jaccard_join, mixing, personal_data, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_toxic_documents_go_and_all_others_stay(spark):
    # The first category is certain of every document; only the last one decides.
    weights = (np.array([0.0, 9.0]), np.array([20.0, 0.0, -10.0]))
    model = toxicity.ChainModel(("any", "toxic"), {"grum": 0}, weights, (0.5, 0.5))
    docs = table(spark, ["a grumbleface here", "a kind text", None, "", "no-break grumble", "a kind text"])
    assert sorted(r.doc_id for r in toxicity.without_toxic(spark, docs, model).collect()) == [1, 2, 3, 4, 5]


def test_one_document_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    base = " ".join(words)
    near = " ".join(words[:58] + ["x", "y"])
    far = " ".join(words[:30] + [f"z{i}" for i in range(30)])
    docs = table(spark, [far, base, near, base, None, "", None, "short", "short"])
    docs = docs.union(docs.where("doc_id = 1"))
    kept = jaccard_join.one_of_each_group(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 6, 7]


def test_near_copies_are_compared_in_few_regions(spark, monkeypatch):
    """Pivots cannot part near copies of one text; dealing them to all pivots again and again multiplies them."""
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        words = [f"w{i}" for i in range(120)]
        words[rng.randrange(120)] = "other"
        texts.append(" ".join(words))
    compared = []
    join = jaccard_join._join_regions

    def counted(members, settings):
        compared.append(members.count())
        return join(members, settings)

    monkeypatch.setattr(jaccard_join, "_join_regions", counted)
    settings = replace(jaccard_join.JoinSettings(), leaf_docs=20)
    assert [r.doc_id for r in jaccard_join.one_of_each_group(spark, table(spark, texts), settings).collect()] == [0]
    assert sum(compared) <= 60 * 6  # six chunks, each of which meets every other


def test_near_copies_are_counted_together(monkeypatch):
    """Copies that are too far from each other to link take no pass over the whole region each."""
    rng = np.random.default_rng(5)
    text = np.arange(400)
    sets = [np.union1d(text[rng.random(400) > rng.choice([0.02, 0.1])], rng.integers(400, 3000, 8)).astype(np.uint64) for _ in range(300)]
    passes = []
    monkeypatch.setattr(jaccard_join.Sets, "shared", lambda *args, call=jaccard_join.Sets.shared: passes.append(1) or call(*args))
    found = jaccard_join.linked_groups(sets, 90)
    assert len(passes) == 1
    held = np.array([np.isin(np.arange(3000), s) for s in sets], dtype=int)
    common, size = held @ held.T, held.sum(axis=1)
    reached = linked = 100 * common >= 90 * (size[:, None] + size - common)
    while ((further := reached @ linked) != reached).any():
        reached = further
    assert ((found[:, None] == found) == reached).all() and 1 < len(set(found)) < 300


def test_masked_texts_keep_everything_else(spark):
    none = personal_data.SpanClassifier(-30.0, {})
    docs = table(spark, ["é me@x.org, +1 (988) 555-2485 and 10.0.0.1!", None, "", "nothing here"])
    masked = [r.t for r in docs.orderBy("doc_id").select(personal_data.redact(docs["text"], none).alias("t")).collect()]
    assert masked == ["é <EMAIL>, <PHONE> and <IP>!", None, "", "nothing here"]


def test_mixed_order_follows_the_weights_throughout(spark):
    docs = spark.createDataFrame([(i, "w " * 20, "big" if i % 10 else "small") for i in range(3000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(spark, docs, mixing.MixingGoal(block_tokens=400)).orderBy("slot", "source", "block", "place").toPandas()
    share = (mixed["source"] == "small").mean()
    for part in np.array_split(mixed["source"].to_numpy(), 4):
        assert abs((part == "small").mean() - share) < 0.5 * share

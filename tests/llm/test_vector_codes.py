"""Vector codes and codebooks against a loop over all entries."""

from __future__ import annotations

import math
import random

import numpy as np

from keystate.llm.vector_codes import CodeSettings, encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code int, whole string"


def brute_force(rows, s: CodeSettings):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = -(-max(len(v) for _, v in kept) // s.parts)
    whole = [[math.floor(s.scale * np.float32(x)) for x in v] + [0] * (s.parts * width - len(v)) for _, v in kept]
    parts = [[tuple(v[p * width : (p + 1) * width]) for p in range(s.parts)] for v in whole]
    books = [[v[p] for v in parts[: s.entries]] for p in range(s.parts)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(s.rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in parts:
                groups.setdefault(near(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(groups[k]) for c in zip(*groups[k])) if k in groups else e for k, e in enumerate(book)]
    found = [[near(v[p], books[p]) for p in range(s.parts)] for v in parts]
    codes = [(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, found)]
    return sorted(codes), books


def check(spark, vectors, settings):
    rows = [(i, v, i % 2, 0, "clash") for i, v in vectors]
    codes, books = encode_vectors(spark, spark.createDataFrame(rows, SCHEMA), settings, keep=("label",))
    wanted, wanted_books = brute_force(vectors, settings)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == wanted
    assert [[tuple(e) for e in book] for book in books.tolist()] == wanted_books


def test_codes_equal_brute_force(spark):
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(5)]
    vectors = [(i, [x + rng.choice((0, 0, 0.01, -0.1)) for x in rng.choice(centres)]) for i in range(300)]
    vectors += [(400 + i, centres[0]) for i in range(150)]  # one vector a third of the time
    vectors += [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [0.5] * 7 + [None])]
    check(spark, vectors, CodeSettings(parts=4, entries=6))


def test_few_short_and_repeated_vectors(spark):
    check(spark, [(3, [0.1, -0.2, 0.3]), (1, [0.5]), (2, []), (1, [0.5])], CodeSettings(parts=2, entries=64))


def test_table_without_complete_vectors(spark):
    for rows in ([], [(1, None, 1, 0, "")]):
        codes, books = encode_vectors(spark, spark.createDataFrame(rows, SCHEMA))
        assert codes.count() == 0 and books.size == 0

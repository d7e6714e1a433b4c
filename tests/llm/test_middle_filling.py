"""Rearranged documents against plain string slicing, and their exact restoration."""

from __future__ import annotations

import hashlib
import random

from keystate.llm.middle_filling import MARKERS, rearrange_documents, restored_text

# Made up for the test: texts that hold markers, parts of markers and characters of several bytes.
PARTS = ["a", "é", "漢", "🎉", "<", "P>", "<P", "<S>", "<M", ">", " ", "\n", "word "]


def expected(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in MARKERS) or h3 % 100 >= 90:
        return "plain", None, None, text
    low, high = sorted(x % (len(text) + 1) for x in (h1, h2))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rearranged_and_restored(spark):
    rng = random.Random(11)
    texts = [None, "", "x", "<P>", "word " * 60_000]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(500)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", "clash", 1), (7, texts[7], "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    done = rearrange_documents(spark, docs)
    got = done.select("*", restored_text(spark).alias("restored"), restored_text(spark, digest=True).alias("digest")).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    text_of = {r[0]: r[1] or "" for r in rows}
    for r in got:
        text = text_of[r.doc_id]
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)
        assert r.restored == text and r.n == len(text)
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.digest == hashlib.sha256(text.encode()).hexdigest()
    assert rearrange_documents(spark, docs.limit(0)).count() == 0

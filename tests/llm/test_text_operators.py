"""Text operators against brute force, exact round trips and held-out accuracy, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

from keystate.llm import bpe, jaccard_join, line_quality, mixing, personal_data, repeated_passages, toxicity, url_filters
from keystate.llm.fingerprints import compare, digest
from keystate.llm.html_extract import leaf_blocks, train_page_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, node string, ids string"
LONG = "word " * 20_000 + "x" * 50_000


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", 1, "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "a", "a", "é" * 9, LONG, "one two three four five six seven eight nine ten eleven."]


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = table(spark, ODD)
    return docs.union(docs.limit(1)).union(spark.createDataFrame([(None,) * 8], SCHEMA))


def test_jaccard_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    bases = [[rng.choice(words) for _ in range(n)] for n in (1, 3, 8, 12, 30, 60, 150)]
    texts = [None, "", "a", "A"]
    for _ in range(150):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 2, 5])):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(" ".join(text))

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    small_regions = jaccard_join.JoinSettings(words=3, percent=90, leaf_docs=20, pivots=3, levels=1)
    rows = jaccard_join.similar_documents(spark, table(spark, texts), small_regions).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_only_regions_that_pivots_can_part_are_divided(spark):
    rng = random.Random(5)
    near = [[*range(rng.randrange(3), 200)] for _ in range(60)]  # all within reach of each other
    apart = [[*range(1000 * (i % 6) + i // 6, 1000 * (i % 6) + 200)] for i in range(60)]  # six unlike groups
    rows = [(i, region, s, len(s)) for region, sets in (("near", near), ("apart", apart)) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "node long, region string, shingles array<long>, size int")
    settings = jaccard_join.JoinSettings(words=3, percent=90, leaf_docs=20)
    weights = jaccard_join._weights(members, settings)
    dealt = jaccard_join._deal(members, weights, settings)
    assert [r.region for r in jaccard_join._parted(dealt, weights).collect()] == ["apart"]


def test_pairs_at_the_threshold_link_at_every_size(spark):
    """Two windows of one word sequence: exactly as similar as needed, or one shingle short of it."""
    rng = random.Random(5)
    common = " ".join(f"c{i}" for i in range(60))  # a passage that many unrelated documents share
    texts, linked = [], []
    for size in (10, 40, 400, 4000):
        for extra in (0, 1):
            for _ in range(12):
                words = [f"w{rng.getrandbits(60)}" for _ in range(size + 4)]
                differ = size * 20 // 100 + extra
                cut = rng.randint(0, differ)
                texts += [" ".join(words[cut:]), " ".join(words[: len(words) - differ + cut])]
                linked.append(not extra)
    unrelated = [f"{common} " + " ".join(f"u{rng.getrandbits(60)}" for _ in range(40)) for _ in range(300)]
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(spark, table(spark, texts + unrelated)).collect()}
    assert [found[2 * i] == found[2 * i + 1] for i in range(len(linked))] == linked
    assert all(found[i] == i for i in range(len(texts), len(texts) + len(unrelated)))


def test_bpe_equals_the_tokenizers_library_and_decodes_exactly():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs, ours = tokenizers.Tokenizer.from_file(path), bpe.ByteBpe(open(path, encoding="utf-8").read())
    rng = random.Random(1)
    parts = ["a", "the ", " ", "  ", "\n", "'s", "é", "漢", "½", "\x85", "　", "🎉", "<|endoftext|>", "12", "don't", "aaaa" * 40]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        ids = ours.encode(text)
        assert ids.tolist() == theirs.encode(text, add_special_tokens=False).ids
        assert ours.decode(ids) == text


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["+", "1", "255", "256", ".", "@", "a", "b-c", "com", " ", "-", "(", ")", "é", "\n", "4111 1111 1111 1111", "+1 (988) 555-2485", "x@y.z"]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(400))]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        doubled = [int(c) * 2 if i % 2 else int(c) for i, c in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn(digits)
        return kind != "phone" or 9 <= len(digits) <= 15

    found = personal_data.span_digests(personal_data.find_personal_data(spark, table(spark, texts))).collect()
    for row in found:
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, p) in enumerate(patterns.items())
            for m in re.finditer(p, texts[row.doc_id] or "")
            if valid(kind, m.group())
        ]
        expected = ",".join(s for *_, s in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), texts[row.doc_id]


def test_personal_data_in_very_long_texts(spark):
    """Made-up addresses, codes and digits: the time must not grow with the square of the length."""
    n = 30_000
    texts = {
        "<EMAIL>": " é ".join(f"user{i}@example.org" for i in range(n)),
        "<SECRET>": " ".join(f"password=Ab{i}Cd99xyz" for i in range(n)),
        "": "7" * 1_000_000,
    }
    docs = table(spark, texts.values())
    classifier = personal_data.SpanClassifier(5.0, {"digits:4": -10.0})
    found = personal_data.find_personal_data(spark, docs, classifier=classifier)
    rows = {r.doc_id: r for r in found.join(docs.select("doc_id", personal_data.redact(docs["text"], classifier).alias("masked")), "doc_id").collect()}
    for i, (mark, text) in enumerate(texts.items()):
        assert all(text[s.start : s.end] == s.value for s in rows[i].spans)
        assert len(rows[i].spans) == rows[i].masked.count(mark or "<") == (n if mark else 0)
    assert rows[0].masked == " é ".join(["<EMAIL>"] * n)


def test_quality_counts(spark):
    texts = ["a b c d e f a b c d e g", "x # y\nx # y\n\n", "Good words stand in this line here and now again.\nmenu | home | about | news"]
    rows = {r.doc_id: r for r in line_quality.judge_documents(table(spark, texts)).collect()}
    assert (rows[0].n_repeat_words, rows[0].base_failed) == (10, True)
    assert (rows[1].n_dup_lines, rows[1].n_symbols, rows[1].word_chars) == (1, 2, 6)
    assert rows[2].kept and rows[2].cleaned == texts[2].split("\n")[0]


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(12)
    pieces = ["a", "b", "c#", "é", "$", "d", "\n", "\n", " ", "\t", "\u00a0", "e\r"]
    texts = [" ".join(rng.choice(pieces[: rng.choice([3, 6, 12])]) for _ in range(rng.choice([0, 4, 9, 30, 120]))) for _ in range(150)]
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)
    for r in line_quality.judge_documents(table(spark, texts)).collect():
        text, w = texts[r.doc_id], words(texts[r.doc_id])
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        repeated = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.base_failed and r.kept)


def test_boilerplate_lines_in_four_languages(spark):
    body = "Diese Zeile hat genug Text und sie bleibt in jedem Fall stehen, denn sie sagt etwas."
    notices = ["All rights reserved.", "Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados."]
    rows = line_quality.judge_documents(table(spark, [f"{body}\n{notice}" for notice in notices])).collect()
    assert [r.cleaned for r in rows] == [body] * 4 and all(r.kept for r in rows)


def test_repeated_passages_keep_the_earliest(spark):
    passage = "This passage of many words stands in two texts. It has a second sentence of some length."
    texts = [f"First text here.\n{passage}", f"{passage}\nA text of its own with other words.", None]
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(spark, table(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[0].n_removed == 0 and rows[2].text is None
    assert rows[1].text == "A text of its own with other words."
    assert [(s.start, s.end) for s in rows[1].removed] == [(0, len(passage) + 1)]


def test_short_sentences_and_lines_repeat_too(spark):
    # Made up for the test.
    texts = [
        "In. In. In. In. In. In.\n\nAll rights reserved.\nWORD!! WORD!! Is it? It is. Go on then.",
        "In. In. In. In. In. In.\n\nAll rights reserved.\nWORD!! WORD!! Is it? It is. Go on then.",
        "My title\nall  rights reserved.\nHe said: Is it? It is. Go on then. No.",
        "Yes.",
        "Yes.",
        "It is. Not so here, as all can see. Go on then.",
    ]
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(spark, table(spark, texts)).collect()}
    assert [rows[i].text for i in range(6)] == ["In. In. In. In. In. In.\n\n" + texts[0].split("\n\n")[1], "", "My title\nHe said: Is it? No.", "Yes.", "", texts[5]]
    assert [(s.start, s.end) for s in rows[1].removed] == [(0, len(texts[1]))] and rows[1].n_removed == len(texts[1])


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(7)
    words = [a + b for a in ("ran", "tel", "mos", "vir", "dol") for b in ("ing", "ed", "er", "s", "ly", "um")]
    rude = ["grumbleface", "nastybrain"]  # made up for the test
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        rows.append((i, " ".join(rng.choice(words) for _ in range(30)) + (" " + rng.choice(rude) if bad else ""), int(bad), int(bad and i % 8 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int, severe int")
    model = toxicity.train_chain(spark, data.where("doc_id < 400"), ("severe", "toxic"))
    scored = toxicity.score_documents(spark, data.where("doc_id >= 400"), model).collect()
    assert sum(r.toxic == (r.doc_id % 4 == 0) for r in scored) >= 0.98 * len(scored)


def test_mixing_drops_nothing_and_respects_the_limit(spark):
    docs = spark.createDataFrame([(i, "w " * 20, "big" if i % 10 else "small") for i in range(2000)], "doc_id long, text string, source string")
    goal = mixing.MixingGoal(entropy_share=1.0, max_repeats=3.0, block_tokens=500)
    mixed = mixing.mix_sources(spark, docs, goal).toPandas()
    copies = mixed.groupby("source")["doc_id"].agg(["size", "nunique"])
    assert copies["nunique"].to_dict() == {"big": 1800, "small": 200}
    assert copies.loc["big", "size"] == 1800 and 500 < copies.loc["small", "size"] <= 600
    assert mixed.groupby("doc_id").size().max() <= 3


def test_url_rules(spark):
    urls = ["https://A.Example.org/es/1", "http://example.org/en/12?x", "http://x.com/fr/#a", "http://win-casino.net", "http://forg/x", None, "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(spark, pages).orderBy("page_id").collect()]
    assert got == [
        ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("x.com", "/fr/", "com/fr/", "allow"),
        ("win-casino.net", "", None, "block"),
        ("forg", "/x", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_hosts_are_blocked_by_whole_names(spark):
    blocked = ["casino.net", "www.casino.net/a/b", "my-bets.net/", "adult.site.net", "shop.casino", "betting-tips.net"]
    allowed = ["alphabets.com", "tibetsupport.net", "antispam.net", "adulteducation.net", "adult-education.net/x", "a.net/casino", "a.net/x.casino.y"]
    pages = spark.createDataFrame([(i, f"http://{u}") for i, u in enumerate(blocked + allowed)], "page_id long, url string")
    verdicts = [r.verdict for r in url_filters.judge_urls(spark, pages).orderBy("page_id").collect()]
    assert verdicts == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_glob_automaton_equals_regular_expressions():
    rng = random.Random(4)
    word = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    globs = [word("aab/.?*", rng.randint(1, 9)) for _ in range(60)]
    texts = ["", "é", *(word("ab/.", rng.randint(0, 12)) for _ in range(400))]
    parts = {"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}
    patterns = [re.compile("".join(parts.get(t) or re.escape(t) for t in re.findall(r"\*\*|.", g))) for g in globs]
    want = [next((i for i, p in enumerate(patterns) if p.fullmatch(t)), -1) for t in texts[2:]]
    assert url_filters.GlobAutomaton(globs).first_match(texts)[2:].tolist() == want


def test_short_texts_are_fingerprinted_like_long_ones():
    import pandas as pd

    near, far = compare(pd.Series([digest("hello worl")] * 2), pd.Series([digest("hello world!"), digest("quite other")]))
    assert near > far and len({len(digest(t)) for t in (None, "", "a", "é" * 5, LONG)}) == 1


def test_fingerprints_follow_the_share_of_change():
    import pandas as pd

    rng = random.Random(2)
    text = lambda: "".join(rng.choice("abcdefghij klmnop") for _ in range(3000))
    a, b = text(), text()
    near, far = compare(pd.Series([digest(a)] * 2), pd.Series([digest(a[:2400] + b[:600]), digest(b)]))
    assert near > far + 0.2 and digest(None) == digest("") and compare(pd.Series([digest(a)]), pd.Series([digest(a)]))[0] == 1


def test_main_text_of_pages():
    page = lambda i: (f'<nav><a href="/">Home {i}</a></nav><article><h1>Title {i}</h1><p>Some text {i} &amp; more.</article><footer>Imprint {i}</footer>', [f"Title {i}", f"Some text {i} & more."])
    model = train_page_model([page(i) for i in range(30)])
    assert model.main_text(page(99)[0]) == "Title 99\n\nSome text 99 & more."
    assert model.main_text(None) == model.main_text("") == model.main_text("<script>var a</script>") == ""


@pytest.mark.parametrize("tag", ["div", "font", "p", "li", "ul", "a"])
def test_unclosed_tags_take_time_in_proportion(tag):
    n = 50_000
    started = time.monotonic()
    leaves = leaf_blocks("".join(f"<{tag}>x" for _ in range(n)) + f"</b></{tag}>")
    assert "".join(x.text for x in leaves).count("x") == n and time.monotonic() - started < 10


def test_odd_rows_and_empty_tables(spark, odd_docs):
    vocabulary = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    chain = toxicity.ChainModel(("toxic",), {}, (np.zeros(1),), (0.6,))
    operators = [
        lambda d: jaccard_join.similar_documents(spark, d),
        lambda d: bpe.encode_documents(d, vocabulary),
        lambda d: personal_data.find_personal_data(spark, d),
        line_quality.judge_documents,
        lambda d: repeated_passages.remove_repeats(spark, d),
        lambda d: toxicity.score_documents(spark, d, chain),
        lambda d: mixing.mix_sources(spark, d, mixing.MixingGoal(max_repeats=1.0)),
    ]
    n = odd_docs.count()
    for place, operator in enumerate(operators):
        assert (place, operator(odd_docs).count()) == (place, n)
        assert (place, operator(odd_docs.limit(0)).count()) == (place, 0)

"""Personal data in texts, found by weak supervision.

Fixed patterns find e-mail and IP addresses, card and phone numbers.  Other spans that
could be private (keys, passwords, account codes) are candidates on which labelers vote:
patterns, gazetteers of credential names and prefixes, and words of the context.
Expectation-maximisation over the counts of vote combinations estimates how reliable each
labeler is; the resulting probabilities train a span classifier on the form of a
candidate, which decides about every candidate of the corpus.

Only built-in functions run on the executors.  The driver sees at most one count per vote
combination and one per form feature, both limited by the number of labelers and features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.llm.expressions import let, scan
from keystate.session import work_root

#: Span kinds in order; the patterns are possessive, so no text makes them backtrack.
KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = "secret"
_TOKEN = r"A-Za-z0-9_=+/.:-"
CANDIDATE = rf"(?<![{_TOKEN}])(?=[A-Za-z_=+/.:-]*+[0-9]|AKIA|ASIA)[{_TOKEN}]{{3,}}+"
#: Punctuation at the end of a candidate, and a digit before a letter before a digit: each read in one pass.
TRAILING = r"(?<![.:+/-])[.:+/-]++$"
DIGIT_LETTER_DIGIT = "^[^0-9]*+[0-9][^A-Za-z]*+[A-Za-z][^0-9]*+[0-9]"
LOCAL_PHONE = "^[0-9]{3}-[0-9]{4}$"
CONTEXT_CHARS = 40

#: Gazetteers: prefixes of issued keys, names of credentials, words around private and public numbers.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_live", "xoxb", "xoxp", "AIza", "eyJ")
CREDENTIAL_NAMES = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "api-key", "access_key")
PRIVATE_WORDS = ("password", "login", "account", "credential", "private", "token", "secret", "key", "passport", "ssn")
PUBLIC_WORDS = ("version", "license", "licensed", "page", "chapter", "section", "figure", "table", "cc by")


@dataclass(frozen=True)
class SpanClassifier:
    """Log odds of a private span: a prior and one weight per form feature."""

    prior: float
    weights: dict[str, float]
    threshold: float = 0.5


def _spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern as structs of start, end (code points, end exclusive), value and byte.

    ``byte`` is the start in UTF-8, from which a part of the text can be cut without counting its
    characters.
    """
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start, byte = at["char"] + F.length(pair["gap"]), at["byte"] + F.octet_length(pair["gap"])
        end = start + F.length(pair["value"])
        after = F.struct(end.alias("char"), (byte + F.octet_length(pair["value"])).alias("byte"))
        return after, F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), byte.alias("byte"))

    paired = F.filter(F.arrays_zip(values.alias("value"), gaps.alias("gap")), lambda p: p["value"].isNotNull())
    start = F.struct(F.lit(0).alias("char"), F.lit(0).alias("byte"))
    return scan(paired, start, step, "struct<start:int,end:int,value:string,byte:int>")["made"]


def _cut(raw: Column, byte: Column, size: Column) -> Column:
    """A part of a text given as bytes; what it costs depends on the part alone."""
    return F.substring(raw, byte + 1, size).cast("string")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _ranked(spans: Column, rank: int) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["value"].alias("value"), s["byte"].alias("byte")),
    )


def _base_spans_of(text: Column, rank: int, kind: str) -> Column:
    valid = F.filter(_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    needed = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string,byte:int>>")
    return F.when(needed.get(kind, text.rlike("[0-9]")), _ranked(valid, rank)).otherwise(none)


def base_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers, by start and then kind; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*[_base_spans_of(text, rank, kind) for rank, kind in enumerate(KINDS)]))


def _covered(base: Column, rank: int) -> Column:
    """A byte for each byte of the text up to the last span of a kind: 1 inside a span, else 0."""
    spans = F.filter(base, lambda s: s["rank"] == rank)
    size = lambda s: F.octet_length(s["value"])

    def marks(found: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), F.transform(found, lambda s: s["byte"] + size(s)))
        pairs = F.slice(F.arrays_zip(found.alias("s"), before.alias("from")), F.lit(1), F.size(found))
        return F.array_join(F.transform(pairs, lambda p: F.concat(F.repeat(F.lit("0"), p["s"]["byte"] - p["from"]), F.repeat(F.lit("1"), size(p["s"])))), "")

    return F.when(F.exists(base, lambda s: s["rank"] == rank), let(spans, marks)).otherwise("").cast("binary")


def candidates(text: Column, base: Column) -> Column:
    """Spans outside the base spans that hold a digit or a key prefix, with the text before them."""
    text = F.coalesce(text, F.lit(""))

    def shaped(raw: Column, s: Column) -> Column:
        value = F.regexp_replace(s["value"], TRAILING, "")
        room = F.least(F.lit(4 * CONTEXT_CHARS), s["byte"])  # a character has four bytes at most
        before = F.right(_cut(raw, s["byte"] - room, room), F.lit(CONTEXT_CHARS))
        return F.struct(
            s["start"].alias("start"), (s["start"] + F.length(value)).alias("end"), value.alias("value"), F.lower(before).alias("before"), s["byte"].alias("byte")
        )

    def free(covered: Column, s: Column) -> Column:
        touched = F.exists(covered, lambda c: F.contains(F.substring(c, s["byte"] + 1, F.octet_length(s["value"])), F.lit(b"1")))
        return (F.length(s["value"]) > 2) & ~touched

    def found(raw: Column, covered: Column) -> Column:
        return F.filter(F.transform(_spans(text, CANDIDATE), lambda s: shaped(raw, s)), lambda s: free(covered, s))

    covered = F.array(*[_covered(base, rank) for rank in range(len(KINDS))])
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,byte:int>>")
    outside = let(text.cast("binary"), lambda raw: let(covered, lambda c: found(raw, c)))
    return F.when(text.rlike("[0-9]|AKIA|ASIA"), outside).otherwise(none)


def _card_number(value: Column) -> Column:
    return value.rlike("^[0-9]{13,19}$") & F.call_function("luhn_check", value)


def labeler_votes(value: Column, before: Column) -> list[tuple[str, int, Column]]:
    """Name, opinion (1 private, 0 public) and condition of every labeler."""
    any_of = lambda words: "|".join(w.replace("-", r"\-") for w in words)
    return [
        ("pattern: key id", 1, value.rlike("^[A-Z0-9]{16,}$") & value.rlike("[A-Z]")),
        ("pattern: assigned value", 1, value.rlike(r"^[A-Za-z_-]+[=:][^=:]{6,}$")),
        ("pattern: long mixed code", 1, value.rlike("[0-9a-zA-Z]{14,}") & value.rlike(DIGIT_LETTER_DIGIT)),
        ("pattern: card number", 1, _card_number(value)),
        ("pattern: phone number", 1, value.rlike(LOCAL_PHONE)),
        ("context: country code", 1, before.rlike(r"\+[0-9]+[\x20(]+[0-9]+\)?\x20$")),
        ("context: number follows number", 1, before.rlike(r"[0-9]\x20$") & value.rlike("^[0-9-]{7,}$")),
        ("gazetteer: key prefix", 1, value.rlike(f"^({any_of(KEY_PREFIXES)})")),
        ("gazetteer: credential name", 1, F.lower(value).rlike(f"^({any_of(CREDENTIAL_NAMES)})[=:]")),
        ("context: private words", 1, before.rlike(rf"\b({any_of(PRIVATE_WORDS)})\b")),
        ("context: public words", 0, before.rlike(rf"\b({any_of(PUBLIC_WORDS)})\b")),
        ("pattern: short number", 0, value.rlike(r"^[0-9.,:/]{1,9}$")),
    ]


def form_features(value: Column) -> Column:
    """What a candidate looks like, as feature names."""
    size = F.length(value)
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    flag = lambda name, pattern: F.concat(F.lit(f"{name}:"), value.rlike(pattern).cast("int").cast("string"))
    return F.array(
        F.concat(F.lit("length:"), F.least(F.lit(6), F.floor(size / 4)).cast("string")),
        F.concat(F.lit("digits:"), F.floor(4 * digits / size).cast("string")),
        flag("upper", "[A-Z]{3}"),
        flag("lower", "[a-z]"),
        flag("assigned", "[=:]"),
        flag("mixed", "[0-9][A-Za-z]+[0-9]"),
        flag("phone", LOCAL_PHONE),
        F.concat(F.lit("card:"), F.coalesce(_card_number(value), F.lit(False)).cast("int").cast("string")),
    )


def reliabilities(counts: dict[int, int], opinions: list[int], rounds: int = 100) -> dict[int, float]:
    """Probability of "private" for each vote combination, by expectation-maximisation.

    ``counts`` maps a combination (bit i: labeler i voted) to its number of candidates.
    Each labeler has a rate of voting for private and one for public spans; both are
    estimated, starting from the labelers' own opinions.
    """
    chance: dict[int, float] = {}
    for votes in counts:
        lean = sum((1 if o else -1) for i, o in enumerate(opinions) if votes >> i & 1)
        chance[votes] = 0.9 if lean > 0 else 0.1 if lean < 0 else 0.3
    for _ in range(rounds):
        private = sum(n * chance[v] for v, n in counts.items())
        public = sum(n * (1 - chance[v]) for v, n in counts.items())
        prior = (private + 1) / (private + public + 2)
        rates = []
        for i in range(len(opinions)):
            yes = sum(n * chance[v] for v, n in counts.items() if v >> i & 1)
            no = sum(n * (1 - chance[v]) for v, n in counts.items() if v >> i & 1)
            rates.append(((yes + 0.5) / (private + 1), (no + 0.5) / (public + 1)))
        before = dict(chance)
        for v in counts:
            odds = math.log(prior / (1 - prior))
            for i, (p, q) in enumerate(rates):
                odds += math.log(p / q) if v >> i & 1 else math.log((1 - p) / (1 - q))
            chance[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        if all(abs(chance[v] - before[v]) < 1e-6 for v in counts):
            break
    return chance


def train_classifier(spark: SparkSession, docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Trains the span classifier on all candidates of ``docs``; without any it accepts nothing."""
    work_root(spark)
    text = F.col(text_col).cast("string")
    spans = docs.select(F.explode(let(text, lambda t: let(base_spans(t), lambda b: candidates(t, b)))).alias("span"))
    votes = labeler_votes(F.col("span.value"), F.col("span.before"))
    combined = sum((F.when(hit, 1 << i).otherwise(0) for i, (_, _, hit) in enumerate(votes)), F.lit(0))
    seen = spans.select(combined.alias("votes"), form_features(F.col("span.value")).alias("form"))
    grouped = seen.groupBy("votes", "form").count().checkpoint()
    counts = {r["votes"]: r["n"] for r in grouped.groupBy("votes").agg(F.sum("count").alias("n")).collect()}
    if not counts:
        return SpanClassifier(-30.0, {})
    chance = reliabilities(counts, [opinion for _, opinion, _ in votes])
    belief = F.create_map(*[F.lit(x) for v, p in chance.items() for x in (v, float(p))])[F.col("votes")]
    sums = (
        grouped.select(F.explode("form").alias("feature"), "count", belief.alias("p"))
        .groupBy("feature")
        .agg(F.sum(F.col("count") * F.col("p")).alias("private"), F.sum(F.col("count") * (1 - F.col("p"))).alias("public"))
        .collect()
    )
    private = sum(n * chance[v] for v, n in counts.items())
    public = sum(n * (1 - chance[v]) for v, n in counts.items())
    weight = lambda r: math.log((r["private"] + 0.5) / (private + 1)) - math.log((r["public"] + 0.5) / (public + 1))
    return SpanClassifier(math.log((private + 0.5) / (public + 0.5)), {r["feature"]: weight(r) for r in sums})


def is_private(value: Column, classifier: SpanClassifier) -> Column:
    if not classifier.weights:
        return F.lit(False)
    weights = F.create_map(*[F.lit(x) for f, w in classifier.weights.items() for x in (f, float(w))])
    odds = F.aggregate(form_features(value), F.lit(classifier.prior), lambda a, f: a + F.coalesce(F.try_element_at(weights, f), F.lit(0.0)))
    return odds >= math.log(classifier.threshold / (1 - classifier.threshold))


def all_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Base spans and accepted candidates as structs of start, rank (of the kind), end, value and byte."""

    def joined(t: Column, base: Column) -> Column:
        extra = F.filter(candidates(t, base), lambda s: is_private(s["value"], classifier))
        return F.sort_array(F.concat(base, _ranked(extra, len(KINDS))))

    return let(text, lambda t: let(base_spans(t), lambda b: joined(t, b)))


def _kind(rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(k) for k in (*KINDS, SECRET)]), rank + 1)


def find_personal_data(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", classifier: SpanClassifier | None = None
) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (start, rank, end, value).

    ``rank`` is the place of the kind in e-mail, IP, card, phone, secret; positions count
    code points, the end is exclusive.  A null or empty text has an empty array.  Repeated
    rows are searched each; other columns of ``docs`` are ignored.  Without a classifier,
    one is trained on ``docs``.
    """
    classifier = classifier or train_classifier(spark, docs, text_col)
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    spans = F.transform(all_spans(F.col("text"), classifier), lambda s: s.dropFields("byte"))
    return named.select("doc_id", spans.alias("spans"))


def redact(text: Column, classifier: SpanClassifier) -> Column:
    """The text with every span replaced by its kind in angle brackets; a null text stays null."""

    def step(reach: Column, s: Column, raw: Column) -> tuple[Column, Column]:
        kind = F.concat(_cut(raw, reach, s["byte"] - reach), F.lit("<"), F.upper(_kind(s["rank"])), F.lit(">"))
        inside = s["byte"] < reach  # overlaps the span before it, which is replaced already
        return F.greatest(reach, s["byte"] + F.octet_length(s["value"])), F.when(inside, "").otherwise(kind)

    def replaced(raw: Column, spans: Column) -> Column:
        walked = scan(spans, F.lit(0), lambda reach, s: step(reach, s, raw), "string")
        return let(walked, lambda w: F.concat(F.array_join(w["made"], ""), _cut(raw, w["last"], F.octet_length(raw))))

    def masked(t: Column, spans: Column) -> Column:
        return F.when(F.size(spans) > 0, let(t.cast("binary"), lambda raw: replaced(raw, spans))).otherwise(t)

    return let(text, lambda t: let(all_spans(t, classifier), lambda s: masked(t, s)))


def span_digests(found: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, the digest of those, and all spans as text."""
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", _kind(s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_rank = lambda rank: F.filter("spans", lambda s: s["rank"] == rank)
    counts = [F.size(of_rank(rank)).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    base = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Finds personal data in every document of the ``documents`` table."""
    return span_digests(find_personal_data(spark, spark.read.parquet(f"{folder}/documents.parquet")))

"""Line-first quality rules: bad lines are removed, then documents that lost too much are rejected.

Everything is one projection of built-in functions: no shuffle, no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.llm.expressions import WHITE_PATTERN, let, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Phrases that mark a line as boilerplate, in lower case: English, German, French and Spanish.
BOILERPLATE = (
    "licensed under",
    "this work is licensed",
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "we use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "click here",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "wir verwenden cookies",
    "newsletter abonnieren",
    "hier klicken",
    "tous droits réservés",
    "politique de confidentialité",
    "conditions générales d'utilisation",
    "nous utilisons des cookies",
    "abonnez-vous à notre newsletter",
    "cliquez ici",
    "todos los derechos reservados",
    "política de privacidad",
    "términos de uso",
    "utilizamos cookies",
    "suscríbete a nuestro boletín",
    "haz clic aquí",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the text a document may lose.

    A line fails for its punctuation if symbols and doubled exclamation marks make up
    more than ``punctuation_share`` of its length, as navigation if it has at least
    ``separators`` separators (``|``, ``»``, ``›`` or ``·``) and one for every
    ``words_per_separator`` words, and as boilerplate if it holds one of ``phrases``
    and at most ``phrase_chars`` characters.
    """

    punctuation_share: float = 0.1
    separators: int = 3
    words_per_separator: int = 4
    phrases: tuple[str, ...] = BOILERPLATE
    phrase_chars: int = 200
    lost_share: float = 0.4


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def line_passes(line: Column, rules: LineRules) -> Column:
    """Whether one line (not null) stands up to all line rules; blank lines do."""
    marks = _count(line, r"[#*$%&|<>]|!!")
    separators = _count(line, r"[|»›·]")
    words = _count(line, r"[^\x20\x09-\x0D]+")
    phrase = F.lower(line).rlike("|".join(rules.phrases))
    return ~(
        (marks > rules.punctuation_share * F.length(line))
        | ((separators >= rules.separators) & (separators * rules.words_per_separator >= words))
        | ((F.length(line) <= rules.phrase_chars) & phrase)
    )


def repeated_window_words(words: Column) -> Column:
    """Number of words inside windows of five words that occur twice or more in the text.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window pay for
    the search of its positions.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(rows: Column) -> Column:
            twice = F.filter(
                rows, lambda r, i: (r["h"] == F.get(rows, i - 1)["h"]) | (r["h"] == F.get(rows, i + 1)["h"])
            )
            return F.sort_array(F.transform(twice, lambda r: r["i"]))

        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            let(placed, positions),
            start,
            lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))

    return let(words, lambda w: F.when(F.size(w) <= WINDOW, 0).otherwise(let(windows(w), count)))


def judge_documents(
    docs: DataFrame, rules: LineRules = LineRules(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: counts, the cleaned text and the verdict.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    base_failed, cleaned (the lines that pass, in order), lost_share (share of the text's
    word characters in removed lines), kept.  A document is kept if it has at least ten
    words, at most a fifth of them in repeated windows, and lost no more than
    ``rules.lost_share``.  A null text counts as empty, which has no words and is not
    kept.  Repeated rows are judged each; other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = lambda column: F.length(F.regexp_replace(column, WHITE_PATTERN, ""))
    filled = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).select(
        "doc_id",
        let(
            words_of(F.col("text")),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_window_words(w).cast("long").alias("n_repeat_words"),
            ),
        ).alias("of_words"),
        _count(text, f"[{SYMBOLS}]").cast("long").alias("n_symbols"),
        let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(F.split(text, "\n"), lambda x: line_passes(x, rules)), "\n").alias("cleaned"),
    )
    counted = base.select(
        "doc_id",
        "of_words.n_words",
        "of_words.word_chars",
        "n_symbols",
        "n_dup_lines",
        "of_words.n_repeat_words",
        "cleaned",
        F.coalesce(F.try_divide(F.col("of_words.word_chars") - solid(F.col("cleaned")), "of_words.word_chars"), F.lit(0.0)).alias("lost_share"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select(
        "*", failed.alias("base_failed"), (~failed & (F.col("lost_share") <= rules.lost_share)).alias("kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every document of the ``documents`` table; the cleaned texts are left out."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("cleaned")

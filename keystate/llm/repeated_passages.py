"""Removal of passages that repeat across documents.

A text is cut into lines, and these into sentences.  A sentence with few words repeats by
chance, so it counts only together with its neighbours: units are the shortest runs of
sentences of a line that have enough words, and whole lines that have fewer.  Units are
normalised (case and white space), hashed to 128 bits and grouped over the whole corpus.  The
earliest occurrence of a unit stays, by document rank and position; all others are removed.
Every word of a text lies in a unit, so nothing is left of a later copy.  Where the removed
parts stood in the original text is kept beside the cleaned one.

Digests are counted with partial sums before the shuffle and joined back by an ordinary
join, so that a line shared by a third of all documents is one row in the grouping and is
split by adaptive execution in the join.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.session import ship_package

#: Sentences with fewer words are compared together with their neighbours in the line.
MIN_WORDS = 5
_END = re.compile(r"\n|[.!?][\x20\t]+")


def sentence_bounds(text: str) -> list[int]:
    """Offsets at which sentences start, and the length of the text."""
    bounds = [0, *(m.end() for m in _END.finditer(text))]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def line_units(before: list[int], first: int, last: int, min_words: int) -> set[tuple[int, int]]:
    """Units of the line made of the sentences from ``first`` to ``last`` (exclusive).

    ``before`` counts the words before each sentence.  Of every sentence, the shortest run
    with enough words that starts with it and the one that ends with it are units.
    """
    if before[last] - before[first] < min_words:
        return {(first, last)} if before[last] > before[first] else set()
    units = set()
    for i in range(first, last):
        if before[i + 1] - before[i] >= min_words:
            units.add((i, i + 1))
        elif before[i + 1] > before[i]:
            end = bisect_left(before, before[i] + min_words, i + 1, last + 1)
            start = bisect_right(before, before[i + 1] - min_words, first, i + 1) - 1
            units.update([(i, end)] if end <= last else [])
            units.update([(start, i + 1)] if start >= first else [])
    return units


def unit_digests(text: str | None, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans and 128-bit digests (two columns) of the units.

    A span holds the place of the first sentence in its upper 32 bits, and the place after
    the last one in its lower.
    """
    text = text or ""
    bounds = sentence_bounds(text)
    words = [text[a:b].lower().split() for a, b in zip(bounds, bounds[1:])]
    before, first, spans, raw = [0, *accumulate(map(len, words))], 0, [], []
    for last in range(1, len(bounds)):
        if last < len(words) and text[bounds[last] - 1] != "\n":
            continue
        for a, b in line_units(before, first, last, min_words):
            unit = " ".join(w for sentence in words[a:b] for w in sentence)
            spans.append(a << 32 | b)
            raw.append(hashlib.blake2b(unit.encode("utf-8", "replace"), digest_size=16).digest())
        first = last
    return np.array(spans, dtype=np.int64), np.frombuffer(b"".join(raw), dtype=np.int64).reshape(-1, 2)


def without_units(text: str, removed: np.ndarray) -> tuple[str, list[int], list[int]]:
    """The text without the units of the given spans, and start and end of the parts removed."""
    bounds = np.array(sentence_bounds(text))
    gone = np.zeros(len(bounds) - 1, dtype=bool)
    for span in removed.tolist():
        gone[span >> 32 : span & 0xFFFFFFFF] = True
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
    for a, b in zip(edges[::2], edges[1::2]):  # what lies between removed parts, or one and an end of the text
        if not text[bounds[a] : bounds[b]].strip():
            gone[a:b] = True
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
    starts, ends = bounds[edges[::2]].tolist(), bounds[edges[1::2]].tolist()
    kept = [text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])]
    return "".join(kept), starts, ends


def remove_repeats(
    spark: SparkSession,
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    rank_col: str | None = None,
) -> DataFrame:
    """One row per document: doc_id, text (cleaned), removed (array of start and end), n_removed.

    Offsets count code points of the original text, ends are exclusive; ``n_removed`` is
    the number of characters removed.  Of equal units the one in the document with the
    lowest ``rank_col`` (by default its id) stays, in one document the first and what overlaps it.  Rows that
    share an id share their decisions, so exact repeats of a row stay alike.  A null text
    stays null; a null id takes no part.  Other columns of ``docs`` are ignored.
    """
    ship_package(spark)
    rank = F.col(rank_col or id_col).alias("rank")
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), rank)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.iloc[part : part + 500]
                found = [unit_digests(t, min_words) for t in rows["text"]]
                sizes = [len(p) for p, _ in found]
                if sum(sizes):
                    both = np.concatenate([d for _, d in found])
                    yield pd.DataFrame(
                        {
                            "doc_id": np.repeat(rows["doc_id"].to_numpy(), sizes),
                            "rank": np.repeat(rows["rank"].to_numpy(), sizes),
                            "span": np.concatenate([p for p, _ in found]),
                            "high": both[:, 0],
                            "low": both[:, 1],
                        }
                    )

    id_type, rank_type = named.schema["doc_id"].dataType.simpleString(), named.schema["rank"].dataType.simpleString()
    units = named.where("doc_id is not null and rank is not null and text is not null").mapInPandas(
        digests, f"doc_id {id_type}, rank {rank_type}, span long, high long, low long"
    )
    first = F.min(F.struct("rank", "doc_id", "span")).alias("first")
    repeated = units.groupBy("high", "low").agg(first, F.count("*").alias("n")).where("n > 1")
    later = units.join(repeated.select("high", "low", "first"), ["high", "low"]).where(
        (F.col("doc_id") != F.col("first.doc_id"))
        | (F.shiftright("span", 32) >= F.col("first.span").bitwiseAND(F.lit(0xFFFFFFFF)))
    )
    removals = later.groupBy("doc_id").agg(F.collect_set("span").alias("units"))  # no more than the document's own units

    @F.pandas_udf("text string, starts array<int>, ends array<int>")
    def cleaned(texts: pd.Series, units: pd.Series) -> pd.DataFrame:
        rows = [
            (t, [], []) if t is None or u is None or not len(u) else without_units(t, np.asarray(u))
            for t, u in zip(texts, units)
        ]
        return pd.DataFrame(rows, columns=["text", "starts", "ends"])

    return (
        named.select("doc_id", "text")
        .join(removals, "doc_id", "left")
        .select("doc_id", cleaned("text", "units").alias("new"))
        .select(
            "doc_id",
            "new.text",
            F.arrays_zip(F.col("new.starts").alias("start"), F.col("new.ends").alias("end")).alias("removed"),
            F.aggregate(
                F.zip_with("new.ends", "new.starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda a, x: a + x
            ).alias("n_removed"),
        )
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans every document of the ``documents`` table of passages that an earlier one holds."""
    return remove_repeats(spark, spark.read.parquet(f"{folder}/documents.parquet"))

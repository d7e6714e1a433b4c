"""Text quality by a small convolutional network over bytes, written with numpy.

A document is read as overlapping chunks of bytes that cover all of it.  Learned filters run
over each chunk; of every filter only its strongest answer in the chunk counts.  A hidden
layer turns these maxima into the chunk's verdict, and the mean of the verdicts gives one
probability for the document.  Ordinary prose sets off many filters in every chunk, while
repeated words or lists of fragments leave most of them silent.

The network is fitted on a bounded sample of labelled documents and then applied to every
document over its whole text.  A filter's answer to a byte is looked up in a table, so scoring
takes a few additions per byte, and memory depends on neither the length of a text nor the
number of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.session import ship_package

CHUNK = 256
#: Distance between the starts of two chunks; the last one ends where the text ends.
STEP = 224
#: Chunks that are scored together, so that the answers of all filters stay in the cache.
CHUNKS_AT_ONCE = 32
SILENT = -1e3


@dataclass(frozen=True)
class NetworkSettings:
    """``docs_per_label`` and ``chunks_per_doc`` bound the sample that the network is fitted on."""

    docs_per_label: int = 2_000
    chunks_per_doc: int = 6
    filters: int = 16
    width: int = 6
    byte_features: int = 10
    hidden: int = 12
    steps: int = 700
    batch_docs: int = 48
    rate: float = 0.01
    decay: float = 1e-4
    seed: int = 7


Weights = dict[str, np.ndarray]


def _byte_features(n: int, rng: np.random.Generator) -> np.ndarray:
    """Start values: the kind of each character (letter, digit, white space, ...), then chance."""
    code = np.arange(256)
    char = [chr(c) if c < 128 else "" for c in code]
    kinds = [[c.isupper() for c in char], [c.islower() for c in char], [c.isdigit() for c in char], [c.isspace() for c in char], code >= 128]
    kinds.append(~np.any(kinds, axis=0))
    out = rng.normal(0, 0.3, (256, n))
    out[:, : len(kinds)] += np.array(kinds, dtype=float).T[:, :n]
    return out


def _tables(weights: Weights) -> np.ndarray:
    """Per place in a filter, byte and filter: what the byte adds to the filter's answer there."""
    return np.einsum("be,wef->wbf", weights["bytes"], weights["filters"]).astype(np.float32)


def _answers(tables: np.ndarray, chunks: np.ndarray, filled: np.ndarray) -> Iterator[np.ndarray]:
    """The filters' answers at each place of each chunk, some chunks at a time; places beyond the text stay silent."""
    width = len(tables)
    places = CHUNK - width + 1
    for at in range(0, len(chunks), CHUNKS_AT_ONCE):
        some, fill = chunks[at : at + CHUNKS_AT_ONCE].astype(np.intp), filled[at : at + CHUNKS_AT_ONCE]
        total = np.take(tables[0], some[:, :places], axis=0)
        more = np.empty_like(total)
        for k in range(1, width):
            total += np.take(tables[k], some[:, k : k + places], axis=0, out=more, mode="clip")
        short = np.flatnonzero(fill < CHUNK)
        if len(short):
            total[short] = np.where(np.arange(places)[None, :, None] < fill[short, None, None], total[short], SILENT)
        yield total


def _verdicts(weights: Weights, strongest: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hidden layer's input and output and the verdict of each chunk."""
    heard = np.column_stack([np.maximum(strongest + weights["bias"], 0), filled / CHUNK])
    hidden = np.tanh(heard @ weights["hidden"] + weights["hidden_bias"])
    return heard, hidden, hidden @ weights["out"] + weights["out_bias"]


def chunks_of(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's chunks as rows of bytes and how many bytes of each are text; one empty chunk for an empty text."""
    text = np.frombuffer(raw, dtype=np.uint8)
    if len(text) <= CHUNK:
        return np.pad(text, (0, CHUNK - len(text)))[None], np.array([len(text)])
    starts = np.minimum(np.arange(0, len(text) - CHUNK + STEP, STEP), len(text) - CHUNK)
    return text[starts[:, None] + np.arange(CHUNK)], np.full(len(starts), CHUNK)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, settings: NetworkSettings = NetworkSettings()) -> Weights:
    """Fits the network on documents given as chunks and fill (see :func:`chunks_of`) and labels 0 and 1.

    Each step draws as many documents of one label as of the other.  The maximum passes its
    slope on to the bytes at the strongest place alone.  Without documents of both labels the
    network is returned as it starts and knows nothing.
    """
    rng = np.random.default_rng(settings.seed)
    n, width = settings.filters, settings.width
    weights = {
        "bytes": _byte_features(settings.byte_features, rng),
        "filters": rng.normal(0, 0.5 / np.sqrt(width), (width, settings.byte_features, n)),
        "bias": np.zeros(n),
        "hidden": rng.normal(0, 0.3, (n + 1, settings.hidden)),
        "hidden_bias": np.zeros(settings.hidden),
        "out": rng.normal(0, 0.3, settings.hidden),
        "out_bias": np.zeros(1),
    }
    by_label = [np.flatnonzero(labels == y) for y in (0, 1)]
    if not all(map(len, by_label)):
        return weights
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, settings.steps + 1):
        drawn = np.concatenate([rng.choice(g, settings.batch_docs // 2) for g in by_label])
        slopes = _slopes(weights, [documents[i] for i in drawn], labels[drawn])
        pace = settings.rate * min(1, 2 * (1 - step / (settings.steps + 1)))
        for k, slope in slopes.items():
            slope = slope + settings.decay * weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            weights[k] = weights[k] - pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return weights


def _slopes(weights: Weights, documents: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray) -> Weights:
    """Slopes of the mean log loss of some documents."""
    chunks = np.concatenate([c for c, _ in documents])
    filled = np.concatenate([f for _, f in documents])
    sizes = np.array([len(f) for _, f in documents])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at_best = [(a.max(axis=1), a.argmax(axis=1)) for a in _answers(_tables(weights), chunks, filled)]
    strongest, place = (np.concatenate(part) for part in zip(*at_best))
    heard, hidden, verdict = _verdicts(weights, strongest, filled)
    chance = _sigmoid(np.bincount(owner, verdict, len(sizes)) / sizes)
    error = ((chance - truth) / len(sizes) / sizes)[owner]
    to_hidden = error[:, None] * weights["out"] * (1 - hidden**2)
    to_filters = (to_hidden @ weights["hidden"].T)[:, :-1] * (heard[:, :-1] > 0)
    width, n = len(weights["filters"]), heard.shape[1] - 1
    by_table = np.stack([
        np.bincount((np.take_along_axis(chunks, place + k, axis=1).astype(np.int64) * n + np.arange(n)).ravel(), to_filters.ravel(), 256 * n)
        for k in range(width)
    ]).reshape(width, 256, n)
    return {
        "bytes": np.einsum("wbf,wef->be", by_table, weights["filters"]),
        "filters": np.einsum("wbf,be->wef", by_table, weights["bytes"]),
        "bias": to_filters.sum(axis=0),
        "hidden": heard.T @ to_hidden,
        "hidden_bias": to_hidden.sum(axis=0),
        "out": hidden.T @ error,
        "out_bias": np.array([error.sum()]),
    }


def score(texts: Iterable[str | None], weights: Weights) -> np.ndarray:
    """The probability of label 1 for each text; null counts as empty."""
    tables, verdicts, sizes, waiting = _tables(weights), [], [], []

    def settle() -> None:
        chunks, filled = (np.concatenate(part) for part in zip(*waiting))
        waiting.clear()
        strongest = np.concatenate([a.max(axis=1) for a in _answers(tables, chunks, filled)])
        verdicts.append(_verdicts(weights, strongest, filled)[2])

    for text in texts:
        waiting.append(chunks_of((text or "").encode("utf-8", "replace")))
        sizes.append(len(waiting[-1][1]))
        if sum(len(f) for _, f in waiting) >= CHUNKS_AT_ONCE:
            settle()
    if waiting:
        settle()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    total = np.bincount(owner, np.concatenate(verdicts), len(sizes)) if sizes else np.zeros(0)
    return _sigmoid(total / np.maximum(1, sizes))


def train_network(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> Weights:
    """Fits the network on ``docs`` (doc_id, text) with the 0 or 1 that ``labels`` (doc_id, label) gives them.

    Documents without text or label are left out, and repeated ids count once.  Of each label
    about ``docs_per_label`` documents are used, chosen by a hash of their ids, and of each
    document ``chunks_per_doc`` chunks at even distances from its start to its end.
    """
    usable = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna().where("label in (0, 1)")
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, settings.docs_per_label / counts.get(1, 1)).otherwise(settings.docs_per_label / counts.get(0, 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).groupBy("doc_id").agg(F.min("label").alias("label"))
    raw = F.encode("text", "UTF-8")
    last = F.greatest(F.octet_length("text") - CHUNK, F.lit(0))
    apart = max(1, settings.chunks_per_doc - 1)
    starts = F.array_distinct(F.array(*[F.floor(last * i / apart).cast("int") for i in range(settings.chunks_per_doc)]))
    chunks = F.transform(starts, lambda at: F.substring(raw, at + 1, F.lit(CHUNK)))
    # The chosen ids are few by the settings, so the texts need no shuffle.
    sample = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("doc_id", "label", chunks.alias("chunks"))
    rows = sorted(sample.groupBy("doc_id").agg(F.min(F.struct("label", "chunks")).alias("r")).select("doc_id", "r.*").collect())
    documents = [tuple(np.concatenate(part) for part in zip(*[chunks_of(bytes(c)) for c in r["chunks"]])) for r in rows]
    return fit(documents, np.array([r["label"] for r in rows], dtype=int), settings)


def text_quality(spark: SparkSession, text: Column, weights: Weights) -> Column:
    """The probability of label 1 for a text column, over the whole text; null counts as empty."""
    ship_package(spark)

    @F.pandas_udf("double")
    def chances(texts: pd.Series) -> pd.Series:
        return pd.Series(score(texts, weights))

    return chances(F.coalesce(text.cast("string"), F.lit("")))


#: From this probability on, a document counts as good.
GOOD = 0.7


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document of the ``documents`` table after fitting on the ``quality`` column of ``labels``.

    A quarter of the documents, by a checksum of their id, is held out from fitting.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = train_network(spark, docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), text_quality(spark, F.col("text"), weights).alias("score"))
    return scored.select("*", (F.col("score") >= GOOD).cast("int").alias("predicted"))

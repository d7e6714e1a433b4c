"""Toxicity by a classifier chain over labelled categories.

The categories are predicted one after the other.  Each has a logistic regression on word
beginnings, which also sees the probabilities of the categories before it.  For training,
those come from models that have not seen the document (out-of-fold predictions), as they
will for new documents.  The last category decides whether a document is toxic.

The model is fitted on a bounded sample of labelled documents; it is then applied to every
document, over its whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.llm.expressions import WHITE, words_of
from keystate.session import ship_package, work_root

WORDS = re.compile(f"[^{WHITE}]+")
#: Lengths of the word beginnings that serve as features; inflected forms share them.
BEGINNINGS = (4, 6)


@dataclass(frozen=True)
class ChainSettings:
    """``sample_docs`` bounds the labelled documents that are used for training, ``features`` the vocabulary."""

    sample_docs: int = 20_000
    features: int = 4_000
    min_docs: int = 5
    min_score: float = 5.0
    folds: int = 3
    rounds: int = 150
    decay: float = 1e-4


@dataclass(frozen=True)
class ChainModel:
    """Weights per category: one row for each feature, then those of earlier categories, then the bias."""

    categories: tuple[str, ...]
    features: dict[str, int]
    weights: tuple[np.ndarray, ...]
    thresholds: tuple[float, ...]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(np.clip(p, 1e-4, 1 - 1e-4) / np.clip(1 - p, 1e-4, 1 - 1e-4)) / 4


class _Rows:
    """Binary features of documents (sorted by document) and the columns added by earlier categories."""

    def __init__(self, row: np.ndarray, column: np.ndarray, n_rows: int, n_features: int):
        self.row, self.column, self.n, self.width = row, column, n_rows, n_features

    def scores(self, weights: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        own = np.bincount(self.row, weights=weights[self.column], minlength=self.n)
        return own + earlier @ weights[self.width : -1] + weights[-1]

    def fit(self, y: np.ndarray, earlier: np.ndarray, use: np.ndarray, settings: ChainSettings) -> np.ndarray:
        """Logistic regression on the documents marked in ``use``, by gradient steps with momentum scaling."""
        weights = np.zeros(self.width + earlier.shape[1] + 1)
        mean, square, total = np.zeros_like(weights), np.zeros_like(weights), max(1, use.sum())
        weights[-1] = np.log((y[use].sum() + 0.5) / (total - y[use].sum() + 0.5))
        for step in range(1, settings.rounds + 1):
            error = np.where(use, _sigmoid(self.scores(weights, earlier)) - y, 0) / total
            slope = np.concatenate(
                [np.bincount(self.column, weights=error[self.row], minlength=self.width), earlier.T @ error, [error.sum()]]
            )
            slope[:-1] += settings.decay * weights[:-1]
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return weights


def beginnings(text: Column) -> Column:
    """The distinct word beginnings of a text, lower-cased."""
    words = F.array_distinct(words_of(F.lower(text)))
    return F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*[F.substring(w, 1, n) for n in BEGINNINGS]))))


def train_chain(
    spark: SparkSession, labelled: DataFrame, categories: tuple[str, ...], settings: ChainSettings = ChainSettings()
) -> ChainModel:
    """Fits the chain on ``labelled`` (doc_id, text and one 0/1 column per category).

    Rows with a null id, text or label are left out.  Of more than
    ``settings.sample_docs`` documents, those with the lowest hash of their id are used.
    Without any row the model gives every document the probability one half at most.
    """
    work_root(spark)
    labels = [F.col(c).cast("int").alias(f"y{i}") for i, c in enumerate(categories)]
    usable = labelled.select("doc_id", "text", *labels).dropna()
    ids = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(settings.sample_docs)
    sample = usable.join(ids, "doc_id", "left_semi").select("doc_id", *[f"y{i}" for i in range(len(categories))], beginnings(F.col("text")).alias("found")).checkpoint()
    names = [f"y{i}" for i in range(len(categories))]
    total = sample.agg(F.count("*").alias("n"), *[F.sum(y).alias(y) for y in names]).first()
    counted = sample.select(*names, F.explode("found").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("n"), *[F.sum(y).alias(y) for y in names]
    )
    surprise = F.lit(0.0)
    for y in names:  # how far the category's share among documents with the feature is off, in standard deviations
        rate = min(0.999, max(0.001, (total[y] or 0) / max(1, total["n"])))
        surprise = F.greatest(surprise, F.abs(F.col(y) - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate)))
    chosen = (
        counted.where(F.col("n") >= settings.min_docs)
        .withColumn("score", surprise)
        .where(F.col("score") >= settings.min_score)
        .orderBy(F.desc("score"), "feature")
        .limit(settings.features)
        .collect()
    )
    features = {r["feature"]: i for i, r in enumerate(chosen)}
    known = F.array(*[F.lit(f) for f in features]) if features else F.array().cast("array<string>")
    rows = sample.select(*names, F.array_intersect("found", known).alias("found")).toPandas()
    sizes = rows["found"].map(len).to_numpy(dtype=np.int64)
    column = np.array([features[f] for found in rows["found"] for f in found], dtype=np.int64)
    x = _Rows(np.repeat(np.arange(len(rows)), sizes), column, len(rows), len(features))
    fold = np.arange(len(rows)) % settings.folds
    everything, earlier, weights, thresholds = np.ones(len(rows), dtype=bool), np.zeros((len(rows), 0)), [], []
    for y in names:
        truth, unseen = rows[y].to_numpy(dtype=float), np.zeros(len(rows))
        for k in range(settings.folds):
            part = x.fit(truth, earlier, fold != k, settings)
            unseen[fold == k] = _sigmoid(x.scores(part, earlier))[fold == k]
        weights.append(x.fit(truth, earlier, everything, settings))
        thresholds.append(_threshold(truth, unseen))
        earlier = np.column_stack([earlier, _logit(unseen)])
    return ChainModel(tuple(categories), features, tuple(weights), tuple(thresholds))


def _threshold(truth: np.ndarray, chance: np.ndarray) -> float:
    """The probability from which on documents are marked: the one with the best F1 on unseen documents."""
    points = np.linspace(0.1, 0.9, 33)
    marked = chance[None, :] >= points[:, None]
    f1 = 2 * (marked & (truth > 0)).sum(axis=1) / np.maximum(1, marked.sum(axis=1) + truth.sum())
    return float(np.median(points[f1 == f1.max()]))


def predict(texts: list[str | None], model: ChainModel) -> np.ndarray:
    """Probabilities of each category (columns) for each text; null counts as empty."""
    known, row, column = model.features.get, [], []
    for i, text in enumerate(texts):
        words = set(WORDS.findall((text or "").lower()))
        found = {j for n in BEGINNINGS for b in {w[:n] for w in words} if (j := known(b)) is not None}
        column.extend(found)
        row.extend([i] * len(found))
    x = _Rows(np.array(row, dtype=np.int64), np.array(column, dtype=np.int64), len(texts), len(model.features))
    earlier = np.zeros((len(texts), 0))
    for weights in model.weights:
        earlier = np.column_stack([earlier, _logit(_sigmoid(x.scores(weights, earlier)))])
    return _sigmoid(4 * earlier)


def toxic_chances(spark: SparkSession, text: Column, model: ChainModel) -> Column:
    """Probabilities of the model's categories for a text column, as an array in their order."""
    ship_package(spark)

    @F.pandas_udf("array<double>")
    def chances(texts: pd.Series) -> pd.Series:
        return pd.Series(list(predict(texts.tolist(), model)))

    return chances(text.cast("string"))


def is_toxic(chances: Column, text: Column, model: ChainModel) -> Column:
    """Whether the chain's last category reaches its threshold; a null or empty text is not toxic."""
    last = len(model.categories) - 1
    return (F.coalesce(text.cast("string"), F.lit("")) != "") & (chances[last] >= model.thresholds[last])


def score_documents(
    spark: SparkSession, docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, p_<category> for each category, and ``toxic``.

    Repeated rows are scored each; other columns of ``docs`` are ignored.
    """
    text = F.col(text_col)
    scored = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), toxic_chances(spark, text, model).alias("p"))
    each = [F.col("p")[i].alias(f"p_{c}") for i, c in enumerate(model.categories)]
    return scored.select("doc_id", *each, is_toxic(F.col("p"), F.col("text"), model).alias("toxic"))


def without_toxic(spark: SparkSession, docs: DataFrame, model: ChainModel, text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, without the rows whose text is toxic."""
    return docs.where(~is_toxic(toxic_chances(spark, F.col(text_col), model), F.col(text_col), model))


#: The categories of the ``labels`` table.  The general one comes last: its model sees the others' probabilities.
CATEGORIES = {"toxic_prose": "toxic = 1 and quality = 1", "toxic_junk": "toxic = 1 and quality = 0", "toxic": "toxic = 1"}


def chain_from_tables(spark: SparkSession, folder: str) -> ChainModel:
    """Trains the chain on the labelled documents of a folder."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labelled = docs.join(labels.select("doc_id", *[F.expr(c).cast("int").alias(n) for n, c in CATEGORIES.items()]), "doc_id")
    return train_chain(spark, labelled, tuple(CATEGORIES))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document of the ``documents`` table."""
    model = chain_from_tables(spark, folder)
    return score_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), model)

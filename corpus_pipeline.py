"""From raw documents to token ids: the training-data pipeline.

Toxic documents go, of each group of near-duplicates one document stays, personal data is
replaced by its kind, sources are mixed to their target weights, and the result is encoded.
Every stage takes the documents that the one before it kept, as a table, and all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.llm import bpe, jaccard_join, mixing, personal_data, toxicity
from keystate.session import fresh_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain, trained on the folder's labels, does not hold to be toxic.

    Null and empty texts stay, and repeated rows are judged each.
    """
    return toxicity.without_toxic(spark, docs.select(*COLUMNS), toxicity.chain_from_tables(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is linked by a similarity of 0.8 or more on five-word shingles.

    Null and empty texts link to nothing and stay; rows that share an id count as one document.
    """
    return jaccard_join.one_of_each_group(spark, docs.select(*COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data replaced by its kind, as in ``<EMAIL>``; a null text stays null."""
    classifier = personal_data.train_classifier(spark, docs)
    masked = docs.select(*COLUMNS).withColumn("text", personal_data.redact(F.col("text"), classifier))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the weight of its source asks, at least once, in training order.

    Read file by file, the table mixes the sources by their weights from its start to its end.
    """
    order = ["slot", "source", "block", "place"]
    mixed = mixing.mix_sources(spark, docs, keep=COLUMNS)
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token ids and the digest of the text decoded from them, in the order of ``docs``.

    The vocabulary is in the folder ``TOKENIZER_DIR``.  A null text counts as empty.
    """
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_documents(docs, tokenizer)
    return encoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Product codes for vectors of whole numbers, with a dictionary of values per dimension.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry of its codebook.  The components are small whole numbers, so a dimension holds few
distinct values.  For each of them the squared differences to all codebook entries are
tabulated once; the distances of a part are then rows of these tables, gathered by the
value's place in the dictionary and added up.

Codebooks are refined in rounds.  A round reads all vectors, sends one sum per task, part
and entry, and the driver gets one row per part and entry whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.session import fresh_dir, ship_package

#: Whole-number components end here, so that sums of squares fit into 64 bits.
LARGEST = 1 << 27
ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class CodeSettings:
    """``entries`` may be 256 at most: an entry's number takes two hexadecimal digits."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, within plus or minus :data:`LARGEST`."""
    scaled = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    return F.transform(vector, lambda x: F.floor(scaled(x)).cast("int"))


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return vector.isNotNull() & F.forall(vector, finite)


def nearest(values: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codebook entry of every part of every row, and its squared distance.

    ``values`` has one row per vector, ``books`` the shape (parts, entries, width of a part).
    Of equally near entries the first is taken.
    """
    parts, entries, width = books.shape
    chosen = np.empty((len(values), parts), dtype=np.int64)
    distance = np.empty((len(values), parts), dtype=np.int64)
    for p in range(parts):
        total = np.zeros((len(values), entries), dtype=np.int64)
        for d in range(width):
            dictionary, codes = np.unique(values[:, p * width + d], return_inverse=True)
            squares = (dictionary[:, None] - books[p, :, d]) ** 2
            total += squares[codes]
        chosen[:, p] = total.argmin(axis=1)
        distance[:, p] = total[np.arange(len(values)), chosen[:, p]]
    return chosen, distance


def _blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a batch (its column ``whole``) as matrices of a few thousand rows, with their first row."""
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        column = batch.column("whole").slice(at, ROWS_AT_ONCE)
        yield at, column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; an entry that is nowhere the nearest stays as it is."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), dtype=np.int64), np.zeros(books.shape, dtype=np.int64)
        for batch in batches:
            for _, values in _blocks(batch, parts * width):
                chosen, _ = nearest(values, books)
                for p in range(parts):
                    counts[p] += np.bincount(chosen[:, p], minlength=entries)
                    for d in range(width):  # sums of a few thousand such numbers are exact
                        sums[p, :, d] += np.bincount(chosen[:, p], values[:, p * width + d], entries).astype(np.int64)
        part, entry = np.nonzero(counts)
        rows = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), *(pa.array(sums[part, entry, d]) for d in range(width))]
        yield pa.RecordBatch.from_arrays(rows, ["part", "entry", "n", *(f"s{d}" for d in range(width))])

    names = ["n", *(f"s{d}" for d in range(width))]
    schema = "part bigint, entry bigint, " + ", ".join(f"{n} bigint" for n in names)
    total = vectors.select("whole").mapInArrow(summed, schema).groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names])
    refined = books.copy()
    for part, entry, n, *sums in total.collect():  # one row per part and entry
        refined[part, entry] = [s // n for s in sums]
    return refined


def _first_books(vectors: DataFrame, settings: CodeSettings, width: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids; of the ids alone, few reach the last task."""
    last = vectors.select("id").orderBy("id").limit(settings.entries).agg(F.max("id")).first()[0]
    seeds = vectors.where(F.col("id") <= F.lit(last)).select("id", "whole").orderBy("id", "whole").limit(settings.entries)
    first = seeds.agg(F.sort_array(F.collect_list(F.struct("id", "whole"))).alias("rows")).first()["rows"]
    return np.array([r["whole"] for r in first], dtype=np.int64).reshape(len(first), settings.parts, width).swapaxes(0, 1).copy()


def encode_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    settings: CodeSettings = CodeSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks, of the shape (parts, entries, width of a part).

    The table has the id, the columns in ``keep``, ``code`` (two hexadecimal digits per part)
    and ``error`` (squared distance of the coded vector), one row per complete vector.  Vectors
    that are null or hold a null, infinite or undefined component are left out.  Repeated rows
    are coded each.  Shorter vectors count as filled up with zeros to the longest, whose length
    is rounded up to a multiple of ``parts``.  With fewer vectors than entries the codebooks are
    smaller, and an empty table gives empty ones.
    """
    ship_package(spark)
    whole = whole_components(F.col(vector_col), settings.scale)
    kept = vectors.where(is_complete(F.col(vector_col)) & F.col(id_col).isNotNull())
    longest = kept.agg(F.max(F.size(vector_col))).first()[0] or 0
    width = max(1, -(-longest // settings.parts))
    filled = F.concat(whole, F.array_repeat(F.lit(0), F.lit(width * settings.parts) - F.size(vector_col)))
    path = fresh_dir(spark, "whole-vectors")  # read in every round
    named = [F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)]
    kept.select(F.col(id_col).alias("id"), filled.alias("whole"), *named).write.parquet(path)
    table = spark.read.parquet(path)
    if table.limit(1).count():
        books = _first_books(table, settings, width)
    else:
        books = np.zeros((settings.parts, 0, width), dtype=np.int64)
    for _ in range(settings.rounds if books.size else 0):
        books = _refined(table, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, values in _blocks(batch, settings.parts * width):
                chosen, distance = nearest(values, books)
                digits, size = chosen.astype(np.uint8).tobytes().hex(), 2 * settings.parts
                code = pa.array([digits[i * size : (i + 1) * size] for i in range(len(values))], pa.string())
                others = [batch.column(i).slice(at, len(values)) for i in range(batch.num_columns) if batch.schema.names[i] != "whole"]
                yield pa.RecordBatch.from_arrays([*others, code, pa.array(distance.sum(axis=1))], names=out_names)

    others = [f for f in table.schema if f.name != "whole"]
    out_names = [f.name for f in others] + ["code", "error"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others) + ", code string, error bigint"
    codes = table.mapInArrow(coded, schema)
    renamed = [F.col("id").alias(id_col), *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)]]
    return codes.select(*renamed, "code", "error"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place in the part."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the ``embeddings`` table, with the error summed over all vectors of the same label."""
    codes, books = encode_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"), keep=("label",))
    root = fresh_dir(spark, "vector-codes")
    codes.write.parquet(f"{root}/codes")
    codes = spark.read.parquet(f"{root}/codes")
    # A written table has a known size: small totals are broadcast, large ones joined by a shuffle.
    codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).write.parquet(f"{root}/labels")
    totals = spark.read.parquet(f"{root}/labels")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256")
    )

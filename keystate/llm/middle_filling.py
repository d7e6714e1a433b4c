"""Fill-in-the-middle rearrangement of documents, with piece tables.

A document is never edited.  It is described by pieces, each a range of an immutable
buffer: the text itself or a marker.  Cutting a text splits a descriptor, an arrangement
permutes descriptors, and the inverse permutation restores the text.  A digest reads the
ranges in order, so it needs no joined copy of the text.

Where a document is cut, and into which form it is brought, follows from a hash of its id,
so a rerun or a lost executor gives the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.session import ship_package

#: Markers of the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: The pieces prefix, middle, suffix and the three markers (0 to 5) in the order of each form.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
#: The columns of a rearranged document after its id.
REARRANGED = (
    ("n", pa.int64()),
    ("form", pa.string()),
    ("prefix_chars", pa.int64()),
    ("middle_chars", pa.int64()),
    ("output", pa.string()),
    ("output_sha256", pa.string()),
)
ROWS_AT_ONCE = 200
CHARS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class MiddleSettings:
    """Percentages of documents left plain and, of the others, with the suffix first."""

    seed: str = "1"
    plain_percent: int = 10
    suffix_first_percent: int = 20


@dataclass(frozen=True)
class PieceTable:
    """A text as ranges ``(buffer, start, end)`` of immutable buffers, in code points."""

    buffers: tuple[str, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: str) -> PieceTable:
        return cls((text,), ((0, 0, len(text)),))

    def cut(self, at: int) -> PieceTable:
        """The same text with its last piece split, ``at`` units after that piece's start."""
        *before, (buffer, start, end) = self.pieces
        return PieceTable(self.buffers, (*before, (buffer, start, start + at), (buffer, start + at, end)))

    def joined(self, more: tuple[str, ...]) -> PieceTable:
        """With one further buffer and piece for each of ``more``."""
        n = len(self.buffers)
        return PieceTable(self.buffers + more, self.pieces + tuple((n + i, 0, len(m)) for i, m in enumerate(more)))

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        return PieceTable(self.buffers, tuple(self.pieces[i] for i in order))

    def text(self) -> str:
        return "".join(self.buffers[b][start:end] for b, start, end in self.pieces)

    def sha256(self) -> str:
        """The digest of the text in UTF-8, read piece by piece."""
        digest = hashlib.sha256()
        for b, start, end in self.pieces:
            for at in range(start, end, CHARS_AT_ONCE):
                digest.update(self.buffers[b][at : min(end, at + CHARS_AT_ONCE)].encode("utf-8", "replace"))
        return digest.hexdigest()


def rearrange(text: str, doc_id: object, settings: MiddleSettings = MiddleSettings()) -> tuple[str, PieceTable]:
    """The form of a document and its pieces in that form's order.

    A text that is empty or holds a marker stays plain, so that every output can be restored.
    """
    seeded = hashlib.sha256(f"{settings.seed}:{doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(seeded[i : i + 8], 16) for i in (0, 8, 16, 24))
    table = PieceTable.of(text)
    if not text or any(m in text for m in MARKERS) or plain % 100 >= 100 - settings.plain_percent:
        return "plain", table
    low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    form = "spm" if order % 100 < settings.suffix_first_percent else "psm"
    return form, table.cut(low).cut(high - low).joined(MARKERS).arranged(ARRANGEMENTS[form])


def restore(output: str, form: str) -> PieceTable:
    """The original text as pieces of a rearranged one: cut at its markers, in the inverse order."""
    table = PieceTable.of(output)
    if form == "plain":
        return table
    order = ARRANGEMENTS[form]
    at = 0
    for i in order[2::2]:  # the first marker starts the text
        start = output.index(MARKERS[i - 3], at + 3)
        table = table.cut(3).cut(start - at - 3)
        at = start
    inverse = tuple(order.index(i) for i in range(3))
    return table.cut(3).arranged(inverse)


def rearrange_documents(
    spark: SparkSession, docs: DataFrame, settings: MiddleSettings = MiddleSettings(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n (code points), form, prefix_chars, middle_chars, output and output_sha256.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``, where the
    text is unchanged and the two lengths are null.  A null text counts as empty.  Repeated rows
    are rearranged each, in the same way; other columns of ``docs`` are ignored.
    """
    ship_package(spark)
    named = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def row(doc_id: object, text: str) -> dict:
        form, table = rearrange(text, doc_id, settings)
        made = {"doc_id": doc_id, "n": len(text), "form": form, "output": table.text(), "output_sha256": table.sha256()}
        if form != "plain":
            sizes = [end - start for _, start, end in table.pieces]
            made |= {"prefix_chars": sizes[ARRANGEMENTS[form].index(0)], "middle_chars": sizes[ARRANGEMENTS[form].index(1)]}
        return made

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([("doc_id", batch.schema.types[0]), *REARRANGED])
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):  # small batches, so that long texts do not pile up
                ids, texts = (c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)
                yield pa.RecordBatch.from_pylist([row(*r) for r in zip(ids, texts)], schema)

    id_type = named.schema["doc_id"].dataType.simpleString()
    return named.mapInArrow(
        arrange, f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, output_sha256 string"
    )


def restored_text(spark: SparkSession, output: str = "output", form: str = "form", digest: bool = False) -> Column:
    """The original text of a rearranged one as a column, or with ``digest`` its SHA-256 only."""
    ship_package(spark)

    @F.arrow_udf("string")
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        tables = (restore(o.as_py(), f.as_py()) for o, f in zip(outputs, forms))
        return pa.array([t.sha256() if digest else t.text() for t in tables], pa.string())

    return restored(F.col(output), F.col(form))


def middle_filling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Rearranges every document of the ``documents`` table and restores it from the result; texts as digests."""
    done = rearrange_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", restored_text(spark, digest=True).alias("restored_sha256")
    )

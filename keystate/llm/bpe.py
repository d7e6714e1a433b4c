"""Byte-level BPE encoding and decoding with forced boundaries.

A pair of neighbouring bytes that occurs inside no vocabulary token can never be
merged across, so every such pair is a certain cut.  A text is first split by the
tokenizer's own word pattern, each piece is cut at its forced boundaries, the
fragments are merged independently of one another, and their ids are joined in
order.  Merging costs n log n of a fragment's length, and a fragment ends at the
first impossible pair, so even a very long text without spaces stays cheap.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.session import ship_package

#: The word pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_PIECES = 150_000
LONGEST_CACHED = 64
ROWS_AT_ONCE = 200
LONG_FRAGMENT = 100
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
NO_MERGE = 1 << 62


def _alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, reversed."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Pieces(dict):
    """Ids of the pieces seen so far as packed 32-bit numbers, encoded on first sight.

    When full, the pieces of the last round are kept aside, so that frequent ones survive.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode, self.last_round = encode, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.last_round.get(piece)
        if ids is None:
            ids = array("i", self.encode(piece.encode("utf-8", "replace"))).tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED_PIECES:
                self.last_round = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary file in tokenizer JSON form."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = _alphabet()
        to_bytes = lambda token: bytes(byte_of[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: to_bytes(t) for t, i in vocab.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [vocab[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]
        self.merges: dict[tuple[int, int], int] = {}  # rank and new id in one number, so that the lowest wins
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left], vocab[right]] = rank << ID_BITS | vocab[left + right]
        joined = bytearray(1 << 16)
        for token in vocab:
            if token not in self.special:
                raw = to_bytes(token)
                for a, b in zip(raw, raw[1:]):
                    joined[a << 8 | b] = 1
        self.joined = bytes(joined)
        names = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self.special_pattern = regex.compile(f"({names})") if names else None
        self.pieces = _Pieces(self.encode_piece)

    def fragments(self, raw: bytes) -> list[bytes]:
        """``raw`` cut at every byte pair that no token contains."""
        joined, cuts, start = self.joined, [], 0
        for i in range(1, len(raw)):
            if not joined[raw[i - 1] << 8 | raw[i]]:
                cuts.append(raw[start:i])
                start = i
        cuts.append(raw[start:])
        return cuts

    def merge(self, fragment: bytes) -> list[int]:
        """Apply the merges to one fragment: always the lowest rank, leftmost first."""
        if len(fragment) > LONG_FRAGMENT:
            return self._merge_long(fragment)
        known = self.merges.get
        ids = [self.byte_ids[b] for b in fragment]
        ranks = [known(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NO_MERGE:
            i = ranks.index(best)
            ids[i] = best & ID_MASK
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = known((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = known((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _merge_long(self, fragment: bytes) -> list[int]:
        """The same merges from a heap of candidate pairs, for n log n steps."""
        known = self.merges.get
        ids: list[int | None] = [self.byte_ids[b] for b in fragment]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m, i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := known((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)

        def push(i: int, j: int) -> None:
            if i >= 0 and j < n and (m := known((ids[i], ids[j]))) is not None:
                heapq.heappush(heap, (m, i, ids[i], ids[j]))

        while heap:
            m, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = m & ID_MASK, None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            push(before[i], i)
            push(i, after[i])
        return [x for x in ids if x is not None]

    def encode_piece(self, raw: bytes) -> list[int]:
        return [i for fragment in self.fragments(raw) for i in self.merge(fragment)]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; special tokens written out in it become their own ids."""
        if not text:
            return np.empty(0, dtype=np.int32)
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        packed = []
        for k, part in enumerate(parts):  # every second part is a special token
            if k % 2:
                packed.append(array("i", [self.special[part]]).tobytes())
            else:
                packed.append(b"".join(map(self.pieces.__getitem__, PIECES.findall(part))))
        return np.frombuffer(b"".join(packed), dtype=np.int32)

    def decode(self, ids) -> str:
        """The text of token ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Tokenizer:
    """A vocabulary file, read where the query is planned and sent to each executor once; its size is fixed."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        with open(path, encoding="utf-8") as f:
            self.definition = spark.sparkContext.broadcast(f.read())


_LOADED: dict[int, ByteBpe] = {}


def _loaded(shared) -> ByteBpe:
    """The vocabulary's tables, built once per Python worker."""
    key = hash(shared.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(shared.value)
    return _LOADED[key]


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, id_col: str = "doc_id", text_col: str = "text", decode: bool = True
) -> DataFrame:
    """One row per document: doc_id, ids (token ids of the whole text) and, on request, decoded (their text).

    A null or empty text has no ids and decodes to an empty text.  Repeated rows are
    encoded each; other columns of ``docs`` are ignored.
    """
    shared = tokenizer.definition

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = [bpe.encode(t) for t in rows.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))]
                if decode:
                    columns.append(pa.array([bpe.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc_id {named.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decode
    return named.mapInArrow(encode, schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of tokens and the digests of its ids and its decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes and decodes every document with a 50k byte-level vocabulary.

    ``vocabulary`` is a tokenizer JSON file; by default ``byte_bpe_50k.json`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_digests(encode_documents(docs, Tokenizer(spark, path)))

"""Quartile bucket digests: short fingerprints whose difference follows how much of a text changed.

Byte triplets of a text are hashed into 256 buckets and counted.  The digest holds,
for each bucket, the quartile its count falls into (two bits), and the text's length
on a logarithmic scale.  Two digests are compared by a difference score with an upper
bound, so a likeness between 0 and 1 follows.  A digest has 130 hexadecimal digits
whatever the length of the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from keystate.session import ship_package

BUCKETS = 256
#: Distances of the second and third byte of a triplet from its first.  Wide triplets depend on
#: the text itself more than on the letter sequences that are common in its language.
TRIPLETS = ((1, 3), (2, 5), (3, 7), (5, 11))
#: Zero bytes after a text, so that a triplet starts at every byte of it, however short it is.
_END = bytes(max(far for _, far in TRIPLETS))
_TABLES = np.array([np.random.default_rng(k).permutation(256) for k in range(3)], dtype=np.uint8)
#: Quartile differences of 0, 1, 2 and 3 steps count as these points.
POINTS = np.array([0, 1, 3, 5])
#: Points between two digests at which nothing is held to be alike: a share of the highest possible sum.
UNLIKE_SHARE = 0.3


def digest(text: str | None) -> str:
    """The fingerprint of one text; null counts as empty."""
    encoded = (text or "").encode("utf-8", "replace")
    n = len(encoded)
    raw = np.frombuffer(encoded + _END, dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for near, far in TRIPLETS:
        hashed = _TABLES[0][raw[:n]] ^ _TABLES[1][raw[near : near + n]] ^ _TABLES[2][raw[far : far + n]]
        counts += np.bincount(hashed, minlength=BUCKETS)
    quartiles = np.quantile(counts, (0.25, 0.5, 0.75))
    codes = np.searchsorted(quartiles, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = min(255, round(8 * np.log2(1 + n)))
    return f"{length:02x}{packed.astype(np.uint8).tobytes().hex()}"


def _codes(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), dtype=np.uint8).reshape(len(digests), -1)
    body = raw[:, 1:]
    return raw[:, 0].astype(int), np.stack([body >> s & 3 for s in (6, 4, 2, 0)], axis=2).astype(np.int8)


def compare(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Likeness of digests in pairs: 1 for equal ones, 0 from the bound of the difference score on."""
    (length_a, codes_a), (length_b, codes_b) = _codes(a), _codes(b)
    body = POINTS[np.abs(codes_a - codes_b)].sum(axis=(1, 2))
    limit = UNLIKE_SHARE * POINTS[-1] * BUCKETS
    return np.maximum(0.0, 1 - (body + 2 * np.abs(length_a - length_b)) / limit)


def fingerprint(spark: SparkSession, text: Column) -> Column:
    """The digest of a text column; equal texts have equal digests, null counts as empty."""
    ship_package(spark)

    @F.pandas_udf("string")
    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(digest)

    return digests(F.coalesce(text, F.lit("")))


def likeness(spark: SparkSession, a: Column, b: Column) -> Column:
    """The likeness (0 to 1) of two digest columns; null where a digest is missing."""
    ship_package(spark)

    @F.pandas_udf("double")
    def scores(x: pd.Series, y: pd.Series) -> pd.Series:
        both = (x.notna() & y.notna()).to_numpy()
        out = pd.Series(np.full(len(x), np.nan))
        if both.any():
            out[both] = compare(x[both], y[both])
        return out.where(both, None)

    return scores(a, b)

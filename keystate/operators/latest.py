"""Latest row per key.

Written as ``groupBy(key).agg(max(struct(order..., values...)))`` rather than
``row_number()`` over a window: the aggregate combines map-side (partial
aggregation), so a key holding a large share of the rows costs one small
partial result per input partition instead of one giant sorted window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` must identify a row within its key (e.g. ``ts, offset``), so
    ties never fall through to the value columns.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in order + values])
    return df.groupBy(*keys).agg(F.max(packed).alias("_top")).select(
        *keys, *[F.col("_top")[c].alias(c) for c in order + values]
    )


def latest_per_key(records: DataFrame, key: str = "k", values: list[str] | None = None) -> DataFrame:
    """Newest record per key by record time; equal times go to the higher offset."""
    return latest_by(records, [key], ["ts", "offset", "partition"], values or [])


def last_arrival_per_key(records: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Last-arrived record per key (highest offset); timestamps play no part."""
    return latest_by(records, keys, ["offset", "partition"], values)

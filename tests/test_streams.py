"""Streaming jobs equal the batch rules whatever the trigger size, and survive restarts.

Topic tables are cut into several Parquet files by arrival time (the same
cut points for every topic), and the streams read one file per trigger.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

import model
from keystate.sources.topics import read_topic_stream
from keystate.sources import tables

PIECES = 4


def cut_topics(base: str, names: list[str], pieces: int = PIECES) -> str:
    """Write each topic as ``pieces`` files split at common record-time cut points.

    Each record goes to the piece of its key's running-max time, so every key
    keeps its own order and pieces follow the global arrival order.
    """
    out = tempfile.mkdtemp(prefix="keystate-cut-")
    loaded = {n: pq.read_table(f"{base}/{n}.parquet") for n in names}
    all_ts = sorted(t for tb in loaded.values() for t in tb.column("timestamp").to_pylist())
    cuts = [all_ts[len(all_ts) * i // pieces] for i in range(1, pieces)]
    for name, tb in loaded.items():
        rows = tb.to_pylist()
        clock, piece = {}, []
        for i in sorted(range(len(rows)), key=lambda i: (rows[i]["offset"], rows[i]["partition"])):
            r = rows[i]
            k = (r["key"], r["partition"])
            clock[k] = r["timestamp"] if k not in clock else max(clock[k], r["timestamp"])
            piece.append((i, sum(clock[k] >= c for c in cuts)))
        idx = defaultdict(list)
        for i, p in piece:
            idx[p].append(i)
        folder = f"{out}/{name}"
        os.makedirs(folder)
        for p in range(pieces):
            path = f"{folder}/part-{p:03d}.parquet"
            pq.write_table(tb.take(sorted(idx[p])), path)
            os.utime(path, (1_000_000 + p, 1_000_000 + p))
    return out


@pytest.fixture(scope="module")
def cut_small(small):
    return cut_topics(small, ["ab_records", "a_updates", "b_updates", "left_texts", "right_texts", "family_snapshots"])


def stream(spark, folder, table, max_files=1):
    return read_topic_stream(spark, f"{folder}/{table}", max_files)


def test_replayed_batch_changes_nothing(spark, tmp_path):
    root, schema = str(tmp_path / "table"), "key string, product bigint"
    first = spark.createDataFrame([("a", 1), ("b", 2), ("d", 4)], schema)
    second = spark.createDataFrame([("a", 5, None), ("c", 3, False), ("d", None, True)], f"{schema}, deleted boolean")
    for batch in (0, 1, 1):
        tables.append_batch((first, second)[batch], root, batch)
        got = sorted(map(tuple, tables.read_upserts(spark, root, schema, ["key"]).collect()))
    assert got == [("a", 5), ("b", 2), ("c", 3)]
    assert tables.read_upserts(spark, root, schema, ["key"], before=1).count() == 3


def test_repeated_merge_changes_nothing(spark, tmp_path):
    root, schema = str(tmp_path / "versioned"), "key string, product bigint"
    first, second = spark.createDataFrame([("a", 1), ("b", 2)], schema), spark.createDataFrame([("a", 5), ("c", 3)], schema)
    assert tables.upsert_merge(spark, root, first, ["key"], 1)
    assert tables.upsert_merge(spark, root, second, ["key"], 2)
    assert not tables.upsert_merge(spark, root, first, ["key"], 2)
    assert sorted(map(tuple, tables.read_current(spark, root, schema).collect())) == [("a", 5), ("b", 2), ("c", 3)]

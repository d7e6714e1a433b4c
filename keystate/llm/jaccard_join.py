"""Exact Jaccard join of documents on word shingles, as a join in metric space.

The Jaccard distance is a metric.  A pivot therefore bounds the distance of two documents:
it is at least the difference of their distances to the pivot.  Documents are dealt into
the region of their nearest pivot (a Voronoi region); those near a border also go to the
regions across it, as far as the triangle inequality allows a partner there.  Regions that
are still too large are divided again, small ones are joined on the spot.

Texts that have nothing in common all lie at distance 1 from each other and from every
pivot, so pivots cannot part them.  Coarse regions come first, therefore.  A document can
only link if others hold most of its shingles, and in an order from rare to common shingles
two linked documents meet in the first ones of both (a prefix filter).  Documents that meet
there, directly or through others, share a region, and all others are alone.  Later steps
keep linked documents in one region, and in the end their sets are compared.

Equal sets are joined as one.  The result names groups, never the pairs inside them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.llm.words import mix, shingle_set
from keystate.operators.graph import connected_components
from keystate.session import ship_package, work_root

ROWS_AT_ONCE = 250  # at most 256: the postings number the documents of a batch in one byte
POSTINGS_A_BUCKET = 2_000_000
FREQUENT_SHINGLES = 1 << 16
TOP_COUNT = (1 << 15) - 1
FILTER_BITS = 1 << 23
SETS_AT_ONCE = 128


@dataclass(frozen=True)
class JoinSettings:
    """Documents link when ``100 * shared >= percent * all`` of their distinct shingles of ``words`` words.

    ``leaf_docs`` and ``leaf_shingles`` bound a region that is joined in one task; larger
    ones are divided by ``pivots`` pivots, ``levels`` times at most, and then in tiles.
    Regions that pivots cannot part are cut into tiles at once.
    """

    words: int = 5
    percent: int = 80
    leaf_docs: int = 4_000
    leaf_shingles: int = 4_000_000
    pivots: int = 12
    levels: int = 3


class Sets:
    """Shingle sets laid out one after the other, for counting what one shares with many."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets], dtype=np.int64)
        self.end = np.cumsum(self.size)
        _, self.flat, self.seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.marked = np.zeros(len(self.seen), dtype=np.int64)

    def members(self, i: int) -> np.ndarray:
        return self.flat[self.end[i] - self.size[i] : self.end[i]]

    def shared(self, i: int, low: int, high: int) -> np.ndarray:
        """Number of shingles that set ``i`` shares with each of the sets from ``low`` to ``high``."""
        self.marked[self.members(i)] = 1
        first = self.end[low] - self.size[low]
        hits = self.marked[self.flat[first : self.end[high - 1]]]
        self.marked[self.members(i)] = 0
        return np.add.reduceat(hits, self.end[low:high] - self.size[low:high] - first)


class Overlaps:
    """Counts what some sets share with many others.

    Shingles that a tenth of the sets hold are columns of a matrix, whose products count them.
    Of every other shingle the few holders are listed.  Near copies of one text thus take
    time for their differences, not for all that they share.
    """

    def __init__(self, layout: Sets):
        self.layout, self.n = layout, len(layout.size)
        owner = np.repeat(np.arange(self.n), layout.size)
        common = layout.seen >= max(2, self.n / 10)
        often = common[layout.flat]
        self.matrix = np.zeros((self.n, int(common.sum())), dtype=np.float32)
        self.matrix[owner[often], (np.cumsum(common) - 1)[layout.flat[often]]] = 1
        self.rare = ~common
        listed = self.rare[layout.flat]
        self.holders = owner[listed][np.argsort(layout.flat[listed], kind="stable")]
        self.count = np.where(self.rare, layout.seen, 0)
        self.first = np.cumsum(self.count) - self.count

    def shared(self, rows: np.ndarray, low: int, high: int) -> np.ndarray:
        """Number of shingles that each set of ``rows`` shares with each of the sets from ``low`` to ``high``."""
        result = (self.matrix[rows] @ self.matrix[low:high].T).astype(np.int64)
        for at, i in enumerate(rows):
            members = self.layout.members(i)
            members = members[self.rare[members]]
            if len(members):
                count = self.count[members]
                places = np.arange(count.sum()) + np.repeat(self.first[members] - np.cumsum(count) + count, count)
                result[at] += np.bincount(self.holders[places], minlength=self.n)[low:high]
        return result


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number for each (non-empty) set; sets that are linked, directly or through others, share it.

    The set that shares most with the others is the pivot.  All sets it links to form one
    group at once.  Every other set is compared with those whose distance to the pivot
    differs from its own by no more than the linking distance.
    """
    n = len(sets)
    group = np.arange(n)
    if n < 2:
        return group
    layout = Sets(sets)
    pivot = int(np.argmax(np.add.reduceat(layout.seen[layout.flat], layout.end - layout.size) / layout.size))
    shared = layout.shared(pivot, 0, n)
    distance = 1 - shared / (layout.size + layout.size[pivot] - shared)
    order = np.argsort(distance, kind="stable")
    distance, shared, layout = distance[order], shared[order], Sets([sets[i] for i in order])
    group[100 * shared >= percent * (layout.size + layout.size[0] - shared)] = 0
    reach = 1 - percent / 100 + 1e-9
    near = np.searchsorted(distance, distance - reach, side="left")
    far = np.searchsorted(distance, distance + reach, side="right")
    left = np.flatnonzero(group)
    overlaps = Overlaps(layout) if len(left) else None
    while len(left):
        rows, left = left[:SETS_AT_ONCE], left[SETS_AT_ONCE:]
        low, high = int(near[rows].min()), int(far[rows].max())
        common = overlaps.shared(rows, low, high)
        linked = 100 * common >= percent * (layout.size[rows, None] + layout.size[low:high] - common)
        for found in linked:
            merged = group[low:high][found]
            if (merged != merged[0]).any():
                group[np.isin(group, merged)] = merged.min()
        left = left[group[left] != 0]  # linked to the pivot's group: partners outside of it find these sets
    result = np.empty(n, dtype=np.int64)
    result[order] = group
    return result


def pivot_distances(sets: list[np.ndarray], pivots: list[np.ndarray]) -> np.ndarray:
    """Jaccard distances of each set (rows) to each pivot (columns)."""
    layout = Sets([*sets, *pivots])
    n, result = len(sets), []
    for j in range(len(pivots)):
        shared = layout.shared(n + j, 0, n)
        result.append(1 - shared / (layout.size[:n] + layout.size[n + j] - shared))
    return np.array(result).T


def _shingles(column: pd.Series) -> list[np.ndarray]:
    return [np.asarray(s, dtype=np.int64).view(np.uint64) for s in column]


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    """128-bit digests of shingle sets, as two columns."""
    raw = b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets)
    return np.frombuffer(raw, dtype=np.int64).reshape(-1, 2)


def _describe(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Size and digest of the shingle set of each document.

    The first row of a batch also names the shingles that a twentieth of its different sets hold.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[at : at + ROWS_AT_ONCE]
                sets = [shingle_set(t, settings.words) for t in rows["text"]]
                digests = _digests(sets)
                different = np.unique(digests[:, 0], return_index=True)[1]
                shingles, held = np.unique(np.concatenate([sets[i] for i in different]), return_counts=True)
                frequent = shingles[held >= max(10, len(different) / 20)].view(np.int64)
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].array,
                        "n_shingles": [len(s) for s in sets],
                        "high": digests[:, 0],
                        "low": digests[:, 1],
                        "frequent": [frequent] + [None] * (len(rows) - 1),
                    }
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(describe, f"doc_id {id_type}, n_shingles long, high long, low long, frequent array<long>")


def _post(docs: DataFrame, settings: JoinSettings, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Which sets hold which shingles, packed by bucket and batch.

    A posting takes seven bytes: the rest of the shingle's hash and the number of its set in
    ``digests``.  Frequent shingles need no count, so their postings go to buckets by set, and
    no bucket gets a shingle that a large share of all documents holds.
    """

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                sets = [shingle_set(t, settings.words) for t in batch["text"].iloc[at : at + ROWS_AT_ONCE]]
                digests, different = np.unique(_digests(sets)[:, 0], return_index=True)
                sets = [sets[i] for i in different]
                shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                known = np.isin(shingles, frequent)
                bucket = np.where(known, digests.view(np.uint64)[owner], shingles) % np.uint64(buckets)
                rest = np.where(known, shingles, shingles // np.uint64(buckets))
                group = bucket.astype(np.int64) * 2 + known
                order = np.argsort(group, kind="stable")
                group, first = np.unique(group[order], return_index=True)
                rows = []
                for g, part in zip(group, np.split(order, first[1:])):
                    used, number = np.unique(owner[part], return_inverse=True)
                    packed = rest[part].view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
                    rows.append((g >> 1, bool(g & 1), digests[used], number.astype(np.uint8).tobytes(), packed))
                yield pd.DataFrame(rows, columns=["bucket", "known", "digests", "numbers", "hashes"])

    return docs.select("text").mapInPandas(post, "bucket long, known boolean, digests array<long>, numbers binary, hashes binary")


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hash and set digest of each different posting, by hash."""
    if rows.empty:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    short = np.frombuffer(b"".join(rows["hashes"]), dtype=np.uint8).reshape(-1, 6)
    wide = np.zeros((len(short), 8), dtype=np.uint8)
    wide[:, :6] = short
    hashes = wide.view(np.uint64).ravel()
    digests = np.concatenate([d[np.frombuffer(n, dtype=np.uint8)] for d, n in zip(rows["digests"], rows["numbers"])])
    order = np.lexsort((digests, hashes))
    hashes, digests = hashes[order], digests[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (digests[1:] != digests[:-1])
    return hashes[new], digests[new]


def _shared_shingles(rows: pd.DataFrame) -> pd.DataFrame:
    """The shingles of one bucket that several sets hold, a row for each such set.

    So there are as many rows as shared shingles, however many buckets there are.  A shingle
    becomes a number that starts with its count, so that rare ones sort first.
    """
    known = rows["known"].to_numpy(dtype=bool)
    hashes, digests = _unpack(rows[~known])
    _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    held = np.minimum(counts, TOP_COUNT - 1)[place]
    hashes = hashes + mix(rows["bucket"].to_numpy()[:1].astype(np.uint64))
    known_hashes, known_digests = _unpack(rows[known])
    hashes = np.concatenate([hashes[held > 1], known_hashes])
    digests = np.concatenate([digests[held > 1], known_digests])
    held = np.concatenate([held[held > 1], np.full(len(known_hashes), TOP_COUNT)])
    numbers = (held << 47) | (mix(hashes) >> np.uint64(17)).astype(np.int64)
    return pd.DataFrame({"high": digests, "shared": numbers})


def _meeting_points(docs: DataFrame, described: DataFrame, settings: JoinSettings) -> DataFrame:
    """node and point: two documents whose different sets link have a point in common.

    A linked set has ``percent`` of its shingles in common with its partner.  The rarest of
    these is among the first ``n - needed + 1`` shingles of both sets.  Shingles that no other
    set holds come first in that order and are no points.
    """
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    often = described.select(F.explode("frequent").alias("shingle")).groupBy("shingle").count()
    often = often.orderBy(F.desc("count"), "shingle").limit(FREQUENT_SHINGLES).collect()
    frequent = np.array([r["shingle"] for r in often], dtype=np.int64).view(np.uint64)
    postings = _post(docs, settings, frequent, max(1, -(-total // POSTINGS_A_BUCKET)))
    shared = postings.groupBy("bucket").applyInPandas(_shared_shingles, "high long, shared long")
    shared = shared.groupBy("high").agg(F.array_sort(F.collect_list("shared")).alias("shared"))
    sets = described.groupBy("high", "low").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n")).where("node is not null")
    beyond = F.size("shared") - F.expr(f"({settings.percent} * n + 99) div 100").cast("int") + 1
    able = shared.join(sets, "high").withColumn("points", beyond).where("points > 0")
    return able.select("node", F.explode(F.slice("shared", 1, F.col("points"))).alias("point"))


def _candidate_sets(docs: DataFrame, regions: DataFrame, settings: JoinSettings) -> DataFrame:
    """node, region, size and shingles of the documents that stand for their set in a region.

    A bit field of fixed size, one bit per hashed id, tells most other documents apart before
    anything is shuffled, so that only shingle sets travel, not all texts.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    fields = regions.groupBy(F.bitmap_bucket_number(place("node")).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("node"))).alias("bits")
    )
    filled = {r["at"]: np.unpackbits(np.frombuffer(r["bits"], dtype=np.uint8), bitorder="little") for r in fields.collect()}
    width = 8 * 4096
    bits = np.zeros(FILTER_BITS, dtype=np.uint8)
    for at, field in filled.items():
        bits[(at - 1) * width : at * width] = field
    packed = np.packbits(bits, bitorder="little")

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["place"].to_numpy() - 1
            batch = batch[(packed[at >> 3] >> (at & 7).astype(np.uint8) & 1) > 0]
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start : start + ROWS_AT_ONCE]
                sets = [shingle_set(t, settings.words).view(np.int64) for t in rows["text"]]
                yield pd.DataFrame({"node": rows["doc_id"].array, "shingles": sets, "size": [len(s) for s in sets]})

    node = docs.schema["doc_id"].dataType.simpleString()
    known = docs.where("doc_id is not null").select("doc_id", "text", place("doc_id").alias("place"))
    sets = known.mapInPandas(shingles, f"node {node}, shingles array<long>, size int").where("size > 0")
    return sets.join(regions, "node").select("node", "region", "shingles", "size")


def _weights(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Regions with their number of documents, and whether one task can join them."""
    sums = members.groupBy("region").agg(F.count("*").alias("docs"), F.sum("size").alias("total"))
    return sums.withColumn("small", (F.col("docs") <= settings.leaf_docs) & (F.col("total") <= settings.leaf_shingles))


def _deal(members: DataFrame, weights: DataFrame, settings: JoinSettings) -> DataFrame:
    """node, region and part: deals the documents of large regions to their pivots, border documents to several.

    With ``reach`` as the largest distance of linked documents, a pivot holds what lies
    within ``1 - 2 * reach`` of it, and the window around that.  Documents that are farther
    from all pivots form one more part, of which a partner nearer to a pivot is no part:
    the two meet in the window of that pivot.
    """
    drawn = F.pmod(F.xxhash64("node", "region"), F.lit(settings.pivots))
    pivots = members.groupBy("region", drawn.alias("number")).agg(F.min_by("shingles", F.xxhash64("region", "node")).alias("shingles"))
    chunks = F.greatest(F.ceil(F.col("docs") / 500), F.ceil(F.col("total") / 500_000))
    spread = weights.select("region", chunks.cast("int").alias("chunks"))
    left = members.join(spread, "region").withColumn("chunk", F.pmod(F.hash("node"), F.col("chunks")))
    every = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("at_chunk")
    right = pivots.join(spread, "region").select(F.col("region").alias("at_region"), "number", F.col("shingles").alias("around"), every)
    reach = 1 - settings.percent / 100

    def deal(docs: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        if docs.empty:
            return pd.DataFrame({"node": [], "region": [], "part": []})
        distance = pivot_distances(_shingles(docs["shingles"]), _shingles(around["around"]))
        nearest = distance.min(axis=1, keepdims=True)
        held = distance <= np.minimum(nearest + 2 * reach, 1 - reach) + 1e-9
        row, column = np.nonzero(np.hstack([held, nearest > 1 - 2 * reach]))
        names = [f"{docs['region'].iloc[0]}/{k}" for k in [*around["number"], "far"]]
        dealt = docs.iloc[row]
        return pd.DataFrame({"node": dealt["node"].array, "region": dealt["region"].array, "part": [names[c] for c in column]})

    grouped = left.groupBy("region", "chunk").cogroup(right.groupBy("at_region", "at_chunk"))
    node = members.schema["node"].dataType.simpleString()
    return grouped.applyInPandas(deal, f"node {node}, region string, part string")


def _parted(dealt: DataFrame, weights: DataFrame) -> DataFrame:
    """The regions whose parts take at most half the comparisons of the whole.

    Near copies of one text lie within reach of every pivot, so each part would hold nearly all of them.
    """
    parts = dealt.groupBy("region", "part").agg(F.count("*").cast("double").alias("n"))
    work = parts.groupBy("region").agg(F.sum(F.col("n") * F.col("n")).alias("work"))
    return work.join(weights, "region").where(2 * F.col("work") <= F.col("docs") * F.col("docs")).select("region")


def _tile(members: DataFrame, weights: DataFrame, settings: JoinSettings) -> DataFrame:
    """Cuts regions into chunks and gives each pair of chunks a region: any two documents meet in one."""
    chunks = F.greatest(F.ceil(2 * F.col("docs") / settings.leaf_docs), F.ceil(2 * F.col("total") / settings.leaf_shingles))
    cut = members.join(weights.select("region", chunks.cast("int").alias("chunks")), "region")
    cut = cut.withColumn("own", F.pmod(F.hash("node"), F.col("chunks"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    name = F.concat_ws("/", "region", F.least("own", "other").cast("string"), F.greatest("own", "other").cast("string"))
    return cut.select("node", name.alias("region"), "shingles", "size")


def _join_regions(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """node and group for every document that links to another one of its region."""
    total = members.agg(F.sum("size")).first()[0] or 0
    packs = max(1, -(-total // 500_000))  # small regions share a task call

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, groups = [], []
        for region, part in rows.groupby("region", sort=False):
            if len(part) < 2:
                continue
            found = linked_groups(_shingles(part["shingles"]), settings.percent)
            several = np.bincount(found)[found] > 1
            nodes.extend(part["node"][several].tolist())
            groups.extend(f"{region}:{g}" for g in found[several])
        return pd.DataFrame({"node": pd.Series(nodes, dtype=rows["node"].dtype), "group": pd.Series(groups, dtype=object)})

    node = members.schema["node"].dataType.simpleString()
    packed = members.withColumn("pack", F.pmod(F.xxhash64("region"), F.lit(packs)))
    return packed.groupBy("pack").applyInPandas(join, f"node {node}, group string")


def similar_documents(
    spark: SparkSession, docs: DataFrame, settings: JoinSettings = JoinSettings(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that can be reached by links, the document
    itself included.  A text with fewer words than a shingle is one shingle; one without
    words, or a null text, links to nothing.  Rows that share an id count as one document.
    Documents with a null id keep a null component unless an equal set has an id.  Other
    columns of ``docs`` are ignored.
    """
    ship_package(spark)
    work_root(spark)
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = _describe(named, settings).checkpoint()
    filled = described.where("n_shingles > 0")
    copies = filled.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = filled.join(copies, ["high", "low"], "left").withColumn("node", F.coalesce("first", "doc_id"))

    points = _meeting_points(named, filled, settings).checkpoint()
    common = points.groupBy("point").agg(F.count_distinct("node").alias("n")).where("n > 1").select("point")
    regions = connected_components(points.join(common, "point"), node="node", group="point")
    regions = regions.select("node", F.col("component").cast("string").alias("region"))
    members = _candidate_sets(named, regions, settings).checkpoint()

    leaves = []
    for level in range(settings.levels + 1):
        weights = _weights(members, settings).checkpoint()
        leaves.append(members.join(weights.where("small and docs > 1").select("region"), "region", "left_semi"))
        large = weights.where("not small")
        if not large.limit(1).count():
            break
        rest = members.join(large.select("region"), "region", "left_semi")
        if level == settings.levels:
            leaves.append(_tile(rest, large, settings))
            break
        dealt = _deal(rest, large, settings).checkpoint()
        parted = _parted(dealt, large).checkpoint()
        leaves.append(_tile(rest.join(parted, "region", "left_anti"), large, settings))
        parts = dealt.join(parted, "region", "left_semi")
        members = rest.join(parts, ["node", "region"]).select("node", F.col("part").alias("region"), "shingles", "size").checkpoint()
    links = None
    for leaf in leaves:
        found = _join_regions(leaf.select("node", "region", "shingles", "size"), settings)
        links = found if links is None else links.unionByName(found)
    labels = connected_components(links, node="node", group="group")
    return (
        described.where("n_shingles = 0")
        .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
        .unionByName(
            placed.join(labels, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
        )
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """``docs`` with all its columns, keeping of each group of linked documents the one with the smallest id.

    Rows that share an id are one document, of which the smallest row stays.  Rows without
    an id stay.
    """
    found = similar_documents(spark, docs, settings).checkpoint()
    later = found.where("component_id < doc_id").select("doc_id").distinct()
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    kept = docs.join(later, "doc_id", "left_anti").select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select("row.*"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups the ``documents`` table by three-word shingles at a similarity of 0.9."""
    return similar_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), JoinSettings(words=3, percent=90))

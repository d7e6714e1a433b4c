"""Folder tables: versioned snapshots and keyed upserts on plain Parquet.

Without a table format on the classpath, a table is a folder of versions::

    <root>/v=00000000000000000001/   (one complete Parquet write each)
    <root>/v=00000000000000000002/

A version becomes visible only once Spark's committer has written its
``_SUCCESS`` marker, so readers see either a whole old version or a whole new
one.  A committed version is never written again: a replayed micro-batch is
recognised and skipped, and only an unfinished attempt at the same version
(the job's own earlier try) is replaced.  Old versions are left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, LongType, StructField, StructType

from keystate.session import written

_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _published_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    jvm = spark.sparkContext._jvm
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    """The newest published version, or None for an empty table."""
    versions = _published_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{version:020d}"


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """Read the newest published version, or None when nothing is published."""
    v = current_version(spark, root)
    if v is None:
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, v))


def read_version(spark: SparkSession, root: str, version: int, schema: str) -> DataFrame:
    """One version of a table; version 0 is the empty table before the first."""
    return spark.read.schema(schema).parquet(version_path(root, version)) if version else spark.createDataFrame([], schema)


def publish(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version``; it becomes current when the commit succeeds."""
    path = version_path(root, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression="zstd")
    return path


def upsert_merge(spark: SparkSession, root: str, changes: DataFrame, keys: list[str], version: int,
                 delete_col: str | None = None) -> bool:
    """Merge keyed ``changes`` into the table and publish them as ``version``.

    Rows of the current version whose key appears in ``changes`` are replaced;
    when ``delete_col`` is given, change rows where it is true remove the key.
    A version at or below the current one was already applied (a replay) and
    is skipped.  Returns True when a new version was published.
    """
    cur = current_version(spark, root)
    if cur is not None and version <= cur:
        return False
    upserts = changes if delete_col is None else changes.where(~F.col(delete_col)).drop(delete_col)
    if cur is None:
        merged = upserts
    else:
        old = spark.read.schema(upserts.schema).parquet(version_path(root, cur))
        merged = old.join(changes.select(*keys).distinct(), keys, "left_anti").unionByName(upserts)
    publish(merged, root, version)
    return True


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``.

    For folder tables whose contract is that a rerun replaces what the job
    wrote before (archives, daily snapshots) instead of appending it twice.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# --- tables of appended batches --------------------------------------------------
#
# A streaming sink never changes what it has written.  Each micro-batch appends its rows as
# ``<root>/batch_id=<n>``; a replayed batch writes the same folder again.  Where rows replace
# earlier ones, the reader takes the newest row per key.


def append_batch(rows: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write the rows of one micro-batch."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)  # few files per folder, however many tasks made the rows
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root}/batch_id={batch_id}", compression="zstd")


def _typed(schema: str | StructType, **more: DataType) -> StructType:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([f for f in fields if f.name not in more] + [StructField(n, t) for n, t in more.items()])


def read_batches(spark: SparkSession, root: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """All appended rows with their ``batch_id``, or those of the batches before ``before``."""
    wanted = _typed(schema, batch_id=LongType())
    if before == 0:  # nothing is written yet
        return spark.createDataFrame([], wanted)
    rows = spark.read.schema(wanted).parquet(root)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def read_upserts(
    spark: SparkSession, root: str, schema: str | StructType, keys: list[str], before: int | None = None, order: str = "batch_id"
) -> DataFrame:
    """The newest row per key (the highest ``order``), without keys whose newest row deletes them.

    A row deletes its key when its column ``deleted``, which need not exist, is true.
    """
    names = _typed(schema).names
    rows = read_batches(spark, root, _typed(schema, deleted=BooleanType()), before)
    if before is not None:
        return _newest(rows, names, keys, order)
    # Most keys of a long table have one row.  Only those with several need to be brought together,
    # and finding them takes the keys alone.
    keyed = rows.withColumn("_key", F.struct(*keys))
    several = written(keyed.groupBy("_key").agg(F.count("*").alias("n")).where("n > 1").select("_key"))
    once = keyed.join(several, "_key", "left_anti").where("deleted is not true").select(*names)
    return once.unionByName(_newest(keyed.join(several, "_key", "left_semi"), names, keys, order))


def _newest(rows: DataFrame, names: list[str], keys: list[str], order: str) -> DataFrame:
    values = F.struct(*[n for n in names if n not in keys], "deleted")
    last = rows.groupBy(*keys).agg(F.max_by(values, F.struct(order)).alias("_row"))
    return last.where("_row.deleted is not true").select(*[F.col(n if n in keys else f"_row.{n}").alias(n) for n in names])

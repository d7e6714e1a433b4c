"""Session helpers and the shared working folder.

Jobs that must write (topic folders, upsert tables, quarantines, lineage
cuts) put their files under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent (local runs and
tests) does :func:`work_root` create a private scratch folder and register
it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[str, str] = {}
_SHIPPED: set[str] = set()


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "keystate") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a scratch folder is made once per session and registered as
    the checkpoint folder, so that ``DataFrame.checkpoint()`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_ROOT:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="keystate-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOT[key])
    return _LOCAL_ROOT[key]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back, for tables that are read several ways.

    Like a checkpoint it ends the lineage, but it is compressed by column, and readers take only
    the columns they need.
    """
    path = fresh_dir(df.sparkSession, "written")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Jobs that run pandas functions on executors call this once per session; the
    package is zipped on the driver and distributed with ``addPyFile``.
    """
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    zip_dir = tempfile.mkdtemp(prefix="keystate-pyfiles-")
    zip_path = os.path.join(zip_dir, "keystate.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED.add(key)

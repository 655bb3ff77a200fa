"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Streaming state on disk, of which each batch saves its changes; small partitions reserve no space for later.
_DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    return spark.conf.get(CHECKPOINT_DIR_KEY, None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; where none is set, one in the warehouse folder.

    A cluster must name a folder unless its warehouse is on shared storage: a folder
    of one machine would lose what the others wrote.
    """
    current = checkpoint_dir(spark)
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
        current = f"{warehouse}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs, under the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/feedlens-{name}-{uuid.uuid4().hex}"


def complete_outputs(spark: SparkSession, root: str, within: str = ".") -> list[str]:
    """Names of the folders in ``root`` whose output (in their folder ``within``) was written to the end, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(root)):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path(root))]
    return sorted(name for name in names if fs.exists(path(f"{root}/{name}/{within}/_SUCCESS")))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    For plans that read one expensive input (such as parsed documents) in
    several branches: the input is computed once, and a lost executor
    re-reads the written copy instead of recomputing the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """As `materialize`, but as compressed Parquet, from which later reads take only some columns."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state on disk, so it may outgrow memory."""
    before = {key: spark.conf.get(key, None) for key in _DISK_STATE}
    for key, value in _DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

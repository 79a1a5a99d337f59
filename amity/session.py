"""Session defaults and the shared working folder.

Jobs never pick a machine-local temporary folder: anything they must write
(checkpoints, stream outputs, lineage cuts) goes below the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Settings every job relies on: adaptive execution re-plans joins from
#: runtime sizes (broadcasting a side only when its measured size is below
#: the threshold), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    STATE_PROVIDER: ROCKSDB,
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "amity",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextlib.contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; a stream takes over the settings of its start.

    One that goes on from a checkpoint stays with the store it began with.
    """
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset on a local master (one machine) a new folder is made once
    and set on the Spark context; on a cluster an unset folder is an error,
    because no machine-local folder is visible to every executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="amity-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path below the shared folder, unique to this call."""
    return "/".join([checkpoint_root(spark), "amity", *parts, uuid.uuid4().hex])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back (lineage cut).

    For an intermediate result that several branches of a job read: each
    branch then scans the written copy instead of recomputing it, and a lost
    executor cannot force the upstream shuffles to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared folder and read it back.

    Like ``materialize``, and joins know the size of the table. For the state
    of loops; the table stays until the shared folder is cleaned.
    """
    path = scratch_path(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

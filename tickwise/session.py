"""Session settings and the shared checkpoint location."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution (partition
# coalescing and skew-join splitting for hot tickers) and UTC as the session
# zone for anything a user formats. The jobs' own time handling does not
# depend on the session zone.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# RocksDB keeps streaming state off the JVM heap. A stream keeps the store that it was started with.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings tickwise is designed around to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that checkpoints and lineage cuts go to.

    The cluster names it in ``spark.checkpoint.dir``; jobs never fall back to
    a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within it can keep a state per key of their own (``transformWithState``), which needs RocksDB."""
    before = {key: spark.conf.get(key) for key in CLUSTER_DEFAULTS}
    try:
        for key, value in CLUSTER_DEFAULTS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)

"""Session settings and shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC event times and adaptive
# query execution (runtime broadcast of small sides, skew-join splitting,
# partition coalescing).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# State store for streams whose keyed state grows with the data (running
# counts over many keys, de-duplication that never forgets, stream-to-stream
# joins): RocksDB keeps the state on local disk instead of the JVM heap and
# checkpoints it incrementally.  It is recorded in a query's checkpoint at
# its first start.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app: str = "rill", master: str | None = None,
                  conf: dict[str, str] | None = None, large_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``large_state`` selects the RocksDB state store for stateful streams.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(LARGE_STATE_CONF if large_state else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting.  Jobs that need scratch space or stream
    checkpoints put them below this folder so that any executor can read them
    after a failure.
    """
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir with a shared folder")
    return root.rstrip("/")


def storage(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` is on, and the path itself."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

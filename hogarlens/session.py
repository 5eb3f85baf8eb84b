"""Session settings and shared working folders."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# Streaming state (roster rows seen, per-household roll-ups) lives in RocksDB on executor
# disk within a fixed amount of memory; the default store would hold all of it in the JVM heap.
# A micro-batch saves its changes alone, and rows are written without looking them up to count them.
STREAM_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# runtime sizes (small sides become broadcasts only when they measure small),
# splits skewed shuffle partitions and coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of tables no longer referenced are removed by Spark itself,
    # so jobs that checkpoint reused tables do not fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **STREAM_STATE_CONF,
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hogarlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    if master.startswith("local"):
        # In local mode the driver JVM is the only executor.
        builder = builder.config("spark.driver.memory", "8g")
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextlib.contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Run a block with ``conf`` set in the session; afterwards the session is as before."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, stage stream state or keep resumable progress put
    their files below this folder, so that every executor can reach them.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:  # an unset key raises in some versions
            root = None
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"

"""Session settings the jobs are written for, and the shared folder they stage files in."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: adaptive execution re-plans joins and partition counts
# from runtime sizes, splits skewed join partitions, and times are read as UTC.
# Streaming state (the whole-stream de-duplication keeps every distinct record) lives
# in RocksDB on local disk with changelog checkpoints, not in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Size aimed at for a file split and for a shuffle partition (see scale_conf).
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# The jobs aggregate before they shuffle; this share of the input is what they then move at most.
SHUFFLED_SHARE = 1 / 16
# With more scan tasks than this, the blocks between them and the next stage get too many.
MAX_SCAN_TASKS = 100_000


def scale_conf(input_bytes: int, shuffled_bytes: int | None = None) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of input files.

    Shuffle partitions follow the bytes that are shuffled (by default a fixed share of the
    input, at least 200 partitions), not the input; adaptive execution merges those that turn
    out small. File splits grow beyond the target only for inputs of tens of terabytes.
    """
    shuffled = input_bytes * SHUFFLED_SHARE if shuffled_bytes is None else shuffled_bytes
    return {
        "spark.sql.files.maxPartitionBytes": str(max(TARGET_PARTITION_BYTES, -(-input_bytes // MAX_SCAN_TASKS))),
        "spark.sql.shuffle.partitions": str(max(200, math.ceil(shuffled / TARGET_PARTITION_BYTES))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    }


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files under ``path`` (a file, folder or pattern), as its file system reports it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(place) or [])


def apply_recommended_conf(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Set the runtime SQL options above on an existing session; with ``input_bytes``,
    also the partition sizes of :func:`scale_conf`."""
    conf = dict(RECOMMENDED_CONF)
    if input_bytes is not None:
        conf.update(scale_conf(input_bytes))
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Staged files and checkpoints go here so that any executor can read them after
    another one is lost. On a cluster it raises when the session names no such
    folder; a local-mode session, whose executors share one machine, gets a new
    temporary folder instead.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir and spark.sparkContext.master.startswith("local"):
        conf_dir = tempfile.mkdtemp(prefix="sourcetags-")
    if not conf_dir:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for staged files")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def read_once(df: DataFrame) -> DataFrame:
    """``df``, for a single action: Spark removes its shuffle files when that ends.

    They would otherwise stay on the executors' disks until the JVM happens to collect the
    plan, so a job of many steps would hold the shuffles of all of them at once.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The setting counts when a DataFrame is made, not when it runs.
        return df.select("*")
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once now and saved to the shared checkpoint folder, lineage cut.

    For a small intermediate (a profile, per-source totals, daily counts) that a job
    reads from several branches: without it each branch would scan and aggregate
    the events again, and a lost executor would force a re-scan too.
    """
    shared_dir(df.sparkSession)
    return read_once(df).checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/sourcetags/{name}-{uuid.uuid4().hex[:12]}"

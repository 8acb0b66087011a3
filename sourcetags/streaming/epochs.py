"""Result tables rewritten once per micro-batch, safe to replay.

A ``foreachBatch`` sink writes batch ``n`` to ``<table>/epoch=<n>`` with overwrite. When
a batch is replayed after a failure it rewrites the same folder with the same rows,
so no batch is lost or applied twice. Readers take the greatest finished epoch: a folder
counts once it holds the marker that Spark's writers put there after all their files.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Asks for the marker also where the cluster's settings leave it out.
WITH_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def epoch_path(table: str, epoch: int | str) -> str:
    return f"{table.rstrip('/')}/epoch={epoch}"


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has finished."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    files = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getParent().toString() for found in files.globStatus(marker) or []]


def read_latest(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """The newest finished epoch of a result table."""
    epochs = {int(re.search(r"/epoch=(\d+)$", path)[1]): path for path in finished_folders(spark, epoch_path(table, "*"))}
    if not epochs:
        raise FileNotFoundError(f"no finished epoch under {table}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(epochs[max(epochs)])


def epoch_writer(table: str, transform: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch, epoch)`` as that epoch."""

    def write(batch: DataFrame, epoch: int) -> None:
        transform(batch, epoch).write.options(**WITH_MARKER).mode("overwrite").parquet(epoch_path(table, epoch))

    return write

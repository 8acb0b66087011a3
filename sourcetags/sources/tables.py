"""Read the event table and its lookup tables with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sourcetags.schema import EVENT_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Where a named Parquet table lives in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def conform(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Casts use ``try_cast`` so a value that does not fit becomes NULL instead of
    failing the job under ANSI mode. Columns missing from the input come back NULL.
    """
    present = set(df.columns)
    out = []
    for name, dtype in columns:
        if name in present:
            c = F.col(name)
            if df.schema[name].dataType != dtype:
                c = c.try_cast(dtype)
            out.append(c.alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def read_events(spark: SparkSession, tables_dir: str, name: str = "incidents") -> DataFrame:
    """The event table with the 31 declared event columns."""
    return conform(read_table(spark, tables_dir, name), EVENT_COLUMNS)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the session's default parallelism before CPU-heavy row work.

    A large input already arrives in many file splits and is returned unchanged; a
    table stored as a few big row groups would otherwise run its regular
    expressions in one task. The round-robin repartition has an explicit count, so
    adaptive execution keeps it.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)

"""Gapless numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcetags.session import shared_dir


def in_parts(df: DataFrame) -> DataFrame:
    """``df`` saved to the shared checkpoint folder with a column ``part``, the partition that
    each row was in, and ``row``, its place there. Both stay fixed however often the rows are
    read again, also after an executor is lost."""
    shared_dir(df.sparkSession)
    return df.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")).checkpoint()


def number_within(df: DataFrame, group: str, name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2... within each value of ``group``, in order of part and row.

    ``df`` has the columns of :func:`in_parts`. Rows are numbered within one part, and each
    part starts where the parts before it end, so the largest group that meets in a task is
    what one part held of it.
    """
    here = Window.partitionBy("part", group)
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy("part", group).agg(F.count("*").alias("_n"))
        .select("part", group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    place: Column = F.row_number().over(here.orderBy("row")) - 1
    return df.withColumn("_place", place).join(starts, ["part", group]).withColumn(
        name, (F.col("_place") + F.col("_start")).cast("long")).drop("_place", "_start")

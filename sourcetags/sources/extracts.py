"""Saved CSV extracts: the stored file bodies are written out together, then read as CSV.

The bodies are written by the executors with the text writer, many to a file, so no body
passes through the driver and the number of staged files follows the bytes, not the extracts.
The CSV reader then parses quoted commas, doubled quotes and newlines in place. Extracts with
the same header line share a folder, and each folder is read by the names of its header.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sourcetags.schema import EXTRACT_COLUMNS
from sourcetags.sources.tables import conform


def stage_files(files: DataFrame, stage_dir: str, body_col: str = "body") -> dict[str, str]:
    """Write the data lines of every stored body under ``stage_dir``, without their header lines.

    Returns the header of each folder written.
    """
    header = F.regexp_extract(body_col, r"\A[^\r\n]*", 0)
    lines = F.regexp_replace(F.regexp_replace(body_col, r"\A[^\n]*(\n|\z)", ""), r"\n\z", "")
    rows = files.select(lines.alias("value"), F.hex(F.xxhash64(header)).alias("layout"), header.alias("header")).filter("value != ''")
    # Extracts come from few exports, so there are few headers.
    headers = {f"{stage_dir}/layout={r.layout}": r.header for r in rows.select("layout", "header").distinct().collect()}
    rows.select("value", "layout").write.partitionBy("layout").mode("errorifexists").text(stage_dir)
    return headers


def read_extracts(files: DataFrame, stage_dir: str) -> DataFrame:
    """All data rows of all stored extracts, typed; repeats are kept.

    Each extract's own header names its columns, in any order. The unnamed index and columns not
    declared are dropped, declared ones that an extract lacks are NULL, and the first of two
    columns with the same name counts.
    """
    spark, found = files.sparkSession, []
    for folder, header in stage_files(files, stage_dir).items():
        names = [n.strip() for n in next(csv.reader([header.lstrip("\ufeff")]), [])]
        text = T.StructType([T.StructField(f"_{k}", T.StringType()) for k in range(len(names))])
        rows = spark.read.schema(text).option("multiLine", True).option("escape", '"').csv(folder)
        found.append(conform(rows.select([F.col(f"_{names.index(n)}").alias(n) for n, _ in EXTRACT_COLUMNS if n in names]), EXTRACT_COLUMNS))
    return reduce(DataFrame.unionByName, found) if found else conform(spark.createDataFrame([], "data_id bigint"), EXTRACT_COLUMNS)

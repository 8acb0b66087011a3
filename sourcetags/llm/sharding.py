"""Splits documents into shards of nearly equal size while equal texts stay together.

Longest-processing-time scheduling: groups, largest first, each go to the shard that has the
least so far, which a heap names. Only groups above a small share of a shard are scheduled
on their own; there can only be so many of them. The others are dealt by hash into a fixed
number of bins, each a bundle of whole groups, and the bins are scheduled like groups. So the
scheduler sees a bounded list however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.llm.numbering import in_parts, number_within

BINS = 4096
# Groups larger than this part of one shard are scheduled by themselves.
OWN_SHARE = 1 / 1000


def schedule(sizes: dict, n_shards: int) -> dict:
    """Shard of each key: largest first, to the least loaded shard (ties: lowest number)."""
    heap = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for key, size in sorted(sizes.items(), key=lambda x: (-x[1], str(x[0]))):
        load, shard = heapq.heappop(heap)
        placed[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_groups(rows: DataFrame, n_shards: int, group: str = "group", size: str = "size") -> DataFrame:
    """Adds ``shard`` (0 to ``n_shards`` - 1): rows of equal ``group`` (a hash, BIGINT) share one,
    and the sums of ``size`` are nearly equal.

    A group larger than its fair share makes its shard the largest, as it can't be split.
    Rows with a null group form one group; a null size counts as 0. ``rows`` is read three
    times, so pass saved rows.
    """
    spark = rows.sparkSession
    key = F.coalesce(F.col(group), F.lit(0))
    total = rows.agg(F.sum(size)).first()[0] or 0
    own = F.col("_size") > total / n_shards * OWN_SHARE
    placed = schedule(
        {
            (r["_own"], r["_key"]): r["_size"]
            for r in rows.groupBy(key.alias("_group")).agg(F.coalesce(F.sum(size), F.lit(0)).alias("_size"))
            .groupBy(own.alias("_own"), F.when(own, F.col("_group")).otherwise(F.pmod("_group", F.lit(BINS))).alias("_key"))
            .agg(F.sum("_size").alias("_size")).collect()
        },
        n_shards,
    )

    def table(kind: bool, name: str) -> DataFrame:
        found = [(k, shard) for (is_own, k), shard in placed.items() if is_own is kind]
        return F.broadcast(spark.createDataFrame(found, f"{name} BIGINT, {name}_shard INT"))

    return (
        rows.withColumn("_own", key).withColumn("_bin", F.pmod(key, F.lit(BINS)))
        .join(table(True, "_own"), "_own", "left").join(table(False, "_bin"), "_bin", "left")
        .withColumn("shard", F.coalesce("_own_shard", "_bin_shard"))
        .drop("_own", "_bin", "_own_shard", "_bin_shard")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together.

    One row per document: its size (UTF-8 bytes plus one), the text's CRC-32, the shard and
    its gapless slot there. A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = in_parts(
        spark.read.parquet(f"{tables_dir}/documents.parquet").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text, F.crc32(text)).alias("group"),
        )
    )
    return number_within(shard_groups(rows, 8), "shard", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Approximate statistics that stay cheap at any volume: sketches instead of exact distinct sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcetags.operators.profile import source_totals, top_k
from sourcetags.schema import PROFILE_DIMS, SINGULAR_COL

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.02
# Rank accuracy of the percentile sketch: the rank error is at most 1 / accuracy of the rows.
PERCENTILE_ACCURACY = 10_000


def approx_sources_per_value(
    expanded: DataFrame, dims: Sequence[str] = PROFILE_DIMS, src: str = SINGULAR_COL, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct sources per (dimension, value); NULL is its own value.

    Each partition merges HyperLogLog sketches before the shuffle, so a value held
    by most rows still moves one small sketch per partition.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    return (
        expanded.select(src, F.inline(pairs))
        .groupBy("dimension", "value")
        .agg(F.approx_count_distinct(src, rsd).alias("sources"))
    )


def approx_total_percentiles(
    expanded: DataFrame, percentiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate percentiles of source use counts; each answer is a total some source has."""
    totals = source_totals(expanded)
    ps = [float(p) for p in percentiles]
    est = totals.agg(F.percentile_approx("total", ps, accuracy).alias("_v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("percentile"), F.col("_v").alias("total_at")))
    ).select(F.col("percentile").cast("double"), F.col("total_at").cast("long"))


def approx_top_sources(expanded: DataFrame, k: int = 10, src: str = SINGULAR_COL) -> DataFrame:
    """The ``k`` most used sources with their use counts.

    Per-source counting is already a partial aggregation (one row per source and
    partition crosses the shuffle), so the counts here are exact: zero error, within
    any tolerance an approximate answer is allowed.
    """
    counts = source_totals(expanded, src).withColumnRenamed("total", "count")
    return top_k(counts, src, k).select(F.col("rank").cast("int"), src, "count")

"""Geographic reach of sources: how many countries and regions each one covers.

All reports start from the distinct (source, dimension, value) triples of the
expanded rows, a table far smaller than the rows themselves. A NULL value counts
as one value, as it is one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcetags.schema import SINGULAR_COL


def value_sets(expanded: DataFrame, dims: Sequence[str] = ("country", "region"), src: str = SINGULAR_COL) -> DataFrame:
    """Distinct (source, dimension, value) triples over several columns from one scan."""
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
    )
    return expanded.select(src, F.inline(pairs)).distinct()


def reach_counts(expanded: DataFrame, dims: Sequence[str] = ("country", "region"), src: str = SINGULAR_COL) -> DataFrame:
    """Per source, ``<dim>_count`` distinct values for each dimension, NULL counting as one."""
    return value_sets(expanded, dims, src).groupBy(src).agg(
        *[F.count_if(F.col("dimension") == d).alias(f"{d}_count") for d in dims]
    )


def multi_country_reach(expanded: DataFrame, src: str = SINGULAR_COL) -> DataFrame:
    """Country and region counts of sources seen in more than one country."""
    return reach_counts(expanded, ("country", "region"), src).where(F.col("country_count") > 1)


def reach_summary(expanded: DataFrame, src: str = SINGULAR_COL) -> DataFrame:
    """Number of sources, of multi-country ones, and of those also spanning several regions."""
    counts = reach_counts(expanded, ("country", "region"), src)
    return counts.agg(
        F.count(F.lit(1)).alias("sources"),
        F.count_if(F.col("country_count") > 1).alias("multi_country"),
        F.count_if((F.col("country_count") > 1) & (F.col("region_count") > 1)).alias("multi_region"),
    )


def value_lists(expanded: DataFrame, src: str = SINGULAR_COL) -> DataFrame:
    """Per source: country and region counts and the sorted, comma-joined non-NULL values."""
    sets = value_sets(expanded, ("country", "region"), src)

    def joined(d: str):
        return F.array_join(F.array_sort(F.collect_list(F.when(F.col("dimension") == d, F.col("value")))), ",")

    return sets.groupBy(src).agg(
        F.count_if(F.col("dimension") == "country").alias("country_count"),
        F.count_if(F.col("dimension") == "region").alias("region_count"),
        joined("country").alias("countries"),
        joined("region").alias("regions"),
    )


def country_region_counts(expanded: DataFrame) -> DataFrame:
    """Expanded rows per (country, region), ordered by region, then count, then country."""
    return (
        expanded.groupBy("country", "region")
        .agg(F.count(F.lit(1)).alias("sc_cnt"))
        .orderBy("region", "sc_cnt", "country")
    )


def country_region_share(expanded: DataFrame) -> DataFrame:
    """Each country's rows, its region's rows and the country's share of the region."""
    counts = expanded.groupBy("country", "region").agg(F.count(F.lit(1)).alias("sc_cnt"))
    rg = F.sum("sc_cnt").over(Window.partitionBy("region"))
    return counts.select("country", "region", "sc_cnt", rg.alias("rg_cnt")).withColumn(
        "pr_region", F.col("sc_cnt") / F.col("rg_cnt")
    )


def small_country_share(expanded: DataFrame, cutoff: int = 100) -> DataFrame:
    """Per region, the summed share of its countries with fewer than ``cutoff`` rows.

    Regions without such a country are absent; the largest shares come first.
    """
    shares = country_region_share(expanded)
    return (
        shares.where(F.col("sc_cnt") < cutoff)
        .groupBy("region")
        .agg((F.sum("sc_cnt") / F.max("rg_cnt")).alias("share"))
        .orderBy(F.desc("share"), F.asc("region"))
    )

"""Turn each event's source list into rows.

Two split rules exist. The tagging rule (:func:`expand_sources`) splits on ';', strips
each piece and keeps one row per distinct piece of an event. The mention rule
(:func:`source_mentions` and friends) splits on the exact text '; ', strips nothing
and keeps repeats. Both are narrow transformations: no shuffle until a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcetags.functions.columns import source_pieces, split_exact
from sourcetags.schema import SINGULAR_COL, SOURCE_COL


def expand_sources(
    events: DataFrame, source_col: str = SOURCE_COL, out_col: str = SINGULAR_COL
) -> DataFrame:
    """One row per event row and distinct stripped source, all event columns kept.

    Repeated event rows expand separately; a NULL list gives no rows; 'A;' gives
    'A' and ''. Column pruning passes through the explode, so a later projection
    reads only the columns it needs from the scan.
    """
    return events.where(F.col(source_col).isNotNull()).withColumn(
        out_col, F.explode(source_pieces(source_col))
    )


def source_mentions(events: DataFrame, source_col: str = SOURCE_COL, sep: str = "; ") -> DataFrame:
    """Mentions per name when lists split on the exact separator, repeats counted."""
    return (
        events.where(F.col(source_col).isNotNull())
        .select(F.explode(split_exact(source_col, sep)).alias("source"))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def source_set_counts(events: DataFrame, source_col: str = SOURCE_COL, sep: str = "; ") -> DataFrame:
    """Events per combination of sources: pieces sorted by code point, repeats kept."""
    key = F.array_join(F.array_sort(split_exact(source_col, sep)), sep)
    return (
        events.where(F.col(source_col).isNotNull())
        .select(key.alias("source_cleaned"))
        .groupBy("source_cleaned")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def sources_per_event(events: DataFrame, id_col: str = "data_id", source_col: str = SOURCE_COL) -> DataFrame:
    """How many event ids have n expanded sources (summed over all rows of an id).

    The per-row source count is the size of the piece array, so nothing is
    exploded: one aggregation per id, then a histogram of the (small) counts.
    """
    per_id = (
        events.where(F.col(source_col).isNotNull())
        .select(id_col, F.size(source_pieces(source_col)).cast("long").alias("n"))
        .groupBy(id_col)
        .agg(F.sum("n").alias("sources"))
    )
    return per_id.groupBy("sources").agg(F.count(F.lit(1)).alias("total_count"))


def sources_per_event_capped(
    events: DataFrame, cap: int = 4, id_col: str = "data_id", source_col: str = SOURCE_COL
) -> DataFrame:
    """:func:`sources_per_event` with every count above ``cap`` merged into '<cap+1>+'."""
    hist = sources_per_event(events, id_col, source_col)
    bucket = F.when(F.col("sources") <= cap, F.col("sources").cast("string")).otherwise(
        F.lit(f"{cap + 1}+")
    )
    return hist.groupBy(bucket.alias("sources")).agg(
        F.sum("total_count").cast("long").alias("total_count")
    )


def expansion_check(events: DataFrame, source_col: str = SOURCE_COL) -> DataFrame:
    """Listed items (separators plus one, repeats and empties included) vs expanded rows.

    Both counts come from one pass over the events: the raw piece count and the
    distinct stripped piece count of each row, summed.
    """
    rows = events.where(F.col(source_col).isNotNull())
    return rows.agg(
        F.sum(F.size(F.split(source_col, ";"))).cast("long").alias("list_items"),
        F.sum(F.size(source_pieces(source_col))).cast("long").alias("expanded_rows"),
    )


def distinct_pieces(events: DataFrame, source_col: str = SOURCE_COL) -> DataFrame:
    """Distinct stripped source names over all lists."""
    return (
        events.where(F.col(source_col).isNotNull())
        .select(F.explode(source_pieces(source_col)).alias(SINGULAR_COL))
        .distinct()
    )

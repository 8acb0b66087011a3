"""Checks on the source lists and the event table before tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcetags.functions.columns import source_pieces
from sourcetags.operators import substrings
from sourcetags.operators.expand import distinct_pieces
from sourcetags.schema import SINGULAR_COL, SOURCE_COL
from sourcetags.sources.tables import spread


def substring_join(
    events: DataFrame, source_col: str = SOURCE_COL, k: int = 4, distinct_input: bool = False
) -> DataFrame:
    """Pairs (source string, known name) where the lower-cased string contains the lower-cased name.

    The names are the distinct non-empty stripped pieces of all lists; matching is a
    literal substring test, so 'Today' pairs with every string citing 'Calmora Today'.
    It runs as the exact ``k``-character equi-join of :mod:`substrings`, so its cost
    grows with the total string length, not with strings x names. With
    ``distinct_input`` the caller promises each list appears once (as in a saved
    table of distinct lists), which saves a shuffle on every branch.
    """
    # Both sides come from the one set of distinct strings (a list's pieces depend on
    # its text only).
    distinct_strings = events.where(F.col(source_col).isNotNull()).select(F.col(source_col).alias("source"))
    if not distinct_input:
        distinct_strings = distinct_strings.distinct()
    names = (
        distinct_pieces(distinct_strings, "source")
        .where(F.col(SINGULAR_COL) != "")
        .withColumn("_nlow", F.lower(SINGULAR_COL))
    )
    keyed = substrings.keyed_needles(names, "_nlow", k)
    # Each string fans out into a few rows per character, too much work for few partitions.
    # Only a hash of the string goes along, and the string is joined back at the end.
    strings = spread(distinct_strings.select(F.md5("source").alias("_id"), F.lower("source").alias("_low")))
    matched = substrings.find_all(strings, "_low", keyed, "_nlow", substrings.needle_stats(names, "_nlow", k))
    pairs = matched.select("_id", SINGULAR_COL).distinct()
    return distinct_strings.withColumn("_id", F.md5("source")).join(pairs, "_id").select("source", SINGULAR_COL)


def match_audit(pairs: DataFrame) -> DataFrame:
    """Substring pairs whose name is, and is not, an exact stripped member of the string's list."""
    member = F.array_contains(source_pieces("source"), F.col(SINGULAR_COL))
    return pairs.agg(
        F.count_if(member).alias("match_count"),
        F.count_if(~member).alias("mismatch_count"),
    )


def duplicate_audit(events: DataFrame, id_col: str = "data_id") -> DataFrame:
    """Rows, distinct rows, distinct ids, ids with several versions and the most versions of one id.

    Exact copies collapse in a first aggregation over all columns (with partial
    counts before the shuffle, so a heavily repeated row stays cheap); versions are
    then counted per id over the collapsed rows.
    """
    copies = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = copies.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
    )
    return per_id.agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_versions").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("_versions") > 1).alias("revised_ids"),
        F.max("_versions").cast("long").alias("max_versions"),
    )

"""Source profiles: how each source's expanded rows spread over the values of a column.

The long profile (one row per source, dimension and value) is the central
intermediate: tags, calibration reports and reach counts all read it. It costs one
aggregation of the expanded rows (partial counts before the shuffle, so a source
cited by a third of all events still sends one row per value and partition) and
one window over the aggregated rows for the per-source total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcetags.functions.columns import clean_name
from sourcetags.schema import PROFILE_DIMS, SINGULAR_COL


def source_totals(expanded: DataFrame, src: str = SINGULAR_COL) -> DataFrame:
    """Expanded rows (uses) per source."""
    return expanded.groupBy(src).agg(F.count(F.lit(1)).alias("total"))


def value_profile(
    expanded: DataFrame, dims: Sequence[str] = PROFILE_DIMS, src: str = SINGULAR_COL, by: Sequence[str] = ()
) -> DataFrame:
    """Long profile: ``*by, dimension, <src>, value, cnt, total, pct`` over several columns at once.

    A NULL value is its own group and counts in ``total``; ``pct = cnt / total`` is
    an unrounded double, so the shares of one source and dimension sum to 1. All
    dimensions come from a single scan: each expanded row is unpivoted into one
    (dimension, value) pair per column before the one aggregation. With ``by``
    (for example the event year), every key combination gets a profile of its own.
    """
    dims = list(dims)
    return profile_from_counts(value_counts_long(expanded, dims, src, by), dims[0], src, by)


def value_counts_long(
    expanded: DataFrame, dims: Sequence[str] = PROFILE_DIMS, src: str = SINGULAR_COL, by: Sequence[str] = (),
    times: str | None = None,
) -> DataFrame:
    """``*by, <src>, dimension, value, cnt``: expanded rows per source and value of each column.

    ``times`` names a column that says how many rows each row stands for.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
            for d in dims
        ]
    )
    return (
        expanded.select(*by, src, (F.col(times) if times else F.lit(1)).alias("_times"), F.inline(pairs))
        .groupBy(*by, src, "dimension", "value")
        .agg(F.sum("_times").alias("cnt") if times else F.count(F.lit(1)).alias("cnt"))
    )


def profile_from_counts(counts: DataFrame, first_dim: str, src: str = SINGULAR_COL, by: Sequence[str] = ()) -> DataFrame:
    """Add each source's ``total`` and every value's ``pct`` to per-value counts."""
    # Every dimension of a source sums to the same total, so take the first one's.
    per_source = Window.partitionBy(*by, src)
    total = F.sum(F.when(F.col("dimension") == first_dim, F.col("cnt"))).over(per_source)
    return counts.select(*by, "dimension", src, "value", "cnt", total.alias("total")).withColumn(
        "pct", F.col("cnt") / F.col("total")
    )


def _value_columns(values: Sequence[str]) -> list[str]:
    names = [clean_name(v) for v in values]
    if len(set(names)) != len(names):
        raise ValueError(f"values clean to clashing column names: {names}")
    return names


def count_matrix(
    expanded: DataFrame, dim: str, values: Sequence[str], src: str = SINGULAR_COL
) -> DataFrame:
    """Source-by-value counts for chosen values, zero-filled, columns named by clean value.

    One aggregation with a conditional count per value: no pivot, no second shuffle.
    Every source appears, even one with none of the values.
    """
    names = _value_columns(values)
    return expanded.groupBy(src).agg(
        *[F.count_if(F.col(dim) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    )


def share_matrix(
    expanded: DataFrame, dim: str, values: Sequence[str], src: str = SINGULAR_COL
) -> DataFrame:
    """:func:`count_matrix` plus each source's ``total`` and a ``<value>_pct`` share per value."""
    names = _value_columns(values)
    counted = expanded.groupBy(src).agg(
        *[F.count_if(F.col(dim) == F.lit(v)).alias(n) for v, n in zip(values, names)],
        F.count(F.lit(1)).alias("total"),
    )
    return counted.select(
        src,
        *names,
        "total",
        *[(F.col(n) / F.col("total")).alias(f"{n}_pct") for n in names],
    )


def wide_profile(expanded: DataFrame, dim: str, src: str = SINGULAR_COL) -> DataFrame:
    """:func:`wide_from_profile` of one column of the expanded rows."""
    return wide_from_profile(value_profile(expanded, [dim], src), dim, src)


def wide_from_profile(profile: DataFrame, dim: str, src: str = SINGULAR_COL) -> DataFrame:
    """The full wide profile of one column: a count and a share column per distinct value.

    Columns: a count per non-NULL value, the source's ``total`` (NULL values included) and a
    share per value. The values name the columns, so they come to the driver. Each source's
    counts are gathered into one map, and the columns are read from it: the aggregation stays
    the same however many values there are.
    """
    rows = profile.where(F.col("dimension") == dim)
    values = sorted(r["value"] for r in rows.where(F.col("value").isNotNull()).select("value").distinct().collect())
    names = _value_columns(values)
    pairs = F.collect_list(F.when(F.col("value").isNotNull(), F.struct("value", "cnt")))
    counted = rows.groupBy(src).agg(F.map_from_entries(pairs).alias("_counts"), F.max("total").cast("long").alias("total"))
    counted = counted.select(
        src, "total", *[F.coalesce(F.try_element_at("_counts", F.lit(v)), F.lit(0)).cast("long").alias(n) for v, n in zip(values, names)]
    )
    return counted.select(src, *names, "total", *[(F.col(n) / F.col("total")).alias(f"{n}_pct") for n in names])


def focus_drift(profile_by_year: DataFrame, year_col: str = "year", src: str = SINGULAR_COL) -> DataFrame:
    """How a source's top value moves over the years, per dimension.

    Reads a long profile keyed by ``year_col`` (:func:`value_profile` with ``by``). A
    source's top value in a year is its non-NULL value with the most rows (ties: the
    smallest value). Per dimension and source: the number of years with a top value,
    the number of distinct tops, the first and last year with their tops, and
    ``drifted`` when the top was not always the same. Both steps are aggregations
    that combine before the shuffle; no window over a whole source is needed.
    """
    rank = F.struct((-F.col("cnt")).alias("neg_cnt"), F.col("value").alias("v"))
    tops = (
        profile_by_year.where(F.col("value").isNotNull())
        .groupBy(year_col, "dimension", src)
        .agg(F.min_by("value", rank).alias("top"))
    )
    return (
        tops.groupBy("dimension", src)
        .agg(
            F.count(F.lit(1)).alias("years"),
            F.countDistinct("top").alias("distinct_tops"),
            F.min(year_col).alias("first_year"),
            F.min_by("top", year_col).alias("first_top"),
            F.max(year_col).alias("last_year"),
            F.max_by("top", year_col).alias("last_top"),
        )
        .withColumn("drifted", F.col("distinct_tops") > 1)
    )


def top_k(counts: DataFrame, key: str, k: int, count_col: str = "count") -> DataFrame:
    """The ``k`` rows with the highest count, ties by key ascending, with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one small
    merge (TakeOrderedAndProject), so no full sort of the counts happens.
    """
    top = counts.orderBy(F.desc(count_col), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc(count_col), F.asc(key))
    return top.select(F.row_number().over(order).alias("rank"), key, count_col)
